"""Removal of long byte strings that also occur earlier in the corpus.

A string of ``LENGTH`` bytes is repeated if it also starts earlier: in a document
with a smaller key, or before in the same one.  Every byte that a repeated
string covers is removed; all strings are judged on the input.

1. In every string, the ``SEED``-byte piece with the smallest hash is its
   anchor, so equal strings have equal anchors wherever they lie.  Neighbouring
   strings mostly share an anchor; together they are a stretch.
2. Stretches meet by anchor.  Of equal stretches the first stays and all strings
   of the others are repeated.  An anchor that occurs once has no repeats.
3. Different stretches with one anchor may still share some of their strings,
   at the ends of a repeated passage.  Only their texts are gathered, and merging
   their shards' Burrows-Wheeler transforms (``keyflow.llm.bwt``) finds the
   strings they share.
4. Each document gets the list of its repeated strings and is cut.

Texts are taken as UTF-8 bytes; a null text counts as empty.  Documents need
an integer key: those with a null key are left as they are.  Rows that repeat a
key count as one document: they don't repeat each other, and what is found in
one is removed from all of them, as far as they reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.llm.bwt import repeated_starts
from keyflow.llm.columns import written
from keyflow.llm.shingles import BASE, mix
from keyflow.session import configure

LENGTH = 100
SEED = 32
PIECE_BYTES = 1 << 20
MERGE_BYTES = 1 << 17
SHARD_BYTES = 1 << 15

STRETCH = "anchor long, stretch long, doc long, start long, count int"
RANGES = "array<struct<start:long,count:int>>"


def _powers(steps: int) -> np.uint64:
    return np.uint64(pow(BASE, steps, 1 << 64))


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, stretch hash, first start and count of starts, for texts laid end to end."""
    empty = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
    if len(data) < LENGTH:
        return empty
    # hashes[k] of position i covers the k bytes from i on; each step doubles the span.
    spans = {1: mix(data.astype(np.uint64) + np.uint64(1))}
    for k in (1, 2, 4, 8, 16, 32):
        h = spans[k]
        spans[2 * k] = h[:-k] * _powers(k) + h[k:]
        if k not in (4, 32):
            del spans[k]
    seeds = mix(spans[SEED])
    # The smallest hash, and the first place it has, among the seeds of each string.
    best, place, reach = seeds, np.arange(len(seeds), dtype=np.int32), 1
    width = LENGTH - SEED + 1
    while reach < width:
        step = min(reach, width - reach)
        later = best[step:] < best[:-step]
        best, place = np.where(later, best[step:], best[:-step]), np.where(later, place[step:], place[:-step])
        reach += step
    valid = np.ones(len(data), bool)
    for k in range(1, LENGTH):
        valid[ends[ends >= k] - k] = False
    valid = valid[:len(place)]
    changed = np.ones(len(place), bool)
    changed[1:] = (place[1:] != place[:-1]) | (valid[1:] != valid[:-1])
    first = np.flatnonzero(changed)
    count = np.diff(first, append=len(place))
    keep = valid[first]
    first, count = first[keep], count[keep]
    if not len(first):
        return empty

    def whole(at: np.ndarray) -> np.ndarray:
        return (spans[64][at] * _powers(32) + spans[32][at + 64]) * _powers(4) + spans[4][at + 96]

    ids = mix(whole(first) * np.uint64(BASE) + whole(first + count - 1)) + count.astype(np.uint64)
    return seeds[place[first]], ids, first, count.astype(np.int32)


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(pieces: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(p[2]) for p in pieces])
        ends = np.cumsum(sizes)
        anchor, stretch, first, count = stretches(np.frombuffer(b"".join(p[2] for p in pieces), np.uint8), ends)
        piece = np.searchsorted(ends, first, side="right")
        doc, offset = (np.array([p[i] for p in pieces], np.int64) for i in (0, 1))
        start = first - (ends - sizes)[piece] + offset[piece]
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64)), pa.array(doc[piece]),
             pa.array(start), pa.array(count)], ["anchor", "stretch", "doc", "start", "count"])

    pieces, size = [], 0
    for batch in batches:
        for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
            data = text.encode()
            # Pieces of a long text overlap so that every string lies in exactly one.
            for at in range(0, len(data) - LENGTH + 1, PIECE_BYTES):
                part = data[at:at + PIECE_BYTES + LENGTH - 1]
                pieces.append((doc, at, part))
                size += len(part)
                if size >= PIECE_BYTES:
                    yield rows(pieces)
                    pieces, size = [], 0
    if pieces:
        yield rows(pieces)


def _compare_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over stretches sorted by anchor, stretch, document and start: repeated ones, and
    (``open``) the first ones whose anchor has other stretches too."""
    names = ["anchor", "doc", "start", "count", "open"]
    held: list[np.ndarray] | None = None
    held_open = False
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held is not None:
            columns = [np.concatenate([h, c]) for h, c in zip(held, columns)]
        anchor, stretch, doc, start, count = columns
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (stretch[1:] != stretch[:-1])
        if held is not None:
            new[0] = True
        first = np.flatnonzero(new)
        leader = first[np.cumsum(new) - 1]
        copied = ~new & ((doc != doc[leader]) | (start != start[leader]))
        shared = np.zeros(len(first), bool)
        same = anchor[first[1:]] == anchor[first[:-1]]
        shared[1:] |= same
        shared[:-1] |= same
        shared[0] |= held_open
        held, held_open = [c[first[-1]:first[-1] + 1] for c in columns], bool(shared[-1])
        is_open = np.zeros(len(anchor), bool)
        is_open[first[:-1][shared[:-1]]] = True
        out = copied | is_open
        yield pa.RecordBatch.from_arrays([pa.array(c[out]) for c in (anchor, doc, start, count, is_open)], names)
    if held is not None and held_open:
        anchor, _, doc, start, count = held
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (anchor, doc, start, count, np.ones(1, bool))], names)


def _take_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
            data = text.encode()
            rows += [(w["anchor"], doc, w["start"], w["count"], data[w["start"]:w["start"] + w["count"] + LENGTH - 1])
                     for w in wanted]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int32(),
                                                             pa.binary()))],
                ["anchor", "doc", "start", "count", "bytes"])


def _merge_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over stretch texts sorted by anchor: the runs of strings that also start earlier."""
    def merge(rows: list[tuple]) -> pa.RecordBatch:
        rows.sort(key=lambda r: (r[1], r[2]))
        docs, starts, counts = (np.array([r[i] for r in rows], np.int64) for i in (1, 2, 3))
        owner, first, end = repeated_starts([r[4] for r in rows], counts, LENGTH, SHARD_BYTES)
        return pa.RecordBatch.from_arrays([pa.array(docs[owner]), pa.array(starts[owner] + first),
                                           pa.array((end - first).astype(np.int32))], ["doc", "start", "count"])

    rows: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= MERGE_BYTES and row[0] != rows[-1][0]:
                yield merge(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[4])
    if rows:
        yield merge(rows)


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """(``doc``, ``start``, ``count``): runs of starts of repeated strings, for (``doc``, ``text``)."""
    found = texts.mapInArrow(_find_stretches, STRETCH)
    compared = written(
        found.repartition("anchor").sortWithinPartitions("anchor", "stretch", "doc", "start").mapInArrow(
            _compare_stretches, "anchor long, doc long, start long, count int, open boolean"), "stretches")
    wanted = compared.filter("open").groupBy("doc").agg(
        F.collect_list(F.struct("anchor", "start", "count")).alias("wanted"))
    shared = texts.join(wanted, "doc").select("doc", "text", "wanted").mapInArrow(
        _take_texts, "anchor long, doc long, start long, count int, bytes binary")
    merged = written(shared.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _merge_texts, "doc long, start long, count int"), "merged")
    return compared.filter("NOT open").select("doc", "start", "count").union(merged)


def cut(data: bytes, ranges: list[dict], whole_characters: bool) -> tuple[bytes, int]:
    """The bytes no repeated string covers, and the number of runs removed."""
    removed = np.zeros(len(data) + 1, np.int32)
    for r in ranges:
        if r["start"] < len(data):
            removed[r["start"]] += 1
            removed[min(r["start"] + r["count"] + LENGTH - 1, len(data))] -= 1
    gone = np.cumsum(removed[:-1]) > 0
    text = np.frombuffer(data, np.uint8)
    if whole_characters and len(text):
        character = np.flatnonzero((text & 0xC0) != 0x80)
        gone = np.repeat(np.logical_and.reduceat(gone, character), np.diff(character, append=len(text)))
    return text[~gone].tobytes(), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    whole_characters: bool = True) -> DataFrame:
    """Rows of (``row``: all columns, ``n_bytes``, ``n_spans``, ``kept``) without repeated strings.

    With ``whole_characters`` a character goes only if all its bytes are covered,
    so ``kept`` is valid UTF-8.
    """
    keyed = docs.select(F.col(f"`{key}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text"))
    ranges = repeated_ranges(keyed.filter("doc IS NOT NULL AND text IS NOT NULL")).groupBy("doc").agg(
        F.collect_list(F.struct("start", "count")).alias("ranges"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(f"`{key}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text"))
    joined = rows.join(ranges, "doc", "left").select("row", "text", "ranges")
    schema = T.StructType([joined.schema["row"], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [(t or "").encode() for t in batch.column(1).to_pylist()]
            results = [cut(d, r, whole_characters) if r else (d, 0)
                       for d, r in zip(data, batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(d) for d in data], pa.int64()),
                 pa.array([n for _, n in results], pa.int64()), pa.array([k for k, _ in results], pa.binary())],
                ["row", "n_bytes", "n_spans", "kept"])

    return joined.mapInArrow(run, schema)


def without_repeated_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with repeated strings cut out of ``text``; null texts stay null."""
    kept = F.when(F.col(f"row.`{text}`").isNotNull(), F.decode("kept", "UTF-8"))
    return remove_repeated(docs, key, text).select(
        *[kept.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from every document, byte by byte, and a digest of what stays."""
    configure(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated(docs, whole_characters=False).select(
        "row.doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
