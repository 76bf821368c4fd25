"""Packing documents into fixed-length training sequences: concatenate and cut.

All documents stand one after another as one long stream of ids, which is cut
every ``length`` ids.  Two passes do that without an order over all rows:

1. Every partition encodes its documents, ends each with ``end_id`` and notes
   where it starts in the partition.  The result is written once, so its order
   stays fixed.
2. The partitions' totals, one number each, are summed up to give every
   partition its offset in the stream.  Each document is then cut on its own at
   the window bounds; a document that crosses a bound gives a record to either
   side.

Only the last sequence can be shorter than ``length``.  Null texts are encoded
as empty ones and take the one end id; repeated rows are packed each on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import bpe
from keyflow.llm.columns import written
from keyflow.llm.tokens import default_tokenizer
from keyflow.session import configure

LENGTH = 1024
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
OUT_ROWS = 4096


def _encode_partition(vocabulary, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, known = TaskContext.get().partitionId(), 0, bpe.KnownWords()
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids = [np.append(x, np.uint32(end_id)) for x in bpe.encode(texts, vocabulary.value, known)]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            begins = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(begins), pa.array(sizes),
                 pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())],
                ["doc", "part", "begin", "size", "ids"])
    return run


def _cut(offsets: dict[int, int], length: int):
    def pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row, (part, begin, size, ids) in enumerate(zip(*(batch.column(i).to_pylist() for i in range(1, 5)))):
            place, done = offsets[part] + begin, 0
            while done < size:
                sequence, offset = divmod(place + done, length)
                take = min(length - offset, size - done)
                yield row, done, take, ids[4 * done:4 * (done + take)], size, sequence, offset
                done += take

    def record(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        row, *values = map(list, zip(*rows))
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(row)), *map(pa.array, values, kinds)],
            ["doc", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for piece in pieces(batch):
                rows.append(piece)
                if len(rows) == OUT_ROWS:
                    yield record(batch, rows)
                    rows = []
            if rows:
                yield record(batch, rows)
    return run


def pack(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
         length: int = LENGTH, end_id: int = 0) -> DataFrame:
    """Pieces of all documents: ``key``, where the piece starts in its document, its ids
    (little-endian unsigned 32-bit), the document's ids, and the sequence and offset it takes."""
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(bpe.Vocabulary.load(tokenizer_file))
    source = docs.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").alias("text"))
    kind = source.schema["doc"].dataType.simpleString()
    encoded = written(source.mapInArrow(_encode_partition(vocabulary, end_id),
                                        f"doc {kind}, part int, begin long, size long, ids binary"), "tokens")
    offsets, total = {}, 0
    for part, size in sorted(map(tuple, encoded.groupBy("part").agg(F.sum("size")).collect())):
        offsets[part], total = total, total + size
    return encoded.mapInArrow(_cut(offsets, length), f"doc {kind}, {PIECES}").withColumnRenamed("doc", key)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table; each piece with a checksum of its ids."""
    configure(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pack(docs, tokenizer_file or default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
