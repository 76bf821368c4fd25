r"""Personal data in texts, also when disguised, with positions in the source text.

``find_plain`` finds e-mail addresses, IPv4 addresses, payment cards and phone
numbers as written.  ``normalise`` then undoes disguises: characters that look
like others (full-width forms, Cyrillic and Greek letters, other digits),
spelled digits (``four nine``), and ``[at]``/``dot`` for ``@`` and ``.``.  It
keeps a map of what came from where, so what is found in the normalised text is
reported at its place in the source.  Disguised finds are added unless a
plain one covers them; plain ones always stay.

Positions count code points, the end is exclusive.  A null text counts as empty
and has no spans.  The time is linear in the length of a text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.session import configure

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Every digit run is tried once, from its first digit; a later start can't match where that one fails.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters that look like Latin ones.
LOOKALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧοι", "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXoi", strict=True))
DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
               "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            yield Span(start, 0, free)
        at = text.find("@", max(at + 1, free))


def find_plain(text: str) -> list[Span]:
    """Personal data written plainly, sorted by start and kind."""
    found = list(_emails(text))
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append(Span(match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append(Span(match.start(), 2, match.end()))
    for match in PHONE.finditer(text):
        if 9 <= sum("0" <= c <= "9" for c in match[0]) <= 15:
            found.append(Span(match.start(), 3, match.end()))
    return sorted(found)


def _character_map() -> dict[int, str]:
    """Digits of all scripts, full-width forms, and lookalikes, each to one plain character."""
    digits = {c: str(unicodedata.decimal(chr(c))) for c in range(0x80, 0x110000)
              if unicodedata.decimal(chr(c), None) is not None}
    wide = {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
    return {ord(c): plain for c, plain in LOOKALIKES.items()} | digits | wide


CHARACTERS = _character_map()
DISGUISED_CHARACTER = re.compile("[" + "".join(map(re.escape, map(chr, CHARACTERS))) + "]")
_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + ")"
DISGUISED_MARK = re.compile(
    rf"(?P<digit>\b{_DIGIT}\b(?:[ -](?={_DIGIT}\b|[0-9]))?)"
    r"|(?P<at>\s?[\[({]\s?at\s?[\])}]\s?|\sat\s(?=[A-Za-z0-9-]{1,63}\sdot\s[A-Za-z]))"
    r"|(?P<dot>\s?[\[({]\s?dot\s?[\])}]\s?|(?<=[A-Za-z0-9])\sdot\s(?=[A-Za-z0-9]))", re.IGNORECASE)
BRACKETED_AT = re.compile(r"[\[({]\s?at")
# A spelled digit matters only if nothing but separators lies between it and another digit.
DIGIT_NEAR = re.compile(rf"{_DIGIT}[ ().-]*(?:{_DIGIT}|[0-9])|[0-9][ ().-]*{_DIGIT}")


def _has_marks(text: str) -> bool:
    """Whether ``DISGUISED_MARK`` can matter: cheap searches that rule out most texts."""
    if not text.isascii() and any(c in text for c in "İıſ"):
        return True  # these match i and s where case is ignored, but have other lower-case forms
    text = text.lower()
    if "dot" in text or any(c in text for c in "[({") and BRACKETED_AT.search(text):
        return True
    return any(word in text for word in DIGIT_WORDS) and bool(DIGIT_NEAR.search(text))


class Normalised:
    """A text without disguises, and the way back to the source."""

    def __init__(self, source: str) -> None:
        odd = not source.isascii() and DISGUISED_CHARACTER.search(source)
        plain = source.translate(CHARACTERS) if odd else source
        pieces, at, size = [], 0, 0
        # From normalised position self.places[i] on, the text comes from self.sources[i];
        # self.ends[i] is the source end if the piece was rewritten, or -1.
        self.places, self.sources, self.ends = [0], [0], [-1]
        for match in DISGUISED_MARK.finditer(plain) if _has_marks(plain) else ():
            pieces.append(plain[at:match.start()])
            size += match.start() - at
            word = match[0].strip(" -").lower()
            pieces.append(DIGIT_WORDS[word] if match.lastgroup == "digit" else "@" if match.lastgroup == "at" else ".")
            self.places += [size, size + 1]
            self.sources += [match.start(), match.end()]
            self.ends += [match.start() + len(match[0].rstrip(" -")), -1]
            size, at = size + 1, match.end()
        self.text = "".join([*pieces, plain[at:]])
        self.changed = self.text != source

    def source_span(self, span: Span) -> Span:
        first = bisect_right(self.places, span.start) - 1
        last = bisect_right(self.places, span.end - 1) - 1
        start = self.sources[first] + (span.start - self.places[first] if self.ends[first] < 0 else 0)
        end = self.ends[last] if self.ends[last] >= 0 else self.sources[last] + span.end - self.places[last]
        return Span(start, span.kind, end)


def find_all(text: str) -> tuple[list[Span], list[Span]]:
    """Plain finds, and plain with disguised finds, each sorted."""
    plain = find_plain(text)
    normal = Normalised(text)
    if not normal.changed:
        return plain, plain
    added = [normal.source_span(span) for span in find_plain(normal.text)]
    ends = list(accumulate((span.end for span in plain), max))
    beyond = []
    for span in added:
        before = bisect_right(plain, (span.start, len(KINDS), 0)) - 1
        if before < 0 or ends[before] < span.end:
            beyond.append(span)
    return plain, sorted(plain + beyond)


def mask(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans are one."""
    pieces, at = [], 0
    for span in spans:
        if span.start >= at:
            pieces += [text[at:span.start], f"[{KINDS[span.kind].upper()}]"]
        at = max(at, span.end)
    return "".join([*pieces, text[at:]])


SPAN_TYPE = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _named(spans: list[Span]) -> list[dict]:
    return [{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in spans]


def find_personal_data(docs: DataFrame, text: str = "text", masked: bool = False) -> DataFrame:
    """Rows of (``row``: all columns, ``plain``, ``spans``, ``masked``).

    ``plain`` and ``spans`` hold (kind, start, end); ``masked`` is the text with
    all spans replaced if asked for, else null.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(f"`{text}`").alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("plain", SPAN_TYPE), T.StructField("spans", SPAN_TYPE),
                           T.StructField("masked", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [find_all(t or "") for t in texts]
            clean = [mask(t, spans) if masked and t else t if masked else None
                     for t, (_, spans) in zip(texts, found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([_named(p) for p, _ in found], _ARROW_SPANS),
                 pa.array([_named(s) for _, s in found], _ARROW_SPANS), pa.array(clean, pa.string())],
                ["row", "plain", "spans", "masked"])

    return rows.mapInArrow(run, schema)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with personal data in ``text`` replaced by marks such as ``[EMAIL]``."""
    found = find_personal_data(docs, text, masked=True)
    return found.select(*[F.col("masked").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])


def written_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    configure(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs)
    counts = [count_of("plain", kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("row.doc_id", *counts, F.sha2(written_spans(F.col("plain")), 256).alias("base_sha256"),
                        written_spans(F.col("spans")).alias("spans"))
