"""Language identification with Kneser-Ney character models.

Each language has an interpolated Kneser-Ney model of character n-grams.  The
models share sorted arrays of n-gram hashes, one per order, with one column of
log-probabilities per language, so one search serves all languages.  A text
takes the language with the lowest cross-entropy per character over its whole
length; equal ones go to the first in alphabetical order.

``rejected`` tells that even the best model fits the text worse than almost
any text of that language set aside in training.  A text that is null or has no
letter is ``und`` with score 0.

The models are fitted on at most ``SAMPLE_DOCS`` labelled documents per
language (about, as they are drawn at random); predictions see texts only.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.session import configure

ORDER = 4
DISCOUNT = 0.75
SAMPLE_DOCS = 1000
CALIBRATION_SHARE = 0.1
KEPT_SHARE = 0.999
BATCH_CHARS = 1_000_000
EDGE = 1  # stands before the first character of a text
BLANK = 32
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    """For each code point 2 if it is a letter, 1 if a mark on one, else 0."""
    return np.fromiter((" ML".find(unicodedata.category(chr(c))[0]) for c in range(0x110000)), np.int8, 0x110000).clip(0)


def clean_characters(texts: Sequence[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case characters of all texts, one blank for each run of others.

    Also the text each belongs to, and each text's count of letters.  Edge marks
    stand before every text.
    """
    mark = chr(EDGE) * (ORDER - 1)
    lowered = [t.lower() for t in texts]
    chars = np.frombuffer((mark + mark.join(lowered)).encode("utf-32-le"), np.uint32) if texts else np.zeros(0, "u4")
    sizes = np.fromiter(map(len, lowered), np.int64, len(lowered)) + ORDER - 1
    owner = np.repeat(np.arange(len(texts)), sizes)
    edge = np.zeros(len(chars), bool)
    starts = np.cumsum(sizes) - sizes
    for k in range(ORDER - 1):
        edge[starts + k] = True
    kind = letters[chars]
    counts = np.bincount(owner[kind == 2], minlength=len(texts))
    chars = np.where(edge, EDGE, np.where(kind > 0, chars, BLANK)).astype(np.uint64)
    blank = chars == BLANK
    keep = np.ones(len(chars), bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    return chars[keep], owner[keep], counts


def gram_hashes(chars: np.ndarray) -> np.ndarray:
    """For each character, the 64-bit hash of it and the ``ORDER - 1`` before it.

    16 bits per character, the last one lowest, so ``shorten`` and ``context`` are shifts.
    """
    hashes = chars & np.uint64(0xFFFF)
    total = hashes.copy()
    for k in range(1, ORDER):
        total[k:] |= hashes[:-k] << np.uint64(16 * k)
    return total


def shorten(grams: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` characters of each n-gram."""
    return grams & np.uint64((1 << 16 * order) - 1)


def context(grams: np.ndarray) -> np.ndarray:
    return grams >> np.uint64(16)


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the sorted ``keys``, and whether each wanted value is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


class KneserNey:
    """One language's model: probabilities of seen n-grams and weights of seen contexts, by order."""

    def __init__(self, grams: np.ndarray, alphabet: int) -> None:
        self.alphabet = alphabet
        keys, counts = np.unique(grams, return_counts=True)
        self.grams, self.contexts = {}, {}
        levels = {ORDER: (keys, counts)}
        for order in range(ORDER - 1, 0, -1):  # how many different characters stand before each n-gram
            levels[order] = np.unique(shorten(levels[order + 1][0], order), return_counts=True)
        for order in range(1, ORDER + 1):
            keys, counts = levels[order]
            contexts, of = np.unique(context(keys), return_inverse=True)
            totals = np.bincount(of, counts)
            weights = DISCOUNT * np.bincount(of) / totals
            self.contexts[order] = (contexts, weights)
            lower = self.probability(shorten(keys, order - 1), order - 1) if order > 1 else 1 / alphabet
            self.grams[order] = (keys, (counts - DISCOUNT) / totals[of] + weights[of] * lower)

    def weight(self, grams: np.ndarray, order: int) -> np.ndarray:
        """What an unseen n-gram keeps of its shorter form's probability."""
        contexts, weights = self.contexts[order]
        place, known = look_up(contexts, context(grams))
        return np.where(known, weights[place], 1.0)

    def probability(self, grams: np.ndarray, order: int) -> np.ndarray:
        if order == 0:
            return np.full(len(grams), 1 / self.alphabet)
        keys, values = self.grams[order]
        place, known = look_up(keys, grams)
        result = values[place]
        missing = np.flatnonzero(~known)
        if len(missing):
            unseen = grams[missing]
            result[missing] = self.weight(unseen, order) * self.probability(shorten(unseen, order - 1), order - 1)
        return result


@dataclass
class LanguageModel:
    """All languages' models on shared sorted hash arrays, and the rejection bounds."""

    languages: list[str]
    letters: np.ndarray
    grams: dict[int, tuple[np.ndarray, np.ndarray]]
    contexts: dict[int, tuple[np.ndarray, np.ndarray]]
    alphabet: int
    bounds: np.ndarray

    @classmethod
    def fit(cls, texts: dict[str, list[str]]) -> LanguageModel:
        letters = letter_table()
        languages = sorted(texts)
        fitted, aside = {}, {}
        for language in languages:
            n = int(len(texts[language]) * CALIBRATION_SHARE)
            aside[language] = texts[language][:n]
            chars, _, _ = clean_characters(texts[language][n:], letters)
            fitted[language] = gram_hashes(chars)[chars != EDGE]
        alphabet = 1 + len(np.unique(shorten(np.concatenate([*fitted.values(), np.zeros(1, np.uint64)]), 1)))
        models = [KneserNey(fitted[language], alphabet) for language in languages]
        grams, contexts = {}, {}
        for order in range(1, ORDER + 1) if models else ():
            keys = np.unique(np.concatenate([m.grams[order][0] for m in models]))
            grams[order] = keys, np.log(np.stack([m.probability(keys, order) for m in models], 1)).astype(np.float32)
            keys = np.unique(np.concatenate([m.contexts[order][0] for m in models]))
            weights = [m.weight(keys << np.uint64(16), order) for m in models]
            contexts[order] = keys, np.log(np.stack(weights, 1)).astype(np.float32)
        model = cls(languages, letters, grams, contexts, alphabet, np.full(len(languages), np.inf))
        for i, language in enumerate(languages):
            entropy, counts = model.entropies(aside[language])
            if (counts > 0).any():
                model.bounds[i] = 1.25 * np.quantile(entropy[counts > 0, i], KEPT_SHARE)
        return model

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """One row per n-gram, one column per language."""
        total = np.zeros((len(grams), len(self.languages)), np.float32)
        rest = np.arange(len(grams))
        for order in range(ORDER, 0, -1):
            keys, values = self.grams[order]
            place, known = look_up(keys, grams)
            total[rest[known]] += values[place[known]]
            rest, grams = rest[~known], grams[~known]
            keys, weights = self.contexts[order]
            place, known = look_up(keys, context(grams))
            total[rest[known]] += weights[place[known]]
            grams = shorten(grams, order - 1)
        total[rest] -= np.log(self.alphabet)
        return total

    def entropies(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character (nats) under each language, and letters, of each text."""
        chars, owner, counts = clean_characters(texts, self.letters)
        scored = chars != EDGE
        grams, owner = gram_hashes(chars)[scored], owner[scored]
        sums = np.zeros((len(texts), len(self.languages)))
        if len(owner):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            sums[owner[first]] = np.add.reduceat(self.log_probabilities(grams), first, axis=0, dtype=np.float64)
        return -sums / np.maximum(np.bincount(owner, minlength=len(texts)), 1)[:, None], counts

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score between 0 and 1, and rejection of each text."""
        if not self.languages or not texts:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        entropy, counts = self.entropies(texts)
        best = entropy.argmin(1)
        lowest = entropy.min(1)
        evidence = np.minimum(counts, 64)[:, None] * (lowest[:, None] - entropy)
        score = np.where(counts > 0, 1 / np.exp(evidence).sum(1), 0.0)
        return ([self.languages[b] if n else UNKNOWN for b, n in zip(best, counts)], score,
                (lowest > self.bounds[best]) & (counts > 0))


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Fit on about ``sample_docs`` random documents of each language; null labels are left out."""
    rows = labelled.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text")).filter(
        "lang IS NOT NULL AND text IS NOT NULL")
    counts = {row.lang: row["count"] for row in rows.groupBy("lang").count().collect()}
    sample = rows.sampleBy("lang", {k: min(1.0, sample_docs / n) for k, n in counts.items()}, seed=11)
    texts: dict[str, list[str]] = {}
    for row in sample.toLocalIterator():
        texts.setdefault(row.lang, []).append(row.text)
    return LanguageModel.fit(texts)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Rows of (``row``: all columns, ``lang_pred``, ``score``, ``rejected``)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(f"`{text}`").alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            begin, chars = 0, 0
            for end, text in enumerate(texts, 1):
                chars += len(text)
                if chars >= BATCH_CHARS or end == len(texts):
                    found = shared.value.predict(texts[begin:end])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(begin, end - begin), *map(pa.array, found)],
                        ["row", "lang_pred", "score", "rejected"])
                    begin, chars = end, 0

    return rows.mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from labels of three quarters of them."""
    configure(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.filter(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "row.doc_id", "row.held_out", "lang_pred", "score", "rejected")
