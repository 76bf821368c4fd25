"""Toxicity scores from boosted trees over a few dense features.

1. A lexicon is learned from labelled texts: words, and beginnings of words for
   inflected forms, that toxic texts hold far more often than others.  ``strong``
   entries are hardly ever seen elsewhere, ``weak`` ones less often.
2. Features of a text: how many and how dense its lexicon words are, how many of
   them stand near a word for "you", and its rates of capitals, exclamation marks,
   other punctuation and disguised words (``1d10t``, ``st.upid``), which are read as
   the words that they stand for.
3. Gradient-boosted trees learn the labels from these features.  An isotonic
   regression, fitted on texts that the trees have not seen, turns their output
   into the share of toxic texts among those with such an output.

The model is fitted on at most about ``FIT_TEXTS`` labelled texts, drawn by a hash
of their keys; scores see whole texts only.  Each part of that sample gets its
features from a lexicon learned on the other parts, so the trees see lexicon hits
as they will be on new texts.  A null text counts as an empty one.  Without
labels of both kinds, every score is the share of toxic labels (0 without labels).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.llm.columns import written
from keyflow.session import configure

FIT_TEXTS = 20_000
PARTS = 5
LEXICON_SIZE = 2000
LEAST_TEXTS = 4  # toxic texts that hold a lexicon entry
STRONG_RATIO, WEAK_RATIO = 20, 4  # how much more frequent entries are in toxic texts
TOXIC_FROM = 0.7
NEAR = 5  # words
PIECE = 1_000_000  # characters read at once
REMEMBERED = 500_000

STRONG, WEAK, YOU, DISGUISED = 1, 2, 4, 8

# Words for "you" and "your" in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti tuyo usted ustedes vosotros".split())
# Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})

WORD = re.compile(r"[@$]?[^\W_](?:[\w@$!*.\-]*[^\W_])?")
NOT_LETTERS = re.compile(r"[\W\d_]+")


def plain_forms(word: str) -> tuple[list[str], bool]:
    """The words that a lower-case token may stand for, and whether it looks disguised."""
    if word.isalpha():
        return [word], False
    parts = [p for p in NOT_LETTERS.split(word) if p]
    if not parts or all(len(p) > 2 for p in parts):
        return parts, False
    return [*parts, NOT_LETTERS.sub("", word.translate(DISGUISES))], True


def entries(word: str) -> list[str]:
    """What the lexicon may hold of a word: all of it (marked by a blank), or its first 4 to 8 letters."""
    return [f"{word} ", *(word[:n] for n in range(4, min(len(word), 8) + 1))]


def pieces(text: str) -> Iterator[str]:
    """The text in parts of bounded length that end between words."""
    begin = 0
    while len(text) - begin > PIECE:
        blank = text.rfind(" ", begin + 1, begin + PIECE)
        end = blank if blank > 0 else begin + PIECE
        yield text[begin:end]
        begin = end
    yield text[begin:]


class Lexicon(dict):
    """What each lower-case token is: a sum of ``STRONG``, ``WEAK``, ``YOU`` and ``DISGUISED``.

    Tokens are looked into when they are first met, and remembered up to a bound.
    """

    def __init__(self, strong: frozenset[str], weak: frozenset[str]) -> None:
        super().__init__()
        self.strong, self.weak = strong, weak

    def __reduce__(self) -> tuple:
        return Lexicon, (self.strong, self.weak)

    def __missing__(self, token: str) -> int:
        forms, disguised = plain_forms(token)
        held = {entry for form in forms for entry in entries(form)}
        mark = (STRONG * (not held.isdisjoint(self.strong)) | WEAK * (not held.isdisjoint(self.weak))
                | YOU * (not SECOND_PERSON.isdisjoint(forms)) | DISGUISED * disguised)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(token) < 64:
            self[token] = mark
        return mark

    def features(self, text: str) -> list[float]:
        marks, signs = [], np.zeros(256, np.int64)
        for piece in pieces(text):
            marks.append(np.array([self[word] for word in WORD.findall(piece.lower())], np.uint8))
            signs += np.bincount(np.frombuffer(piece.encode(), np.uint8), minlength=256)
        marks = np.concatenate(marks)
        words, chars = max(len(marks), 1), max(len(text), 1)
        strong, weak, disguised = (np.flatnonzero(marks & kind) for kind in (STRONG, WEAK, DISGUISED))
        you = np.concatenate([[0], np.cumsum((marks & YOU) > 0)])
        near = you[np.minimum(strong + NEAR + 1, len(marks))] > you[np.maximum(strong - NEAR, 0)]
        return [len(strong), len(strong) / words, len(weak), len(weak) / words, np.count_nonzero(near),
                signs[65:91].sum() / chars, signs[33] / chars, (signs[34:48].sum() + signs[58:65].sum()) / chars,
                len(disguised) / words, len(marks)]


@dataclass
class ToxicityModel:
    """Lexicon, trees and calibration; without trees, ``share`` is every text's score."""

    lexicon: Lexicon
    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def entry_counts(labelled: DataFrame) -> DataFrame:
    """(``entry``, ``toxic`` and ``clean``: its number of texts in each part) from (``text``, ``toxic``, ``part``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text, toxic, part in zip(*(column.to_pylist() for column in batch.columns)):
                words = {form for token in set(WORD.findall(text.lower())) for form in plain_forms(token)[0]}
                counts.update((entry, part, toxic) for entry in {e for word in words for e in entries(word)})
            found, parts, toxic = zip(*counts) if counts else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.string()), pa.array(parts, pa.int32()), pa.array(toxic, pa.int32()),
                 pa.array(counts.values(), pa.int64())], ["entry", "part", "toxic", "texts"])

    counts = labelled.select("text", "toxic", "part").mapInArrow(run, "entry string, part int, toxic int, texts long")
    return counts.groupBy("entry").agg(*[
        F.array(*[F.sum(F.when((F.col("part") == part) & (F.col("toxic") == toxic), F.col("texts")).otherwise(0))
                  for part in range(PARTS)]).alias(name) for toxic, name in ((1, "toxic"), (0, "clean"))])


def learn_lexicons(labelled: DataFrame, toxic: np.ndarray, clean: np.ndarray) -> list[Lexicon]:
    """One lexicon for each part, learned on the others, and one learned on all.

    ``toxic`` and ``clean`` hold the number of texts in each part.
    """
    in_toxic, in_clean = (F.aggregate(name, F.lit(0).cast("long"), lambda a, b: a + b) for name in ("toxic", "clean"))
    ratio = (in_toxic / float(toxic.sum())) / ((in_clean + 1) / float(clean.sum()))
    best = entry_counts(labelled).filter((in_toxic >= LEAST_TEXTS) & (ratio >= WEAK_RATIO)).orderBy(
        (in_toxic * F.log(ratio)).desc(), "entry").limit(LEXICON_SIZE).collect()
    names = np.array([row.entry for row in best], object)
    counts = [np.array([row[name] for row in best], float).reshape(-1, PARTS) for name in ("toxic", "clean")]
    lexicons = []
    for used in [*(1 - np.eye(PARTS)), np.ones(PARTS)]:
        held, elsewhere = (part @ used for part in counts)
        ratio = (held / max(toxic @ used, 1)) / ((elsewhere + 1) / max(clean @ used, 1))
        strong = (ratio >= STRONG_RATIO) & (held >= LEAST_TEXTS)
        weak = (ratio >= WEAK_RATIO) & (held >= LEAST_TEXTS) & ~strong
        lexicons.append(Lexicon(frozenset(names[strong]), frozenset(names[weak])))
    return lexicons


def with_features(docs: DataFrame, text: str, lexicons: list[Lexicon], part: str | None = None) -> DataFrame:
    """(``row``: all columns, ``features``), by the lexicon of each row's part or by the only one."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicons)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{text}`").alias("text"),
                       (F.col(f"`{part}`") if part else F.lit(0)).alias("part"))
    schema = T.StructType([rows.schema["row"], T.StructField("features", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value[part].features(text or "")
                     for text, part in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))],
                                             ["row", "features"])

    return rows.mapInArrow(run, schema).withColumn("features", array_to_vector("features"))


def fit_toxicity(labelled: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
                 fit_texts: int = FIT_TEXTS) -> ToxicityModel:
    """Fit on about ``fit_texts`` rows with a label of 0 or 1; other rows are left out."""
    rows = labelled.select(F.xxhash64(F.col(f"`{key}`")).alias("draw"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
                           F.col(f"`{toxic}`").cast("int").alias("toxic")).filter("toxic IN (0, 1)")
    share = min(1.0, fit_texts / max(rows.count(), 1))
    sample = written(rows.filter(F.pmod("draw", F.lit(1_000_000)) < share * 1_000_000).withColumn(
        "part", F.pmod(F.shiftright("draw", 32), F.lit(PARTS)).cast("int")), "labelled")
    toxic_texts, clean_texts = np.zeros((2, PARTS))
    for row in sample.groupBy("part", "toxic").count().collect():
        (toxic_texts if row.toxic else clean_texts)[row.part] = row["count"]
    toxic_share = float(toxic_texts.sum() / max(toxic_texts.sum() + clean_texts.sum(), 1))
    # The last part is set aside for the calibration.
    if 0 in (toxic_texts[:-1].sum(), clean_texts[:-1].sum(), toxic_texts[-1] + clean_texts[-1]):
        return ToxicityModel(Lexicon(frozenset(), frozenset()), toxic_share)

    *others, lexicon = learn_lexicons(sample, toxic_texts, clean_texts)
    seen = written(with_features(sample, "text", others, "part").select(
        "row.part", F.col("row.toxic").cast("double").alias("label"), vector_to_array("features").alias("features")),
        "features").withColumn("features", array_to_vector("features"))
    aside = F.col("part") == PARTS - 1
    trees = GBTClassifier(maxIter=30, maxDepth=3, stepSize=0.2, minInstancesPerNode=5, seed=7).fit(seen.filter(~aside))
    calibration = IsotonicRegression(featuresCol="output").fit(tree_output(seen.filter(aside), trees))
    return ToxicityModel(lexicon, toxic_share, trees, calibration)


def tree_output(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(rows).withColumn("output", vector_to_array("probability")[1]).drop(
        "rawPrediction", "probability", "prediction")


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Rows of (``row``: all columns, ``score``).

    A hundredth of the score is the trees' own output, which keeps an order
    among the texts that the calibration puts on one step.
    """
    if model.trees is None:
        return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                           F.lit(model.share).alias("score"))
    found = model.calibration.transform(tree_output(with_features(docs, text, [model.lexicon]), model.trees))
    return found.select("row", (0.99 * F.col("prediction") + 0.01 * F.col("output")).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    configure(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(docs.join(labels.filter(~held_out), "doc_id"))
    return score_toxicity(docs.withColumn("held_out", held_out), model).select(
        "row.doc_id", "row.held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
