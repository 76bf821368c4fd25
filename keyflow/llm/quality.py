"""Quality rules as a short-circuit cascade, in DataFrame expressions only.

``measure`` computes the text statistics that every row needs.  The rules then
run as one ``CASE``: a document leaves at the first rule that rejects it, so
later rules are not evaluated for it.  ``order_rules`` times each rule and
counts its rejections on a sample, and puts the rules with most rejections per
second first.  The order changes the time taken and the rule named as the
reason, never the verdict.

Texts are measured whole.  A null or empty text has no words and is rejected
as too short.  Repeated rows are judged alike, each on its own.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.columns import let

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A rule rejects a document when its SQL condition is true.

    The condition may use ``text``, ``words`` (array) and the columns of ``measure``.
    """

    name: str
    rejects: str


BASE_RULES = (
    Rule("too_short", "n_words < 10"),
    Rule("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
)

RULES = (
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("duplicate_lines", "n_dup_lines >= 3 AND 10 * n_dup_lines > 3 * n_lines"),
    Rule("exclamations", "3 * length(regexp_replace(text, '[^!]+', '')) > n_words"),
    Rule("capitals", r"2 * length(regexp_replace(text, '\\P{Lu}+', '')) > word_chars"),
    Rule("stutter", "10 * size(filter(words, (w, i) -> i > 0 AND w = get(words, i - 1))) > 3 * n_words"),
    Rule("long_words", "word_chars > 20 * n_words"),
)


def repeated_words(words: Column) -> Column:
    """Words inside a ``WINDOW``-word window that occurs at least twice in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def window_keys(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    def covered(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        repeated = let(placed, lambda s: F.filter(
            s, lambda x, i: x["key"].eqNullSafe(F.get(s, i - 1)["key"])
            | x["key"].eqNullSafe(F.get(s, i + 1)["key"])))
        starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
        return let(starts, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(WINDOW), F.get(p, i + 1) - at)),
            F.lit(0), lambda total, n: total + n))

    def count(keys: Column) -> Column:
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(covered(keys))

    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(let(hashes, window_keys), count))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``text``, its ``words`` and the statistics the rules use, next to all columns in ``row``."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    split = whole.withColumns({
        "words": F.array_remove(F.split("text", SPACES, -1), ""),
        "lines": F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    })
    return split.select(
        "row", "text", "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )


def order_rules(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES,
                sample_rows: int = 2000) -> list[Rule]:
    """The rules by rejections per second, highest first, as seen on about ``sample_rows`` documents."""
    total = docs.count()
    if total == 0:
        return list(rules)
    texts = docs.select(F.col(f"`{text}`").alias("text"))
    sample = measure(texts.sample(fraction=min(1.0, sample_rows / total), seed=7)).drop("row").persist()

    def run(condition: Column) -> tuple[float, int]:
        start = time.perf_counter()
        hits = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - start, hits

    try:
        run(F.lit(True))
        idle, _ = run(F.lit(True))
        gain = {}
        for rule in rules:
            seconds, hits = run(F.expr(rule.rejects))
            gain[rule.name] = hits / max(seconds - idle, 0.001)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -gain[rule.name])


def first_rejection(rules: Sequence[Rule]) -> Column:
    """Name of the first rule that rejects the row, or null; later rules are not evaluated."""
    verdict = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        verdict = verdict.when(F.coalesce(F.expr(rule.rejects), F.lit(False)), F.lit(rule.name))
    return verdict


def judge(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES,
          sample_rows: int = 2000) -> DataFrame:
    """Every document with its statistics, ``base_failed`` and ``rejected_by`` (null if kept)."""
    base = " OR ".join(f"({rule.rejects})" for rule in BASE_RULES)
    ordered = [*BASE_RULES, *order_rules(docs, text, rules, sample_rows)]
    return measure(docs, text).withColumns({"base_failed": F.expr(base), "rejected_by": first_rejection(ordered)})


def keep_good(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents no rule rejects, with the columns they came with."""
    # A filter would be pushed below the measures and compute them once for each use;
    # a generator keeps them as columns and gives one row or none.
    kept = F.explode(F.when(F.col("rejected_by").isNull(), F.array("row")))
    return judge(docs, text, rules).select(kept.alias("row")).select("row.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", F.col("rejected_by").isNull().alias("kept"))
