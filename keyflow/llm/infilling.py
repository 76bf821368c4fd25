r"""Fill-in-the-middle examples: a text's middle moves to its end, so that a model learns to infill.

A text is a row of units: a run of ASCII letters, or any other single character.
Two cuts between units, drawn from a digest of the seed and the key, part it into
prefix, middle and suffix.  One regular expression with both unit counts as its
quantifiers captures all three in a single match; they are possessive, so the
match never goes back and needs no stack, however long the text.

``form`` says how a text is written:

- ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
- ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
- ``plain``: as it is.  So is every text that is null (taken as empty), empty or
  holds one of the marks, besides the share that the caller leaves whole.

``restored`` gives back the exact text.  Equal keys get equal draws, so repeated
rows give equal examples; a null key counts as an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.columns import free_name
from keyflow.session import configure

UNIT = "[A-Za-z]+|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SPM_PERCENT = 20
RESULTS = ("n_units", "form", "output", "prefix_chars", "middle_chars")


def between(text: Column, start: str, end: str) -> Column:
    """What stands between the first ``start`` and the first ``end``."""
    begin = F.instr(text, start) + len(start)
    return F.substring(text, begin, F.instr(text, end) - begin)


def after(text: Column, mark: str) -> Column:
    return F.substring(text, F.instr(text, mark) + len(mark), F.length(text))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    middle = after(output, MIDDLE)
    return (F.when(form == "psm", F.concat(between(output, PREFIX, SUFFIX), middle, between(output, SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(output, PREFIX, MIDDLE), middle, between(output, SUFFIX, PREFIX)))
            .otherwise(output))


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1,
                   plain_percent: int = PLAIN_PERCENT, spm_percent: int = SPM_PERCENT) -> DataFrame:
    """``docs`` with ``n_units``, ``form``, ``output``, ``prefix_chars`` and ``middle_chars``.

    The two lengths count code points and are null for plain texts.  Columns of
    ``docs`` that have one of these names already are replaced.
    """
    whole, digest, cuts = (free_name(docs, name) for name in ("whole", "digest", "cuts"))
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit("")))

    def draw(group: int) -> Column:
        return F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("long")

    rows = docs.withColumns({whole: F.coalesce(F.col(f"`{text}`"), F.lit("")), digest: F.sha2(named, 256)})
    rows = rows.withColumn("n_units", F.regexp_count(whole, F.lit(UNIT)).cast("long"))
    rows = rows.withColumn(cuts, F.array_sort(F.array(*[draw(i) % (F.col("n_units") + 1) for i in (0, 1)])))
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    rows = rows.withColumn("form", F.when((F.col("n_units") == 0) | marked | (draw(2) % 100 >= 100 - plain_percent), "plain")
                           .when(draw(3) % 100 < spm_percent, "spm").otherwise("psm"))
    first, second = F.col(cuts)[0], F.col(cuts)[1]
    pattern = F.format_string(f"(?s)\\A((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*+)\\z", first, second - first)
    order = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    rows = rows.withColumn("output", F.when(F.col("form") == "plain", F.col(whole)).otherwise(
        F.regexp_replace(whole, pattern, order)))
    output = F.col("output")
    return rows.withColumns({
        "prefix_chars": F.when(F.col("form") == "psm", F.instr(output, SUFFIX) - len(PREFIX) - 1).when(
            F.col("form") == "spm", F.length(between(output, PREFIX, MIDDLE))).cast("long"),
        "middle_chars": F.when(F.col("form") != "plain", F.length(after(output, MIDDLE))).cast("long"),
    }).select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in RESULTS], *RESULTS)


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of the example made from every document, and of the text restored from it."""
    configure(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
