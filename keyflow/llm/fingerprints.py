"""Document fingerprints that tell which paragraphs differ, in DataFrame expressions only.

A fingerprint is an invertible Bloom lookup table of paragraph digests.  It has
three parts of ``slots`` cells, and each digest is added to one cell of each
part: the cell counts it and takes its exclusive or.  Subtracting two tables
leaves only the digests that differ.  ``peel`` takes them out again, one round
after the other: a cell that holds a single digest gives it away, and removing
it from its other cells may free more.  If some remain tangled, the tables are
built again four times as large, and after that once more; should all fail, the
paragraphs are compared directly.

A digest checks itself: its last 24 bits are a hash of the others.  A paragraph
is a line, and longer lines count in pieces of ``PIECE`` characters.  A null
text counts as empty.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.columns import let
from keyflow.session import configure

PIECE = 300
ROUNDS = 12
RETRIES = 2
LARGEST = 2**63 - 1  # of all keys


def checked(value: Column) -> Column:
    """A 64-bit digest whose last 24 bits are a hash of the first 40."""
    first = F.shiftleft(F.shiftright(value, 24), 24)
    return first.bitwiseOR(F.xxhash64(first).bitwiseAND(F.lit(0xFFFFFF)))


def digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs."""
    pieces = F.regexp_extract_all(text, F.lit(rf"[^\n]{{1,{PIECE}}}"), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda p: checked(F.xxhash64(p))))


def slots_for(count: Column) -> Column:
    """Slots of each part: the next power of two, so two full tables differ by at most 2/3 of the cells."""
    power = F.ceil(F.log2(F.greatest(count, F.lit(4)).cast("double")))
    return F.pow(F.lit(2.0), power).cast("int")


def _placed(values: Column, slots: Column) -> Column:
    """Digests with the number of their cell in each part."""
    def cell(value: Column, part: int) -> Column:
        return F.shiftright(value, 24 + 13 * part).bitwiseAND(slots - 1).cast("int") + part * slots

    return F.transform(values, lambda v: F.struct(v.alias("digest"), *[cell(v, p).alias(f"in{p}") for p in range(3)]))


def _lies_in(placed: Column, index: Column) -> Column:
    return (placed["in0"] == index) | (placed["in1"] == index) | (placed["in2"] == index)


def table(values: Column, slots: Column) -> Column:
    """Cells of (count, digests) for an array of distinct digests."""
    empty = F.struct(F.lit(0).alias("count"), F.lit(0).cast("long").alias("mixed"))

    def cells(placed: Column, part: int) -> Column:
        return F.transform(F.sequence(part * slots, (part + 1) * slots - 1), lambda i: F.aggregate(
            F.filter(placed, lambda p: p[f"in{part}"] == i), empty,
            lambda cell, p: F.struct((cell["count"] + 1).alias("count"),
                                     cell["mixed"].bitwiseXOR(p["digest"]).alias("mixed"))))

    return let(_placed(values, slots), lambda placed: F.flatten(F.array(*[cells(placed, part) for part in range(3)])))


def subtract(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: F.struct(
        (a["count"] - b["count"]).alias("count"), a["mixed"].bitwiseXOR(b["mixed"]).alias("mixed")))


def peel(cells: Column, slots: Column) -> Column:
    """How many digests only the left and only the right table has, or null if some can't be told."""
    def step(state: Column, _) -> Column:
        pure = F.array_distinct(F.filter(state["cells"], lambda c: (F.abs(c["count"]) == 1)
                                         & (c["mixed"] == checked(c["mixed"]))))
        return let(pure, lambda found: F.when(F.size(found) == 0, state).otherwise(remove(state, found)))

    def remove(state: Column, found: Column) -> Column:
        placed = F.zip_with(found, _placed(F.transform(found, lambda c: c["mixed"]), slots), lambda c, p: F.struct(
            c["count"].alias("sign"), p["digest"].alias("digest"), *[p[f"in{k}"].alias(f"in{k}") for k in range(3)]))
        rest = let(placed, lambda gone: F.transform(state["cells"], lambda cell, i: F.aggregate(
            F.filter(gone, lambda g: _lies_in(g, i)), cell,
            lambda c, g: F.struct((c["count"] - g["sign"]).alias("count"),
                                  c["mixed"].bitwiseXOR(g["digest"]).alias("mixed")))))
        return F.struct(rest.alias("cells"),
                        (state["left"] + F.size(F.filter(found, lambda c: c["count"] == 1))).alias("left"),
                        (state["right"] + F.size(F.filter(found, lambda c: c["count"] == -1))).alias("right"))

    start = F.struct(cells.alias("cells"), F.lit(0).alias("left"), F.lit(0).alias("right"))
    end = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)
    return let(end, lambda s: F.when(
        F.forall(s["cells"], lambda c: (c["count"] == 0) & (c["mixed"] == 0)),
        F.struct(s["left"].alias("left"), s["right"].alias("right"))))


def differing(left: Column, right: Column, left_table: Column, right_table: Column) -> Column:
    """Counts of digests only in ``left`` and only in ``right``, recovered from their tables.

    The tables given are used where their sizes agree; otherwise, and on failure, larger ones are built.
    """
    slots = slots_for(F.greatest(F.size(left), F.size(right)))
    attempts = [F.when(F.size(left_table) == F.size(right_table),
                       peel(subtract(left_table, right_table), (F.size(left_table) / 3).cast("int")))]
    for retry in range(RETRIES + 1):
        size = slots * 4**retry
        attempts.append(let(size.cast("int"), lambda s: peel(subtract(table(left, s), table(right, s)), s)))
    directly = F.struct(F.size(F.array_except(left, right)).alias("left"),
                        F.size(F.array_except(right, left)).alias("right"))
    return F.coalesce(*attempts, directly)


def likeness(left: Column, right: Column, left_table: Column, right_table: Column) -> Column:
    """Shared paragraphs over all paragraphs of both texts; 1 if neither has any."""
    def share(found: Column) -> Column:
        common = F.size(left) - found["left"]
        every = F.size(left) + found["right"]
        return F.when(every == 0, 1.0).otherwise(common / every)

    return F.when(left == right, 1.0).otherwise(let(differing(left, right, left_table, right_table), share))


def written_table(cells: Column) -> Column:
    return F.array_join(F.transform(cells, lambda c: F.when(c["count"] == 0, "").otherwise(
        F.concat_ws(":", c["count"], F.hex(c["mixed"])))), ",")


def key_ranges(docs: DataFrame) -> DataFrame:
    """(``block``, ``borrowed``, ``low``, ``high``): keys that a block owns, and the key after its last, which it borrows.

    A block owns the keys from its first to just before the next block's.  The last
    one borrows the first key of all.
    """
    spark = docs.sparkSession
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    firsts = sorted(row.first for row in docs.select("doc").dropna().repartitionByRange(blocks, "doc").groupBy(
        F.spark_partition_id()).agg(F.min("doc").alias("first")).collect())
    ranges = []
    for block, (low, after) in enumerate(zip(firsts, firsts[1:] + firsts[:1])):
        last = block == len(firsts) - 1
        ranges += [(block, 0, low, LARGEST if last else after - 1), (block, 1, after, after)]
    return spark.createDataFrame(ranges, "block int, borrowed int, low long, high long")


def with_next_text(docs: DataFrame) -> DataFrame:
    """(``doc``, ``text``, ``next``): every text and that of the next larger key; the first follows the last.

    Keys are cut into blocks, each of which also gets the first document of the
    following block, so one shuffle by block brings every document its successor.
    The ranges of keys are a small table to join with: as an expression, they would
    outgrow what Spark can compile once there are many.
    """
    key = F.coalesce("doc", F.lit(LARGEST))
    spread = docs.join(F.broadcast(key_ranges(docs)), key.between(F.col("low"), F.col("high")))
    order = Window.partitionBy("block").orderBy("borrowed", "doc", "text")
    return spread.withColumn("next", F.lead("text").over(order)).filter("borrowed = 0").select("doc", "text", "next")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edit of it, and compare it with the edit and the next document.

    The edit replaces the second half by the beginning of the next document.
    """
    configure(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        F.col("doc_id").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    chars = F.length("text")
    half = F.floor(chars / 2).cast("int")
    texts = with_next_text(docs).select("doc", "text", F.coalesce("next", "text").alias("next")).select(
        "doc", "text", "next", chars.cast("long").alias("n_chars"),
        F.concat(F.substring("text", F.lit(1), chars - half), F.substring("next", F.lit(1), half)).alias("edited"))
    keys = texts.select("doc", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        *[digests(F.col(name)).alias(name) for name in ("text", "edited", "next")])
    tables = keys.select("*", *[table(F.col(name), slots_for(F.size(name))).alias(f"{name}_table")
                                for name in ("text", "edited", "next")])
    return tables.select(
        F.col("doc").alias("doc_id"), "n_chars", "edited_sha256",
        written_table(F.col("text_table")).alias("fingerprint"),
        written_table(F.col("edited_table")).alias("edited_fingerprint"),
        *[likeness(F.col("text"), F.col(other), F.col("text_table"), F.col(f"{other}_table")).alias(f"near_{other}")
          for other in ("edited", "next")])
