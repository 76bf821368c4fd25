"""Capped allocation: feed each parcel whole to a member of its zoo within a cap.

``allocate`` fuses four steps into one ordered fold per zoo: the member table
(caps upserted by (zoo, animal)), the lookup of the zoo's members as of each
parcel, the starting fill from a seed, and the capped running sum.  Member
changes, seed rows and parcels are tagged and unioned, hash-partitioned once
by zoo and sorted by (zoo, seq, kind); each task then walks its sorted rows
with state for one zoo at a time.  The parcels are shuffled once, and a zoo's
rows stream through the fold rather than being collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions import folds

DECISION_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("food_id", T.LongType()),
    T.StructField("zoo_id", T.LongType()),
    T.StructField("calories", T.LongType()),
    T.StructField("animal_id", T.LongType()),
    T.StructField("fill", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("offered_id", T.LongType()),
    T.StructField("prior_rejections", T.LongType()),
])
DECISION_COLUMNS = ["seq", "food_id", "zoo_id", "calories", "animal_id", "fill", "status"]

STRATEGIES = ("first", "first_fit")
_LONG_MIN = -(2 ** 63)


def _fold_input(members: DataFrame, parcels: DataFrame, seed: DataFrame | None,
                order: Sequence[str]) -> DataFrame:
    null_long = F.lit(None).cast("long")

    def part(df: DataFrame) -> Column:
        return (F.col("part") if "part" in df.columns else F.lit(None)).cast("int").alias("part")

    def ts(df: DataFrame) -> Column:
        return (F.col("ts") if "ts" in df.columns else F.lit(None)).cast("timestamp").alias("ts")

    extra = [c for c in order if c not in ("seq", "kind", "part", "ts")]
    member_rows = members.select(
        F.col("zoo_id"), F.col("seq"), part(members), ts(members), *extra, F.lit(folds.KIND_MEMBER).alias("kind"),
        F.col("animal_id"), F.col("max_calories").alias("cap"), null_long.alias("fill"),
        null_long.alias("food_id"), null_long.alias("calories"))
    parcel_rows = parcels.select(
        F.col("zoo_id"), F.col("seq"), part(parcels), ts(parcels), *extra, F.lit(folds.KIND_PARCEL).alias("kind"),
        null_long.alias("animal_id"), null_long.alias("cap"), null_long.alias("fill"),
        F.col("food_id"), F.col("calories"))
    rows = member_rows.unionByName(parcel_rows)
    if seed is not None:
        seed_rows = seed.select(
            F.col("zoo_id"), F.lit(_LONG_MIN).cast("long").alias("seq"), F.lit(None).cast("int").alias("part"),
            F.lit(None).cast("timestamp").alias("ts"),
            *[F.lit(None).cast(member_rows.schema[c].dataType).alias(c) for c in extra],
            F.lit(folds.KIND_SEED).alias("kind"), F.col("animal_id"), null_long.alias("cap"),
            F.col("fill"), null_long.alias("food_id"), null_long.alias("calories"))
        rows = rows.unionByName(seed_rows)
    return rows


def allocate(
    members: DataFrame,
    parcels: DataFrame,
    seed: DataFrame | None = None,
    strategy: str = "first",
    order: Sequence[str] = ("seq", "kind"),
    member_order: str = "id",
) -> DataFrame:
    """One decision per parcel.

    ``members``: member upserts with zoo_id, animal_id, seq and max_calories
    (non-null values only; each sets the cap of (zoo_id, animal_id) and a key
    is never removed).  ``parcels``: valid parcels with seq, food_id, zoo_id
    and calories.  ``seed``: optional starting fills with zoo_id, animal_id
    and fill.  Rows repeating an earlier seq of their input count once, and a
    member change applies before a parcel with the same seq.  ``order`` names
    the columns giving the arrival order, where ``kind`` (member changes
    before parcels) may sit anywhere; an optional ``part`` column identifies
    a record together with ``seq`` and passes through to the decisions.

    With ``strategy="first"`` a parcel is offered to the zoo's first key
    only; with ``"first_fit"`` to each key in order until one has room.  Keys
    are ordered by id, or with ``member_order="encoded"`` by the bytes of the
    id's zigzag varint, the order a byte-ordered key store iterates in.
    A parcel is accepted when the key's fill plus its calories is at most the
    key's latest cap; the fill then grows.  Output columns: seq, food_id,
    zoo_id, calories, animal_id (-1 unless accepted), fill (the new fill if
    accepted, else 0) and status (accepted, over_capacity or no_member), with
    the parcel's ``ts`` when the parcels carry one.  Two more columns describe the offer under ``"first"``: ``offered_id``,
    the member the parcel was offered to, and ``prior_rejections``, how many
    earlier parcels that member refused; both are null under ``"first_fit"``.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}")
    if member_order not in ("id", "encoded"):
        raise ValueError("member_order must be id or encoded")
    kernels = {("first", "id"): folds.allocate_first, ("first_fit", "id"): folds.allocate_first_fit,
               ("first", "encoded"): folds.allocate_first_encoded,
               ("first_fit", "encoded"): folds.allocate_first_fit_encoded}
    kernel = kernels[(strategy, member_order)]
    rows = _fold_input(members, parcels, seed, order)
    seeds_first = F.col("kind") != F.lit(folds.KIND_SEED)
    ordered = (rows.repartition(F.col("zoo_id"))
               .sortWithinPartitions(F.col("zoo_id"), seeds_first, *[F.col(c) for c in order]))
    return ordered.mapInArrow(kernel, DECISION_SCHEMA)


def capped_running_sum(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    amount: Column | str,
    capacity: Column | str | int,
    start: Column | str | None = None,
) -> DataFrame:
    """Per key, in order, accept a row only if the running total stays within capacity.

    ``capacity`` may differ per row (the cap in force) and ``start`` gives the
    key's starting total.  A rejected row leaves the total unchanged, so this
    is not a windowed sum: with capacity 5 and amounts 3, 3, 2 the second row
    is rejected and the third accepted.  Adds ``accepted`` and ``fill`` (the
    total after the row).
    """
    as_col = (lambda c: F.col(c) if isinstance(c, str) else
              (F.lit(c) if isinstance(c, int) else c))
    key_col = F.col(key[0]) if len(key) == 1 else F.struct(*[F.col(k) for k in key])
    # The columns of the fold are added after the sort, which then holds the caller's rows only.
    ordered = df.repartition(*[F.col(k) for k in key]).sortWithinPartitions(*key, *order)
    prepared = ordered.select(
        "*", key_col.alias("_key"), as_col(amount).cast("long").alias("_amount"),
        as_col(capacity).cast("long").alias("_capacity"),
        (as_col(start).cast("long") if start is not None else F.lit(None).cast("long")).alias("_start"))
    out_schema = T.StructType(prepared.schema.fields + [
        T.StructField("accepted", T.BooleanType()), T.StructField("fill", T.LongType())])
    result = prepared.mapInArrow(folds.capped_sum_batches, out_schema)
    return result.drop("_key", "_amount", "_capacity", "_start")
