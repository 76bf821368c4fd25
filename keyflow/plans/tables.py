"""Tables and changelog views built from the animals topic, and record readers.

All are plain DataFrame plans: last-write-wins tables are ``max_by``
aggregates (combined map-side), and views that compare a change with the
animal's current value use ``lag`` over the animal's changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.operators import changelog as cl
from keyflow.operators.lookup import asof_join, first_key_intervals, key_versions, sets_at_points
from keyflow.plans import inputs
from keyflow.plans.feeding import seed_from_status_log
from keyflow.plans.membership import deltas, kept_with_current, valid_animal_changes
from keyflow.session import output_dir
from keyflow.sources.sinks import write_records
from keyflow.sources.tables import read_records

ANIMAL_FIELDS = ["zoo_id", "max_calories"]


def current_animals_of(flat: DataFrame) -> DataFrame:
    """Last valid change per animal by seq; a final tombstone removes the animal."""
    valid = flat.filter(~F.col("id_mismatch"))
    return cl.latest_by_key(valid, ["animal_id"], "seq", ANIMAL_FIELDS, deleted="deleted")


def current_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current animal table, written keyed by animal_id and returned read back."""
    path = output_dir(spark, "current-animals")
    write_records(current_animals_of(inputs.animal_changes(spark, data_dir)), path)
    return spark.read.parquet(path)


def member_table(flat: DataFrame) -> DataFrame:
    """Feeder's (zoo, animal) table: latest cap per key upserted; keys are never removed."""
    return cl.latest_by_key(inputs.member_upserts(flat), ["zoo_id", "animal_id"], "seq", ["max_calories"])


def animal_table_by_zoo(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_table(inputs.animal_changes(spark, data_dir))


def drop_unchanged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = kept_with_current(valid_animal_changes(spark, data_dir))
    return kept.select("seq", "animal_id", "deleted",
                       F.when(~F.col("deleted"), F.col("zoo_id")).alias("zoo_id"),
                       F.when(~F.col("deleted"), F.col("max_calories")).alias("max_calories"))


def zoo_membership_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deltas(kept_with_current(valid_animal_changes(spark, data_dir)))
    return d.select("seq", "step", "op", "zoo_id", "animal_id", "max_calories")


def animal_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = kept_with_current(valid_animal_changes(spark, data_dir))
    iv = cl.version_intervals(kept)
    return iv.select("animal_id", F.col("seq").alias("valid_from_seq"),
                     F.col("valid_to").alias("valid_to_seq"), "deleted",
                     F.when(~F.col("deleted"), F.col("zoo_id")).alias("zoo_id"),
                     F.when(~F.col("deleted"), F.col("max_calories")).alias("max_calories"))


def upsert_animal_table(spark: SparkSession, data_dir: str,
                        cutoff: int = 177361920000000000) -> DataFrame:
    """Build the animal table at ``cutoff``, write it, then merge the later changes into it."""
    out = output_dir(spark, "animal-table")
    flat = inputs.animal_changes(spark, data_dir)
    write_records(current_animals_of(flat.filter(F.col("seq") < cutoff)), f"{out}/as_of_cutoff")
    table = spark.read.parquet(f"{out}/as_of_cutoff")
    batch = flat.filter((F.col("seq") >= cutoff) & ~F.col("id_mismatch"))
    write_records(cl.merge_latest(table, batch, ["animal_id"], "seq", ANIMAL_FIELDS), f"{out}/merged")
    return spark.read.parquet(f"{out}/merged")


def read_animal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened changelog, one row per distinct seq; mismatched rows also go to quarantine."""
    flat = cl.distinct_arrivals(inputs.animal_changes(spark, data_dir), ["seq"])
    out = flat.select("seq", "ts", "animal_id", "deleted", "zoo_id", "max_calories", "id_mismatch")
    path = output_dir(spark, "animal-quarantine")
    write_records(flat.filter(F.col("id_mismatch")), path)
    return out


def read_parcel_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid parcels, one row per distinct seq; invalid rows go to quarantine with a reason."""
    parcels = inputs.food_parcels(spark, data_dir)
    path = output_dir(spark, "parcel-quarantine")
    write_records(cl.distinct_arrivals(inputs.parcel_quarantine(parcels), ["seq"]), path)
    return cl.distinct_arrivals(inputs.valid_parcels(parcels), ["seq"])


def changelog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = inputs.animal_changes(spark, data_dir)
    once = cl.distinct_arrivals(flat, ["seq"], cluster=["animal_id"])
    totals = flat.agg(F.count("*").alias("total_rows"), F.count_distinct("seq").alias("distinct_seq"))
    per_row = once.agg(
        F.count("*").alias("changes"),
        F.count(F.when(F.col("deleted"), 1)).alias("tombstones"),
        F.count(F.when(F.col("id_mismatch"), 1)).alias("id_mismatches"))
    walked = cl.with_current(once.filter(~F.col("id_mismatch")))
    per_walk = walked.agg(
        F.count(F.when(F.col("deleted") & F.col("prev_deleted"), 1)).alias("absent_tombstones"),
        F.count(F.when(~F.col("deleted") & F.col("noop"), 1)).alias("unchanged"),
        F.count(F.when(~F.col("deleted") & ~F.col("prev_deleted")
                       & (F.col("zoo_id") != F.col("prev_zoo_id")), 1)).alias("moves"),
        F.count(F.when(~F.col("deleted") & (F.col("max_calories") == 0), 1)).alias("zero_caps"))
    j = totals.crossJoin(per_row).crossJoin(per_walk)
    return j.select("total_rows", (F.col("total_rows") - F.col("distinct_seq")).alias("redelivered"),
                    "changes", "tombstones", "id_mismatches", "absent_tombstones", "unchanged",
                    "moves", "zero_caps")


def animal_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    walked = cl.with_current(valid_animal_changes(spark, data_dir))
    moved = walked.filter(~F.col("deleted") & ~F.col("prev_deleted") & (F.col("zoo_id") != F.col("prev_zoo_id")))
    return moved.select("seq", "animal_id", F.col("prev_zoo_id").alias("from_zoo_id"),
                        F.col("zoo_id").alias("to_zoo_id"), "max_calories")


def absent_key_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    walked = cl.with_current(valid_animal_changes(spark, data_dir))
    w = Window.partitionBy("animal_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    inserted = F.coalesce(F.max(F.when(~F.col("deleted"), F.lit(True))).over(w), F.lit(False))
    walked = walked.withColumn("ever_inserted", inserted)
    return walked.filter(F.col("deleted") & F.col("prev_deleted")).select("seq", "animal_id", "ever_inserted")


def mismatched_key_records(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = inputs.animal_changes(spark, data_dir).filter(F.col("id_mismatch"))
    return cl.distinct_arrivals(flat, ["seq"]).select(
        "seq", "ts", "animal_id", "value_animal_id", "zoo_id", "max_calories")


def redelivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for name in ("animal_changes", "food_parcels", "status_log"):
        counts = read_records(spark, data_dir, name).groupBy("seq").agg(F.count("*").alias("copies"))
        parts.append(counts.filter(F.col("copies") > 1).select(F.lit(name).alias("table_name"), "seq", "copies"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


TASK_ROWS = 1_000_000


def reused_food_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    parcels = inputs.food_parcels(spark, data_dir).select("seq", "food_id", "zoo_id")
    once = cl.distinct_arrivals(parcels, ["seq"], cluster=["food_id"], task_rows=TASK_ROWS)
    agg = once.groupBy("food_id").agg(
        F.count("*").alias("parcels"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.count_distinct("zoo_id").alias("zoos"))
    return agg.filter(F.col("parcels") >= 2)


def seeded_animal_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    members = animal_table_by_zoo(spark, data_dir)
    seed = seed_from_status_log(spark, data_dir).select("zoo_id", "animal_id", "fill")
    j = members.join(seed, ["zoo_id", "animal_id"], "left")
    return j.select("zoo_id", "animal_id", "max_calories", F.coalesce(F.col("fill"), F.lit(0)).alias("fill"))


def seed_state_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    seed = seed_from_status_log(spark, data_dir).select("zoo_id", "animal_id", "fill")
    members = animal_table_by_zoo(spark, data_dir).select("zoo_id", "animal_id", "max_calories")
    j = seed.join(members, ["zoo_id", "animal_id"], "left")
    issue = (F.when(F.col("max_calories").isNull(), F.lit("unknown_key"))
             .when(F.col("fill") > F.col("max_calories"), F.lit("over_cap")))
    return j.select("zoo_id", "animal_id", "fill", issue.alias("issue")).filter(F.col("issue").isNotNull())


def _parcels_once(spark: SparkSession, data_dir: str) -> DataFrame:
    parcels = inputs.food_parcels(spark, data_dir).select("seq", "food_id", "zoo_id", "calories")
    return cl.distinct_arrivals(parcels, ["seq"])


def parcel_member_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parcel with its zoo's members and caps as they stood when it arrived.

    A change with the parcel's own seq came first, as in the feeding job.  Versions
    of each (zoo, animal) key run from an upsert to the key's next upsert; the
    parcel takes every version of its zoo in force at its seq.
    """
    members = inputs.member_upserts(inputs.animal_changes(spark, data_dir))
    versions = key_versions(members, ["zoo_id", "animal_id"], "seq", ["max_calories"])
    parcels = _parcels_once(spark, data_dir)
    sets = sets_at_points(parcels, versions, "zoo_id", ["seq", "food_id", "calories"],
                          F.struct(F.col("animal_id"), F.col("max_calories")))
    return sets.select("seq", "food_id", "zoo_id", "calories", "members")


def first_member_per_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parcel's lowest-id member at arrival and that member's cap then."""
    members = inputs.member_upserts(inputs.animal_changes(spark, data_dir))
    created = members.groupBy("zoo_id", "animal_id").agg(F.min("seq").alias("created"))
    firsts = first_key_intervals(created, "zoo_id", "animal_id", "created")
    parcels = _parcels_once(spark, data_dir).select("seq", "zoo_id")
    with_first = asof_join(parcels, firsts, ["zoo_id"], F.col("ev.seq"))
    with_first = with_first.select("seq", "zoo_id", "animal_id")
    versions = key_versions(members, ["zoo_id", "animal_id"], "seq", ["max_calories"])
    capped = asof_join(with_first, versions, ["zoo_id", "animal_id"], F.col("ev.seq"))
    return capped.select("seq", "zoo_id", "animal_id", "max_calories")
