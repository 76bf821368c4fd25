"""The feeding job and the reports built on its decisions.

Parcels arrive for a zoo and are fed whole to its first animal if that keeps
the animal within its calorie cap, else discarded.  ``feeding_decisions`` is
the job as a lazy plan; ``run_feeding`` writes its outputs (decisions,
statuses from the same evaluation, quarantined parcels) and the report
functions aggregate the decisions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.operators import changelog as cl
from keyflow.operators.allocation import DECISION_COLUMNS, allocate, capped_running_sum
from keyflow.operators.lookup import asof_join
from keyflow.plans import inputs
from keyflow.session import output_dir
from keyflow.sources.sinks import write_records


def seed_fill_state(status: DataFrame) -> DataFrame:
    """One starting fill per (zoo_id, animal_id): the fill of its highest-seq row."""
    return cl.latest_by_key(status, ["zoo_id", "animal_id"], "seq", ["fill"])


def feeding_decisions(
    spark: SparkSession,
    data_dir: str,
    strategy: str = "first",
    seed: DataFrame | None = None,
    parcels: DataFrame | None = None,
) -> DataFrame:
    """Decisions of the feeding job with its extra offer columns (lazy)."""
    members = inputs.member_upserts(inputs.animal_changes(spark, data_dir))
    if parcels is None:
        parcels = inputs.food_parcels(spark, data_dir)
    return allocate(members, inputs.valid_parcels(parcels), seed=seed, strategy=strategy)


@dataclass
class FeedingRun:
    decisions: str
    statuses: str
    quarantine: str


def statuses_of(decisions: DataFrame) -> DataFrame:
    """Status output: the new fill of the fed animal for each accepted parcel."""
    return decisions.filter(F.col("status") == "accepted").select(
        "seq", "zoo_id", "animal_id", "fill")


def run_feeding(spark: SparkSession, data_dir: str, strategy: str = "first",
                seed: DataFrame | None = None, parcels: DataFrame | None = None,
                out: str | None = None) -> FeedingRun:
    """Run the feeding job and write decisions, statuses and quarantined parcels.

    The statuses are derived from the written decisions, so both outputs come
    from one evaluation of the fold.
    """
    out = out or output_dir(spark, "feeding")
    raw = parcels if parcels is not None else inputs.food_parcels(spark, data_dir)
    decisions = feeding_decisions(spark, data_dir, strategy, seed, raw).select(*DECISION_COLUMNS)
    run = FeedingRun(f"{out}/decisions", f"{out}/statuses", f"{out}/quarantine")
    write_records(decisions, run.decisions)
    written = spark.read.parquet(run.decisions)
    write_records(statuses_of(written), run.statuses)
    write_records(inputs.parcel_quarantine(raw).dropDuplicates(["seq"]), run.quarantine)
    return run


def feed_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decision per valid parcel, first animal only, no seed."""
    return spark.read.parquet(run_feeding(spark, data_dir).decisions)


def animal_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new fill of the fed animal for each accepted parcel, keyed by (zoo, animal)."""
    return spark.read.parquet(run_feeding(spark, data_dir).statuses)


def seed_from_status_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return seed_fill_state(inputs.status_log(spark, data_dir))


def feed_parcels_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feeding resumed from the previous run's status log."""
    seed = seed_from_status_log(spark, data_dir)
    return spark.read.parquet(run_feeding(spark, data_dir, seed=seed).decisions)


def feed_parcels_first_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feeding where each parcel tries the zoo's animals in id order until one has room."""
    return spark.read.parquet(run_feeding(spark, data_dir, strategy="first_fit").decisions)


def seed_fill_state_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous run's status log reduced to one fill and last seq per key."""
    return seed_from_status_log(spark, data_dir)


def merge_fill_updates(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge status updates into a fill table keyed by (zoo_id, animal_id).

    A key with updates takes the fill of its highest-seq update; other keys
    keep their row.  An update outranks the table row it came from, so merging
    the same updates again changes nothing.
    """
    current = table.select("zoo_id", "animal_id", "fill", F.col("last_seq").alias("seq"),
                           F.lit(0).alias("rank"))
    incoming = updates.select("zoo_id", "animal_id", "fill", "seq", F.lit(1).alias("rank"))
    rows = current.unionByName(incoming).withColumn("order", F.struct("rank", "seq"))
    latest = cl.latest_by_key(rows, ["zoo_id", "animal_id"], "order", ["fill", "seq"])
    return latest.select("zoo_id", "animal_id", "fill", F.col("seq").alias("last_seq"))


def upsert_animal_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the fill table: the seed state with a seeded run's updates merged in."""
    out = output_dir(spark, "fill-table")
    seed = seed_from_status_log(spark, data_dir)
    write_records(seed, f"{out}/seed")
    seed_table = spark.read.parquet(f"{out}/seed")
    run = run_feeding(spark, data_dir, seed=seed_table, out=f"{out}/run")
    updates = spark.read.parquet(run.statuses)
    write_records(merge_fill_updates(seed_table, updates), f"{out}/merged")
    return spark.read.parquet(f"{out}/merged")


def capped_running_fill(spark: SparkSession, data_dir: str, cap: int = 100000) -> DataFrame:
    """Per zoo, in arrival order, accept a parcel only while the zoo's total stays within ``cap``."""
    parcels = inputs.valid_parcels(inputs.food_parcels(spark, data_dir))
    deduped = cl.distinct_arrivals(parcels.select("seq", "zoo_id", "calories"), ["seq"], cluster=["zoo_id"])
    result = capped_running_sum(deduped, ["zoo_id"], ["seq"], "calories", cap)
    return result.select("seq", "zoo_id", "calories", "accepted", "fill")


def _member_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cap of every (zoo, animal) key over the whole changelog."""
    members = inputs.member_upserts(inputs.animal_changes(spark, data_dir))
    return cl.latest_by_key(members, ["zoo_id", "animal_id"], "seq", ["max_calories"])


def _fed_keys(decisions: DataFrame) -> DataFrame:
    accepted = decisions.filter(F.col("status") == "accepted")
    return accepted.groupBy("zoo_id", "animal_id").agg(
        F.count("*").alias("parcels_eaten"),
        F.sum("calories").alias("calories_eaten"),
        F.max_by("fill", "seq").alias("final_fill"))


def zoo_allocation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    d = feeding_decisions(spark, data_dir)
    acc = F.col("status") == "accepted"
    return d.groupBy("zoo_id").agg(
        F.count("*").alias("parcels"),
        F.count(F.when(acc, 1)).alias("accepted"),
        F.count(F.when(F.col("status") == "over_capacity", 1)).alias("over_capacity"),
        F.count(F.when(F.col("status") == "no_member", 1)).alias("no_member"),
        F.coalesce(F.sum(F.when(acc, F.col("calories"))), F.lit(0)).alias("accepted_calories"),
        F.coalesce(F.sum(F.when(~acc, F.col("calories"))), F.lit(0)).alias("discarded_calories"))


def animal_feeding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    fed = _fed_keys(feeding_decisions(spark, data_dir))
    caps = _member_caps(spark, data_dir).select("zoo_id", "animal_id", "max_calories")
    return fed.join(caps, ["zoo_id", "animal_id"], "left").select(
        "zoo_id", "animal_id", "parcels_eaten", "calories_eaten", "final_fill", "max_calories")


def accepted_after_rejection(spark: SparkSession, data_dir: str) -> DataFrame:
    d = feeding_decisions(spark, data_dir)
    return d.filter((F.col("status") == "accepted") & (F.col("prior_rejections") > 0)).select(
        "seq", "zoo_id", "animal_id", "calories", "fill",
        F.col("prior_rejections").alias("rejections_before"))


def _final_fill_vs_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    fed = _fed_keys(feeding_decisions(spark, data_dir))
    caps = _member_caps(spark, data_dir).select("zoo_id", "animal_id", "max_calories")
    return fed.join(caps, ["zoo_id", "animal_id"], "left")


def over_cap_after_cap_change(spark: SparkSession, data_dir: str) -> DataFrame:
    j = _final_fill_vs_cap(spark, data_dir)
    return j.filter(F.col("final_fill") > F.col("max_calories")).select(
        "zoo_id", "animal_id", "final_fill", "max_calories",
        (F.col("final_fill") - F.col("max_calories")).alias("excess"))


def fill_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    j = _final_fill_vs_cap(spark, data_dir)
    util = F.when(F.col("max_calories") != 0,
                  F.col("final_fill").cast("double") / F.col("max_calories").cast("double"))
    return j.select("zoo_id", "animal_id", "final_fill", "max_calories", util.alias("utilisation"))


def zoo_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    caps = _member_caps(spark, data_dir)
    first = caps.groupBy("zoo_id").agg(F.min_by(F.struct("animal_id", "max_calories"), "animal_id").alias("m"))
    first = first.select("zoo_id", F.col("m.animal_id").alias("animal_id"),
                         F.col("m.max_calories").alias("max_calories"))
    fed = _fed_keys(feeding_decisions(spark, data_dir)).select("zoo_id", "animal_id", "final_fill")
    j = first.join(fed, ["zoo_id", "animal_id"], "left")
    fill = F.coalesce(F.col("final_fill"), F.lit(0))
    return j.select("zoo_id", "animal_id", "max_calories", fill.alias("fill"),
                    (F.col("max_calories") - fill).alias("headroom"))


def top_fed_animals(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    fed = _fed_keys(feeding_decisions(spark, data_dir))
    w = Window.partitionBy("zoo_id").orderBy(F.col("calories_eaten").desc(), F.col("animal_id"))
    ranked = fed.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("zoo_id", "rank", "animal_id", "calories_eaten")


def memberless_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    d = feeding_decisions(spark, data_dir).filter(F.col("status") == "no_member")
    members = inputs.member_upserts(inputs.animal_changes(spark, data_dir))
    last_upsert = members.groupBy("zoo_id").agg(F.max("seq").alias("last_upsert"))
    j = d.join(last_upsert, "zoo_id", "left")
    later = F.coalesce(F.col("last_upsert") > F.col("seq"), F.lit(False))
    return j.select("seq", "food_id", "zoo_id", "calories", later.alias("later_member"))


def utc_day(ts_col: str = "ts"):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int"))


def daily_zoo_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    d = feeding_decisions(spark, data_dir).withColumn("day", utc_day())
    acc = F.col("status") == "accepted"
    return d.groupBy("zoo_id", "day").agg(
        F.count("*").alias("parcels"),
        F.count(F.when(acc, 1)).alias("accepted"),
        F.coalesce(F.sum(F.when(acc, F.col("calories"))), F.lit(0)).alias("accepted_calories"),
        F.coalesce(F.sum(F.when(~acc, F.col("calories"))), F.lit(0)).alias("discarded_calories"))


def allocation_strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    def totals(strategy: str, suffix: str) -> DataFrame:
        d = feeding_decisions(spark, data_dir, strategy=strategy)
        acc = F.col("status") == "accepted"
        return d.groupBy("zoo_id").agg(
            F.count(F.when(acc, 1)).alias(f"accepted_{suffix}"),
            F.coalesce(F.sum(F.when(acc, F.col("calories"))), F.lit(0)).alias(f"calories_{suffix}"))
    return totals("first", "first").join(totals("first_fit", "first_fit"), "zoo_id", "full")


def approx_calorie_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    d = feeding_decisions(spark, data_dir).filter(F.col("status") == "accepted")
    q = F.percentile_approx("calories", [0.5, 0.95], 10000)
    agg = d.groupBy("zoo_id").agg(F.count("*").alias("accepted"), q.alias("q"))
    return agg.select("zoo_id", "accepted", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def resume_feeding_from_status(spark: SparkSession, data_dir: str,
                               cutoff: int = 177361920000000000) -> DataFrame:
    """Stop at ``cutoff``, restart from the first run's own status output, union both runs."""
    out = output_dir(spark, "resume")
    parcels = inputs.food_parcels(spark, data_dir)
    first = run_feeding(spark, data_dir, parcels=parcels.filter(F.col("seq") < cutoff),
                        out=f"{out}/first")
    seed = seed_fill_state(spark.read.parquet(first.statuses))
    second = run_feeding(spark, data_dir, parcels=parcels.filter(F.col("seq") >= cutoff),
                         seed=seed.select("zoo_id", "animal_id", "fill"), out=f"{out}/second")
    return spark.read.parquet(first.decisions).unionByName(spark.read.parquet(second.decisions))


def event_time_replay_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels decided otherwise when both topics are replayed in event-time order.

    In the replay a late row applies at its event time; a change comes before a
    parcel of the same time.  A parcel whose fill alone differs gives no row.
    """
    changes = inputs.animal_changes(spark, data_dir)
    members = changes.filter(~F.col("deleted")).select(
        "seq", "ts", "zoo_id", F.col("value_animal_id").alias("animal_id"), "max_calories")
    parcels = inputs.valid_parcels(inputs.food_parcels(spark, data_dir))
    replay = allocate(members, parcels, order=("ts", "kind", "seq")).select(
        "seq", F.col("status").alias("replay_status"), F.col("animal_id").alias("replay_animal_id"))
    arrival = feeding_decisions(spark, data_dir).select(
        "seq", "zoo_id", "calories", F.col("status").alias("arrival_status"),
        F.col("animal_id").alias("arrival_animal_id"))
    return arrival.join(replay, "seq").filter(
        (F.col("arrival_status") != F.col("replay_status"))
        | (F.col("arrival_animal_id") != F.col("replay_animal_id")))


def parcels_fed_to_departed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted parcels whose animal had been deleted or had moved to another zoo by then.

    The feeder never removes an animal from a zoo, so such animals go on eating
    there.  ``current_zoo_id`` is the zoo the animal was in, null if in none.
    """
    kept = cl.kept_changes(cl.valid_changes(inputs.animal_changes(spark, data_dir)))
    stays = cl.version_intervals(kept).select(
        "animal_id", F.col("seq").alias("valid_from"), "valid_to", F.col("zoo_id").alias("current_zoo_id"))
    fed = feeding_decisions(spark, data_dir).filter(F.col("status") == "accepted").select(
        "seq", "zoo_id", "animal_id", "calories", "fill")
    placed = asof_join(fed, stays, ["animal_id"], F.col("ev.seq"))
    return placed.filter(~F.col("current_zoo_id").eqNullSafe(F.col("zoo_id"))).select(
        "seq", "zoo_id", "animal_id", "calories", "fill", "current_zoo_id")
