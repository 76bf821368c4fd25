"""Monitoring of the parcel topic: key reuse, hot zoos and late event times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import changelog as cl
from keyflow.operators.scan import running_aggregate
from keyflow.plans import inputs


def approx_distinct_food_ids_per_zoo(spark: SparkSession, data_dir: str, log_size: int = 12) -> DataFrame:
    """Estimated distinct parcel keys per zoo.

    One sketch per zoo keeps up to ``2 ** log_size`` key hashes, merged
    map-side; zoos with fewer keys than that are counted exactly.
    """
    parcels = inputs.food_parcels(spark, data_dir).filter(F.col("zoo_id").isNotNull())
    sketches = parcels.groupBy("zoo_id").agg(F.theta_sketch_agg("food_id", log_size).alias("sketch"))
    return sketches.select("zoo_id", F.coalesce(F.theta_sketch_estimate("sketch"), F.lit(0)).cast("long").alias(
        "distinct_food_ids"))


def heavy_hitter_zoos(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Zoos receiving at least ``share`` of all parcels, with their parcel counts.

    Redelivered rows are dropped on (zoo_id, seq), which spreads even the
    hottest zoo over many tasks; counts per zoo are then combined map-side.
    """
    parcels = inputs.food_parcels(spark, data_dir).filter(F.col("zoo_id").isNotNull())
    once = parcels.select("zoo_id", "seq").dropDuplicates(["zoo_id", "seq"])
    counts = once.groupBy("zoo_id").agg(F.count("*").alias("parcels"))
    total = counts.agg(F.sum("parcels").alias("n"))
    return counts.crossJoin(total).filter(F.col("parcels") >= F.col("n") * share).select("zoo_id", "parcels")


def late_parcels(spark: SparkSession, data_dir: str, lag_seconds: int = 3600) -> DataFrame:
    """Parcels whose ts is more than ``lag_seconds`` before the highest ts of earlier parcels.

    The running maximum runs over the whole table in seq order; it is split
    into seq blocks (``keyflow.operators.scan``), so the scan is spread over as
    many tasks as there are blocks instead of one.
    """
    parcels = inputs.food_parcels(spark, data_dir).select("seq", "ts", "zoo_id")
    once = cl.distinct_arrivals(parcels, ["seq"])
    scanned = running_aggregate(once, [], ["seq"], "ts", "max", "max_ts_before", include_current=False)
    lag = F.unix_micros(F.col("max_ts_before")) - F.unix_micros(F.col("ts"))
    late = scanned.filter(lag > F.lit(lag_seconds * 1_000_000))
    return late.select("seq", "ts", "zoo_id", "max_ts_before",
                       F.floor(lag / F.lit(1_000_000)).cast("long").alias("lag_seconds"))
