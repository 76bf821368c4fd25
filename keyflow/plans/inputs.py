"""Shared preparation of the landed topics for the jobs in this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import changelog as cl
from keyflow.session import configure
from keyflow.sources.tables import read_records


def animal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The animals changelog, flattened: one row per record as landed."""
    configure(spark)
    return cl.flatten_changes(read_records(spark, data_dir, "animal_changes"))


def food_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_records(spark, data_dir, "food_parcels")


def status_log(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_records(spark, data_dir, "status_log")


def member_upserts(flat_changes: DataFrame) -> DataFrame:
    """Non-null change values as upserts of the feeder's (zoo, animal) key.

    The key uses the value's own ids, even when they differ from the record
    key; tombstones are not upserts.
    """
    return flat_changes.filter(~F.col("deleted")).select(
        F.col("seq"), F.col("zoo_id"), F.col("value_animal_id").alias("animal_id"),
        F.col("max_calories"))


def valid_parcels(parcels: DataFrame) -> DataFrame:
    """Parcels with a zoo and a calorie count; the others are quarantined."""
    return parcels.filter(F.col("zoo_id").isNotNull() & F.col("calories").isNotNull())


def parcel_quarantine(parcels: DataFrame) -> DataFrame:
    """Invalid parcels with the reason: ``null_zoo_id`` is checked first."""
    reason = (F.when(F.col("zoo_id").isNull(), F.lit("null_zoo_id"))
              .when(F.col("calories").isNull(), F.lit("null_calories")))
    return parcels.withColumn("reason", reason).filter(F.col("reason").isNotNull())
