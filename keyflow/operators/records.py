"""Keyed records: a ``key`` column and a ``value`` column, as on a message topic.

These are the record-level steps of a keyed stream, written as the DataFrame
projections and filters they are, so they work alike on batch and streaming
DataFrames and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def select_key(df: DataFrame, *parts: Column | str, name: str = "key") -> DataFrame:
    """Derive a new key from one column or, with several, a composite struct key."""
    key = _col(parts[0]) if len(parts) == 1 else F.struct(*[_col(p) for p in parts])
    return df.withColumn(name, key)


def map_values(df: DataFrame, value: Column, name: str = "value") -> DataFrame:
    """Replace the value and keep the key."""
    return df.withColumn(name, value)


def map_records(df: DataFrame, key: Column, value: Column, keep: list[str] | None = None) -> DataFrame:
    """Project key and value together; ``keep`` names columns carried along (order columns)."""
    return df.select(*(keep or []), key.alias("key"), value.alias("value"))


def filter_records(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the records that match ``condition``."""
    return df.filter(condition)
