"""Helpers the corpus operators share: working column names and written intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.session import output_dir


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it (in any case)."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def written(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage: later steps, and tasks repeated after an executor is
    lost, read the files instead of computing the rows again.
    """
    spark = df.sparkSession
    path = output_dir(spark, name)
    # The rows are in files now, so what was shuffled to make them can go at once.
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
