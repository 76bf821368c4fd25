"""Sinks: write keyed records to a named output, batch or streaming.

A job that feeds several outputs from one evaluation (the decisions and the
statuses of the feeding job) writes each branch from one persisted result, so
both outputs come from the same computation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def write_records(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "errorifexists",
    fmt: str = "parquet",
) -> str:
    """Write ``df`` as a table at ``path`` and return the path."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def fan_out(
    df: DataFrame,
    branches: Mapping[str, Callable[[DataFrame], DataFrame]],
    paths: Mapping[str, str],
) -> dict[str, str]:
    """Write several outputs derived from one evaluation of ``df``.

    ``df`` is persisted (memory, spilling to disk) so each branch reads the same
    rows instead of recomputing the upstream job; it is released afterwards.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        written = {}
        for name, branch in branches.items():
            written[name] = write_records(branch(df), paths[name])
        return written
    finally:
        df.unpersist()
