"""Running aggregates that split every key's scan into order blocks.

A running sum, minimum or maximum over a key's rows in order is associative,
so it need not run in one task per key: the rows are dealt into blocks by ranges
of the order column, the running aggregate runs inside each (key, block), and
each block adds the aggregate of the key's earlier blocks, taken from a small
table of block totals.  A key holding a large share of the rows is then spread
over as many tasks as it has blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import output_dir

_AGGS = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.count}


def _combine(kind: str, within: Column, before: Column) -> Column:
    if kind in ("sum", "count"):
        return F.coalesce(within, F.lit(0)) + F.coalesce(before, F.lit(0))
    pick = F.least if kind == "min" else F.greatest
    return F.coalesce(pick(within, before), within, before)


def order_blocks(df: DataFrame, column: str, blocks: int | None = None) -> DataFrame:
    """The rows with ``_block``: the number of the range of ``column`` that they fall in.

    Spark deals the rows by ranges of about equal size; those equal in ``column``
    share a block.  Without a number of ``blocks``, adaptive execution joins small
    neighbours, so the number fits the data.  The rows are written to the shared
    folder, so that a task which runs again finds each row in the same block.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(*([blocks] if blocks else []), column).withColumn("_block", F.spark_partition_id())
    path = output_dir(spark, "order-blocks")
    ranged.write.parquet(path)
    return spark.read.schema(ranged.schema).parquet(path)


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    kind: str,
    out: str,
    blocks: int | None = None,
    include_current: bool = True,
) -> DataFrame:
    """Add ``out``: the ``kind`` aggregate of ``value`` over the key's rows up to each row.

    Blocks are ranges of the first ``order`` column.  Rows that ``order_blocks``
    gave keep their blocks, so several aggregates can share them.  With
    ``include_current=False`` the row itself is left out.
    """
    agg = _AGGS[kind]
    shared = "_block" in df.columns
    rows = df if shared else order_blocks(df, order[0], blocks)
    end = Window.currentRow if include_current else -1
    w = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    totals = rows.groupBy(*keys, "_block").agg(agg(value).alias("_total"))
    wb = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    add_up = F.sum if kind == "count" else agg
    prefix = totals.select(*keys, "_block", add_up("_total").over(wb).alias("_before"))
    joined = rows.withColumn("_within", agg(value).over(w)).join(prefix, [*keys, "_block"], "left")
    done = joined.withColumn(out, _combine(kind, F.col("_within"), F.col("_before"))).drop("_within", "_before")
    return done if shared else done.drop("_block")


def running_total(deltas: DataFrame, group: str, order: Sequence[str], initial: Column,
                  add: Callable[[Column], Column], subtract: Callable[[Column], Column], out: str) -> DataFrame:
    """Add ``out``: each group's total after every addition (``op`` 1) and retraction (``op`` -1).

    A total starts at ``initial``; ``add`` and ``subtract`` give the total after a
    row from the total before it.  Both must move the total by an amount that
    depends on the row alone: these moves are summed by order blocks, so a group
    with very many rows runs in many tasks.
    """
    start = F.lit(0).cast("long")
    move = F.when(F.col("op") > 0, add(start)).otherwise(subtract(start))
    moved = running_aggregate(deltas.withColumn("_move", move), [group], order, "_move", "sum", out)
    return moved.withColumn(out, initial + F.col(out)).drop("_move")
