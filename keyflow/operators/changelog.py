"""Changelog operators: turn a keyed log of upserts and tombstones into tables.

A changelog row carries a key, an order column giving the arrival order (any
orderable column, a struct for a compound order), a ``deleted`` flag for a
tombstone and the value's fields.  The operators here are plain DataFrame
plans: a redelivered row is dropped on its arrival key, the value current
before each change comes from ``lag`` over the key's changes, and tables are
``max_by`` aggregates, which Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def flatten_changes(changes: DataFrame, order: str = "seq") -> DataFrame:
    """Flatten a keyed changelog with a struct ``value`` into flat columns.

    Output: the order column, ``ts``, ``animal_id`` (the record key),
    ``deleted`` (null value), ``value_animal_id``, ``zoo_id``, ``max_calories``
    and ``id_mismatch`` (a value naming a different animal than its key).
    """
    extra = [c for c in changes.columns if c not in {order, "ts", "animal_id", "value"}]
    return changes.select(
        F.col(order),
        *extra,
        F.col("ts"),
        F.col("animal_id"),
        F.col("value").isNull().alias("deleted"),
        F.col("value.animal_id").alias("value_animal_id"),
        F.col("value.zoo_id").alias("zoo_id"),
        F.col("value.max_calories").alias("max_calories"),
        (F.col("value").isNotNull()
         & ~F.col("value.animal_id").eqNullSafe(F.col("animal_id"))).alias("id_mismatch"),
    )


def distinct_arrivals(df: DataFrame, arrival: Sequence[str], cluster: Sequence[str] | None = None,
                     task_rows: int | None = None) -> DataFrame:
    """Drop redelivered rows: a row repeating an earlier arrival key counts once.

    Redelivered copies are identical, so any copy may be kept.  When ``cluster``
    is given the rows are first hash-partitioned on it and the de-duplication
    runs inside that layout, so a following window or fold on the same columns
    needs no second shuffle.  ``cluster`` must be a subset of the columns that
    are equal across copies.  ``task_rows`` counts the rows first and makes enough
    partitions for about that many in each, so a task's memory doesn't grow with the table.
    """
    if cluster:
        needed = df.count() // task_rows if task_rows else 0
        usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(*([needed] if needed > usual else []), *[F.col(c) for c in cluster])
        return df.dropDuplicates(list(dict.fromkeys([*cluster, *arrival])))
    return df.dropDuplicates(list(arrival))


def valid_changes(flat: DataFrame, order: str = "seq", key: str = "animal_id") -> DataFrame:
    """Redelivered rows once, id-mismatched values removed, laid out by key."""
    deduped = distinct_arrivals(flat, [order], cluster=[key])
    return deduped.filter(~F.col("id_mismatch"))


def _by_key(key: str, order: str):
    return Window.partitionBy(key).orderBy(order)


def with_current(valid: DataFrame, order: str = "seq", key: str = "animal_id",
                 fields: Sequence[str] = ("zoo_id", "max_calories")) -> DataFrame:
    """Attach the value current before each change, and the change's no-op flag.

    The current value before a change is the previous change of the key: its
    value, or none when it was a tombstone or there is none.  A change that
    equals the current value, or a tombstone with no current value, is a no-op.
    Adds ``prev_deleted`` (true when there is no current value), ``prev_<f>``
    for each field and ``noop``.
    """
    w = _by_key(key, order)
    prev_deleted = F.coalesce(F.lag("deleted").over(w), F.lit(True))
    out = valid.withColumn("prev_deleted", prev_deleted)
    for f in fields:
        out = out.withColumn(f"prev_{f}", F.lag(f).over(w))
    same_value = F.lit(True)
    for f in fields:
        same_value = same_value & F.col(f).eqNullSafe(F.col(f"prev_{f}"))
    noop = F.when(F.col("deleted"), F.col("prev_deleted")).otherwise(
        ~F.col("prev_deleted") & same_value)
    return out.withColumn("noop", noop)


def kept_changes(valid: DataFrame, order: str = "seq", key: str = "animal_id",
                 fields: Sequence[str] = ("zoo_id", "max_calories")) -> DataFrame:
    """Drop no-op changes: re-sent current values and tombstones of absent keys.

    A value equal to an older, non-current one is kept (A, B, A keeps all three).
    """
    return with_current(valid, order, key, fields).filter(~F.col("noop"))


def regroup_changes(kept: DataFrame, order: str = "seq", key: str = "animal_id",
                    group: str = "zoo_id", fields: Sequence[str] = ("zoo_id", "max_calories"),
                    carry: Sequence[str] = ()) -> DataFrame:
    """Re-key kept changes by a value field as retractions and additions.

    Each kept change whose key had a current value emits ``step`` 0 with
    ``op`` -1 carrying the old value; each non-tombstone emits ``step`` 1 with
    ``op`` +1 carrying the new value.  Output: order, step, op, key, fields
    and the ``carry`` columns of the change (such as its event time).
    """
    old = F.struct(F.lit(0).alias("step"), F.lit(-1).alias("op"),
                   *[F.col(f"prev_{f}").alias(f) for f in fields])
    new = F.struct(F.lit(1).alias("step"), F.lit(1).alias("op"),
                   *[F.col(f).alias(f) for f in fields])
    sides = F.filter(
        F.array(F.when(~F.col("prev_deleted"), old), F.when(~F.col("deleted"), new)),
        lambda s: s.isNotNull())
    exploded = kept.select(F.col(order), F.col(key), *carry, F.explode(sides).alias("d"))
    return exploded.select(
        F.col(order), F.col("d.step").alias("step"), F.col("d.op").alias("op"),
        F.col(f"d.{group}").alias(group), F.col(key),
        *[F.col(f"d.{f}").alias(f) for f in fields if f != group], *carry)


def version_intervals(kept: DataFrame, order: str = "seq", key: str = "animal_id") -> DataFrame:
    """Give each kept change the interval until the key's next kept change.

    Adds ``valid_to`` (the next kept change's order value, null for the last).
    Per key the intervals are contiguous and do not overlap.
    """
    return kept.withColumn("valid_to", F.lead(order).over(_by_key(key, order)))


def latest_by_key(df: DataFrame, keys: Sequence[str], order: str, fields: Sequence[str],
                  deleted: str | None = None, keep_deleted: bool = False) -> DataFrame:
    """Last write wins per key; with ``deleted`` a final tombstone drops the key.

    With ``keep_deleted`` the key stays, with its ``deleted`` column true.

    ``max_by`` is a partial aggregate, so rows are reduced per key on each map
    task before the shuffle, and redelivered copies are harmless.
    Output: keys, fields and ``last_<order>``.
    """
    carried = [*fields] + ([deleted] if deleted else [])
    last = F.max_by(F.struct(*[F.col(c) for c in carried]), F.col(order)).alias("last")
    out = df.groupBy(*keys).agg(last, F.max(order).alias(f"last_{order}"))
    if deleted and not keep_deleted:
        out = out.filter(~F.col(f"last.{deleted}"))
    shown = carried if keep_deleted else fields
    return out.select(*keys, *[F.col(f"last.{f}").alias(f) for f in shown], f"last_{order}")


def merge_latest(table: DataFrame, batch: DataFrame, keys: Sequence[str], order: str,
                 fields: Sequence[str], deleted: str = "deleted", keep_deleted: bool = False) -> DataFrame:
    """Merge a batch of later changes into a last-write-wins table.

    ``table`` holds keys, fields and ``last_<order>``; ``batch`` holds changelog
    rows.  A key's last change in the batch upserts it, or deletes it when it
    is a tombstone; keys the batch does not touch keep their row.  A change
    not newer than the table row is ignored, so merging the same batch twice
    changes nothing.  With ``keep_deleted`` the table keeps deleted keys, marked
    in column ``deleted``, so that a change delivered again after the delete
    can't bring its key back in a later merge.
    """
    last_col = f"last_{order}"
    current = table.select(*keys, *fields, F.col(last_col).alias(order), 
                           F.col(deleted) if deleted in table.columns else F.lit(False).alias(deleted))
    changes = batch.select(*keys, *fields, F.col(order), F.col(deleted))
    return latest_by_key(current.unionByName(changes), keys, order, fields, deleted=deleted,
                         keep_deleted=keep_deleted)


def read_table(changes: DataFrame, keys: Sequence[str], order: str, fields: Sequence[str],
               deleted: str = "deleted") -> DataFrame:
    """A changelog read as a table: last write by ``order`` wins and a tombstone deletes."""
    return latest_by_key(changes, keys, order, fields, deleted=deleted)


def to_table(upserts: DataFrame, keys: Sequence[str], order: str, fields: Sequence[str]) -> DataFrame:
    """Upsert a re-keyed stream into a table: latest fields per key; keys are never removed."""
    return latest_by_key(upserts, keys, order, fields)


def drop_unchanged(valid: DataFrame, order: str = "seq", key: str = "animal_id",
                   fields: Sequence[str] = ("zoo_id", "max_calories")) -> DataFrame:
    """Drop changes equal to the key's current value and tombstones of absent keys."""
    return kept_changes(valid, order, key, fields)


def to_changelog(kept: DataFrame, order: str = "seq", key: str = "animal_id", group: str = "zoo_id",
                 fields: Sequence[str] = ("zoo_id", "max_calories")) -> DataFrame:
    """A table's updates as change rows (order, step, op, key, value), retraction first."""
    return regroup_changes(kept, order, key, group, fields)


def aggregate_table(deltas: DataFrame, group: str, kind: str, value: str | None = None,
                    member: Column | None = None) -> DataFrame:
    """Current value per group of a retracting aggregate over signed deltas.

    ``deltas`` carry ``op`` (+1 for an addition, -1 for a retraction).
    ``kind="count"`` gives the live count and ``kind="sum"`` the live sum of
    ``value``: both are sums of signed contributions, combined map-side before
    the shuffle.  ``kind="set"`` gives the live members: ``member`` values whose
    ops sum to a positive count, sorted; a group whose members were all
    retracted keeps an empty array.
    """
    if kind == "count":
        return deltas.groupBy(group).agg(F.sum("op").cast("long").alias("count"))
    if kind == "sum":
        return deltas.groupBy(group).agg(F.sum(F.col("op") * F.col(value)).alias("sum"))
    if kind == "set":
        counted = deltas.groupBy(group, member.alias("_member")).agg(F.sum("op").alias("_n"))
        live = F.when(F.col("_n") > 0, F.col("_member"))
        return counted.groupBy(group).agg(F.array_sort(F.collect_list(live)).alias("members"))
    raise ValueError("kind must be count, sum or set")
