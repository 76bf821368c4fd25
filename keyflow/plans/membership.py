"""Zoo membership from the animals changelog.

Each valid change of an animal is compared with the animal's current value;
no-ops are dropped, and the rest become a retraction from the old zoo (step 0)
and an addition to the new one (step 1).  The member set after each delta is
the set of animal versions in force in that zoo at that point, found by one walk
over deltas and versions in order, in which a large zoo is cut into slices.
Counts and encoded sizes per delta are running sums of the deltas and need no
member lists at all.

The functions take column names so the same plans serve the animals topic
(ordered by ``seq``) and records decoded from the wire (ordered by a struct of
timestamp, partition and offset).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import avro, folds
from keyflow.operators import changelog as cl
from keyflow.operators.lookup import sets_at_points
from keyflow.operators.retraction import retracting_aggregate
from keyflow.operators.scan import order_blocks, running_aggregate, running_total
from keyflow.plans import inputs
from keyflow.session import output_dir
from keyflow.sources.sinks import write_records


@dataclass(frozen=True)
class Names:
    """Column names of a membership changelog and of its member struct."""
    order: str = "seq"
    key: str = "animal_id"
    group: str = "zoo_id"
    cap: str = "max_calories"

    @property
    def fields(self) -> list[str]:
        return [self.group, self.cap]

    def member(self) -> F.Column:
        return F.struct(F.col(self.key), F.col(self.group), F.col(self.cap))


ZOO = Names()


def valid_animal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Animal changes with redelivered rows once and id-mismatched values dropped."""
    return cl.valid_changes(inputs.animal_changes(spark, data_dir))


def kept_with_current(valid: DataFrame, n: Names = ZOO) -> DataFrame:
    return cl.kept_changes(valid, n.order, n.key, n.fields)


def deltas(kept: DataFrame, n: Names = ZOO, carry: tuple[str, ...] = ()) -> DataFrame:
    """Retractions (step 0, op -1) and additions (step 1, op +1) keyed by zoo."""
    return cl.regroup_changes(kept, n.order, n.key, n.group, n.fields, carry)


def live_versions(kept: DataFrame, n: Names = ZOO) -> DataFrame:
    """Each non-tombstone kept change as a member version live from its addition
    (the change's step 1) until the animal's next kept change (its step 0)."""
    iv = cl.version_intervals(kept, n.order, n.key).filter(~F.col("deleted"))
    to = F.when(F.col("valid_to").isNotNull(), _point(F.col("valid_to"), F.lit(0)))
    return iv.select(
        F.col(n.group), F.col(n.key), F.col(n.cap),
        _point(F.col(n.order), F.lit(1)).alias("valid_from"), to.alias("valid_to"))


def _point(order, step):
    """A position in the delta stream: arrival order, then step."""
    return F.struct(order.alias("o"), step.alias("s"))


def points_and_versions(valid: DataFrame, n: Names = ZOO) -> tuple[DataFrame, DataFrame]:
    """Where each zoo's member set changes, and the member versions in force.

    The kept changes are written once, because building sets reads both tables several times.
    """
    kept = kept_with_current(valid, n)
    path = write_records(kept, output_dir(valid.sparkSession, "kept-changes"))
    kept = valid.sparkSession.read.schema(kept.schema).parquet(path)
    points = deltas(kept, n).select(n.order, "step", n.group).withColumn(
        "_point", _point(F.col(n.order), F.col("step")))
    return points, live_versions(kept, n)


def history_from_valid(valid: DataFrame, n: Names = ZOO) -> DataFrame:
    """Member set after every retraction and addition, sorted by member id."""
    points, versions = points_and_versions(valid, n)
    return sets_at_points(points, versions, n.group, [n.order, "step"], n.member(),
                          point=F.col("ev._point"))


def zoo_membership_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the member set after every step as an output table, and return it read back."""
    history = history_from_valid(valid_animal_changes(spark, data_dir)).select("seq", "step", "zoo_id", "members")
    path = out or output_dir(spark, "membership-history")
    write_records(history, path)
    return spark.read.schema(history.schema).parquet(path)


def current_membership(valid: DataFrame, n: Names = ZOO) -> DataFrame:
    """Settled member set of every zoo that ever had a member; empty, never null."""
    current = cl.latest_by_key(valid, [n.key], n.order, n.fields, deleted="deleted")
    sets = current.groupBy(n.group).agg(F.array_sort(F.collect_list(n.member())).alias("members"))
    zoos = valid.filter(~F.col("deleted")).select(n.group).distinct()
    return zoos.join(sets, n.group, "left").select(
        n.group, F.coalesce(F.col("members"), F.array().cast(sets.schema["members"].dataType)).alias("members"))


def current_zoo_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_membership(valid_animal_changes(spark, data_dir))


def zoo_membership_as_of(spark: SparkSession, data_dir: str,
                         cutoff: int = 177361920000000000) -> DataFrame:
    """Each zoo's member set as it stood at arrival point ``cutoff``."""
    flat = inputs.animal_changes(spark, data_dir).filter(F.col("seq") < cutoff)
    return current_membership(cl.valid_changes(flat))


def size_timeline(valid: DataFrame, n: Names = ZOO) -> DataFrame:
    """Members of the zoo after each delta: a running sum of the deltas' ops.

    The sum runs per (zoo, block of arrival order), so a zoo with many changes
    is spread over many tasks.
    """
    d = deltas(kept_with_current(valid, n), n)
    t = running_aggregate(d, [n.group], [n.order, "step"], "op", "sum", "member_count")
    return t.select(n.order, "step", n.group, F.col("member_count").cast("long").alias("member_count"))


def capacity_timeline(valid: DataFrame, initial: Column, add: Callable[[Column], Column],
                      subtract: Callable[[Column], Column], out: str) -> DataFrame:
    """Each zoo's total after every retraction and addition, by the caller's functions."""
    totals = running_total(deltas(kept_with_current(valid)), "zoo_id", ["seq", "step"], initial, add, subtract, out)
    return totals.select("seq", "step", "zoo_id", F.col(out).cast("long").alias(out))


def zoo_capacity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total calorie cap of each zoo's members after every membership change."""
    return capacity_timeline(
        valid_animal_changes(spark, data_dir), F.lit(0), lambda total: total + F.col("max_calories"),
        lambda total: total - F.col("max_calories"), "total_max_calories")


def zoo_top_cap_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest cap among each zoo's members after every membership change, and how many have it."""
    return retracting_aggregate(
        deltas(kept_with_current(valid_animal_changes(spark, data_dir))), "zoo_id", ["seq", "step"],
        initial=folds.TopValues, add=lambda caps, row: caps.add(row["max_calories"]),
        subtract=lambda caps, row: caps.remove(row["max_calories"]), result=folds.TopValues.top,
        output="top_max_calories long, top_animals long")


def zoo_size_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return size_timeline(valid_animal_changes(spark, data_dir))


def emptied_zoos(spark: SparkSession, data_dir: str) -> DataFrame:
    t = zoo_size_timeline(spark, data_dir)
    empty = F.col("member_count") == 0
    agg = t.groupBy("zoo_id").agg(
        F.count(F.when(empty, 1)).alias("times_emptied"),
        F.min(F.when(empty, F.col("seq"))).alias("first_emptied_seq"),
        (F.max_by("member_count", F.struct("seq", "step")) == 0).alias("empty_now"))
    return agg.filter(F.col("times_emptied") > 0)


MESSAGE_LIMIT = 1048576


def sized_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and encoded bytes of every history row, without building member lists.

    A member-set record is a key frame with the zoo id and a value frame with
    the array of members; its size after each delta is the running sum of the
    deltas' encoded member sizes.  Output: seq, step, zoo_id, ts (the change's
    event time), n (members) and bytes (key plus value).
    """
    d = deltas(kept_with_current(valid_animal_changes(spark, data_dir)), carry=("ts",))
    item = avro.number_len("animal_id") + avro.number_len("zoo_id") + avro.number_len("max_calories")
    d = order_blocks(d.withColumn("_item_bytes", F.col("op") * item), "seq")
    d = running_aggregate(d, ["zoo_id"], ["seq", "step"], "op", "sum", "n")
    running = running_aggregate(d, ["zoo_id"], ["seq", "step"], "_item_bytes", "sum", "items_bytes")
    key_bytes = F.lit(avro.HEADER_BYTES) + avro.number_len("zoo_id")
    value_bytes = F.lit(avro.HEADER_BYTES) + F.when(
        F.col("n") == 0, F.lit(1)).otherwise(avro.number_len("n") + F.col("items_bytes") + 1)
    return running.select("seq", "step", "zoo_id", "ts", F.col("n").cast("long").alias("n"),
                          (key_bytes + value_bytes).cast("long").alias("bytes"))


def oversize_membership_records(spark: SparkSession, data_dir: str,
                                limit: int = MESSAGE_LIMIT) -> DataFrame:
    """Largest set and encoded record per zoo, and the history rows over ``limit`` bytes."""
    sized = sized_history(spark, data_dir)
    return sized.groupBy("zoo_id").agg(
        F.max("n").alias("max_members"),
        F.max("bytes").alias("max_bytes"),
        F.count(F.when(F.col("bytes") > limit, 1)).alias("rows_over_limit"))


def membership_record_sizes_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zoo and UTC day of the changes' event time, the largest member set and record.

    Shows which zoos approach the message size limit before they pass it.
    """
    sized = sized_history(spark, data_dir)
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    return sized.groupBy("zoo_id", day.alias("day")).agg(
        F.count("*").alias("rows"), F.max("n").alias("max_members"), F.max("bytes").alias("max_bytes"))


ZOO_ANIMALS_KEY = avro.record_type("ZooAnimalsKey", [("zooId", "int")])
ANIMAL_VALUE = avro.record_type("AnimalValue", [("animalId", "int"), ("zooId", "int"), ("maxCalories", "int")])
ZOO_ANIMALS_VALUE = avro.record_type("ZooAnimalsValue", [("animalValues", {"type": "array", "items": ANIMAL_VALUE})])


def _with_set_records(df: DataFrame, items_hex: str, key_schema_id: int, value_schema_id: int,
                      group: str = "zoo_id") -> DataFrame:
    """Add ``key`` and ``value`` frames for member sets whose item hex digits are ``items_hex``.

    The value is the item count, the items and a closing 0; an empty set is
    the single 0 byte.
    """
    df = df.withColumn("_items", F.expr(items_hex)).withColumn("_n", F.size("_items"))
    df = avro.with_number_hex(df, [("_n_hex", "_n")])
    body = "(CASE WHEN _n = 0 THEN '00' ELSE concat(_n_hex, array_join(_items, ''), '00') END)"
    df = df.withColumn("value", F.expr(avro.frame_sql(value_schema_id, body)))
    df = avro.with_record(df, "key", key_schema_id, ZOO_ANIMALS_KEY, [group])
    return df.drop("_items", "_n", "_n_hex")


def membership_records(history: DataFrame, key_schema_id: int = 9, value_schema_id: int = 10) -> DataFrame:
    """Frame each history row as a record of the zoo-animals output topic."""
    item = avro.record_hex_sql(ANIMAL_VALUE, ["m.animal_id", "m.zoo_id", "m.max_calories"])
    framed = _with_set_records(history, f"transform(members, m -> {item})", key_schema_id, value_schema_id)
    return framed.select("seq", "step", "zoo_id", "key", "value")


def encoded_history(valid: DataFrame, key_schema_id: int = 9, value_schema_id: int = 10,
                    n: Names = ZOO) -> DataFrame:
    """History rows framed for the zoo-animals topic, each member encoded once per version.

    A member's bytes depend only on its version, so they are computed on the
    versions and put together as the sets are built; a set's record is then the
    item count, its members' bytes in id order and the closing 0.
    """
    points, versions = points_and_versions(valid, n)
    versions = avro.with_number_hex(versions, [("_h1", n.key), ("_h2", n.group), ("_h3", n.cap)])
    versions = versions.withColumn("item", F.unhex(F.concat("_h1", "_h2", "_h3"))).drop("_h1", "_h2", "_h3")
    sets = sets_at_points(points, versions, n.group, [n.order, "step"],
                          F.struct(F.col(n.key), F.col("item")), point=F.col("ev._point"), joined=True)
    framed = avro.with_number_hex(sets, [("_count", "size")])
    start = F.expr(avro.frame_sql(value_schema_id, "CASE WHEN size = 0 THEN '' ELSE _count END"))
    framed = framed.withColumn("value", F.concat(start, "members", F.unhex(F.lit("00"))))
    framed = avro.with_record(framed, "key", key_schema_id, ZOO_ANIMALS_KEY, [n.group])
    return framed.select(n.order, "step", n.group, "key", "value")
