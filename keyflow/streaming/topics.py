"""The feeding job from topic to topic: framed records in, framed records out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions import avro, folds
from keyflow.plans.wire import ANIMAL_JSON, DECISION_FIELDS, FOOD_JSON, PARTS, RECORD_ID, ZOO_ANIMAL_FIELDS, decode_wire
from keyflow.sources.schemas import newest_schema, with_framed
from keyflow.streaming.feeder import Feeder
from keyflow.streaming.jobs import GROUP, TRIGGER, grouped_by_zoo
from keyflow.streaming.stores import run_function

RECORD = "topic string, partition int, offset long, food_id long, zoo_id long, calories long, key binary, value binary"


def feeding_records(decoded: DataFrame) -> DataFrame:
    """One row for each member change, each parcel and each record with an undecodable part.

    A record can be two of these: food with a bad key but a good value is still a parcel.
    """
    animal, food = (F.from_json("value_json", fields) for fields in (ANIMAL_JSON, FOOD_JSON))
    key_ok, value_ok = F.col("key_status") == "ok", F.col("value_status") == "ok"
    bad = {part: ~F.col(f"{part}_status").isin("ok", "null") for part in PARTS}
    none = F.lit(0).cast("long")

    def record(kind: int, zoo: Column = none, animal_id: Column = none, cap: Column = none, food_id: Column = none,
               calories: Column = none, reason: Column = F.lit(""), raw: bool = False) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), zoo.alias("zoo_id"), animal_id.alias("animal_id"), cap.alias("max_calories"),
            food_id.alias("food_id"), calories.alias("calories"), reason.alias("reason"),
            *[(F.col(part) if raw else F.lit(None).cast("binary")).alias(part) for part in PARTS])

    reason = F.concat_ws(", ", *[F.when(bad[p], F.concat(F.lit(f"{p} "), f"{p}_status")) for p in PARTS])
    found = F.array(
        F.when((F.col("topic") == "animals") & key_ok & value_ok, record(
            folds.KIND_MEMBER, animal["zooId"], animal["animalId"], animal["maxCalories"])),
        F.when((F.col("topic") == "food") & value_ok & food["zooId"].isNotNull() & food["calories"].isNotNull(), record(
            folds.KIND_PARCEL, food["zooId"], food_id=food["foodId"], calories=food["calories"])),
        F.when(bad["key"] | bad["value"], record(folds.KIND_INVALID, reason=reason, raw=True)))
    rows = decoded.select(*RECORD_ID, F.unix_micros("ts").alias("ts"), F.explode(F.array_compact(found)).alias("record")).select(
        *RECORD_ID, "ts", "record.*")
    return grouped_by_zoo(rows, F.col("kind") != folds.KIND_INVALID, "offset")


def feed_topics_stream(records: DataFrame, registry: DataFrame, out: str, checkpoint: str,
                       decisions: str = "processed-food", statuses: str = "animal-status",
                       quarantine: str = "feed-quarantine") -> StreamingQuery:
    """Decide the parcels of topic ``food`` as they arrive and publish decisions and statuses.

    ``records`` is a stream of raw records; those of one micro-batch apply by time, animals
    before food, then by partition and offset.  ``out`` holds one folder per topic: every
    decision in ``decisions``, the fed animal's new fill in ``statuses``, and records with
    an undecodable part, as they came and with the ``reason``, in ``quarantine``.  All three
    come from one evaluation and are committed together, once per micro-batch: a batch that
    runs again after a failure replaces what it had not committed.  Caps and fills are kept
    in the checkpoint.  Schemas are the newest of their subjects when the query starts.
    """
    once = records.filter(F.col("topic").isin("animals", "food")).dropDuplicates(RECORD_ID)
    fed = run_function(feeding_records(decode_wire(once, registry)), GROUP, ("ts", "kind", "partition", "offset"),
                       Feeder(RECORD))

    framed = fed.withColumnsRenamed({part: f"raw_{part}" for part in PARTS})
    for name, topic, key, value in (("decision", decisions, {"foodId": "food_id"}, DECISION_FIELDS),
                                    ("status", statuses, ZOO_ANIMAL_FIELDS, {"fill": "fill"})):
        for part, fields in (("key", key), ("value", value)):
            framed = with_framed(framed, f"{name}_{part}", newest_schema(registry, f"{topic}-{part}"), fields)

    def output(topic: str, name: str, reason: Column) -> Column:
        return F.struct(F.lit(topic).alias("topic"), *[F.col(f"{name}_{part}").alias(part) for part in PARTS],
                        reason.alias("reason"))

    no_reason = F.lit(None).cast("string")
    was_decided = F.col("status").isin(folds.ACCEPTED, folds.OVER_CAPACITY, folds.NO_MEMBER)
    published = F.array_compact(F.array(
        F.when(was_decided, output(decisions, "decision", no_reason)),
        F.when(F.col("status") == folds.ACCEPTED, output(statuses, "status", no_reason)),
        F.when(~was_decided, output(quarantine, "raw", F.concat_ws(": ", F.col("topic"), F.col("status"))))))
    rows = framed.select("partition", "offset", F.explode(published).alias("record")).select(
        "partition", "offset", "record.*")
    return (rows.writeStream.format("parquet").option("path", out).partitionBy("topic")
            .option("checkpointLocation", checkpoint).trigger(**TRIGGER).start())
