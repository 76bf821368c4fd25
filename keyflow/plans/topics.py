"""Jobs that publish tables as topics, upgrade archived topics and read published sets.

Schemas come from the schema table by subject (``<topic>-key``, ``<topic>-value``),
so a new schema version needs no change here.  Every job writes its topics under
``out``, or under a new folder when none is given, and returns what it wrote.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import avro
from keyflow.operators import changelog as cl
from keyflow.plans import inputs
from keyflow.plans.feeding import animal_feeding_summary
from keyflow.plans.wire import RECORD_ID, decode_wire, quarantine_of, schema_registry, wire_records
from keyflow.session import output_dir
from keyflow.sources.schemas import RecordSchema, newest_schema, record_of, with_framed
from keyflow.sources.sinks import write_records


def publish_input_topics(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The animal changelog and the parcels as framed records of topics ``animals`` and ``food``.

    A tombstone has a null value.  Parcels without a zoo or calories go to the quarantine.
    """
    out = out or output_dir(spark, "input-topics")
    registry = schema_registry(spark, data_dir)
    changes = cl.distinct_arrivals(inputs.animal_changes(spark, data_dir), ["seq"])
    animals = with_framed(changes, "key", newest_schema(registry, "animals-key"), {"animalId": "animal_id"})
    animals = with_framed(animals, "value", newest_schema(registry, "animals-value"), {
        "animalId": "value_animal_id", "zooId": "zoo_id", "maxCalories": "max_calories"})
    value_fits = F.col("deleted") | avro.fits_int("value_animal_id", "zoo_id", "max_calories")
    animals = animals.select("seq", "key", F.when(~F.col("deleted"), F.col("value")).alias("value"),
                             (avro.fits_int("animal_id") & value_fits).alias("fits_int"))

    parcels = cl.distinct_arrivals(inputs.food_parcels(spark, data_dir), ["seq"])
    write_records(inputs.parcel_quarantine(parcels), f"{out}/quarantine")
    food = with_framed(inputs.valid_parcels(parcels), "key", newest_schema(registry, "food-key"),
                       {"foodId": "food_id"})
    food = with_framed(food, "value", newest_schema(registry, "food-value"), {
        "foodId": "food_id", "zooId": "zoo_id", "calories": "calories"})
    food = food.select("seq", "key", "value", avro.fits_int("food_id", "zoo_id", "calories").alias("fits_int"))

    topics = [spark.read.schema(rows.schema).parquet(write_records(rows, f"{out}/{topic}")).select(
        F.lit(topic).alias("topic"), "*") for topic, rows in (("animals", animals), ("food", food))]
    return topics[0].union(topics[1])


def upgrade_records(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Records with both parts in the newest schema of their subject.

    Adds ``ok`` (false if a part can't be rewritten) and ``upgraded`` (a part's schema changed).
    """
    writers = registry.select("schema_id", "schema").dropDuplicates(["schema_id"])
    newest = registry.groupBy("subject").agg(F.max_by(F.struct("schema_id", "schema"), "version").alias("newest"))
    rows = records
    for part in ("key", "value"):
        raw = F.col(part)
        rows = rows.withColumns({
            f"{part}_id": F.when(avro.has_magic(raw), avro.schema_id_of(raw)),
            f"{part}_subject": F.concat("topic", F.lit(f"-{part}"))})
        rows = rows.join(writers.toDF(f"{part}_id", f"{part}_writer"), f"{part}_id", "left").join(
            newest.toDF(f"{part}_subject", f"{part}_newest"), f"{part}_subject", "left")
        rows = rows.withColumn(f"{part}_new", avro.upgrade_part(
            raw, F.col(f"{part}_writer"), F.col(f"{part}_newest.schema_id"), F.col(f"{part}_newest.schema")))
    changed = [F.coalesce(F.col(f"{p}_id") != F.col(f"{p}_newest.schema_id"), F.lit(False)) for p in ("key", "value")]
    ok = F.col("key_new.ok") & F.col("value_new.ok")
    return rows.select(
        *RECORD_ID, *[F.when(ok, F.col(f"{p}_new.frame")).otherwise(F.col(p)).alias(p) for p in ("key", "value")],
        (changed[0] | changed[1]).alias("upgraded"), ok.alias("ok"))


def upgrade_topic_schemas(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rewrite the archived topics in their newest schemas.

    Records lie under ``ok=true``, one folder a topic; those that can't be
    rewritten keep their bytes under ``ok=false``.
    """
    rows = upgrade_records(wire_records(spark, data_dir), schema_registry(spark, data_dir))
    path = write_records(rows, out or output_dir(spark, "upgraded-topics"), partition_by=["ok", "topic"])
    return spark.read.schema(rows.schema).parquet(path).filter("ok").select(*RECORD_ID, "key", "value", "upgraded")


def published_zoo_members(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The members in each zoo's latest set on topic ``zoo-animals``, one row each.

    Undecodable records replace nothing and go to the quarantine; a null value removes the zoo.
    """
    records = wire_records(spark, data_dir).filter(F.col("topic") == "zoo-animals")
    decoded = decode_wire(records, schema_registry(spark, data_dir))
    write_records(quarantine_of(decoded), out or output_dir(spark, "zoo-animals-quarantine"))
    sets = decoded.filter((F.col("key_status") == "ok") & F.col("value_status").isin("ok", "null")).select(
        F.get_json_object("key_json", "$.zooId").cast("long").alias("zoo_id"), "value_json",
        F.col("ts").alias("published_ts"), (F.col("value_status") == "null").alias("deleted"),
        F.struct("ts", "partition", "offset").alias("ord"))
    latest = cl.latest_by_key(sets, ["zoo_id"], "ord", ["value_json", "published_ts"], deleted="deleted")
    members = F.from_json("value_json", "animalValues array<struct<animalId: bigint, maxCalories: bigint>>")
    return latest.select("zoo_id", "published_ts", F.explode(F.array_distinct(members["animalValues"])).alias("m")).select(
        "zoo_id", F.col("m.animalId").alias("animal_id"), F.col("m.maxCalories").alias("max_calories"), "published_ts")


SUMMARY_TOPIC = "animal-feeding-summary"


def publish_feeding_summary(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The feeding summary as a new topic, with schemas derived from its row type.

    ``<out>/avro_schemas`` is the schema table with the two new schemas.
    """
    out = out or output_dir(spark, SUMMARY_TOPIC)
    registry = schema_registry(spark, data_dir)
    summary = animal_feeding_summary(spark, data_dir)
    parts = {"key": ("zoo_id", "animal_id"),
             "value": ("parcels_eaten", "calories_eaten", "final_fill", "max_calories")}
    last_id = registry.agg(F.max("schema_id")).first()[0] or 0
    rows, added = summary, []
    for schema_id, (part, columns) in enumerate(parts.items(), last_id + 1):
        record = record_of(f"FeedingSummary{part.title()}", summary.select(*columns).schema)
        rows = with_framed(rows, part, RecordSchema(schema_id, record), {c: c for c in columns})
        added.append((schema_id, f"{SUMMARY_TOPIC}-{part}", 1, json.dumps(record)))
    write_records(registry.unionByName(spark.createDataFrame(added, "schema_id int, subject string, version int, "
                                                                    "schema string")), f"{out}/avro_schemas")
    rows = rows.select("zoo_id", "animal_id", "key", "value")
    return spark.read.schema(rows.schema).parquet(write_records(rows, f"{out}/{SUMMARY_TOPIC}"))
