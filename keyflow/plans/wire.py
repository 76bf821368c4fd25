"""Jobs over raw framed records of the topics, and the typed output topics.

Header checks (magic byte, schema id) and sizes are Column expressions; the
schema text is attached by a join with the schema registry table, which is a
fixed, small table and is broadcast; only bodies with a known schema reach the
Python codec.  Output records are encoded by staged SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import avro
from keyflow.functions.partitioner import with_partition
from keyflow.operators import changelog as cl
from keyflow.operators.allocation import allocate
from keyflow.plans.feeding import feeding_decisions, seed_from_status_log, statuses_of
from keyflow.plans.membership import Names, encoded_history, history_from_valid, valid_animal_changes
from keyflow.session import configure, output_dir
from keyflow.sources.schemas import newest_schema, with_framed
from keyflow.sources.sinks import write_records
from keyflow.sources.tables import read_records

RECORD_ID = ["topic", "partition", "offset"]
PARTS = ("key", "value")
MESSAGE_LIMIT = 1048576


def wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records, a record repeating an earlier (topic, partition, offset) once."""
    configure(spark)
    return cl.distinct_arrivals(read_records(spark, data_dir, "wire_records"), RECORD_ID)


def schema_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir, "avro_schemas")


def decode_wire(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Add per part: ``<part>_status``, ``<part>_schema_id``, ``<part>_json`` and ``<part>_same``.

    Status is ``null`` for a null part, ``bad_magic`` when it is under 5
    bytes or its first byte is not 0, ``unknown_schema`` when the registry
    lacks its id, ``bad_body`` when the body does not decode to exactly its
    length, else ``ok``.  ``<part>_same`` tells whether re-encoding the
    decoded record reproduces the part byte for byte.
    """
    texts = registry.select("schema_id", "schema").dropDuplicates(["schema_id"])
    out = records
    for part in PARTS:
        raw = F.col(part)
        out = out.withColumn(f"{part}_schema_id", F.when(avro.has_magic(raw), avro.schema_id_of(raw)))
        lookup = texts.select(F.col("schema_id").alias(f"{part}_schema_id"),
                              F.col("schema").alias(f"_{part}_schema"))
        out = out.join(lookup, f"{part}_schema_id", "left")
        decoded = avro.decode_part(raw, F.col(f"_{part}_schema"))
        out = out.withColumn(f"_{part}_dec", decoded)
        status = (F.when(raw.isNull(), F.lit("null"))
                  .when(~avro.has_magic(raw), F.lit("bad_magic"))
                  .when(F.col(f"_{part}_schema").isNull(), F.lit("unknown_schema"))
                  .when(~F.col(f"_{part}_dec.ok"), F.lit("bad_body"))
                  .otherwise(F.lit("ok")))
        out = (out.withColumn(f"{part}_status", status)
               .withColumn(f"{part}_json", F.col(f"_{part}_dec.json"))
               .withColumn(f"{part}_same", F.col(f"_{part}_dec.same"))
               .drop(f"_{part}_dec", f"_{part}_schema"))
    return out


def decoded_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_wire(wire_records(spark, data_dir), schema_registry(spark, data_dir))


def decode_wire_records(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Decode all records once; write them, and the parts that can't be decoded as a quarantine."""
    out = out or output_dir(spark, "decoded")
    decoded = decoded_wire(spark, data_dir)
    write_records(decoded, f"{out}/records")
    d = spark.read.schema(decoded.schema).parquet(f"{out}/records")
    write_records(quarantine_of(d), f"{out}/quarantine")
    return d.select("topic", "partition", "offset", "key_status", "value_status",
                    "key_schema_id", "value_schema_id", "key_json", "value_json")


def quarantine_of(decoded: DataFrame) -> DataFrame:
    """One row per undecodable part: the record, the part, the reason and its length."""
    bad = ("bad_magic", "unknown_schema", "bad_body")
    parts = F.array(*[F.struct(F.lit(p).alias("part"), F.col(f"{p}_status").alias("reason"),
                               F.octet_length(F.col(p)).alias("bytes")) for p in PARTS])
    exploded = decoded.select(*RECORD_ID, F.explode(parts).alias("q"))
    return exploded.filter(F.col("q.reason").isin(*bad)).select(
        *RECORD_ID, "q.part", "q.reason", F.col("q.bytes").cast("int").alias("bytes"))


def wire_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_of(decoded_wire(spark, data_dir))


def record_size_audit(spark: SparkSession, data_dir: str, limit: int = MESSAGE_LIMIT,
                      out: str | None = None) -> DataFrame:
    """Key plus value bytes per record; records over ``limit`` are also written to ``out``."""
    r = wire_records(spark, data_dir)
    size = (F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))).cast("long")
    write_records(r.filter(size > limit), out or output_dir(spark, "oversize-records"))
    return r.select(*RECORD_ID, size.alias("bytes"), (size > limit).alias("over_limit"))


def wire_schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    r = wire_records(spark, data_dir)
    parts = F.array(*[F.struct(F.lit(p).alias("part"), F.col(p).alias("raw")) for p in PARTS])
    framed = r.select("topic", F.explode(parts).alias("p")).filter(avro.has_magic(F.col("p.raw")))
    usage = framed.groupBy("topic", F.col("p.part").alias("part"),
                           avro.schema_id_of(F.col("p.raw")).alias("schema_id")).agg(F.count("*").alias("records"))
    registered = schema_registry(spark, data_dir).select(
        F.col("subject"), F.col("schema_id")).distinct().withColumn("registered", F.lit(True))
    subject = F.concat(F.col("topic"), F.lit("-"), F.col("part"))
    j = usage.join(registered, (subject == registered["subject"]) & (usage["schema_id"] == registered["schema_id"]), "left")
    return j.select("topic", "part", usage["schema_id"], "records",
                    F.coalesce(F.col("registered"), F.lit(False)).alias("registered"))


def wire_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    d = decoded_wire(spark, data_dir)
    usable = F.col("key_status").isin("ok", "null") & F.col("value_status").isin("ok", "null")
    return d.filter(usable).select(*RECORD_ID, F.col("key_same"), F.col("value_same"))


ANIMAL_JSON = "animalId bigint, zooId bigint, maxCalories bigint"


def animal_records(decoded: DataFrame) -> DataFrame:
    """Animals-topic records whose key decodes and whose value decodes or is null."""
    a = decoded.filter((F.col("topic") == "animals") & (F.col("key_status") == "ok")
                       & F.col("value_status").isin("ok", "null"))
    v = F.from_json(F.col("value_json"), ANIMAL_JSON)
    value = F.when(F.col("value_status") == "ok", F.struct(
        v["animalId"].alias("animal_id"), v["zooId"].alias("zoo_id"), v["maxCalories"].alias("max_calories")))
    return a.select("partition", "offset", "ts",
                    F.get_json_object("key_json", "$.animalId").cast("long").alias("animal_id"),
                    value.alias("value"))


def decode_animal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return animal_records(decoded_wire(spark, data_dir))


FOOD_JSON = "foodId bigint, zooId bigint, calories bigint, note string"


def food_records(decoded: DataFrame) -> DataFrame:
    f = decoded.filter((F.col("topic") == "food") & (F.col("value_status") == "ok"))
    v = F.from_json(F.col("value_json"), FOOD_JSON)
    key_id = F.when(F.col("key_status") == "ok", F.get_json_object("key_json", "$.foodId").cast("long"))
    return f.select("partition", "offset", "ts", key_id.alias("key_food_id"),
                    v["foodId"].alias("food_id"), v["zooId"].alias("zoo_id"), v["calories"].alias("calories"),
                    v["note"].alias("note"), "value_schema_id")


def decode_food_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return food_records(decoded_wire(spark, data_dir))


WIRE_ORDER = Names(order="ord")


def membership_from_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership history from the raw animals topic, ordered by (ts, partition, offset)."""
    animals = decoded_wire(spark, data_dir).filter(F.col("topic") == "animals")
    # Written once: the quarantine and every step of the history would decode the records again.
    decoded = spark.read.schema(animals.schema).parquet(write_records(animals, output_dir(spark, "animals-decoded")))
    write_records(quarantine_of(decoded), output_dir(spark, "animals-quarantine"))
    changes = animal_records(decoded).withColumn("ord", F.struct("ts", "partition", "offset"))
    flat = cl.flatten_changes(changes.drop("partition", "offset"), order="ord")
    valid = cl.valid_changes(flat, order="ord")
    h = history_from_valid(valid, WIRE_ORDER)
    return h.select(F.col("ord.partition").alias("partition"), F.col("ord.offset").alias("offset"),
                    "step", "zoo_id", "members")


def feed_from_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feeding decisions from the raw animals and food topics."""
    decoded = decoded_wire(spark, data_dir).filter(F.col("topic").isin("animals", "food"))
    write_records(quarantine_of(decoded), output_dir(spark, "feed-quarantine"))
    changes = animal_records(decoded).filter(F.col("value").isNotNull())
    members = changes.select(
        F.col("offset").alias("seq"), F.col("partition").alias("part"), "ts",
        F.col("value.zoo_id").alias("zoo_id"), F.col("value.animal_id").alias("animal_id"),
        F.col("value.max_calories").alias("max_calories"))
    food = food_records(decoded).filter(F.col("zoo_id").isNotNull() & F.col("calories").isNotNull())
    parcels = food.select(F.col("offset").alias("seq"), F.col("partition").alias("part"), "ts",
                          "food_id", "zoo_id", "calories")
    d = allocate(members, parcels, order=("ts", "kind", "part", "seq"))
    return d.select(F.col("part").alias("partition"), F.col("seq").alias("offset"), "food_id", "zoo_id",
                    "calories", "animal_id", "fill", "status")


ZOO_ANIMAL_FIELDS = {"zooId": "zoo_id", "animalId": "animal_id"}
DECISION_FIELDS = {"foodId": "food_id", "foodCalories": "calories", **ZOO_ANIMAL_FIELDS, "animalCalorieFill": "fill"}


def encode_status_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status update framed for the animal-status topic."""
    registry = schema_registry(spark, data_dir)
    s = statuses_of(feeding_decisions(spark, data_dir))
    s = with_framed(s, "key", newest_schema(registry, "animal-status-key"), ZOO_ANIMAL_FIELDS)
    s = with_framed(s, "value", newest_schema(registry, "animal-status-value"), {"fill": "fill"})
    return s.select("seq", "zoo_id", "animal_id", "key", "value",
                    avro.fits_int("zoo_id", "animal_id", "fill").alias("fits_int"))


def processed_food_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decision framed for the processed-food topic, written to its output."""
    registry = schema_registry(spark, data_dir)
    d = feeding_decisions(spark, data_dir)
    d = with_framed(d, "key", newest_schema(registry, "processed-food-key"), {"foodId": "food_id"})
    d = with_framed(d, "value", newest_schema(registry, "processed-food-value"), DECISION_FIELDS)
    out = d.select("seq", "key", "value", avro.fits_int(*DECISION_FIELDS.values()).alias("fits_int"))
    path = output_dir(spark, "processed-food")
    write_records(out, path)
    return spark.read.parquet(path)


def publish_seed_state(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """The seed fills as fill-store changelog records, with the partition that owns each zoo."""
    registry = schema_registry(spark, data_dir)
    placed = with_partition(seed_from_status_log(spark, data_dir), "zoo_id", n)
    placed = with_framed(placed, "key", newest_schema(registry, "fill-store-changelog-key"), ZOO_ANIMAL_FIELDS)
    placed = with_framed(placed, "value", newest_schema(registry, "fill-store-changelog-value"), {"fill": "fill"})
    return placed.select("zoo_id", "animal_id", "partition", "key", "value")


def membership_output_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history row framed for the zoo-animals topic, written to its output."""
    registry = schema_registry(spark, data_dir)
    ids = [newest_schema(registry, f"zoo-animals-{part}").schema_id for part in PARTS]
    out = encoded_history(valid_animal_changes(spark, data_dir), *ids)
    path = output_dir(spark, "zoo-animals")
    write_records(out, path)
    return spark.read.parquet(path)


FILL_KEY_JSON = "zooId bigint, animalId bigint"


def _keyed_fill_records(decoded: DataFrame, topic: str) -> DataFrame:
    """Records of a topic keyed by (zoo, animal) with a fill value; a null value is a tombstone."""
    r = decoded.filter((F.col("topic") == topic) & (F.col("key_status") == "ok")
                       & F.col("value_status").isin("ok", "null"))
    k = F.from_json(F.col("key_json"), FILL_KEY_JSON)
    return r.select(
        k["zooId"].alias("zoo_id"), k["animalId"].alias("animal_id"),
        F.get_json_object("value_json", "$.fill").cast("long").alias("fill"),
        (F.col("value_status") == "null").alias("deleted"),
        F.struct("ts", "partition", "offset").alias("ord"))


def _last_fill(records: DataFrame) -> DataFrame:
    latest = cl.latest_by_key(records, ["zoo_id", "animal_id"], "ord", ["fill"], deleted="deleted")
    return latest.select("zoo_id", "animal_id", "fill",
                         F.col("last_ord.partition").alias("partition"), F.col("last_ord.offset").alias("offset"))


def fill_state_from_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill state restored by replaying the fill store's changelog topic.

    Each decodable record of ``fill-store-changelog`` upserts the fill of its
    (zoo, animal) key, and a tombstone removes the key; the last record by
    (ts, partition, offset) wins.  This is how a restarted feeder rebuilds its
    store, and what a published seed state turns into.
    """
    return _last_fill(_keyed_fill_records(decoded_wire(spark, data_dir), "fill-store-changelog"))


def status_topic_final_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last fill per (zoo, animal) on the animal-status topic, to check a run's status output."""
    return _last_fill(_keyed_fill_records(decoded_wire(spark, data_dir), "animal-status"))


def unmatched_outputs(decoded: DataFrame) -> DataFrame:
    """Decisions and statuses that don't pair up: the counts of both per (zoo, animal, fill) where they differ.

    An accepted parcel gives one decision and one status, so a record that was
    lost or published twice leaves unequal counts.  Rejected parcels have no status.
    """
    ok = F.col("value_status") == "ok"
    decision = F.from_json("value_json", "zooId bigint, animalId bigint, animalCalorieFill bigint")
    key = F.from_json("key_json", FILL_KEY_JSON)
    decisions = decoded.filter((F.col("topic") == "processed-food") & ok).select(
        decision["zooId"].alias("zoo_id"), decision["animalId"].alias("animal_id"),
        decision["animalCalorieFill"].alias("fill"), F.lit(1).alias("decision")).filter("animal_id <> -1")
    statuses = decoded.filter((F.col("topic") == "animal-status") & ok & (F.col("key_status") == "ok")).select(
        key["zooId"].alias("zoo_id"), key["animalId"].alias("animal_id"),
        F.get_json_object("value_json", "$.fill").cast("long").alias("fill"), F.lit(0).alias("decision"))
    counts = decisions.unionByName(statuses).groupBy("zoo_id", "animal_id", "fill").agg(
        F.count_if(F.col("decision") == 1).alias("decisions"), F.count_if(F.col("decision") == 0).alias("statuses"))
    return counts.filter("decisions <> statuses")


def reconcile_output_topics(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Find decisions and statuses lost or published twice, in the two output topics of the feeding job.

    Both topics are decoded once into ``<out>/records``; undecodable parts go to ``<out>/quarantine``.
    """
    out = out or output_dir(spark, "reconciled")
    records = wire_records(spark, data_dir).filter(F.col("topic").isin("processed-food", "animal-status"))
    decoded = decode_wire(records, schema_registry(spark, data_dir))
    write_records(decoded, f"{out}/records")
    written = spark.read.schema(decoded.schema).parquet(f"{out}/records")
    write_records(quarantine_of(written), f"{out}/quarantine")
    return unmatched_outputs(written)
