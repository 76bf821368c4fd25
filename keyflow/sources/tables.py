"""Declared schemas of the feeding system's landed topics, and their readers.

Every table is read with its declared schema, never an inferred one, so a
changed file layout fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ANIMAL_VALUE = T.StructType([
    T.StructField("animal_id", T.LongType()),
    T.StructField("zoo_id", T.LongType()),
    T.StructField("max_calories", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "animal_changes": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("animal_id", T.LongType()),
        T.StructField("value", ANIMAL_VALUE),
    ]),
    "food_parcels": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("food_id", T.LongType()),
        T.StructField("zoo_id", T.LongType()),
        T.StructField("calories", T.LongType()),
    ]),
    "status_log": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("zoo_id", T.LongType()),
        T.StructField("animal_id", T.LongType()),
        T.StructField("fill", T.LongType()),
    ]),
    "wire_records": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]),
    "avro_schemas": T.StructType([
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("subject", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("schema", T.StringType()),
    ]),
    "events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_records(
    spark: SparkSession,
    data_dir: str,
    name: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read one landed topic with its declared schema, keeping every record.

    With ``streaming=True`` the same table is read as a file stream, where
    each new file is one or more micro-batches.
    """
    schema = SCHEMAS[name]
    if not streaming:
        return spark.read.schema(schema).parquet(table_path(data_dir, name))
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(table_path(data_dir, name))
