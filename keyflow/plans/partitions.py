"""Routing by the zoo partitioner: assignments, load per partition, co-partitioned layout, feeding by partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.partitioner import with_partition
from keyflow.operators import changelog as cl
from keyflow.operators.allocation import DECISION_COLUMNS, allocate
from keyflow.plans import inputs
from keyflow.session import output_dir
from keyflow.sources.sinks import write_records
from keyflow.sources.tables import SCHEMAS, read_records


def zoo_partition_assignment(spark: SparkSession, data_dir: str, counts: tuple[int, ...] = (8, 32)) -> DataFrame:
    parcels = inputs.food_parcels(spark, data_dir).select("zoo_id")
    changes = inputs.animal_changes(spark, data_dir).select("zoo_id")
    zoos = parcels.unionByName(changes).filter(F.col("zoo_id").isNotNull()).distinct()
    ns = F.explode(F.array(*[F.lit(n) for n in counts])).alias("n")
    return with_partition(zoos.select("zoo_id", ns), "zoo_id", "n")


def partition_balance(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Parcels and zoos per partition when parcels are routed by zoo."""
    parcels = inputs.food_parcels(spark, data_dir).filter(F.col("zoo_id").isNotNull())
    once = parcels.select("zoo_id", "seq").dropDuplicates(["zoo_id", "seq"])
    per_zoo = once.groupBy("zoo_id").agg(F.count("*").alias("parcels"))
    routed = with_partition(per_zoo, "zoo_id", n).select("partition", "parcels", F.lit(1).alias("zoos"))
    j = _every_partition(spark, n, routed, ["parcels", "zoos"])
    # One row per partition: the total is a window over those n rows.
    total = F.sum("parcels").over(Window.partitionBy())
    return j.select(
        "partition", F.col("parcels").cast("long").alias("parcels"), F.col("zoos").cast("long").alias("zoos"),
        F.try_divide("parcels", total).cast("double").alias("share"))


def _every_partition(spark: SparkSession, n: int, rows: DataFrame, counts: list[str]) -> DataFrame:
    """Sum ``counts`` per partition, with a zero row for every partition in ``[0, n)``.

    A union with zero rows rather than an outer join keeps Spark from inferring
    a not-null filter on the partition number and pushing the whole hash
    expression down into the scan.
    """
    zeros = spark.range(n).select(F.col("id").cast("int").alias("partition"),
                                  *[F.lit(0).cast("long").alias(c) for c in counts])
    both = zeros.unionByName(rows.select("partition", *[F.col(c).cast("long") for c in counts]))
    return both.groupBy("partition").agg(*[F.sum(c).cast("long").alias(c) for c in counts])


def co_partition(parcels: DataFrame, changes: DataFrame, n: int, out: str) -> dict[str, str]:
    """Write parcels (by zoo_id) and non-null changes (by value zoo) split by partition.

    Each output is laid out in folders ``partition=<p>``, so a reader of one
    partition gets a zoo's parcels and members together.
    """
    routed_parcels = with_partition(parcels.filter(F.col("zoo_id").isNotNull()), "zoo_id", n)
    routed_changes = with_partition(
        changes.filter(F.col("value").isNotNull() & F.col("value.zoo_id").isNotNull()), "value.zoo_id", n)
    paths = {"parcels": f"{out}/parcels", "changes": f"{out}/changes"}
    for rows, name in ((routed_parcels, "parcels"), (routed_changes, "changes")):
        # A part of each partition per task: the second column splits a partition over many writers.
        tasks = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // n)
        spread = rows.repartition("partition", F.pmod(F.col("seq"), F.lit(tasks)))
        write_records(spread, paths[name], partition_by=["partition"])
    return paths


def co_partition_by_zoo(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    parcels = cl.distinct_arrivals(read_records(spark, data_dir, "food_parcels"), ["seq"])
    changes = cl.distinct_arrivals(read_records(spark, data_dir, "animal_changes"), ["seq"])
    paths = co_partition(parcels, changes, n, output_dir(spark, "co-partition"))
    p = spark.read.schema("partition int").parquet(paths["parcels"]).select(
        "partition", F.lit(1).alias("parcel_rows"), F.lit(0).alias("change_rows"))
    c = spark.read.schema("partition int").parquet(paths["changes"]).select(
        "partition", F.lit(0).alias("parcel_rows"), F.lit(1).alias("change_rows"))
    return _every_partition(spark, n, p.unionByName(c), ["parcel_rows", "change_rows"])


def feed_partitions(spark: SparkSession, paths: dict[str, str], partition: int | None = None) -> DataFrame:
    """Decide the parcels of a layout that ``co_partition`` wrote, or of one ``partition`` of it.

    Only the folders of that partition are read.  A zoo lies in one partition, so
    its decisions are the same whether it runs alone or with all others.
    """
    def rows(name: str, table: str) -> DataFrame:
        schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[table]] + ["partition int"])
        df = spark.read.schema(schema).parquet(paths[name])
        return df if partition is None else df.filter(F.col("partition") == partition)

    changes = cl.flatten_changes(rows("changes", "animal_changes"))
    members = changes.select("seq", F.col("partition").alias("part"), "zoo_id",
                             F.col("value_animal_id").alias("animal_id"), "max_calories")
    parcels = inputs.valid_parcels(rows("parcels", "food_parcels")).withColumnRenamed("partition", "part")
    return allocate(members, parcels).select(F.col("part").alias("partition"), *DECISION_COLUMNS)


def feed_by_partition(spark: SparkSession, data_dir: str, n: int = 8, out: str | None = None) -> DataFrame:
    """Lay out members and parcels by partition under ``out``, then feed from that layout.

    Writes ``parcels``, ``changes``, ``decisions`` and ``quarantine`` (invalid parcels with
    the reason).  ``feed_partitions`` runs one partition of the layout again.
    """
    out = out or output_dir(spark, "partition-feeding")
    parcels = inputs.food_parcels(spark, data_dir)
    paths = co_partition(parcels, read_records(spark, data_dir, "animal_changes"), n, out)
    write_records(inputs.parcel_quarantine(parcels).dropDuplicates(["seq"]), f"{out}/quarantine")
    decisions = feed_partitions(spark, paths)
    write_records(decisions, f"{out}/decisions")
    return spark.read.schema(decisions.schema).parquet(f"{out}/decisions")
