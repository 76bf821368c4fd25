"""Record-level operators, table operators, retracting aggregates and sinks."""

import tempfile

from pyspark.sql import functions as F

from keyflow.functions import avro
from keyflow.operators import changelog as cl
from keyflow.operators.retraction import retracting_aggregate
from keyflow.operators import records
from keyflow.sources.sinks import fan_out, write_records

CHANGES = "seq long, animal_id long, deleted boolean, zoo_id long, max_calories long, id_mismatch boolean"


def test_record_projections(spark):
    df = spark.createDataFrame([(1, 10, 5), (2, 11, 7)], "seq long, zoo long, amount long")
    keyed = records.select_key(df, "zoo", "seq")
    assert keyed.schema["key"].dataType.simpleString() == "struct<zoo:bigint,seq:bigint>"
    mapped = records.map_values(keyed, F.col("amount") * 2)
    assert [r.value for r in mapped.orderBy("seq").collect()] == [10, 14]
    pairs = records.map_records(df, F.col("zoo"), F.struct("amount"), keep=["seq"])
    assert pairs.columns == ["seq", "key", "value"]
    assert records.filter_records(df, F.col("amount") > 5).count() == 1


def test_read_table_and_to_table(spark):
    rows = [(1, 1, False, 10, 5, False), (2, 1, False, 11, 6, False), (3, 2, False, 10, 1, False),
            (4, 2, True, None, None, False), (4, 2, True, None, None, False)]
    df = spark.createDataFrame(rows, CHANGES)
    table = cl.read_table(df, ["animal_id"], "seq", ["zoo_id", "max_calories"]).collect()
    assert [(r.animal_id, r.zoo_id, r.max_calories, r.last_seq) for r in table] == [(1, 11, 6, 2)]
    upserts = df.filter(~F.col("deleted"))
    keyed = cl.to_table(upserts, ["zoo_id", "animal_id"], "seq", ["max_calories"])
    assert sorted((r.zoo_id, r.animal_id, r.max_calories) for r in keyed.collect()) == \
        [(10, 1, 5), (10, 2, 1), (11, 1, 6)]


def test_retracting_aggregates(spark):
    rows = [(1, 1, False, 10, 5, False), (2, 2, False, 10, 6, False), (3, 1, False, 11, 5, False),
            (4, 2, True, None, None, False)]
    valid = cl.valid_changes(spark.createDataFrame(rows, CHANGES))
    deltas = cl.to_changelog(cl.drop_unchanged(valid))
    counts = {r.zoo_id: r["count"] for r in cl.aggregate_table(deltas, "zoo_id", "count").collect()}
    assert counts == {10: 0, 11: 1}
    sums = {r.zoo_id: r["sum"] for r in cl.aggregate_table(deltas, "zoo_id", "sum", value="max_calories").collect()}
    assert sums == {10: 0, 11: 5}
    sets = {r.zoo_id: r.members for r in cl.aggregate_table(deltas, "zoo_id", "set", member=F.col("animal_id")).collect()}
    assert sets == {10: [], 11: [1]}


def test_write_and_fan_out(spark):
    root = tempfile.mkdtemp(prefix="keyflow-sink-test-")
    df = spark.createDataFrame([(1, "accepted"), (2, "over_capacity")], "seq long, status string")
    write_records(df, f"{root}/all")
    assert spark.read.parquet(f"{root}/all").count() == 2
    written = fan_out(df, {"accepted": lambda d: d.filter("status = 'accepted'"),
                           "rejected": lambda d: d.filter("status <> 'accepted'")},
                      {"accepted": f"{root}/a", "rejected": f"{root}/r"})
    assert spark.read.parquet(written["accepted"]).count() == 1
    assert spark.read.parquet(written["rejected"]).count() == 1


def test_encode_records_frames_key_and_value(spark):
    key = avro.record_type("K", [("zooId", "int")])
    value = avro.record_type("V", [("fill", "int")])
    df = avro.encode_records(spark.createDataFrame([(3, 64)], "zoo long, fill long"), 7, key, ["zoo"], 8, value, ["fill"])
    r = df.first()
    assert bytes(r.key).hex() == "000000000706"
    assert bytes(r.value).hex() == "00000000088001"


def test_merges_are_idempotent(spark, sf001):
    from keyflow.plans import feeding, inputs, tables
    seed = feeding.seed_from_status_log(spark, sf001)
    updates = feeding.animal_status_updates(spark, sf001)
    once = feeding.merge_fill_updates(seed, updates)
    twice = feeding.merge_fill_updates(once, updates)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0

    flat = inputs.animal_changes(spark, sf001)
    cutoff = 177361920000000000
    table = tables.current_animals_of(flat.filter(F.col("seq") < cutoff))
    batch = flat.filter((F.col("seq") >= cutoff) & ~F.col("id_mismatch"))
    fields = ["zoo_id", "max_calories"]
    merged = cl.merge_latest(table, batch, ["animal_id"], "seq", fields)
    again = cl.merge_latest(merged, batch, ["animal_id"], "seq", fields)
    whole = tables.current_animals_of(flat)
    assert merged.exceptAll(again).count() == 0 and again.exceptAll(merged).count() == 0
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


def test_retracting_aggregate_takes_any_state(spark):
    """A median, which no removal can be undone from, over state that the caller keeps as a sorted list."""
    deltas = spark.createDataFrame([(1, 1, 7, 5), (2, 1, 7, 1), (3, 1, 7, 9), (4, -1, 7, 5), (5, 1, 8, 2), (6, -1, 8, 2)],
                                   "seq long, op int, zoo_id long, cap long")
    rows = retracting_aggregate(
        deltas, "zoo_id", ["seq"], initial=tuple, add=lambda caps, row: tuple(sorted([*caps, row["cap"]])),
        subtract=lambda caps, row: caps[:caps.index(row["cap"])] + caps[caps.index(row["cap"]) + 1:],
        result=lambda caps: (caps[len(caps) // 2] if caps else None,), output="median long").collect()
    assert sorted(map(tuple, rows)) == [(1, 7, 5), (2, 7, 5), (3, 7, 5), (4, 7, 9), (5, 8, 2), (6, 8, None)]


def test_capped_sum_sorts_the_callers_columns_only(spark):
    from keyflow.operators.allocation import capped_running_sum

    rows = spark.createDataFrame([(1, 1, 3), (2, 1, 3), (3, 1, 2)], "seq long, zoo long, amount long")
    summed = capped_running_sum(rows, ["zoo"], ["seq"], "amount", 5)
    assert [r.accepted for r in summed.orderBy("seq").collect()] == [True, False, True]
    plan = summed._jdf.queryExecution().optimizedPlan().toString()
    assert "_capacity" not in plan[plan.index("Sort ["):]


def test_distinct_arrivals_make_more_partitions_for_more_rows(spark):
    rows = spark.range(2000).select((F.col("id") % 1000).alias("seq"), (F.col("id") % 1000 % 7).alias("food_id"))
    once = cl.distinct_arrivals(rows, ["seq"], cluster=["food_id"], task_rows=100)
    assert once.count() == 1000 and once.rdd.getNumPartitions() == 20
