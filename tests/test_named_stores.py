"""User functions over named stores, and the feeding job from topic to topic, across restarts and replays."""

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.plans import wire
from keyflow.sources.tables import read_records
from keyflow.streaming import stores, topics

START = dt.datetime(2026, 3, 2)


def visits_function():
    class Visits(stores.StoreFunction):
        """Counts the visits of each guest of a house, and forgets a guest who leaves."""

        stores = {"visits": stores.StoreSpec("guest string", "n int"), "last": stores.StoreSpec("guest string", "seq long")}
        output = "seq long, house long, visits int, guests string, before long"

        def init(self, named):
            self.visits, self.last, self.opened = named["visits"], named["last"], True

        def process(self, row):
            assert self.opened
            if row.leaves:
                self.visits.remove(row.guest)
            else:
                self.visits.put(row.guest, self.visits.get(row.guest, 0) + 1)
            yield row.seq, row.house, self.visits.get(row.guest), ",".join(self.visits.keys()), self.last.get(row.guest)
            self.last.put(row.guest, row.seq)

        def close(self):
            self.opened = False

    return Visits()


def test_stores_outlive_restarts(spark, tmp_path):
    schema = "seq long, house long, guest string, leaves boolean"
    batches = [[(2, 1, "bo", False), (1, 1, "al", False)], [(3, 1, "al", False), (4, 2, "al", False)],
               [(6, 1, "cy", False), (5, 1, "al", True), (7, 1, "al", False)]]
    for batch in batches:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        rows = stores.run_function(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"), ["house"], ["seq"],
                                   visits_function())
        rows.writeStream.format("parquet").option("path", f"{tmp_path}/out").option(
            "checkpointLocation", f"{tmp_path}/cp").trigger(availableNow=True).start().awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/out").collect())
    assert got == [(1, 1, 1, "al", None), (2, 1, 1, "al,bo", None), (3, 1, 2, "al,bo", 1), (4, 2, 1, "al", None),
                   (5, 1, None, "bo", 3), (6, 1, 1, "bo,cy", None), (7, 1, 1, "al,bo,cy", 5)]
    visits = stores.read_store(spark, f"{tmp_path}/cp", "visits")
    assert sorted(tuple(r) for r in visits.collect()) == [(1, "al", 1), (1, "bo", 1), (1, "cy", 1), (2, "al", 1)]
    assert stores.read_store(spark, f"{tmp_path}/cp", "last").count() == 4


def test_many_groups_share_a_call_into_the_state(spark, tmp_path):
    schema = "seq long, house long, guest string, leaves boolean"
    spark.createDataFrame([(n, n, "al", False) for n in range(500)], schema).write.parquet(f"{tmp_path}/in")
    rows = stores.run_function(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"), ["house"], ["seq"], visits_function())
    rows.writeStream.format("parquet").option("path", f"{tmp_path}/out").option(
        "checkpointLocation", f"{tmp_path}/cp").trigger(availableNow=True).start().awaitTermination()
    assert {r.house for r in spark.read.parquet(f"{tmp_path}/out").filter("visits = 1").collect()} == set(range(500))
    kept = spark.read.format("statestore").option("stateVarName", "visits").load(f"{tmp_path}/cp")
    assert kept.count() == 500 and kept.select("key").distinct().count() <= stores.BUCKETS


def test_a_store_takes_one_call_to_read_and_one_to_write():
    class Kept:
        rows, calls = [(1, [5], [50]), (2, [7, 8], [70, 80])], []

        def get(self):
            self.calls.append("get")
            return iter(self.rows)

        def put(self, rows):
            self.calls.append("put")
            self.rows = rows

    store = stores.Store(Kept())
    for house in (2, 3, 2):
        store.open((house,))
        for guest in range(100):
            store.put(guest, store.get(guest, 0) + 1)
    store.save()
    assert Kept.calls == ["get", "put"]
    kept = {house: dict(zip(keys, values)) for house, keys, values in store._state.rows}
    assert kept[1] == {5: 50} and kept[2] == {guest: 2 for guest in range(100)} | {7: 72, 8: 82} and len(kept[3]) == 100


def test_records_seen_take_a_call_for_each_span_of_time(spark):
    """Not one for each record, and no span is read that a micro-batch has no records of."""
    class Seen(dict):
        calls = []

        def getValue(self, key):
            self.calls.append(key)
            return self.get(key)

        def updateValue(self, key, value):
            self[key] = value

    class Handle:
        def getListState(self, *_):
            return None

        def getMapState(self, *_):
            return Seen()

    group = T.StructType([T.StructField("house", T.LongType())])
    processor = stores.FunctionProcessor(stores.StoreFunction(), group, ["seq", "kind"], pa.schema([]), "day")
    processor.init(Handle())

    def unseen(*records):
        rows = [dict(zip(("seq", "kind", "day", "house"), record)) for record in records]
        return sorted((r["seq"], r["kind"]) for r in processor._unseen(pa.Table.from_pylist(rows)).to_pylist())

    assert unseen(*[(seq, 0, seq // 500, 1) for seq in range(1000)] * 2) == [(seq, 0) for seq in range(1000)]
    assert Seen.calls == [(0, 0), (1, 0)]
    assert unseen((999, 0, 1, 1), (999, 1, 1, 1), (1500, 0, 3, 1), (1400, 0, 3, 1), (1500, 0, 3, 1)) == [
        (999, 1), (1400, 0), (1500, 0)]
    assert sorted(Seen.calls[2:]) == [(1, 0), (1, 1), (3, 0)]


@pytest.fixture(scope="module")
def published(spark, data_root, tmp_path_factory):
    """Topics published from the odd records in three parts, the last of which ran twice."""
    root = tmp_path_factory.mktemp("topics")
    records = read_records(spark, f"{data_root}/odd", "wire_records").filter("topic IN ('animals', 'food')")
    registry = read_records(spark, f"{data_root}/odd", "avro_schemas")
    cuts = records.select(F.unix_micros("ts").alias("t")).approxQuantile("t", [0.3, 0.7], 0.01)

    def run():
        source = spark.readStream.schema(records.schema).parquet(f"{root}/in")
        topics.feed_topics_stream(source, registry, f"{root}/out", f"{root}/cp").awaitTermination()

    for low, high in zip([0, *cuts], [*cuts, 2 ** 62]):
        records.filter(F.unix_micros("ts").between(int(low), int(high) - 1)).write.mode("append").parquet(f"{root}/in")
        run()
    # As if the query had failed after writing its last batch and before noting it as done.
    for note in ("2", ".2.crc"):
        (Path(root) / "cp" / "commits" / note).unlink()
    run()
    return spark.read.parquet(f"{root}/out").cache()


def test_topics_hold_the_decisions_of_the_batch_job(spark, data_root, published):
    expected = wire.feed_from_wire(spark, f"{data_root}/odd").cache()
    decoded = wire.decode_wire(published, read_records(spark, f"{data_root}/odd", "avro_schemas")).select(
        "topic", "partition", "offset", *[F.from_json(f"{part}_json", "map<string, long>").alias(part) for part in wire.PARTS])
    rows = {topic: {} for topic in ("processed-food", "animal-status", "feed-quarantine")}
    for r in decoded.collect():
        assert (r.partition, r.offset) not in rows[r.topic] or r.topic == "feed-quarantine"
        rows[r.topic][r.partition, r.offset] = r.key, r.value
    assert rows["processed-food"] == {(r.partition, r.offset): ({"foodId": r.food_id}, {
        "foodId": r.food_id, "foodCalories": r.calories, "zooId": r.zoo_id, "animalId": r.animal_id,
        "animalCalorieFill": r.fill}) for r in expected.collect()}
    assert rows["animal-status"] == {(r.partition, r.offset): ({"zooId": r.zoo_id, "animalId": r.animal_id}, {"fill": r.fill})
                                     for r in expected.filter("status = 'accepted'").collect()}


def test_undecodable_records_are_kept_as_they_came(spark, data_root, published):
    bad = wire.wire_quarantine(spark, f"{data_root}/odd").filter("topic IN ('animals', 'food')")
    expected = bad.select("topic", "partition", "offset").distinct().count()
    kept = published.filter("topic = 'feed-quarantine'")
    assert kept.count() == expected > 0
    assert kept.filter("reason IS NULL OR (key IS NULL AND value IS NULL)").count() == 0
