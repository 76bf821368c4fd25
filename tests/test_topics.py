"""Published, upgraded and read topics against plain Python decoding of every row."""

import json

import pandas as pd
import pytest

from keyflow.functions import avro
from keyflow.plans import feeding, topics, wire


def _schemas(data_dir):
    table = pd.read_parquet(f"{data_dir}/avro_schemas.parquet")
    newest = {r.subject: r.schema_id for r in table.sort_values("version").itertuples()}
    return {r.schema_id: r.schema for r in table.itertuples()}, newest


def _decode(frame, schemas):
    frame = bytes(frame)
    return int.from_bytes(frame[1:5], "big"), avro.decode_body(frame[5:], schemas[int.from_bytes(frame[1:5], "big")])


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_published_topics_decode_to_the_tables(spark, folder):
    schemas, newest = _schemas(folder)
    got = {(r.topic, r.seq): r for r in topics.publish_input_topics(spark, folder).collect()}
    expected = {}
    for r in spark.read.parquet(f"{folder}/animal_changes.parquet").collect():
        value = r.value and {"animalId": r.value.animal_id, "zooId": r.value.zoo_id, "maxCalories": r.value.max_calories}
        expected["animals", r.seq] = {"animalId": r.animal_id}, value
    for r in spark.read.parquet(f"{folder}/food_parcels.parquet").collect():
        if r.zoo_id is not None and r.calories is not None:
            expected["food", r.seq] = {"foodId": r.food_id}, {
                "foodId": r.food_id, "zooId": r.zoo_id, "calories": r.calories, "note": None}
    assert got.keys() == expected.keys()
    for (topic, seq), (key, value) in expected.items():
        row = got[topic, seq]
        numbers = [n for n in [*key.values(), *(value or {}).values()] if n is not None]
        assert row.fits_int == all(-2 ** 31 <= n < 2 ** 31 for n in numbers)
        if row.fits_int:
            assert _decode(row.key, schemas) == (newest[f"{topic}-key"], key)
            assert (row.value and _decode(row.value, schemas)) == (value and (newest[f"{topic}-value"], value))


def test_upgraded_records_keep_their_values(spark, folder):
    schemas, newest = _schemas(folder)
    raw = {(r.topic, r.partition, r.offset): r for r in spark.read.parquet(f"{folder}/wire_records.parquet").collect()}
    statuses = wire.decoded_wire(spark, folder).select("topic", "partition", "offset", "key_status", "value_status")
    usable = {r[:3] for r in statuses.collect() if {r[3], r[4]} <= {"ok", "null"}}
    result = topics.upgrade_topic_schemas(spark, folder)
    rows = result.collect()
    assert {r[:3] for r in rows} == {
        k for k in usable if all(raw[k][p] is None or f"{k[0]}-{p}" in newest for p in ("key", "value"))}
    for r in rows:
        old, changed = raw[r[:3]], False
        for part in ("key", "value"):
            if old[part] is None:
                assert r[part] is None
                continue
            old_id, before = _decode(old[part], schemas)
            new_id, after = _decode(r[part], schemas)
            assert new_id == newest[f"{r.topic}-{part}"]
            assert all(after[name] == before.get(name) for name in after)
            assert old_id != new_id or r[part] == old[part]
            changed |= old_id != new_id
        assert r.upgraded == changed
    again = topics.upgrade_records(result, wire.schema_registry(spark, folder))
    assert again.filter("upgraded OR NOT ok").count() == 0


def test_adapt_matches_fields_by_name():
    new = avro.parse_schema(json.dumps(avro.record_type("R", [("b", "int"), ("a", "string")]) | {}))
    assert list(avro.adapt({"a": "x", "gone": 1, "b": 2}, new).items()) == [("b", 2), ("a", "x")]
    with pytest.raises(avro.AvroError):
        avro.adapt({"a": "x"}, new)
    new["fields"][0]["default"] = 7
    assert avro.adapt({"a": "x"}, new) == {"b": 7, "a": "x"}


def test_published_members_are_the_last_sets(spark, folder):
    schemas, _ = _schemas(folder)
    last = {}
    records = spark.read.parquet(f"{folder}/wire_records.parquet").filter("topic = 'zoo-animals'").collect()
    for r in sorted(records, key=lambda r: (r.ts, r.partition, r.offset)):
        try:
            if r.key[0] or (r.value is not None and r.value[0]):
                continue
            zoo = _decode(r.key, schemas)[1]["zooId"]
            members = _decode(r.value, schemas)[1]["animalValues"] if r.value is not None else []
        except (avro.AvroError, KeyError, TypeError, IndexError):
            continue
        last[zoo] = {(zoo, m["animalId"], m["maxCalories"], r.ts) for m in members}
    got = [tuple(r) for r in topics.published_zoo_members(spark, folder).collect()]
    assert sorted(got) == sorted(set().union(*last.values()))


def test_feeding_summary_decodes_with_the_written_schemas(spark, folder, tmp_path):
    rows = topics.publish_feeding_summary(spark, folder, str(tmp_path / "out")).collect()
    schemas = {r.schema_id: r.schema for r in spark.read.parquet(str(tmp_path / "out" / "avro_schemas")).collect()}
    got = {tuple(_decode(r.key, schemas)[1].values()) + tuple(_decode(r.value, schemas)[1].values()) for r in rows}
    assert got == {tuple(r) for r in feeding.animal_feeding_summary(spark, folder).collect()}


def test_replay_in_event_time_order(spark, folder):
    """Against a plain loop over all rows in each order."""
    changes = {r.seq: r for r in spark.read.parquet(f"{folder}/animal_changes.parquet").collect()}
    parcels = {r.seq: r for r in spark.read.parquet(f"{folder}/food_parcels.parquet").collect()}
    rows = [(r, 0) for r in changes.values() if r.value is not None] + [
        (r, 1) for r in parcels.values() if r.zoo_id is not None and r.calories is not None]

    def decide(order):
        caps, fills, first, out = {}, {}, {}, {}
        for r, kind in sorted(rows, key=order):
            if kind == 0:
                zoo, animal = r.value.zoo_id, r.value.animal_id
                caps[zoo, animal] = r.value.max_calories
                first[zoo] = min(first.get(zoo, animal), animal)
                continue
            animal = first.get(r.zoo_id)
            total = fills.get((r.zoo_id, animal), 0) + r.calories
            if animal is None:
                out[r.seq] = "no_member", -1
            elif total <= caps[r.zoo_id, animal]:
                fills[r.zoo_id, animal] = total
                out[r.seq] = "accepted", animal
            else:
                out[r.seq] = "over_capacity", -1
        return out

    arrival = decide(lambda row: (row[0].seq, row[1]))
    replay = decide(lambda row: (row[0].ts, row[1], row[0].seq))
    expected = {(s, parcels[s].zoo_id, parcels[s].calories, *arrival[s], *replay[s])
                for s in arrival if arrival[s] != replay[s]}
    cols = ["seq", "zoo_id", "calories", "arrival_status", "arrival_animal_id", "replay_status", "replay_animal_id"]
    got = feeding.event_time_replay_diff(spark, folder).select(cols).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
