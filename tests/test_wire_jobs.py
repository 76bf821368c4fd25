"""Decoding the raw topics: statuses, round trips and typed records."""

from pyspark.sql import functions as F

from keyflow.functions import avro
from keyflow.plans import feeding, membership, wire


def test_decodable_records_round_trip(spark, sf001):
    rt = wire.wire_round_trip(spark, sf001)
    assert rt.count() > 0
    assert rt.filter(~F.col("key_same") | ~F.col("value_same")).count() == 0


def test_statuses_cover_every_record(spark, odd_dir):
    d = wire.decode_wire_records(spark, odd_dir)
    statuses = {r.key_status for r in d.select("key_status").distinct().collect()} | \
        {r.value_status for r in d.select("value_status").distinct().collect()}
    assert statuses <= {"ok", "null", "bad_magic", "unknown_schema", "bad_body"}
    bad = d.filter(~F.col("key_status").isin("ok", "null") | ~F.col("value_status").isin("ok", "null")).count()
    assert bad == wire.wire_quarantine(spark, odd_dir).select("topic", "partition", "offset").distinct().count()
    assert d.filter((F.col("value_status") == "ok") & F.col("value_json").isNull()).count() == 0


def test_encoded_status_records_decode_to_the_statuses(spark, sf001):
    registry = {r.schema_id: r.schema for r in wire.schema_registry(spark, sf001).collect()}
    fills = {r.seq: r.fill for r in feeding.animal_status_updates(spark, sf001).collect()}
    rows = wire.encode_status_records(spark, sf001).collect()
    assert {r.seq for r in rows} == fills.keys()
    for r in rows:
        assert bytes(r.key)[:5] == bytes.fromhex("0000000007")
        assert bytes(r.value)[:5] == bytes.fromhex("0000000008")
        assert r.fits_int == all(-2 ** 31 <= n < 2 ** 31 for n in (r.zoo_id, r.animal_id, fills[r.seq]))
        if r.fits_int:
            assert avro.decode_body(bytes(r.key)[5:], registry[7]) == {"zooId": r.zoo_id, "animalId": r.animal_id}
            assert avro.decode_body(bytes(r.value)[5:], registry[8]) == {"fill": fills[r.seq]}


def test_encoded_history_equals_encoding_the_history(spark, sf001):
    direct = membership.membership_records(membership.zoo_membership_history(spark, sf001))
    shared = membership.encoded_history(membership.valid_animal_changes(spark, sf001))
    assert direct.exceptAll(shared).count() == 0
    assert shared.exceptAll(direct).count() == 0


def test_encoded_members_decode_to_the_history(spark, sf001):
    registry = {r.schema_id: r.schema for r in wire.schema_registry(spark, sf001).collect()}
    history = membership.zoo_membership_history(spark, sf001)
    rows = membership.membership_records(history).join(history, ["seq", "step", "zoo_id"]).toLocalIterator()
    for r in rows:
        decoded = avro.decode_body(bytes(r.value)[5:], registry[10])["animalValues"]
        assert decoded == [{"animalId": m.animal_id, "zooId": m.zoo_id, "maxCalories": m.max_calories}
                           for m in r.members]


def test_membership_record_sizes_match_encoded_records(spark, sf001):
    records = membership.membership_records(membership.zoo_membership_history(spark, sf001))
    sized = records.groupBy("zoo_id").agg(
        F.max(F.octet_length("key") + F.octet_length("value")).alias("max_bytes"))
    expected = {r.zoo_id: r.max_bytes for r in sized.collect()}
    got = {r.zoo_id: r.max_bytes for r in membership.oversize_membership_records(spark, sf001).collect()}
    assert got == expected


def test_feed_from_wire_accepts_within_caps(spark, sf001):
    d = wire.feed_from_wire(spark, sf001)
    assert d.count() == wire.decode_food_records(spark, sf001).count()
    assert d.filter((F.col("status") == "accepted") & (F.col("animal_id") < 0)).count() == 0


def test_decisions_encode_field_by_field(spark, sf001):
    registry = {r.schema_id: r.schema for r in wire.schema_registry(spark, sf001).collect()}
    decisions = {r.seq: r for r in feeding.feed_parcels(spark, sf001).collect()}
    rows = wire.processed_food_records(spark, sf001).collect()
    assert sorted(r.seq for r in rows) == sorted(decisions)
    for r in rows:
        d = decisions[r.seq]
        if r.fits_int:
            assert avro.decode_body(bytes(r.key)[5:], registry[5]) == {"foodId": d.food_id}
            assert avro.decode_body(bytes(r.value)[5:], registry[6]) == {
                "foodId": d.food_id, "foodCalories": d.calories, "zooId": d.zoo_id, "animalId": d.animal_id,
                "animalCalorieFill": d.fill}


def _python_last_fill(data_dir, topic):
    """Brute force: decode with the Python codec and keep the last record per key."""
    import pandas as pd
    records = pd.read_parquet(f"{data_dir}/wire_records.parquet").drop_duplicates(["topic", "partition", "offset"])
    schemas = {r.schema_id: r.schema for r in pd.read_parquet(f"{data_dir}/avro_schemas.parquet").itertuples()}
    rows = []
    for r in records[records.topic == topic].itertuples():
        try:
            key_id = int.from_bytes(r.key[1:5], "big")
            key = avro.decode_body(bytes(r.key)[5:], schemas[key_id]) if r.key[0] == 0 else None
            value = None if r.value is None else avro.decode_body(bytes(r.value)[5:], schemas[int.from_bytes(r.value[1:5], "big")])
            if r.value is not None and r.value[0] != 0:
                continue
        except (KeyError, avro.AvroError, TypeError, IndexError):
            continue
        if key is None:
            continue
        rows.append(((r.ts, r.partition, r.offset), key["zooId"], key["animalId"], value))
    last = {}
    for order, zoo, animal, value in sorted(rows, key=lambda x: x[0]):
        last[(zoo, animal)] = (value, order)
    return {k: (v["fill"], o[1], o[2]) for k, (v, o) in last.items() if v is not None}


def test_fill_state_from_changelog(spark, odd_dir):
    got = {(r.zoo_id, r.animal_id): (r.fill, r.partition, r.offset)
           for r in wire.fill_state_from_changelog(spark, odd_dir).collect()}
    assert got == _python_last_fill(odd_dir, "fill-store-changelog")


def test_status_topic_final_fill(spark, sf001):
    got = {(r.zoo_id, r.animal_id): (r.fill, r.partition, r.offset)
           for r in wire.status_topic_final_fill(spark, sf001).collect()}
    assert got == _python_last_fill(sf001, "animal-status")
    assert got


def _python_statuses(data_dir):
    """Brute force: classify and decode every part of every record in plain Python."""
    import json

    import pandas as pd
    records = pd.read_parquet(f"{data_dir}/wire_records.parquet").drop_duplicates(["topic", "partition", "offset"])
    schemas = {}
    for r in pd.read_parquet(f"{data_dir}/avro_schemas.parquet").itertuples():
        schemas.setdefault(r.schema_id, r.schema)

    def part(raw):
        if raw is None:
            return "null", None, None
        raw = bytes(raw)
        if len(raw) < 5 or raw[0] != 0:
            return "bad_magic", None, None
        sid = int.from_bytes(raw[1:5], "big")
        if sid not in schemas:
            return "unknown_schema", sid, None
        try:
            value = avro.decode_body(raw[5:], schemas[sid])
        except avro.AvroError:
            return "bad_body", sid, None
        return "ok", sid, json.dumps(value, sort_keys=True)

    out = {}
    for r in records.itertuples():
        out[(r.topic, r.partition, r.offset)] = (part(r.key), part(r.value))
    return out


def test_decode_statuses_match_python(spark, odd_dir):
    import json
    expected = _python_statuses(odd_dir)
    got = {}
    for r in wire.decode_wire_records(spark, odd_dir).collect():
        def norm(text):
            return None if text is None else json.dumps(json.loads(text), sort_keys=True)
        key_id = r.key_schema_id if r.key_status not in ("null", "bad_magic") else None
        value_id = r.value_schema_id if r.value_status not in ("null", "bad_magic") else None
        got[(r.topic, r.partition, r.offset)] = ((r.key_status, key_id, norm(r.key_json)),
                                                 (r.value_status, value_id, norm(r.value_json)))
    assert got == expected
    statuses = {s for parts in expected.values() for s, _, _ in parts}
    assert {"ok", "null", "bad_magic", "unknown_schema", "bad_body"} <= statuses


def _decoded_topics(data_dir):
    """Brute force: decoded animals and food records as Python tuples, in wire order keys."""
    import pandas as pd
    records = pd.read_parquet(f"{data_dir}/wire_records.parquet").drop_duplicates(["topic", "partition", "offset"])
    schemas = {}
    for r in pd.read_parquet(f"{data_dir}/avro_schemas.parquet").itertuples():
        schemas.setdefault(r.schema_id, r.schema)

    def decode(raw):
        if raw is None:
            return "null", None
        raw = bytes(raw)
        if len(raw) < 5 or raw[0] != 0 or int.from_bytes(raw[1:5], "big") not in schemas:
            return "bad", None
        try:
            return "ok", avro.decode_body(raw[5:], schemas[int.from_bytes(raw[1:5], "big")])
        except avro.AvroError:
            return "bad", None

    animals, food = [], []
    for r in records.itertuples():
        ks, key = decode(r.key)
        vs, value = decode(r.value)
        if r.topic == "animals" and ks == "ok" and vs in ("ok", "null"):
            animals.append((r.ts, r.partition, r.offset, key["animalId"], value))
        if r.topic == "food" and vs == "ok":
            food.append((r.ts, r.partition, r.offset, value))
    return animals, food


def test_membership_from_wire_matches_sequential_rules(spark, sf001):
    animals, _ = _decoded_topics(sf001)
    current, zoos, expected = {}, {}, []
    for ts, p, o, animal, value in sorted(animals, key=lambda x: (x[0], x[1], x[2])):
        if value is not None and value["animalId"] != animal:
            continue
        new = None if value is None else (value["animalId"], value["zooId"], value["maxCalories"])
        cur = current.get(animal)
        if new == cur:
            continue
        if cur is not None:
            zoos[cur[1]].discard(cur)
            expected.append((p, o, 0, cur[1], sorted(zoos[cur[1]])))
        if new is not None:
            zoos.setdefault(new[1], set()).add(new)
            expected.append((p, o, 1, new[1], sorted(zoos[new[1]])))
        current[animal] = new
    got = [(r.partition, r.offset, r.step, r.zoo_id, [tuple(m) for m in r.members])
           for r in wire.membership_from_wire(spark, sf001).collect()]
    assert sorted(got) == sorted(expected)


def test_feed_from_wire_matches_sequential_rules(spark, sf001):
    import bisect
    animals, food = _decoded_topics(sf001)
    events = [((ts, 0, p, o), ("m", v)) for ts, p, o, _, v in animals if v is not None]
    events += [((ts, 1, p, o), ("p", v)) for ts, p, o, v in food]
    caps, fills, ids, expected = {}, {}, {}, {}
    for (ts, kind, p, o), (what, v) in sorted(events, key=lambda e: e[0]):
        if what == "m":
            key = (v["zooId"], v["animalId"])
            if key not in caps:
                bisect.insort(ids.setdefault(v["zooId"], []), v["animalId"])
            caps[key] = v["maxCalories"]
            continue
        members = ids.get(v["zooId"], [])
        if not members:
            expected[(p, o)] = (-1, 0, "no_member")
            continue
        key = (v["zooId"], members[0])
        total = fills.get(key, 0) + v["calories"]
        if total <= caps[key]:
            fills[key] = total
            expected[(p, o)] = (members[0], total, "accepted")
        else:
            expected[(p, o)] = (-1, 0, "over_capacity")
    got = {(r.partition, r.offset): (r.animal_id, r.fill, r.status) for r in wire.feed_from_wire(spark, sf001).collect()}
    assert got == expected


def test_food_records_of_both_schema_versions(spark, sf001):
    _, food = _decoded_topics(sf001)
    got = {(r.partition, r.offset): r for r in wire.decode_food_records(spark, sf001).collect()}
    assert len(got) == len(food)
    assert {r.value_schema_id for r in got.values()} == {4, 12}
    for ts, p, o, value in food:
        r = got[(p, o)]
        assert (r.food_id, r.zoo_id, r.calories, r.note) == (
            value["foodId"], value["zooId"], value["calories"], value.get("note"))
    assert any(r.note for r in got.values())


def test_record_sizes_over_time_match_encoded_history(spark, sf001):
    import datetime as dt

    from keyflow.plans import tables
    history = membership.zoo_membership_history(spark, sf001)
    framed = membership.membership_records(history).select(
        "seq", "step", "zoo_id", (F.octet_length("key") + F.octet_length("value")).alias("bytes"))
    kept = tables.drop_unchanged_changes(spark, sf001).select("seq")
    changes = membership.valid_animal_changes(spark, sf001).select("seq", "ts").join(kept, "seq")
    rows = framed.join(history.select("seq", "step", "zoo_id", F.size("members").alias("n")),
                       ["seq", "step", "zoo_id"]).join(changes, "seq").collect()
    expected = {}
    for r in rows:
        day = (r.ts.replace(tzinfo=dt.timezone.utc) if r.ts.tzinfo is None else r.ts).date()
        k = (r.zoo_id, day)
        c, n, b = expected.get(k, (0, 0, 0))
        expected[k] = (c + 1, max(n, r.n), max(b, r.bytes))
    got = {(r.zoo_id, r.day): (r.rows, r.max_members, r.max_bytes)
           for r in membership.membership_record_sizes_over_time(spark, sf001).collect()}
    assert got == expected


def test_records_over_the_limit_are_written_apart(spark, odd_dir, tmp_path):
    audited = wire.record_size_audit(spark, odd_dir, limit=12, out=f"{tmp_path}/large")
    large = audited.filter("over_limit").select(*wire.RECORD_ID)
    written = spark.read.parquet(f"{tmp_path}/large")
    assert 0 < large.count() < audited.count()
    assert sorted(large.collect()) == sorted(written.select(*wire.RECORD_ID).collect())


def test_membership_history_decodes_the_records_once(spark, odd_dir, capsys):
    history = wire.membership_from_wire(spark, odd_dir)
    history.explain()
    assert "decode_part" not in capsys.readouterr().out
