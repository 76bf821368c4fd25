"""Framed Avro encoding and decoding, record sizes, and the zoo partitioner."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.functions import avro
from keyflow.functions.partitioner import with_partition

SIMPLE = avro.record_type("SimpleCC", [("a", "int")])
SIMPLE_TEXT = json.dumps(SIMPLE)


def murmur2(data: bytes) -> int:
    m = 0x5BD1E995
    h = (0x9747B28C ^ len(data)) & 0xFFFFFFFF
    blocks = len(data) // 4
    for i in range(blocks):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * m) & 0xFFFFFFFF
        k ^= k >> 24
        k = (k * m) & 0xFFFFFFFF
        h = ((h * m) & 0xFFFFFFFF) ^ k
    tail, base = len(data) % 4, blocks * 4
    if tail >= 3:
        h ^= data[base + 2] << 16
    if tail >= 2:
        h ^= data[base + 1] << 8
    if tail >= 1:
        h = ((h ^ data[base]) * m) & 0xFFFFFFFF
    h = ((h ^ (h >> 13)) * m) & 0xFFFFFFFF
    return h ^ (h >> 15)


def shortest_bytes(v: int) -> bytes:
    n = 1
    while not -(1 << (8 * n - 1)) <= v < (1 << (8 * n - 1)):
        n += 1
    return v.to_bytes(n, "big", signed=True)


def partition_of(v: int, n: int) -> int:
    return (murmur2(shortest_bytes(v)) & 0x7FFFFFFF) % n


def partitions(spark, ids, n):
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    return [r.partition for r in with_partition(df, "id", n).orderBy("id").collect()]


def test_known_partitions(spark):
    assert partitions(spark, [1, 2], 8) == [1, 5]
    assert partitions(spark, [10, 127, 128, 32768, 1000000], 8) == [4, 4, 5, 4, 5]


@pytest.mark.parametrize("n", [1, 2, 8, 16])
def test_partitions_in_range(spark, n):
    got = with_partition(spark.range(1, 1001), "id", n)
    assert got.filter((F.col("partition") < 0) | (F.col("partition") >= n)).count() == 0


@pytest.mark.parametrize("n", [1, 8, 16, 32])
def test_partition_balance(spark, n):
    counts = with_partition(spark.range(1, 1_000_001), "id", n).groupBy("partition").count().collect()
    assert len(counts) == n
    assert all(int(r["count"] * 100 / 1_000_000) == 100 // n for r in counts)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1), min_size=1, max_size=20, unique=True))
def test_partitioner_matches_byte_level_hash(spark, ids):
    assert partitions(spark, sorted(ids), 32) == [partition_of(v, 32) for v in sorted(ids)]


def test_simple_record_bytes_and_round_trip(spark):
    df = spark.createDataFrame([(1,), (None,)], "a int")
    rec = F.when(F.col("a").isNotNull(), avro.encode_record(1, SIMPLE, ["a"]))
    rows = df.select("a", rec.alias("b")).collect()
    encoded = {r.a: r.b for r in rows}
    assert bytes(encoded[1]) == bytes.fromhex("000000000102")
    assert encoded[None] is None
    assert avro.decode_body(bytes(encoded[1])[5:], SIMPLE_TEXT) == {"a": 1}


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1),
                          st.one_of(st.none(), st.text(max_size=30))), min_size=1, max_size=10))
def test_column_encoder_matches_python_codec(spark, values):
    schema = avro.record_type("R", [("n", "long"), ("note", ["null", "string"])])
    text = json.dumps(schema)
    df = spark.createDataFrame(values, "n long, note string")
    rows = df.select("n", "note", avro.encode_record(3, schema, ["n", "note"]).alias("b")).collect()
    for r in rows:
        body = bytes(r.b)[5:]
        assert body == avro.encode_body({"n": r.n, "note": r.note}, text)
        assert avro.decode_body(body, text) == {"n": r.n, "note": r.note}


def test_truncated_and_trailing_bodies_are_refused():
    body = avro.encode_body({"a": 300}, SIMPLE_TEXT)
    with pytest.raises(avro.AvroError):
        avro.decode_body(body[:-1], SIMPLE_TEXT)
    with pytest.raises(avro.AvroError):
        avro.decode_body(body + b"\x00", SIMPLE_TEXT)


SIZE_KEY = avro.record_type("SizeKey", [("str1", "string")])
SIZE_VALUE = avro.record_type("SizeValue", [
    ("id", "int"), ("fkId1", "int"), ("fkId2", "int"), ("fkId3", "int"),
    *[(f"str{i}", "string") for i in range(1, 7)],
    ("frs", {"type": "array", "items": "long"}), ("fts", {"type": "array", "items": "long"})])
SIZE_LIST = avro.record_type("SizeList", [("values", {"type": "array", "items": SIZE_VALUE})])


VALUE_SQL = ("named_struct('id', 1, 'fkId1', 2, 'fkId2', 3, 'fkId3', 4, "
             + ", ".join(f"'str{i}', repeat('a', 15)" for i in range(1, 7))
             + ", 'frs', sequence(1L, 10L), 'fts', sequence(1L, 10L))")


@pytest.mark.parametrize("count,expected", [(None, 150), (5000, 620029), (10000, 1240030)])
def test_record_sizes(spark, count, expected):
    key = avro.encode_record(1, SIZE_KEY, ["repeat('k', 15)"])
    if count is None:
        value = F.expr(avro.frame_sql(2, avro.encode_hex_sql(VALUE_SQL, SIZE_VALUE)))
    else:
        value = avro.encode_record(2, SIZE_LIST, [f"transform(sequence(1, {count}), i -> {VALUE_SQL})"])
    size = spark.range(1).select((F.octet_length(key) + F.octet_length(value)).alias("n")).first().n
    assert size == expected
    assert (size > 1048576) == (count == 10000)


def test_partition_balance_and_layout_match_byte_level_hash(spark, sf001):
    import pandas as pd

    from keyflow.plans import partitions
    parcels = pd.read_parquet(f"{sf001}/food_parcels.parquet").drop_duplicates("seq").dropna(subset=["zoo_id"])
    parcels["p"] = [partition_of(int(z), 8) for z in parcels.zoo_id]
    expected = parcels.groupby("p").agg(parcels=("seq", "size"), zoos=("zoo_id", "nunique"))
    got = {r.partition: (r.parcels, r.zoos) for r in partitions.partition_balance(spark, sf001).collect()}
    assert got == {p: (expected.parcels.get(p, 0), expected.zoos.get(p, 0)) for p in range(8)}
    changes = pd.read_parquet(f"{sf001}/animal_changes.parquet").drop_duplicates("seq")
    routed = pd.Series([partition_of(int(v["zoo_id"]), 8) for v in changes.value if v is not None]).value_counts()
    layout = {r.partition: (r.parcel_rows, r.change_rows) for r in partitions.co_partition_by_zoo(spark, sf001).collect()}
    assert layout == {p: (expected.parcels.get(p, 0), routed.get(p, 0)) for p in range(8)}


def test_published_seed_records_decode_and_route(spark, sf001):
    import pandas as pd

    from keyflow.plans import wire
    schemas = {r.schema_id: r.schema for r in pd.read_parquet(f"{sf001}/avro_schemas.parquet").itertuples()}
    status = pd.read_parquet(f"{sf001}/status_log.parquet").drop_duplicates("seq").sort_values("seq")
    seed = {(r.zoo_id, r.animal_id): r.fill for r in status.itertuples()}
    rows = wire.publish_seed_state(spark, sf001).collect()
    assert len(rows) == len(seed)
    for r in rows:
        key, value = bytes(r.key), bytes(r.value)
        assert key[:5] == bytes.fromhex("000000000b") and value[:5] == bytes.fromhex("0000000008")
        assert avro.decode_body(key[5:], schemas[11]) == {"zooId": r.zoo_id, "animalId": r.animal_id}
        assert avro.decode_body(value[5:], schemas[8]) == {"fill": seed[(r.zoo_id, r.animal_id)]}
        assert r.partition == partition_of(r.zoo_id, 8)
