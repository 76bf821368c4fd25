"""Ties between changes and records, deleted keys delivered again, and tables without rows."""

import datetime as dt

import duckdb
import pytest
from compare import normalize, same_rows, spark_rows

from keyflow.operators import changelog as cl
from keyflow.plans import feeding, partitions, tables
from keyflow.plans.tables_sql import FIRST_MEMBER_PER_PARCEL_SQL, PARCEL_MEMBER_LOOKUP_SQL
from keyflow.sources.tables import SCHEMAS


TIED_SQL = {"parcel_member_lookup": PARCEL_MEMBER_LOOKUP_SQL, "first_member_per_parcel": FIRST_MEMBER_PER_PARCEL_SQL}


@pytest.fixture(scope="module")
def tied_dir(spark, tmp_path_factory):
    """Parcels that share their seq with a zoo's first member, a lower one, and a new cap."""
    folder = str(tmp_path_factory.mktemp("tied"))
    ts = dt.datetime(2026, 3, 2)
    changes = [(1, ts, 5, (5, 10, 100)), (2, ts, 4, (4, 10, 50)), (3, ts, 4, (4, 10, 5)), (4, ts, 4, None)]
    parcels = [(seq, ts, 100 + seq, 10, 20) for seq in range(5)] + [(5, ts, 105, None, 20)]
    for name, rows in (("animal_changes", changes), ("food_parcels", parcels)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_change_with_the_seq_of_a_parcel_comes_first(spark, tied_dir):
    first = {r.seq: (r.animal_id, r.max_calories) for r in tables.first_member_per_parcel(spark, tied_dir).collect()}
    assert first == {0: (None, None), 1: (5, 100), 2: (4, 50), 3: (4, 5), 4: (4, 5), 5: (None, None)}
    members = {r.seq: [tuple(m) for m in r.members] for r in tables.parcel_member_lookup(spark, tied_dir).collect()}
    assert members == {0: [], 1: [(5, 100)], 2: [(4, 50), (5, 100)], 3: [(4, 5), (5, 100)], 4: [(4, 5), (5, 100)], 5: []}
    fed = {r.seq: r.animal_id for r in feeding.feed_parcels(spark, tied_dir).collect() if r.status == "accepted"}
    assert fed == {1: 5, 2: 4} and all(first[seq][0] == animal for seq, animal in fed.items())


@pytest.mark.parametrize("name", TIED_SQL)
def test_lookups_of_ties_match_their_sql(spark, tied_dir, name):
    found = getattr(tables, name)(spark, tied_dir)
    con = duckdb.connect()
    for table in ("animal_changes", "food_parcels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tied_dir}/{table}.parquet/*.parquet')")
    expected = con.execute(f"SELECT {', '.join(found.columns)} FROM ({TIED_SQL[name]})").fetchall()
    assert same_rows(spark_rows(found), [tuple(map(normalize, row)) for row in expected])


def test_deleted_key_stays_deleted_when_its_insert_comes_again(spark):
    kinds = "k int, v int, seq int, deleted boolean"
    table = spark.createDataFrame([], "k int, v int, last_seq int, deleted boolean")
    for batch in ([(1, 10, 1, False)], [(1, None, 2, True)], [(1, 10, 1, False)]):
        table = cl.merge_latest(table, spark.createDataFrame(batch, kinds), ["k"], "seq", ["v"], keep_deleted=True)
    assert table.filter("NOT deleted").count() == 0


def test_partition_jobs_on_empty_tables(spark, tmp_path):
    for name in ("food_parcels", "animal_changes"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    balance = partitions.partition_balance(spark, str(tmp_path)).collect()
    assert len(balance) == 8 and all(r.parcels == 0 and r.share is None for r in balance)
    assert partitions.co_partition_by_zoo(spark, str(tmp_path)).count() == 8
