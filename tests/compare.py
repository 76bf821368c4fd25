"""Compare a Spark result with rows from DuckDB, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("animal_changes", "food_parcels", "status_log", "wire_records", "avro_schemas", "events")


def normalize(value):
    if value is None:
        return None
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    return value


def duckdb_rows(data_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    index = [names.index(c) for c in columns]
    return [tuple(normalize(r[i]) for i in index) for r in rows]


def spark_rows(df) -> list[tuple]:
    return [tuple(normalize(v) for v in r) for r in df.collect()]


def same_rows(left: list[tuple], right: list[tuple]) -> bool:
    return sorted(map(repr, left)) == sorted(map(repr, right))
