"""Framed Avro records: a zero byte, a 4-byte big-endian schema id, then the body.

Encoding is built as SQL expressions, so it runs in the JVM inside
whole-stage code generation: every number is written as the zigzag varint of
its 64-bit value (which equals Avro's ``int`` encoding inside the 32-bit
range), strings as length and UTF-8 bytes, an optional value as a union branch
index then the value, and an array as item count, items and a closing 0.

Decoding needs a parser that follows the writer's schema byte by byte, which
Column expressions cannot express for nested and variable-length types, so it
is a small Python codec applied to Arrow batches by a pandas UDF.  The schema
text travels with each row from a join against the registry table, and parsed
schemas are cached per worker.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import lru_cache
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAGIC = 0
HEADER_BYTES = 5

# ---------------------------------------------------------------------------
# Encoding as SQL expressions


def zigzag_sql(n: str) -> str:
    """Zigzag form of a 64-bit value: small magnitudes give small unsigned values."""
    v = f"CAST(({n}) AS BIGINT)"
    return f"(shiftleft({v}, 1) ^ shiftright({v}, 63))"


def varint_len_sql(u: str) -> str:
    """Bytes in the base-128 varint of ``u`` read as an unsigned 64-bit value."""
    cases = " ".join(f"WHEN ({u}) < {1 << (7 * k)}L THEN {k}" for k in range(1, 9))
    return f"(CASE WHEN ({u}) < 0 THEN 10 {cases} ELSE 9 END)"


def varint_hex_sql(u: str, length: str | None = None) -> str:
    """Hex digits of the base-128 varint of ``u`` (unsigned 64-bit).

    Byte ``i`` holds bits ``7i`` to ``7i+6``, with the high bit set on every
    byte but the last.  The first eight bytes are packed into one long and
    turned into hex at once; values of 2^56 and more need one or two bytes
    more, written the same way.  ``length`` may name a column already holding
    the varint's length.
    """
    length = length or varint_len_sql(u)

    def byte(i: int) -> str:
        more = f"(CASE WHEN {i} < {length} - 1 THEN 128L ELSE 0L END)"
        return f"((shiftrightunsigned({u}, {7 * i}) & 127L) | {more})"

    head_len = f"least({length}, 8)"
    head = " + ".join(
        f"(CASE WHEN {i} < {head_len} THEN shiftleft({byte(i)}, 8 * ({head_len} - 1 - {i})) ELSE 0L END)"
        for i in range(8))
    rest_len = f"({length} - 8)"
    rest = " + ".join(
        f"(CASE WHEN {i} < {rest_len} THEN shiftleft({byte(8 + i)}, 8 * ({rest_len} - 1 - {i})) ELSE 0L END)"
        for i in range(2))
    return (f"concat(lpad(hex({head}), 2 * {head_len}, '0'), "
            f"CASE WHEN {length} > 8 THEN lpad(hex({rest}), 2 * {rest_len}, '0') ELSE '' END)")


def with_number_hex(df: DataFrame, numbers: Sequence[tuple[str, str]]) -> DataFrame:
    """Add a hex column per (name, SQL expression) pair: the number's zigzag varint.

    The zigzag value and the varint length are computed as their own columns
    first, so every byte of the varint reads them instead of recomputing them.
    """
    if not numbers:
        return df
    zz = {f"_zz_{name}": F.expr(zigzag_sql(sql)) for name, sql in numbers}
    lengths = {f"_vl_{name}": F.expr(varint_len_sql(f"_zz_{name}")) for name, _ in numbers}
    hexes = {name: F.expr(varint_hex_sql(f"_zz_{name}", f"_vl_{name}")) for name, _ in numbers}
    return df.withColumns(zz).withColumns(lengths).withColumns(hexes).drop(*zz, *lengths)


def with_record(df: DataFrame, out: str, schema_id: int, avro_record: dict, values: Sequence[str]) -> DataFrame:
    """Add binary column ``out``: the frame of a record whose fields take the SQL ``values``.

    Numeric fields are encoded in staged columns (``with_number_hex``); other
    fields inline.
    """
    numbers, parts = [], []
    for i, (value, field) in enumerate(zip(values, avro_record["fields"])):
        if _type_name(field["type"]) in ("int", "long"):
            name = f"_hex_{out}_{i}"
            numbers.append((name, value))
            parts.append(name)
        else:
            parts.append(encode_hex_sql(value, field["type"]))
    df = with_number_hex(df, numbers)
    df = df.withColumn(out, F.expr(frame_sql(schema_id, f"concat({', '.join(parts)})")))
    return df.drop(*[name for name, _ in numbers])


def number_hex_sql(n: str) -> str:
    return varint_hex_sql(zigzag_sql(n))


def number_len_sql(n: str) -> str:
    """Encoded size in bytes of a number written as a zigzag varint."""
    return varint_len_sql(zigzag_sql(n))


def number_len(n: str) -> Column:
    return F.expr(number_len_sql(n))


def _type_name(avro_type: Any) -> str:
    if isinstance(avro_type, dict):
        return avro_type["type"]
    if isinstance(avro_type, list):
        return "union"
    return avro_type


def encode_hex_sql(value: str, avro_type: Any, depth: int = 0) -> str:
    """SQL giving the hex digits of ``value`` encoded under the Avro type ``avro_type``."""
    kind = _type_name(avro_type)
    if kind in ("int", "long"):
        return number_hex_sql(value)
    if kind == "string":
        raw = f"encode({value}, 'UTF-8')"
        return f"concat({number_hex_sql(f'octet_length({raw})')}, hex({raw}))"
    if kind == "boolean":
        return f"(CASE WHEN {value} THEN '01' ELSE '00' END)"
    if kind == "null":
        return "''"
    if kind == "union":
        branches = list(avro_type)
        if len(branches) == 2 and "null" in branches:
            null_at = branches.index("null")
            other = branches[1 - null_at]
            inner = encode_hex_sql(value, other, depth)
            return (f"(CASE WHEN ({value}) IS NULL THEN '{2 * null_at:02X}' "
                    f"ELSE concat('{2 * (1 - null_at):02X}', {inner}) END)")
        raise ValueError("only unions of null and one type are supported")
    if kind == "array":
        var = f"item{depth}"
        body = f"array_join(transform({value}, {var} -> {encode_hex_sql(var, avro_type['items'], depth + 1)}), '')"
        return (f"(CASE WHEN size({value}) = 0 THEN '00' "
                f"ELSE concat({number_hex_sql(f'size({value})')}, {body}, '00') END)")
    if kind == "record":
        parts = [encode_hex_sql(f"{value}.{f['name']}", f["type"], depth) for f in avro_type["fields"]]
        return f"concat({', '.join(parts)})"
    raise ValueError(f"unsupported Avro type {kind}")


def frame_sql(schema_id: int, body_hex: str) -> str:
    """Binary frame: magic byte, big-endian schema id, then the body."""
    return f"unhex(concat('{MAGIC:02X}{schema_id:08X}', {body_hex}))"


def record_type(name: str, fields: Sequence[tuple[str, Any]]) -> dict:
    return {"type": "record", "name": name, "fields": [{"name": n, "type": t} for n, t in fields]}


def record_hex_sql(avro_record: dict, values: Sequence[str]) -> str:
    """SQL for the hex body of a record whose fields, in schema order, take ``values``."""
    parts = [encode_hex_sql(v, f["type"]) for v, f in zip(values, avro_record["fields"])]
    return f"concat({', '.join(parts)})"


def encode_records(df: DataFrame, key_schema_id: int, key_record: dict, key_values: Sequence[str],
                   value_schema_id: int, value_record: dict, value_values: Sequence[str]) -> DataFrame:
    """Add framed ``key`` and ``value`` columns for the rows of ``df``.

    The records' fields take the SQL expressions ``key_values`` and
    ``value_values`` in schema order.
    """
    df = with_record(df, "key", key_schema_id, key_record, key_values)
    return with_record(df, "value", value_schema_id, value_record, value_values)


def encode_record(schema_id: int, avro_record: dict, values: Sequence[str]) -> Column:
    """Frame of a record whose fields, in schema order, take the SQL expressions ``values``."""
    return F.expr(frame_sql(schema_id, record_hex_sql(avro_record, values)))


def fits_int(*values: str) -> Column:
    """True when every value lies in the signed 32-bit range."""
    return F.expr(" AND ".join(f"(({v}) BETWEEN -2147483648L AND 2147483647L)" for v in values))


def schema_id_of(part: Column) -> Column:
    """Schema id of a framed part: bytes 2-5, big-endian."""
    return F.conv(F.hex(F.substring(part, 2, 4)), 16, 10).cast("int")


def has_magic(part: Column) -> Column:
    return (F.octet_length(part) >= HEADER_BYTES) & (F.substring(part, 1, 1) == F.unhex(F.lit("00")))


# ---------------------------------------------------------------------------
# Python codec, used inside tasks


class AvroError(ValueError):
    pass


@lru_cache(maxsize=256)
def parse_schema(text: str) -> Any:
    """Parse schema JSON, resolving named types defined earlier in the same schema."""
    names: dict[str, Any] = {}

    def resolve(t: Any, namespace: str | None) -> Any:
        if isinstance(t, str):
            if t in names:
                return names[t]
            full = f"{namespace}.{t}" if namespace and "." not in t else t
            return names.get(full, t)
        if isinstance(t, list):
            return [resolve(b, namespace) for b in t]
        kind = t["type"]
        if kind == "record":
            ns = t.get("namespace", namespace)
            rec = {"type": "record", "name": t["name"], "fields": []}
            names[t["name"]] = rec
            names[f"{ns}.{t['name']}" if ns else t["name"]] = rec
            rec["fields"] = [{**f, "type": resolve(f["type"], ns)} for f in t["fields"]]
            return rec
        if kind == "array":
            return {"type": "array", "items": resolve(t["items"], namespace)}
        if kind == "map":
            return {"type": "map", "values": resolve(t["values"], namespace)}
        if kind in ("enum", "fixed"):
            names[t["name"]] = t
            return t
        return resolve(kind, namespace)

    return resolve(json.loads(text), None)


def _read_varint(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    shift = 0
    result = 0
    for i in range(max_bytes):
        if pos >= len(buf):
            raise AvroError("truncated varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return (result >> 1) ^ -(result & 1), pos
        shift += 7
    raise AvroError("varint too long")


def _decode(buf: bytes, pos: int, t: Any) -> tuple[Any, int]:
    kind = _type_name(t)
    if kind == "int":
        v, pos = _read_varint(buf, pos, 5)
        if not -(2 ** 31) <= v < 2 ** 31:
            raise AvroError("int out of range")
        return v, pos
    if kind == "long":
        return _read_varint(buf, pos, 10)
    if kind == "string":
        n, pos = _read_varint(buf, pos, 10)
        if n < 0 or pos + n > len(buf):
            raise AvroError("bad string length")
        try:
            return buf[pos:pos + n].decode("utf-8"), pos + n
        except UnicodeDecodeError as exc:
            raise AvroError("bad utf-8") from exc
    if kind == "bytes":
        n, pos = _read_varint(buf, pos, 10)
        if n < 0 or pos + n > len(buf):
            raise AvroError("bad bytes length")
        return buf[pos:pos + n].decode("latin-1"), pos + n
    if kind == "null":
        return None, pos
    if kind == "boolean":
        if pos >= len(buf) or buf[pos] > 1:
            raise AvroError("bad boolean")
        return buf[pos] == 1, pos + 1
    if kind == "union":
        idx, pos = _read_varint(buf, pos, 10)
        if not 0 <= idx < len(t):
            raise AvroError("bad union index")
        return _decode(buf, pos, t[idx])
    if kind == "enum":
        idx, pos = _read_varint(buf, pos, 5)
        if not 0 <= idx < len(t["symbols"]):
            raise AvroError("bad enum index")
        return t["symbols"][idx], pos
    if kind in ("array", "map"):
        items: list | dict = [] if kind == "array" else {}
        while True:
            count, pos = _read_varint(buf, pos, 10)
            if count == 0:
                return items, pos
            if count < 0:
                count = -count
                _, pos = _read_varint(buf, pos, 10)
            for _ in range(count):
                if kind == "array":
                    v, pos = _decode(buf, pos, t["items"])
                    items.append(v)
                else:
                    k, pos = _decode(buf, pos, "string")
                    v, pos = _decode(buf, pos, t["values"])
                    items[k] = v
    if kind == "record":
        out = {}
        for f in t["fields"]:
            out[f["name"]], pos = _decode(buf, pos, f["type"])
        return out, pos
    raise AvroError(f"unsupported type {kind}")


def decode_body(body: bytes, schema_text: str) -> Any:
    """Decode a whole body; it must be consumed exactly."""
    value, end = _decode(body, 0, parse_schema(schema_text))
    if end != len(body):
        raise AvroError("trailing bytes")
    return value


def _zigzag_varint(n: int) -> bytes:
    u = (n << 1) ^ (n >> 63) if n < 0 else n << 1
    u &= (1 << 64) - 1
    out = bytearray()
    while True:
        if u < 0x80:
            out.append(u)
            return bytes(out)
        out.append((u & 0x7F) | 0x80)
        u >>= 7


def _encode(value: Any, t: Any, out: bytearray) -> None:
    kind = _type_name(t)
    if kind in ("int", "long", "enum"):
        out += _zigzag_varint(t["symbols"].index(value) if kind == "enum" else value)
    elif kind in ("string", "bytes"):
        raw = value.encode("utf-8" if kind == "string" else "latin-1")
        out += _zigzag_varint(len(raw)) + raw
    elif kind == "null":
        pass
    elif kind == "boolean":
        out.append(1 if value else 0)
    elif kind == "union":
        for idx, branch in enumerate(t):
            if (value is None) == (_type_name(branch) == "null"):
                out += _zigzag_varint(idx)
                _encode(value, branch, out)
                return
        raise AvroError("no union branch")
    elif kind == "array":
        if value:
            out += _zigzag_varint(len(value))
            for v in value:
                _encode(v, t["items"], out)
        out.append(0)
    elif kind == "map":
        if value:
            out += _zigzag_varint(len(value))
            for k, v in value.items():
                _encode(k, "string", out)
                _encode(v, t["values"], out)
        out.append(0)
    elif kind == "record":
        for f in t["fields"]:
            _encode(value.get(f["name"]), f["type"], out)
    else:
        raise AvroError(f"unsupported type {kind}")


def encode_body(value: Any, schema_text: str) -> bytes:
    out = bytearray()
    _encode(value, parse_schema(schema_text), out)
    return bytes(out)


_PYTHON_TYPES = {"int": int, "long": int, "string": str, "bytes": str, "boolean": bool}


def adapt(value: Any, t: Any) -> Any:
    """``value``, decoded under an older schema, as the parsed type ``t`` has it.

    Record fields match by name at every depth.  A field the value lacks takes
    its default, and one that ``t`` lacks goes.
    """
    kind = _type_name(t)
    if kind == "union":
        branches = [b for b in t if (_type_name(b) == "null") == (value is None)]
        if not branches:
            raise AvroError("no union branch")
        return adapt(value, branches[0])
    if kind == "record" and isinstance(value, dict):
        missing = [f["name"] for f in t["fields"] if f["name"] not in value and "default" not in f]
        if missing:
            raise AvroError(f"no value or default for {missing[0]}")
        return {f["name"]: adapt(value.get(f["name"], f.get("default")), f["type"]) for f in t["fields"]}
    if kind == "array" and isinstance(value, list):
        return [adapt(v, t["items"]) for v in value]
    if kind == "map" and isinstance(value, dict):
        return {k: adapt(v, t["values"]) for k, v in value.items()}
    if kind == "null" and value is None or kind == "enum" and value in t["symbols"]:
        return value
    if kind not in _PYTHON_TYPES or type(value) is not _PYTHON_TYPES[kind]:
        raise AvroError(f"value does not fit type {kind}")
    if kind == "int" and not -(2 ** 31) <= value < 2 ** 31:
        raise AvroError("int out of range")
    return value


UPGRADED = T.StructType([T.StructField("ok", T.BooleanType()), T.StructField("frame", T.BinaryType())])


@F.pandas_udf(UPGRADED)
def upgrade_part(part: pd.Series, writer: pd.Series, newest_id: pd.Series, newest: pd.Series) -> pd.DataFrame:
    """Framed parts rewritten from schema ``writer`` to ``newest``; null parts stay null.

    ``ok`` is false for a part that can't be rewritten: a schema is missing,
    the body does not decode, or a new field has no default.
    """
    oks, frames = [], []
    for raw, old, schema_id, new in zip(part, writer, newest_id, newest):
        frame, ok = None, raw is None
        if raw is not None and old is not None and new is not None:
            header = bytes([MAGIC]) + int(schema_id).to_bytes(4, "big")
            try:
                value = decode_body(bytes(raw)[HEADER_BYTES:], old)
                same = bytes(raw)[:HEADER_BYTES] == header
                frame = bytes(raw) if same else header + encode_body(adapt(value, parse_schema(new)), new)
                ok = True
            except (AvroError, RecursionError):
                pass
        oks.append(ok)
        frames.append(frame)
    return pd.DataFrame({"ok": oks, "frame": frames})


DECODED = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("json", T.StringType()),
    T.StructField("same", T.BooleanType()),
])


@F.pandas_udf(DECODED)
def decode_part(part: pd.Series, schema_text: pd.Series) -> pd.DataFrame:
    """Decode framed parts whose schema is known.

    Returns ``ok`` (the body decodes to exactly its length), ``json`` (the
    decoded record, null unless ok) and ``same`` (re-encoding the decoded
    record under the same schema gives back the original frame).
    """
    oks, texts, sames = [], [], []
    for raw, text in zip(part, schema_text):
        if raw is None or text is None:
            oks.append(None)
            texts.append(None)
            sames.append(None)
            continue
        raw = bytes(raw)
        try:
            value = decode_body(raw[HEADER_BYTES:], text)
        except (AvroError, RecursionError):
            oks.append(False)
            texts.append(None)
            sames.append(None)
            continue
        oks.append(True)
        texts.append(json.dumps(value, separators=(",", ":"), ensure_ascii=False))
        sames.append(raw[:HEADER_BYTES] + encode_body(value, text) == raw)
    return pd.DataFrame({"ok": oks, "json": texts, "same": sames})
