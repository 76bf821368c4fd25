"""Reference SQL (DuckDB) for the wire jobs that need no Avro body decoding."""

from __future__ import annotations

RECORDS_ONCE = 'SELECT DISTINCT topic, partition, "offset", ts, key, value FROM wire_records'

RECORD_SIZE_AUDIT_SQL = f"""
WITH r AS ({RECORDS_ONCE})
SELECT topic, partition, "offset",
       (coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0))::BIGINT AS bytes,
       coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0) > 1048576 AS over_limit
FROM r
"""

WIRE_SCHEMA_USAGE_SQL = f"""
WITH r AS ({RECORDS_ONCE}),
parts AS (
  SELECT topic, 'key' AS part, key AS raw FROM r
  UNION ALL
  SELECT topic, 'value', value FROM r
),
framed AS (
  SELECT topic, part, ('0x' || substr(hex(raw), 3, 8))::BIGINT::INTEGER AS schema_id
  FROM parts WHERE raw IS NOT NULL AND octet_length(raw) >= 5 AND substr(hex(raw), 1, 2) = '00'
),
usage AS (SELECT topic, part, schema_id, count(*) AS records FROM framed GROUP BY 1, 2, 3)
SELECT u.topic, u.part, u.schema_id, u.records,
       EXISTS (SELECT 1 FROM avro_schemas s
               WHERE s.schema_id = u.schema_id AND s.subject = u.topic || '-' || u.part) AS registered
FROM usage u
"""

WIRE_SQL = {
    "record_size_audit": RECORD_SIZE_AUDIT_SQL,
    "wire_schema_usage": WIRE_SCHEMA_USAGE_SQL,
}
