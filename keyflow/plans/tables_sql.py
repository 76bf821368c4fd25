"""Reference SQL (DuckDB) for the record readers, lookups and parcel reports."""

from __future__ import annotations

PARCELS_ONCE = "SELECT DISTINCT seq, ts, food_id, zoo_id, calories FROM food_parcels"

REDELIVERED_ROWS_SQL = """
SELECT 'animal_changes' AS table_name, seq, count(*) AS copies FROM animal_changes GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'food_parcels', seq, count(*) FROM food_parcels GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'status_log', seq, count(*) FROM status_log GROUP BY seq HAVING count(*) > 1
"""

REUSED_FOOD_IDS_SQL = f"""
WITH p AS ({PARCELS_ONCE})
SELECT food_id, count(*) AS parcels, min(seq) AS first_seq, max(seq) AS last_seq, count(DISTINCT zoo_id) AS zoos
FROM p GROUP BY food_id HAVING count(*) >= 2
"""

READ_PARCEL_RECORDS_SQL = f"""
SELECT * FROM ({PARCELS_ONCE}) WHERE zoo_id IS NOT NULL AND calories IS NOT NULL
"""

READ_ANIMAL_RECORDS_SQL = """
SELECT DISTINCT seq, ts, animal_id, value IS NULL AS deleted, value.zoo_id AS zoo_id,
       value.max_calories AS max_calories,
       value IS NOT NULL AND value.animal_id <> animal_id AS id_mismatch
FROM animal_changes
"""

SEEDED_ANIMAL_FILL_SQL = """
WITH members AS (
  SELECT value.zoo_id AS zoo_id, value.animal_id AS animal_id, arg_max(value.max_calories, seq) AS max_calories
  FROM animal_changes WHERE value IS NOT NULL GROUP BY 1, 2
),
seed AS (SELECT zoo_id, animal_id, arg_max(fill, seq) AS fill FROM status_log GROUP BY 1, 2)
SELECT m.zoo_id, m.animal_id, m.max_calories, coalesce(s.fill, 0) AS fill
FROM members m LEFT JOIN seed s USING (zoo_id, animal_id)
"""

SEED_STATE_VALIDATION_SQL = """
WITH members AS (
  SELECT value.zoo_id AS zoo_id, value.animal_id AS animal_id, arg_max(value.max_calories, seq) AS max_calories
  FROM animal_changes WHERE value IS NOT NULL GROUP BY 1, 2
),
seed AS (SELECT zoo_id, animal_id, arg_max(fill, seq) AS fill FROM status_log GROUP BY 1, 2),
checked AS (
  SELECT s.zoo_id, s.animal_id, s.fill,
         CASE WHEN m.animal_id IS NULL THEN 'unknown_key' WHEN s.fill > m.max_calories THEN 'over_cap' END AS issue
  FROM seed s LEFT JOIN members m USING (zoo_id, animal_id)
)
SELECT * FROM checked WHERE issue IS NOT NULL
"""

_LOOKUP = f"""
WITH p AS ({PARCELS_ONCE}),
u AS (
  SELECT DISTINCT seq, value.zoo_id AS zoo_id, value.animal_id AS animal_id, value.max_calories AS max_calories
  FROM animal_changes WHERE value IS NOT NULL
),
ver AS (
  SELECT zoo_id, animal_id, max_calories, seq AS from_seq,
         lead(seq) OVER (PARTITION BY zoo_id, animal_id ORDER BY seq) AS to_seq
  FROM u
),
hits AS (
  SELECT p.seq, ver.animal_id, ver.max_calories
  FROM p JOIN ver ON ver.zoo_id = p.zoo_id AND ver.from_seq <= p.seq AND (ver.to_seq IS NULL OR p.seq < ver.to_seq)
)"""

PARCEL_MEMBER_LOOKUP_SQL = f"""{_LOOKUP}
SELECT p.seq, p.food_id, p.zoo_id, p.calories,
       coalesce(list({{'animal_id': h.animal_id, 'max_calories': h.max_calories}} ORDER BY h.animal_id)
                FILTER (WHERE h.animal_id IS NOT NULL),
                []::STRUCT(animal_id BIGINT, max_calories BIGINT)[]) AS members
FROM p LEFT JOIN hits h USING (seq)
GROUP BY p.seq, p.food_id, p.zoo_id, p.calories
"""

FIRST_MEMBER_PER_PARCEL_SQL = f"""{_LOOKUP},
firsts AS (SELECT seq, arg_min(max_calories, animal_id) AS max_calories, min(animal_id) AS animal_id FROM hits GROUP BY seq)
SELECT p.seq, p.zoo_id, f.animal_id, f.max_calories FROM p LEFT JOIN firsts f USING (seq)
"""

LATE_PARCELS_SQL = """
WITH p AS (SELECT DISTINCT seq, ts, zoo_id FROM food_parcels),
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_ts_before FROM p)
SELECT seq, ts, zoo_id, max_ts_before,
       (epoch_us(max_ts_before) - epoch_us(ts)) // 1000000 AS lag_seconds
FROM m WHERE epoch_us(max_ts_before) - epoch_us(ts) > 3600000000
"""

TABLES_SQL = {
    "redelivered_rows": REDELIVERED_ROWS_SQL,
    "reused_food_ids": REUSED_FOOD_IDS_SQL,
    "read_parcel_records": READ_PARCEL_RECORDS_SQL,
    "read_animal_records": READ_ANIMAL_RECORDS_SQL,
    "seeded_animal_fill": SEEDED_ANIMAL_FILL_SQL,
    "seed_state_validation": SEED_STATE_VALIDATION_SQL,
    "parcel_member_lookup": PARCEL_MEMBER_LOOKUP_SQL,
    "first_member_per_parcel": FIRST_MEMBER_PER_PARCEL_SQL,
    "late_parcels": LATE_PARCELS_SQL,
}
