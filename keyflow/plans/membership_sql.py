"""Reference SQL (DuckDB) for the changelog tables and the membership views.

The animal's current value before each change is ``lag(value)`` over the
animal's valid changes; a tombstone or the first change gives none.
"""

from __future__ import annotations

MEMBER_LIST = "STRUCT(animal_id BIGINT, zoo_id BIGINT, max_calories BIGINT)[]"

VALID = """
v AS (
  SELECT DISTINCT seq, ts, animal_id, value FROM animal_changes
  WHERE value IS NULL OR value.animal_id = animal_id
),
w AS (SELECT *, lag(value) OVER (PARTITION BY animal_id ORDER BY seq) AS prev FROM v),
k AS (
  SELECT * FROM w
  WHERE NOT ((value IS NULL AND prev IS NULL) OR (value IS NOT NULL AND prev IS NOT NULL AND value = prev))
),
d AS (
  SELECT seq, 0 AS step, -1 AS op, prev.zoo_id AS zoo_id, prev.animal_id AS animal_id,
         prev.max_calories AS max_calories FROM k WHERE prev IS NOT NULL
  UNION ALL
  SELECT seq, 1, 1, value.zoo_id, value.animal_id, value.max_calories FROM k WHERE value IS NOT NULL
),
ver AS (
  SELECT animal_id, value, seq AS from_seq, lead(seq) OVER (PARTITION BY animal_id ORDER BY seq) AS to_seq
  FROM k
)"""

CURRENT_ANIMALS_SQL = f"""WITH {VALID},
r AS (SELECT *, row_number() OVER (PARTITION BY animal_id ORDER BY seq DESC) AS rn FROM v)
SELECT animal_id, value.zoo_id AS zoo_id, value.max_calories AS max_calories, seq AS last_seq
FROM r WHERE rn = 1 AND value IS NOT NULL
"""

ANIMAL_TABLE_BY_ZOO_SQL = """
SELECT value.zoo_id AS zoo_id, value.animal_id AS animal_id,
       arg_max(value.max_calories, seq) AS max_calories, max(seq) AS last_seq
FROM animal_changes WHERE value IS NOT NULL GROUP BY 1, 2
"""

DROP_UNCHANGED_CHANGES_SQL = f"""WITH {VALID}
SELECT seq, animal_id, value IS NULL AS deleted, value.zoo_id AS zoo_id, value.max_calories AS max_calories
FROM k
"""

ZOO_MEMBERSHIP_DELTAS_SQL = f"""WITH {VALID}
SELECT seq, step, op, zoo_id, animal_id, max_calories FROM d
"""

ANIMAL_VERSIONS_SQL = f"""WITH {VALID}
SELECT animal_id, from_seq AS valid_from_seq, to_seq AS valid_to_seq, value IS NULL AS deleted,
       value.zoo_id AS zoo_id, value.max_calories AS max_calories
FROM ver
"""

ZOO_MEMBERSHIP_HISTORY_SQL = f"""WITH {VALID},
live AS (SELECT * FROM ver WHERE value IS NOT NULL)
SELECT d.seq, d.step, d.zoo_id,
       coalesce(list(l.value ORDER BY l.animal_id) FILTER (WHERE l.animal_id IS NOT NULL), []::{MEMBER_LIST}) AS members
FROM d LEFT JOIN live l
  ON l.value.zoo_id = d.zoo_id
 AND (l.from_seq < d.seq OR (l.from_seq = d.seq AND d.step = 1))
 AND (l.to_seq IS NULL OR d.seq < l.to_seq)
GROUP BY d.seq, d.step, d.zoo_id
"""


def _current_membership(cutoff_filter: str) -> str:
    return f"""
WITH v AS (
  SELECT DISTINCT seq, animal_id, value FROM animal_changes
  WHERE (value IS NULL OR value.animal_id = animal_id) {cutoff_filter}
),
r AS (SELECT *, row_number() OVER (PARTITION BY animal_id ORDER BY seq DESC) AS rn FROM v),
cur AS (SELECT value FROM r WHERE rn = 1 AND value IS NOT NULL),
zoos AS (SELECT DISTINCT value.zoo_id AS zoo_id FROM v WHERE value IS NOT NULL)
SELECT z.zoo_id,
       coalesce(list(c.value ORDER BY c.value.animal_id) FILTER (WHERE c.value IS NOT NULL), []::{MEMBER_LIST}) AS members
FROM zoos z LEFT JOIN cur c ON c.value.zoo_id = z.zoo_id
GROUP BY z.zoo_id
"""


CURRENT_ZOO_MEMBERSHIP_SQL = _current_membership("")
ZOO_MEMBERSHIP_AS_OF_SQL = _current_membership("AND seq < 177361920000000000")

ZOO_SIZE_TIMELINE_SQL = f"""WITH {VALID}
SELECT seq, step, zoo_id,
       sum(op) OVER (PARTITION BY zoo_id ORDER BY seq, step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS member_count
FROM d
"""

ZOO_CAPACITY_TIMELINE_SQL = f"""WITH {VALID}
SELECT seq, step, zoo_id, sum(op * max_calories) OVER (
         PARTITION BY zoo_id ORDER BY seq, step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS total_max_calories
FROM d
"""

ZOO_TOP_CAP_TIMELINE_SQL = f"""
SELECT seq, step, zoo_id, list_max(caps) AS top_max_calories,
       len(list_filter(caps, lambda cap: cap = list_max(caps)))::BIGINT AS top_animals
FROM (SELECT seq, step, zoo_id, list_transform(members, lambda m: m.max_calories) AS caps
      FROM ({ZOO_MEMBERSHIP_HISTORY_SQL}))
"""

EMPTIED_ZOOS_SQL = f"""WITH {VALID},
t AS (
  SELECT seq, step, zoo_id,
         sum(op) OVER (PARTITION BY zoo_id ORDER BY seq, step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM d
)
SELECT zoo_id, count(*) FILTER (WHERE n = 0) AS times_emptied, min(seq) FILTER (WHERE n = 0) AS first_emptied_seq,
       arg_max(n, seq * 2 + step) = 0 AS empty_now
FROM t GROUP BY zoo_id HAVING count(*) FILTER (WHERE n = 0) > 0
"""

CHANGELOG_QUALITY_REPORT_SQL = f"""WITH
once AS (SELECT DISTINCT seq, animal_id, value FROM animal_changes),
{VALID.strip()}
SELECT (SELECT count(*) FROM animal_changes) AS total_rows,
       (SELECT count(*) FROM animal_changes) - (SELECT count(DISTINCT seq) FROM animal_changes) AS redelivered,
       (SELECT count(*) FROM once) AS changes,
       (SELECT count(*) FROM once WHERE value IS NULL) AS tombstones,
       (SELECT count(*) FROM once WHERE value IS NOT NULL AND value.animal_id <> animal_id) AS id_mismatches,
       (SELECT count(*) FROM w WHERE value IS NULL AND prev IS NULL) AS absent_tombstones,
       (SELECT count(*) FROM w WHERE value IS NOT NULL AND prev IS NOT NULL AND value = prev) AS unchanged,
       (SELECT count(*) FROM w WHERE value IS NOT NULL AND prev IS NOT NULL AND value.zoo_id <> prev.zoo_id) AS moves,
       (SELECT count(*) FROM w WHERE value IS NOT NULL AND value.max_calories = 0) AS zero_caps
"""

ANIMAL_MOVES_SQL = f"""WITH {VALID}
SELECT seq, animal_id, prev.zoo_id AS from_zoo_id, value.zoo_id AS to_zoo_id, value.max_calories AS max_calories
FROM w WHERE value IS NOT NULL AND prev IS NOT NULL AND value.zoo_id <> prev.zoo_id
"""

ABSENT_KEY_TOMBSTONES_SQL = f"""WITH {VALID},
e AS (
  SELECT *, count(value) OVER (PARTITION BY animal_id ORDER BY seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS inserts_before
  FROM w
)
SELECT seq, animal_id, coalesce(inserts_before, 0) > 0 AS ever_inserted
FROM e WHERE value IS NULL AND prev IS NULL
"""

MISMATCHED_KEY_RECORDS_SQL = """
SELECT DISTINCT seq, ts, animal_id, value.animal_id AS value_animal_id, value.zoo_id AS zoo_id,
       value.max_calories AS max_calories
FROM animal_changes WHERE value IS NOT NULL AND value.animal_id <> animal_id
"""

MEMBERSHIP_SQL = {
    "current_animals": CURRENT_ANIMALS_SQL,
    "upsert_animal_table": CURRENT_ANIMALS_SQL,
    "animal_table_by_zoo": ANIMAL_TABLE_BY_ZOO_SQL,
    "drop_unchanged_changes": DROP_UNCHANGED_CHANGES_SQL,
    "zoo_membership_deltas": ZOO_MEMBERSHIP_DELTAS_SQL,
    "animal_versions": ANIMAL_VERSIONS_SQL,
    "zoo_membership_history": ZOO_MEMBERSHIP_HISTORY_SQL,
    "current_zoo_membership": CURRENT_ZOO_MEMBERSHIP_SQL,
    "zoo_membership_as_of": ZOO_MEMBERSHIP_AS_OF_SQL,
    "zoo_size_timeline": ZOO_SIZE_TIMELINE_SQL,
    "zoo_capacity_timeline": ZOO_CAPACITY_TIMELINE_SQL,
    "zoo_top_cap_timeline": ZOO_TOP_CAP_TIMELINE_SQL,
    "emptied_zoos": EMPTIED_ZOOS_SQL,
    "changelog_quality_report": CHANGELOG_QUALITY_REPORT_SQL,
    "animal_moves": ANIMAL_MOVES_SQL,
    "absent_key_tombstones": ABSENT_KEY_TOMBSTONES_SQL,
    "mismatched_key_records": MISMATCHED_KEY_RECORDS_SQL,
}
