"""Reference SQL (DuckDB) for the feeding job and its reports.

The tables are views under their own names.  The feeding rules are restated
without a fold: the first member of a parcel's zoo is the lowest animal id
among keys created at or before the parcel, the cap in force comes from an
as-of join, and a recursive CTE walks each key's parcels in seq order carrying
the fill.
"""

from __future__ import annotations


def _feed_cte(seed: bool) -> str:
    seed_cte = """
seed AS (
  SELECT zoo_id, animal_id, arg_max(fill, seq) AS fill FROM status_log GROUP BY zoo_id, animal_id
),""" if seed else """
seed AS (SELECT NULL::BIGINT AS zoo_id, NULL::BIGINT AS animal_id, NULL::BIGINT AS fill WHERE false),"""
    return f"""
WITH RECURSIVE
p AS (
  SELECT DISTINCT seq, ts, food_id, zoo_id, calories FROM food_parcels
  WHERE zoo_id IS NOT NULL AND calories IS NOT NULL
),
u AS (
  SELECT DISTINCT seq, value.zoo_id AS zoo_id, value.animal_id AS animal_id, value.max_calories AS cap
  FROM animal_changes WHERE value IS NOT NULL
),
keys AS (SELECT zoo_id, animal_id, min(seq) AS created FROM u GROUP BY zoo_id, animal_id),
firsts AS (
  SELECT p.seq, min(k.animal_id) AS member
  FROM p JOIN keys k ON k.zoo_id = p.zoo_id AND k.created <= p.seq GROUP BY p.seq
),
pm AS (SELECT p.*, f.member FROM p LEFT JOIN firsts f USING (seq)),
pc AS (
  SELECT pm.*, u.cap FROM pm ASOF LEFT JOIN u
  ON pm.zoo_id = u.zoo_id AND pm.member = u.animal_id AND pm.seq >= u.seq
),{seed_cte}
q AS (
  SELECT pc.*, coalesce(seed.fill, 0) AS start_fill,
         row_number() OVER (PARTITION BY pc.zoo_id, pc.member ORDER BY pc.seq) AS rn
  FROM pc LEFT JOIN seed ON seed.zoo_id = pc.zoo_id AND seed.animal_id = pc.member
  WHERE pc.member IS NOT NULL
),
walk AS (
  SELECT zoo_id, member, rn, seq,
         CASE WHEN start_fill + calories <= cap THEN start_fill + calories ELSE start_fill END AS fill,
         start_fill + calories <= cap AS accepted
  FROM q WHERE rn = 1
  UNION ALL
  SELECT q.zoo_id, q.member, q.rn, q.seq,
         CASE WHEN w.fill + q.calories <= q.cap THEN w.fill + q.calories ELSE w.fill END,
         w.fill + q.calories <= q.cap
  FROM walk w JOIN q ON q.zoo_id = w.zoo_id AND q.member = w.member AND q.rn = w.rn + 1
),
decisions AS (
  SELECT pm.seq, pm.ts, pm.food_id, pm.zoo_id, pm.calories,
         CASE WHEN w.accepted THEN pm.member ELSE -1 END AS animal_id,
         CASE WHEN w.accepted THEN w.fill ELSE 0 END AS fill,
         CASE WHEN pm.member IS NULL THEN 'no_member'
              WHEN w.accepted THEN 'accepted' ELSE 'over_capacity' END AS status,
         pm.member AS offered_id
  FROM pm LEFT JOIN walk w USING (seq)
),
caps AS (
  SELECT zoo_id, animal_id, arg_max(cap, seq) AS max_calories FROM u GROUP BY zoo_id, animal_id
),
fed AS (
  SELECT zoo_id, animal_id, count(*) AS parcels_eaten, sum(calories)::BIGINT AS calories_eaten,
         arg_max(fill, seq) AS final_fill
  FROM decisions WHERE status = 'accepted' GROUP BY zoo_id, animal_id
)"""


FEED = _feed_cte(seed=False)
FEED_SEEDED = _feed_cte(seed=True)
DECISION_COLUMNS = "seq, food_id, zoo_id, calories, animal_id, fill, status"

FEED_PARCELS_SQL = f"{FEED}\nSELECT {DECISION_COLUMNS} FROM decisions"

ANIMAL_STATUS_UPDATES_SQL = f"{FEED}\nSELECT seq, zoo_id, animal_id, fill FROM decisions WHERE status = 'accepted'"

FEED_PARCELS_SEEDED_SQL = f"{FEED_SEEDED}\nSELECT {DECISION_COLUMNS} FROM decisions"

SEED_FILL_STATE_SQL = """
SELECT zoo_id, animal_id, arg_max(fill, seq) AS fill, max(seq) AS last_seq
FROM status_log GROUP BY zoo_id, animal_id
"""

UPSERT_ANIMAL_FILL_SQL = f"""{FEED_SEEDED},
seed_table AS (
  SELECT zoo_id, animal_id, arg_max(fill, seq) AS fill, max(seq) AS last_seq
  FROM status_log GROUP BY zoo_id, animal_id
),
updates AS (
  SELECT zoo_id, animal_id, arg_max(fill, seq) AS fill, max(seq) AS last_seq
  FROM decisions WHERE status = 'accepted' GROUP BY zoo_id, animal_id
)
SELECT * FROM updates
UNION ALL
SELECT s.* FROM seed_table s ANTI JOIN updates USING (zoo_id, animal_id)
"""

ZOO_ALLOCATION_SUMMARY_SQL = f"""{FEED}
SELECT zoo_id, count(*) AS parcels,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'over_capacity') AS over_capacity,
       count(*) FILTER (WHERE status = 'no_member') AS no_member,
       coalesce(sum(calories) FILTER (WHERE status = 'accepted'), 0)::BIGINT AS accepted_calories,
       coalesce(sum(calories) FILTER (WHERE status <> 'accepted'), 0)::BIGINT AS discarded_calories
FROM decisions GROUP BY zoo_id
"""

ANIMAL_FEEDING_SUMMARY_SQL = f"""{FEED}
SELECT f.zoo_id, f.animal_id, f.parcels_eaten, f.calories_eaten, f.final_fill, c.max_calories
FROM fed f LEFT JOIN caps c USING (zoo_id, animal_id)
"""

ACCEPTED_AFTER_REJECTION_SQL = f"""{FEED},
ranked AS (
  SELECT *, count(*) FILTER (WHERE status = 'over_capacity') OVER (
           PARTITION BY zoo_id, offered_id ORDER BY seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rejections_before
  FROM decisions WHERE offered_id IS NOT NULL
)
SELECT seq, zoo_id, animal_id, calories, fill, rejections_before
FROM ranked WHERE status = 'accepted' AND rejections_before > 0
"""

OVER_CAP_AFTER_CAP_CHANGE_SQL = f"""{FEED}
SELECT f.zoo_id, f.animal_id, f.final_fill, c.max_calories, f.final_fill - c.max_calories AS excess
FROM fed f JOIN caps c USING (zoo_id, animal_id) WHERE f.final_fill > c.max_calories
"""

FILL_UTILISATION_SQL = f"""{FEED}
SELECT f.zoo_id, f.animal_id, f.final_fill, c.max_calories,
       CASE WHEN c.max_calories <> 0 THEN f.final_fill::DOUBLE / c.max_calories END AS utilisation
FROM fed f LEFT JOIN caps c USING (zoo_id, animal_id)
"""

ZOO_HEADROOM_SQL = f"""{FEED},
firstkey AS (SELECT zoo_id, min(animal_id) AS animal_id FROM caps GROUP BY zoo_id)
SELECT k.zoo_id, k.animal_id, c.max_calories, coalesce(f.final_fill, 0) AS fill,
       c.max_calories - coalesce(f.final_fill, 0) AS headroom
FROM firstkey k JOIN caps c USING (zoo_id, animal_id) LEFT JOIN fed f USING (zoo_id, animal_id)
"""

TOP_FED_ANIMALS_SQL = f"""{FEED},
ranked AS (
  SELECT zoo_id, animal_id, calories_eaten,
         row_number() OVER (PARTITION BY zoo_id ORDER BY calories_eaten DESC, animal_id) AS rank
  FROM fed
)
SELECT zoo_id, rank::INTEGER AS rank, animal_id, calories_eaten FROM ranked WHERE rank <= 3
"""

MEMBERLESS_PARCELS_SQL = f"""{FEED},
last_upsert AS (SELECT zoo_id, max(seq) AS last_seq FROM u GROUP BY zoo_id)
SELECT d.seq, d.food_id, d.zoo_id, d.calories, coalesce(l.last_seq > d.seq, false) AS later_member
FROM decisions d LEFT JOIN last_upsert l USING (zoo_id) WHERE d.status = 'no_member'
"""

DAILY_ZOO_INTAKE_SQL = f"""{FEED}
SELECT zoo_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS parcels,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       coalesce(sum(calories) FILTER (WHERE status = 'accepted'), 0)::BIGINT AS accepted_calories,
       coalesce(sum(calories) FILTER (WHERE status <> 'accepted'), 0)::BIGINT AS discarded_calories
FROM decisions GROUP BY 1, 2
"""

CAPPED_RUNNING_FILL_SQL = """
WITH RECURSIVE
p AS (
  SELECT DISTINCT seq, zoo_id, calories FROM food_parcels WHERE zoo_id IS NOT NULL AND calories IS NOT NULL
),
q AS (SELECT *, row_number() OVER (PARTITION BY zoo_id ORDER BY seq) AS rn FROM p),
walk AS (
  SELECT zoo_id, rn, seq, calories, calories <= 100000 AS accepted,
         CASE WHEN calories <= 100000 THEN calories ELSE 0 END AS fill
  FROM q WHERE rn = 1
  UNION ALL
  SELECT q.zoo_id, q.rn, q.seq, q.calories, w.fill + q.calories <= 100000,
         CASE WHEN w.fill + q.calories <= 100000 THEN w.fill + q.calories ELSE w.fill END
  FROM walk w JOIN q ON q.zoo_id = w.zoo_id AND q.rn = w.rn + 1
)
SELECT seq, zoo_id, calories, accepted, fill FROM walk
"""

APPROX_CALORIE_QUANTILES_SQL = f"""{FEED}
SELECT zoo_id, count(*) AS accepted,
       quantile_disc(calories, 0.5) AS p50, quantile_disc(calories, 0.95) AS p95
FROM decisions WHERE status = 'accepted' GROUP BY zoo_id
"""

PARCELS_FED_TO_DEPARTED_SQL = f"""{FEED},
c AS (
  SELECT DISTINCT seq, animal_id, value.zoo_id AS zoo_id FROM animal_changes
  WHERE value IS NULL OR value.animal_id = animal_id
)
SELECT d.seq, d.zoo_id, d.animal_id, d.calories, d.fill, c.zoo_id AS current_zoo_id
FROM decisions d ASOF LEFT JOIN c ON d.animal_id = c.animal_id AND d.seq >= c.seq
WHERE d.status = 'accepted' AND c.zoo_id IS DISTINCT FROM d.zoo_id
"""

FEEDING_SQL = {
    "parcels_fed_to_departed": PARCELS_FED_TO_DEPARTED_SQL,
    "feed_parcels": FEED_PARCELS_SQL,
    "animal_status_updates": ANIMAL_STATUS_UPDATES_SQL,
    "feed_parcels_seeded": FEED_PARCELS_SEEDED_SQL,
    "seed_fill_state": SEED_FILL_STATE_SQL,
    "upsert_animal_fill": UPSERT_ANIMAL_FILL_SQL,
    "zoo_allocation_summary": ZOO_ALLOCATION_SUMMARY_SQL,
    "animal_feeding_summary": ANIMAL_FEEDING_SUMMARY_SQL,
    "accepted_after_rejection": ACCEPTED_AFTER_REJECTION_SQL,
    "over_cap_after_cap_change": OVER_CAP_AFTER_CAP_CHANGE_SQL,
    "fill_utilisation": FILL_UTILISATION_SQL,
    "zoo_headroom": ZOO_HEADROOM_SQL,
    "top_fed_animals": TOP_FED_ANIMALS_SQL,
    "memberless_parcels": MEMBERLESS_PARCELS_SQL,
    "daily_zoo_intake": DAILY_ZOO_INTAKE_SQL,
    "capped_running_fill": CAPPED_RUNNING_FILL_SQL,
    "resume_feeding_from_status": FEED_PARCELS_SQL,
}
