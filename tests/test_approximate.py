"""Approximate monitoring queries against exact counts, within their stated error bounds."""

import math

import pandas as pd

from keyflow.plans import feeding, monitoring


def _parcels_once(data_dir):
    return pd.read_parquet(f"{data_dir}/food_parcels.parquet").drop_duplicates("seq")


def test_distinct_food_ids_within_bounds(spark, odd_dir):
    exact = _parcels_once(odd_dir).dropna(subset=["zoo_id"]).groupby("zoo_id").food_id.nunique()
    got = {r.zoo_id: r.distinct_food_ids for r in monitoring.approx_distinct_food_ids_per_zoo(spark, odd_dir).collect()}
    assert set(got) == set(exact.index)
    errors = [abs(got[z] - n) / n for z, n in exact.items()]
    assert all(got[z] == n for z, n in exact.items() if n < 100)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_heavy_hitters_cover_every_hot_zoo(spark, odd_dir):
    counts = _parcels_once(odd_dir).dropna(subset=["zoo_id"]).groupby("zoo_id").size()
    n = counts.sum()
    got = {r.zoo_id: r.parcels for r in monitoring.heavy_hitter_zoos(spark, odd_dir).collect()}
    assert {z for z, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[z] >= 0.009 * n for z in got)
    assert all(abs(got[z] - counts[z]) <= 0.001 * n for z in got)
    assert 7 in got


def test_calorie_quantiles_rank_within_one_percent(spark, sf001):
    decisions = feeding.feed_parcels(spark, sf001).filter("status = 'accepted'").toPandas()
    got = {r.zoo_id: r for r in feeding.approx_calorie_quantiles(spark, sf001).collect()}
    for zoo, group in decisions.groupby("zoo_id"):
        values = sorted(group.calories)
        r = got[zoo]
        assert r.accepted == len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (zoo, q, v)
            assert min(abs(rank - target) for rank in ranks) <= 0.01 * len(values)
