"""Properties on generated inputs: brute-force equality and independence from partitioning."""

import bisect

from hypothesis import given, settings
from hypothesis import strategies as st

from keyflow.operators.allocation import allocate, capped_running_sum

MEMBERS = "seq long, zoo_id long, animal_id long, max_calories long"
PARCELS = "seq long, food_id long, zoo_id long, calories long"

event = st.one_of(
    st.tuples(st.just("m"), st.integers(1, 4), st.integers(0, 12), st.integers(1, 3)),
    st.tuples(st.just("p"), st.integers(-3, 9), st.integers(1, 3)),
)


def brute(events, strategy):
    caps, fills, ids, out = {}, {}, {}, []
    for seq, e in enumerate(events, start=1):
        if e[0] == "m":
            _, animal, cap, zoo = e
            if (zoo, animal) not in caps:
                bisect.insort(ids.setdefault(zoo, []), animal)
            caps[(zoo, animal)] = cap
            continue
        _, amount, zoo = e
        members = ids.get(zoo, [])
        if not members:
            out.append((seq, -1, 0, "no_member"))
            continue
        for animal in (members[:1] if strategy == "first" else members):
            total = fills.get((zoo, animal), 0) + amount
            if total <= caps[(zoo, animal)]:
                fills[(zoo, animal)] = total
                out.append((seq, animal, total, "accepted"))
                break
        else:
            out.append((seq, -1, 0, "over_capacity"))
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(event, min_size=1, max_size=40), st.sampled_from(["first", "first_fit"]),
       st.integers(1, 5))
def test_allocate_equals_sequential_loop(spark, events, strategy, parts):
    members = [(s, e[3], e[1], e[2]) for s, e in enumerate(events, start=1) if e[0] == "m"]
    parcels = [(s, 7, e[2], e[1]) for s, e in enumerate(events, start=1) if e[0] == "p"]
    m = spark.createDataFrame(members, MEMBERS).repartition(parts)
    p = spark.createDataFrame(parcels, PARCELS).repartition(parts)
    got = [(r.seq, r.animal_id, r.fill, r.status) for r in allocate(m, p, strategy=strategy).orderBy("seq").collect()]
    assert got == brute(events, strategy)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(-5, 20)), min_size=1, max_size=40), st.integers(1, 5))
def test_capped_running_sum_equals_loop(spark, rows, parts):
    data = [(k, i, a) for i, (k, a) in enumerate(rows)]
    df = spark.createDataFrame(data, "k long, o long, a long").repartition(parts)
    got = {(r.k, r.o): (r.accepted, r.fill) for r in capped_running_sum(df, ["k"], ["o"], "a", 15).collect()}
    fills = {}
    for k, o, a in data:
        total = fills.get(k, 0) + a
        accepted = total <= 15
        if accepted:
            fills[k] = total
        assert got[(k, o)] == (accepted, fills.get(k, 0))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.integers(-50, 50)), min_size=1, max_size=60),
       st.integers(1, 6), st.sampled_from(["sum", "min", "max"]), st.booleans())
def test_blocked_running_aggregate_equals_window(spark, rows, blocks, kind, include_current):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from keyflow.operators.scan import running_aggregate
    data = [(k, i * 10, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k long, o long, v long")
    got = running_aggregate(df, ["k"], ["o"], "v", kind, "r", blocks=blocks, include_current=include_current)
    end = Window.currentRow if include_current else -1
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, end)
    agg = {"sum": F.sum, "min": F.min, "max": F.max}[kind]
    expected = df.withColumn("r", agg("v").over(w))
    if kind == "sum":
        expected = expected.withColumn("r", F.coalesce("r", F.lit(0)))
    assert sorted(got.select("k", "o", "r").collect()) == sorted(expected.select("k", "o", "r").collect())
