"""The feeding fold against a plain loop over generated records."""

import random
import time
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyflow.functions import folds

INPUT = pa.schema([("zoo_id", pa.int64()), ("seq", pa.int64()), ("part", pa.int32()), ("ts", pa.timestamp("us")),
                   ("kind", pa.int32()), *((name, pa.int64()) for name in ("animal_id", "cap", "fill", "food_id", "calories"))])


def record(zoo, seq, kind, animal=None, number=None):
    cap, fill, calories = (number if kind == k else None for k in (folds.KIND_MEMBER, folds.KIND_SEED, folds.KIND_PARCEL))
    return dict(zip(INPUT.names, (zoo, seq, None, None, kind, animal, cap, fill, seq, calories)))


def plain_decisions(records, first_fit, encoded):
    """Each parcel is offered to one animal after the other, or to the first only."""
    decisions, zoo, last = [], None, None
    for r in records:
        if r["zoo_id"] != zoo:
            zoo, caps, fills, refused = r["zoo_id"], {}, {}, {}
        same, last = (r["zoo_id"], r["seq"], r["kind"]) == last, (r["zoo_id"], r["seq"], r["kind"])
        if r["kind"] == folds.KIND_SEED:
            fills[r["animal_id"]] = r["fill"]
        elif same:
            continue
        elif r["kind"] == folds.KIND_MEMBER:
            caps[r["animal_id"]] = r["cap"]
        else:
            animals = sorted(caps, key=folds.encoded_id if encoded else None)
            offered = None if first_fit or not animals else animals[0]
            prior = refused.get(offered, 0) if offered is not None else None
            decision = -1, 0, folds.OVER_CAPACITY if animals else folds.NO_MEMBER
            for animal in animals if first_fit else animals[:1]:
                decision = folds.decide(animal, r["calories"], fills.get(animal, 0), caps[animal])
                if decision[0] == animal:
                    fills[animal] = decision[1]
                    break
                refused[animal] = refused.get(animal, 0) + 1
            decisions.append((zoo, r["seq"], *decision, offered, prior))
    return decisions


def folded(records, rows_in_batch, strategy, encoded):
    table = pa.Table.from_pylist(records, schema=INPUT)
    found = folds.allocate_batches(iter(table.to_batches(max_chunksize=rows_in_batch)), strategy, encoded)
    names = ("zoo_id", "seq", "animal_id", "fill", "status", "offered_id", "prior_rejections")
    return [tuple(row[name] for name in names) for batch in found for row in batch.to_pylist()]


change = st.tuples(st.just(folds.KIND_MEMBER), st.integers(60, 135), st.integers(-3, 30))
parcel = st.tuples(st.just(folds.KIND_PARCEL), st.none(), st.integers(-6, 20))
seeds = st.lists(st.tuples(st.integers(60, 135), st.integers(0, 20)), max_size=3)


@pytest.mark.parametrize("strategy", ["first", "first_fit"])
@pytest.mark.parametrize("encoded", [False, True])
@settings(deadline=None, max_examples=150)
@given(st.lists(st.tuples(seeds, st.lists(st.one_of(change, parcel, parcel, parcel), max_size=60)), max_size=4),
       st.integers(1, 40), st.integers(1, 3))
def test_fold_equals_a_plain_loop(strategy, encoded, zoos, rows_in_batch, copies):
    records = []
    for zoo, (seed, events) in enumerate(zoos):
        records += [record(zoo, -2 ** 63, folds.KIND_SEED, *s) for s in seed]
        records += [record(zoo, seq, *event) for seq, event in enumerate(events) for _ in range(copies)]
    with mock.patch.object(folds.FirstFitZoo, "RUN", 2):
        found = folded(records, rows_in_batch, strategy, encoded)
    assert found == plain_decisions(records, strategy == "first_fit", encoded)


@pytest.mark.parametrize("strategy", ["first", "first_fit"])
def test_time_does_not_grow_with_members_times_parcels(strategy):
    rng = random.Random(4)
    members = [record(7, i, folds.KIND_MEMBER, rng.randrange(10 ** 9), 50) for i in range(4000)]
    parcels = [record(7, 10_000 + i, folds.KIND_PARCEL, None, rng.randint(20, 90)) for i in range(100_000)]
    start = time.perf_counter()
    decided = folded(members + parcels, 10_000, strategy, False)
    assert len(decided) == 100_000
    # All pairs of members and parcels would take minutes.
    assert time.perf_counter() - start < 15
