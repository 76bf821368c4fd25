"""Feeding decisions on hand-written inputs: the cap boundary, seeds, strategies and skew."""

import pytest

from keyflow.operators.allocation import allocate, capped_running_sum

MEMBERS = "seq long, zoo_id long, animal_id long, max_calories long"
PARCELS = "seq long, food_id long, zoo_id long, calories long"
SEED = "zoo_id long, animal_id long, fill long"


def run(spark, events, seed=None, strategy="first"):
    """``events`` in arrival order: ("m", animal, cap[, zoo]) or ("p", calories[, zoo])."""
    members, parcels = [], []
    for seq, e in enumerate(events, start=1):
        if e[0] == "m":
            members.append((seq, e[3] if len(e) > 3 else 10, e[1], e[2]))
        else:
            parcels.append((seq, 100, e[2] if len(e) > 2 else 10, e[1]))
    seed_df = spark.createDataFrame(seed, SEED) if seed else None
    d = allocate(spark.createDataFrame(members, MEMBERS), spark.createDataFrame(parcels, PARCELS),
                 seed=seed_df, strategy=strategy)
    return [(r.animal_id, r.fill) for r in d.orderBy("seq").collect()]


def m(animal, cap, zoo=10):
    return ("m", animal, cap, zoo)


def p(calories, zoo=10):
    return ("p", calories, zoo)


CASES = {
    "F1": ([m(1, 5)], None, []),
    "F2": ([m(1, 5), p(1)], None, [(1, 1)]),
    "F3": ([m(1, 5), p(1), p(1)], None, [(1, 1), (1, 2)]),
    "F4": ([m(1, 5)] + [p(1)] * 6, None, [(1, 1), (1, 2), (1, 3), (1, 4), (1, 5), (-1, 0)]),
    "F5": ([m(1, 5), p(1)], [(10, 1, 3)], [(1, 4)]),
    "F6": ([m(4, 5), p(1)], [(10, 4, 3)], [(4, 4)]),
    "F7": ([m(1, 5), p(3), p(3), p(2)], None, [(1, 3), (-1, 0), (1, 5)]),
    "F8": ([m(2, 5), m(1, 5), p(5), p(1)], None, [(1, 5), (-1, 0)]),
    "F9": ([p(1)], None, [(-1, 0)]),
    "F10": ([m(1, 5), p(5), p(1), m(1, 10), p(1)], None, [(1, 5), (-1, 0), (1, 6)]),
    "F11": ([m(2, 5), p(1), m(1, 5), p(1)], None, [(2, 1), (1, 1)]),
    "F12": ([m(1, 5), p(5), p(-2), p(2)], None, [(1, 5), (1, 3), (1, 5)]),
    "F13": ([m(1, 5), m(1, 5, 11), p(1), p(1, 11)], None, [(1, 1), (1, 1)]),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_allocation_case(spark, case):
    events, seed, expected = CASES[case]
    assert run(spark, events, seed) == expected


def test_first_fit_tries_the_next_member(spark):
    assert run(spark, [m(2, 5), m(1, 5), p(5), p(1)], strategy="first_fit") == [(1, 5), (2, 1)]


def test_no_member_status(spark):
    members = spark.createDataFrame([], MEMBERS)
    parcels = spark.createDataFrame([(1, 100, 10, 1)], PARCELS)
    assert [r.status for r in allocate(members, parcels).collect()] == ["no_member"]


def test_change_before_parcel_on_equal_seq_and_redelivery(spark):
    members = spark.createDataFrame([(5, 10, 1, 5)], MEMBERS)
    parcels = spark.createDataFrame([(5, 100, 10, 2), (5, 100, 10, 2), (6, 101, 10, 2)], PARCELS)
    got = [(r.seq, r.animal_id, r.fill) for r in allocate(members, parcels).orderBy("seq").collect()]
    assert got == [(5, 1, 2), (6, 1, 4)]


def test_seed_above_cap_rejects_until_cap_rises(spark):
    assert run(spark, [m(1, 5), p(1), m(1, 20), p(1)], [(10, 1, 7)]) == [(-1, 0), (1, 8)]


def test_capped_running_sum_is_not_a_prefix_sum(spark):
    df = spark.createDataFrame([(1, 1, 3), (1, 2, 3), (1, 3, 2), (2, 1, 6)], "k long, o long, a long")
    got = [(r.k, r.o, r.accepted, r.fill)
           for r in capped_running_sum(df, ["k"], ["o"], "a", 5).orderBy("k", "o").collect()]
    assert got == [(1, 1, True, 3), (1, 2, False, 3), (1, 3, True, 5), (2, 1, False, 0)]


def test_encoded_member_order(spark):
    members = spark.createDataFrame([(1, 10, 65, 5), (2, 10, 128, 5)], MEMBERS)
    parcels = spark.createDataFrame([(3, 100, 10, 1)], PARCELS)
    by_id = [(r.animal_id, r.fill) for r in allocate(members, parcels).collect()]
    encoded = [(r.animal_id, r.fill) for r in allocate(members, parcels, member_order="encoded").collect()]
    assert by_id == [(65, 1)]
    assert encoded == [(128, 1)]


def test_encoded_order_matches_encoded_bytes():
    from keyflow.functions.folds import encoded_id
    assert encoded_id(65).hex() == "8201" and encoded_id(128).hex() == "8002"
    ids = [0, 1, 63, 64, 65, 127, 128, 300, 8191, 8192, -1, -64, -65]
    assert sorted(ids, key=encoded_id)[:2] == [0, -1]
