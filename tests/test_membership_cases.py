"""Membership history on hand-written changelogs: create, update, delete, repeat, move."""

import pytest
from pyspark.sql import functions as F

from keyflow.operators import changelog as cl
from keyflow.plans.membership import current_membership, history_from_valid, size_timeline

SCHEMA = "seq long, animal_id long, deleted boolean, zoo_id long, max_calories long, id_mismatch boolean"


def changes(spark, events):
    """``events``: (animal, cap) for a value in zoo 10, (animal, cap, zoo) elsewhere, or ("del", animal)."""
    rows = []
    for seq, e in enumerate(events, start=1):
        if e[0] == "del":
            rows.append((seq, e[1], True, None, None, False))
        else:
            zoo = e[2] if len(e) > 2 else 10
            rows.append((seq, e[0], False, zoo, e[1], False))
    return cl.valid_changes(spark.createDataFrame(rows, SCHEMA))


def emitted(spark, events):
    h = history_from_valid(changes(spark, events)).orderBy("seq", "step").collect()
    return [(r.zoo_id, [(m.animal_id, m.max_calories) for m in r.members]) for r in h]


CASES = {
    "M1": ([(1, 10)], [(10, [(1, 10)])]),
    "M2": ([(1, 10), (1, 20)], [(10, [(1, 10)]), (10, []), (10, [(1, 20)])]),
    "M3": ([(1, 10), ("del", 1)], [(10, [(1, 10)]), (10, [])]),
    "M4": ([(1, 10), (1, 20), ("del", 1)], [(10, [(1, 10)]), (10, []), (10, [(1, 20)]), (10, [])]),
    "M5": ([(1, 10)] * 3, [(10, [(1, 10)])]),
    "M6": ([(1, 10), (2, 10)], [(10, [(1, 10)]), (10, [(1, 10), (2, 10)])]),
    "M7": ([(1, 10), (2, 10), (2, 20)],
           [(10, [(1, 10)]), (10, [(1, 10), (2, 10)]), (10, [(1, 10)]), (10, [(1, 10), (2, 20)])]),
    "M8": ([(1, 10), (2, 10), ("del", 2)], [(10, [(1, 10)]), (10, [(1, 10), (2, 10)]), (10, [(1, 10)])]),
    "M9": ([(1, 10), (2, 10), (2, 20), ("del", 1)],
           [(10, [(1, 10)]), (10, [(1, 10), (2, 10)]), (10, [(1, 10)]), (10, [(1, 10), (2, 20)]),
            (10, [(2, 20)])]),
    "M10": ([(1, 10), (1, 10, 11)], [(10, [(1, 10)]), (10, []), (11, [(1, 10)])]),
    "M11": ([("del", 1)], []),
    "M12": ([(1, 10), (1, 20), (1, 10)],
            [(10, [(1, 10)]), (10, []), (10, [(1, 20)]), (10, []), (10, [(1, 10)])]),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_membership_case(spark, case):
    events, expected = CASES[case]
    assert emitted(spark, events) == expected


def test_settled_set_equals_last_history_row(spark):
    events = [(1, 10), (2, 10), (2, 20), ("del", 1), (3, 5, 11), ("del", 3)]
    valid = changes(spark, events)
    settled = {r.zoo_id: [tuple(m) for m in r.members] for r in current_membership(valid).collect()}
    last = {}
    for r in history_from_valid(valid).orderBy("seq", "step").collect():
        last[r.zoo_id] = [tuple(m) for m in r.members]
    assert settled == last
    assert settled[11] == []


def test_size_timeline_counts_members(spark):
    events = [(1, 10), (2, 10), (2, 20), ("del", 1)]
    counts = [r.member_count for r in size_timeline(changes(spark, events)).orderBy("seq", "step").collect()]
    assert counts == [1, 2, 1, 2, 1]


def test_redelivered_and_mismatched_rows_are_ignored(spark):
    rows = [(1, 1, False, 10, 10, False), (1, 1, False, 10, 10, False), (2, 2, False, 10, 7, True)]
    valid = cl.valid_changes(spark.createDataFrame(rows, SCHEMA))
    h = history_from_valid(valid).collect()
    assert [(r.seq, r.step, [tuple(m) for m in r.members]) for r in h] == [(1, 1, [(1, 10, 10)])]


def test_unchanged_value_after_other_value_is_kept(spark):
    kept = cl.kept_changes(changes(spark, [(1, 10), (1, 20), (1, 10)]))
    assert kept.count() == 3
    assert kept.filter(F.col("deleted")).count() == 0
