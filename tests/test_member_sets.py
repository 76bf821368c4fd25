"""Sets of members as they stood at each record, on changes and records made up at random."""

import random
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from keyflow.functions import folds
from keyflow.streaming import processors


def test_bytes_of_members_are_joined_without_a_step_for_each():
    members = pa.array([{"id": n, "item": b"%d," % n} for n in range(6)],
                       pa.struct([("id", pa.int64()), ("item", pa.binary())]))
    joined = folds.joined_bytes(members.take(pa.array([4, 0, 2, 2, 5])), np.array([0, 2, 2, 5], np.int32))
    assert joined.to_pylist() == [b"4,0,", b"", b"2,2,5,"]


def test_a_large_zoo_sends_its_sets_in_several_frames(monkeypatch):
    monkeypatch.setattr(processors, "SET_ITEMS", 10, raising=False)
    stored = {}
    state = SimpleNamespace(iterator=lambda: iter(()), updateValue=lambda key, value: stored.update({key: value}))
    sets = processors.DeltasToSets()
    sets.init(SimpleNamespace(getMapState=lambda *names: state))
    deltas = pd.DataFrame({"seq": range(20), "step": 1, "op": 1, "zoo_id": 7, "animal_id": range(20), "max_calories": 5})
    frames = list(sets.handleInputRows((7,), iter([deltas]), None))
    assert len(frames) > 5 and max(frame["members"].map(len).sum() for frame in frames) < 30
    assert [len(members) for frame in frames for members in frame["members"]] == list(range(1, 21))
    assert len(stored) == 20
