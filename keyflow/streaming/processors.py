"""Stateful processors for ``transformWithStateInPandas``.

Each processor keeps durable state per key in the state store (RocksDB, so
large state lives on disk and in checkpoints) and, per micro-batch, loads a
key's state once, applies that key's rows of the batch in arrival order and
writes the state back.  A micro-batch's rows for one key are gathered to be
sorted, so the batch size bounds what a call holds in memory.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

DELTA_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("op", T.IntegerType()),
    T.StructField("zoo_id", T.LongType()),
    T.StructField("animal_id", T.LongType()),
    T.StructField("max_calories", T.LongType()),
])

MEMBER = T.StructType([
    T.StructField("animal_id", T.LongType()),
    T.StructField("zoo_id", T.LongType()),
    T.StructField("max_calories", T.LongType()),
])

SET_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("zoo_id", T.LongType()),
    T.StructField("members", T.ArrayType(MEMBER)),
])

SET_ITEMS = 100_000  # members in a frame of sets


def _rows(frames: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    batch = pd.concat(list(frames), ignore_index=True)
    return batch.sort_values(order, kind="stable").drop_duplicates(order)


class ChangesToDeltas(StatefulProcessor):
    """Per animal: compare each valid change with the current value and emit deltas.

    Input rows: seq, animal_id, deleted, zoo_id, max_calories.  A change equal
    to the current value, or a tombstone with none, emits nothing; otherwise a
    retraction of the current value (step 0) and, unless a tombstone, an
    addition of the new one (step 1).
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.current = handle.getValueState("current", "zoo_id long, max_calories long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        animal = int(key[0])
        cur = self.current.get() if self.current.exists() else None
        cur = (int(cur[0]), int(cur[1])) if cur is not None else None
        out = []
        for r in _rows(rows, ["seq"]).itertuples(index=False):
            new = None if r.deleted else (int(r.zoo_id), int(r.max_calories))
            if new == cur:
                continue
            if cur is not None:
                out.append((int(r.seq), 0, -1, cur[0], animal, cur[1]))
            if new is not None:
                out.append((int(r.seq), 1, 1, new[0], animal, new[1]))
            cur = new
        if cur is None:
            self.current.clear()
        else:
            self.current.update(cur)
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in DELTA_SCHEMA.fields])

    def close(self) -> None:
        pass


class DeltasToSets(StatefulProcessor):
    """Per zoo: apply deltas in (seq, step) order and emit the member set after each.

    Sets go out in frames of about ``SET_ITEMS`` members, so a large zoo's never lie in memory together.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.members = handle.getMapState("members", "animal_id long", "max_calories long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        zoo = int(key[0])
        members = {int(k[0]): int(v[0]) for k, v in self.members.iterator()}
        before = dict(members)
        columns = [f.name for f in SET_SCHEMA.fields]
        out, items = [], 0
        for r in _rows(rows, ["seq", "step"]).itertuples(index=False):
            if r.op < 0:
                members.pop(int(r.animal_id), None)
            else:
                members[int(r.animal_id)] = int(r.max_calories)
            listed = [{"animal_id": a, "zoo_id": zoo, "max_calories": members[a]} for a in sorted(members)]
            out.append((int(r.seq), int(r.step), zoo, listed))
            items += len(listed)
            if items >= SET_ITEMS:
                yield pd.DataFrame(out, columns=columns)
                out, items = [], 0
        for a in before.keys() - members.keys():
            self.members.removeKey((a,))
        for a, cap in members.items():
            if before.get(a) != cap:
                self.members.updateValue((a,), (cap,))
        if out:
            yield pd.DataFrame(out, columns=columns)

    def close(self) -> None:
        pass


class UserTransform(StatefulProcessor):
    """Run ``fn(state, row) -> (state, outputs)`` per record in key and arrival order.

    The state is any picklable value, stored per key; ``None`` means no
    state.  Outputs are dicts with the fields of the output schema.  Key
    columns must not be null: give a missing key its own non-null value.
    """

    def __init__(self, fn: Callable[[Any, dict], tuple[Any, list[dict]]], order: list[str],
                 columns: list[str]) -> None:
        self.fn = fn
        self.order = order
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("state", "blob binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        state = pickle.loads(self.state.get()[0]) if self.state.exists() else None
        out = []
        for row in _rows(rows, self.order).to_dict("records"):
            state, emitted = self.fn(state, row)
            out.extend(emitted)
        if state is None:
            self.state.clear()
        else:
            self.state.update((pickle.dumps(state),))
        if out:
            yield pd.DataFrame(out, columns=self.columns)

    def close(self) -> None:
        pass
