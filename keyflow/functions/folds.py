"""Ordered folds that run inside Spark tasks over sorted Arrow batches.

The capped running sum has no partial aggregate: each decision depends on
every earlier decision of the same key.  Spark hash-partitions and sorts the
rows, and these functions walk each partition's sorted batches once, keeping
only the current key's state, so a large key streams through a task instead of
being gathered in memory.  They are used with ``DataFrame.mapInArrow``.
"""

from __future__ import annotations

import bisect
import heapq
from array import array
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Row kinds of the feeding fold's input, in the order they apply on ties:
# seed fills first, then member changes, then parcels.
KIND_SEED = -1
KIND_MEMBER = 0
KIND_PARCEL = 1
KIND_INVALID = 2  # passed on by the streaming jobs, never decided

ACCEPTED = "accepted"
OVER_CAPACITY = "over_capacity"
NO_MEMBER = "no_member"
STATUSES = [ACCEPTED, OVER_CAPACITY, NO_MEMBER]

DECISION_SCHEMA = pa.schema([
    ("seq", pa.int64()),
    ("part", pa.int32()),
    ("ts", pa.timestamp("us", tz="UTC")),
    ("food_id", pa.int64()),
    ("zoo_id", pa.int64()),
    ("calories", pa.int64()),
    ("animal_id", pa.int64()),
    ("fill", pa.int64()),
    ("status", pa.string()),
    ("offered_id", pa.int64()),
    ("prior_rejections", pa.int64()),
])


def decide(animal: int, amount: int, fill: int, cap: int) -> tuple[int, int, str]:
    """Offer an amount to one animal: (animal, its new fill, status), or (-1, 0, status) if it exceeds the cap."""
    total = fill + amount
    return (animal, total, ACCEPTED) if total <= cap else (-1, 0, OVER_CAPACITY)


def encoded_id(animal: int) -> bytes:
    """Bytes of an id as a zigzag varint: the order of encoded keys in a byte-ordered store."""
    u = ((animal << 1) ^ (animal >> 63)) & ((1 << 64) - 1)
    out = bytearray()
    while u >= 0x80:
        out.append((u & 0x7F) | 0x80)
        u >>= 7
    out.append(u)
    return bytes(out)


class Zoo:
    """Caps and fills of one zoo's members, of which the first gets every parcel.

    Members are in order of their ids, or with ``encoded`` of the ids' encoded bytes
    (so 128, encoded ``80 02``, comes before 65, encoded ``82 01``).
    """

    def __init__(self, encoded: bool = False) -> None:
        self.place = encoded_id if encoded else int
        self.caps: dict[int, int] = {}
        self.fills: dict[int, int] = {}
        self.refused: dict[int, int] = {}
        self.first: int | None = None

    def set_cap(self, animal: int, cap: int) -> None:
        if self.first is None or self.place(animal) < self.place(self.first):
            self.first = animal
        self.caps[animal] = cap

    def feed(self, amounts: np.ndarray, out: dict[str, np.ndarray]) -> None:
        """Decide parcels that arrive one after the other, and note the decisions in ``out``."""
        if self.first is None:
            out["status"][:] = STATUSES.index(NO_MEMBER)
            return
        animal = self.first
        fill = self.fills.get(animal, 0)
        accepted = accepted_parcels(amounts, self.caps[animal] - fill)
        if accepted:
            out["animal_id"][accepted] = animal
            out["fill"][accepted] = fill + np.cumsum(amounts[accepted])
            out["status"][accepted] = STATUSES.index(ACCEPTED)
            self.fills[animal] = int(out["fill"][accepted[-1]])
        refused = np.cumsum(out["status"] != STATUSES.index(ACCEPTED))
        out["offered_id"][:] = animal
        out["offered"][:] = True
        out["prior_rejections"][0] = before = self.refused.get(animal, 0)
        out["prior_rejections"][1:] = before + refused[:-1]
        self.refused[animal] = before + int(refused[-1])


def accepted_parcels(amounts: np.ndarray, room: int) -> list[int]:
    """Places of the amounts that fit into the room left by those accepted before them.

    Refused amounts are skipped in windows that double, so they cost no step each.
    """
    accepted, at, width = [], 0, 16
    while at < len(amounts):
        fits = amounts[at:at + width] <= room
        hit = int(fits.argmax())
        if fits[hit]:
            accepted.append(at + hit)
            room -= int(amounts[at + hit])
            at, width = at + hit + 1, 16
        else:
            at, width = at + width, 2 * width
    return accepted


class FirstFitZoo(Zoo):
    """A zoo where a parcel goes to the first member with room for it.

    Members are kept in order in short runs, each with the largest room in it, so
    a search looks into one run only.
    """

    RUN = 64

    def __init__(self, encoded: bool = False) -> None:
        super().__init__(encoded)
        self.runs: list[list[int]] = []
        self.starts: list = []
        self.rooms: list[int] = []

    def room(self, animal: int) -> int:
        return self.caps[animal] - self.fills.get(animal, 0)

    def measure(self, i: int) -> None:
        self.rooms[i] = max(map(self.room, self.runs[i]))

    def set_cap(self, animal: int, cap: int) -> None:
        place = self.place(animal)
        i = max(bisect.bisect_right(self.starts, place) - 1, 0)
        if not self.runs:
            self.runs, self.starts, self.rooms = [[]], [place], [0]
        if animal not in self.caps:
            bisect.insort(self.runs[i], animal, key=self.place)
        super().set_cap(animal, cap)
        if len(self.runs[i]) > 2 * self.RUN:
            self.runs[i:i + 1] = self.runs[i][:self.RUN], self.runs[i][self.RUN:]
            self.starts.insert(i + 1, self.place(self.runs[i + 1][0]))
            self.rooms.insert(i + 1, 0)
            self.measure(i + 1)
        self.starts[i] = self.place(self.runs[i][0])
        self.measure(i)

    def feed(self, amounts: np.ndarray, out: dict[str, np.ndarray]) -> None:
        if not self.caps:
            out["status"][:] = STATUSES.index(NO_MEMBER)
            return
        for at, amount in enumerate(amounts.tolist()):
            i = next((i for i, room in enumerate(self.rooms) if amount <= room), None)
            if i is not None:
                animal = next(a for a in self.runs[i] if amount <= self.room(a))
                self.fills[animal] = self.fills.get(animal, 0) + amount
                self.measure(i)
                out["animal_id"][at], out["fill"][at] = animal, self.fills[animal]
                out["status"][at] = STATUSES.index(ACCEPTED)


def allocate_batches(batches: Iterator[pa.RecordBatch], strategy: str = "first",
                     encoded: bool = False) -> Iterator[pa.RecordBatch]:
    """Decide each parcel of a partition sorted by zoo_id, then arrival order.

    Input columns: zoo_id, seq, part, ts, kind, animal_id, cap, fill,
    food_id, calories; seed rows come first in each zoo.  A seed row sets a key's
    starting fill; a member row sets the cap of (zoo_id, animal_id) and
    creates the key; a parcel row is decided against the zoo's keys created
    so far.  ``seq`` and ``part`` identify a record and pass through to the
    decision; rows repeating the previous row's (zoo_id, seq, part, kind) are
    redelivered copies and are skipped.  Parcels between two changes of their
    zoo are decided together.
    """
    new_zoo = FirstFitZoo if strategy == "first_fit" else Zoo
    zoo_id, state, last = None, new_zoo(encoded), None
    for batch in batches:
        if not batch.num_rows:
            continue
        record = np.stack([batch.column(name).cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False)
                           for name in ("zoo_id", "seq", "part", "kind")], axis=1)
        before = np.concatenate([record[:1] - 1 if last is None else last[None], record[:-1]])
        last = record[-1]
        keep = (record != before).any(axis=1) | (record[:, 3] == KIND_SEED)
        batch, record = batch.filter(pa.array(keep)), record[keep]
        zoos, kinds = record[:, 0], record[:, 3]
        animals, caps, seeds, amounts = (batch.column(name).fill_null(0).to_numpy(zero_copy_only=False)
                                         for name in ("animal_id", "cap", "fill", "calories"))
        rows = len(zoos)
        out = {"animal_id": np.full(rows, -1), "fill": np.zeros(rows, np.int64),
               "status": np.full(rows, STATUSES.index(OVER_CAPACITY), np.int8), "offered_id": np.zeros(rows, np.int64),
               "prior_rejections": np.zeros(rows, np.int64), "offered": np.zeros(rows, bool)}
        # Every change stands alone; parcels of one zoo up to the next change form a run.
        change = kinds != KIND_PARCEL
        starts = np.ones(rows, bool)
        starts[1:] = change[1:] | change[:-1] | (zoos[1:] != zoos[:-1])
        starts = np.flatnonzero(starts).tolist()
        for begin, end in zip(starts, [*starts[1:], rows]):
            if zoos[begin] != zoo_id:
                zoo_id, state = zoos[begin], new_zoo(encoded)
            if kinds[begin] == KIND_SEED:
                state.fills[int(animals[begin])] = int(seeds[begin])
            elif kinds[begin] == KIND_MEMBER:
                state.set_cap(int(animals[begin]), int(caps[begin]))
            else:
                state.feed(amounts[begin:end], {name: column[begin:end] for name, column in out.items()})
        parcels = pa.array(~change)
        decided = {**{name: batch.column(name) for name in ("seq", "part", "ts", "food_id", "zoo_id", "calories")},
                   "animal_id": pa.array(out["animal_id"]), "fill": pa.array(out["fill"]),
                   "status": pa.array(STATUSES).take(pa.array(out["status"])),
                   **{name: pa.array(out[name], mask=~out["offered"]) for name in ("offered_id", "prior_rejections")}}
        yield pa.RecordBatch.from_arrays([decided[f.name].cast(f.type) for f in DECISION_SCHEMA],
                                         schema=DECISION_SCHEMA).filter(parcels)


def allocate_first(batches):
    return allocate_batches(batches, "first")


def allocate_first_fit(batches):
    return allocate_batches(batches, "first_fit")


def allocate_first_encoded(batches):
    return allocate_batches(batches, "first", encoded=True)


def allocate_first_fit_encoded(batches):
    return allocate_batches(batches, "first_fit", encoded=True)


# What a row of ``member_sets`` is, in the order that counts at one position.
END, START, POINT = 0, 1, 2
SET_ITEMS = 1_000_000  # members in a batch of sets


def joined_bytes(members: pa.StructArray, ends: np.ndarray) -> pa.Array:
    """The second fields (binary) of the members up to each end, put together: their bytes already lie in a row."""
    values = members.field(1)
    places = np.frombuffer(values.buffers()[1], np.int32)[values.offset:values.offset + len(values) + 1]
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(places[ends]), values.buffers()[2]])


def member_sets(group: str, kept: Sequence[str],
                joined: bool = False) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The members in force at each point of a partition sorted by group, slice and position.

    ``_kind`` tells starts and ends of a ``_member`` from points, whose ``kept``
    columns come out with ``members``, sorted by the member's first field.  If ``joined``,
    these are the bytes of the members' second fields, and their number follows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, members = None, None
        ids, places = array("q"), array("q")  # of the current members: their ids, ascending, and places in ``members``
        for batch in batches:
            if not batch.num_rows:
                continue
            column = batch.column("_member")
            members = column if members is None else pa.concat_arrays([members.take(pa.array(np.array(places))), column])
            shift = len(members) - len(column)
            places = array("q", range(len(places)))
            numbers = column.field(0).fill_null(0).to_numpy(zero_copy_only=False).tolist()
            kinds = batch.column("_kind").to_numpy()
            owner = np.stack([batch.column(group).is_null().to_numpy(zero_copy_only=False).astype(np.int64),
                              batch.column(group).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64),
                              batch.column("_slice").to_numpy().astype(np.int64)], axis=1)
            new = np.ones(len(kinds), bool)
            new[1:] = (owner[1:] != owner[:-1]).any(axis=1)
            new[0] = last is None or (owner[0] != last).any()
            last = owner[-1]
            # Every start or end stands alone; points up to the next one share a set.
            begins = new | (kinds != POINT)
            begins[1:] |= kinds[:-1] != POINT
            begins = np.flatnonzero(begins | (np.arange(len(kinds)) == 0)).tolist()
            rows, sizes, taken = array("q"), array("q"), array("q")

            def sets() -> pa.RecordBatch:
                ends = np.concatenate([[0], np.cumsum(np.array(sizes))]).astype(np.int32)
                asked = batch.select(list(kept)).take(pa.array(np.array(rows)))
                found = members.take(pa.array(np.array(taken)))
                if joined:
                    return pa.RecordBatch.from_arrays([*asked.columns, joined_bytes(found, ends), pa.array(np.diff(ends))],
                                                      names=[*kept, "members", "size"])
                lists = pa.ListArray.from_arrays(pa.array(ends), found)
                return pa.RecordBatch.from_arrays([*asked.columns, lists], names=[*kept, "members"])

            for begin, end in zip(begins, [*begins[1:], len(kinds)]):
                if new[begin]:
                    ids, places = array("q"), array("q")
                if kinds[begin] == POINT:
                    step = max(1, SET_ITEMS // max(1, len(places)))
                    for first in range(begin, end, step):
                        count = min(step, end - first)
                        rows.extend(range(first, first + count))
                        sizes.extend([len(places)] * count)
                        taken.extend(places * count)
                        if len(taken) >= SET_ITEMS:
                            yield sets()
                            rows, sizes, taken = array("q"), array("q"), array("q")
                    continue
                number = numbers[begin]
                at = bisect.bisect_left(ids, number)
                if at < len(ids) and ids[at] == number:
                    del ids[at], places[at]
                if kinds[begin] == START:
                    ids.insert(at, number)
                    places.insert(at, shift + begin)
            if rows:
                yield sets()
    return run


class TopValues:
    """Values that can be removed again, with the highest and its count at hand."""

    def __init__(self) -> None:
        self.counts: dict[int, int] = {}
        self.heap: list[int] = []

    def add(self, value: int) -> TopValues:
        if value not in self.counts:
            heapq.heappush(self.heap, -value)
        self.counts[value] = self.counts.get(value, 0) + 1
        return self

    def remove(self, value: int) -> TopValues:
        self.counts[value] -= 1
        # A value without count stays until it comes to the top, or counts again.
        while self.heap and not self.counts[-self.heap[0]]:
            del self.counts[-heapq.heappop(self.heap)]
        return self

    def top(self) -> tuple[int | None, int]:
        return (-self.heap[0], self.counts[-self.heap[0]]) if self.heap else (None, 0)


def capped_sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Capped running sum over a partition sorted by (key, order).

    Reads the columns ``_key`` (one hashable value per key), ``_amount``,
    ``_capacity`` and ``_start`` (the key's starting fill, null for 0), and
    appends ``accepted`` and ``fill`` to every batch.  A row is accepted when
    fill + amount <= capacity, and only then does the fill change; a rejected
    row leaves the fill as it was, so a later, smaller row may still fit.
    """
    key = object()
    fill = 0
    for batch in batches:
        keys = batch.column("_key").to_pylist()
        amounts = batch.column("_amount").to_pylist()
        capacities = batch.column("_capacity").to_pylist()
        starts = batch.column("_start").to_pylist()
        out_acc, out_fill = [], []
        for i in range(len(keys)):
            if keys[i] != key:
                key = keys[i]
                fill = starts[i] or 0
            total = fill + amounts[i]
            if total <= capacities[i]:
                fill = total
                out_acc.append(True)
            else:
                out_acc.append(False)
            out_fill.append(fill)
        batch = batch.append_column("accepted", pa.array(out_acc, pa.bool_()))
        yield batch.append_column("fill", pa.array(out_fill, pa.int64()))
