"""User functions over named, durable stores, run on a stream.

A ``StoreFunction`` names its stores and is called once per record, in key and
arrival order.  Each store maps a key to a value within the record's group (all
animals of a zoo, say).  Spark keeps the stores in the query's checkpoint, so
they outlive restarts, and ``read_store`` gives a store as a table.

Groups are dealt into ``BUCKETS``, and records travel to and from the function as
whole Arrow batches, a bucket at a time.  A store's entries in a bucket are also read and
written together, so the cost of a call into Spark's state is paid per bucket, not per
record, group or entry.

Records that a source delivers again can be left out.  The numbers of those handled are
kept in sorted arrays, one for each bucket and span of time, so a micro-batch reads and
writes those of its own spans only, and none is looked up by a call of its own.
"""

from __future__ import annotations

import bisect
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.stateful_processor import ListState, StatefulProcessor, StatefulProcessorHandle

# Part of a checkpoint's layout: a query that restarts must find its groups in the same buckets.
BUCKETS = 128
PACKED = "bucket int, records binary"
PACKED_BYTES = 8_000_000  # of records packed together
SEEN = "recordsSeen"
BATCH_ROWS = 10_000
BATCH_ITEMS = 500_000  # of lists in the rows of a batch


class StoreSpec(NamedTuple):
    """The key and the value column of a store, each as name and type."""

    key: str
    value: str


class Store:
    """A named store, open at one group's entries; a value is never ``None``."""

    def __init__(self, state: ListState) -> None:
        self._state = state
        self.forget()

    def forget(self) -> None:
        self._kept: dict[tuple, tuple[list, list]] | None = None  # keys and values of groups not opened yet
        self._opened: dict[tuple, dict[Any, Any]] = {}
        self._changed = False

    def open(self, group: tuple) -> None:
        """Turn to the entries of ``group``; the bucket's entries are read once."""
        if self._kept is None:
            self._kept = {tuple(row[:-2]): (row[-2], row[-1]) for row in self._state.get()}
        if group not in self._opened:
            self._opened[group] = dict(zip(*self._kept.pop(group, ((), ()))))
        self._values = self._opened[group]
        self._keys: list[Any] | None = None

    def get(self, key: Any, default: Any = None) -> Any:
        return self._values.get(key, default)

    def put(self, key: Any, value: Any) -> None:
        before = self._values.get(key)
        if before == value:
            return
        if before is None and self._keys is not None:
            bisect.insort(self._keys, key)
        self._values[key] = value
        self._changed = True

    def remove(self, key: Any) -> None:
        if self._values.pop(key, None) is not None:
            if self._keys is not None:
                self._keys.remove(key)
            self._changed = True

    def keys(self) -> Sequence[Any]:
        """All keys of the group, ascending."""
        if self._keys is None:
            self._keys = sorted(self._values)
        return self._keys

    def save(self) -> None:
        """Write the bucket's entries in one call, a row for each group, if any has changed."""
        if not self._changed:
            return
        rows = [(*group, keys, values) for group, (keys, values) in self._kept.items()]
        rows += [(*group, list(values), list(values.values())) for group, values in self._opened.items() if values]
        if rows:
            self._state.put(rows)
        else:
            self._state.clear()


class StoreFunction:
    """Base of user functions.

    ``stores`` names the stores and ``output`` the columns of the rows that ``process``
    gives.  A task calls ``init`` before its first record and ``close`` after its last.
    """

    stores: Mapping[str, StoreSpec] = {}
    output: str

    def init(self, stores: Mapping[str, Store]) -> None:
        """Keep the stores that ``process`` uses."""

    def seed(self, row: Row) -> None:
        """Take one row of the state that a new query starts from."""

    def process(self, row: Row) -> Iterable[tuple]:
        """Handle one record and give its output rows."""
        raise NotImplementedError

    def close(self) -> None:
        """Release what ``init`` opened."""


def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``PACKED_BYTES``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= PACKED_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each bucket of a few batches, with its records in Arrow's stream format."""
    for batch in joined(batches):
        buckets = batch.column("bucket").to_numpy()
        order = np.argsort(buckets, kind="stable")
        batch, buckets = batch.take(pa.array(order)).drop_columns(["bucket"]), buckets[order]
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        parts = [to_bytes(batch.slice(a, b - a)) for a, b in zip(starts, [*starts[1:], len(buckets)])]
        yield pa.RecordBatch.from_arrays([pa.array(buckets[starts], pa.int32()), pa.array(parts, pa.binary())],
                                         names=["bucket", "records"])


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for records in batch.column("records"):
            yield from pa.ipc.open_stream(records.as_buffer())


def to_bytes(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def to_list(column: pa.Array) -> list:
    """Python values of a column; numbers, booleans and strings without nulls take a quicker way."""
    if column.null_count:
        return column.to_pylist()
    if pa.types.is_integer(column.type) or pa.types.is_boolean(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_string(column.type) and len(column):
        # Equal strings become one object, made once.
        distinct = column.dictionary_encode()
        return np.array(distinct.dictionary.to_pylist(), object)[distinct.indices.to_numpy()].tolist()
    return column.to_pylist()


def row_type(names: Sequence[str]) -> Callable[[Iterable], Row]:
    """Makes rows with these columns from their values; ``row.name`` is as quick as in a named tuple."""
    fields = namedtuple("Fields", names, rename=True)
    return partial(tuple.__new__, type("Record", (fields, Row), {"__fields__": list(names)}))


class FunctionProcessor(StatefulProcessor):
    """Calls a ``StoreFunction`` for each record of a bucket, group by group."""

    def __init__(self, function: StoreFunction, group: T.StructType, order: Sequence[str], output: pa.Schema,
                 span: str | None = None) -> None:
        self.function, self.group, self.order, self.output, self.span = function, group, list(order), output, span
        self.kept = {name: T.StructType([*group, *[T.StructField(column.name, T.ArrayType(column.dataType)) for part in spec
                                                   for column in T.StructType.fromDDL(part)]])
                     for name, spec in function.stores.items()}
        self.lists = [i for i, kind in enumerate(output.types) if pa.types.is_list(kind)]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.stores = {name: Store(handle.getListState(name, schema)) for name, schema in self.kept.items()}
        if self.span:
            self.seen = handle.getMapState(SEEN, ", ".join(f"{name} long" for name in (self.span, *self.order[1:])), "numbers binary")
        self.function.init(self.stores)

    def _unseen(self, table: pa.Table) -> pa.Table:
        """The records that weren't handled before, each once."""
        numbers, *kinds = (table[name].to_numpy().astype(np.int64) for name in (*self.order, self.span))
        places = np.lexsort((numbers, *kinds))
        numbers, keys = numbers[places], np.stack([kinds[-1], *kinds[:-1]], axis=1)[places]
        first = np.ones(len(numbers), bool)
        first[1:] = (keys[1:] != keys[:-1]).any(axis=1)
        starts, new = np.flatnonzero(first), first
        new[1:] |= numbers[1:] != numbers[:-1]
        for a, b in zip(starts, [*starts[1:], len(numbers)]):
            key = tuple(keys[a].tolist())
            found = self.seen.getValue(key)
            known = np.frombuffer(found[0] if found else b"", np.int64)
            if len(known):
                new[a:b] &= known[np.minimum(np.searchsorted(known, numbers[a:b]), len(known) - 1)] != numbers[a:b]
            if new[a:b].any():
                known = np.sort(np.concatenate([known, numbers[a:b][new[a:b]]]), kind="stable")
                self.seen.updateValue(key, (known.tobytes(),))
        return table if new.all() else table.take(pa.array(places[new]))

    def _records(self, frames: Iterable[pd.DataFrame], order: Sequence[str] = ()) -> Iterator[Row]:
        """The packed records by group and ``order``, with the stores open at each one's group."""
        parts = [pa.ipc.open_stream(packed).read_all() for frame in frames for packed in frame["records"]]
        if not parts:
            return
        table = pa.concat_tables(parts)
        if self.span and order:
            table = self._unseen(table).drop_columns([self.span])
        table = table.sort_by([(name, "ascending") for name in (*self.group.names, *order)])
        make, places, current = row_type(table.column_names), [table.column_names.index(n) for n in self.group.names], None
        for batch in table.to_batches(max_chunksize=BATCH_ROWS):
            columns = [to_list(column) for column in batch.columns]
            for group, values in zip(zip(*(columns[i] for i in places)), zip(*columns)):
                if group != current:
                    current = group
                    for store in self.stores.values():
                        store.open(group)
                yield make(values)

    def _save(self) -> None:
        for store in self.stores.values():
            store.save()
            store.forget()

    def _packed(self, key: tuple, rows: list[tuple]) -> pd.DataFrame:
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), self.output.types, strict=True)]
        return pd.DataFrame({"bucket": [key[0]], "records": [to_bytes(pa.RecordBatch.from_arrays(columns, schema=self.output))]})

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        for row in self._records([initialState]):
            self.function.seed(row)
        self._save()

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        made, items, process = [], 0, self.function.process
        for record in self._records(rows, self.order):
            for row in process(record):
                made.append(row)
                if self.lists:
                    items += sum(len(row[i]) for i in self.lists)
                if len(made) == BATCH_ROWS or items > BATCH_ITEMS:
                    yield self._packed(key, made)
                    made, items = [], 0
        if made:
            yield self._packed(key, made)
        self._save()

    def close(self) -> None:
        self.function.close()


def run_function(records: DataFrame, group: Sequence[str], order: Sequence[str], function: StoreFunction,
                 seed: DataFrame | None = None, span: str | None = None) -> DataFrame:
    """Output rows of ``function`` over a stream of records.

    Records that arrive in one micro-batch are handled in ``order`` within their
    group; the columns of both must not be null, and a group's are whole numbers,
    booleans or strings.  ``seed`` holds rows for ``function.seed``, with the group
    columns, and counts only when a query starts without a checkpoint.

    ``span`` names a whole number column, such as the day of a record, and leaves out
    records delivered again: those of one group that agree in ``order`` and ``span`` (no
    column of which may be null) with another one.
    """
    def packed(df: DataFrame) -> DataFrame:
        bucket = F.pmod(F.hash(*[F.col(name).cast(records.schema[name].dataType) for name in group]), F.lit(BUCKETS))
        return df.withColumn("bucket", bucket).mapInArrow(pack, PACKED)

    output = T.StructType.fromDDL(function.output)
    start = {} if seed is None else {"initialState": packed(seed).groupBy("bucket")}
    processor = FunctionProcessor(function, T.StructType([records.schema[name] for name in group]), order,
                                  to_arrow_schema(output), span)
    return packed(records).groupBy("bucket").transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=PACKED, outputMode="Append", timeMode="None",
        **start).mapInArrow(unpack, output)


def read_store(spark: SparkSession, checkpoint: str, name: str) -> DataFrame:
    """A store of a stopped query as a table: group columns, key and value."""
    kept = spark.read.format("statestore").option("stateVarName", name).load(checkpoint).select("list_element.*")
    *group, key, value = kept.columns
    return kept.select(*group, F.inline(F.arrays_zip(key, value)))
