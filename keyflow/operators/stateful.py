"""Run a user function per record in key and arrival order, with state per key.

``fn(state, row) -> (state, outputs)`` sees one record at a time as a dict;
``state`` is ``None`` for a key's first record (or its seed state) and any
picklable value after; ``outputs`` is a list of dicts with the fields of the
output schema.  On a batch DataFrame, rows are hash-partitioned by key and
sorted, and each task streams through its sorted batches holding only the
current key's state.  On a stream the same function runs in a stateful
processor with the state in the state store (``keyflow.streaming.jobs``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

UserFn = Callable[[Any, dict], tuple[Any, list[dict]]]


def _kernel(fn: UserFn, key: Sequence[str], arrow_schema: pa.Schema, initial: Callable[[dict], Any] | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = object()
        state = None
        for batch in batches:
            out: list[dict] = []
            for row in batch.to_pylist():
                k = tuple(row[c] for c in key)
                if k != current:
                    current = k
                    state = initial(row) if initial else None
                state, emitted = fn(state, row)
                out.extend(emitted)
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)
    return run


def stateful_transform(df: DataFrame, key: Sequence[str], order: Sequence[str], fn: UserFn,
                       output_schema: T.StructType, initial: Callable[[dict], Any] | None = None) -> DataFrame:
    """Apply ``fn`` to every row of ``df`` in (key, order) order with state per key.

    ``initial(row)`` may give a key's starting state from its first row (for
    example a seed column joined onto the rows).
    """
    arrow_schema = to_arrow_schema(output_schema)
    ordered = df.repartition(*[F.col(k) for k in key]).sortWithinPartitions(*key, *order)
    return ordered.mapInArrow(_kernel(fn, list(key), arrow_schema, initial), output_schema)
