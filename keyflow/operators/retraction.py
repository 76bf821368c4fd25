"""Aggregates of tables whose rows can be taken back, by functions of the caller."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from keyflow.operators.stateful import stateful_transform


def retracting_aggregate(deltas: DataFrame, group: str, order: Sequence[str], initial: Callable[[], Any],
                         add: Callable[[Any, dict], Any], subtract: Callable[[Any, dict], Any],
                         result: Callable[[Any], tuple], output: str) -> DataFrame:
    """Each group's aggregate after every addition (``op`` 1) and retraction (``op`` -1), in ``order``.

    A group starts with the state ``initial()``, which may be of any type.  ``add`` and
    ``subtract`` give the state after a row, and ``result`` the values of the ``output``
    columns (names and types).  A group's rows pass through one task, which holds its
    state and not its rows.  Totals that each row moves by an amount of its own are
    better taken with ``running_total``, which splits a group.
    """
    made = T.StructType.fromDDL(output)
    names = [*order, group]

    def step(state: tuple | None, row: dict) -> tuple[tuple, list[dict]]:
        # The state is kept in a tuple, since the caller's own may be None.
        before = state[0] if state else initial()
        after = (add if row["op"] > 0 else subtract)(before, row)
        return (after,), [{name: row[name] for name in names} | dict(zip(made.names, result(after), strict=True))]

    return stateful_transform(deltas, [group], order, step, T.StructType([*[deltas.schema[n] for n in names], *made]))
