"""The zoo partitioner as staged SQL projections.

A record's partition is ``(murmur2(bytes) & 0x7fffffff) mod n``, where
``bytes`` is the shortest big-endian two's-complement form of the id (127 is
``7f``, 128 is ``00 80``) and murmur2 is the 32-bit MurmurHash2 that message
brokers use for keyed records.  The hash is written once for any byte length
``L`` (1 to 8): a 4-byte block is mixed in when ``L`` covers it, then the
``L mod 4`` tail bytes.  Arithmetic is on longs masked to 32 bits after every
multiply, so nothing overflows and the expression stays inside whole-stage
code generation.  Each step (byte length, bytes, blocks, mixing) is its own
column, built as SQL text, so every intermediate value is evaluated once per
row.  Spark's own ``hash`` is a different function and gives different
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# MurmurHash2 parameters: seed, multiplier and shift.
SEED = 0x9747B28C
M = 0x5BD1E995
R = 24
MASK = 0xFFFFFFFF


def _mul(a: str) -> str:
    return f"((({a}) * {M}L) & {MASK}L)"


def _xorshift(a: str, s: int) -> str:
    return f"(({a}) ^ shiftright({a}, {s}))"


def byte_length_sql(v: str) -> str:
    """Bytes in the shortest two's-complement form of a 64-bit id ``v``."""
    cases = " ".join(
        f"WHEN {v} BETWEEN {-(1 << (8 * k - 1))}L AND {(1 << (8 * k - 1)) - 1}L THEN {k}"
        for k in range(1, 8))
    return f"(CASE {cases} ELSE 8 END)"


def _steps(id_sql: str, n_sql: str, out: str, p: str) -> list[tuple[str, str]]:
    """(column, SQL) steps computing the partition; each step reads earlier columns only.

    The id is shifted left so its ``L`` bytes fill the top of a long; byte
    ``j`` of its big-endian form is then one shift and mask, and bytes past
    ``L`` are zero.
    """
    steps = [(f"{p}v", f"CAST(({id_sql}) AS BIGINT)")]
    steps.append((f"{p}len", byte_length_sql(f"{p}v")))
    steps.append((f"{p}x", f"shiftleft({p}v, 8 * (8 - {p}len))"))
    for j in range(8):
        steps.append((f"{p}b{j}", f"(shiftrightunsigned({p}x, {56 - 8 * j}) & 255L)"))
    for b in range(2):
        k = " | ".join(f"shiftleft({p}b{4 * b + i}, {8 * i})" for i in range(4))
        steps.append((f"{p}k{b}", _mul(_xorshift(_mul(k), R))))
    h = f"({SEED}L ^ {p}len)"
    for b in range(2):
        covered = f"{p}len >= {4 * (b + 1)}"
        h = (f"(((({h}) * (CASE WHEN {covered} THEN {M}L ELSE 1L END)) & {MASK}L)"
             f" ^ (CASE WHEN {covered} THEN {p}k{b} ELSE 0L END))")
    steps.append((f"{p}h", h))

    def tail_byte(i: int) -> str:
        return f"(CASE WHEN {p}len >= 4 THEN {p}b{4 + i} ELSE {p}b{i} END)"

    tail = f"({p}len % 4)"
    mixed = (f"({p}h ^ (CASE WHEN {tail} >= 3 THEN shiftleft({tail_byte(2)}, 16) ELSE 0L END)"
             f" ^ (CASE WHEN {tail} >= 2 THEN shiftleft({tail_byte(1)}, 8) ELSE 0L END)"
             f" ^ (CASE WHEN {tail} >= 1 THEN {tail_byte(0)} ELSE 0L END))")
    steps.append((f"{p}t", f"((({mixed}) * (CASE WHEN {tail} >= 1 THEN {M}L ELSE 1L END)) & {MASK}L)"))
    steps.append((f"{p}f", _mul(_xorshift(f"{p}t", 13))))
    steps.append((out, f"CAST(pmod(({_xorshift(f'{p}f', 15)}) & 2147483647L, CAST(({n_sql}) AS BIGINT)) AS INT)"))
    return steps


def with_partition(df: DataFrame, id_sql: str, n: int | str, out: str = "partition") -> DataFrame:
    """Add column ``out``: the partition in ``[0, n)`` of the id given as a SQL expression.

    A null id gives a null partition.  ``n`` is a number of partitions or a
    SQL expression giving it per row.  The hash is computed in successive
    projections, so each intermediate value is evaluated once per row.
    """
    prefix = "_mm2_"
    steps = _steps(id_sql, str(n), out, prefix)
    levels: list[dict] = []
    for name, sql in steps:
        reads = [i for i, level in enumerate(levels) if any(c in sql for c in level)]
        at = (max(reads) + 1) if reads else 0
        if at == len(levels):
            levels.append({})
        levels[at][name] = F.expr(sql)
    for level in levels:
        df = df.withColumns(level)
    return df.drop(*[name for name, _ in steps[:-1]])
