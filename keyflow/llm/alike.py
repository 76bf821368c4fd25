"""Links between the members of groups that hold enough common values, found group by group.

A group's members are compared with each other inside one task, which then sends
out only a star of links for each connected part: no more rows than members.

A group too large for one task is dealt into blocks.  Every block also holds the
group's leaders, the members with the highest weight of each size, so that most
of a group of much alike members is connected after this first pass.  Members
outside the largest connected part then meet all others, block by block.
Members inside it are in no need of links between them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.columns import written
from keyflow.llm.components import components

BLOCK_MEMBERS = 2048
BLOCK_VALUES = 2_000_000
COLUMNS = 4096

# Whether two members belong together, from their sizes and their number of common values (all arrays).
Rule = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def common_values(owner: np.ndarray, values: np.ndarray, members: int) -> np.ndarray:
    """How many values each two members share; ``owner`` tells whose each value is."""
    _, code, holders = np.unique(values, return_inverse=True, return_counts=True)
    again = holders > 1
    keep = again[code]
    owner, code = owner[keep], (np.cumsum(again) - 1)[code[keep]]
    total = np.zeros((members, members), np.float32)
    columns = np.count_nonzero(again)
    if columns > COLUMNS:
        order = np.argsort(code, kind="stable")
        owner, code = owner[order], code[order]
    for first in range(0, columns, COLUMNS):
        begin, end = (0, len(code)) if columns <= COLUMNS else np.searchsorted(code, [first, first + COLUMNS])
        held = np.zeros((members, min(COLUMNS, columns - first)), np.float32)
        held[owner[begin:end], code[begin:end] - first] = 1
        total += held @ held.T
    return total


def connected_parts(linked: np.ndarray) -> np.ndarray:
    """The first member of each member's connected part."""
    part = np.arange(len(linked))
    while True:
        lower = np.minimum(part, np.where(linked, part, len(part)).min(axis=1))
        lower = lower[lower]
        if (lower == part).all():
            return part
        part = lower


def stars(rule: Rule) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links within the blocks of rows (``block``, ``doc``, ``n``, ``held``) that are sorted by block and document.

    Each star has its smallest document in the middle, so groups with the same members give the same links.
    """
    def links(table: pa.Table, last: bool) -> tuple[pa.RecordBatch, int]:
        """Links of the table's blocks, but for the last one if more rows may follow; and where that begins."""
        block, n = table["block"].to_numpy(), table["n"].to_numpy()
        held = table["held"].combine_chunks()
        values = held.flatten().to_numpy()
        bounds = np.concatenate([[0], np.cumsum(held.value_lengths().to_numpy())])
        starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1], [last]]))
        sources, targets = [], []
        for begin, end in zip(starts[:-1], starts[1:]):
            if end - begin > 1:
                owner = np.repeat(np.arange(end - begin), np.diff(bounds[begin:end + 1]))
                common = common_values(owner, values[bounds[begin]:bounds[end]], end - begin)
                part = connected_parts(rule(n[begin:end, None], n[None, begin:end], common))
                moved = np.flatnonzero(part != np.arange(end - begin))
                sources.append(begin + moved)
                targets.append(begin + part[moved])
        doc = table["doc"].combine_chunks()
        ends = [doc.take(pa.array(np.concatenate([np.zeros(0, np.int64), *rows]))) for rows in (sources, targets)]
        return pa.RecordBatch.from_arrays(ends, ["a", "b"]), starts[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            if waiting[0]["block"][0] != batch["block"][-1]:
                table = pa.Table.from_batches(waiting)
                found, rest = links(table, last=False)
                yield found
                waiting = table.slice(rest).to_batches()
        if waiting:
            yield links(pa.Table.from_batches(waiting), last=True)[0]

    return run


def links_within(members: DataFrame, facts: DataFrame, rule: Rule, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect what the rule connects in each group.

    ``members`` holds (``group``, ``doc``, ``weight``), ``facts`` (``doc``, ``n``, ``held``: its
    values) for each of these documents.  The rule must refuse members whose sizes ``n``
    differ by more than ``percent`` allows.
    """
    kind = facts.schema["doc"].dataType.simpleString()

    def compare(rows: DataFrame, *block: str) -> DataFrame:
        blocks = rows.select(F.xxhash64(*block).alias("block"), "doc").join(facts, "doc").select("block", "doc", "n", "held")
        return written(blocks.repartition("block").sortWithinPartitions("block", "doc").mapInArrow(
            stars(rule), f"a {kind}, b {kind}"), "alike")

    sized = members.join(facts.select("doc", "n", F.size("held").alias("values")), "doc")
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_MEMBERS, F.sum("values") / BLOCK_VALUES)).cast("int")
    groups = written(sized.groupBy("group").agg(F.count("*").alias("members"), parts.alias("parts")).filter(
        "members > 1"), "groups")
    links = compare(members.join(groups.filter("parts = 1"), "group"), "group")
    if groups.filter("parts > 1").isEmpty():
        return links

    def dealt(parts: str) -> Column:
        return F.pmod(F.xxhash64("doc"), F.col(parts)).cast("int")

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    large = written(sized.join(groups.filter("parts > 1"), "group"), "large-groups")
    step = F.floor(F.log(F.col("n").cast("double")) / float(np.log(100 / percent)))
    leaders = large.groupBy("group", step.alias("step")).agg(
        F.max_by("doc", F.struct("weight", F.xxhash64("doc"))).alias("doc"), F.first("parts").alias("parts"))
    first = large.select("group", "doc", dealt("parts").alias("part")).union(
        leaders.select("group", "doc", every("parts").alias("part"))).distinct()
    within = compare(first, "group", "part")

    placed = large.select("group", "doc", "parts").join(components(within).withColumnRenamed("id", "doc"), "doc", "left").withColumn(
        "component", F.coalesce("component", "doc"))
    largest = placed.groupBy("group", "component").agg(F.count("*").alias("held")).groupBy("group").agg(
        F.max_by("component", F.struct("held", "component")).alias("largest"),
        (F.sum("held") - F.max("held")).alias("outside")).filter("outside > 0")
    rows = written(placed.join(largest, "group").withColumn(
        "across", F.ceil(F.col("outside") / BLOCK_MEMBERS).cast("int")), "outside")
    seeking = rows.filter("component <> largest").select("group", "doc", dealt("across").alias("i"), every("parts").alias("j"))
    sought = rows.select("group", "doc", every("across").alias("i"), dealt("parts").alias("j"))
    return links.union(within).union(compare(seeking.union(sought).distinct(), "group", "i", "j"))
