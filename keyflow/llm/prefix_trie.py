"""The prefix trie of a table of conversations, one row per node.

A node is a distinct sequence of first turns; the root is the empty sequence.
The trie tells how much of a batch of conversations is shared from the start,
so that shared prefixes are encoded or evaluated once.

1. Every conversation becomes a row of turn ids, 128 bits of hash per turn.
   Spark deals the rows to range shards, in order, so that conversations with a
   common start are neighbours.
2. Each shard is read in blocks.  A block is a padded matrix of turn ids, one
   column per depth.  Where a column, or one before it, differs from the row
   above, a node starts; sums between these starts give every depth at once.
   What a node has below it is a sum over its rows, too, as each row counts only
   the turns that the row above does not share.
3. Nodes at the edges of a block may go on in the next one.  Their parts are
   added up by node, with a correction for what the last row of one block shares
   with the first row of the next.

Turns are ordered by turn number (null first), those of one number by their ids,
so that ties and repeated rows have one defined order; repeated rows are kept.  A
null role or text counts as empty.  Conversation ids are integers; rows without
one belong to no conversation and are left out.  No rows give no nodes.
One conversation's turn ids (24 bytes a turn) must fit in a row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.columns import written

CELLS = 1 << 20
EMPTY = hashlib.sha256(b"").hexdigest()
MEASURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")
PARTS = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("key", pa.binary()), ("parent_key", pa.binary()),
    ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("depth", pa.int64()),
    *((name, pa.int64()) for name in MEASURES),
    ("ends", pa.string()),  # digest of the ids of a whole node, the ids themselves of a part
    # The first and the last conversation of the block, on its root only.
    ("first_ids", pa.list_(pa.int64())), ("first_sizes", pa.list_(pa.int64())), ("last_ids", pa.list_(pa.int64())),
])
PARTS_DDL = ("shard int, block int, key binary, parent_key binary, conv_id long, parent_conv_id long, depth long, "
             + "".join(f"{name} long, " for name in MEASURES)
             + "ends string, first_ids array<long>, first_sizes array<long>, last_ids array<long>")


def turn_sequences(turns: DataFrame, conversation: str, turn: str, role: str, text: str,
                   conversations: DataFrame | None) -> DataFrame:
    """(``conv``, ``ids``: two hashes per turn, ``sizes``: bytes of each text) of every conversation."""
    said = [F.coalesce(F.col(f"`{name}`"), F.lit("")) for name in (role, text)]
    rows = turns.select(
        F.col(f"`{conversation}`").cast("long").alias("conv"),
        F.struct(F.col(f"`{turn}`").alias("turn"), F.xxhash64(F.lit(1), *said).alias("a"),
                 F.xxhash64(F.lit(2), *said).alias("b"), F.octet_length(said[1]).cast("long").alias("size")).alias("said"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col(f"`{conversation}`").cast("long"),
                                               F.lit(None).cast(rows.schema["said"].dataType)))
    chats = rows.filter("conv IS NOT NULL").groupBy("conv").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return chats.select("conv", F.flatten(F.transform("said", lambda s: F.array(s["a"], s["b"]))).alias("ids"),
                        F.transform("said", lambda s: s["size"]).alias("sizes"))


def path_keys(ids: np.ndarray) -> list[bytes]:
    """Digest of every prefix of one conversation's turn ids, the empty one first."""
    digest = hashlib.blake2b(digest_size=16)
    keys = [digest.digest()]
    for turn in ids.reshape(-1, 2):
        digest.update(turn.tobytes())
        keys.append(digest.digest())
    return keys


def joined_ids(conversations: np.ndarray) -> str:
    return ",".join(map(str, conversations.tolist()))


def block_nodes(batch: pa.RecordBatch, shard: int, block: int) -> pa.RecordBatch:
    """All nodes of one block of conversations, those at its edges as parts."""
    conv, ids = batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy()
    length = batch.column(2).value_lengths().to_numpy().astype(np.int64)
    rows, width = len(conv), int(length.max()) + 1
    begins = np.cumsum(length) - length

    # Column 0 holds the root of all; 0 stands behind the last turn.
    inside = np.arange(1, width) <= length[:, None]
    (_, high), (values, low) = (np.unique(ids[half::2], return_inverse=True) for half in (0, 1))
    matrix, sizes = np.zeros((2, rows, width), np.int64)
    matrix[:, 0] = 1
    matrix[:, 1:][inside] = high * len(values) + low + 1
    sizes[:, 1:][inside] = batch.column(2).flatten().to_numpy()
    order = np.lexsort((conv, *matrix.T[::-1]))
    conv, length, matrix, sizes = conv[order], length[order], matrix[order], sizes[order]

    change = np.ones((rows, width), bool)
    change[1:] = matrix[1:] != matrix[:-1]
    np.logical_or.accumulate(change, axis=1, out=change)
    exists = matrix > 0
    born = np.zeros((rows, width), np.int64)
    born[:, :-1] = (change & exists)[:, 1:]
    last_of_path = np.ones(rows, np.int64)
    last_of_path[:-1] = change[np.arange(1, rows), length[:-1]]
    shared = np.where(change, 0, sizes)[:, ::-1].cumsum(axis=1)[:, ::-1]

    # All columns one after the other: a node is a run of rows in its column.
    starts = np.flatnonzero(change.T)
    total = {name: np.add.reduceat(values.T.ravel(), starts) for name, values in {
        "n_children": born, "saved_tokens": shared,
        "n_leaves": np.broadcast_to(last_of_path[:, None], (rows, width)),
        "ending": (length[:, None] == np.arange(width)).astype(np.int64)}.items()}
    total["n_convs"] = np.diff(starts, append=rows * width)
    smallest = np.minimum.reduceat(np.tile(conv, width), starts)
    depth, first = np.divmod(starts, rows)
    parent = np.searchsorted(starts, starts - rows, side="right") - 1

    at_start, at_end = first == 0, first + total["n_convs"] == rows
    edges = [ids[2 * begins[r]:2 * (begins[r] + n)] for r, n in ((order[0], length[0]), (order[-1], length[-1]))]
    keys = np.full(len(starts), None, object)
    real = exists.T.ravel()[starts]
    for mine, path in ((at_end, path_keys(edges[1])), (at_start, path_keys(edges[0]))):
        for node in np.flatnonzero(mine & real):
            keys[node] = path[depth[node]]
    ends = np.full(len(starts), EMPTY, object)
    open_nodes = at_start | at_end
    for node in np.flatnonzero(real & ((total["ending"] > 0) | open_nodes)):
        listed = joined_ids(conv[first[node]:first[node] + total["ending"][node]])
        ends[node] = listed if open_nodes[node] else hashlib.sha256(listed.encode()).hexdigest()

    has_parent = depth > 0
    parent_keys = np.where(has_parent, keys[parent], None)
    known = has_parent & (parent_keys == None)  # noqa: E711
    nodes = np.flatnonzero(real)
    root_only = [None] * (len(nodes) - 1)
    columns = {
        "shard": np.full(len(nodes), shard), "block": np.full(len(nodes), block),
        "key": keys[nodes], "parent_key": parent_keys[nodes], "conv_id": smallest[nodes],
        "parent_conv_id": pa.array(smallest[parent[nodes]], mask=~known[nodes]), "depth": depth[nodes],
        **{name: total[name][nodes] for name in MEASURES}, "ends": ends[nodes],
        "first_ids": [edges[0], *root_only], "first_sizes": [sizes[0, 1:length[0] + 1], *root_only],
        "last_ids": [edges[1], *root_only]}
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in PARTS], schema=PARTS)


def blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch, halved until each part's padded matrix is small or has one row."""
    longest = max(batch.column(2).value_lengths().to_pylist(), default=0)
    if batch.num_rows > 1 and batch.num_rows * (longest + 1) > CELLS:
        half = batch.num_rows // 2
        yield from blocks(batch.slice(0, half))
        yield from blocks(batch.slice(half))
    elif batch.num_rows:
        yield batch


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    number = 0
    for batch in batches:
        for block in blocks(batch):
            yield block_nodes(block, shard, number)
            number += 1


def seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for the nodes that a block's first conversation shares with the ``before`` it."""
    for batch in batches:
        for row in batch.to_pylist():
            before, here = (np.array(row[name], np.int64).reshape(-1, 2) for name in ("before", "first_ids"))
            least = min(len(before), len(here))
            differs = np.flatnonzero((before[:least] != here[:least]).any(axis=1))
            common = int(differs[0]) if len(differs) else least
            keys = path_keys(here[:common])
            sizes = np.array([0, *row["first_sizes"][:common]], np.int64)
            n = common + 1
            columns = {
                "shard": np.full(n, row["shard"]), "block": np.full(n, row["block"]), "key": keys,
                "depth": np.arange(n), "n_convs": np.zeros(n, np.int64),
                "n_children": -(np.arange(n) < common).astype(np.int64),
                "n_leaves": np.full(n, -int(len(before) == common)), "saved_tokens": sizes[::-1].cumsum()[::-1]}
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns.get(f.name, [None] * n), f.type) for f in PARTS], schema=PARTS)


def whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each node, which come one after the other in the order of their blocks."""
    node, digest = None, hashlib.sha256()

    def finished() -> Iterator[pa.RecordBatch]:
        if node:
            yield pa.RecordBatch.from_pylist([node | {"ends": digest.hexdigest()}], schema=PARTS)

    for batch in batches:
        for part in batch.to_pylist():
            if node is None or part["key"] != node["key"]:
                yield from finished()
                node, digest, listed = dict.fromkeys(PARTS.names) | {
                    "key": part["key"], "depth": part["depth"], **dict.fromkeys(MEASURES, 0)}, hashlib.sha256(), False
            for name in MEASURES:
                node[name] += part[name]
            if part["conv_id"] is not None:
                node["conv_id"] = part["conv_id"] if node["conv_id"] is None else min(node["conv_id"], part["conv_id"])
                node["parent_key"] = part["parent_key"]
            if part["ends"]:
                digest.update(("," * listed + part["ends"]).encode())
                listed = True
    yield from finished()


def prefix_trie(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text", conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie.

    ``conv_id`` is the smallest conversation that starts with the node's turns, and
    names the node together with ``depth``; ``parent_conv_id`` is that of its parent
    (null for the root).  ``n_convs`` counts these conversations, ``n_children`` the
    nodes one turn longer, ``n_leaves`` the childless nodes from here on down.
    ``saved_tokens`` sums, over the node and all below it, the bytes of the last text
    for every conversation but the first.  ``ends_sha256`` digests the ids of the
    conversations that end here, ascending and joined by commas.

    ``conversations`` may list more conversation ids, so that those without turns count too.
    """
    sequences = turn_sequences(turns, conversation, turn, role, text, conversations)
    sorted_rows = sequences.repartitionByRange("ids", "conv").sortWithinPartitions("ids", "conv")
    parts = written(sorted_rows.mapInArrow(shard_nodes, PARTS_DDL), "trie")

    arrival = Window.orderBy("shard", "block")
    neighbours = parts.filter("depth = 0").select(
        "shard", "block", "first_ids", "first_sizes", F.lag("last_ids").over(arrival).alias("before")).filter(
        "before IS NOT NULL")
    edges = parts.filter("key IS NOT NULL").union(neighbours.mapInArrow(seams, PARTS_DDL))
    at_edges = written(edges.repartition("key").sortWithinPartitions("key", "shard", "block").mapInArrow(
        whole_nodes, PARTS_DDL), "edge-nodes")

    inner = parts.filter("key IS NULL")
    parents = at_edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    below_edges = inner.filter("parent_key IS NOT NULL").union(at_edges).join(parents, "parent_key", "left").withColumn(
        "parent_conv_id", F.col("parent"))
    return inner.filter("parent_key IS NULL").unionByName(below_edges, allowMissingColumns=True).select(
        "conv_id", "depth", "parent_conv_id", *MEASURES, F.col("ends").alias("ends_sha256"))
