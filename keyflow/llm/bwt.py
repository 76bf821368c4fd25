"""Repeated substrings from merged Burrows-Wheeler transforms.

Strings are sorted only within their shard.  ``merge_blocks`` interleaves the
shards' transforms: each round reads the merged transform in its current order
and deals every suffix to the bucket of its next character, which sorts all
suffixes by one more character.  Neighbours that were in different blocks, or
fall into different buckets, are in different blocks from then on.  After
``depth`` rounds a block holds the suffixes that share ``depth`` characters.
Suffixes alone in their block are settled and take no part in later rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

END_MARK = b"\xff"
SETTLED = 0.95  # settled suffixes leave once no more than this share is left


def transform(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order and transform of strings, each of which runs in a circle.

    ``text`` holds all strings, each with its own end mark; ``starts`` where they begin.
    """
    sizes = np.diff(starts, append=len(text))
    after = np.arange(1, len(text) + 1)
    after[starts + sizes - 1] = starts
    before = np.empty_like(after)
    before[after] = np.arange(len(text))
    rank, reach = text.astype(np.int64), 1
    while True:
        keys = rank * (len(text) + 512) + rank[after]
        order = np.argsort(keys)
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[0]]) != 0)
        reach *= 2
        if rank[order[-1]] == len(text) - 1:
            return order, text[before[order]]
        if reach >= sizes.max():
            # Equal strings keep their order, so that their transforms agree.
            order = np.argsort(rank, kind="stable")
            return order, text[before[order]]
        after = after[after]


def merge_blocks(transforms: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that share ``depth`` characters with another one, in merged order, and their blocks.

    A suffix is given by its place in the transforms laid end to end.
    """
    characters = np.concatenate(transforms)
    # Where the suffix that starts one character earlier stands in its shard's order.
    before = np.empty(len(characters), np.int32)
    base = 0
    for one in transforms:
        before[base + np.argsort(one, kind="stable")] = np.arange(base, base + len(one), dtype=np.int32)
        base += len(one)
    merged, block = np.arange(len(characters), dtype=np.int32), np.zeros(len(characters), np.int32)
    for _ in range(depth):
        dealt = characters[merged]
        deal = np.argsort(dealt, kind="stable")
        dealt, old, merged = dealt[deal], block[deal], before[merged[deal]]
        new = np.ones(len(merged) + 1, bool)
        np.not_equal(dealt[1:], dealt[:-1], out=new[1:-1])
        new[1:-1] |= old[1:] != old[:-1]
        block = np.cumsum(new[:-1], dtype=np.int32)
        # A suffix alone in its block stays alone, and so do those that end in it.
        shared = ~(new[:-1] & new[1:])
        if np.count_nonzero(shared) < SETTLED * len(merged):
            merged, block = merged[shared], block[shared]
    return merged, block


def repeated_starts(strings: Sequence[bytes], counts: np.ndarray, depth: int,
                    shard_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each string's first ``counts`` starts, those that begin ``depth`` bytes that also
    begin in an earlier string, or earlier in the same one.

    They come in runs: the number of the string, the first start and the end of each run.

    The strings are parts of UTF-8 texts, so they never hold the byte ``END_MARK``.
    """
    sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
    begins = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join(s + END_MARK for s in strings), np.uint8)
    cuts = np.flatnonzero(np.diff(begins // shard_bytes, prepend=-1))
    orders, transforms = [], []
    for first, last in zip(cuts, [*cuts[1:], len(strings)]):
        base = begins[first]
        order, changed = transform(text[base:begins[last] if last < len(strings) else len(text)],
                                   begins[first:last] - base)
        orders.append(order + base)
        transforms.append(changed)
    merged, block = merge_blocks(transforms, depth)
    place = np.concatenate(orders)[merged]
    wanted = np.arange(len(text)) - np.repeat(begins, sizes) < np.repeat(counts, sizes)
    keep = wanted[place]
    place, block = place[keep], block[keep]
    by_block = np.lexsort((place, block))
    place, block = place[by_block], block[by_block]
    repeated = np.zeros(len(text), bool)
    repeated[place[1:][block[1:] == block[:-1]]] = True
    # A string's last bytes never count as starts, so no run reaches into the next string.
    first, end = np.flatnonzero(np.diff(repeated, prepend=False, append=False)).reshape(-1, 2).T
    owner = np.searchsorted(begins, first, side="right") - 1
    return owner, first - begins[owner], end - begins[owner]
