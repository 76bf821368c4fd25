"""A minimal acyclic transducer from words to token ids.

The automaton shares suffixes: states with the same outgoing transitions are
one state.  Each transition carries how many words come before those behind
it, so the sum along a word's path is the word's number, which points to its
ids.  All arrays live in one file of 32-bit integers that workers map into
memory, so the processes of a machine share its pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

FIELDS = ("keys", "targets", "before", "final", "counts", "ids")


class _Builder:
    """Adds words in sorted order and merges equal states as soon as they can't change."""

    def __init__(self) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.final = [False]
        self.register: dict[tuple, int] = {}
        self.open: list[tuple[int, int, int]] = []  # (parent, byte, child) along the last word
        self.last = b""

    def add(self, word: bytes) -> None:
        common = 0
        while common < min(len(word), len(self.last)) and word[common] == self.last[common]:
            common += 1
        self.close(common)
        state = self.open[-1][2] if self.open else 0
        for byte in word[common:]:
            child = len(self.edges)
            self.edges.append({})
            self.final.append(False)
            self.edges[state][byte] = child
            self.open.append((state, byte, child))
            state = child
        self.final[state] = True
        self.last = word

    def close(self, depth: int) -> None:
        while len(self.open) > depth:
            parent, byte, child = self.open.pop()
            form = (self.final[child], tuple(self.edges[child].items()))
            self.edges[parent][byte] = self.register.setdefault(form, child)


def compile_words(words: Sequence[bytes], ids: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays of the transducer for distinct, sorted, non-empty words and their ids."""
    builder = _Builder()
    for word in words:
        builder.add(word)
    builder.close(0)
    # States are visited children first, so the words below each are known.
    below: dict[int, int] = {}
    stack = [0]
    while stack:
        state = stack[-1]
        waiting = [c for c in builder.edges[state].values() if c not in below]
        if waiting:
            stack += waiting
        else:
            below[state] = builder.final[state] + sum(below[c] for c in builder.edges[state].values())
            stack.pop()
    number = {state: i for i, state in enumerate(sorted(below))}
    transitions = []
    for state in number:
        passed = int(builder.final[state])
        for byte, child in sorted(builder.edges[state].items()):
            transitions.append((number[state] << 8 | byte, number[child], passed))
            passed += below[child]
    keys, targets, before = np.array(transitions, np.int32).reshape(-1, 3).T
    final = np.array([builder.final[state] for state in number], np.int32)
    return {"keys": keys, "targets": targets, "before": before, "final": final,
            "counts": counts.astype(np.int32), "ids": ids.astype(np.int32)}


def save(arrays: dict[str, np.ndarray], path: str) -> None:
    header = np.array([len(arrays[name]) for name in FIELDS], np.int32)
    Path(path).write_bytes(b"".join(a.tobytes() for a in (header, *(arrays[name] for name in FIELDS))))


class Lexicon:
    """A transducer file mapped into memory."""

    def __init__(self, path: str) -> None:
        data = np.memmap(path, np.int32, "r")
        bounds = np.cumsum([len(FIELDS), *data[:len(FIELDS)]])
        self.keys, self.targets, self.before, self.final, self.counts, ids = (
            data[a:b] for a, b in zip(bounds, bounds[1:]))
        self.ids = ids.view(np.uint32)

    def find(self, words: pa.Array) -> np.ndarray:
        """The number of each word, or -1 for words the automaton doesn't accept.

        All words take one step at a time together.
        """
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        numbers = np.full(len(words), -1, np.int64)
        if not len(self.keys):
            return numbers
        active, state, total = np.arange(len(words)), np.zeros(len(words), np.int32), np.zeros(len(words), np.int64)
        at, ends = offsets[:-1].copy(), offsets[1:]
        while len(active):
            over = at == ends[active]
            accepted = over & (self.final[state] == 1)
            numbers[active[accepted]] = total[accepted]
            active, state, total, at = active[~over], state[~over], total[~over], at[~over]
            keys = state << 8 | data[at]
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[place] == keys
            active, place, at = active[known], place[known], at[known] + 1
            state, total = self.targets[place], total[known] + self.before[place]
        return numbers
