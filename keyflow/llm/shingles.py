"""Sets of word shingles as sorted 64-bit hashes, for whole batches of texts.

Words are runs of other bytes than ``\\x20`` and ``\\x09-\\x0D``, with A-Z in lower
case.  A text's set holds the hashes of its distinct runs of ``size`` words; a
shorter text has one hash for its whole word sequence, and a text without words
has none.  Two different shingles of one text share a hash with a chance of
about ``n * n / 2**65`` for n shingles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BASE = 0x9E3779B97F4A7C15
BATCH_CHARS = 2_000_000


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one to one)."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word in UTF-8 bytes."""
    gap = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    before = np.ones(len(data), bool)
    before[1:] = gap[:-1]
    starts = np.flatnonzero(~gap & before)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    lowered = data + np.where((data >= 0x41) & (data <= 0x5A), 32, 0).astype(np.uint8)
    place = np.arange(starts[0], len(data))
    place -= np.repeat(starts, np.diff(starts, append=len(data)))
    place[gap[starts[0]:]] = 0
    powers = np.cumprod(np.full(place.max() + 1, BASE, np.uint64))
    values = np.where(gap, 0, lowered.astype(np.uint64) + 1)[starts[0]:].astype(np.uint64) * powers[place]
    return mix(np.add.reduceat(values, starts - starts[0])), starts


def shingle_sets(texts: Sequence[str], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    begin, chars = 0, 0
    for end, text in enumerate(texts, 1):
        chars += len(text)
        if chars >= BATCH_CHARS or end == len(texts):
            yield from _sets(texts[begin:end], size)
            begin, chars = end, 0


def _sets(texts: Sequence[str], size: int) -> Iterator[np.ndarray]:
    encoded = [t.encode() for t in texts]
    words, starts = word_hashes(np.frombuffer(b" ".join(encoded), np.uint8))
    ends = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1)
    bounds = np.searchsorted(starts, ends)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs = mix(runs * np.uint64(BASE) + words[k:k + len(runs)])
    first = 0
    for last in bounds:
        if last - first >= size:
            yield np.unique(runs[first:last - size + 1])
        elif last > first:
            whole = np.full(1, last - first, np.uint64)
            for word in words[first:last]:
                whole = mix(whole * np.uint64(BASE) + word)
            yield whole
        else:
            yield np.zeros(0, np.uint64)
        first = last
