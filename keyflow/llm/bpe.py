r"""Byte-pair encoding of whole texts in array operations.

``Vocabulary`` holds what a byte-level tokenizer file says: pieces, merges and
special tokens.  ``encode`` cuts a batch of texts into words, finds each
distinct word once, and copies its ids to every place the word occurs:

* ``WordSplitter`` finds the word starts of the pattern
  ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``
  from the class of each character and of its neighbours.
* Words the lexicon knows come from a minimal acyclic transducer
  (``keyflow.llm.transducer``).
* All other words are merged exactly: in each step every word still open
  merges its lowest-ranked pair.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

SPACE, LETTER, NUMBER, OTHER, END = range(5)
NO_RANK = np.iinfo(np.int32).max
BATCH_CHARS = 4_000_000
KNOWN_BYTES = 8_000_000


def character_classes() -> np.ndarray:
    """Class of every code point: white space, letter, number or other."""
    classes = np.full(0x110000, OTHER, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, value in ((r"\s+", SPACE), (r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
        for run in regex.findall(pattern, everything):
            classes[[ord(c) for c in run]] = value
    return classes


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in tokenizer files.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class Vocabulary:
    """Pieces by id, merges sorted by pair, special tokens, and the character classes."""

    pieces: list[bytes]
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    special: dict[str, int]
    classes: np.ndarray

    @classmethod
    def load(cls, tokenizer_file: str) -> Vocabulary:
        spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        ids, letters = spec["model"]["vocab"], byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pieces = [b""] * (1 + max([*ids.values(), *special.values()]))
        for piece, number in ids.items():
            pieces[number] = bytes(letters[c] for c in piece)
        for text, number in special.items():
            pieces[number] = text.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        return cls(pieces, np.array([ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64),
                   keys[order], order.astype(np.int32),
                   np.array([ids[a + b] for a, b in pairs], np.int64)[order], special, character_classes())


@dataclass
class Words:
    """Words of a batch: ``index`` into ``distinct``, and where each text's separators stand."""

    distinct: pa.Array
    index: np.ndarray
    separators: np.ndarray


def split_words(texts: Sequence[str], classes: np.ndarray) -> Words:
    """Cut texts into words; each text is followed by a separator entry."""
    joined = "\0".join([*texts, ""])
    chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kind = classes[chars]
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    kind[ends] = END
    before, after = np.empty_like(kind), np.empty_like(kind)
    before[0], before[1:], after[-1], after[:-1] = END, kind[:-1], END, kind[1:]
    # A word starts where the class changes.  The last white space before a
    # word starts anew too, and takes the word with it if it is a blank.
    start = kind != before
    last_space = (kind == SPACE) & (after != SPACE) & (after != END)
    start |= last_space
    start[1:] &= ~(last_space & (chars == 0x20))[:-1]
    _cut_contractions(chars, start)
    start[ends] = True
    bounds = np.flatnonzero(start)
    width = 1 + (chars > 0x7F).astype(np.int8) + (chars > 0x7FF) + (chars > 0xFFFF)
    offsets = np.zeros(len(bounds) + 1, np.int32)
    offsets[1:] = np.cumsum(np.add.reduceat(width, bounds, dtype=np.int64))
    words = pa.Array.from_buffers(pa.binary(), len(bounds),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(joined.encode())]).dictionary_encode()
    return Words(words.dictionary, words.indices.to_numpy(), np.flatnonzero(kind[bounds] == END))


def _cut_contractions(chars: np.ndarray, start: np.ndarray) -> None:
    """End a word after ``'s 't 'm 'd 're 've 'll`` where the apostrophe starts a word."""
    at = np.flatnonzero((chars == ord("'")) & start)
    at = at[at + 2 < len(chars)]
    one, two = chars[at + 1], chars[at + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(at), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    start[at[short | long] + 1] = False
    start[at[short] + 2] = True
    at = at[long]
    start[at[at + 3 < len(chars)] + 3] = True


def merge_words(words: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, one after another, and the count of each word's ids."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    symbols, owner = vocabulary.byte_ids[data], np.repeat(np.arange(len(words)), np.diff(offsets))
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        keys = symbols[:-1] << 32 | symbols[1:]
        place = np.minimum(np.searchsorted(vocabulary.pair_keys, keys), len(vocabulary.pair_keys) - 1)
        ranks = np.full(len(symbols), NO_RANK, np.int32)
        found = (vocabulary.pair_keys[place] == keys) & (owner[:-1] == owner[1:])
        ranks[:-1][found] = vocabulary.pair_ranks[place[found]]
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        sizes = np.diff(first, append=len(owner))
        best = np.repeat(np.minimum.reduceat(ranks, first), sizes)
        closed = best == NO_RANK
        hit = np.flatnonzero((ranks == best) & ~closed)
        # Of overlapping equal pairs, as in "aaa", the 1st, 3rd, ... are merged.
        new_run = np.diff(hit, prepend=-2) != 1
        run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(hit)), 0))
        hit = hit[(np.arange(len(hit)) - run_start) % 2 == 0]
        symbols[hit] = vocabulary.pair_ids[place[hit]]
        done.append((owner[closed], symbols[closed]))
        keep = ~closed
        keep[hit + 1] = False
        symbols, owner = symbols[keep], owner[keep]
    owners = np.concatenate([o for o, _ in done]) if done else np.zeros(0, np.int64)
    ids = np.concatenate([s for _, s in done]) if done else np.zeros(0, np.int64)
    return ids[np.argsort(owners, kind="stable")].astype(np.uint32), np.bincount(owners, minlength=len(words))


def gather(values: np.ndarray, counts: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the value runs named by ``index``; run i has ``counts[i]`` values."""
    begins = np.cumsum(counts) - counts
    sizes = counts[index]
    shift = np.repeat(begins[index] - (np.cumsum(sizes) - sizes), sizes)
    return values[shift + np.arange(len(shift))], sizes


class KnownWords:
    """A lexicon that ``encode`` fills as it goes, so a word common to many batches is merged once.

    It starts anew when its words take more than ``KNOWN_BYTES``.
    """

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self.words = pa.array([], pa.binary())
        self.ids, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def find(self, words: pa.Array) -> np.ndarray:
        """The number of each word, or -1."""
        return pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)

    def add(self, words: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        if self.words.nbytes > KNOWN_BYTES:
            self.clear()
        self.words = pa.concat_arrays([self.words, words])
        self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])


def word_ids(words: pa.Array, vocabulary: Vocabulary, lexicon=None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and id counts of distinct words, from the lexicon where it knows them."""
    if lexicon is None:
        return merge_words(words, vocabulary)
    numbers = lexicon.find(words)
    unseen = np.flatnonzero(numbers < 0)
    new = words.take(pa.array(unseen))
    ids, counts = merge_words(new, vocabulary)
    row = numbers.copy()
    row[unseen] = len(lexicon.counts) + np.arange(len(unseen))
    found = gather(np.concatenate([lexicon.ids, ids]), np.concatenate([lexicon.counts, counts]), row)
    if isinstance(lexicon, KnownWords):
        lexicon.add(new, ids, counts)
    return found


def encode(texts: Sequence[str], vocabulary: Vocabulary, lexicon=None) -> Iterator[np.ndarray]:
    """The ids (unsigned 32-bit) of each text; special tokens in a text get their own id."""
    special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if vocabulary.special else None
    parts: list[str] = []
    inner: list[int] = []  # id that follows the part, or -1 at the end of a text
    size = 0
    for text in texts:
        pieces = special.split(text) if special and any(s in text for s in vocabulary.special) else [text]
        parts += pieces[::2]
        inner += [vocabulary.special[s] for s in pieces[1::2]] + [-1]
        size += len(text)
        if size >= BATCH_CHARS:
            yield from _encode_parts(parts, np.array(inner), vocabulary, lexicon)
            parts, inner, size = [], [], 0
    if parts:
        yield from _encode_parts(parts, np.array(inner), vocabulary, lexicon)


def _encode_parts(parts: list[str], inner: np.ndarray, vocabulary: Vocabulary, lexicon) -> Iterator[np.ndarray]:
    words = split_words(parts, vocabulary.classes)
    ids, counts = word_ids(words.distinct, vocabulary, lexicon)
    # Separators take a row of their own: a special token's id, or nothing.
    extra = np.where(inner >= 0, inner, 0).astype(np.uint32)[inner >= 0]
    index = words.index.astype(np.int64)
    index[words.separators] = len(counts) + np.arange(len(inner))
    out, sizes = gather(np.concatenate([ids, extra]), np.concatenate([counts, (inner >= 0).astype(np.int64)]), index)
    ends = np.cumsum(sizes)[words.separators[inner < 0]]
    begin = 0
    for end in ends:
        yield out[begin:end]
        begin = end


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of a sequence of ids, special tokens included."""
    return b"".join(map(vocabulary.pieces.__getitem__, ids.tolist())).decode("utf-8", errors="replace")
