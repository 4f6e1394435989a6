"""Words of many texts at once, as flat NumPy arrays over an Arrow string column.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Those bytes never occur inside a UTF-8
character, so words can be cut from the raw bytes. Nothing here loops over
words in Python, and a batch is worked off in pieces of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer single text forms a piece of its own.
PIECE_BYTES = 2 << 20
#: Bytes whose codes or positions, eight times as large, are held at once.
_PART_BYTES = 256 << 10

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_CODES = np.arange(256)
_IS_LETTER = (_CODES | 0x20 >= ord("a")) & (_CODES | 0x20 <= ord("z")) & (_CODES >= ord("A"))
#: ASCII punctuation, but for the apostrophe and the marks around the names of special tokens.
_IS_MARK = np.isin(_CODES, np.frombuffer(b"!\"#$%&()*+,-./:;=?@[\\]^`{}~", dtype=np.uint8))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(0).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class Words:
    """Words of ``n`` texts: word w is ``data[starts[w]:ends[w]]``; text t has words ``first[t]:first[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def joined(self) -> Words:
        """The same words in a buffer where each is followed by exactly one space."""
        lengths = self.ends - self.starts
        ends = np.cumsum(lengths + 1) - 1
        out = np.full(int(ends[-1]) + 1 if len(ends) else 0, 0x20, dtype=np.uint8)
        keep = np.ones(len(out), dtype=bool)
        keep[ends] = False
        out[keep] = self.data[~_IS_SPACE[self.data]]
        return Words(out, ends - lengths, ends, self.first)

    def cut_at_marks(self) -> Words:
        """The same words, cut further wherever an ASCII letter meets punctuation."""
        letter, mark = _IS_LETTER[self.data], _IS_MARK[self.data]
        begins = np.zeros(len(self.data) + 1, dtype=bool)
        begins[1:-1] = letter[:-1] & mark[1:] | mark[:-1] & letter[1:]
        finishes = begins.copy()
        begins[self.starts] = finishes[self.ends] = True
        starts = np.flatnonzero(begins)
        first = np.searchsorted(starts, np.append(self.starts, len(self.data))[self.first])
        return Words(self.data, starts, np.flatnonzero(finishes), first)

    def _parts(self) -> Iterator[tuple[int, int]]:
        """Ranges of words that hold a bounded number of bytes, but for a longer single word."""
        at = 0
        while at < len(self.starts):
            to = max(at + 1, int(np.searchsorted(self.ends, self.starts[at] + _PART_BYTES, side="right")))
            yield at, to
            at = to

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, equal for equal words."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        for at, to in self._parts():
            a, b = self.starts[at], self.ends[to - 1]
            out[at:to] = span_hashes(_BYTE_CODES[self.data[a:b]], self.starts[at:to] - a, self.ends[at:to] - a)
        return out

    def _spelt_like(self, others: np.ndarray) -> bool:
        """Whether each word has the same bytes as the word whose number is given for it."""
        length = self.ends - self.starts
        if (length[others] != length).any():
            return False
        for at, to in self._parts():
            size, start = length[at:to], self.starts[at:to]
            mine = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            if (self.data[mine] != self.data[mine + np.repeat(self.starts[others[at:to]] - start, size)]).any():
                return False
        return True

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """One word of each spelling, and for every word the number of its spelling."""
        _, chosen, spelling = np.unique(self.hashes(), return_index=True, return_inverse=True)
        if not self._spelt_like(chosen[spelling]):  # two spellings share a hash
            raw = self.data.tobytes()
            spelt = np.array([raw[a:b] for a, b in zip(self.starts, self.ends, strict=True)], dtype=object)
            _, chosen, spelling = np.unique(spelt, return_index=True, return_inverse=True)
        return chosen, spelling


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_CACHED: dict[int, np.ndarray] = {}


def _cached_powers(base: int, n: int) -> np.ndarray:
    if n > 2 * PIECE_BYTES:
        return _powers(base, n)
    if base not in _CACHED or len(_CACHED[base]) < n:
        _CACHED[base] = _powers(base, n)
    return _CACHED[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``codes[start:end]``, equal for equal spans, from one running sum."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _cached_powers(_MULTIPLIER, len(codes)), out=sums[1:])
    inverse = _cached_powers(_INVERSE, len(codes) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column that hold about ``limit`` bytes each."""
    offsets = _offsets(texts)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        to = min(max(to, at + 1), len(texts))
        yield at, to
        at = to
    pa.default_memory_pool().release_unused()  # or a Python worker keeps the room of its largest batch


def _large(texts: pa.Array) -> pa.Array:
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return texts.cast(pa.large_string()).fill_null("")


def _offsets(texts: pa.Array) -> np.ndarray:
    texts = _large(texts)
    return np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Cut a string column into words; a null has none. ``lower`` folds A-Z only."""
    texts = _large(texts)
    offsets = _offsets(texts)
    raw = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = ~_IS_SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets))
