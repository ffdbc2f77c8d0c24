"""Words and word shingles of whole Arrow text columns, hashed with numpy.

A word is a run of characters other than space and the control characters 9 to
13, with A-Z read as a-z. All of these are single bytes in UTF-8, so words are
found on the raw bytes of a batch without decoding it or making a Python string
for each word. Two different words share a 64-bit hash with a chance of about
one in 10**19; callers that need certainty compare the texts afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; longer texts are cut between words.
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_DELIMITER = np.zeros(256, bool)
_DELIMITER[[9, 10, 11, 12, 13, 32]] = True
#: What each byte counts as in a hash, and the same with A-Z as a-z.
EXACT = np.arange(1, 257, dtype=np.uint64)
LOWER = EXACT.copy()
LOWER[ord("A"):ord("Z") + 1] += np.uint64(32)
_tables: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit keys over the whole result (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_tables.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _tables[name] = np.multiply.accumulate(steps)
    return _tables["up"], _tables["down"]


@dataclass
class Words:
    """The words of a batch of texts, in order; text ``i`` owns ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string or binary column, and the offsets of its values in them (nulls are empty)."""
    if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
    else:
        texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    cuts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[cuts[0]:cuts[-1]], cuts - cuts[0]


def hash_ranges(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                values: np.ndarray = EXACT) -> np.ndarray:
    """Hash ascending, disjoint ranges of bytes; ``values`` says what each byte counts as."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        begin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, begin + CHUNK_BYTES, "right")))
        size = int(ends[to - 1] - begin)
        up, down = _powers(max(size, CHUNK_BYTES))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[raw[begin:begin + size]] * up[:size], out=sums[1:])
        s, e = starts[at:to] - begin, ends[at:to] - begin
        hashes[at:to] = (sums[e] - sums[s]) * down[s]
        at = to
    return mix(hashes)


def hash_words(texts: pa.Array, separators: np.ndarray = _DELIMITER) -> Words:
    """Find and hash every word of every text; ``separators`` says which bytes part words."""
    raw, cuts = text_bytes(texts)
    inside = ~separators[raw]
    first = np.zeros(len(raw) + 1, bool)
    first[cuts] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | first[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(hash_ranges(raw, starts, ends, LOWER), starts, ends, np.searchsorted(starts, cuts))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside one text, and the text of each.

    A text with fewer words has one shingle, its whole sequence; a text without
    words has none.
    """
    counts = np.diff(words.bounds)
    n = len(words.hashes)
    keys = np.zeros(n, np.uint64)
    left = np.repeat(words.bounds[1:], counts) - np.arange(n)
    for k in range(width):
        here = left > k
        part = np.zeros(n, np.uint64)
        part[:n - k] = words.hashes[k:]
        keys = np.where(here, mix(keys * np.uint64(3) + part), keys)
    position = np.arange(n) - np.repeat(words.bounds[:-1], counts)
    keep = (left >= width) | (position == 0)
    return keys[keep], words.text_of()[keep]


def text_slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Cut a column into runs of texts of about ``most_bytes`` together (one text at least)."""
    _, cuts = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(cuts, cuts[at] + most_bytes, "right")) - 1)
        yield at, min(to, len(texts))
        at = to
