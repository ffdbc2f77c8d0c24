"""Byte-level BPE encoding and decoding with numpy, from a public rank file.

Texts are cut into words by character class, and each distinct word is encoded
once. Words of similar length form a padded matrix of token ids. In every round
each row merges its leftmost pair of lowest rank, found through a hashed table
of all pairs that form a token; finished rows leave the matrix.

Words are told apart by 64-bit hashes within one task. Whatever was encoded is decoded
again at once; if it differs from the text, two words share a hash, and the texts are
encoded by the words themselves.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from outreach.llm.frames import map_texts
from outreach.llm.words import hash_ranges, text_bytes

#: Words above this many bytes are merged through a heap, as a matrix would take time with their square.
LONGEST_ROW = 512
#: Places of a matrix.
MATRIX_CELLS = 1 << 19
#: Encoded words that a task remembers.
WORDS_KEPT = 300_000
_NONE = np.int32(1 << 30)
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
#: Endings that are cut off after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (lines of base64 token and rank) in order of rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def character_classes() -> np.ndarray:
    """White space, letter, number or other for every code point."""
    classes = np.full(0x110000, _OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_SPACE, r"\p{White_Space}+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            classes[np.frombuffer(run[0].encode("utf-32-le"), np.uint32)] = kind
    return classes


def cut_words(raw: np.ndarray, cuts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Byte offsets at which words start, for texts that start at ``cuts``.

    A word is a run of letters, of numbers or of other characters, each with one
    space before it; a contraction; or white space up to the last character
    before a word, or up to the end of the text.
    """
    lead = np.flatnonzero((raw & 0xC0) != 0x80)
    if not len(lead):
        return lead
    points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
    n = len(points)
    kind = classes[points]
    first = np.zeros(n + 1, bool)
    first[np.searchsorted(lead, cuts)] = True
    starts = first[:-1].copy()
    starts[1:] |= kind[1:] != kind[:-1]
    # The last white space before a word is a word of its own, or joins the next if it is a space.
    last = np.zeros(n, bool)
    last[:-1] = (kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~first[1:-1]
    starts |= last
    joined = np.flatnonzero(last & (points == 32)) + 1
    starts[joined] = False
    quotes = np.flatnonzero(starts[:-1] & (points[:-1] == 39) & (kind[1:] == _LETTER) & ~first[1:-1])
    if len(quotes):
        padded = np.concatenate([points, np.zeros(3, np.uint32)])
        ends = np.concatenate([first, np.ones(3, bool)])
        for ending in CONTRACTIONS:
            found = np.ones(len(quotes), bool)
            for i, letter in enumerate(ending, 1):
                found &= (padded[quotes + i] == ord(letter)) & ~ends[quotes + i]
            here = quotes[found]
            starts[here + 1] = False
            after = here + len(ending) + 1
            starts[after[after < n]] |= ~(joined_mask(joined, after[after < n]))
            quotes = quotes[~found]
    return lead[starts]


def joined_mask(joined: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which places are in the ascending list ``joined``."""
    at = np.searchsorted(joined, places)
    return (at < len(joined)) & (joined[np.minimum(at, len(joined) - 1)] == places) if len(joined) \
        else np.zeros(len(places), bool)


class PairTable:
    """A hash table from pairs of token ids to the id of the joined token."""

    def __init__(self, tokens: list[bytes]) -> None:
        ids = {token: i for i, token in enumerate(tokens)}
        joined = {(ids[t[:k]] << 32) | ids[t[k:]]: i for t, i in ids.items()
                  for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids}
        keys = np.fromiter(joined, np.int64, len(joined))
        values = np.fromiter(joined.values(), np.int32, len(joined))
        self.bits = max(4, (4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, _NONE, np.int32)
        self.probes, slots = 0, self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] == -1)
            won = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[won]], self.values[slots[won]] = keys[won], values[won]
            left = np.ones(len(keys), bool)
            left[won] = False
            keys, values, slots = keys[left], values[left], (slots[left] + 1) & ((1 << self.bits) - 1)
            self.probes += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).view(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id of each joined pair, or a number above all ids."""
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slots(keys)
        seen = self.keys[slots]
        out = np.where(seen == keys, self.values[slots], _NONE)
        unsure = np.flatnonzero((seen != keys) & (seen != -1))
        for step in range(1, self.probes):
            if not len(unsure):
                break
            at = (slots[unsure] + step) & ((1 << self.bits) - 1)
            seen = self.keys[at]
            hit = seen == keys[unsure]
            out[unsure[hit]] = self.values[at[hit]]
            unsure = unsure[~hit & (seen != -1)]
        return out


def gather_ranges(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[start:start + size]`` of every range, one after another."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


class ByteBpe:
    """Encodes texts to token ids and decodes ids to bytes."""

    def __init__(self, tokens: list[bytes], classes: np.ndarray) -> None:
        self.tokens, self.classes = tokens, classes
        self.ids = {token: i for i, token in enumerate(tokens)}
        self.single = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self.pairs = PairTable(tokens)
        self.token_sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._forget()

    def _forget(self) -> None:
        """Start without known words: their sorted hashes, and where the ids of each lie."""
        self.known, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.flat, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the offsets of the texts in it."""
        raw, cuts = text_bytes(texts)
        words = cut_words(raw, cuts, self.classes)
        ends = np.append(words[1:], len(raw)) if len(words) else words
        keys, first, which = np.unique(hash_ranges(raw, words, ends), return_index=True, return_inverse=True)
        if len(self.known) > WORDS_KEPT:
            self._forget()
        at = np.searchsorted(self.known, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != keys[inside]
        if new.any():
            data = raw.tobytes()
            flat, sizes = self.encode_words(
                [data[a:b] for a, b in zip(words[first[new]].tolist(), ends[first[new]].tolist())])
            self.places = np.insert(self.places, at[new], len(self.sizes) + np.arange(len(sizes)))
            self.known = np.insert(self.known, at[new], keys[new])
            self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.flat = np.concatenate([self.flat, flat])
            at = np.searchsorted(self.known, keys)
        at = self.places[at][which]
        sizes = self.sizes[at]
        ids = gather_ranges(self.flat, self.starts[at], sizes)
        if not np.array_equal(self.decode(ids), raw):
            self._forget()
            ids, sizes = self._encode_by_bytes(raw.tobytes(), words.tolist(), ends.tolist())
        return ids, np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(words, cuts)]

    def _encode_by_bytes(self, data: bytes, starts: list[int], ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and their number for each word, without any hashes."""
        places: dict[bytes, int] = {}
        at = np.array([places.setdefault(data[a:b], len(places)) for a, b in zip(starts, ends)], np.int64)
        flat, sizes = self.encode_words(list(places))
        return gather_ranges(flat, (np.cumsum(sizes) - sizes)[at], sizes[at]), sizes[at]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        return gather_ranges(self.token_bytes, self.token_starts[ids], self.token_sizes[ids])

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and their number for each word.

        A word that is a token itself is never merged.
        """
        whole = np.fromiter((self.ids.get(w, -1) for w in words), np.int32, len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        sizes = np.ones(len(words), np.int64)
        found = [(np.flatnonzero(whole >= 0), whole[whole >= 0])]
        for i in np.flatnonzero((whole < 0) & (lengths > LONGEST_ROW)):
            ids = self._merge_long(words[i])
            sizes[i] = len(ids)
            found.append((np.array([i]), np.array(ids, np.int32)))
        rows = np.flatnonzero((whole < 0) & (lengths <= LONGEST_ROW))
        rows = rows[np.argsort(lengths[rows], kind="stable")]
        at = 0
        while at < len(rows):
            width = (int(lengths[rows[at]]) + 1) // 2 * 2
            to = min(int(np.searchsorted(lengths[rows], width, "right")), at + max(1, MATRIX_CELLS // width))
            part = rows[at:to]
            ids, sizes[part] = self._merge_rows([words[i] for i in part], lengths[part], width)
            found.append((part, ids))
            at = to
        starts = np.cumsum(sizes) - sizes
        flat = np.empty(int(sizes.sum()), np.int32)
        for part, ids in found:
            n = sizes[part]
            flat[np.repeat(starts[part] - (np.cumsum(n) - n), n) + np.arange(len(ids))] = ids
        return flat, sizes

    def _merge_rows(self, words: list[bytes], lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        raw = np.frombuffer(b"".join([w.ljust(width, b"\0") for w in words]), np.uint8).reshape(-1, width)
        columns = np.arange(width)
        result, sizes = np.zeros(raw.shape, np.int32), lengths.copy()
        names, ids, left = np.arange(len(words)), self.single[raw], lengths.copy()
        ranks = np.full(raw.shape, _NONE, np.int32)
        ranks[:, :-1] = np.where(columns[:-1] < left[:, None] - 1, self.pairs.find(
            ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(-1, width - 1), _NONE)
        while len(names):
            at = ranks.argmin(1)
            rows = np.arange(len(names))
            best = ranks[rows, at]
            ended = best == _NONE
            if ended.any():
                result[names[ended], :ids.shape[1]], sizes[names[ended]] = ids[ended], left[ended]
                keep = ~ended
                ids, ranks, left, names = ids[keep], ranks[keep], left[keep], names[keep]
                at, best, rows = at[keep], best[keep], rows[:len(names)]
                if not len(names):
                    break
            # Every row loses one column: the right half of its merged pair.
            keep = columns[:ids.shape[1]] != (at + 1)[:, None]
            shape = (len(names), ids.shape[1] - 1)
            ids, ranks = ids[keep].reshape(shape), ranks[keep].reshape(shape)
            ids[rows, at] = best
            left -= 1
            for place, ok in ((at - 1, at > 0), (at, at < left - 1)):
                r, p = rows[ok], place[ok]
                ranks[r, p] = self.pairs.find(ids[r, p], ids[r, p + 1])
            ended = at >= left - 1
            ranks[rows[ended], at[ended]] = _NONE
        return result[columns < sizes[:, None]], sizes

    def _merge_long(self, word: bytes) -> list[int]:
        """The same merges for one long word, in time near its length."""
        ids = self.single[np.frombuffer(word, np.uint8)].tolist()
        ahead, behind = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))

        def rank(i: int) -> int | None:
            j = ahead[i]
            return None if j >= len(ids) else self.ids.get(self.tokens[ids[i]] + self.tokens[ids[j]])

        heap = [(r, i) for i in range(len(ids)) if (r := rank(i)) is not None]
        heapq.heapify(heap)
        while heap:
            best, i = heapq.heappop(heap)
            if ids[i] < 0 or rank(i) != best:
                continue
            gone = ahead[i]
            ids[i], ids[gone], ahead[i] = best, -1, ahead[gone]
            if ahead[i] < len(ids):
                behind[ahead[i]] = i
            for j in (behind[i], i):
                if j >= 0 and (r := rank(j)) is not None:
                    heapq.heappush(heap, (r, j))
        return [i for i in ids if i >= 0]


def id_lists(flat: np.ndarray, cuts: np.ndarray) -> pa.ListArray:
    """Ids laid end to end as one list per text."""
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(flat.astype(np.int32, copy=False)))


def encode_documents(df: DataFrame, key: str, text: str, rank_file: str) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns ``key``, ``ids`` and ``decoded``, the bytes that the ids stand for. A null
    text counts as empty and has no ids; other columns are ignored. ``rank_file`` is
    read where the job starts and sent to the tasks.
    """
    shared = df.sparkSession.sparkContext.broadcast((read_ranks(rank_file), character_classes()))
    kind = df.schema[key].dataType.simpleString()

    def make() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        bpe = ByteBpe(*shared.value)

        def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
            flat, cuts = bpe.encode(batch.column(text))
            ends = np.concatenate([[0], np.cumsum(bpe.token_sizes[flat])])[cuts].astype(np.int32)
            decoded = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends), pa.py_buffer(bpe.decode(flat))])
            return pa.RecordBatch.from_arrays([batch.column(key), id_lists(flat, cuts), decoded], names=[key, "ids", "decoded"])

        return encode

    return map_texts(df.select(key, text), text, f"`{key}` {kind}, ids array<int>, decoded binary", make)
