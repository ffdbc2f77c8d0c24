"""Packing tokenised documents into sequences of a fixed length, in one pass per partition.

Each task keeps a bounded number of open sequences. A full sequence's worth of a
document leaves at once; the rest goes into the open sequence that it fills best.
If it fits into none, it tops up the fullest one, which leaves, and what remains
is placed again. When the partition ends, everything still open is merged into
full sequences and a last few whose lengths are powers of two. Nothing is padded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from outreach.llm.byte_bpe import ByteBpe, character_classes, id_lists, read_ranks
from outreach.llm.words import text_slices
from outreach.session import ship_package

#: Tokens in a full sequence.
SEQUENCE_LENGTH = 1024
#: Sequences that a task keeps open.
OPEN_SEQUENCES = 64
#: The token after each document.
END_TOKEN = 0


class Packer:
    """Packs documents, given as arrays of ids, into numbered sequences.

    ``add`` and ``finish`` return the pieces of finished sequences, each as
    (document, start, ids, sequence, offset).
    """

    def __init__(self, length: int = SEQUENCE_LENGTH, open_most: int = OPEN_SEQUENCES, first: int = 0) -> None:
        self.length, self.open_most, self.next = length, open_most, first
        self.filled: dict[int, int] = {}
        self.pieces: dict[int, list[tuple]] = {}

    def _begin(self) -> int:
        self.next += 1
        self.filled[self.next - 1], self.pieces[self.next - 1] = 0, []
        return self.next - 1

    def _put(self, document, start: int, ids: np.ndarray, sequence: int, size: int) -> list[tuple]:
        """Put a piece into a sequence; return the pieces of the sequence once it has ``size`` ids."""
        self.pieces[sequence].append((document, start, ids, sequence, self.filled[sequence]))
        self.filled[sequence] += len(ids)
        if self.filled[sequence] < size:
            return []
        del self.filled[sequence]
        return self.pieces.pop(sequence)

    def add(self, document, ids: np.ndarray) -> list[tuple]:
        """Place a whole document."""
        done, start = [], 0
        while len(ids) - start >= self.length:
            done += self._put(document, start, ids[start:start + self.length], self._begin(), self.length)
            start += self.length
        while start < len(ids):
            room = self.length - (len(ids) - start)
            fitting = [(filled, s) for s, filled in self.filled.items() if filled <= room]
            if fitting:
                sequence = max(fitting)[1]
            elif len(self.filled) < self.open_most:
                sequence = self._begin()
            else:
                sequence = max(self.filled, key=self.filled.get)
            end = min(len(ids), start + self.length - self.filled[sequence])
            done += self._put(document, start, ids[start:end], sequence, self.length)
            start = end
        return done

    def finish(self) -> list[tuple]:
        """Merge all open sequences into full ones and, last, into powers of two."""
        left = [piece for pieces in self.pieces.values() for piece in pieces]
        total = sum(self.filled.values())
        self.filled, self.pieces = {}, {}
        rest = total % self.length
        sizes = [self.length] * (total // self.length)
        sizes += [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]
        done, sequence = [], None
        for document, start, ids, *_ in left:
            while len(ids):
                if not self.filled:
                    sequence, size = self._begin(), sizes.pop(0)
                part = ids[:size - self.filled[sequence]]
                done += self._put(document, start, part, sequence, size)
                start, ids = start + len(part), ids[len(part):]
        return done


def pack_documents(df: DataFrame, key: str, text: str, rank_file: str,
                   length: int = SEQUENCE_LENGTH, open_most: int = OPEN_SEQUENCES) -> DataFrame:
    """Pack all texts into sequences of ``length`` tokens; every token lies in one piece.

    A document is the tokens of its text (none if null or empty) and one end token.
    Returns one row per piece: ``key``, ``start``, ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` and ``offset``; the pieces of a sequence by offset are its tokens.
    Sequence numbers are unique and depend on how the input is partitioned. Null and repeated keys are rows like any other; other columns are ignored.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast((read_ranks(rank_file), character_classes()))
    kind = df.schema[key].dataType.simpleString()

    def to_batch(pieces: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = zip(*((name, start, len(ids), tokens, sequence, offset)
                        for (name, tokens), start, ids, sequence, offset in pieces))
        arrays = [pa.array(c, pa.int64() if i else kind) for i, c in enumerate(columns)]
        arrays.insert(3, id_lists(np.concatenate([p[2] for p in pieces]), np.cumsum([0, *(len(p[2]) for p in pieces)])))
        return pa.RecordBatch.from_arrays(
            arrays, names=[key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(*shared.value)
        packer = Packer(length, open_most, TaskContext.get().partitionId() << 32)
        key_type = None
        for batch in batches:
            key_type = batch.column(key).type
            for begin, end in text_slices(batch.column(text)):
                flat, cuts = bpe.encode(batch.column(text).slice(begin, end - begin))
                names = batch.column(key).slice(begin, end - begin).to_pylist()
                done = []
                for i, name in enumerate(names):
                    ids = np.append(flat[cuts[i]:cuts[i + 1]], END_TOKEN)
                    done += packer.add((name, len(ids)), ids)
                if done:
                    yield to_batch(done, key_type)
        done = packer.finish()
        if done:
            yield to_batch(done, key_type)

    return df.select(key, text).mapInArrow(
        pack, f"`{key}` {kind}, start long, length long, ids array<int>, doc_tokens long, "
              "sequence_id long, offset long")
