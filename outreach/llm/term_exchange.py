"""Corpus-wide figures of terms, brought back to the texts that hold the terms.

A corpus has far more term occurrences than rows should travel. Each task reads
its texts in runs and packs the term hashes of many runs into a parcel, with one
row per hash bucket; a bucket sees all occurrences of its terms, and answers each
parcel with one packed row. Tasks hold one bucket or one parcel at a time. Buckets
shrink as the number of shuffle partitions grows; parcels have a fixed size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from outreach.llm.frames import shuffle_width
from outreach.llm.words import text_slices
from outreach.session import ship_package

#: What a run keeps for itself, and what it asks: for each entry its term's hash and a payload.
Question = tuple[bytes, np.ndarray, np.ndarray]
#: Bytes of questions that a task gathers before it sends them on.
PARCEL_BYTES = 32 << 20


def pack_batch(batch: pa.RecordBatch) -> bytes:
    """A record batch as bytes."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_batch(data: bytes) -> pa.RecordBatch:
    """The record batch of ``pack_batch``."""
    return next(iter(pa.ipc.open_stream(data)))


def joined(parts: list[np.ndarray]) -> tuple[bytes, bytes]:
    """Arrays laid end to end, and their lengths."""
    return np.concatenate(parts).tobytes(), np.array([len(p) for p in parts], np.int32).tobytes()


def parted(data: bytes, lengths: bytes, kind: str | np.dtype) -> list[np.ndarray]:
    """The arrays of ``joined``."""
    return np.split(np.frombuffer(data, kind), np.cumsum(np.frombuffer(lengths, np.int32))[:-1])


def exchange(df: DataFrame, column: str, ask: Callable[[pa.RecordBatch], Question],
             answer: Callable[[np.ndarray, list[np.ndarray]], list[np.ndarray]],
             finish: Callable[[pa.RecordBatch, list[tuple[int, np.ndarray]], int], pa.RecordBatch],
             schema: str, most_bytes: int = 4 << 20, exact: bool = True) -> DataFrame:
    """Send the terms of every run of rows to their buckets and the buckets' answers back.

    ``ask`` turns a run of rows with about ``most_bytes`` of text into a batch to keep
    (packed), term hashes and a payload per term. ``answer`` gets the distinct hashes' positions
    and the payloads of all runs in one bucket and returns an array per run.
    ``finish`` gets the kept batch, the answers with their buckets, and the bucket count.
    Unless ``exact``, hashes travel as 32 bits beside their bucket, in half the space;
    the few that meet by chance are then counted as one term.
    Parcels are numbered by the partition and the place in it, so the input must
    be read in the same order when a task is repeated, as files are.
    """
    spark = df.sparkSession
    ship_package(spark)
    buckets = shuffle_width(spark)
    width = np.dtype(np.uint64 if exact else np.uint32)

    def question(run: pa.RecordBatch) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
        kept, keys, payload = ask(run)
        bucket = (keys % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        return kept, (keys if exact else keys // np.uint64(buckets)).astype(width)[order], payload[order], cuts

    def parcel(number: int, held: list[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        home = number % buckets
        full = np.any([np.diff(cuts) > 0 for *_, cuts in held], axis=0)
        full[home] = True
        sent = np.flatnonzero(full).tolist()
        keys = [joined([k[cuts[b]:cuts[b + 1]] for _, k, _, cuts in held]) for b in sent]
        payload = [np.concatenate([p[cuts[b]:cuts[b + 1]] for _, _, p, cuts in held]).tobytes() for b in sent]
        # A payload may have several numbers per term.
        kind = held[0][2].dtype.str if held[0][2].ndim == 1 else f"({held[0][2].shape[1]},){held[0][2].dtype.str}"
        return pa.RecordBatch.from_arrays([
            pa.array(sent, pa.int32()), pa.array([number] * len(sent), pa.int64()),
            pa.array([k for k, _ in keys], pa.binary()), pa.array([n for _, n in keys], pa.binary()),
            pa.array(payload, pa.binary()), pa.array([kind] * len(sent), pa.string()),
            pa.array([[k for k, *_ in held] if b == home else None for b in sent], pa.list_(pa.binary())),
        ], names=["bucket", "parcel", "keys", "lengths", "payload", "kind", "kept"])

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 31, [], 0
        for batch in batches:
            for start, end in text_slices(batch.column(column), most_bytes):
                held.append(question(batch.slice(start, end - start)))
                size += len(held[-1][0]) + held[-1][1].nbytes + held[-1][2].nbytes
                if size >= PARCEL_BYTES:
                    yield parcel(number, held)
                    number, held, size = number + 1, [], 0
        if held:
            yield parcel(number, held)
        # Workers are used again; what this task needed should not stay with them.
        del held
        pa.default_memory_pool().release_unused()

    def reply(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        kind = table.column("kind")[0].as_py()
        lengths = table.column("lengths").to_pylist()
        keys = np.concatenate([np.frombuffer(k, width) for k in table.column("keys").to_pylist()])
        payloads = [parted(p, n, kind) for p, n in zip(table.column("payload").to_pylist(), lengths)]
        answers = iter(answer(np.unique(keys, return_inverse=True)[1], [p for parts in payloads for p in parts]))
        sent = [[next(answers) for _ in parts] for parts in payloads]
        packed = [joined(parts) for parts in sent]
        return pa.table({
            "parcel": table.column("parcel"), "bucket": table.column("bucket"), "kept": table.column("kept"),
            "answer": pa.array([a for a, _ in packed], pa.binary()), "lengths": pa.array([n for _, n in packed], pa.binary()),
            "kind": pa.array([parts[0].dtype.str for parts in sent], pa.string())})

    def close(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        kept = next(r["kept"] for r in rows if r["kept"] is not None)
        answers = [parted(r["answer"], r["lengths"], r["kind"]) for r in rows]
        return pa.Table.from_batches([
            finish(unpack_batch(k), [(r["bucket"], a[i]) for r, a in zip(rows, answers)], buckets)
            for i, k in enumerate(kept)])

    asked = df.mapInArrow(gather, "bucket int, parcel long, keys binary, lengths binary, payload binary, kind string, "
                                  "kept array<binary>")
    return (asked.groupBy("bucket").applyInArrow(
        reply, "parcel long, bucket int, kept array<binary>, answer binary, lengths binary, kind string")
        .groupBy("parcel").applyInArrow(close, schema))
