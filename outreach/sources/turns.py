"""Waves sent one after the other by one task, each recorded before the next begins.

With one request in flight, a Spark job per wave would spend its time on starting jobs.
Here a task goes through many waves. After each it writes two parquet files to the shared
storage: the outcomes of the wave to the run folder, and its recipients to the ledger. A
crash therefore still repeats at most the wave in flight.

A task that Spark starts again finds the recorded waves, reports the one that was in flight
as lost, and ends. It leaves a mark first, at which a first attempt that is still alive stops
before its next wave.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from outreach.schemas import BATCH_OUTCOME, SENT_LEDGER
from outreach.session import ship_package
from outreach.sources.provider import FAILED, NOT_ATTEMPTED, SENT, batch_sender

#: Batches that one task sends at most, which bounds what it holds in memory.
TURN = 1000


def reachable(*folders: str) -> bool:
    """Whether Python tasks can write to the folders, given as full URIs; not every storage has a driver for them."""
    try:
        return all(FileSystem.from_uri(folder) for folder in folders)
    except (pa.ArrowException, OSError, ValueError):
        return False


def _exists(uri: str) -> bool:
    files, path = FileSystem.from_uri(uri)
    return files.get_file_info(path).type != FileType.NotFound


def _write(table: pa.Table, folder: str, name: str) -> None:
    """Write one parquet file, which readers see only once it is whole."""
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    pq.write_table(table, f"{path}/_{name}", filesystem=files)
    files.move(f"{path}/_{name}", f"{path}/{name}")


def _read(uri: str) -> pa.Table:
    files, path = FileSystem.from_uri(uri)
    with files.open_input_file(path) as source:
        return pq.ParquetFile(source).read()


def _sent(outcomes: list[dict]) -> pa.Table:
    rows = [{"campaign_id": o["campaign_id"], "renter_id": renter, "sent_at": o["attempts"][-1]["attempted_at"]}
            for o in outcomes if o["status"] == SENT for renter in o["renter_ids"]]
    return pa.Table.from_pylist(rows, to_arrow_schema(SENT_LEDGER))


def streak_after(outcomes: list[dict], streak: int) -> int:
    """Failed batches in a row at the end of a wave, given those before it."""
    for outcome in sorted(outcomes, key=lambda o: o["batch_id"]):
        streak = 0 if outcome["status"] == SENT else streak + (outcome["status"] == FAILED)
    return streak


def turn(client_factory: Callable, *, outcomes_dir: str, ledger_folder: str, run_id: str, run_key: str, wave_size: int,
         first_wave: int, streak: int, breaker_threshold: int | None, **settings):
    """The ``mapInPandas`` function: one row ``(wave, streak, stopped)`` for each wave that is recorded."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        repeated = task is not None and task.attemptNumber() > 0
        mark = f"_repeated-{first_wave}"
        if repeated:
            _write(pa.table({"attempt": [task.attemptNumber()]}), outcomes_dir, mark)
        send = batch_sender(client_factory(), run_id=run_id, breaker_threshold=breaker_threshold, repeated=repeated, **settings)
        rows = (row for pdf in frames for row in zip(pdf["campaign_id"], pdf["batch_id"], pdf["recipients"]))
        before = streak
        for wave, batches in itertools.groupby(rows, lambda row: int(row[1]) // wave_size):
            folder, name = f"{outcomes_dir}/wave={wave:06d}", f"part-{run_key}-{wave:06d}.parquet"
            recorded = repeated and _exists(f"{folder}/{name}")
            if recorded:
                outcomes = _read(f"{folder}/{name}").to_pylist()
            elif not repeated and _exists(f"{outcomes_dir}/{mark}"):
                raise RuntimeError("another attempt of this task has taken over")
            else:
                outcomes = [dict(zip(BATCH_OUTCOME.names, send(wave, *batch))) for batch in batches]
                _write(pa.Table.from_pylist(outcomes, to_arrow_schema(BATCH_OUTCOME)), folder, name)
            sent = _sent(outcomes)
            if sent.num_rows and not (recorded and _exists(f"{ledger_folder}/{name}")):
                _write(sent, ledger_folder, name)
            before = streak_after(outcomes, before)
            stopped = bool(breaker_threshold) and (
                before >= breaker_threshold or any(o["status"] == NOT_ATTEMPTED for o in outcomes))
            yield pd.DataFrame({"wave": [wave], "streak": [before], "stopped": [stopped]})
            if stopped or repeated and not recorded:
                return
    return run


def deliver_turn(payloads: DataFrame, client_factory: Callable, **settings) -> tuple[int, int, bool]:
    """Send the waves of ``payloads`` in order; return the last one recorded, the failures in a row, and whether to stop."""
    ship_package(payloads.sparkSession)
    done = (payloads.select("campaign_id", "batch_id", "recipients").coalesce(1).sortWithinPartitions("batch_id")
            .mapInPandas(turn(client_factory, **settings), "wave bigint, streak bigint, stopped boolean").collect())
    return tuple(max(done))
