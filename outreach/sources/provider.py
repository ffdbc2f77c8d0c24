"""The messaging provider as a distributed sink.

The caller supplies ``client_factory``, a picklable function of no arguments
that returns a client with ``send_batch(campaign_id, recipients)``; the
answer must have a ``status_code`` attribute. The factory is called once per
partition on the executors, inside ``mapInPandas``, and each partition sends
its batches one at a time in ``batch_id`` order. The number of partitions is
the number of requests in flight, so it is a setting (``concurrency``), not the
size of the cluster.

Each batch is tried up to ``max_retries + 1`` times. A status below 400 is
success; 429 and 5xx gateway codes (see ``functions.status``) and raised
exceptions are retried after ``2 ** attempt + U(0, 1)`` seconds, never after
the last try; other codes fail at once. A failed batch fails all its
recipients and sending goes on, unless ``breaker_threshold`` batches in a row
have failed in this partition: then the partition's remaining batches are
returned as ``not_attempted`` without a request.

With ``common_pause`` the partitions run as one barrier stage. After every request they
tell each other whether the provider asked for fewer requests, and all wait for the
longest of these delays.

The sink is one ``write`` of the outcomes followed by a read of what was
written, so every batch is sent by exactly one successful task. A task that
fails half-way is started again by Spark, but nobody knows which of its requests
were made. It then sends nothing and reports its batches as failed with the error
``task_lost_outcome_unknown``; a later send of the campaign takes them up again.
One writer per campaign id is required.
"""

from __future__ import annotations

import datetime as dt
import json
import random
import time
import zlib
from collections.abc import Callable, Generator, Iterator

import pandas as pd
from pyspark import BarrierTaskContext, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions.status import TOO_MANY_REQUESTS, failure_label_text, is_retryable_code, is_success_code
from outreach.schemas import BATCH_OUTCOME, SEND_ATTEMPTS
from outreach.session import ship_package

SENT, FAILED, NOT_ATTEMPTED = "sent", "failed", "not_attempted"
TASK_LOST = "task_lost_outcome_unknown"
MAX_RETRIES = 5


def backoff_delay(attempt: int, rng: random.Random) -> float:
    """Seconds to wait after failed try ``attempt`` (0-based): ``2 ** attempt`` plus jitter."""
    return (2 ** attempt) + rng.uniform(0, 1)


def tries(client, campaign_id: str, recipients: list[dict], *, max_retries: int = MAX_RETRIES,
          rng: random.Random | None = None, now: Callable[[], dt.datetime] | None = None,
          ) -> Generator[tuple[int | None, float], None, tuple[bool, str | None, list]]:
    """Try one batch; return ``(sent, failure label, attempts)``.

    Before each further try it yields the status of the last one and the seconds to wait.

    Each attempt records its number, status (NULL when the client raised), the
    exception text, the wait before the next try (NULL on the last), when
    it was made, and the ``receipt`` of a successful answer as text if it has one
    (message ids, for example).
    """
    if max_retries < 0:
        raise ValueError("max_retries must be >= 0")
    rng = rng or random.Random()
    now = now or (lambda: dt.datetime.now(dt.timezone.utc))
    attempts = []
    for attempt in range(max_retries + 1):
        at = now()
        code, error, receipt = None, None, None
        try:
            answer = client.send_batch(campaign_id, recipients)
            code, receipt = int(answer.status_code), getattr(answer, "receipt", None)
        except Exception as exc:  # the provider's failure, recorded as data
            error = str(exc)
        last = attempt == max_retries
        if is_success_code(code):
            attempts.append((attempt, code, None, None, at, None if receipt is None else str(receipt)))
            return True, None, attempts
        if not is_retryable_code(code) or last:
            attempts.append((attempt, code, error, None, at, None))
            return False, failure_label_text(code, attempt, error), attempts
        delay = backoff_delay(attempt, rng)
        attempts.append((attempt, code, error, delay, at, None))
        yield code, delay


def send_with_retries(client, campaign_id: str, recipients: list[dict], *,
                      wait: Callable[[int | None, float], None] | None = None,
                      sleep: Callable[[float], None] = time.sleep, **settings) -> tuple[bool, str | None, list]:
    """Run all ``tries`` of one batch, calling ``wait`` with each status and delay (``sleep`` with the delay by default)."""
    steps = tries(client, campaign_id, recipients, **settings)
    while True:
        try:
            code, delay = next(steps)
        except StopIteration as done:
            return done.value
        if wait:
            wait(code, delay)
        else:
            sleep(delay)


class InStep:
    """Lets the tasks of a barrier stage wait together after a provider asked for fewer requests."""

    def __init__(self, sleep: Callable[[float], None]) -> None:
        self.context, self.sleep = BarrierTaskContext.get(), sleep

    def step(self, pause: float = 0.0, more: bool = True) -> bool:
        """Meet all tasks, wait for the longest pause, and say whether any task has more to send."""
        told = [json.loads(m) for m in self.context.allGather(json.dumps([pause, more]))]
        longest = max(p for p, _ in told)
        if longest:
            self.sleep(longest)
        return any(m for _, m in told)

    def wait(self, code: int | None, delay: float) -> None:
        """Wait before another try: with all tasks if there were too many requests, else alone."""
        if code == TOO_MANY_REQUESTS:
            self.step(delay)
        else:
            self.sleep(delay)
            self.step()


def _plain(value):
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    if isinstance(value, float) and value != value:
        return None
    return value


def _recipients(cell) -> list[dict]:
    return [{k: _plain(v) for k, v in dict(r).items()} for r in cell]


def batch_sender(client, *, run_id: str, max_retries: int, breaker_threshold: int | None,
                 sleep: Callable[[float], None], seed: int | None = None, repeated: bool = False,
                 together: InStep | None = None) -> Callable[..., tuple]:
    """A function that sends one batch of a wave and returns its outcome row.

    Called for the batches of a partition in order, it holds those that follow
    ``breaker_threshold`` failures in a row within their wave. A ``repeated`` task sends nothing.
    """
    streaks: dict[int, int] = {}

    def send(wave: int, campaign_id: str, batch_id: int, recipients) -> tuple:
        people = _recipients(recipients)
        ids = [p["renter_id"] for p in people]
        row = (campaign_id, run_id, wave, int(batch_id), ids, len(ids))
        if repeated:
            return *row, FAILED, TASK_LOST, []
        streak = streaks.get(wave, 0)
        if breaker_threshold and streak >= breaker_threshold:
            return *row, NOT_ATTEMPTED, "circuit_open", []
        key = f"{campaign_id}:{batch_id}:{seed}".encode()
        rng = random.Random(zlib.crc32(key)) if seed is not None else random.Random()
        ok, error, attempts = send_with_retries(client, campaign_id, people,
                                                max_retries=max_retries, rng=rng, sleep=sleep,
                                                wait=together.wait if together else None)
        if together:
            together.step()
        streaks[wave] = 0 if ok else streak + 1
        return *row, SENT if ok else FAILED, error, [
            dict(zip(("attempt", "status_code", "exception", "delay_seconds", "attempted_at", "receipt"), a))
            for a in attempts]
    return send


def deliver_partition(client_factory: Callable, *, run_id: str, wave: int, max_retries: int,
                      breaker_threshold: int | None, sleep: Callable[[float], None],
                      seed: int | None = None, common_pause: bool = False):
    """The ``mapInPandas`` function: send each batch of the partition in order."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        together = InStep(sleep) if common_pause else None
        send = batch_sender(client_factory(), run_id=run_id, max_retries=max_retries,
                            breaker_threshold=breaker_threshold, sleep=sleep, seed=seed,
                            repeated=task is not None and task.attemptNumber() > 0, together=together)
        for pdf in frames:
            out = [send(wave, *batch) for batch in zip(pdf["campaign_id"], pdf["batch_id"], pdf["recipients"])]
            yield pd.DataFrame(out, columns=[f.name for f in BATCH_OUTCOME.fields])
        while together and together.step(more=False):
            pass
    return run


def deliver(payloads: DataFrame, client_factory: Callable, target: str, *, run_id: str,
            wave: int = 0, concurrency: int = 1, max_retries: int = MAX_RETRIES,
            breaker_threshold: int | None = None,
            sleep: Callable[[float], None] = time.sleep, seed: int | None = None,
            common_pause: bool = False) -> DataFrame:
    """Send every payload row once and return the outcomes read back from ``target``.

    Payloads are range-partitioned into ``concurrency`` slices of consecutive
    batch ids and sorted, so each slice sends in order. The outcomes are
    written with ``errorifexists``: a folder that already holds outcomes is
    never sent into twice.
    """
    spark = payloads.sparkSession
    ship_package(spark)
    fn = deliver_partition(client_factory, run_id=run_id, wave=wave, max_retries=max_retries,
                           breaker_threshold=breaker_threshold, sleep=sleep, seed=seed, common_pause=common_pause)
    (payloads.select("campaign_id", "batch_id", "recipients")
     .repartitionByRange(concurrency, "batch_id").sortWithinPartitions("batch_id")
     .mapInPandas(fn, BATCH_OUTCOME, barrier=common_pause)
     .write.mode("errorifexists").parquet(target))
    return spark.read.schema(BATCH_OUTCOME).parquet(target)


def attempt_log(outcomes: DataFrame) -> DataFrame:
    """One row per request, in the layout of the provider attempt log."""
    rows = outcomes.select("campaign_id", "batch_id", "renter_ids",
                           F.explode("attempts").alias("a"))
    return rows.select("campaign_id", "batch_id", F.col("a.attempt").alias("attempt"), "renter_ids",
                       F.col("a.status_code").alias("status_code"),
                       F.col("a.exception").alias("error"),
                       F.col("a.attempted_at").alias("attempted_at"),
                       F.col("a.delay_seconds").alias("delay_seconds")) \
        .select(*[F.col(f.name).cast(f.dataType) for f in SEND_ATTEMPTS.fields])


def receipts(outcomes: DataFrame) -> DataFrame:
    """The provider's receipt for every sent batch."""
    return outcomes.where(F.col("status") == SENT).select(
        "campaign_id", "batch_id", F.element_at("attempts", -1)["receipt"].alias("receipt"))


def sent_rows(outcomes: DataFrame) -> DataFrame:
    """``(campaign_id, renter_id, sent_at)`` for every recipient of a sent batch.

    ``sent_at`` is the time of the successful try.
    """
    ok = outcomes.where(F.col("status") == SENT)
    return ok.select("campaign_id", F.explode("renter_ids").alias("renter_id"),
                     F.element_at("attempts", -1)["attempted_at"].alias("sent_at"))
