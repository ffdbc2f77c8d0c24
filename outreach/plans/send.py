"""Sending a campaign: skip those already sent, batch, deliver in waves, record, summarise.

``send_campaign`` is the whole send as Spark jobs driven from the driver:

1. the audience is split against the ledger (one left join to the campaign's
   distinct sent renters) and written to the run folder, so the audience is
   computed once;
2. pending renters (one row each) are cut into batches and the assignment and
   payloads are written before any request is made;
3. batches are delivered in waves of ``wave_size`` consecutive batches. Each
   wave is one write of outcomes through the provider sink, followed by one
   committed ledger append of its successful recipients. With one request in
   flight, a single task writes both for many waves in turn (``sources.turns``),
   as a job for each would take longer than its requests. A restart first adds
   the outcomes that earlier runs wrote to the ledger, then plans only the
   remainder, so a crash repeats at most the wave in flight;
4. a failed batch never stops the send, unless the caller turns on the circuit
   breaker: it looks at the committed outcomes between waves, and when the last
   ``breaker_threshold`` attempted batches all failed, or a partition opened its
   own breaker, no further wave starts;
5. the summary counts recipients from the written outcomes, never from Python
   state, so what is reported is what was recorded.

Only counts and a handful of batch-id bounds reach the driver.
"""

from __future__ import annotations

import dataclasses
import hashlib
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from outreach.operators.delivery import BATCH_SIZE, assign_batches, batch_payloads
from outreach.operators.ledger import pending_recipients, split_already_sent
from outreach.schemas import BATCH_OUTCOME
from outreach.sources import ledger_store
from outreach.sources import provider
from outreach.sources import turns


#: Batches between two ledger appends.
WAVE_SIZE = 50


@dataclasses.dataclass(frozen=True)
class SendSettings:
    """How a campaign is sent.

    - ``batch_size``: recipients per request (the provider takes at most 100).
    - ``max_retries``: extra tries of a batch after its first.
    - ``concurrency``: requests in flight at once (one per partition).
    - ``wave_size``: batches per committed wave, the most that a crash can repeat.
    - ``breaker_threshold``: failed batches in a row that stop sending; ``None`` never stops.
    - ``common_pause``: when the provider turns one request down as too many (429), all
      requests in flight wait with it. They then go in step, so a slow one holds up the others,
      and the cluster needs ``concurrency`` free cores at once. If one task is lost, the whole
      wave counts as lost.
    - ``sleep``: how to wait between tries (tests pass a no-op).
    - ``seed``: fixes the jitter of the waits, for repeatable runs.
    - ``dedupe_input``: send each renter once and count its repeated audience
      rows as skipped; ``False`` sends every pending row, so a renter listed
      twice is texted twice.
    """

    batch_size: int = BATCH_SIZE
    max_retries: int = provider.MAX_RETRIES
    concurrency: int = 1
    wave_size: int = WAVE_SIZE
    breaker_threshold: int | None = None
    common_pause: bool = False
    sleep: Callable[[float], None] = time.sleep
    seed: int | None = None
    dedupe_input: bool = True


@dataclasses.dataclass
class SendResult:
    """What a send left behind: its folder, summary, outcomes, and per-wave report."""

    run_dir: str
    summary: DataFrame
    outcomes: DataFrame
    waves: DataFrame
    stopped: bool


def plan_send(spark: SparkSession, audience: DataFrame, ledger_dir: str, campaign_id: str,
              run_dir: str, batch_size: int = BATCH_SIZE,
              dedupe_input: bool = True) -> dict[str, DataFrame]:
    """Write the split, the batch assignment and the payloads; return them read back."""
    split = split_already_sent(audience, ledger_store.read_ledger(spark, ledger_dir, campaign_id), campaign_id)
    split.write.mode("errorifexists").parquet(f"{run_dir}/split")
    split = spark.read.parquet(f"{run_dir}/split")
    if split.where(~F.col("already_sent") & F.col("renter_id").isNull()).limit(1).count():
        raise ValueError("every recipient needs a renter_id; nothing was sent")
    if dedupe_input:
        assigned = assign_batches(pending_recipients(split), batch_size)
    else:
        rows = (split.where(~F.col("already_sent")).drop("already_sent")
                .withColumn("skipped_rows", F.lit(0).cast("bigint")))
        assigned = assign_batches(rows, batch_size, order_cols=tuple(audience.columns))
    assigned.write.mode("errorifexists").parquet(f"{run_dir}/assignment")
    assigned = spark.read.parquet(f"{run_dir}/assignment")
    # Batches lie in order, so that reading some of them opens only the parts that hold them.
    (batch_payloads(assigned.repartitionByRange("batch_id"), campaign_id).sortWithinPartitions("batch_id")
     .write.mode("errorifexists").parquet(f"{run_dir}/payloads"))
    return {"split": split, "assignment": assigned,
            "payloads": spark.read.parquet(f"{run_dir}/payloads")}


def trailing_failures(outcomes: DataFrame) -> tuple[int, bool, bool]:
    """For one wave's outcomes: failed batches after its last sent batch, whether any
    partition opened its breaker, and whether any batch was sent.

    One aggregate over the wave alone; the driver carries the streak from
    wave to wave, so the check never rereads earlier waves.
    """
    status, batch = F.col("status"), F.col("batch_id")
    # A wave has one small row per batch here: in a single task, no shuffle is needed.
    seen = outcomes.select("status", "batch_id").coalesce(1).agg(
        F.max(F.when(status == provider.SENT, batch)).alias("last"),
        F.collect_list(F.when(status == provider.FAILED, batch)).alias("failed"),
        F.count_if(status == provider.NOT_ATTEMPTED).alias("held"))
    after = F.filter("failed", lambda b: b > F.coalesce("last", F.lit(-1)))
    row = seen.select("last", "held", F.size(after).alias("failed")).first()
    return row.failed, row.held > 0, row.last is not None


def recover_sends(spark: SparkSession, ledger_dir: str, campaign_id: str) -> None:
    """Add what earlier runs of the campaign sent, but may not have recorded, to the ledger.

    A run that stops between writing a wave's outcomes and appending to the ledger
    leaves those outcomes in its folder.
    """
    for run_dir in ledger_store.noted_runs(spark, ledger_dir, campaign_id):
        try:
            outcomes = spark.read.schema(BATCH_OUTCOME).parquet(f"{run_dir}/outcomes/wave=*")
        except AnalysisException:  # the run stopped before its first wave was written
            continue
        ledger_store.append_sent(spark, ledger_dir, provider.sent_rows(outcomes), campaign_id=campaign_id)


def _waves(payloads: DataFrame, first: int, last: int, wave_size: int) -> DataFrame:
    return payloads.where(F.col("batch_id").between(first * wave_size, (last + 1) * wave_size - 1))


def _outcomes_uri(wave_outcomes: DataFrame) -> str:
    """The full URI of the folder that holds the outcomes of all waves."""
    return wave_outcomes.inputFiles()[0].rsplit("/", 2)[0]


def _send_turn(spark: SparkSession, payloads: DataFrame, ledger_dir: str, campaign_id: str, client_factory: Callable,
               run_dir: str, first: int, last: int, wave_size: int, streak: int, common: dict) -> tuple[int, int, bool]:
    """Send waves ``first`` to ``last`` in one job; return the last one sent, the failures in a row, and whether to stop."""
    version = ledger_store.current_version(spark, ledger_dir)
    earlier = spark.read.schema(BATCH_OUTCOME).parquet(f"{run_dir}/outcomes/wave=000000")
    result = turns.deliver_turn(
        _waves(payloads, first, last, wave_size), client_factory, outcomes_dir=_outcomes_uri(earlier),
        ledger_folder=ledger_store.append_folder(spark, ledger_dir, campaign_id),
        run_key=hashlib.md5(run_dir.encode()).hexdigest(), wave_size=wave_size, first_wave=first, streak=streak, **common)
    if ledger_store.current_version(spark, ledger_dir) != version:
        # A compaction was committed meanwhile and may have missed some of these waves.
        recover_sends(spark, ledger_dir, campaign_id)
    return result


def send_campaign(spark: SparkSession, audience: DataFrame, ledger_dir: str, campaign_id: str,
                  client_factory: Callable, run_dir: str,
                  settings: SendSettings = SendSettings(),
                  clock: Callable[[], float] = time.monotonic) -> SendResult:
    """Send ``audience`` under ``campaign_id`` and record who was sent in the ledger."""
    if ":" in campaign_id:
        raise ValueError("a campaign id may not contain ':' (it separates the parts of a sent key)")
    if min(settings.batch_size, settings.concurrency, settings.wave_size) < 1:
        raise ValueError("batch_size, concurrency and wave_size must be >= 1")
    start = clock()
    recover_sends(spark, ledger_dir, campaign_id)
    plan = plan_send(spark, audience, ledger_dir, campaign_id, run_dir, settings.batch_size,
                     settings.dedupe_input)
    payloads = plan["payloads"]
    bounds = payloads.agg(F.count(F.lit(1)).alias("n"), F.max("batch_id").alias("top")).first()
    batches = bounds.n
    wave_size = settings.wave_size
    ledger_store.note_run(spark, ledger_dir, campaign_id, run_dir)
    wave, waves, stopped, streak = 0, -(-batches // wave_size), False, 0
    common = dict(run_id=run_dir, max_retries=settings.max_retries, breaker_threshold=settings.breaker_threshold,
                  sleep=settings.sleep, seed=settings.seed)
    in_turn = settings.concurrency == 1 and settings.dedupe_input and not settings.common_pause
    while wave < waves and not stopped:
        if wave and in_turn:
            last = min(waves, wave + max(1, turns.TURN // wave_size)) - 1
            wave, streak, stopped = _send_turn(spark, payloads, ledger_dir, campaign_id, client_factory, run_dir, wave,
                                               last, wave_size, streak, common)
            wave += 1
            continue
        target = f"{run_dir}/outcomes/wave={wave:06d}"
        out = provider.deliver(_waves(payloads, wave, wave, wave_size), client_factory, target, wave=wave,
                               concurrency=settings.concurrency, common_pause=settings.common_pause, **common)
        # Each renter is in one batch, and none was in the ledger when the send was planned.
        ledger_store.append_sent(spark, ledger_dir, provider.sent_rows(out), campaign_id=campaign_id,
                                 checked=not settings.dedupe_input)
        if settings.breaker_threshold:
            failed, held, any_sent = trailing_failures(out)
            streak = failed if any_sent else streak + failed
            stopped = held or streak >= settings.breaker_threshold
        if wave == 0 and in_turn:
            # This wave has shown that provider and ledger work, and has begun the ledger if it was new.
            in_turn = turns.reachable(_outcomes_uri(out), ledger_store.append_folder(spark, ledger_dir, campaign_id))
        wave += 1
    outcomes = (spark.read.schema(BATCH_OUTCOME).parquet(f"{run_dir}/outcomes") if waves
                else spark.createDataFrame([], BATCH_OUTCOME))
    elapsed = round(clock() - start, 3)
    summary = send_summary(spark, plan["split"], plan["assignment"], outcomes, elapsed)
    return SendResult(run_dir, summary, outcomes, wave_report(outcomes), stopped)


def send_summary(spark: SparkSession, split: DataFrame, assignment: DataFrame,
                 outcomes: DataFrame, elapsed_seconds: float) -> DataFrame:
    """``total_sent, total_failed, total_skipped, elapsed_seconds`` as one row.

    Skipped are audience rows already sent under the campaign plus the repeated
    rows of a renter sent once; failed are pending renters not sent, whether
    their batch failed, was held by the breaker or never started. The three add
    up to the audience rows.
    """
    rows = split.agg(F.count(F.lit(1)).alias("audience_rows"),
                     F.count_if("already_sent").alias("already_sent")).first()
    pending = assignment.agg(F.count(F.lit(1)).alias("n"),
                             F.coalesce(F.sum("skipped_rows"), F.lit(0)).alias("dups")).first()
    sent = outcomes.where(F.col("status") == provider.SENT) \
        .agg(F.coalesce(F.sum("recipients"), F.lit(0)).alias("n")).first().n
    skipped = rows.already_sent + pending.dups
    return spark.createDataFrame(
        [(int(sent), int(pending.n - sent), int(skipped), float(elapsed_seconds))],
        "total_sent bigint, total_failed bigint, total_skipped bigint, elapsed_seconds double")


def wave_report(outcomes: DataFrame) -> DataFrame:
    """Per wave: batches, and recipients sent, failed and held by the breaker."""
    recipients = F.col("recipients")
    return outcomes.groupBy("wave").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum(F.when(F.col("status") == provider.SENT, recipients).otherwise(0)).alias("sent"),
        F.sum(F.when(F.col("status") == provider.FAILED, recipients).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("status") == provider.NOT_ATTEMPTED, recipients).otherwise(0))
        .alias("held"))



def reconcile_send(outcomes: DataFrame, ledger: DataFrame, campaign_id: str) -> DataFrame:
    """Per outcome status: recipients, how many the ledger records, and how many twice.

    After a clean send every ``sent`` recipient is recorded once and no other
    recipient is recorded. The ledger is read for the one campaign (pushed to
    the scan) and reduced to one row per renter before the join.
    """
    people = outcomes.select("status", F.explode("renter_ids").alias("renter_id"))
    recorded = (ledger.where(F.col("campaign_id") == F.lit(campaign_id))
                .groupBy("renter_id").agg(F.count(F.lit(1)).alias("_rows")))
    joined = people.join(recorded, "renter_id", "left")
    return joined.groupBy("status").agg(
        F.count(F.lit(1)).alias("recipients"),
        F.count_if(F.col("_rows") >= 1).cast("bigint").alias("recorded"),
        F.count_if(F.col("_rows") >= 2).cast("bigint").alias("recorded_twice"))
