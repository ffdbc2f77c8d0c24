"""Reports over the provider attempt log.

The log holds one row per request: ``(campaign_id, batch_id, attempt,
renter_ids, status_code, error, attempted_at, delay_seconds)``. Retried writes
repeat rows exactly, so every report starts from the distinct rows. A batch is
``(campaign_id, batch_id)``; it is sent when any attempt was answered below
400, and a failed batch fails all its recipients.

Everything here groups by batch (at most a few attempts of at most a batch
size of ids each) or by campaign after a per-batch reduction, so no task ever
holds more than one batch's ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions.status import attempt_outcome, failure_label, is_error, is_success
from outreach.operators.sequence import block_scan

BATCH = ("campaign_id", "batch_id")
SENT, FAILED = "sent", "failed"
BREAKER_THRESHOLD = 3
STREAK_BLOCK = 4096


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """The attempt log with exact repeated rows counted once."""
    return attempts.dropDuplicates()


def classify_attempts(attempts: DataFrame) -> DataFrame:
    """Each distinct attempt with its outcome: success, retry or client_error."""
    return distinct_attempts(attempts).select(
        "campaign_id", "batch_id", "attempt", "status_code",
        attempt_outcome("status_code").alias("outcome"))


def batch_summary(attempts: DataFrame) -> DataFrame:
    """One row per batch: status, attempts, first-attempt size, failure label and all its ids.

    Columns: campaign_id, batch_id, status, attempts, recipients, error,
    renter_ids (distinct ids over its rows, sorted). Repeated rows change none of them.
    """
    g = attempts.groupBy(*BATCH).agg(
        F.max(is_success("status_code")).alias("_sent"),
        F.countDistinct("attempt").alias("attempts"),
        F.min(F.struct("attempt", F.size("renter_ids").alias("n"))).alias("_first"),
        F.max(F.struct("attempt", "attempted_at", "status_code", "error")).alias("_last"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("renter_ids")))).alias("renter_ids"))
    return g.select(
        *BATCH,
        F.when(F.col("_sent"), F.lit(SENT)).otherwise(F.lit(FAILED)).alias("status"),
        F.col("attempts").cast("bigint").alias("attempts"),
        F.col("_first.n").cast("bigint").alias("recipients"),
        F.when(~F.col("_sent"), failure_label(F.col("_last.status_code"), F.col("_last.attempt"),
                                              F.col("_last.error"))).alias("error"),
        "renter_ids")


def batch_outcomes(attempts: DataFrame) -> DataFrame:
    return batch_summary(attempts).drop("renter_ids")


def recipient_outcomes(attempts: DataFrame) -> DataFrame:
    """One row per recipient of each logged batch with the batch's status."""
    return (batch_summary(attempts)
            .select(*BATCH, F.explode("renter_ids").alias("renter_id"), "status"))


def failed_batches(attempts: DataFrame) -> DataFrame:
    """Dead letters: each failed batch with its label and distinct sorted renter ids."""
    return (batch_summary(attempts).where(F.col("status") == FAILED)
            .select(*BATCH, "error", F.size("renter_ids").cast("bigint").alias("recipients"),
                    "renter_ids"))


def campaign_send_totals(attempts: DataFrame) -> DataFrame:
    """Per campaign: batches, and recipients of sent and of failed batches."""
    n = F.size("renter_ids")
    return (batch_summary(attempts).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.coalesce(F.sum(F.when(F.col("status") == SENT, n)), F.lit(0)).cast("bigint").alias("total_sent"),
        F.coalesce(F.sum(F.when(F.col("status") == FAILED, n)), F.lit(0)).cast("bigint")
        .alias("total_failed")))


def retry_candidates(attempts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Renters of failed batches not sent in any batch of the campaign nor in the ledger."""
    people = batch_summary(attempts).select(*BATCH, "status", "error", F.explode("renter_ids").alias("renter_id"))
    failed = (people.where(F.col("renter_id").isNotNull()).groupBy("campaign_id", "renter_id")
              .agg(F.min(F.struct("batch_id", "error")).alias("_first"), F.max(F.col("status") == SENT).alias("_sent"))
              .where(~F.col("_sent")))
    return (failed.join(ledger.select("campaign_id", "renter_id"), ["campaign_id", "renter_id"], "left_anti")
            .select("campaign_id", "renter_id", F.col("_first.error").alias("error")))


def errors_by_status(attempts: DataFrame) -> DataFrame:
    """Failed requests (raised, or answered 400 or above) per campaign and status code."""
    return (distinct_attempts(attempts).where(is_error("status_code"))
            .groupBy("campaign_id", "status_code").agg(F.count(F.lit(1)).alias("errors")))


def failure_streaks(batches: DataFrame) -> DataFrame:
    """Each batch with the length of the run of failed batches ending at it.

    ``batches`` holds ``campaign_id, batch_id, status``. A batch's streak is its
    position minus the position of the last sent batch at or before it, both
    found with block scans over ``batch_id``, so a campaign of any size is
    spread over many tasks.
    """
    block = F.floor(F.col("batch_id") / STREAK_BLOCK)
    pos = block_scan(batches, ["campaign_id"], block, ["batch_id"],
                     F.lit(1).cast("bigint"), "_pos", "sum")
    last = block_scan(pos, ["campaign_id"], block, ["batch_id"],
                      F.when(F.col("status") == SENT, F.col("_pos")), "_last_sent", "max")
    streak = F.when(F.col("status") == SENT, F.lit(0)).otherwise(
        F.col("_pos") - F.coalesce(F.col("_last_sent"), F.lit(0)))
    return last.select("campaign_id", "batch_id", "status",
                       streak.cast("bigint").alias("consecutive_failures"))


def outages(batches: DataFrame, threshold: int = BREAKER_THRESHOLD) -> DataFrame:
    """Unbroken runs of ``threshold`` or more failed batches of a campaign, in order of their times.

    ``batches`` holds ``campaign_id, batch_id, sent, at, renter_ids``. Each outage is named
    by the batch that completes the threshold (``batch_id``, ``alert_at``) and has its number of
    failed batches, their distinct recipients, and the time of the sent batch that ended it.
    """
    hour, order = F.date_trunc("hour", F.col("at")), ["at", "batch_id"]
    placed = block_scan(batches, ["campaign_id"], hour, order, F.lit(1).cast("bigint"), "place", "sum")
    placed = block_scan(placed, ["campaign_id"], hour, order, F.when(F.col("sent"), F.col("place")), "sent_place", "max") \
        .withColumn("after", F.coalesce("sent_place", F.lit(0)))
    failed = placed.where("not sent")
    alert = F.max(F.when(F.col("place") - F.col("after") == threshold, F.struct("batch_id", "at")))
    runs = (failed.groupBy("campaign_id", "after").agg(F.count(F.lit(1)).alias("failed_batches"), alert.alias("alert"))
            .where(F.col("failed_batches") >= threshold))
    people = (failed.select("campaign_id", "after", F.explode("renter_ids").alias("renter_id"))
              .groupBy("campaign_id", "after").agg(F.countDistinct("renter_id").alias("recipients")))
    ended = placed.where("sent").select("campaign_id", F.col("place").alias("end"), F.col("at").alias("recovered_at"))
    return (runs.join(people, ["campaign_id", "after"], "left").withColumn("end", F.col("after") + F.col("failed_batches") + 1)
            .join(ended, ["campaign_id", "end"], "left")
            .select("campaign_id", "alert.batch_id", F.col("alert.at").alias("alert_at"), "failed_batches",
                    F.coalesce("recipients", F.lit(0)).alias("recipients"), "recovered_at"))


def batch_streaks(attempts: DataFrame) -> DataFrame:
    return failure_streaks(batch_outcomes(attempts).select(*BATCH, "status"))


def circuit_breaker(streaks: DataFrame, threshold: int = BREAKER_THRESHOLD) -> DataFrame:
    """Per campaign, the first batch whose streak reaches ``threshold`` and how many batches followed."""
    opened = streaks.groupBy("campaign_id").agg(
        F.min(F.when(F.col("consecutive_failures") >= threshold, F.col("batch_id")))
        .alias("opened_at_batch"))
    after = (streaks.alias("s").join(opened.alias("o"), "campaign_id")
             .groupBy("campaign_id", "o.opened_at_batch")
             .agg(F.count_if(F.col("s.batch_id") > F.col("o.opened_at_batch")).cast("bigint")
                  .alias("batches_after")))
    return after.select("campaign_id", "opened_at_batch", "batches_after")
