"""The sent ledger: who has been sent under which campaign.

The ledger holds one row per recorded recipient of a successful request,
``(campaign_id, renter_id, sent_at)``. Parquet has no uniqueness constraint, so
repeated rows happen (retried writes); every reader here collapses them, and
``double_send_audit`` reports them.

Joins are on the two key columns, never on the ``campaign:renter`` text, so an
id holding ``:`` cannot collide with another key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions.keys import dedup_key
from outreach.functions.status import is_success

KEY = ("campaign_id", "renter_id")


def ledger_keys(ledger: DataFrame) -> DataFrame:
    """Distinct sent keys with their text form ``campaign_id:renter_id``."""
    return (ledger.select(*KEY).distinct()
            .withColumn("dedup_key", dedup_key("campaign_id", "renter_id")))


def sent_renters(ledger: DataFrame, campaign_id: str) -> DataFrame:
    """Distinct renter ids recorded as sent under one campaign (pushed to the scan)."""
    return (ledger.where(F.col("campaign_id") == F.lit(campaign_id))
            .select("renter_id").distinct())


def split_already_sent(audience: DataFrame, ledger: DataFrame, campaign_id: str) -> DataFrame:
    """Every audience row, repeats kept, with ``already_sent`` for ``campaign_id``.

    One left join to the campaign's distinct renter ids: the right side is
    distinct, so ledger repeats never multiply audience rows, and the join key
    is the renter id, which AQE can split if one renter is hot.
    """
    hits = sent_renters(ledger, campaign_id).withColumn("_sent", F.lit(True))
    return (audience.join(hits, "renter_id", "left")
            .select(*audience.columns,
                    F.coalesce(F.col("_sent"), F.lit(False)).alias("already_sent")))


def pending_recipients(split: DataFrame) -> DataFrame:
    """One row per renter still to be sent, and how many of its audience rows were skipped.

    The kept row is the smallest of the renter's rows by its other columns in
    order, so every run keeps the same one. This is a hash aggregation with a map-side partial step, so a renter
    with many rows never moves them all through one shuffle.
    """
    rest = [c for c in split.columns if c not in ("renter_id", "already_sent")]
    picked = (split.where(~F.col("already_sent"))
              .groupBy("renter_id")
              .agg(F.min(F.struct(*rest, F.lit(0).alias("_"))).alias("_row"), F.count(F.lit(1)).alias("_rows")))
    return picked.select("renter_id", *[F.col(f"_row.{c}").alias(c) for c in rest],
                         (F.col("_rows") - 1).alias("skipped_rows"))


def successful_recipients(attempts: DataFrame) -> DataFrame:
    """``(campaign_id, renter_id)`` of every recipient of a request answered below 400."""
    return (attempts.where(is_success("status_code"))
            .select("campaign_id", F.explode("renter_ids").alias("renter_id"))
            .where(F.col("renter_id").isNotNull()))


def new_sent_keys(ledger: DataFrame, sent: DataFrame) -> DataFrame:
    """Distinct keys of ``sent`` that the ledger does not hold yet."""
    return sent.select(*KEY).distinct().join(ledger.select(*KEY), list(KEY), "left_anti")


def ledger_after_send(ledger: DataFrame, attempts: DataFrame) -> DataFrame:
    """The distinct keys of the ledger once successful recipients are added."""
    return (ledger.select(*KEY).unionByName(successful_recipients(attempts).select(*KEY))
            .distinct())


def compact(ledger: DataFrame) -> DataFrame:
    """One row per key with its first send time and the number of ledger rows.

    Rows of an earlier compaction count as the ``records`` that they stand for.
    """
    rows = F.coalesce(F.col("records"), F.lit(1)) if "records" in ledger.columns else F.lit(1)
    return (ledger.groupBy(*KEY)
            .agg(F.min("sent_at").alias("first_sent_at"), F.sum(rows).cast("bigint").alias("records")))


def double_sends(ledger: DataFrame) -> DataFrame:
    """Keys recorded two or more times, with the first and last recorded send."""
    return (ledger.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("sends"), F.min("sent_at").alias("first_sent_at"),
                 F.max("sent_at").alias("last_sent_at"))
            .where(F.col("sends") >= 2))


def campaign_day(campaign_id: str, prefix: str) -> F.Column:
    """The date named by ``<prefix>YYYYMMDD``; NULL for other ids or impossible dates."""
    c = F.col(campaign_id)
    digits = F.regexp_extract(c, f"^{prefix}([0-9]{{8}})$", 1)
    return F.when(digits != "", F.to_date(F.try_to_timestamp(digits, F.lit("yyyyMMdd"))))


def repeat_recipients(ledger: DataFrame, *, campaign_type: str, last_day: dt.date,
                      days: int = 7, min_days: int = 2) -> DataFrame:
    """Renters sent by the daily campaign on ``min_days`` or more of the last ``days`` days."""
    first_day = last_day - dt.timedelta(days=days - 1)
    day = campaign_day("campaign_id", f"{campaign_type}_")
    dated = (ledger.where(F.col("campaign_id").startswith(f"{campaign_type}_"))
             .select("renter_id", day.alias("day"))
             .where(F.col("day").between(F.lit(first_day), F.lit(last_day))))
    return (dated.groupBy("renter_id")
            .agg(F.countDistinct("day").alias("days"), F.min("day").alias("first_day"),
                 F.max("day").alias("last_day"))
            .where(F.col("days") >= min_days))


def compliance_breaches(ledger: DataFrame, suppression: DataFrame) -> DataFrame:
    """Recorded sends to renters already suppressed at send time.

    Suppressions are first reduced to the earliest time per renter and reason,
    so each send meets at most one row per reason: a renter with thousands of
    suppression entries cannot blow up the join.
    """
    earliest = (suppression.where(F.col("renter_id").isNotNull() & F.col("suppressed_at").isNotNull())
                .groupBy("renter_id", "suppression_reason")
                .agg(F.min("suppressed_at").alias("since")))
    sends = ledger.select("campaign_id", "renter_id", "sent_at").distinct()
    matched = sends.join(earliest, (sends.renter_id == earliest.renter_id)
                         & (earliest.since <= sends.sent_at), "inner")
    return (matched.groupBy(sends.campaign_id, sends.renter_id, sends.sent_at)
            .agg(F.min("since").alias("first_suppressed_at"),
                 F.array_sort(F.collect_set("suppression_reason")).alias("reasons")))
