"""Audiences for past run dates, computed together in one pass over the activity.

Each run date ``d`` counts the intent events in ``[as_of_d - lookback, as_of_d]``.
Rather than joining every event to every date, the boundaries of all windows
cut the time axis into a handful of half-open intervals. Each event gets its
interval index from a plain column expression, events are pre-aggregated per
``(renter_id, interval)`` (partial aggregation before the shuffle), and each
date sums the intervals it covers through a join to a table of at most
``2 * dates`` rows per date. That table's size is fixed by the number of dates
asked for, so broadcasting it is safe.

Profiles and suppressions carry no history, so their current state is used for
every date; only the instants in the rules move with the date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outreach.functions.dates import days_before, run_instant, ts_lit
from outreach.operators.audience import (
    consent_rule, contactable_rule, exclude_suppressed, status_rule)
from outreach.rules import REACTIVATION, AudienceRules
from outreach.schemas import AUDIENCE_COLUMNS

_MICRO = dt.timedelta(microseconds=1)


def _windows(run_dates: Sequence[dt.date], rules: AudienceRules, hour: int):
    out = []
    for d in sorted(set(run_dates)):
        as_of = run_instant(d, hour)
        out.append((d, as_of, days_before(as_of, rules.lookback_days), as_of + _MICRO))
    return out


def counts_by_run_date(spark: SparkSession, activity: DataFrame, run_dates: Sequence[dt.date], *,
                       rules: AudienceRules = REACTIVATION, hour: int = 5) -> DataFrame:
    """``(run_date, renter_id, search_count)`` for every date with at least ``min_events``.

    Windows are ``[as_of_d - lookback, as_of_d]``, inclusive at both ends.
    """
    windows = _windows(run_dates, rules, hour)
    bounds = sorted({w[2] for w in windows} | {w[3] for w in windows})
    # interval index: number of boundaries at or before the event, minus one
    idx = sum((F.when(F.col("event_timestamp") >= ts_lit(b), 1).otherwise(0) for b in bounds),
              F.lit(0)) - 1
    lo, hi = bounds[0], bounds[-1]
    per_interval = (activity
                    .where((F.col("event_type") == rules.event_type)
                           & (F.col("event_timestamp") >= ts_lit(lo))
                           & (F.col("event_timestamp") < ts_lit(hi))
                           & F.col("renter_id").isNotNull())
                    .groupBy("renter_id", idx.alias("interval"))
                    .agg(F.count(F.lit(1)).alias("n")))
    cover_rows = []
    for d, _as_of, start, end in windows:
        for i in range(len(bounds) - 1):
            if bounds[i] >= start and bounds[i + 1] <= end:
                cover_rows.append((d, i))
    cover = spark.createDataFrame(cover_rows, T.StructType([
        T.StructField("run_date", T.DateType()), T.StructField("interval", T.LongType())]))
    return (per_interval.join(F.broadcast(cover), "interval")
            .groupBy("run_date", "renter_id").agg(F.sum("n").cast("bigint").alias("search_count"))
            .where(F.col("search_count") >= rules.min_events))


def audience_backfill(spark: SparkSession, profiles: DataFrame, activity: DataFrame,
                      suppression: DataFrame, run_dates: Sequence[dt.date], *,
                      rules: AudienceRules = REACTIVATION, hour: int = 5) -> DataFrame:
    """One row per ``(run_date, qualifying profile row)``, with the audience columns.

    Events after each date's run instant do not count, and nothing is sent.
    """
    counts = counts_by_run_date(spark, activity, run_dates, rules=rules, hour=hour)
    instants = spark.createDataFrame(
        [(d, run_instant(d, hour)) for d in sorted(set(run_dates))],
        T.StructType([T.StructField("run_date", T.DateType()),
                      T.StructField("_as_of", T.TimestampType())]))
    latest = days_before(run_instant(max(run_dates), hour), rules.inactive_days)
    eligible = profiles.where(status_rule(rules) & contactable_rule() & consent_rule()
                              & (F.col("last_login") < ts_lit(latest)))
    joined = (eligible.join(counts, "renter_id")
              .join(F.broadcast(instants), "run_date"))
    dated = joined.where(
        (F.col("last_login") < F.col("_as_of") - F.make_dt_interval(F.lit(rules.inactive_days)))
        & (F.col("dnd_until").isNull() | (F.col("dnd_until") < F.col("_as_of"))))
    kept = exclude_suppressed(dated, suppression)
    return kept.select(
        "run_date", *[c for c in AUDIENCE_COLUMNS if c not in ("search_count", "days_since_login")],
        F.col("search_count").cast("bigint").alias("search_count"),
        F.datediff(F.col("run_date"), F.to_date("last_login")).cast("bigint").alias("days_since_login"))


def audience_day_over_day(backfill: DataFrame, before: dt.date, after: dt.date) -> DataFrame:
    """``new``, ``kept`` or ``dropped`` for each renter in either day's audience."""
    flags = (backfill.where(F.col("run_date").isin(before, after))
             .groupBy("renter_id")
             .agg(F.max(F.col("run_date") == F.lit(before)).alias("_before"),
                  F.max(F.col("run_date") == F.lit(after)).alias("_after")))
    return flags.select("renter_id", F.when(F.col("_before") & F.col("_after"), "kept")
                        .when(F.col("_after"), "new").otherwise("dropped").alias("change"))
