"""The run history: one row per recorded run, and what is derived from it.

``campaign_runs`` grows by about one row per campaign type per day, so it stays
small at any data scale; windows over it per campaign type are cheap. Rejected
runs leave no row, and a re-run adds a second row for the same date; both
averages below count every row, so a re-run weighs twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outreach.functions.messages import run_message
from outreach.rules import DEFAULT_VALIDATION, ValidationRules
from outreach.schemas import CAMPAIGN_RUNS

METRICS = ("audience_size", "total_sent", "total_failed", "total_skipped", "elapsed_seconds")
ANOMALY_LOW, ANOMALY_HIGH = 0.10, 2.00
FAILURE_RATE_LIMIT = 0.05
SLA_SECONDS = 10_800
BASELINE_DAYS = 7


def rolling_baseline(runs: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """Each run with the mean audience of its campaign type over the ``days`` days before it."""
    before = (Window.partitionBy("campaign_type").orderBy(F.unix_date("run_date"))
              .rangeBetween(-days, -1))
    return runs.select("campaign_type", "run_date", "audience_size",
                       F.avg("audience_size").over(before).alias("baseline"))


def run_metrics(runs: DataFrame) -> DataFrame:
    """Five rows per run: each metric's name and value as a double."""
    return (runs.select("run_date", "campaign_type",
                        *[F.col(m).cast("double").alias(m) for m in METRICS])
            .unpivot(["run_date", "campaign_type"], list(METRICS), "metric", "value"))


def audience_anomalies(baseline: DataFrame, low: float = ANOMALY_LOW,
                       high: float = ANOMALY_HIGH) -> DataFrame:
    """Runs whose audience is below ``low`` or above ``high`` times their baseline."""
    size, base = F.col("audience_size"), F.col("baseline")
    alert = F.when(size < low * base, F.lit("low")).when(size > high * base, F.lit("high"))
    return (baseline.where(base.isNotNull()).withColumn("alert", alert)
            .where(F.col("alert").isNotNull()))


def failure_rate(runs: DataFrame) -> Column:
    """failed / (sent + failed); NULL when nothing was attempted."""
    return F.try_divide(F.col("total_failed").cast("double"),
                        (F.col("total_sent") + F.col("total_failed")).cast("double"))


def failure_rate_alerts(runs: DataFrame, limit: float = FAILURE_RATE_LIMIT) -> DataFrame:
    return (runs.select("campaign_type", "run_date", failure_rate(runs).alias("failure_rate"))
            .where(F.col("failure_rate") > limit))


def zero_send_alerts(runs: DataFrame) -> DataFrame:
    return (runs.where((F.col("total_sent") == 0) & (F.col("total_skipped") == 0))
            .select("campaign_type", "run_date", "total_failed"))


def sla_alerts(runs: DataFrame, limit_seconds: float = SLA_SECONDS) -> DataFrame:
    return (runs.where(F.col("elapsed_seconds") > limit_seconds)
            .select("campaign_type", "run_date", "elapsed_seconds"))


def run_alerts(runs: DataFrame) -> DataFrame:
    """Every alert over the history, one row per (run row, alert)."""
    anomalies = audience_anomalies(rolling_baseline(runs)).select(
        "campaign_type", "run_date", F.concat(F.lit("audience_"), F.col("alert")).alias("alert"))
    tagged = [anomalies]
    for frame, name in ((failure_rate_alerts(runs), "failure_rate"),
                        (zero_send_alerts(runs), "zero_sends"),
                        (sla_alerts(runs), "sla_miss")):
        tagged.append(frame.select("campaign_type", "run_date", F.lit(name).alias("alert")))
    out = tagged[0]
    for frame in tagged[1:]:
        out = out.unionByName(frame)
    return out


def trailing_window(runs: DataFrame, run_date: dt.date,
                    rules: ValidationRules = DEFAULT_VALIDATION) -> Column:
    """TRUE for rows dated from ``history_days`` before ``run_date`` up to it, inclusive."""
    return F.col("run_date").between(F.date_sub(F.lit(run_date), rules.history_days),
                                     F.lit(run_date))


def trailing_average(runs: DataFrame, run_date: dt.date,
                     rules: ValidationRules = DEFAULT_VALIDATION) -> DataFrame:
    """Per campaign type: runs in the trailing window and their mean audience (per run)."""
    inside = trailing_window(runs, run_date, rules)
    return runs.groupBy("campaign_type").agg(
        F.count_if(inside).cast("bigint").alias("runs_counted"),
        F.avg(F.when(inside, F.col("audience_size"))).alias("avg_size"))


def validate(row_count: DataFrame | int, runs: DataFrame, run_date: dt.date,
             rules: ValidationRules = DEFAULT_VALIDATION) -> DataFrame:
    """One verdict row: ``row_count, avg_size, verdict`` (ok, empty or spike).

    ``row_count`` is the audience size, or a one-row DataFrame holding it in a
    column of that name. An empty audience is checked first; the spike test is
    skipped when there is no average or it is 0. The history is reduced by one
    aggregation with the count as a literal.
    """
    if isinstance(row_count, DataFrame):
        row_count = row_count.select("row_count").first()[0]
    n = F.lit(row_count).cast("bigint")
    a = F.col("avg_size")
    verdict = (F.when(n == 0, F.lit("empty"))
               .when(a.isNotNull() & (a != 0) & (n > rules.spike_factor * a), F.lit("spike"))
               .otherwise(F.lit("ok")))
    avg = (runs.where((F.col("campaign_type") == rules.campaign_type)
                      & trailing_window(runs, run_date, rules))
           .agg(F.avg("audience_size").alias("avg_size")))
    return avg.select(n.alias("row_count"), a, verdict.alias("verdict"))


def run_identifiers(runs: DataFrame, campaign_type: str = "sms_reactivation") -> DataFrame:
    digits = F.date_format("run_date", "yyyyMMdd")
    return (runs.select("run_date").distinct()
            .select("run_date",
                    F.concat(F.lit(f"{campaign_type}_audience_"), digits).alias("snapshot_name"),
                    F.concat(F.lit(f"{campaign_type}_"), digits).alias("campaign_id")))


def history_row(spark, run_date: dt.date, campaign_type: str, total_sent: int, total_failed: int,
                total_skipped: int, elapsed_seconds: float) -> DataFrame:
    """One typed run-history row; the audience size is the sum of the three totals."""
    size = total_sent + total_failed + total_skipped
    return spark.createDataFrame(
        [(run_date, campaign_type, size, total_sent, total_failed, total_skipped,
          float(elapsed_seconds))], CAMPAIGN_RUNS)


def summary_to_history(summary: DataFrame, run_date: dt.date, campaign_type: str) -> DataFrame:
    """Turn a one-row send summary into a typed history row (audience = sent + failed + skipped)."""
    return summary.select(
        F.lit(run_date).cast("date").alias("run_date"),
        F.lit(campaign_type).alias("campaign_type"),
        (F.col("total_sent") + F.col("total_failed") + F.col("total_skipped")).cast("bigint")
        .alias("audience_size"),
        F.col("total_sent").cast("bigint").alias("total_sent"),
        F.col("total_failed").cast("bigint").alias("total_failed"),
        F.col("total_skipped").cast("bigint").alias("total_skipped"),
        F.col("elapsed_seconds").cast("double").alias("elapsed_seconds"))


def append_history(rows: DataFrame, history_path: str, used_stale_scores: bool | None = None) -> None:
    """Append typed rows to the run history; earlier rows are never rewritten.

    Runs with scores store ``used_stale_scores`` in a further column.
    """
    flag = [] if used_stale_scores is None else [F.lit(used_stale_scores).alias("used_stale_scores")]
    rows.select(*[F.col(f.name).cast(f.dataType) for f in CAMPAIGN_RUNS.fields], *flag) \
        .coalesce(1).write.mode("append").parquet(history_path)


def run_messages(runs: DataFrame, campaign_type: str = "sms_reactivation") -> DataFrame:
    return (runs.where(F.col("campaign_type") == campaign_type)
            .select("run_date", run_message("run_date", "total_sent", "total_failed",
                                            "total_skipped", "elapsed_seconds").alias("message")))


def history_gaps(runs: DataFrame) -> DataFrame:
    """Per campaign type, each date between its first and last run with 0 or 2+ rows."""
    counts = runs.groupBy("campaign_type", "run_date").agg(F.count(F.lit(1)).alias("rows"))
    spans = runs.groupBy("campaign_type").agg(F.min("run_date").alias("lo"),
                                              F.max("run_date").alias("hi"))
    days = spans.select("campaign_type",
                        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("run_date"))
    joined = days.join(counts, ["campaign_type", "run_date"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return (joined.select("campaign_type", "run_date",
                          F.when(rows == 0, F.lit("missing")).otherwise(F.lit("repeated")).alias("issue"),
                          rows.alias("rows"))
            .where(F.col("rows") != 1))
