"""Run-history jobs: baselines, metrics, alerts, validation, identifiers, messages and audits.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
after the tables; tests compare the job with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.jobs.audience import REACTIVATION_AUDIENCE_SQL, audience
from outreach.jobs.common import AS_OF, CAMPAIGN_TYPE, RUN_DATE, tables
from outreach.operators import history as hist
from outreach.session import scratch_dir

ROLLING_BASELINE_SQL = """
SELECT r.campaign_type, r.run_date, r.audience_size,
       (SELECT avg(h.audience_size) FROM campaign_runs h
        WHERE h.campaign_type = r.campaign_type
          AND h.run_date BETWEEN r.run_date - 7 AND r.run_date - 1) AS baseline
FROM campaign_runs r
"""

RUN_METRICS_SQL = """
SELECT run_date, campaign_type, metric, value FROM (
  SELECT run_date, campaign_type, CAST(audience_size AS DOUBLE) AS audience_size,
         CAST(total_sent AS DOUBLE) AS total_sent, CAST(total_failed AS DOUBLE) AS total_failed,
         CAST(total_skipped AS DOUBLE) AS total_skipped, elapsed_seconds FROM campaign_runs)
UNPIVOT (value FOR metric IN (audience_size, total_sent, total_failed, total_skipped, elapsed_seconds))
"""

ALERT_AUDIENCE_ANOMALY_SQL = f"""
SELECT *, CASE WHEN audience_size < 0.10 * baseline THEN 'low' ELSE 'high' END AS alert
FROM ({ROLLING_BASELINE_SQL})
WHERE baseline IS NOT NULL AND (audience_size < 0.10 * baseline OR audience_size > 2.00 * baseline)
"""

ALERT_FAILURE_RATE_SQL = """
SELECT campaign_type, run_date, total_failed / (total_sent + total_failed) AS failure_rate
FROM campaign_runs
WHERE total_sent + total_failed > 0 AND total_failed / (total_sent + total_failed) > 0.05
"""

ALERT_ZERO_SENDS_SQL = """
SELECT campaign_type, run_date, total_failed FROM campaign_runs
WHERE total_sent = 0 AND total_skipped = 0
"""

ALERT_SLA_MISS_SQL = """
SELECT campaign_type, run_date, elapsed_seconds FROM campaign_runs WHERE elapsed_seconds > 10800
"""

RUN_ALERTS_SQL = f"""
SELECT campaign_type, run_date, 'audience_' || alert AS alert FROM ({ALERT_AUDIENCE_ANOMALY_SQL})
UNION ALL SELECT campaign_type, run_date, 'failure_rate' FROM ({ALERT_FAILURE_RATE_SQL})
UNION ALL SELECT campaign_type, run_date, 'zero_sends' FROM ({ALERT_ZERO_SENDS_SQL})
UNION ALL SELECT campaign_type, run_date, 'sla_miss' FROM ({ALERT_SLA_MISS_SQL})
"""

TRAILING_AVERAGE_SQL = """
SELECT campaign_type,
       count(*) FILTER (WHERE run_date BETWEEN DATE '2026-01-25' AND DATE '2026-02-01') AS runs_counted,
       avg(audience_size) FILTER (WHERE run_date BETWEEN DATE '2026-01-25' AND DATE '2026-02-01')
         AS avg_size
FROM campaign_runs GROUP BY campaign_type
"""

VALIDATE_AUDIENCE_SQL = f"""
WITH n AS (SELECT count(*) AS row_count FROM ({REACTIVATION_AUDIENCE_SQL})),
a AS (SELECT avg(audience_size) AS avg_size FROM campaign_runs
      WHERE campaign_type = 'sms_reactivation'
        AND run_date BETWEEN DATE '2026-01-25' AND DATE '2026-02-01')
SELECT CAST(row_count AS BIGINT) AS row_count, avg_size,
       CASE WHEN row_count = 0 THEN 'empty'
            WHEN avg_size IS NOT NULL AND avg_size <> 0 AND row_count > 2 * avg_size THEN 'spike'
            ELSE 'ok' END AS verdict
FROM n, a
"""

RUN_IDENTIFIERS_SQL = """
SELECT DISTINCT run_date, 'sms_reactivation_audience_' || strftime(run_date, '%Y%m%d') AS snapshot_name,
       'sms_reactivation_' || strftime(run_date, '%Y%m%d') AS campaign_id
FROM campaign_runs
"""

RUN_HISTORY_APPEND_SQL = """
SELECT * FROM campaign_runs
UNION ALL
SELECT DATE '2026-02-01', 'sms_reactivation', 16000, 15000, 120, 880, 5400.25
"""

RUN_MESSAGES_SQL = """
SELECT run_date,
       ':envelope: *SMS Reactivation* — ' || strftime(run_date, '%Y-%m-%d') || chr(10)
       || 'Sent: ' || total_sent || ' | Failed: ' || total_failed
       || ' | Skipped (deduped): ' || total_skipped || chr(10)
       || 'Elapsed: ' || format('{:.1f}', round_even(elapsed_seconds, 1)) || 's' AS message
FROM campaign_runs WHERE campaign_type = 'sms_reactivation'
"""

RUN_HISTORY_AUDIT_SQL = """
WITH spans AS (SELECT campaign_type, min(run_date) AS lo, max(run_date) AS hi
               FROM campaign_runs GROUP BY campaign_type),
days AS (SELECT campaign_type, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS run_date
         FROM spans),
counts AS (SELECT campaign_type, run_date, count(*) AS n FROM campaign_runs GROUP BY ALL)
SELECT d.campaign_type, d.run_date,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 'missing' ELSE 'repeated' END AS issue,
       CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM days d LEFT JOIN counts c USING (campaign_type, run_date)
WHERE coalesce(c.n, 0) <> 1
"""

APPENDED_RUN = dict(run_date=RUN_DATE, campaign_type=CAMPAIGN_TYPE, total_sent=15000,
                    total_failed=120, total_skipped=880, elapsed_seconds=5400.25)


def rolling_baseline(spark: SparkSession, root: str) -> DataFrame:
    (runs,) = tables(spark, root, "campaign_runs")
    return hist.rolling_baseline(runs)


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    (runs,) = tables(spark, root, "campaign_runs")
    return hist.run_metrics(runs)


def alert_audience_anomaly(spark: SparkSession, root: str) -> DataFrame:
    (runs,) = tables(spark, root, "campaign_runs")
    return hist.audience_anomalies(hist.rolling_baseline(runs))


def alert_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    (runs,) = tables(spark, root, "campaign_runs")
    return hist.failure_rate_alerts(runs)


def alert_zero_sends(spark: SparkSession, root: str) -> DataFrame:
    (runs,) = tables(spark, root, "campaign_runs")
    return hist.zero_send_alerts(runs)


def alert_sla_miss(spark: SparkSession, root: str) -> DataFrame:
    (runs,) = tables(spark, root, "campaign_runs")
    return hist.sla_alerts(runs)


def run_alerts(spark: SparkSession, root: str) -> DataFrame:
    (runs,) = tables(spark, root, "campaign_runs")
    return hist.run_alerts(runs)


def trailing_average(spark: SparkSession, root: str, *, run_date: dt.date = RUN_DATE) -> DataFrame:
    (runs,) = tables(spark, root, "campaign_runs")
    return hist.trailing_average(runs, run_date)


def validate_audience(spark: SparkSession, root: str, *, run_date: dt.date = RUN_DATE,
                      as_of: dt.datetime = AS_OF) -> DataFrame:
    (runs,) = tables(spark, root, "campaign_runs")
    count = audience(spark, root, as_of=as_of).agg(F.count(F.lit(1)).alias("row_count"))
    return hist.validate(count, runs, run_date)


def run_identifiers(spark: SparkSession, root: str) -> DataFrame:
    (runs,) = tables(spark, root, "campaign_runs")
    return hist.run_identifiers(runs)


def run_history_append(spark: SparkSession, root: str) -> DataFrame:
    """Append one run's row to a copy of the history and read it back."""
    (runs,) = tables(spark, root, "campaign_runs")
    folder = f"{scratch_dir(spark, 'history')}/runs"
    hist.append_history(runs, folder)
    hist.append_history(hist.history_row(spark, **APPENDED_RUN), folder)
    return spark.read.schema(runs.schema).parquet(folder)


def run_messages(spark: SparkSession, root: str) -> DataFrame:
    (runs,) = tables(spark, root, "campaign_runs")
    return hist.run_messages(runs)


def run_history_audit(spark: SparkSession, root: str) -> DataFrame:
    (runs,) = tables(spark, root, "campaign_runs")
    return hist.history_gaps(runs)
