"""Reports over the provider attempt log: outcomes per attempt, batch and recipient,
dead letters, totals, retry candidates, error counts, failure streaks and the breaker.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
after the tables; tests compare the job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outreach.jobs.common import tables
from outreach.operators import attempts as att

_BATCHES_SQL = """
WITH d AS (SELECT DISTINCT * FROM send_attempts),
b AS (
  SELECT campaign_id, batch_id, bool_or(coalesce(status_code < 400, false)) AS ok,
         count(DISTINCT attempt) AS attempts,
         min({'a': attempt, 'n': len(renter_ids)}).n AS first_size,
         max({'a': attempt, 't': attempted_at, 'c': status_code, 'e': error}) AS last_row,
         list_sort(list_distinct(flatten(list(renter_ids)))) AS ids
  FROM d GROUP BY campaign_id, batch_id)
SELECT campaign_id, batch_id, CASE WHEN ok THEN 'sent' ELSE 'failed' END AS status,
       CAST(attempts AS BIGINT) AS attempts, CAST(first_size AS BIGINT) AS recipients,
       CASE WHEN ok THEN NULL
            WHEN last_row.c IS NULL THEN 'exception:' || last_row.e
            WHEN last_row.c IN (429, 500, 502, 503, 504)
              THEN 'status_' || last_row.c || '_exhausted_after_' || last_row.a || '_retries'
            ELSE 'client_error_status_' || last_row.c END AS error,
       ids
FROM b
"""

CLASSIFY_ATTEMPTS_SQL = """
SELECT campaign_id, batch_id, attempt, status_code,
       CASE WHEN status_code IS NULL OR status_code IN (429, 500, 502, 503, 504) THEN 'retry'
            WHEN status_code < 400 THEN 'success' ELSE 'client_error' END AS outcome
FROM (SELECT DISTINCT * FROM send_attempts)
"""

BATCH_OUTCOMES_SQL = f"""
SELECT campaign_id, batch_id, status, attempts, recipients, error FROM ({_BATCHES_SQL})
"""

RECIPIENT_OUTCOMES_SQL = f"""
SELECT DISTINCT campaign_id, batch_id, unnest(ids) AS renter_id, status FROM ({_BATCHES_SQL})
"""

FAILED_BATCHES_SQL = f"""
SELECT campaign_id, batch_id, error, CAST(len(ids) AS BIGINT) AS recipients, ids AS renter_ids
FROM ({_BATCHES_SQL}) WHERE status = 'failed'
"""

CAMPAIGN_SEND_TOTALS_SQL = f"""
SELECT campaign_id, count(*) AS batches,
       CAST(coalesce(sum(len(ids)) FILTER (WHERE status = 'sent'), 0) AS BIGINT) AS total_sent,
       CAST(coalesce(sum(len(ids)) FILTER (WHERE status = 'failed'), 0) AS BIGINT) AS total_failed
FROM ({_BATCHES_SQL}) GROUP BY campaign_id
"""

RETRY_CANDIDATES_SQL = f"""
WITH b AS ({_BATCHES_SQL}),
r AS (SELECT campaign_id, batch_id, status, error, unnest(ids) AS renter_id FROM b)
SELECT campaign_id, renter_id, arg_min(error, batch_id) AS error
FROM r
WHERE status = 'failed'
  AND NOT EXISTS (SELECT 1 FROM r s WHERE s.status = 'sent' AND s.campaign_id = r.campaign_id
                  AND s.renter_id = r.renter_id)
  AND NOT EXISTS (SELECT 1 FROM sent_ledger l WHERE l.campaign_id = r.campaign_id
                  AND l.renter_id = r.renter_id)
GROUP BY campaign_id, renter_id
"""

ERRORS_BY_STATUS_SQL = """
SELECT campaign_id, status_code, count(*) AS errors
FROM (SELECT DISTINCT * FROM send_attempts)
WHERE status_code IS NULL OR status_code >= 400
GROUP BY campaign_id, status_code
"""

FAILURE_STREAKS_SQL = f"""
WITH b AS (SELECT campaign_id, batch_id, status,
                  row_number() OVER (PARTITION BY campaign_id ORDER BY batch_id) AS pos
           FROM ({_BATCHES_SQL})),
s AS (SELECT *, max(CASE WHEN status = 'sent' THEN pos END)
                  OVER (PARTITION BY campaign_id ORDER BY batch_id) AS last_sent FROM b)
SELECT campaign_id, batch_id, status,
       CAST(CASE WHEN status = 'sent' THEN 0 ELSE pos - coalesce(last_sent, 0) END AS BIGINT)
       AS consecutive_failures
FROM s
"""

CIRCUIT_BREAKER_SQL = f"""
WITH s AS ({FAILURE_STREAKS_SQL}),
o AS (SELECT campaign_id, min(batch_id) FILTER (WHERE consecutive_failures >= 3) AS opened_at_batch
      FROM s GROUP BY campaign_id)
SELECT o.campaign_id, o.opened_at_batch,
       CAST(count(*) FILTER (WHERE s.batch_id > o.opened_at_batch) AS BIGINT) AS batches_after
FROM o JOIN s USING (campaign_id) GROUP BY o.campaign_id, o.opened_at_batch
"""


def classify_attempts(spark: SparkSession, root: str) -> DataFrame:
    (attempts,) = tables(spark, root, "send_attempts")
    return att.classify_attempts(attempts)


def batch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    (attempts,) = tables(spark, root, "send_attempts")
    return att.batch_outcomes(attempts)


def recipient_outcomes(spark: SparkSession, root: str) -> DataFrame:
    (attempts,) = tables(spark, root, "send_attempts")
    return att.recipient_outcomes(attempts)


def failed_batches(spark: SparkSession, root: str) -> DataFrame:
    (attempts,) = tables(spark, root, "send_attempts")
    return att.failed_batches(attempts)


def campaign_send_totals(spark: SparkSession, root: str) -> DataFrame:
    (attempts,) = tables(spark, root, "send_attempts")
    return att.campaign_send_totals(attempts)


def retry_candidates(spark: SparkSession, root: str) -> DataFrame:
    attempts, ledger = tables(spark, root, "send_attempts", "sent_ledger")
    return att.retry_candidates(attempts, ledger)


def errors_by_status(spark: SparkSession, root: str) -> DataFrame:
    (attempts,) = tables(spark, root, "send_attempts")
    return att.errors_by_status(attempts)


def failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    (attempts,) = tables(spark, root, "send_attempts")
    return att.batch_streaks(attempts)


def circuit_breaker(spark: SparkSession, root: str, *,
                    threshold: int = att.BREAKER_THRESHOLD) -> DataFrame:
    (attempts,) = tables(spark, root, "send_attempts")
    return att.circuit_breaker(att.batch_streaks(attempts), threshold)
