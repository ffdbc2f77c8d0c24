"""Attempt-log reports against their SQL statements, and block scans against a plain window."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from outreach.jobs import attempt_reports as jobs
from outreach.operators import attempts as att
from outreach.operators.sequence import block_scan
from outreach.schemas import SEND_ATTEMPTS
from tests.conftest import assert_matches_sql, spark_rows

CASES = [
    (jobs.classify_attempts, jobs.CLASSIFY_ATTEMPTS_SQL),
    (jobs.batch_outcomes, jobs.BATCH_OUTCOMES_SQL),
    (jobs.recipient_outcomes, jobs.RECIPIENT_OUTCOMES_SQL),
    (jobs.failed_batches, jobs.FAILED_BATCHES_SQL),
    (jobs.campaign_send_totals, jobs.CAMPAIGN_SEND_TOTALS_SQL),
    (jobs.retry_candidates, jobs.RETRY_CANDIDATES_SQL),
    (jobs.errors_by_status, jobs.ERRORS_BY_STATUS_SQL),
    (jobs.failure_streaks, jobs.FAILURE_STREAKS_SQL),
    (jobs.circuit_breaker, jobs.CIRCUIT_BREAKER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, odd_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_streaks_across_blocks(spark):
    rng = random.Random(7)
    ids = sorted(rng.sample(range(0, 40_000), 600))
    rows = [("c", i, "sent" if rng.random() < 0.2 else "failed") for i in ids]
    rows += [("d", 5, "failed"), ("d", 9000, "failed"), ("d", 9001, "sent"), ("d", 20000, "failed")]
    batches = spark.createDataFrame(rows, "campaign_id string, batch_id bigint, status string")
    got = {(r[0], r[1]): r[3] for r in spark_rows(att.failure_streaks(batches))}
    want, run, last = {}, 0, None
    for c, i, s in rows:
        if c != last:
            run, last = 0, c
        run = 0 if s == "sent" else run + 1
        want[(c, i)] = run
    assert got == want


def test_positions_match_row_number(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("k"), (F.col("id") % 3).alias("g"))
    got = block_scan(df, ["g"], F.floor(F.col("k") / 97), ["k"], F.lit(1), "position")
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert got.select("g", "k", "position").exceptAll(want.select("g", "k", "position")).count() == 0
    assert got.count() == 5000


def test_latest_of_tied_last_attempts_gives_the_error(spark):
    at = dt.datetime(2026, 1, 5, 6)
    rows = [("c", 1, 0, ["r1"], 500, None, at, 1.0), ("c", 1, 5, ["r1"], 503, None, at + dt.timedelta(minutes=1), None),
            ("c", 1, 5, ["r1"], 400, None, at + dt.timedelta(minutes=2), None)]
    out = att.batch_outcomes(spark.createDataFrame(rows, SEND_ATTEMPTS)).first()
    assert (out.error, out.attempts) == ("client_error_status_400", 2)
