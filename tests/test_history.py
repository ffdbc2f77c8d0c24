"""Run-history jobs against their SQL statements, plus validation and append on built rows."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from pyspark.sql import functions as F

from outreach.functions.messages import one_decimal
from outreach.jobs import history as jobs
from outreach.operators import history as hist
from outreach.schemas import CAMPAIGN_RUNS
from tests.conftest import assert_matches_sql, spark_rows

NAMES = ["rolling_baseline", "run_metrics", "alert_audience_anomaly", "alert_failure_rate",
         "alert_zero_sends", "alert_sla_miss", "run_alerts", "trailing_average", "validate_audience",
         "run_identifiers", "run_history_append", "run_messages", "run_history_audit"]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf_dir, odd_dir, name):
    job, sql = getattr(jobs, name), getattr(jobs, f"{name.upper()}_SQL")
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


D = dt.date(2026, 2, 1)


def _runs(spark, sizes):
    rows = [(D - dt.timedelta(days=k), "sms_reactivation", s, s, 0, 0, 1.0) for k, s in sizes]
    return spark.createDataFrame(rows, CAMPAIGN_RUNS)


@pytest.mark.parametrize("count,sizes,verdict", [
    (0, [(1, 10)], "empty"),
    (21, [(1, 10)], "spike"),
    (20, [(1, 10)], "ok"),            # exactly twice the average passes
    (500, [], "ok"),                  # no history: no spike check
    (500, [(3, 0)], "ok"),            # zero average: no spike check
    (30, [(0, 10), (8, 1000)], "spike"),  # today counts, eight days back does not
])
def test_validation_verdicts(spark, count, sizes, verdict):
    n = spark.createDataFrame([(count,)], "row_count bigint")
    runs = _runs(spark, sizes) if sizes else spark.createDataFrame([], CAMPAIGN_RUNS)
    assert hist.validate(n, runs, D).first().verdict == verdict


def test_message_rounds_half_to_even(spark):
    runs = spark.createDataFrame([(D, "sms_reactivation", 16000, 15000, 120, 880, 1234.25)],
                                 CAMPAIGN_RUNS)
    msg = hist.run_messages(runs).first().message
    assert msg == (":envelope: *SMS Reactivation* — 2026-02-01\n"
                   "Sent: 15000 | Failed: 120 | Skipped (deduped): 880\nElapsed: 1234.2s")


def test_append_history_adds_typed_rows(spark):
    path = tempfile.mkdtemp(prefix="outreach-history-") + "/campaign_runs"
    summary = spark.createDataFrame([(10, 2, 3, 7.5)], "total_sent int, total_failed int, "
                                    "total_skipped int, elapsed_seconds float")
    row = hist.summary_to_history(summary, D, "sms_reactivation")
    hist.append_history(row, path)
    hist.append_history(row, path)
    back = spark.read.parquet(path)
    assert back.schema == CAMPAIGN_RUNS
    assert spark_rows(back) == [(dt.datetime(2026, 2, 1), "sms_reactivation", 15, 10, 2, 3, 7.5)] * 2


def test_message_seconds_round_like_python(spark):
    values = [0.0, 0.05, 0.25, 0.35, 0.95, 9.95, 10.05, 99.99, 1234.25, 1234.35, 5400.25, 86399.949999]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", one_decimal(F.col("v")).alias("t"))
    assert {r.v: r.t for r in rows.collect()} == {v: f"{v:.1f}" for v in values}
