"""Snapshot and audience-stage jobs against SQL; snapshot replacement and a whole daily run."""

from __future__ import annotations

import datetime as dt
import sys
import tempfile

import pytest
from pyspark import cloudpickle

from outreach.jobs import daily as jobs
from outreach.jobs.common import tables
from outreach.operators.audience import build_audience
from outreach.operators.scores import ScoresNotReady
from outreach.plans import daily
from outreach.plans.send import SendSettings
from outreach.schemas import CAMPAIGN_RUNS, MODEL_CONFIG
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("name", ["audience_snapshot", "daily_audience_stage"])
def test_job_matches_sql(spark, sf_dir, odd_dir, name):
    job, sql = getattr(jobs, name), getattr(jobs, f"{name.upper()}_SQL")
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


class AlwaysOk:
    """A made-up provider for the test that accepts every request."""

    def send_batch(self, campaign_id, recipients):
        return type("Answer", (), {"status_code": 202})()


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_daily_run_then_rerun_skips_everyone(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="outreach-daily-")
    profiles, activity, suppression = tables(spark, small_dir, "renter_profiles",
                                             "renter_activity", "suppression_list")
    paths = daily.DailyPaths(f"{folder}/snapshots", f"{folder}/ledger", f"{folder}/history",
                             f"{folder}/runs")
    settings = SendSettings(sleep=lambda s: None)
    first = daily.run_campaign(spark, profiles, activity, suppression, paths, dt.date(2026, 2, 1),
                               AlwaysOk, settings=settings, clock=iter([0.0, 1.25]).__next__)
    n = first["stage"].row_count
    assert n > 0 and first["summary"].total_failed == 0
    assert first["summary"].total_sent + first["summary"].total_skipped == n
    assert first["message"].splitlines()[2] == "Elapsed: 1.2s"
    second = daily.run_campaign(spark, profiles, activity, suppression, paths, dt.date(2026, 2, 1),
                                AlwaysOk, settings=settings)
    assert second["summary"].total_sent == 0 and second["summary"].total_skipped == n
    history = spark.read.schema(CAMPAIGN_RUNS).parquet(paths.history)
    assert [r.audience_size for r in history.collect()] == [n, n]


def test_scores_narrow_the_run_or_stop_it(spark, small_dir):
    profiles, activity, suppression = tables(spark, small_dir, "renter_profiles", "renter_activity", "suppression_list")
    day = dt.date(2026, 2, 1)
    everyone = build_audience(profiles, activity, suppression, as_of=dt.datetime(2026, 2, 1, 5, tzinfo=dt.timezone.utc))
    chosen = sorted(r.renter_id for r in everyone.select("renter_id").distinct().collect())[:3]

    def run(scored_on, fallback, campaign_type="sms_reactivation", history=()):
        folder = tempfile.mkdtemp(prefix="outreach-scored-")
        if history:
            spark.createDataFrame(list(history), CAMPAIGN_RUNS).write.parquet(f"{folder}/history")
        paths = daily.DailyPaths(f"{folder}/snapshots", f"{folder}/ledger", f"{folder}/history", f"{folder}/runs")
        scores = spark.createDataFrame([(r, scored_on, 0.9 if i < 2 else 0.1) for i, r in enumerate(chosen)],
                                       "renter_id string, scored_at timestamp, predicted_conversion_probability double")
        out = daily.run_campaign(spark, profiles, activity, suppression, paths, day, AlwaysOk, campaign_type=campaign_type,
                                 scoring=daily.ScoreRules(scores, fallback=fallback))
        stored = spark.read.option("mergeSchema", True).parquet(paths.history)
        return out, [r.used_stale_scores for r in stored.collect()], folder

    out, stored, _ = run(dt.datetime(2026, 2, 1, 3), False)
    assert (out["summary"].total_sent, out["used_stale_scores"], stored) == (2, False, [False])
    out, stored, _ = run(dt.datetime(2026, 1, 30), True)
    assert (out["summary"].total_sent, out["used_stale_scores"], stored) == (2, True, [True])
    with pytest.raises(ScoresNotReady):
        run(dt.datetime(2026, 1, 30), False)
    earlier = (dt.date(2026, 1, 31), "sms_search_nudge", 1, 1, 0, 0, 1.0)
    assert run(dt.datetime(2026, 2, 1), False, "sms_search_nudge", [earlier])[0]["summary"].total_sent == 2
    with pytest.raises(daily.AudienceRejected):
        run(dt.datetime(2026, 2, 1), False, "sms_search_nudge", [(*earlier[:2], 0, 0, 0, 0, 1.0), earlier, (*earlier[:2], 1, 0, 1, 0, 1.0)])


def test_run_stops_when_any_configured_table_is_stale(spark, small_dir, tmp_path):
    profiles, activity, suppression = tables(spark, small_dir, "renter_profiles", "renter_activity", "suppression_list")
    columns = "renter_id string, scored_at timestamp"
    today = spark.createDataFrame([("r1", dt.datetime(2026, 2, 1, 3))], columns)
    older = spark.createDataFrame([("r1", dt.datetime(2026, 1, 31, 3))], columns)
    config = spark.createDataFrame([("churned", "a", "s", 0.3), ("active", "b", "s", 0.3)], MODEL_CONFIG)

    def run(folder, other):
        paths = daily.DailyPaths(*(f"{tmp_path}/{folder}/{x}" for x in ("snapshots", "ledger", "history", "runs")))
        return daily.run_campaign(spark, profiles, activity, suppression, paths, dt.date(2026, 2, 1), AlwaysOk,
                                  settings=SendSettings(sleep=lambda s: None),
                                  models=daily.ScoreTables(config, {"a": today, "b": other}))

    with pytest.raises(ScoresNotReady, match="b"):
        run("stale", older)
    assert not (tmp_path / "stale").exists()
    assert run("fresh", today)["summary"].total_sent > 0
