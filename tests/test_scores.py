"""Scoring jobs against their SQL statements, plus fallback, freshness and quarantine on built rows."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from outreach.jobs import scores as jobs
from outreach.operators import scores as sc
from outreach.schemas import MODEL_CONFIG, RENTER_SEND_SCORES
from outreach.sources.tables import SchemaMismatch
from tests.conftest import assert_matches_sql, spark_rows

NAMES = ["scores_for_day", "score_freshness", "scored_audience", "segment_audience",
         "stale_score_fallback", "score_coverage", "score_ingest_check", "segment_funnel", "score_drift"]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf_dir, odd_dir, name):
    job, sql = getattr(jobs, name), getattr(jobs, f"{name.upper()}_SQL")
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def _ts(day, hour=2):
    return dt.datetime(day.year, day.month, day.day, hour)


def _scores(spark, rows):
    return spark.createDataFrame(rows, RENTER_SEND_SCORES)


def _audience(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "renter_id string")


D = dt.date(2026, 2, 1)
E = dt.date(2026, 1, 28)


def test_fallback_takes_whole_latest_day(spark):
    # r1 scored only on the latest earlier day; r2 scored only two days earlier
    scores = _scores(spark, [("r1", 0.9, "v1", _ts(E)), ("r2", 0.9, "v1", _ts(E - dt.timedelta(days=2)))])
    out = sc.narrow_with_fallback(_audience(spark, ["r1", "r2", "r3"]), scores, D)
    assert spark_rows(out) == [("r1", dt.datetime(2026, 1, 28), True)]


def test_fallback_off_uses_run_date_only(spark):
    scores = _scores(spark, [("r1", 0.9, "v1", _ts(E))])
    out = sc.narrow_with_fallback(_audience(spark, ["r1"]), scores, D, fallback=False)
    assert out.count() == 0


def test_twice_scored_renter_kept_once_and_null_fails(spark):
    scores = _scores(spark, [("r1", 0.5, "v1", _ts(D)), ("r1", 0.7, "v2", _ts(D, 6)),
                             ("r2", None, "v1", _ts(D)), ("r3", 0.3, "v1", _ts(D))])
    out = sc.narrow_by_scores(_audience(spark, ["r1", "r2", "r3"]), scores, D)
    assert sorted(r.renter_id for r in out.collect()) == ["r1", "r3"]


def test_freshness_stops_run_when_a_table_is_stale(spark):
    config = spark.createDataFrame([("churned", "a", "s", 0.3), ("never_subscribed", "b", "s", 0.6)],
                                   MODEL_CONFIG)
    fresh = _scores(spark, [("r1", 0.5, "v1", _ts(D))])
    stale = _scores(spark, [("r1", 0.5, "v1", _ts(E))])
    report = sc.score_freshness(config, {"a": fresh, "b": stale}, D)
    assert {r.model_table: r.fresh for r in report.collect()} == {"a": True, "b": False}
    with pytest.raises(sc.ScoresNotReady):
        sc.require_fresh(report)
    sc.require_fresh(sc.score_freshness(config.where("model_table = 'a'"), {"a": fresh}, D))


def test_quarantine_split_keeps_valid_rows_unchanged(spark):
    rows = [("r1", 0.5, "v1", _ts(D)), ("r2", None, "v1", _ts(D)), ("r3", 1.2, "v1", _ts(E)),
            ("r4", -0.01, "v1", _ts(E)), ("r5", 0.0, "v1", _ts(E)), ("r6", 1.0, "v1", _ts(E))]
    clean, quarantined = sc.write_checked_scores(
        _scores(spark, rows), tempfile.mkdtemp(prefix="outreach-scores-") + "/checked")
    cols = ["renter_id", "predicted_conversion_probability", "model_version", "scored_at"]
    clean, quarantined = clean.select(*cols), quarantined.select(*cols)
    assert sorted(r.renter_id for r in clean.collect()) == ["r1", "r5", "r6"]
    assert sorted(r.renter_id for r in quarantined.collect()) == ["r2", "r3", "r4"]
    assert sorted(spark_rows(clean)) == sorted(spark_rows(_scores(spark, [rows[0], rows[4], rows[5]])))


def test_quarantine_may_be_empty(spark):
    clean, quarantined = sc.write_checked_scores(
        _scores(spark, [("r1", 0.5, "v1", _ts(D))]), tempfile.mkdtemp(prefix="outreach-scores-") + "/checked")
    assert (clean.count(), quarantined.count()) == (1, 0)


def test_segments_may_share_an_undeclared_table(spark, tmp_path):
    # A score table with two models' columns, made up for this test.
    rows = [("r1", 0.2, 0.9, "v1", _ts(D)), ("r2", 0.8, 0.1, "v1", _ts(D))]
    columns = "renter_id string, visit double, apply double, model_version string, scored_at timestamp"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/joint_scores.parquet")
    spark.createDataFrame([("churned", "joint_scores", "visit", 0.5), ("active", "joint_scores", "apply", 0.5)],
                          MODEL_CONFIG).write.parquet(f"{tmp_path}/model_config.parquet")
    config = jobs.model_config_rows(spark, str(tmp_path))
    passing = sc.segment_scores(config, jobs.configured_score_tables(spark, str(tmp_path), config), D)
    assert sorted(map(tuple, passing.collect())) == [("active", "r1"), ("churned", "r2")]
    with pytest.raises(SchemaMismatch):
        jobs.load_score_table(spark, str(tmp_path), "joint_scores", ["model_version"])
