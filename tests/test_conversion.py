"""The conversion model: its quality on later outcomes, and that it knows nothing of them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from outreach.functions.dates import UTC
from outreach.jobs import scores as jobs
from outreach.jobs.common import tables
from outreach.operators.conversion import conversion_scores, renter_features
from outreach.schemas import RENTER_ACTIVITY, RENTER_PROFILES
from tests.conftest import data_root

AS_OF = jobs.SCORING_INSTANT


def test_scores_rank_and_match_later_conversions(spark):
    root = os.path.join(data_root(), "sf0.1")
    scores = jobs.conversion_scoring(spark, root)
    profiles, activity = tables(spark, root, "renter_profiles", "renter_activity")
    later = (activity.where("event_type = 'application_start'")
             .where(F.col("event_timestamp").between(AS_OF + dt.timedelta(microseconds=1), AS_OF + dt.timedelta(days=14)))
             .select("renter_id", F.lit(1).alias("hit")).distinct())
    rows = scores.join(later, "renter_id", "left").fillna(0, ["hit"]).toPandas()
    assert len(rows) == profiles.where("renter_id is not null").select("renter_id").distinct().count() == rows.renter_id.nunique()
    p, hit = rows.predicted_conversion_probability, rows.hit
    assert p.between(0, 1).all() and rows.model_version.nunique() == 1
    wins = hit.sum()
    area = (p.rank()[hit == 1].sum() - wins * (wins + 1) / 2) / (wins * (len(rows) - wins))
    assert wins >= 1_000 and area >= 0.58
    assert abs(p.mean() / hit.mean() - 1) < 0.2


def test_rows_from_after_the_run_change_nothing(spark, small_dir):
    profiles, activity = tables(spark, small_dir, "renter_profiles", "renter_activity")
    known = activity.where((F.col("event_timestamp") <= AS_OF) & (F.col("received_at") <= AS_OF))
    # A flood of late and future applications, made up for this test.
    future = profiles.select("renter_id", F.lit("application_start").alias("event_type"),
                             F.explode(F.array(F.lit(AS_OF - dt.timedelta(days=3)), F.lit(AS_OF + dt.timedelta(days=3)))).alias("event_timestamp"),
                             *[F.lit(None).cast("string").alias(c) for c in ("property_id", "channel", "utm_source")],
                             F.lit(AS_OF + dt.timedelta(seconds=1)).alias("received_at"))
    with_later = activity.unionByName(future)
    changed = profiles.withColumn("last_login", F.lit(AS_OF)).withColumn("subscription_status", F.lit("active"))
    a = {r[0]: r[1] for r in conversion_scores(profiles, known, AS_OF).collect()}
    b = {r[0]: r[1] for r in conversion_scores(changed, with_later, AS_OF).collect()}
    assert a.keys() == b.keys() and all(abs(a[r] - b[r]) < 1e-6 for r in a) and len(set(a.values())) > 10


def test_an_event_counts_once_it_has_been_received(spark):
    cutoff = dt.datetime(2026, 1, 4, 5, tzinfo=UTC)
    hour = dt.timedelta(hours=1)

    def event(renter, kind, at, received):
        return renter, kind, at, None, None, None, received

    rows = [event("late", "search", cutoff - hour, cutoff + hour), event("late", "application_start", cutoff + hour, cutoff + hour),
            event("seen", "search", cutoff - hour, cutoff), event("seen", "application_start", cutoff + dt.timedelta(days=14, hours=1), AS_OF)]
    got = {r.renter_id: r for r in renter_features(spark.createDataFrame(rows, RENTER_ACTIVITY), [cutoff], AS_OF).collect()}
    assert (got["late"].search_count, got["late"].converted) == (0.0, 1.0)
    assert got["seen"].search_count > 0 and got["seen"].converted == 0.0


def test_no_past_conversions_and_no_renters(spark):
    none = spark.createDataFrame([], RENTER_ACTIVITY)
    one = spark.createDataFrame([("r1",), ("r1",), (None,)], "renter_id string")
    assert [(r[0], r[1]) for r in conversion_scores(one, none, AS_OF).collect()] == [("r1", 0.0)]
    assert conversion_scores(spark.createDataFrame([], RENTER_PROFILES), none, AS_OF).count() == 0


def test_a_rerun_replaces_the_days_table(spark, small_dir, tmp_path):
    first = jobs.conversion_scoring(spark, small_dir, target=str(tmp_path)).count()
    assert jobs.conversion_scoring(spark, small_dir, target=str(tmp_path)).count() == first
