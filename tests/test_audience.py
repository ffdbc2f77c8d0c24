"""The audience jobs against their SQL statements, plus rule edge cases on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from outreach.jobs import audience as jobs
from outreach.operators import audience as aud
from outreach.schemas import RENTER_PROFILES
from tests.conftest import assert_matches_sql, spark_rows

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 2, 1, 5, tzinfo=UTC)

CASES = [
    (jobs.audience, jobs.REACTIVATION_AUDIENCE_SQL),
    (jobs.search_nudge_audience, jobs.SEARCH_NUDGE_AUDIENCE_SQL),
    (jobs.scan_sources, jobs.SOURCE_HEALTH_SQL),
    (jobs.recent_events, jobs.RECENT_SEARCHES_SQL),
    (jobs.event_counts, jobs.SEARCH_COUNTS_SQL),
    (jobs.frequent_searchers, jobs.FREQUENT_SEARCHERS_SQL),
    (jobs.profiles_with_intent, jobs.PROFILES_WITH_INTENT_SQL),
    (jobs.filter_inactive, jobs.INACTIVE_PROFILES_SQL),
    (jobs.filter_status, jobs.CHURNED_PROFILES_SQL),
    (jobs.filter_contactable, jobs.CONTACTABLE_PROFILES_SQL),
    (jobs.filter_consent, jobs.CONSENTING_PROFILES_SQL),
    (jobs.filter_dnd, jobs.OUTSIDE_DND_PROFILES_SQL),
    (jobs.exclude_suppressed, jobs.UNSUPPRESSED_PROFILES_SQL),
    (jobs.login_recency, jobs.LOGIN_RECENCY_SQL),
    (jobs.audience_funnel, jobs.AUDIENCE_FUNNEL_SQL),
    (jobs.audience_backfill, jobs.AUDIENCE_BACKFILL_SQL),
    (jobs.audience_day_over_day, jobs.AUDIENCE_DAY_OVER_DAY_SQL),
    (jobs.profile_duplicate_audit, jobs.PROFILE_DUPLICATES_SQL),
    (jobs.audience_size, jobs.AUDIENCE_SIZE_SQL),
    (jobs.suppression_growth, jobs.SUPPRESSION_GROWTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, odd_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_approx_searchers_within_five_percent(spark, sf_dir):
    got = {r["channel"]: r["approx_renters"] for r in jobs.approx_searcher_count(spark, sf_dir).collect()}
    exact = {r["channel"]: r["n"] for r in jobs.recent_events(spark, sf_dir)
             .where(F.col("renter_id").isNotNull())
             .groupBy("channel").agg(F.countDistinct("renter_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for channel, n in exact.items():
        assert abs(got[channel] - n) <= 0.05 * n


def _profile(rid, last_login, status="churned", phone="+15550000", consent=True, dnd=None):
    return (rid, "a@x", phone, last_login, status, consent, None, dnd, None)


def test_rule_boundaries(spark):
    day30 = AS_OF - dt.timedelta(days=30)
    rows = [
        _profile("exact30", day30),
        _profile("micro_before", day30 - dt.timedelta(microseconds=1)),
        _profile("null_login", None),
        _profile("blank_phone", day30 - dt.timedelta(days=1), phone=" "),
        _profile("empty_phone", day30 - dt.timedelta(days=1), phone=""),
        _profile("null_consent", day30 - dt.timedelta(days=1), consent=None),
        _profile("dnd_at_as_of", day30 - dt.timedelta(days=1), dnd=AS_OF),
        _profile("Churned", day30 - dt.timedelta(days=1), status="Churned"),
    ]
    profiles = spark.createDataFrame(rows, RENTER_PROFILES)
    eligible = profiles.where(aud.inactive_rule(AS_OF) & aud.status_rule() & aud.contactable_rule()
                              & aud.consent_rule() & aud.dnd_rule(AS_OF))
    assert sorted(r[0] for r in spark_rows(eligible.select("renter_id"))) == ["blank_phone", "micro_before"]
