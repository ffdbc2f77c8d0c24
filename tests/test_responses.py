"""What followed a text or a score, against SQL and on built rows at the edges of the time allowed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from outreach.jobs import responses as jobs
from outreach.operators import attribution
from outreach.operators import responses as rs
from outreach.schemas import RENTER_ACTIVITY, RENTER_SEND_SCORES, SEND_ATTEMPTS, SENT_LEDGER, SUPPRESSION_LIST
from tests.conftest import assert_matches_sql, spark_rows

SENT = dt.datetime(2026, 1, 10, 23, 30)
TICK = dt.timedelta(microseconds=1)
WEEK = dt.timedelta(days=7)


@pytest.mark.parametrize("name", ["campaign_results", "score_calibration", "lease_attribution", "text_effect"])
def test_job_matches_sql(spark, sf_dir, odd_dir, name):
    job, sql = getattr(jobs, name), getattr(jobs, f"{name.upper()}_SQL")
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def _event(renter, at, kind="search"):
    return (renter, kind, at, None, "web", None, at)


def test_response_time_excludes_its_start_and_includes_its_end(spark):
    renters = {"at_start": SENT, "just_after": SENT + TICK, "at_end": SENT + WEEK, "too_late": SENT + WEEK + TICK}
    ledger = spark.createDataFrame([("c", r, SENT) for r in renters], SENT_LEDGER)
    activity = spark.createDataFrame([_event(r, at) for r, at in renters.items()] + [_event("just_after", None)], RENTER_ACTIVITY)
    none = spark.createDataFrame([], SUPPRESSION_LIST)
    out = rs.campaign_results(ledger, activity, none, SENT + WEEK).first()
    assert (out.recipients, out.returned, out.applied, out.opted_out, out.complete) == (4, 2, 0, 0, True)
    assert not rs.campaign_results(ledger, activity, none, SENT + WEEK - TICK).first().complete


def test_first_send_counts_and_opt_outs_need_their_reason(spark):
    ledger = spark.createDataFrame([("c", "r1", SENT + WEEK), ("c", "r1", SENT), ("c", "r1", SENT), ("d", "r1", SENT + WEEK),
                                    ("d", "r2", SENT)], SENT_LEDGER)
    activity = spark.createDataFrame([_event("r1", SENT + 2 * WEEK, "lease_signed")], RENTER_ACTIVITY)
    out_at = SENT + dt.timedelta(hours=1)
    suppression = spark.createDataFrame([("r1", "complained", out_at), ("r2", "bounced", out_at), (None, "complained", out_at)],
                                        SUPPRESSION_LIST)
    rows = {r.campaign_id: r for r in rs.campaign_results(ledger, activity, suppression, SENT).collect()}
    assert (rows["c"].recipients, rows["c"].leased, rows["c"].opted_out) == (1, 0, 1)
    assert (rows["d"].recipients, rows["d"].returned, rows["d"].leased, rows["d"].opted_out) == (2, 1, 1, 0)


def test_a_busy_renter_has_one_row_per_day_in_the_join(spark):
    days = [_event("busy", SENT + dt.timedelta(minutes=m)) for m in range(0, 3_000)]
    seen = rs.day_spans(spark.createDataFrame(days, RENTER_ACTIVITY), "event_timestamp", {"any": F.lit(True)}).collect()
    assert len(seen) == 1 and len(seen[0].days) == 4


def test_scores_are_binned_by_their_bounds(spark):
    near = 0.29999999999999993  # times ten this rounds to three
    scores = [("r1", 1.0, "v", SENT), ("r1", 0.3, "v", SENT), ("r1", near, "v", SENT), ("r1", near, "v", SENT),
              ("r1", 0.3, "v", SENT + dt.timedelta(days=2)), ("r2", 1.0001, "v", SENT), ("r2", None, "v", SENT)]
    usable = rs.usable_scores(spark.createDataFrame(scores, RENTER_SEND_SCORES), "predicted_conversion_probability", "s", SENT + WEEK)
    activity = spark.createDataFrame([_event("r1", SENT + dt.timedelta(days=1), "application_start")] * 2, RENTER_ACTIVITY)
    got = {r.bin: (r.scores, r.converted, r.conversion_rate) for r in rs.score_calibration(usable, activity).collect()}
    assert got == {9: (1, 1, 1.0), 3: (2, 1, 0.5), 2: (1, 1, 1.0)}


def test_nothing_sent(spark):
    empty = [spark.createDataFrame([], s) for s in (SENT_LEDGER, RENTER_ACTIVITY, SUPPRESSION_LIST)]
    assert rs.campaign_results(*empty, SENT).count() == 0


def test_lease_goes_to_the_last_touch_before_it(spark):
    month = dt.timedelta(days=30)

    def visit(renter, at, tag):
        return (renter, "search", at, None, "web", tag, at)

    leases = [_event(r, SENT, "lease_signed") for r in ("tie", "late", "old", "edge", "own", "edge")]
    activity = spark.createDataFrame(leases + [
        visit("tie", SENT - TICK, "b"), visit("tie", SENT - TICK, "a"), visit("late", SENT, "a"), visit("late", SENT - WEEK, "b"),
        visit("late", SENT - WEEK, "a"), visit("old", SENT - month - TICK, "a"), visit("edge", SENT - month, "a"), visit("own", SENT - TICK, "sms")],
        RENTER_ACTIVITY)
    ledger = spark.createDataFrame([("c", "tie", SENT - TICK), ("d", "own", SENT - WEEK)], SENT_LEDGER)
    got = {r.renter_id: (r.kind, r.source, r.touched_at) for r in attribution.lease_attribution(activity, ledger).collect()}
    assert got == {"tie": ("text", "c", SENT - TICK), "late": ("visit", "a", SENT - WEEK), "old": (None, None, None),
                   "edge": ("visit", "a", SENT - month), "own": ("text", "d", SENT - WEEK)}


def test_effect_of_a_text_ends_with_the_next_run(spark):
    run = dt.datetime(2026, 1, 10, 5)

    def attempt(batch, ids, code, at=run):
        return ("c", batch, 0, ids, code, None, at, None)

    attempts = spark.createDataFrame([attempt(0, ["a", "b", "a", None], 200), attempt(1, ["x", "y", "z"], 503), attempt(2, ["y"], 500),
                                      ("empty", 0, 0, [], 200, None, run, None)], SEND_ATTEMPTS)
    ledger = spark.createDataFrame([("c", "z", run)], SENT_LEDGER)
    day = dt.timedelta(days=1)
    activity = spark.createDataFrame([_event("a", run + day), _event("b", run), _event("b", run + day + TICK), _event("x", run + TICK),
                                      _event("z", run + TICK)], RENTER_ACTIVITY)
    got = sorted(spark_rows(attribution.text_effect(attempts, ledger, activity, run + day)), key=str)
    assert got == sorted([("c", 2, 1, 2, 1, 0.0, True), ("empty", 0, 0, 0, 0, None, True), (None, 2, 1, 2, 1, 0.0, True)], key=str)
    early = attribution.text_effect(attempts, ledger, activity, run + day - TICK)
    assert {r.campaign_id: r.complete for r in early.collect()} == {"c": False, "empty": True}
