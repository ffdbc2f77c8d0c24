"""Ingest and streaming totals against SQL, plus restarts and repeats across batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from outreach.operators.audience import daily_counts, frequent_searchers, intent_events
from outreach.rules import AudienceRules
from outreach.schemas import RENTER_ACTIVITY
from outreach.sources import activity_store
from tests.conftest import spark_rows


def test_ingest_quarantines_and_rerun_replaces(spark, small_dir):
    store = tempfile.mkdtemp(prefix="outreach-store-")
    activity = spark.read.parquet(f"{small_dir}/renter_activity.parquet")
    activity_store.ingest_activity(activity, store)
    activity_store.ingest_activity(activity, store)
    stored = activity_store.read_store(spark, store).count()
    held = activity_store.read_quarantine(spark, store).count()
    assert stored + held == activity.count()
    assert held == activity.where("event_timestamp IS NULL").count()


AS_OF = dt.datetime(2026, 2, 1, 5, tzinfo=dt.timezone.utc)


def _drop(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_loads_add_up_and_repeat_safely(spark):
    store = tempfile.mkdtemp(prefix="outreach-loads-")

    def day(n):
        return spark.createDataFrame([("a", "search", dt.datetime(2026, 1, n), None, "web", None, None),
                                      ("a", "search", None, None, "web", None, None)], RENTER_ACTIVITY)

    for n in (1, 2, 1):
        activity_store.ingest_activity(day(n), store, load=f"2026-01-{n:02d}")
    stored = activity_store.read_store(spark, store)
    assert sorted(str(r.event_date) for r in stored.collect()) == ["2026-01-01", "2026-01-02"]
    assert activity_store.read_quarantine(spark, store).count() == 2
    recent = intent_events(stored, as_of=dt.datetime(2026, 4, 1, 12, tzinfo=dt.timezone.utc))
    assert recent.count() == 1
    assert "PartitionFilters: [isnotnull(event_date" in recent._jdf.queryExecution().toString()


def test_daily_counts_add_up_over_loads(spark):
    store = tempfile.mkdtemp(prefix="outreach-counts-")
    rules = AudienceRules(min_events=1)

    def load(name, *times):
        rows = [("a", "search", t, None, "web", None, None) for t in times]
        activity_store.ingest_activity(spark.createDataFrame(rows, RENTER_ACTIVITY), store, name)
        activity_store.count_load(spark, store, name)

    first = dt.datetime(2025, 11, 3, 5)
    load("1", first, first - dt.timedelta(microseconds=1), dt.datetime(2026, 1, 5), None)
    load("2", dt.datetime(2026, 1, 5), dt.datetime(2026, 3, 1))  # one is late, one lies ahead
    load("2", dt.datetime(2026, 1, 5), dt.datetime(2026, 3, 1))
    counts = activity_store.read_counts(spark, store)
    assert spark_rows(frequent_searchers(counts, as_of=AS_OF, rules=rules)) == [("a", 4)]
    events = activity_store.read_store(spark, store)
    assert spark_rows(frequent_searchers(events, as_of=AS_OF, rules=rules)) == [("a", 4)]
    with pytest.raises(ValueError):
        frequent_searchers(counts, as_of=AS_OF + dt.timedelta(hours=1))


def test_counting_a_load_reads_no_other(spark, monkeypatch):
    store = tempfile.mkdtemp(prefix="outreach-counts-")
    row = [("a", "search", dt.datetime(2026, 1, 5), None, "web", None, None)]
    for name in ("1", "2"):
        activity_store.ingest_activity(spark.createDataFrame(row, RENTER_ACTIVITY), store, name)
    read = []
    monkeypatch.setattr(activity_store, "daily_counts", lambda events: read.extend(events.inputFiles()) or daily_counts(events))
    activity_store.count_load(spark, store, "2")
    assert read and all("/load=2/" in f for f in read)
