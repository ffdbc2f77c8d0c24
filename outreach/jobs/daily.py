"""Daily-run jobs that need no provider: the dated snapshot and the audience stage.

Snapshots are written under ``snapshot_root`` (a new folder under the shared
checkpoint root by default). Each ``*_SQL`` constant states the result in
DuckDB SQL over views named after the tables; tests compare the job with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.functions.dates import days_before, ts_lit
from outreach.jobs.audience import REACTIVATION_AUDIENCE_SQL, audience
from outreach.jobs.common import AS_OF, CAMPAIGN_TYPE, RUN_DATE, SNAPSHOT_NAME, tables
from outreach.jobs.history import VALIDATE_AUDIENCE_SQL
from outreach.operators.audience import build_audience
from outreach.plans.daily import audience_stage
from outreach.session import scratch_dir
from outreach.sources import activity_store
from outreach.sources.snapshots import read_snapshot, write_snapshot

AUDIENCE_SNAPSHOT_SQL = COUNTED_AUDIENCE_SQL = REACTIVATION_AUDIENCE_SQL

DAILY_AUDIENCE_STAGE_SQL = f"""
SELECT DATE '2026-02-01' AS run_date, 'sms_reactivation_audience_20260201' AS snapshot_name, v.*
FROM ({VALIDATE_AUDIENCE_SQL}) v
"""


def audience_snapshot(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF,
                      name: str = SNAPSHOT_NAME, snapshot_root: str | None = None) -> DataFrame:
    """Write the audience as the day's snapshot and return every column read back."""
    target = snapshot_root or scratch_dir(spark, "snapshots")
    write_snapshot(audience(spark, root, as_of=as_of), target, name)
    return read_snapshot(spark, target, name)


def counted_audience(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF,
                     store_dir: str | None = None) -> DataFrame:
    """The audience from daily counts, to which the last day's arrivals are added by themselves.

    A daily run reads only what arrived since the run before, late events included, and
    the small counts of the other days.
    """
    profiles, activity, suppression = tables(spark, root, "renter_profiles", "renter_activity", "suppression_list")
    store = store_dir or scratch_dir(spark, "activity-store")
    earlier = F.coalesce(F.col("received_at") < ts_lit(days_before(as_of, 1)), F.lit(False))
    for load, rows in (("earlier", activity.where(earlier)), (f"{as_of:%Y-%m-%d}", activity.where(~earlier))):
        activity_store.ingest_activity(rows, store, load)
        activity_store.count_load(spark, store, load)
    return build_audience(profiles, activity_store.read_counts(spark, store), suppression, as_of=as_of)


def daily_audience_stage(spark: SparkSession, root: str, *, run_date: dt.date = RUN_DATE,
                         as_of: dt.datetime = AS_OF, campaign_type: str = CAMPAIGN_TYPE,
                         snapshot_root: str | None = None) -> DataFrame:
    """Snapshot, count and validate today's audience against the recorded history."""
    profiles, activity, suppression, runs = tables(
        spark, root, "renter_profiles", "renter_activity", "suppression_list", "campaign_runs")
    return audience_stage(spark, profiles, activity, suppression, runs,
                          snapshot_root or scratch_dir(spark, "snapshots"), run_date,
                          campaign_type=campaign_type, as_of=as_of)
