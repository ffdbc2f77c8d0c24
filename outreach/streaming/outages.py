"""Outages of the provider, watched on its attempt log as it arrives.

Spark's state store keeps one row per batch, whatever the order of its tries. After each
micro-batch, the campaigns in it are looked at again, and every outage that has no alert
yet gets one. Alerts are kept in a table, so none is raised twice, also after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from outreach.functions.status import is_success
from outreach.operators.attempts import BATCH, BREAKER_THRESHOLD, outages
from outreach.schemas import SEND_ATTEMPTS
from outreach.streaming.changelog import Changelog
from outreach.streaming.feeds import read_feed, start_changelog

STATES = "campaign_id string, batch_id bigint, sent boolean, at timestamp, over boolean, renter_ids array<string>"
ALERTS = "campaign_id string, batch_id bigint, alert_at timestamp"


def batch_states(attempts: DataFrame) -> DataFrame:
    """Each batch so far: sent or not, its latest try, whether its retries are over, and its recipients."""
    return attempts.groupBy(*BATCH).agg(
        F.max(is_success("status_code")).alias("sent"), F.max("attempted_at").alias("at"),
        F.max(F.col("delay_seconds").isNull()).alias("over"),
        F.array_distinct(F.flatten(F.collect_set("renter_ids"))).alias("renter_ids"))


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts raised so far, in the order of no guarantee; empty but typed if there are none."""
    try:
        return spark.read.schema(ALERTS).parquet(f"{out_dir}/alerts")
    except AnalysisException:
        return spark.createDataFrame([], ALERTS)


def run_outage_alerts(spark: SparkSession, attempts_path: str, out_dir: str, *, threshold: int = BREAKER_THRESHOLD,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every attempt that has arrived, raise alerts on the way, and return all outages.

    While the log is running, a failed batch counts once its retries are over. The
    returned outages take the log as complete: a batch that was never sent has failed.
    """
    def raise_alerts(epoch: int) -> None:
        changed = log.changes(spark).where(F.col("epoch") == epoch).select("campaign_id").distinct()
        settled = log.current(spark).where("sent or over").join(changed, "campaign_id", "left_semi")
        # One row per outage: what is still without an alert is few, and is written as one file.
        (outages(settled, threshold).select(*BATCH, "alert_at").join(read_alerts(spark, out_dir), list(BATCH), "left_anti")
         .coalesce(1).write.mode("append").parquet(f"{out_dir}/alerts"))

    log = Changelog(f"{out_dir}/changelog", BATCH, STATES)
    stream = read_feed(spark, attempts_path, SEND_ATTEMPTS, max_files_per_trigger)
    start_changelog(batch_states(stream), log, f"{out_dir}/checkpoint", then=raise_alerts).awaitTermination()
    return outages(log.current(spark), threshold)
