"""Loading raw activity into a store partitioned by UTC event date, with counts to build audiences from.

Rows with an event time go to the store, partitioned by ``event_date``; rows
without one go to a quarantine table, because they can never fall inside a
look-back window and would otherwise vanish silently. Every input row lands in
exactly one of the two, repeats kept (they are separate events).

Each load has a name and is written as a new generation of its own part of the
tables, committed after its write job finishes. Loading under the same name again
replaces what that load wrote; all other loads stay. A crashed load is never committed.

``count_load`` adds a load's events per renter and day. Counts of different loads add
up, so events that arrive late for an old day are simply more counts of that day. An
audience is built from the counts without reading any earlier event again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outreach.functions.dates import utc_date
from outreach.operators.audience import daily_counts
from outreach.schemas import DAILY_COUNTS, RENTER_ACTIVITY
from outreach.sources.snapshots import read_generation, write_generation

STORED = T.StructType(RENTER_ACTIVITY.fields + [T.StructField("event_date", T.DateType(), True)])


def ingest_activity(activity: DataFrame, store_dir: str, load: str = "all") -> None:
    """Write the dated rows and the quarantined rows of the load called ``load``."""
    dated = activity.where(F.col("event_timestamp").isNotNull()) \
        .withColumn("event_date", utc_date("event_timestamp"))
    write_generation(dated, f"{store_dir}/events", ("event_date",), load)
    write_generation(activity.where(F.col("event_timestamp").isNull()), f"{store_dir}/quarantine", load=load)


def count_load(spark: SparkSession, store_dir: str, load: str = "all") -> None:
    """Count the stored events of one load; no other load is read."""
    events = read_generation(spark, f"{store_dir}/events", STORED, load)
    write_generation(daily_counts(events), f"{store_dir}/counts", ("day",), load)


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The committed rows of all loads, with ``event_date`` as a partition column."""
    return read_generation(spark, f"{store_dir}/events", STORED)


def read_quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_generation(spark, f"{store_dir}/quarantine", RENTER_ACTIVITY)


def read_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """The counts of all loads, several rows for a renter's day if it was in several of them."""
    return read_generation(spark, f"{store_dir}/counts", DAILY_COUNTS)


def rows_per_date(store: DataFrame) -> DataFrame:
    """Rows and distinct non-NULL renter ids per event date."""
    return store.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("renter_id").alias("distinct_renters"))
