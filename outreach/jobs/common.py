"""Shared defaults of the ready-made jobs.

Every job takes ``(spark, root)``, where ``root`` is a folder holding one parquet
location per table, and returns a DataFrame. The defaults describe the run of
2026-02-01 at 05:00 UTC; each job accepts its own values as keyword arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from outreach.functions.dates import UTC
from outreach.functions.keys import campaign_id_for, snapshot_name_for
from outreach.session import use_utc
from outreach.sources.tables import load_table

RUN_DATE = dt.date(2026, 2, 1)
AS_OF = dt.datetime(2026, 2, 1, 5, 0, tzinfo=UTC)
CAMPAIGN_TYPE = "sms_reactivation"


CAMPAIGN_ID = campaign_id_for(RUN_DATE, CAMPAIGN_TYPE)
SNAPSHOT_NAME = snapshot_name_for(RUN_DATE, CAMPAIGN_TYPE)


def tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Load the named tables with their declared schemas (and pin the session to UTC)."""
    use_utc(spark)
    return [load_table(spark, root, n) for n in names]
