"""Delivery planning jobs: batch assignment, the plan of a restarted send, and payloads.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
after the tables; tests compare the job with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from outreach.jobs.audience import REACTIVATION_AUDIENCE_SQL
from outreach.jobs.common import AS_OF, CAMPAIGN_ID
from outreach.jobs.ledger import pending_recipients
from outreach.operators import delivery as dl
from outreach.session import scratch_dir

# Pending renters of today's campaign; the kept row of a renter with several
# audience rows is its smallest by the remaining columns, NULL first.
PENDING_SQL = f"""
WITH a AS ({REACTIVATION_AUDIENCE_SQL}),
p AS (SELECT * FROM a WHERE NOT EXISTS (
        SELECT 1 FROM sent_ledger l
        WHERE l.campaign_id = 'sms_reactivation_20260201' AND l.renter_id = a.renter_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY renter_id
                                   ORDER BY email NULLS FIRST, phone NULLS FIRST, last_login NULLS FIRST,
                                            search_count NULLS FIRST, days_since_login NULLS FIRST) AS k
      FROM p)
SELECT renter_id, email, phone, last_login, search_count, days_since_login FROM r WHERE k = 1
"""

ASSIGN_BATCHES_SQL = f"""
SELECT renter_id, CAST((row_number() OVER (ORDER BY renter_id) - 1) // 100 AS BIGINT) AS batch_id,
       CAST((row_number() OVER (ORDER BY renter_id) - 1) % 100 AS INTEGER) AS position
FROM ({PENDING_SQL})
"""

RESUME_PLAN_SQL = f"""
SELECT batch_id, CAST(count(*) AS BIGINT) AS recipients, min(renter_id) AS first_renter_id,
       max(renter_id) AS last_renter_id
FROM ({ASSIGN_BATCHES_SQL}) GROUP BY batch_id
"""

BATCH_PAYLOADS_SQL = f"""
WITH b AS ({ASSIGN_BATCHES_SQL}), p AS ({PENDING_SQL})
SELECT 'sms_reactivation_20260201' AS campaign_id, b.batch_id,
       list({{'renter_id': p.renter_id, 'email': p.email, 'phone': p.phone, 'last_login': p.last_login,
              'search_count': p.search_count, 'days_since_login': p.days_since_login}}
            ORDER BY b.position) AS recipients
FROM b JOIN p USING (renter_id) GROUP BY b.batch_id
"""


def assign_batches(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF,
                   campaign_id: str = CAMPAIGN_ID, batch_size: int = dl.BATCH_SIZE) -> DataFrame:
    pending = pending_recipients(spark, root, as_of=as_of, campaign_id=campaign_id)
    return dl.assign_batches(pending, batch_size).select("renter_id", "batch_id", "position")


def resume_plan(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF,
                campaign_id: str = CAMPAIGN_ID, batch_size: int = dl.BATCH_SIZE,
                plan_dir: str | None = None) -> DataFrame:
    """Plan a restart: read the ledger again, assign the remainder and save it first.

    The assignment is written to ``plan_dir`` (a new folder under the shared
    checkpoint root by default) and the plan is read back from it.
    """
    pending = pending_recipients(spark, root, as_of=as_of, campaign_id=campaign_id)
    target = plan_dir or scratch_dir(spark, "resume-plan")
    dl.assign_batches(pending, batch_size).write.mode("errorifexists").parquet(target)
    return dl.batch_plan(spark.read.parquet(target))


def batch_payloads(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF,
                   campaign_id: str = CAMPAIGN_ID, batch_size: int = dl.BATCH_SIZE) -> DataFrame:
    pending = pending_recipients(spark, root, as_of=as_of, campaign_id=campaign_id)
    return dl.batch_payloads(dl.assign_batches(pending, batch_size), campaign_id)
