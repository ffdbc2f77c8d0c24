"""Ledger jobs: keys, the already-sent split, imports and exports, and ledger audits.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
after the tables; tests compare the job with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.jobs.audience import REACTIVATION_AUDIENCE_SQL, audience
from outreach.jobs.common import AS_OF, CAMPAIGN_ID, CAMPAIGN_TYPE, RUN_DATE, tables
from outreach.operators import ledger as led
from outreach.session import scratch_dir
from outreach.sources import ledger_store
from outreach.sources import sent_logs as logs

LEDGER_KEYS_SQL = """
SELECT DISTINCT campaign_id, renter_id, campaign_id || ':' || renter_id AS dedup_key FROM sent_ledger
"""

SPLIT_ALREADY_SENT_SQL = f"""
SELECT a.*, EXISTS (SELECT 1 FROM sent_ledger l
                    WHERE l.campaign_id = 'sms_reactivation_20260201' AND l.renter_id = a.renter_id)
       AS already_sent
FROM ({REACTIVATION_AUDIENCE_SQL}) a
"""

LEDGER_AFTER_SEND_SQL = """
SELECT campaign_id, renter_id FROM sent_ledger
UNION
SELECT campaign_id, unnest(renter_ids) AS renter_id FROM send_attempts WHERE status_code < 400
"""

LEDGER_COMPACTION_SQL = """
SELECT campaign_id, renter_id, min(sent_at) AS first_sent_at, count(*) AS records
FROM sent_ledger GROUP BY campaign_id, renter_id
"""

DOUBLE_SEND_AUDIT_SQL = """
SELECT campaign_id, renter_id, count(*) AS sends, min(sent_at) AS first_sent_at,
       max(sent_at) AS last_sent_at
FROM sent_ledger GROUP BY campaign_id, renter_id HAVING count(*) >= 2
"""

REPEAT_RECIPIENTS_SQL = """
WITH dated AS (
  SELECT renter_id, try_strptime(substr(campaign_id, 18), '%Y%m%d')::DATE AS day
  FROM sent_ledger WHERE regexp_full_match(campaign_id, 'sms_reactivation_[0-9]{8}'))
SELECT renter_id, count(DISTINCT day) AS days, min(day) AS first_day, max(day) AS last_day
FROM dated WHERE day BETWEEN DATE '2026-01-26' AND DATE '2026-02-01'
GROUP BY renter_id HAVING count(DISTINCT day) >= 2
"""

COMPLIANCE_AUDIT_SQL = """
WITH sends AS (SELECT DISTINCT campaign_id, renter_id, sent_at FROM sent_ledger)
SELECT s.campaign_id, s.renter_id, s.sent_at, min(x.suppressed_at) AS first_suppressed_at,
       list_sort(coalesce(list(DISTINCT x.suppression_reason)
                          FILTER (WHERE x.suppression_reason IS NOT NULL), [])) AS reasons
FROM sends s JOIN suppression_list x ON x.renter_id = s.renter_id AND x.suppressed_at <= s.sent_at
GROUP BY s.campaign_id, s.renter_id, s.sent_at
"""

LEDGER_EXPORT_KEY_COUNTS_SQL = """
SELECT campaign_id, count(DISTINCT renter_id) AS key_count FROM sent_ledger GROUP BY campaign_id
"""


def ledger_keys(spark: SparkSession, root: str) -> DataFrame:
    (ledger,) = tables(spark, root, "sent_ledger")
    return led.ledger_keys(ledger)


def split_already_sent(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF,
                       campaign_id: str = CAMPAIGN_ID) -> DataFrame:
    (ledger,) = tables(spark, root, "sent_ledger")
    return led.split_already_sent(audience(spark, root, as_of=as_of), ledger, campaign_id)


def pending_recipients(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF,
                       campaign_id: str = CAMPAIGN_ID) -> DataFrame:
    return led.pending_recipients(split_already_sent(spark, root, as_of=as_of,
                                                     campaign_id=campaign_id))


def ledger_copy(spark: SparkSession, root: str) -> str:
    """A new ledger that holds the given one row by row, so that jobs never change their input."""
    (ledger,) = tables(spark, root, "sent_ledger")
    folder = scratch_dir(spark, "ledger")
    ledger_store.start_ledger(spark, folder, ledger)
    return folder


def ledger_after_send(spark: SparkSession, root: str) -> DataFrame:
    """Append the recipients of answered requests to a copy of the ledger; its distinct keys."""
    (attempts,) = tables(spark, root, "send_attempts")
    copy = ledger_copy(spark, root)
    sent = led.successful_recipients(attempts).withColumn("sent_at", F.lit(None).cast("timestamp"))
    ledger_store.append_sent(spark, copy, sent)
    return ledger_store.read_ledger(spark, copy).select(*led.KEY).distinct()


def ledger_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Replace a copy of the ledger by one row per key, in one commit."""
    return ledger_store.compact_ledger(spark, ledger_copy(spark, root))


def double_send_audit(spark: SparkSession, root: str) -> DataFrame:
    (ledger,) = tables(spark, root, "sent_ledger")
    return led.double_sends(ledger)


def repeat_recipients(spark: SparkSession, root: str, *, last_day: dt.date = RUN_DATE,
                      campaign_type: str = CAMPAIGN_TYPE) -> DataFrame:
    (ledger,) = tables(spark, root, "sent_ledger")
    return led.repeat_recipients(ledger, campaign_type=campaign_type, last_day=last_day)


def compliance_audit(spark: SparkSession, root: str) -> DataFrame:
    ledger, suppression = tables(spark, root, "sent_ledger", "suppression_list")
    return led.compliance_breaches(ledger, suppression)


def ledger_import(spark: SparkSession, root: str) -> DataFrame:
    """Import the legacy logs into a new ledger; damaged logs are printed and add nothing."""
    (sent_logs,) = tables(spark, root, "sent_logs")
    folder = scratch_dir(spark, "import")
    for path, reason in logs.import_sent_logs(spark, sent_logs, folder, accept_rejected=True):
        print(f"rejected {path}: {reason}")
    return ledger_store.read_ledger(spark, folder).select(*led.KEY)


def ledger_export(spark: SparkSession, root: str) -> DataFrame:
    """Write one legacy log per campaign into a new folder; return what was written."""
    (ledger,) = tables(spark, root, "sent_ledger")
    bodies = logs.export_bodies(ledger).checkpoint()
    logs.write_sent_logs(bodies, f"{scratch_dir(spark, 'export')}/logs")
    return bodies
