"""Audience jobs: the reactivation audience, each of its rules, and audits of its inputs.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
after the tables; tests compare the job with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.jobs.common import AS_OF, CAMPAIGN_ID, tables
from outreach.operators import audience as aud
from outreach.operators import backfill as bf
from outreach.operators import nudge
from outreach.operators import profiles as prof
from outreach.operators.phones import phone_check
from outreach.rules import REACTIVATION
from outreach.sources.tables import source_health

BACKFILL_DATES = tuple(dt.date(2026, 1, 25) + dt.timedelta(days=i) for i in range(8))

# The audience of 2026-02-01 05:00 UTC: look-back from 2025-11-03 05:00, inactive
# before 2026-01-02 05:00.
REACTIVATION_AUDIENCE_SQL = """
WITH counts AS (
  SELECT renter_id, count(*) AS search_count FROM renter_activity
  WHERE event_type = 'search' AND event_timestamp >= TIMESTAMPTZ '2025-11-03 05:00:00+00'
  GROUP BY renter_id HAVING count(*) >= 3)
SELECT p.renter_id, p.email, p.phone, p.last_login, CAST(c.search_count AS BIGINT) AS search_count,
       CAST(DATE '2026-02-01' - CAST(p.last_login AT TIME ZONE 'UTC' AS DATE) AS BIGINT) AS days_since_login
FROM renter_profiles p JOIN counts c ON p.renter_id = c.renter_id
WHERE p.last_login < TIMESTAMPTZ '2026-01-02 05:00:00+00'
  AND p.subscription_status = 'churned'
  AND p.phone IS NOT NULL AND p.phone <> ''
  AND p.sms_consent IS TRUE
  AND NOT EXISTS (SELECT 1 FROM suppression_list s WHERE s.renter_id = p.renter_id)
  AND (p.dnd_until IS NULL OR p.dnd_until < TIMESTAMPTZ '2026-02-01 05:00:00+00')
"""

SOURCE_HEALTH_SQL = """
SELECT 'renter_activity' AS source, count(*) AS rows, count(*) - count(renter_id) AS null_renter_ids,
       count(DISTINCT renter_id) AS distinct_renter_ids FROM renter_activity
UNION ALL
SELECT 'renter_profiles', count(*), count(*) - count(renter_id), count(DISTINCT renter_id) FROM renter_profiles
UNION ALL
SELECT 'suppression_list', count(*), count(*) - count(renter_id), count(DISTINCT renter_id) FROM suppression_list
"""

RECENT_SEARCHES_SQL = """
SELECT * FROM renter_activity
WHERE event_type = 'search' AND event_timestamp >= TIMESTAMPTZ '2025-11-03 05:00:00+00'
"""

SEARCH_COUNTS_SQL = """
SELECT renter_id, count(*) AS search_count FROM renter_activity
WHERE event_type = 'search' AND event_timestamp >= TIMESTAMPTZ '2025-11-03 05:00:00+00'
GROUP BY renter_id
"""

FREQUENT_SEARCHERS_SQL = SEARCH_COUNTS_SQL + "HAVING count(*) >= 3\n"

PROFILES_WITH_INTENT_SQL = f"""
SELECT p.*, f.search_count FROM renter_profiles p
JOIN ({FREQUENT_SEARCHERS_SQL}) f ON p.renter_id = f.renter_id
"""

INACTIVE_PROFILES_SQL = """
SELECT * FROM renter_profiles WHERE last_login < TIMESTAMPTZ '2026-01-02 05:00:00+00'
"""

CHURNED_PROFILES_SQL = "SELECT * FROM renter_profiles WHERE subscription_status IN ('churned')"

CONTACTABLE_PROFILES_SQL = "SELECT * FROM renter_profiles WHERE phone IS NOT NULL AND phone <> ''"

CONSENTING_PROFILES_SQL = "SELECT * FROM renter_profiles WHERE sms_consent IS TRUE"

OUTSIDE_DND_PROFILES_SQL = """
SELECT * FROM renter_profiles
WHERE dnd_until IS NULL OR dnd_until < TIMESTAMPTZ '2026-02-01 05:00:00+00'
"""

UNSUPPRESSED_PROFILES_SQL = """
SELECT * FROM renter_profiles p
WHERE NOT EXISTS (SELECT 1 FROM suppression_list s WHERE s.renter_id = p.renter_id)
"""

LOGIN_RECENCY_SQL = """
SELECT renter_id, last_login,
       CAST(DATE '2026-02-01' - CAST(last_login AT TIME ZONE 'UTC' AS DATE) AS BIGINT) AS days_since_login
FROM renter_profiles
"""

AUDIENCE_FUNNEL_SQL = f"""
WITH f AS ({FREQUENT_SEARCHERS_SQL}),
j AS (
  SELECT p.*, f.renter_id IS NOT NULL AS s1,
         coalesce(p.last_login < TIMESTAMPTZ '2026-01-02 05:00:00+00', false) AS c2,
         coalesce(p.subscription_status = 'churned', false) AS c3,
         coalesce(p.phone IS NOT NULL AND p.phone <> '', false) AS c4,
         coalesce(p.sms_consent, false) AS c5,
         NOT EXISTS (SELECT 1 FROM suppression_list s WHERE s.renter_id = p.renter_id) AS c6,
         coalesce(p.dnd_until IS NULL OR p.dnd_until < TIMESTAMPTZ '2026-02-01 05:00:00+00', false) AS c7
  FROM renter_profiles p LEFT JOIN f ON p.renter_id = f.renter_id)
SELECT CAST(step AS INTEGER) AS step, rule, CAST(rows_left AS BIGINT) AS rows_left FROM (
  SELECT 0 AS step, 'profiles' AS rule, count(*) AS rows_left FROM j
  UNION ALL SELECT 1, 'intent', count(*) FILTER (WHERE s1) FROM j
  UNION ALL SELECT 2, 'inactive', count(*) FILTER (WHERE s1 AND c2) FROM j
  UNION ALL SELECT 3, 'churned', count(*) FILTER (WHERE s1 AND c2 AND c3) FROM j
  UNION ALL SELECT 4, 'phone', count(*) FILTER (WHERE s1 AND c2 AND c3 AND c4) FROM j
  UNION ALL SELECT 5, 'consent', count(*) FILTER (WHERE s1 AND c2 AND c3 AND c4 AND c5) FROM j
  UNION ALL SELECT 6, 'not_suppressed', count(*) FILTER (WHERE s1 AND c2 AND c3 AND c4 AND c5 AND c6) FROM j
  UNION ALL SELECT 7, 'dnd', count(*) FILTER (WHERE s1 AND c2 AND c3 AND c4 AND c5 AND c6 AND c7) FROM j)
"""

# Eight run dates, each with its own 05:00 UTC instant and an upper bound on events.
AUDIENCE_BACKFILL_SQL = """
WITH dates AS (
  SELECT CAST(d AS DATE) AS run_date, CAST(d AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 5 HOUR AS as_of
  FROM range(DATE '2026-01-25', DATE '2026-02-02', INTERVAL 1 DAY) t(d)),
counts AS (
  SELECT d.run_date, d.as_of, a.renter_id, count(*) AS search_count
  FROM dates d JOIN renter_activity a
    ON a.event_type = 'search'
   AND a.event_timestamp >= d.as_of - INTERVAL 2160 HOUR AND a.event_timestamp <= d.as_of
  GROUP BY 1, 2, 3 HAVING count(*) >= 3)
SELECT c.run_date, p.renter_id, p.email, p.phone, p.last_login, CAST(c.search_count AS BIGINT) AS search_count,
       CAST(c.run_date - CAST(p.last_login AT TIME ZONE 'UTC' AS DATE) AS BIGINT) AS days_since_login
FROM renter_profiles p JOIN counts c ON p.renter_id = c.renter_id
WHERE p.last_login < c.as_of - INTERVAL 720 HOUR
  AND p.subscription_status = 'churned'
  AND p.phone IS NOT NULL AND p.phone <> ''
  AND p.sms_consent IS TRUE
  AND NOT EXISTS (SELECT 1 FROM suppression_list s WHERE s.renter_id = p.renter_id)
  AND (p.dnd_until IS NULL OR p.dnd_until < c.as_of)
"""

AUDIENCE_DAY_OVER_DAY_SQL = f"""
WITH b AS ({AUDIENCE_BACKFILL_SQL}),
s AS (SELECT renter_id, bool_or(run_date = DATE '2026-01-31') AS before,
             bool_or(run_date = DATE '2026-02-01') AS after
      FROM b WHERE run_date IN (DATE '2026-01-31', DATE '2026-02-01') GROUP BY renter_id)
SELECT renter_id, CASE WHEN before AND after THEN 'kept' WHEN after THEN 'new' ELSE 'dropped' END AS change FROM s
"""

PROFILE_DUPLICATES_SQL = """
SELECT renter_id, count(*) AS profile_rows,
       count(DISTINCT (email, phone, last_login, subscription_status, sms_consent, email_consent,
                       dnd_until, created_at)) AS distinct_rows
FROM renter_profiles WHERE renter_id IS NOT NULL GROUP BY renter_id HAVING count(*) >= 2
"""

AUDIENCE_SIZE_SQL = f"SELECT CAST(count(*) AS BIGINT) AS row_count FROM ({REACTIVATION_AUDIENCE_SQL})"

SUPPRESSION_GROWTH_SQL = """
SELECT CAST(suppressed_at AT TIME ZONE 'UTC' AS DATE) AS day, suppression_reason,
       count(*) AS entries, count(DISTINCT renter_id) AS renters
FROM suppression_list WHERE suppressed_at IS NOT NULL GROUP BY ALL
"""


SEARCH_NUDGE_AUDIENCE_SQL = """
WITH searches AS (
  SELECT renter_id, property_id, count(*) AS n, max(event_timestamp) AS latest FROM renter_activity
  WHERE event_type = 'search' AND event_timestamp >= TIMESTAMPTZ '2025-11-03 05:00:00+00' GROUP BY ALL),
interest AS (
  SELECT renter_id, CAST(sum(n) AS BIGINT) AS search_count, max(latest) AS last_search_at FROM searches
  GROUP BY renter_id HAVING sum(n) >= 3),
favourite AS (
  SELECT renter_id, property_id FROM searches WHERE property_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY renter_id ORDER BY n DESC, property_id) = 1),
phones AS (
  SELECT renter_id, phone FROM renter_profiles p
  WHERE phone <> '' AND sms_consent AND (dnd_until IS NULL OR dnd_until < TIMESTAMPTZ '2026-02-01 05:00:00+00')
    AND NOT EXISTS (FROM suppression_list s WHERE s.renter_id = p.renter_id)
  QUALIFY row_number() OVER (PARTITION BY renter_id ORDER BY created_at DESC NULLS LAST, phone DESC) = 1)
SELECT i.renter_id, p.phone, i.search_count, i.last_search_at, f.property_id
FROM interest i JOIN phones p ON i.renter_id = p.renter_id LEFT JOIN favourite f ON f.renter_id = i.renter_id
WHERE NOT EXISTS (FROM renter_activity a WHERE a.renter_id = i.renter_id AND event_type = 'application_start'
                  AND event_timestamp >= TIMESTAMPTZ '2025-11-03 05:00:00+00')
"""


def search_nudge_audience(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Renters who searched at least three times in 90 days and have not applied."""
    profiles, activity, suppression = tables(spark, root, "renter_profiles", "renter_activity", "suppression_list")
    return nudge.search_nudge_audience(profiles, activity, suppression, as_of=as_of)


def audience(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The reactivation audience at ``as_of``."""
    profiles, activity, suppression = tables(spark, root, "renter_profiles", "renter_activity",
                                             "suppression_list")
    return aud.build_audience(profiles, activity, suppression, as_of=as_of)


def scan_sources(spark: SparkSession, root: str) -> DataFrame:
    """Size and renter-id health of the three audience sources."""
    names = ("renter_activity", "renter_profiles", "suppression_list")
    return source_health(dict(zip(names, tables(spark, root, *names))))


def recent_events(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF) -> DataFrame:
    (activity,) = tables(spark, root, "renter_activity")
    return aud.intent_events(activity, as_of=as_of)


def event_counts(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF) -> DataFrame:
    (activity,) = tables(spark, root, "renter_activity")
    return aud.event_counts(aud.intent_events(activity, as_of=as_of))


def frequent_searchers(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF) -> DataFrame:
    (activity,) = tables(spark, root, "renter_activity")
    return aud.frequent_searchers(activity, as_of=as_of)


def profiles_with_intent(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF) -> DataFrame:
    profiles, activity = tables(spark, root, "renter_profiles", "renter_activity")
    return aud.with_intent(profiles, aud.frequent_searchers(activity, as_of=as_of))


def filter_inactive(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF) -> DataFrame:
    (profiles,) = tables(spark, root, "renter_profiles")
    return aud.filter_inactive(profiles, as_of=as_of)


def filter_status(spark: SparkSession, root: str) -> DataFrame:
    (profiles,) = tables(spark, root, "renter_profiles")
    return aud.filter_status(profiles)


def filter_contactable(spark: SparkSession, root: str) -> DataFrame:
    (profiles,) = tables(spark, root, "renter_profiles")
    return aud.filter_contactable(profiles)


def filter_consent(spark: SparkSession, root: str) -> DataFrame:
    (profiles,) = tables(spark, root, "renter_profiles")
    return aud.filter_consent(profiles)


def filter_dnd(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF) -> DataFrame:
    (profiles,) = tables(spark, root, "renter_profiles")
    return aud.filter_dnd(profiles, as_of=as_of)


def exclude_suppressed(spark: SparkSession, root: str) -> DataFrame:
    profiles, suppression = tables(spark, root, "renter_profiles", "suppression_list")
    return aud.exclude_suppressed(profiles, suppression)


def login_recency(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF) -> DataFrame:
    (profiles,) = tables(spark, root, "renter_profiles")
    return aud.login_recency(profiles, run_date=as_of.date())


def audience_funnel(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF) -> DataFrame:
    profiles, activity, suppression = tables(spark, root, "renter_profiles", "renter_activity",
                                             "suppression_list")
    return aud.audience_funnel(profiles, activity, suppression, as_of=as_of)


def audience_backfill(spark: SparkSession, root: str, *,
                      run_dates: tuple[dt.date, ...] = BACKFILL_DATES) -> DataFrame:
    profiles, activity, suppression = tables(spark, root, "renter_profiles", "renter_activity",
                                             "suppression_list")
    rules = REACTIVATION.__class__(until_as_of=True)
    return bf.audience_backfill(spark, profiles, activity, suppression, run_dates, rules=rules)


def audience_day_over_day(spark: SparkSession, root: str, *,
                          before: dt.date = dt.date(2026, 1, 31),
                          after: dt.date = dt.date(2026, 2, 1)) -> DataFrame:
    profiles, activity, suppression = tables(spark, root, "renter_profiles", "renter_activity",
                                             "suppression_list")
    rules = REACTIVATION.__class__(until_as_of=True)
    both = bf.audience_backfill(spark, profiles, activity, suppression, (before, after), rules=rules)
    return bf.audience_day_over_day(both, before, after)


def profile_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    (profiles,) = tables(spark, root, "renter_profiles")
    return prof.profile_duplicates(profiles)


def approx_searcher_count(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF) -> DataFrame:
    (activity,) = tables(spark, root, "renter_activity")
    return prof.approx_searchers_by_channel(aud.intent_events(activity, as_of=as_of))


def audience_size(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF) -> DataFrame:
    return audience(spark, root, as_of=as_of).agg(F.count(F.lit(1)).alias("row_count"))


def suppression_growth(spark: SparkSession, root: str) -> DataFrame:
    """New suppression entries per day and reason, to explain drops in the audience."""
    (suppression,) = tables(spark, root, "suppression_list")
    return prof.suppression_growth(suppression)


AUDIENCE_PHONE_CHECK_SQL = rf"""
WITH digits AS (
  SELECT renter_id, regexp_replace(regexp_extract(phone, '^[^A-Za-z]*'), '[^0-9]', '', 'g') AS d FROM renter_profiles),
owners AS (
  SELECT renter_id, CASE WHEN length(d) = 10 THEN d WHEN length(d) = 11 AND d LIKE '1%' THEN d[2:] END AS number FROM digits),
audience AS ({REACTIVATION_AUDIENCE_SQL}),
numbers AS (
  SELECT CASE WHEN length(d) = 10 THEN d WHEN length(d) = 11 AND d LIKE '1%' THEN d[2:] END AS phone_number,
         list_sort(list(DISTINCT renter_id)) AS renter_ids
  FROM (SELECT renter_id, regexp_replace(regexp_extract(phone, '^[^A-Za-z]*'), '[^0-9]', '', 'g') AS d FROM audience) GROUP BY 1)
SELECT phone_number, renter_ids, CASE
  WHEN phone_number IS NULL THEN 'unusable'
  WHEN EXISTS (FROM owners o JOIN suppression_list s USING (renter_id) WHERE o.number = phone_number) THEN 'suppressed'
  WHEN EXISTS (FROM owners o JOIN sent_ledger l USING (renter_id)
               WHERE o.number = phone_number AND l.campaign_id = 'sms_reactivation_20260201') THEN 'sent'
  ELSE 'pending' END AS verdict
FROM numbers
"""


def audience_phone_check(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF, campaign_id: str = CAMPAIGN_ID) -> DataFrame:
    """Today's audience by phone number: who shares a number, and whether a text is due to it."""
    profiles, suppression, ledger = tables(spark, root, "renter_profiles", "suppression_list", "sent_ledger")
    return phone_check(audience(spark, root, as_of=as_of), profiles, suppression, ledger, campaign_id)
