"""What followed a text or a score: campaign results, score calibration, credit for leases and the effect of texts.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
after the tables; tests compare the job with it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from outreach.functions.dates import days_before
from outreach.jobs.common import AS_OF, tables
from outreach.jobs.scores import configured_score_tables, model_config_rows
from outreach.operators import attribution
from outreach.operators import responses as rs

CAMPAIGN_RESULTS_SQL = """
WITH sent AS (SELECT campaign_id, renter_id, min(sent_at) AS t FROM sent_ledger GROUP BY ALL),
met AS (
  SELECT s.*,
    EXISTS (FROM renter_activity a WHERE a.renter_id = s.renter_id AND a.event_timestamp > t
            AND a.event_timestamp <= t + INTERVAL 7 DAY) AS returned,
    EXISTS (FROM renter_activity a WHERE a.renter_id = s.renter_id AND a.event_timestamp > t
            AND a.event_timestamp <= t + INTERVAL 7 DAY AND event_type = 'application_start') AS applied,
    EXISTS (FROM renter_activity a WHERE a.renter_id = s.renter_id AND a.event_timestamp > t
            AND a.event_timestamp <= t + INTERVAL 7 DAY AND event_type = 'lease_signed') AS leased,
    EXISTS (FROM suppression_list l WHERE l.renter_id = s.renter_id AND l.suppressed_at > t
            AND l.suppressed_at <= t + INTERVAL 7 DAY
            AND suppression_reason IN ('unsubscribed', 'complained')) AS opted_out
  FROM sent s)
SELECT campaign_id, count(*) AS recipients, count(*) FILTER (returned) AS returned, count(*) FILTER (applied) AS applied,
       count(*) FILTER (leased) AS leased, count(*) FILTER (opted_out) AS opted_out,
       max(t) + INTERVAL 7 DAY <= TIMESTAMPTZ '2026-02-01 05:00:00+00' AS complete
FROM met GROUP BY campaign_id
"""

SCORE_CALIBRATION_SQL = """
WITH scores AS (
  SELECT DISTINCT 'renter_send_scores' AS model_table, 'predicted_conversion_probability' AS score_col,
         renter_id, predicted_conversion_probability AS score, model_version, scored_at FROM renter_send_scores
  UNION ALL
  SELECT DISTINCT 'applicant_send_scores', 'apply_probability', renter_id, apply_probability, model_version, scored_at
  FROM applicant_send_scores),
met AS (
  SELECT m.segment, s.model_version, s.score,
         (SELECT max(k) FROM range(10) t(k) WHERE s.score >= CAST(k AS DOUBLE) / 10) AS bin,
         EXISTS (FROM renter_activity a WHERE a.renter_id = s.renter_id AND a.event_type = 'application_start'
                 AND a.event_timestamp > s.scored_at AND a.event_timestamp <= s.scored_at + INTERVAL 3 DAY) AS converts
  FROM scores s JOIN model_config m USING (model_table, score_col)
  WHERE s.score BETWEEN 0 AND 1 AND s.scored_at <= TIMESTAMPTZ '2026-01-29 05:00:00+00')
SELECT segment, model_version, CAST(bin AS INTEGER) AS bin, count(*) AS scores, avg(score) AS mean_score,
       count(*) FILTER (converts) AS converted, count(*) FILTER (converts) / count(*) AS conversion_rate
FROM met GROUP BY ALL
"""


LEASE_ATTRIBUTION_SQL = """
WITH leases AS (
  SELECT DISTINCT renter_id, event_timestamp AS signed_at FROM renter_activity
  WHERE event_type = 'lease_signed' AND renter_id IS NOT NULL AND event_timestamp IS NOT NULL),
touches AS (
  SELECT renter_id, 'text' AS kind, campaign_id AS source, sent_at AS at FROM sent_ledger
  UNION ALL SELECT renter_id, 'visit', utm_source, event_timestamp FROM renter_activity WHERE utm_source <> 'sms')
SELECT l.renter_id, l.signed_at, t.kind, t.source, t.at AS touched_at
FROM leases l LEFT JOIN touches t
  ON t.renter_id = l.renter_id AND t.at < l.signed_at AND t.at >= l.signed_at - INTERVAL 720 HOUR
QUALIFY row_number() OVER (PARTITION BY l.renter_id, l.signed_at ORDER BY t.at DESC NULLS LAST, t.kind, t.source) = 1
"""

TEXT_EFFECT_SQL = """
WITH tries AS (
  SELECT campaign_id, unnest(renter_ids) AS renter_id, attempted_at, coalesce(status_code < 400, FALSE) AS ok FROM send_attempts),
people AS (
  SELECT campaign_id, renter_id, bool_or(ok) AS got, coalesce(min(attempted_at) FILTER (ok), max(attempted_at)) AS start
  FROM tries WHERE renter_id IS NOT NULL GROUP BY ALL),
counted AS (
  SELECT *, date_trunc('day', start - INTERVAL 5 HOUR) + INTERVAL 29 HOUR AS until FROM people p
  WHERE got OR NOT EXISTS (FROM sent_ledger s WHERE s.campaign_id = p.campaign_id AND s.renter_id = p.renter_id)),
met AS (
  SELECT *, EXISTS (FROM renter_activity a WHERE a.renter_id = c.renter_id AND a.event_timestamp > start
                    AND a.event_timestamp <= until) AS back FROM counted c),
sums AS (
  SELECT a.campaign_id, count_if(got) AS texted, count_if(got AND back) AS texted_returned, count_if(NOT got) AS untexted,
         count_if(NOT got AND back) AS untexted_returned,
         coalesce(max(until) <= TIMESTAMPTZ '2026-02-01 05:00:00+00', TRUE) AS complete
  FROM (SELECT DISTINCT campaign_id FROM send_attempts) a LEFT JOIN met USING (campaign_id) GROUP BY ALL),
lifts AS (
  SELECT *, texted_returned / nullif(texted, 0) - untexted_returned / nullif(untexted, 0) AS lift,
         texted * untexted / nullif(texted + untexted, 0) AS weight FROM sums)
SELECT campaign_id, texted, texted_returned, untexted, untexted_returned, lift, complete FROM lifts
UNION ALL
SELECT NULL, sum(texted), sum(texted_returned), sum(untexted), sum(untexted_returned), sum(lift * weight) / sum(weight), TRUE
FROM lifts WHERE complete AND lift IS NOT NULL HAVING count(*) > 0
"""


def campaign_results(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF, days: int = 7) -> DataFrame:
    """How each campaign's recipients responded within a week of the text."""
    ledger, activity, suppression = tables(spark, root, "sent_ledger", "renter_activity", "suppression_list")
    return rs.campaign_results(ledger, activity, suppression, as_of, days)


def score_calibration(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF, days: int = 3) -> DataFrame:
    """Each configured model's scores beside what the scored renters then did."""
    (activity,) = tables(spark, root, "renter_activity")
    config = model_config_rows(spark, root)
    by_name = configured_score_tables(spark, root, config)
    parts = [rs.usable_scores(by_name[r.model_table], r.score_col, r.segment, days_before(as_of, days)) for r in config]
    return rs.score_calibration(reduce(DataFrame.unionByName, parts), activity, days)


def lease_attribution(spark: SparkSession, root: str, *, days: int = 30) -> DataFrame:
    """Each signed lease with the last text or tagged visit before it."""
    activity, ledger = tables(spark, root, "renter_activity", "sent_ledger")
    return attribution.lease_attribution(activity, ledger, days)


def text_effect(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF) -> DataFrame:
    """How much more often texted renters return than those whose requests failed."""
    attempts, ledger, activity = tables(spark, root, "send_attempts", "sent_ledger", "renter_activity")
    return attribution.text_effect(attempts, ledger, activity, as_of)
