"""Scoring jobs: one day of scores, freshness, scored and segment audiences, fallback,
coverage and the ingest check.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
after the tables; tests compare the job with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outreach.functions.dates import run_instant
from outreach.jobs.audience import REACTIVATION_AUDIENCE_SQL, audience
from outreach.jobs.common import AS_OF, RUN_DATE, tables
from outreach.operators import backfill as bf
from outreach.operators import scores as sc
from outreach.operators.conversion import conversion_scores
from outreach.rules import REACTIVATION
from outreach.schemas import RENTER_SEND_SCORES, TABLES
from outreach.session import scratch_dir
from outreach.sources.snapshots import read_snapshot, write_snapshot
from outreach.sources.tables import load_table, read_declared, table_path

FALLBACK_DATE = dt.date(2026, 1, 29)
SCORING_INSTANT = run_instant(dt.date(2026, 1, 18))

_DAY = "CAST(scored_at AT TIME ZONE 'UTC' AS DATE)"

SCORES_FOR_DAY_SQL = f"SELECT * FROM renter_send_scores WHERE {_DAY} = DATE '2026-02-01'"

SCORE_FRESHNESS_SQL = f"""
WITH stats AS (
  SELECT 'renter_send_scores' AS model_table, max({_DAY}) AS latest_day,
         count(*) FILTER (WHERE {_DAY} = DATE '2026-02-01') AS rows_today FROM renter_send_scores
  UNION ALL
  SELECT 'applicant_send_scores', max({_DAY}),
         count(*) FILTER (WHERE {_DAY} = DATE '2026-02-01') FROM applicant_send_scores)
SELECT c.model_table, s.latest_day, CAST(coalesce(s.rows_today, 0) AS BIGINT) AS rows_today,
       coalesce(s.rows_today, 0) > 0 AS fresh
FROM (SELECT DISTINCT model_table FROM model_config) c LEFT JOIN stats s USING (model_table)
"""

SCORED_AUDIENCE_SQL = f"""
SELECT * FROM ({REACTIVATION_AUDIENCE_SQL}) a
WHERE EXISTS (SELECT 1 FROM renter_send_scores s
              WHERE s.renter_id = a.renter_id AND {_DAY} = DATE '2026-02-01'
                AND s.predicted_conversion_probability >= 0.3)
"""

SEGMENT_AUDIENCE_SQL = f"""
WITH counts AS (
  SELECT renter_id, count(*) AS search_count FROM renter_activity
  WHERE event_type = 'search' AND event_timestamp >= TIMESTAMPTZ '2025-11-03 05:00:00+00'
  GROUP BY renter_id HAVING count(*) >= 3),
scores AS (
  SELECT 'renter_send_scores' AS model_table, 'predicted_conversion_probability' AS score_col,
         renter_id, predicted_conversion_probability AS score, scored_at FROM renter_send_scores
  UNION ALL
  SELECT 'applicant_send_scores', 'apply_probability', renter_id, apply_probability, scored_at
  FROM applicant_send_scores)
SELECT m.segment, p.renter_id, p.email, p.phone, p.last_login,
       CAST(c.search_count AS BIGINT) AS search_count,
       CAST(DATE '2026-02-01' - CAST(p.last_login AT TIME ZONE 'UTC' AS DATE) AS BIGINT) AS days_since_login
FROM renter_profiles p
JOIN model_config m ON p.subscription_status = m.segment
JOIN counts c ON p.renter_id = c.renter_id
WHERE p.last_login < TIMESTAMPTZ '2026-01-02 05:00:00+00'
  AND p.phone IS NOT NULL AND p.phone <> ''
  AND p.sms_consent IS TRUE
  AND NOT EXISTS (SELECT 1 FROM suppression_list s WHERE s.renter_id = p.renter_id)
  AND (p.dnd_until IS NULL OR p.dnd_until < TIMESTAMPTZ '2026-02-01 05:00:00+00')
  AND EXISTS (SELECT 1 FROM scores s
              WHERE s.model_table = m.model_table AND s.score_col = m.score_col
                AND s.renter_id = p.renter_id AND {_DAY} = DATE '2026-02-01'
                AND s.score >= m.score_threshold)
"""

# The audience of 2026-01-29 as rebuilt for a past date (events up to the run
# instant), narrowed by the latest scoring day on or before it.
STALE_SCORE_FALLBACK_SQL = f"""
WITH day AS (SELECT max({_DAY}) AS score_day FROM renter_send_scores
             WHERE {_DAY} <= DATE '2026-01-29'),
counts AS (
  SELECT renter_id, count(*) AS search_count FROM renter_activity
  WHERE event_type = 'search' AND event_timestamp >= TIMESTAMPTZ '2025-10-31 05:00:00+00'
    AND event_timestamp <= TIMESTAMPTZ '2026-01-29 05:00:00+00'
  GROUP BY renter_id HAVING count(*) >= 3),
aud AS (
  SELECT p.renter_id, p.email, p.phone, p.last_login, CAST(c.search_count AS BIGINT) AS search_count,
         CAST(DATE '2026-01-29' - CAST(p.last_login AT TIME ZONE 'UTC' AS DATE) AS BIGINT) AS days_since_login
  FROM renter_profiles p JOIN counts c ON p.renter_id = c.renter_id
  WHERE p.last_login < TIMESTAMPTZ '2025-12-30 05:00:00+00'
    AND p.subscription_status = 'churned'
    AND p.phone IS NOT NULL AND p.phone <> ''
    AND p.sms_consent IS TRUE
    AND NOT EXISTS (SELECT 1 FROM suppression_list s WHERE s.renter_id = p.renter_id)
    AND (p.dnd_until IS NULL OR p.dnd_until < TIMESTAMPTZ '2026-01-29 05:00:00+00'))
SELECT a.*, day.score_day, day.score_day < DATE '2026-01-29' AS used_stale_scores
FROM aud a, day
WHERE EXISTS (SELECT 1 FROM renter_send_scores s
              WHERE s.renter_id = a.renter_id AND {_DAY} = day.score_day
                AND s.predicted_conversion_probability >= 0.3)
"""

SCORE_COVERAGE_SQL = f"""
WITH a AS ({REACTIVATION_AUDIENCE_SQL}),
s AS (SELECT renter_id, count(predicted_conversion_probability) > 0 AS scored,
             bool_or(predicted_conversion_probability >= 0.3) AS passes
      FROM renter_send_scores WHERE {_DAY} = DATE '2026-02-01' GROUP BY renter_id)
SELECT CAST(count(*) AS BIGINT) AS audience_rows,
       CAST(count(*) FILTER (WHERE s.scored) AS BIGINT) AS scored_rows,
       CAST(count(*) FILTER (WHERE s.passes) AS BIGINT) AS passing_rows
FROM a LEFT JOIN s ON a.renter_id = s.renter_id
"""

SCORE_INGEST_CHECK_SQL = f"""
WITH r AS (
  SELECT {_DAY} AS score_day, renter_id, count(*) AS n,
         count(*) FILTER (WHERE predicted_conversion_probability IS NULL) AS nulls,
         count(*) FILTER (WHERE predicted_conversion_probability < 0
                             OR predicted_conversion_probability > 1) AS outside
  FROM renter_send_scores GROUP BY ALL),
v AS (SELECT score_day, list_sort(list(DISTINCT model_version)) AS versions
      FROM (SELECT {_DAY} AS score_day, model_version FROM renter_send_scores) GROUP BY score_day)
SELECT r.score_day, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(nulls) AS BIGINT) AS null_scores,
       CAST(sum(outside) AS BIGINT) AS out_of_range,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeated_renters, any_value(v.versions) AS versions
FROM r JOIN v USING (score_day) GROUP BY r.score_day
"""

# Per configured segment, the profile rows left after each rule, applied in order.
SEGMENT_FUNNEL_SQL = f"""
WITH counts AS (
  SELECT renter_id FROM renter_activity
  WHERE event_type = 'search' AND event_timestamp >= TIMESTAMPTZ '2025-11-03 05:00:00+00'
  GROUP BY renter_id HAVING count(*) >= 3),
scores AS (
  SELECT 'renter_send_scores' AS model_table, 'predicted_conversion_probability' AS score_col,
         renter_id, predicted_conversion_probability AS score, scored_at FROM renter_send_scores
  UNION ALL
  SELECT 'applicant_send_scores', 'apply_probability', renter_id, apply_probability, scored_at
  FROM applicant_send_scores),
j AS (
  SELECT m.segment,
         p.renter_id IN (SELECT renter_id FROM counts) AS c1,
         coalesce(p.last_login < TIMESTAMPTZ '2026-01-02 05:00:00+00', false) AS c2,
         coalesce(p.phone IS NOT NULL AND p.phone <> '', false) AS c3,
         coalesce(p.sms_consent, false) AS c4,
         NOT EXISTS (SELECT 1 FROM suppression_list s WHERE s.renter_id = p.renter_id) AS c5,
         coalesce(p.dnd_until IS NULL OR p.dnd_until < TIMESTAMPTZ '2026-02-01 05:00:00+00', false) AS c6,
         EXISTS (SELECT 1 FROM scores s
                 WHERE s.model_table = m.model_table AND s.score_col = m.score_col
                   AND s.renter_id = p.renter_id AND {_DAY} = DATE '2026-02-01'
                   AND s.score >= m.score_threshold) AS c7
  FROM renter_profiles p JOIN model_config m ON p.subscription_status = m.segment)
SELECT segment, CAST(step AS INTEGER) AS step, rule, CAST(rows_left AS BIGINT) AS rows_left FROM (
  SELECT segment, 0 AS step, 'segment' AS rule, count(*) AS rows_left FROM j GROUP BY segment
  UNION ALL SELECT segment, 1, 'intent', count(*) FILTER (WHERE c1) FROM j GROUP BY segment
  UNION ALL SELECT segment, 2, 'inactive', count(*) FILTER (WHERE c1 AND c2) FROM j GROUP BY segment
  UNION ALL SELECT segment, 3, 'phone', count(*) FILTER (WHERE c1 AND c2 AND c3) FROM j GROUP BY segment
  UNION ALL SELECT segment, 4, 'consent', count(*) FILTER (WHERE c1 AND c2 AND c3 AND c4) FROM j GROUP BY segment
  UNION ALL SELECT segment, 5, 'not_suppressed', count(*) FILTER (WHERE c1 AND c2 AND c3 AND c4 AND c5)
            FROM j GROUP BY segment
  UNION ALL SELECT segment, 6, 'dnd', count(*) FILTER (WHERE c1 AND c2 AND c3 AND c4 AND c5 AND c6)
            FROM j GROUP BY segment
  UNION ALL SELECT segment, 7, 'score', count(*) FILTER (WHERE c1 AND c2 AND c3 AND c4 AND c5 AND c6 AND c7)
            FROM j GROUP BY segment)
"""

# Per configured table, scoring day and model version: counts, spread and the
# share of rows passing the configured threshold.
SCORE_DRIFT_SQL = f"""
WITH scores AS (
  SELECT 'renter_send_scores' AS model_table, 'predicted_conversion_probability' AS score_col,
         model_version, predicted_conversion_probability AS score, scored_at FROM renter_send_scores
  UNION ALL
  SELECT 'applicant_send_scores', 'apply_probability', model_version, apply_probability, scored_at
  FROM applicant_send_scores)
SELECT m.model_table, {_DAY} AS score_day, s.model_version, count(*) AS rows,
       count(*) FILTER (WHERE s.score IS NULL) AS null_scores, avg(s.score) AS mean_score,
       min(s.score) AS min_score, max(s.score) AS max_score,
       count(*) FILTER (WHERE s.score >= m.score_threshold) / count(*) AS share_passing
FROM model_config m JOIN scores s ON s.model_table = m.model_table AND s.score_col = m.score_col
GROUP BY m.model_table, score_day, s.model_version
"""


def model_config_rows(spark: SparkSession, root: str) -> list:
    """The configured segments, collected after checking that the table is small."""
    (config,) = tables(spark, root, "model_config")
    rows = config.limit(sc.MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > sc.MAX_CONFIG_ROWS:
        raise ValueError(f"model_config holds more than {sc.MAX_CONFIG_ROWS} rows")
    return rows


def load_score_table(spark: SparkSession, root: str, name: str, score_cols: list[str]) -> DataFrame:
    """A score table named in the configuration: a declared one, or any parquet table laid
    out like those, with all the score columns that the configuration names."""
    if name in TABLES:
        return load_table(spark, root, name)
    layout = T.StructType([T.StructField("renter_id", T.StringType()),
                           *(T.StructField(c, T.DoubleType()) for c in score_cols),
                           T.StructField("model_version", T.StringType()), T.StructField("scored_at", T.TimestampType())])
    return read_declared(spark, table_path(root, name), layout, name)


def configured_score_tables(spark: SparkSession, root: str, rows: list) -> dict[str, DataFrame]:
    """Every configured score table once, by name."""
    columns: dict[str, list[str]] = {}
    for r in rows:
        columns.setdefault(r.model_table, [])
        columns[r.model_table] += [] if r.score_col in columns[r.model_table] else [r.score_col]
    return {name: load_score_table(spark, root, name, cols) for name, cols in columns.items()}


def scores_for_day(spark: SparkSession, root: str, *, day: dt.date = RUN_DATE) -> DataFrame:
    (scores,) = tables(spark, root, "renter_send_scores")
    return sc.scores_for_day(scores, day)


def score_freshness(spark: SparkSession, root: str, *, run_date: dt.date = RUN_DATE) -> DataFrame:
    rows = model_config_rows(spark, root)
    (config,) = tables(spark, root, "model_config")
    return sc.score_freshness(config, configured_score_tables(spark, root, rows), run_date)


def scored_audience(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF,
                    threshold: float = sc.DEFAULT_THRESHOLD) -> DataFrame:
    (scores,) = tables(spark, root, "renter_send_scores")
    return sc.narrow_by_scores(audience(spark, root, as_of=as_of), scores, as_of.date(),
                               threshold=threshold)


def segment_audience(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF) -> DataFrame:
    rows = model_config_rows(spark, root)
    profiles, activity, suppression, config = tables(
        spark, root, "renter_profiles", "renter_activity", "suppression_list", "model_config")
    passing = sc.segment_scores(rows, configured_score_tables(spark, root, rows), as_of.date())
    return sc.segment_audiences(profiles, activity, suppression, config, passing, as_of=as_of)


def stale_score_fallback(spark: SparkSession, root: str, *, run_date: dt.date = FALLBACK_DATE,
                         threshold: float = sc.DEFAULT_THRESHOLD,
                         fallback: bool = True) -> DataFrame:
    profiles, activity, suppression, scores = tables(
        spark, root, "renter_profiles", "renter_activity", "suppression_list", "renter_send_scores")
    rules = REACTIVATION.__class__(until_as_of=True)
    base = (bf.audience_backfill(spark, profiles, activity, suppression, (run_date,), rules=rules)
            .drop("run_date"))
    return sc.narrow_with_fallback(base, scores, run_date, threshold=threshold, fallback=fallback)


def score_coverage(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF,
                   threshold: float = sc.DEFAULT_THRESHOLD) -> DataFrame:
    (scores,) = tables(spark, root, "renter_send_scores")
    return sc.score_coverage(audience(spark, root, as_of=as_of), scores, as_of.date(),
                             threshold=threshold)


def conversion_scoring(spark: SparkSession, root: str, *, as_of: dt.datetime = SCORING_INSTANT,
                       target: str | None = None) -> DataFrame:
    """Train a conversion model on what was known at ``as_of`` and write that day's score table.

    A re-run replaces the day's table. ``target`` is the folder of score tables, by default
    a new one under the shared checkpoint root.
    """
    profiles, activity = tables(spark, root, "renter_profiles", "renter_activity")
    target, name = target or scratch_dir(spark, "conversion-scores"), f"scores_{as_of:%Y%m%d}"
    write_snapshot(conversion_scores(profiles, activity, as_of), target, name)
    return read_snapshot(spark, target, name, RENTER_SEND_SCORES)


def score_ingest_check(spark: SparkSession, root: str, *, target: str | None = None) -> DataFrame:
    """Write the scores split into clean and quarantine tables, then report each day.

    ``target`` defaults to a new folder under the shared checkpoint root.
    """
    (scores,) = tables(spark, root, "renter_send_scores")
    sc.write_checked_scores(scores, target or scratch_dir(spark, "scores-checked"))
    return sc.score_quality(scores)


def segment_funnel(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Rows left after each audience rule, and after the score, for every configured segment."""
    rows = model_config_rows(spark, root)
    profiles, activity, suppression, config = tables(
        spark, root, "renter_profiles", "renter_activity", "suppression_list", "model_config")
    passing = sc.segment_scores(rows, configured_score_tables(spark, root, rows), as_of.date())
    return sc.segment_funnel(profiles, activity, suppression, config, passing, as_of=as_of)


def score_drift(spark: SparkSession, root: str) -> DataFrame:
    """How each configured model's scores move from day to day and version to version."""
    rows = model_config_rows(spark, root)
    frames = configured_score_tables(spark, root, rows)
    parts = [sc.score_drift(frames[r.model_table], r.score_threshold, r.score_col)
             .select(F.lit(r.model_table).alias("model_table"), "*") for r in rows]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
