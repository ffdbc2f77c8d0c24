"""Model scores: reading a day, checking freshness and quality, and narrowing audiences.

Score tables hold one row per renter and scoring run, tens of millions of rows a
day at full scale. Every operator here filters one UTC day first, written as a
half-open timestamp range so that it reaches the parquet scan, and then joins
by ``renter_id``:

- a *left semi* join keeps an audience row when any passing score exists, so a
  renter scored twice in a day is kept once, never doubled;
- the few values that steer a plan (the scoring day to use, the configured
  segments) are single aggregates or a configuration table whose size is
  checked before it is collected or broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outreach.functions.dates import as_utc, day_start, days_since, on_utc_day, ts_lit, utc_date
from outreach.operators.audience import (
    consent_rule, contactable_rule, dnd_rule, exclude_suppressed, frequent_searchers,
    inactive_rule)
from outreach.rules import REACTIVATION, AudienceRules
from outreach.sources.snapshots import read_generation, write_generation

CONVERSION_SCORE = "predicted_conversion_probability"
DEFAULT_THRESHOLD = 0.3
MAX_CONFIG_ROWS = 10_000


class ScoresNotReady(RuntimeError):
    """A configured score table has no scores for the run date."""


def scores_for_day(scores: DataFrame, day: dt.date) -> DataFrame:
    """Rows scored on UTC date ``day``, whatever the hour; repeats stay."""
    return scores.where(on_utc_day("scored_at", day))


def passing_renters(scores: DataFrame, day: dt.date, score_col: str = CONVERSION_SCORE,
                    threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Renter ids with at least one score on ``day`` at or above ``threshold``.

    A NULL score fails. Ids may repeat; callers use a semi join.
    """
    return (scores_for_day(scores, day)
            .where(F.col(score_col) >= F.lit(threshold))
            .select("renter_id"))


def narrow_by_scores(audience: DataFrame, scores: DataFrame, day: dt.date,
                     score_col: str = CONVERSION_SCORE,
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Audience rows whose renter passes on ``day``; each row kept once or not at all."""
    return audience.join(passing_renters(scores, day, score_col, threshold), "renter_id",
                         "left_semi")


def score_freshness(config: DataFrame, score_tables: Mapping[str, DataFrame],
                    run_date: dt.date) -> DataFrame:
    """One row per configured table: latest scoring day, rows on ``run_date`` and ``fresh``.

    Each table is aggregated on its own (one pass, no shuffle beyond the final
    single-row combine); the small results are unioned and joined to the
    distinct configured table names, so a configured but empty table reports a
    NULL latest day and is not fresh.
    """
    parts = []
    for name, table in score_tables.items():
        parts.append(table.agg(
            F.max(utc_date("scored_at")).alias("latest_day"),
            F.count_if(on_utc_day("scored_at", run_date)).cast("bigint").alias("rows_today"),
        ).select(F.lit(name).alias("model_table"), "latest_day", "rows_today"))
    stats = parts[0]
    for part in parts[1:]:
        stats = stats.unionByName(part)
    names = config.select("model_table").distinct()
    rows_today = F.coalesce(F.col("rows_today"), F.lit(0)).cast("bigint")
    return (names.join(stats, "model_table", "left")
            .select("model_table", "latest_day", rows_today.alias("rows_today"),
                    (rows_today > 0).alias("fresh")))


def require_fresh(freshness: DataFrame) -> None:
    """Stop the run (raise ScoresNotReady) when any configured table is not fresh."""
    stale = [r.model_table for r in freshness.where(~F.col("fresh")).select("model_table").collect()]
    if stale:
        raise ScoresNotReady("no scores for the run date in: " + ", ".join(sorted(stale)))


def latest_scoring_day(scores: DataFrame, run_date: dt.date) -> dt.date | None:
    """The latest UTC date on or before ``run_date`` with any score rows (one aggregate)."""
    upper = ts_lit(day_start(run_date + dt.timedelta(days=1)))
    return (scores.where(F.col("scored_at") < upper)
            .agg(F.max(utc_date("scored_at")).alias("d")).first().d)


def narrow_with_fallback(audience: DataFrame, scores: DataFrame, run_date: dt.date, *,
                         score_col: str = CONVERSION_SCORE, threshold: float = DEFAULT_THRESHOLD,
                         fallback: bool = True) -> DataFrame:
    """Narrow by the run date's scores or, if it has none and ``fallback`` is on, by the
    latest earlier scoring day; the day used and a staleness flag are added.

    The day is one whole scoring day, found by a single aggregate and then used
    as a literal, so the score read is pruned to it like any other day.
    """
    score_day = latest_scoring_day(scores, run_date) if fallback else run_date
    if score_day is None:
        return (audience.where(F.lit(False))
                .withColumn("score_day", F.lit(None).cast("date"))
                .withColumn("used_stale_scores", F.lit(False)))
    kept = narrow_by_scores(audience, scores, score_day, score_col, threshold)
    return (kept.withColumn("score_day", F.lit(score_day))
            .withColumn("used_stale_scores", F.lit(score_day < run_date)))


def score_coverage(audience: DataFrame, scores: DataFrame, day: dt.date,
                   score_col: str = CONVERSION_SCORE,
                   threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Audience rows, rows with a non-NULL score on ``day`` and rows that pass.

    The day's scores are first reduced to one row per renter (partial
    aggregation before the shuffle), then left-joined to the audience, so the
    three counts come from a single aggregation.
    """
    per_renter = (scores_for_day(scores, day).groupBy("renter_id")
                  .agg((F.count(score_col) > 0).alias("_scored"),
                       F.max(F.col(score_col) >= F.lit(threshold)).alias("_passes")))
    joined = audience.select("renter_id").join(per_renter, "renter_id", "left")
    return joined.agg(
        F.count(F.lit(1)).cast("bigint").alias("audience_rows"),
        F.count_if(F.coalesce("_scored", F.lit(False))).cast("bigint").alias("scored_rows"),
        F.count_if(F.coalesce("_passes", F.lit(False))).cast("bigint").alias("passing_rows"))


def invalid_score(score_col: str = CONVERSION_SCORE) -> Column:
    """A probability that is NULL or outside [0, 1] cannot be used."""
    s = F.col(score_col)
    return s.isNull() | (s < 0.0) | (s > 1.0)


def score_quality(scores: DataFrame, score_col: str = CONVERSION_SCORE) -> DataFrame:
    """One row per UTC scoring day: rows, NULL and out-of-range scores, renters scored
    more than once, and the sorted model versions.

    Counts go through ``(day, renter)`` and then ``(day)``, both partially
    aggregated; versions come from the distinct ``(day, version)`` pairs, which
    stay few, so no group ever collects a day's rows.
    """
    s = F.col(score_col)
    dated = scores.withColumn("score_day", utc_date("scored_at"))
    per_renter = (dated.groupBy("score_day", "renter_id")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(s.isNull()).alias("nulls"),
                       F.count_if((s < 0.0) | (s > 1.0)).alias("outside")))
    per_day = (per_renter.groupBy("score_day")
               .agg(F.sum("n").cast("bigint").alias("rows"),
                    F.sum("nulls").cast("bigint").alias("null_scores"),
                    F.sum("outside").cast("bigint").alias("out_of_range"),
                    F.count_if(F.col("n") >= 2).cast("bigint").alias("repeated_renters")))
    versions = (dated.select("score_day", "model_version").distinct()
                .groupBy("score_day")
                .agg(F.array_sort(F.collect_list("model_version")).alias("versions")))
    return per_day.join(versions, "score_day", "left").select(
        "score_day", "rows", "null_scores", "out_of_range", "repeated_renters",
        F.coalesce("versions", F.array().cast("array<string>")).alias("versions"))


def write_checked_scores(scores: DataFrame, target: str,
                         score_col: str = CONVERSION_SCORE) -> tuple[DataFrame, DataFrame]:
    """Write the scores once, split into ``clean`` and ``quarantine`` and partitioned
    by scoring day; return the two parts, read back (either may be empty).

    One pass over the input writes both parts as a new generation of the table at
    ``target``. Valid rows keep their columns and values; the day partition lets later
    reads of one day skip the others.
    """
    quality = F.when(invalid_score(score_col), F.lit("quarantine")).otherwise(F.lit("clean"))
    write_generation(scores.withColumn("quality", quality).withColumn("score_day", utc_date("scored_at")),
                     target, ("quality", "score_day"))
    written = read_generation(scores.sparkSession, target, T.StructType([
        *scores.schema.fields, T.StructField("quality", T.StringType()), T.StructField("score_day", T.DateType())]))
    clean, bad = (written.where(F.col("quality") == part).drop("quality") for part in ("clean", "quarantine"))
    return clean, bad


def segment_scores(config_rows: list, score_tables: Mapping[str, DataFrame],
                   day: dt.date) -> DataFrame:
    """``(segment, renter_id)`` for every renter passing its segment's model on ``day``.

    Each configured table is filtered to the day and to its own column and
    threshold, then the narrow results are unioned.
    """
    parts = []
    for row in config_rows:
        table = score_tables[row.model_table]
        parts.append(passing_renters(table, day, row.score_col, row.score_threshold)
                     .select(F.lit(row.segment).alias("segment"), "renter_id"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def segment_audiences(profiles: DataFrame, activity: DataFrame, suppression: DataFrame,
                      config: DataFrame, passing: DataFrame, *, as_of: dt.datetime,
                      rules: AudienceRules = REACTIVATION) -> DataFrame:
    """All segment audiences in one plan: every audience rule except the status rule,
    with each profile row's status matched exactly to a configured segment.

    The activity is scanned and counted once for all segments; the configuration
    is joined by broadcast (its size is checked by the caller), and the passing
    scores are applied with a semi join on ``(segment, renter_id)``.
    """
    as_of = as_utc(as_of)
    searchers = frequent_searchers(activity, as_of=as_of, rules=rules)
    segments = F.broadcast(config.select(F.col("segment")).distinct())
    eligible = (profiles.where(inactive_rule(as_of, rules) & contactable_rule()
                               & consent_rule() & dnd_rule(as_of))
                .join(segments, F.col("subscription_status") == F.col("segment")))
    kept = exclude_suppressed(eligible.join(searchers, "renter_id"), suppression)
    kept = kept.join(passing, ["segment", "renter_id"], "left_semi")
    return kept.select(
        "segment", "renter_id", "email", "phone", "last_login",
        F.col("search_count").cast("bigint").alias("search_count"),
        days_since(as_of.date(), "last_login").alias("days_since_login"))


SEGMENT_FUNNEL_STEPS = ("segment", "intent", "inactive", "phone", "consent", "not_suppressed",
                        "dnd", "score")


def segment_funnel(profiles: DataFrame, activity: DataFrame, suppression: DataFrame,
                   config: DataFrame, passing: DataFrame, *, as_of: dt.datetime,
                   rules: AudienceRules = REACTIVATION) -> DataFrame:
    """Per configured segment, the profile rows left after each rule in order.

    Every profile row of a configured status is flagged once (left joins to
    the search counts, the distinct suppressed ids and the distinct passing
    ``(segment, renter_id)`` pairs, so no right side can multiply rows), then
    one aggregation per segment counts the rows passing every rule up to each
    step.
    """
    as_of = as_utc(as_of)
    searchers = frequent_searchers(activity, as_of=as_of, rules=rules) \
        .select("renter_id", F.lit(True).alias("_intent"))
    suppressed = (suppression.where(F.col("renter_id").isNotNull()).select("renter_id").distinct()
                  .withColumn("_suppressed", F.lit(True)))
    scored = passing.distinct().withColumn("_scored", F.lit(True))
    segments = F.broadcast(config.select("segment").distinct())
    flagged = (profiles.join(segments, F.col("subscription_status") == F.col("segment"))
               .join(searchers, "renter_id", "left")
               .join(suppressed, "renter_id", "left")
               .join(scored, ["segment", "renter_id"], "left"))
    checks = [
        F.coalesce(F.col("_intent"), F.lit(False)),
        F.coalesce(inactive_rule(as_of, rules), F.lit(False)),
        F.coalesce(contactable_rule(), F.lit(False)),
        consent_rule(),
        F.col("_suppressed").isNull(),
        F.coalesce(dnd_rule(as_of), F.lit(False)),
        F.coalesce(F.col("_scored"), F.lit(False)),
    ]
    passed = [F.lit(True)]
    for check in checks:
        passed.append(passed[-1] & check)
    counts = flagged.groupBy("segment").agg(
        *[F.count_if(p).cast("bigint").alias(f"s{i}") for i, p in enumerate(passed)])
    stack = ", ".join(f"{i}, '{name}', s{i}" for i, name in enumerate(SEGMENT_FUNNEL_STEPS))
    return counts.selectExpr("segment", f"stack({len(SEGMENT_FUNNEL_STEPS)}, {stack}) "
                             "as (step, rule, rows_left)") \
        .select("segment", F.col("step").cast("int"), "rule", F.col("rows_left").cast("bigint"))



def score_drift(scores: DataFrame, threshold: float,
                score_col: str = CONVERSION_SCORE) -> DataFrame:
    """Per UTC scoring day and model version: rows, NULL scores, the mean, minimum
    and maximum of the non-NULL scores, and the share of rows at or above
    ``threshold`` (a NULL score does not pass).

    One aggregation with a map-side partial step, so a version scoring a large
    share of the rows is pre-aggregated on every task.
    """
    s = F.col(score_col)
    return (scores.withColumn("score_day", utc_date("scored_at"))
            .groupBy("score_day", "model_version")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(s.isNull()).cast("bigint").alias("null_scores"),
                 F.avg(s).alias("mean_score"), F.min(s).alias("min_score"),
                 F.max(s).alias("max_score"),
                 (F.count_if(s >= F.lit(threshold)) / F.count(F.lit(1))).alias("share_passing")))
