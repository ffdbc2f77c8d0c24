"""The reactivation audience and each of its rules as a DataFrame operator.

``build_audience`` is one lazy plan: filter the activity, count qualifying
events per renter (partial aggregation runs before the shuffle, so a renter
holding a large share of the events is pre-counted on every map task), join the
counts to the profiles, apply the profile rules (Catalyst pushes them below the
join and into the parquet scan), remove suppressed renters with an anti join
and project the six output columns. No rule needs Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.functions.dates import RUN_HOUR, as_utc, days_before, days_since, run_instant, ts_lit, utc_date
from outreach.rules import REACTIVATION, AudienceRules
from outreach.schemas import AUDIENCE_COLUMNS


def intent_events(activity: DataFrame, *, as_of: dt.datetime,
                  rules: AudienceRules = REACTIVATION) -> DataFrame:
    """Activity rows of the intent event type inside the look-back window.

    The type is compared exactly, so ``Search`` or `` search`` do not count; the
    lower bound is inclusive, there is no upper bound unless
    ``rules.until_as_of``, and a NULL time never qualifies.
    """
    cond = ((F.col("event_type") == rules.event_type)
            & (F.col("event_timestamp") >= ts_lit(days_before(as_of, rules.lookback_days))))
    if "event_date" in activity.columns:
        # the same bound on the day, which skips the older partitions of a dated store
        cond = cond & (F.col("event_date") >= F.lit(days_before(as_of, rules.lookback_days).date()))
    if rules.until_as_of:
        cond = cond & (F.col("event_timestamp") <= ts_lit(as_of))
    return activity.where(cond)


def event_counts(events: DataFrame) -> DataFrame:
    """Qualifying events per renter id; repeated rows count, NULL ids form one group."""
    return events.groupBy("renter_id").agg(F.count(F.lit(1)).alias("search_count"))


def daily_counts(events: DataFrame) -> DataFrame:
    """Events per renter, type and day, where a day lasts from one daily run to the next.

    Look-back windows begin at the time of the daily run, so they consist of whole such days.
    """
    day = utc_date(F.col("event_timestamp") - F.expr(f"interval {RUN_HOUR} hours"))
    return (events.where(F.col("event_timestamp").isNotNull()).groupBy("renter_id", "event_type", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("events")).select("renter_id", "event_type", "events", "day"))


def counts_in_window(counts: DataFrame, *, as_of: dt.datetime, rules: AudienceRules = REACTIVATION) -> DataFrame:
    """Qualifying events per renter id, from daily counts instead of events."""
    as_of = as_utc(as_of)
    if as_of != run_instant(as_of.date()) or rules.until_as_of:
        raise ValueError("daily counts only serve windows without an end that begin at the time of a daily run")
    first = days_before(as_of, rules.lookback_days).date()
    return (counts.where((F.col("event_type") == rules.event_type) & (F.col("day") >= F.lit(first)))
            .groupBy("renter_id").agg(F.sum("events").alias("search_count")))


def frequent(counts: DataFrame, rules: AudienceRules = REACTIVATION) -> DataFrame:
    return counts.where(F.col("search_count") >= rules.min_events)


def with_intent(profiles: DataFrame, frequent_searchers: DataFrame) -> DataFrame:
    """Profiles joined to the event counts; a NULL id never matches."""
    return profiles.join(frequent_searchers, on="renter_id", how="inner")


def inactive_rule(as_of: dt.datetime, rules: AudienceRules = REACTIVATION) -> Column:
    return F.col("last_login") < ts_lit(days_before(as_of, rules.inactive_days))


def status_rule(rules: AudienceRules = REACTIVATION) -> Column:
    return F.col("subscription_status").isin(*rules.statuses)


def contactable_rule() -> Column:
    """A phone is on file: neither NULL nor empty; nothing is trimmed or validated."""
    return F.col("phone").isNotNull() & (F.col("phone") != "")


def consent_rule() -> Column:
    """Explicit SMS consent; FALSE and NULL both fail."""
    return F.coalesce(F.col("sms_consent"), F.lit(False))


def dnd_rule(as_of: dt.datetime) -> Column:
    """Outside do-not-disturb: no window, or one that ended strictly before ``as_of``."""
    return F.col("dnd_until").isNull() | (F.col("dnd_until") < ts_lit(as_of))


def filter_inactive(profiles: DataFrame, *, as_of: dt.datetime,
                    rules: AudienceRules = REACTIVATION) -> DataFrame:
    return profiles.where(inactive_rule(as_of, rules))


def filter_status(profiles: DataFrame, rules: AudienceRules = REACTIVATION) -> DataFrame:
    return profiles.where(status_rule(rules))


def filter_contactable(profiles: DataFrame) -> DataFrame:
    return profiles.where(contactable_rule())


def filter_consent(profiles: DataFrame) -> DataFrame:
    return profiles.where(consent_rule())


def filter_dnd(profiles: DataFrame, *, as_of: dt.datetime) -> DataFrame:
    return profiles.where(dnd_rule(as_of))


def exclude_suppressed(profiles: DataFrame, suppression: DataFrame) -> DataFrame:
    """Profiles of renters with no suppression entry, whatever its reason or date.

    A left anti join: repeated entries never multiply rows, and an entry with a
    NULL id removes nobody (``NOT IN`` would remove everyone).
    """
    return profiles.join(suppression.select("renter_id"), on="renter_id", how="left_anti")


def login_recency(profiles: DataFrame, *, run_date: dt.date) -> DataFrame:
    return profiles.select("renter_id", "last_login",
                           days_since(run_date, "last_login").alias("days_since_login"))


def project_audience(df: DataFrame, run_date: dt.date | Column) -> DataFrame:
    return df.select("renter_id", "email", "phone", "last_login",
                     F.col("search_count").cast("bigint").alias("search_count"),
                     days_since(run_date, "last_login").alias("days_since_login"))


def frequent_searchers(activity: DataFrame, *, as_of: dt.datetime,
                       rules: AudienceRules = REACTIVATION) -> DataFrame:
    """Renters with enough qualifying events; ``activity`` holds events or their ``daily_counts``."""
    if "events" in activity.columns:
        return frequent(counts_in_window(activity, as_of=as_of, rules=rules), rules)
    return frequent(event_counts(intent_events(activity, as_of=as_of, rules=rules)), rules)


def build_audience(profiles: DataFrame, activity: DataFrame, suppression: DataFrame, *,
                   as_of: dt.datetime, rules: AudienceRules = REACTIVATION) -> DataFrame:
    """The audience: one row per qualifying profile row, with the six audience columns.

    ``activity`` holds events or their ``daily_counts``, which are far fewer rows.
    A renter with two qualifying profile rows appears twice; delivery decides
    what to do with such repeats.
    """
    as_of = as_utc(as_of)
    searchers = frequent_searchers(activity, as_of=as_of, rules=rules)
    eligible = profiles.where(inactive_rule(as_of, rules) & status_rule(rules)
                              & contactable_rule() & consent_rule() & dnd_rule(as_of))
    kept = exclude_suppressed(with_intent(eligible, searchers), suppression)
    return project_audience(kept, as_of.date()).select(*AUDIENCE_COLUMNS)


FUNNEL_STEPS = ("profiles", "intent", "inactive", "churned", "phone", "consent",
                "not_suppressed", "dnd")


def audience_funnel(profiles: DataFrame, activity: DataFrame, suppression: DataFrame, *,
                    as_of: dt.datetime, rules: AudienceRules = REACTIVATION) -> DataFrame:
    """Rows left after each rule, applied in order, in one pass over the joined rows.

    Each profile row is joined once to the counts and flagged for suppression
    by a left join to the distinct suppressed ids; one global aggregation then
    counts the rows that pass every rule up to each step.
    """
    as_of = as_utc(as_of)
    searchers = frequent_searchers(activity, as_of=as_of, rules=rules)
    suppressed = suppression.where(F.col("renter_id").isNotNull()).select("renter_id").distinct() \
        .withColumn("_suppressed", F.lit(True))
    flagged = (profiles.select(*[c for c in profiles.columns])
               .join(searchers.withColumn("_intent", F.lit(True)), "renter_id", "left")
               .join(suppressed, "renter_id", "left"))
    checks = [
        F.coalesce(F.col("_intent"), F.lit(False)),
        F.coalesce(inactive_rule(as_of, rules), F.lit(False)),
        F.coalesce(status_rule(rules), F.lit(False)),
        F.coalesce(contactable_rule(), F.lit(False)),
        consent_rule(),
        F.col("_suppressed").isNull(),
        F.coalesce(dnd_rule(as_of), F.lit(False)),
    ]
    passed = [F.lit(True)]
    for check in checks:
        passed.append(passed[-1] & check)
    counts = flagged.agg(*[F.count_if(p).cast("bigint").alias(f"s{i}") for i, p in enumerate(passed)])
    stack = ", ".join(f"{i}, '{name}', s{i}" for i, name in enumerate(FUNNEL_STEPS))
    return counts.selectExpr(f"stack({len(FUNNEL_STEPS)}, {stack}) as (step, rule, rows_left)") \
        .select(F.col("step").cast("int"), "rule", F.col("rows_left").cast("bigint"))
