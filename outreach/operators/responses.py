"""What renters did after a given moment: the join behind campaign results and score checks.

The question is whether a renter has an event later than some start and at most a few
days after it. Joining every start to every event would pair a busy renter's events with
all their starts. Instead the events are first reduced to the first and last time of each
day, which Spark does before the shuffle; that is enough to answer the question exactly,
because a span of whole days never begins and ends on the same day. A renter then has one
short list, however many events there were.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.functions.dates import as_utc, ts_lit, utc_date
from outreach.rules import CONVERSION_EVENT

OPT_OUT_REASONS = ("unsubscribed", "complained")
BINS = 10


def day_spans(events: DataFrame, at: str, kinds: Mapping[str, Column]) -> DataFrame:
    """Each renter's days with events: ``renter_id`` and ``days``, a list of the first and last
    time of every kind of event on a day (``<kind>_first``, ``<kind>_last``, NULL without one)."""
    times = [f(F.when(kind, F.col(at))).alias(f"{name}_{end}")
             for name, kind in kinds.items() for end, f in (("first", F.min), ("last", F.max))]
    days = events.where(F.col("renter_id").isNotNull() & F.col(at).isNotNull()).groupBy("renter_id", utc_date(at).alias("_day")).agg(*times)
    return days.groupBy("renter_id").agg(F.collect_list(F.struct(*[c for c in days.columns if c not in ("renter_id", "_day")])).alias("days"))


def responses(starts: DataFrame, start: str, events: DataFrame, at: str, kinds: Mapping[str, Column],
              days: int) -> DataFrame:
    """Every row of ``starts`` with a flag per kind of event: did its renter have one later than
    ``start`` and at most exactly ``days`` (1 or more) times 24 hours after it?

    Only events in the time that the starts cover are read. NULL ids and times match nothing,
    and repeated events change nothing.
    """
    if days < 1:
        raise ValueError("days must be 1 or more")
    span = F.expr(f"interval {24 * days} hours")
    first, last = starts.agg(F.min(start), F.max(F.col(start) + span)).first()
    within = (F.col(at) > ts_lit(first)) & (F.col(at) <= ts_lit(last)) if first else F.lit(False)
    seen = day_spans(events.where(within), at, kinds)

    def met(kind: str) -> Column:
        on_day = F.exists("days", lambda d: (d[f"{kind}_last"] > F.col(start)) & (d[f"{kind}_first"] <= F.col(start) + span))
        return F.coalesce(on_day, F.lit(False)).alias(kind)

    return starts.join(seen, "renter_id", "left").select(*starts.columns, *map(met, kinds))


def campaign_results(ledger: DataFrame, activity: DataFrame, suppression: DataFrame, as_of: dt.datetime,
                     days: int = 7) -> DataFrame:
    """Per campaign: its recipients, and how many returned, applied, leased or opted out within ``days``.

    A recipient's time runs from their first send under the campaign; ``complete`` says whether
    it has ended for all of them by ``as_of``.
    """
    sent = (ledger.where(F.col("renter_id").isNotNull()).groupBy("campaign_id", "renter_id")
            .agg(F.min("sent_at").alias("sent_at")))
    events = (activity.select("renter_id", F.col("event_timestamp").alias("at"), F.coalesce("event_type", F.lit("")).alias("event"))
              .unionByName(suppression.where(F.col("suppression_reason").isin(*OPT_OUT_REASONS))
                           .select("renter_id", F.col("suppressed_at").alias("at"), F.lit(None).cast("string").alias("event"))))
    kinds = {"returned": F.col("event").isNotNull(), "applied": F.col("event") == CONVERSION_EVENT,
             "leased": F.col("event") == "lease_signed", "opted_out": F.col("event").isNull()}
    ended = F.max("sent_at") + F.expr(f"interval {24 * days} hours") <= ts_lit(as_utc(as_of))
    return (responses(sent, "sent_at", events, "at", kinds, days).groupBy("campaign_id")
            .agg(F.count("*").alias("recipients"), *[F.count_if(k).alias(k) for k in kinds],
                 F.coalesce(ended, F.lit(False)).alias("complete")))


def usable_scores(scores: DataFrame, score_col: str, segment: str, before: dt.datetime) -> DataFrame:
    """A model's distinct scores from 0 to 1 that were made by ``before``, in a common layout."""
    return (scores.where(F.col(score_col).between(0.0, 1.0) & (F.col("scored_at") <= ts_lit(before))).distinct()
            .select(F.lit(segment).alias("segment"), "renter_id", "model_version", F.col(score_col).alias("score"), "scored_at"))


def score_calibration(scores: DataFrame, activity: DataFrame, days: int = 3) -> DataFrame:
    """Per segment, model version and tenth of the score range: mean score and share that converted.

    ``scores`` is in the layout of ``usable_scores``. A score converts when its renter starts an
    application later than the score and at most ``days`` after it.
    """
    # Compared with each bound, since multiplying by ten can round a score up into the next bin.
    bin_of = sum(((F.col("score") >= F.lit(k / BINS)).cast("int") for k in range(1, BINS)), F.lit(0))
    met = responses(scores, "scored_at", activity.where(F.col("event_type") == CONVERSION_EVENT), "event_timestamp",
                    {"converts": F.lit(True)}, days)
    return (met.groupBy("segment", "model_version", bin_of.alias("bin"))
            .agg(F.count("*").alias("scores"), F.avg("score").alias("mean_score"), F.count_if("converts").alias("converted"))
            .withColumn("conversion_rate", F.col("converted") / F.col("scores")))
