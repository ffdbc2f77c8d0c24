"""What texts brought about: credit for signed leases, and the effect of being texted at all."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions.dates import RUN_HOUR, ts_lit, utc_date
from outreach.functions.status import is_success
from outreach.operators.sequence import block_scan

#: Visits with this tag came through a link in a text, so the text keeps the credit.
TEXT_TAG = "sms"


def touches(activity: DataFrame, ledger: DataFrame) -> DataFrame:
    """Texts and tagged visits by renter and time, one per moment: texts first, then the smallest source."""
    texts = ledger.select("renter_id", F.col("sent_at").alias("at"), F.lit("text").alias("kind"), F.col("campaign_id").alias("source"))
    visits = (activity.where(F.col("utm_source").isNotNull() & (F.col("utm_source") != TEXT_TAG))
              .select("renter_id", F.col("event_timestamp").alias("at"), F.lit("visit").alias("kind"), F.col("utm_source").alias("source")))
    # "text" comes before "visit" in the order of the struct.
    return (texts.unionByName(visits).where(F.col("renter_id").isNotNull() & F.col("at").isNotNull())
            .groupBy("renter_id", "at").agg(F.min(F.struct("kind", "source")).alias("t")).select("renter_id", "at", "t.*"))


def lease_attribution(activity: DataFrame, ledger: DataFrame, days: int = 30) -> DataFrame:
    """Every signed lease with the last text or tagged visit before it, at most ``days`` times 24 hours earlier.

    Leases and touches are put in one order by time, and each lease takes the latest touch
    so far. That never pairs a lease with every touch, and a renter with very many of them
    is scanned day by day.
    """
    leases = (activity.where((F.col("event_type") == "lease_signed") & F.col("renter_id").isNotNull() & F.col("event_timestamp").isNotNull())
              .select("renter_id", F.col("event_timestamp").alias("at")).distinct())
    known = touches(activity, ledger).join(leases.select("renter_id").distinct(), "renter_id", "left_semi")
    line = known.withColumn("lease", F.lit(False)).unionByName(leases.withColumn("lease", F.lit(True)), allowMissingColumns=True)
    # A touch at the moment of the lease is not before it.
    seen = block_scan(line, ["renter_id"], utc_date("at"), ["at", F.desc("lease")],
                      F.when(~F.col("lease"), F.struct("at", "kind", "source")), "last", "max")
    near = F.when(F.col("last.at") >= F.col("at") - F.expr(f"interval {24 * days} hours"), F.col("last"))
    return (seen.where("lease").withColumn("last", near)
            .select("renter_id", F.col("at").alias("signed_at"), "last.kind", "last.source", F.col("last.at").alias("touched_at")))


def text_effect(attempts: DataFrame, ledger: DataFrame, activity: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per campaign, how many texted and untexted renters returned before the next daily run, and the lift.

    Untexted are those whose requests all failed: the campaign chose them like the others.
    The row without a campaign sums up the complete campaigns with both groups; its lift is
    the mean of theirs, weighted by how much both groups tell together.
    """
    tries = attempts.select("campaign_id", "attempted_at", is_success("status_code").alias("ok"), F.explode_outer("renter_ids").alias("renter_id"))
    people = tries.groupBy("campaign_id", "renter_id").agg(F.min(F.when(F.col("ok"), F.col("attempted_at"))).alias("texted_at"),
                                                           F.max("attempted_at").alias("last_at"))
    sent = ledger.select("campaign_id", "renter_id").distinct().withColumn("recorded", F.lit(True))
    # Days run from one daily run to the next. A renter returned if their last event of that day is later.
    hours = F.expr(f"interval {RUN_HOUR} hours")
    counted = F.col("renter_id").isNotNull() & (F.col("texted_at").isNotNull() | F.col("recorded").isNull())
    starts = (people.join(sent, ["campaign_id", "renter_id"], "left")
              .select("campaign_id", "renter_id", counted.alias("counted"), F.col("texted_at").isNotNull().alias("got"),
                      F.coalesce("texted_at", "last_at").alias("start"))
              .withColumn("day", utc_date(F.col("start") - hours)))
    day = utc_date(F.col("event_timestamp") - hours - F.expr("interval 1 microsecond"))
    last = (activity.where(F.col("renter_id").isNotNull() & F.col("event_timestamp").isNotNull())
            .groupBy("renter_id", day.alias("day")).agg(F.max("event_timestamp").alias("last")))
    back = F.coalesce(F.col("last") > F.col("start"), F.lit(False))
    ended = F.date_add("day", 1).cast("timestamp") + hours <= ts_lit(as_of)
    groups = {"texted": F.col("got"), "texted_returned": F.col("got") & back, "untexted": ~F.col("got"), "untexted_returned": ~F.col("got") & back}
    found = (starts.join(last, ["renter_id", "day"], "left").groupBy("campaign_id")
             .agg(*[F.count_if(F.col("counted") & g).alias(name) for name, g in groups.items()],
                  F.coalesce(F.min(F.when(F.col("counted"), ended)), F.lit(True)).alias("complete"))
             .withColumn("lift", F.expr("texted_returned / nullif(texted, 0) - untexted_returned / nullif(untexted, 0)")))
    weight = F.expr("texted * untexted / (texted + untexted)")
    whole = (found.where("complete and lift is not null")
             .agg(*[F.sum(name).alias(name) for name in groups], (F.sum(F.col("lift") * weight) / F.sum(weight)).alias("lift"))
             .where("texted is not null").withColumn("complete", F.lit(True)).withColumn("campaign_id", F.lit(None).cast("string")))
    columns = ["campaign_id", *groups, "lift", "complete"]
    return found.select(*columns).unionByName(whole.select(*columns))
