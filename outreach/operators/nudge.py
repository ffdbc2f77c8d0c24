"""The search nudge: renters who keep searching but have not applied.

The rules on contact are those of the reactivation audience; last login and subscription
status don't matter. The message names the property that a renter looked for most, so this
audience carries its own fields, and delivery hands all of them to the provider.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions.dates import as_utc
from outreach.operators.audience import (
    consent_rule, contactable_rule, dnd_rule, exclude_suppressed, intent_events)
from outreach.rules import CONVERSION_EVENT, REACTIVATION, AudienceRules


def search_interest(searches: DataFrame) -> DataFrame:
    """Per renter: searches, the latest one, and the property searched for most.

    Equal counts go to the smallest property id by code point; a renter whose searches name
    no property has NULL. Searches are first counted per renter and property, so a renter
    with very many of them reaches the second step as a few rows.
    """
    by_property = (searches.where(F.col("renter_id").isNotNull()).groupBy("renter_id", "property_id")
                   .agg(F.count("*").alias("n"), F.max("event_timestamp").alias("latest")))
    first = F.when(F.col("property_id").isNotNull(), F.struct(-F.col("n"), "property_id"))
    return by_property.groupBy("renter_id").agg(
        F.sum("n").alias("search_count"), F.max("latest").alias("last_search_at"),
        F.min(first)["property_id"].alias("property_id"))


def search_nudge_audience(profiles: DataFrame, activity: DataFrame, suppression: DataFrame, *,
                          as_of: dt.datetime, rules: AudienceRules = REACTIVATION) -> DataFrame:
    """One row per renter with enough searches and no application in the look-back window.

    Columns: ``renter_id, phone, search_count, last_search_at, property_id``. If several of
    a renter's profile rows may be contacted, the phone is that of the newest.
    """
    as_of = as_utc(as_of)
    interest = search_interest(intent_events(activity, as_of=as_of, rules=rules)).where(F.col("search_count") >= rules.min_events)
    applied = intent_events(activity, as_of=as_of, rules=dataclasses.replace(rules, event_type=CONVERSION_EVENT))
    reachable = profiles.where(contactable_rule() & consent_rule() & dnd_rule(as_of))
    phones = (exclude_suppressed(reachable, suppression).groupBy("renter_id")
              .agg(F.max(F.struct("created_at", "phone"))["phone"].alias("phone")))
    return (interest.join(applied.select("renter_id").distinct(), "renter_id", "left_anti").join(phones, "renter_id")
            .select("renter_id", "phone", "search_count", "last_search_at", "property_id"))
