"""Checks by phone number: accounts that share a number share its opt-outs and its texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.operators.ledger import sent_renters


def phone_number(phone: str) -> Column:
    """The ten digits of a North American number however it is written; NULL if there are not ten.

    Digits count up to the first letter, which begins an extension; a leading country code 1 is dropped.
    """
    digits = F.regexp_replace(F.regexp_extract(phone, r"^[^A-Za-z]*", 0), "[^0-9]", "")
    ten = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)
    return F.when(F.length(ten) == 10, ten)


def phone_check(audience: DataFrame, profiles: DataFrame, suppression: DataFrame, ledger: DataFrame, campaign_id: str) -> DataFrame:
    """One row per phone number of the audience: its renters, and whether a text is due to it.

    The verdict is ``unusable`` without a number, ``suppressed`` if any account with the number
    opted out, ``sent`` if any was texted under the campaign, else ``pending``.
    """
    owners = profiles.select("renter_id", phone_number("phone").alias("phone_number")).where("phone_number is not null")

    def numbers_of(renters: DataFrame, name: str) -> DataFrame:
        return owners.join(renters, "renter_id", "left_semi").select("phone_number").distinct().withColumn(name, F.lit(True))

    numbers = (audience.groupBy(phone_number("phone").alias("phone_number"))
               .agg(F.array_sort(F.collect_set("renter_id")).alias("renter_ids")))
    verdict = (F.when(F.col("phone_number").isNull(), "unusable").when(F.col("suppressed"), "suppressed")
               .when(F.col("sent"), "sent").otherwise("pending"))
    return (numbers.join(numbers_of(suppression.select("renter_id"), "suppressed"), "phone_number", "left")
            .join(numbers_of(sent_renters(ledger, campaign_id), "sent"), "phone_number", "left")
            .select("phone_number", "renter_ids", verdict.alias("verdict")))
