"""Audits of the profile and activity inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.schemas import PROFILE_COLUMNS


def profile_duplicates(profiles: DataFrame) -> DataFrame:
    """Renters with two or more profile rows, with their row and distinct-row counts.

    Two aggregations with map-side combine: distinct rows per renter first
    (NULLs group together), then counts per renter. A renter with very many
    rows is pre-aggregated on each map task and never gathered as a list.
    """
    rows = profiles.where(F.col("renter_id").isNotNull())
    per_row = rows.groupBy(*PROFILE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("renter_id")
            .agg(F.sum("_n").cast("bigint").alias("profile_rows"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("profile_rows") >= 2))


def approx_searchers_by_channel(events: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct renters per channel (NULL channel is its own group).

    HyperLogLog++ sketches merge across partitions, so the cost stays one pass
    with fixed memory per group; a relative standard deviation of 1% keeps the
    estimate well inside 5% of the exact count.
    """
    return (events.where(F.col("renter_id").isNotNull())
            .groupBy("channel")
            .agg(F.approx_count_distinct("renter_id", rsd=relative_sd).cast("double")
                 .alias("approx_renters")))


def suppression_growth(suppression: DataFrame) -> DataFrame:
    """New suppression entries per UTC day and reason, with the renters they cover.

    Exact repeats count as separate entries; entries without a time are left
    out, since they cannot be dated.
    """
    dated = suppression.where(F.col("suppressed_at").isNotNull()) \
        .withColumn("day", F.to_date("suppressed_at"))
    return dated.groupBy("day", "suppression_reason").agg(
        F.count(F.lit(1)).alias("entries"), F.countDistinct("renter_id").alias("renters"))
