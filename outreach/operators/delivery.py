"""Cutting pending recipients into provider requests, and describing what is left to send.

Batches are numbered in ``renter_id`` order (code-point order, as Spark
compares strings), ``batch_size`` renters each, so a re-run over the same
pending set gives the same requests whatever the input order or partitioning.

A global ``row_number()`` would sort every pending renter in one task. Instead
the renters are range-partitioned on ``renter_id``, sorted within each
partition and numbered there; the range bounds come from sampling, so the
numbered rows are checkpointed to fix them. A table with one row per partition
gives each partition the count of the partitions before it, and that offset
turns local numbers into global ones. The offset table has as many rows as
partitions, so it is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outreach.session import checkpoint_root

BATCH_SIZE = 100
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_in_order(df: DataFrame, order_col: str | list[str],
                    partitions: int | None = None) -> DataFrame:
    """Add ``row_index``: the 0-based position of each row in ``order_col`` order.

    ``order_col`` (a column or a list of columns) should order the rows
    totally; rows that tie must be identical for the numbering to repeat
    exactly. The numbering is exact, and no task ever sorts
    more than one range partition; ``partitions`` defaults to the session's
    shuffle partition count.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [order_col] if isinstance(order_col, str) else list(order_col)
    local = (df.repartitionByRange(partitions, *cols)
             .sortWithinPartitions(*cols)
             .withColumn("_part", F.spark_partition_id())
             .withColumn("_local", F.monotonically_increasing_id()
                         - F.shiftleft(F.col("_part").cast("long"), _LOCAL_BITS))
             .checkpoint())
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn("row_index", (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))


def assign_batches(pending: DataFrame, batch_size: int = BATCH_SIZE,
                   partitions: int | None = None,
                   order_cols: tuple[str, ...] = ("renter_id",)) -> DataFrame:
    """Every pending row with ``batch_id`` and ``position`` inside its batch.

    All batches hold ``batch_size`` recipients except the last. Rows are taken
    in ``order_cols`` order; when a renter may have several rows, pass all the
    audience columns so the order stays total.
    """
    numbered = number_in_order(pending, list(order_cols), partitions)
    return (numbered
            .withColumn("batch_id", F.floor(F.col("row_index") / F.lit(batch_size)).cast("bigint"))
            .withColumn("position", (F.col("row_index") % F.lit(batch_size)).cast("int"))
            .drop("row_index"))


def batch_payloads(assigned: DataFrame, campaign_id: str) -> DataFrame:
    """One request per batch: all fields of its recipients, in position order.

    Each group holds at most one batch of rows, so collecting it is bounded.
    """
    own = ("batch_id", "position", "skipped_rows")
    fields = F.struct(*[F.col(c) for c in assigned.columns if c not in own])
    grouped = (assigned.groupBy("batch_id")
               .agg(F.array_sort(F.collect_list(F.struct(F.col("position").alias("p"),
                                                          fields.alias("r")))).alias("_rows")))
    return grouped.select(F.lit(campaign_id).alias("campaign_id"), "batch_id",
                          F.transform("_rows", lambda x: x["r"]).alias("recipients"))


def batch_plan(assigned: DataFrame) -> DataFrame:
    """One row per batch: its size and its first and last renter id."""
    return (assigned.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("recipients"),
                 F.min("renter_id").alias("first_renter_id"),
                 F.max("renter_id").alias("last_renter_id")))
