"""Running totals and positions over ordered rows, without a single-task window.

A window ordered over a whole group (``Window.partitionBy(g).orderBy(o)``)
runs each group in one task; a campaign with millions of batches, or a run
date with a third of all recipients, would land on one executor. Here every
group is cut into blocks whose order agrees with the row order (for example
``batch_id // 4096``, or the top bits of a hash). Rows are scanned inside
their block with a bounded window, each block is reduced to one summary row,
and the small table of block summaries is scanned per group to give each
block the carry of the blocks before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGG = {"sum": F.sum, "max": F.max}


def block_scan(df: DataFrame, group_cols: Sequence[str], block: Column,
               order_cols: Sequence[str | Column], value: Column, out: str,
               how: str = "sum") -> DataFrame:
    """Add ``out``: the running ``how`` (sum or max) of ``value`` up to and including each row.

    ``block`` must never decrease along ``order_cols`` within a group, and it
    should bound the rows per block; ``order_cols`` must order rows totally.
    NULL values are skipped by both aggregates.
    """
    fn = _AGG[how]
    groups = list(group_cols)
    staged = df.withColumn("_blk", block).withColumn("_v", value)
    inside = (Window.partitionBy(*groups, "_blk").orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = staged.withColumn("_local", fn("_v").over(inside))
    before = (Window.partitionBy(*groups).orderBy("_blk")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = (staged.groupBy(*groups, "_blk").agg(fn("_v").alias("_blk_total"))
             .select(*groups, "_blk", fn("_blk_total").over(before).alias("_carry")))
    joined = local.join(carry, [*groups, "_blk"], "left")
    if how == "sum":
        total = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    else:
        total = F.greatest(F.col("_local"), F.col("_carry"))
    return joined.withColumn(out, total).drop("_blk", "_v", "_local", "_carry")
