"""A reproducible shuffle of all rows into shards of equal row counts.

Every row gets a global row number, a Feistel network permutes the numbers,
and the permuted number gives both the shard and the slot inside it. Shards
therefore differ by one row at most, slots have no gaps, and the place of any
row follows from its number alone. Only column expressions run on the data.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outreach.session import checkpoint_root

#: Rows that are numbered together in one window group, on average.
ROWS_PER_BLOCK = 20_000
ROUNDS = 6
_FIRST_PRIME, _SECOND_PRIME = (1 << 31) - 1, (1 << 31) - 19


def round_keys(seed: int) -> list[tuple[int, int, int]]:
    """The constants of each Feistel round."""
    rng = random.Random(seed)
    return [tuple(rng.randrange(1 << 20, _SECOND_PRIME) for _ in range(3)) for _ in range(ROUNDS)]


def permute_halves(left, right, side: int, keys):
    """The number that a pass of the network makes of ``left * side + right``.

    The halves are integers or columns of them; no value exceeds 63 bits.
    """
    for a, b, c in keys:
        mixed = ((right * a + b) % _FIRST_PRIME) * c % _SECOND_PRIME
        left, right = right, (left + mixed) % side
    return left * side + right


def domain_side(rows: int) -> int:
    """The smallest number whose square holds all row numbers."""
    return math.isqrt(max(rows, 1) - 1) + 1


def permuted_number(number: int, rows: int, seed: int) -> int:
    """Where row ``number`` of ``rows`` goes: cycle walking repeats the pass until it is a row."""
    side, keys = domain_side(rows), round_keys(seed)
    number = permute_halves(*divmod(number, side), side, keys)
    while number >= rows:
        number = permute_halves(*divmod(number, side), side, keys)
    return number


def longest_walk(rows: int, seed: int) -> int:
    """Passes that the longest cycle walk takes.

    Walks go on only from the numbers beyond the last row, about twice the
    square root of the row count, so following those is exact.
    """
    side, keys = domain_side(rows), round_keys(seed)
    onward = {x: permute_halves(*divmod(x, side), side, keys) for x in range(rows, side * side)}
    entered = set(onward) - set(onward.values())
    longest = 0
    for x in entered:
        steps = 0
        while x >= rows:
            x, steps = onward[x], steps + 1
        longest = max(longest, steps)
    return 1 + longest


def number_rows(df: DataFrame, order: list[str], out: str, rows_per_block: int = ROWS_PER_BLOCK,
                ) -> tuple[DataFrame, int]:
    """Number all rows from 0 in an order that only their values decide; also their count.

    Rows are dealt to blocks by a hash of ``order`` and numbered inside their
    block; the small table of block sizes gives each block its first number.
    Exactly equal rows may swap numbers. The caller's rows are read twice.
    """
    rows = df.count()
    blocks = max(1, math.ceil(rows / rows_per_block))
    block = F.pmod(F.xxhash64(*order), F.lit(blocks))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (df.groupBy(block.alias("_block")).count()
              .select("_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")))
    inside = F.row_number().over(Window.partitionBy("_block").orderBy(*order))
    numbered = (df.withColumn("_block", block).withColumn(out, inside.cast("long") - 1)
                .join(firsts, "_block").withColumn(out, F.col(out) + F.col("_first"))
                .drop("_block", "_first"))
    return numbered, rows


def assign_shards(df: DataFrame, key: str, text: str, shards: int, seed: int = 17) -> DataFrame:
    """Give every row a shard and a slot in it, with shard sizes one row apart at most.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``shard`` and ``slot``. A null text counts as empty; null and repeated keys
    are rows like any other, and rows that are equal in all three values may
    swap places. An empty table gives an empty result; other columns are ignored.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    checkpoint_root(df.sparkSession)
    slim = df.select(F.col(key).alias("_key"), (F.octet_length(content) + 16).cast("long").alias("size"),
                     F.crc32(F.encode(content, "UTF-8")).alias("text_crc32")).checkpoint()
    numbered, rows = number_rows(slim, ["_key", "size", "text_crc32"], "_place")
    side, keys = domain_side(rows), round_keys(seed)
    placed = numbered
    for step in range(longest_walk(rows, seed)):
        moved = permute_halves(F.expr(f"_place div {side}"), F.col("_place") % side, side, keys)
        placed = placed.withColumn(
            "_place", moved if step == 0 else F.when(F.col("_place") < rows, F.col("_place")).otherwise(moved))
    return placed.select(F.col("_key").alias(key), "size", "text_crc32",
                         (F.col("_place") % shards).cast("int").alias("shard"),
                         F.expr(f"_place div {shards}").alias("slot"))
