"""The three-line run summary posted after each reactivation run.

Its layout, with the em dash U+2014 after the title::

    :envelope: *SMS Reactivation* — 2026-02-01
    Sent: 15000 | Failed: 120 | Skipped (deduped): 880
    Elapsed: 5400.2s

Seconds are rounded to one decimal from the exact value of the stored double,
halves to even. The fraction is scaled by a power of two to a whole number, which
loses nothing that can matter, and is then divided in whole numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TITLE = ":envelope: *SMS Reactivation* — "


_SCALE_BITS = 57


def one_decimal(value: Column) -> Column:
    """A number of 0 or more as text with one decimal, rounded as Python's ``:.1f`` does."""
    scale = 1 << _SCALE_BITS
    whole = F.floor(value)
    tenfold = ((value - whole) * F.lit(float(scale))).cast("long") * 10
    rest = tenfold % scale
    below = F.shiftright(tenfold, _SCALE_BITS)
    up = (rest > scale // 2) | ((rest == scale // 2) & (below % 2 == 1))
    tenths = whole * 10 + below + F.when(up, 1).otherwise(0)
    return F.when(value.isNotNull(), F.format_string("%d.%d", F.floor(tenths / 10), tenths % 10))


def run_message(run_date: str | Column, sent: str | Column, failed: str | Column,
                skipped: str | Column, elapsed_seconds: str | Column) -> Column:
    def col(c):
        return F.col(c) if isinstance(c, str) else c
    return F.format_string(
        TITLE + "%s\nSent: %d | Failed: %d | Skipped (deduped): %d\nElapsed: %ss",
        F.date_format(col(run_date), "yyyy-MM-dd"), col(sent), col(failed), col(skipped),
        one_decimal(col(elapsed_seconds)))


def run_message_text(run_date, sent: int, failed: int, skipped: int, elapsed_seconds: float) -> str:
    """The same message built on the driver from a one-row summary."""
    return (f"{TITLE}{run_date:%Y-%m-%d}\nSent: {sent} | Failed: {failed} | "
            f"Skipped (deduped): {skipped}\nElapsed: {elapsed_seconds:.1f}s")
