"""The text form of a sent key, ``<campaign_id>:<renter_id>``.

Inside the package the ledger is keyed by the two columns; the text form exists
for the legacy JSON sent logs. Splitting happens at the first ``:`` so a renter
id may itself contain ``:``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ":"


def dedup_key(campaign_id: str | Column, renter_id: str | Column) -> Column:
    """``campaign_id:renter_id``; NULL if either part is NULL (``concat``, not ``concat_ws``)."""
    c = F.col(campaign_id) if isinstance(campaign_id, str) else campaign_id
    r = F.col(renter_id) if isinstance(renter_id, str) else renter_id
    return F.concat(c, F.lit(SEPARATOR), r)


def key_campaign(key: str | Column) -> Column:
    """The part of a key before its first separator; NULL when there is none."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(F.instr(k, SEPARATOR) > 0, F.substring_index(k, SEPARATOR, 1))


def key_renter(key: str | Column) -> Column:
    """The part of a key after its first separator; NULL when there is none."""
    k = F.col(key) if isinstance(key, str) else key
    pos = F.instr(k, SEPARATOR)
    return F.when(pos > 0, k.substr(pos + 1, F.length(k)))


def campaign_id_for(run_date: dt.date, campaign_type: str) -> str:
    """The campaign id of one day's run: ``<campaign_type>_<YYYYMMDD>``."""
    return f"{campaign_type}_{run_date:%Y%m%d}"


def snapshot_name_for(run_date: dt.date, campaign_type: str) -> str:
    """The audience snapshot of one day's run: ``<campaign_type>_audience_<YYYYMMDD>``."""
    return f"{campaign_type}_audience_{run_date:%Y%m%d}"
