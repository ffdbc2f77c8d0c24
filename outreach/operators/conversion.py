"""A conversion model for segments that have none: trained on past activity, it scores every renter.

Every figure is taken as it was known at some cutoff: an event counts only if it had both
happened and been received by then. The model learns from earlier cutoffs, whose outcomes are
known by the run instant, and is applied to the run instant itself. All cutoffs are counted
in one pass over the activity, with partial sums before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions.dates import as_utc, days_before, ts_lit
from outreach.operators.scores import CONVERSION_SCORE
from outreach.rules import CONVERSION_EVENT
from outreach.schemas import RENTER_SEND_SCORES
from outreach.session import checkpoint_root

#: Days of activity that describe a renter, and the shorter time that shows current interest.
HISTORY_DAYS, RECENT_DAYS = 90, 14
#: Earlier cutoffs that the model learns from, one horizon apart.
CUTOFFS = 4
#: Events that are counted one by one; all others count as activity only.
COUNTED = ("search", "page_view", "application_start", "application_complete", "lease_signed")


def renter_features(activity: DataFrame, cutoffs: list[dt.datetime], known_by: dt.datetime,
                    event: str = CONVERSION_EVENT, days: int = 14) -> DataFrame:
    """What was known of each renter at each cutoff, and whether they converted in the ``days`` after it.

    Returns ``renter_id``, ``cutoff``, ``converted`` (as far as received by ``known_by``) and
    one column per feature; renters without events around a cutoff have no row for it.
    """
    at, received, cutoff = F.col("event_timestamp"), F.col("received_at"), F.col("cutoff")
    ago = (F.unix_micros("cutoff") - F.unix_micros("event_timestamp")) / 86_400e6
    seen = (at <= cutoff) & (received <= cutoff)
    outcome = (at > cutoff) & (ago >= -days) & (F.col("event_type") == event)
    rows = (activity.where(F.col("renter_id").isNotNull() & (received <= ts_lit(known_by)) & (at <= ts_lit(known_by))
                           & (at > ts_lit(days_before(min(cutoffs), HISTORY_DAYS))))
            .select("renter_id", "event_type", "event_timestamp", "received_at",
                    F.explode(F.array(*map(ts_lit, cutoffs))).alias("cutoff"))
            .where((seen & (ago < HISTORY_DAYS)) | outcome))

    def counted(name: str, condition) -> list:
        return [F.log1p(F.count_if(seen & condition)).alias(f"{name}_count"),
                F.log1p(F.count_if(seen & condition & (ago < RECENT_DAYS))).alias(f"{name}_recent"),
                F.coalesce(F.exp(-F.min(F.when(seen & condition, ago)) / RECENT_DAYS), F.lit(0.0)).alias(f"{name}_freshness")]

    features = counted("any", F.lit(True)) + [c for kind in COUNTED for c in counted(kind, F.col("event_type") == kind)]
    return rows.groupBy("renter_id", "cutoff").agg(F.max(F.coalesce(outcome, F.lit(False)).cast("double")).alias("converted"), *features)


def conversion_scores(profiles: DataFrame, activity: DataFrame, as_of: dt.datetime,
                      event: str = CONVERSION_EVENT, days: int = 14) -> DataFrame:
    """The chance of every renter in ``profiles`` to convert within ``days`` after ``as_of``.

    Of the profiles only the distinct renter ids are used, since other columns may have
    changed after ``as_of``. Rows are in the layout of a daily score table. Renters without
    activity get the chance of others like them. If nobody converted in the time learned
    from, all chances are 0.
    """
    as_of = as_utc(as_of)
    checkpoint_root(profiles.sparkSession)
    cutoffs = [days_before(as_of, days * i) for i in range(CUTOFFS + 1)]
    known = renter_features(activity, cutoffs, as_of, event, days)
    names = [c for c in known.columns if c not in ("renter_id", "cutoff")]
    renters = (profiles.where(F.col("renter_id").isNotNull()).select("renter_id").distinct()
               .withColumn("cutoff", F.explode(F.array(*map(ts_lit, cutoffs)))))
    table = renters.join(known, ["renter_id", "cutoff"], "left").fillna(0.0, names)
    table = VectorAssembler(inputCols=names[1:], outputCol="features").transform(table) \
        .select("renter_id", "cutoff", "converted", "features").checkpoint()
    learned = table.where(F.col("cutoff") < ts_lit(as_of))
    rate = learned.agg(F.avg("converted")).first()[0]
    scored = table.where(F.col("cutoff") == ts_lit(as_of))
    if rate is None or rate in (0.0, 1.0):
        chance = F.lit(rate or 0.0)
    else:
        model = LogisticRegression(labelCol="converted", regParam=1e-3, maxIter=50).fit(learned)
        scored, chance = model.transform(scored), vector_to_array("probability")[1]
    version = f"activity-logistic-{as_of:%Y%m%d}"
    return scored.select("renter_id", chance.alias(CONVERSION_SCORE), F.lit(version).alias("model_version"),
                         ts_lit(as_of).alias("scored_at")).select(*[f.name for f in RENTER_SEND_SCORES.fields])
