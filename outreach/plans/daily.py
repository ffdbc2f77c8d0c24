"""The daily reactivation run as one Spark application.

Stages, each a Spark job whose result is written before the next starts:

1. with configured models, check that all their tables have scores for the run date;
   with model scores, find the scoring day to use (without scores for the run
   date the run stops here, unless older ones are allowed); build the audience,
   narrow it to renters with a passing score, and save it as the run date's
   snapshot (a re-run replaces it, also with zero rows);
2. count the snapshot as written and validate the count against the recent
   run history; a verdict other than ``ok`` stops the run, and nothing is
   sent or recorded;
3. send the snapshot (see ``plans.send``);
4. append one typed row to the run history;
5. compose the three-line summary message.

Any scheduler can repeat the whole run: the snapshot is replaced, the send
skips renters already in the ledger, and only the history append adds a row.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from outreach.functions.dates import run_instant
from outreach.functions.keys import campaign_id_for, snapshot_name_for
from outreach.functions.messages import run_message_text
from outreach.operators import history as hist
from outreach.operators.audience import build_audience
from outreach.operators.scores import (
    CONVERSION_SCORE, DEFAULT_THRESHOLD, ScoresNotReady, latest_scoring_day, narrow_by_scores, require_fresh,
    score_freshness)
from outreach.plans.send import SendSettings, send_campaign
from outreach.schemas import AUDIENCE_COLUMNS, CAMPAIGN_RUNS
from outreach.rules import DEFAULT_VALIDATION, REACTIVATION, AudienceRules, ValidationRules
from outreach.sources.snapshots import read_snapshot, write_snapshot


class AudienceRejected(RuntimeError):
    """The audience failed validation; the run stopped before sending. ``stage`` is its verdict row."""

    def __init__(self, stage: Row):
        self.stage = stage
        super().__init__(f"{stage.snapshot_name}: {stage.verdict} audience of "
                         f"{stage.row_count} rows (recent average {stage.avg_size})")


@dataclasses.dataclass(frozen=True)
class ScoreRules:
    """Which scores narrow the audience: a table of them, its score column and the least score.

    With ``fallback`` the latest earlier scoring day is used when the run date has none.
    """

    scores: DataFrame
    column: str = CONVERSION_SCORE
    threshold: float = DEFAULT_THRESHOLD
    fallback: bool = False

    def day(self, run_date: dt.date) -> dt.date:
        """The scoring day that a run uses; ScoresNotReady if there is none."""
        day = latest_scoring_day(self.scores, run_date)
        if day is None or day < run_date and not self.fallback:
            raise ScoresNotReady(f"no scores for {run_date} (latest: {day})")
        return day


@dataclasses.dataclass(frozen=True)
class ScoreTables:
    """The configured models (one row per segment) and their score tables by name."""

    config: DataFrame
    tables: Mapping[str, DataFrame]


@dataclasses.dataclass(frozen=True)
class DailyPaths:
    """Where a run reads and writes: snapshots, the ledger, the history and run folders."""

    snapshots: str
    ledger: str
    history: str
    runs: str


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The run history at ``path``; an empty, typed history when none is written yet."""
    try:
        return spark.read.schema(CAMPAIGN_RUNS).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], CAMPAIGN_RUNS)


def audience_stage(spark: SparkSession, profiles: DataFrame, activity: DataFrame,
                   suppression: DataFrame, history: DataFrame, snapshot_root: str,
                   run_date: dt.date, *, campaign_type: str = "sms_reactivation",
                   as_of: dt.datetime | None = None, rules: AudienceRules = REACTIVATION,
                   validation: ValidationRules = DEFAULT_VALIDATION,
                   narrow: Callable[[DataFrame], DataFrame] = lambda audience: audience) -> DataFrame:
    """Write the snapshot of the audience that ``narrow`` leaves, count it as written, and validate the count.

    Returns one row: ``run_date, snapshot_name, row_count, avg_size, verdict``.
    """
    as_of = as_of or run_instant(run_date)
    name = snapshot_name_for(run_date, campaign_type)
    write_snapshot(narrow(build_audience(profiles, activity, suppression, as_of=as_of, rules=rules))
                   .select(*AUDIENCE_COLUMNS), snapshot_root, name)
    count = read_snapshot(spark, snapshot_root, name).count()
    verdict = hist.validate(count, history, run_date, dataclasses.replace(validation, campaign_type=campaign_type))
    return verdict.select(F.lit(run_date).alias("run_date"), F.lit(name).alias("snapshot_name"),
                          "row_count", "avg_size", "verdict")


def run_campaign(spark: SparkSession, profiles: DataFrame, activity: DataFrame,
                 suppression: DataFrame, paths: DailyPaths, run_date: dt.date,
                 client_factory: Callable, *, campaign_type: str = "sms_reactivation",
                 as_of: dt.datetime | None = None, settings: SendSettings = SendSettings(),
                 rules: AudienceRules = REACTIVATION,
                 validation: ValidationRules = DEFAULT_VALIDATION,
                 clock: Callable[[], float] | None = None, scoring: ScoreRules | None = None,
                 models: ScoreTables | None = None) -> dict:
    """Run one day end to end; return the stage row, the summary and the message.

    With ``models``, the run stops before anything is built when any configured score
    table has no scores for the run date (ScoresNotReady).

    With ``scoring``, only renters with a passing score are sent to, and the result
    and the history row say whether the scores were older than the run date.

    Raises AudienceRejected (after writing the snapshot only) when the
    audience is empty or a spike.
    """
    if models is not None:
        require_fresh(score_freshness(models.config, models.tables, run_date))
    score_day = scoring.day(run_date) if scoring else None
    stale = None if score_day is None else score_day < run_date
    narrow = {} if scoring is None else {"narrow": lambda audience: narrow_by_scores(
        audience, scoring.scores, score_day, scoring.column, scoring.threshold)}
    history = read_history(spark, paths.history)
    stage = audience_stage(spark, profiles, activity, suppression, history, paths.snapshots,
                           run_date, campaign_type=campaign_type, as_of=as_of, rules=rules,
                           validation=validation, **narrow).first()
    if stage.verdict != "ok":
        raise AudienceRejected(stage)
    snapshot = read_snapshot(spark, paths.snapshots, stage.snapshot_name)
    campaign_id = campaign_id_for(run_date, campaign_type)
    run_dir = f"{paths.runs.rstrip('/')}/{campaign_id}-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    kwargs = {"clock": clock} if clock else {}
    result = send_campaign(spark, snapshot, paths.ledger, campaign_id, client_factory, run_dir,
                           settings, **kwargs)
    summary = result.summary.first()
    hist.append_history(hist.summary_to_history(result.summary, run_date, campaign_type),
                        paths.history, used_stale_scores=stale)
    message = run_message_text(run_date, summary.total_sent, summary.total_failed,
                               summary.total_skipped, summary.elapsed_seconds)
    return {"stage": stage, "summary": summary, "message": message, "run_dir": run_dir,
            "stopped": result.stopped, "campaign_id": campaign_id, "score_day": score_day,
            "used_stale_scores": stale}
