"""A parquet ledger that is appended to and compacted without readers seeing a mix.

Layout under the ledger folder::

    <ledger>/version=00000/campaign=<digest>/part-*.parquet   first generation, appended to
    <ledger>/version=00001/...                                written by a compaction
    <ledger>/commits/part-*.parquet                           one row per committed generation

A generation counts once its row is in ``commits``, which is appended only
after the generation's own write job has committed. Readers always take the
newest committed generation; appends go into that generation as new files. A
compaction writes the next generation in full and then records it, so a
reader sees the old ledger or the new one, never part of each. Older
generations are left in place for the operator's retention policy.

Each campaign has a folder of its own, named by a digest of its id (an id may hold
any character). A send opens the files of its campaign only, however long the ledger is.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from outreach.operators.ledger import KEY, compact, new_sent_keys
from outreach.schemas import SENT_LEDGER

COMMITS_SCHEMA = "version int, committed_at timestamp"
NULL_KEY = "sent rows must carry a campaign_id and a renter_id"
RUNS_SCHEMA = "campaign_id string, run_dir string"
#: By ledger folder: the files of its commits table when last read, and the newest generation in them.
_read_commits: dict[str, tuple[frozenset[str], int | None]] = {}
STORED = T.StructType([*SENT_LEDGER.fields, T.StructField("records", T.LongType())])


def _commits_dir(ledger_dir: str) -> str:
    return f"{ledger_dir.rstrip('/')}/commits"


def _committed_versions(spark: SparkSession, ledger_dir: str) -> list[int]:
    """The newest committed generation number, read again only when the commits table has other files.

    Its files never change once written, so listing them, which starts no job, tells of any new commit.
    """
    try:
        commits = spark.read.schema(COMMITS_SCHEMA).parquet(_commits_dir(ledger_dir))
    except AnalysisException:
        return []
    files = frozenset(commits.inputFiles())
    known = _read_commits.get(ledger_dir)
    if known is None or known[0] != files:
        known = _read_commits[ledger_dir] = (files, commits.agg(F.max("version")).first()[0])
    return [] if known[1] is None else [known[1]]


def _record_commit(spark: SparkSession, ledger_dir: str, version: int) -> None:
    now = dt.datetime.now(dt.timezone.utc)
    (spark.createDataFrame([(version, now)], COMMITS_SCHEMA).coalesce(1)
     .write.mode("append").parquet(_commits_dir(ledger_dir)))


def _version_dir(ledger_dir: str, version: int) -> str:
    return f"{ledger_dir.rstrip('/')}/version={version:05d}"


def current_version(spark: SparkSession, ledger_dir: str) -> int | None:
    versions = _committed_versions(spark, ledger_dir)
    return versions[-1] if versions else None


def _campaign_folder(campaign_id: str) -> str:
    return f"campaign={hashlib.md5(campaign_id.encode()).hexdigest()}"


def append_folder(spark: SparkSession, ledger_dir: str, campaign_id: str) -> str:
    """The full URI of the folder to which rows of the campaign are appended now, in a ledger that has begun."""
    commit = spark.read.schema(COMMITS_SCHEMA).parquet(_commits_dir(ledger_dir)).inputFiles()[0]
    return f"{_version_dir(commit.rsplit('/', 2)[0], current_version(spark, ledger_dir))}/{_campaign_folder(campaign_id)}"


def _read_version(spark: SparkSession, ledger_dir: str, version: int, schema: T.StructType,
                  campaign_id: str | None = None) -> DataFrame:
    folder = _version_dir(ledger_dir, version)
    if campaign_id is None:
        return spark.read.schema(schema).parquet(folder).select(*schema.names)
    try:
        found = spark.read.schema(schema).parquet(f"{folder}/{_campaign_folder(campaign_id)}")
    except AnalysisException:  # nothing was sent under this campaign yet
        return spark.createDataFrame([], schema)
    return found.where(F.col("campaign_id") == F.lit(campaign_id))


def _write_rows(rows: DataFrame, folder: str, mode: str) -> None:
    (rows.withColumn("campaign", F.md5(F.col("campaign_id").cast("binary")))
     .write.mode(mode).partitionBy("campaign").parquet(folder))


def read_ledger(spark: SparkSession, ledger_dir: str, campaign_id: str | None = None) -> DataFrame:
    """The newest committed ledger, or one campaign's rows of it; empty but typed if there are none yet."""
    version = current_version(spark, ledger_dir)
    if version is None:
        return spark.createDataFrame([], SENT_LEDGER)
    return _read_version(spark, ledger_dir, version, SENT_LEDGER, campaign_id)


def note_run(spark: SparkSession, ledger_dir: str, campaign_id: str, run_dir: str) -> None:
    """Remember where a send of the campaign writes its outcomes."""
    (spark.createDataFrame([(campaign_id, run_dir)], RUNS_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{ledger_dir.rstrip('/')}/runs"))


def noted_runs(spark: SparkSession, ledger_dir: str, campaign_id: str) -> list[str]:
    """The folders of all earlier sends of the campaign."""
    try:
        runs = spark.read.schema(RUNS_SCHEMA).parquet(f"{ledger_dir.rstrip('/')}/runs")
    except AnalysisException:
        return []
    return sorted(r.run_dir for r in runs.where(F.col("campaign_id") == campaign_id).select("run_dir").distinct().collect())


def start_ledger(spark: SparkSession, ledger_dir: str, rows: DataFrame) -> None:
    """Begin a new ledger with the given rows as they are, repeats and NULL ids included."""
    _write_rows(rows.select(*SENT_LEDGER.names), _version_dir(ledger_dir, 0), "errorifexists")
    _record_commit(spark, ledger_dir, 0)


def append_sent(spark: SparkSession, ledger_dir: str, sent: DataFrame,
                sent_at_col: str = "sent_at", campaign_id: str | None = None, checked: bool = True) -> None:
    """Append ``(campaign_id, renter_id, sent_at)`` rows for keys the ledger lacks.

    Existing rows are never rewritten. NULL ids are refused, since a NULL key
    would match nobody and hide a send. When every row belongs to one known
    ``campaign_id`` (a send), only that campaign's files are opened. With ``checked=False``
    the caller knows that the ledger lacks the keys and that no key is repeated: the rows are
    written in one job that opens no ledger file, so a wave of a send costs the same after any
    number of waves.
    """
    if campaign_id is not None:
        sent = sent.where(F.col("campaign_id") == F.lit(campaign_id))
    rows = sent.select(*KEY, F.col(sent_at_col).cast("timestamp").alias("sent_at"))
    if checked:
        if rows.where(F.col("campaign_id").isNull() | F.col("renter_id").isNull()).limit(1).count():
            raise ValueError(NULL_KEY)
        fresh = new_sent_keys(read_ledger(spark, ledger_dir, campaign_id), rows)
        earliest = rows.groupBy(*KEY).agg(F.min("sent_at").alias("sent_at"))
        out = fresh.join(earliest, list(KEY), "inner").select(*[f.name for f in SENT_LEDGER.fields])
    else:
        out = rows.select(*[F.coalesce(k, F.raise_error(F.lit(NULL_KEY))).alias(k) for k in KEY], "sent_at")
    version = current_version(spark, ledger_dir)
    _write_rows(out, _version_dir(ledger_dir, 0 if version is None else version), "append")
    if version is None:
        _record_commit(spark, ledger_dir, 0)
    elif current_version(spark, ledger_dir) != version:
        # A compaction was committed meanwhile and may have missed these rows.
        append_sent(spark, ledger_dir, sent, sent_at_col, campaign_id)


def compact_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Rewrite the ledger as one row per key, keeping the first send time.

    Returns the compacted rows with their record counts, read back from the
    committed generation. Keys appended to the old generation while this runs are
    carried over after the commit.
    """
    version = current_version(spark, ledger_dir)
    if version is None:
        return compact(read_ledger(spark, ledger_dir))
    compacted = compact(_read_version(spark, ledger_dir, version, STORED))
    _write_rows(compacted.select(*KEY, F.col("first_sent_at").alias("sent_at"), "records")
                .repartitionByRange(*KEY).sortWithinPartitions(*KEY), _version_dir(ledger_dir, version + 1), "errorifexists")
    _record_commit(spark, ledger_dir, version + 1)
    late = _read_version(spark, ledger_dir, version, SENT_LEDGER).where("campaign_id is not null and renter_id is not null")
    append_sent(spark, ledger_dir, late)
    return (compact(_read_version(spark, ledger_dir, version + 1, STORED)).select(*KEY, F.col("first_sent_at").alias("sent_at"), "records")
            .select(*KEY, F.col("sent_at").alias("first_sent_at"), "records"))
