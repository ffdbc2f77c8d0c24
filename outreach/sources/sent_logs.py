"""Legacy JSON sent logs: import into the ledger and export from it.

A sent log is one text file holding a JSON array of ``"<campaign_id>:<renter_id>"``
strings; ``[]`` is a valid empty log. Import is strict: a body that is not such
an array (truncated, empty text, or with a key lacking ``:``) is rejected with a
reason, never read as "nobody was sent". The import reports every rejected
file and only then fails.

Export writes one file per campaign. The key set of a campaign is deduplicated
and JSON-encoded in hash shards, so no single task encodes a whole campaign;
only the final concatenation of the shard texts meets in one row, which the
one-file-per-campaign format requires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outreach.functions.keys import SEPARATOR, dedup_key, key_campaign, key_renter
from outreach.sources.ledger_store import append_sent

KEYS_TYPE = T.ArrayType(T.StringType())
EXPORT_SHARDS = 64
#: One JSON string; the possessive repeats keep long logs from being tried twice.
JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
#: Characters of one exported body; a row can hold about two billion.
BODY_MOST = 2_000_000_000


class RejectedSentLogs(ValueError):
    """One or more sent logs are damaged; ``rejected`` lists (log_path, reason)."""

    def __init__(self, rejected: list[tuple[str, str]]):
        self.rejected = rejected
        lines = "\n".join(f"  {path}: {reason}" for path, reason in rejected)
        super().__init__(f"{len(rejected)} sent log(s) rejected:\n{lines}")


def read_sent_logs(spark: SparkSession, path_glob: str) -> DataFrame:
    """Read JSON sent-log files as ``(log_path, body)``, one row per file.

    ``wholetext`` keeps each file one row, and an empty file still yields a row
    with empty text, so it is rejected rather than silently skipped.
    """
    return (spark.read.option("wholetext", True).text(path_glob)
            .select(F.input_file_name().alias("log_path"), F.col("value").alias("body")))


def parse_sent_logs(logs: DataFrame) -> DataFrame:
    """Each log with its parsed keys and, for a damaged log, the reason it is rejected.

    Output: ``log_path, keys array<string>, reason string`` (``reason`` NULL when valid).
    """
    body = F.col("body")
    trimmed = F.regexp_replace(body, r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    parsed = F.from_json(body, KEYS_TYPE, {"mode": "PERMISSIVE"})
    # With each string cut down to one quote, an array of strings is [",",...,"] and nothing else.
    outline = F.regexp_replace(F.regexp_replace(body, JSON_STRING, '"'), r"[ \t\r\n]+", "")
    commas = F.greatest(F.floor((F.length(outline) - 3) / 2).cast("int"), F.lit(0))
    is_array_text = (outline == "[]") | (outline == F.concat(F.lit("["), F.repeat(F.lit('",'), commas), F.lit('"]')))
    bad_key = F.exists(F.col("keys"), lambda k: k.isNull() | (F.instr(k, SEPARATOR) == 0))
    return (logs.select("log_path", body, parsed.alias("keys"), is_array_text.alias("_shape"))
            .select("log_path", "keys", F.when(body.isNull() | (trimmed == ""), F.lit("empty text"))
                    .when(~F.col("_shape") | F.col("keys").isNull(),
                          F.lit("not a JSON array of strings"))
                    .when(bad_key, F.lit("key without ':' separator"))
                    .alias("reason")))


def imported_keys(parsed: DataFrame) -> DataFrame:
    """Distinct ``(campaign_id, renter_id)`` of the valid logs, split at the first ``:``."""
    keys = (parsed.where(F.col("reason").isNull())
            .select(F.explode("keys").alias("key")))
    return (keys.select(key_campaign("key").alias("campaign_id"),
                        key_renter("key").alias("renter_id"))
            .distinct())


def rejected_logs(parsed: DataFrame) -> list[tuple[str, str]]:
    """(log_path, reason) of every rejected log; one small row per damaged file."""
    rows = (parsed.where(F.col("reason").isNotNull()).select("log_path", "reason")
            .orderBy("log_path").collect())
    return [(r.log_path, r.reason) for r in rows]


def import_sent_logs(spark: SparkSession, logs: DataFrame, ledger_dir: str,
                     accept_rejected: bool = False) -> list[tuple[str, str]]:
    """Append the pairs of the logs to the ledger and return the rejected logs with their reasons.

    If any log is rejected, nothing is appended and RejectedSentLogs lists them all,
    unless the caller accepts that those logs add nothing.
    """
    parsed = parse_sent_logs(logs)
    rejected = rejected_logs(parsed)
    if rejected and not accept_rejected:
        raise RejectedSentLogs(rejected)
    append_sent(spark, ledger_dir, imported_keys(parsed).withColumn("sent_at", F.lit(None).cast("timestamp")))
    return rejected


def export_bodies(ledger: DataFrame, shards: int = EXPORT_SHARDS) -> DataFrame:
    """One legacy JSON body per campaign: ``campaign_id, key_count, body``.

    Keys are deduplicated and encoded per (campaign, hash shard); the shard
    texts are then joined into one array text per campaign. A campaign whose text
    would not fit into one row stops the export with an error.
    """
    pairs = ledger.select("campaign_id", "renter_id").distinct()
    shard = F.pmod(F.xxhash64("renter_id"), F.lit(shards))
    encoded = (pairs.groupBy("campaign_id", shard.alias("_shard"))
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.to_json(F.collect_list(dedup_key("campaign_id", "renter_id"))).alias("_json")))
    inner = F.expr("substring(_json, 2, length(_json) - 2)")
    sizes = encoded.groupBy("campaign_id").agg(F.sum(F.octet_length("_json")).alias("_size"))
    if sizes.where(F.col("_size") > BODY_MOST).limit(1).count():
        raise ValueError("a campaign has too many sent keys for one log file")
    return (encoded.groupBy("campaign_id")
            .agg(F.sum("_n").cast("bigint").alias("key_count"),
                 F.concat(F.lit("["), F.concat_ws(",", F.collect_list(inner)), F.lit("]"))
                 .alias("body")))


def write_sent_logs(bodies: DataFrame, out_dir: str) -> None:
    """Write one text file per campaign under ``out_dir/campaign_id=<id>/``.

    ``out_dir`` must not exist yet: an export never replaces earlier files.
    """
    (bodies.select("campaign_id", "body").repartition("campaign_id")
     .write.mode("errorifexists").partitionBy("campaign_id").text(out_dir))
