"""Declared schemas of the input tables and of the tables this package writes.

No table declares keys or NOT NULL, so every field is nullable. Ids and
enumerations are case-sensitive strings that are never trimmed.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, TS, B, L, I, D, DT = (T.StringType(), T.TimestampType(), T.BooleanType(), T.LongType(),
                         T.IntegerType(), T.DoubleType(), T.DateType())

RENTER_ACTIVITY = _schema(
    ("renter_id", S), ("event_type", S), ("event_timestamp", TS), ("property_id", S),
    ("channel", S), ("utm_source", S), ("received_at", TS))

RENTER_PROFILES = _schema(
    ("renter_id", S), ("email", S), ("phone", S), ("last_login", TS),
    ("subscription_status", S), ("sms_consent", B), ("email_consent", B),
    ("dnd_until", TS), ("created_at", TS))

SUPPRESSION_LIST = _schema(
    ("renter_id", S), ("suppression_reason", S), ("suppressed_at", TS))

RENTER_SEND_SCORES = _schema(
    ("renter_id", S), ("predicted_conversion_probability", D), ("model_version", S),
    ("scored_at", TS))

APPLICANT_SEND_SCORES = _schema(
    ("renter_id", S), ("apply_probability", D), ("model_version", S), ("scored_at", TS))

SENT_LEDGER = _schema(("campaign_id", S), ("renter_id", S), ("sent_at", TS))

SENT_LOGS = _schema(("log_path", S), ("body", S))

SEND_ATTEMPTS = _schema(
    ("campaign_id", S), ("batch_id", L), ("attempt", I), ("renter_ids", T.ArrayType(S, True)),
    ("status_code", I), ("error", S), ("attempted_at", TS), ("delay_seconds", D))

CAMPAIGN_RUNS = _schema(
    ("run_date", DT), ("campaign_type", S), ("audience_size", L), ("total_sent", L),
    ("total_failed", L), ("total_skipped", L), ("elapsed_seconds", D))

MODEL_CONFIG = _schema(
    ("segment", S), ("model_table", S), ("score_col", S), ("score_threshold", D))

AUDIENCE = _schema(
    ("renter_id", S), ("email", S), ("phone", S), ("last_login", TS),
    ("search_count", L), ("days_since_login", L))

SEND_SUMMARY = _schema(
    ("total_sent", L), ("total_failed", L), ("total_skipped", L), ("elapsed_seconds", D))

ATTEMPT = T.StructType([
    T.StructField("attempt", I, True),
    T.StructField("status_code", I, True),
    T.StructField("exception", S, True),
    T.StructField("delay_seconds", D, True),
    T.StructField("attempted_at", TS, True),
    T.StructField("receipt", S, True),
])

BATCH_OUTCOME = _schema(
    ("campaign_id", S), ("run_id", S), ("wave", L), ("batch_id", L),
    ("renter_ids", T.ArrayType(S, True)), ("recipients", L), ("status", S), ("error", S),
    ("attempts", T.ArrayType(ATTEMPT, True)))

DAILY_COUNTS = _schema(("renter_id", S), ("event_type", S), ("events", L), ("day", DT))

TABLES: dict[str, T.StructType] = {
    "renter_activity": RENTER_ACTIVITY,
    "renter_profiles": RENTER_PROFILES,
    "suppression_list": SUPPRESSION_LIST,
    "renter_send_scores": RENTER_SEND_SCORES,
    "applicant_send_scores": APPLICANT_SEND_SCORES,
    "sent_ledger": SENT_LEDGER,
    "sent_logs": SENT_LOGS,
    "send_attempts": SEND_ATTEMPTS,
    "campaign_runs": CAMPAIGN_RUNS,
    "model_config": MODEL_CONFIG,
}

PROFILE_COLUMNS = [f.name for f in RENTER_PROFILES.fields]
AUDIENCE_COLUMNS = [f.name for f in AUDIENCE.fields]
