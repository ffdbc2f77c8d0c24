"""Ledger jobs against their SQL statements; import, export and the ledger store on built rows."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from outreach.jobs import ledger as jobs
from outreach.operators import ledger as led
from outreach.schemas import SENT_LEDGER, SENT_LOGS
from outreach.sources import ledger_store, sent_logs
from tests.conftest import assert_matches_sql, duck_rows, spark_rows

CASES = [
    (jobs.ledger_keys, jobs.LEDGER_KEYS_SQL),
    (jobs.split_already_sent, jobs.SPLIT_ALREADY_SENT_SQL),
    (jobs.ledger_after_send, jobs.LEDGER_AFTER_SEND_SQL),
    (jobs.ledger_compaction, jobs.LEDGER_COMPACTION_SQL),
    (jobs.double_send_audit, jobs.DOUBLE_SEND_AUDIT_SQL),
    (jobs.repeat_recipients, jobs.REPEAT_RECIPIENTS_SQL),
    (jobs.compliance_audit, jobs.COMPLIANCE_AUDIT_SQL),
]

T0 = dt.datetime(2026, 1, 30, 6)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, odd_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_pending_recipients_one_row_per_unsent_renter(spark, sf_dir):
    split = jobs.split_already_sent(spark, sf_dir)
    pending = jobs.pending_recipients(spark, sf_dir)
    unsent = split.where(~F.col("already_sent"))
    assert pending.count() == unsent.select("renter_id").distinct().count()
    assert pending.agg(F.sum(F.col("skipped_rows") + 1)).first()[0] == unsent.count() or unsent.count() == 0
    # the kept row is one of the renter's own audience rows (subtract compares NULLs as equal)
    kept = pending.drop("skipped_rows")
    assert kept.subtract(unsent.drop("already_sent")).count() == 0


def test_pending_is_repeatable_and_skips_repeats(spark):
    cols = ["renter_id", "email", "phone", "last_login", "search_count", "days_since_login", "already_sent"]
    rows = [("r1", "b@x", "+1", None, 3, 40, False), ("r1", "a@x", "+1", None, 3, 40, False),
            ("r2", "c@x", "+2", None, 5, 35, True), ("r3", None, "+3", None, 4, 31, False)]
    split = spark.createDataFrame(rows, "renter_id string, email string, phone string, "
                                  "last_login timestamp, search_count bigint, "
                                  "days_since_login bigint, already_sent boolean").select(*cols)
    got = {r.renter_id: (r.email, r.skipped_rows) for r in led.pending_recipients(split).collect()}
    assert got == {"r1": ("a@x", 1), "r3": (None, 0)}


def test_export_round_trips_key_sets(spark, sf_dir):
    bodies = jobs.ledger_export(spark, sf_dir)
    got = {r.campaign_id: (r.key_count, r.body) for r in bodies.collect()}
    want = dict(duck_rows(sf_dir, jobs.LEDGER_EXPORT_KEY_COUNTS_SQL))
    assert {k: v[0] for k, v in got.items()} == want
    pairs = {(r.campaign_id, r.renter_id) for r in
             jobs.ledger_keys(spark, sf_dir).select("campaign_id", "renter_id").collect()}
    parsed = set()
    for campaign, (count, body) in got.items():
        keys = json.loads(body)
        assert len(keys) == len(set(keys)) == count
        parsed |= {tuple(k.split(":", 1)) for k in keys}
    assert parsed == pairs


def test_export_writes_one_file_per_campaign(spark):
    ledger = spark.createDataFrame(
        [("c_1", "r1", T0), ("c_1", "r1", T0), ("c_1", "r:2", T0), ("c_2", "r3", T0)], SENT_LEDGER)
    out = tempfile.mkdtemp(prefix="outreach-export-") + "/logs"
    sent_logs.write_sent_logs(sent_logs.export_bodies(ledger, shards=3), out)
    back = sent_logs.read_sent_logs(spark, f"{out}/campaign_id=*/*.txt")
    keys = sent_logs.imported_keys(sent_logs.parse_sent_logs(back))
    assert sorted(spark_rows(keys)) == [("c_1", "r1"), ("c_1", "r:2"), ("c_2", "r3")]
    assert back.count() == 2


def test_import_rejects_damaged_logs(spark):
    # made-up sent logs: one good, one truncated, one empty text, one key without a separator
    rows = [("good.json", '["c_1:r1", "c_1:r1", "c_1:x:y", "c_2:None"]'),
            ("empty_array.json", "[]"),
            ("truncated.json", '["c_1:r1", "c_1:r'),
            ("blank.json", ""),
            ("nosep.json", '["c_1r9"]'),
            ("object.json", '{"a": 1}')]
    parsed = sent_logs.parse_sent_logs(spark.createDataFrame(rows, SENT_LOGS))
    assert sorted(spark_rows(sent_logs.imported_keys(parsed))) == [
        ("c_1", "r1"), ("c_1", "x:y"), ("c_2", "None")]
    rejected = dict(sent_logs.rejected_logs(parsed))
    assert set(rejected) == {"truncated.json", "blank.json", "nosep.json", "object.json"}
    assert rejected["blank.json"] == "empty text"


def test_ledger_store_appends_new_keys_and_compacts(spark):
    folder = tempfile.mkdtemp(prefix="outreach-ledger-") + "/ledger"
    assert ledger_store.read_ledger(spark, folder).count() == 0
    first = spark.createDataFrame([("c_1", "r1", T0), ("c_1", "r2", T0)], SENT_LEDGER)
    ledger_store.append_sent(spark, folder, first)
    later = T0 + dt.timedelta(hours=1)
    again = spark.createDataFrame([("c_1", "r1", later), ("c_1", "r3", later)], SENT_LEDGER)
    ledger_store.append_sent(spark, folder, again)
    rows = sorted(spark_rows(ledger_store.read_ledger(spark, folder)))
    assert rows == [("c_1", "r1", T0), ("c_1", "r2", T0), ("c_1", "r3", later)]
    compacted = ledger_store.compact_ledger(spark, folder)
    assert compacted.count() == 3
    assert ledger_store.current_version(spark, folder) == 1
    assert sorted(spark_rows(ledger_store.read_ledger(spark, folder))) == rows


def test_compaction_keeps_counts_and_late_appends(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="outreach-compact-") + "/ledger"
    ledger_store.start_ledger(spark, folder, spark.createDataFrame(
        [("c_1", "r1", T0), ("c_1", "r1", T0), ("c_1", "r1", T0), ("c_1", "r2", T0)], SENT_LEDGER))

    def counts(df):
        return {r.renter_id: r.records for r in df.collect()}

    assert counts(ledger_store.compact_ledger(spark, folder)) == {"r1": 3, "r2": 1}
    commit = ledger_store._record_commit

    def append_then_commit(session, ledger_dir, version):
        monkeypatch.setattr(ledger_store, "_record_commit", commit)
        ledger_store.append_sent(session, ledger_dir, spark.createDataFrame([("c_1", "late", T0)], SENT_LEDGER))
        commit(session, ledger_dir, version)

    monkeypatch.setattr(ledger_store, "_record_commit", append_then_commit)
    assert counts(ledger_store.compact_ledger(spark, folder)) == {"r1": 3, "r2": 1, "late": 1}
    assert {r.renter_id for r in ledger_store.read_ledger(spark, folder).collect()} == {"r1", "r2", "late"}


def test_import_is_strict_and_all_or_nothing(spark):
    # sent logs made up for this test
    good = [("newline.json", '["c:r1", "c:r\\"2"]\n'), ("empty.json", " [ ] "), ("none.json", '["None:None"]')]
    bad = [("two.json", '["c:r1"] ["c:r2"]'), ("object.json", '[{"a": "b:c"}]'), ("nested.json", '[["c:r1"]]'),
           ("number.json", '["c:r1", 5]'), ("comma.json", '["c:r1",]'), ("null.json", "[null]"), ("missing.json", None)]
    folder = tempfile.mkdtemp(prefix="outreach-import-") + "/ledger"
    with pytest.raises(sent_logs.RejectedSentLogs) as caught:
        sent_logs.import_sent_logs(spark, spark.createDataFrame(good + bad, SENT_LOGS), folder)
    assert {path for path, _ in caught.value.rejected} == {path for path, _ in bad}
    assert ledger_store.read_ledger(spark, folder).count() == 0
    assert sent_logs.import_sent_logs(spark, spark.createDataFrame(good, SENT_LOGS), folder) == []
    assert sorted((r.campaign_id, r.renter_id) for r in ledger_store.read_ledger(spark, folder).collect()) == [
        ("None", "None"), ("c", 'r"2'), ("c", "r1")]


def test_a_campaign_opens_only_its_own_files(spark):
    folder = tempfile.mkdtemp(prefix="outreach-ledger-") + "/ledger"
    ids = ["c_1", "c_2", "odd/id: %=", "", None]
    ledger_store.start_ledger(spark, folder, spark.createDataFrame([(c, "r1", T0) for c in ids], SENT_LEDGER))
    for campaign in ids[:-1]:
        own = ledger_store.read_ledger(spark, folder, campaign)
        assert [r.campaign_id for r in own.collect()] == [campaign] and len(own.inputFiles()) == 1
    assert ledger_store.read_ledger(spark, folder, "c_3").count() == 0
    assert sorted(map(repr, (r.campaign_id for r in ledger_store.read_ledger(spark, folder).collect()))) == sorted(map(repr, ids))
