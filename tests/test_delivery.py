"""Batch planning against SQL, exact numbering, the provider sink's retries and breaker,
and sends that resume."""

from __future__ import annotations

import datetime as dt
import json
import os
import sys
import tempfile
from collections import Counter
from types import SimpleNamespace

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from outreach.jobs import delivery as jobs
from outreach.operators import delivery as dl
from outreach.plans.send import SendSettings, plan_send, reconcile_send, send_campaign
from outreach.schemas import AUDIENCE
from outreach.sources import ledger_store, provider, turns
from tests.conftest import assert_matches_sql, spark_rows


@pytest.mark.parametrize("name", ["assign_batches", "resume_plan", "batch_payloads"])
def test_job_matches_sql(spark, sf_dir, odd_dir, name):
    job, sql = getattr(jobs, name), getattr(jobs, f"{name.upper()}_SQL")
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def _people(spark, n, prefix="r"):
    rows = [(f"{prefix}{i:04d}", f"{i}@example.test", f"+1555{i:07d}", dt.datetime(2025, 12, 1),
             3, 62) for i in range(n)]
    return spark.createDataFrame(rows, AUDIENCE)


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_numbering_ignores_partitioning(spark, partitions):
    df = _people(spark, 250).select("renter_id").repartition(5).orderBy(F.rand(7))
    got = dl.assign_batches(df, 100, partitions=partitions).collect()
    want = {f"r{i:04d}": (i // 100, i % 100) for i in range(250)}
    assert {r.renter_id: (r.batch_id, r.position) for r in got} == want


class Scripted:
    """A made-up provider for the tests: answers by the first renter id of a batch."""

    def __init__(self, answers):
        self.answers, self.calls = answers, {}

    def send_batch(self, campaign_id, recipients):
        first = recipients[0]["renter_id"]
        n = self.calls.get(first, 0)
        self.calls[first] = n + 1
        script = self.answers.get(first, [200])
        code = script[min(n, len(script) - 1)]
        if code is None:
            raise ConnectionError("connection reset")
        return type("Answer", (), {"status_code": code})()


# the made-up client travels to the Python workers by value
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _no_wait(_seconds):
    return None


def test_retries_and_labels():
    client = Scripted({"a": [503, 503, 200], "b": [400], "c": [None], "d": [429]})
    ok, err, attempts = provider.send_with_retries(client, "c1", [{"renter_id": "a"}], sleep=_no_wait)
    assert ok and err is None and [a[1] for a in attempts] == [503, 503, 200]
    assert [a[3] is None for a in attempts] == [False, False, True]
    ok, err, attempts = provider.send_with_retries(client, "c1", [{"renter_id": "b"}], sleep=_no_wait)
    assert not ok and err == "client_error_status_400" and len(attempts) == 1
    ok, err, attempts = provider.send_with_retries(client, "c1", [{"renter_id": "c"}], max_retries=2,
                                                   sleep=_no_wait)
    assert not ok and err == "exception:connection reset" and len(attempts) == 3
    ok, err, _ = provider.send_with_retries(client, "c1", [{"renter_id": "d"}], sleep=_no_wait)
    assert err == "status_429_exhausted_after_5_retries"


def _factory(answers):
    return lambda: Scripted(answers)


def test_send_records_only_successes_and_resumes(spark):
    root = tempfile.mkdtemp(prefix="outreach-send-")
    ledger_dir = f"{root}/ledger"
    audience = _people(spark, 25).unionByName(_people(spark, 2))  # two repeated rows
    answers = {"r0010": [500], "r0020": [401]}  # batch 2 exhausts retries, batch 4 is refused
    settings = SendSettings(batch_size=5, wave_size=2, sleep=_no_wait, breaker_threshold=3, seed=1)
    first = send_campaign(spark, audience, ledger_dir, "c_1", _factory(answers), f"{root}/run1",
                          settings, clock=iter([0.0, 2.5]).__next__)
    assert spark_rows(first.summary) == [(15, 10, 2, 2.5)]
    sent = {r.renter_id for r in ledger_store.read_ledger(spark, ledger_dir).collect()}
    assert sent == {f"r{i:04d}" for i in range(25)} - {f"r{i:04d}" for i in (*range(10, 15), *range(20, 25))}
    audit = {r.status: (r.recipients, r.recorded, r.recorded_twice) for r in
             reconcile_send(first.outcomes, ledger_store.read_ledger(spark, ledger_dir), "c_1")
             .collect()}
    assert audit == {"sent": (15, 15, 0), "failed": (10, 0, 0)}
    log = provider.attempt_log(first.outcomes)
    assert log.where("batch_id = 2").count() == 6 and log.where("batch_id = 4").count() == 1
    # a restart skips the fifteen recorded renters and sends the ten left
    second = send_campaign(spark, audience, ledger_dir, "c_1", _factory({}), f"{root}/run2",
                           settings, clock=iter([0.0, 1.0]).__next__)
    assert spark_rows(second.summary) == [(10, 0, 17, 1.0)]
    assert ledger_store.read_ledger(spark, ledger_dir).count() == 25


def test_breaker_stops_after_three_failed_batches(spark):
    root = tempfile.mkdtemp(prefix="outreach-breaker-")
    down = {f"r{i:04d}": [503] for i in range(0, 40, 4)}
    settings = SendSettings(batch_size=4, wave_size=1, sleep=_no_wait, max_retries=1, breaker_threshold=3)
    result = send_campaign(spark, _people(spark, 40), f"{root}/ledger", "c_2", _factory(down),
                           f"{root}/run", settings)
    assert result.stopped
    assert result.outcomes.count() == 3
    assert spark_rows(result.summary.select("total_sent", "total_failed")) == [(0, 40)]


def test_partition_breaker_holds_remaining_batches(spark):
    root = tempfile.mkdtemp(prefix="outreach-hold-")
    down = {f"r{i:04d}": [400] for i in range(0, 40, 4)}
    settings = SendSettings(batch_size=4, sleep=_no_wait, breaker_threshold=3)
    result = send_campaign(spark, _people(spark, 40), f"{root}/ledger", "c_3", _factory(down),
                           f"{root}/run", settings)
    statuses = [r.status for r in result.outcomes.orderBy("batch_id").collect()]
    assert statuses == ["failed"] * 3 + ["not_attempted"] * 7


def test_without_dedupe_repeated_rows_are_sent_again(spark):
    root = tempfile.mkdtemp(prefix="outreach-nodedupe-")
    audience = _people(spark, 25).unionByName(_people(spark, 2))
    settings = SendSettings(batch_size=5, sleep=_no_wait, dedupe_input=False)
    result = send_campaign(spark, audience, f"{root}/ledger", "c_4", _factory({}), f"{root}/run",
                           settings, clock=iter([0.0, 1.0]).__next__)
    assert spark_rows(result.summary) == [(27, 0, 0, 1.0)]
    assert ledger_store.read_ledger(spark, f"{root}/ledger").count() == 25


class Counting:
    """A made-up provider that notes every request in a file and fails for good after ``most`` of them."""

    def __init__(self, path, most=None):
        self.path, self.most = path, most

    def send_batch(self, campaign_id, recipients):
        with open(self.path, "a+") as log:
            log.seek(0)
            if self.most is not None and len(log.readlines()) >= self.most:
                raise SystemExit("the sending process is gone")
            log.write(json.dumps(recipients, default=str) + "\n")
        return type("Answer", (), {"status_code": 200})()


def _texted(path):
    with open(path) as log:
        return [r["renter_id"] for line in log for r in json.loads(line)]


def test_crash_repeats_at_most_one_wave(spark):
    root = tempfile.mkdtemp(prefix="outreach-crash-")
    settings = SendSettings(batch_size=2, wave_size=3, sleep=_no_wait)
    log = f"{root}/requests"
    with pytest.raises(Exception):
        send_campaign(spark, _people(spark, 30), f"{root}/ledger", "c_5", lambda: Counting(log, 8), f"{root}/run1", settings)
    before = _texted(log)
    assert len(before) == 16 and ledger_store.read_ledger(spark, f"{root}/ledger").count() == 12
    send_campaign(spark, _people(spark, 30), f"{root}/ledger", "c_5", lambda: Counting(log), f"{root}/run2", settings)
    times = Counter(_texted(log))
    assert len(times) == 30 and sum(n > 1 for n in times.values()) == 4 and max(times.values()) == 2


def test_crash_before_the_ledger_append_repeats_nobody(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="outreach-append-")
    settings = SendSettings(batch_size=5, wave_size=2, sleep=_no_wait)
    log = f"{root}/requests"
    with monkeypatch.context() as patch:
        patch.setattr(ledger_store, "append_sent", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            send_campaign(spark, _people(spark, 20), f"{root}/ledger", "c_6", lambda: Counting(log), f"{root}/run1", settings)
    assert len(_texted(log)) == 10
    send_campaign(spark, _people(spark, 20), f"{root}/ledger", "c_6", lambda: Counting(log), f"{root}/run2", settings)
    assert sorted(_texted(log)) == [f"r{i:04d}" for i in range(20)]


def test_null_id_stops_before_any_request(spark):
    root = tempfile.mkdtemp(prefix="outreach-null-")
    people = spark.createDataFrame([("r1",), (None,)], "renter_id string")
    with pytest.raises(ValueError, match="renter_id"):
        send_campaign(spark, people, f"{root}/ledger", "c_7", lambda: Counting(f"{root}/requests"), f"{root}/run")
    assert not os.path.exists(f"{root}/requests")


def test_all_recipient_fields_reach_the_provider(spark):
    root = tempfile.mkdtemp(prefix="outreach-fields-")
    log = f"{root}/requests"
    only_id = spark.createDataFrame([("r1",), ("r2",), ("r2",)], "renter_id string")
    result = send_campaign(spark, only_id, f"{root}/ledger", "c_8", lambda: Counting(log), f"{root}/run1")
    assert spark_rows(result.summary.select("total_sent", "total_skipped")) == [(2, 1)]
    named = spark.createDataFrame([("r3", "Ada", 7)], "renter_id string, first_name string, visits int")
    send_campaign(spark, named, f"{root}/ledger", "c_8", lambda: Counting(log), f"{root}/run2")
    with open(log) as lines:
        assert [json.loads(line) for line in lines] == [
            [{"renter_id": "r1"}, {"renter_id": "r2"}], [{"renter_id": "r3", "first_name": "Ada", "visits": 7}]]


def test_later_waves_open_no_ledger_file(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="outreach-flat-")
    opened, read = [], ledger_store.read_ledger
    monkeypatch.setattr(ledger_store, "read_ledger", lambda *a, **k: opened.append(a) or read(*a, **k))
    settings = SendSettings(batch_size=2, wave_size=1, sleep=_no_wait)
    for n in (4, 12):
        opened.clear()
        send_campaign(spark, _people(spark, n), f"{root}/{n}/ledger", "c_1", _factory({}), f"{root}/{n}/run", settings)
        assert len(opened) == 1
        assert read(spark, f"{root}/{n}/ledger").count() == n


def test_all_requests_pause_after_too_many(spark):
    root = tempfile.mkdtemp(prefix="outreach-pause-")

    def note(seconds):
        from pyspark import TaskContext
        with open(f"{root}/{TaskContext.get().partitionId()}-{seconds}", "w"):
            pass

    settings = SendSettings(batch_size=5, concurrency=4, common_pause=True, sleep=note, seed=1)
    answers = {"r0010": [429, 200], "r0020": [503, 200]}  # one of eight batches meets the limit, one another error
    result = send_campaign(spark, _people(spark, 40), f"{root}/ledger", "c_1", _factory(answers), f"{root}/run", settings)
    assert result.summary.first().total_sent == 40
    pauses = Counter(name.split("-")[1] for name in os.listdir(root) if "-" in name)
    assert sorted(pauses.values()) == [1, 4]


def test_more_waves_start_no_more_jobs(spark):
    root = tempfile.mkdtemp(prefix="outreach-jobs-")
    settings = SendSettings(batch_size=2, wave_size=1, sleep=_no_wait, breaker_threshold=3)
    jobs = []
    for n in (6, 40):
        spark.sparkContext.setJobGroup(f"{root}/{n}", "a send")
        result = send_campaign(spark, _people(spark, n), f"{root}/{n}/ledger", "c_1", _factory({}), f"{root}/{n}/run", settings)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{root}/{n}")))
        assert result.waves.count() == n // 2 and result.summary.first().total_sent == n
        assert ledger_store.read_ledger(spark, f"{root}/{n}/ledger").distinct().count() == n
    spark.sparkContext.setJobGroup("", "")
    assert jobs[1] <= jobs[0] + 3


def test_repeated_task_loses_only_the_wave_in_flight(monkeypatch):
    root = tempfile.mkdtemp(prefix="outreach-turn-")
    frame = pd.DataFrame([("c_1", i, [{"renter_id": f"r{i}"}]) for i in range(8)], columns=["campaign_id", "batch_id", "recipients"])

    def task(attempt, most=None):
        monkeypatch.setattr(turns, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(attemptNumber=lambda: attempt)))
        return turns.turn(lambda: Counting(f"{root}/requests", most), outcomes_dir=f"{root}/outcomes", ledger_folder=f"{root}/ledger",
                          run_id="run", run_key="k", wave_size=2, first_wave=0, streak=0, breaker_threshold=None,
                          max_retries=0, sleep=_no_wait)(iter([frame]))

    first = task(0, most=5)
    assert [next(first).wave[0] for _ in range(2)] == [0, 1]
    assert [tuple(f.iloc[0]) for f in task(1)] == [(0, 0, False), (1, 0, False), (2, 2, False)]
    with pytest.raises(RuntimeError, match="taken over"):  # the first attempt was still alive
        next(first)
    assert _texted(f"{root}/requests") == ["r0", "r1", "r2", "r3"]
    lost = pq.ParquetFile(f"{root}/outcomes/wave=000002/part-k-000002.parquet").read().to_pylist()
    assert {o["error"] for o in lost} == {provider.TASK_LOST}
    assert len(os.listdir(f"{root}/ledger")) == 2


def test_each_payload_file_holds_a_range_of_batches(spark):
    root = tempfile.mkdtemp(prefix="outreach-ranges-")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        payloads = plan_send(spark, _people(spark, 200), f"{root}/ledger", "c_1", f"{root}/run", batch_size=5)["payloads"]
        spans = payloads.groupBy(F.input_file_name()).agg(F.min("batch_id").alias("low"), F.max("batch_id").alias("high")) \
            .orderBy("low").collect()
    finally:
        spark.conf.set(setting, "true")
    assert len(spans) > 1 and all(a.high < b.low for a, b in zip(spans, spans[1:]))
