"""Phone numbers as people write them, and what accounts with one number share."""

from __future__ import annotations

from outreach.jobs import audience as jobs
from outreach.operators.phones import phone_check, phone_number
from outreach.schemas import SENT_LEDGER, SUPPRESSION_LIST
from tests.conftest import assert_matches_sql, spark_rows


def test_job_matches_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_matches_sql(jobs.audience_phone_check(spark, folder), jobs.AUDIENCE_PHONE_CHECK_SQL, folder)


def test_numbers_and_verdicts(spark):
    # Made-up numbers.
    phones = {"a": "+15550100001", "b": "(555) 010-0001", "c": "555.010.0002 ext. 9", "d": "2 555 010 0003", "e": None, "f": "x5550100004",
              "g": "5550100005", "h": "1-555-010-0005"}
    people = spark.createDataFrame(list(phones.items()), "renter_id string, phone string")
    got = {r[0]: r[1] for r in people.select("renter_id", phone_number("phone")).collect()}
    assert got == {"a": "5550100001", "b": "5550100001", "c": "5550100002", "d": None, "e": None, "f": None, "g": "5550100005", "h": "5550100005"}
    suppression = spark.createDataFrame([("b", None, None), (None, None, None)], SUPPRESSION_LIST)
    ledger = spark.createDataFrame([("today", "h", None), ("before", "c", None)], SENT_LEDGER)
    audience = people.where("renter_id not in ('b', 'h')")
    assert spark_rows(phone_check(audience.unionByName(audience), people, suppression, ledger, "today")) == sorted([
        ("5550100001", ("a",), "suppressed"), ("5550100002", ("c",), "pending"), ("5550100005", ("g",), "sent"),
        (None, ("d", "e", "f"), "unusable")], key=repr)
