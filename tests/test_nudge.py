"""The search nudge: who gets it, and what the provider receives."""

from __future__ import annotations

import datetime as dt
import json
import sys

from pyspark import cloudpickle

from outreach.functions.dates import UTC
from outreach.operators.nudge import search_interest, search_nudge_audience
from outreach.plans.send import SendSettings, send_campaign
from outreach.schemas import RENTER_ACTIVITY, RENTER_PROFILES, SUPPRESSION_LIST
from outreach.sources import ledger_store, provider

AS_OF = dt.datetime(2026, 2, 1, 5, tzinfo=UTC)
START = dt.datetime(2025, 11, 3, 5, tzinfo=UTC)  # 90 days before

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Noting:
    """A made-up provider that notes every request in a file and gives a receipt."""

    def __init__(self, path):
        self.path = path

    def send_batch(self, campaign_id, recipients):
        with open(self.path, "a") as log:
            log.write(json.dumps([campaign_id, recipients], default=str) + "\n")
        return type("Answer", (), {"status_code": 202, "receipt": f"batch of {len(recipients)}"})()


def _event(renter, kind="search", at=START, place=None):
    return renter, kind, at, place, "web", None, at


def _profile(renter, phone="+15550000001", created=START, consent=True, dnd=None):
    return renter, None, phone, None, "active", consent, None, dnd, created


def test_favourite_property_and_its_ties(spark):
    events = [_event("a", place=p) for p in ("p2", "p1", "p2", "p1", "p3", None, None, None)] + [_event("b"), _event(None)]
    got = {r.renter_id: (r.search_count, r.property_id) for r in search_interest(spark.createDataFrame(events, RENTER_ACTIVITY)).collect()}
    assert got == {"a": (8, "p1"), "b": (1, None)}


def test_audience_rules_and_provider_fields(spark, tmp_path):
    # Renters and phone numbers are made up for this test.
    latest = dt.datetime(2026, 1, 31, 12, 30, 15, 250_000, tzinfo=UTC)
    renters = ["applied", "applied_before", "silent", "suppressed", "busy", "two", *(f"r{i:03d}" for i in range(150))]
    events = [_event(r, place="p9") for r in renters for _ in range(2)] + [_event(r, at=latest) for r in renters if r != "two"]
    events += [_event("applied", "application_start"), _event("applied_before", "application_start", START - dt.timedelta(seconds=1))]
    profiles = [_profile(r) for r in renters if r != "silent"] + [_profile("silent", consent=None), _profile("silent", phone="")]
    profiles += [_profile("busy", dnd=AS_OF), _profile("r001", "+15550000002", latest), _profile("r001", "", AS_OF), _profile(None)]
    people = search_nudge_audience(spark.createDataFrame(profiles, RENTER_PROFILES), spark.createDataFrame(events, RENTER_ACTIVITY),
                                   spark.createDataFrame([("suppressed", None, None)], SUPPRESSION_LIST), as_of=AS_OF)
    log, ledger = f"{tmp_path}/requests", f"{tmp_path}/ledger"
    ledger_store.append_sent(spark, ledger, spark.createDataFrame(
        [("nudge_1", "r000", AS_OF), ("other_1", "r002", AS_OF)], "campaign_id string, renter_id string, sent_at timestamp"))
    result = send_campaign(spark, people, ledger, "nudge_1", lambda: Noting(log), f"{tmp_path}/run", SendSettings(wave_size=1))
    with open(log) as lines:
        requests = [json.loads(line) for line in lines]
    assert [(c, len(r)) for c, r in requests] == [("nudge_1", 100), ("nudge_1", 51)]
    received = {p["renter_id"]: p for _, r in requests for p in r}
    assert set(received) == {"applied_before", "busy", *(f"r{i:03d}" for i in range(1, 150))}
    assert received["r001"] == {"renter_id": "r001", "phone": "+15550000002", "search_count": 3, "property_id": "p9",
                                "last_search_at": "2026-01-31 12:30:15.250000"}
    assert sorted(r.receipt for r in provider.receipts(result.outcomes).collect()) == ["batch of 100", "batch of 51"]
    assert ledger_store.read_ledger(spark, ledger).where("campaign_id = 'nudge_1'").count() == 152
