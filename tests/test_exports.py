"""Reconciliation, checks, gap filling, time repair and messages of both export profiles.

All cases run through one uploads table; each case is its own vehicle (trip key).
"""

import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from tests.report_fixture import (START, UPLOAD_SCHEMA, count, device_a, device_b, report, upload)
from transitcounts.operators import counts, profiles
from transitcounts.plans import facts
from transitcounts.plans.export_jobs import EVENT, JOURNEY, ProfileExport
from transitcounts.plans.facts import TripFacts

US = 1_000_000


def _uploads():
    rows = [
        upload("u1a", device_a("merge", doors=2)), upload("u1b", device_b("merge", doors=2)),
        upload("u2a", device_a("no-overlap", doors=2)), upload("u2b", device_b("no-overlap", s1=(10, 20), doors=2)),
        upload("u3a", device_a("conflict")), upload("u3b", device_b("conflict", door="1")),
        upload("u4a", device_a("unmatched", unmatched=[(2, [count(200, 210, 1, 0)])])),
        upload("u6a", report("late", "A", {1: [[count(380, 400, 5, 0)]], 4: [[count(900, 920, 0, 5)]]})),
        upload("u7a", report("early", "A", {1: [[count(-20, 0, 5, 0)]], 4: [[count(150, 160, 0, 5)]]})),
        upload("u8a", report("limit", "A", {1: [[count(1950, 1966, 5, 0)]], 4: [[count(2500, 2520, 0, 5)]]})),
        upload("u8b", report("limit-edge", "A", {1: [[count(1950, 1965, 5, 0)]], 4: [[count(2500, 2520, 0, 5)]]})),
        upload("u9a", report("terminals", "A", {2: [[count(120, 160, 2, 1)]]})),
        upload("u10a", device_a("far", lat_shift={1: 0.005})),
        upload("u10b", device_a("near", lat_shift={1: 0.004})),
        upload("u11a", device_a("run-through", events={3: [[count(340, 340, 0, 0, door="0")]]})),
        upload("u12a", device_a("reopened", events={2: [[count(120, 130, 2, 1), count(140, 160, 1, 0)]]})),
        upload("u13a", report("single-events", "A", {1: [[count(-20, 0, 5, 0)]]}, doors=2)),
        upload("u13b", report("single-events", "B", {1: [[count(-15, 5, 3, 0, door="2")]]}, doors=2)),
        upload("u14a", device_a("reupload", doors=2)), upload("u14b", device_b("reupload", doors=2)),
        upload("u14c", device_a("reupload", doors=2), minute=5),
        upload("u15a", report("unmatched-only", "A", unmatched=[(2, [count(200, 210, 1, 0)])])),
    ]
    return rows


class Collected:
    """Rows of one profile's outputs, collected once (the test data is tiny)."""

    def __init__(self, export: ProfileExport):
        self.ordered = export.ordered.collect()
        self.findings = export.findings.collect()
        self.verdicts = export.verdicts.collect()
        self.rejects = export.rejects.collect()
        self.messages = {r.vehicle_id: r.xml for r in export.messages().collect()}


@pytest.fixture(scope="module")
def exports(spark):
    uploads = spark.createDataFrame(_uploads(), UPLOAD_SCHEMA)
    f = TripFacts(uploads)
    return {EVENT: Collected(ProfileExport(f, EVENT)), JOURNEY: Collected(ProfileExport(f, JOURNEY))}


def _ordered(export, vehicle):
    """[(sequence, begin offset s, end offset s, in, out, synthetic)] in final order."""
    rows = sorted((r for r in export.ordered if r.vehicle_id == vehicle), key=lambda r: r.event_seq)
    out = []
    for r in rows:
        cs = r.ev.counts
        out.append((r.ev.sequence, (r.begin_us - START * US) / US, (r.end_us - START * US) / US,
                    sum(c.count_in for c in cs), sum(c.count_out for c in cs), r.is_synthetic))
    return out


def _findings(export, vehicle):
    return sorted((r.log_code, r.log_message) for r in export.findings if r.vehicle_id == vehicle)


def _verdict(export, vehicle):
    rows = [r for r in export.verdicts if r.vehicle_id == vehicle]
    return rows[0].verdict if rows else None


def test_two_devices_merge_into_one_event_per_stop(exports):
    expected = [(1, -20, 5, 8, 0, False), (2, 120, 160, 2, 1, False), (3, 345, 345, 0, 0, True),
                (4, 470, 495, 0, 9, False)]
    assert _ordered(exports[JOURNEY], "merge") == expected
    assert _ordered(exports[EVENT], "merge") == expected
    assert _findings(exports[EVENT], "merge") == []
    assert _verdict(exports[EVENT], "merge") == "success"


def test_no_time_overlap_keeps_two_events_in_event_profile(exports):
    ev = _ordered(exports[EVENT], "no-overlap")
    assert [e[0] for e in ev].count(1) == 2
    assert _ordered(exports[JOURNEY], "no-overlap")[0] == (1, -20, 20, 8, 0, False)


def test_door_conflict_rejects_only_that_trip(exports):
    for p in (EVENT, JOURNEY):
        rej = {(r.vehicle_id, r.reason) for r in exports[p].rejects}
        assert ("conflict", "door_conflict") in rej
        assert _ordered(exports[p], "conflict") == []
        assert _ordered(exports[p], "merge") != []


def test_unmatched_event_moves_to_next_stop_in_journey_profile(exports):
    j = _ordered(exports[JOURNEY], "unmatched")
    assert (3, 200, 210, 1, 0, False) in j
    e = _ordered(exports[EVENT], "unmatched")
    assert len(e) == 5 and sum(1 for x in e if x[0] is None) == 1


def test_late_vehicle_pushes_placeholders_later(exports):
    ev = _ordered(exports[EVENT], "late")
    placeholders = [x for x in ev if x[5]]
    assert [(x[0], x[1]) for x in placeholders] == [(2, 410.00002), (3, 420.00004)]


def test_early_vehicle_pulls_placeholder_earlier(exports):
    ev = _ordered(exports[EVENT], "early")
    assert [x[0] for x in ev] == [1, 3, 4, 2]
    assert ev[1][1] == pytest.approx(139.99998, abs=1e-6)
    assert ev[3][1] == 165


def test_repair_limit_of_thirty_minutes(exports):
    assert [x[0] for x in _ordered(exports[EVENT], "limit")] == [2, 3, 1, 4]
    moved = [(x[0], x[1]) for x in _ordered(exports[EVENT], "limit-edge") if x[5]]
    assert moved == [(2, 1975.00002), (3, 1985.00004)]


def test_uncounted_terminals_warn_but_succeed(exports):
    codes = [c for c, _ in _findings(exports[EVENT], "terminals")]
    assert codes == [801, 802]
    assert _verdict(exports[EVENT], "terminals") == "success"


def test_terminal_position_limit(exports):
    assert _findings(exports[EVENT], "near") == []
    assert [c for c, _ in _findings(exports[EVENT], "far")] == [901]
    assert _verdict(exports[EVENT], "far") == "dubious"


def test_recorded_run_through_raises_door_finding(exports):
    assert _findings(exports[EVENT], "run-through") == [
        (903, "Counted door IDs (0,1) does not match the expected door IDs (1)")]


def test_reopened_door_counts_are_summed(exports):
    assert (2, 120, 160, 3, 1, False) in _ordered(exports[JOURNEY], "reopened")


def test_single_events_of_two_devices_merge(exports):
    assert _ordered(exports[JOURNEY], "single-events")[0] == (1, -20, 5, 8, 0, False)
    assert [c for c, _ in _findings(exports[EVENT], "single-events")] == [802]


def test_reupload_under_new_id_changes_nothing(exports):
    for p in (EVENT, JOURNEY):
        assert _ordered(exports[p], "reupload") == _ordered(exports[p], "merge")


def test_trip_without_matched_event_is_rejected(exports):
    rej = {(r.vehicle_id, r.reason) for r in exports[EVENT].rejects}
    assert ("unmatched-only", "no_matched_event") in rej
    assert "unmatched-only" not in exports[EVENT].messages


def test_event_message_layout(exports):
    root = ET.fromstring(exports[EVENT].messages["merge"].split("\n", 1)[1])
    assert root.tag == "PassengerCountingMessage"
    events = root.findall("PassengerCountingEvent")
    assert [e.find("HeaderCountingEvent/SequentialNumber").text for e in events] == ["1", "2", "3", "4"]
    first = events[0]
    assert first.find("HeaderCountingEvent/TimeStampEventStart/Value").text == "2025-06-02T05:59:40+00:00"
    assert first.find("StopInformation/StopRef/Value").text == "1"
    counts = {(c.find("DoorID/Value").text,
               tuple((k.find("ObjectClass").text, k.find("In/Value").text) for k in c.findall("Count")))
              for c in first.iter("Counting")}
    assert counts == {("1", (("Adult", "5"),)), ("2", (("Adult", "3"),))}
    # The placeholder at stop 3 is a run-through: one area, door '0', zero counts.
    third = events[2]
    assert third.find("CountingArea/Counting/DoorID/Value").text == "0"
    assert third.find("CountingArea/Counting/Count/In/Value").text == "0"


def test_journey_message_layout(exports):
    root = ET.fromstring(exports[JOURNEY].messages["merge"].split("\n", 1)[1])
    head = root.find("PassengerCountingServiceJourney/HeaderServiceJourney")
    assert head.find("Origin").text == "1" and head.find("Destination").text == "4"
    assert head.find("ServiceJourneyDepartureTime").text == "2025-06-02T06:00:00+00:00"
    events = root.findall("PassengerCountingServiceJourney/PassengerCountingMessage/PassengerCountingEvent")
    assert [e.find("StopInformation/StopRef/Value").text for e in events] == ["1", "2", "3", "4"]
    last = events[3]
    outs = sorted(int(c.text) for c in last.iter("Out") for c in c.findall("Value"))
    assert outs == [3, 6]


def test_fold_helpers_match_event_rules(spark):
    a = {"rank": 1, "no": 1, "device_id": "A", "stop_id": 101, "sequence": 1, "after_stop_sequence": None,
         "latitude": 48.5, "longitude": 9.0, "conflict": False,
         "counts": [{"counting_area_id": "1", "door_id": "0", "object_class": "Adult", "begin_us": 5, "end_us": 5,
                     "count_in": 0, "count_out": 0, "device_id": "A"}]}
    b = dict(a, rank=2, device_id="B", counts=[
        {"counting_area_id": "1", "door_id": "2", "object_class": "Adult", "begin_us": 1, "end_us": 9,
         "count_in": 4, "count_out": 1, "device_id": "B"},
        {"counting_area_id": "1", "door_id": "2", "object_class": "Adult", "begin_us": 2, "end_us": 3,
         "count_in": 1, "count_out": 0, "device_id": "B"}])
    df = spark.createDataFrame([(a, b)], f"a {profiles.EVENT_TYPE.simpleString()}, b {profiles.EVENT_TYPE.simpleString()}")
    r = df.select(profiles.combine_events(F.col("a"), F.col("b")).alias("c"),
                  profiles.is_run_through(F.col("a")).alias("rt")).collect()[0]
    # The placeholder door gives way; the guest's repeated key is summed into its first count.
    assert [(c.door_id, c.count_in, c.count_out, c.begin_us) for c in r.c.counts] == [("2", 5, 1, 1)]
    assert r.rt is True and r.c.conflict is False


def test_repeated_rows_and_partitioning_do_not_change_stop_counts(spark):
    rows = _uploads()
    once = spark.createDataFrame(rows, UPLOAD_SCHEMA)
    # Every upload twice, the same report under a fresh id, shuffled over other partitions.
    twice = once.unionByName(once).unionByName(
        spark.createDataFrame([("copy-" + rows[0][0], rows[0][1], rows[0][2])], UPLOAD_SCHEMA)).repartition(3)
    a = sorted(map(tuple, TripFacts(once).stop_counts.collect()))
    b = sorted(map(tuple, TripFacts(twice).stop_counts.collect()))
    assert a == b and len(a) > 0


def test_steps_after_the_reports_hardly_move_trips(spark):
    uploads = spark.createDataFrame([upload("a", device_a("V1")), upload("b", device_b("V1"))], UPLOAD_SCHEMA)
    off = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.requireAllClusterKeysForCoPartition": "false"}
    before = {key: spark.conf.get(key) for key in off}
    try:
        for key, value in off.items():
            spark.conf.set(key, value)
        f = TripFacts(uploads)
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (f.stop_counts, f.all_events, f.hosts)]
        assert sum(plan.count("Exchange hashpartitioning") for plan in plans) <= 2
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_steps_by_trip_move_no_rows_with_default_settings(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
        f = TripFacts(spark.createDataFrame([upload("a", device_a("V1")), upload("b", device_b("V1"))], UPLOAD_SCHEMA))
        steps = {"door counts": counts.door_counts(f.reports, partition=False),
                 "hosts": f.hosts, "list": profiles.event_profile_list(f.event_records, f.ranks)}
        moved = [name for name, df in steps.items() if "Exchange" in df._jdf.queryExecution().executedPlan().toString()]
        assert moved == []
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_events_used_once_are_not_stored(spark, monkeypatch):
    f = TripFacts(spark.createDataFrame([upload("a", device_a("V1")), upload("b", device_b("V1"))], UPLOAD_SCHEMA))
    assert f.assigned.count() and f.ranks.count()
    monkeypatch.setattr(facts, "materialize", lambda *_, **__: pytest.fail("stored once more"))
    assert f.event_records.count() > 0


def test_journeys_merge_devices_once(spark):
    f = TripFacts(spark.createDataFrame([upload("a", device_a("V1")), upload("b", device_b("V1"))], UPLOAD_SCHEMA))
    listed, _ = profiles.journey_stop_events(f.event_records, f.nominal, f.ranks)
    plan = listed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("collect_list(ev#") == 2  # by position, then by trip
