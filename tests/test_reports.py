"""Report validation, the quarantine of rejected uploads, and reports over counted trips, from made-up uploads."""

import json
import tempfile

from tests.report_fixture import UPLOAD_SCHEMA, count, device_a, device_b, report, upload
from transitcounts.operators import analytics, quality, reconcile
from transitcounts.plans.facts import TripFacts
from transitcounts.sinks import quarantine
from transitcounts.sources import reports as rp


def _changed(path, value):
    """A valid report with the value at `path` replaced."""
    body = device_a("V1")
    *parents, last = path
    at = body
    for p in parents:
        at = at[p]
    at[last] = value
    return body


def test_only_one_whole_json_object_of_the_right_types_is_valid(spark):
    good = json.dumps(device_a("V1"))
    first_count = ["counted_stop_times", 0, "passenger_counting_events", 0, "counting_sequences", 0]
    cases = {
        good: None, "\n\t " + good + "\r\n": None,
        json.dumps(device_a("V1") | {"way_points": [1], "extra": {"a": None}}): None,
        # Made-up broken texts.
        good + good: "body", good + ", " + good: "body", good + " x": "body", good + "]}": "body", good + "}": "body",
        "[" + good + "]": "body", "7": "body", "null": "body", "": "body", good[:-5]: "body",
        good.replace('"', "'"): "body", good.replace('"direction": 1', '"direction": NaN'): "body",
        json.dumps(_changed(["line"], "7")): "line",
        json.dumps(_changed(["counted_stop_times"], {})): "counted_stop_times",
        json.dumps(_changed(["counted_stop_times", 1, "stop"], "x")): "counted_stop_times[].stop",
        json.dumps(_changed(["device_id"], 5)): "device_id",
        json.dumps(_changed(["next_trip_id"], None)): "next_trip_id",
        json.dumps(_changed(["stop_times"], [])): "stop_times",
        json.dumps(_changed([*first_count, "in"], 5.0)):
            "counted_stop_times[].passenger_counting_events[].counting_sequences[].in",
        # Whole numbers beyond 32 bits, which the count columns cannot hold.
        json.dumps(_changed([*first_count, "in"], 3_000_000_000)):
            "counted_stop_times[].passenger_counting_events[].counting_sequences[].in",
        json.dumps(_changed(["operation_day"], 20250602000)): "operation_day",
    }
    rows = [upload(str(i), text) for i, text in enumerate(cases)]
    uploads = spark.createDataFrame(rows, UPLOAD_SCHEMA)
    got = {r.upload_guid: (r.valid, r.reason) for r in rp.validate_reports(uploads).collect()}
    assert got == {str(i): (reason is None, reason) for i, reason in enumerate(cases.values())}
    assert {r.upload_guid for r in rp.latest_uploads(uploads).collect()} == {k for k, v in got.items() if v[0]}


def test_quarantine_shows_uploads_that_never_arrived_intact(spark):
    rows = [upload("lost", "{1"), upload("lost", "{1"), upload("lost", "{2"), upload("lost", "{0", minute=1),
            upload("mended", "{"), upload("mended", device_a("V1"), minute=1), upload("fine", device_a("V2"))]
    validated = rp.validate_reports(spark.createDataFrame(rows, UPLOAD_SCHEMA))
    rejected = quarantine.keep_rejected(validated, tempfile.mkdtemp(prefix="quarantine-"))
    assert rejected.count() == 5
    (lost,) = quarantine.unrecovered_uploads(rejected, validated.where("valid")).collect()
    assert (lost.upload_guid, lost.attempts, lost.received_at.minute, lost.reason, lost.body) == (
        "lost", 3, 1, "body", "{0")


def test_secondary_events_join_the_first_event_at_their_position(spark):
    # Device B halts twice where the primary A did not count; its second halt joins its first.
    a = report("V1", "A", {1: [[count(-20, 0, 5, 0)]], 4: [[count(470, 490, 0, 5)]]}, doors=2)
    b = report("V1", "B", unmatched=[(2, [count(200, 210, 1, 0, door="2")]), (2, [count(250, 260, 2, 0, door="2")]),
                                     (-1, [count(300, 310, 4, 0, door="2")]), (-1, [count(320, 330, 8, 0, door="2")])])
    b["counted_stop_times"] = a["counted_stop_times"][:0]
    f = TripFacts(spark.createDataFrame([upload("a", a), upload("b", b)], UPLOAD_SCHEMA))
    merged = reconcile.merge_by_position(f.assigned, f.hosts, f.conflicts).where("host_device = 'B'").collect()
    assert sorted((r.host_event_no, r.after_stop_sequence, r.count_in) for r in merged) == [(1, 2, 3), (3, -1, 4), (4, -1, 8)]


def test_door_conflicts_depend_on_the_profile(spark):
    # Both devices watch door 1 at stop 1: at different times in V1, at the same time in V2.
    rows = [upload("1a", device_a("V1")), upload("1b", report("V1", "B", {1: [[count(30, 40, 3, 0)]]})),
            upload("2a", device_a("V2")), upload("2b", report("V2", "B", {1: [[count(-10, 5, 3, 0)]]}))]
    f = TripFacts(spark.createDataFrame(rows, UPLOAD_SCHEMA))
    assert sorted((r.vehicle_id, r.sequence, r.devices) for r in f.conflicts.collect()) == [
        ("V1", 1, ["A", "B"]), ("V2", 1, ["A", "B"])]
    assert [(r.vehicle_id, r.devices) for r in f.event_profile_conflicts.collect()] == [("V2", ["A", "B"])]


def test_export_rejects_name_the_first_reason_and_the_passengers_lost(spark):
    untimed = device_a("untimed")
    untimed["counted_stop_times"][2] |= {"arrival_timestamp": 0, "departure_timestamp": 0}
    no_start = device_a("no-start")
    no_start["counted_stop_times"][0]["departure_timestamp"] = 0
    stray = [(4, [count(500, 510, 1, 2)]), (-1, [count(520, 530, 3, 0)]), (2, [count(200, 210, 7, 0)])]
    rows = [upload("1", untimed), upload("2", no_start), upload("3", device_a("stray", unmatched=stray)),
            upload("4", report("lonely", "A", unmatched=[(2, [count(200, 210, 1, 0)])])),
            upload("5", device_a("clash")), upload("6", report("clash", "B", {1: [[count(30, 40, 3, 0)]]}))]
    f = TripFacts(spark.createDataFrame(rows, UPLOAD_SCHEMA))
    got = quality.export_rejects(f.trip_keys, f.primary, {"journey": f.conflicts, "event": f.event_profile_conflicts},
                                 f.door_counts, f.nominal)
    assert {(r.profile, r.vehicle_id, r.reason, r.after_stop_sequence, r.count_in, r.count_out)
            for r in got.collect()} == {
        ("event", "untimed", "missing_scheduled_time", None, 7, 7),
        ("journey", "untimed", "missing_scheduled_time", None, 7, 7),
        ("journey", "no-start", "missing_scheduled_time", None, 7, 7),
        ("event", "lonely", "no_matched_event", None, 1, 0), ("journey", "lonely", "no_matched_event", None, 1, 0),
        ("journey", "clash", "door_conflict", None, 10, 7),
        ("journey", "stray", "event_after_last_stop", 4, 1, 2), ("journey", "stray", "event_without_stop", -1, 3, 0)}


def test_observed_run_times(spark):
    rows = [upload("a", device_a("V1")), upload("b", device_b("V1")), upload("c", device_a("V2", events={
        2: [[count(130, 160, 2, 1)]]}))]
    f = TripFacts(spark.createDataFrame(rows, UPLOAD_SCHEMA))
    got = analytics.observed_run_times(f.door_counts, f.nominal, f.headers).collect()
    # V1: device B closes at +5, A opens at +120; V2: closed at 0, opened at +130.
    assert [tuple(r) for r in got] == [(7, 1, 101, 102, 2, 122.5, 120.0)]


def test_origin_destination_flows_share_alightings_among_boarding_stops(spark):
    stops = [(1, 101, 6, 0), (2, 102, 2, 0), (3, 103, 4, 4), (4, 104, 0, 99)]
    counts = spark.createDataFrame(
        [(20250602, t, "V1", seq, stop, i, o) for t in (1, 2) for seq, stop, i, o in stops],
        "operation_day int, trip_id long, vehicle_id string, sequence int, stop_id long, count_in long, count_out long")
    headers = spark.createDataFrame([(20250602, t, "V1", 7, 1) for t in (1, 2)],
                                    "operation_day int, trip_id long, vehicle_id string, line_id long, direction int")
    got = {(r.from_stop_id, r.to_stop_id): (r.passengers, r.trips)
           for r in analytics.origin_destination_flows(counts, headers).collect()}
    assert got == {(101, 103): (6.0, 2), (102, 103): (2.0, 2), (101, 104): (6.0, 2), (102, 104): (2.0, 2),
                   (103, 104): (8.0, 2)}


def test_ridership_projection_scales_counted_to_scheduled_trips(spark):
    trips = spark.createDataFrame([("D", 20250602, t, 7) for t in (1, 2, 3)] + [("D", 20250602, 9, 8)],
                                  "delivery_id string, operation_day int, trip_id long, line_id long")
    counts = spark.createDataFrame([(20250602, 1, "V1", 5), (20250602, 1, "V2", 1), (20250602, 2, "V1", 2),
                                    (20250603, 3, "V1", 50)],
                                   "operation_day int, trip_id long, vehicle_id string, count_in long")
    got = sorted(map(tuple, analytics.line_ridership_projection(trips, counts).collect()))
    assert got == [("D", 20250602, 7, 3, 2, 8, 12.0), ("D", 20250602, 8, 1, 0, 0, None)]


def test_each_way_of_reading_a_body_is_used_once(spark):
    checked = rp.latest_uploads(spark.createDataFrame([upload("a", device_a("V1"))], UPLOAD_SCHEMA))
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 2
