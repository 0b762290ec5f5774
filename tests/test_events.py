"""Events of trips that the device merge treats specially, from made-up reports."""

from tests.report_fixture import UPLOAD_SCHEMA, count, report, upload
from transitcounts.operators import reconcile
from transitcounts.plans.export_jobs import EVENT, ProfileExport
from transitcounts.plans.facts import TripFacts


def test_trips_with_unmatched_counts_only_have_events(spark):
    rows = [upload("u1", report("lonely", "A", unmatched=[(2, [count(200, 210, 1, 0)])]))]
    facts = TripFacts(spark.createDataFrame(rows, UPLOAD_SCHEMA))
    (event,) = facts.all_events.collect()
    assert (event.after_stop_sequence, event.count_in, event.stop_id) == (2, 1, None)
    assert reconcile.classify_events(facts.all_events).count() == 1


def test_neighbours_join_although_the_second_device_was_merged_away(spark):
    halts = [(2, [count(200, 218, 1, 0)]), (2, [count(215, 220, 2, 0)])]
    rows = [
        upload("u1", report("twins", "A", {1: [[count(-20, 0, 5, 0)]]}, unmatched=halts, doors=2)),
        upload("u2", report("twins", "B", {1: [[count(-15, 5, 3, 0, door="2")]]}, doors=2)),
    ]
    listed = ProfileExport(TripFacts(spark.createDataFrame(rows, UPLOAD_SCHEMA)), EVENT).listed
    assert listed.where("ev.after_stop_sequence = 2").count() == 1
