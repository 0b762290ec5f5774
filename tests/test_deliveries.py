"""Registered timetable queries over a whole delivery D1 and a partial one D2, with results worked out by hand.

In every file the first record is on line 12.
"""

import datetime as dt

import pytest

from tests.x10_fixture import LINES_SCHEMA, lines_rows, timetable_files, x10_file
from transitcounts.plans import lookup_jobs, timetable_jobs

TRIP_START = 1748844000  # 2 June 2025, 08:00 in Berlin


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("deliveries"))
    partial = {
        "REC_ORT.x10": x10_file("REC_ORT", ["ORT_NR", "ONR_TYP_NR", "ORT_REF_ORT", "ORT_REF_ORT_NAME"], ["num[6.0]", "num[2.0]", "num[6.0]", "char[40]"],
                                [(102, 1, 20, "Markt"), (999, 1, 99, "Neubau"), (102, 1, 21, "Markt")], declared=5),
        "rec_lid.x10": x10_file("REC_LID", ["LI_NR", "STR_LI_VAR"], ["num[6.0]", "char[6]"], [(7, "2"), (8, "1")]),
        "lid_verlauf.x10": x10_file("LID_VERLAUF", ["LI_NR", "STR_LI_VAR", "ONR_TYP_NR", "ORT_NR"], ["num[6.0]", "char[6]", "num[2.0]", "num[6.0]"],
                                    [(8, "1", 1, 102), (8, "1", 1, 101)]),
    }
    lines = lines_rows("D1", timetable_files()) + lines_rows("D2", partial)
    spark.createDataFrame(lines, LINES_SCHEMA).write.parquet(f"{folder}/x10_lines.parquet")

    def at(day, hour, minute=0):
        return dt.datetime(2025, 6, day, hour, minute, tzinfo=dt.timezone.utc)

    # Made-up lookups: the first one is sent after midnight in Berlin, and trip 3 does not run that day.
    requests = [(1, at(1, 22, 30), "trip", 1), (2, at(1, 21, 30), "trip", 1), (3, at(2, 9), "trip", 3), (4, at(2, 9), "stops", 1)]
    spark.createDataFrame(requests, "request_id long, requested_at timestamp, kind string, trip_id long").write.parquet(f"{folder}/lookup_requests.parquet")
    return folder


EXPECTED = {
    timetable_jobs.delivery_check: ("delivery_id missing_file", [
        ("D2", f"{name}.x10") for name in ("firmenkalender", "sel_fzt_feld", "ort_hztf", "rec_frt_hzt", "rec_frt")]),
    timetable_jobs.x10_count_audit: ("delivery_id file_name records declared", [("D2", "REC_ORT.x10", 3, 5)]),
    timetable_jobs.find_records: ("delivery_id table line_no", [("D1", "rec_ort", 13), ("D1", "rec_lid", 13)]),
    timetable_jobs.remove_records: ("delivery_id table line_no", [("D1", "rec_lid", 12)] + [("D1", "rec_ort", n) for n in (12, 14, 15, 16, 17)]),
    timetable_jobs.first_record: ("table probe_delivery_id probe_line_no delivery_id line_no", [
        ("rec_ort", "D2", 12, "D1", 13), ("rec_ort", "D2", 14, "D1", 13), ("rec_lid", "D2", 12, "D1", 13)]),
    timetable_jobs.insert_if_absent: ("stop_id type parent_id name delivery_id line_no", [
        (101, 1, 1, "Nord Hbf", "D1", 12), (102, 1, 2, "Marktplatz", "D1", 13), (103, 1, 3, "Mühle", "D1", 14), (104, 1, 4, "Süd Bf", "D1", 15),
        (105, 1, 2, "Marktplatz", "D1", 16), (900, 2, 9, "Depot", "D1", 17), (999, 1, 99, "Neubau", "D2", 13)]),
    timetable_jobs.remap_keys: ("delivery_id line_no line_id variant type stop_id", [
        ("D1", 12, 7, "1", 2, 9), ("D1", 13, 7, "1", 1, 1), ("D1", 14, 7, "1", 1, 2), ("D1", 15, 7, "1", 1, 3), ("D1", 16, 7, "1", 1, 4),
        ("D2", 12, 8, "1", 1, 21), ("D2", 13, 8, "1", 1, 101)]),
    lookup_jobs.trip_itinerary: ("request_id line_name stop_name arrival_timestamp departure_timestamp", [
        (1, "Nord - Süd", "Nord Hbf", TRIP_START, TRIP_START), (1, "Nord - Süd", "Marktplatz", TRIP_START + 120, TRIP_START + 165),
        (1, "Nord - Süd", "Mühle", TRIP_START + 345, TRIP_START + 345), (1, "Nord - Süd", "Süd Bf", TRIP_START + 465, None)]),
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_equals_the_result_by_hand(spark, data, query):
    columns, rows = EXPECTED[query]
    assert sorted(map(tuple, query(spark, data).select(*columns.split()).collect()), key=str) == sorted(rows, key=str)
