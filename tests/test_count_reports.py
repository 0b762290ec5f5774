"""Registered count queries over a few made-up reports, with results worked out by hand.

All vehicles run the same trip. V1 has two devices: A counts 5 in at stop 1, 2 in and 1 out at stop 2 and 6 out at stop 4; B counts
3 in at stop 1 and 3 out at stop 4. V2 has device A alone. V3 opens its doors at stop 2 before the event of stop 1 has ended.
"""

from datetime import datetime

import pytest

from tests.report_fixture import DAY, START, TRIP, UPLOAD_SCHEMA, count, device_a, device_b, report, upload
from tests.x10_fixture import LINES_SCHEMA, lines_rows, timetable_files
from transitcounts.operators.analytics import approx_daily_vehicles
from transitcounts.plans import count_jobs, export_jobs, timetable_jobs


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    overlapping = {1: [[count(-20, 30, 4, 0)]], 2: [[count(10, 40, 0, 4, cls="Dog")]]}
    tables = {
        "count_uploads": ([upload("a", device_a("V1")), upload("b", device_b("V1")), upload("c", device_a("V2", doors=2)),
                           upload("d", report("V3", "A", overlapping))], UPLOAD_SCHEMA),
        "fleet_vehicles": ([("V1", "2"), ("V2", "2"), ("V3", "x")], "name string, num_doors string"),
        "object_classes": ([("Adult", None)], "name string, description string"),
        "x10_lines": (lines_rows("D1", timetable_files()), LINES_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


EXPECTED = {
    count_jobs.uncounted_stops: ("vehicle_id sequence stop_id", [("V1", 3, 103), ("V2", 3, 103), ("V3", 3, 103), ("V3", 4, 104)]),
    count_jobs.door_coverage: ("vehicle_id log_message", [
        ("V1", "Counted door IDs (1,2) does not match the expected door IDs (1)"),
        ("V2", "Counted door IDs (1) does not match the expected door IDs (1,2)")]),
    export_jobs.overlap_warnings: ("vehicle_id sequence begin_ts previous_end_ts", [
        ("V3", 2, datetime.fromtimestamp(START + 10), datetime.fromtimestamp(START + 30))]),
    count_jobs.station_daily_boardings: ("parent_id count_in count_out trips", [(1, 17, 0, 3), (2, 4, 6, 3), (3, 0, 0, 3), (4, 0, 15, 3)]),
    count_jobs.line_daily_ridership: ("operation_day line_id boardings trips vehicles", [(DAY, 7, 21, 3, 3)]),
    count_jobs.trip_peak_load: ("trip_id vehicle_id peak_load peak_sequence total_in", [(TRIP, "V1", 9, 2, 10), (TRIP, "V2", 6, 2, 7), (TRIP, "V3", 4, 1, 4)]),
    count_jobs.line_load_profile: ("sequence max_load trips", [(1, 8, 3), (2, 9, 3), (3, 9, 3), (4, 0, 3)]),
    count_jobs.schedule_adherence: ("vehicle_id sequence delay_seconds", [
        ("V1", 1, -20), ("V1", 2, -45), ("V1", 4, 5), ("V2", 1, -20), ("V2", 2, -45), ("V2", 4, 5), ("V3", 1, -20), ("V3", 2, -155)]),
    count_jobs.approx_daily_vehicles: ("parent_id vehicles", [(1, 3), (2, 3), (4, 2)]),
    count_jobs.vehicle_door_mismatch: ("vehicle_id reported_doors master_doors reports", [("V1", 1, 2, 2), ("V3", 1, None, 1)]),
    count_jobs.unknown_object_classes: ("object_class door_counts count_in count_out", [("Dog", 1, 0, 4)]),
    count_jobs.trip_rejects: ("vehicle_id reason", []),
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_equals_the_result_by_hand(spark, data, query):
    columns, rows = EXPECTED[query]
    assert sorted(map(tuple, query(spark, data).select(*columns.split()).collect()), key=str) == sorted(rows, key=str)


def test_column_edits_keep_names_types_and_values_in_step(spark, tmp_path):
    files = {"rec_ort.x10": ["tbl; REC_ORT", "atr; ORT_NR; ORT_POS_HOEHE; NAME", "frm; num[6.0]; num[4.0]; char[9]", 'rec; 1; 250; "a;b"', "end; 1", "eof; 1"]}
    spark.createDataFrame(lines_rows("D1", files), LINES_SCHEMA).write.parquet(str(tmp_path / "x10_lines.parquet"))
    row = timetable_jobs.x10_column_edits(spark, str(tmp_path)).first()
    assert row["columns"] == ["ORT_NR", "NAME", "ORT_STATUS"]
    assert row["types"] == ["num[6.0]", "char[9]", "num[1.0]"]
    assert row["values"] == ["1", "a;b", "1"]


def test_daily_vehicles_are_counted_in_sketches_that_start_small(spark):
    visits = [(20250602, 1, f"bus {i % 300}", 1) for i in range(900)] + [(20250602, 2, "", 1), (20250602, 2, None, 1), (20250602, 3, None, 1), (20250602, 4, "bus 1", None)]
    found = approx_daily_vehicles(spark.createDataFrame(visits, "operation_day int, parent_id long, vehicle_id string, sequence int"))
    vehicles = {row.parent_id: row.vehicles for row in found.collect()}
    assert abs(vehicles.pop(1) - 300) <= 15
    assert vehicles == {2: 1, 3: 0}
    # approx_count_distinct reserves the registers of every group from the start.
    assert "approx_count_distinct" not in found._jdf.queryExecution().executedPlan().toString()
