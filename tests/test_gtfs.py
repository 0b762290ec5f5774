"""GTFS feeds: the small network of the timetable cases, worked out by hand, and the build over whole deliveries."""

import os

import pytest
from pyspark.sql import functions as F

from tests.x10_fixture import LINES_SCHEMA, lines_rows, timetable_files
from transitcounts.functions.timeutil import local_wall_to_epoch
from transitcounts.plans import timetable_jobs
from transitcounts.sinks import gtfs

ODD_NAME = "_Süd/1 %2F+"  # made up, with signs that files and folders cannot hold as they are


def feeds(spark, *deliveries):
    rows = [row for name, files in deliveries for row in lines_rows(name, files)]
    t = timetable_jobs.Timetable(spark.createDataFrame(rows, LINES_SCHEMA), parse_once=True)
    return gtfs.feed_tables(t.recs, t.complete)


def with_more_trips():
    files = timetable_files()
    trips = files["REC_FRT.X10"]
    end = next(n for n, line in enumerate(trips) if line.startswith("end"))
    # Trip 1 runs at another time on day type 2; no calendar day has day type 9; line variant "x" does not exist.
    more = ['rec; 1; 2; 7; "1"; 1; 36000', 'rec; 8; 9; 7; "1"; 1; 36000', 'rec; 9; 1; 7; "x"; 1; 36000']
    return files | {"REC_FRT.X10": trips[:end] + more + trips[end:]}


def test_feed_files_hold_each_trip_once_per_day_type(spark, tmp_path):
    incomplete = {name: lines for name, lines in timetable_files().items() if name != "rec_lid.x10"}
    gtfs.write_feeds(feeds(spark, (ODD_NAME, with_more_trips()), ("part", incomplete)), str(tmp_path))
    rows = gtfs.read_stop_times(spark, str(tmp_path)).collect()
    assert {(r.delivery_id, r.route_id) for r in rows} == {(ODD_NAME, 7)}
    found = {}
    for r in sorted(rows, key=lambda r: r.stop_sequence):
        found.setdefault((r.service_id, r.trip_id), []).append((r.stop_id, r.arrival_time, r.departure_time))
    assert found == {
        (1, 1): [(101, "08:00:00", "08:00:00"), (102, "08:02:00", "08:02:45"), (103, "08:05:45", "08:05:45"), (104, "08:07:45", "08:07:45")],
        (1, 2): [(101, "25:00:00", "25:00:00"), (102, "25:02:00", "25:02:30"), (103, "25:05:30", "25:05:30"), (104, "25:07:30", "25:07:30")],
        (2, 1): [(101, "10:00:00", "10:00:00"), (102, "10:02:00", "10:02:45"), (103, "10:05:45", "10:05:45"), (104, "10:07:45", "10:07:45")],
        (2, 3): [(101, "02:30:00", "02:30:00"), (102, "02:32:00", "02:32:30"), (103, "02:35:30", "02:35:30"), (104, "02:37:30", "02:37:30")],
    }
    [feed] = tmp_path.iterdir()
    assert {file.name for file in feed.iterdir()} == {f"{name}.txt" for name in (
        "agency", "stops", "routes", "trips", "stop_times", "calendar_dates")}
    lines = (feed / "calendar_dates.txt").read_text().splitlines()
    assert lines[0] == "service_id,date,exception_type"
    assert sorted(lines[1:]) == ["1,20250602,1", "2,20250330,1", "2,20251026,1"]
    trip_ids = [line.split(",")[2] for line in (feed / "trips.txt").read_text().splitlines()[1:]]
    assert sorted(trip_ids) == ["1-1", "1-2", "2-1", "3-2"]


def test_names_with_commas_and_quotes_are_quoted(spark, tmp_path):
    files = timetable_files()
    files["rec_ort.x10"] = [line.replace("Mühle", 'Mühle, ""Alte""') for line in files["rec_ort.x10"]]
    gtfs.write_feeds(feeds(spark, ("D", files)), str(tmp_path))
    stops = gtfs.read_feed_file(spark, str(tmp_path), "stops", "stop_id string, stop_name string")
    assert {r.stop_id: r.stop_name for r in stops.collect()}["103"] == 'Mühle, "Alte"'


def test_nothing_is_written_if_an_id_does_not_exist(spark, tmp_path):
    tables = feeds(spark, ("D", timetable_files()))
    tables["stops"] = tables["stops"].where("stop_id != '102'")
    with pytest.raises(ValueError, match="'stop_times', 'stop_id', '102'"):
        gtfs.write_feeds(tables, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_no_complete_delivery_gives_no_rows(spark, tmp_path):
    gtfs.write_feeds(feeds(spark, ("part", {"rec_ort.x10": timetable_files()["rec_ort.x10"]})), str(tmp_path))
    assert gtfs.read_stop_times(spark, str(tmp_path)).count() == 0


def test_calendar_and_stop_times_give_the_dated_timetable(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    days = timetable_jobs.day_types(spark, data_dir).withColumnRenamed("day_type", "service_id")
    clock = F.split("arrival_time", ":").cast("array<bigint>")
    feed = timetable_jobs.gtfs_feed(spark, data_dir).join(days, ["delivery_id", "service_id"]).select(
        "delivery_id", "operation_day", "trip_id", F.col("stop_sequence").alias("sequence"), "stop_id",
        local_wall_to_epoch(F.col("operation_day"), clock[0] * 3600 + clock[1] * 60 + clock[2], "Europe/Berlin").alias("arrival_timestamp"))
    dated = timetable_jobs.build_timetable(spark, data_dir).select(feed.columns)
    outside_clock_change = ~F.col("operation_day").isin(20251025, 20251026)
    feed, dated = (set(map(tuple, rows.where(outside_clock_change).collect())) for rows in (feed, dated))
    assert feed == dated and feed
