"""Table writers: master-data refresh and the timetable build, read back."""

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from tests.x10_fixture import LINES_SCHEMA, lines_rows, timetable_files
from transitcounts.plans import count_jobs, timetable_jobs


def test_master_data_refresh_replaces_tables_and_quarantines(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="master-")
    paths = count_jobs.write_master_data(spark, data_dir, out)
    vehicles = spark.read.parquet(paths["vehicles"])
    rejects = spark.read.parquet(paths["vehicle_rejects"])
    fleet = spark.read.parquet(os.path.join(data_dir, "fleet_vehicles.parquet"))
    assert vehicles.count() + rejects.count() == fleet.count()
    assert sorted(map(tuple, vehicles.collect())) == sorted(
        map(tuple, count_jobs.refresh_master_data(spark, data_dir).collect()))
    # A second refresh replaces the tables instead of adding to them.
    n = vehicles.count()
    count_jobs.write_master_data(spark, data_dir, out)
    assert spark.read.parquet(paths["vehicles"]).count() == n


def test_master_data_refresh_needs_both_inputs(spark):
    empty = tempfile.mkdtemp(prefix="no-input-")
    with pytest.raises(Exception):
        count_jobs.write_master_data(spark, empty, tempfile.mkdtemp(prefix="master-"))


def test_timetable_build_writes_tables(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="timetable-")
    paths = timetable_jobs.write_timetable(spark, data_dir, out)
    stop_times = spark.read.parquet(paths["stop_times"])
    assert stop_times.count() == timetable_jobs.build_timetable(spark, data_dir).count()
    assert {"stops", "lines", "trips", "stop_times"} <= set(paths)


def test_rebuilt_delivery_keeps_no_old_trips_or_rejects(spark, tmp_path):
    whole = spark.createDataFrame(lines_rows("D1", timetable_files()), LINES_SCHEMA)
    without_lines = whole.where(~((F.lower("file_name") == "rec_lid.x10") & F.col("line").startswith("rec")))
    counts = []
    for n, lines in enumerate([without_lines, whole, without_lines]):
        lines.write.parquet(str(tmp_path / str(n) / "x10_lines.parquet"))
        timetable_jobs.write_timetable(spark, str(tmp_path / str(n)), str(tmp_path / "out"))
        counts.append([timetable_jobs.read_timetable(spark, str(tmp_path / "out"), name).count() for name in ("trips", "trip_rejects")])
    assert counts == [[0, 4], [4, 0], [0, 4]]


def test_failed_build_leaves_the_earlier_snapshot(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "out")

    def build(name, *deliveries):
        rows = [row for delivery in deliveries for row in lines_rows(delivery, timetable_files())]
        spark.createDataFrame(rows, LINES_SCHEMA).write.parquet(str(tmp_path / name / "x10_lines.parquet"))
        timetable_jobs.write_timetable(spark, str(tmp_path / name), out)

    def snapshot():
        names = ("stops", "lines", "trips", "stop_times", "trip_rejects", "missing_files", "count_audit")
        return {name: sorted(map(str, timetable_jobs.read_timetable(spark, out, name).collect())) for name in names}

    build("first", "D1")
    before = snapshot()
    assert len(before["trips"]) == 4

    def broken(*_, **__):
        return spark.createDataFrame([("D1", 1)], "delivery_id string, trip_id long").withColumn("x", F.raise_error(F.lit("disk full")).cast("int"))

    with monkeypatch.context() as patch:
        patch.setattr(timetable_jobs.tt, "stop_times", broken)  # stops, lines and trips are written before
        with pytest.raises(Exception, match="disk full"):
            build("second", "D1", "D2")
    assert snapshot() == before
    build("third", "D2")
    assert len(snapshot()["trips"]) == 8 and set(before["stops"]) < set(snapshot()["stops"])
