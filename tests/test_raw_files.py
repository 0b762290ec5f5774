"""X10, JSON and CSV files: written, read back and compared."""

import os
import tempfile

import pytest

from tests.x10_fixture import LINES_SCHEMA, lines_rows, timetable_files, x10_file
from transitcounts.sinks.x10_writer import render_x10, write_x10_files
from transitcounts.sources import raw_files, x10


def test_x10_files_keep_every_line_and_record(spark):
    files = timetable_files() | {"EMPTY.X10": x10_file("EMPTY", ["A"], ["num[1.0]"], [])}
    files["rec_ort.x10"] += ["", "com; € „quoted“ \xa0 中 "]
    lines = spark.createDataFrame(lines_rows("D 1%2", files), LINES_SCHEMA)
    folder = tempfile.mkdtemp(prefix="x10-")
    write_x10_files(lines, folder)
    want = sorted((d, f, n, line.replace("中", "?")) for d, f, n, line in lines_rows("D 1%2", files))
    assert sorted(map(tuple, raw_files.read_x10_folder(spark, folder).collect())) == want
    # Small blocks: the line numbers must not depend on how a file is split.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        assert sorted(map(tuple, raw_files.read_x10_folder(spark, folder).collect())) == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    rendered = render_x10(x10.records(lines), lines)
    assert rendered.select("file_name").distinct().count() == len(files)

    def values(rows):
        return sorted(str((r.file_name, r["values"], r.columns, r.types)) for r in x10.records(rows).collect())

    assert values(rendered) == values(lines)
    empty = {r.file_name: r for r in x10.x10_catalog(rendered).collect()}["EMPTY.X10"]
    assert (empty.table_name, empty.columns, empty.records, empty.declared_records) == ("EMPTY", ["A"], 0, 0)


def test_import_fills_the_tables(spark):
    base = tempfile.mkdtemp(prefix="import-")
    write_x10_files(spark.createDataFrame(lines_rows("D1", timetable_files()), LINES_SCHEMA), f"{base}/timetables")
    os.makedirs(f"{base}/reports")
    os.makedirs(f"{base}/master")
    with open(f"{base}/reports/u 1.JSON", "w", encoding="utf-8", newline="") as fh:
        fh.write('{"a":\r\n "ü"}\n')
    with open(f"{base}/master/Vehicles.csv", "w", encoding="utf-8") as fh:
        fh.write('name;num_doors\nBUS 1 ; 3\nBUS 2;\nBUS 1 ; 3\n')
    folders = [f"{base}/{name}" for name in ("timetables", "reports", "master", "tables")]
    with pytest.raises(FileNotFoundError):
        raw_files.import_files(spark, *folders)
    assert not os.path.exists(folders[-1])
    with open(f"{base}/master/object_classes.csv", "w", encoding="utf-8") as fh:
        fh.write('name;description\nAdult;"big; ""old""\nor both"\n')
    raw_files.import_files(spark, *folders)
    rows = [tuple(r) for r in raw_files.imported_records(spark, folders[-1]).where("kind != 'timetable'").collect()]
    assert sorted(rows, key=repr) == sorted([
        ("report", None, "u 1.json", 1, '{"a":\r\n "ü"}\n', None),
        ("vehicles", None, "vehicles.csv", None, "BUS 1 ", " 3"), ("vehicles", None, "vehicles.csv", None, "BUS 1 ", " 3"),
        ("vehicles", None, "vehicles.csv", None, "BUS 2", None),
        ("object_classes", None, "object_classes.csv", None, "Adult", 'big; "old"\nor both')], key=repr)
