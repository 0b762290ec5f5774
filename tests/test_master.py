import datetime

from pyspark.sql import functions as F

from transitcounts.operators import master, quality


def test_lists_number_rows_across_ranges(spark):
    vehicles = spark.range(500).select(F.format_string("BUS %03d", F.col("id") % 400).alias("name"), F.lit(3).alias("num_doors"))
    classes = spark.createDataFrame([("Child", None), ("Adult", "x; y"), ("Adult", None)], "name string, description string")
    rows = master.master_data_lists(vehicles, classes).collect()
    listed = sorted((r.position, r.name) for r in rows if r.kind == "vehicle")
    assert [p for p, _ in listed] == list(range(1, 501))
    assert [n for _, n in listed] == sorted(n for _, n in listed)
    assert sorted((r.position, r.name, r.value) for r in rows if r.kind == "object_class") == [
        (1, "Adult", None), (2, "Adult", "x; y"), (3, "Child", None)]


def test_upload_summary_counts_repeats_and_resends(spark):
    # Made-up uploads: "a" arrives twice exactly and again later with another body; "b" is invalid and has no body.
    rows = spark.createDataFrame(
        [("a", 1000, "x", True), ("a", 1000, "x", True), ("a", 2000, "y", True), ("b", 1500, None, False)],
        "upload_guid string, t long, body string, valid boolean").withColumn("received_at", F.timestamp_seconds("t"))
    got = [tuple(r) for r in quality.upload_quality_summary(rows).collect()]
    assert got == [(datetime.date(1970, 1, 1), 4, 3, 3, 1, 1)]
