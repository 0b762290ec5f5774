"""Vehicle and object-class master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitcounts.session import materialize

_INT_TEXT = r"^[+-]?[0-9]+$"


def _trimmed_doors() -> F.Column:
    return F.regexp_replace(F.col("num_doors"), r"(?U)^\s+|\s+$", "")


def vehicles(fleet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid vehicles (door count an optionally signed integer) and the quarantined rest.

    Names are kept exactly as given; repeated rows stay repeated.
    """
    t = _trimmed_doors()
    n = F.when(t.rlike(_INT_TEXT), t.try_cast("int"))
    typed = fleet.select("name", "num_doors", n.alias("_n"))
    good = typed.where(F.col("_n").isNotNull()).select("name", F.col("_n").alias("num_doors"))
    bad = typed.where(F.col("_n").isNull()).select(
        "name", F.col("num_doors").alias("num_doors_text"), F.lit("num_doors_not_integer").alias("reason"))
    return good, bad


def master_data_lists(vehicles_df: DataFrame, classes: DataFrame) -> DataFrame:
    """Vehicle and object-class lists ordered by name (code point order), then value.

    The rows are sorted in ranges.  A row's position is its place in its
    range plus the rows of all ranges before it, so no task holds a whole list.
    """
    v = vehicles_df.select(F.lit("vehicle").alias("kind"), "name", F.col("num_doors").cast("string").alias("value"))
    c = classes.select(F.lit("object_class").alias("kind"), "name", F.col("description").alias("value"))
    both = v.unionByName(c)
    ranges = materialize(both.repartitionByRange("kind", "name", "value").withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy("kind").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("kind", "_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "kind", "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("kind", "_range").orderBy("name", "value"))
    return ranges.withColumn("_place", place).join(before, ["kind", "_range"]).select(
        "kind", (F.col("_before") + F.col("_place")).cast("int").alias("position"), "name", "value")


def vehicle_door_mismatch(reports: DataFrame, vehicles_df: DataFrame) -> DataFrame:
    """Reported (vehicle, door count) pairs that disagree with master data or name an unknown vehicle."""
    rep = reports.groupBy(F.col("vehicle_id"), F.col("r.vehicle_num_doors").alias("reported_doors")).agg(
        F.count(F.lit(1)).alias("reports"))
    master = vehicles_df.groupBy(F.col("name").alias("vehicle_id")).agg(
        F.min("num_doors").alias("master_doors"), F.max("num_doors").alias("_max"))
    j = rep.join(master, "vehicle_id", "left")
    differs = (F.col("master_doors").isNull() | (F.col("master_doors") != F.col("reported_doors"))
               | (F.col("_max") != F.col("reported_doors")))
    return j.where(differs).select("vehicle_id", F.col("reported_doors").cast("int"),
                                   F.col("master_doors").cast("int"), "reports")


def unknown_object_classes(door_counts: DataFrame, classes: DataFrame) -> DataFrame:
    """Door counts whose object class is not in the class master data."""
    names = classes.select(F.col("name").alias("object_class")).distinct()
    unknown = door_counts.join(names, "object_class", "left_anti")
    return unknown.groupBy("object_class").agg(
        F.count(F.lit(1)).alias("door_counts"), F.sum("count_in").cast("bigint").alias("count_in"),
        F.sum("count_out").cast("bigint").alias("count_out"))
