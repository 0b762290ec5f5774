"""What the counts say about the network and the devices: distances travelled, stop positions, gaps and agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitcounts.functions.geo import haversine_m
from transitcounts.operators.analytics import loads
from transitcounts.operators.reconcile import RUN_THROUGH_DOOR
from transitcounts.sources.reports import K

_AT_OPEN_DOOR = f"sequence IS NOT NULL AND door_id <> '{RUN_THROUGH_DOOR}'"


def device_agreement(door_counts: DataFrame) -> DataFrame:
    """How far two devices agree that counted the same door at the same stop, per pair of devices.

    All classes and openings of a door at a stop are added up first, and times are ignored, since clocks can differ.
    `mean_difference` is the mean difference in boardings plus that in alightings.
    """
    door = [*K, "sequence", "counting_area_id", "door_id"]
    sums = door_counts.where(_AT_OPEN_DOOR).groupBy(*door, "device_id").agg(
        F.sum("count_in").alias("in"), F.sum("count_out").alias("out"))
    a, b = (sums.select(*door, *(F.col(c).alias(f"{c}_{side}") for c in ("device_id", "in", "out"))) for side in "ab")
    both = a.join(b, door).where(F.col("device_id_a") < F.col("device_id_b"))
    difference = F.abs(F.col("in_a") - F.col("in_b")) + F.abs(F.col("out_a") - F.col("out_b"))
    return both.groupBy(F.col("device_id_a").alias("device_a"), F.col("device_id_b").alias("device_b")).agg(
        F.count(F.lit(1)).alias("comparisons"), *(F.sum(c).alias(c) for c in ("in_a", "out_a", "in_b", "out_b")),
        F.avg(difference).alias("mean_difference"))


def measured_stop_positions(door_counts: DataFrame, stops: DataFrame) -> DataFrame:
    """Median position of the halts at each stop, and how far the timetable's position lies from it.

    A halt counts once, however many doors opened; halts without a position are left out. `distance_m` is null where
    the timetable has no position.
    """
    halts = door_counts.where(_AT_OPEN_DOOR).where("latitude <> 0 AND longitude <> 0").select(
        *K, "device_id", "sequence", "stop_id", "latitude", "longitude").distinct()
    measured = halts.groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("halts"), F.median("latitude").alias("latitude"), F.median("longitude").alias("longitude"))
    planned = stops.select("delivery_id", "stop_id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    distance = haversine_m(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    return planned.join(measured, "stop_id").select(
        "delivery_id", "stop_id", "halts", "latitude", "longitude",
        F.when((F.col("_lat") != 0) & (F.col("_lon") != 0), distance).alias("distance_m"))


def counting_gaps(trips: DataFrame, stop_counts: DataFrame) -> DataFrame:
    """Scheduled trips that were counted on none of their days, with the boardings to expect.

    These are the mean boardings of the counted trips of the same delivery, line and direction; null if there are none.
    """
    day_trip, route = ["operation_day", "trip_id"], ["delivery_id", "line_id", "direction"]
    # Several vehicles can count one trip; each is a trip of its own in the mean.
    boardings = stop_counts.groupBy(*K).agg(F.sum("count_in").alias("_in")).groupBy(*day_trip).agg(
        F.sum("_in").alias("_in"), F.count(F.lit(1)).alias("_n"))
    scheduled = trips.select(*route, *day_trip).join(boardings, day_trip, "left")
    usual = scheduled.groupBy(*route).agg((F.sum("_in") / F.sum("_n")).alias("expected_boardings"))
    gaps = scheduled.groupBy("delivery_id", "trip_id").agg(
        F.count(F.lit(1)).alias("days"), F.min("operation_day").alias("first_day"), F.max("operation_day").alias("last_day"),
        F.max_by(F.struct("line_id", "direction"), "operation_day").alias("_r"), F.count("_n").alias("_counted"))
    gaps = gaps.where(F.col("_counted") == 0).select("delivery_id", "trip_id", "_r.*", "days", "first_day", "last_day")
    same_route = [gaps[c].eqNullSafe(usual[c]) for c in route]
    return gaps.join(usual, same_route, "left").select(*(gaps[c] for c in gaps.columns), "expected_boardings")


def passenger_kilometres(trips: DataFrame, stop_counts: DataFrame, nominal: DataFrame) -> DataFrame:
    """Passenger and vehicle kilometres per line and day, and passenger kilometres projected to all scheduled trips.

    A leg's length is the straight distance between its stops. Legs with an unknown end are counted as unmeasured.
    """
    w = Window.partitionBy(*K).orderBy("sequence")
    stops = loads(stop_counts).join(nominal.select(*K, "sequence", "latitude", "longitude"), [*K, "sequence"], "left")
    legs = stops.select("*", *(F.lead(c).over(w).alias(f"_next_{c}") for c in ("sequence", "latitude", "longitude")))
    is_leg = F.col("_next_sequence").isNotNull()
    ends = ["latitude", "longitude", "_next_latitude", "_next_longitude"]
    known = F.forall(F.array(*ends), lambda x: F.coalesce(x != 0, F.lit(False)))
    km = F.when(is_leg & known, haversine_m(*map(F.col, ends)) / 1000)
    counted = legs.select("operation_day", "trip_id", "load", km.alias("_km"), (is_leg & ~known).alias("_unknown")).groupBy(
        "operation_day", "trip_id").agg(
        F.sum(F.greatest("load", F.lit(0)) * F.col("_km")).alias("passenger_km"), F.sum("_km").alias("vehicle_km"),
        F.count_if("_unknown").alias("unmeasured_legs"))
    lines = trips.join(counted, ["operation_day", "trip_id"], "left").groupBy("delivery_id", "operation_day", "line_id").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("passenger_km", "vehicle_km", "unmeasured_legs")),
        F.count(F.lit(1)).alias("_scheduled"), F.count("unmeasured_legs").alias("_counted"))
    projected = F.when(F.col("_counted") > 0, F.col("passenger_km") * F.col("_scheduled") / F.col("_counted"))
    return lines.withColumn("projected_km", projected).drop("_scheduled", "_counted")
