"""Ridership reports over the reconciled stop counts.

All inputs are keyed by trip key; loads are running sums over a trip's
stops (a window per trip key), and the reports are grouped aggregates that
Spark combines map-side before shuffling.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitcounts.operators.reconcile import RUN_THROUGH_DOOR
from transitcounts.sources.reports import K


def station_daily_boardings(stop_counts: DataFrame, nominal: DataFrame) -> DataFrame:
    """Boardings and alightings per station and operation day."""
    j = stop_counts.join(nominal.select(*K, "sequence", "parent_id"), [*K, "sequence"])
    return j.groupBy("operation_day", "parent_id").agg(
        F.sum("count_in").cast("bigint").alias("count_in"), F.sum("count_out").cast("bigint").alias("count_out"),
        F.count_distinct(*K).alias("trips"), F.count_if("is_synthetic").alias("synthetic_stops"))


def line_daily_ridership(stop_counts: DataFrame, headers: DataFrame) -> DataFrame:
    """Boardings, trips and vehicles per line and operation day."""
    j = stop_counts.join(headers.select(*K, "line_id"), K)
    return j.groupBy("operation_day", "line_id").agg(
        F.sum("count_in").cast("bigint").alias("boardings"), F.count_distinct(*K).alias("trips"),
        F.count_distinct("vehicle_id").alias("vehicles"))


def loads(stop_counts: DataFrame) -> DataFrame:
    """Passengers on board after each stop: running sum of ins minus outs per trip key."""
    w = Window.partitionBy(*K).orderBy("sequence").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return stop_counts.withColumn("load", F.sum(F.col("count_in") - F.col("count_out")).over(w).cast("bigint"))


def line_load_profile(stop_counts: DataFrame, headers: DataFrame) -> DataFrame:
    """Mean and largest load after each stop sequence per line and direction."""
    j = loads(stop_counts).join(headers.select(*K, "line_id", "direction"), K)
    return j.groupBy("line_id", "direction", "sequence").agg(
        F.avg("load").alias("avg_load"), F.max("load").alias("max_load"), F.count(F.lit(1)).alias("trips"))


def trip_peak_load(stop_counts: DataFrame) -> DataFrame:
    """Highest load of each trip key and the first stop reaching it."""
    ld = loads(stop_counts)
    return ld.groupBy(*K).agg(
        F.max("load").alias("peak_load"),
        F.min_by("sequence", F.struct((-F.col("load")).alias("l"), F.col("sequence"))).alias("peak_sequence"),
        F.sum("count_in").cast("bigint").alias("total_in"))


def schedule_adherence(door_counts: DataFrame, nominal: DataFrame) -> DataFrame:
    """First door opening at each counted nominal stop against its scheduled departure."""
    first = door_counts.where(F.col("sequence").isNotNull()).groupBy(*K, "sequence").agg(
        F.min("begin_ts").alias("first_begin"))
    j = nominal.join(first, [*K, "sequence"])
    sched = F.coalesce("departure_ts", "arrival_ts")
    return j.select(*K, "sequence", "first_begin", sched.alias("scheduled"),
                    (F.col("first_begin") - sched).alias("delay_seconds"))


def approx_stop_load_quantiles(stop_counts: DataFrame, headers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of boardings per counted stop visit, per line."""
    j = stop_counts.where(~F.col("is_synthetic")).join(headers.select(*K, "line_id"), K)
    return j.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("count_in", 0.5, accuracy).cast("bigint").alias("p50"),
        F.percentile_approx("count_in", 0.9, accuracy).cast("bigint").alias("p90"))


def approx_daily_vehicles(door_counts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vehicles counted at each station per operation day (HyperLogLog).

    The sketches grow with the vehicles they have seen, so many stations with few vehicles each need little memory.
    """
    m = door_counts.where(F.col("sequence").isNotNull() & F.col("parent_id").isNotNull())
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    # Sketches pass over empty strings, but not over their hashes.
    vehicle = F.when(F.col("vehicle_id").isNotNull(), F.xxhash64("vehicle_id"))
    return m.groupBy("operation_day", "parent_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(vehicle, registers)).alias("vehicles"))


def observed_run_times(door_counts: DataFrame, nominal: DataFrame, headers: DataFrame) -> DataFrame:
    """Observed and scheduled seconds between neighbouring stops, per line, direction and stop pair.

    A run lasts from the last door closing at one stop to the first door
    opening at the next, over all devices; both stops must have been counted
    with an open door.
    """
    halts = door_counts.where(F.col("sequence").isNotNull() & (F.col("door_id") != RUN_THROUGH_DOOR)).groupBy(
        *K, "sequence").agg(F.min("begin_ts").alias("opened"), F.max("end_ts").alias("closed"))
    w = Window.partitionBy(*K).orderBy("ordinal")
    runs = nominal.join(halts, [*K, "sequence"], "left").select(
        *K, F.lag("stop_id").over(w).alias("from_stop_id"), F.col("stop_id").alias("to_stop_id"),
        (F.col("opened") - F.lag("closed").over(w)).alias("observed"),
        (F.col("arrival_ts") - F.lag("departure_ts").over(w)).alias("scheduled"))
    runs = runs.where(F.col("observed").isNotNull()).join(headers.select(*K, "line_id", "direction"), K)
    return runs.groupBy("line_id", "direction", "from_stop_id", "to_stop_id").agg(
        F.count(F.lit(1)).alias("n"), F.median("observed").alias("observed_median"),
        F.avg("scheduled").alias("scheduled_mean"))


def origin_destination_flows(stop_counts: DataFrame, headers: DataFrame) -> DataFrame:
    """Estimated passengers from each stop to each later stop, per line and direction.

    Each trip is walked by stop: those who alight are taken from all earlier
    boarding stops in equal shares of their passengers still on board.  The
    walk is a fold over the stops of one trip.
    """
    def at_least_zero(name: str):
        return F.greatest(F.col(name), F.lit(0)).cast("bigint").alias(name)

    stop = F.struct("sequence", "stop_id", at_least_zero("count_in"), at_least_zero("count_out"))
    trips = stop_counts.groupBy(*K).agg(F.array_sort(F.collect_list(stop)).alias("stops"))
    start = F.expr("""named_struct('on_board', 0L,
                                   'groups', cast(array() AS array<struct<stop_id: bigint, left: double>>),
                                   'flows', cast(array() AS array<struct<from_stop_id: bigint, to_stop_id: bigint,
                                                                         passengers: double>>))""")

    def step(acc, s):
        alight = F.least(s["count_out"], acc["on_board"])
        share = F.when(acc["on_board"] > 0, alight / acc["on_board"]).otherwise(F.lit(0.0))
        stay = F.when(alight < acc["on_board"], F.transform(acc["groups"], lambda g: F.struct(
            g["stop_id"].alias("stop_id"), (g["left"] * (1 - share)).alias("left")))).otherwise(
                F.slice(acc["groups"], 1, 0))
        boarded = F.struct(s["stop_id"].alias("stop_id"), s["count_in"].cast("double").alias("left"))
        flows = F.when(alight > 0, F.transform(acc["groups"], lambda g: F.struct(
            g["stop_id"].alias("from_stop_id"), s["stop_id"].alias("to_stop_id"),
            (g["left"] * share).alias("passengers")))).otherwise(F.slice(acc["flows"], 1, 0))
        return F.struct(
            (acc["on_board"] - alight + s["count_in"]).alias("on_board"),
            F.when(s["count_in"] > 0, F.concat(stay, F.array(boarded))).otherwise(stay).alias("groups"),
            F.concat(acc["flows"], flows).alias("flows"))

    flows = trips.select(*K, F.inline(F.aggregate("stops", start, step)["flows"])).where(F.col("passengers") > 0)
    pair = ["from_stop_id", "to_stop_id"]
    per_trip = flows.groupBy(*K, *pair).agg(F.sum("passengers").alias("passengers"))
    return per_trip.join(headers.select(*K, "line_id", "direction"), K).groupBy("line_id", "direction", *pair).agg(
        F.sum("passengers").alias("passengers"), F.count(F.lit(1)).alias("trips"))


def line_ridership_projection(trips: DataFrame, stop_counts: DataFrame) -> DataFrame:
    """Boardings of each line and day, scaled from its counted trips to all its scheduled trips."""
    counted = stop_counts.groupBy("operation_day", "trip_id").agg(F.sum("count_in").alias("count_in"))
    per_line = trips.join(counted, ["operation_day", "trip_id"], "left").groupBy(
        "delivery_id", "operation_day", "line_id").agg(
        F.count(F.lit(1)).alias("scheduled_trips"), F.count("count_in").alias("counted_trips"),
        F.coalesce(F.sum("count_in"), F.lit(0)).cast("bigint").alias("boardings"))
    scaled = F.col("boardings").cast("double") * F.col("scheduled_trips") / F.col("counted_trips")
    return per_line.withColumn("projected_boardings", F.when(F.col("counted_trips") > 0, scaled))


# -- estimating uncounted stops -----------------------------------------------

def fit_stop_estimator(train: DataFrame) -> dict[str, DataFrame]:
    """Hierarchical mean model: per (line, direction, sequence), per line, overall."""
    agg = [F.avg("count_in").alias("m_in"), F.avg("count_out").alias("m_out")]
    return {
        "stop": train.groupBy("line_id", "direction", "sequence").agg(*agg),
        "line": train.groupBy("line_id").agg(*[a.alias(f"l_{n}") for a, n in
                                               zip([F.avg("count_in"), F.avg("count_out")], ["in", "out"])]),
        # Overall means as scalar subqueries: one value each, computed by Spark.
        "all_in": train.select(F.avg("count_in")),
        "all_out": train.select(F.avg("count_out")),
    }


def predict_stop_counts(model: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Estimated ins and outs for rows carrying line_id, direction and sequence."""
    j = (rows.join(model["stop"], ["line_id", "direction", "sequence"], "left")
         .join(model["line"], "line_id", "left"))
    est_in = F.greatest(F.lit(0.0), F.coalesce("m_in", "l_in", model["all_in"].scalar(), F.lit(0.0)))
    est_out = F.greatest(F.lit(0.0), F.coalesce("m_out", "l_out", model["all_out"].scalar(), F.lit(0.0)))
    return j.withColumn("est_in", est_in.cast("double")).withColumn("est_out", est_out.cast("double"))


def with_line(stop_counts: DataFrame, headers: DataFrame) -> DataFrame:
    return stop_counts.join(headers.select(*K, "line_id", "direction"), K)


def uncounted_stop_estimates(stop_counts: DataFrame, headers: DataFrame) -> DataFrame:
    """Estimated boardings and alightings at stops no device counted."""
    rows = with_line(stop_counts, headers)
    model = fit_stop_estimator(rows.where(~F.col("is_synthetic")))
    pred = predict_stop_counts(model, rows.where(F.col("is_synthetic")))
    return pred.select(*K, "sequence", "est_in", "est_out")
