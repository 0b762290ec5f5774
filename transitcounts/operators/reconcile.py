"""Reconciling the door counts of several devices on one trip.

Sessionising walks one device's door counts of one trip in time order and
groups them into events (halts).  The walk depends on its own earlier
output (a row joins the open event by comparing with the event's first
row), so it is a fold (`aggregate`) over the sorted counts of one
(trip key, device) group; such a group is bounded by one vehicle's halts on
one trip.  Everything else is grouping and joining on the trip key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitcounts.sources.reports import K

RUN_THROUGH_DOOR = "0"
# Walk order of one device's door counts; the first columns decide, the rest
# only break ties so that the walk is deterministic.
_WALK_ORDER = [
    "begin_ts", "_seq_null", "sequence", "after_stop_sequence", "counting_area_id", "door_id",
    "object_class", "end_ts", "stop_id", "parent_id", "scheduled_arrival", "scheduled_departure",
    "latitude", "longitude", "count_in", "count_out",
]


def assign_events(door_counts: DataFrame) -> DataFrame:
    """Door counts with the event number the walk gives them, and their walk position.

    Per (K, device) the counts are sorted by begin time (then the tie-break
    columns) and walked once: a row joins the open event when it has the
    same non-null stop as the event's first row, or the same begin time as
    that first row; otherwise it opens the next event.
    """
    rows = door_counts.withColumn("_seq_null", F.col("sequence").isNull())
    g = rows.groupBy(*K, "device_id").agg(
        F.array_sort(F.collect_list(F.struct(*_WALK_ORDER))).alias("rows"))
    init = F.struct(
        F.lit(0).alias("n"), F.lit(None).cast("bigint").alias("fs"), F.lit(None).cast("bigint").alias("fb"),
        F.array().cast(T.ArrayType(T.IntegerType())).alias("out"))

    def step(acc, x):
        joins = F.coalesce(x["stop_id"] == acc["fs"], F.lit(False)) | F.coalesce(x["begin_ts"] == acc["fb"], F.lit(False))
        n = F.when(joins, acc["n"]).otherwise(acc["n"] + 1)
        return F.struct(
            n.alias("n"),
            F.when(joins, acc["fs"]).otherwise(x["stop_id"]).alias("fs"),
            F.when(joins, acc["fb"]).otherwise(x["begin_ts"]).alias("fb"),
            F.concat(acc["out"], F.array(n)).alias("out"))

    walked = g.select(*K, "device_id", "rows", F.aggregate("rows", init, step)["out"].alias("event_nos"))
    exploded = walked.select(*K, "device_id", "event_nos", F.posexplode("rows").alias("walk_pos", "x"))
    return exploded.select(
        *K, "device_id", F.get("event_nos", F.col("walk_pos")).alias("event_no"), "walk_pos",
        *[F.col(f"x.{c}").alias(c) for c in _WALK_ORDER if c != "_seq_null"])


def sessionize_events(assigned: DataFrame, **more: Column) -> DataFrame:
    """One row per event: its first row's position, bounds, totals and run-through flag.

    `more` names further aggregates of an event's door counts.
    """
    first = F.min_by(F.struct("stop_id", "sequence", "after_stop_sequence", "latitude", "longitude",
                              "door_id", F.col("begin_ts").alias("b"), F.col("end_ts").alias("e")), "walk_pos")
    ev = assigned.groupBy(*K, "device_id", "event_no").agg(
        first.alias("_f"),
        F.min("begin_ts").alias("begin_ts"), F.max("end_ts").alias("end_ts"),
        F.sum("count_in").cast("bigint").alias("count_in"), F.sum("count_out").cast("bigint").alias("count_out"),
        F.count(F.lit(1)).alias("n_counts"),
        F.bool_or(F.col("door_id") != RUN_THROUGH_DOOR).alias("fixed"),
        *[aggregate.alias(name) for name, aggregate in more.items()],
    )
    return ev.select(
        *K, "device_id", F.col("event_no").cast("int").alias("event_no"),
        "_f.stop_id", "_f.sequence", "_f.after_stop_sequence", "_f.latitude", "_f.longitude",
        "begin_ts", "end_ts", "count_in", "count_out", "n_counts",
        ((F.col("_f.door_id") == RUN_THROUGH_DOOR) & (F.col("_f.b") == F.col("_f.e"))).alias("run_through"),
        F.coalesce("fixed", F.lit(False)).alias("fixed"), *more,
    )


def classify_events(events: DataFrame) -> DataFrame:
    """Run-through and fixed flags of each event (not complements)."""
    return events.select(*K, "device_id", "event_no", "run_through", "fixed")


_POSITION = ["stop_id", "sequence", "after_stop_sequence"]


def with_device_rank(events: DataFrame, ranks: DataFrame) -> DataFrame:
    """Events of ranked devices with their `device_rank`.

    The ranks of a trip's devices are joined as one map, by trip key alone: tables stored by trip then need no shuffle.
    """
    devices = ranks.groupBy(*K).agg(
        F.map_from_entries(F.collect_list(F.struct("device_id", "device_rank"))).alias("_ranks"))
    return events.join(devices, K).withColumn("device_rank", F.col("_ranks")[F.col("device_id")]).where(
        F.col("device_rank").isNotNull()).drop("_ranks")


def host_events(events: DataFrame, ranks: DataFrame) -> DataFrame:
    """Journey-profile hosts: each event with the event it merges into.

    An event of the primary device stays on its own.  An event of another
    device joins the first event at its position, in (device_rank, event_no)
    order, whichever device that is; the first one there is its own host.
    Unmatched events that follow no stop (-1) join nothing.
    """
    e = with_device_rank(events, ranks)
    w = Window.partitionBy(*K, *_POSITION)
    alone = (F.col("device_rank") == 1) | F.coalesce(F.col("after_stop_sequence") == -1, F.lit(False))
    own = F.struct("device_rank", "event_no", "device_id")
    e = e.withColumn("_h", F.min(own).over(w)).withColumn("_h", F.when(alone, own).otherwise(F.col("_h")))
    return e.select(
        *K, "device_id", "event_no", *_POSITION,
        F.col("_h.device_id").alias("host_device"), F.col("_h.event_no").alias("host_event_no"))


def door_conflicts(assigned: DataFrame, hosts: DataFrame) -> DataFrame:
    """(K, position, area, door, class) that two devices counted within one merged event.

    `hosts` names the merged event of each event.  Run-through door '0' never
    conflicts.  If several merged events at one position conflict, the row lists all their devices.
    """
    rows = assigned.where(F.col("door_id") != RUN_THROUGH_DOOR).drop(*_POSITION).join(
        hosts, [*K, "device_id", "event_no"])
    key = [*K, "sequence", "after_stop_sequence", "counting_area_id", "door_id", "object_class"]
    merged = rows.groupBy(*key, "host_device", "host_event_no").agg(F.collect_set("device_id").alias("devices"))
    return merged.where(F.size("devices") > 1).groupBy(*key).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("devices")))).alias("devices"))


def merge_by_position(assigned: DataFrame, hosts: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Journey-profile merge: per merged event and (area, door, class), summed counts.

    Door '0' rows are dropped from an event that also has another door;
    trips with a door conflict give no rows.
    """
    rows = assigned.join(hosts.select(*K, "device_id", "event_no", "host_device", "host_event_no"),
                         [*K, "device_id", "event_no"])
    rows = rows.join(conflicts.select(*K).distinct(), K, "left_anti")
    own = hosts.select(*K, F.col("device_id").alias("host_device"), F.col("event_no").alias("host_event_no"),
                       *[F.col(c).alias(f"o_{c}") for c in _POSITION])
    g = rows.groupBy(*K, "host_device", "host_event_no", "counting_area_id", "door_id", "object_class").agg(
        F.sum("count_in").cast("bigint").alias("count_in"), F.sum("count_out").cast("bigint").alias("count_out"))
    w = Window.partitionBy(*K, "host_device", "host_event_no")
    g = g.withColumn("_real", F.bool_or(F.col("door_id") != RUN_THROUGH_DOOR).over(w))
    g = g.where(~(F.col("_real") & (F.col("door_id") == RUN_THROUGH_DOOR)))
    # A merged event sits at the position of the event that identifies it.
    g = g.join(own, [*K, "host_device", "host_event_no"], "left")
    return g.select(
        *K, "host_device", F.col("host_event_no").cast("int").alias("host_event_no"),
        *[F.col(f"o_{c}").alias(c) for c in _POSITION],
        "counting_area_id", "door_id", "object_class", "count_in", "count_out")


def landed_counts(door_counts: DataFrame, nominal: DataFrame) -> DataFrame:
    """Door counts placed on nominal stops: matched at their sequence, unmatched at
    the stop whose 0-based ordinal equals their after_stop_sequence."""
    matched = door_counts.where(F.col("sequence").isNotNull()).join(
        nominal.select(*K, "sequence"), [*K, "sequence"])
    unmatched = door_counts.where(F.col("sequence").isNull()).drop("sequence").join(
        nominal.select(*K, F.col("ordinal").alias("after_stop_sequence"), "sequence"),
        [*K, "after_stop_sequence"])
    cols = [*K, "sequence", "device_id", "door_id", "counting_area_id", "object_class", "count_in", "count_out"]
    return matched.select(*cols).unionByName(unmatched.select(*cols))


def stop_passenger_counts(door_counts: DataFrame, nominal: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Boardings and alightings per nominal stop of each exported trip key."""
    nom = nominal.join(conflicts.select(*K).distinct(), K, "left_anti")
    landed = landed_counts(door_counts, nom).groupBy(*K, "sequence").agg(
        F.sum("count_in").cast("bigint").alias("count_in"), F.sum("count_out").cast("bigint").alias("count_out"))
    out = nom.join(landed, [*K, "sequence"], "left")
    return out.select(
        *K, "sequence", "stop_id",
        F.coalesce("count_in", F.lit(0)).cast("bigint").alias("count_in"),
        F.coalesce("count_out", F.lit(0)).cast("bigint").alias("count_out"),
        F.col("count_in").isNull().alias("is_synthetic"))


def uncounted_stops(door_counts: DataFrame, nominal: DataFrame) -> DataFrame:
    """Nominal stops whose (stop_id, sequence) has no matched door count of the trip."""
    seen = door_counts.where(F.col("sequence").isNotNull()).select(*K, "stop_id", "sequence")
    return nominal.join(seen, [*K, "stop_id", "sequence"], "left_anti").select(*K, "sequence", "stop_id")


PLACEHOLDER_AREA = "1"
PLACEHOLDER_CLASS = "Adult"


def fill_stops(uncounted: DataFrame, nominal: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Zero-count placeholder events for uncounted stops, and trips rejected for lack of a time.

    The placeholder sits at the stop's coordinates, at its scheduled
    departure, else its arrival.  A trip with an uncounted stop that has
    neither is rejected as a whole.
    """
    u = uncounted.join(nominal.select(*K, "sequence", "latitude", "longitude", "arrival_ts", "departure_ts"),
                       [*K, "sequence"])
    t = F.coalesce("departure_ts", "arrival_ts")
    bad = u.where(t.isNull()).select(*K).distinct()
    ok = u.join(bad, K, "left_anti")
    placeholders = ok.select(
        *K, "sequence", "stop_id", "latitude", "longitude",
        F.lit(PLACEHOLDER_AREA).alias("counting_area_id"), F.lit(RUN_THROUGH_DOOR).alias("door_id"),
        F.lit(PLACEHOLDER_CLASS).alias("object_class"), t.alias("begin_ts"), t.alias("end_ts"),
        F.lit(0).alias("count_in"), F.lit(0).alias("count_out"))
    return placeholders, bad.withColumn("reason", F.lit("missing_scheduled_time"))
