"""Door counts and per-trip facts derived from the latest accepted reports.

Everything from here on is keyed by the trip key K = (operation_day,
trip_id, vehicle_id) or a superset of it.  A hot vehicle spreads over its many trips and
days; one trip key holds only one vehicle's counts of one trip.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitcounts.functions.timeutil import zero_as_null
from transitcounts.sources.reports import K

DOOR_COUNT_COLUMNS = [
    "operation_day", "trip_id", "vehicle_id", "device_id", "stop_id", "parent_id", "sequence",
    "scheduled_arrival", "scheduled_departure", "after_stop_sequence", "latitude", "longitude",
    "counting_area_id", "door_id", "object_class", "begin_ts", "end_ts", "count_in", "count_out",
]


def _count_fields(c) -> list:
    return [
        c["counting_area_id"].alias("counting_area_id"), c["door_id"].alias("door_id"),
        c["object_class"].alias("object_class"), c["count_begin_timestamp"].alias("begin_ts"),
        c["count_end_timestamp"].alias("end_ts"), c["in"].alias("count_in"), c["out"].alias("count_out"),
    ]


_EVENT_COLUMNS = ["stop_id", "parent_id", "sequence", "scheduled_arrival", "scheduled_departure",
                  "after_stop_sequence", "latitude", "longitude"]


def _event_fields(e: Column, st: Column | None = None) -> Column:
    """An event's position and counts; `st` is the stop time that it was matched to, if any."""
    if st is None:
        stop = [F.lit(None).cast(t) for t in ("bigint", "bigint", "int", "bigint", "bigint")]
        after = e["after_stop_sequence"]
    else:
        stop = [st["stop"]["stop_id"], st["stop"]["parent_id"], st["sequence"],
                zero_as_null(st["arrival_timestamp"]), zero_as_null(st["departure_timestamp"])]
        after = F.lit(None).cast("int")
    values = [*stop, after, e["latitude"], e["longitude"]]
    return F.struct(*[v.alias(c) for v, c in zip(values, _EVENT_COLUMNS)],
                    e["counting_sequences"].alias("counting_sequences"))


def _inner_events(stop_times: str, events_of: Callable[[Column], Column]) -> Column:
    """The events of all stop times in one array; a stop time without an array of events has none."""
    return F.coalesce(F.flatten(F.filter(F.transform(stop_times, events_of), lambda x: x.isNotNull())), F.array())


def _stop_times(*fields: str) -> Column:
    """One row per stop time of a report with these fields, so that the others (such as all its events) are not read."""
    return F.explode(F.arrays_zip(*[F.col(f"r.counted_stop_times.{f}").alias(f) for f in fields]))


def door_counts(reports: DataFrame, partition: bool = True, carry: list[str] | None = None) -> DataFrame:
    """Flatten typed reports into distinct door counts, reading each report once.

    Matched rows carry their stop and scheduled times (0 read as null);
    unmatched rows carry `after_stop_sequence` and null stop columns.
    Rows equal in every column appear once, which also drops a report
    re-sent under another id.  `carry` names report columns to keep on
    every row (they take part in the distinct).
    """
    carry = list(carry or [])
    events = F.concat(
        _inner_events("r.counted_stop_times", lambda st: F.transform(
            st["passenger_counting_events"], lambda e: _event_fields(e, st))),
        F.coalesce(F.transform("r.unmatched_passenger_counting_events", lambda e: _event_fields(e)), F.array()))
    ev = reports.select(*K, "device_id", *carry, F.explode(events).alias("e"))
    rows = ev.select(*K, "device_id", *carry, "e", F.explode("e.counting_sequences").alias("c")).select(
        *K, "device_id", *carry,
        *[F.col(f"e.{c}").alias(c) for c in _EVENT_COLUMNS], *_count_fields(F.col("c")))
    if partition:
        # One shuffle by K; the distinct over all columns (a superset of K)
        # and every later per-trip step run inside these partitions.
        rows = rows.repartition(*K)
    return rows.dropDuplicates()


def matched_event_scores(reports: DataFrame) -> DataFrame:
    """Distinct matched events per (K, device): elements of passenger_counting_events,
    compared by stop sequence and whole content, so re-sent reports add nothing."""
    st = reports.select(*K, "device_id", _stop_times("sequence", "passenger_counting_events").alias("st"))
    ev = st.select(*K, "device_id", F.col("st.sequence").alias("sequence"),
                   F.explode("st.passenger_counting_events").alias("e"))
    return ev.groupBy(*K, "device_id").agg(F.count_distinct("sequence", "e").alias("matched_events"))


def primary_device(reports: DataFrame) -> DataFrame:
    """Per trip key, the device with most distinct matched events; ties to the lowest id."""
    s = matched_event_scores(reports).where(F.col("matched_events") > 0)
    best = F.min_by(F.struct("device_id", "matched_events"),
                    F.struct((-F.col("matched_events")).alias("n"), F.col("device_id")))
    return s.groupBy(*K).agg(best.alias("_b")).select(*K, "_b.device_id", "_b.matched_events")


def secondary_devices(reports: DataFrame, primary: DataFrame | None = None) -> DataFrame:
    """All devices of each trip key with a primary, ranked: primary 1, then by device id."""
    primary = primary if primary is not None else primary_device(reports)
    devices = reports.select(*K, "device_id").distinct()
    p = primary.select(*K, F.col("device_id").alias("_primary"))
    d = devices.join(p, K)
    w = Window.partitionBy(*K).orderBy((F.col("device_id") != F.col("_primary")), "device_id")
    return d.select(*K, "device_id", F.row_number().over(w).cast("int").alias("device_rank"))


def nominal_stops(reports: DataFrame, ranks: DataFrame | None = None) -> DataFrame:
    """Scheduled stops of each trip key with a primary, one per sequence.

    Each sequence takes its stop and times from the best-ranked device that
    lists it (its latest report if several); ordinal is the 0-based
    position by sequence.
    """
    ranks = ranks if ranks is not None else secondary_devices(reports)
    st = reports.join(ranks, [*K, "device_id"]).select(
        *K, "device_rank", "received_at", "upload_guid",
        _stop_times("sequence", "arrival_timestamp", "departure_timestamp", "stop").alias("st"))
    row = F.struct(
        F.col("st.stop.stop_id").alias("stop_id"), F.col("st.stop.parent_id").alias("parent_id"),
        F.col("st.stop.name").alias("name"), F.col("st.stop.latitude").alias("latitude"),
        F.col("st.stop.longitude").alias("longitude"),
        zero_as_null(F.col("st.arrival_timestamp")).alias("arrival_ts"),
        zero_as_null(F.col("st.departure_timestamp")).alias("departure_ts"),
    )
    order = F.struct(F.col("device_rank"), (-F.unix_micros("received_at")).alias("r"),
                     F.col("upload_guid"))
    per_seq = st.where(F.col("st.sequence").isNotNull()).groupBy(*K, F.col("st.sequence").alias("sequence")).agg(
        F.min_by(row, order).alias("_s"))
    w = Window.partitionBy(*K).orderBy("sequence")
    return per_seq.select(
        *K, "sequence", (F.row_number().over(w) - 1).cast("int").alias("ordinal"), "_s.*")


def trip_headers(reports: DataFrame, primary: DataFrame | None = None,
                 nominal: DataFrame | None = None) -> DataFrame:
    """Header per trip key from the primary's latest report and the nominal stops."""
    primary = primary if primary is not None else primary_device(reports)
    nominal = nominal if nominal is not None else nominal_stops(reports)
    rep = reports.join(primary.select(*K, "device_id"), [*K, "device_id"])
    head = rep.groupBy(*K).agg(F.max_by(F.struct(
        F.col("r.line.line_id").alias("line_id"), F.col("r.line.name").alias("line_name"),
        F.col("r.direction").alias("direction"), F.col("r.vehicle_num_doors").alias("vehicle_num_doors"),
        F.col("r.international_id").alias("international_id")),
        F.struct("received_at", "upload_guid")).alias("_h")).select(*K, "_h.*")
    ends = nominal.groupBy(*K).agg(
        F.min_by("parent_id", "sequence").alias("origin"),
        F.max_by("parent_id", "sequence").alias("destination"),
        F.min_by("departure_ts", "sequence").alias("departure_ts"),
        F.max_by("arrival_ts", "sequence").alias("arrival_ts"),
    )
    return head.join(ends, K)
