"""Event lists of the two export profiles: merge, coalesce, consolidate, fill, repair.

An event here is one struct: its list rank (device rank and event number of
the event that started it), its position (stop and sequence, or the stop
number it follows), coordinates, and its door counts as an array in walk
order.  Times are microseconds from here on, because repairs move events by
fractions of a second.

Every step is a fold (`aggregate`) over the sorted events of one group:
one (trip key, position) for the device merge, one trip key for the
neighbour pass and the time repair.  A group holds one vehicle's halts on
one trip, so it is small however large the input; the work spreads over the
trip keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitcounts.operators.reconcile import RUN_THROUGH_DOOR, with_device_rank
from transitcounts.sources.reports import K

MICROS = 1_000_000
# Largest gap the time repair closes, and the extra spacing it adds
# (0.166667 minutes, i.e. 10.00002 seconds).
MAX_REPAIR_US = 30 * 60 * MICROS
REPAIR_GAP_US = 10_000_020

COUNT_TYPE = T.StructType([
    T.StructField("counting_area_id", T.StringType()),
    T.StructField("door_id", T.StringType()),
    T.StructField("object_class", T.StringType()),
    T.StructField("begin_us", T.LongType()),
    T.StructField("end_us", T.LongType()),
    T.StructField("count_in", T.LongType()),
    T.StructField("count_out", T.LongType()),
    T.StructField("device_id", T.StringType()),
])
# A sessionised event that a merged event consists of.
MEMBER_TYPE = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("event_no", T.IntegerType()),
])
EVENT_TYPE = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("no", T.IntegerType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("stop_id", T.LongType()),
    T.StructField("sequence", T.IntegerType()),
    T.StructField("after_stop_sequence", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("counts", T.ArrayType(COUNT_TYPE)),
    T.StructField("conflict", T.BooleanType()),
    T.StructField("members", T.ArrayType(MEMBER_TYPE)),
])
_EVENT_SCALARS = [f.name for f in EVENT_TYPE.fields if f.name not in ("counts", "conflict", "members")]


# -- event expressions ---------------------------------------------------------

def event_begin(e: Column) -> Column:
    return F.array_min(F.transform(e["counts"], lambda c: c["begin_us"]))


def event_end(e: Column) -> Column:
    return F.array_max(F.transform(e["counts"], lambda c: c["end_us"]))


def is_run_through(e: Column) -> Column:
    """The first count is the placeholder door with a zero-length interval."""
    first = F.get(e["counts"], 0)
    return F.coalesce((first["door_id"] == RUN_THROUGH_DOOR) & (first["begin_us"] == first["end_us"]), F.lit(False))


def is_fixed(e: Column) -> Column:
    """Some count has a real door."""
    return F.exists(e["counts"], lambda c: c["door_id"] != RUN_THROUGH_DOOR)


def same_position(a: Column, b: Column) -> Column:
    """Equal (stop, sequence), or equal stop number followed (other than -1)."""
    matched = (a["stop_id"] == b["stop_id"]) & (a["sequence"] == b["sequence"])
    unmatched = (a["after_stop_sequence"] != -1) & (a["after_stop_sequence"] == b["after_stop_sequence"])
    return F.coalesce(matched, F.lit(False)) | F.coalesce(unmatched, F.lit(False))


def times_overlap(a: Column, b: Column) -> Column:
    """Closed intervals overlap; always true when both are run-throughs."""
    overlap = (event_begin(a) <= event_end(b)) & (event_begin(b) <= event_end(a))
    return (is_run_through(a) & is_run_through(b)) | F.coalesce(overlap, F.lit(False))


def _same_key(a: Column, b: Column) -> Column:
    return (a["counting_area_id"].eqNullSafe(b["counting_area_id"]) & a["door_id"].eqNullSafe(b["door_id"])
            & a["object_class"].eqNullSafe(b["object_class"]))


def _count(c: Column, count_in: Column, count_out: Column) -> Column:
    return F.struct(c["counting_area_id"].alias("counting_area_id"), c["door_id"].alias("door_id"),
                    c["object_class"].alias("object_class"), c["begin_us"].alias("begin_us"),
                    c["end_us"].alias("end_us"), count_in.alias("count_in"), count_out.alias("count_out"),
                    c["device_id"].alias("device_id"))


def _sum_of(arr: Column, like: Column, field: str) -> Column:
    return F.aggregate(F.filter(arr, lambda g: _same_key(g, like)), F.lit(0).cast("bigint"),
                       lambda s, g: s + g[field])


def combine_counts(host: Column, guest: Column) -> Column:
    """Counts of `host` after taking in `guest`.

    A guest count whose (area, door, class) the host already has adds its
    ins and outs to the host's first such count and its times are dropped;
    the first guest count of a new key is appended, carrying the sums of
    all guest counts of that key.  Afterwards placeholder-door counts are
    removed if a real door is present.
    """
    first_of_key = F.transform(host, lambda h, j: F.when(
        ~F.exists(F.slice(host, 1, j), lambda p: _same_key(p, h)),
        _count(h, h["count_in"] + _sum_of(guest, h, "count_in"), h["count_out"] + _sum_of(guest, h, "count_out")))
        .otherwise(h))
    new_keys = F.filter(guest, lambda g, i: ~F.exists(host, lambda h: _same_key(h, g))
                        & ~F.exists(F.slice(guest, 1, i), lambda p: _same_key(p, g)))
    appended = F.transform(new_keys, lambda g: _count(g, _sum_of(guest, g, "count_in"),
                                                      _sum_of(guest, g, "count_out")))
    merged = F.concat(first_of_key, appended)
    mixed = (F.exists(merged, lambda c: c["door_id"] == RUN_THROUGH_DOOR)
             & F.exists(merged, lambda c: c["door_id"] != RUN_THROUGH_DOOR))
    return F.when(mixed, F.filter(merged, lambda c: c["door_id"] != RUN_THROUGH_DOOR)).otherwise(merged)


def counts_conflict(host: Column, guest: Column) -> Column:
    """A real-door guest count meets the same key recorded by another device."""
    return F.exists(guest, lambda g: (g["door_id"] != RUN_THROUGH_DOOR) & F.exists(
        host, lambda h: _same_key(h, g) & ~h["device_id"].eqNullSafe(g["device_id"])))


def combine_events(host: Column, guest: Column, check_conflict: bool = True) -> Column:
    """`host` with the counts of `guest`; it keeps its rank, position and coordinates."""
    conflict = host["conflict"] | guest["conflict"]
    if check_conflict:
        conflict = conflict | counts_conflict(host["counts"], guest["counts"])
    return F.struct(*[host[n].alias(n) for n in _EVENT_SCALARS],
                    combine_counts(host["counts"], guest["counts"]).alias("counts"),
                    conflict.alias("conflict"), F.concat(host["members"], guest["members"]).alias("members"))


def _typed_empty(dt: T.DataType) -> Column:
    return F.array().cast(T.ArrayType(dt))


# -- building events -----------------------------------------------------------

def walked_counts() -> Column:
    """Aggregate of an event's door counts: all of them, in walk order."""
    c = F.struct(
        F.col("counting_area_id"), F.col("door_id"), F.col("object_class"),
        (F.col("begin_ts") * MICROS).alias("begin_us"), (F.col("end_ts") * MICROS).alias("end_us"),
        F.col("count_in").cast("bigint").alias("count_in"), F.col("count_out").cast("bigint").alias("count_out"),
        F.col("device_id"))
    return F.transform(F.array_sort(F.collect_list(F.struct("walk_pos", c.alias("c")))), lambda x: x["c"])


def event_records(events: DataFrame, ranks: DataFrame) -> DataFrame:
    """One row per sessionised event: K and the event struct `ev`; `events` hold their `counts` (see `walked_counts`)."""
    e = with_device_rank(events, ranks)
    ev = F.struct(
        F.col("device_rank").cast("int").alias("rank"), F.col("event_no").cast("int").alias("no"),
        F.col("device_id"), F.col("stop_id"), F.col("sequence"), F.col("after_stop_sequence"),
        F.col("latitude"), F.col("longitude"), F.col("counts"), F.lit(False).alias("conflict"),
        F.array(F.struct("device_id", F.col("event_no").cast("int").alias("event_no"))).alias("members"))
    return e.select(*K, ev.alias("ev"))


def _position_group(ev: Column) -> list[Column]:
    """Grouping columns of one position; an unmatched event at -1 stands alone."""
    alone = F.when(F.coalesce(ev["after_stop_sequence"] == -1, F.lit(False)),
                   F.struct(ev["rank"], ev["no"]))
    return [ev["stop_id"].alias("_p_stop"), ev["sequence"].alias("_p_seq"),
            ev["after_stop_sequence"].alias("_p_after"), alone.alias("_p_alone")]


def merge_devices(records: DataFrame, consider_time: bool = True) -> DataFrame:
    """Merge secondary devices' events into the primary's list, per position.

    The list starts with the primary's events.  Each event of the next
    devices, in (device rank, event number) order, joins the first listed
    event at its position whose interval overlaps it (any listed event at
    that position when time is not considered), else it is appended; an
    appended event can take in later ones.  Only events at one position
    interact, so each (K, position) is folded alone.
    """
    grouped = records.groupBy(*K, *_position_group(F.col("ev"))).agg(
        F.array_sort(F.collect_list("ev")).alias("evs"))

    def step(acc, e):
        hits = F.transform(acc, lambda a: times_overlap(a, e) if consider_time else F.lit(True))
        idx = F.array_position(hits, True)
        appended = F.concat(acc, F.array(e))
        merged = F.transform(acc, lambda a, j: F.when(j == idx - 1, combine_events(a, e)).otherwise(a))
        return F.when((e["rank"] == 1) | (idx == 0), appended).otherwise(merged)

    # A position that only one event occupies needs no fold.
    folded = F.when(F.size("evs") == 1, F.col("evs")).otherwise(F.aggregate("evs", _typed_empty(EVENT_TYPE), step))
    out = grouped.select(*K, folded.alias("evs"))
    return out.select(*K, F.explode("evs").alias("ev"))


def member_hosts(merged: DataFrame) -> DataFrame:
    """Each sessionised event of a merged list with the event it was merged into and that event's position."""
    ev = F.col("ev")
    return merged.where(F.size(ev["members"]) > 1).select(
        *K, ev["sequence"].alias("sequence"), ev["after_stop_sequence"].alias("after_stop_sequence"),
        ev["device_id"].alias("host_device"), ev["no"].alias("host_event_no"), F.inline(ev["members"]))


def coalesce_neighbours(merged: DataFrame, ranks: DataFrame) -> DataFrame:
    """Join neighbours of the merged list (by rank) that share position and overlap in time.

    One pass per trip key with more than one device in `ranks`, even if all
    events of the others have been merged away: each event is
    compared with the last event kept so far and combined into it when they
    intersect.  Trips of a single device are left as they are.
    `trip_conflict` tells on each row whether any event of its trip has a door conflict.
    """
    per_trip = merged.groupBy(*K).agg(
        F.array_sort(F.collect_list("ev")).alias("evs"))
    per_trip = per_trip.join(ranks.groupBy(*K).agg(F.count_distinct("device_id").alias("_devices")), K)

    def step(acc, e):
        n = F.size(acc)
        last = F.get(acc, n - 1)
        hit = F.coalesce((n > 0) & same_position(last, e) & times_overlap(last, e), F.lit(False))
        return F.when(hit, F.concat(F.slice(acc, 1, n - 1), F.array(combine_events(last, e))))\
            .otherwise(F.concat(acc, F.array(e)))

    # Only a list with two neighbours at one position can change; others pass as they are.
    evs = F.col("evs")
    touching = F.exists(F.sequence(F.lit(1), F.greatest(F.size(evs) - 1, F.lit(1))),
                        lambda i: same_position(F.get(evs, i - 1), F.get(evs, i)))
    folded = F.when((F.col("_devices") > 1) & F.coalesce(touching, F.lit(False)),
                    F.aggregate("evs", _typed_empty(EVENT_TYPE), step)).otherwise(evs)
    return per_trip.select(*K, folded.alias("evs")).select(
        *K, F.coalesce(F.exists("evs", lambda e: e["conflict"]), F.lit(False)).alias("trip_conflict"), F.explode("evs").alias("ev"))


def event_profile_list(records: DataFrame, ranks: DataFrame) -> DataFrame:
    """The event-profile list: time-aware device merge, then the neighbour pass."""
    return coalesce_neighbours(merge_devices(records, consider_time=True), ranks)


def journey_stop_events(records: DataFrame, nominal: DataFrame, ranks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The journey-profile list: one event per counted nominal stop, and dropped events.

    Devices merge by position only, then the neighbour pass runs.  An
    unmatched event following stop number k moves to the nominal stop of
    0-based ordinal k, keeping its coordinates; with k at or beyond the
    number of stops, or k = -1, it is dropped and listed.  Where a stop then
    holds several events, run-throughs give way (the first is kept if all
    are run-throughs) and the rest are combined, in end-time order, into the
    earliest-ending one.
    """
    listed = coalesce_neighbours(merge_devices(records, consider_time=False), ranks)
    ev = F.col("ev")
    unmatched = ev["sequence"].isNull()
    nom = nominal.select(*K, F.col("ordinal").alias("_k"), F.col("sequence").alias("_n_seq"),
                         F.col("stop_id").alias("_n_stop"))
    # Matched events pass through the join without a partner, so that the devices are merged only once.
    moved = listed.withColumn("_k", F.when(unmatched, ev["after_stop_sequence"])).join(nom, [*K, "_k"], "left")
    dropped = moved.where(unmatched & F.col("_n_seq").isNull()).select(
        *K, F.col("ev.rank").alias("device_rank"), F.col("ev.no").alias("event_no"),
        F.col("ev.device_id").alias("device_id"), F.col("ev.after_stop_sequence").alias("after_stop_sequence"),
        F.when(F.col("ev.after_stop_sequence") == -1, F.lit("no_position"))
        .otherwise(F.lit("after_last_stop")).alias("reason"))
    placed = (ev.withField("stop_id", F.col("_n_stop")).withField("sequence", F.col("_n_seq"))
              .withField("after_stop_sequence", F.lit(None).cast("int")))
    at_stops = moved.where(~unmatched | F.col("_n_seq").isNotNull()).select(
        *K, F.when(unmatched, placed).otherwise(ev).alias("ev"))

    per_stop = at_stops.groupBy(*K, F.col("ev.sequence").alias("_seq")).agg(
        F.array_sort(F.collect_list(F.struct(event_end(ev).alias("end"), ev["rank"].alias("r"),
                                             ev["no"].alias("n"), ev.alias("ev")))).alias("_evs"))
    evs = F.transform("_evs", lambda x: x["ev"])
    real = F.filter(evs, lambda e: ~is_run_through(e))
    keep = F.when(F.size(evs) == 1, evs).when(F.size(real) == 0, F.slice(evs, 1, 1)).otherwise(real)
    one = F.aggregate(F.slice(keep, 2, F.greatest(F.size(keep) - 1, F.lit(0))), F.get(keep, 0),
                      lambda acc, e: combine_events(acc, e, check_conflict=False))
    return per_stop.select(*K, one.alias("ev")), dropped


# -- findings on an event list ------------------------------------------------

def event_rows(listed: DataFrame) -> DataFrame:
    """Flat columns of listed events, as the terminal checks read them."""
    ev = F.col("ev")
    return listed.select(*K, ev["sequence"].alias("sequence"), ev["latitude"].alias("latitude"),
                         ev["longitude"].alias("longitude"), event_end(ev).alias("end_us"),
                         ev["rank"].alias("rank"), ev["no"].alias("no"))


def counted_doors(listed: DataFrame) -> DataFrame:
    """Per trip key, the door ids of all counts in the list."""
    return listed.select(*K, F.explode(F.col("ev.counts.door_id")).alias("door_id")).groupBy(*K).agg(
        F.array_sort(F.collect_set("door_id")).alias("doors"))


# -- gap filling, ordering and time repair ------------------------------------

def placeholder_records(placeholders: DataFrame) -> DataFrame:
    """Placeholder rows (from fill_stops) as events with a single zero count."""
    c = F.struct(F.col("counting_area_id"), F.col("door_id"), F.col("object_class"),
                 (F.col("begin_ts") * MICROS).alias("begin_us"), (F.col("end_ts") * MICROS).alias("end_us"),
                 F.col("count_in").cast("bigint").alias("count_in"),
                 F.col("count_out").cast("bigint").alias("count_out"),
                 F.lit(None).cast("string").alias("device_id"))
    ev = F.struct(F.lit(None).cast("int").alias("rank"), F.lit(None).cast("int").alias("no"),
                  F.lit(None).cast("string").alias("device_id"), F.col("stop_id"), F.col("sequence"),
                  F.lit(None).cast("int").alias("after_stop_sequence"), F.col("latitude"), F.col("longitude"),
                  F.array(c).alias("counts"), F.lit(False).alias("conflict"),
                  _typed_empty(MEMBER_TYPE).alias("members"))
    return placeholders.select(*K, ev.alias("ev"))


def uncounted_nominal(listed: DataFrame, nominal: DataFrame) -> DataFrame:
    """Nominal stops with no listed event at their (stop, sequence)."""
    seen = listed.select(*K, F.col("ev.stop_id").alias("stop_id"), F.col("ev.sequence").alias("sequence"))
    return nominal.join(seen, [*K, "stop_id", "sequence"], "left_anti").select(*K, "sequence", "stop_id")


_REPAIR_STATE = T.StructType([
    T.StructField("fixed", T.BooleanType()), T.StructField("fb", T.LongType()), T.StructField("fe", T.LongType()),
    T.StructField("rb", T.LongType()), T.StructField("re", T.LongType()),
])


def _bounds(x: Column) -> tuple[Column, Column]:
    return F.least(x["fb"], x["rb"]), F.greatest(x["fe"], x["re"])


def repaired_order(listed: DataFrame, placeholders: DataFrame) -> DataFrame:
    """Final event order of each trip key, with times repaired.

    Events are ordered by stop (the stop number followed, for unmatched
    ones), real events before the placeholder of a stop, and by end time
    within a stop.  One pass then compares each event with its predecessor:
    when the predecessor ends d > 0 after the event begins and d is at most
    thirty minutes, a non-fixed event moves later by d plus the gap; a fixed
    event instead moves a non-fixed predecessor earlier by that much.  A
    move sets the first count's begin and end to the new time.  The result
    is ordered by end time and numbered from 1.
    """
    ev = F.col("ev")
    real = listed.select(*K, ev, F.lit(False).alias("synthetic"))
    synth = placeholder_records(placeholders).select(*K, "ev", F.lit(True).alias("synthetic"))
    both = real.unionByName(synth)
    item = F.struct(
        F.coalesce(ev["sequence"], ev["after_stop_sequence"]).alias("pos"), F.col("synthetic"),
        event_end(ev).alias("end"), ev["rank"].alias("r"), ev["no"].alias("n"), ev.alias("ev"))
    per_trip = both.groupBy(*K).agg(F.array_sort(F.collect_list(item)).alias("items"))

    def state(x: Column) -> Column:
        counts = x["ev"]["counts"]
        first = F.get(counts, 0)
        rest = F.slice(counts, 2, F.greatest(F.size(counts) - 1, F.lit(0)))
        return F.struct(is_fixed(x["ev"]).alias("fixed"), first["begin_us"].alias("fb"), first["end_us"].alias("fe"),
                        F.array_min(F.transform(rest, lambda c: c["begin_us"])).alias("rb"),
                        F.array_max(F.transform(rest, lambda c: c["end_us"])).alias("re"))

    def moved(s: Column, by: Column) -> Column:
        t = s["fb"] + by
        return F.struct(s["fixed"].alias("fixed"), t.alias("fb"), t.alias("fe"), s["rb"].alias("rb"), s["re"].alias("re"))

    acc_type = T.StructType([T.StructField("out", T.ArrayType(_REPAIR_STATE)), T.StructField("prev", _REPAIR_STATE)])
    init = F.struct(_typed_empty(_REPAIR_STATE).alias("out"), F.lit(None).cast(_REPAIR_STATE).alias("prev"))\
        .cast(acc_type)

    def step(acc, cur):
        p = acc["prev"]
        _, p_end = _bounds(p)
        c_begin, _ = _bounds(cur)
        d = p_end - c_begin
        act = F.coalesce(p.isNotNull() & (d > 0) & (d <= MAX_REPAIR_US), F.lit(False))
        shift = d + REPAIR_GAP_US
        n = F.size(acc["out"])
        later = moved(cur, shift)
        earlier = moved(p, -shift)
        out_later = F.concat(acc["out"], F.array(later))
        out_earlier = F.concat(F.slice(acc["out"], 1, n - 1), F.array(earlier, cur))
        out_same = F.concat(acc["out"], F.array(cur))
        forward = act & ~cur["fixed"]
        backward = act & cur["fixed"] & ~p["fixed"]
        return F.struct(
            F.when(forward, out_later).when(backward, out_earlier).otherwise(out_same).alias("out"),
            F.when(forward, later).otherwise(cur).alias("prev"))

    states = F.transform("items", state)
    fixed_times = F.aggregate(states, init, step)["out"]
    # zip_with computes the times once a trip; a lookup by position would fold the trip anew for each event.
    timed = F.zip_with("items", fixed_times, lambda x, times: F.struct(
        x["synthetic"].alias("synthetic"), x["ev"].alias("ev"), times.alias("t")))
    rows = per_trip.select(*K, F.posexplode(timed).alias("_o4", "x"))
    t = F.col("x.t")
    begin, end = _bounds(t)
    counts = F.transform(F.col("x.ev.counts"), lambda c, i: F.when(
        i == 0, F.struct(c["counting_area_id"], c["door_id"], c["object_class"], t["fb"].alias("begin_us"),
                         t["fe"].alias("end_us"), c["count_in"], c["count_out"], c["device_id"])).otherwise(c))
    out = rows.select(
        *K, F.col("x.synthetic").alias("is_synthetic"), "_o4",
        F.col("x.ev").withField("counts", counts).alias("ev"),
        begin.alias("begin_us"), end.alias("end_us"),
        (t["fb"] - F.get(F.col("x.ev.counts"), 0)["begin_us"]).alias("shift_us"))
    w = Window.partitionBy(*K).orderBy("end_us", "_o4")
    return out.withColumn("event_seq", F.row_number().over(w).cast("int")).drop("_o4")
