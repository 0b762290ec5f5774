"""Timetable operators: from parsed X10 records to stops, lines, trips and stop times.

All functions take the parsed record lines (`sources.x10.records`) and return
DataFrames keyed by `delivery_id` plus natural keys.  "First row wins" and
"last row wins" are `min_by`/`max_by` on the line number inside a grouped
aggregate, so they combine map-side before the shuffle.  Per-trip running
sums are windows partitioned by trip, and dating (trips x calendar days) is
the final equi-join, so the widest intermediate is the output itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitcounts.functions.geo import packed_to_degrees
from transitcounts.functions.timeutil import DEFAULT_TZ, local_wall_to_epoch
from transitcounts.session import materialize
from transitcounts.sources.x10 import table_rows

DEFAULT_DIALECT = "default"
THROUGH_LINK_DIALECT = "vvs"


def _last(df: DataFrame, keys: list[str], values: dict[str, str]) -> DataFrame:
    """Per key, the values of the row with the highest line number."""
    row = F.struct(*[F.col(c).alias(a) for a, c in values.items()])
    return df.groupBy(*keys).agg(F.max_by(row, "line_no").alias("_r")).select(*keys, "_r.*")


def _first(df: DataFrame, keys: list[str], values: dict[str, str]) -> DataFrame:
    """Per key, the values of the row with the lowest line number."""
    row = F.struct(*[F.col(c).alias(a) for a, c in values.items()])
    return df.groupBy(*keys).agg(F.min_by(row, "line_no").alias("_r")).select(*keys, "_r.*")


# -- dimension tables -------------------------------------------------------

def stops(recs: DataFrame) -> DataFrame:
    """Stop points (type 1) per delivery, last row per id winning, with decoded coordinates."""
    ort = table_rows(recs, "rec_ort", {
        "ONR_TYP_NR": "int", "ORT_NR": "int", "ORT_REF_ORT": "int", "ORT_REF_ORT_NAME": "str",
        "ORT_POS_BREITE": "str", "ORT_POS_LAENGE": "str", "HST_NR_INTERNATIONAL": "str",
        "ORT_GLOBAL_ID": "str",
    }, flags=("HST_NR_INTERNATIONAL", "ORT_GLOBAL_ID"))
    ort = ort.where((F.col("ONR_TYP_NR") == 1) & F.col("ORT_NR").isNotNull())
    intl = (F.when(F.col("has_HST_NR_INTERNATIONAL"), F.col("HST_NR_INTERNATIONAL"))
            .when(F.col("has_ORT_GLOBAL_ID"), F.col("ORT_GLOBAL_ID")))
    ort = ort.select(
        "delivery_id", "line_no", F.col("ORT_NR").alias("stop_id"),
        F.col("ORT_REF_ORT").alias("parent_id"), F.col("ORT_REF_ORT_NAME").alias("name"),
        packed_to_degrees(F.col("ORT_POS_BREITE")).alias("latitude"),
        packed_to_degrees(F.col("ORT_POS_LAENGE")).alias("longitude"),
        intl.alias("international_id"),
    )
    return _last(ort, ["delivery_id", "stop_id"], {
        "parent_id": "parent_id", "name": "name", "latitude": "latitude",
        "longitude": "longitude", "international_id": "international_id"})


def lines(recs: DataFrame, dialect: str = DEFAULT_DIALECT) -> DataFrame:
    """One line per (delivery, LI_NR), first row winning; name from LIDNAME (LI_KUERZEL in the through-link dialect)."""
    name_col = "LI_KUERZEL" if dialect == THROUGH_LINK_DIALECT else "LIDNAME"
    lid = table_rows(recs, "rec_lid", {"LI_NR": "int", name_col: "str", "LinienID": "str"}, flags=("LinienID",))
    lid = lid.where(F.col("LI_NR").isNotNull()).withColumn(
        "intl", F.when(F.col("has_LinienID"), F.col("LinienID")))
    return _first(lid, ["delivery_id", "LI_NR"], {"name": name_col, "international_id": "intl"}) \
        .withColumnRenamed("LI_NR", "line_id")


def variant_directions(recs: DataFrame) -> DataFrame:
    """Direction (LI_RI_NR) of each line variant, first row winning."""
    lid = table_rows(recs, "rec_lid", {"LI_NR": "int", "STR_LI_VAR": "str", "LI_RI_NR": "int"})
    lid = lid.where(F.col("LI_NR").isNotNull() & F.col("STR_LI_VAR").isNotNull())
    return _first(lid.withColumnRenamed("LI_NR", "line_id").withColumnRenamed("STR_LI_VAR", "variant"),
                  ["delivery_id", "line_id", "variant"], {"direction": "LI_RI_NR"}) \
        .withColumn("direction", F.col("direction").cast("int"))


def day_types(recs: DataFrame) -> DataFrame:
    """Day type of each calendar day, first row winning."""
    cal = table_rows(recs, "firmenkalender", {"BETRIEBSTAG": "int", "TAGESART_NR": "int"})
    cal = cal.where(F.col("BETRIEBSTAG").isNotNull()).withColumn("operation_day", F.col("BETRIEBSTAG").cast("int"))
    return _first(cal, ["delivery_id", "operation_day"], {"day_type": "TAGESART_NR"}) \
        .withColumn("day_type", F.col("day_type").cast("int"))


def run_times(recs: DataFrame) -> DataFrame:
    """Run time per timing group and stop pair (both type 1), last row winning."""
    sel = table_rows(recs, "sel_fzt_feld", {
        "FGR_NR": "int", "ONR_TYP_NR": "int", "ORT_NR": "int", "SEL_ZIEL_TYP": "int",
        "SEL_ZIEL": "int", "SEL_FZT": "int"})
    sel = sel.where((F.col("ONR_TYP_NR") == 1) & (F.col("SEL_ZIEL_TYP") == 1)).select(
        "delivery_id", "line_no", F.col("FGR_NR").alias("timing_group"),
        F.col("ORT_NR").alias("from_stop_id"), F.col("SEL_ZIEL").alias("to_stop_id"), "SEL_FZT")
    return _last(sel, ["delivery_id", "timing_group", "from_stop_id", "to_stop_id"], {"seconds": "SEL_FZT"})


def dwell_times(recs: DataFrame) -> DataFrame:
    """Dwell seconds per (timing group, stop) and per (trip, stop), last row winning."""
    group = table_rows(recs, "ort_hztf", {"FGR_NR": "int", "ONR_TYP_NR": "int", "ORT_NR": "int", "HP_HZT": "int"})
    group = group.where(F.col("ONR_TYP_NR") == 1).select(
        "delivery_id", "line_no", F.lit("group").alias("kind"), F.col("FGR_NR").alias("owner"),
        F.col("ORT_NR").alias("stop_id"), F.col("HP_HZT").alias("s"))
    trip = table_rows(recs, "rec_frt_hzt", {"FRT_FID": "int", "ONR_TYP_NR": "int", "ORT_NR": "int",
                                            "FRT_HZT_ZEIT": "int"})
    trip = trip.where(F.col("ONR_TYP_NR") == 1).select(
        "delivery_id", "line_no", F.lit("trip").alias("kind"), F.col("FRT_FID").alias("owner"),
        F.col("ORT_NR").alias("stop_id"), F.col("FRT_HZT_ZEIT").alias("s"))
    return _last(group.unionByName(trip), ["delivery_id", "kind", "owner", "stop_id"], {"seconds": "s"})


def route_patterns(recs: DataFrame) -> DataFrame:
    """Type-1 route points of each line variant, numbered 1.. in file order, paired with the next."""
    lv = table_rows(recs, "lid_verlauf", {"LI_NR": "int", "STR_LI_VAR": "str", "ONR_TYP_NR": "int", "ORT_NR": "int"})
    lv = lv.where(F.col("ONR_TYP_NR") == 1)
    w = Window.partitionBy("delivery_id", "LI_NR", "STR_LI_VAR").orderBy("line_no")
    return lv.select(
        "delivery_id", F.col("LI_NR").alias("line_id"), F.col("STR_LI_VAR").alias("variant"),
        F.row_number().over(w).alias("sequence"), F.col("ORT_NR").alias("stop_id"),
        F.lead("ORT_NR").over(w).alias("next_stop_id"),
    )


def trip_rows(recs: DataFrame) -> DataFrame:
    """All rec_frt rows, typed; `trip_line` (the row's line number) identifies the row."""
    frt = table_rows(recs, "rec_frt", {
        "FRT_FID": "int", "FRT_START": "int", "LI_NR": "int", "TAGESART_NR": "int", "FGR_NR": "int",
        "STR_LI_VAR": "str"})
    return frt.where(F.col("FRT_FID").isNotNull()).select(
        "delivery_id", F.col("line_no").alias("trip_line"), F.col("FRT_FID").alias("trip_id"),
        F.col("LI_NR").alias("line_id"), F.col("STR_LI_VAR").alias("variant"),
        F.col("TAGESART_NR").cast("int").alias("day_type"), F.col("FGR_NR").alias("timing_group"),
        F.col("FRT_START").alias("start_seconds"))


def _last_trip_rows(recs: DataFrame) -> DataFrame:
    """One rec_frt row per trip id: the last one."""
    t = trip_rows(recs).withColumn("line_no", F.col("trip_line"))
    cols = ["line_id", "variant", "day_type", "timing_group", "start_seconds", "trip_line"]
    return _last(t, ["delivery_id", "trip_id"], {c: c for c in cols})


def service_trips(recs: DataFrame, with_row: bool = False) -> DataFrame:
    """Trips running on each calendar day, by day type (unknown variants kept)."""
    days = day_types(recs)
    t = trip_rows(recs)
    joined = days.join(t, ["delivery_id", "day_type"])
    row = F.struct("line_id", "variant", "timing_group", "start_seconds", "trip_line")
    out = joined.groupBy("delivery_id", "operation_day", "trip_id").agg(
        F.max_by(row, "trip_line").alias("_r")).select("delivery_id", "operation_day", "trip_id", "_r.*")
    if not with_row:
        out = out.drop("trip_line")
    return out


def through_links(recs: DataFrame) -> DataFrame:
    """Successor trip of each linked trip, last row winning."""
    dl = table_rows(recs, "rec_frt_durchbindung", {"FRT_FID1": "int", "FRT_FID2": "int"})
    dl = dl.where(F.col("FRT_FID1").isNotNull()).withColumnRenamed("FRT_FID1", "trip_id")
    return _last(dl, ["delivery_id", "trip_id"], {"next_trip_id": "FRT_FID2"})


def _last_points(patterns: DataFrame) -> DataFrame:
    """The last type-1 route point of each variant."""
    return patterns.groupBy("delivery_id", "line_id", "variant").agg(
        F.max_by("stop_id", "sequence").alias("last_stop_id"))


def trip_segments(recs: DataFrame, per_row: bool = False) -> DataFrame:
    """Each trip's route with run time to the next stop and both dwells, before dating.

    With `per_row`, segments are computed for every rec_frt row (keyed by
    `trip_line`) instead of the last row per trip id, which dating needs.
    """
    if per_row:
        trips = trip_rows(recs)  # dating drops trips of unknown variants
    else:
        variants = variant_directions(recs).select("delivery_id", "line_id", "variant")
        trips = _last_trip_rows(recs).join(variants, ["delivery_id", "line_id", "variant"], "left_semi")
    route = route_patterns(recs)
    seg = trips.join(route, ["delivery_id", "line_id", "variant"])
    known = stops(recs).select("delivery_id", "stop_id", F.lit(True).alias("known"))
    dw = dwell_times(recs)
    gd = dw.where(F.col("kind") == "group").select(
        "delivery_id", F.col("owner").alias("timing_group"), "stop_id", F.col("seconds").alias("group_dwell"))
    td = dw.where(F.col("kind") == "trip").select(
        "delivery_id", F.col("owner").alias("trip_id"), "stop_id", F.col("seconds").alias("trip_dwell"))
    rt = run_times(recs).select(
        "delivery_id", F.col("timing_group"), F.col("from_stop_id").alias("stop_id"),
        F.col("to_stop_id").alias("next_stop_id"), F.col("seconds").alias("run_seconds"))
    seg = (
        seg.join(known, ["delivery_id", "stop_id"], "left")
        .join(gd, ["delivery_id", "timing_group", "stop_id"], "left")
        .join(td, ["delivery_id", "trip_id", "stop_id"], "left")
        .join(rt, ["delivery_id", "timing_group", "stop_id", "next_stop_id"], "left")
    )
    cols = [
        "delivery_id", "trip_id", "sequence", "stop_id",
        F.coalesce("known", F.lit(False)).alias("known"),
        F.coalesce("group_dwell", F.lit(0)).cast("bigint").alias("group_dwell"),
        F.coalesce("trip_dwell", F.lit(0)).cast("bigint").alias("trip_dwell"),
        F.when(F.col("next_stop_id").isNotNull(), F.col("run_seconds")).cast("bigint").alias("run_seconds"),
    ]
    if per_row:
        cols.append("trip_line")
    return seg.select(*cols)


def _offsets(segments: DataFrame) -> DataFrame:
    """Arrival and departure offsets (seconds after the trip start) of the known stops.

    step = dwell + run when the stop is known and its run time exists, else 0;
    arrival = sum of the earlier steps; departure = arrival + dwell, null at
    the last route point.
    """
    w = Window.partitionBy("delivery_id", "trip_line").orderBy("sequence")
    dwell = F.col("group_dwell") + F.col("trip_dwell")
    step = F.when(F.col("known") & F.col("run_seconds").isNotNull(), dwell + F.col("run_seconds")).otherwise(0)
    s = segments.select(
        "*",
        F.coalesce(F.sum(step).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("arr_off"),
        (F.max("sequence").over(Window.partitionBy("delivery_id", "trip_line")) == F.col("sequence")).alias("is_last"),
    )
    return s.where("known").select(
        "delivery_id", "trip_line", "sequence", "stop_id", "arr_off",
        F.when(~F.col("is_last"), F.col("arr_off") + dwell).alias("dep_off"))


def _checked_trips(recs: DataFrame, running: DataFrame) -> DataFrame:
    """Running trips with direction and headsign, and the `reason` for which a trip is rejected (else null)."""
    # The markers tell an unknown variant or stop from one whose looked-up value is null.
    directions = variant_directions(recs).withColumn("_vk", F.lit(True))
    last = _last_points(route_patterns(recs))
    stop_names = stops(recs).select("delivery_id", F.col("stop_id").alias("last_stop_id"),
                                    F.col("name").alias("headsign"), F.lit(True).alias("_sk"))
    t = (running.join(directions, ["delivery_id", "line_id", "variant"], "left")
         .join(last, ["delivery_id", "line_id", "variant"], "left")
         .join(stop_names, ["delivery_id", "last_stop_id"], "left"))
    return t.withColumn("reason", F.when(F.col("_vk").isNull(), F.lit("unknown_line_variant"))
                        .when(F.col("_sk").isNull(), F.lit("unknown_last_stop")))


def dated_trips(recs: DataFrame, complete: DataFrame | None = None, dialect: str = DEFAULT_DIALECT,
                tz: str = DEFAULT_TZ) -> tuple[DataFrame, DataFrame]:
    """Running trips per day, checked, and the rejects.

    Returns (trips, rejects).  trips carries delivery_id, operation_day,
    trip_id, line_id, direction, headsign, international_id, next_trip_id,
    trip_line and start_ts (epoch seconds).  A trip is rejected when its
    line variant is unknown or the last point of its route is not a known stop.
    """
    st = service_trips(recs, with_row=True)
    if complete is not None:
        st = st.join(complete, "delivery_id", "left_semi")
    t = _checked_trips(recs, st)
    rejects = t.where(F.col("reason").isNotNull()).select(
        "delivery_id", "operation_day", "trip_id", "line_id", "variant", "reason")
    ok = t.where(F.col("reason").isNull())
    if dialect == THROUGH_LINK_DIALECT:
        ok = ok.join(through_links(recs), ["delivery_id", "trip_id"], "left")
    else:
        ok = ok.withColumn("next_trip_id", F.lit(None).cast("bigint"))
    trips = ok.select(
        "delivery_id", "operation_day", "trip_id", "line_id", "direction", "headsign",
        F.lit(None).cast("string").alias("international_id"), "next_trip_id", "trip_line",
        local_wall_to_epoch(F.col("operation_day"), F.col("start_seconds"), tz).alias("start_ts"),
    )
    return trips, rejects


def trips_table(recs: DataFrame, complete: DataFrame | None = None, dialect: str = DEFAULT_DIALECT) -> DataFrame:
    """Dated trips with line, direction, headsign and through link."""
    t, _ = dated_trips(recs, complete, dialect)
    return t.drop("trip_line", "start_ts")


def stop_times(recs: DataFrame, complete: DataFrame | None = None, tz: str = DEFAULT_TZ,
               trips: DataFrame | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Dated stop times: one row per running trip, day and known route stop.

    `carry` names columns of the trips to keep on every row.
    """
    if trips is None:
        trips, _ = dated_trips(recs, complete, tz=tz)
    off = _offsets(trip_segments(recs, per_row=True))
    return trips.select("delivery_id", "operation_day", "trip_id", "trip_line", "start_ts", *carry).join(
        off, ["delivery_id", "trip_line"]).select(
        "delivery_id", "operation_day", "trip_id", F.col("sequence").cast("int").alias("sequence"), "stop_id",
        (F.col("start_ts") + F.col("arr_off")).alias("arrival_timestamp"),
        (F.col("start_ts") + F.col("dep_off")).alias("departure_timestamp"), *carry,
    )


def day_type_trips(recs: DataFrame, complete: DataFrame) -> DataFrame:
    """Accepted trips of complete deliveries, once per day type that some calendar day has instead of once per day."""
    days = day_types(recs).join(complete, "delivery_id", "left_semi").select("delivery_id", "day_type").distinct()
    row = F.struct("line_id", "variant", "start_seconds", "trip_line")
    running = trip_rows(recs).join(days, ["delivery_id", "day_type"], "left_semi").groupBy(
        "delivery_id", "day_type", "trip_id").agg(F.max_by(row, "trip_line").alias("_r"))
    trips = _checked_trips(recs, running.select("delivery_id", "day_type", "trip_id", "_r.*"))
    return trips.where(F.col("reason").isNull()).select(
        "delivery_id", "day_type", "trip_id", "line_id", "direction", "headsign", "trip_line", "start_seconds")


def day_type_stop_times(recs: DataFrame, trips: DataFrame) -> DataFrame:
    """Stop times of `day_type_trips` in seconds since midnight; a trip leaves its last stop when it arrives."""
    off = _offsets(trip_segments(recs, per_row=True))
    return trips.join(off, ["delivery_id", "trip_line"]).select(
        "delivery_id", "day_type", "trip_id", F.col("sequence").cast("int").alias("sequence"), "stop_id",
        (F.col("start_seconds") + F.col("arr_off")).alias("arrival_seconds"),
        (F.col("start_seconds") + F.coalesce("dep_off", "arr_off")).alias("departure_seconds"))


def starting_stops(recs: DataFrame, complete: DataFrame | None = None) -> DataFrame:
    """Stops where some dated trip has its sequence-1 stop time."""
    trips, _ = dated_trips(recs, complete)
    off = _offsets(trip_segments(recs, per_row=True)).where(F.col("sequence") == 1)
    running = trips.select("delivery_id", "trip_line").distinct()
    return off.join(running, ["delivery_id", "trip_line"], "left_semi").select("delivery_id", "stop_id").distinct()


def station_centroids(stops_df: DataFrame) -> DataFrame:
    """Mean position per station (parent_id, name) over the given stop rows."""
    return stops_df.groupBy("parent_id", "name").agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
        F.count(F.lit(1)).alias("stop_count"))


def through_run_chains(recs: DataFrame) -> DataFrame:
    """Vehicle run chains: follow through links from every trip that no link points to.

    Each round knows every chain up to some length and the trip that lies
    that many links ahead of each trip; joining the two doubles both, so a
    chain of n trips takes about log2(n) rounds.  A chain that runs into a
    cycle lists each trip once, at its first position, and ends when a round
    finds no further trip.
    """
    links = through_links(recs).where(F.col("next_trip_id").isNotNull())
    trips = trip_rows(recs).select("delivery_id", "trip_id").distinct()
    targets = links.select("delivery_id", F.col("next_trip_id").alias("trip_id")).distinct()
    starts = trips.join(targets, ["delivery_id", "trip_id"], "left_anti")
    chains = materialize(starts.select("delivery_id", F.col("trip_id").alias("chain_id"), "trip_id",
                                       F.lit(1).cast("bigint").alias("position")))
    known_next = trips.withColumnRenamed("trip_id", "next_trip_id")
    ahead = materialize(links.join(trips, ["delivery_id", "trip_id"], "left_semi")
                        .join(known_next, ["delivery_id", "next_trip_id"], "left_semi")
                        .select("delivery_id", "trip_id", "next_trip_id"))
    found = chains.count()
    for doubling in count():
        further = chains.join(ahead, ["delivery_id", "trip_id"]).select(
            "delivery_id", "chain_id", F.col("next_trip_id").alias("trip_id"),
            (F.col("position") + 2**doubling).alias("position"))
        chains = materialize(chains.unionByName(further).groupBy("delivery_id", "chain_id", "trip_id").agg(
            F.min("position").alias("position")))
        known, found = found, chains.count()
        if found == known:
            return chains.select("delivery_id", "chain_id", "trip_id", F.col("position").cast("int"))
        second = ahead.select("delivery_id", F.col("trip_id").alias("next_trip_id"), F.col("next_trip_id").alias("_far"))
        ahead = materialize(ahead.join(second, ["delivery_id", "next_trip_id"]).select(
            "delivery_id", "trip_id", F.col("_far").alias("next_trip_id")))
