"""Checks of reconciled trips and of the upload stream.

Findings have the columns of a trip report: trip key, log_code,
log_level, log_message.  Every check is a grouped aggregate or anti-join
on the trip key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitcounts.functions.geo import haversine_m
from transitcounts.functions.timeutil import DEFAULT_TZ, local_date, local_wall_to_epoch
from transitcounts.operators.reconcile import RUN_THROUGH_DOOR, landed_counts, uncounted_stops
from transitcounts.sources.reports import K

WARNING, ERROR = "WARNING", "ERROR"
# Finding codes, levels and messages of the trip reports.
FIRST_NOT_COUNTED = (801, WARNING, "First stop has not been counted!")
LAST_NOT_COUNTED = (802, WARNING, "Last stop has not been counted!")
FIRST_POSITION = (901, ERROR, "First PCE position does not match the nominal stop position!")
LAST_POSITION = (902, ERROR, "Last PCE position does not match the nominal stop position!")
DOOR_MISMATCH_CODE = 903
MAX_TERMINAL_DISTANCE_M = 500.0
FINDING_COLUMNS = [*K, "log_code", "log_level", "log_message"]


def _finding(df: DataFrame, spec) -> DataFrame:
    code, level, msg = spec
    return df.select(*K, F.lit(code).alias("log_code"), F.lit(level).alias("log_level"),
                     F.lit(msg).alias("log_message"))


def terminal_coverage(door_counts: DataFrame, nominal: DataFrame) -> DataFrame:
    """801/802: the first (sequence 1) or last nominal stop has no matched door count."""
    last = nominal.groupBy(*K).agg(F.max("sequence").alias("last_seq"))
    seen = door_counts.where(F.col("sequence").isNotNull()).select(*K, "sequence").distinct()
    first_seen = seen.where(F.col("sequence") == 1).select(*K)
    last_seen = seen.join(last, K).where(F.col("sequence") == F.col("last_seq")).select(*K)
    no_first = last.select(*K).join(first_seen, K, "left_anti")
    no_last = last.select(*K).join(last_seen, K, "left_anti")
    return _finding(no_first, FIRST_NOT_COUNTED).unionByName(_finding(no_last, LAST_NOT_COUNTED))


def terminal_position(events: DataFrame, nominal: DataFrame,
                      order: tuple[str, ...] = ("end_ts", "device_id", "event_no")) -> DataFrame:
    """901/902: the earliest-ending event at the first or last stop lies over 500 m from it.

    `order` names the columns that pick the earliest-ending event (end time
    first, then tie-breaks).
    """
    last = nominal.groupBy(*K).agg(F.max("sequence").alias("last_seq"))
    nom = nominal.join(last, K).select(*K, "sequence", "last_seq", F.col("latitude").alias("s_lat"),
                                        F.col("longitude").alias("s_lon"))
    ev = events.where(F.col("sequence").isNotNull()).join(nom, [*K, "sequence"])
    ev = ev.where((F.col("sequence") == 1) | (F.col("sequence") == F.col("last_seq")))
    pick = ev.groupBy(*K, "sequence", "last_seq").agg(F.min_by(
        F.struct("latitude", "longitude", "s_lat", "s_lon"),
        F.struct(*order)).alias("_e"))
    far = pick.where(haversine_m(F.col("_e.latitude"), F.col("_e.longitude"),
                                 F.col("_e.s_lat"), F.col("_e.s_lon")) > MAX_TERMINAL_DISTANCE_M)
    first = _finding(far.where(F.col("sequence") == 1), FIRST_POSITION)
    lastf = _finding(far.where(F.col("sequence") == F.col("last_seq")), LAST_POSITION)
    return first.unionByName(lastf)


def list_terminal_coverage(rows: DataFrame, nominal: DataFrame) -> DataFrame:
    """801/802 on an event list: no listed event at sequence 1, or at the last nominal sequence."""
    return terminal_coverage(rows.where(F.col("sequence").isNotNull()), nominal)


def door_mismatch(counted: DataFrame, headers: DataFrame) -> DataFrame:
    """903 for trips whose counted door ids (`doors`, an array) differ from '1'..'n'."""
    n = F.col("vehicle_num_doors")
    expected = F.when(n >= 1, F.array_join(F.array_sort(
        F.transform(F.sequence(F.lit(1), n), lambda x: x.cast("string"))), ",")).otherwise(F.lit(""))
    j = headers.select(*K, expected.alias("expected")).join(
        counted.select(*K, F.array_join(F.array_sort("doors"), ",").alias("counted")), K)
    bad = j.where(F.col("counted") != F.col("expected"))
    return bad.select(
        *K, F.lit(DOOR_MISMATCH_CODE).alias("log_code"), F.lit(ERROR).alias("log_level"),
        F.format_string("Counted door IDs (%s) does not match the expected door IDs (%s)",
                        F.col("counted"), F.col("expected")).alias("log_message"))


def door_coverage(door_counts: DataFrame, nominal: DataFrame, stop_counts: DataFrame,
                  headers: DataFrame) -> DataFrame:
    """903: counted door ids (journey rules) differ from '1'..'n' of the vehicle."""
    keys = stop_counts.select(*K).distinct()
    landed = landed_counts(door_counts, nominal.join(keys, K, "left_semi"))
    w = Window.partitionBy(*K, "sequence")
    landed = landed.withColumn("_real", F.bool_or(F.col("door_id") != RUN_THROUGH_DOOR).over(w))
    landed = landed.where(~(F.col("_real") & (F.col("door_id") == RUN_THROUGH_DOOR)))
    counted = landed.groupBy(*K).agg(F.array_join(F.array_sort(F.collect_set("door_id")), ",").alias("counted"))
    n = F.col("vehicle_num_doors")
    expected = F.when(n >= 1, F.array_join(F.array_sort(
        F.transform(F.sequence(F.lit(1), n), lambda x: x.cast("string"))), ",")).otherwise(F.lit(""))
    h = headers.join(keys, K, "left_semi").select(*K, expected.alias("expected"))
    j = h.join(counted, K, "left").withColumn("counted", F.coalesce("counted", F.lit("")))
    bad = j.where(F.col("counted") != F.col("expected"))
    return bad.select(
        *K, F.lit(DOOR_MISMATCH_CODE).alias("log_code"), F.lit(ERROR).alias("log_level"),
        F.format_string("Counted door IDs (%s) does not match the expected door IDs (%s)",
                        F.col("counted"), F.col("expected")).alias("log_message"))


def trip_verdicts(trips: DataFrame, findings: DataFrame) -> DataFrame:
    """success or dubious per trip key: any ERROR finding makes it dubious."""
    errs = findings.where(F.col("log_level") == ERROR).select(*K).distinct().withColumn("_e", F.lit(True))
    return trips.select(*K).distinct().join(errs, K, "left").select(
        *K, F.when(F.col("_e"), F.lit("dubious")).otherwise(F.lit("success")).alias("verdict"))


def trip_rejects(trip_keys: DataFrame, primary: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Trip keys not exported: no matched event, else a door conflict."""
    p = primary.select(*K, F.lit(True).alias("_p"))
    c = conflicts.select(*K).distinct().withColumn("_c", F.lit(True))
    j = trip_keys.join(p, K, "left").join(c, K, "left")
    reason = F.when(F.col("_p").isNull(), F.lit("no_matched_event")).when(F.col("_c"), F.lit("door_conflict"))
    return j.select(*K, reason.alias("reason"), "devices").where(F.col("reason").isNotNull())


def export_rejects(trip_keys: DataFrame, primary: DataFrame, conflicts: dict[str, DataFrame],
                   door_counts: DataFrame, nominal: DataFrame) -> DataFrame:
    """What the export profiles cannot write, with the passengers lost.

    `conflicts` holds each profile's door conflicts.  A trip is rejected for
    the first reason that holds: no matched event, a door conflict, or a stop
    without any scheduled time that needs one.  Of the other trips, the
    journey profile loses counts that follow no stop or the last one; these
    are listed by the stop number they follow.
    """
    untimed = nominal.where(F.col("arrival_ts").isNull() & F.col("departure_ts").isNull())
    landed = landed_counts(door_counts, nominal).select(*K, "sequence")
    ends = nominal.groupBy(*K).agg(F.min_by("departure_ts", "sequence").alias("first"),
                                   F.max_by("arrival_ts", "sequence").alias("last"), F.count(F.lit(1)).alias("_stops"))
    missing = {
        "event": untimed.join(uncounted_stops(door_counts, nominal), [*K, "sequence"], "left_semi").select(*K),
        "journey": untimed.join(landed, [*K, "sequence"], "left_anti").select(*K).unionByName(
            ends.where(F.col("first").isNull() | F.col("last").isNull()).select(*K)),
    }
    no_match = trip_keys.join(primary, K, "left_anti").select(*K)
    found = []
    for profile in ("event", "journey"):
        causes = (("no_matched_event", no_match), ("door_conflict", conflicts[profile]),
                  ("missing_scheduled_time", missing[profile]))
        for order, (reason, keys) in enumerate(causes):
            found.append(keys.select(*K, F.lit(profile).alias("profile"),
                                     F.struct(F.lit(order).alias("order"), F.lit(reason).alias("reason")).alias("_r")))
    trips = reduce(DataFrame.unionByName, found).groupBy("profile", *K).agg(F.min("_r")["reason"].alias("reason"))
    passengers = [F.sum(c).cast("bigint").alias(c) for c in ("count_in", "count_out")]
    rejected = trips.join(door_counts.groupBy(*K).agg(*passengers), K, "left").select(
        "profile", *K, "reason", F.lit(None).cast("int").alias("after_stop_sequence"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("count_in", "count_out")])

    after = F.col("after_stop_sequence")
    stray = door_counts.where(F.col("sequence").isNull()).groupBy(*K, "after_stop_sequence").agg(*passengers)
    stray = stray.join(ends.select(*K, "_stops"), K).where((after < 0) | (after >= F.col("_stops"))).join(
        trips.where(F.col("profile") == "journey"), K, "left_anti")
    reason = F.when(after < 0, F.lit("event_without_stop")).otherwise(F.lit("event_after_last_stop"))
    return rejected.unionByName(stray.select(F.lit("journey").alias("profile"), *K, reason.alias("reason"),
                                             "after_stop_sequence", "count_in", "count_out"))


def findings(*parts: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, [p.select(*FINDING_COLUMNS) for p in parts])


# -- batches of the upload stream --------------------------------------------

BATCH_CUT_SECONDS = 3 * 3600


def batch_day(received_at: F.Column, tz: str = DEFAULT_TZ) -> F.Column:
    """Local date whose 03:00 ends the batch holding this receipt time.

    Batch b holds receipts in (03:00 of day b-1, 03:00 of day b], on the
    local wall clock.
    """
    wall = F.from_utc_timestamp(received_at, tz)
    shifted = F.unix_micros(wall) - BATCH_CUT_SECONDS * 1_000_000 - 1
    return F.date_add(F.date_from_unix_date(F.floor(shifted / (86400 * 1_000_000)).cast("int")), 1)


def batch_time(day: F.Column, tz: str = DEFAULT_TZ) -> F.Column:
    """The instant of 03:00 local time on `day` (a DATE) as a TIMESTAMP."""
    ymd = F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)
    return F.timestamp_seconds(local_wall_to_epoch(ymd, F.lit(BATCH_CUT_SECONDS), tz))


def archive_name(day: F.Column) -> F.Column:
    """Batch time as local yyyyMMddHHmmss."""
    return F.concat(F.date_format(day, "yyyyMMdd"), F.lit("030000"))


def batch_ledger(uploads: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every upload with the archive name of the batch that processes it."""
    return uploads.select("upload_guid", "received_at", archive_name(batch_day(F.col("received_at"), tz))
                          .alias("archive_name"), F.lit("Archive").alias("status"))


def late_uploads(latest_keys: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Accepted uploads processed in a later batch than their operation day's."""
    own = batch_day(F.col("received_at"), tz)
    due = F.date_add(F.try_to_date(F.col("operation_day").cast("string"), "yyyyMMdd"), 1)
    late = F.datediff(own, due)
    return latest_keys.select("upload_guid", *K, "received_at", late.alias("batches_late")).where(
        F.col("batches_late") > 0)


def upload_quality_summary(validated: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily tally of uploads received, distinct, valid, invalid and re-sent.

    Equal rows are counted together first, known by a hash of their body, so no body is shuffled.
    """
    rows = validated.groupBy("upload_guid", "received_at", "valid", F.sha2("body", 256).alias("_body")).agg(
        F.count(F.lit(1)).alias("_n"))
    rows = rows.withColumn("_first", F.min("received_at").over(Window.partitionBy("upload_guid")))

    def total(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col("_n")).otherwise(0))

    return rows.groupBy(local_date(F.col("received_at"), tz).alias("received_day")).agg(
        F.sum("_n").alias("received"),
        F.count(F.lit(1)).alias("distinct_rows"),
        total(F.col("valid")).alias("valid"),
        total(~F.col("valid")).alias("invalid"),
        total(F.col("received_at") > F.col("_first")).alias("resent"))
