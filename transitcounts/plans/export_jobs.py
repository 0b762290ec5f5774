"""The two count export jobs and their intermediate queries, each a function of (spark, data_dir).

Event profile: devices are merged by position and overlapping time, list
neighbours that still intersect are joined, the list is checked, uncounted
stops get placeholders, times are repaired and one XML message per trip
key is rendered.  Journey profile: devices are merged by position only,
unmatched events move to the next scheduled stop, each stop keeps one
event, and the rest runs as in the event profile.

Each trip key is routed on its own: any ERROR finding makes it `dubious`,
otherwise it is a `success`; trips that cannot be exported are listed with
a reason.  A trip is stamped with the batch of its latest upload (batches
end at 03:00 local time), which names its files.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitcounts.named_files import read_files
from transitcounts.operators import profiles, quality, reconcile
from transitcounts.plans.count_jobs import all_facts, facts
from transitcounts.plans.facts import TripFacts
from transitcounts.session import scratch_dir
from transitcounts.sinks import files, messages
from transitcounts.sources.reports import K

EVENT, JOURNEY = "event", "journey"
_REPORT_COLUMNS = ["archive_name", "operation_day", "trip_id", "vehicle_id", "log_code", "log_level",
                   "log_message", "comment"]


def _flat_events(listed: DataFrame) -> DataFrame:
    """One row per listed event with its bounds and totals (times as TIMESTAMP)."""
    ev = F.col("ev")
    return listed.select(
        *K, ev["rank"].alias("host_rank"), ev["device_id"].alias("host_device"), ev["no"].alias("host_event_no"),
        ev["stop_id"].alias("stop_id"), ev["sequence"].alias("sequence"),
        ev["after_stop_sequence"].alias("after_stop_sequence"),
        F.timestamp_micros(profiles.event_begin(ev)).alias("begin_ts"),
        F.timestamp_micros(profiles.event_end(ev)).alias("end_ts"),
        F.aggregate(ev["counts"], F.lit(0).cast("bigint"), lambda s, c: s + c["count_in"]).alias("count_in"),
        F.aggregate(ev["counts"], F.lit(0).cast("bigint"), lambda s, c: s + c["count_out"]).alias("count_out"),
        F.size(ev["counts"]).alias("n_counts"), ev["conflict"].alias("conflict"))


class ProfileExport:
    """The export of one profile over one set of uploads, built lazily."""

    def __init__(self, f: TripFacts, profile: str):
        self.f = f
        self.profile = profile

    @cached_property
    def records(self) -> DataFrame:
        return self.f.event_records

    @cached_property
    def _listed_and_dropped(self) -> tuple[DataFrame, DataFrame | None]:
        if self.profile == EVENT:
            return self.f.by_trip(profiles.event_profile_list(self.records, self.f.ranks)), None
        ok = self.records.join(self.f.conflicts.select(*K).distinct(), K, "left_anti")
        listed, dropped = profiles.journey_stop_events(ok, self.f.nominal, self.f.ranks)
        return self.f.by_trip(listed), dropped

    @cached_property
    def conflict_keys(self) -> DataFrame:
        if self.profile == EVENT:
            listed, _ = self._listed_and_dropped
            return self.f.by_trip(listed.where("trip_conflict").select(*K).distinct())
        return self.f.by_trip(self.f.conflicts.select(*K).distinct())

    @cached_property
    def listed(self) -> DataFrame:
        """Events of exportable trips after merging (and, for journeys, one per stop).

        Both lists are stored; that of the journey profile was built without the trips that conflict.
        """
        listed, _ = self._listed_and_dropped
        return listed.where(~F.col("trip_conflict")).select(*K, "ev") if self.profile == EVENT else listed

    @cached_property
    def trips(self) -> DataFrame:
        """Keys of the trips in `listed`."""
        return self.f.by_trip(self.listed.select(*K).distinct())

    @cached_property
    def findings(self) -> DataFrame:
        """Terminal and door findings, checked before gap filling."""
        rows = profiles.event_rows(self.listed)
        nominal = self.f.nominal.join(self.trips, K, "left_semi")
        return self.f.by_trip(quality.findings(
            quality.list_terminal_coverage(rows, nominal),
            quality.terminal_position(rows, nominal, order=("end_us", "rank", "no")),
            quality.door_mismatch(profiles.counted_doors(self.listed), self.f.headers)))

    @cached_property
    def _filled(self) -> tuple[DataFrame, DataFrame]:
        uncounted = profiles.uncounted_nominal(self.listed, self.f.nominal.join(self.trips, K, "left_semi"))
        placeholders, bad = reconcile.fill_stops(uncounted, self.f.nominal)
        return self.f.by_trip(placeholders), bad

    @cached_property
    def missing_times(self) -> DataFrame:
        """Trips that cannot be written: a placeholder or journey header lacks a scheduled time."""
        _, bad = self._filled
        keys = bad.select(*K)
        if self.profile == JOURNEY:
            h = self.f.headers.where(F.col("departure_ts").isNull() | F.col("arrival_ts").isNull())
            keys = keys.unionByName(h.join(self.trips, K, "left_semi").select(*K))
        return self.f.by_trip(keys.distinct())

    @cached_property
    def ordered(self) -> DataFrame:
        """Final event rows of every exported trip, times repaired, numbered in end-time order."""
        placeholders, _ = self._filled
        listed = self.listed.join(self.missing_times, K, "left_anti")
        placeholders = placeholders.join(self.missing_times, K, "left_anti")
        return self.f.by_trip(profiles.repaired_order(listed, placeholders))

    @cached_property
    def verdicts(self) -> DataFrame:
        trips = self.trips.join(self.missing_times, K, "left_anti")
        return self.f.by_trip(quality.trip_verdicts(trips, self.findings))

    @cached_property
    def rejects(self) -> DataFrame:
        """Trip keys not exported, with the reason."""
        no_primary = self.f.trip_keys.join(self.f.primary, K, "left_anti").select(
            *K, F.lit("no_matched_event").alias("reason"))
        conflict = self.conflict_keys.withColumn("reason", F.lit("door_conflict"))
        missing = self.missing_times.withColumn("reason", F.lit("missing_scheduled_time"))
        return no_primary.unionByName(conflict).unionByName(missing)

    @cached_property
    def dropped_events(self) -> DataFrame | None:
        _, dropped = self._listed_and_dropped
        return dropped

    def messages(self, producer: str = messages.DEFAULT_PRODUCER, version: str = messages.DEFAULT_VERSION,
                 run_through_door_id: str = messages.DEFAULT_RUN_THROUGH_DOOR_ID) -> DataFrame:
        if self.profile == EVENT:
            return messages.event_messages(self.ordered, self.f.nominal, self.f.headers, producer, version,
                                           run_through_door_id)
        return messages.journey_messages(self.ordered, self.f.nominal, self.f.headers, run_through_door_id)

    def export(self, **render) -> DataFrame:
        """One row per exported trip key: batch, verdict, file names, XML and the finding report."""
        batch = self.f.reports.groupBy(*K).agg(F.max("received_at").alias("_last"))
        day = quality.batch_day(F.col("_last"))
        batch = batch.select(*K, quality.archive_name(day).alias("archive_name"),
                             F.date_format(day, "yyyy-MM-dd").alias("_d"))
        out = self.messages(**render).join(self.verdicts, K).join(batch, K)
        stem = F.concat(F.col("_d"), F.lit("-03-00-00_O"), F.col("operation_day").cast("string"), F.lit("_T"),
                        F.col("trip_id").cast("string"), F.lit("_"), F.col("vehicle_id"))
        out = out.select(*K, "archive_name", "verdict", F.concat(stem, F.lit(".xml")).alias("file_name"),
                         F.concat(stem, F.lit("_Report.txt")).alias("report_name"), "xml")
        return out.join(finding_reports(self.findings, out.select(*K, "archive_name")), K, "left").select(
            *out.columns, F.coalesce("report", F.lit(_report_header())).alias("report"))


def _report_header() -> str:
    return ";".join(_REPORT_COLUMNS) + "\r\n"


def _csv_field(c) -> F.Column:
    s = F.coalesce(c.cast("string"), F.lit(""))
    needs = s.contains(";") | s.contains('"') | s.contains("\n") | s.contains("\r")
    return F.when(needs, F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(s)


def finding_reports(findings: DataFrame, trips: DataFrame) -> DataFrame:
    """(K, report): the semicolon CSV of each trip's findings, first stop, last stop, then doors."""
    f = findings.join(trips, K)
    rank = F.when(F.col("log_code").isin(801, 901), 0).when(F.col("log_code").isin(802, 902), 1).otherwise(2)
    line = F.concat(F.concat_ws(";", *[_csv_field(F.col(c)) for c in _REPORT_COLUMNS[:-1]]), F.lit(";\r\n"))
    g = f.groupBy(*K).agg(F.array_sort(F.collect_list(F.struct(rank.alias("r"), "log_code", line.alias("l"))))
                          .alias("_l"))
    return g.select(*K, F.concat(F.lit(_report_header()), F.array_join(F.transform("_l", lambda x: x["l"]), ""))
                    .alias("report"))


def _export(spark: SparkSession, data_dir: str, profile: str) -> ProfileExport:
    return ProfileExport(facts(spark, data_dir), profile)


# -- registered queries ----------------------------------------------------------

def merge_by_time(spark, data_dir):
    """Event-profile device merge (before the neighbour pass), one row per merged event."""
    e = _export(spark, data_dir, EVENT)
    return _flat_events(profiles.merge_devices(e.records, consider_time=True))


def coalesce_neighbours(spark, data_dir):
    """Event-profile list after the neighbour pass, one row per event."""
    return _flat_events(_export(spark, data_dir, EVENT)._listed_and_dropped[0])


def repair_times(spark, data_dir):
    """Final event-profile order with repaired times; shift_us is how far the first count moved."""
    o = _export(spark, data_dir, EVENT).ordered
    ev = F.col("ev")
    return o.select(*K, "event_seq", "is_synthetic", ev["stop_id"].alias("stop_id"), ev["sequence"].alias("sequence"),
                    ev["after_stop_sequence"].alias("after_stop_sequence"),
                    profiles.is_fixed(ev).alias("fixed"),
                    F.timestamp_micros("begin_us").alias("begin_ts"), F.timestamp_micros("end_us").alias("end_ts"),
                    "shift_us")


def overlap_warnings(spark, data_dir):
    """Advisory: events of the merged event-profile list whose begin lies inside the previous event's interval.

    The list is in merge order (device rank, then event number of the event
    that starts each entry), after the neighbour pass.
    """
    listed = _flat_events(_export(spark, data_dir, EVENT)._listed_and_dropped[0])
    w = Window.partitionBy(*K).orderBy("host_rank", "host_event_no")
    e = listed.withColumn("previous_begin_ts", F.lag("begin_ts").over(w)).withColumn(
        "previous_end_ts", F.lag("end_ts").over(w))
    hit = e.where((F.col("previous_begin_ts") <= F.col("begin_ts")) & (F.col("begin_ts") <= F.col("previous_end_ts")))
    return hit.select(*K, F.col("host_device").alias("device_id"), F.col("host_event_no").alias("event_no"),
                      "sequence", "after_stop_sequence", "begin_ts", "end_ts", "previous_begin_ts", "previous_end_ts")


def terminal_position(spark, data_dir):
    """Findings of the event profile where the first or last event lies too far from its stop."""
    codes = [quality.FIRST_POSITION[0], quality.LAST_POSITION[0]]
    return _export(spark, data_dir, EVENT).findings.where(F.col("log_code").isin(codes))


def trip_verdicts(spark, data_dir):
    e = _export(spark, data_dir, EVENT)
    errors = e.findings.where(F.col("log_level") == quality.ERROR).groupBy(*K).agg(F.count(F.lit(1)).alias("errors"))
    return e.verdicts.join(errors, K, "left").select(*K, "verdict", F.coalesce("errors", F.lit(0)).alias("errors"))


def event_messages(spark, data_dir):
    return _export(spark, data_dir, EVENT).messages()


def journey_messages(spark, data_dir):
    return _export(spark, data_dir, JOURNEY).messages()


def event_export(spark, data_dir):
    return _export(spark, data_dir, EVENT).export()


def journey_export(spark, data_dir):
    return _export(spark, data_dir, JOURNEY).export()


def _written_files(spark: SparkSession, data_dir: str, suffix: str) -> DataFrame:
    """Write the event profile's files to a fresh folder and read those that end in `suffix` back."""
    folder = scratch_dir(spark, "trip-files")
    files.write_trip_files(event_export(spark, data_dir), f"{folder}/success", f"{folder}/dubious", write_reports=True)
    path = F.split("path", "/")
    return read_files(spark, folder, suffix).select(
        path[0].alias("verdict"), path[1].alias("file_name"), F.col("content").cast("string").alias("content"))


def write_trip_files(spark, data_dir):
    """The message files of all exported trips, by verdict."""
    return _written_files(spark, data_dir, ".xml")


def write_finding_reports(spark, data_dir):
    """The finding reports beside the message files."""
    return _written_files(spark, data_dir, "_Report.txt")


def export_rejects(spark, data_dir):
    """Trips and events that each export profile cannot write, with the reason and the passengers lost."""
    f = all_facts(spark, data_dir)
    return quality.export_rejects(f.trip_keys, f.primary, {JOURNEY: f.conflicts, EVENT: f.event_profile_conflicts},
                                  f.door_counts, f.nominal)
