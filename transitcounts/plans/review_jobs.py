"""Jobs that review the counts after the fact, each a function of (spark, data_dir).

`data_dir` holds `count_uploads` and, where named, `x10_lines` and `trial_uploads`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitcounts.operators import corrections, measurements
from transitcounts.plans.count_jobs import facts
from transitcounts.plans.export_jobs import EVENT, ProfileExport
from transitcounts.plans.facts import TripFacts
from transitcounts.plans.timetable_jobs import Timetable
from transitcounts.session import materialize, remove_at_end, scratch_dir, table
from transitcounts.sinks.files import write_trip_files
from transitcounts.sources.reports import K
from transitcounts.streaming import incremental as inc


def _timetable(spark: SparkSession, data_dir: str) -> Timetable:
    return Timetable(table(spark, data_dir, "x10_lines"), parse_once=True)


def balance_counts(spark, data_dir):
    """Stop counts of every trip, corrected as little as possible so that they add up."""
    return corrections.balance_counts(facts(spark, data_dir).stop_counts)


def device_agreement(spark, data_dir):
    """How far the devices of vehicles on trial agree on the doors that they both watch."""
    return measurements.device_agreement(TripFacts(table(spark, data_dir, "trial_uploads")).door_counts)


def measured_stop_positions(spark, data_dir):
    """Where vehicles halt, against the stop positions of every timetable delivery."""
    return measurements.measured_stop_positions(facts(spark, data_dir).door_counts, _timetable(spark, data_dir).stops())


def counting_gaps(spark, data_dir):
    """Scheduled trips that nobody has counted yet, with the boardings to expect."""
    return measurements.counting_gaps(_timetable(spark, data_dir).trips(), materialize(facts(spark, data_dir).stop_counts))


def passenger_kilometres(spark, data_dir):
    """Passenger kilometres per line and day, projected to all scheduled trips."""
    f = facts(spark, data_dir)
    return measurements.passenger_kilometres(_timetable(spark, data_dir).trips(), f.stop_counts, f.nominal)


def correct_export(spark: SparkSession, export_dir: str, success_dir: str, dubious_dir: str) -> DataFrame:
    """Find the trips whose last exported counts later uploads made wrong, and write new messages for them.

    `export_dir` is the folder of `run_incremental_export`, whose archive supplies the uploads of all batches. The result
    lists all stops of these trips. Trips without right counts get no message: they are to be withdrawn.
    """
    archived = inc.read_archive(spark, export_dir)
    right = TripFacts(archived.select(*inc.UPLOAD_COLUMNS)).stop_counts
    outdated = materialize(corrections.count_corrections(inc.read_incremental_export(spark, export_dir), right))
    counted = materialize(outdated.where(F.col("right_in").isNotNull()).select(*K).distinct())
    again = TripFacts(inc.uploads_of_trips(archived, counted, within=[]))
    messages = ProfileExport(again, EVENT).export().join(counted, K, "left_semi")
    write_trip_files(messages, success_dir, dubious_dir, write_reports=True)
    return outdated


def count_corrections(spark, data_dir):
    """Export the uploads in daily batches, then replace the messages that late or corrected reports made wrong."""
    out = remove_at_end(spark, scratch_dir(spark, "corrected-export"))
    inc.run_incremental_export(spark, f"{data_dir.rstrip('/')}/count_uploads.parquet", f"{out}/export")
    return correct_export(spark, f"{out}/export", f"{out}/success", f"{out}/dubious")
