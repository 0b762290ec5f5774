"""Passenger-count queries, each a function of (spark, data_dir).

`data_dir` holds `count_uploads` (and, where named, `fleet_vehicles` and
`object_classes`).  All of them read the uploads through `TripFacts`, so
validation, de-duplication and door-count flattening are written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitcounts.operators import analytics, master, quality, reconcile
from transitcounts.plans.facts import TripFacts
from transitcounts.plans.timetable_jobs import Timetable
from transitcounts.session import materialize, scratch_dir, table
from transitcounts.sinks import quarantine
from transitcounts.sources import reports as rp
from transitcounts.sources.reports import K


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "count_uploads")


def all_facts(spark: SparkSession, data_dir: str) -> TripFacts:
    """Facts over the uploads of regular vehicles and of vehicles on trial."""
    columns = ["upload_guid", "received_at", "body"]
    trial = table(spark, data_dir, "trial_uploads")
    return TripFacts(uploads(spark, data_dir).select(columns).unionByName(trial.select(columns)))


def facts(spark: SparkSession, data_dir: str) -> TripFacts:
    return TripFacts(uploads(spark, data_dir))


def _checked(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Every upload with its verdict, and the quarantine table that holds the rejected ones."""
    body = F.when(~F.col("valid"), F.col("body")).alias("body")
    checked = materialize(facts(spark, data_dir).validated.select("upload_guid", "received_at", "valid", "reason", body))
    return checked, quarantine.keep_rejected(checked, scratch_dir(spark, "rejected-uploads"))


def validate_reports(spark, data_dir):
    """Verdict of every upload; rejected ones are kept in a quarantine table."""
    return _checked(spark, data_dir)[0].drop("body")


def unrecovered_uploads(spark, data_dir):
    """Rejected uploads that never arrived intact, to be mended or requested again."""
    checked, rejected = _checked(spark, data_dir)
    return quarantine.unrecovered_uploads(rejected, checked.where("valid"))


def latest_uploads(spark, data_dir):
    return rp.latest_upload_keys(uploads(spark, data_dir))


def door_counts(spark, data_dir):
    return facts(spark, data_dir).door_counts


def primary_device(spark, data_dir):
    return facts(spark, data_dir).primary


def secondary_devices(spark, data_dir):
    return facts(spark, data_dir).ranks


def nominal_stops(spark, data_dir):
    return facts(spark, data_dir).nominal


def trip_headers(spark, data_dir):
    return facts(spark, data_dir).headers


def sessionize_events(spark, data_dir):
    return facts(spark, data_dir).all_events.drop("fixed")


def classify_events(spark, data_dir):
    return reconcile.classify_events(facts(spark, data_dir).all_events)


def merge_by_position(spark, data_dir):
    f = facts(spark, data_dir)
    return reconcile.merge_by_position(f.assigned, f.hosts, f.conflicts)


def door_conflicts(spark, data_dir):
    """Doors counted by two devices within one merged event, for each export profile."""
    f = facts(spark, data_dir)
    rows = f.conflicts.withColumn("profile", F.lit("journey")).unionByName(
        f.event_profile_conflicts.withColumn("profile", F.lit("event")))
    return rows.select("profile", *K, "sequence", "after_stop_sequence", "counting_area_id", "door_id",
                       "object_class", "devices")


def stop_passenger_counts(spark, data_dir):
    return facts(spark, data_dir).stop_counts


def uncounted_stops(spark, data_dir):
    f = facts(spark, data_dir)
    return reconcile.uncounted_stops(f.door_counts, f.nominal)


def fill_stops(spark, data_dir):
    f = facts(spark, data_dir)
    placeholders, _ = reconcile.fill_stops(reconcile.uncounted_stops(f.door_counts, f.nominal), f.nominal)
    return placeholders


def terminal_coverage(spark, data_dir):
    f = facts(spark, data_dir)
    return quality.terminal_coverage(f.door_counts, f.nominal)


def door_coverage(spark, data_dir):
    f = facts(spark, data_dir)
    return quality.door_coverage(f.door_counts, f.nominal, f.stop_counts, f.headers)


def trip_rejects(spark, data_dir):
    f = facts(spark, data_dir)
    return quality.trip_rejects(f.trip_keys, f.primary, f.conflicts)


def upload_quality_summary(spark, data_dir):
    return quality.upload_quality_summary(facts(spark, data_dir).validated)


def late_uploads(spark, data_dir):
    return quality.late_uploads(rp.latest_upload_keys(uploads(spark, data_dir)))


# Reference SQL: each upload with the daily batch (ending 03:00 Europe/Berlin) that takes it.
BATCH_LEDGER_SQL = """
SELECT upload_guid, received_at,
       strftime(CAST(CAST(timezone('Europe/Berlin', received_at) - INTERVAL 3 HOUR - INTERVAL 1 MICROSECOND
                          AS DATE) + INTERVAL 1 DAY AS DATE), '%Y%m%d') || '030000' AS archive_name,
       'Archive' AS status
FROM count_uploads
"""


def batch_ledger(spark, data_dir):
    return quality.batch_ledger(uploads(spark, data_dir))


def vehicle_door_mismatch(spark, data_dir):
    vehicles, _ = master.vehicles(table(spark, data_dir, "fleet_vehicles"))
    return master.vehicle_door_mismatch(facts(spark, data_dir).reports, vehicles)


def unknown_object_classes(spark, data_dir):
    return master.unknown_object_classes(facts(spark, data_dir).door_counts, table(spark, data_dir, "object_classes"))


# Reference SQL (DuckDB, tables as views): vehicles whose trimmed door count is an integer.
REFRESH_MASTER_DATA_SQL = """
SELECT name, CAST(regexp_replace(num_doors, '^\\s+|\\s+$', '', 'g') AS INTEGER) AS num_doors
FROM fleet_vehicles
WHERE regexp_full_match(regexp_replace(num_doors, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
"""

# Reference SQL: vehicle and object-class lists numbered by name, then value.
MASTER_DATA_LISTS_SQL = """
WITH v AS (
    SELECT 'vehicle' AS kind, name,
           CAST(CAST(regexp_replace(num_doors, '^\\s+|\\s+$', '', 'g') AS INTEGER) AS VARCHAR) AS value
    FROM fleet_vehicles
    WHERE regexp_full_match(regexp_replace(num_doors, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')),
o AS (SELECT 'object_class' AS kind, name, description AS value FROM object_classes),
u AS (SELECT * FROM v UNION ALL SELECT * FROM o)
SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY name, value NULLS FIRST) AS INTEGER) AS position,
       name, value
FROM u
"""


def refresh_master_data(spark, data_dir):
    vehicles, _ = master.vehicles(table(spark, data_dir, "fleet_vehicles"))
    return vehicles


def master_data_lists(spark, data_dir):
    vehicles, _ = master.vehicles(table(spark, data_dir, "fleet_vehicles"))
    return master.master_data_lists(vehicles, table(spark, data_dir, "object_classes"))


def write_master_data(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Replace the vehicle and object-class tables as a whole; quarantine bad vehicle rows.

    Both inputs are checked to be present (readable) before anything is replaced.
    """
    fleet = table(spark, data_dir, "fleet_vehicles")
    classes = table(spark, data_dir, "object_classes")
    # Resolving both schemas fails early if either input is missing.
    _ = (fleet.schema, classes.schema)
    good, bad = master.vehicles(fleet)
    out = out_dir.rstrip("/")
    good.write.mode("overwrite").parquet(f"{out}/vehicles")
    classes.write.mode("overwrite").parquet(f"{out}/object_classes")
    bad.write.mode("overwrite").parquet(f"{out}/vehicle_rejects")
    return {"vehicles": f"{out}/vehicles", "object_classes": f"{out}/object_classes",
            "vehicle_rejects": f"{out}/vehicle_rejects"}


# -- ridership reports ---------------------------------------------------------

def station_daily_boardings(spark, data_dir):
    f = facts(spark, data_dir)
    return analytics.station_daily_boardings(f.stop_counts, f.nominal)


def line_daily_ridership(spark, data_dir):
    f = facts(spark, data_dir)
    return analytics.line_daily_ridership(f.stop_counts, f.headers)


def line_load_profile(spark, data_dir):
    f = facts(spark, data_dir)
    return analytics.line_load_profile(f.stop_counts, f.headers)


def trip_peak_load(spark, data_dir):
    return analytics.trip_peak_load(facts(spark, data_dir).stop_counts)


def schedule_adherence(spark, data_dir):
    f = facts(spark, data_dir)
    return analytics.schedule_adherence(f.door_counts, f.nominal)


def approx_stop_load_quantiles(spark, data_dir):
    f = facts(spark, data_dir)
    return analytics.approx_stop_load_quantiles(f.stop_counts, f.headers)


def approx_daily_vehicles(spark, data_dir):
    return analytics.approx_daily_vehicles(facts(spark, data_dir).door_counts)


def uncounted_stop_estimates(spark, data_dir):
    f = facts(spark, data_dir)
    return analytics.uncounted_stop_estimates(f.stop_counts, f.headers)


def observed_run_times(spark, data_dir):
    """Measured against scheduled run time between neighbouring stops of each line."""
    f = facts(spark, data_dir)
    return analytics.observed_run_times(f.door_counts, f.nominal, f.headers)


def origin_destination_flows(spark, data_dir):
    """Estimated passengers between every two stops of each line."""
    f = facts(spark, data_dir)
    return analytics.origin_destination_flows(f.stop_counts, f.headers)


def line_ridership_projection(spark, data_dir):
    """Daily boardings of each line, projected from the counted trips to all scheduled ones."""
    trips = Timetable(table(spark, data_dir, "x10_lines")).trips()
    return analytics.line_ridership_projection(trips, facts(spark, data_dir).stop_counts)
