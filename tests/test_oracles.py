"""Queries compared with their reference SQL, run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from transitcounts.plans import count_jobs, lookup_jobs, timetable_jobs

CASES = {
    "refresh_master_data": (count_jobs.refresh_master_data, count_jobs.REFRESH_MASTER_DATA_SQL),
    "master_data_lists": (count_jobs.master_data_lists, count_jobs.MASTER_DATA_LISTS_SQL),
    "batch_ledger": (count_jobs.batch_ledger, count_jobs.BATCH_LEDGER_SQL),
    "delivery_check": (timetable_jobs.delivery_check, timetable_jobs.DELIVERY_CHECK_SQL),
    "x10_count_audit": (timetable_jobs.x10_count_audit, timetable_jobs.X10_COUNT_AUDIT_SQL),
    "day_types": (timetable_jobs.day_types, timetable_jobs.DAY_TYPES_SQL),
    "lines": (timetable_jobs.lines, timetable_jobs.LINES_SQL),
    "variant_directions": (timetable_jobs.variant_directions, timetable_jobs.VARIANT_DIRECTIONS_SQL),
    "through_links": (timetable_jobs.through_links, timetable_jobs.THROUGH_LINKS_SQL),
    "run_times": (timetable_jobs.run_times, timetable_jobs.RUN_TIMES_SQL),
    "stops": (timetable_jobs.stops, timetable_jobs.STOPS_SQL),
    "dwell_times": (timetable_jobs.dwell_times, timetable_jobs.DWELL_TIMES_SQL),
    "route_patterns": (timetable_jobs.route_patterns, timetable_jobs.ROUTE_PATTERNS_SQL),
    "service_trips": (timetable_jobs.service_trips, timetable_jobs.SERVICE_TRIPS_SQL),
    "x10_catalog": (timetable_jobs.x10_catalog, timetable_jobs.X10_CATALOG_SQL),
    "insert_if_absent": (timetable_jobs.insert_if_absent, timetable_jobs.INSERT_IF_ABSENT_SQL),
    "remap_keys": (timetable_jobs.remap_keys, timetable_jobs.REMAP_KEYS_SQL),
    "find_records": (timetable_jobs.find_records, timetable_jobs.FIND_RECORDS_SQL),
    "remove_records": (timetable_jobs.remove_records, timetable_jobs.REMOVE_RECORDS_SQL),
    "first_record": (timetable_jobs.first_record, timetable_jobs.FIRST_RECORD_SQL),
    "trips": (timetable_jobs.trips, timetable_jobs.TRIPS_SQL),
    "trip_segments": (timetable_jobs.trip_segments, timetable_jobs.TRIP_SEGMENTS_SQL),
    "build_timetable": (timetable_jobs.build_timetable, timetable_jobs.BUILD_TIMETABLE_SQL),
    "starting_stops": (timetable_jobs.starting_stops, timetable_jobs.STARTING_STOPS_SQL),
    "through_run_chains": (timetable_jobs.through_run_chains, timetable_jobs.THROUGH_RUN_CHAINS_SQL),
    "departure_board": (lookup_jobs.departure_board, lookup_jobs.DEPARTURE_BOARD_SQL),
    "departure_lookup_volume": (lookup_jobs.departure_lookup_volume, lookup_jobs.DEPARTURE_LOOKUP_VOLUME_SQL),
    "trip_lookup_rejects": (lookup_jobs.trip_lookup_rejects, lookup_jobs.TRIP_LOOKUP_REJECTS_SQL),
    "trip_itinerary": (lookup_jobs.trip_itinerary, lookup_jobs.TRIP_ITINERARY_SQL),
    "scan_x10_tables": (timetable_jobs.scan_x10_tables, timetable_jobs.SCAN_X10_TABLES_SQL),
    "x10_parse_rejects": (timetable_jobs.x10_parse_rejects, timetable_jobs.X10_PARSE_REJECTS_SQL),
    "station_centroids": (timetable_jobs.station_centroids, timetable_jobs.STATION_CENTROIDS_SQL),
}
TABLES = ["x10_lines", "count_uploads", "fleet_vehicles", "object_classes", "lookup_requests"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, sf, name):
    data_dir = os.path.join(data_root, sf)
    fn, sql = CASES[name]
    df = fn(spark, data_dir)
    got = _rows(tuple(r) for r in df.collect())
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    want = _rows(con.execute(sql).fetchall())
    assert got == want
