"""Lookup queries over the timetable, each a function of (spark, data_dir).

`data_dir` holds `lookup_requests` and `x10_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitcounts.operators import lookup
from transitcounts.plans.timetable_jobs import (BUILD_TIMETABLE_SQL, LINES_SQL, STOPS_SQL, TRIPS_SQL, Timetable,
                                                as_subquery)
from transitcounts.session import materialize, table


def _parts(spark: SparkSession, data_dir: str):
    return table(spark, data_dir, "lookup_requests"), Timetable(table(spark, data_dir, "x10_lines"), parse_once=True)


def _stations(t: Timetable) -> DataFrame:
    return materialize(lookup.searchable_stations(t.stops(complete_only=True), t.starting_stops()))


def station_search(spark, data_dir):
    req, t = _parts(spark, data_dir)
    return lookup.station_search(req, _stations(t))


def search_misses(spark, data_dir):
    req, t = _parts(spark, data_dir)
    return lookup.search_misses(req, lookup.station_search(req, _stations(t)))


# Reference SQL (DuckDB, tables as views): departures from one hour before each request on.
DEPARTURE_BOARD_SQL = f"""
WITH stt AS {as_subquery(BUILD_TIMETABLE_SQL)},
tr AS {as_subquery(TRIPS_SQL)},
s AS {as_subquery(STOPS_SQL)},
req AS (
    SELECT request_id, parent_stop_id, operation_day, coalesce(only_starting, false) AS only_starting,
           CAST(epoch(requested_at) AS BIGINT) - 3600 AS cutoff
    FROM lookup_requests WHERE kind = 'departures'),
rows AS (
    SELECT r.request_id, stt.delivery_id, stt.stop_id, stt.trip_id, tr.line_id, tr.direction, tr.headsign,
           stt.operation_day, stt.sequence, stt.arrival_timestamp, stt.departure_timestamp
    FROM req r
    JOIN s ON s.parent_id = r.parent_stop_id
    JOIN stt ON stt.delivery_id = s.delivery_id AND stt.stop_id = s.stop_id AND stt.operation_day = r.operation_day
    JOIN tr ON tr.delivery_id = stt.delivery_id AND tr.operation_day = stt.operation_day AND tr.trip_id = stt.trip_id
    WHERE stt.departure_timestamp IS NOT NULL AND stt.departure_timestamp >= r.cutoff
      AND (NOT r.only_starting OR stt.sequence = 1))
SELECT request_id,
       CAST(row_number() OVER (PARTITION BY request_id
                               ORDER BY departure_timestamp, trip_id, sequence, delivery_id) AS INTEGER) AS rank,
       stop_id, trip_id, line_id, direction, headsign, operation_day, sequence, arrival_timestamp, departure_timestamp
FROM rows
"""

# Reference SQL: departure lookups per station and local hour, and how many found a departure.
DEPARTURE_LOOKUP_VOLUME_SQL = f"""
WITH board AS {as_subquery(DEPARTURE_BOARD_SQL)}
SELECT parent_stop_id, CAST(hour(timezone('Europe/Berlin', requested_at)) AS INTEGER) AS hour,
       count(*) AS requests,
       count(*) FILTER (WHERE request_id IN (SELECT request_id FROM board)) AS answered
FROM lookup_requests WHERE kind = 'departures'
GROUP BY ALL
"""

# Reference SQL: stop times of each requested trip on the local date of the request.
TRIP_ITINERARY_SQL = f"""
WITH stt AS {as_subquery(BUILD_TIMETABLE_SQL)},
tr AS {as_subquery(TRIPS_SQL)},
s AS {as_subquery(STOPS_SQL)},
l AS {as_subquery(LINES_SQL)},
req AS (
    SELECT request_id, trip_id,
           CAST(strftime(timezone('Europe/Berlin', requested_at), '%Y%m%d') AS INTEGER) AS operation_day
    FROM lookup_requests WHERE kind = 'trip'),
m AS (
    SELECT r.request_id, r.trip_id, r.operation_day, tr.delivery_id, tr.line_id,
           count(DISTINCT tr.delivery_id) OVER (PARTITION BY r.request_id) AS n
    FROM req r JOIN tr ON tr.operation_day = r.operation_day AND tr.trip_id = r.trip_id)
SELECT m.request_id, m.operation_day, m.trip_id, m.line_id, l.name AS line_name, stt.sequence, stt.stop_id,
       s.name AS stop_name, s.latitude, s.longitude, stt.arrival_timestamp, stt.departure_timestamp
FROM m
JOIN stt ON stt.delivery_id = m.delivery_id AND stt.operation_day = m.operation_day AND stt.trip_id = m.trip_id
LEFT JOIN l ON l.delivery_id = m.delivery_id AND l.line_id = m.line_id
LEFT JOIN s ON s.delivery_id = m.delivery_id AND s.stop_id = stt.stop_id
WHERE m.n = 1
"""


def _departures(t: Timetable) -> DataFrame:
    return lookup.departures_by_station(t.stop_times(carry=["line_id", "direction", "headsign"]), t.stops(complete_only=True))


def departure_board(spark, data_dir):
    req, t = _parts(spark, data_dir)
    return lookup.departure_board(req, _departures(t))


def departure_lookup_volume(spark, data_dir):
    req, t = _parts(spark, data_dir)
    return lookup.departure_lookup_volume(req, lookup.departures_by_station(t.stop_times(), t.stops(complete_only=True)))


def trip_itinerary(spark, data_dir):
    req, t = _parts(spark, data_dir)
    return lookup.trip_itinerary(req, t.stop_times(), t.trips(), t.lines_table(), t.stops())


# Reference SQL: trip lookups that not exactly one delivery can answer.
TRIP_LOOKUP_REJECTS_SQL = f"""
WITH tr AS (SELECT DISTINCT delivery_id, operation_day, trip_id FROM {as_subquery(BUILD_TIMETABLE_SQL)}),
req AS (
    SELECT request_id, CAST(strftime(timezone('Europe/Berlin', requested_at), '%Y%m%d') AS INTEGER) AS operation_day,
           trip_id
    FROM lookup_requests WHERE kind = 'trip')
SELECT request_id, operation_day, trip_id,
       (SELECT count(*) FROM tr WHERE tr.trip_id = req.trip_id AND tr.operation_day = req.operation_day) AS deliveries,
       EXISTS (SELECT 1 FROM tr WHERE tr.trip_id = req.trip_id AND tr.operation_day <> req.operation_day)
           AS runs_otherwise
FROM req WHERE deliveries <> 1
"""


def trip_lookup_rejects(spark, data_dir):
    req, t = _parts(spark, data_dir)
    return lookup.trip_lookup_rejects(req, t.trips())
