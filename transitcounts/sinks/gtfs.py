"""GTFS feeds of timetable deliveries, for journey planners and analysis tools.

Each complete delivery becomes a folder of comma-separated files, named as GTFS asks. A trip runs once per day type (a GTFS
service), whose days are listed in `calendar_dates.txt`. GTFS wants trip ids that are unique in a feed, while a delivery may
use one id on several day types; so a feed's trip ids hold both. Stations are stops of their own, to which stop points refer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitcounts.functions.timeutil import DEFAULT_TZ
from transitcounts.named_files import Connect, connect, decoded_name, write_files
from transitcounts.operators import timetable as tt
from transitcounts.session import materialize

BUS = 3  # the GTFS route type; deliveries do not say which lines are trams
AGENCY_ID = "1"
# A column that refers to another file's ids: its file, its name, and the file and column that hold them.
REFERENCES = [
    ("routes", "agency_id", "agency", "agency_id"),
    ("stops", "parent_station", "stops", "stop_id"),
    ("trips", "route_id", "routes", "route_id"),
    ("trips", "service_id", "calendar_dates", "service_id"),
    ("stop_times", "trip_id", "trips", "trip_id"),
    ("stop_times", "stop_id", "stops", "stop_id"),
]


def clock_time(seconds: Column) -> Column:
    """HH:MM:SS since midnight; hours run past 23."""
    parts = [F.floor(seconds / 3600), F.floor(F.pmod(seconds, F.lit(3600)) / 60), F.pmod(seconds, F.lit(60))]
    return F.when(seconds.isNotNull(), F.format_string("%02d:%02d:%02d", *(part.cast("bigint") for part in parts)))


def _trip_id() -> Column:
    return F.concat_ws("-", "trip_id", "day_type").alias("trip_id")


def _stops(stops: DataFrame) -> DataFrame:
    """Stop points and their stations. A stop point without coordinates takes its station's, the mean of the others."""
    station = F.concat(F.lit("station-"), F.col("parent_id").cast("string"))
    stations = stops.where(F.col("parent_id").isNotNull()).groupBy("delivery_id", "parent_id").agg(
        F.min_by("name", "stop_id").alias("stop_name"), F.avg("latitude").alias("_lat"), F.avg("longitude").alias("_lon"))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    points = stops.join(stations.drop("stop_name"), ["delivery_id", "parent_id"], "left").select(
        "delivery_id", F.col("stop_id").cast("string").alias("stop_id"), F.col("name").alias("stop_name"),
        F.when(located, F.col("latitude")).otherwise(F.col("_lat")).alias("stop_lat"),
        F.when(located, F.col("longitude")).otherwise(F.col("_lon")).alias("stop_lon"),
        F.lit(0).alias("location_type"), station.alias("parent_station"))
    return points.unionByName(stations.select(
        "delivery_id", station.alias("stop_id"), "stop_name", F.col("_lat").alias("stop_lat"), F.col("_lon").alias("stop_lon"),
        F.lit(1).alias("location_type"), F.lit(None).cast("string").alias("parent_station")))


def feed_tables(recs: DataFrame, complete: DataFrame, agency_name: str = "Public transport", agency_url: str = "https://example.org",
                timezone: str = DEFAULT_TZ, route_type: int = BUS) -> dict[str, DataFrame]:
    """The rows of each GTFS file, with the `delivery_id` whose feed they belong to.

    `recs` are parsed timetable lines, `complete` the ids of the deliveries to publish.
    """
    def published(rows: DataFrame) -> DataFrame:
        return rows.join(complete, "delivery_id", "left_semi")

    trips = materialize(tt.day_type_trips(recs, complete))
    times = tt.day_type_stop_times(recs, trips)
    tables = {
        "agency": complete.select(
            "delivery_id", F.lit(AGENCY_ID).alias("agency_id"), F.lit(agency_name).alias("agency_name"),
            F.lit(agency_url).alias("agency_url"), F.lit(timezone).alias("agency_timezone")),
        "stops": _stops(published(tt.stops(recs))),
        "routes": published(tt.lines(recs)).select(
            "delivery_id", F.col("line_id").alias("route_id"), F.lit(AGENCY_ID).alias("agency_id"),
            F.col("line_id").alias("route_short_name"), F.col("name").alias("route_long_name"),
            F.lit(route_type).alias("route_type")),
        "trips": trips.select(
            "delivery_id", F.col("line_id").alias("route_id"), F.col("day_type").alias("service_id"), _trip_id(),
            F.col("headsign").alias("trip_headsign"),
            F.when(F.col("direction").isin(1, 2), F.col("direction") - 1).alias("direction_id")),
        "stop_times": times.select(
            "delivery_id", _trip_id(), clock_time(F.col("arrival_seconds")).alias("arrival_time"),
            clock_time(F.col("departure_seconds")).alias("departure_time"), "stop_id", F.col("sequence").alias("stop_sequence")),
        "calendar_dates": published(tt.day_types(recs)).where(F.col("day_type").isNotNull()).select(
            "delivery_id", F.col("day_type").alias("service_id"), F.col("operation_day").alias("date"),
            F.lit(1).alias("exception_type")),
    }
    return {name: materialize(rows) for name, rows in tables.items()}  # read by the check and by the writer


def missing_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids that a file refers to and that do not exist: delivery_id, file, column, id."""
    def missing(file: str, column: str, target: str, target_column: str) -> DataFrame:
        there = tables[target].select("delivery_id", F.col(target_column).cast("string").alias("id"))
        used = tables[file].select("delivery_id", F.col(column).cast("string").alias("id")).where(F.col("id").isNotNull()).distinct()
        return used.join(there, ["delivery_id", "id"], "left_anti").select(
            "delivery_id", F.lit(file).alias("file"), F.lit(column).alias("column"), "id")

    return reduce(DataFrame.unionByName, (missing(*reference) for reference in REFERENCES))


def _field(value: Column) -> Column:
    """A value as CSV text. GTFS allows no line breaks or tabs in it."""
    text = F.regexp_replace(F.coalesce(value.cast("string"), F.lit("")), r"[\t\r\n]+", " ")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[",]'), quoted).otherwise(text)


def _file_parts(name: str, rows: DataFrame, feeds: DataFrame) -> DataFrame:
    """The text of one file of every feed in parts: the column names, then the rows, those of one trip together."""
    columns = [c for c in rows.columns if c != "delivery_id"]
    line = F.concat(F.array_join(F.array(*(_field(F.col(c)) for c in columns)), ","), F.lit("\n"))
    if name == "stop_times":
        lines = F.array_sort(F.collect_list(F.struct("stop_sequence", line.alias("line"))))
        parts = rows.groupBy("delivery_id", F.col("trip_id").alias("part")).agg(F.array_join(lines["line"], "").alias("text"))
    else:
        parts = rows.select("delivery_id", F.col(columns[0]).cast("string").alias("part"), line.alias("text"))
    head = feeds.select("delivery_id", F.lit(None).cast("string").alias("part"), F.lit(",".join(columns) + "\n").alias("text"))
    return head.unionByName(parts).select(
        F.array("delivery_id", F.lit(f"{name}.txt")).alias("path"), "part", F.encode("text", "UTF-8").alias("content"))


def write_feeds(tables: dict[str, DataFrame], out_dir: str, connect: Connect = connect) -> None:
    """Write `feed_tables` to `<out_dir>/<delivery_id>/<file>.txt`, replacing earlier files of these feeds.

    Nothing is written if a file refers to an id that does not exist. GTFS wants one file of stop times, so one task streams it,
    a trip at a time.
    """
    missing = missing_references(tables).take(5)
    if missing:
        raise ValueError(f"ids that do not exist, such as {[tuple(row) for row in missing]}")
    feeds = tables["agency"].select("delivery_id")
    parts = (_file_parts(name, rows, feeds) for name, rows in tables.items())
    write_files(reduce(DataFrame.unionByName, parts), out_dir, order="part", connect=connect)


def read_feed_file(spark: SparkSession, feeds_dir: str, name: str, schema: str) -> DataFrame:
    """One file of every feed below `feeds_dir`, with the `delivery_id` that its folder is named for."""
    rows = spark.read.csv(feeds_dir, schema=schema, header=True, escape='"', recursiveFileLookup=True, pathGlobFilter=f"{name}.txt")
    folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
    return rows.select(decoded_name(decoded_name(folder)).alias("delivery_id"), "*")  # Spark encodes paths once more


def read_stop_times(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stop times of all feeds with the service and route of their trip, and the trip ids of the deliveries."""
    times = read_feed_file(spark, feeds_dir, "stop_times",
                           "trip_id string, arrival_time string, departure_time string, stop_id bigint, stop_sequence int")
    trips = read_feed_file(spark, feeds_dir, "trips",
                           "route_id bigint, service_id int, trip_id string, trip_headsign string, direction_id int")
    return times.join(trips, ["delivery_id", "trip_id"]).select(
        "delivery_id", "service_id", F.regexp_extract("trip_id", r"^(-?\d+)-", 1).cast("bigint").alias("trip_id"), "stop_sequence",
        "route_id", "stop_id", "arrival_time", "departure_time")
