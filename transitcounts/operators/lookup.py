"""Station, departure and trip lookups answered in bulk.

Requests are rows; each kind of lookup is a join of the request table with
the timetable.  Station search compares names with a similarity measure
that has no index, so blocks of search texts meet blocks of station names.
The pairs of blocks are small but costly, so they are spread over as many
tasks as there are blocks of texts, whatever their size in bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitcounts.functions.text import normalize_name, similar_names
from transitcounts.functions.timeutil import DEFAULT_TZ, local_hour, local_yyyymmdd

MAX_STATION_MATCHES = 30
MIN_SCORE = 0.5
TEXTS_PER_BLOCK = 128
NAMES_PER_BLOCK = 8192
DEPARTURE_LOOKBACK_S = 3600


def searchable_stations(stops_df: DataFrame, starting: DataFrame) -> DataFrame:
    """Stations with centroids, for all stops and for starting stops only.

    Columns: only_starting, parent_id, name, latitude, longitude, norm, norm_len.
    """
    all_st = stops_df.withColumn("only_starting", F.lit(False))
    start_st = stops_df.join(starting, ["delivery_id", "stop_id"], "left_semi").withColumn(
        "only_starting", F.lit(True))
    st = all_st.unionByName(start_st).groupBy("only_starting", "parent_id", "name").agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    st = st.withColumn("norm", normalize_name(F.col("name")))
    return st.withColumn("norm_len", F.length("norm"))


def _name_scores(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Scores of the names that can be among the best of each text: `only_starting`, `q`, `norm`, `score`.

    texts: distinct `only_starting` and `q`; names: distinct `only_starting` and `norm`.
    """

    def blocks(df: DataFrame, column: str, rows: int) -> tuple[DataFrame, int]:
        parts = max(1, -(-df.count() // rows))
        part = F.pmod(F.xxhash64(column), F.lit(parts))
        return df.groupBy("only_starting", part.alias("part")).agg(F.collect_list(column).alias(column)).drop("part"), parts

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for only_starting, q, norm in frame[["only_starting", "q", "norm"]].itertuples(index=False):
                found = pd.DataFrame(similar_names(q, norm, MIN_SCORE, MAX_STATION_MATCHES), columns=["q", "norm", "score"])
                yield found.assign(only_starting=only_starting)

    text_blocks, parts = blocks(texts, "q", TEXTS_PER_BLOCK)
    pairs = text_blocks.join(blocks(names, "norm", NAMES_PER_BLOCK)[0], "only_starting").repartition(parts)
    return pairs.mapInPandas(compare, "only_starting boolean, q string, norm string, score double")


def station_search(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """Best station matches (score > 0.5, at most 30) for every 'stops' request.

    Search texts repeat across requests, so each distinct normalised text
    is scored and ranked once and the ranking is joined back to its
    requests; a popular text costs no more than a rare one.
    """
    req = requests.where((F.col("kind") == "stops") & F.col("name_query").isNotNull()).select(
        "request_id", F.coalesce("only_starting", F.lit(False)).alias("only_starting"),
        normalize_name(F.col("name_query")).alias("q"))
    names = stations.where(F.col("norm").isNotNull()).select("only_starting", "norm").distinct()
    scores = _name_scores(req.select("only_starting", "q").distinct(), names)
    scored = scores.join(stations, ["only_starting", "norm"])
    w = Window.partitionBy("only_starting", "q").orderBy(F.col("score").desc(), "parent_id", "name")
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= MAX_STATION_MATCHES)
    answers = req.join(ranked, ["only_starting", "q"])
    return answers.select("request_id", F.col("rank").cast("int"), "parent_id", "name", "score",
                          "latitude", "longitude")


def search_misses(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Station search texts that found nothing, by normalised text."""
    q = requests.where((F.col("kind") == "stops") & F.col("name_query").isNotNull())
    missed = q.join(matches.select("request_id").distinct(), "request_id", "left_anti")
    return missed.groupBy(normalize_name(F.col("name_query")).alias("normalized_query")).agg(
        F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_seen"))


def departures_by_station(stop_times: DataFrame, stops_df: DataFrame) -> DataFrame:
    """Stop times with the stop's parent station."""
    return stop_times.join(stops_df.select("delivery_id", "stop_id", "parent_id"), ["delivery_id", "stop_id"])


def _departure_requests(requests: DataFrame) -> DataFrame:
    """Departure lookups with the earliest departure time that they want."""
    return requests.where(F.col("kind") == "departures").select(
        "request_id", "requested_at", F.col("parent_stop_id").alias("parent_id"), "operation_day",
        F.coalesce("only_starting", F.lit(False)).alias("only_starting"),
        (F.unix_seconds("requested_at") - DEPARTURE_LOOKBACK_S).alias("cutoff"))


def departure_board(requests: DataFrame, departures: DataFrame) -> DataFrame:
    """Departures at the requested station from one hour before the request on.

    The departures of each station and day are sorted once, into one array; every request takes its end.
    """
    order = ["departure_timestamp", "trip_id", "sequence", "delivery_id"]
    entry = F.struct(*order, "stop_id", "line_id", "direction", "headsign", "arrival_timestamp")
    boards = departures.where(F.col("departure_timestamp").isNotNull()).groupBy("parent_id", "operation_day").agg(
        F.array_sort(F.collect_list(entry)).alias("board"))
    wanted = F.filter("board", lambda d: (d.departure_timestamp >= F.col("cutoff")) & (~F.col("only_starting") | (d.sequence == 1)))
    j = _departure_requests(requests).join(boards, ["parent_id", "operation_day"])
    return j.select("request_id", "operation_day", F.posexplode(wanted).alias("place", "d")).select(
        "request_id", (F.col("place") + 1).alias("rank"), "d.stop_id", "d.trip_id", "d.line_id",
        "d.direction", "d.headsign", "operation_day", "d.sequence", "d.arrival_timestamp", "d.departure_timestamp")


def departure_lookup_volume(requests: DataFrame, departures: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Departure lookups per station and local hour, and how many found any departure.

    A lookup finds one if the station's last departure of the day is not
    before the earliest time it wants, so no board is built.
    """
    last = departures.groupBy("parent_id", "operation_day").agg(
        F.max("departure_timestamp").alias("_last"),
        F.max(F.when(F.col("sequence") == 1, F.col("departure_timestamp"))).alias("_last_start"))
    j = _departure_requests(requests).join(last, ["parent_id", "operation_day"], "left")
    found = F.when(F.col("only_starting"), F.col("_last_start")).otherwise(F.col("_last")) >= F.col("cutoff")
    return j.groupBy(F.col("parent_id").alias("parent_stop_id"), local_hour(F.col("requested_at"), tz).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(found).alias("answered"))


def _trip_requests(requests: DataFrame, tz: str) -> DataFrame:
    return requests.where(F.col("kind") == "trip").select(
        "request_id", "trip_id", local_yyyymmdd(F.col("requested_at"), tz).alias("operation_day"))


def trip_itinerary(requests: DataFrame, stop_times: DataFrame, trips: DataFrame, lines_df: DataFrame,
                   stops_df: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Stop times of each requested trip on the local date of the request.

    Only requests that match the trip of exactly one delivery are answered;
    `trip_lookup_rejects` lists the others.
    """
    day_trip = ["operation_day", "trip_id"]
    single = trips.groupBy(*day_trip).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("delivery_id", "line_id")).alias("_t")).where(F.col("n") == 1)
    m = _trip_requests(requests, tz).join(single.select(*day_trip, "_t.delivery_id", "_t.line_id"), day_trip)
    rows = (m.join(stop_times, ["delivery_id", *day_trip])
            .join(lines_df.select("delivery_id", "line_id", F.col("name").alias("line_name")),
                  ["delivery_id", "line_id"], "left")
            .join(stops_df.select("delivery_id", "stop_id", F.col("name").alias("stop_name"), "latitude", "longitude"),
                  ["delivery_id", "stop_id"], "left"))
    return rows.select(
        "request_id", "operation_day", "trip_id", "line_id", "line_name", "sequence", "stop_id",
        "stop_name", "latitude", "longitude", "arrival_timestamp", "departure_timestamp")


def trip_lookup_rejects(requests: DataFrame, trips: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Trip requests that not exactly one delivery can answer.

    `deliveries` counts those that run the trip on the requested day;
    `runs_otherwise` tells a trip that runs on other days from an unknown one.
    """
    per_day = trips.groupBy("trip_id", "operation_day").agg(F.count(F.lit(1)).alias("deliveries"))
    days = per_day.groupBy("trip_id").agg(F.count(F.lit(1)).alias("_days"))
    r = _trip_requests(requests, tz).join(per_day, ["trip_id", "operation_day"], "left").join(days, "trip_id", "left")
    other_days = F.coalesce("_days", F.lit(0)) - F.when(F.col("deliveries").isNotNull(), 1).otherwise(0)
    return r.select("request_id", "operation_day", "trip_id", F.coalesce("deliveries", F.lit(0)).alias("deliveries"),
                    (other_days > 0).alias("runs_otherwise")).where(F.col("deliveries") != 1)
