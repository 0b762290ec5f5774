"""Station-name normalisation, similarity and the bulk station search."""

import difflib
from collections import Counter
from random import Random

from pyspark.sql import Row
from pyspark.sql import functions as F

from transitcounts.functions.text import normalize_name, numbered_characters, similar_names, similarity
from transitcounts.operators import lookup


def test_normalisation_and_similarity(spark):
    df = spark.createDataFrame([("Nord Hbf", "nord hauptbahnhof"), ("Marktplatz", "markt"), ("ab", "ac"),
                                ("  Süd-Bf. ", "sued bf"), ("", "")], "station string, query string")
    rows = df.select(normalize_name(F.col("station")).alias("s"), normalize_name(F.col("query")).alias("q")) \
        .select("s", "q", similarity(F.col("s"), F.col("q")).alias("score")).collect()
    got = [(r.s, r.q, r.score) for r in rows]
    assert got[0] == ("nord hauptbahnhof", "nord hauptbahnhof", 1.0)
    assert got[1][2] == 2 / 3
    assert got[2][2] == 0.5
    assert got[3][0] == "südbahnhof"
    assert got[4][2] == 1.0
    for s, q, score in got:
        assert score == difflib.SequenceMatcher(None, s, q, autojunk=False).ratio()


def test_station_search_ranks_and_threshold(spark):
    stations = spark.createDataFrame([
        Row(only_starting=False, parent_id=1, name="Nord Hbf", latitude=48.5, longitude=9.0),
        Row(only_starting=False, parent_id=2, name="Marktplatz", latitude=48.51, longitude=9.005),
        Row(only_starting=False, parent_id=3, name="ab", latitude=48.52, longitude=9.0),
    ]).withColumn("norm", normalize_name(F.col("name"))).withColumn("norm_len", F.length("norm"))
    # Made-up lookup requests; request 4 repeats the text of request 1.
    requests = spark.createDataFrame([
        (1, "stops", "Nord Hauptbahnhof", None), (2, "stops", "markt", False), (3, "stops", "ac", None),
        (4, "stops", "nord hbf", None), (5, "stops", None, None), (6, "departures", None, None)],
        "request_id long, kind string, name_query string, only_starting boolean")
    got = sorted((r.request_id, r.rank, r.parent_id, round(r.score, 6))
                 for r in lookup.station_search(requests, stations).collect())
    assert got == [(1, 1, 1, 1.0), (2, 1, 2, round(2 / 3, 6)), (4, 1, 1, 1.0)]


def test_departure_volume_counts_answered_lookups(spark):
    departures = spark.createDataFrame(
        [(1, 20250602, 1, 5000), (1, 20250602, 2, 9000), (1, 20250602, 3, None)],
        "parent_id long, operation_day int, sequence int, departure_timestamp long")
    # Made-up lookups at 02:46:40 UTC (10,000 s), which reach back one hour to 6,400 s; the last is for an unknown station.
    at = F.timestamp_seconds(F.lit(10_000))
    requests = spark.createDataFrame(
        [(1, 1, False), (2, 1, None), (3, 1, True), (4, 9, False)],
        "request_id long, parent_stop_id long, only_starting boolean").select(
        "*", F.lit("departures").alias("kind"), F.lit(20250602).alias("operation_day"), at.alias("requested_at"))
    got = sorted(tuple(r) for r in lookup.departure_lookup_volume(requests, departures).collect())
    assert got == [(1, 3, 3, 2), (9, 3, 1, 0)]


def test_shared_characters_never_exclude_a_match(spark):
    names = ["", "a", "aab", "abab", "bahnhof", "hauptbahnhof", "fohnhab", "nord süd", "dorn düs"]
    pairs = spark.createDataFrame([(a, b) for a in names for b in names], "a string, b string")
    shared = F.size(F.array_intersect(numbered_characters(F.col("a")), numbered_characters(F.col("b"))))
    for a, b, n in pairs.select("a", "b", shared).collect():
        assert n == (Counter(a) & Counter(b)).total()
        assert 2 * n >= difflib.SequenceMatcher(None, a, b, autojunk=False).ratio() * len(a + b) - 1e-9


def test_departure_board_takes_the_end_of_the_day(spark):
    day = 20250602
    departures = spark.createDataFrame(
        [("D1", 1, day, 11, 7, 1, 5000, "early"), ("D1", 1, day, 11, 8, 1, 9000, "a"), ("D1", 1, day, 12, 9, 3, 7000, "b"),
         ("D1", 1, day, 12, 6, 2, 9000, "c"), ("D1", 1, day, 12, 5, 9, None, "last stop"), ("D1", 2, day, 21, 8, 2, 9500, "elsewhere")],
        "delivery_id string, parent_id long, operation_day int, stop_id long, trip_id long, sequence int, departure_timestamp long, headsign string",
    ).withColumns({"line_id": F.lit(3), "direction": F.lit(1), "arrival_timestamp": F.col("departure_timestamp") - 30})
    # Made-up lookups at 10,000 s, which reach back to 6,400 s.
    requests = spark.createDataFrame([(1, 1, None), (2, 1, True), (3, 9, False)], "request_id long, parent_stop_id long, only_starting boolean").select(
        "*", F.lit("departures").alias("kind"), F.lit(day).alias("operation_day"), F.timestamp_seconds(F.lit(10_000)).alias("requested_at"))
    found = lookup.departure_board(requests, departures).select("request_id", "rank", "headsign").collect()
    assert sorted(map(tuple, found)) == [(1, 1, "b"), (1, 2, "c"), (1, 3, "a"), (2, 1, "a")]


def test_similar_names_are_the_best_of_all_pairs():
    random = Random(3)
    names = sorted({"".join(random.choices("abcde ", k=random.randrange(9))) for _ in range(400)})
    queries = names[1::20] + ["", "zzz", "abcde " * 11]
    found = {}
    for query, name, score in similar_names(queries, names, 0.5, 5):
        found.setdefault(query, []).append((-score, name))
    for query in queries:
        scores = sorted((-difflib.SequenceMatcher(None, name, query, autojunk=False).ratio(), name) for name in names)
        assert sorted(found.get(query, []))[:5] == [s for s in scores if s[0] < -0.5][:5]


def test_names_with_the_same_letters_in_another_order_are_not_compared(monkeypatch):
    compared = []
    ratio = difflib.SequenceMatcher.ratio
    monkeypatch.setattr(difflib.SequenceMatcher, "ratio", lambda self: compared.append(self.a) or ratio(self))
    reversed_names = [f"{i:02}{'zyxwvutsrqponmlk'}" for i in range(50)]
    found = list(similar_names(["klmnopqrstuvwxyz", "klmnopqrstuvwxyz" * 5], [*reversed_names, "klmnopqrstuvwxy"], 0.5, 30))
    assert [name for _, name, _ in found] == ["klmnopqrstuvwxy"]
    assert compared == ["klmnopqrstuvwxy"]


def test_station_search_spreads_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(lookup, "TEXTS_PER_BLOCK", 10)
    texts = spark.range(100).selectExpr("false AS only_starting", "concat('platz ', id) AS q")
    scores = lookup._name_scores(texts, texts.withColumnRenamed("q", "norm"))
    assert scores.where("q = norm AND score = 1").count() == 100
    assert scores.select(F.spark_partition_id()).distinct().count() > 5
