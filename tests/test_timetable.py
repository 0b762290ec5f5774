import pytest
from pyspark.sql import functions as F

from tests.x10_fixture import LINES_SCHEMA, lines_rows, timetable_files, x10_file
from transitcounts.operators import timetable as tt
from transitcounts.sources import x10


def _recs(spark, **kw):
    lines = spark.createDataFrame(lines_rows("D1", timetable_files(**kw)), LINES_SCHEMA)
    return lines, x10.records(lines)


def _times(df, day, trip):
    rows = df.where((F.col("operation_day") == day) & (F.col("trip_id") == trip)).orderBy("sequence").collect()
    start = rows[0].arrival_timestamp
    return start, [(r.arrival_timestamp - start,
                    None if r.departure_timestamp is None else r.departure_timestamp - start) for r in rows]


def test_stop_times_follow_dwell_and_run_rules(spark):
    lines, recs = _recs(spark)
    st = tt.stop_times(recs, x10.complete_deliveries(lines)).cache()
    assert _times(st, 20250602, 1) == (1748844000, [(0, 0), (120, 165), (345, 345), (465, None)])
    assert _times(st, 20250602, 2) == (1748905200, [(0, 0), (120, 150), (330, 330), (450, None)])
    assert _times(st, 20250330, 3) == (1743298200, [(0, 0), (120, 150), (330, 330), (450, None)])
    assert _times(st, 20251026, 3) == (1761442200, [(0, 0), (120, 150), (330, 330), (450, None)])


def test_missing_run_time_stops_the_clock(spark):
    lines, recs = _recs(spark, with_run_102_103=False)
    st = tt.stop_times(recs, x10.complete_deliveries(lines))
    assert _times(st, 20250602, 1)[1] == [(0, 0), (120, 165), (120, 120), (240, None)]


def test_stops_coordinates_and_depot(spark):
    _, recs = _recs(spark)
    rows = {r.stop_id: r for r in tt.stops(recs).collect()}
    assert sorted(rows) == [101, 102, 103, 104, 105]
    for sid, lat in [(101, 48.50), (102, 48.51), (103, 48.52), (104, 48.53)]:
        assert rows[sid].latitude == pytest.approx(lat, abs=1e-9)
        assert rows[sid].longitude == pytest.approx(9.0, abs=1e-9)
    assert rows[103].name == "Mühle"


def test_packed_coordinates(spark):
    from transitcounts.functions.geo import packed_to_degrees
    df = spark.createDataFrame([("-90036000",), ("360000",), (None,)], "t string")
    got = [r[0] for r in df.select(packed_to_degrees(F.col("t"))).collect()]
    assert got[0] == pytest.approx(-9.01, abs=1e-9)
    assert got[1:] == [0.0, 0.0]


def test_trips_headsign_line_and_links(spark):
    lines, recs = _recs(spark)
    complete = x10.complete_deliveries(lines)
    trips = {(r.operation_day, r.trip_id): r for r in tt.trips_table(recs, complete).collect()}
    assert set(trips) == {(20250602, 1), (20250602, 2), (20250330, 3), (20251026, 3)}
    assert trips[(20250602, 1)].headsign == "Süd Bf"
    assert trips[(20250602, 1)].next_trip_id is None
    linked = {(r.operation_day, r.trip_id): r.next_trip_id
              for r in tt.trips_table(recs, complete, dialect="vvs").collect()}
    assert linked[(20250602, 1)] == 2
    assert {r.name for r in tt.lines(recs).collect()} == {"Nord - Süd"}
    assert {r.name for r in tt.lines(recs, dialect="vvs").collect()} == {"7"}


def test_centroids_and_starting_stops(spark):
    lines, recs = _recs(spark)
    cent = {(r.parent_id, r.name): r for r in tt.station_centroids(tt.stops(recs)).collect()}
    assert cent[(2, "Marktplatz")].latitude == pytest.approx(48.51)
    assert cent[(2, "Marktplatz")].longitude == pytest.approx(9.005)
    assert [r.stop_id for r in tt.starting_stops(recs, x10.complete_deliveries(lines)).collect()] == [101]


def test_through_run_chains(spark):
    _, recs = _recs(spark)
    rows = sorted((r.chain_id, r.trip_id, r.position) for r in tt.through_run_chains(recs).collect())
    assert rows == [(1, 1, 1), (1, 2, 2), (3, 3, 1)]


def _linked_trips(spark, trips, links):
    files = {
        "rec_frt.x10": x10_file("REC_FRT", ["FRT_FID", "TAGESART_NR", "LI_NR", "STR_LI_VAR", "FGR_NR", "FRT_START"],
                                ["num[10.0]"] * 3 + ["char[6]"] + ["num[10.0]"] * 2,
                                [(t, 1, 7, "1", 1, 0) for t in trips]),
        "rec_frt_durchbindung.x10": x10_file("REC_FRT_DURCHBINDUNG", ["FRT_FID1", "FRT_FID2"], ["num[10.0]"] * 2, links),
    }
    return x10.records(spark.createDataFrame(lines_rows("D1", files), LINES_SCHEMA))


def test_long_run_chains_are_whole(spark):
    n = 10_500
    chains = tt.through_run_chains(_linked_trips(spark, range(1, n + 1), [(t, t + 1) for t in range(1, n)]))
    assert chains.where("chain_id = 1 AND position = trip_id").count() == n == chains.count()


def test_run_chains_that_meet_or_end_in_a_cycle(spark):
    # 1 and 2 both lead to 3, which circles over 4 and 5; 6 leads to a trip that does not exist; 7 and 8 only circle.
    links = [(1, 3), (2, 3), (3, 4), (4, 5), (5, 3), (6, 99), (7, 8), (8, 7)]
    rows = tt.through_run_chains(_linked_trips(spark, range(1, 9), links)).collect()
    assert sorted((r.chain_id, r.trip_id, r.position) for r in rows) == [
        (1, 1, 1), (1, 3, 2), (1, 4, 3), (1, 5, 4), (2, 2, 1), (2, 3, 2), (2, 4, 3), (2, 5, 4), (6, 6, 1)]
