"""Reviews of the counts: balanced trips, agreement of devices, measured positions, gaps, kilometres and corrected messages."""

import datetime as dt
import os
import random

import pytest

from tests.report_fixture import DAY, UPLOAD_SCHEMA, count, device_a, device_b, report, upload
from transitcounts.operators import corrections, measurements
from transitcounts.plans import review_jobs

KEY = "operation_day int, trip_id long, vehicle_id string"
METRES_PER_DEGREE = 6_371_000 * 3.141592653589793 / 180


def _least_change(stops):
    """The smallest sum of changes, by trying every number of passengers on board after each stop."""
    most = sum(n for n, _ in stops) + sum(n for _, n in stops)
    costs = {0: 0}
    for boarding, alighting in stops:
        after = {}
        for on_board, cost in costs.items():
            for out in range(on_board + 1):
                for new in range(most + 1):
                    total = cost + abs(out - alighting) + abs(new - boarding)
                    load = on_board - out + new
                    after[load] = min(total, after.get(load, total))
        costs = after
    return costs[0]


def test_balanced_trips_change_as_little_as_possible(spark):
    rng = random.Random(5)
    trips = [[(5, 0), (0, 5)], [(3, 2)], [(0, 4), (4, 0)], [(0, 0), (0, 0)], [(-2, 1), (3, 3)]]
    trips += [[(rng.randint(0, 3), rng.randint(0, 3)) for _ in range(rng.randint(1, 4))] for _ in range(40)]
    rows = [(DAY, n, "V", 10 * i, i, *stop, False) for n, trip in enumerate(trips) for i, stop in enumerate(trip)]
    given = spark.createDataFrame(rows, f"{KEY}, sequence int, stop_id long, count_in long, count_out long, is_synthetic boolean")
    found = {}
    for r in corrections.balance_counts(given).orderBy("sequence").collect():
        found.setdefault(r.trip_id, []).append(r)
    for n, trip in enumerate(trips):
        trip, on_board = [(max(a, 0), max(b, 0)) for a, b in trip], 0
        for r in found[n]:
            assert 0 <= r.count_out <= on_board and r.count_in >= 0
            on_board += r.count_in - r.count_out
        assert on_board == 0 and len(found[n]) == len(trip)
        changed = sum(abs(r.count_in - a) + abs(r.count_out - b) for r, (a, b) in zip(found[n], trip))
        assert {r.change for r in found[n]} == {changed} == {_least_change(trip)}


def test_device_agreement_compares_each_pair_at_each_door(spark):
    rows = [  # (device, sequence, door, in, out); class and times do not matter
        ("A", 1, "1", 3, 0), ("A", 1, "1", 2, 1), ("B", 1, "1", 4, 1), ("C", 1, "1", 5, 1),
        ("A", 2, "1", 1, 0), ("B", 2, "1", 1, 2), ("A", 3, "2", 9, 9), ("A", 4, "0", 0, 0), ("B", 4, "0", 0, 0), ("A", None, "1", 7, 7), ("B", None, "1", 7, 7)]
    counts = spark.createDataFrame([(DAY, 1, "V", "1", *r) for r in rows],
                                   f"{KEY}, counting_area_id string, device_id string, sequence int, door_id string, count_in int, count_out int")
    assert sorted(map(tuple, measurements.device_agreement(counts).collect())) == [
        ("A", "B", 2, 6, 1, 5, 3, 1.5), ("A", "C", 1, 5, 1, 5, 1, 0.0), ("B", "C", 1, 4, 1, 5, 1, 1.0)]


def test_measured_positions_count_each_halt_once(spark):
    rows = [  # (vehicle, stop, latitude, door)
        ("V1", 101, 48.0, "1"), ("V1", 101, 48.0, "2"), ("V2", 101, 48.2, "1"), ("V3", 101, 0.0, "1"), ("V4", 101, 50.0, "0"), ("V1", 102, 49.0, "1")]
    counts = spark.createDataFrame([(DAY, 1, v, "A", 1, s, lat, 9.0, door) for v, s, lat, door in rows],
                                   f"{KEY}, device_id string, sequence int, stop_id long, latitude double, longitude double, door_id string")
    stops = spark.createDataFrame([("D1", 101, 48.0, 9.0), ("D2", 101, 0.0, 9.0), ("D1", 103, 48.0, 9.0)],
                                  "delivery_id string, stop_id long, latitude double, longitude double")
    first, second = sorted(measurements.measured_stop_positions(counts, stops).collect())
    assert first[:5] == ("D1", 101, 2, 48.1, 9.0) and first.distance_m == pytest.approx(0.1 * METRES_PER_DEGREE)
    assert second == ("D2", 101, 2, 48.1, 9.0, None)


@pytest.fixture(scope="module")
def scheduled(spark):
    """Made-up trips: 1 is counted by two vehicles, 2 on one of its days, 3 to 5 never."""
    rows = [("D", 1, 1, 7, 1), ("D", 1, 2, 7, 1), ("D", 2, 2, 7, 1), ("D", 1, 3, 7, 1), ("D", 2, 3, 7, 1), ("D", 1, 4, 7, None), ("D", 2, 5, 8, 1)]
    return spark.createDataFrame(rows, "delivery_id string, operation_day int, trip_id long, line_id long, direction int")


@pytest.fixture(scope="module")
def counted(spark):
    rows = [(1, 1, "V1", 1, 4, 0), (1, 1, "V1", 2, 2, 5), (1, 1, "V1", 3, 0, 1), (1, 1, "V2", 1, 1, 2), (1, 1, "V2", 2, 3, 0), (1, 2, "V1", 1, 8, 0), (2, 1, "V1", 1, 90, 0)]
    return spark.createDataFrame(rows, f"{KEY}, sequence int, count_in long, count_out long")


def test_gaps_expect_the_mean_of_their_route(scheduled, counted):
    # Trips of line 7 carried 6, 4 and 8 passengers; day 2 does not run trip 1.
    assert sorted(map(tuple, measurements.counting_gaps(scheduled, counted).collect())) == [
        ("D", 3, 7, 1, 2, 1, 2, 6.0), ("D", 4, 7, None, 1, 1, 1, None), ("D", 5, 8, 1, 1, 2, 2, None)]


def test_passenger_kilometres(spark, scheduled, counted):
    # V1 carries 4 over one degree and then 1 to a stop without a position; V2 has -1 on board, which counts as nobody.
    places = {1: 48.0, 2: 49.0, 3: 0.0}
    nominal = counted.select("operation_day", "trip_id", "vehicle_id", "sequence").join(
        spark.createDataFrame([(n, lat, 9.0) for n, lat in places.items()], "sequence int, latitude double, longitude double"), "sequence")
    rows = {(r.operation_day, r.line_id): r for r in measurements.passenger_kilometres(scheduled, counted, nominal).collect()}
    degree = METRES_PER_DEGREE / 1000
    line = rows[1, 7]
    assert (line.passenger_km, line.vehicle_km, line.unmeasured_legs) == (pytest.approx(4 * degree), pytest.approx(2 * degree), 1)
    assert line.projected_km == pytest.approx(4 * degree * 4 / 2)
    assert rows[2, 8][3:] == (0.0, 0.0, 0, None)


def test_late_reports_replace_sent_messages(spark, tmp_path):
    def at(day, guid, body):
        return guid, dt.datetime(2025, 6, day, 12, tzinfo=dt.timezone.utc), upload(guid, body)[2]

    # Made-up reports: a second device of V1 reports late, V2 stays as sent, and V3's late device contradicts the first.
    rows = [at(2, "a", device_a("V1", doors=2)), at(4, "b", device_b("V1", doors=2)), at(2, "c", device_a("V2")),
            at(2, "d", device_a("V3")), at(4, "e", report("V3", "B", {1: [[count(-20, 0, 7, 0)]]}))]
    spark.createDataFrame(rows, UPLOAD_SCHEMA).write.parquet(f"{tmp_path}/count_uploads.parquet")
    review_jobs.inc.run_incremental_export(spark, f"{tmp_path}/count_uploads.parquet", f"{tmp_path}/export")
    found = review_jobs.correct_export(spark, f"{tmp_path}/export", f"{tmp_path}/ok", f"{tmp_path}/dubious")
    assert sorted(map(tuple, found.select("vehicle_id", "sequence", "sent_in", "sent_out", "right_in", "right_out").collect())) == [
        ("V1", 1, 3, 0, 8, 0), ("V1", 2, 0, 0, 2, 1), ("V1", 3, 0, 0, 0, 0), ("V1", 4, 0, 3, 0, 9),
        ("V3", 1, 7, 0, None, None), ("V3", 2, 0, 0, None, None), ("V3", 3, 0, 0, None, None), ("V3", 4, 0, 0, None, None)]
    assert {r[0] for r in found.select("batch_time").collect()} == {dt.datetime(2025, 6, 5, 1)}
    written = [name for folder in ("ok", "dubious") for name in os.listdir(tmp_path / folder) if name.endswith(".xml")]
    assert written == ["2025-06-05-03-00-00_O20250602_T1_V1.xml"]
