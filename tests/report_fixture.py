"""Made-up passenger-count reports for tests.

One trip (day 20250602, trip 1) with four scheduled stops 101-104 starting at
epoch 1748844000; scheduled arrival/departure offsets 0/0, 120/165, 345/345,
465/none.  Every case uses its own vehicle id, so many cases share one
uploads table and one run of the pipeline.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import types as T

DAY = 20250602
TRIP = 1
START = 1748844000
STOPS = [  # (stop_id, parent_id, name, latitude, arrival offset, departure offset)
    (101, 1, "Nord Hbf", 48.50, 0, 0),
    (102, 2, "Marktplatz", 48.51, 120, 165),
    (103, 3, "Mühle", 48.52, 345, 345),
    (104, 4, "Süd Bf", 48.53, 465, None),
]
UPLOAD_SCHEMA = T.StructType([
    T.StructField("upload_guid", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def count(begin: int, end: int, n_in: int, n_out: int, door: str = "1", area: str = "1",
          cls: str = "Adult") -> dict:
    """One counting sequence; times are offsets from the trip start."""
    return {"counting_area_id": area, "door_id": door, "object_class": cls, "in": n_in, "out": n_out,
            "count_begin_timestamp": START + begin, "count_end_timestamp": START + end}


def report(vehicle: str, device: str, events: dict[int, list[list[dict]]] | None = None,
           unmatched: list[tuple[int, list[dict]]] | None = None, doors: int = 1,
           lat_shift: dict[int, float] | None = None) -> dict:
    """A report listing all four stops.

    `events` maps stop sequence -> events, each a list of counts;
    `unmatched` lists (after_stop_sequence, counts).
    """
    events = events or {}
    lat_shift = lat_shift or {}
    stops = []
    for seq, (sid, parent, name, lat, arr, dep) in enumerate(STOPS, start=1):
        stops.append({
            "sequence": seq,
            "arrival_timestamp": START + arr,
            "departure_timestamp": 0 if dep is None else START + dep,
            "stop": {"stop_id": sid, "parent_id": parent, "name": name, "latitude": lat, "longitude": 9.0,
                     "international_id": None},
            "passenger_counting_events": [
                {"after_stop_sequence": -1, "latitude": lat + lat_shift.get(seq, 0.0), "longitude": 9.0,
                 "counting_sequences": cs} for cs in events.get(seq, [])],
        })
    return {
        "operation_day": DAY, "trip_id": TRIP, "vehicle_id": vehicle, "device_id": device,
        "vehicle_num_doors": doors, "direction": 1, "headsign": "Süd Bf",
        "line": {"line_id": 7, "name": "Nord - Süd", "international_id": None},
        "next_trip_id": 2, "international_id": None, "vca_version": "1.0",
        "counted_stop_times": stops,
        "unmatched_passenger_counting_events": [
            {"after_stop_sequence": k, "latitude": 48.515, "longitude": 9.0, "counting_sequences": cs}
            for k, cs in (unmatched or [])],
    }


def upload(guid: str, body: dict | str, minute: int = 0) -> tuple:
    text = body if isinstance(body, str) else json.dumps(body, indent=2, ensure_ascii=False)
    at = dt.datetime(2025, 6, 2, 20, minute, tzinfo=dt.timezone.utc)
    return guid, at, text


# Device A (door 1) and device B (door 2) of the reconciliation cases.
def device_a(vehicle: str, **kw) -> dict:
    ev = {1: [[count(-20, 0, 5, 0)]], 2: [[count(120, 160, 2, 1)]], 4: [[count(470, 490, 0, 6)]]}
    ev.update(kw.pop("events", {}))
    return report(vehicle, "A", ev, **kw)


def device_b(vehicle: str, s1=(-15, 5), door: str = "2", **kw) -> dict:
    ev = {1: [[count(s1[0], s1[1], 3, 0, door=door)]], 4: [[count(475, 495, 0, 3, door=door)]]}
    return report(vehicle, "B", ev, **kw)
