"""Passenger-count reports: validation, de-duplication and typed parsing.

A report is one pretty-printed JSON document per upload.  Validation parses
each body once into a VARIANT and checks JSON types exactly (a number where a
string belongs fails, missing differs from null), in every array element.
The typed form is parsed with an explicit schema that leaves out the long
`way_points` array, so it is never materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Trip key: the unit of reconciliation and export.
K = ["operation_day", "trip_id", "vehicle_id"]

COUNT_STRUCT = T.StructType([
    T.StructField("count_begin_timestamp", T.LongType()),
    T.StructField("count_end_timestamp", T.LongType()),
    T.StructField("counting_area_id", T.StringType()),
    T.StructField("door_id", T.StringType()),
    T.StructField("in", T.IntegerType()),
    T.StructField("object_class", T.StringType()),
    T.StructField("out", T.IntegerType()),
])
EVENT_STRUCT = T.StructType([
    T.StructField("after_stop_sequence", T.IntegerType()),
    T.StructField("counting_sequences", T.ArrayType(COUNT_STRUCT)),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])
STOP_STRUCT = T.StructType([
    T.StructField("international_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("name", T.StringType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("stop_id", T.LongType()),
])
STOP_TIME_STRUCT = T.StructType([
    T.StructField("passenger_counting_events", T.ArrayType(EVENT_STRUCT)),
    T.StructField("arrival_timestamp", T.LongType()),
    T.StructField("departure_timestamp", T.LongType()),
    T.StructField("sequence", T.IntegerType()),
    T.StructField("stop", STOP_STRUCT),
])
LINE_STRUCT = T.StructType([
    T.StructField("international_id", T.StringType()),
    T.StructField("line_id", T.LongType()),
    T.StructField("name", T.StringType()),
])
# The report as the jobs read it (`way_points` and `stop_times` left out).
REPORT_SCHEMA = T.StructType([
    T.StructField("counted_stop_times", T.ArrayType(STOP_TIME_STRUCT)),
    T.StructField("device_id", T.StringType()),
    T.StructField("unmatched_passenger_counting_events", T.ArrayType(EVENT_STRUCT)),
    T.StructField("vca_version", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("vehicle_num_doors", T.IntegerType()),
    T.StructField("direction", T.IntegerType()),
    T.StructField("headsign", T.StringType()),
    T.StructField("international_id", T.StringType()),
    T.StructField("line", LINE_STRUCT),
    T.StructField("next_trip_id", T.LongType()),
    T.StructField("operation_day", T.IntegerType()),
    T.StructField("trip_id", T.LongType()),
])


def _variant_leaves(dt: T.DataType) -> T.DataType:
    """The same shape with every leaf as VARIANT, so JSON types can be tested exactly."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _variant_leaves(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_variant_leaves(dt.elementType))
    return T.VariantType()


# Validation view of a report: containers typed, leaves as VARIANT.  A
# container of the wrong JSON type reads as null, like a missing one.
VALIDATION_SCHEMA = T.StructType(
    _variant_leaves(REPORT_SCHEMA).fields + [T.StructField("stop_times", T.VariantType())])


# -- JSON type tests on VARIANT leaves ----------------------------------------

def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_string(v: Column) -> Column:
    return F.coalesce(_kind(v) == "STRING", F.lit(False))


def _is_integer(v: Column) -> Column:
    """A whole number without a fraction part: `5.0` is none, since the typed form would read it as null."""
    return F.coalesce(_kind(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(False))


def _is_int(v: Column) -> Column:
    """A whole number that an INT column holds; a larger one would read as null, and its counts would be lost."""
    return _is_integer(v) & F.try_variant_get(v, "$", "int").isNotNull()


def _is_number(v: Column) -> Column:
    k = _kind(v)
    return F.coalesce(
        k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL"), F.lit(False))


def _present(v: Column) -> Column:
    """A container (array or object) that exists and has the right JSON type."""
    return v.isNotNull()


def _absent_or_null(v: Column) -> Column:
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def _optional_string(v: Column) -> Column:
    return _absent_or_null(v) | _is_string(v)


def _all(arr: Column, pred) -> Column:
    return F.coalesce(F.forall(arr, pred), F.lit(False))


def _field(name: str, test):
    """One-argument predicate: field `name` of an object passes `test`."""
    def check(x: Column) -> Column:
        return test(x[name])
    return check


def _nested(outer: str, name: str, test):
    """One-argument predicate on field `name` of the object in field `outer`."""
    def check(x: Column) -> Column:
        return test(x[outer][name])
    return check


def _each(pred):
    """Predicate over an array argument: it exists and every element passes."""
    def check(arr: Column) -> Column:
        return _all(arr, pred)
    return check


_COUNT_FIELDS = [
    ("count_begin_timestamp", _is_integer), ("count_end_timestamp", _is_integer),
    ("in", _is_int), ("out", _is_int),
    ("counting_area_id", _is_string), ("door_id", _is_string), ("object_class", _is_string),
]


def _event_array_checks():
    """Checks of an array of events, as functions of the array, with path suffixes."""
    out = [("", _present), ("[]", _each(_present))]
    for name, test in [("after_stop_sequence", _is_int), ("latitude", _is_number),
                       ("longitude", _is_number), ("counting_sequences", _present)]:
        out.append((f"[].{name}", _each(_field(name, test))))
    out.append(("[].counting_sequences[]", _each(_field("counting_sequences", _each(_present)))))
    for name, test in _COUNT_FIELDS:
        out.append((f"[].counting_sequences[].{name}",
                    _each(_field("counting_sequences", _each(_field(name, test))))))
    return out


def report_checks(v: Column) -> list[tuple[str, Column]]:
    """(path, passes) pairs in the order they are reported; `v` is the validation struct."""
    checks: list[tuple[str, Column]] = [("counted_stop_times", _present(v["counted_stop_times"]))]
    for name, test in [("device_id", _is_string), ("unmatched_passenger_counting_events", _present),
                       ("vca_version", _is_string), ("vehicle_id", _is_string),
                       ("vehicle_num_doors", _is_int), ("direction", _is_int),
                       ("next_trip_id", _is_integer), ("operation_day", _is_int),
                       ("trip_id", _is_integer), ("headsign", _is_string), ("line", _present)]:
        checks.append((name, test(v[name])))
    checks += [("line.line_id", _is_integer(v["line"]["line_id"])),
               ("line.name", _is_string(v["line"]["name"])),
               ("line.international_id", _optional_string(v["line"]["international_id"])),
               ("international_id", _optional_string(v["international_id"])),
               ("stop_times", _absent_or_null(v["stop_times"]))]
    st = v["counted_stop_times"]
    checks.append(("counted_stop_times[]", _all(st, _present)))
    for name, test in [("sequence", _is_int), ("arrival_timestamp", _is_integer),
                       ("departure_timestamp", _is_integer), ("stop", _present),
                       ("passenger_counting_events", _present)]:
        checks.append((f"counted_stop_times[].{name}", _all(st, _field(name, test))))
    for name, test in [("stop_id", _is_integer), ("parent_id", _is_integer), ("name", _is_string),
                       ("latitude", _is_number), ("longitude", _is_number),
                       ("international_id", _optional_string)]:
        checks.append((f"counted_stop_times[].stop.{name}", _all(st, _nested("stop", name, test))))
    # Events inside stop times: every stop time's array must pass every check.
    inner = _event_array_checks()
    for path, fn in inner:
        checks.append((f"counted_stop_times[].passenger_counting_events{path}",
                       _all(st, _field("passenger_counting_events", fn))))
    for path, fn in inner:
        checks.append((f"unmatched_passenger_counting_events{path}",
                       F.coalesce(fn(v["unmatched_passenger_counting_events"]), F.lit(False))))
    return checks


def _and(*cols: Column) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


def _count_ok(c: Column) -> Column:
    return _and(_present(c), *[test(c[name]) for name, test in _COUNT_FIELDS])


def _event_ok(e: Column) -> Column:
    return _and(_present(e), _is_int(e["after_stop_sequence"]), _is_number(e["latitude"]),
                _is_number(e["longitude"]), _all(e["counting_sequences"], _count_ok))


def _stop_time_ok(s: Column) -> Column:
    stop = s["stop"]
    return _and(_present(s), _is_int(s["sequence"]), _is_integer(s["arrival_timestamp"]),
                _is_integer(s["departure_timestamp"]), _present(stop),
                _is_integer(stop["stop_id"]), _is_integer(stop["parent_id"]), _is_string(stop["name"]),
                _is_number(stop["latitude"]), _is_number(stop["longitude"]),
                _optional_string(stop["international_id"]),
                _all(s["passenger_counting_events"], _event_ok))


def report_ok(v: Column) -> Column:
    """The whole schema check as one predicate (one pass per array level)."""
    return _and(
        v.isNotNull(),
        _is_string(v["device_id"]), _is_string(v["vca_version"]), _is_string(v["vehicle_id"]),
        _is_int(v["vehicle_num_doors"]), _is_int(v["direction"]), _is_integer(v["next_trip_id"]),
        _is_int(v["operation_day"]), _is_integer(v["trip_id"]), _is_string(v["headsign"]),
        _present(v["line"]), _is_integer(v["line"]["line_id"]), _is_string(v["line"]["name"]),
        _optional_string(v["line"]["international_id"]), _optional_string(v["international_id"]),
        _absent_or_null(v["stop_times"]),
        _all(v["counted_stop_times"], _stop_time_ok),
        _all(v["unmatched_passenger_counting_events"], _event_ok))


_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parsed_for_validation(uploads: DataFrame) -> DataFrame:
    """Adds `_v`: the report as VALIDATION_SCHEMA, or null unless the body is exactly one JSON object.

    The parser stops after the first value, so text behind it would pass
    unseen.  Inside an array such text either breaks the array or becomes a
    second element, unless it closes the array itself; that breaks the
    second reading, where the body is followed by another field.

    The first reading has a column of its own: named twice in one condition, it would be parsed twice.
    """
    body = F.col("body")
    listed = F.from_json(F.concat(F.lit('{"r":['), body, F.lit("]}")),
                         T.StructType([T.StructField("r", T.ArrayType(VALIDATION_SCHEMA))]), _STRICT)["r"]
    closed = F.from_json(F.concat(F.lit('{"r":'), body, F.lit(',"end":true}')), "end boolean", _STRICT)["end"]
    return uploads.withColumn("_listed", listed).withColumn(
        "_v", F.when((F.size("_listed") == 1) & closed, F.get("_listed", 0))).drop("_listed")


def validate_reports(uploads: DataFrame) -> DataFrame:
    """One row per upload: valid flag and the first failing path (null when valid).

    Keeps the input columns, adds `valid` and `reason`.  The body is parsed
    once; a body that is not one JSON object fails with reason `body`.  The
    per-path reason is only evaluated for uploads that fail.
    """
    v = F.col("_v")
    reason = (F.when(v.isNull(), F.lit("body")).when(report_ok(v), F.lit(None).cast("string"))
              .otherwise(F.coalesce(*[F.when(~c, F.lit(path)) for path, c in report_checks(v)], F.lit("schema"))))
    return (_parsed_for_validation(uploads)
            .withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .drop("_v"))


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """Latest valid upload per upload_guid: greatest received_at, then greatest body.

    The choice is a max over (received_at, body) per id, which Spark combines
    map-side, so at most one body per id and input partition is shuffled.
    Invalid uploads take part as null, which max passes over: a filter before
    the grouping would parse the body once per condition.
    """
    checked = _parsed_for_validation(uploads)
    row = F.when(F.coalesce(report_ok(F.col("_v")), F.lit(False)), F.struct("received_at", "body"))
    best = checked.select("upload_guid", row.alias("_row")).groupBy("upload_guid").agg(F.max("_row").alias("_b"))
    return best.where(F.col("_b").isNotNull()).select(
        "upload_guid", F.col("_b.received_at").alias("received_at"), F.col("_b.body").alias("body"))


def parse_reports(latest: DataFrame) -> DataFrame:
    """Typed reports of the latest uploads: upload_guid, received_at, r (REPORT_SCHEMA)."""
    r = F.from_json(F.col("body"), REPORT_SCHEMA, {"mode": "PERMISSIVE"})
    return latest.select("upload_guid", "received_at", r.alias("r")).select(
        "upload_guid", "received_at", "r",
        *[F.col(f"r.{c}").alias(c) for c in K], F.col("r.device_id").alias("device_id"))


def latest_upload_keys(uploads: DataFrame) -> DataFrame:
    """The latest-uploads listing with trip key fields read from the body."""
    return parse_reports(latest_uploads(uploads)).select(
        "upload_guid", "received_at", *K, "device_id")
