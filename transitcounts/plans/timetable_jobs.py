"""Timetable queries and the timetable build job, each a function of (spark, data_dir).

`data_dir` holds the `x10_lines` table (one row per delivered text line).
"""

from __future__ import annotations

import time

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitcounts.operators import edits
from transitcounts.operators import timetable as tt
from transitcounts.session import materialize, remove_at_end, scratch_dir, table
from transitcounts.sinks import gtfs, x10_writer
from transitcounts.sources import x10


class Timetable:
    """Parsed deliveries of one line table, with the derived timetable frames.

    With `parse_once`, the split lines are stored by kind of file, so that a
    result built from many X10 tables splits each line once and every table
    reads its own files only.
    """

    def __init__(self, lines: DataFrame, dialect: str = tt.DEFAULT_DIALECT, parse_once: bool = False):
        self.lines = lines
        self.dialect = dialect
        split = x10.split_lines(lines)
        self.recs = x10.with_heads(materialize(split, ["kind"]) if parse_once else split)
        required = x10.REQUIRED_FILES + ([x10.THROUGH_LINK_FILE] if dialect == tt.THROUGH_LINK_DIALECT else [])
        self.required = required
        self.complete = x10.complete_deliveries(lines, required)

    def stops(self, complete_only: bool = False) -> DataFrame:
        s = tt.stops(self.recs)
        return s.join(self.complete, "delivery_id", "left_semi") if complete_only else s

    def lines_table(self) -> DataFrame:
        return tt.lines(self.recs, self.dialect)

    def dated(self):
        return tt.dated_trips(self.recs, self.complete, self.dialect)

    def trips(self) -> DataFrame:
        return self.dated()[0].drop("trip_line", "start_ts")

    def stop_times(self, carry: Sequence[str] = ()) -> DataFrame:
        trips, _ = self.dated()
        return tt.stop_times(self.recs, self.complete, trips=trips, carry=carry)

    def starting_stops(self) -> DataFrame:
        return tt.starting_stops(self.recs, self.complete)


def _tt(spark: SparkSession, data_dir: str, parse_once: bool = False) -> Timetable:
    return Timetable(table(spark, data_dir, "x10_lines"), parse_once=parse_once)


# Reference SQL (DuckDB, tables as views): required files each delivery lacks.
DELIVERY_CHECK_SQL = """
WITH d AS (SELECT DISTINCT delivery_id FROM x10_lines),
req AS (SELECT unnest(['rec_ort.x10', 'rec_lid.x10', 'lid_verlauf.x10', 'firmenkalender.x10',
                       'sel_fzt_feld.x10', 'ort_hztf.x10', 'rec_frt_hzt.x10', 'rec_frt.x10']) AS missing_file),
present AS (SELECT DISTINCT delivery_id, lower(file_name) AS f FROM x10_lines)
SELECT d.delivery_id, req.missing_file
FROM d CROSS JOIN req
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.delivery_id = d.delivery_id AND p.f = req.missing_file)
"""

# Reference SQL: files whose declared end count is missing or differs from their record lines.
X10_COUNT_AUDIT_SQL = """
WITH s AS (
    SELECT delivery_id, file_name, line_no, line, trim(split_part(line, ';', 1)) AS tag FROM x10_lines),
r AS (SELECT delivery_id, file_name, count(*) FILTER (WHERE tag = 'rec') AS records FROM s GROUP BY ALL),
e AS (SELECT delivery_id, file_name, TRY_CAST(trim(split_part(line, ';', 2)) AS BIGINT) AS declared,
             row_number() OVER (PARTITION BY delivery_id, file_name ORDER BY line_no) AS rn
      FROM s WHERE tag = 'end')
SELECT r.delivery_id, r.file_name, r.records, e.declared
FROM r LEFT JOIN e ON r.delivery_id = e.delivery_id AND r.file_name = e.file_name AND e.rn = 1
WHERE e.declared IS NULL OR e.declared <> r.records
"""

# Reference SQL: day type of each calendar day of each delivery, first row in line order winning.
DAY_TYPES_SQL = """
WITH s AS (
    SELECT delivery_id, file_name, line_no, list_transform(string_split(line, ';'), lambda x: trim(x)) AS parts
    FROM x10_lines WHERE lower(file_name) = 'firmenkalender.x10'),
h AS (SELECT delivery_id, file_name, arg_min(parts, line_no) AS atr FROM s WHERE parts[1] = 'atr' GROUP BY ALL),
v AS (
    SELECT s.delivery_id, s.line_no,
           TRY_CAST(s.parts[list_position(h.atr, 'BETRIEBSTAG')] AS INTEGER) AS operation_day,
           TRY_CAST(s.parts[list_position(h.atr, 'TAGESART_NR')] AS INTEGER) AS day_type
    FROM s JOIN h ON s.delivery_id = h.delivery_id AND s.file_name = h.file_name
    WHERE s.parts[1] = 'rec')
SELECT delivery_id, operation_day, arg_min(day_type, line_no) AS day_type
FROM v WHERE operation_day IS NOT NULL GROUP BY ALL
"""


def _x10_cells_sql(where: str = "") -> str:
    """CTE text: `cells` holds every X10 line (optionally filtered) as its tag and field values.

    Fields split at ';' outside double quotes, are trimmed, lose one pair of
    outer quotes ("" inside stands for one quote), and the token NULL is null.
    """
    return f"""
WITH raw AS (
    SELECT delivery_id, file_name, line_no,
           regexp_extract_all(';' || line, ';\\s*("(?:[^"]|"")*"|[^;]*)', 1) AS f
    FROM x10_lines {where}),
cells AS (
    SELECT delivery_id, file_name, line_no, trim(f[1]) AS tag,
           list_transform(f[2:], lambda x: CASE
               WHEN trim(x) = 'NULL' THEN NULL
               WHEN length(trim(x)) >= 2 AND starts_with(trim(x), '"') AND ends_with(trim(x), '"')
                   THEN replace(trim(x)[2:-2], '""', '"')
               ELSE trim(x) END) AS v
    FROM raw)"""


def _x10_records_sql(file_name: str) -> str:
    """CTE text: `r` holds the record lines of one X10 file kind with their file's column names."""
    return _x10_cells_sql(f"WHERE lower(file_name) = '{file_name}'") + """,
h AS (SELECT delivery_id, file_name, first(v ORDER BY line_no) AS atr FROM cells WHERE tag = 'atr' GROUP BY ALL),
r AS (SELECT c.delivery_id, c.line_no, c.v, h.atr
      FROM cells c JOIN h ON c.delivery_id = h.delivery_id AND c.file_name = h.file_name
      WHERE c.tag = 'rec')
"""


def _int_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN CAST({expr} AS BIGINT) END"


def _col_sql(name: str) -> str:
    return f"v[list_position(atr, '{name}')]"


# Reference SQL: one line per (delivery, LI_NR), first row winning, default dialect.
LINES_SQL = _x10_records_sql("rec_lid.x10") + f"""
, t AS (
    SELECT delivery_id, line_no, {_int_sql(_col_sql("LI_NR"))} AS line_id, {_col_sql("LIDNAME")} AS name,
           CASE WHEN list_position(atr, 'LinienID') > 0 THEN {_col_sql("LinienID")} END AS international_id
    FROM r)
SELECT delivery_id, line_id, first(name ORDER BY line_no) AS name,
       first(international_id ORDER BY line_no) AS international_id
FROM t WHERE line_id IS NOT NULL GROUP BY delivery_id, line_id
"""

# Reference SQL: direction of each line variant, first row winning.
VARIANT_DIRECTIONS_SQL = _x10_records_sql("rec_lid.x10") + f"""
, t AS (
    SELECT delivery_id, line_no, {_int_sql(_col_sql("LI_NR"))} AS line_id, {_col_sql("STR_LI_VAR")} AS variant,
           CAST({_int_sql(_col_sql("LI_RI_NR"))} AS INTEGER) AS direction
    FROM r)
SELECT delivery_id, line_id, variant, first(direction ORDER BY line_no) AS direction
FROM t WHERE line_id IS NOT NULL AND variant IS NOT NULL GROUP BY delivery_id, line_id, variant
"""

# Reference SQL: successor trip of each linked trip, last row winning.
THROUGH_LINKS_SQL = _x10_records_sql("rec_frt_durchbindung.x10") + f"""
, t AS (
    SELECT delivery_id, line_no, {_int_sql(_col_sql("FRT_FID1"))} AS trip_id,
           {_int_sql(_col_sql("FRT_FID2"))} AS next_trip_id
    FROM r)
SELECT delivery_id, trip_id, last(next_trip_id ORDER BY line_no) AS next_trip_id
FROM t WHERE trip_id IS NOT NULL GROUP BY delivery_id, trip_id
"""

# Reference SQL: run time per timing group and stop pair (both stop points), last row winning.
RUN_TIMES_SQL = _x10_records_sql("sel_fzt_feld.x10") + f"""
, t AS (
    SELECT delivery_id, line_no, {_int_sql(_col_sql("FGR_NR"))} AS timing_group,
           {_int_sql(_col_sql("ORT_NR"))} AS from_stop_id, {_int_sql(_col_sql("SEL_ZIEL"))} AS to_stop_id,
           {_int_sql(_col_sql("SEL_FZT"))} AS seconds,
           {_int_sql(_col_sql("ONR_TYP_NR"))} AS from_type, {_int_sql(_col_sql("SEL_ZIEL_TYP"))} AS to_type
    FROM r)
SELECT delivery_id, timing_group, from_stop_id, to_stop_id, last(seconds ORDER BY line_no) AS seconds
FROM t WHERE from_type = 1 AND to_type = 1
GROUP BY delivery_id, timing_group, from_stop_id, to_stop_id
"""


def _coordinate_sql(expr: str) -> str:
    """Packed DDDMMSSsss text -> decimal degrees; under 7 characters or null is 0.0."""
    digits = f"lpad(ltrim({expr}, '+-'), 10, '0')"
    value = (f"(CAST(substr({digits}, 1, 3) AS DOUBLE) + CAST(substr({digits}, 4, 2) AS DOUBLE) / 60"
             f" + CAST(substr({digits}, 6, 5) AS DOUBLE) / 1000 / 3600)")
    return (f"CASE WHEN {expr} IS NULL OR length({expr}) < 7 THEN 0.0 "
            f"WHEN starts_with({expr}, '-') THEN -{value} ELSE {value} END")


# Reference SQL: stop points (type 1) of each delivery, last row per id winning, coordinates decoded.
STOPS_SQL = _x10_records_sql("rec_ort.x10") + f"""
, t AS (
    SELECT delivery_id, line_no, {_int_sql(_col_sql("ORT_NR"))} AS stop_id,
           {_int_sql(_col_sql("ONR_TYP_NR"))} AS stop_type,
           {_int_sql(_col_sql("ORT_REF_ORT"))} AS parent_id, {_col_sql("ORT_REF_ORT_NAME")} AS name,
           {_coordinate_sql(_col_sql("ORT_POS_BREITE"))} AS latitude,
           {_coordinate_sql(_col_sql("ORT_POS_LAENGE"))} AS longitude,
           CASE WHEN list_position(atr, 'HST_NR_INTERNATIONAL') > 0 THEN {_col_sql("HST_NR_INTERNATIONAL")}
                WHEN list_position(atr, 'ORT_GLOBAL_ID') > 0 THEN {_col_sql("ORT_GLOBAL_ID")} END AS international_id
    FROM r)
SELECT delivery_id, stop_id, last(parent_id ORDER BY line_no) AS parent_id, last(name ORDER BY line_no) AS name,
       last(latitude ORDER BY line_no) AS latitude, last(longitude ORDER BY line_no) AS longitude,
       last(international_id ORDER BY line_no) AS international_id
FROM t WHERE stop_type = 1 AND stop_id IS NOT NULL GROUP BY delivery_id, stop_id
"""

# Reference SQL: mean position of each station (parent id and name) over stops of complete deliveries.
STATION_CENTROIDS_SQL = """
WITH complete AS (
    SELECT delivery_id FROM x10_lines
    WHERE lower(file_name) IN ('rec_ort.x10', 'rec_lid.x10', 'lid_verlauf.x10', 'firmenkalender.x10',
                               'sel_fzt_feld.x10', 'ort_hztf.x10', 'rec_frt_hzt.x10', 'rec_frt.x10')
    GROUP BY delivery_id HAVING count(DISTINCT lower(file_name)) = 8),
s AS (""" + STOPS_SQL.replace("\n", "\n    ") + """)
SELECT parent_id, name, avg(latitude) AS latitude, avg(longitude) AS longitude, count(*) AS stop_count
FROM s WHERE delivery_id IN (SELECT delivery_id FROM complete)
GROUP BY parent_id, name
"""


def _dwell_sql(file_name: str, kind: str, owner: str, seconds: str) -> str:
    return _x10_records_sql(file_name) + f"""
, t AS (
    SELECT delivery_id, line_no, {_int_sql(_col_sql(owner))} AS owner, {_int_sql(_col_sql("ORT_NR"))} AS stop_id,
           {_int_sql(_col_sql(seconds))} AS seconds, {_int_sql(_col_sql("ONR_TYP_NR"))} AS stop_type
    FROM r)
SELECT delivery_id, '{kind}' AS kind, owner, stop_id, last(seconds ORDER BY line_no) AS seconds
FROM t WHERE stop_type = 1 GROUP BY delivery_id, owner, stop_id
"""


# Reference SQL: dwell seconds per timing group and stop, and per trip and stop, last row winning.
DWELL_TIMES_SQL = (
    "SELECT * FROM (" + _dwell_sql("ort_hztf.x10", "group", "FGR_NR", "HP_HZT") + ") "
    "UNION ALL SELECT * FROM (" + _dwell_sql("rec_frt_hzt.x10", "trip", "FRT_FID", "FRT_HZT_ZEIT") + ")")

# Reference SQL: stop points of each line variant numbered in line order, each with the next one.
ROUTE_PATTERNS_SQL = _x10_records_sql("lid_verlauf.x10") + f"""
, t AS (
    SELECT delivery_id, line_no, {_int_sql(_col_sql("LI_NR"))} AS line_id, {_col_sql("STR_LI_VAR")} AS variant,
           {_int_sql(_col_sql("ORT_NR"))} AS stop_id, {_int_sql(_col_sql("ONR_TYP_NR"))} AS stop_type
    FROM r),
n AS (
    SELECT delivery_id, line_id, variant, stop_id,
           CAST(row_number() OVER (PARTITION BY delivery_id, line_id, variant ORDER BY line_no) AS INTEGER)
               AS sequence,
           lead(stop_id) OVER (PARTITION BY delivery_id, line_id, variant ORDER BY line_no) AS next_stop_id
    FROM t WHERE stop_type = 1)
SELECT delivery_id, line_id, variant, sequence, stop_id, next_stop_id FROM n
"""


# Reference SQL: trips that run on each calendar day of their delivery, by day type.
SERVICE_TRIPS_SQL = """
WITH days AS (""" + DAY_TYPES_SQL.replace("\n", "\n    ") + """),
trips AS (""" + (_x10_records_sql("rec_frt.x10") + f"""
, t AS (
    SELECT delivery_id, line_no, {_int_sql(_col_sql("FRT_FID"))} AS trip_id,
           {_int_sql(_col_sql("TAGESART_NR"))} AS day_type, {_int_sql(_col_sql("LI_NR"))} AS line_id,
           {_col_sql("STR_LI_VAR")} AS variant, {_int_sql(_col_sql("FGR_NR"))} AS timing_group,
           {_int_sql(_col_sql("FRT_START"))} AS start_seconds
    FROM r)
SELECT delivery_id, trip_id, last(day_type ORDER BY line_no) AS day_type, last(line_id ORDER BY line_no) AS line_id,
       last(variant ORDER BY line_no) AS variant, last(timing_group ORDER BY line_no) AS timing_group,
       last(start_seconds ORDER BY line_no) AS start_seconds
FROM t WHERE trip_id IS NOT NULL GROUP BY delivery_id, trip_id
""").replace("\n", "\n    ") + """)
SELECT d.delivery_id, d.operation_day, t.trip_id, t.line_id, t.variant, t.timing_group, t.start_seconds
FROM days d JOIN trips t ON d.delivery_id = t.delivery_id AND d.day_type = t.day_type
"""


# Reference SQL: header fields, column names, declared types and record counts of every file.
X10_CATALOG_SQL = _x10_cells_sql() + f"""
SELECT delivery_id, file_name,
       first(v[1] ORDER BY line_no) FILTER (WHERE tag = 'tbl') AS table_name,
       coalesce(first(v ORDER BY line_no) FILTER (WHERE tag = 'atr'), []::VARCHAR[]) AS columns,
       coalesce(first(v ORDER BY line_no) FILTER (WHERE tag = 'frm'), []::VARCHAR[]) AS types,
       first(v[1] ORDER BY line_no) FILTER (WHERE tag = 'src') AS creator,
       first(v[1] ORDER BY line_no) FILTER (WHERE tag = 'chs') AS charset,
       first(v[1] ORDER BY line_no) FILTER (WHERE tag = 'ver') AS version,
       count(*) FILTER (WHERE tag = 'rec') AS records,
       first({_int_sql("v[1]")} ORDER BY line_no) FILTER (WHERE tag = 'end') AS declared_records
FROM cells GROUP BY delivery_id, file_name
"""


_INTEGER_TYPE_SQL = r"'num\[\s*[0-9]+\s*\.\s*0+\s*\]'"

_X10_TYPED_RECORDS_SQL = _x10_cells_sql() + """,
h AS (SELECT delivery_id, file_name, first(v ORDER BY line_no) FILTER (WHERE tag = 'atr') AS atr,
             first(v ORDER BY line_no) FILTER (WHERE tag = 'frm') AS frm
      FROM cells GROUP BY ALL),
r AS (SELECT c.delivery_id, c.file_name, c.line_no, c.v, coalesce(h.atr, []::VARCHAR[]) AS atr,
             coalesce(h.frm, []::VARCHAR[]) AS frm
      FROM cells c JOIN h ON c.delivery_id = h.delivery_id AND c.file_name = h.file_name
      WHERE c.tag = 'rec')"""

# Reference SQL: every record line as one row per attribute, with text and integer value.
SCAN_X10_TABLES_SQL = _X10_TYPED_RECORDS_SQL + f""",
e AS (SELECT delivery_id, regexp_replace(lower(file_name), '\\.[^.]*$', '') AS tbl, line_no, atr, frm, v,
             unnest(range(1, len(atr) + 1)) AS i
      FROM r)
SELECT delivery_id, tbl AS "table", line_no, atr[i] AS "column", v[i] AS text_value,
       CASE WHEN regexp_full_match(lower(frm[i]), {_INTEGER_TYPE_SQL})
            THEN {_int_sql("v[i]")} END AS num_value
FROM e
"""

# Reference SQL: record lines that cannot be read as their declared table.
X10_PARSE_REJECTS_SQL = _X10_TYPED_RECORDS_SQL + f""",
b AS (SELECT delivery_id, file_name, line_no, len(v) <> len(atr) AS wrong_count,
             list_filter(range(1, len(atr) + 1), lambda i: regexp_full_match(lower(frm[i]), {_INTEGER_TYPE_SQL})
                         AND v[i] IS NOT NULL AND NOT regexp_full_match(v[i], '[+-]?[0-9]+')) AS bad, atr
      FROM r)
SELECT delivery_id, file_name, line_no,
       CASE WHEN wrong_count THEN 'field_count' ELSE 'not_integer' END AS reason,
       CASE WHEN wrong_count THEN NULL ELSE atr[bad[1]] END AS "column"
FROM b WHERE wrong_count OR len(bad) > 0
"""


# Reference SQL: one network-wide stop register, the first rec_ort record per id by (delivery, line).
INSERT_IF_ABSENT_SQL = _x10_records_sql("rec_ort.x10") + f"""
, t AS (
    SELECT delivery_id, line_no, {_int_sql(_col_sql("ORT_NR"))} AS stop_id,
           CAST({_int_sql(_col_sql("ONR_TYP_NR"))} AS INTEGER) AS type,
           {_int_sql(_col_sql("ORT_REF_ORT"))} AS parent_id, {_col_sql("ORT_REF_ORT_NAME")} AS name
    FROM r)
SELECT stop_id, first(type ORDER BY delivery_id, line_no) AS type,
       first(parent_id ORDER BY delivery_id, line_no) AS parent_id, first(name ORDER BY delivery_id, line_no) AS name,
       first(delivery_id ORDER BY delivery_id, line_no) AS delivery_id,
       first(line_no ORDER BY delivery_id, line_no) AS line_no
FROM t WHERE stop_id IS NOT NULL GROUP BY stop_id
"""

# Reference SQL: route points with stop ids mapped to their parent ids in one step.
REMAP_KEYS_SQL = _x10_cells_sql("WHERE lower(file_name) IN ('rec_ort.x10', 'lid_verlauf.x10')") + f""",
h AS (SELECT delivery_id, file_name, first(v ORDER BY line_no) AS atr FROM cells WHERE tag = 'atr' GROUP BY ALL),
r AS (SELECT c.delivery_id, lower(c.file_name) AS f, c.line_no, c.v, h.atr
      FROM cells c JOIN h ON c.delivery_id = h.delivery_id AND c.file_name = h.file_name
      WHERE c.tag = 'rec'),
m AS (
    SELECT delivery_id, ort_nr, last(to_id ORDER BY line_no) AS to_id
    FROM (SELECT delivery_id, line_no, {_int_sql(_col_sql("ORT_NR"))} AS ort_nr,
                 {_int_sql(_col_sql("ORT_REF_ORT"))} AS to_id
          FROM r WHERE f = 'rec_ort.x10')
    WHERE ort_nr IS NOT NULL GROUP BY delivery_id, ort_nr),
lv AS (
    SELECT delivery_id, line_no, {_int_sql(_col_sql("LI_NR"))} AS line_id, {_col_sql("STR_LI_VAR")} AS variant,
           CAST({_int_sql(_col_sql("ONR_TYP_NR"))} AS INTEGER) AS type, {_int_sql(_col_sql("ORT_NR"))} AS ort_nr
    FROM r WHERE f = 'lid_verlauf.x10')
SELECT lv.delivery_id, lv.line_no, lv.line_id, lv.variant, lv.type,
       CASE WHEN m.ort_nr IS NOT NULL THEN m.to_id ELSE lv.ort_nr END AS stop_id
FROM lv LEFT JOIN m ON lv.delivery_id = m.delivery_id AND lv.ort_nr = m.ort_nr
"""


_KEYED_RECORDS_SQL = _x10_cells_sql("WHERE lower(file_name) IN ('rec_ort.x10', 'rec_lid.x10')") + """,
h AS (SELECT delivery_id, file_name, first(v ORDER BY line_no) AS atr FROM cells WHERE tag = 'atr' GROUP BY ALL),
r AS (SELECT c.delivery_id, regexp_replace(lower(c.file_name), '\\.[^.]*$', '') AS tbl, c.line_no, c.v, h.atr
      FROM cells c JOIN h ON c.delivery_id = h.delivery_id AND c.file_name = h.file_name
      WHERE c.tag = 'rec'),
complete AS (
    SELECT delivery_id FROM x10_lines
    WHERE lower(file_name) IN ('rec_ort.x10', 'rec_lid.x10', 'lid_verlauf.x10', 'firmenkalender.x10',
                               'sel_fzt_feld.x10', 'ort_hztf.x10', 'rec_frt_hzt.x10', 'rec_frt.x10')
    GROUP BY delivery_id HAVING count(DISTINCT lower(file_name)) = 8),
k AS (
    SELECT delivery_id, tbl, line_no,
           CASE WHEN tbl = 'rec_ort' THEN v[list_position(atr, 'ORT_NR')] ELSE v[list_position(atr, 'LI_NR')] END AS k1,
           CASE WHEN tbl = 'rec_ort' THEN v[list_position(atr, 'ONR_TYP_NR')]
                ELSE v[list_position(atr, 'STR_LI_VAR')] END AS k2,
           delivery_id IN (SELECT delivery_id FROM complete) AS is_target
    FROM r)"""

_SAME_KEY_SQL = "p.tbl = t.tbl AND p.k1 IS NOT DISTINCT FROM t.k1 AND p.k2 IS NOT DISTINCT FROM t.k2"

# Reference SQL: target records (complete deliveries) whose key equals some probe's key.
FIND_RECORDS_SQL = _KEYED_RECORDS_SQL + f"""
SELECT t.delivery_id, t.tbl AS "table", t.line_no FROM k t
WHERE t.is_target AND EXISTS (SELECT 1 FROM k p WHERE NOT p.is_target AND {_SAME_KEY_SQL})
"""

# Reference SQL: target records whose key equals no probe's key.
REMOVE_RECORDS_SQL = _KEYED_RECORDS_SQL + f"""
SELECT t.delivery_id, t.tbl AS "table", t.line_no FROM k t
WHERE t.is_target AND NOT EXISTS (SELECT 1 FROM k p WHERE NOT p.is_target AND {_SAME_KEY_SQL})
"""

# Reference SQL: for each probe record, the matching target with the lowest (delivery, line).
FIRST_RECORD_SQL = _KEYED_RECORDS_SQL + f"""
SELECT p.tbl AS "table", p.delivery_id AS probe_delivery_id, p.line_no AS probe_line_no,
       first(t.delivery_id ORDER BY t.delivery_id, t.line_no) AS delivery_id,
       first(t.line_no ORDER BY t.delivery_id, t.line_no) AS line_no
FROM k p JOIN k t ON {_SAME_KEY_SQL}
WHERE NOT p.is_target AND t.is_target
GROUP BY p.tbl, p.delivery_id, p.line_no
"""


def as_subquery(sql: str) -> str:
    """A reference SQL statement wrapped as a parenthesised subquery."""
    return "(" + sql.replace("\n", "\n    ") + ")"


# Reference SQL: dated trips of complete deliveries with direction and headsign (default dialect).
TRIPS_SQL = f"""
WITH st AS {as_subquery(SERVICE_TRIPS_SQL)},
vd AS {as_subquery(VARIANT_DIRECTIONS_SQL)},
rp AS {as_subquery(ROUTE_PATTERNS_SQL)},
s AS {as_subquery(STOPS_SQL)},
complete AS (
    SELECT delivery_id FROM x10_lines
    WHERE lower(file_name) IN ('rec_ort.x10', 'rec_lid.x10', 'lid_verlauf.x10', 'firmenkalender.x10',
                               'sel_fzt_feld.x10', 'ort_hztf.x10', 'rec_frt_hzt.x10', 'rec_frt.x10')
    GROUP BY delivery_id HAVING count(DISTINCT lower(file_name)) = 8),
last_point AS (SELECT delivery_id, line_id, variant, arg_max(stop_id, sequence) AS last_stop FROM rp GROUP BY ALL)
SELECT st.delivery_id, st.operation_day, st.trip_id, st.line_id, vd.direction, s.name AS headsign,
       CAST(NULL AS VARCHAR) AS international_id, CAST(NULL AS BIGINT) AS next_trip_id
FROM st
JOIN vd ON st.delivery_id = vd.delivery_id AND st.line_id = vd.line_id AND st.variant = vd.variant
JOIN last_point lp ON st.delivery_id = lp.delivery_id AND st.line_id = lp.line_id AND st.variant = lp.variant
JOIN s ON s.delivery_id = st.delivery_id AND s.stop_id = lp.last_stop
WHERE st.delivery_id IN (SELECT delivery_id FROM complete)
"""


_FRT_TRIPS_SQL = _x10_records_sql("rec_frt.x10") + f"""
, t AS (
    SELECT delivery_id, line_no, {_int_sql(_col_sql("FRT_FID"))} AS trip_id, {_int_sql(_col_sql("LI_NR"))} AS line_id,
           {_col_sql("STR_LI_VAR")} AS variant, {_int_sql(_col_sql("FGR_NR"))} AS timing_group
    FROM r)
SELECT delivery_id, trip_id, last(line_id ORDER BY line_no) AS line_id, last(variant ORDER BY line_no) AS variant,
       last(timing_group ORDER BY line_no) AS timing_group
FROM t WHERE trip_id IS NOT NULL GROUP BY delivery_id, trip_id
"""

# Reference SQL: each trip's route with both dwell times and the run time to the next stop.
TRIP_SEGMENTS_SQL = f"""
WITH tr AS {as_subquery(_FRT_TRIPS_SQL)},
vd AS {as_subquery(VARIANT_DIRECTIONS_SQL)},
rp AS {as_subquery(ROUTE_PATTERNS_SQL)},
s AS {as_subquery(STOPS_SQL)},
dw AS {as_subquery(DWELL_TIMES_SQL)},
rt AS {as_subquery(RUN_TIMES_SQL)}
SELECT tr.delivery_id, tr.trip_id, rp.sequence, rp.stop_id, s.stop_id IS NOT NULL AS known,
       coalesce(g.seconds, 0) AS group_dwell, coalesce(d.seconds, 0) AS trip_dwell, rt.seconds AS run_seconds
FROM tr
JOIN vd ON tr.delivery_id = vd.delivery_id AND tr.line_id = vd.line_id AND tr.variant = vd.variant
JOIN rp ON tr.delivery_id = rp.delivery_id AND tr.line_id = rp.line_id AND tr.variant = rp.variant
LEFT JOIN s ON s.delivery_id = tr.delivery_id AND s.stop_id = rp.stop_id
LEFT JOIN dw g ON g.delivery_id = tr.delivery_id AND g.kind = 'group' AND g.owner = tr.timing_group
                  AND g.stop_id = rp.stop_id
LEFT JOIN dw d ON d.delivery_id = tr.delivery_id AND d.kind = 'trip' AND d.owner = tr.trip_id AND d.stop_id = rp.stop_id
LEFT JOIN rt ON rt.delivery_id = tr.delivery_id AND rt.timing_group = tr.timing_group
                AND rt.from_stop_id = rp.stop_id AND rt.to_stop_id = rp.next_stop_id
"""


# Reference SQL: dated stop times; a repeated autumn hour reads as standard time.
BUILD_TIMETABLE_SQL = f"""
WITH seg AS {as_subquery(TRIP_SEGMENTS_SQL)},
dt AS {as_subquery(TRIPS_SQL)},
st AS {as_subquery(SERVICE_TRIPS_SQL)},
starts AS (
    SELECT dt.delivery_id, dt.operation_day, dt.trip_id,
           strptime(CAST(dt.operation_day AS VARCHAR), '%Y%m%d') + to_seconds(st.start_seconds) AS wall
    FROM dt JOIN st ON dt.delivery_id = st.delivery_id AND dt.operation_day = st.operation_day
                    AND dt.trip_id = st.trip_id),
first_guess AS (SELECT *, wall AT TIME ZONE 'Europe/Berlin' AS i0 FROM starts),
fixed AS (
    SELECT *, CASE WHEN (i0 + INTERVAL 1 HOUR) AT TIME ZONE 'Europe/Berlin' = wall THEN i0 + INTERVAL 1 HOUR
                   ELSE i0 END AS i
    FROM first_guess),
steps AS (
    SELECT *, CASE WHEN known AND run_seconds IS NOT NULL THEN group_dwell + trip_dwell + run_seconds ELSE 0 END AS step,
           max(sequence) OVER (PARTITION BY delivery_id, trip_id) AS last_seq
    FROM seg),
acc AS (
    SELECT *, coalesce(sum(step) OVER (PARTITION BY delivery_id, trip_id ORDER BY sequence
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS elapsed
    FROM steps)
SELECT f.delivery_id, f.operation_day, f.trip_id, a.sequence, a.stop_id,
       CAST(epoch(f.i) AS BIGINT) + a.elapsed AS arrival_timestamp,
       CASE WHEN a.sequence = a.last_seq THEN NULL
            ELSE CAST(epoch(f.i) AS BIGINT) + a.elapsed + a.group_dwell + a.trip_dwell END AS departure_timestamp
FROM fixed f JOIN acc a ON f.delivery_id = a.delivery_id AND f.trip_id = a.trip_id
WHERE a.known
"""


# Reference SQL: stops where some dated trip begins.
STARTING_STOPS_SQL = f"""
SELECT DISTINCT delivery_id, stop_id FROM {as_subquery(BUILD_TIMETABLE_SQL)} WHERE sequence = 1
"""


# Reference SQL: vehicle run chains following through links from trips no link points to.
THROUGH_RUN_CHAINS_SQL = f"""
WITH RECURSIVE links AS {as_subquery(THROUGH_LINKS_SQL)},
trips AS (SELECT DISTINCT delivery_id, trip_id FROM {as_subquery(_FRT_TRIPS_SQL)}),
chain AS (
    SELECT t.delivery_id, t.trip_id AS chain_id, t.trip_id, 1 AS position, [t.trip_id] AS path
    FROM trips t
    WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.delivery_id = t.delivery_id AND l.next_trip_id = t.trip_id)
    UNION ALL
    SELECT c.delivery_id, c.chain_id, n.trip_id, c.position + 1, list_append(c.path, n.trip_id)
    FROM chain c
    JOIN links l ON l.delivery_id = c.delivery_id AND l.trip_id = c.trip_id
    JOIN trips n ON n.delivery_id = c.delivery_id AND n.trip_id = l.next_trip_id
    WHERE NOT list_contains(c.path, n.trip_id))
SELECT delivery_id, chain_id, trip_id, CAST(position AS INTEGER) AS position FROM chain
"""


def build_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated stop times of every complete delivery, all calendar days."""
    return _tt(spark, data_dir, parse_once=True).stop_times()


_WHOLE_BUILD = ("missing_files", "count_audit")  # checks that describe a build, not single deliveries


def write_timetable(spark: SparkSession, data_dir: str, out_dir: str, dialect: str = tt.DEFAULT_DIALECT) -> dict:
    """Build and write the stop, line, trip and stop-time tables of complete deliveries.

    Deliveries lacking required files are listed and not written.  Rejected trips and files with a wrong `end` count
    are written beside.  Every build adds a version of the deliveries that it holds to each table.  Readers see it only once the
    list of versions names it, which is written last; so all tables change together, and a build that fails
    leaves the earlier snapshot readable.  Deliveries that a build lacks keep their version.  Read the tables with `read_timetable`.
    """
    t = Timetable(table(spark, data_dir, "x10_lines"), dialect, parse_once=True)
    trips, rejects = t.dated()
    outputs = {
        "stops": t.stops(complete_only=True),
        "lines": t.lines_table(),
        "trips": trips.drop("trip_line", "start_ts"),
        "stop_times": tt.stop_times(t.recs, t.complete, trips=trips),
        "trip_rejects": rejects,
        "missing_files": x10.delivery_check(t.lines, t.required),
        "count_audit": x10.x10_count_audit(t.lines),
    }
    out, version = out_dir.rstrip("/"), time.time_ns()
    for name, df in outputs.items():
        rows = df if name in _WHOLE_BUILD else df.join(t.complete, "delivery_id", "left_semi")
        rows.write.parquet(f"{out}/{name}/version={version}")
    # The null row stands for the build itself.  One file, so that it appears at once.
    built = t.complete.select("delivery_id").union(spark.createDataFrame([(None,)], "delivery_id string"))
    built.select("delivery_id", F.lit(version).alias("version")).coalesce(1).write.mode("append").parquet(f"{out}/versions")
    return {name: f"{out}/{name}" for name in outputs}


def read_timetable(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The present rows of a table that `write_timetable` wrote: each delivery's newest version, or the newest build's checks."""
    out = out_dir.rstrip("/")
    newest = spark.read.parquet(f"{out}/versions").groupBy("delivery_id").agg(F.max("version").alias("version"))
    rows = spark.read.parquet(f"{out}/{name}")
    if name in _WHOLE_BUILD:
        newest, key = newest.where(F.col("delivery_id").isNull()), ["version"]
    else:
        key = ["delivery_id", "version"]
    return rows.join(newest, key, "left_semi").drop("version")


def gtfs_feed(spark, data_dir):
    """Publish a GTFS feed of every complete delivery and read the stop times back from the files."""
    out = remove_at_end(spark, scratch_dir(spark, "gtfs"))
    t = _tt(spark, data_dir, parse_once=True)
    gtfs.write_feeds(gtfs.feed_tables(t.recs, t.complete), out)
    return gtfs.read_stop_times(spark, out)


def delivery_check(spark, data_dir):
    return x10.delivery_check(table(spark, data_dir, "x10_lines"))


def x10_catalog(spark, data_dir):
    return x10.x10_catalog(table(spark, data_dir, "x10_lines"))


def x10_count_audit(spark, data_dir):
    return x10.x10_count_audit(table(spark, data_dir, "x10_lines"))


def scan_x10_tables(spark, data_dir):
    return x10.scan_x10_tables(table(spark, data_dir, "x10_lines"))


def x10_parse_rejects(spark, data_dir):
    return x10.x10_parse_rejects(table(spark, data_dir, "x10_lines"))


def stops(spark, data_dir):
    return _tt(spark, data_dir).stops()


def lines(spark, data_dir):
    return _tt(spark, data_dir).lines_table()


def variant_directions(spark, data_dir):
    return tt.variant_directions(_tt(spark, data_dir).recs)


def day_types(spark, data_dir):
    return tt.day_types(_tt(spark, data_dir).recs)


def run_times(spark, data_dir):
    return tt.run_times(_tt(spark, data_dir).recs)


def dwell_times(spark, data_dir):
    return tt.dwell_times(_tt(spark, data_dir).recs)


def route_patterns(spark, data_dir):
    return tt.route_patterns(_tt(spark, data_dir).recs)


def service_trips(spark, data_dir):
    return tt.service_trips(_tt(spark, data_dir).recs)


def trips(spark, data_dir):
    return _tt(spark, data_dir, parse_once=True).trips()


def through_links(spark, data_dir):
    return tt.through_links(_tt(spark, data_dir).recs)


def trip_segments(spark, data_dir):
    return tt.trip_segments(_tt(spark, data_dir, parse_once=True).recs)


def through_run_chains(spark, data_dir):
    return tt.through_run_chains(_tt(spark, data_dir).recs)


def starting_stops(spark, data_dir):
    return _tt(spark, data_dir, parse_once=True).starting_stops()


def station_centroids(spark, data_dir):
    return tt.station_centroids(_tt(spark, data_dir).stops(complete_only=True))


# -- record edits --------------------------------------------------------------

def find_records(spark, data_dir):
    t = _tt(spark, data_dir)
    return edits.find_records(t.recs, t.complete)


def remove_records(spark, data_dir):
    t = _tt(spark, data_dir)
    return edits.remove_records(t.recs, t.complete)


def first_record(spark, data_dir):
    t = _tt(spark, data_dir)
    return edits.first_record(t.recs, t.complete)


def insert_if_absent(spark, data_dir):
    return edits.insert_if_absent(_tt(spark, data_dir).recs)


def remap_keys(spark, data_dir):
    return edits.remap_keys(_tt(spark, data_dir).recs)


def x10_column_edits(spark, data_dir):
    """Stop records with an added typed column (ORT_STATUS, default '1') and ORT_POS_HOEHE dropped."""
    recs = _tt(spark, data_dir).recs
    edited = edits.remove_column(edits.add_column(recs, "rec_ort", "ORT_STATUS", "num[1.0]", "1"),
                                 "rec_ort", "ORT_POS_HOEHE")
    return edited.where(F.col("kind") == "rec_ort").select(
        "delivery_id", "file_name", "line_no", "columns", "types", "values")


def write_x10_tables(spark, data_dir):
    """Every delivered file rendered back to X10 text lines from its parsed records."""
    t = _tt(spark, data_dir)
    return x10_writer.render_x10(t.recs, t.lines)
