"""X10 timetable files, read from a table of text lines.

An X10 file holds one table in a semicolon format: header tags (`mod`, `src`,
`chs`, `ver`, `ifv`, `dve`, `fft`), the table name (`tbl`), column names
(`atr`), declared types (`frm`), data rows (`rec`), the declared row count
(`end`) and `eof`.  The input is one row per text line:
``(delivery_id, file_name, line_no, line)``.

Everything here is a projection or a grouped aggregate keyed by file, so a
delivery set of any size parses in one pass over the lines plus one small
aggregate (one row per file) that is joined back to the record lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A ';' that is followed by an even number of double quotes up to the end of
# the line lies outside any quoted value.  Doubled quotes ("" inside a quoted
# value) keep the parity, so they never split.
_SPLIT_OUTSIDE_QUOTES = r';(?=(?:[^"]*"[^"]*")*[^"]*$)'

# Files a default-dialect delivery must contain (lower case, with extension).
REQUIRED_FILES = [
    "rec_ort.x10", "rec_lid.x10", "lid_verlauf.x10", "firmenkalender.x10",
    "sel_fzt_feld.x10", "ort_hztf.x10", "rec_frt_hzt.x10", "rec_frt.x10",
]
# The through-link dialect needs this file as well.
THROUGH_LINK_FILE = "rec_frt_durchbindung.x10"

NULL_TOKEN = "NULL"
FILE_KEY = ["delivery_id", "file_name"]


def _unquote(field: Column) -> Column:
    """Trim, then strip one pair of outer quotes; a doubled quote inside is one quote."""
    t = F.trim(field)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.replace(F.substring(t, F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(t)


def _value(field: Column) -> Column:
    """A cleaned field; the bare token NULL becomes SQL NULL."""
    return F.when(F.trim(field) == NULL_TOKEN, F.lit(None).cast("string")).otherwise(_unquote(field))


def split_lines(lines: DataFrame) -> DataFrame:
    """Split each line into its tag and its cleaned values.

    Adds ``tag`` (the trimmed first field), ``fields`` (all fields after the
    tag, unquoted, NULL as null) and ``kind`` (lower-case file name without
    extension).
    """
    raw = F.split(F.col("line"), _SPLIT_OUTSIDE_QUOTES, -1)
    return (
        lines.select(
            "delivery_id", "file_name", "line_no",
            F.trim(F.get(raw, 0)).alias("tag"),
            F.transform(F.slice(raw, 2, F.greatest(F.size(raw) - 1, F.lit(0))), _value).alias("fields"),
            F.regexp_replace(F.lower(F.col("file_name")), r"\.[^.]*$", "").alias("kind"),
        )
    )


def _first_of(tag: str, value: Column) -> Column:
    """Value of the first line (by line_no) carrying `tag` in a file."""
    return F.min_by(value, F.when(F.col("tag") == tag, F.col("line_no")))


def file_headers(split: DataFrame) -> DataFrame:
    """One row per file: table name, column names, declared types, header fields and counts."""
    return split.groupBy(*FILE_KEY).agg(
        F.first("kind").alias("kind"),
        _first_of("tbl", F.get(F.col("fields"), 0)).alias("table_name"),
        _first_of("atr", F.col("fields")).alias("columns"),
        _first_of("frm", F.col("fields")).alias("types"),
        _first_of("src", F.get(F.col("fields"), 0)).alias("creator"),
        _first_of("chs", F.get(F.col("fields"), 0)).alias("charset"),
        _first_of("ver", F.get(F.col("fields"), 0)).alias("version"),
        F.count_distinct(F.when(F.col("tag") == "rec", F.col("line_no"))).alias("records"),
        as_integer(_first_of("end", F.get(F.col("fields"), 0))).alias("declared_records"),
    )


def x10_catalog(lines: DataFrame) -> DataFrame:
    """Describe every delivered file: table, columns, types, header fields, record counts."""
    return file_headers(split_lines(lines)).select(
        "delivery_id", "file_name", "table_name",
        F.coalesce("columns", F.array().cast("array<string>")).alias("columns"),
        F.coalesce("types", F.array().cast("array<string>")).alias("types"),
        "creator", "charset", "version", "records", "declared_records",
    )


def x10_count_audit(lines: DataFrame) -> DataFrame:
    """Files whose declared `end` count is missing or differs from their records (advisory)."""
    h = file_headers(split_lines(lines))
    return h.where(F.col("declared_records").isNull() | (F.col("declared_records") != F.col("records"))).select(
        "delivery_id", "file_name", "records", F.col("declared_records").alias("declared"))


def records(lines: DataFrame) -> DataFrame:
    """Record lines with their file's column names and declared types.

    Columns: delivery_id, file_name, kind, line_no, values, columns, types.
    """
    return with_heads(split_lines(lines))


def with_heads(split: DataFrame) -> DataFrame:
    """The records among split lines, as `records` returns them.

    `kind` takes part in the join, although the file name decides it, so that
    a filter on one kind of file reaches the header lines too.
    """
    heads = split.where(F.col("tag").isin("atr", "frm")).groupBy(*FILE_KEY, "kind").agg(
        _first_of("atr", F.col("fields")).alias("columns"),
        _first_of("frm", F.col("fields")).alias("types"),
    )
    recs = split.where(F.col("tag") == "rec").select(*FILE_KEY, "kind", "line_no", F.col("fields").alias("values"))
    return recs.join(heads, [*FILE_KEY, "kind"], "left")


_INTEGER_TYPE = r"^num\[\s*\d+\s*\.\s*0+\s*\]$"
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def as_integer(value: Column) -> Column:
    """Integer value of an X10 field, null for NULL or text that is not an integer."""
    return F.when(value.rlike(_INTEGER_TEXT), value.try_cast("bigint"))


def scan_x10_tables(lines: DataFrame) -> DataFrame:
    """Every record line as one row per attribute, with text and integer value."""
    r = records(lines)
    cells = r.select(
        "delivery_id", F.col("kind").alias("table"), "line_no",
        F.posexplode(F.coalesce("columns", F.array().cast("array<string>"))).alias("pos", "column"),
        "values", "types",
    )
    text = F.get(F.col("values"), F.col("pos"))
    declared = F.get(F.col("types"), F.col("pos"))
    return cells.select(
        "delivery_id", "table", "line_no", "column",
        text.alias("text_value"),
        F.when(F.lower(declared).rlike(_INTEGER_TYPE), as_integer(text)).alias("num_value"),
    )


def x10_parse_rejects(lines: DataFrame) -> DataFrame:
    """Record lines that cannot be read as their declared table."""
    r = records(lines)
    n_cols = F.size(F.coalesce("columns", F.array().cast("array<string>")))
    bad_int = F.filter(
        F.arrays_zip(
            F.coalesce("columns", F.array().cast("array<string>")).alias("c"),
            F.coalesce("types", F.array().cast("array<string>")).alias("t"),
            F.col("values").alias("v"),
        ),
        lambda z: F.lower(z["t"]).rlike(_INTEGER_TYPE) & z["v"].isNotNull() & ~z["v"].rlike(_INTEGER_TEXT),
    )
    return (
        r.select(
            *FILE_KEY, "line_no",
            F.when(F.size("values") != n_cols, F.lit("field_count"))
            .when(F.size(bad_int) > 0, F.lit("not_integer")).alias("reason"),
            F.when(F.size("values") == n_cols, F.get(bad_int, 0)["c"]).alias("column"),
        )
        .where(F.col("reason").isNotNull())
    )


def delivery_check(lines: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Required files each delivery lacks (one row per delivery and missing file)."""
    req = required or REQUIRED_FILES
    present = lines.select("delivery_id", F.lower("file_name").alias("missing_file")).distinct()
    wanted = lines.select("delivery_id").distinct().select(
        "delivery_id", F.explode(F.array(*[F.lit(n) for n in req])).alias("missing_file"))
    return wanted.join(present, ["delivery_id", "missing_file"], "left_anti")


def complete_deliveries(lines: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Deliveries that hold every required file (one column, delivery_id)."""
    req = required or REQUIRED_FILES
    return (
        lines.select("delivery_id", F.lower("file_name").alias("f"))
        .where(F.col("f").isin(req))
        .groupBy("delivery_id")
        .agg(F.count_distinct("f").alias("n"))
        .where(F.col("n") == len(req))
        .select("delivery_id")
    )


def table_rows(recs: DataFrame, kind: str, columns: dict[str, str], flags: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of one X10 table, picking columns by name.

    `columns` maps attribute name -> 'int' (integer, null if not an integer)
    or 'str' (text); a column the file lacks reads as null.  For each name in
    `flags`, a boolean `has_<name>` tells whether the file declares it.
    Output keeps delivery_id and line_no for ordering.
    """
    t = recs.where(F.col("kind") == kind)
    out = [F.col("delivery_id"), F.col("line_no")]
    for name, typ in columns.items():
        pos = F.array_position(F.col("columns"), F.lit(name))
        v = F.get(F.col("values"), (pos - 1).cast("int"))
        out.append((as_integer(v) if typ == "int" else v).alias(name))
    for name in flags:
        out.append((F.array_position(F.col("columns"), F.lit(name)) > 0).alias(f"has_{name}"))
    return t.select(*out)
