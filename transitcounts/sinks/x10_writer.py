"""Writing parsed X10 tables back out as X10 text, one file per delivery and table.

`render_x10` turns record rows (as `sources.x10.records` gives them, possibly
edited) plus each file's original header lines into text lines in file
order: the header tags, a blank line, `tbl`, `atr`, `frm`, the `rec` rows,
`end` with the actual record count and `eof; 1`.  Every value follows a
space; text (`char`) values and header values are quoted, with `""` for a
quote inside; null is the bare token `NULL`.  Reading the rendered lines
back gives the same records.

`write_x10_files` writes the rendered lines of each file to
`<out_dir>/<delivery_id>/<file_name>` in cp1252.  Lines are grouped by file
with one shuffle and written by the executors.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitcounts.named_files import Connect, connect, write_files
from transitcounts.sources.x10 import FILE_KEY, NULL_TOKEN, file_headers, split_lines

HEADER_TAGS = ["mod", "src", "chs", "ver", "ifv", "dve", "fft"]
# Header fields that are written without quotes (date and time formats and representation).
_BARE_HEADER_TAGS = ["mod"]


def _quoted(v: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))


def _field(v: Column, quote: Column) -> Column:
    return F.when(v.isNull(), F.lit(NULL_TOKEN)).when(quote, _quoted(v)).otherwise(v)


def _line(tag: str, fields: Column) -> Column:
    return F.concat(F.lit(tag), F.lit(";"), F.array_join(F.transform(fields, lambda x: F.concat(F.lit(" "), x)), ";"))


def render_x10(recs: DataFrame, lines: DataFrame) -> DataFrame:
    """(delivery_id, file_name, line_no, line): X10 text of every file in `lines`.

    `lines` are the original text lines; their header tags and table name
    are reused, and also their columns if `recs` holds no record of the file.
    """
    split = split_lines(lines)
    heads = split.where(F.col("tag").isin(*HEADER_TAGS)).select(
        *FILE_KEY, F.array_position(F.array(*[F.lit(t) for t in HEADER_TAGS]), F.col("tag")).alias("o"),
        F.when(F.col("tag").isin(*_BARE_HEADER_TAGS), _line_tag_bare()).otherwise(_line_tag_quoted()).alias("line"))
    heads = heads.groupBy(*FILE_KEY, "o").agg(F.min("line").alias("line"))
    original = file_headers(split).select(*FILE_KEY, "table_name", F.col("columns").alias("_columns"),
                                          F.col("types").alias("_types"))

    is_text = F.transform(F.col("types"), lambda t: F.lower(t).startswith("char"))
    numbered = recs.select(
        *FILE_KEY, "line_no", "columns", "types",
        _line("rec", F.transform(F.col("values"), lambda v, i: _field(v, F.coalesce(F.get(is_text, i), F.lit(True)))))
        .alias("line"))
    per_file = numbered.groupBy(*FILE_KEY).agg(
        F.min_by("columns", "line_no").alias("columns"), F.min_by("types", "line_no").alias("types"),
        F.count(F.lit(1)).alias("n"))
    per_file = original.join(per_file, FILE_KEY, "left").select(
        *FILE_KEY, "table_name", F.coalesce("columns", "_columns").alias("columns"),
        F.coalesce("types", "_types").alias("types"), F.coalesce("n", F.lit(0)).alias("n"))

    # Sort keys: section (0 header, 1 table head, 2 records, 3 end), then position.
    head_rows = heads.select(*FILE_KEY, F.lit(0).alias("s"), F.col("o").cast("long").alias("p"), "line")
    table_rows = per_file.select(*FILE_KEY, F.lit(1).alias("s"), F.explode(F.array(
        F.struct(F.lit(0).cast("long").alias("p"), F.lit("").alias("line")),
        F.struct(F.lit(1).cast("long").alias("p"),
                 F.concat(F.lit("tbl; "), F.coalesce(F.col("table_name"), F.lit(""))).alias("line")),
        F.struct(F.lit(2).cast("long").alias("p"), _line("atr", F.col("columns")).alias("line")),
        F.struct(F.lit(3).cast("long").alias("p"), _line("frm", F.col("types")).alias("line")))).alias("x"))\
        .select(*FILE_KEY, "s", "x.p", "x.line").where(F.col("line").isNotNull())
    rec_rows = numbered.select(*FILE_KEY, F.lit(2).alias("s"), F.col("line_no").cast("long").alias("p"), "line")
    end_rows = per_file.select(*FILE_KEY, F.lit(3).alias("s"), F.explode(F.array(
        F.struct(F.lit(0).cast("long").alias("p"), F.concat(F.lit("end; "), F.col("n").cast("string")).alias("line")),
        F.struct(F.lit(1).cast("long").alias("p"), F.lit("eof; 1").alias("line")))).alias("x"))\
        .select(*FILE_KEY, "s", "x.p", "x.line")
    rows = head_rows.unionByName(table_rows).unionByName(rec_rows)\
        .unionByName(end_rows)
    w = Window.partitionBy(*FILE_KEY).orderBy("s", "p")
    return rows.select(*FILE_KEY, F.row_number().over(w).cast("int").alias("line_no"), "line")


def _line_tag_bare() -> Column:
    return _line_from_fields(quote=False)


def _line_tag_quoted() -> Column:
    return _line_from_fields(quote=True)


def _line_from_fields(quote: bool) -> Column:
    fields = F.transform(F.col("fields"), lambda v: _field(v, F.lit(quote)))
    return F.concat(F.col("tag"), F.lit(";"), F.array_join(F.transform(fields, lambda x: F.concat(F.lit(" "), x)), ";"))


def write_x10_files(rendered: DataFrame, out_dir: str, encoding: str = "cp1252", connect: Connect = connect) -> None:
    """Write each rendered file to `<out_dir>/<delivery_id>/<file_name>`; signs that the encoding lacks become `?`."""

    @F.pandas_udf("binary")
    def encoded(line: pd.Series) -> pd.Series:
        return (line + "\r\n").str.encode(encoding, "replace")

    path = F.array(F.col("delivery_id").cast("string"), "file_name")
    lines = rendered.select(path.alias("path"), "line_no", encoded("line").alias("content"))
    write_files(lines, out_dir, order="line_no", connect=connect)
