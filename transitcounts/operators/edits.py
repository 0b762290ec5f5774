"""Record-level edits of parsed X10 tables, expressed as joins.

Probe records (typically from a partial delivery) select target records
(from complete deliveries) by equal key values, nulls equal to nulls.  The
probe side is reduced to its distinct keys before the join, so repeated
probes do not multiply the targets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitcounts.sources.x10 import as_integer

# Key columns per table for record matching.
RECORD_KEYS = {"rec_ort": ["ORT_NR", "ONR_TYP_NR"], "rec_lid": ["LI_NR", "STR_LI_VAR"]}


def keyed_records(recs: DataFrame, kind: str, keys: list[str]) -> DataFrame:
    """delivery_id, table, line_no and the key values (as text) of one table's records."""
    t = recs.where(F.col("kind") == kind)
    cols = [F.get(F.col("values"), (F.array_position("columns", F.lit(k)) - 1).cast("int")).alias(f"k_{k}")
            for k in keys]
    return t.select("delivery_id", F.col("kind").alias("table"), "line_no", *cols)


def _probe_target(recs: DataFrame, complete: DataFrame, kind: str, keys: list[str]):
    kr = keyed_records(recs, kind, keys)
    targets = kr.join(complete, "delivery_id", "left_semi")
    probes = kr.join(complete, "delivery_id", "left_anti")
    return probes, targets


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[f"k_{k}"].eqNullSafe(right[f"p_{k}"]) for k in keys])


def find_records(recs: DataFrame, complete: DataFrame, tables: dict | None = None) -> DataFrame:
    """Target records whose key equals that of some probe record of the same table."""
    out = []
    for kind, keys in (tables or RECORD_KEYS).items():
        probes, targets = _probe_target(recs, complete, kind, keys)
        pk = probes.select(*[F.col(f"k_{k}").alias(f"p_{k}") for k in keys]).distinct()
        out.append(targets.join(pk, _null_safe_on(targets, pk, keys), "left_semi")
                   .select("delivery_id", "table", "line_no"))
    return reduce(DataFrame.unionByName, out)


def remove_records(recs: DataFrame, complete: DataFrame, tables: dict | None = None) -> DataFrame:
    """Target records whose key equals no probe key (the records a delete keeps)."""
    out = []
    for kind, keys in (tables or RECORD_KEYS).items():
        probes, targets = _probe_target(recs, complete, kind, keys)
        pk = probes.select(*[F.col(f"k_{k}").alias(f"p_{k}") for k in keys]).distinct()
        out.append(targets.join(pk, _null_safe_on(targets, pk, keys), "left_anti")
                   .select("delivery_id", "table", "line_no"))
    return reduce(DataFrame.unionByName, out)


def first_record(recs: DataFrame, complete: DataFrame, tables: dict | None = None) -> DataFrame:
    """For each probe record, the matching target with the lowest (delivery_id, line_no)."""
    out = []
    for kind, keys in (tables or RECORD_KEYS).items():
        probes, targets = _probe_target(recs, complete, kind, keys)
        # Lowest target per key value first, then one join with the probes.
        first_per_key = targets.groupBy(*[F.col(f"k_{k}").alias(f"p_{k}") for k in keys]).agg(
            F.min(F.struct("delivery_id", "line_no")).alias("_t"))
        j = probes.join(first_per_key, _null_safe_on(probes, first_per_key, keys))
        out.append(j.select("table", F.col("delivery_id").alias("probe_delivery_id"),
                            F.col("line_no").alias("probe_line_no"),
                            F.col("_t.delivery_id").alias("delivery_id"), F.col("_t.line_no").alias("line_no")))
    return reduce(DataFrame.unionByName, out)


def insert_if_absent(recs: DataFrame) -> DataFrame:
    """One network-wide stop register: per ORT_NR the first record by (delivery_id, line_no)."""
    t = recs.where(F.col("kind") == "rec_ort")

    def val(name):
        return F.get(F.col("values"), (F.array_position("columns", F.lit(name)) - 1).cast("int"))

    rows = t.select(
        as_integer(val("ORT_NR")).alias("stop_id"), as_integer(val("ONR_TYP_NR")).cast("int").alias("type"),
        as_integer(val("ORT_REF_ORT")).alias("parent_id"), val("ORT_REF_ORT_NAME").alias("name"),
        "delivery_id", "line_no")
    rows = rows.where(F.col("stop_id").isNotNull())
    best = rows.groupBy("stop_id").agg(F.min_by(
        F.struct("type", "parent_id", "name", "delivery_id", "line_no"),
        F.struct("delivery_id", "line_no")).alias("_r"))
    return best.select("stop_id", "_r.*")


def remap_keys(recs: DataFrame) -> DataFrame:
    """Route points with stop ids replaced by their parent station id, in one step."""
    ort = recs.where(F.col("kind") == "rec_ort")

    def val(name):
        return F.get(F.col("values"), (F.array_position("columns", F.lit(name)) - 1).cast("int"))

    mapping = ort.select("delivery_id", "line_no", as_integer(val("ORT_NR")).alias("ORT_NR"),
                         as_integer(val("ORT_REF_ORT")).alias("to_id")).where(F.col("ORT_NR").isNotNull())
    mapping = mapping.groupBy("delivery_id", "ORT_NR").agg(F.max_by("to_id", "line_no").alias("to_id"))
    lv = recs.where(F.col("kind") == "lid_verlauf").select(
        "delivery_id", "line_no", as_integer(val("LI_NR")).alias("line_id"), val("STR_LI_VAR").alias("variant"),
        as_integer(val("ONR_TYP_NR")).cast("int").alias("type"), as_integer(val("ORT_NR")).alias("ORT_NR"))
    j = lv.join(mapping.withColumn("_m", F.lit(True)), ["delivery_id", "ORT_NR"], "left")
    return j.select("delivery_id", "line_no", "line_id", "variant", "type",
                    F.when(F.col("_m"), F.col("to_id")).otherwise(F.col("ORT_NR")).alias("stop_id"))


def add_column(recs: DataFrame, kind: str, name: str, declared_type: str, default: str | None) -> DataFrame:
    """Append a column with a default value to one table's records, declaring its type."""
    hit = F.col("kind") == kind
    return recs.select(
        "delivery_id", "file_name", "kind", "line_no",
        F.when(hit, F.concat("values", F.array(F.lit(default).cast("string")))).otherwise(F.col("values")).alias("values"),
        F.when(hit, F.concat("columns", F.array(F.lit(name)))).otherwise(F.col("columns")).alias("columns"),
        F.when(hit, F.concat("types", F.array(F.lit(declared_type)))).otherwise(F.col("types")).alias("types"))


def remove_column(recs: DataFrame, kind: str, name: str) -> DataFrame:
    """Drop a column (value, name and declared type) from one table's records."""
    hit = (F.col("kind") == kind) & (F.array_position("columns", F.lit(name)) > 0)
    pos = F.array_position("columns", F.lit(name)).cast("int")

    def without(col):
        return F.when(hit, F.concat(F.slice(col, 1, pos - 1), F.slice(col, pos + 1, F.size(col)))).otherwise(col)

    return recs.select("delivery_id", "file_name", "kind", "line_no",
                       without(F.col("values")).alias("values"), without(F.col("columns")).alias("columns"),
                       without(F.col("types")).alias("types"))


def record_positions(recs: DataFrame) -> DataFrame:
    """Records numbered within their file (1-based), for writers that need order."""
    w = Window.partitionBy("delivery_id", "file_name").orderBy("line_no")
    return recs.withColumn("record_no", F.row_number().over(w))
