"""Merkle manifest of a dataset: one root digest commits to every row, and a short proof ties a row to it.

Rows form one tree for each group, and the groups' roots form the tree above them. Runs of three neighbouring
nodes become the digest of their joined digests until one is left. The tree is stored by content: a digest leads to its
children. Records lie in bundles of up to six levels, so that a tree over billions of rows is built and read in a few joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitcounts.llm.storage import shared_table

FAN = 3
LEVELS = 6
BUNDLE = FAN**LEVELS
PATH = "array<struct<before: string, after: string>>"


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def row_digest(*fields: Column) -> Column:
    """Digest of a row's values, each written as its length in bytes, a colon and the value; null as a dash."""
    values = [field.cast("string") for field in fields]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof, a step for each level from the leaf up."""
    return F.aggregate(proof, leaf, lambda node, step: digest(F.concat(step.before, node, step.after)))


def siblings(proof: Column) -> Column:
    """All digests of a proof joined in their order: level by level from the leaf, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), "")


def _numbered(df: DataFrame, name: str, *order: str) -> DataFrame:
    """The rows with their number, from 0, in the given order."""
    row = F.monotonically_increasing_id()  # the partition's number, then 33 bits for the row within it
    stored = shared_table(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", row))
    stored = stored.withColumn("_part", F.shiftright("_row", 33))
    before = F.sum("count").over(Window.orderBy("_part")) - F.col("count")
    parts = stored.groupBy("_part").count().select("_part", before.alias("_before"))  # one row for each partition
    return stored.join(parts, "_part").withColumn(name, F.col("_before") + F.col("_row").bitwiseAND((1 << 33) - 1)).drop("_part", "_row", "_before")


def _build(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Roots (`tree`, `digest`) of all trees, and their records in bundles, those nearest to the leaves first.

    nodes: `tree`, `place` (from 0), `size` (nodes of the tree), `digest`. A bundle has its top `digest`, its `height` in levels
    and `children`, a map from each digest in it to the digests below.
    """
    floors = []
    while True:
        height = sum((F.col("size") > FAN**level).cast("int") for level in range(LEVELS))
        members = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda node: node.digest)
        leaves = F.transform("nodes", lambda node: F.struct(node.alias("digest"), F.array().cast("array<string>").alias("children")))

        def parents(below: Column) -> Column:
            first = F.sequence(F.lit(1), F.size(below), F.lit(FAN))
            runs = F.transform(first, lambda start: F.transform(F.slice(below, start, FAN), lambda node: node.digest))
            return F.transform(runs, lambda run: F.struct(digest(F.array_join(run, "")).alias("digest"), run.alias("children")))

        steps = F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), F.col("height"))
        levels = F.aggregate(steps, F.array(leaves), lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1)))))
        bundles = shared_table(
            nodes.groupBy("tree", F.floor(F.col("place") / BUNDLE).alias("place"), "size")
            .agg(members.alias("nodes"))
            .select("tree", "place", "size", height.alias("height"), "nodes")
            .withColumn("levels", levels)
            .select(
                "tree", "place", F.ceil(F.col("size") / BUNDLE).alias("size"), "height", F.element_at("levels", -1)[0].digest.alias("digest"),
                F.map_from_entries(F.array_distinct(F.flatten(F.slice("levels", F.lit(2), F.col("height"))))).alias("children"),
            )
        )
        # Equal rows give equal bundles, of which one is enough.
        floors.append(bundles.groupBy("digest").agg(F.first("height").alias("height"), F.first("children").alias("children")))
        nodes = bundles.select("tree", "place", "size", "digest")
        if (nodes.agg(F.max("size")).first()[0] or 1) == 1:
            return nodes.select("tree", "digest"), floors


def _descend(roots: DataFrame, floors: Sequence[DataFrame], requests: DataFrame) -> DataFrame:
    """Follow each request from its tree's root to its leaf, and collect the children passed by.

    roots: `tree`, `digest`, `path` (steps above this root) and other columns, which stay. requests: `tree`, `place` and other
    columns, which stay too. Returns `place`, the leaf's `digest`, and its `path` from the top down.
    """

    def walk(request: Column) -> Column:
        powers = F.slice(F.array(*(F.lit(FAN**level) for level in reversed(range(LEVELS)))), LEVELS + 1 - F.col("height"), F.col("height"))
        digits = F.transform(powers, lambda power: F.pmod(F.floor(request.place / power), F.lit(FAN)).cast("int"))

        def choose(at: Column, digit: Column) -> Column:
            run = F.col("children")[at.digest]
            step = F.struct(F.array_join(F.slice(run, F.lit(1), digit), "").alias("before"), F.array_join(F.slice(run, digit + 2, F.lit(FAN)), "").alias("after"))
            return F.struct(F.get(run, digit).alias("digest"), F.concat(at.path, F.array(step)).alias("path"))

        return F.aggregate(digits, F.struct("digest", "path"), choose)

    front = roots.withColumn("place", F.lit(0).cast("long"))
    stay = [name for name in roots.columns if name not in ("digest", "path")]
    for floor in reversed(range(len(floors))):
        wanted = requests if floor == 0 else requests.select("tree", F.floor(F.col("place") / BUNDLE**floor).alias("place")).distinct()
        fields = [name for name in wanted.columns if name != "tree"]
        wanted = wanted.groupBy("tree", F.floor(F.col("place") / BUNDLE).alias("bundle")).agg(F.collect_list(F.struct(*fields)).alias("requests"))
        met = front.withColumnRenamed("place", "bundle").join(wanted, ["tree", "bundle"]).join(floors[floor], "digest")
        arrived = F.transform("requests", lambda request: F.struct(request.alias("request"), walk(request).alias("at")))
        front = met.select(*stay, F.explode(arrived).alias("found")).select(*stay, "found.request.*", "found.at.*")
    return front


def merkle_proofs(rows: DataFrame) -> DataFrame:
    """Root and proof of every row.

    rows: `tree_key` (the row's group), `order_key` (its order in the group), `leaf` (its digest) and other columns. All of them
    stay. Adds `subroot` (the group's root), `root` and `proof`: for each level from the leaf up, the joined digests `before` and
    `after` the node in its run; they replace columns of those names. Groups are ordered by `tree_key`; nulls come first in both
    orders, and null is a group of its own. Equal keys are ordered by digest, so that repeated rows give the same root in any order. A
    group with a single row has that row's digest as its root.
    """
    row = F.struct(*(F.col(f"`{name}`") for name in rows.columns if name not in ("leaf", "subroot", "root", "proof"))).alias("row")
    leaves = _numbered(shared_table(rows.select("tree_key", "order_key", "leaf", row)), "position", "tree_key", "order_key", "leaf")
    groups = leaves.groupBy("tree_key").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    groups = shared_table(_numbered(groups, "tree", "tree_key").withColumnRenamed("tree_key", "group"))
    placed = leaves.join(groups, leaves.tree_key.eqNullSafe(groups.group)).withColumn("place", F.col("position") - F.col("first"))
    placed = shared_table(placed.select("tree", "place", "size", "leaf", "row"))

    subroots, floors = _build(placed.select("tree", "place", "size", F.col("leaf").alias("digest")))
    above = F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(groups.count()).alias("size"), "digest"
    root, top_floors = _build(subroots.select(*above))
    start = root.select("tree", "digest", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    tops = _descend(start, top_floors, subroots.select(*above[:2]))
    tops = tops.select(F.col("place").alias("tree"), "digest", F.col("digest").alias("subroot"), "root", "path")
    found = _descend(shared_table(tops), floors, placed.select("tree", "place", "row"))
    return found.select("row.*", F.col("digest").alias("leaf"), "subroot", "root", F.reverse("path").alias("proof"))
