"""Merkle proofs against a plain tree over small made-up rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from transitcounts.llm.merkle import folded, merkle_proofs, row_digest, siblings


def plain_digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes):
    """The root of some digests, and for each of them its siblings on the way there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, at):
            run = range(place // 3 * 3, min(place // 3 * 3 + 3, len(nodes)))
            path += [nodes[i] for i in run if i != place]
        nodes = [plain_digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        at = [place // 3 for place in at]
    return nodes[0], paths


def plain_proofs(rows):
    groups = {}
    for group, key in rows:
        field = [f"{len(str(v).encode())}:{v}" if v is not None else "-" for v in (key, group)]
        groups.setdefault(group, []).append((key is not None, key or 0, plain_digest(*field)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(groups[name])]) for name in names]
    root, above = plain_tree([subroot for subroot, _ in trees])
    found = []
    for name, (subroot, paths), rest in zip(names, trees, above):
        found += [(str(name), leaf, subroot, root, "".join(path + rest)) for (*_, leaf), path in zip(sorted(groups[name]), paths)]
    return sorted(found)


@pytest.mark.parametrize("levels", [2, 6])
def test_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr("transitcounts.llm.merkle.LEVELS", levels)
    monkeypatch.setattr("transitcounts.llm.merkle.BUNDLE", 3**levels)
    sizes = {None: 5, "": 1, "Ä": 28, "a": 83, "b": 3, "ﬀ": 10, "𝄞": 2}
    rows = [(group, key) for group, size in sizes.items() for key in range(size)]
    rows += [("b", 1)] * 30 + [("b", None), (None, None)]  # repeated rows and null keys
    df = spark.createDataFrame([(*row, "x") for row in rows], "tree_key string, order_key long, place string")
    df = df.withColumn("leaf", row_digest(F.col("order_key"), F.col("tree_key"))).withColumn("size", F.lit(None)).withColumn("proof", F.lit(0))
    found = merkle_proofs(df).select("*", folded(F.col("leaf"), F.col("proof")).alias("up"), siblings(F.col("proof")).alias("siblings")).collect()
    assert sorted((str(r.tree_key), r.leaf, r.subroot, r.root, r.siblings) for r in found) == plain_proofs(rows)
    assert {r.up for r in found} == {found[0].root} and {r.place for r in found} == {"x"}


def test_small_tables(spark):
    schema = "tree_key string, order_key long, leaf string"
    assert merkle_proofs(spark.createDataFrame([], schema)).collect() == []
    row = merkle_proofs(spark.createDataFrame([("a", 1, "00")], schema)).first()
    assert (row.leaf, row.subroot, row.root, row.proof) == ("00", "00", "00", [])
