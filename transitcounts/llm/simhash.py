"""Near-duplicate documents by SimHash fingerprints that a binary trie joins with itself."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitcounts.llm.components import connected_components
from transitcounts.llm.storage import shared_table

SEED = 42
OFTEN = 1000  # a fingerprint of at least one in so many documents counts as frequent


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(run), SEED) for run in runs), ">u8")
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 15):
        ones += np.unpackbits(hashes[first : first + (1 << 15)].view(np.uint8).reshape(-1, 64 // 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """64-bit SimHash of a text's word shingles, as a long.

    Words are runs of bytes other than ASCII white space, A-Z lower-cased; a shingle is `shingle_words`
    neighbouring words joined by spaces (a shorter text is one shingle), hashed by XXH64 with seed 42,
    repeats included. A bit is 1 if more than half of the hashes have it. No words, or null: 0.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary())
        return pa.array([_fingerprint(t.as_py() or b"", shingle_words) for t in texts], pa.int64())

    return fingerprint(text.cast("string"))


class Trie:
    """A binary trie over sorted 64-bit keys: a node at some depth is a run of keys that share their first bits."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.ones = keys, {}

    def split(self, depth: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the keys with a 1 at `depth` begin in each node."""
        if depth not in self.ones:
            bits = (self.keys >> np.uint64(63 - depth)).astype(np.int32) & 1
            self.ones[depth] = np.concatenate([np.zeros(1, np.int32), np.cumsum(bits, dtype=np.int32)])
        ones = self.ones[depth]
        return high - (ones[high] - ones[low])


def close_keys(left: Trie, right: Trie, low: int, high: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all key pairs, one from `left[low:high]` and one from `right`, with at most `budget` differing bits.

    Both tries are walked together from their roots. A pair of nodes carries the number of bits in which
    their prefixes differ; pairs beyond the budget or without keys are dropped. Pairs of few keys are compared key by key.
    """
    nodes = np.array([[low], [high], [0], [len(right.keys)], [0]], np.int64)
    found = []
    for depth in range(65):
        sizes = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2])
        small = (sizes <= 8) | (depth == 64)
        a, b, c, d, _ = nodes[:, small]
        count = sizes[small]
        pair = np.repeat(np.arange(len(count)), count)
        within = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        i, j = a[pair] + within // (d - c)[pair], c[pair] + within % (d - c)[pair]
        near = np.bitwise_count(left.keys[i] ^ right.keys[j]) <= budget
        found.append((i[near], j[near]))
        a, b, c, d, differing = nodes[:, ~small]
        if not len(a):
            break
        x, y = left.split(depth, a, b), right.split(depth, c, d)
        nodes = np.concatenate(
            [
                np.stack([a, x, c, y, differing]),
                np.stack([x, b, y, d, differing]),
                np.stack([a, x, y, d, differing + 1]),
                np.stack([x, b, c, y, differing + 1]),
            ],
            axis=1,
        )
        nodes = nodes[:, (nodes[0] < nodes[1]) & (nodes[2] < nodes[3]) & (nodes[4] <= budget)]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of linked positions; `root` holds each position's smallest known member."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        np.minimum.at(root, a, b)
        while (up := root[root] != root).any():
            root[up] = root[root[up]]
    return root


def near_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links that connect all fingerprints within `max_bits` differing bits of each other.

    fingerprints: distinct `fingerprint` with a distinct `node` id each. The trie's top levels deal out the
    work: a task owns one prefix and joins its keys with those of every prefix within the bit budget.
    The depth follows the number of keys, so that a task's share stays small. Instead of all close
    pairs, a task returns links that connect the same keys, at most one for each.
    """
    depth = max(6, int(fingerprints.count() >> 16).bit_length())
    flips = [sum(1 << bit for bit in bits) for n in range(max_bits + 1) for bits in combinations(range(depth), n)]
    prefix = F.shiftrightunsigned("fingerprint", 64 - depth)

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["fingerprint"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys, nodes = keys[order], rows["node"].to_numpy()[order]
        mine = np.flatnonzero(rows["own"].to_numpy()[order])
        root, trie = np.arange(len(keys)), Trie(keys)
        for first in range(mine[0], mine[-1] + 1, 4096) if len(mine) else ():
            root = _unite(root, *close_keys(trie, trie, first, min(first + 4096, mine[-1] + 1), max_bits))
        linked = root != np.arange(len(keys))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]})

    return (
        fingerprints.select("fingerprint", "node", prefix.alias("prefix"), F.explode(F.lit(flips).cast("array<long>")).alias("flip"))
        .select("fingerprint", "node", (F.col("flip") == 0).alias("own"), F.col("prefix").bitwiseXOR(F.col("flip")).alias("cell"), "prefix")
        .where("cell <= prefix")
        .groupBy("cell")
        .applyInPandas(join, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns the id column, `fingerprint` (long) and `component_id`, the smallest id that links lead to,
    the document's own included. Two documents link if their fingerprints differ in at most `max_bits`
    bits. Copies share a fingerprint, so each distinct fingerprint enters the join once, however many
    documents have it. Documents without words link like any others. Repeated rows each return; rows with a null
    id keep their fingerprint and take the group of the others, or null if there are none. Other columns play no part.
    """
    prints = shared_table(docs.select(F.col(id_col).cast("long").alias("id"), simhash(F.col(text_col), shingle_words).alias("fingerprint")))
    distinct = shared_table(prints.groupBy("fingerprint").agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    # An id that repeats with other texts stands for one node, which links their fingerprints.
    groups = connected_components(near_links(distinct.where("node is not null"), max_bits))
    groups = shared_table(distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"), "copies"))
    # At most OFTEN fingerprints can each have that part of all documents: few enough to broadcast. The others join by a shuffle.
    documents = groups.agg(F.sum("copies")).first()[0] or 0
    often = F.col("copies") * OFTEN >= documents
    frequent = F.broadcast(groups.where(often).drop("copies"))
    others = prints.join(frequent, "fingerprint", "left_anti").join(groups.where(~often).drop("copies"), "fingerprint")
    found = prints.join(frequent, "fingerprint").unionByName(others)
    return found.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all its columns.

    Rows that repeat an id count as one document, of which one row stays. Rows with a null id cannot be
    told apart by a group, so of them only those with equal texts are reduced to one.
    """
    found = near_duplicates(docs, id_col, text_col, **how)
    dropped = found.where(F.col("component_id") < F.col(id_col)).select(id_col)
    kept = docs.join(dropped, id_col, "left_anti").withColumn("_unnamed", F.when(F.col(id_col).isNull(), F.col(text_col)))
    return kept.dropDuplicates([id_col, "_unnamed"]).drop("_unnamed")
