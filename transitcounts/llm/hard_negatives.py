"""Hard negatives for contrastive training: vectors of other labels that score nearly as high as the positives."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitcounts.llm.storage import shared_table
from transitcounts.llm.vector_search import meet, one_per_id, slim, usable

SCALE = 256
# Residues of these primes lie within 125 of zero, so float32, exact up to 2**24, can add 1,024 of their products.
PRIMES = [n for n in range(251, 150, -1) if all(n % d for d in range(2, 16))]
EXACT_TERMS = 1024
BLOCK_COMPONENTS = 1 << 19
SCORES_AT_ONCE = 1 << 20
NOT_ALLOWED = np.iinfo(np.int64).min

Block = dict[str, np.ndarray]


def residues(values: np.ndarray, prime: int) -> np.ndarray:
    """The representative of each integer modulo `prime` that is nearest to zero."""
    half = prime // 2
    return (values + half) % prime - half


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all pairs of rows of two integer matrices, exact up to 2**62.

    The matrices are multiplied in float32 modulo as many primes as the largest possible product needs.
    Each prime adds one digit to the products; as digits lie around zero, so do the sums, and signs come out right.
    """
    bound = 2 * int(np.linalg.norm(left, axis=1).max(initial=0) * np.linalg.norm(right, axis=1).max(initial=0) * 1.001) + 1
    products, modulus = np.zeros((len(left), len(right)), np.int64), 1
    for prime in PRIMES:
        a, b = residues(left, prime).astype(np.float32), residues(right, prime).astype(np.float32)
        found = -products
        for first in range(0, left.shape[1], EXACT_TERMS):
            found = found + (a[:, first : first + EXACT_TERMS] @ b[:, first : first + EXACT_TERMS].T).astype(np.int64)
        products += residues(residues(found, prime) * pow(modulus, -1, prime), prime) * modulus
        modulus *= prime
        if modulus > bound:
            return products
    raise OverflowError("inner products beyond 2**62")


def highest(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k highest allowed scores of each row; of equal scores the first ones."""
    left, every, found = np.where(allowed, scores, NOT_ALLOWED), np.arange(len(scores)), []
    for _ in range(min(k, scores.shape[1])):
        column = left.argmax(axis=1)
        there = left[every, column] > NOT_ALLOWED
        found.append((every[there], column[there]))
        left[every, column] = NOT_ALLOWED
    return tuple(np.concatenate(part) for part in zip(*found))


def packed(df: DataFrame) -> tuple[DataFrame, int]:
    """Rows in blocks of about `BLOCK_COMPONENTS` vector components, and the number of blocks for each vector length.

    df: `id`, `label`, `vector` and, if any, other columns of numbers or of equally long arrays. Of rows with
    one id, that with the least label and vector counts. Ids ascend within a block.
    """
    parts = max(1, -(-(df.agg(F.sum(F.size("vector"))).first()[0] or 0) // BLOCK_COMPONENTS))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block = {c: np.stack(rows[c].to_numpy()) for c in rows.columns if c not in ("size", "part")}
        kept = one_per_id(block["id"], np.unique(block["label"], return_inverse=True)[1], *block["vector"].T)
        block = {name: values[kept] for name, values in block.items()}
        return pd.DataFrame({"size": [key[0]], "part": [key[1]], "data": [pickle.dumps(block | {"vector": slim(block["vector"])})]})

    dealt = df.withColumn("size", F.size("vector")).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    return dealt.groupBy("size", "part").applyInPandas(pack, "size int, part int, data binary"), parts


def score_blocks(anchors: DataFrame, rows: DataFrame, parts: int, choose: Callable[[Block, Block, np.ndarray], pd.DataFrame], schema: str) -> DataFrame:
    """Let every block of anchors meet every block of rows: what `choose` makes of the two and their scores."""

    def chosen(others: Block, some: Block) -> Iterator[pd.DataFrame]:
        step = max(1, SCORES_AT_ONCE // len(others["id"]))
        for first in range(0, len(some["id"]), step):
            part = {name: values[first : first + step] for name, values in some.items()}
            yield choose(part, others, exact_products(part["vector"].astype(np.int64), others["vector"].astype(np.int64)))

    return meet(rows, anchors, parts, chosen, schema)


def hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Negatives for each anchor (a row that `is_anchor` selects) and each of its best positives.

    Each component x counts as floor(256 * x), and rows score by their inner product with the anchor. Its
    positives are the highest other rows of its label. The negatives of a positive are the highest rows of other
    labels whose score lies within `percent` of the positive's, so that they are hard but unlikely to be unlabelled
    positives. Equal scores rank by the smaller id.

    Returns `anchor_id`, `positive_id`, `rank` (from 1), `negative_id`, `positive_score` and `negative_score`. Anchors
    without positives, and positives without negatives in that window, give no rows. Rows with a null id or label take no part,
    nor do vectors that are null, empty, hold null or non-finite components or are longer than 2**19. A repeated
    id counts once, with its least label and vector. Vectors meet others of their own length only.
    """
    given = F.col(vector_col).cast("array<double>")
    length = F.aggregate(given, F.lit(0.0), lambda total, x: total + x * x)
    valid = df.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable(given) & (length < float(1 << 38)))
    columns = F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.transform(given, lambda x: F.floor(x * SCALE)).alias("vector")
    rows, parts = packed(valid.select(*columns))
    rows, anchors = shared_table(rows), valid.where(is_anchor).select(*columns)

    def same_label(some: Block, others: Block, scores: np.ndarray) -> pd.DataFrame:
        allowed = (some["label"][:, None] == others["label"]) & (some["id"][:, None] != others["id"])
        row, column = highest(scores, allowed, positives)
        return pd.DataFrame({"anchor_id": some["id"][row], "positive_id": others["id"][column], "positive_score": scores[row, column]})

    def in_window(some: Block, others: Block, scores: np.ndarray) -> pd.DataFrame:
        other_label, found = some["label"][:, None] != others["label"], []
        for score in some["windows"].T:
            least, most = -(-percent[0] * score // 100), percent[1] * score // 100
            row, column = highest(scores, other_label & (scores >= least[:, None]) & (scores <= most[:, None]), negatives)
            found.append((some["id"][row], score[row], others["id"][column], scores[row, column]))
        return pd.DataFrame(dict(zip(("anchor_id", "positive_score", "negative_id", "negative_score"), map(np.concatenate, zip(*found)))))

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = score_blocks(packed(anchors)[0], rows, parts, same_label, "anchor_id long, positive_id long, positive_score long")
    chosen = shared_table(found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).drop("place"))

    # A score below zero has no window, so -1 fills up the windows of anchors with fewer positives.
    windows = F.slice(F.concat(F.collect_set("positive_score"), F.array_repeat(F.lit(-1).cast("long"), positives)), 1, positives)
    searching = anchors.join(chosen.groupBy(F.col("anchor_id").alias("id")).agg(windows.alias("windows")), "id")
    schema = "anchor_id long, positive_score long, negative_id long, negative_score long"
    hard = score_blocks(packed(searching)[0], rows, parts, in_window, schema)
    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    hard = hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return chosen.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
