"""Nearest vectors by cosine, from vantage-point trees."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitcounts.llm.vector_search import best_matches, first_copies, slim, usable

LEAF_ROWS = 256
ROUNDING = 1e-6
SCORE_ROUNDING = 1e-10
SCORED_AT_ONCE = 1 << 14


@dataclass
class Node:
    """Rows first to end; unless a leaf, split by their distance to a vantage point."""

    first: int
    end: int
    vantage: np.ndarray | None = None
    inner_most: float = 0.0
    outer_least: float = 0.0
    inner: Node | None = None
    outer: Node | None = None


@dataclass
class VantageTree:
    """A tree over unit vectors, whose straight-line distance orders them as the cosine does and is a metric."""

    ids: np.ndarray
    rows: np.ndarray
    units: np.ndarray = field(init=False)
    root: Node = field(init=False)

    def __post_init__(self) -> None:
        self.units = unit_vectors(self.rows)
        self.root = self._split(0, len(self.ids))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"rows": slim(self.rows), "units": None}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.rows = self.rows.astype(np.float64)
        self.units = unit_vectors(self.rows)

    def _split(self, first: int, end: int) -> Node:
        if end - first <= LEAF_ROWS:
            return Node(first, end)
        vantage = self.units[(first + end) // 2].copy()
        distance = distances(self.units[first:end], vantage)
        middle = np.median(distance)
        order = np.argsort(distance > middle, kind="stable")
        inner = int((distance <= middle).sum())
        if inner == end - first:  # more than half at the same distance: nothing to tell them apart by
            return Node(first, end)
        for name in ("ids", "rows", "units"):
            getattr(self, name)[first:end] = getattr(self, name)[first:end][order]
        node = Node(first, end, vantage, distance[distance <= middle].max(), distance[distance > middle].min())
        node.inner, node.outer = self._split(first, first + inner), self._split(first + inner, end)
        return node


def unit_vectors(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt((rows**2).sum(axis=1))[:, None]


def distances(units: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (units @ point)))


class _Search:
    """The k best scores so far of a block of queries, and all rows that reached the k-th, so that neither ties nor rounding lose any."""

    def __init__(self, tree: VantageTree, ids: np.ndarray, units: np.ndarray, k: int, factor: float):
        self.tree, self.ids, self.units, self.k, self.factor = tree, ids, units, k, factor
        self.scores = np.full((len(ids), k), -np.inf)
        self.reached: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def visit(self, node: Node, active: np.ndarray) -> None:
        """Search the nearer side of each query first, then the other side where the triangle inequality admits a better row."""
        if not len(active):
            return
        if node.vantage is None:
            return self._compare(node, active)
        distance = distances(self.units[active], node.vantage)
        inside = distance <= (node.inner_most + node.outer_least) / 2
        self.visit(node.inner, active[inside])
        self.visit(node.outer, active[~inside])
        gap = np.where(inside, node.outer_least - distance, distance - node.inner_most)
        reach = np.sqrt(np.maximum(0, 2 - 2 * np.maximum(self.scores[active, self.k - 1], -1)))
        open_ = gap * self.factor <= reach + ROUNDING
        self.visit(node.outer, active[inside & open_])
        self.visit(node.inner, active[~inside & open_])

    def _compare(self, node: Node, active: np.ndarray) -> None:
        scores = self.units[active] @ self.tree.units[node.first : node.end].T
        scores[self.tree.ids[node.first : node.end] == self.ids[active][:, None]] = -np.inf
        best = np.concatenate([self.scores[active], scores], axis=1)
        self.scores[active] = -np.partition(-best, self.k - 1, axis=1)[:, : self.k]
        query, row = np.nonzero(np.isfinite(scores) & (scores >= self._least(active)[:, None]))
        self.reached.append((active[query], node.first + row, scores[query, row]))

    def _least(self, queries: np.ndarray) -> np.ndarray:
        return self.scores[queries, self.k - 1] - SCORE_ROUNDING

    def found(self) -> tuple[np.ndarray, np.ndarray]:
        """Query and row numbers of all rows whose score is at least the k-th best, up to rounding."""
        query, row, scores = (np.concatenate(part) for part in zip(*self.reached))
        near = scores >= self._least(query)
        return query[near], row[near]


def nearest(tree: VantageTree, ids: np.ndarray, rows: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, id and cosine of each query's k nearest rows in one tree; the query's own id is passed over."""
    lengths = np.sqrt((rows**2).sum(axis=1))
    search = _Search(tree, ids, rows / lengths[:, None], k, factor)
    search.visit(tree.root, np.arange(len(ids)))
    query, row = search.found()
    scores = np.empty(len(query))
    for first in range(0, len(query), SCORED_AT_ONCE):
        part = slice(first, first + SCORED_AT_ONCE)
        match = tree.rows[row[part]]
        scores[part] = (rows[query[part]] * match).sum(axis=1) / (lengths[query[part]] * np.sqrt((match**2).sum(axis=1)))
    order = np.lexsort((tree.ids[row], -scores, query))
    query, row, scores = query[order], row[order], scores[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[best], tree.ids[row[best]], scores[best]


def nearest_vectors(df: DataFrame, is_query: Column, k: int = 5, factor: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest other vectors, by cosine, of each row that `is_query` selects: `query_id`, `rank`, `vec_id`, `score`.

    A subtree is skipped if `factor` times the least distance that the triangle inequality allows for its
    rows exceeds the k-th best distance found. A factor of 1 gives exact results; larger ones skip more
    and may miss neighbours. Rows with a null id, and vectors that are null, empty, all zero or hold null or
    non-finite components take no part. A repeated id counts once, with the least of its vectors. Fewer candidates than k
    give fewer rows. Copies of a vector tie, and the
    smaller ids come first.
    """
    vector = F.col(vector_col).cast("array<double>")
    valid = df.where(F.col(id_col).isNotNull() & usable(vector) & F.exists(vector, lambda x: x != 0))

    def build(ids: np.ndarray, rows: np.ndarray, k: int) -> VantageTree:
        kept = first_copies(ids, rows, k + 1)
        return VantageTree(ids[kept], rows[kept])

    return best_matches(
        valid.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")),
        valid.where(is_query).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")),
        build,
        lambda tree, ids, rows, k: nearest(tree, ids, rows, k, factor),
        k,
        "double",
    )
