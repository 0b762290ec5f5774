"""Exact top-k by integer inner product, from postings that are read in order of their impact."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitcounts.llm.vector_search import best_matches, first_copies, slim, usable

LEVELS = 16
SCALE = 256
SEGMENTS_BETWEEN_PROOFS = 128
# Scoring a quarter of the rows exactly costs less than reading on.
CHEAP_SHARE = 4
NOTHING = np.zeros(0, np.int64)


@dataclass
class ImpactIndex:
    """Per component, the rows in segments of similar value: `LEVELS` equal steps from the least to the largest.

    Segment s holds `postings[starts[s]:starts[s + 1]]`, whose values lie between `low[s]` and `high[s]`.
    """

    ids: np.ndarray
    rows: np.ndarray
    component: np.ndarray = field(init=False)
    low: np.ndarray = field(init=False)
    high: np.ndarray = field(init=False)
    starts: np.ndarray = field(init=False)
    postings: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        low, high = self.rows.min(axis=0), self.rows.max(axis=0)
        level = (self.rows - low) * LEVELS // (high - low + 1)
        segment = (np.arange(self.rows.shape[1]) * LEVELS + level).T.ravel()
        order = np.argsort(segment, kind="stable")
        found, starts = np.unique(segment[order], return_index=True)
        values = self.rows.T.ravel()[order]
        self.component, self.starts = found // LEVELS, np.append(starts, len(order))
        self.low, self.high = np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)
        self.postings = order % len(self.ids)

    def __getstate__(self) -> dict:
        return {name: slim(values) for name, values in self.__dict__.items()}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update({name: values.astype(np.int64) for name, values in state.items()})


def top_products(index: ImpactIndex, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, id and inner product of each query's k best rows in one index; the query's own id is passed over."""
    found = [_top(index, own, row, k) for own, row in zip(ids, rows)]
    query = np.repeat(np.arange(len(ids)), [len(best) for best, _ in found])
    return query, np.concatenate([index.ids[best] for best, _ in found]), np.concatenate([scores for _, scores in found])


def _top(index: ImpactIndex, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of one query's best.

    A segment adds to the sums of its rows what they gain at least over the worst value of the component.
    What a row may still gain is bounded by the best segment left of each component, or by the width of
    its segments where it has been read. Reading ends once most rows provably stay below the k-th sum; the
    others are scored exactly.
    """
    weight = query[index.component]
    least, most = np.minimum(weight * index.low, weight * index.high), np.maximum(weight * index.low, weight * index.high)
    components = len(query)
    worst = np.full(components, np.iinfo(np.int64).max)
    np.minimum.at(worst, index.component, least)
    impact, width = least - worst[index.component], np.zeros(components, np.int64)
    np.maximum.at(width, index.component, most - least)

    order = np.argsort(-impact, kind="stable")
    sums, others = np.zeros(len(index.ids), np.int64), index.ids != own
    wanted = min(k, int(others.sum()))
    if not wanted:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    possible = np.flatnonzero(others)
    for first in range(0, len(order), SEGMENTS_BETWEEN_PROOFS):
        read = order[first : first + SEGMENTS_BETWEEN_PROOFS]
        read = read[impact[read] > 0]
        starts, ends = index.starts[read], index.starts[read + 1]
        postings = [index.postings[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        gains = np.repeat(impact[read].astype(np.float64), ends - starts)
        sums += np.bincount(np.concatenate([*postings, NOTHING]), gains, len(sums)).astype(np.int64)
        left, open_gain = order[first + SEGMENTS_BETWEEN_PROOFS :], width.copy()
        np.maximum.at(open_gain, index.component[left], most[left] - worst[index.component[left]])
        bar = np.partition(sums[others], -wanted)[-wanted]
        possible = np.flatnonzero(others & (sums + open_gain.sum() >= bar))
        if len(possible) <= len(sums) // CHEAP_SHARE:
            break
    scores = index.rows[possible] @ query
    best = np.lexsort((index.ids[possible], -scores))[:k]
    return possible[best], scores[best]


def top_inner_products(df: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k other vectors with the highest integer inner product for each row that `is_query` selects.

    Each component x counts as floor(256 * x). Returns `query_id`, `rank`, `vec_id` and `score` (long). Rows
    with a null id, and vectors that are null, empty or hold null or non-finite components take no part; all-zero
    ones do. A repeated id counts once, with the least of its vectors. Fewer candidates than k give fewer rows; equal scores rank by the smaller id. Sums are exact as
    long as they fit 64 bits.
    """
    given = F.col(vector_col).cast("array<double>")
    valid = df.where(F.col(id_col).isNotNull() & usable(given))
    vector = F.transform(given, lambda x: F.floor(x * SCALE).cast("long"))

    def build(ids: np.ndarray, rows: np.ndarray, k: int) -> ImpactIndex:
        kept = first_copies(ids, rows, k + 1)
        return ImpactIndex(ids[kept], rows[kept])

    return best_matches(
        valid.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")),
        valid.where(is_query).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")),
        build,
        top_products,
        k,
        "long",
    )
