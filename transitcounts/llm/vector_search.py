"""Answer a set of query vectors against all vectors, in blocks: sharded indexes meet blocks of queries."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

# ids and rows of one shard, k -> an index; the index, ids and rows of queries, k -> query number, id and score of the best.
Build = Callable[[np.ndarray, np.ndarray, int], object]
Search = Callable[[object, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def one_per_id(ids: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Positions of one row for each id, in ascending order; of rows that repeat an id, the least by `keys`."""
    order = np.lexsort((*reversed(keys), ids)) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
    return order[np.append(True, ids[order][1:] != ids[order][:-1])]


def first_copies(ids: np.ndarray, rows: np.ndarray, most: int) -> np.ndarray:
    """Positions of rows without those equal to at least `most` rows of smaller id.

    With `most` one above the number of results, no result is lost: equal rows score alike, the smaller
    ids win, and only the query's own row can be passed over.
    """
    _, group = np.unique(rows, axis=0, return_inverse=True)
    order = np.lexsort((ids, group.ravel()))
    sorted_group = group.ravel()[order]
    place = np.arange(len(order)) - np.searchsorted(sorted_group, sorted_group)
    return order[place < most]


def slim(numbers: np.ndarray) -> np.ndarray:
    """The same numbers in a narrower type, if one holds them all."""
    for narrow in (np.int16, np.int32) if numbers.dtype.kind == "i" else (np.float32,):
        with np.errstate(over="ignore"):
            small = numbers.astype(narrow)
        if (small == numbers).all():
            return small
    return numbers


def meet(homes: DataFrame, visitors: DataFrame, parts: int, answer: Callable[[object, object], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """What `answer` makes of every home and every visitor with vectors of its length.

    homes: `size` (of the vectors), `part` (below `parts`) and `data`, a pickled object; visitors: `size` and `data`.
    Each part is sent its home and then the visitors one after the other, so a task holds one of each. A join
    would repeat the home for every visitor, and could gather the copies of all visitors on Spark's driver to broadcast them.
    """

    def answers(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = home = None
        for frame in frames:
            for size, part, visits, data in frame.itertuples(index=False):
                if not visits:
                    place, home = (size, part), pickle.loads(data)
                elif place == (size, part):
                    yield from answer(home, pickle.loads(data))

    visits = visitors.select("size", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("visits"), "data")
    both = homes.select("size", "part", F.lit(False).alias("visits"), "data").union(visits)
    return both.repartition("size", "part").sortWithinPartitions("size", "part", "visits").mapInPandas(answers, schema)


def best_matches(
    vectors: DataFrame,
    queries: DataFrame,
    build: Build,
    search: Search,
    k: int,
    score_type: str,
    shard_rows: int = 8192,
    query_rows: int = 1024,
) -> DataFrame:
    """The k best vectors of every query: `query_id`, `rank` (from 1), `vec_id`, `score`.

    vectors, queries: `id` (long) and `vector` (of doubles, or of longs if the scores are). An index is built for each shard of about
    `shard_rows` vectors, once. Every block of about `query_rows` queries visits every shard, and only
    its k best of each go on. Vectors meet queries of their own length only. Equal scores rank by `vec_id`.
    An id that several rows repeat searches once and is found once, with the least of its vectors.
    """
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // query_rows))

    def arrays(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        ids, matrix = rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy())
        kept = one_per_id(ids, *matrix.T)
        return ids[kept], matrix[kept]

    def build_index(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        index = build(*arrays(rows), k)
        return pd.DataFrame({"size": [key[0]], "part": [key[1]], "data": [pickle.dumps(index)]})

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ids, matrix = arrays(rows)
        return pd.DataFrame({"size": [key[0]], "data": [pickle.dumps((ids, slim(matrix)))]})

    def answer(index: object, block: tuple[np.ndarray, np.ndarray]) -> Iterator[pd.DataFrame]:
        ids, matrix = block
        query, found, scores = search(index, ids, matrix.astype(number), k)
        yield pd.DataFrame({"query_id": ids[query], "vec_id": found, "score": scores})

    def dealt(df: DataFrame, parts: int) -> GroupedData:
        part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")
        return df.select("id", "vector", F.size("vector").alias("size"), part).groupBy("size", "part")

    number = np.int64 if score_type == "long" else np.float64
    indexes = dealt(vectors, shards).applyInPandas(build_index, "size int, part int, data binary")
    packed = dealt(queries, blocks).applyInPandas(pack, "size int, data binary")
    found = meet(indexes, packed, shards, answer, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
