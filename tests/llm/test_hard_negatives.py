"""Hard-negative mining against plain Python, and the exactness of its products."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from transitcounts.llm.hard_negatives import exact_products, hard_negatives, packed, score_blocks
from transitcounts.llm.impact_index import top_inner_products
from transitcounts.llm.vantage_trees import nearest_vectors


@pytest.mark.parametrize("largest, width", [(3, 5), (300, 64), (2**26, 1500)])
def test_products_are_exact_and_signed(largest, width):
    random = np.random.default_rng(largest)
    left, right = random.integers(-largest, largest, (7, width)), random.integers(-largest, largest, (11, width))
    assert (exact_products(left, right) == left @ right.T).all()
    assert exact_products(left[:0], right).shape == (0, 11)


def plain_hard_negatives(rows, anchors):
    rows = {i: (label, [int(np.floor(256 * x)) for x in vector]) for i, label, vector in rows}
    found = []
    for a in anchors:
        label, vector = rows[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in rows.items() if i != a)
        for positive, i, _ in [s for s in scores if s[2] == label][:5]:
            window = [(-s, n) for s, n, other in scores if other != label and 50 * -positive <= 100 * -s <= 95 * -positive]
            found += [(a, i, rank, n, -positive, s) for rank, (s, n) in enumerate(window[:3], 1)]
    return sorted(found)


SCHEMA = "vec_id long, label int, embedding array<float>, anchor_id string"


def test_equals_plain_search(spark, monkeypatch):
    monkeypatch.setattr("transitcounts.llm.hard_negatives.BLOCK_COMPONENTS", 600)
    monkeypatch.setattr("transitcounts.llm.hard_negatives.SCORES_AT_ONCE", 100)
    random = np.random.default_rng(5)
    centres = random.normal(size=(3, 8))
    vectors = [(centres[i % 3] + random.normal(size=8)).round(1).astype(np.float32).tolist() for i in range(300)]
    vectors[100:140] = [vectors[0]] * 40  # many copies of an anchor's vector, so that scores tie
    rows = [(i, int(random.integers(3)), vector) for i, vector in enumerate(vectors)]
    odd = [(300, None, vectors[0]), (301, 1, None), (302, 1, [None] * 8), (303, 1, [float("nan")] * 8), (304, 1, []), (None, 1, vectors[0]), (305, 1, [1e30] * 8)]
    given = [(*row, "x") for row in rows + rows[:60] + odd]  # repeated rows count once
    found = hard_negatives(spark.createDataFrame(given, SCHEMA), F.col("vec_id") % 20 == 0)
    expected = plain_hard_negatives(rows, range(0, 300, 20))
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == expected


def test_small_tables(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).collect() == []
    alone = spark.createDataFrame([(0, 1, [1.0], "x"), (1, 2, [0.5], "x")], SCHEMA)
    assert hard_negatives(alone, F.lit(True)).collect() == []
    three = spark.createDataFrame([(0, 1, [1.0], "x"), (1, 1, [1.0], "x"), (2, 2, [0.5], "x")], SCHEMA)
    assert [tuple(row) for row in hard_negatives(three, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 32768)]


def test_repeated_ids_search_and_are_found_once(spark):
    random = np.random.default_rng(1)
    rows = [(i, 0, random.normal(size=4).astype(np.float32).tolist(), "x") for i in range(60)]
    once, repeated = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(rows + rows[5:] + rows[50:] * 9, SCHEMA)
    for search in (nearest_vectors, top_inner_products):
        wanted = sorted(map(tuple, search(once, F.col("vec_id") % 10 == 0).collect()))
        assert len(wanted) == 30
        assert sorted(map(tuple, search(repeated, F.col("vec_id") % 10 == 0).collect())) == wanted


def test_searches_send_no_vectors_through_the_driver(spark):
    random = np.random.default_rng(2)
    rows = spark.createDataFrame([(i, i % 3, random.normal(size=4).tolist(), "x") for i in range(200)], SCHEMA).repartition(4)
    numbered = rows.selectExpr("vec_id AS id", "label", "transform(embedding, x -> floor(256 * x)) AS vector")
    blocks, parts = packed(numbered)

    def ids(some, others, scores):
        return pd.DataFrame({"id": some["id"]})

    searches = [search(rows, F.col("vec_id") % 10 == 0) for search in (nearest_vectors, top_inner_products)]
    for found in (*searches, score_blocks(blocks, blocks, parts, ids, "id long")):
        assert len(found.collect()) >= 100
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
