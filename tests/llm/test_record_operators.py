"""Near duplicates, shards, URLs and vector search against brute force on small made-up rows."""

import re
from collections import Counter
from itertools import product

import numpy as np
import xxhash
from pyspark.sql import functions as F

from transitcounts.llm import simhash
from transitcounts.llm.components import connected_components
from transitcounts.llm.impact_index import top_inner_products
from transitcounts.llm.ring_shards import ring_shards, write_shards
from transitcounts.llm.simhash import Trie, close_keys, near_duplicates, near_links, without_near_duplicates
from transitcounts.llm.url_filter import Rule, judge_urls
from transitcounts.llm.vantage_trees import nearest_vectors


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(keys, ids, budget):
    """Smallest id that links lead to, by comparing all keys."""
    keys, found, before = np.array(keys, np.uint64), np.array(ids), None
    near = np.bitwise_count(keys[:, None] ^ keys) <= budget
    while before is None or (found != before).any():
        before, found = found, np.where(near, found, found.max()).min(axis=1)
    return found.tolist()


def test_near_duplicates_equal_brute_force(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [base, base + " tail", base.upper(), "Ünder Über\x0bx", None, "", " \t", "one two", "one two", "one  TWO", *(f"text {i} stands alone {i * i}" for i in range(30))]
    rows = [(i + 5, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = near_duplicates(docs).orderBy("doc_id").collect()
    keys = [plain_simhash(t) for t in texts]
    assert [r.fingerprint % (1 << 64) for r in found] == keys
    assert [r.component_id for r in found] == groups(keys, [r[0] for r in rows], 2)
    kept = without_near_duplicates(docs.union(docs.where("doc_id = 20")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in found})
    assert kept.columns == docs.columns
    unnamed = docs.select(F.lit(None).cast("long").alias("doc_id"), "text").where("text like 'text%'")
    assert without_near_duplicates(unnamed.union(unnamed)).count() == 30
    assert near_duplicates(docs.limit(0)).count() == 0


def test_frequent_and_rare_copies_keep_their_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "OFTEN", 4)  # of 40 documents, only the 25 copies are frequent
    texts = ["a text that many share"] * 25 + ["a text that few share"] * 3 + [f"text {i} stands alone {i * i}" for i in range(12)]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == groups([plain_simhash(t) for t in texts], range(40), 2)


def test_trie_join_finds_all_close_pairs(spark):
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 1 << 63, 20, dtype=np.uint64)
    keys = np.unique([s ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, n, replace=False))) for s in seeds for n in (0, 1, 2, 3, 5) for _ in range(5)]).astype(np.uint64)
    trie = Trie(keys)
    i, j = close_keys(trie, trie, 0, len(keys), 2)
    assert set(zip(i.tolist(), j.tolist())) == {(a, b) for a in range(len(keys)) for b in range(len(keys)) if bin(int(keys[a] ^ keys[b])).count("1") <= 2}
    nodes = list(range(100, 100 + len(keys)))
    prints = spark.createDataFrame([(int(np.int64(k.view(np.int64))), n) for k, n in zip(keys, nodes)], "fingerprint long, node long")
    merged = dict(nodes_of(connected_components(near_links(prints))))
    assert [merged.get(n, n) for n in nodes] == groups([int(k) for k in keys], nodes, 2)


def nodes_of(df):
    return [tuple(r) for r in df.select("node", "component").collect()]


def test_components_follow_long_chains_and_ignore_loops(spark):
    links = spark.range(100).selectExpr("id + 1 as a", "id as b").union(spark.range(1000, 1003).selectExpr("id as a", "id as b"))
    assert dict(nodes_of(connected_components(links))) == {n: 0 for n in range(1, 101)}
    assert connected_components(links.limit(0)).count() == 0


def test_shards_differ_by_one_row_and_have_gapless_slots(spark, tmp_path):
    docs = spark.range(1003).selectExpr("id as doc_id", "'old' as shard").union(spark.createDataFrame([(None, "old")] * 3, "doc_id long, shard string"))
    placed = ring_shards(docs, ["doc_id"], 7).collect()
    sizes = Counter(r.shard for r in placed)
    assert len(placed) == 1006 and len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in placed} == {(s, k) for s in sizes for k in range(sizes[s])}
    assert ring_shards(docs.limit(0), ["doc_id"], 7).count() == 0

    before = {r.doc_id: r.shard for r in ring_shards(spark.range(5000).toDF("doc_id"), ["doc_id"], 7, slack=0.25).collect()}
    after = {r.doc_id: r.shard for r in ring_shards(spark.range(5000).toDF("doc_id"), ["doc_id"], 8, slack=0.25).collect()}
    assert max(Counter(before.values()).values()) <= 1.25 * 5000 / 7 + 1
    assert sum(before[i] != after[i] for i in before) < 0.4 * 5000  # dealing anew would move seven of eight

    write_shards(ring_shards(docs, ["doc_id"], 7), str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 7


def test_urls_follow_the_longest_rule_else_the_classifier(spark):
    rules = [Rule("org", "/", "allow"), Rule("bad.org", "/x", "block"), Rule("net", "/spam/", "block"), Rule("net", "/news/", "allow")]
    learnt = [(f"http://a{i}.net/{'spam' if i % 2 else 'news'}/{i}",) for i in range(200)]
    cases = {
        "HTTP://WWW.Bad.ORG/x1?q#f": ("www.bad.org", "/x1", "bad.org/x", "block"),
        "http://bad.org/y": ("bad.org", "/y", "org/", "allow"),
        "http://notbad.org/x": ("notbad.org", "/x", "org/", "allow"),
        "http://bad.org": ("bad.org", "", None, None),
        "http://q.com/spam/7": ("q.com", "/spam/7", None, "block"),
        "http://q.com/news/7": ("q.com", "/news/7", None, "allow"),
        "x://y://z/a": ("y:", "//z/a", None, None),
        "no scheme": ("", "", None, None),
        "": ("", "", None, None),
        "http://long.com/" + "a" * 100_000: ("long.com", "/" + "a" * 100_000, None, None),
    }
    pages = spark.createDataFrame([*learnt, *((u,) for u in cases), (None,)], "url string").withColumn("host", F.lit("clash"))
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    for url, expected in cases.items():
        assert got[url][:3] == expected[:3] and got[url][3] in ({expected[3]} if expected[3] else {"allow", "block"}), url[:50]
    assert got[None][:3] == ("", "", None)
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}


def test_repeated_urls_do_not_crowd_out_the_others(spark):
    # Made-up URLs: one address of each kind fills the table, with a new query string each time.
    rules = [Rule("net", "/spam/", "block"), Rule("net", "/news/", "allow")]
    others = [(f"http://a{i}.net/{'spam' if i % 2 else 'news'}/{i}",) for i in range(200)]
    for often in ("http://a.net/spam/", "http://a.net/news/"):
        often = spark.range(200_000).select(F.concat(F.lit(often + "?"), "id").alias("url"))
        pages = often.union(spark.createDataFrame([*others, ("http://q.com/spam/7",), ("http://q.com/news/7",)], "url string"))
        got = {r.url: r.verdict for r in judge_urls(pages, rules).where("host = 'q.com'").collect()}
        assert got == {"http://q.com/spam/7": "block", "http://q.com/news/7": "allow"}


def vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).round(3).tolist()) for i in range(900)]
    rows += [(2000 + i, rows[50][1]) for i in range(400)]  # a very common vector
    rows += [(3000, None), (3050, [1.0, None] * 4), (3100, [float("nan")] * 8), (3150, [0.0] * 8), (3200, []), (3250, [1.0, 2.0]), (3300, [float("inf")] * 8)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def brute(rows, score):
    out = []
    for q, own in rows:
        if q % 50 == 0:
            ranked = sorted((-score(own, v), i) for i, v in rows if i != q and len(v) == len(own))[:5]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)]
    return sorted(out)


def test_nearest_vectors_are_exact_at_factor_one(spark):
    rows, df = vectors(spark)
    valid = [(i, np.array(v)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    expected = brute(valid, lambda a, b: float((a * b).sum() / (np.sqrt((a**2).sum()) * np.sqrt((b**2).sum()))))
    got = sorted(tuple(r) for r in nearest_vectors(df, F.col("vec_id") % 50 == 0).collect())
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert np.allclose([r[3] for r in got], [r[3] for r in expected], atol=1e-12)
    loose = {(r.query_id, r.vec_id) for r in nearest_vectors(df, F.col("vec_id") % 50 == 0, factor=1.5).collect()}
    assert len(loose & {(r[0], r[2]) for r in expected}) >= 0.8 * len(expected)
    assert nearest_vectors(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_nearest_vectors_of_many_ties_have_the_smallest_ids(spark):
    ids = np.random.default_rng(5).permutation(728).tolist()
    rows = list(zip(ids, ([float(x) for x in v] for v in list(product(range(3), repeat=6))[1:])))
    rows += [(2000 - j, [2.0**j, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]) for j in range(60)]  # one direction, many lengths
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    expected = brute([(i, np.array(v)) for i, v in rows], lambda a, b: float((a * b).sum() / (np.sqrt((a**2).sum()) * np.sqrt((b**2).sum()))))
    got = sorted(tuple(r) for r in nearest_vectors(df, F.col("vec_id") % 50 == 0).collect())
    assert [r[:3] for r in got] == [r[:3] for r in expected]


def test_top_inner_products_equal_brute_force(spark):
    rows, df = vectors(spark)
    valid = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    got = sorted(tuple(r) for r in top_inner_products(df, F.col("vec_id") % 50 == 0).collect())
    assert got == brute(valid, lambda a, b: int(a @ b))
    assert top_inner_products(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0
