"""Byte pairs, token files, toxicity, resampling and mixing on small made-up texts."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from transitcounts.llm.byte_pairs import BytePairs, cut
from transitcounts.llm.jobs import resample_quality
from transitcounts.llm.mixing import mix
from transitcounts.llm.rans import FrequencyTable, decode, encode
from transitcounts.llm.resampling import gumbel, kth_largest, resample
from transitcounts.llm.token_files import read_token_files, write_token_files
from transitcounts.llm.toxicity import IDENTITY_GROUPS, fit_weights, toxicity_scorer

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
TEXTS = ["", None, "a", " ", "\n\n  two  words \t", "don't <|endoftext|> stop", "é\u00a0\u00a0 x\u2003 y", "same", "same", "long words " * 20_000, "x" * 5_000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


@needs_tokenizers
def test_byte_pairs_equal_the_whole_texts_ids_and_decode_to_their_bytes(spark, docs):
    pairs = BytePairs(spark, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    whole = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    coded = docs.withColumn("ids", pairs.encode(F.col("text")))
    rows = coded.withColumn("bytes", pairs.decode(F.col("ids"))).orderBy("doc_id").collect()
    for row, text in zip(rows, TEXTS, strict=True):
        assert row.ids == whole.encode(text or "", add_special_tokens=False).ids
        assert bytes(row.bytes) == (text or "").encode()
    assert coded.limit(0).count() == 0


def test_cut_parts_only_before_white_space_that_follows_another_sign():
    parts = list(cut("ab  cd\n ef gh", 1))
    assert parts == ["ab", "  cd", "\n ef", " gh"]


def test_symbols_survive_coding_and_damage_is_noticed():
    symbols = np.random.default_rng(1).zipf(1.3, 600_000).clip(0, 50_000).astype(np.uint32)
    table = FrequencyTable(np.bincount(symbols))
    points, words = encode(symbols, table)
    words = np.frombuffer(words, "<u4")
    assert len(points) == 3
    for k, point in reversed(list(enumerate(points))):  # any checkpoint can be the first to be read
        part = symbols[k << 18 : (k + 1) << 18]
        assert (decode(words[point.word :], point, len(part), table) == part).all()
    broken = words.copy()
    broken[5] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        decode(broken, points[0], 1 << 18, table)


@needs_tokenizers
def test_token_files_hold_all_texts_in_order(spark, docs, tmp_path):
    file = os.path.join(FOLDER, "byte_bpe_50k.json")
    whole, start = Tokenizer.from_file(file), 0
    whole.encode_special_tokens = True
    write_token_files(docs.repartition(3), str(tmp_path / "all"), file, end_id=2)
    rows = read_token_files(spark, str(tmp_path / "all")).orderBy("doc_id").collect()
    for row, text in zip(rows, TEXTS, strict=True):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.ids, row.start, row.n_tokens) == (ids, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    write_token_files(docs.limit(0), str(tmp_path / "none"), file, end_id=2)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_fairness_penalty_evens_out_identity_terms():
    # Made-up labels: the group term 1 stands only in toxic rows, its counterpart 2 only in others; 3 is the insult.
    rows = [np.array(x) for x in [[1, 3], [1, 3], [1, 3, 4], [1, 4], [2, 4], [2, 5], [2, 5, 4], [5], [4], [5, 4]] * 3]
    labels = [1, 1, 1, 1, 0, 0, 0, 0, 0, 0] * 3
    swaps = {1: [2], 2: [1]}
    free, _ = fit_weights(rows, labels, swaps, 8, fairness=0.0, least_ratio=0.1)
    fair, _ = fit_weights(rows, labels, swaps, 8, fairness=50.0, least_ratio=0.1)
    assert free[1] - free[2] > 1
    assert abs(fair[1] - fair[2]) < 0.2 * (free[1] - free[2])
    assert fair[3] > 1


def test_toxicity_scores_unseen_texts_and_odd_rows(spark):
    # Made-up sentences: "vile" marks the toxic ones.
    subjects = [f"w{i} w{i + 1} w{i + 2}" for i in range(40)]
    labelled = spark.createDataFrame([(s + " vile", 1) for s in subjects[:20]] + [(s, 0) for s in subjects], "text string, label int")
    score = toxicity_scorer(labelled, IDENTITY_GROUPS)
    texts = ["a VILE!! thing", "a fine thing", None, "", "a fine thing", "calm " * 100_000 + "vile"]
    got = [r.s for r in spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1).select(score(F.col("text")).alias("s")).collect()]
    assert got[0] > 0.5 > got[1] and got[5] > 0.5
    assert got[1] == got[4] and got[2] == got[3] and all(0 <= s <= 1 for s in got)
    one_label = toxicity_scorer(labelled.where("label = 0"))
    assert labelled.select(F.max(one_label(F.col("text")))).first()[0] < 0.1


def test_resampling_keeps_texts_like_the_target(spark):
    good = [(i, f"the quiet river runs past the old mill number {i}", "x") for i in range(300)]
    junk = [(1000 + i, f"@@##{i}$$ " * 8, "x") for i in range(60)]
    odd = [(2000, None, "x"), (2001, "", "x"), (2002, "ab", "x"), (2003, good[0][1], "x"), (2003, good[0][1], "x")]
    docs = spark.createDataFrame(good + junk + odd, "doc_id long, text string, log_weight string")
    kept = resample(docs, docs.where("doc_id < 100"), share=305 / 365)
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert {r[0] for r in good + odd} <= set(ids) and ids.count(2003) == 2
    assert not any(1000 <= i < 2000 for i in ids)
    assert 40 <= resample(docs, docs.where("doc_id < 100"), share=40 / 365).count() <= 41  # the repeated row may tie
    assert resample(docs.limit(0), docs).count() == 0
    assert resample(docs, docs.limit(0), share=1.0).count() == docs.count()


def plain_ngrams(text):
    data = (text or "").encode()
    return [data[i : i + 4] for i in range(len(data) - 3)]


def test_draw_equals_plain_weights_and_noise(spark):
    choose = np.random.default_rng(4)
    texts = ["".join(choose.choice(list("abc" if i % 2 else "abx"), size=30)) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    raw, target = (Counter(g for text in some for g in plain_ngrams(text)) for some in (texts, texts[::2]))
    total = sum(target.values()) / sum(raw.values())
    weight = [np.mean([np.log((target[g] + 1) / (raw[g] * total + 1)) for g in plain_ngrams(text)]) * 3 for text in texts]
    noise = {r.doc_id: r.noise for r in docs.select("doc_id", gumbel(F.col("doc_id")).alias("noise")).collect()}
    drawn = sorted(range(200), key=lambda i: -(weight[i] + noise[i]))[:80]
    kept = {r.doc_id: r.log_weight for r in resample(docs, docs.where("doc_id % 2 = 0"), share=0.4, strength=3.0).collect()}
    assert set(kept) == set(drawn) and np.allclose([kept[i] for i in drawn], [weight[i] for i in drawn])
    assert 10 < len(set(drawn) - set(np.argsort(weight)[-80:]))  # chance decides, not the weights alone


def test_labels_set_target_and_size_in_one_read(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    seen = labels.where("doc_id % 4 > 0")
    kept = resample_quality(docs, seen)
    assert abs(kept.count() - docs.count() * seen.agg(F.avg("quality")).first()[0]) < 2
    found = labels.where("doc_id % 4 = 0").join(kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left").groupBy("quality").agg(F.avg(F.coalesce("kept", F.lit(0))))
    share = {row[0]: row[1] for row in found.collect()}
    assert share[1] > 0.9 and share[0] < 0.2  # labels that the model has not seen
    assert resample_quality(docs, labels.limit(0)).count() == docs.count()


def test_kth_largest_equals_sorting(spark):
    values = [*np.random.default_rng(2).normal(size=3000), *[0.5] * 50, 1e9, -1e9]
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    for k in (1, 2, 700, 1500, 3052):
        assert kth_largest(df, "v", k) == sorted(values, reverse=True)[k - 1]


def test_mixture_reads_every_source_and_meets_its_limits(spark):
    rows = [(i, "big" if i < 4000 else "mid" if i < 5000 else None if i < 5500 else "odd", 10 if i < 5500 else 0, "x") for i in range(5510)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, tokens long, pass string")
    uses = mix(docs, tokens=F.col("tokens"), max_passes=2.0)
    count = {r.source: (r.rows, r.docs) for r in uses.groupBy("source").agg(F.count("*").alias("rows"), F.countDistinct("doc_id").alias("docs")).collect()}
    assert count["big"] == (4000, 4000) and count["odd"] == (10, 10)
    assert count["mid"][1] == 1000 and 1000 < count["mid"][0] < 2000
    assert count[None][1] == 500 and 980 <= count[None][0] <= 1000  # the smallest source is read twice
    assert uses.select("doc_id", "pass").distinct().count() == uses.count()
    small = mix(docs, tokens=F.col("tokens"), entropy=1.09, max_passes=None, budget=3000)
    shares = [r["count"] for r in small.where("tokens > 0").groupBy("source").count().collect()]
    assert abs(sum(shares) - 300) < 30 and max(shares) < 1.5 * min(shares)
    assert mix(docs.limit(0), tokens=F.col("tokens")).count() == 0


@needs_tokenizers
def test_pipeline_drops_and_encodes(spark, data_root):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    out = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    kept = docs.join(out.select("doc_id").distinct(), "doc_id")
    assert 0.5 * docs.count() < kept.count() < docs.count()
    assert out.where("n_tokens <> size(token_ids)").count() == 0
    own = docs.withColumns({name: F.lit("own") for name in ("place", "pass", "log_weight", "sample_key")})
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), f"{data_root}/sf0.001").count() == 0, name
        if name != corpus_pipeline.STAGES[-1][0]:
            kept = stage(spark, own, f"{data_root}/sf0.001")
            assert kept.columns == own.columns and {tuple(r) for r in kept.select(own.columns[-4:]).distinct().collect()} == {("own",) * 4}, name
