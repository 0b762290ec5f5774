"""Queries of (spark, data_dir) that apply the training-data operators to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitcounts.llm.byte_pairs import BytePairs
from transitcounts.llm.chat_format import format_conversations, formatted, learned, read_turns
from transitcounts.llm.impact_index import top_inner_products
from transitcounts.llm.merkle import folded, merkle_proofs, row_digest, siblings
from transitcounts.llm.mixing import mix, words
from transitcounts.llm.resampling import resample
from transitcounts.llm.ring_shards import ring_shards
from transitcounts.llm.simhash import near_duplicates
from transitcounts.llm.storage import new_folder
from transitcounts.llm.token_files import read_token_files, write_token_files
from transitcounts.llm.toxicity import labelled_texts, toxicity_scorer
from transitcounts.llm.url_filter import Rule, judge_urls
from transitcounts.llm.vantage_trees import nearest_vectors
from transitcounts.session import table

TOXIC_FROM = 0.3
URL_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def held_out(doc_id):
    """A quarter of the documents, by a hash of the id, whose labels no model sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_model(docs: DataFrame, labels: DataFrame):
    """A toxicity scorer learnt from the labelled documents that are not held out."""
    return toxicity_scorer(labelled_texts(docs, labels.where(~held_out(F.col("doc_id"))), "toxic"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = table(spark, data_dir, "documents")
    score = toxicity_model(docs, table(spark, data_dir, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )


def resample_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A sample of the documents drawn towards those labelled as good, as large as the labels lead one to expect.

    All good texts describe the target. Their share among the labelled documents is the share of documents kept;
    without labels, all stay. The labels are joined by a shuffle at any size, as they grow with the documents.
    """
    labels = labels.select("doc_id", "quality")
    good = docs.select("doc_id", "text").join(labels.where("quality = 1").hint("merge"), "doc_id", "left_semi")
    share = labels.join(docs.select("doc_id"), "doc_id", "left_semi").agg(F.avg("quality")).first()[0]
    return resample(docs, good, share=1.0 if share is None else share)


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids, weights and sampling keys of the documents kept by quality resampling."""
    kept = resample_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return kept.select("doc_id", "log_weight", "sample_key")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every use of a document in the mixture of sources, with its pass and place in the order."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", words(F.col("text")).alias("tokens"))
    return mix(docs, tokens=F.col("tokens"))


def byte_pairs(spark: SparkSession) -> BytePairs:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return BytePairs(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    pairs = byte_pairs(spark)
    ids = table(spark, data_dir, "documents").select("doc_id", pairs.encode(F.col("text")).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(pairs.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    judged = judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors, by cosine, of every fiftieth vector."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def top_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five other vectors with the highest quantised inner product for every fiftieth vector."""
    return top_inner_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, with equal numbers of documents in all shards."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = ring_shards(docs, ["doc_id"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token files below the checkpoint folder, and list what they hold."""
    path = new_folder(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(table(spark, data_dir, "documents"), path, tokenizer, end_id=2)
    return read_token_files(spark, path, with_ids=False)


def audited_manifest(docs: DataFrame) -> DataFrame:
    """Merkle manifest of all documents, and whether the texts as delivered (`delivered_text`) still prove to belong to it."""
    given = ("doc_id", "source", "lang", "n_chars")
    rows = docs.select(
        "doc_id", F.col("source").alias("tree_key"), F.col("doc_id").alias("order_key"),
        row_digest(*map(F.col, given), F.col("text")).alias("leaf"), row_digest(*map(F.col, given), F.col("delivered_text")).alias("delivered"),
    )
    proof = merkle_proofs(rows).withColumn("folded_root", folded(F.col("delivered"), F.col("proof")))
    return proof.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, and digest the turns and the learned texts that read back from them."""
    read = format_conversations(conversations).withColumn("text", formatted(F.col("segments")))
    read = read.select("conv_id", "text", read_turns(F.col("text")).alias("turns"), learned(F.col("segments")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"),
    )
