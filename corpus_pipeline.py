"""From raw documents to token ids: filter, de-duplicate, mix and encode a text collection.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet and read again
as the next stage's documents. Null and empty texts pass through every stage like others and have no token ids, and copies
of a text count as near duplicates. All stages but the last return the documents' own columns, whatever they are called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitcounts.llm import jobs
from transitcounts.llm.mixing import mix, words
from transitcounts.llm.simhash import without_near_duplicates
from transitcounts.llm.storage import shared_table
from transitcounts.session import table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    score = jobs.toxicity_model(docs, table(spark, data_dir, "labels"))
    return docs.where(score(F.col("text")) < jobs.TOXIC_FROM)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a sample drawn towards good texts keeps."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return jobs.resample_quality(rows, table(spark, data_dir, "labels")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice, so that no source dominates."""
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"))
    return mix(rows, tokens=words(F.col("row.text")), max_passes=2.0).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, checked to decode to the text's bytes."""
    pairs = jobs.byte_pairs(spark)
    text = F.coalesce(F.col("text"), F.lit(""))
    encoded = docs.withColumn("token_ids", pairs.encode(text))
    same = pairs.decode(F.col("token_ids")) == text.cast("binary")
    checked = F.when(same, F.col("token_ids")).otherwise(F.raise_error(F.lit("token ids do not decode to the text")).cast("array<int>"))
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), checked.alias("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_low_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = shared_table(stage(spark, docs, data_dir))
    return docs
