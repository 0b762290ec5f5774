"""Compressed token-id files: a text collection as one long sequence of ids in document order.

A file set is a folder with two Parquet tables. `frequencies` has how often each id occurs. `blocks` has
independent rANS blocks of whole documents: the documents' ids and lengths, checkpoints with checksums,
and the coded words. Any checkpoint can be decoded without what stands before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitcounts.llm.rans import CHECKPOINT_STEPS, LANES, Checkpoint, FrequencyTable, decode, encode
from transitcounts.llm.storage import shared_table
from transitcounts.llm.token_ids import shipped_encoder

BLOCK_TOKENS = 1 << 20
BLOCK_SCHEMA = """part int, block int, n_tokens long, doc_ids array<long>, lengths array<long>,
    checkpoints array<struct<word: long, crc32: long, states: binary>>, words binary"""


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every text with `end_id` appended, as little-endian unsigned integers in one binary `ids`.

    The integers have 16 bits if all ids of the vocabulary fit, else 32; `wide` tells which.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    file = tokenizer_file.rstrip("/").rpartition("/")[2]

    @F.arrow_udf("struct<wide: boolean, ids: binary>")
    def encode_all(texts: pa.Array) -> pa.Array:
        encoder, found = shipped_encoder(file), []
        wide = max(encoder.tokenizer.get_vocab_size(), end_id + 1) > 1 << 16
        kind = "<u4" if wide else "<u2"
        for ids, counts in encoder.encode(texts):
            ends = np.cumsum(counts)
            data = np.insert(ids, ends, end_id).astype(kind).tobytes()
            bounds = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]) * np.dtype(kind).itemsize
            found += [data[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        return pa.StructArray.from_arrays([pa.array([wide] * len(found), pa.bool_()), pa.array(found, pa.binary())], ["wide", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), encode_all(F.col(text_col).cast("string")).alias("t")).select("doc_id", "t.*")


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[int | None, np.ndarray]]:
    for doc_id, wide, ids in zip(*(batch.column(k) for k in range(3))):
        yield doc_id.as_py(), np.frombuffer(ids.as_buffer(), "<u4" if wide.as_py() else "<u2").astype(np.uint32)


def _frequencies(tokens: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            counts = np.bincount(np.concatenate([ids for _, ids in _documents(batch)]))
            total = np.pad(total, (0, max(0, len(counts) - len(total))))
            total[: len(counts)] += counts
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["token", "n"])

    return tokens.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _table(frequencies: DataFrame) -> FrequencyTable:
    """The shared table; its size is bounded by the vocabulary, not by the texts."""
    found = frequencies.toArrow()
    counts = np.zeros(int(found["token"].to_numpy().max(initial=-1)) + 1, np.int64)
    counts[found["token"].to_numpy()] = found["n"].to_numpy()
    return FrequencyTable(counts)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write them to a new folder in ascending order of their ids.

    Null texts count as empty, and every document has at least the end id. Documents with a null or a repeated
    id are all written, the null ones first. A text of any length lies in one block, which grows with it.
    An empty table gives files without rows.
    """
    spark = docs.sparkSession
    staged = shared_table(tokenized(docs, tokenizer_file, end_id, id_col, text_col))
    _frequencies(staged).coalesce(1).write.parquet(f"{path}/frequencies")
    table = spark.sparkContext.broadcast(_table(spark.read.parquet(f"{path}/frequencies")))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, waiting, size = TaskContext.get().partitionId(), 0, [], 0

        def coded() -> pa.RecordBatch:
            points, words = encode(np.concatenate([ids for _, ids in waiting]), table.value)
            row = {
                "part": part, "block": block, "n_tokens": size, "doc_ids": [i for i, _ in waiting],
                "lengths": [len(ids) for _, ids in waiting], "checkpoints": [vars(point) for point in points], "words": words,
            }
            return pa.RecordBatch.from_pylist([row], BLOCKS)

        for batch in batches:
            for document in _documents(batch):
                waiting.append(document)
                size += len(document[1])
                if size >= BLOCK_TOKENS:
                    yield coded()
                    block, waiting, size = block + 1, [], 0
        if waiting:
            yield coded()

    ordered = staged.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks")


BLOCKS = pa.schema(
    [
        ("part", pa.int32()), ("block", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("checkpoints", pa.list_(pa.struct([("word", pa.int64()), ("crc32", pa.int64()), ("states", pa.binary())]))),
        ("words", pa.binary()),
    ]
)


def block_ids(row: dict, table: FrequencyTable) -> np.ndarray:
    """All ids of one block, checkpoint by checkpoint."""
    words, step = np.frombuffer(row["words"], "<u4"), CHECKPOINT_STEPS * LANES
    parts = [
        decode(words[point["word"] :], Checkpoint(**point), min(step, row["n_tokens"] - k * step), table)
        for k, point in enumerate(row["checkpoints"])
    ]
    return np.concatenate([*parts, np.zeros(0, np.uint32)])


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document of a file set: `doc_id`, `start` (ids of all documents before it), `n_tokens`, `ids_crc32`, `ids`.

    The checksum is that of the document's ids as little-endian unsigned 32-bit integers. `ids`, an
    array<int>, is left out without `with_ids`.
    """
    table = spark.sparkContext.broadcast(_table(spark.read.parquet(f"{path}/frequencies")))
    blocks = spark.read.parquet(f"{path}/blocks")
    # Starts need two running sums: over the parts, of which there is one per written file, and over a part's blocks.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("in_part"))
        .join(parts.select("part", before.alias("before")), "part")
        .select("part", "block", (F.col("before") + F.col("in_part")).alias("start"))
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids, lengths = block_ids(row, table.value).astype("<u4"), np.array(row["lengths"])
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[end - length : end].tobytes()) for end, length in zip(ends, lengths)]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(columns)])

    return blocks.join(starts, ["part", "block"]).mapInArrow(documents, schema)
