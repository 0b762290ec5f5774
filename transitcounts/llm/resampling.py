"""Keep the documents that look most like a target text collection, by importance resampling.

Two generative models, each a distribution over hashed byte n-grams, describe the target texts and all raw
texts. A document's importance weight is the likelihood ratio of the two. Adding Gumbel noise to the log
weights and keeping the k largest draws k documents without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitcounts.llm.storage import shared_table
from transitcounts.llm.text import mix, text_slices

NGRAM_BYTES = 4
BITS = 16


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of each byte n-gram that lies within one text."""
    count = len(data) - NGRAM_BYTES + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    packed = np.zeros(count, np.uint64)
    for k in range(NGRAM_BYTES):
        packed = packed << np.uint64(8) | data[k : k + count]
    lengths = np.maximum(np.diff(offsets) - NGRAM_BYTES + 1, 0)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    places = np.arange(len(rows)) + np.repeat(offsets[:-1] - np.cumsum(lengths) + lengths, lengths)
    return (mix(packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int64)[places], rows


def ngram_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each n-gram bucket occurs in all texts; its size is fixed, whatever the input's."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                total += np.bincount(_ngrams(data, offsets)[0], minlength=1 << BITS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    sums = (
        texts.select(F.col(text_col).cast("string"))
        .mapInArrow(count, "bucket long, n long")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(1 << BITS)
    counts[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return counts


def importance(target: np.ndarray, raw: np.ndarray, strength: float = 50.0, shrink: float = 1.0) -> Callable[[Column], Column]:
    """Log importance weight of a text column, from the n-gram counts of target and raw texts.

    The weight is the mean log ratio over the text's n-grams times `strength`: every text counts as if it
    had that many n-grams, so length alone neither admits nor rejects it. More strength leaves less to chance in a draw. `shrink` pseudo-counts pull
    rare buckets to a ratio of one. Null, empty and very short texts, which hold no n-gram, weigh 0 (as
    likely in either collection), and so does every text if there are no target texts.
    """
    expected = raw * target.sum() / max(raw.sum(), 1)
    ratio = np.log((target + shrink) / (expected + shrink)) * strength

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for first, last, data, offsets in text_slices(texts):
            buckets, rows = _ngrams(data, offsets)
            found = np.bincount(rows, minlength=last - first)
            out.append(np.bincount(rows, ratio[buckets], last - first) / np.maximum(found, 1))
        return pa.array(np.concatenate(out))

    once = weigh.asNondeterministic()  # else a filter on the weight computes it a second time
    return lambda text: once(text.cast("string"))


def gumbel(*key: Column, seed: int = 0) -> Column:
    """Standard Gumbel noise that depends on the key columns alone, so a repeated task draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, column: str, k: int, bins: int = 1024) -> float:
    """The k-th largest value of a double column without nulls, by narrowing a histogram.

    Each pass counts values in equal bins of the interval that holds the answer. Only bin counts reach the
    driver. Ends when the interval holds a single value. Asking for more rows than there are gives the least.
    """
    low, high, above = *values.agg(F.min(column), F.max(column)).first(), 0
    while low is not None and low < high:
        width = (high - low) / bins
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1)) if width > 0 else F.lit(0)
        rows = (
            values.where(F.col(column).between(low, high))
            .groupBy(place.alias("bin"))
            .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
            .orderBy(F.desc("low"))
            .collect()
        )
        for row in rows:
            if above + row.n >= k or row is rows[-1]:
                low, high = row.low, row.high
                break
            above += row.n
    return low


def resample(
    docs: DataFrame, target: DataFrame, share: float = 0.5, id_col: str = "doc_id", text_col: str = "text", strength: float = 50.0, seed: int = 0
) -> DataFrame:
    """Draw a share of the documents in proportion to how much more likely they are as target than as raw text.

    Returns the drawn rows with all their columns, plus `log_weight` and `sample_key` (which replace
    columns of those names). The number drawn is `share` times that of all documents, rounded. Rows that tie with the last
    one drawn, such as repeated rows, are all kept. An empty table gives an empty result.
    """
    weigh = importance(ngram_counts(target, text_col), ngram_counts(docs, text_col), strength)
    keyed = docs.withColumn("log_weight", weigh(F.col(text_col))).withColumn(
        "sample_key", F.col("log_weight") + gumbel(F.col(id_col), seed=seed)
    )
    keys = shared_table(keyed.select("sample_key"))
    size = round(share * keys.count())
    if size <= 0:
        return keyed.limit(0)
    return keyed.where(F.col("sample_key") >= F.lit(kth_largest(keys, "sample_key", size)))
