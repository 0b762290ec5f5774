"""Toxicity scores from a logistic regression that is held to treat identity groups alike."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitcounts.llm.text import letters_table, text_slices, word_hashes

# Terms that name a group of people without judging it. Terms of one line stand for each other
# when a labelled text is rewritten.
IDENTITY_GROUPS = (
    ("women", "men"),
    ("woman", "man"),
    ("black", "white", "asian", "latino"),
    ("gay", "lesbian", "straight", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("deaf", "blind", "disabled"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos"),
)


def _buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int32)


def _word_buckets(words: Sequence[str], bits: int) -> list[int]:
    column = pa.array([w.lower() for w in words], pa.string())
    (_, _, data, offsets), = text_slices(column, 1 << 30)
    return _buckets(word_hashes(data, offsets, letters_table())[0], bits).tolist()


def present_words(text: Column, bits: int) -> Column:
    """Distinct hash buckets of the words in each text, as an array; an empty array for no words."""

    @F.arrow_udf("array<int>")
    def buckets(texts: pa.Array) -> pa.Array:
        values, counts = [], []
        for first, last, data, offsets in text_slices(texts):
            hashes, rows = word_hashes(data, offsets, letters_table())
            pairs = np.unique(rows.astype(np.int64) << bits | _buckets(hashes, bits))
            values.append((pairs & ((1 << bits) - 1)).astype(np.int32))
            counts.append(np.bincount(pairs >> bits, minlength=last - first))
        if not counts:
            return pa.array([], pa.list_(pa.int32()))
        ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values)))

    return buckets(text)


class _Rows:
    """Sparse 0/1 rows: the features each row has."""

    def __init__(self, features: Sequence[np.ndarray], width: int):
        self.row = np.repeat(np.arange(len(features)), [len(f) for f in features])
        self.feature = np.concatenate([*features, np.zeros(0, np.int64)]).astype(np.int64)
        self.shape = len(features), width

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.feature], self.shape[0])

    def back(self, residual: np.ndarray) -> np.ndarray:
        return np.bincount(self.feature, residual[self.row], self.shape[1])


def fit_weights(
    features: Sequence[np.ndarray],
    labels: np.ndarray,
    swaps: dict[int, Sequence[int]],
    width: int,
    fairness: float = 10.0,
    penalty: float = 1.0,
    least_texts: int = 3,
    least_ratio: float = 1.0,
    steps: int = 150,
) -> tuple[np.ndarray, float]:
    """Fit weights per feature and a bias on rows of feature sets.

    Each row that holds a feature of `swaps` is rewritten once per alternative, and `fairness` times
    the squared difference between the row's score and each rewritten row's is added to the loss. That
    pulls identity terms to equal weights, so that naming a group moves no score. Columns are scaled by
    how unevenly the labels hold them (log-count ratio), which lets few labels suffice. Features in fewer
    than `least_texts` rows or with a ratio below `least_ratio` get no weight, but identity terms always
    may. Without both labels the weights are 0 and the bias is the log-odds of the labels, smoothed.
    """
    labels = np.asarray(labels, float)
    rows = _Rows(features, width)
    positives, total = labels.sum(), len(labels)
    prior = float(np.log((positives + 1) / (total - positives + 1)))
    if not 0 < positives < total:
        return np.zeros(width), prior
    with_label, seen = rows.back(labels), rows.back(np.ones(total))
    scale = np.log((with_label + 0.5) / (positives + 1)) - np.log((seen - with_label + 0.5) / (total - positives + 1))
    scale = np.where((seen >= least_texts) & (np.abs(scale) >= least_ratio), np.abs(scale), 0.0)
    for term in swaps:
        scale[term] = max(scale[term], 1.0)
    features = [found[scale[found] > 0] for found in features]
    rows = _Rows(features, width)

    before, after = [], []
    for found in features:
        for term in swaps.keys() & set(found.tolist()):
            for other in swaps[term]:
                before.append(found)
                after.append(np.append(found[found != term], other))
    origin, changed = _Rows(before, width), _Rows(after, width)
    share = fairness / max(1, len(before))

    weights, bias = np.zeros(width), prior
    rate, momentum, speed = 0.1, np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        scaled = weights * scale
        error = 1 / (1 + np.exp(-np.clip(rows.dot(scaled) + bias, -50, 50))) - labels
        gradient = rows.back(error) / total
        if before:
            gap = origin.dot(scaled) - changed.dot(scaled)
            gradient += 2 * share * (origin.back(gap) - changed.back(gap))
        full = np.append(gradient * scale + penalty * weights / total, error.mean())
        momentum = 0.9 * momentum + 0.1 * full
        speed = 0.99 * speed + 0.01 * full**2
        change = rate * (momentum / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return weights * scale, float(bias)


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", max_labelled: int = 20_000
) -> DataFrame:
    """`text` and `label` of at most `max_labelled` documents with a label of 0 or 1, chosen by a hash of the id.

    The bound keeps the model's training data small however many labels there are. Ids and labels are
    chosen first, so that only the chosen texts move.
    """
    chosen = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("label"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64(id_col), id_col, "label").limit(max_labelled))
    return docs.select(id_col, F.col(text_col).alias("text")).join(chosen, id_col).select("text", "label")


def toxicity_scorer(labelled: DataFrame, identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS, bits: int = 18, **fit):
    """Learn from labelled texts; return a function from a text column to a score column (0 to 1).

    labelled: `text` and a `label` of 0 or 1, such as `labelled_texts` gives. Only the distinct words of a text
    count: null and empty texts score the bias, repeated texts score alike, and texts of any length are
    read whole.
    """
    chosen = labelled.select(present_words(F.coalesce("text", F.lit("")), bits).alias("words"), "label").toArrow()
    features = [np.asarray(x, np.int64) for x in chosen["words"].to_pylist()]
    swaps: dict[int, list[int]] = {}
    for group in identity_groups:
        terms = _word_buckets(group, bits)
        for term in terms:
            swaps[term] = [x for x in terms if x != term]
    weights, bias = fit_weights(features, chosen["label"].to_numpy(), swaps, 1 << bits, **fit)
    weights = weights.astype(np.float32)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for first, last, data, offsets in text_slices(texts):
            hashes, rows = word_hashes(data, offsets, letters_table())
            words = _buckets(hashes, bits)
            told = weights[words] != 0
            pairs = np.unique(rows[told].astype(np.int64) << bits | words[told])
            logit = np.bincount(pairs >> bits, weights[pairs & ((1 << bits) - 1)], last - first) + bias
            out.append(1 / (1 + np.exp(-np.clip(logit, -50, 50))))
        return pa.array(np.concatenate(out))

    return lambda column: score(column)
