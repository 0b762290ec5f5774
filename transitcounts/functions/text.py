"""Station-name normalisation and similarity."""

from __future__ import annotations

import difflib
import heapq
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Characters kept by the normalisation besides Unicode white space.
_KEEP = "a-z0-9äöüß"
# Abbreviations expanded after cleaning, in this order: "hbf" first, then "bf".
ABBREVIATIONS = [("hbf", "hauptbahnhof"), ("bf", "bahnhof")]


def normalize_name(name: Column) -> Column:
    """Lower-case, trim, keep only a-z 0-9 ä ö ü ß and white space, expand abbreviations."""
    s = F.lower(name)
    s = F.regexp_replace(s, r"(?U)^\s+|\s+$", "")
    s = F.regexp_replace(s, rf"(?U)[^{_KEEP}\s]", "")
    for short, long in ABBREVIATIONS:
        s = F.replace(s, F.lit(short), F.lit(long))
    return s


def numbered_characters(text: Column) -> Column:
    """The text's characters, each with its count so far ("ana": a1, n1, a2), so that sets of them compare as multisets."""
    letters = F.filter(F.split(text, ""), lambda c: c != "")
    return F.transform(letters, lambda c, i: F.concat(
        c, F.size(F.filter(F.slice(letters, 1, i + 1), lambda other: other == c)).cast("string")))


def _ratio(a: str, b: str) -> float:
    return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


def character_counts(texts: Sequence[str], alphabet: dict[str, int]) -> np.ndarray:
    """How often each text holds each character of the alphabet."""
    counts = np.zeros((len(texts), len(alphabet)), np.int32)
    for row, text in zip(counts, texts):
        for c in text:
            row[alphabet[c]] += 1
    return counts


def numbered_texts(texts: Sequence[str], alphabet: dict[str, int]) -> np.ndarray:
    """The texts' characters as numbers: a row for each place, a column for each text. Shorter texts end in `len(alphabet)`."""
    numbers = np.full((max(map(len, texts), default=0), len(texts)), len(alphabet), np.int32)
    for i, text in enumerate(texts):
        numbers[: len(text), i] = [alphabet[c] for c in text]
    return numbers


def common_subsequences(query: str, texts: np.ndarray, alphabet: dict[str, int]) -> np.ndarray:
    """Length of the longest common subsequence of a query of at most 64 characters and each of the `numbered_texts`.

    A word of bits for each text marks the query's characters that lengthen no common subsequence yet (Hyyrö's method).
    """
    places = np.zeros(len(alphabet) + 1, np.uint64)
    for i, c in enumerate(query):
        places[alphabet[c]] |= np.uint64(1 << i)
    free = np.full(texts.shape[1], ~np.uint64(0))
    for characters in texts:
        met = free & places[characters]
        free = (free + met) | (free - met)
    return np.bitwise_count(~free)


def similar_names(queries: Sequence[str], names: Sequence[str], above: float, most: int) -> Iterator[tuple[str, str, float]]:
    """Query, name and similarity of all pairs above a score that can be among the `most` best distinct names of their query.

    Shared characters bound the similarity, and so does the longest common subsequence, since the matched blocks form one.
    Names are compared in descending order of this bound, until it falls below the last of the best scores so far; equal
    scores are all kept.
    """
    alphabet = {c: i for i, c in enumerate(sorted(set("".join(queries)) | set("".join(names))))}
    held, lengths = np.ascontiguousarray(character_counts(names, alphabet).T), np.array([len(name) for name in names])
    numbered = numbered_texts(names, alphabet)
    for query in queries:
        total = lengths + len(query)
        shared = sum((np.minimum(held[alphabet[c]], n) for c, n in Counter(query).items()), np.zeros(len(names), np.int32))
        possible = np.flatnonzero((2 * shared > above * total) | (total == 0))
        if len(query) <= 64:
            shared[possible] = common_subsequences(query, numbered[:, possible], alphabet)
        bound = np.where(total > 0, 2.0 * shared / np.maximum(total, 1), 1.0)
        possible = possible[bound[possible] > above]
        matcher, best = difflib.SequenceMatcher(None, "", query, autojunk=False), []
        for i in possible[np.argsort(-bound[possible], kind="stable")]:
            if len(best) == most and bound[i] < best[0]:
                break
            matcher.set_seq1(names[i])
            score = matcher.ratio()
            if score > above:
                (heapq.heappush if len(best) < most else heapq.heappushpop)(best, score)
                yield query, names[i], score


@pandas_udf(DoubleType())
def similarity(station: pd.Series, query: pd.Series) -> pd.Series:
    """Ratcliff/Obershelp similarity 2M/T, station first, query second (Arrow-batched)."""
    return pd.Series([_ratio(a, b) for a, b in zip(station, query)], dtype="float64")


# Keeps a filter on the score from computing every score a second time.
similarity = similarity.asNondeterministic()
