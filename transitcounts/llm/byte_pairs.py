"""Byte-level BPE token ids of texts, and the texts' bytes back from ids, with the tiktoken library."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Pieces that byte pairs never cross: English contractions, then runs of letters, of digits and of other
# signs, each with a leading space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_TEXT = 1 << 16
_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\n\r])")


@lru_cache(maxsize=4)
def _encoding(file: str, pattern: str) -> tiktoken.Encoding:
    with open(SparkFiles.get(file), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return tiktoken.Encoding(file, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def cut(text: str, length: int = LONG_TEXT) -> Iterator[str]:
    """Parts of at least `length` characters that tokenize separately as they do together.

    White space only ever begins a piece of the split pattern or fills it, so a piece always ends where
    white space follows another sign. A text without such a place stays whole.
    """
    start = 0
    while found := _BOUNDARY.search(text, start + length):
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


class BytePairs:
    """Encode and decode columns by one local rank file (lines of a base64 token and its rank).

    The file is sent to every executor once per session. Null texts encode like empty ones, to no ids;
    null ids decode to no bytes.
    """

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
        spark.sparkContext.addFile(rank_file)
        self.file, self.pattern = rank_file.rstrip("/").rpartition("/")[2], pattern

    def encode(self, text: Column) -> Column:
        """Token ids as array<int>; strings that look like special tokens are ordinary text."""
        file, pattern = self.file, self.pattern

        @F.arrow_udf("array<int>")
        def ids(texts: pa.Array) -> pa.Array:
            encode, found, ends, last = _encoding(file, pattern).encode_ordinary, [np.zeros(0, np.int32)], [0], None
            for text in texts.to_pylist():
                if text != last or last is None:  # neighbouring copies are encoded once
                    parts, last = [np.array(encode(part), np.int32) for part in cut(text or "")], text
                found += parts
                ends.append(ends[-1] + sum(map(len, parts)))
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))

        return ids(text.cast("string"))

    def decode(self, ids: Column) -> Column:
        """The bytes that the ids stand for; they need not be valid UTF-8, as a token may end inside a character."""
        file, pattern = self.file, self.pattern

        @F.arrow_udf("binary")
        def text(rows: pa.Array) -> pa.Array:
            decode = _encoding(file, pattern).decode_bytes
            return pa.array([decode(row.values.to_pylist() if row.is_valid else []) for row in rows], pa.binary())

        return text(ids)
