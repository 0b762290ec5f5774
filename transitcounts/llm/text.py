"""Hashed words of many texts at once, computed on the texts' bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def letters_table() -> np.ndarray:
    """Bytes of words: ASCII letters (lower-cased), digits and all bytes of non-ASCII characters; 0 parts words."""
    table = np.zeros(256, np.uint8)
    for first, last in (("a", "z"), ("0", "9")):
        table[ord(first) : ord(last) + 1] = np.arange(ord(first), ord(last) + 1)
    table[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    table[128:] = np.arange(128, 256)
    return table


def spaced_table() -> np.ndarray:
    """Bytes of words: all but ASCII white space and the zero byte, as they are."""
    table = np.arange(256, dtype=np.uint8)
    table[[9, 10, 11, 12, 13, 32]] = 0
    return table


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about `max_bytes` (a longer text stands alone).

    Yields first row, row after the last, the run's bytes and the rows' byte offsets. Nulls count as
    empty. Bounds the memory that array expressions over the bytes take.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word of the texts in `data`, and the number of the text that holds it.

    A word is a run of bytes that `table` maps to other values than 0. Equal mapped bytes give equal
    hashes wherever they stand, since the hash is a polynomial taken relative to the word's start.
    """
    mapped = table[data]
    inside = np.zeros(len(mapped) + 2, bool)
    inside[1:-1] = mapped > 0
    joins = np.zeros(len(mapped) + 1, bool)
    joins[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | joins))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | joins))
    powers = np.full(len(mapped) + 1, _BASE)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(mapped) + 1, np.uint64)
    np.cumsum(mapped * powers[:-1], out=sums[1:])
    inverse = np.full(len(mapped) + 1, _BASE_INVERSE)
    inverse[0] = 1
    np.cumprod(inverse, out=inverse)
    return mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(offsets, starts, "right") - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each value's information over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def follow(hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of neighbouring word pairs within one text, and their texts."""
    same = texts[1:] == texts[:-1]
    return mix(hashes[:-1] * np.uint64(3) + hashes[1:])[same], texts[1:][same]
