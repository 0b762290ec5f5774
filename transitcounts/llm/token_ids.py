"""Token ids of many texts at once with the tokenizers library, which sees each distinct word once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from tokenizers import Tokenizer

from transitcounts.llm.text import text_slices

SLICE_BYTES = 4 << 20
UNITS_AT_ONCE = 1 << 14


def safe_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions that part the texts into units which tokenize separately as they do together.

    A byte-level BPE piece never goes on from another sign into white space, nor from an ASCII letter into
    an ASCII digit or punctuation mark. So a unit may begin at each such change. Unicode white space counts
    as white space, and so do a few signs that share its first bytes.
    """
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
    spaced = space[data]
    cuts = np.zeros(len(data) + 1, bool)
    cuts[1:-1] = spaced[1:] & ~spaced[:-1]
    last, second, third = data[2:-1], data[1:-2], data[:-3]
    cuts[3:-1] &= ~((third >= 0xE1) & (third <= 0xE3) & np.isin(second, (0x80, 0x81, 0x9A)))
    cuts[2:-1] &= ~((data[:-2] == 0xC2) & np.isin(data[1:-1], (0x85, 0xA0)))
    letter, other = np.zeros(256, bool), np.zeros(256, bool)
    letter[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
    other[33:127] = ~letter[33:127]
    cuts[1:-1] |= letter[data[:-1]] & other[data[1:]]
    cuts[offsets] = True
    return np.flatnonzero(cuts)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given runs, one run after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class TextEncoder:
    """Encodes runs of texts and remembers the ids of up to `max_known` distinct units.

    Natural text repeats its words, so most units need no tokenizer call.
    """

    def __init__(self, tokenizer: Tokenizer, max_known: int = 1_000_000):
        self.tokenizer, self.max_known = tokenizer, max_known
        self.forget()

    def forget(self) -> None:
        self.units = pa.array([], pa.large_binary())
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def places(self, units: pa.Array) -> np.ndarray:
        """Where the ids of each distinct unit are kept, after adding those not seen before."""
        if len(self.units) > self.max_known:
            self.forget()
        place = pc.fill_null(pc.index_in(units, self.units), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        new = np.flatnonzero(place < 0)
        place[new] = len(self.units) + np.arange(len(new))
        added, ids, counts = units.take(pa.array(new)), [self.ids], [self.lengths]
        for first in range(0, len(added), UNITS_AT_ONCE):
            words = added.slice(first, UNITS_AT_ONCE).cast(pa.large_string()).to_pylist()
            found = [unit.ids for unit in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            ids.append(np.fromiter(chain.from_iterable(found), np.int32, lengths.sum()))
            counts.append(lengths)
        self.ids, self.lengths = np.concatenate(ids), np.concatenate(counts)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.units = pa.concat_arrays([self.units, added])
        return place

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of a run of texts, one after the other, and the number of ids of each text; null counts as empty."""
        for _, _, data, offsets in text_slices(texts, SLICE_BYTES):
            cuts = safe_cuts(data, offsets)
            units = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
            coded = units.dictionary_encode()
            unit = self.places(coded.dictionary)[coded.indices.to_numpy()]
            ends = np.concatenate([[0], np.cumsum(self.lengths[unit])])
            yield self.ids[spans(self.starts[unit], self.lengths[unit])], np.diff(ends[np.searchsorted(cuts, offsets)])


@lru_cache(maxsize=2)
def shipped_encoder(file: str) -> TextEncoder:
    """An encoder by a tokenizer file sent to the executors; special tokens in a text are ordinary text."""
    tokenizer = Tokenizer.from_file(SparkFiles.get(file))
    tokenizer.encode_special_tokens = True
    return TextEncoder(tokenizer)
