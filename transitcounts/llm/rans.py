"""Static range asymmetric numeral system (rANS) over integer symbols, interleaved over many lanes.

Every lane is a coder state of its own; lane i takes symbols i, i + LANES and so on, so one array expression
codes LANES symbols. All lanes share one stream of 32-bit words and one frequency table.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20
LANES = 1024
CHECKPOINT_STEPS = 256
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


class FrequencyTable:
    """Symbol frequencies scaled to 2**20, at least 1 for every symbol that occurs."""

    def __init__(self, counts: np.ndarray):
        """Scale the counts; there can be at most 2**20 different symbols."""
        counts = np.asarray(counts, np.float64)
        size = 1 << SCALE_BITS
        scaled = np.where(counts > 0, np.maximum(1, np.floor(counts * (size / max(counts.sum(), 1)))), 0).astype(np.int64)
        while scaled.any() and (excess := int(scaled.sum()) - size):
            largest = int(scaled.argmax())
            scaled[largest] -= min(excess, max(1, scaled[largest] // 2)) if excess > 0 else excess
        self.frequency = scaled.astype(np.uint64)
        self.start = np.cumsum(self.frequency) - self.frequency
        self.symbol = np.repeat(np.arange(len(scaled), dtype=np.uint32), scaled)


@dataclass
class Checkpoint:
    """From here decoding can begin: lane states, the next word's place, and the part's CRC-32."""

    word: int
    crc32: int
    states: bytes


def encode(symbols: np.ndarray, table: FrequencyTable) -> tuple[list[Checkpoint], bytes]:
    """Words of one block and a checkpoint at every 256 steps (262,144 symbols), the first at its start.

    The coder runs backwards, so that the decoder runs forwards.
    """
    states, words, written = np.full(LANES, _LOW), [], 0
    shift, limit_bits = np.uint64(SCALE_BITS), np.uint64(63 - SCALE_BITS)
    points: list[Checkpoint] = []
    for step in reversed(range(-(-len(symbols) // LANES))):
        part = symbols[step * LANES : (step + 1) * LANES]
        frequency, x = table.frequency[part], states[: len(part)]
        full = x >= frequency << limit_bits
        out = x[full].astype(np.uint32)
        words.append(out)
        written += len(out)
        x = np.where(full, x >> _WORD, x)
        whole = x // frequency
        states[: len(part)] = (whole << shift) + (x - whole * frequency) + table.start[part]
        if step % CHECKPOINT_STEPS == 0:
            own = symbols[step * LANES : (step + CHECKPOINT_STEPS) * LANES]
            points.append(Checkpoint(written, zlib.crc32(own.astype("<u4").tobytes()), states.astype("<u8").tobytes()))
    for point in points:
        point.word = written - point.word
    return points[::-1], np.concatenate([*words[::-1], np.zeros(0, np.uint32)]).astype("<u4").tobytes()


def decode(words: np.ndarray, point: Checkpoint, count: int, table: FrequencyTable) -> np.ndarray:
    """The `count` symbols from a checkpoint up to the next one or the block's end, checked by their CRC-32.

    words: the block's words from `point.word` on.
    """
    states = np.frombuffer(point.states, "<u8").astype(np.uint64)
    symbols, place = np.empty(count, np.uint32), 0
    shift, mask = np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1)
    for first in range(0, count, LANES):
        x = states[: min(LANES, count - first)]
        slot = x & mask
        found = table.symbol[slot]
        x = table.frequency[found] * (x >> shift) + slot - table.start[found]
        low = np.flatnonzero(x < _LOW)
        x[low] = x[low] << _WORD | words[place : place + len(low)]
        place += len(low)
        states[: len(x)] = x
        symbols[first : first + len(x)] = found
    if zlib.crc32(symbols.astype("<u4").tobytes()) != point.crc32:
        raise ValueError("token block is damaged: its checksum does not match")
    return symbols
