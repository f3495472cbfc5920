"""Array helpers for text: words of many texts at once, and hashes of their windows.

Texts arrive as Arrow string arrays, so their UTF-8 bytes lie in one buffer and
NumPy works on all of them together. Hashes are 64-bit polynomials taken from
running sums; two hashes under different bases make a 128-bit one.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = (9, 10, 11, 12, 13, 32)
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
KEPT_POWERS = 1 << 20


@dataclass
class Words:
    """Words of a run of texts; word i is data[start[i]:end[i]] and belongs to row[i]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray  # index of each row's first word, and the number of words at the end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the bounds of each one; a null text is empty."""
    texts = pa.array([], pa.large_string()) if len(texts) == 0 else texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def words_of(data: np.ndarray, bounds: np.ndarray, separators: Iterable[int] = SPACES) -> Words:
    """Split at separator bytes, by default ASCII white space; a word never spans two texts."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = table[data]
    opens, closes = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = solid[1:-1][edges]
    closes[edges - 1] = solid[1:-1][edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(start, bounds)
    return Words(data, start, end, np.repeat(np.arange(len(bounds) - 1), np.diff(first)), first)


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for factor in (base, pow(base, -1, 1 << 64)):
        power = np.full(size, factor, np.uint64)
        power[0] = 1
        both.append(np.cumprod(power, dtype=np.uint64))
    return both[0], both[1]


@lru_cache(maxsize=len(BASES))
def _kept_powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(base, KEPT_POWERS)


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64: at least ``size`` of each.

    Python workers live on between tasks, so only short arrays are kept.
    """
    return _kept_powers(base) if size <= KEPT_POWERS else _powers(base, size)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (changes x)."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(33)
    return x


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for each pair of bounds; values are 64-bit."""
    power, inverse = powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], dtype=np.uint64, out=sums[1:])
    found = (sums[end] - sums[start]) * inverse[start]
    found += (end - start).astype(np.uint64)
    return mix(found)


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64))


def word_hashes(words: Words, base: int = BASES[0]) -> np.ndarray:
    return range_hashes(byte_values()[words.data], words.start, words.end, base)


def window_hashes(values: np.ndarray, width: int, base: int = BASES[0]) -> np.ndarray:
    """Hash of each run of width values, by its first position."""
    count = len(values) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    power, inverse = powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], dtype=np.uint64, out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * inverse[:count])


def covered(length: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of length positions lie in at least one range."""
    steps = np.bincount(start, minlength=length + 1)[: length + 1] - np.bincount(end, minlength=length + 1)[: length + 1]
    return np.cumsum(steps)[:length] > 0
