"""Word n-grams of a run of texts, interned in an open-addressed table.

The words of all texts are laid out in one buffer with one space after each, so
that an n-gram is a range of bytes. Each occurrence looks for its slot by a
64-bit xxHash; a slot with the same hash counts as the same n-gram only if the
bytes are equal.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from footfold.llm.hashing import text_bytes, words_of

# Constants of XXH64.
PRIME_1, PRIME_2, PRIME_3 = np.uint64(0x9E3779B185EBCA87), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
PRIME_4, PRIME_5 = np.uint64(0x85EBCA77C2B2AE63), np.uint64(0x27D4EB2F165667C5)
STRIPE = 32  # longer inputs are hashed in stripes


@dataclass
class Grams:
    """N-grams of a run of texts: occurrence i belongs to text ``row[i]`` and to slot ``slot[i]``.

    Slot s holds the n-gram ``data[start[s]:end[s]]``, which occurs ``count[s]`` times; free slots have a count of 0.
    """

    data: np.ndarray
    row: np.ndarray
    slot: np.ndarray
    start: np.ndarray
    end: np.ndarray
    count: np.ndarray
    words: np.ndarray  # number of words of each text

    def distinct(self) -> tuple[np.ndarray, list[bytes]]:
        """Slots in use and their n-grams."""
        used, data = np.flatnonzero(self.count), self.data.tobytes()
        return used, [data[a:b] for a, b in zip(self.start[used].tolist(), self.end[used].tolist())]


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _short_xxh64(rows: np.ndarray) -> np.ndarray:
    """XXH64 (seed 0) of byte rows of one length under ``STRIPE``."""
    length = rows.shape[1]
    h = np.full(len(rows), PRIME_5 + np.uint64(length))
    at = 0
    for at in range(0, length - 7, 8):
        lane = np.ascontiguousarray(rows[:, at : at + 8]).view("<u8")[:, 0]
        h = _turn(h ^ (_turn(lane * PRIME_2, 31) * PRIME_1), 27) * PRIME_1 + PRIME_4
    at = length // 8 * 8
    if length - at >= 4:
        lane = np.ascontiguousarray(rows[:, at : at + 4]).view("<u4")[:, 0].astype(np.uint64)
        h = _turn(h ^ (lane * PRIME_1), 23) * PRIME_2 + PRIME_3
        at += 4
    for at in range(at, length):
        h = _turn(h ^ (rows[:, at].astype(np.uint64) * PRIME_5), 11) * PRIME_1
    h = (h ^ (h >> np.uint64(33))) * PRIME_2
    h = (h ^ (h >> np.uint64(29))) * PRIME_3
    return h ^ (h >> np.uint64(32))


def xxh64(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """XXH64 (seed 0) of data[start:end] for each pair of bounds."""
    found, length = np.zeros(len(start), np.uint64), np.minimum(end - start, STRIPE).astype(np.uint8)
    order = np.argsort(length, kind="stable")
    cuts = np.searchsorted(length[order], np.arange(STRIPE + 2))
    for size in range(STRIPE):
        mine = order[cuts[size] : cuts[size + 1]]
        if len(mine):
            found[mine] = _short_xxh64(data[start[mine, None] + np.arange(size)])
    for i in order[cuts[STRIPE] :].tolist():
        found[i] = xxhash.xxh64_intdigest(data[start[i] : end[i]].tobytes())
    return found


def _same_bytes(data: np.ndarray, start: np.ndarray, end: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether two ranges hold the same bytes, for pairs of range numbers; no range is empty."""
    size = end[one] - start[one]
    same = size == end[two] - start[two]
    one, two, size = one[same], two[same], size[same]
    if len(size):
        first = np.cumsum(size) - size
        step = np.arange(size.sum()) - np.repeat(first, size)
        equal = data[np.repeat(start[one], size) + step] == data[np.repeat(start[two], size) + step]
        same[same] = np.logical_and.reduceat(equal, first)
    return same


def intern_grams(texts: pa.Array, separators: bytes, lower: bool = True, size: int = 1) -> Grams:
    """All runs of 1 to ``size`` consecutive words of each text. Null texts have none.

    Words are what lies between ``separators``; ``lower`` turns A-Z into a-z first.
    """
    data, bounds = text_bytes(texts)
    if lower:
        small = np.arange(256, dtype=np.uint8)
        small[65:91] += 32
        data = small[data]
    words = words_of(data, bounds, separators)
    length = words.end - words.start
    first = np.cumsum(length + 1) - length - 1
    joined = np.full(int(length.sum()) + len(length), 32, np.uint8)
    inside = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    joined[np.repeat(first, length) + inside] = data[np.repeat(words.start, length) + inside]
    start, end, row = [], [], []
    for more in range(size):
        whole = np.flatnonzero(words.row[more:] == words.row[: len(words.row) - more])
        start.append(first[whole])
        end.append((first + length)[whole + more])
        row.append(words.row[whole])
    start, end, row = np.concatenate(start), np.concatenate(end), np.concatenate(row)

    keys = xxh64(joined, start, end)
    slots = 1 << max(4, (2 * len(keys)).bit_length())
    owner, slot = np.full(slots, -1), (keys & np.uint64(slots - 1)).astype(np.int64)
    left = np.arange(len(keys))
    while len(left):
        free = owner[slot[left]] < 0
        owner[slot[left[free]]] = left[free]  # of several for one slot, the last one stays
        holder = owner[slot[left]]
        other = keys[holder] != keys[left]
        check = np.flatnonzero(~other & (holder != left))
        other[check] = ~_same_bytes(joined, start, end, holder[check], left[check])
        left = left[other]
        slot[left] = (slot[left] + 1) & (slots - 1)
    taken = np.maximum(owner, 0)
    none = np.zeros(slots, np.int64)
    bounds = (start[taken], end[taken]) if len(keys) else (none, none)
    return Grams(joined, row, slot, *bounds, np.bincount(slot, minlength=slots), np.diff(words.first))
