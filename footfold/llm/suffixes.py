"""Suffix arrays of byte strings by induced sorting, and their common prefixes.

Suffixes smaller than the next one are S, the others L. An S suffix after an L one
starts a section that runs to the next such start. Sections are sorted and named,
and pairs of names are sorted again until the starts are in order. That order
induces the order of all L suffixes, and this the order of all S suffixes. Whole
buckets of suffixes with the same first byte are induced at once.
"""

from __future__ import annotations

import numpy as np


def _kinds(text: np.ndarray) -> np.ndarray:
    """True for S suffixes. The last one is L: the end is smaller than any byte."""
    rise = np.zeros(len(text), np.int8)
    rise[:-1] = np.sign(text[1:].astype(np.int16) - text[:-1])
    rise[-1] = -1
    place = np.where(rise != 0, np.arange(len(text)), len(text))
    return rise[np.minimum.accumulate(place[::-1])[::-1]] > 0


def _ranks(order: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Rank of each item: the place where its run of equals starts."""
    rank = np.empty(len(order), np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    return rank


def _section_names(text: np.ndarray, is_s: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sections in order, which differ from the one before, and their names; seven bytes at a time."""
    width, pad = 7, np.zeros(8, np.uint64)
    symbols = np.concatenate([(text.astype(np.uint64) + np.uint64(1)) * np.uint64(2) + is_s, pad])
    size = np.append(starts[1:] + 1, len(text)) - starts

    def keys(items: np.ndarray, step: int) -> np.ndarray:
        key = np.zeros(len(items), np.uint64)
        for i in range(step * width, (step + 1) * width):
            symbol = symbols[np.minimum(starts[items] + i, len(text))]
            key = key * np.uint64(514) + np.where(i < size[items], symbol, np.uint64(0))
        return key

    key = keys(np.arange(len(starts)), 0)
    order = np.argsort(key, kind="stable")
    fresh = np.append(True, key[order][1:] != key[order][:-1])
    rank, step = _ranks(order, fresh), 1
    while True:
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        places = np.flatnonzero(tied)
        places = places[np.isin(rank[order[places]], rank[order[places[size[order[places]] > step * width]]])]
        if len(places) == 0:
            return order, fresh, rank
        items = order[places]
        key = keys(items, step)
        by = np.lexsort((key, rank[items]))
        items, key = items[by], key[by]
        fresh[places] |= np.append(True, key[1:] != key[:-1])
        order[places] = items
        rank, step = _ranks(order, fresh), step + 1


def _sorted_starts(text: np.ndarray, is_s: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Section starts in the order of their suffixes."""
    order, fresh, rank = _section_names(text, is_s, starts)
    width, count = 1, len(starts)
    while True:
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        places = np.flatnonzero(tied)
        if len(places) == 0:
            return starts[order]
        items = order[places]
        follow = items + width
        key = rank[items] * (count + 1) + np.where(follow < count, rank[np.minimum(follow, count - 1)] + 1, 0)
        by = np.argsort(key, kind="stable")
        order[places], key = items[by], key[by]
        fresh[places] = np.append(True, key[1:] != key[:-1])
        rank[order[places]] = np.maximum.accumulate(np.where(fresh[places], places, 0))
        width *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (bytes), smallest suffix first."""
    count = len(text)
    if count < 2:
        return np.arange(count)
    is_s = _kinds(text)
    starts = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1
    starts = _sorted_starts(text, is_s, starts) if len(starts) else starts
    sizes = np.bincount(text, minlength=256)
    ends = np.cumsum(sizes)
    heads, tails = ends - sizes, ends.copy()
    found = np.empty(count, np.int32)
    bounds = np.searchsorted(text[starts], np.arange(257))

    def put(suffixes: np.ndarray, kind: bool) -> None:
        """Place those just before ``suffixes`` that are of this kind, L from the front of buckets, S from the back."""
        before = suffixes[suffixes > 0] - 1
        before = before[is_s[before] == kind]
        if len(before) == 0:
            return
        first = text[before]
        by = np.argsort(first, kind="stable")
        sizes = np.bincount(first, minlength=256)
        turn = np.arange(len(before)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        if kind:
            found[tails[first[by]] - 1 - turn] = before[by]
            np.subtract(tails, sizes, out=tails)
        else:
            found[heads[first[by]] + turn] = before[by]
            np.add(heads, sizes, out=heads)

    put(np.array([count]), False)
    for byte in np.flatnonzero(sizes):
        done = ends[byte] - sizes[byte]
        while done < heads[byte]:
            done, low = heads[byte], done
            put(found[low:done], False)
        put(starts[bounds[byte] : bounds[byte + 1]], False)
    for byte in np.flatnonzero(sizes)[::-1]:
        done = ends[byte]
        while done > tails[byte]:
            done, high = tails[byte], done
            put(found[done:high][::-1], True)
        put(found[ends[byte] - sizes[byte] : heads[byte]][::-1], True)
    return found


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, by its start, the bytes it shares with the one before it in ``order``.

    If the bytes in front of both are equal, the suffix one byte earlier shares
    one byte more. Only the other suffixes are compared, eight bytes at a time.
    """
    count = len(text)
    before = np.full(count, -1, np.int64)
    before[order[1:]] = order[:-1]
    own = np.arange(count)
    derived = (own > 0) & (before > 0)
    derived[derived] = text[own[derived] - 1] == text[before[derived] - 1]
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    left = np.flatnonzero(~derived & (before >= 0))
    right = before[left]
    shared, active = np.zeros(len(left), np.int64), np.arange(len(left))
    while len(active):
        a, b = left[active] + shared[active], right[active] + shared[active]
        differ = words[a] != words[b]
        same = np.where(differ.any(axis=1), differ.argmax(axis=1), 8)
        room = count - np.maximum(a, b)
        shared[active] += np.minimum(same, room)
        active = active[(same == 8) & (room > 8)]
    result = np.zeros(count, np.int64)
    result[left] = shared
    source = np.maximum.accumulate(np.where(derived, 0, own))
    return np.where(derived, result[source] - (own - source), result)
