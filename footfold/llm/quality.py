"""Quality rules for documents, from counts and from a suffix array of each text's words.

The suffix array of a text orders all its word suffixes. Neighbours in that
order share the longest prefixes, so the common-prefix lengths give every
maximal repeated passage. Their union says how much of a text is repetition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfold.llm.batches import with_text_columns
from footfold.llm.hashing import BASES, Words, byte_values, covered, range_hashes, text_bytes, word_hashes, words_of
from footfold.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8
SHORT_REPEAT_WORDS = 4
FIELDS = [T.StructField(name, T.LongType()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")]
FIELDS += [T.StructField(name, T.BooleanType()) for name in ("base_failed", "kept")]


def longest_matches(words: Words) -> np.ndarray:
    """For each word, how many words from there on also occur elsewhere in its text.

    Suffixes are sorted by their first word, then by twice as many words each
    time; only those that still tie are sorted again. The ranks of every step
    are kept, and from them the common prefix of neighbours is read off, longest
    step first.
    """
    count = len(words.start)
    if count == 0:
        return np.zeros(0, np.int64)
    index = np.arange(count)
    last = words.first[1:][words.row]
    hashes = word_hashes(words)
    order = np.lexsort((hashes, words.row))
    fresh = np.ones(count, bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (np.diff(words.row[order]) > 0)
    rank = np.empty(count, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, index, 0))
    ranks, width = [rank], 1
    while True:
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        places = np.flatnonzero(tied)
        if len(places) == 0:
            break
        suffix = order[places]
        follow = suffix + width
        second = np.where(follow < last[suffix], rank[np.minimum(follow, count - 1)] + 1, 0)
        key = rank[suffix] * (count + 1) + second
        by = np.argsort(key, kind="stable")
        order[places], key = suffix[by], key[by]
        fresh[places] = np.append(True, key[1:] != key[:-1])
        rank = rank.copy()
        rank[order[places]] = np.maximum.accumulate(np.where(fresh[places], places, 0))
        ranks.append(rank)
        width *= 2
    pairs = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]])
    left, right = order[pairs], order[pairs + 1]
    common = np.zeros(len(pairs), np.int64)
    for step in range(len(ranks) - 1, -1, -1):
        a, b = left + common, right + common
        inside = (a < last[left]) & (b < last[right])
        same = inside & (ranks[step][np.minimum(a, count - 1)] == ranks[step][np.minimum(b, count - 1)])
        common += same * (1 << step)
    longest = np.zeros(count, np.int64)
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(flags, dtype=np.int64))
    return total[bounds[1:]] - total[bounds[:-1]]


def _duplicate_lines(data: np.ndarray, bounds: np.ndarray, words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    breaks = np.flatnonzero(data == 10)
    start = np.union1d(bounds[:-1], breaks + 1)
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))
    end = np.where((end > start) & (data[end - 1] == 10), end - 1, end) if len(start) else end
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    row = np.searchsorted(bounds, start, side="right") - 1
    if len(start) == 0:
        return np.zeros(len(bounds) - 1, np.int64)
    hashes = range_hashes(byte_values()[data], start, end, BASES[0])
    order = np.lexsort((hashes, row))
    again = np.zeros(len(start), bool)
    again[1:] = (hashes[order][1:] == hashes[order][:-1]) & (row[order][1:] == row[order][:-1])
    return np.bincount(row[order], again, minlength=len(bounds) - 1).astype(np.int64)


def _repeated_words(words: Words, longest: np.ndarray, least: int) -> np.ndarray:
    """Words of each text that lie in a repeated passage of at least ``least`` words."""
    start = np.flatnonzero(longest >= least)
    return _sums(covered(len(longest), start, start + longest[start]), words.first)


def measure(texts: pa.Array, min_words: int, max_base_percent: int, max_covered: float, max_longest: int) -> dict:
    data, bounds = text_bytes(texts)
    words = words_of(data, bounds)
    count = np.diff(words.first)
    longest = longest_matches(words)
    repeated, short_repeated = (_repeated_words(words, longest, least) for least in (REPEAT_WORDS, SHORT_REPEAT_WORDS))
    peak = np.zeros(len(count), np.int64)
    np.maximum.at(peak, words.row, longest)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.start] += 1
    np.subtract.at(inside, words.end, 1)
    solid = np.cumsum(inside, dtype=np.int8)[:-1] > 0
    failed = (count < min_words) | (100 * repeated > max_base_percent * count)
    return {
        "n_words": count,
        "word_chars": _sums(solid & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": _sums(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), bounds),
        "n_dup_lines": _duplicate_lines(data, bounds, words),
        "n_repeat_words": repeated,
        "longest_repeat": peak,
        "base_failed": failed,
        "kept": ~failed & (short_repeated <= max_covered * count) & (peak <= max_longest),
    }


def quality_rules(
    docs: DataFrame,
    min_words: int = 20,
    max_base_percent: int = 30,
    max_covered: float = 0.4,
    max_longest: int = 100,
) -> DataFrame:
    """Add counts, the longest repeat and the verdict ``kept`` to every row of ``docs``.

    A text fails the base rules with fewer than ``min_words`` words or with over
    ``max_base_percent`` percent of its words in repeated 8-word passages. It is
    kept if repeats of 4 words or more also cover at most ``max_covered`` of its
    words and the longest one spans at most ``max_longest`` words. Null and empty texts have
    no words and fail. Each row is judged alone, so repeated rows get equal
    results. Input columns named like a new one are replaced.
    """
    return with_text_columns(docs, lambda texts: measure(texts, min_words, max_base_percent, max_covered, max_longest), FIELDS)


def run_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    columns = ["doc_id", *(f.name for f in FIELDS if f.name != "longest_repeat"), "longest_repeat"]
    return quality_rules(docs).select(*columns)


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pipeline stage: documents that pass the quality rules."""
    return quality_rules(docs).where(F.col("kept")).select(*docs.columns)
