"""Spelling variants against all pairs of words, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from footfold.llm import spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit_apart(one: str, two: str) -> bool:
    if len(one) == len(two):
        return sum(a != b for a, b in zip(one, two)) == 1
    short, long = sorted((one, two), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def by_brute_force(texts, min_length, min_n):
    seen = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in seen.items() if len(w) >= min_length and c >= min_n}
    near = {w: [x for x in n if one_edit_apart(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: x if x is not None and n[x] >= 5 * n[w] else None for w, x in best.items()}

    def root(word):
        while form[word] is not None:
            word = form[word]
        return word

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


@pytest.fixture(scope="module")
def texts():
    """Made-up words: chains of misspellings, ties, anagrams, letters beyond ASCII, a very long word, odd rows."""
    rng = random.Random(3)
    words = Counter()
    for base in ["".join(rng.choices("abcdeé", k=rng.randint(4, 8))) for _ in range(60)]:
        words[base] += 150
        for n in (30, 30, 6, 1):
            at, letter = rng.randrange(len(base)), rng.choice("abcÉß×")
            base = rng.choice([base[:at] + base[at + 1 :], base[:at] + letter + base[at:], base[:at] + letter + base[at + 1 :]])
            words[base] += n
    long = "x" * 5000
    words.update({long: 1, long[1:]: 5, "same": 3, "seam": 3, "Same": 3})
    listed = list(words.elements())
    rng.shuffle(listed)
    return [" ".join(listed[i::7]) for i in range(7)] + [None, "", "1 2\n,", "aaaa", "aaaa"]


@pytest.mark.parametrize("page_words", [20_000, 25])
def test_variants_match_brute_force(spark, texts, monkeypatch, page_words):
    monkeypatch.setattr(spelling, "PAGE_WORDS", page_words)
    rows = [(t, "clash", 1) for t in texts]
    docs = spark.createDataFrame(rows, "text string, word string, n int").repartition(3)
    found = spelling.spelling_variants(docs, min_length=4, min_n=1)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, by_brute_force(texts, 4, 1)))


def test_no_words_give_an_empty_table(spark):
    docs = spark.createDataFrame([(None,), ("",), ("one two",)], "text string")
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.group_spellings(spark.createDataFrame([("a", 1)], "word string, n long"), ratio=1)


def test_tree_search_finds_all_close_words():
    rng = np.random.default_rng(5)
    members, asking = (rng.integers(97, 100, (400, size)).astype("<u4") for size in (6, 7))
    members, asking = np.unique(members, axis=0), np.unique(asking, axis=0)
    name = lambda row: "".join(map(chr, row))
    for side in (members, asking):
        found = set(zip(*(x.tolist() for x in spelling.similar_pairs(side, members))))
        assert found == {(i, j) for i, a in enumerate(side) for j, b in enumerate(members) if one_edit_apart(name(a), name(b))}
