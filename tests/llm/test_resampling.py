"""Importance resampling and the n-gram table against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash

from footfold.llm import ngrams, resampling

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def grams_of(text: str | None, size: int) -> tuple[list[bytes], int]:
    words = [w for w in WORD.findall((text or "").encode().lower())]
    return [b" ".join(words[i : i + n]) for n in range(1, size + 1) for i in range(len(words) - n + 1)], len(words)


def test_hashes_equal_those_of_the_library():
    rng = np.random.default_rng(1)
    data, start = rng.integers(0, 256, 3000).astype(np.uint8), rng.integers(0, 2900, 2000)
    end = start + rng.integers(0, 70, 2000)
    assert ngrams.xxh64(data, start, end).tolist() == [xxhash.xxh64_intdigest(data[a:b].tobytes()) for a, b in zip(start, end)]


def test_equal_hashes_of_different_words_keep_their_own_slots(monkeypatch):
    monkeypatch.setattr(ngrams, "xxh64", lambda data, start, end: np.full(len(start), 7, np.uint64))
    texts = ["a bb A ccc", None, "bb", "bB a"]
    grams = ngrams.intern_grams(pa.array(texts), resampling.SEPARATORS, size=2)
    used, values = grams.distinct()
    assert dict(zip(values, grams.count[used].tolist())) == Counter(g for t in texts for g in grams_of(t, 2)[0])


def test_drawn_documents_match_plain_python(spark):
    # Made-up texts; a third of them use the words of the target.
    rng = random.Random(2)
    plain, wanted = [f"w{i}" for i in range(50)], ["Ünit", "goal", "x7"]
    texts = [" ".join(rng.choices(plain + (wanted * 9 if i % 3 == 0 else []), k=rng.randint(15, 60))) for i in range(120)]
    texts += [None, "", "- . -", "goal " * 3000, texts[0], texts[0]]
    target, rows = ["Goal goal, x7!", None, "Ünit x7 goal"], list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "old", -1) for i, t in rows], "doc_id long, text string, score string, weight int").repartition(4)
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), size=2, percent=25, buckets=500, seed=9)

    bucket = lambda gram: zlib.crc32(gram) % 500
    corpus = Counter(bucket(g) for t in texts for g in grams_of(t, 2)[0])
    sought = Counter(bucket(g) for t in target for g in grams_of(t, 2)[0])
    gain = lambda b: math.floor(1000 * math.log((sought[b] + 1) * (corpus.total() + 500) / ((corpus[b] + 1) * (sought.total() + 500))))
    want = {}
    for i, text in rows:
        grams, n_words = grams_of(text, 2)
        weight = sum(gain(bucket(g)) for g in grams) // len(grams) if grams else 0
        uniform = (int(hashlib.sha256(f"9:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        want[i] = [n_words, len(grams), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None]
    ranked = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][3], i))
    for rank, i in enumerate(ranked[: 25 * len(ranked) // 100]):
        want[i][4] = rank + 1
    got = found.select("doc_id", "n_words", "n_features", "weight", "score", "rank").collect()
    assert {r["doc_id"]: list(r[1:]) for r in got} == want
    assert found.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]


def test_repeated_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, "a " * 30), (1, "a " * 30), (None, "b " * 30), (None, None)], "doc_id long, text string")
    none = docs.limit(0)
    found = resampling.resample(docs, none, percent=100).collect()
    assert len(found) == 4 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    assert resampling.resample(none, docs).count() == 0
