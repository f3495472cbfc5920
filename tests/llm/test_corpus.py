"""Corpus operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footfold.llm import byte_repeats, metric_search, mixing, near_copies, packing, passages, quality, suffixes, tool_calls, toxicity, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words string, _x int"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, shared passages, repeated lines, one long text, nulls and empty ones."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéüß", k=rng.randint(1, 6))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared, base = text(70), text(200)
    near = base.split()
    near[20] = "changed"
    texts = [base, base, " ".join(near), text(90) + "\n" + shared + "\t" + text(30), shared + " " + text(80), text(5000), None, "", " \n ", "one", "same words " * 200]
    texts += [text(60) + "\n" + text(3) + "\n", "line of eight words that comes back again\n" * 9 + text(40), shared[:150] + text(50)]
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 2}", "old", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], (None, shared, "s1", None, None)], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def listed(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]


def test_passages_match_brute_force(docs, none):
    rows, smallest = [(i, WORD.findall(t)) for i, t in listed(docs)], {}
    order = lambda i: float("inf") if i is None else i
    for i, words in rows:
        for at in range(len(words) - 49):
            window = tuple(words[at : at + 50])
            smallest[window] = min(order(i), smallest.get(window, order(i)))
    want = []
    for i, words in rows:
        gone = {k for at in range(len(words) - 49) if smallest[tuple(words[at : at + 50])] < order(i) for k in range(at, at + 50)}
        want.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    found = passages.drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "text").collect()
    assert Counter(map(tuple, found)) == Counter(want)
    assert passages.drop_repeated_passages(none).count() == 0


def cut_by_brute_force(docs):
    rows = [(i, t.encode()) for i, t in listed(docs)]
    starts = Counter(t[at : at + 200] for _, t in rows for at in range(len(t) - 199))
    want = []
    for i, text in rows:
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - 199):
            if starts[text[at : at + 200]] > 1:
                gone[at : at + 200] = True
        spans = int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if len(text) else 0
        want.append((i, len(text), int(gone.sum()), spans, hashlib.sha256(bytes(b for b, g in zip(text, gone) if not g)).hexdigest()))
    return Counter(want)


def test_repeated_strings_match_brute_force(docs, none):
    want = cut_by_brute_force(docs)
    found = byte_repeats.drop_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    assert Counter(map(tuple, found)) == want
    assert byte_repeats.drop_repeated_strings(none).count() == 0


def test_a_passage_in_many_surroundings_is_not_sorted_in_one_task(spark):
    # Made-up texts around one passage of 150 bytes; some share enough of their surroundings to hold a repeated string.
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage, ends = letters(150), [letters(80) for _ in range(40)]
    texts = [letters(90) + passage + (rng.choice(ends) if i % 3 == 0 else letters(80)) for i in range(900)]
    texts += texts[:5] + [passage * 3, texts[7] + texts[7]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = byte_repeats.drop_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    assert Counter(map(tuple, found)) == cut_by_brute_force(docs)

    data = pa.table({"text": texts})
    block = byte_repeats.Block(data, "text", 200, 1)
    replies = byte_repeats._shared_names(block.send_names(0))
    together = Counter((block.names[block.shared(replies)[0]] >> np.uint64(1)).tolist())
    assert max(together.values()) <= 64


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(2)
    for _ in range(200):
        text = np.tile(rng.integers(0, rng.integers(1, 5), rng.integers(1, 30)).astype(np.uint8), rng.integers(1, 4))
        raw, order = text.tobytes(), suffixes.suffix_array(text)
        assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
        shared = suffixes.common_prefixes(text, order)
        for a, b in zip(order[:-1], order[1:]):
            assert shared[b] == len(os.path.commonprefix([raw[a:], raw[b:]]))


def test_quality_counts_match_brute_force(docs, none):
    for row in quality.quality_rules(docs).collect():
        text = row["text"] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
        assert (row["n_words"], row["n_repeat_words"], row["n_dup_lines"]) == (len(words), len(again), len(lines) - len(set(lines)))
        assert row["word_chars"] == sum(map(len, words))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(again) > 30 * len(words))
    assert quality.quality_rules(none).count() == 0


def test_texts_of_short_repeats_are_not_kept(spark):
    # Made-up texts: words said seven times each, the same after a clean sentence, all different words, and a short refrain.
    said = " ".join(f"w{i} " * 7 for i in range(8))
    clean = " ".join(f"c{i}" for i in range(60))
    texts = [said, " ".join(clean.split()[:20]) + "\n" + said, clean, clean + " now sing it again and now sing it again"]
    found = quality.quality_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r["doc_id"]: (r["base_failed"], r["kept"]) for r in found} == {0: (False, False), 1: (False, False), 2: (False, True), 3: (False, True)}


def test_packing_holds_every_token_without_gaps(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, rows = Tokenizer.from_file(path), packing.pack(docs, path, length=256).collect()
    want = Counter((i, tuple(tokenizer.encode(t, add_special_tokens=False).ids + [2])) for i, t in listed(docs))
    pieces, places = {}, {}
    for r in rows:
        ids = tuple(np.frombuffer(r["ids"], "<u4").tolist())
        assert len(ids) == r["length"] <= 256
        pieces.setdefault(r["doc_id"], set()).add((r["start"], ids))
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert {i: sum((ids for _, ids in sorted(p)), ()) for i, p in pieces.items()} == {i: ids for i, ids in want}
    for slots in places.values():
        ends = np.cumsum([0, *(size for _, size in sorted(slots))])
        assert [at for at, _ in sorted(slots)] == ends[:-1].tolist() and ends[-1] <= 256
    assert packing.pack(none, path).count() == 0


def test_packing_keeps_added_tokens_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made-up texts that hold the end-of-text token, alone, in a row, between spaces, and cut short.
    texts = ["<|endoftext|>", "one <|endoftext|> two  <|endoftext|><|endoftext|>\n three", "it's<|endoftext|>'s <|endoftext"]
    tokenizer, rows = Tokenizer.from_file(path), packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), path).collect()
    want = {i: tokenizer.encode(t, add_special_tokens=False).ids + [packing.END_ID] for i, t in enumerate(texts)}
    assert want[0] == [50256, packing.END_ID]
    assert {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in rows} == want


def test_packing_a_million_blanks(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "one" + " " * 1_000_000 + "two"
    rows = packing.pack(spark.createDataFrame([(1, text)], "doc_id int, text string"), path).orderBy("start").collect()
    ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in rows]).tolist()
    assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [packing.END_ID]


def test_mixture_uses_every_document_and_meets_weights(spark, none):
    sizes = [("big", 600), ("small", 60), (None, 200)]
    rows = [(f"{s}{i}", s, "word " * (i % 9 + 1)) for s, n in sizes for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id string, source string, text string")
    mixed = mixing.mix_sources(docs, max_repeats=3.0, blocks=4).toPandas()
    assert set(mixed["doc_id"]) == {r[0] for r in rows} and not mixed.duplicated(["doc_id", "copy"]).any()
    assert mixed.groupby("doc_id").size().max() == 3
    tokens = mixed["text"].str.count("word") + 1
    shares = tokens.groupby(mixed["source"].fillna("-")).sum() / tokens.sum()
    for source, weight in mixed.assign(source=mixed["source"].fillna("-")).groupby("source")["weight"].first().items():
        assert abs(shares[source] - weight) < 0.02
    assert mixing.mix_sources(none).count() == 0


def test_near_copies_share_a_class(docs, none):
    found = near_copies.near_copy_classes(docs).collect()
    classes = {r["doc_id"]: r["class_id"] for r in found}
    assert len(found) == docs.count()
    assert classes[0] == classes[1] == classes[2] == 0
    assert all(classes[i] == i for i in (3, 4, 5, 6, 7, 8, 9))
    assert near_copies.near_copy_classes(none).count() == 0


def test_near_copies_with_repeated_and_missing_ids(spark):
    # Made-up texts: id 5 has two texts, each with a copy elsewhere; one copy has no id.
    rng = random.Random(5)
    one, two, three, other = (" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=90)) for _ in range(4))
    rows = [(5, one), (5, two), (7, two + " end"), (3, one + " end"), (None, three), (None, three), (9, three), (8, other), (8, other), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("_row", F.lit("mine"))
    found = near_copies.near_copy_classes(docs).collect()
    order = lambda pair: tuple((x is None, x) for x in pair)
    assert sorted(map(tuple, found), key=order) == sorted([(5, 3), (5, 5), (7, 5), (3, 3), (None, 9), (None, 9), (9, 9), (8, 8), (8, 8), (None, None)], key=order)
    kept = near_copies.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.select("doc_id", "text").collect()), key=order) == sorted([(3, one + " end"), (5, two), (9, three), (8, other), (None, None)], key=order)


def test_most_similar_pairs_are_found(spark):
    # Made-up texts: each base has a copy with one to ten changed words, so similarities lie on both sides of 0.8.
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(2000)]
    texts = []
    for i in range(300):
        base = rng.choices(words, k=150)
        copy = list(base)
        for at in rng.sample(range(150), 1 + i % 10):
            copy[at] = rng.choice(words)
        texts += [" ".join(base), " ".join(copy)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen = Counter(w for t in texts for w in set(t.split()))
    rare = {w: 1 + np.log((1 + len(texts)) / (1 + n)) for w, n in seen.items()}

    def weights(text):
        split = text.split()
        return Counter({s: n * sum(rare[w] for w in s) for s, n in Counter(zip(*(split[k:] for k in range(5)))).items()})

    alike = []
    for i in range(0, len(texts), 2):
        one, two = weights(texts[i]), weights(texts[i + 1])
        alike.append(sum((one & two).values()) / sum((one | two).values()))
    classes = {r["doc_id"]: r["class_id"] for r in near_copies.near_copy_classes(docs).collect()}
    found = np.array([classes[i] == classes[i + 1] for i in range(0, len(texts), 2)])
    alike = np.array(alike)
    assert found[alike >= 0.81].mean() >= 0.95 and not found[alike < 0.79].any()


def test_links_in_a_large_bucket_match_brute_force(spark):
    # Made-up bucket: texts drift from two bases, so many pairs lie just above or below the threshold.
    rng = random.Random(8)
    texts = []
    for base in ([f"a{i}" for i in range(60)], [f"b{i}" for i in range(60)]):
        for i in range(40):
            words = list(base)
            for at in rng.sample(range(60), rng.choice([0, 1, 1, 2, 3])):
                words[at] = f"x{i}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    shingles = [{tuple(w[i : i + 5]) for i in range(56)} for w in map(str.split, texts)]
    smallest = list(range(len(texts)))
    for one, two in itertools.combinations(range(len(texts)), 2):
        if len(shingles[one] & shingles[two]) >= 0.8 * len(shingles[one] | shingles[two]):
            low, high = sorted((smallest[one], smallest[two]))
            smallest = [low if x == high else x for x in smallest]
    rows = spark.createDataFrame(list(enumerate(texts)), "_id long, _text string")
    rarity = spark.sparkContext.broadcast(np.ones(near_copies.WORD_SLOTS, np.float32))
    members = rows.select(F.lit(1).cast("long").alias("_bucket"), "_id").union(rows.where("_id < 2").select(F.lit(2).cast("long"), "_id"))
    for size in (7, 512):
        joined = near_copies.smallest_connected(near_copies.bucket_links(members, rows, rarity, 0.8, size))
        assert {r["id"]: r["smallest"] for r in joined.collect()} == {i: x for i, x in enumerate(smallest) if i != x}


def test_inner_products_match_brute_force(spark):
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.integers(-9, 9, (300, 6)), np.tile(rng.integers(-9, 9, 6), (200, 1))])
    rows = [(i, x.tolist()) for i, x in enumerate(points)] + [(900, None), (901, [1, None, 1, 1, 1, 1])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<int>")
    found = metric_search.top_products(vectors, F.col("vec_id") % 50 == 0, k=5).collect()
    want = []
    for i in range(0, 500, 50):
        scores = points @ points[i]
        best = [j for j in np.lexsort((np.arange(500), -scores)) if j != i][:5]
        want += [(i, k + 1, int(j), int(scores[j])) for k, j in enumerate(best)]
    assert sorted(map(tuple, found)) == want
    assert metric_search.top_products(vectors.limit(0), F.lit(True)).count() == 0


def test_large_numbers_have_exact_inner_products(spark):
    # Made-up vectors: a few are far longer than the others, and their products differ in the last digits.
    rng = random.Random(1)
    rows = [(i, [rng.randint(-9, 9) for _ in range(4)]) for i in range(60)]
    rows += [(100 + i, [64 * 10**9 // (i + 1), i, 3, -(10**8)]) for i in range(3)] + [(200 + i, [2**29 + i % 2, 2**29 - i, 1, i]) for i in range(5)]
    found = metric_search.top_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.lit(True), k=4).collect()
    want = []
    for i, x in rows:
        scores = [(-max(-(2**62), min(2**62, sum(a * b for a, b in zip(x, y)))), j) for j, y in rows if j != i]
        want += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(sorted(scores)[:4])]
    assert sorted(map(tuple, found)) == sorted(want)


def test_toxicity_on_held_out_texts_with_new_spellings(spark):
    rng = random.Random(6)
    plain = ["".join(rng.choices("aeioulnrst", k=5)) for _ in range(80)]
    # "zgrumpf" is a made-up insult; the held-out texts spell it differently.
    text = lambda bad, insult: " ".join(rng.choices(plain, k=30) + [insult] * (2 * bad))
    train = spark.createDataFrame([(text(i % 3 == 0, "zgrumpf"), int(i % 3 == 0)) for i in range(400)] + [(None, 1), ("", None)], "text string, label int")
    model = toxicity.fit_toxicity(train, "label")
    bad, good = (model.score(pa.array([text(b, "zgrumpfi") for _ in range(50)])) for b in (True, False))
    assert np.median(bad) > 0.5 > np.quantile(good, 0.9)
    odd = toxicity.with_toxicity(spark.createDataFrame([(None,), ("",)], "text string"), model)
    assert odd.where("score between 0 and 1").count() == 2
    assert toxicity.fit_toxicity(train.limit(0), "label").score(pa.array(["x"]))[0] == 0


def test_toxicity_learns_from_one_text_repeated(spark):
    same = spark.createDataFrame([("made-up text",)], "text string").select("text", F.explode(F.sequence(F.lit(1), F.lit(3000))).alias("n"))
    found = toxicity.fit_toxicity(same.select("text", (F.col("n") % 3 == 0).cast("int").alias("label")), "label", max_rows=900)
    assert 0.2 < found.score(pa.array(["made-up text"]))[0] < 0.5


def test_url_rules_and_spelling(spark):
    rows = [(i, f"http://shop{i % 7}.com/a{i}") for i in range(60)] + [(100 + i, f"http://q{i % 7}.zz.net/es/{i}") for i in range(60)]
    odd = [(200, None), (201, ""), (202, "x.com"), (203, "HTTP://WWW.Example.COM/en/?q"), (204, "http://a.example.com/en/x#y"), (205, "http://shop3.org/a5"), (206, "http://q.zz.org/es/5")]
    found = {r["page_id"]: r for r in url_filter.judge_urls(spark.createDataFrame(rows + odd, "page_id long, url string")).collect()}
    assert len(found) == len(rows + odd)
    assert (found[203]["host"], found[203]["path"], found[203]["rule"], found[203]["verdict"]) == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert (found[204]["rule"], found[204]["verdict"]) == ("example.com/en/", "block")
    assert all(found[i]["host"] == found[i]["path"] == "" and found[i]["rule"] is None for i in (200, 201, 202))
    assert found[205]["spelling"] > found[206]["spelling"] and found[206]["verdict"] == "block"


def test_blocking_limit_matches_sorted_scores(spark):
    rng = random.Random(2)
    rows = [(rng.gauss(0.5, 1), rng.choice([0, 1, 1, 5])) for _ in range(500)]
    scored = spark.createDataFrame(rows, "spelling double, allowed long")
    for share in (0.0, 0.01, 0.3):
        limit = url_filter.blocking_limit(scored, share)
        under = lambda x: sum(n for s, n in rows if s < x) / sum(n for _, n in rows)
        assert under(limit) <= share < under(limit + 1 / url_filter.STEPS)
    assert url_filter.blocking_limit(scored.limit(0), 0.01) == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls: one uses another's result, two wait for each other, one repeats an id.
    calls = [
        (1, 1, "a", "add", '{"y": 2, "x": 1.50}', ["b"]),
        (1, 2, "b", "add", '{"x": 1, "y": 1}', []),
        (1, 3, "c", "add", '{"x": "1", "z": 0}', ["none"]),
        (1, 4, "d", "add", "[1]", None),
        (1, 5, "e", "add", '{"x": 1, "y": 1}', ["f"]),
        (1, 6, "f", "add", '{"x": 1, "y": 1}', ["e"]),
        (1, 7, "b", "add", "{}", []),
        (1, 8, None, "add", None, []),
        (2, 1, "a", "sub", "{}", []),
    ]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string, uses array<string>")
    results = spark.createDataFrame([(1, 9, "a", "3"), (1, 9, "b", None), (1, 9, "q", "x")], "conv_id long, turn long, call_id string, content string")
    parameters = spark.createDataFrame([("add", "x", "number", True), ("add", "y", "integer", True)], "tool string, name string, type string, required boolean")
    found = {(r["conv_id"], r["call_id"], r["turn"]): r for r in tool_calls.link_tool_calls(calls, results, parameters).collect()}
    status = {key: r["status"] for key, r in found.items()}
    assert status == {
        (1, "a", 1): "linked", (1, "b", 2): "linked", (1, "c", 3): "invalid", (1, "d", 4): "invalid", (1, "e", 5): "circular",
        (1, "f", 6): "circular", (1, "b", 7): "repeated", (1, None, 8): "no id", (2, "a", 1): "invalid", (1, "q", 9): "no call",
    }
    assert found[1, "a", 1]["level"] == 1 and found[1, "b", 2]["level"] == 0
    assert found[1, "a", 1]["message"] == '{"arguments":{"x":1.5,"y":2},"id":"a","result":"3","tool":"add"}'
    assert json.loads(found[1, "b", 2]["message"])["result"] is None
    assert found[1, "c", 3]["faults"] == ["missing y", "type of x", "unknown z"]


def test_call_levels_match_brute_force(spark, monkeypatch):
    # Made-up calls: a long chain, a ladder with two uses a call, a circle with a tail, and random uses.
    rng = random.Random(3)
    uses = {(1, f"c{i}"): [f"c{i - 1}"] for i in range(300)} | {(2, f"c{i}"): [f"c{i - 1}", f"c{i - 2}"] for i in range(9)}
    uses |= {(3, "a"): ["b"], (3, "b"): ["a"], (3, "c"): ["a", "d"], (3, "d"): None, (3, "e"): ["e"], (3, "f"): ["c"]}
    uses |= {(4, f"c{i}"): [f"c{rng.randrange(i)}" for _ in range(rng.randrange(4))] + [None] if i else [] for i in range(40)}
    want = {}
    while True:
        new = {}
        for (conv, call), used in uses.items():
            needed = [(conv, u) for u in used or [] if (conv, u) in uses]
            if (conv, call) not in want and all(n in want for n in needed):
                new[conv, call] = 1 + max((want[n] for n in needed), default=-1)
        if not new:
            break
        want |= new
    rounds = []
    cut = tool_calls.cut_lineage
    monkeypatch.setattr(tool_calls, "cut_lineage", lambda *a: rounds.append(1) or cut(*a))
    calls = spark.createDataFrame([(*k, u) for k, u in uses.items()], "conv_id long, call_id string, uses array<string>")
    found = tool_calls.call_levels(calls).collect()
    assert {(r["conv_id"], r["call_id"]): r["level"] for r in found} == want and len(found) == len(want)
    assert len(rounds) <= 16
