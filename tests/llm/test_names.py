"""Input columns named like an operator's helper columns come through unchanged."""

from __future__ import annotations

import os

import pytest

from footfold.llm import byte_repeats, mixing, packing, passages, url_filter

HELPERS = ["_block", "_source", "_tokens", "_task", "_turn", "_text", "_step", "_of", "_bucket", "_ruled", "_host", "own_block"]


@pytest.mark.parametrize("operator,more", [
    (mixing.mix_sources, ()),
    (packing.pack, ("vocabulary",)),
    (byte_repeats.drop_repeated_strings, ()),
    (passages.drop_repeated_passages, ()),
    (url_filter.judge_urls, ()),
])
def test_clashing_columns_are_kept(spark, operator, more):
    # Made-up rows; the values of the clashing columns name their row.
    rows = [(i, f"text {i} " * 20, "s", f"http://a{i}.example/x", *[f"{name}{i}" for name in HELPERS]) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, url string, " + ", ".join(f"{c} string" for c in HELPERS))
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")] * len(more)
    found = operator(docs, *paths).select("doc_id", *HELPERS).distinct().collect()
    assert sorted(map(tuple, found)) == [(i, *[f"{name}{i}" for name in HELPERS]) for i in range(6)]
