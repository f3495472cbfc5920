"""The first rows in (score desc, key) order, against a sort in pandas, with ties and nulls."""

from __future__ import annotations

import random

import pytest

from footfold.functions.ranking import first_in_order


@pytest.mark.parametrize("count", [0, 1, 7, 150, 333, 400])
def test_first_in_order_matches_a_full_sort(spark, count):
    rng = random.Random(count)
    rows = []
    for i in range(400):
        # Made-up scores: a third share one value, some are null, the rest spread out.
        kind = rng.random()
        score = 0.5 if kind < 0.34 else None if kind < 0.4 else rng.choice([rng.random(), 0.25, 0.75])
        rows.append((f"k{rng.randrange(10**6):06d}-{i}", score))
    df = spark.createDataFrame(rows, "key string, score double")
    got = {r["key"] for r in first_in_order(df, "score", "key", count).where("_first").collect()}
    order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    assert got == {k for k, _ in order[:count]}
    assert first_in_order(df, "score", "key", count).count() == len(rows)
