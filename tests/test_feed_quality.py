"""The feed quality report against plain loops over the delivered rows."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from footfold.functions.parsing import parse_point, to_int, to_long
from footfold.operators.feed_quality import COUNTS, match_feed_quality
from footfold.sources.tables import matches, raw_events


def by_loops(rows, match_ids):
    """``rows``: tuples of all values, then match, index and whether the location gives no point."""
    by_match = defaultdict(list)
    for row in rows:
        by_match[row["_m"]].append(row)
    want = {}
    for match in set(match_ids) | set(by_match):
        own = by_match[match]
        whole = [tuple(r[c] for c in r.__fields__ if c[0] != "_") for r in own]
        events, seen = defaultdict(set), {r["_i"] for r in own if r["_i"] is not None}
        for r in own:
            events[r["id"]].add(tuple(r[c] for c in r.__fields__ if c[0] != "_" and c not in ("source_file", "ingested_at")))
        shots = [r for r in own if r["type"] == "Shot" and r["_i"] is not None and r["_i"] >= 10]
        lost = {r["id"] for r in shots if any(i not in seen for i in range(r["_i"] - 10, r["_i"]))}
        missing = sum(i not in seen for i in range(1, max(seen, default=0) + 1))
        conflicts = sum(len(e) > 1 for e in events.values())
        want[match] = (len(own), len(own) - len(set(whole)), conflicts, missing, len({r["id"] for r in own if r["_bad"]}), len({r["id"] for r in shots}), len(lost))
    return want


@pytest.mark.parametrize("size", ["sf0001", "odd"])
def test_report_matches_loops(spark, request, size):
    base = request.getfixturevalue(size)
    raw, m = raw_events(spark, base), matches(spark, base)
    bad = F.col("location").isNotNull() & parse_point(F.col("location"))[0].isNull()
    rows = raw.select("*", to_long(F.col("match_id")).alias("_m"), to_int(F.col("index")).alias("_i"), bad.alias("_bad")).collect()
    want = by_loops(rows, [r["match_id"] for r in m.select("match_id").collect()])
    got = match_feed_quality(raw, m).collect()
    assert {r["match_id"]: tuple(r[c] for c in COUNTS) for r in got} == want and len(got) == len(want)


def test_repeated_rows_change_only_rows_and_copies(spark, sf0001):
    raw, m = raw_events(spark, sf0001), matches(spark, sf0001)
    once, twice = ({r["match_id"]: r for r in match_feed_quality(x, m).collect()} for x in (raw, raw.union(raw)))
    for match, row in once.items():
        again = twice[match]
        assert again["rows"] == 2 * row["rows"] and again["copies"] == row["copies"] + row["rows"]
        assert [again[c] for c in COUNTS[2:]] == [row[c] for c in COUNTS[2:]]
