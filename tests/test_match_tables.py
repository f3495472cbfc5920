"""Merges into tables stored by match: results, repeats, and files left alone."""

from __future__ import annotations

import os
import tempfile

from footfold.operators.series import run_action_series
from footfold.plans.late_events import run_late_event_merge

COLUMNS = "id string, match_id string, index string, type string, source_file string, ingested_at string"


def files_of(folder: str) -> dict[str, set[str]]:
    found: dict[str, set[str]] = {}
    for path, _, names in os.walk(folder):
        if "bucket=" in path:
            found[path] = {n for n in names if n.startswith("part-")}
    return found


def test_late_merge_ends_at_the_series_of_all_rows(spark, sf0001):
    got = run_late_event_merge(spark, sf0001)
    want = run_action_series(spark, sf0001).select("shot_id", "match_id")
    pairs = got.select("shot_id", "match_id")
    assert got.count() == want.count() > 0
    assert pairs.exceptAll(want).count() == 0
