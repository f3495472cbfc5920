"""Stored dashboard tables: one match's view reads only its own files, and a repeat replaces them."""

from __future__ import annotations

from pyspark.sql import functions as F

from footfold.operators.valuation import valuation
from footfold.plans import dashboard
from footfold.sources.tables import matches


def test_views_read_their_own_files_and_repeats_replace(spark, sf001, tmp_path):
    v, root = valuation(spark, sf001), str(tmp_path)
    dashboard.store_views(v, root)
    first = {name: dashboard.stored_view(spark, root, name).count() for name in dashboard.TABLES}
    dashboard.store_views(v, root)
    assert first == {name: dashboard.stored_view(spark, root, name).count() for name in dashboard.TABLES}
    assert first["scored_series"] == v.scored.count() and first["valued_actions"] == 11 * first["scored_series"]

    match = v.scored.select("match_id", "season").first()
    for name in dashboard.TABLES:
        view = dashboard.stored_view(spark, root, name, match["season"], match["match_id"])
        assert view.count() > 0 and view.select("match_id", "season").distinct().collect() == [match]
        read = view.select(F.input_file_name()).distinct().collect()
        assert all(f"match_id={match['match_id']}/" in r[0] for r in read)
        partitions = view._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(season" in partitions

    pages = {r["match_id"]: r for r in dashboard.match_pages(spark, root, matches(spark, sf001)).collect()}
    assert len(pages) == matches(spark, sf001).count()
    scored, actions = v.scored.collect(), v.valued.select("match_id", "player").collect()
    for m in matches(spark, sf001).collect():
        page = pages[m["match_id"]]
        for side in ("home", "away"):
            assert page[f"{side}_series"] == sum(s["match_id"] == m["match_id"] and s["offensive_team"] == m[f"{side}_team"] for s in scored)
        names = {a["player"] for a in actions if a["match_id"] == m["match_id"] and a["player"] is not None}
        assert page["players"] == sorted(names)
