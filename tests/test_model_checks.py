"""Importance, calibration, map quality and the comparison of models, on small tables worked out by hand."""

from __future__ import annotations

import random

import pytest

from footfold.operators import model_checks


def test_importance_shares_add_up_and_ties_go_by_name(spark):
    shap = spark.createDataFrame([([1.0, -2.0, 0.0, 2.0],), ([-3.0, -2.0, 0.0, 2.0],)], "shap array<double>")
    found = model_checks.feature_importance(shap, ["d", "c", "unused", "b"]).orderBy("rank").collect()
    assert [(r["feature"], r["mean_abs"], r["mean_shap"]) for r in found] == [("b", 2, 2), ("c", 2, -2), ("d", 2, -1), ("unused", 0, 0)]
    assert sum(r["share"] for r in found) == pytest.approx(1)
    assert model_checks.feature_importance(shap.limit(0), ["a", "b", "c", "d"]).count() == 0
    nothing = spark.createDataFrame([([0.0, 0.0],)], "shap array<double>")
    assert [tuple(r) for r in model_checks.feature_importance(nothing, ["b", "a"]).orderBy("rank").collect()] == [("a", 0, 0, None, 1), ("b", 0, 0, None, 2)]


def test_calibration_by_band(spark):
    rows = [("S", 1, 1.0, 0.5), ("S", 0, 0.95, None), ("S", 0, 0.3, 0.2), (None, 1, 0.3, None)]
    found = model_checks.goal_calibration(spark.createDataFrame(rows, "season string, label int, probability double, xg double")).collect()
    assert {(r["season"], r["band"]): (r["shots"], r["goals"], round(r["mean_probability"], 9), r["goal_rate"], r["xg_shots"], r["mean_xg"]) for r in found} == {
        ("S", 9): (2, 1, 0.975, 0.5, 1, 0.5),
        ("S", 3): (1, 0, 0.3, 0.0, 1, 0.2),
        (None, 3): (1, 1, 0.3, 1.0, 0, None),
    }
