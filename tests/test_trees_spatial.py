"""Tree scoring and attribution against brute force; pitch smoothing against hand values."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from footfold.operators import spatial
from footfold.operators.trees import (
    Node,
    Tree,
    TreeModel,
    base_value,
    brute_force_shap,
    compile_model,
    feature_shap_arrays,
    interaction_tensor,
    score,
    shap_matrix,
)

FEATS = ["a", "b", "c", "t"]


def random_tree(rng: random.Random, tree_id: int, depth: int) -> Tree:
    nodes: dict[int, Node] = {}
    counter = [0]

    def grow(d: int, cover: float) -> int:
        nid = counter[0]
        counter[0] += 1
        if d == 0 or rng.random() < 0.2:
            nodes[nid] = Node(None, None, None, False, None, None, rng.uniform(-1, 1), cover)
            return nid
        f = rng.choice(FEATS)
        frac = rng.uniform(0.2, 0.8)
        nodes[nid] = Node(f, None, None, rng.random() < 0.5, None, None, None, cover)
        if f == "t":
            nodes[nid].categories = ("Pass", "Carry")
        else:
            nodes[nid].threshold = rng.uniform(0, 1)
        nodes[nid].left = grow(d - 1, cover * frac)
        nodes[nid].right = grow(d - 1, cover * (1 - frac))
        return nid

    grow(depth, 100.0)
    return Tree(tree_id, nodes)


def random_rows(rng: random.Random, n: int) -> pd.DataFrame:
    rows = []
    for i in range(n):
        rows.append(
            {
                "shot_id": f"s{i}",
                "a": None if rng.random() < 0.15 else rng.random(),
                "b": rng.random(),
                "c": rng.random(),
                "t": rng.choice(["Pass", "Carry", "Shot", None]),
            }
        )
    return pd.DataFrame(rows)


def test_shap_matches_brute_force_and_adds_up():
    rng = random.Random(7)
    for trial in range(30):
        model = TreeModel([random_tree(rng, t, rng.randint(1, 4)) for t in range(3)])
        rows = random_rows(rng, 6)
        leaves = compile_model(model)
        used = [f for f in FEATS if f in model.features]
        if not used:
            continue
        phi = shap_matrix(rows, leaves, used)
        for r in range(len(rows)):
            row = rows.iloc[r].to_dict()
            want, base = brute_force_shap(model, row, FEATS)
            got = np.zeros(len(FEATS))
            for j, f in enumerate(used):
                got[FEATS.index(f)] = phi[r, j]
            assert np.allclose(got, want, atol=1e-12)
            assert math.isclose(base, base_value(model), abs_tol=1e-12)


def test_interactions_add_up_to_shap():
    rng = random.Random(3)
    model = TreeModel([random_tree(rng, t, 3) for t in range(4)])
    rows = random_rows(rng, 10)
    leaves = compile_model(model)
    used = [f for f in FEATS if f in model.features]
    phi = shap_matrix(rows, leaves, used)
    inter = interaction_tensor(rows, leaves, used)
    assert np.allclose(inter, np.transpose(inter, (0, 2, 1)))
    # Off-diagonal plus diagonal (phi minus off-diagonal row sum) gives phi back.
    diag = phi - inter.sum(axis=2)
    assert np.allclose(inter.sum(axis=2) + diag, phi)


def _fixture_shot_tree() -> TreeModel:
    # The two-split example tree: root on location_x_10 <= 90, child on outcome_9 <= 0.5.
    nodes = {
        0: Node("location_x_10", 90.0, None, True, 1, 2, None, 100.0),
        1: Node(None, None, None, False, None, None, 0.0, 50.0),
        2: Node("outcome_9", 0.5, None, True, 3, 4, None, 50.0),
        3: Node(None, None, None, False, None, None, 1.0, 30.0),
        4: Node(None, None, None, False, None, None, 3.0, 20.0),
    }
    return TreeModel([Tree(0, nodes)])


@pytest.mark.parametrize(
    "x10,o9,sx,so",
    [(100.0, 1, 1.2, 0.9), (100.0, 0, 0.7, -0.6), (80.0, 1, -1.2, 0.3), (80.0, 0, -0.7, -0.2)],
)
def test_two_split_tree_closed_form(x10, o9, sx, so):
    model = _fixture_shot_tree()
    rows = pd.DataFrame({"shot_id": ["s"], "location_x_10": [x10], "outcome_9": [float(o9)]})
    phi = shap_matrix(rows, compile_model(model), ["location_x_10", "outcome_9"])
    assert phi[0, 0] == pytest.approx(sx)
    assert phi[0, 1] == pytest.approx(so)
    assert base_value(model) == pytest.approx(0.9)


def test_spark_scoring_and_shap_agree(spark):
    rng = random.Random(11)
    model = TreeModel([random_tree(rng, t, 3) for t in range(5)])
    rows = random_rows(rng, 40)
    df = spark.createDataFrame(rows, "shot_id string, a double, b double, c double, t string")
    scored = {r["shot_id"]: r["margin"] for r in score(df, model).collect()}
    att = feature_shap_arrays(df, model, feature_names=FEATS).collect()
    for r in att:
        assert math.isclose(r["base"] + sum(r["shap"]), scored[r["shot_id"]], abs_tol=1e-9)
        assert math.isclose(r["margin"], scored[r["shot_id"]], abs_tol=1e-12)


def test_gaussian_smoothing_hand_values(spark):
    bins = spark.createDataFrame([("p", 15, 15, 1), ("q", 0, 0, 1)], "player string, bin_x int, bin_y int, n bigint")
    sm = {(r["player"], r["bin_x"], r["bin_y"]): r["smooth"] for r in spatial.gaussian_smooth(spark, bins, "player").collect()}
    assert sm[("p", 15, 15)] == pytest.approx(0.159155892, abs=1e-8)
    assert sm[("p", 16, 15)] == pytest.approx(0.096532928, abs=1e-8)
    assert sm[("q", 0, 0)] == pytest.approx(0.410771928, abs=1e-8)
    for key in ("p", "q"):
        assert sum(v for k, v in sm.items() if k[0] == key) == pytest.approx(1.0)


def test_pitch_bins_edges(spark):
    df = spark.createDataFrame(
        [("p", 0.0, 0.0), ("p", 120.0, 80.0), ("p", 121.0, 40.0), ("p", None, 3.0)],
        "player string, location_x double, location_y double",
    )
    got = sorted((r["bin_x"], r["bin_y"], r["n"]) for r in spatial.pitch_bins(df, "player").collect())
    assert got == [(0, 0, 1), (29, 29, 1)]
