"""Heatmaps against a brute-force count, mean and mass check, with odd rows."""

from __future__ import annotations

import math
import random

import pandas as pd

from footfold.operators import spatial


def test_heatmap_counts_means_and_mass(spark):
    rng = random.Random(8)
    rows = []
    for i in range(300):
        player = rng.choice(["Ann", "Bo", "Çelik", None])
        x = rng.choice([rng.uniform(0, 120), 120.0, 0.0, -3.0, None])
        y = rng.choice([rng.uniform(0, 80), 80.0, 95.0, None])
        v = rng.choice([rng.uniform(-0.2, 0.3), None])
        rows.append((player, x, y, v))
    # A player seen only off the pitch still gets a grid of zeros and a mean.
    rows.append(("Offside Only", 130.0, 10.0, 0.5))
    df = spark.createDataFrame(rows, "player string, location_x double, location_y double, signed_shap double")
    got = spatial.heatmap(spark, df, "player", "signed_shap", "mean_signed_shap").toPandas()

    pdf = pd.DataFrame(rows, columns=["player", "x", "y", "v"]).dropna(subset=["player"])
    players = sorted(pdf["player"].unique())
    assert sorted(got["player"].unique()) == players
    assert (got.groupby("player").size() == 900).all()
    for p in players:
        mine = pdf[pdf["player"] == p]
        want_mean = mine["v"].mean()
        got_mean = got[got["player"] == p]["mean_signed_shap"].iloc[0]
        assert (math.isnan(want_mean) and pd.isna(got_mean)) or abs(got_mean - want_mean) < 1e-9
        on = mine.dropna(subset=["x", "y"])
        on = on[(on["x"].between(0, 120)) & (on["y"].between(0, 80))]
        cells = {}
        for x, y in zip(on["x"], on["y"]):
            c = (min(math.floor(x * 30 / 120), 29), min(math.floor(y * 30 / 80), 29))
            cells[c] = cells.get(c, 0) + 1
        g = got[got["player"] == p]
        got_cells = {(bx, by): n for bx, by, n in zip(g["bin_x"], g["bin_y"], g["n"]) if n > 0}
        assert got_cells == cells
        assert abs(g["smooth"].sum() - len(on)) < 1e-9
