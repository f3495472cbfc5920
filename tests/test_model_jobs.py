"""Model jobs and views on made-up rows and on the smallest tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from footfold.operators import ensembles, features, prep, spatial, styles, training, valuation
from footfold.operators.features import BUILDUP_DROP, CATEGORICAL, FEATURES


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up feature rows of three seasons; the label follows the end of the last build-up action."""
    rng = np.random.default_rng(4)
    x = rng.uniform(0, 120, (240, len(FEATURES)))
    label = (x[:, FEATURES.index("end_location_x_9")] > 80).astype(int)
    seasons = ["2018/2019", "2019/2020", "2020/2021", "2021/2022"]
    rows = [(f"s{i:03d}", 1, seasons[i % 4], int(label[i]), *("Pass" if f in CATEGORICAL else float(v) for f, v in zip(FEATURES, x[i]))) for i in range(240)]
    schema = "shot_id string, match_id long, season string, label int, " + ", ".join(f"{f} {'string' if f in CATEGORICAL else 'double'}" for f in FEATURES)
    return spark.createDataFrame(rows, schema).checkpoint()


def split_by_label(scored, rows):
    joined = scored.join(rows.select("shot_id", "label"), "shot_id").toPandas()
    assert len(joined) == 240 and joined["split"].isna().sum() == 60
    return (joined[joined["label"] == x]["probability"] for x in (1, 0))


def test_buildup_model_ignores_the_shot_itself(made_up):
    model, scored = training.buildup_model(made_up, max_iter=5)
    goals, others = split_by_label(scored, made_up)
    assert goals.min() > others.max()
    moved = made_up.withColumns({c: F.lit(0.0) for c in BUILDUP_DROP})
    again = training.positive_probability(model.transform(moved)).select("shot_id", "probability")
    assert again.exceptAll(scored.select("shot_id", "probability")).count() == 0


def test_sequence_model_learns_from_the_steps(made_up):
    _, encoder, scored = training.sequence_model(made_up, units=8, max_iter=60)
    goals, others = split_by_label(scored, made_up)
    assert goals.mean() > others.mean() + 0.1
    train = made_up.where(F.col("season").isin(features.TRAIN_SEASONS))
    assert encoder.bounds["location_x_0"] == tuple(train.agg(F.min("location_x_0"), F.max("location_x_0")).first())


def test_steps_hold_flags_and_scaled_points(spark, made_up):
    bounds = {c: (0.0, 240.0) for c in prep.SEQUENCE_COORDINATES}
    row = made_up.select("*", prep.sequence_steps(made_up, bounds).alias("steps")).first()
    for i, step in enumerate(row["steps"]):
        points = [row[f"{c}_{i}"] / 240 for c in ("location_x", "location_y", "end_location_x", "end_location_y")]
        assert step == pytest.approx([row[f"team_{i}"], row[f"outcome_{i}"], *points])
    assert len(row["steps"]) == 10


def test_stacking_inputs_count_equality_as_reached(spark):
    scores = spark.createDataFrame([("a", 1, 0.6, 0.5), ("b", 0, 0.59, 0.49)], "shot_id string, label int, p_a double, p_b double")
    found = {r["shot_id"]: r["meta"] for r in ensembles.meta_features(scores).collect()}
    assert found == {"a": [0.5, 0.6, 1.0, 1.0], "b": [0.49, 0.59, 0.0, 0.0]}


def test_columns_are_split_by_type(made_up):
    kinds = {name: numeric for name, numeric, _ in features.columns_by_type(made_up)}
    assert [n for n, numeric in kinds.items() if not numeric] == CATEGORICAL and len(kinds) == 74


def test_value_heatmap_sums_each_cell(spark):
    rows = [("p", 1.0, 1.0, 0.5), ("p", 2.0, 2.0, -0.1), ("p", 119.0, 79.0, 0.2), ("q", 1.0, 1.0, 9.0), (None, 1.0, 1.0, 7.0)]
    actions = spark.createDataFrame(rows, "player string, location_x double, location_y double, signed_shap double")
    found = spatial.value_heatmap(actions, 30, 30).select("player", "bin_x", "bin_y", "n", F.round("sum", 6), F.round("mean", 6), "player_min", "player_max")
    assert set(map(tuple, found.collect())) == {("p", 0, 0, 2, 0.4, 0.2, -0.1, 0.5), ("p", 29, 29, 1, 0.2, 0.2, -0.1, 0.5), ("q", 0, 0, 1, 9.0, 9.0, 9.0, 9.0)}


def test_players_of_one_style_share_a_cluster(spark):
    rows = [(f"{side}{i}", [10.0 * side + i % 5 / 10, 10.0 * side - i % 3 / 10]) for side in (0, 1) for i in range(20)]
    encoded = spark.createDataFrame(rows, "player string, v array<double>").select("player", array_to_vector("v").alias("features"))
    found = styles.assign_styles(styles.fit_styles(encoded, 2), encoded).collect()
    clusters = [{r["cluster"] for r in found if r["player"][0] == side} for side in "01"]
    assert all(len(c) == 1 for c in clusters) and clusters[0] != clusters[1]
    assert all(r["probability"] > 0.9 for r in found)


def test_scored_series_add_up_and_have_captions(spark, sf0001):
    v = valuation.valuation(spark, sf0001)
    base, xg = v.attributions.first()["base"], {r["shot_id"]: r["xg"] for r in v.series.select("shot_id", "xg").collect()}
    scored = v.scored.collect()
    assert len(scored) == v.features.count() > 0
    for row in scored:
        assert 1 / (1 + math.exp(-base - sum(row["shap"]))) == pytest.approx(row["probability"])
        assert row["offensive_team"] != row["defensive_team"]
    captions = {r["shot_id"]: r for r in valuation.run_series_caption(spark, sf0001).collect()}
    for row in scored:
        caption = captions[row["shot_id"]]
        assert caption["result"] == ("Goal" if row["label"] else "No Goal")
        assert abs(caption["p2"] - row["probability"]) <= 0.005 + 1e-9
        assert caption["xg2"] is None if xg[row["shot_id"]] is None else abs(caption["xg2"] - xg[row["shot_id"]]) <= 0.005 + 1e-9


def test_a_reloaded_model_scores_alike(spark, sf0001):
    again = {r["shot_id"]: r["probability"] for r in ensembles.run_model_roundtrip(spark, sf0001).collect()}
    assert again == {r["shot_id"]: r["probability"] for r in valuation.run_score_series(spark, sf0001).select("shot_id", "probability").collect()}
    both = ensembles.run_model_comparison(spark, sf0001).collect()
    assert {r["shot_id"]: r["p_a"] for r in both} == again and any(r["p_a"] != r["p_b"] for r in both)
