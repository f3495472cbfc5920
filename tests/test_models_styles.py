"""Outlier cut, style clusters, search ranking, stacking and the trained goal model."""

from __future__ import annotations

import math
import random

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from footfold.operators import styles, training
from footfold.operators.features import TEST_SEASONS, TRAIN_SEASONS


def _cloud(spark, n: int, seed: int, far: list[tuple[float, float, float]]):
    """Made-up points: a tight cloud near the origin plus the given far points."""
    rng = random.Random(seed)
    rows = [(f"p{i:04d}", [rng.gauss(0, 0.05) for _ in range(3)]) for i in range(n)]
    rows += [(f"far{j}", list(p)) for j, p in enumerate(far)]
    return spark.createDataFrame(rows, "shot_id string, vector array<double>")


def test_mixture_separates_three_made_up_styles(spark):
    rng = random.Random(5)
    centres = [(0.0, 0.0), (10.0, 0.0), (0.0, 10.0)]
    rows = [
        (f"player {c}-{i}", [x + rng.gauss(0, 0.3), y + rng.gauss(0, 0.3)])
        for c, (x, y) in enumerate(centres)
        for i in range(30)
    ]
    df = spark.createDataFrame(rows, "player string, v array<double>").select(
        "player", array_to_vector("v").alias("features")
    )
    out = styles.assign_styles(styles.fit_styles(df, k=3, seed=7), df).toPandas()
    assert len(out) == 90
    out["group"] = out["player"].str.split("-").str[0]
    assert out.groupby("group")["cluster"].nunique().max() == 1
    assert out["cluster"].nunique() == 3
    assert out["probability"].between(1 / 3, 1.0).all()


def test_best_trials_ranks_by_value_then_trial(spark):
    trials = spark.createDataFrame(
        [
            (0, {"a": "1"}, 0.7),
            (1, {"a": "2"}, 0.9),
            (2, {"a": "3"}, None),
            (3, {"a": "4"}, 0.9),
            (4, {"a": "5"}, 0.5),
            (5, {"a": "6"}, 0.6),
            (6, {"a": "7"}, 0.65),
        ],
        "trial int, params map<string,string>, value double",
    )
    got = [(r["rank"], r["trial"]) for r in training.best_trials(trials).orderBy("rank").collect()]
    assert got == [(1, 1), (2, 3), (3, 0), (4, 6), (5, 5)]
    few = training.best_trials(trials.where(F.col("trial") == 2)).collect()
    assert [(r["rank"], r["trial"], r["value"]) for r in few] == [(1, 2, None)]


def test_best_trials_of_a_stored_table_and_of_a_new_search(spark, tmp_path, monkeypatch):
    schema = "trial int, params map<string,string>, value double"
    spark.createDataFrame([(i, {"a": str(i)}, i / 10) for i in range(7)], schema).write.parquet(str(tmp_path / "trials"))
    found = training.run_best_trials(spark, "unused", str(tmp_path / "trials")).orderBy("rank").collect()
    assert [(r["rank"], r["trial"]) for r in found] == [(1, 6), (2, 5), (3, 4), (4, 3), (5, 2)]
    monkeypatch.setattr(training, "train_rows", lambda spark, base: None)
    monkeypatch.setattr(training, "param_search", lambda train, n: spark.createDataFrame([(i, {}, 0.5) for i in range(n)], schema))
    assert training.run_param_search(spark, "unused").count() == 50
    assert training.run_best_trials(spark, "unused").count() == 5


def test_sample_space_is_seeded_and_inside_the_space():
    a = training.sample_space(training.GOAL_SPACE, 5, 11)
    assert a == training.sample_space(training.GOAL_SPACE, 5, 11)
    assert len({tuple(sorted(p.items())) for p in a}) == 5
    for p in a:
        for k, v in p.items():
            assert v in training.GOAL_SPACE[k]


def test_stacked_model_decides_at_the_threshold(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        label = 1 if rng.random() < 0.2 else 0
        p1 = min(1.0, max(0.0, 0.25 * label + rng.random() * 0.5))
        p2 = min(1.0, max(0.0, 0.3 * label + rng.random() * 0.5))
        rows.append((f"s{i:04d}", label, [p1, p2, float(p1 >= 0.5), float(p2 >= 0.6)]))
    meta = spark.createDataFrame(rows, "shot_id string, label int, meta array<double>")
    c, pred, f1 = training.stacked_model(meta, folds=5, c_values=[1.0, 5.0], parallelism=2)
    assert c in (1.0, 5.0)
    p = pred.toPandas()
    assert p["probability"].between(0, 1).all()
    assert ((p["probability"] >= 0.25).astype(int) == p["predicted"]).all()
    assert len(f1.collect()) == 1


def test_goal_model_scores_every_feature_row(spark, sf001):
    scored = training.run_goal_model(spark, sf001)
    features = training._features(spark, sf001)
    p = scored.toPandas()
    assert list(scored.columns) == ["shot_id", "split", "probability"]
    assert len(p) == features.count() == p["shot_id"].nunique()
    assert p["probability"].between(0, 1).all()
    seasons = dict(features.select("shot_id", "season").toPandas().values)
    for sid, split in zip(p["shot_id"], p["split"]):
        want = "train" if seasons[sid] in TRAIN_SEASONS else "test" if seasons[sid] in TEST_SEASONS else None
        assert split == want


def test_cross_validate_folds_and_mean(spark, sf001):
    train = training.with_split(training._features(spark, sf001)).where(F.col("split") == "train")
    n = train.count()
    cv = training.cross_validate(train, metric="f1", max_iter=3, oversampled=True).toPandas()
    folds = cv[cv["fold"].notna()].sort_values("fold")
    assert list(folds["fold"].astype(int)) == [0, 1, 2, 3, 4]
    assert int(folds["n_rows"].sum()) == n
    assert folds["n_rows"].max() - folds["n_rows"].min() <= 2
    mean = cv[cv["fold"].isna()]
    assert len(mean) == 1 and int(mean["n_rows"].iloc[0]) == n
    assert abs(mean["metric"].iloc[0] - folds["metric"].dropna().mean()) < 1e-12
