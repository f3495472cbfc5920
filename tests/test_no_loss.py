"""Rows and texts that must survive: odd seasons, outer spaces, late files, missing indexes."""

from __future__ import annotations

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from footfold.operators import prep, training
from footfold.operators.events import distinct_values


def test_encoders_keep_rows_of_every_season(spark, sf001):
    base = tempfile.mkdtemp()
    os.symlink(f"{sf001}/match_events.parquet", f"{base}/match_events.parquet")
    matches = spark.read.parquet(f"{sf001}/matches.parquet")
    season = F.when(F.col("match_id") % 3 == 0, F.lit(None)).otherwise(F.col("season"))
    matches.withColumn("season", season).write.parquet(f"{base}/matches.parquet")
    rows = prep.split_features(spark, base)
    assert rows.where("split is null").count() > 0
    assert prep.run_one_hot(spark, base).count() == rows.count()


def test_distinct_values_of_events_without_a_place(spark):
    events = spark.createDataFrame(
        [(None, None, "S1", "A", "p"), (7, None, "S2", "A", "p"), (7, 3, "S2", "B", "q"), (8, 1, None, None, "p")],
        "match_id long, index int, season string, team string, player string",
    )
    found = {tuple(r) for r in distinct_values(events).collect()}
    assert found == {
        ("season", None, "S1", None, None),
        ("season", None, "S2", 7, 3),
        ("team", None, "A", 7, None),
        ("team", None, "B", 7, 3),
        ("player", None, "p", 7, None),
        ("player", None, "q", 7, 3),
        ("team_player", "A", "p", 7, None),
        ("team_player", "B", "q", 7, 3),
    }


def test_search_scores_every_trial(spark):
    random = np.random.default_rng(1)
    rows = [(f"s{i}", int(random.random() < 0.3), "2018/2019") for i in range(120)]
    train = spark.createDataFrame(rows, "shot_id string, label int, season string")
    for name in training.NUMERIC:
        train = train.withColumn(name, F.rand(len(name)) + F.col("label"))
    for name in training.CATEGORICAL:
        train = train.withColumn(name, F.lit("Pass"))
    trials = training.param_search(train, 2, k=3).toPandas()
    assert sorted(trials["trial"]) == [0, 1]
    assert trials["value"].between(0.8, 1).all()


def test_every_fit_has_a_task_of_its_own_and_the_longest_start_first(spark):
    groups = training.fit_groups(spark.range(10), [1, 9, 4], 2).select("fit", F.spark_partition_id().alias("at"))
    counts = {(r["at"], r["fit"]): r["count"] for r in groups.groupBy("at", "fit").count().collect()}
    assert counts == {(0, 2): 10, (1, 3): 10, (2, 4): 10, (3, 5): 10, (4, 0): 10, (5, 1): 10}
