"""Player views, metrics, folds, encoders and header checks on small tables with results worked out by hand."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfold.operators import lookup, players, prep, valuation

VALUED = (
    "shot_id string, pos int, match_id long, season string, player string, team string, type string, shap double, "
    "location_x double, location_y double, end_location_x double, end_location_y double, offensive_team string, defensive_team string"
)


@pytest.fixture(scope="module")
def valued(spark):
    rows = [
        ("s1", 0, 1, "S", "p", "A", "Pass", 0.2, 10.0, 20.0, 30.0, 40.0, "A", "B"),
        ("s1", 1, 1, "S", "p", "A", "Pass", 0.4, 20.0, 20.0, 30.0, 40.0, "A", "B"),
        ("s1", 2, 1, "S", "q", "B", "Block", 0.1, 100.0, 60.0, 100.0, 60.0, "A", "B"),
        ("s2", 0, 2, "S", "p", "A", "Duel", -0.3, 50.0, 50.0, None, None, "B", "A"),
        ("s2", 1, 2, "S", None, "A", "Pass", 9.0, 0.0, 0.0, 0.0, 0.0, "B", "A"),
    ]
    return spark.createDataFrame(rows, VALUED)


def found(df, *columns):
    """Rows as a set, numbers to six places."""
    short = lambda v: round(v, 6) if isinstance(v, float) else v
    return {tuple(short(v) for v in row) for row in df.select(*columns).collect()}


def test_slot_values_sum_the_features_of_each_action(spark):
    row = spark.range(1).select(valuation.slot_values(F.sequence(F.lit(1), F.lit(74)).cast("array<double>")).alias("v")).collect()[0]
    assert row["v"] == [float(sum(range(7 * i + 1, 7 * i + 8))) for i in range(10)] + [290.0]


def test_valued_actions_pair_each_action_with_its_value(spark):
    action = "struct<player:string,team:string,type:string,location_x:double,location_y:double,end_location_x:double,end_location_y:double>"
    actions = [("p", "A", "Pass", 1.0, 2.0, 3.0, 4.0), (None, "B", "Shot", None, None, 5.0, 6.0)]
    series = spark.createDataFrame([("s", actions), ("unscored", actions)], f"shot_id string, actions array<{action}>")
    scored = spark.createDataFrame([("s", 7, "S", [0.5, -0.5], "B", "A")], "shot_id string, match_id long, season string, shap array<double>, offensive_team string, defensive_team string")
    got = found(valuation.valued_actions(series, scored), "shot_id", "pos", "match_id", "player", "type", "shap", "location_x", "end_location_y")
    assert got == {("s", 0, 7, "p", "Pass", 0.5, 1.0, 4.0), ("s", 1, 7, None, "Shot", -0.5, None, 6.0)}


def test_actor_frame_turns_defensive_actions(valued):
    got = found(valuation.actor_frame(valued), "shot_id", "pos", "is_offensive", "signed_shap", "location_x", "location_y", "end_location_x")
    assert got == {
        ("s1", 0, 1, 0.2, 10.0, 20.0, 30.0),
        ("s1", 1, 1, 0.4, 20.0, 20.0, 30.0),
        ("s1", 2, 0, -0.1, 20.0, 20.0, 20.0),
        ("s2", 0, 0, 0.3, 70.0, 30.0, None),
        ("s2", 1, 0, -9.0, 120.0, 80.0, 120.0),
    }


def test_actions_of_one_player_or_team(valued):
    assert found(valuation.entity_actions(valued, "player", "p"), "shot_id", "pos") == {("s1", 0), ("s1", 1), ("s2", 0)}
    assert found(valuation.entity_actions(valued, "team", "B"), "shot_id", "pos") == {("s1", 2)}


def test_player_summary(valued):
    got = found(players.player_summary(valuation.actor_frame(valued)), "player", "type", "is_offensive", "n", "mean", "std", "abs_mean", "rank")
    assert got == {
        ("p", "Pass", 1, 2, 0.3, round(math.sqrt(0.02), 6), 0.3, 1),
        ("p", "Duel", 0, 1, 0.3, None, -0.3, 2),
        ("q", "Block", 0, 1, -0.1, None, -0.1, 1),
    }


def test_match_ratings_and_their_mean(valued):
    ratings = players.player_match_value(valued)
    assert found(ratings, "match_id", "player", "team", "mean_shap", "n") == {(1, "p", "A", 0.3, 2), (1, "q", "B", 0.1, 1), (2, "p", "A", -0.3, 1)}
    assert found(players.mean_player_total(ratings), "match_id", "value", "players") == {(1, 0.35, 2), (2, -0.3, 1)}


def test_profiles(valued):
    stats = players.player_action_stats(valued)
    spread = round(math.sqrt(50), 6)
    assert ("p", "Pass", 2, 0.3, 15.0, spread) in found(stats, "player", "type", "n", "shap_mean", "location_x_mean", "location_x_std")
    assert found(players.top_actions(stats, 1), "player", "type", "n", "rank") == {("p", "Pass", 2, 1), ("q", "Block", 1, 1)}
    wide = players.profile_wide(stats, 2)
    assert found(wide, "player", "type_1", "type_count_1", "type_2") == {("p", "Pass", 2, "Duel"), ("q", "Block", 1, None)}
    assert found(players.player_profiles(stats, 1), "player") == {("p",)}


def test_folds_and_samples(spark):
    rows = spark.range(112).select(F.format_string("shot%05d", "id").alias("shot_id"), (F.col("id") < 12).cast("int").alias("label"))
    ordered = [r["fold"] for r in prep.ordered_folds(rows).orderBy("shot_id").collect()]
    assert ordered == sorted(ordered) and [ordered.count(f) for f in range(5)] == [23, 23, 22, 22, 22]
    folds = Counter((r["label"], r["fold"]) for r in prep.stratified_folds(rows).collect())
    assert sorted(folds[1, f] for f in range(5)) == [2, 2, 2, 3, 3] and {folds[0, f] for f in range(5)} == {20}
    balanced = prep.oversample(rows)
    assert found(balanced.groupBy("label").count(), "label", "count") == {(0, 100), (1, 100)}
    assert balanced.select("shot_id").distinct().count() == 112
    assert found(prep.class_weight(rows, 3.0), "label", "weight") == {(0, 1.0), (1, 3.0)}
    many = spark.range(5000).select(F.col("id").cast("string").alias("shot_id"))
    assert 850 < prep.holdout_split(many).where("part = 'small'").count() < 1150


def test_encoders_meet_unseen_values(spark):
    fit = spark.createDataFrame([("b", 1.0, 5.0), ("a'\\", 3.0, 5.0), (None, None, 5.0)], "kind string, x double, same double")
    cats, bounds = prep.fit_categories(fit, ["kind"]), prep.fit_bounds(fit, ["x", "same"])
    rows = fit.union(spark.createDataFrame([("new", 5.0, 6.0)], fit.schema))
    got = rows.select("kind", prep.index_expr("kind", cats["kind"]).alias("i"), prep.scaled("x", bounds["x"]).alias("x"), prep.scaled("same", bounds["same"]).alias("s"))
    assert found(got, "kind", "i", "x", "s") == {("a'\\", 0, 1.0, 0.0), ("b", 1, 0.0, 0.0), (None, 2, None, 0.0), ("new", 2, 2.0, 0.0)}
    hot = {r["kind"]: r["h"] for r in rows.select("kind", prep.one_hot_expr(["kind"], cats).alias("h")).collect()}
    assert hot == {"a'\\": [1.0, 0.0], "b": [0.0, 1.0], None: [0.0, 0.0], "new": [0.0, 0.0]}


def test_match_found_by_season_and_label(spark):
    m = spark.createDataFrame([(3, "S", "A", "B", 1, 0), (2, "S", "A", "B", 1, 0), (1, "T", "A", "B", 1, 0)], "match_id long, season string, home_team string, away_team string, home_score int, away_score int")
    wide = spark.createDataFrame([("x", 1, "T"), ("y", 2, "S"), ("z", 3, "S")], "shot_id string, match_id long, season string")
    assert found(lookup.match_lookup(wide, m, "S", "A 1 : 0 B"), "shot_id") == {("y",)}
    assert found(lookup.match_series(wide, "S", 3), "shot_id") == {("z",)}
    assert found(lookup.match_series(wide, "T", 3), "shot_id") == set()
