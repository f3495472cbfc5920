"""Valuing actions: goal probability per series and its split over the actions.

A series is scored by the goal model, its margin is split into per-feature
SHAP values, and those are summed per slot into eleven action values. The
scored series is then unpivoted into one row per action with its actor, type,
points and the series' team roles, the table behind every player and team
view.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfold.functions.parsing import PITCH_LENGTH, PITCH_WIDTH, same
from footfold.operators.features import BUILDUP_SLOTS, FEATURES, SLOT_FIELDS, feature_table
from footfold.operators.series import SLOTS, series_of, series_wide, team_roles
from footfold.operators.trees import TreeModel, feature_shap_arrays, load_goal_model, score, shap_interactions

N_SLOT_FEATURES = len(SLOT_FIELDS)
N_SHOT_FEATURES = len(FEATURES) - BUILDUP_SLOTS * N_SLOT_FEATURES


def slot_values(shap: Column) -> Column:
    """Eleven action values from the 74 feature values: slot i sums its features."""
    def add(acc: Column, x: Column) -> Column:
        return acc + x

    vals = [
        F.aggregate(F.slice(shap, i * N_SLOT_FEATURES + 1, N_SLOT_FEATURES), F.lit(0.0), add)
        for i in range(BUILDUP_SLOTS)
    ]
    vals.append(F.aggregate(F.slice(shap, BUILDUP_SLOTS * N_SLOT_FEATURES + 1, N_SHOT_FEATURES), F.lit(0.0), add))
    return F.array(*vals)


@dataclass
class Valuation:
    """The tables of one valuation run, all lazy DataFrames."""

    series: DataFrame
    features: DataFrame
    model: TreeModel
    attributions: DataFrame  # shot_id, shap (74), margin, base
    scored: DataFrame  # scored_series
    valued: DataFrame  # valued_actions


def scored_series(series: DataFrame, features: DataFrame, attributions: DataFrame) -> DataFrame:
    """Series with a feature row: label, probability, eleven action values and team roles."""
    roles = team_roles(series)
    keyed = features.select("shot_id", "match_id", "season", "label")
    att = attributions.select(
        F.col("shot_id").alias("_a"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))).alias("probability"),
        slot_values(F.col("shap")).alias("shap"),
    )
    r = roles.select(F.col("shot_id").alias("_r"), "offensive_team", "defensive_team")
    return (
        keyed.join(att, keyed["shot_id"] == att["_a"], "inner")
        .join(r, keyed["shot_id"] == r["_r"], "inner")
        .select("shot_id", "match_id", "season", "label", "probability", "shap", "offensive_team", "defensive_team")
    )


def valued_actions(series: DataFrame, scored: DataFrame) -> DataFrame:
    """One row per (shot_id, pos) of every scored series, with the action's value and roles."""
    s = series.select(F.col("shot_id").alias("_s"), "actions")
    joined = scored.join(s, scored["shot_id"] == s["_s"], "inner")
    z = joined.select(
        "shot_id", "match_id", "season", "offensive_team", "defensive_team",
        F.posexplode(F.arrays_zip(F.col("actions").alias("a"), F.col("shap").alias("v"))).alias("pos", "z"),
    )
    a = F.col("z.a")
    return z.select(
        "shot_id",
        F.col("pos").cast("int").alias("pos"),
        "match_id",
        "season",
        a["player"].alias("player"),
        a["team"].alias("team"),
        a["type"].alias("type"),
        F.col("z.v").alias("shap"),
        a["location_x"].alias("location_x"),
        a["location_y"].alias("location_y"),
        a["end_location_x"].alias("end_location_x"),
        a["end_location_y"].alias("end_location_y"),
        "offensive_team",
        "defensive_team",
    )


def with_offensive_flag(valued: DataFrame) -> DataFrame:
    return valued.withColumn("is_offensive", same(F.col("team"), F.col("offensive_team")).cast("int"))


def actor_frame(valued: DataFrame) -> DataFrame:
    """Valued actions from the actor's side: defensive actions negated and mirrored back."""
    v = with_offensive_flag(valued)
    d = F.col("is_offensive") == 0

    def back(c: str, size: float) -> Column:
        return F.when(d, F.lit(size) - F.col(c)).otherwise(F.col(c))

    return v.select(
        *[c for c in v.columns if c not in ("shap", "location_x", "location_y", "end_location_x", "end_location_y")],
        F.col("shap"),
        F.when(d, -F.col("shap")).otherwise(F.col("shap")).alias("signed_shap"),
        back("location_x", PITCH_LENGTH).alias("location_x"),
        back("location_y", PITCH_WIDTH).alias("location_y"),
        back("end_location_x", PITCH_LENGTH).alias("end_location_x"),
        back("end_location_y", PITCH_WIDTH).alias("end_location_y"),
    )


def valuation(spark: SparkSession, base: str, model: TreeModel | None = None, materialise: bool = True) -> Valuation:
    """The valuation tables of the feed in ``base``.

    With ``materialise`` (the default) the two expensive stage outputs, the
    action series and the SHAP attributions, are written once to the
    checkpoint folder. Every view downstream (scores, valued actions, the
    player and pitch tables built on them) then re-reads those files instead of
    recomputing events and tree SHAP per branch, and a lost executor costs a
    re-read, not a recompute.
    """
    from footfold.plans.storage import cut_lineage

    series = series_of(spark, base)
    if materialise:
        series = cut_lineage(spark, series)
    features = feature_table(series)
    model = model or load_goal_model(spark, base)
    att = feature_shap_arrays(features, model)
    if materialise:
        att = cut_lineage(spark, att)
    scored = scored_series(series, features, att)
    valued = valued_actions(series, scored)
    return Valuation(series, features, model, att, scored, valued)


def attach_scores(wide: DataFrame, scores: DataFrame) -> DataFrame:
    """Every wide series with its probability by shot id; unscored series get null."""
    s = scores.select(F.col("shot_id").alias("_k"), "probability")
    return wide.join(s, wide["shot_id"] == s["_k"], "left").drop("_k")


def threshold_label(p: Column, t: float = 0.5) -> Column:
    """1 when the probability reaches the threshold (equality counts), else 0; null stays null."""
    return F.when(p.isNotNull(), (p >= F.lit(t)).cast("int"))


# ---------------------------------------------------------------------------
# Queries over the feed tables and the frozen model.


def run_score_series(spark: SparkSession, base: str) -> DataFrame:
    """Margin and goal probability of every feature row under the frozen tree ensemble."""
    series = series_of(spark, base)
    return score(feature_table(series), load_goal_model(spark, base))


def run_feature_shap(spark: SparkSession, base: str) -> DataFrame:
    """Tree SHAP value of each of the 74 features of every scored shot, long form."""
    v = valuation(spark, base)
    names = F.array(*[F.lit(f) for f in FEATURES])
    return v.attributions.select("shot_id", F.posexplode("shap").alias("p", "shap")).select(
        "shot_id", F.element_at(names, F.col("p") + 1).alias("feature"), "shap"
    )


def run_action_shap(spark: SparkSession, base: str) -> DataFrame:
    """Value of each of the eleven actions of every scored series."""
    v = valuation(spark, base)
    return v.attributions.select("shot_id", F.posexplode(slot_values(F.col("shap"))).alias("slot", "shap")).select(
        "shot_id", F.col("slot").cast("int").alias("slot"), "shap"
    )


def run_scored_series(spark: SparkSession, base: str) -> DataFrame:
    """Scored series with action values, probability and team roles, written as a table."""
    from footfold.plans.storage import write_partitioned

    return write_partitioned(spark, valuation(spark, base).scored, "scored_series", ["season"]).select(
        "shot_id", "match_id", "season", "label", "probability", "shap", "offensive_team", "defensive_team"
    )


def run_shap_interactions(spark: SparkSession, base: str) -> DataFrame:
    """Non-zero pairwise SHAP interaction values per scored shot."""
    series = series_of(spark, base)
    return shap_interactions(feature_table(series), load_goal_model(spark, base))


def run_series_caption(spark: SparkSession, base: str) -> DataFrame:
    """Goal / No Goal, xG and probability to two places (halves to even) per scored series."""
    v = valuation(spark, base)
    xg = v.series.select(F.col("shot_id").alias("_k"), "xg")
    s = v.scored.join(xg, v.scored["shot_id"] == xg["_k"], "inner")
    return s.select(
        "shot_id",
        F.when(F.col("label") == 0, "No Goal").otherwise("Goal").alias("result"),
        F.bround("xg", 2).alias("xg2"),
        F.bround("probability", 2).alias("p2"),
    )


def run_attach_scores(spark: SparkSession, base: str) -> DataFrame:
    """Probability beside every wide series; null for series without a feature row."""
    series = series_of(spark, base)
    scores = score(feature_table(series), load_goal_model(spark, base))
    return attach_scores(series_wide(series), scores).select("shot_id", "match_id", "probability")


def run_threshold_label(spark: SparkSession, base: str, t: float = 0.5) -> DataFrame:
    """0/1 goal prediction of every feature row at a threshold."""
    s = run_score_series(spark, base)
    return s.select("shot_id", threshold_label(F.col("probability"), t).alias("predicted"))


def run_valued_actions(spark: SparkSession, base: str) -> DataFrame:
    """Eleven valued actions per scored series, written as a table partitioned by season."""
    from footfold.plans.storage import write_partitioned

    cols = [
        "shot_id", "pos", "match_id", "season", "player", "team", "type", "shap", "location_x", "location_y",
        "end_location_x", "end_location_y", "offensive_team", "defensive_team",
    ]
    return write_partitioned(spark, valuation(spark, base).valued, "valued_actions", ["season"]).select(*cols)


def run_offensive_flag(spark: SparkSession, base: str) -> DataFrame:
    """1 when the valued action's actor is on the shooting team, else 0."""
    return with_offensive_flag(valuation(spark, base).valued).select("shot_id", "pos", "is_offensive")


def run_actor_frame(spark: SparkSession, base: str) -> DataFrame:
    """Valued actions seen from the actor: signed value and points in the actor's direction."""
    a = actor_frame(valuation(spark, base).valued)
    return a.select(
        "shot_id", "pos", "player", "signed_shap", "location_x", "location_y", "end_location_x", "end_location_y"
    )


def entity_actions(valued: DataFrame, kind: str, name: str) -> DataFrame:
    if kind not in ("player", "team"):
        raise ValueError("kind is 'player' or 'team'")
    return valued.where(F.col(kind) == F.lit(name))


def run_entity_actions(spark: SparkSession, base: str, kind: str = "team", name: str | None = None) -> DataFrame:
    """Valued actions of one player or team (default: the first team of the first match)."""
    from footfold.sources.tables import matches

    v = valuation(spark, base).valued
    if name is None:
        first = matches(spark, base).orderBy("match_id").select("home_team").limit(1).collect()
        name = first[0][0] if first else ""
    return entity_actions(v, kind, name).select("shot_id", "pos", "player", "team", "shap")
