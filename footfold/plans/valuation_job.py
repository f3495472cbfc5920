"""End-to-end valuation jobs: from raw feed rows to season ratings and match summaries.

Each stage is written as a table under the job's folder (shared storage) and
the next stage reads it back. That cuts the lineage between stages, so a lost
executor costs at most one stage, and the tables are there for other views.

Stages: typed events (partitioned by season) -> action series (by season) ->
feature rows scored and attributed with the frozen model -> valued actions
(by season) -> ratings (by season).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfold.operators.features import feature_table
from footfold.operators.series import ACTIONS_TYPE, action_series, events_of
from footfold.operators.trees import feature_shap_arrays, load_goal_model
from footfold.operators.valuation import actor_frame, scored_series, valued_actions
from footfold.plans.storage import new_table_path, write_partitioned


def season_ratings(actor: DataFrame) -> DataFrame:
    """Per (season, player): actions, total and mean signed value, rank within season by total.

    The rank window is keyed by season over one row per player, not over actions.
    """
    g = (
        actor.where(F.col("player").isNotNull())
        .groupBy("season", "player")
        .agg(F.count("*").alias("n"), F.sum("signed_shap").alias("total"))
        .withColumn("mean", F.col("total") / F.col("n"))
    )
    w = Window.partitionBy("season").orderBy(F.col("total").desc(), F.col("player").asc())
    return g.withColumn("rank", F.row_number().over(w).cast("int"))


def run_season_player_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Raw events to each player's season rating, writing every stage's table."""
    root = new_table_path(spark, "valuation")
    typed, tasks = events_of(spark, base)
    events = write_partitioned(spark, typed, "events", ["season"], path=f"{root}/events")
    series = write_partitioned(
        spark,
        action_series(events, tasks=tasks).select(
            "shot_id", "match_id", "season", "xg", F.col("actions").cast(ACTIONS_TYPE).alias("actions")
        ),
        "series",
        ["season"],
        path=f"{root}/series",
    )
    feats = feature_table(series)
    att = feature_shap_arrays(feats, load_goal_model(spark, base))
    valued = write_partitioned(
        spark, valued_actions(series, scored_series(series, feats, att)), "valued", ["season"],
        path=f"{root}/valued_actions",
    )
    ratings = season_ratings(actor_frame(valued))
    return write_partitioned(spark, ratings, "ratings", ["season"], path=f"{root}/ratings").select(
        "season", "player", "n", "total", "mean", "rank"
    )


def team_match_summary(scored: DataFrame, series: DataFrame) -> DataFrame:
    """Per (match, attacking team): series, goals, model xG and feed xG over scored series."""
    xg = series.select(F.col("shot_id").alias("_k"), "xg")
    s = scored.join(xg, scored["shot_id"] == xg["_k"], "inner")
    return s.groupBy("match_id", "offensive_team").agg(
        F.count("*").alias("series"),
        F.count_if(F.col("label") == 1).alias("goals"),
        F.sum("probability").alias("model_xg"),
        F.sum("xg").alias("feed_xg"),
    )


def run_team_match_summary(spark: SparkSession, base: str) -> DataFrame:
    """Series, goals, model expected goals and feed xG per match and attacking team."""
    from footfold.operators.valuation import valuation

    v = valuation(spark, base)
    return team_match_summary(v.scored, v.series)
