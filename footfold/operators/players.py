"""Player and match views over valued actions.

All of these are grouped aggregations with built-in aggregate functions, so
Spark combines partial sums map-side: a player or team that appears in a large
share of all actions is summed in every task before one small row per group
crosses the shuffle. Windows are keyed by player over already aggregated
groups (a few dozen rows per player), never over raw actions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfold.operators.valuation import actor_frame, valuation, with_offensive_flag

MEASURES = ["shap", "location_x", "location_y", "end_location_x", "end_location_y"]
TOP_GROUPS = 3
PROFILE_FIELDS = ["type", "is_offensive", "type_count"] + [f"{m}_{s}" for m in MEASURES for s in ("mean", "std")]


def player_summary(actor: DataFrame) -> DataFrame:
    """Per (player, type, side): mean, sample std and count of signed values, ranked by count."""
    g = (
        actor.where(F.col("player").isNotNull())
        .groupBy("player", "type", "is_offensive")
        .agg(
            F.count("*").alias("n"),
            F.avg("signed_shap").alias("mean"),
            F.stddev_samp("signed_shap").alias("std"),
            F.avg(F.abs("signed_shap")).alias("_abs"),
        )
    )
    w = Window.partitionBy("player").orderBy(F.col("n").desc(), F.col("type").asc(), F.col("is_offensive").asc())
    return g.select(
        "player", "type", "is_offensive", "n", "mean", "std",
        F.when(F.col("is_offensive") == 0, -F.col("_abs")).otherwise(F.col("_abs")).alias("abs_mean"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def player_action_stats(valued: DataFrame) -> DataFrame:
    """Per (player, type, side): count, mean and sample std of raw value and attack-frame points."""
    v = with_offensive_flag(valued).where(F.col("player").isNotNull())
    aggs = [F.count("*").alias("n")]
    for m in MEASURES:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_samp(m).alias(f"{m}_std")]
    return v.groupBy("player", "type", "is_offensive").agg(*aggs)


def player_match_value(valued: DataFrame) -> DataFrame:
    """Match rating: mean raw value and action count per (match, player, team)."""
    return (
        valued.where(F.col("player").isNotNull())
        .groupBy("match_id", "player", "team")
        .agg(F.avg("shap").alias("mean_shap"), F.count("*").alias("n"))
    )


def mean_player_total(pmv: DataFrame) -> DataFrame:
    """Per match: mean over (player, team) rows of n * mean_shap, and how many rows."""
    return pmv.groupBy("match_id").agg(
        F.avg(F.col("n") * F.col("mean_shap")).alias("value"), F.count("*").alias("players")
    )


def top_actions(stats: DataFrame, k: int = TOP_GROUPS) -> DataFrame:
    """Each player's k most frequent (type, side) groups; ties by type then side."""
    w = Window.partitionBy("player").orderBy(F.col("n").desc(), F.col("type").asc(), F.col("is_offensive").asc())
    return stats.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def profile_wide(stats: DataFrame, k: int = TOP_GROUPS) -> DataFrame:
    """One row per player: the top k groups side by side (13 fields each)."""
    top = top_actions(stats, k).withColumnRenamed("n", "type_count")
    aggs = []
    for r in range(1, k + 1):
        for f in PROFILE_FIELDS:
            aggs.append(F.max(F.when(F.col("rank") == r, F.col(f))).alias(f"{f}_{r}"))
    return top.groupBy("player").agg(*aggs)


def player_profiles(stats: DataFrame, k: int = TOP_GROUPS) -> DataFrame:
    """Complete profiles: players with k groups and a defined spread in each."""
    wide = profile_wide(stats, k)
    return wide.na.drop(subset=[f"{f}_{r}" for r in range(1, k + 1) for f in PROFILE_FIELDS])


# ---------------------------------------------------------------------------
# Queries over the feed tables and the frozen model.


def run_player_summary(spark: SparkSession, base: str) -> DataFrame:
    """Mean, spread and count of actor-signed values per player, type and side."""
    return player_summary(actor_frame(valuation(spark, base).valued))


def run_player_action_stats(spark: SparkSession, base: str) -> DataFrame:
    """Count, means and spreads of value and points per player, type and side."""
    return player_action_stats(valuation(spark, base).valued)


def run_player_match_value(spark: SparkSession, base: str) -> DataFrame:
    """Mean raw action value and action count per player and team in each match."""
    return player_match_value(valuation(spark, base).valued)


def run_mean_player_total(spark: SparkSession, base: str) -> DataFrame:
    """Per match, the mean over players of their total action value."""
    return mean_player_total(player_match_value(valuation(spark, base).valued))


def run_top_actions(spark: SparkSession, base: str) -> DataFrame:
    """Each player's three most frequent action groups."""
    return top_actions(player_action_stats(valuation(spark, base).valued)).select(
        "player", "rank", "type", "is_offensive", "n"
    )


def run_profile_wide(spark: SparkSession, base: str) -> DataFrame:
    """Top three groups of each player pivoted into 39 profile fields."""
    return profile_wide(player_action_stats(valuation(spark, base).valued))


def run_player_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Complete player profiles, written as a table."""
    from footfold.plans.storage import write_partitioned

    return write_partitioned(spark, player_profiles(player_action_stats(valuation(spark, base).valued)), "profiles")
