"""The tables behind a match browser: scored once, stored by season and match, read a match at a time.

Each table has one folder per season and match. A page reads the folder it
shows, so its cost does not grow with the number of matches stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfold.operators.lookup import match_label
from footfold.operators.players import player_match_value
from footfold.operators.valuation import Valuation, valuation
from footfold.plans.storage import new_table_path
from footfold.sources.tables import matches

TABLES = ("scored_series", "valued_actions", "player_match_value")
FOLDERS = ("season", "match_id")


def _typed(df: DataFrame) -> DataFrame:
    """Folder names come back as text or numbers, whichever fits; restore the columns' types."""
    return df.withColumns({"season": F.col("season").cast("string"), "match_id": F.col("match_id").cast("long")})


def store_views(v: Valuation, root: str) -> None:
    """Store ``TABLES`` under ``root``; a repeat replaces them. A null season has a folder of its own."""
    seasons = v.scored.select("match_id", "season").distinct()
    values = player_match_value(v.valued).join(seasons, "match_id")
    for name, table in zip(TABLES, (v.scored, v.valued, values)):
        table.repartition(*FOLDERS).write.mode("overwrite").partitionBy(*FOLDERS).parquet(f"{root}/{name}")


def stored_view(spark: SparkSession, root: str, name: str, season: str | None = None, match_id: int | None = None) -> DataFrame:
    """A stored table, or only its rows of one season or match. Files of other seasons and matches are not read."""
    table = spark.read.parquet(f"{root}/{name}")
    if season is not None:
        table = table.where(F.col("season") == season)
    if match_id is not None:
        table = table.where(F.col("match_id") == match_id)
    return _typed(table)


def match_pages(spark: SparkSession, root: str, m: DataFrame) -> DataFrame:
    """What each match's page offers: its ``label``, scored series of both teams, and the names of its players."""
    series = stored_view(spark, root, "scored_series").groupBy("match_id", "offensive_team").agg(F.count("*").alias("n"))
    actions = stored_view(spark, root, "valued_actions").select("match_id", "player")
    players = actions.distinct().groupBy("match_id").agg(F.array_sort(F.collect_list("player")).alias("players"))
    found = m.withColumn("label", match_label(m)).join(players, "match_id", "left")
    for side in ("home", "away"):
        named = series.select("match_id", F.col("offensive_team").alias(f"{side}_team"), F.col("n").alias(f"{side}_n"))
        found = found.join(named, ["match_id", f"{side}_team"], "left")
    return found.select(
        "match_id",
        "season",
        "label",
        F.coalesce("home_n", F.lit(0)).alias("home_series"),
        F.coalesce("away_n", F.lit(0)).alias("away_series"),
        F.coalesce("players", F.array().cast("array<string>")).alias("players"),
    )


def run_dashboard_store(spark: SparkSession, base: str) -> DataFrame:
    """Score every series once, store the tables behind all views, and list what each match page offers."""
    root = new_table_path(spark, "dashboard")
    store_views(valuation(spark, base), root)
    return match_pages(spark, root, matches(spark, base))
