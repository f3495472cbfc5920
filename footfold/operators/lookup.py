"""Lookups behind a match browser: labels, names, one match's series, row counts.

Parameterised views filter on ``season`` and ``match_id``; when the series
table is stored partitioned by season, the season filter prunes partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfold.operators.events import latest_version
from footfold.operators.features import feature_table
from footfold.operators.series import action_series, events_of, series_of, series_wide, shot_anchors, shot_windows
from footfold.sources.tables import PLAYERS, matches, raw_events, read_table


def match_label(m: DataFrame) -> Column:
    """``home home_score : away_score away``; null when a score is missing."""
    return F.when(
        F.col("home_score").isNotNull() & F.col("away_score").isNotNull(),
        F.concat_ws(
            " ", F.col("home_team"), F.col("home_score").cast("string"), F.lit(":"),
            F.col("away_score").cast("string"), F.col("away_team"),
        ),
    )


def last_name(name: Column) -> Column:
    """Text after the last space; a name without a space is itself; null stays null."""
    return F.when(name.isNotNull(), F.substring_index(name, " ", -1))


def match_series(wide: DataFrame, season: str, match_id: int) -> DataFrame:
    return wide.where((F.col("season") == F.lit(season)) & (F.col("match_id") == F.lit(match_id)))


def match_lookup(wide: DataFrame, m: DataFrame, season: str, label: str) -> DataFrame:
    """Series of the match of ``season`` labelled ``label`` (lowest match_id on a tie)."""
    chosen = (
        m.where((F.col("season") == F.lit(season)) & (match_label(m) == F.lit(label)))
        .agg(F.min("match_id").alias("_mid"))
    )
    # One row at most: a broadcast semi join.
    return wide.join(F.broadcast(chosen), wide["match_id"] == chosen["_mid"], "left_semi")


# ---------------------------------------------------------------------------
# Queries over the feed tables.


def run_match_label(spark: SparkSession, base: str) -> DataFrame:
    """Display label of every match."""
    m = matches(spark, base)
    return m.select("match_id", "season", match_label(m).alias("label"))


def run_last_name(spark: SparkSession, base: str) -> DataFrame:
    """Last space-separated token of each player name."""
    p = read_table(spark, base, PLAYERS)
    return p.select("player_id", last_name(F.col("player_name")).alias("last_name"))


def _wide(spark: SparkSession, base: str) -> DataFrame:
    return series_wide(series_of(spark, base))


def _first_match(spark: SparkSession, base: str) -> tuple[str, int, str]:
    m = matches(spark, base)
    row = m.orderBy("match_id").select("season", "match_id", match_label(m).alias("label")).limit(1).collect()
    return (row[0][0], row[0][1], row[0][2]) if row else ("", -1, "")


def run_match_series(spark: SparkSession, base: str, season: str | None = None, match_id: int | None = None) -> DataFrame:
    """Wide series of one match of one season (default: the lowest match id)."""
    if season is None or match_id is None:
        season, match_id, _ = _first_match(spark, base)
    return match_series(_wide(spark, base), season, match_id)


def run_match_lookup(spark: SparkSession, base: str, season: str | None = None, label: str | None = None) -> DataFrame:
    """Wide series of the match found by season and display label (default: the lowest match id's)."""
    if season is None or label is None:
        season, _, label = _first_match(spark, base)
    return match_lookup(_wide(spark, base), matches(spark, base), season, label).select("shot_id", "match_id")


def row_retention(spark: SparkSession, base: str) -> DataFrame:
    """Row counts through the cleaning steps, computed as one aggregation per step."""
    raw = raw_events(spark, base)
    ev, tasks = events_of(spark, base)
    windows = shot_windows(ev, tasks=tasks)
    series = action_series(ev, tasks=tasks)
    feats = feature_table(series)
    steps = [
        ("raw_rows", raw.select(F.count("*").alias("rows"))),
        ("events", latest_version(raw, tasks=tasks).select(F.count("*").alias("rows"))),
        ("shots", shot_anchors(ev).select(F.count("*").alias("rows"))),
        ("context_rows", windows.select(F.coalesce(F.sum(F.size("ctx")), F.lit(0)).cast("bigint").alias("rows"))),
        ("series", series.select(F.count("*").alias("rows"))),
        ("features", feats.select(F.count("*").alias("rows"))),
        ("goals", feats.select(F.count_if(F.col("label") == 1).alias("rows"))),
    ]
    out = None
    for name, df in steps:
        part = df.select(F.lit(name).alias("step"), F.col("rows").cast("bigint").alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out


def run_row_retention(spark: SparkSession, base: str) -> DataFrame:
    """Rows left after each step from raw events to the feature table."""
    return row_retention(spark, base)


SEASON_SQL = """
SELECT c.shot_id, c.match_id, c.index, c.id, c.type
FROM shot_context c JOIN season_matches m ON c.match_id = m.match_id
WHERE m.season = :season
"""


def season_sql(spark: SparkSession, events: DataFrame, m: DataFrame, season: str, tasks: int = 0) -> DataFrame:
    """Shot-context rows of one season, written in SQL over registered views."""
    from footfold.operators.series import shot_context

    shot_context(events, tasks=tasks).createOrReplaceTempView("shot_context")
    m.select("match_id", "season").createOrReplaceTempView("season_matches")
    return spark.sql(SEASON_SQL, args={"season": season})


def run_season_sql(spark: SparkSession, base: str, season: str = "2019/2020") -> DataFrame:
    """Shot-context rows of one season (a parameter), via SQL on temp views."""
    ev, tasks = events_of(spark, base)
    return season_sql(spark, ev, matches(spark, base), season, tasks)
