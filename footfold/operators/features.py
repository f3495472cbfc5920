"""Model features of a series: 74 columns per shot, plus the goal label.

For each build-up slot 0-9: whether the actor is on the shooting team, the
four attack-frame coordinates, the action type and its outcome code. For the
shot: the team flag (always 1), its start point and the direction it
travelled. The label is the shot's outcome (1 goal, else 0). Everything is a
projection of the series array, so the table is one narrow stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from footfold.operators.series import SLOTS, series_of

BUILDUP_SLOTS = SLOTS - 1
SLOT_FIELDS = ["team", "location_x", "location_y", "end_location_x", "end_location_y", "type", "outcome"]
SHOT_FEATURES = ["team_10", "location_x_10", "location_y_10", "shot_angle"]
FEATURES = [f"{f}_{i}" for i in range(BUILDUP_SLOTS) for f in SLOT_FIELDS] + SHOT_FEATURES
CATEGORICAL = [f"type_{i}" for i in range(BUILDUP_SLOTS)]
NUMERIC = [f for f in FEATURES if f not in CATEGORICAL]
COORDINATES = [
    f"{f}_{i}" for i in range(BUILDUP_SLOTS) for f in ("location_x", "location_y", "end_location_x", "end_location_y")
] + ["location_x_10", "location_y_10"]
KEYS = ["shot_id", "match_id", "season"]
BUILDUP_DROP = ["location_x_10", "location_y_10", "team_10", "shot_angle"]

TRAIN_SEASONS = ["2018/2019", "2019/2020"]
TEST_SEASONS = ["2020/2021"]


def shot_angle(x: Column, y: Column, end_x: Column, end_y: Column) -> Column:
    """Direction from the start to the end point, in radians in (-pi, pi]; null if any input is."""
    return F.atan2(end_y - y, end_x - x)


def features_all(series: DataFrame) -> DataFrame:
    """Feature rows for every series, before dropping incomplete rows."""
    shot = f"get(actions, {SLOTS - 1})"
    exprs = []
    for i in range(BUILDUP_SLOTS):
        s = f"get(actions, {i})"
        exprs += [
            f"CAST(coalesce({s}.team = {shot}.team, false) AS INT) AS team_{i}",
            f"{s}.location_x AS location_x_{i}",
            f"{s}.location_y AS location_y_{i}",
            f"{s}.end_location_x AS end_location_x_{i}",
            f"{s}.end_location_y AS end_location_y_{i}",
            f"{s}.type AS type_{i}",
            f"CAST({s}.outcome AS INT) AS outcome_{i}",
        ]
    exprs += [
        "1 AS team_10",
        f"{shot}.location_x AS location_x_10",
        f"{shot}.location_y AS location_y_10",
        f"atan2({shot}.end_location_y - {shot}.location_y, {shot}.end_location_x - {shot}.location_x) AS shot_angle",
        f"CAST({shot}.outcome AS INT) AS label",
    ]
    return series.selectExpr(*KEYS, *exprs)


def complete_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with no null (or NaN) among ``columns`` (default: the 74 features and the label)."""
    columns = columns or FEATURES + ["label"]
    types = dict(df.dtypes)
    parts = []
    for c in columns:
        q = "`" + c + "`"
        parts.append(f"{q} IS NOT NULL" + (f" AND NOT isnan({q})" if types[c] in ("double", "float") else ""))
    return df.where(F.expr(" AND ".join(parts)))


def feature_table(series: DataFrame) -> DataFrame:
    return complete_rows(features_all(series))


def season_split(features: DataFrame) -> DataFrame:
    """Add ``split``: train for the first two seasons, test for the third; others left out."""
    split = F.when(F.col("season").isin(TRAIN_SEASONS), "train").when(F.col("season").isin(TEST_SEASONS), "test")
    return features.withColumn("split", split).where(F.col("split").isNotNull())


def columns_like(df: DataFrame, substring: str, keep: bool = True, keys: tuple[str, ...] = ("shot_id",)) -> DataFrame:
    """Keys plus the columns whose name contains ``substring`` (or all others when ``keep`` is false)."""
    chosen = [c for c in df.columns if c not in keys and ((substring in c) == keep)]
    return df.select(*keys, *chosen)


def columns_by_type(df: DataFrame, features: list[str] = FEATURES) -> list[tuple[str, bool, int]]:
    """(feature, numeric, ordinal) for each feature column, read from the schema."""
    fields = {f.name: f for f in df.schema.fields}
    return [(c, isinstance(fields[c].dataType, NumericType), i) for i, c in enumerate(features)]


def buildup_features(features: DataFrame, with_types: bool = True) -> DataFrame:
    """Drop the shot's own point, team flag and angle (70 features), and the types if asked (60)."""
    drop = list(BUILDUP_DROP) + ([] if with_types else CATEGORICAL)
    return features.drop(*drop)


# ---------------------------------------------------------------------------
# Queries over the feed tables.


def features_of(spark: SparkSession, base: str) -> DataFrame:
    return feature_table(series_of(spark, base))


def run_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """74 model features and the goal label per complete series, keyed by shot."""
    return features_of(spark, base)


def run_complete_rows(spark: SparkSession, base: str) -> DataFrame:
    """Feature rows with every feature and the label present."""
    return complete_rows(features_all(series_of(spark, base))).select("shot_id", "label")


def run_shot_angle(spark: SparkSession, base: str) -> DataFrame:
    """Direction each shot travelled, in radians, for every series."""
    return features_all(series_of(spark, base)).select("shot_id", "shot_angle")


def run_season_split(spark: SparkSession, base: str) -> DataFrame:
    """Train/test assignment of each feature row by season."""
    return season_split(features_of(spark, base)).select("shot_id", "split")


def run_buildup_features(spark: SparkSession, base: str) -> DataFrame:
    """Feature rows without the shot's own point, team flag and angle."""
    return buildup_features(features_of(spark, base))


def run_columns_like(spark: SparkSession, base: str, substring: str = "location_x", keep: bool = True) -> DataFrame:
    """Feature table columns whose name contains a substring (keep) or not (drop)."""
    return columns_like(features_of(spark, base), substring, keep)


def run_columns_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Each feature with whether its column is numeric, and its position."""
    rows = columns_by_type(features_of(spark, base))
    return spark.createDataFrame(rows, "feature string, numeric boolean, ordinal int")


def with_split(features: DataFrame) -> DataFrame:
    """Every row with its split: train, test, or null for other seasons and none."""
    season = F.col("season")
    return features.withColumn("split", F.when(season.isin(TRAIN_SEASONS), "train").when(season.isin(TEST_SEASONS), "test"))
