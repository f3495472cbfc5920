"""Looking at the frozen goal model: what moves it, and whether its probabilities hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfold.operators.features import FEATURES, feature_table
from footfold.operators.series import series_of
from footfold.operators.trees import feature_shap_arrays, load_goal_model, score
from footfold.plans.storage import cut_lineage


def feature_importance(attributions: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Mean absolute and signed SHAP value of each feature, its share of the absolute ones, and its rank.

    ``attributions`` has one array ``shap`` a shot, in the order of ``features``.
    All sums are made in one pass without a row per feature. No shots give no rows.
    """
    value = lambda i: F.col("shap")[i]
    sums = [x for i in range(len(features)) for x in (F.sum(F.abs(value(i))).alias(f"a{i}"), F.sum(value(i)).alias(f"s{i}"))]
    total = attributions.agg(F.count("*").alias("n"), *sums).where("n > 0")
    rows = [F.struct(F.lit(f).alias("feature"), (F.col(f"a{i}") / F.col("n")).alias("mean_abs"), (F.col(f"s{i}") / F.col("n")).alias("mean_shap")) for i, f in enumerate(features)]
    means = total.select(F.inline(F.array(*rows)))
    every = F.sum("mean_abs").over(Window.partitionBy())  # one row a feature
    order = Window.orderBy(F.desc("mean_abs"), "feature")
    share = F.when(every != 0, F.col("mean_abs") / every)
    return means.select("feature", "mean_abs", "mean_shap", share.alias("share"), F.row_number().over(order).alias("rank"))


def goal_calibration(scored: DataFrame) -> DataFrame:
    """Predicted and scored goals per ``season`` and tenth of probability (``band`` 0 to 9), beside the feed's xG.

    ``scored`` has ``season``, ``label``, ``probability`` and ``xg``. Only bands with shots get a row.
    """
    band = F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int").alias("band")
    return scored.groupBy("season", band).agg(
        F.count("*").alias("shots"),
        F.count_if(F.col("label") == 1).alias("goals"),
        F.avg("probability").alias("mean_probability"),
        (F.count_if(F.col("label") == 1) / F.count("*")).alias("goal_rate"),
        F.count("xg").alias("xg_shots"),
        F.avg("xg").alias("mean_xg"),
    )


def run_feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """The 74 features by how strongly they move the frozen model over all scored shots."""
    return feature_importance(feature_shap_arrays(feature_table(series_of(spark, base)), load_goal_model(spark, base)))


def run_goal_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Whether the frozen model's probabilities add up to the goals scored, by season and band."""
    series = cut_lineage(spark, series_of(spark, base))
    scores = score(feature_table(series), load_goal_model(spark, base), keys=("shot_id", "season", "label"))
    xg = series.select("shot_id", "xg")
    return goal_calibration(scores.join(xg, "shot_id", "left"))
