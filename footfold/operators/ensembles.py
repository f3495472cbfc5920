"""Frozen-ensemble derivatives: a partial model, stacking inputs, and model persistence.

The frozen ensemble is a node table. A smaller model made of its bias and
first trees stands in for a second, independent model when comparing or
stacking predictions. Saving a scoring model means writing the node table and
the encoder state it needs as Parquet in one folder; loading reads them back
in any later job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfold.operators.features import feature_table
from footfold.operators.series import series_of
from footfold.operators.trees import TreeModel, load_goal_model, margin_expr, model_from_nodes, probability_expr
from footfold.sources.tables import GOAL_MODEL_NODES, read_table

HALF_TREES = set(range(0, 21))
SEQ_THRESHOLD = 0.5
TREE_THRESHOLD = 0.6


def two_model_scores(features: DataFrame, model: TreeModel, half: TreeModel) -> DataFrame:
    """shot_id, label, p_a (full model) and p_b (bias plus trees 1-20)."""
    return features.select(
        "shot_id",
        "label",
        probability_expr(margin_expr(model)).alias("p_a"),
        probability_expr(margin_expr(half)).alias("p_b"),
    )


def meta_features(scores: DataFrame) -> DataFrame:
    """[p_seq, p_tree, p_seq >= 0.5, p_tree >= 0.6] per row."""
    p_tree, p_seq = F.col("p_a"), F.col("p_b")
    return scores.select(
        "shot_id",
        "label",
        F.array(
            p_seq,
            p_tree,
            (p_seq >= F.lit(SEQ_THRESHOLD)).cast("double"),
            (p_tree >= F.lit(TREE_THRESHOLD)).cast("double"),
        ).alias("meta"),
    )


def scores_of(spark: SparkSession, base: str) -> DataFrame:
    model = load_goal_model(spark, base)
    return two_model_scores(feature_table(series_of(spark, base)), model, model.subset(HALF_TREES))


def run_meta_features(spark: SparkSession, base: str) -> DataFrame:
    """Stacking inputs per feature row: two model probabilities and their thresholded labels."""
    return meta_features(scores_of(spark, base)).select("shot_id", "meta")


def run_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Full and partial ensemble probabilities beside the label, per feature row."""
    return scores_of(spark, base).select("shot_id", "label", "p_a", "p_b")


def save_scoring_model(spark: SparkSession, nodes: DataFrame, path: str) -> None:
    """Write the node table of a scoring model to ``path`` (one folder per model)."""
    nodes.dropDuplicates(["tree_id", "node_id"]).coalesce(1).write.mode("overwrite").parquet(f"{path}/nodes")


def load_scoring_model(spark: SparkSession, path: str) -> TreeModel:
    return model_from_nodes(spark.read.parquet(f"{path}/nodes"))


def run_model_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Save the frozen model to a folder, load it as a new model object, and score every feature row."""
    from footfold.plans.storage import new_table_path

    path = new_table_path(spark, "goal_model")
    save_scoring_model(spark, read_table(spark, base, GOAL_MODEL_NODES), path)
    reloaded = load_scoring_model(spark, path)
    feats = feature_table(series_of(spark, base))
    return feats.select("shot_id", probability_expr(margin_expr(reloaded)).alias("probability"))
