"""Playing styles: encoded player profiles grouped by a Gaussian mixture.

A profile is a player's three most frequent action groups with the spread of
their values and points (``players.player_profiles``). Profiles are encoded
like the model features: numeric fields min-max scaled, the group types and
sides one-hot. Spark ML's ``GaussianMixture`` fits the mixture by
distributed EM over the encoded rows; only the fitted parameters (three
means and covariances) live on the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import GaussianMixture, GaussianMixtureModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfold.operators.players import MEASURES, TOP_GROUPS, player_action_stats, player_profiles
from footfold.operators.prep import Encoder, encode, fit_encoder
from footfold.operators.valuation import valuation

STYLES = 3
SEED = 24
RESTARTS = 5

# Profile fields by kind: the group's type and side are categories, the rest numbers.
PROFILE_CATEGORICAL = [f"{f}_{r}" for r in range(1, TOP_GROUPS + 1) for f in ("type", "is_offensive")]
PROFILE_NUMERIC = [
    f"{f}_{r}"
    for r in range(1, TOP_GROUPS + 1)
    for f in ["type_count"] + [f"{m}_{s}" for m in MEASURES for s in ("mean", "std")]
]


def encoded_profiles(profiles: DataFrame, enc: Encoder | None = None) -> tuple[Encoder, DataFrame]:
    """(encoder, rows of player and ``features`` vector); the encoder is fitted on ``profiles`` unless given."""
    rows = profiles.select(
        "player",
        *PROFILE_NUMERIC,
        *[F.col(c).cast("string").alias(c) for c in PROFILE_CATEGORICAL],
    )
    enc = enc or fit_encoder(rows, PROFILE_NUMERIC, PROFILE_CATEGORICAL)
    vec = encode(rows, enc, PROFILE_NUMERIC, PROFILE_CATEGORICAL)
    return enc, rows.select("player", array_to_vector(vec).alias("features"))


def fit_styles(
    encoded: DataFrame, k: int = STYLES, seed: int = SEED, max_iter: int = 100, restarts: int = RESTARTS
) -> GaussianMixtureModel:
    """The best of ``restarts`` seeded EM runs by log-likelihood (EM only finds a local optimum)."""
    best = None
    for r in range(restarts):
        model = GaussianMixture(k=k, seed=seed + r, maxIter=max_iter, featuresCol="features").fit(encoded)
        if best is None or model.summary.logLikelihood > best.summary.logLikelihood:
            best = model
    return best


def assign_styles(model: GaussianMixtureModel, encoded: DataFrame) -> DataFrame:
    """player, cluster (most probable component) and its probability."""
    out = model.transform(encoded)
    return out.select(
        "player",
        F.col("prediction").cast("int").alias("cluster"),
        F.array_max(vector_to_array(F.col("probability"))).alias("probability"),
    )


def player_clusters(
    profiles: DataFrame, k: int = STYLES, seed: int = SEED
) -> tuple[Encoder, GaussianMixtureModel | None, DataFrame]:
    """Encoder, mixture and each player's style; no profiles give no mixture and no rows."""
    enc, encoded = encoded_profiles(profiles)
    n = encoded.count()
    if n == 0:
        return enc, None, profiles.sparkSession.createDataFrame([], "player string, cluster int, probability double")
    model = fit_styles(encoded, min(k, n), seed)
    return enc, model, assign_styles(model, encoded)


# ---------------------------------------------------------------------------
# Queries over the feed tables and the frozen model.


def profiles_of(spark: SparkSession, base: str) -> DataFrame:
    """Complete player profiles, written once so fitting re-reads a small table."""
    from footfold.plans.storage import write_partitioned

    return write_partitioned(spark, player_profiles(player_action_stats(valuation(spark, base).valued)), "profiles")


def run_player_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Style cluster of every profiled player; the encoder and the mixture are stored."""
    from footfold.plans.storage import new_table_path

    enc, model, clusters = player_clusters(profiles_of(spark, base))
    path = new_table_path(spark, "player_styles")
    enc.save(spark, f"{path}/encoder")
    if model is not None:
        model.write().overwrite().save(f"{path}/mixture")
    return clusters
