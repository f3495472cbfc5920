"""Training goal models with Spark ML, validating them and stacking them.

Models are Spark ML pipelines, so fitting is distributed over the feature rows
and the fitted pipeline (indexers, assembler, model) is saved as one folder.
Boosted trees take the action types as categorical features through
``StringIndexer`` metadata. The sequence model is a feed-forward network over
the flattened ten-step sequence (Spark ML has no recurrent layers).

Cross-validation fits one model per fold on the other folds (oversampled only
there), and scores the held-out fold; metrics are Spark aggregations. Only
metrics and small parameter maps reach the driver.
"""

from __future__ import annotations

import math
import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfold.functions.ranking import unit_hash
from footfold.operators.boosting import boosted_scores
from footfold.operators.features import (
    BUILDUP_DROP,
    CATEGORICAL,
    NUMERIC,
    feature_table,
    with_split,
)
from footfold.operators.metrics import f1_scores, roc_auc
from footfold.operators.prep import (
    SEQUENCE_COORDINATES,
    Encoder,
    class_weight,
    fit_bounds,
    fit_categories,
    holdout_split,
    index_expr,
    oversample,
    sequence_steps,
    stratified_folds,
)
from footfold.operators.series import series_of
from footfold.plans.storage import cut_lineage

GOAL_STEP = 0.01
BUILDUP_STEP = 0.1
SEED = 24
MAX_SEARCH_ROWS = 20_000
N_TRIALS = 50


def tree_pipeline(
    numeric: list[str],
    categorical: list[str],
    step: float,
    max_iter: int,
    depth: int = 4,
    seed: int = SEED,
    weight_col: str | None = None,
    validation_col: str | None = None,
    bins: int = 64,
) -> Pipeline:
    idx_cols = [f"{c}__idx" for c in categorical]
    stages = []
    if categorical:
        stages.append(
            StringIndexer(
                inputCols=categorical, outputCols=idx_cols, stringOrderType="alphabetAsc", handleInvalid="keep"
            )
        )
    stages.append(VectorAssembler(inputCols=numeric + idx_cols, outputCol="features", handleInvalid="keep"))
    gbt = GBTClassifier(
        labelCol="label", featuresCol="features", stepSize=step, maxIter=max_iter, maxDepth=depth, seed=seed,
        maxBins=bins,
    )
    if weight_col:
        gbt.setWeightCol(weight_col)
    if validation_col:
        gbt.setValidationIndicatorCol(validation_col)
    stages.append(gbt)
    return Pipeline(stages=stages)


def category_bins(rows: DataFrame, categorical: list[str]) -> int:
    """Bins that hold every category of the fullest column, an unseen one included."""
    counts = rows.agg(*(F.countDistinct(c) for c in categorical)).collect()[0] if categorical else [0]
    return max(64, max(counts) + 2)


def positive_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("probability", vector_to_array(F.col("probability")).getItem(1))


def _fit_rows(rows: DataFrame, oversampled: bool, pos_weight: float | None, seed: int) -> DataFrame:
    if oversampled:
        rows = oversample(rows, seed=seed)
    if pos_weight is not None:
        rows = class_weight(rows, pos_weight)
    return rows


def goal_model(
    features: DataFrame,
    max_iter: int = 60,
    depth: int = 4,
    oversampled: bool = False,
    pos_weight: float | None = None,
    seed: int = SEED,
) -> tuple[PipelineModel, DataFrame]:
    """Fit boosted trees on the train rows (74 features) and score every feature row."""
    rows = with_split(features)
    fit = _fit_rows(rows.where(F.col("split") == "train"), oversampled, pos_weight, seed)
    pipe = tree_pipeline(NUMERIC, CATEGORICAL, GOAL_STEP, max_iter, depth, seed, "weight" if pos_weight else None, bins=category_bins(fit, CATEGORICAL))
    model = pipe.fit(fit)
    return model, positive_probability(model.transform(rows)).select("shot_id", "split", "probability")


def buildup_model(
    features: DataFrame, max_iter: int = 60, depth: int = 4, oversampled: bool = False, seed: int = SEED
) -> tuple[PipelineModel, DataFrame]:
    """Boosted trees on the 70 build-up features; test rows are the validation set for early stopping."""
    rows = with_split(features)
    numeric = [c for c in NUMERIC if c not in BUILDUP_DROP]
    fit = rows.where(F.col("split").isin("train", "test"))
    if oversampled:
        fit = oversample(fit.where(F.col("split") == "train"), seed=seed).unionByName(
            oversample(fit.where(F.col("split") == "test"), seed=seed)
        )
    fit = fit.withColumn("is_validation", F.col("split") == "test")
    # Early stopping needs validation rows; without any, the fit runs all iterations.
    has_validation = not fit.where(F.col("is_validation")).isEmpty()
    pipe = tree_pipeline(
        numeric, CATEGORICAL, BUILDUP_STEP, max_iter, depth, seed, None, "is_validation" if has_validation else None,
        bins=category_bins(fit, CATEGORICAL),
    )
    model = pipe.fit(fit)
    return model, positive_probability(model.transform(rows)).select("shot_id", "split", "probability")


def sequence_model(
    features: DataFrame, units: int = 20, max_iter: int = 100, seed: int = SEED
) -> tuple[PipelineModel, Encoder, DataFrame]:
    """Two hidden layers over the flattened sequence; coordinate scaler fitted on train rows only."""
    rows = with_split(features)
    bounds = fit_bounds(rows.where(F.col("split") == "train"), SEQUENCE_COORDINATES)
    seq = rows.select(
        "shot_id", "split", "label", array_to_vector(F.flatten(sequence_steps(rows, bounds))).alias("features")
    )
    mlp = MultilayerPerceptronClassifier(
        labelCol="label", featuresCol="features", layers=[60, units, units, 2], maxIter=max_iter, seed=seed
    )
    model = Pipeline(stages=[mlp]).fit(seq.where(F.col("split") == "train"))
    scored = positive_probability(model.transform(seq)).select("shot_id", "split", "probability")
    return model, Encoder({}, bounds), scored


def _fold_metric(
    folded: DataFrame, fold: int, metric: str, max_iter: int, depth: int, oversampled: bool,
    pos_weight: float | None, seed: int,
) -> tuple[int, float | None, int]:
    """Fit on every fold but ``fold`` (oversampled there only) and score ``fold``."""
    fit = _fit_rows(folded.where(F.col("fold") != fold).drop("fold"), oversampled, pos_weight, seed)
    held = folded.where(F.col("fold") == fold)
    pipe = tree_pipeline(NUMERIC, CATEGORICAL, GOAL_STEP, max_iter, depth, seed, "weight" if pos_weight else None, bins=category_bins(fit, CATEGORICAL))
    scored = positive_probability(pipe.fit(fit).transform(held)).withColumn("split", F.lit("fold"))
    if metric == "auc":
        r = roc_auc(scored).collect()
        value = r[0]["auc"] if r else None
    else:
        r = f1_scores(scored).collect()
        value = r[0]["f1"] if r else None
    return fold, value, held.count()


def _summarise(rows: list[tuple[int, float | None, int]]) -> list[tuple[int | None, float | None, int]]:
    rows = sorted(rows)
    vals = [v for _, v, _ in rows if v is not None]
    mean = sum(vals) / len(vals) if vals else None
    return rows + [(None, mean, sum(n for _, _, n in rows))]


def cross_validate(
    train: DataFrame,
    metric: str = "auc",
    k: int = 5,
    max_iter: int = 20,
    depth: int = 4,
    oversampled: bool = False,
    pos_weight: float | None = None,
    seed: int = SEED,
    parallelism: int = 5,
) -> DataFrame:
    """Per-fold metric of a goal model trained on the other folds, plus their mean (fold null).

    The fold table is written once; the k fits are independent Spark jobs and
    run concurrently from a small thread pool, as ``CrossValidator`` does.
    """
    spark = train.sparkSession
    folded = train if "fold" in train.columns else cut_lineage(spark, stratified_folds(train, k=k, seed=seed))
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(
            pool.map(
                lambda f: _fold_metric(folded, f, metric, max_iter, depth, oversampled, pos_weight, seed), range(k)
            )
        )
    return spark.createDataFrame(_summarise(rows), "fold int, metric double, n_rows bigint")


# Search space of the goal model.
GOAL_SPACE = {
    "num_rounds": list(range(300, 1201, 100)),
    "lambda_l1": [0.1, 0.6, 1.1, 1.6],
    "lambda_l2": list(range(1, 11)),
    "num_leaves": [10, 15, 20],
    "max_depth": list(range(10, 31, 5)),
    "pos_weight": list(range(2, 9)),
    "learning_rate": [0.01],
}


def sample_space(space: dict[str, list], n: int, seed: int) -> list[dict]:
    """n distinct points drawn from the grid with a seeded generator."""
    keys = sorted(space)
    total = math.prod(len(space[k]) for k in keys)
    rng = random.Random(seed)
    picks = rng.sample(range(total), min(n, total))
    out = []
    for p in picks:
        point = {}
        for key in keys:
            vals = space[key]
            point[key] = vals[p % len(vals)]
            p //= len(vals)
        out.append(point)
    return out


def fit_groups(rows: DataFrame, costs: list[float], k: int) -> DataFrame:
    """``rows`` once for each ``fit``, a trial and fold (``trial * k + fold``), each fit in a task of its own.

    ``costs`` tells how long a trial's fits take, relative to the others. The longest
    start first, so that none is left to run alone at the end.
    """
    order = sorted(range(len(costs)), key=lambda trial: -costs[trial])
    fits = F.array(*(F.lit(trial * k + fold) for trial in order for fold in range(k)))
    return rows.select("*", F.posexplode(fits).alias("_task", "fit")).repartitionById(len(costs) * k, "_task")


def param_search(train: DataFrame, n_trials: int, seed: int = SEED, k: int = 5, max_rows: int = MAX_SEARCH_ROWS) -> DataFrame:
    """Seeded sample of the goal model space, each point scored by its mean AUC over k folds.

    Every (trial, fold) pair is one group of rows and one fit of its own. At most
    about ``max_rows`` labelled rows, drawn by a hash of their key, take part, so a
    group stays small. The held-out scores of all fits are evaluated together.
    """
    spark = train.sparkSession
    share = max_rows / max(1, train.count())
    drawn = train if share >= 1 else train.where(unit_hash(seed, F.col("shot_id")) < share)
    categories = fit_categories(drawn)
    codes = [index_expr(c, categories[c]).cast("double") for c in CATEGORICAL]
    rows = stratified_folds(drawn, k=k, seed=seed).select("fold", "label", F.array(*(F.col(c).cast("double") for c in NUMERIC), *codes).alias("x"))
    points = sample_space(GOAL_SPACE, n_trials, seed)
    groups = fit_groups(cut_lineage(spark, rows), [p["num_rounds"] * p["num_leaves"] for p in points], k)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        number = int(group["fit"].iloc[0])
        point, held_out = points[number // k], (group["fold"] == number % k).to_numpy()
        x, y = np.array(group["x"].to_list()), group["label"].to_numpy()
        names = ("num_rounds", "learning_rate", "num_leaves", "max_depth", "lambda_l1", "lambda_l2", "pos_weight")
        chance = boosted_scores(x[~held_out], y[~held_out], x[held_out], *(point[n] for n in names))
        return pd.DataFrame({"fit": number, "label": y[held_out], "probability": chance})

    scores = cut_lineage(spark, groups.groupBy("_task").applyInPandas(fit, "fit int, label int, probability double"))
    by_trial = roc_auc(scores, group="fit").groupBy(F.floor(F.col("fit") / k).cast("int").alias("trial")).agg(F.avg("auc").alias("value"))
    trials = spark.createDataFrame([(i, {key: str(v) for key, v in p.items()}) for i, p in enumerate(points)], "trial int, params map<string,string>")
    return trials.join(by_trial, "trial", "left")


def best_trials(trials: DataFrame, k: int = 5) -> DataFrame:
    """Top k trials by value (nulls last), ties by smaller trial, ranked from 1."""
    ordered = trials.orderBy(F.col("value").desc_nulls_last(), F.col("trial").asc()).limit(k)
    w = Window.orderBy(F.col("value").desc_nulls_last(), F.col("trial").asc())
    return ordered.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "trial", "params", "value")


def stacked_model(
    meta: DataFrame,
    folds: int = 10,
    c_values: list[float] | None = None,
    threshold: float = 0.25,
    seed: int = 42,
    parallelism: int = 8,
) -> tuple[float, DataFrame, DataFrame]:
    """Logistic regression on meta features; C chosen by mean AUC over folds of the small part.

    One model is fitted for every (C, fold) pair, several at a time. Their
    coefficients, a few numbers each, score all held-out rows in one query. Folds
    without both labels have no AUC and do not count. C maps to Spark's penalty as
    ``regParam = 1 / (C * n)`` because Spark averages the loss over rows. With no
    goal, or nothing else, in the small part every row gets that share.
    Returns (chosen C, per-row predictions on the large part, test F1 row).
    """
    spark = meta.sparkSession
    c_values = c_values or [float(c) for c in range(1, 20)]
    parts = cut_lineage(spark, holdout_split(meta, seed=seed).withColumn("features", array_to_vector("meta")))
    small, large = parts.where(F.col("part") == "small"), parts.where(F.col("part") == "large")
    n, share = small.agg(F.count("*"), F.coalesce(F.avg(F.col("label").cast("double")), F.lit(0.0))).collect()[0]
    best_c, chance = c_values[0], F.lit(share)
    if 0 < share < 1:
        folded = cut_lineage(spark, stratified_folds(small.select("shot_id", "label", "meta", "features"), k=folds, seed=seed))

        def fit(rows: DataFrame, c: float) -> tuple[list[float], float]:
            model = LogisticRegression(elasticNetParam=0.0, standardization=False, regParam=1.0 / (c * n)).fit(rows)
            return [float(x) for x in model.coefficients], float(model.intercept)

        jobs = [(c, fold) for c in c_values for fold in range(folds)]
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            fits = list(pool.map(lambda job: fit(folded.where(F.col("fold") != job[1]), job[0]), jobs))
        models = spark.createDataFrame([(i, fold, *fits[i]) for i, (_, fold) in enumerate(jobs)], "fit int, fold int, weights array<double>, bias double")
        held_out = folded.join(F.broadcast(models), "fold").select("fit", "label", _logistic(F.col("weights"), F.col("bias")).alias("probability"))
        found = {r["fit"]: r["auc"] for r in roc_auc(held_out, group="fit").collect()}
        means = []
        for i, c in enumerate(c_values):
            known = [found[j] for j in range(i * folds, (i + 1) * folds) if found.get(j) is not None]
            means.append((sum(known) / len(known) if known else 0.0, -i, c))
        best_c = max(means)[2]
        weights, bias = fit(small, best_c)
        chance = _logistic(F.array(*map(F.lit, weights)), F.lit(bias))
    pred = large.select("shot_id", "label", chance.alias("probability"))
    pred = pred.withColumn("predicted", (F.col("probability") >= F.lit(threshold)).cast("int"))
    return best_c, pred, f1_scores(pred.withColumn("split", F.lit("test")), t=threshold)


def _logistic(weights: Column, bias: Column) -> Column:
    product = F.aggregate(F.zip_with("meta", weights, lambda x, w: x * w), F.lit(0.0), lambda total, x: total + x)
    return 1 / (1 + F.exp(-(product + bias)))


# ---------------------------------------------------------------------------
# Queries over the feed tables.


def _features(spark: SparkSession, base: str) -> DataFrame:
    """The feature table, written once so every fit re-reads it instead of the raw events."""
    return cut_lineage(spark, feature_table(series_of(spark, base)))


def run_goal_model(spark: SparkSession, base: str) -> DataFrame:
    """Boosted-tree goal model fitted on the first two seasons (saved); probability of every series."""
    from footfold.plans.storage import new_table_path

    model, scored = goal_model(_features(spark, base))
    model.write().overwrite().save(new_table_path(spark, "goal_model"))
    return scored


def run_buildup_model(spark: SparkSession, base: str) -> DataFrame:
    """Build-up-only boosted trees with the third season as validation set (saved)."""
    from footfold.plans.storage import new_table_path

    model, scored = buildup_model(_features(spark, base))
    model.write().overwrite().save(new_table_path(spark, "buildup_model"))
    return scored


def run_sequence_model(spark: SparkSession, base: str) -> DataFrame:
    """Neural classifier over the ten-step sequences (model and scaler saved)."""
    from footfold.plans.storage import new_table_path

    model, enc, scored = sequence_model(_features(spark, base))
    path = new_table_path(spark, "sequence_model")
    model.write().overwrite().save(f"{path}/model")
    enc.save(spark, f"{path}/scaler")
    return scored


def train_rows(spark: SparkSession, base: str) -> DataFrame:
    """Feature rows of the training seasons."""
    return with_split(_features(spark, base)).where(F.col("split") == "train")


def run_cross_validate(spark: SparkSession, base: str, metric: str = "auc") -> DataFrame:
    """Five-fold AUC of the goal model over the train rows, and the mean."""
    return cross_validate(train_rows(spark, base), metric=metric)


def run_param_search(spark: SparkSession, base: str, n_trials: int = N_TRIALS) -> DataFrame:
    """Trials of a seeded search over the goal model space, each scored by 5-fold AUC."""
    return param_search(train_rows(spark, base), n_trials)


def run_best_trials(spark: SparkSession, base: str, trials_path: str | None = None) -> DataFrame:
    """Top five trials of the stored table at ``trials_path``, best first; without one, of a new search."""
    trials = spark.read.parquet(trials_path) if trials_path else run_param_search(spark, base)
    return best_trials(trials)


def run_stacked_model(spark: SparkSession, base: str) -> DataFrame:
    """Logistic stacking of the two ensemble probabilities, deciding goals at 0.25.

    The chosen C and the F1 on the large part are written to a steps table.
    """
    from footfold.operators.ensembles import meta_features, scores_of
    from footfold.plans.storage import write_partitioned

    c, pred, f1 = stacked_model(meta_features(scores_of(spark, base)))
    write_partitioned(spark, f1.select(F.lit(c).alias("c"), "f1", "baseline_f1"), "stacked_model_steps")
    return pred.select("shot_id", "probability", "predicted")


__all__ = [
    "goal_model",
    "buildup_model",
    "sequence_model",
    "cross_validate",
    "param_search",
    "best_trials",
    "stacked_model",
]
