"""Preparing feature rows for learning: encoders, scalers, resampling and folds.

Fitted state (category lists, min/max bounds) is small by construction: at
most the distinct action types per column and two numbers per coordinate
column. It is computed by Spark aggregations, checked for size, and then
applied as plain column expressions on the executors. The state is stored as
a small Parquet table so a later job can reload it and encode other rows the
same way.

Randomness comes from an MD5 hash of a seed and the row key, so a seed gives
the same sample, folds and splits on any partitioning and in any engine.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfold.functions.ranking import hash_order, prefix_bucket, ranked, unit_hash
from footfold.operators.features import (
    BUILDUP_SLOTS,
    CATEGORICAL,
    COORDINATES,
    NUMERIC,
    feature_table,
    with_split,
)
from footfold.operators.series import series_of
from footfold.plans.storage import cut_lineage

MAX_CATEGORIES = 100_000
FOLDS = 5


@dataclass
class Encoder:
    """Fitted encoding state: categories per categorical column, bounds per scaled column."""

    categories: dict[str, list[str]] = field(default_factory=dict)
    bounds: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [("category", f, v, i, None, None) for f, vs in self.categories.items() for i, v in enumerate(vs)]
        rows += [
            ("bounds", f, None, None, None if lo is None else float(lo), None if hi is None else float(hi))
            for f, (lo, hi) in self.bounds.items()
        ]
        return spark.createDataFrame(
            rows, "kind string, feature string, value string, position int, min double, max double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Encoder":
        enc = Encoder()
        rows = spark.read.parquet(path).collect()
        cats: dict[str, list[tuple[int, str]]] = {}
        for r in rows:
            if r["kind"] == "category":
                cats.setdefault(r["feature"], []).append((r["position"], r["value"]))
            else:
                enc.bounds[r["feature"]] = (r["min"], r["max"])
        enc.categories = {f: [v for _, v in sorted(vs)] for f, vs in cats.items()}
        return enc


def stack(df: DataFrame, columns: list[str], key: str = "shot_id") -> DataFrame:
    """Long form (key, feature, value) of ``columns``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(key, F.inline(pairs))


def fit_categories(fit_rows: DataFrame, columns: list[str] = CATEGORICAL) -> dict[str, list[str]]:
    """Distinct non-null values per column, in byte order."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns])
    d = fit_rows.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()
    n = d.count()
    if n > MAX_CATEGORIES:
        raise ValueError(f"{n} categories exceed {MAX_CATEGORIES}")
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in d.collect():
        out[r["feature"]].append(r["value"])
    return {c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in out.items()}


def fit_bounds(fit_rows: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    r = fit_rows.agg(*aggs).collect()[0]
    return {c: (r[f"{c}__min"], r[f"{c}__max"]) for c in columns}


def scaled(col: str, bounds: tuple[float | None, float | None]) -> Column:
    """(x - min) / (max - min); a constant column gives 0; no clipping; null stays null."""
    lo, hi = bounds
    x = F.col(col).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(lo)) / F.lit(hi - lo)


def _sql_text(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def index_expr(col: str, cats: list[str]) -> Column:
    """Position of the value among the fitted categories; unseen (or null) values get len(cats)."""
    if not cats:
        return F.lit(0).cast("int")
    arms = " ".join(f"WHEN `{col}` = {_sql_text(v)} THEN {i}" for i, v in enumerate(cats))
    return F.expr(f"CAST(CASE {arms} ELSE {len(cats)} END AS INT)")


def one_hot_expr(columns: list[str], cats: dict[str, list[str]]) -> Column:
    """Indicators per fitted category of each column, concatenated; unseen values give zeros."""
    parts = [f"IF(`{c}` = {_sql_text(v)}, 1.0D, 0.0D)" for c in columns for v in cats[c]]
    if not parts:
        return F.array().cast("array<double>")
    return F.expr("array(" + ", ".join(parts) + ")")


def fit_encoder(fit_rows: DataFrame, numeric: list[str] = NUMERIC, categorical: list[str] = CATEGORICAL) -> Encoder:
    return Encoder(fit_categories(fit_rows, categorical), fit_bounds(fit_rows, numeric))


def encode(rows: DataFrame, enc: Encoder, numeric: list[str] = NUMERIC, categorical: list[str] = CATEGORICAL) -> Column:
    """Scaled numeric columns in table order followed by the one-hot indicators."""
    nums = [scaled(c, enc.bounds[c]) for c in numeric]
    return F.concat(F.array(*nums), one_hot_expr(categorical, enc.categories))


def oversample(rows: DataFrame, seed: int = 24, label: str = "label", key: str = "shot_id") -> DataFrame:
    """All rows once, plus minority rows drawn uniformly with replacement until classes are equal.

    Draw j of the deficit picks minority row number floor(u(seed, j) * n_minority);
    rows are numbered by a seeded hash order with bucketed ranking, so the
    sample is repeatable on any layout.
    """
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return rows
    (minority, n_min), (_, n_maj) = sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))
    deficit = n_maj - n_min
    if deficit == 0:
        return rows
    spark = rows.sparkSession
    order = hash_order(seed, F.col(key))
    mino = ranked(rows.where(F.col(label) == minority).withColumn("_h", order), [F.col("_h")], prefix_bucket(F.col("_h"), 3))
    draws = spark.range(deficit).select(
        F.floor(unit_hash(seed, F.col("id")) * F.lit(n_min)).cast("bigint").alias("_pick")
    )
    extra = draws.join(mino, draws["_pick"] == mino["_rank"], "inner").select(*rows.columns)
    return rows.unionByName(extra)


def class_weight(rows: DataFrame, w: float = 1.0) -> DataFrame:
    return rows.withColumn("weight", F.when(F.col("label") == 1, F.lit(float(w))).otherwise(F.lit(1.0)))


def stratified_folds(rows: DataFrame, k: int = FOLDS, seed: int | None = 24, key: str = "shot_id") -> DataFrame:
    """Fold 0..k-1 per row; within each label, fold sizes differ by at most one.

    Rows are ranked within their label by a seeded hash (or by key when
    ``seed`` is None) and dealt round-robin.
    """
    order = hash_order(seed, F.col(key)) if seed is not None else F.col(key)
    r = ranked(rows.withColumn("_o", order), [F.col("_o"), F.col(key)], prefix_bucket(F.col("_o"), 3), ["label"])
    return r.withColumn("fold", (F.col("_rank") % F.lit(k)).cast("int")).drop("_o", "_rank", "_total")


def ordered_folds(rows: DataFrame, k: int = FOLDS, key: str = "shot_id") -> DataFrame:
    """k contiguous folds in key order: the first n mod k folds hold one row more.

    Rows are ranked within key ranges of about equal size, so keys that begin
    alike still spread over all tasks.
    """
    placed = rows.repartitionByRange(F.col(key)).withColumn("_range", F.spark_partition_id())
    r = ranked(cut_lineage(rows.sparkSession, placed), [F.col(key)], F.col("_range"))
    n = F.col("_total")
    q = F.floor(n / F.lit(k))
    rem = n % F.lit(k)
    rank = F.col("_rank")
    big = rem * (q + F.lit(1))
    fold = F.when(rank < big, F.floor(rank / (q + F.lit(1)))).otherwise(rem + F.floor((rank - big) / q))
    return r.withColumn("fold", fold.cast("int")).drop("_rank", "_total", "_range")


def holdout_split(rows: DataFrame, seed: int = 42, small_share: float = 0.2, key: str = "shot_id") -> DataFrame:
    """'small' for about ``small_share`` of rows, else 'large', by a seeded hash of the key."""
    return rows.withColumn(
        "part", F.when(unit_hash(seed, F.col(key)) < F.lit(small_share), "small").otherwise("large")
    )


def sequence_steps(rows: DataFrame, bounds: dict[str, tuple[float | None, float | None]]) -> Column:
    """Ten steps of [team, outcome, x, y, end_x, end_y], coordinates scaled."""
    steps = []
    for i in range(BUILDUP_SLOTS):
        steps.append(
            F.array(
                F.col(f"team_{i}").cast("double"),
                F.col(f"outcome_{i}").cast("double"),
                scaled(f"location_x_{i}", bounds[f"location_x_{i}"]),
                scaled(f"location_y_{i}", bounds[f"location_y_{i}"]),
                scaled(f"end_location_x_{i}", bounds[f"end_location_x_{i}"]),
                scaled(f"end_location_y_{i}", bounds[f"end_location_y_{i}"]),
            )
        )
    return F.array(*steps)


SEQUENCE_COORDINATES = [c for c in COORDINATES if not c.endswith("_10")]


# ---------------------------------------------------------------------------
# Queries over the feed tables.


def split_features(spark: SparkSession, base: str) -> DataFrame:
    """All feature rows with their split, written once so that fits and results re-read files."""
    return cut_lineage(spark, with_split(feature_table(series_of(spark, base))))


def _store(spark: SparkSession, enc: Encoder, name: str) -> None:
    from footfold.plans.storage import new_table_path

    enc.save(spark, new_table_path(spark, name))


def run_category_index(spark: SparkSession, base: str) -> DataFrame:
    """Index of each categorical feature value among the categories of the train rows."""
    rows = split_features(spark, base)
    cats = fit_categories(rows.where(F.col("split") == "train"))
    idx = rows.select(
        "shot_id",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"), index_expr(c, cats[c]).alias("index"))
                    for c in CATEGORICAL
                ]
            )
        ),
    )
    return idx


def run_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """One-hot vector of the ten type columns, categories fitted on train rows."""
    rows = split_features(spark, base)
    cats = fit_categories(rows.where(F.col("split") == "train"))
    size = sum(len(v) for v in cats.values())
    return rows.select("shot_id", one_hot_expr(CATEGORICAL, cats).alias("one_hot"), F.lit(size).alias("size"))


def run_minmax_scale(spark: SparkSession, base: str) -> DataFrame:
    """The 42 coordinate features scaled by bounds of the train rows (stored), long form."""
    rows = split_features(spark, base)
    bounds = fit_bounds(rows.where(F.col("split") == "train"), COORDINATES)
    _store(spark, Encoder({}, bounds), "minmax_bounds")
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), scaled(c, bounds[c]).alias("value")) for c in COORDINATES])
    return rows.select("shot_id", F.inline(pairs))


def run_encode_scale(spark: SparkSession, base: str) -> DataFrame:
    """One vector per row: 64 scaled numeric features then the one-hot types; fitted on train rows."""
    rows = split_features(spark, base)
    enc = fit_encoder(rows.where(F.col("split") == "train"))
    _store(spark, enc, "encoder")
    return rows.select("shot_id", encode(rows, enc).alias("vector"))


def run_oversample(spark: SparkSession, base: str) -> DataFrame:
    """Per label after balancing the train rows: rows and distinct shots."""
    train = split_features(spark, base).where(F.col("split") == "train").select("shot_id", "label")
    bal = oversample(train)
    return bal.groupBy("label").agg(F.count("*").alias("rows"), F.countDistinct("shot_id").alias("distinct_shots"))


def run_class_weight(spark: SparkSession, base: str, w: float = 1.0) -> DataFrame:
    """Training weight per feature row: w for goals, 1 otherwise."""
    rows = feature_table(series_of(spark, base)).select("shot_id", "label")
    return class_weight(rows, w).select("shot_id", "weight")


def run_stratified_folds(spark: SparkSession, base: str) -> DataFrame:
    """Five class-balanced folds over the train rows (seeded shuffle)."""
    train = split_features(spark, base).where(F.col("split") == "train").select("shot_id", "label")
    return stratified_folds(train).select("shot_id", "label", "fold")


def run_ordered_folds(spark: SparkSession, base: str) -> DataFrame:
    """Five contiguous folds over the train rows in shot_id order."""
    train = split_features(spark, base).where(F.col("split") == "train").select("shot_id")
    return ordered_folds(train).select("shot_id", "fold")


def run_holdout_split(spark: SparkSession, base: str) -> DataFrame:
    """Seeded 20/80 split of the feature rows into small and large parts."""
    rows = feature_table(series_of(spark, base)).select("shot_id")
    return holdout_split(rows).select("shot_id", "part")


def run_sequence_tensor(spark: SparkSession, base: str) -> DataFrame:
    """Ten steps of six numbers per feature row, coordinates scaled on the same rows."""
    rows = cut_lineage(spark, feature_table(series_of(spark, base)))
    bounds = fit_bounds(rows, SEQUENCE_COORDINATES)
    return rows.select("shot_id", sequence_steps(rows, bounds).alias("steps"), "label")
