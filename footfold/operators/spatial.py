"""Pitch grids: binned counts, Gaussian smoothing and heatmaps.

Points are binned into an equal-width grid over the 120 x 80 pitch. Smoothing
is separable: along each axis a fixed table maps every source cell to the
target cells it reaches, with the reflected-edge weights of a Gaussian of
sigma one cell (radius four). Only non-empty cells are spread, so the work is
proportional to the occupied cells, not to players x cells. The spread tables
have at most ``n * 9`` rows per axis, a proven bound, so they are broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfold.functions.parsing import PITCH_LENGTH, PITCH_WIDTH
from footfold.operators.valuation import actor_frame, valuation

GRID = 30
SIGMA = 1.0
RADIUS = 4


def bin_index(v: Column, size: float, n: int) -> Column:
    return F.least(F.floor(v * F.lit(n) / F.lit(size)), F.lit(n - 1)).cast("int")


def on_pitch(x: Column, y: Column) -> Column:
    return x.isNotNull() & y.isNotNull() & x.between(0, PITCH_LENGTH) & y.between(0, PITCH_WIDTH)


def with_bins(df: DataFrame, nx: int = GRID, ny: int = GRID, x: str = "location_x", y: str = "location_y") -> DataFrame:
    """Points on the pitch with their ``bin_x`` and ``bin_y``; others left out."""
    return df.where(on_pitch(F.col(x), F.col(y))).withColumns(
        {"bin_x": bin_index(F.col(x), PITCH_LENGTH, nx), "bin_y": bin_index(F.col(y), PITCH_WIDTH, ny)}
    )


def pitch_bins(df: DataFrame, key: str, nx: int = GRID, ny: int = GRID) -> DataFrame:
    return with_bins(df, nx, ny).groupBy(key, "bin_x", "bin_y").agg(F.count("*").alias("n"))


def gaussian_weights(sigma: float = SIGMA, radius: int = RADIUS) -> list[float]:
    raw = [math.exp(-(k * k) / (2 * sigma * sigma)) for k in range(-radius, radius + 1)]
    s = sum(raw)
    return [w / s for w in raw]


def reflect(i: int, n: int) -> int:
    """Mirror an index that runs off a grid of n cells (edge cell repeated)."""
    while i < 0 or i >= n:
        i = -i - 1 if i < 0 else 2 * n - 1 - i
    return i


def spread_table(spark: SparkSession, n: int, sigma: float = SIGMA, radius: int = RADIUS) -> DataFrame:
    """(src, dst, w): how much of source cell src lands in target cell dst along one axis."""
    w = gaussian_weights(sigma, radius)
    acc: dict[tuple[int, int], float] = {}
    for dst in range(n):
        for k in range(-radius, radius + 1):
            src = reflect(dst + k, n)
            acc[(src, dst)] = acc.get((src, dst), 0.0) + w[k + radius]
    rows = [(s, d, v) for (s, d), v in sorted(acc.items())]
    return spark.createDataFrame(rows, "src int, dst int, w double")


def gaussian_smooth(spark: SparkSession, bins: DataFrame, key: str, nx: int = GRID, ny: int = GRID) -> DataFrame:
    """Smoothed value of every reached cell per key (cells no point reaches are absent)."""
    sx = F.broadcast(spread_table(spark, nx)).select(
        F.col("src").alias("_sx"), F.col("dst").alias("_dx"), F.col("w").alias("_wx")
    )
    sy = F.broadcast(spread_table(spark, ny)).select(
        F.col("src").alias("_sy"), F.col("dst").alias("_dy"), F.col("w").alias("_wy")
    )
    spread = bins.join(sx, bins["bin_x"] == sx["_sx"]).join(sy, bins["bin_y"] == sy["_sy"])
    return spread.groupBy(key, F.col("_dx").alias("bin_x"), F.col("_dy").alias("bin_y")).agg(
        F.sum(F.col("n") * F.col("_wx") * F.col("_wy")).alias("smooth")
    )


def full_grid(keys: DataFrame, key: str, nx: int = GRID, ny: int = GRID) -> DataFrame:
    """Every (key, bin_x, bin_y) cell: each key expands to its nx * ny cells."""
    cells = F.explode(F.sequence(F.lit(0), F.lit(nx * ny - 1)))
    g = keys.select(key, cells.alias("_c"))
    return g.select(
        key, (F.col("_c") / F.lit(ny)).cast("int").alias("bin_x"), (F.col("_c") % F.lit(ny)).cast("int").alias("bin_y")
    )


def cell_totals(df: DataFrame, key: str, value: str, nx: int = GRID, ny: int = GRID) -> DataFrame:
    """One pass over the rows: per (key, bin_x, bin_y) the point count and the value sum and count.

    Points off the pitch keep null bins, so the per-key value mean still sees
    every row while the grid counts only points on the pitch. Spark combines
    these sums map-side, and everything downstream reads this small table.
    """
    on = on_pitch(F.col("location_x"), F.col("location_y"))
    binned = df.where(F.col(key).isNotNull()).select(
        key,
        F.col(value).alias("_v"),
        F.when(on, bin_index(F.col("location_x"), PITCH_LENGTH, nx)).alias("bin_x"),
        F.when(on, bin_index(F.col("location_y"), PITCH_WIDTH, ny)).alias("bin_y"),
    )
    return binned.groupBy(key, "bin_x", "bin_y").agg(
        F.count("*").alias("n"), F.sum("_v").alias("_sum"), F.count("_v").alias("_cnt")
    )


def heatmap(spark: SparkSession, df: DataFrame, key: str, value: str, mean_name: str) -> DataFrame:
    """All cells per key: count, smoothed count and the key's mean value."""
    cells = cell_totals(df, key, value)
    bins = cells.where(F.col("bin_x").isNotNull()).select(key, "bin_x", "bin_y", "n")
    smooth = gaussian_smooth(spark, bins, key)
    means = cells.groupBy(key).agg(F.try_divide(F.sum("_sum"), F.sum("_cnt")).alias(mean_name))
    # Every cell of every key, then the counts and smoothed values laid over it:
    # one union and one aggregation instead of three joins on the cell key.
    grid = full_grid(means.select(key), key).select(key, "bin_x", "bin_y", F.lit(0).cast("bigint").alias("n"),
                                                     F.lit(0.0).alias("smooth"))
    laid = grid.unionByName(bins.select(key, "bin_x", "bin_y", "n", F.lit(0.0).alias("smooth"))).unionByName(
        smooth.select(key, "bin_x", "bin_y", F.lit(0).cast("bigint").alias("n"), "smooth")
    )
    out = laid.groupBy(key, "bin_x", "bin_y").agg(F.sum("n").alias("n"), F.sum("smooth").alias("smooth"))
    return out.join(means, [key], "inner").select(key, "bin_x", "bin_y", "n", "smooth", mean_name)


def value_heatmap(actor: DataFrame, nx: int = GRID, ny: int = GRID) -> DataFrame:
    """Unsmoothed grid of signed values per player, with the player's value range."""
    a = actor.where(F.col("player").isNotNull())
    cells = with_bins(a, nx, ny).groupBy("player", "bin_x", "bin_y").agg(
        F.count("*").alias("n"), F.sum("signed_shap").alias("sum"), F.avg("signed_shap").alias("mean")
    )
    rng = a.groupBy("player").agg(F.min("signed_shap").alias("player_min"), F.max("signed_shap").alias("player_max"))
    return cells.join(rng, "player", "inner")


# ---------------------------------------------------------------------------
# Queries over the feed tables and the frozen model.


def run_pitch_bins(spark: SparkSession, base: str, nx: int = GRID, ny: int = GRID) -> DataFrame:
    """Action start points per player counted in an nx x ny grid (actor frame)."""
    a = actor_frame(valuation(spark, base).valued).where(F.col("player").isNotNull())
    return pitch_bins(a, "player", nx, ny)


def run_gaussian_smooth(spark: SparkSession, base: str) -> DataFrame:
    """Each player's 30 x 30 count grid blurred with a Gaussian of sigma one cell."""
    return run_player_heatmap(spark, base).select("player", "bin_x", "bin_y", "smooth")


def run_player_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Per player: all 900 cells with count, smoothed count and mean signed value."""
    a = actor_frame(valuation(spark, base).valued)
    return heatmap(spark, a, "player", "signed_shap", "mean_signed_shap")


def run_team_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Per team: all 900 cells in the attack frame with count, smoothed count and mean raw value."""
    return heatmap(spark, valuation(spark, base).valued, "team", "shap", "mean_shap")


def run_value_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Per player and cell: count, sum and mean of signed values, with the player's range."""
    return value_heatmap(actor_frame(valuation(spark, base).valued))
