"""Positions in a total order without a single-partition window.

A global ``row_number()`` over a whole table runs in one task. Instead, rows
are placed in order-preserving buckets (a bucket key that sorts the same way
as the order key), each bucket is ranked on its own, and every bucket gets the
count of all rows in earlier buckets from a small per-bucket table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_bucket(key: Column, length: int = 3) -> Column:
    """Order-preserving bucket of a text key: its first ``length`` characters."""
    return F.substring(key, 1, length)


def hash_order(seed: int, key: Column) -> Column:
    """Seeded pseudo-random order key (hex text), repeatable on any layout."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def unit_hash(seed: int, key: Column) -> Column:
    """Seeded pseudo-random number in [0, 1) per key, repeatable on any layout."""
    h = F.conv(F.substring(hash_order(seed, key), 1, 13), 16, 10).cast("double")
    return h / F.lit(float(16**13))


def ranked(df: DataFrame, order: list[Column], bucket: Column, part: list[str] | None = None) -> DataFrame:
    """Add ``_rank`` (0-based position in ``order`` within ``part``) and ``_total`` (rows in ``part``).

    ``bucket`` must sort consistently with ``order``: a row in a smaller bucket
    always comes first.
    """
    part = part or []
    d = df.withColumn("_b", bucket)
    counts = d.groupBy(*part, "_b").agg(F.count("*").alias("_cnt"))
    wp = Window.partitionBy(*part) if part else Window.partitionBy(F.lit(0))
    offs = counts.select(
        *part,
        "_b",
        F.coalesce(F.sum("_cnt").over(wp.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_off"
        ),
        F.sum("_cnt").over(wp).alias("_total"),
    )
    wr = Window.partitionBy(*part, "_b").orderBy(*order)
    r = d.withColumn("_r", F.row_number().over(wr) - 1)
    out = r.join(offs, [*part, "_b"], "inner")
    return out.withColumn("_rank", (F.col("_off") + F.col("_r")).cast("bigint")).drop("_b", "_r", "_off")


def first_in_order(df: DataFrame, score: str, key: str, count: int, levels: int = 1 << 16) -> DataFrame:
    """``df`` with ``_first``: true for the first ``count`` rows by score (high first, nulls last), then key.

    Scores are cut into ``levels`` equal-width buckets. A small table of rows
    per bucket (at most ``levels + 2`` rows, broadcast) says which buckets lie
    wholly inside or outside the first ``count`` rows; only the one bucket
    that straddles the cut is ranked, by exact score and then by key prefix,
    so even a third of all rows sharing one score spreads over many tasks.
    """
    lo_hi = df.agg(F.min(score), F.max(score)).collect()[0]
    lo, hi = lo_hi[0], lo_hi[1]
    width = (hi - lo) / levels if hi is not None and hi > lo else 1.0
    top = hi if hi is not None else 0.0
    q = (
        F.when(F.col(score).isNull(), F.lit(levels + 1))
        .otherwise(F.least(F.floor((F.lit(top) - F.col(score)) / F.lit(width)), F.lit(levels)))
        .cast("bigint")
    )
    d = df.withColumn("_q", q)
    counts = d.groupBy("_q").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(F.lit(0)).orderBy("_q").rowsBetween(Window.unboundedPreceding, -1))
    cum = counts.select("_q", "_n", F.coalesce(before, F.lit(0)).alias("_before"))
    border = cum.where((F.col("_before") < count) & (F.col("_before") + F.col("_n") > count)).collect()
    placed = d.join(F.broadcast(cum), "_q")
    if not border:
        return placed.withColumn("_first", F.col("_before") + F.col("_n") <= count).drop("_q", "_n", "_before")
    bq, need = border[0]["_q"], count - border[0]["_before"]
    rest = placed.where(F.col("_q") != bq).withColumn("_first", F.col("_before") + F.col("_n") <= count)
    edge = placed.where(F.col("_q") == bq)
    bucket = F.struct((-F.col(score)).alias("s"), prefix_bucket(F.col(key).cast("string"), 3).alias("k"))
    ranked_edge = ranked(edge, [F.col(score).desc_nulls_last(), F.col(key).asc()], bucket)
    edge_out = ranked_edge.withColumn("_first", F.col("_rank") < need).drop("_rank", "_total")
    return rest.unionByName(edge_out).drop("_q", "_n", "_before")
