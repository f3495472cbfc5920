"""Mixing the sources of a corpus to target weights.

A source's weight is its share of all tokens raised to an exponent and
normalised. An exponent of 1 keeps the natural shares, 0 makes all equal. The
exponent is found by bisection so that the mixture reaches an entropy without
repeating any source too often. Each source then runs through its documents in
a new random order each time until its budget is used. Blocks of the mixture
hold equal shares of every source's run.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfold.llm.names import keeps_underscored
from footfold.plans.storage import cut_lineage
from footfold.sources.tables import read_table

STEPS = 1024
BROADCAST_ROWS = 200_000
NEW = ("weight", "copy", "block", "place")


def word_count(text: str) -> Column:
    """Words of a text and one for its end, so that no document counts as nothing."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long") + 1


def _measures(totals: DataFrame, exponent: float) -> tuple[float, float]:
    """Entropy (nats) of the weights, and how often the scarcest source repeats when the fullest runs once."""
    weight = F.pow(F.col("_share"), F.lit(exponent))
    sums = totals.agg(
        F.sum(weight).alias("s"),
        F.sum(weight * F.lit(exponent) * F.log("_share")).alias("l"),
        F.max(weight / F.col("_share")).alias("high"),
        F.min(weight / F.col("_share")).alias("low"),
    ).collect()[0]
    return float(math.log(sums["s"]) - sums["l"] / sums["s"]), float(sums["high"] / sums["low"])


def find_exponent(totals: DataFrame, max_repeats: float, entropy: float | None) -> float:
    """Exponent in [0, 1] that reaches ``entropy`` (or else the most even mixture) within ``max_repeats``."""
    low, high = 0.0, 1.0
    for _ in range(20):
        middle = (low + high) / 2
        found, repeats = _measures(totals, middle)
        if repeats > max_repeats or (entropy is not None and found > entropy):
            low = middle
        else:
            high = middle
    return high


@keeps_underscored
def mix_sources(
    docs: DataFrame,
    source: str = "source",
    keys: tuple[str, ...] = ("doc_id",),
    tokens: Column | None = None,
    max_repeats: float = 2.0,
    entropy: float | None = None,
    blocks: int = 64,
    seed: int = 17,
) -> DataFrame:
    """``docs`` repeated to the target weights, with ``weight``, ``copy``, ``block`` and ``place``.

    The budget is the smallest at which every document is used at least once.
    ``copy`` counts a document's uses from 0, ``weight`` is its source's share of
    the mixture, ``place`` in [0, 1) orders the mixture and ``block`` is its part
    of ``blocks`` equal ones. A null source is a source of its own. Rows with
    equal keys share a place in the random order. An empty table gives an empty
    one. Input columns named like a new one are replaced.
    """
    docs = docs.drop(*NEW)
    spark = docs.sparkSession
    tokens = word_count("text") if tokens is None else tokens
    step = lambda copy: F.pmod(F.xxhash64(*keys, F.lit(seed), copy), F.lit(STEPS * 1024))
    copies = F.sequence(F.lit(0), F.lit(int(max_repeats)))
    sized = docs.select(F.col(source).alias("_source"), tokens.alias("_tokens"), *keys)
    runs = sized.select("_source", "_tokens", *keys, F.explode(copies).alias("_copy"))
    runs = runs.groupBy("_source", "_copy", (step(F.col("_copy")) / 1024).cast("int").alias("_step")).agg(F.sum("_tokens").alias("_tokens"))
    runs = cut_lineage(spark, runs)
    totals = runs.where("_copy = 0").groupBy("_source").agg(F.sum("_tokens").cast("double").alias("_total"))
    everything = totals.agg(F.sum("_total").alias("all")).collect()[0]["all"]
    if everything is None:
        return docs.select("*", F.lit(0.0).alias("weight"), F.lit(0).alias("copy"), F.lit(0).alias("block"), F.lit(0.0).alias("place"))
    totals = cut_lineage(spark, totals.withColumn("_share", F.col("_total") / everything))
    exponent = find_exponent(totals, max_repeats, entropy)
    raised = totals.withColumn("_weight", F.pow("_share", F.lit(exponent)))
    sums = raised.agg(F.sum("_weight").alias("sum"), F.min(F.col("_weight") / F.col("_share")).alias("low")).collect()[0]
    raised = raised.select(
        F.col("_source").alias("_of"), "_total", (F.col("_weight") / sums["sum"]).alias("weight"), (F.col("_weight") / F.col("_share") / sums["low"]).alias("_repeats")
    )
    before = Window.partitionBy("_source", "_copy").orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    plan = runs.withColumn("_before", F.coalesce(F.sum("_tokens").over(before), F.lit(0)))
    plan = plan.join(raised, F.col("_source").eqNullSafe(F.col("_of"))).where(F.col("_copy") + F.col("_before") / F.col("_total") < F.col("_repeats") - 1e-9)
    plan = cut_lineage(spark, plan.drop("_of"))
    if plan.count() <= BROADCAST_ROWS:
        plan = F.broadcast(plan)
    used = docs.select("*", F.explode(copies).alias("copy"))
    fine = step(F.col("copy"))
    here = F.col(source).eqNullSafe(F.col("_source")) & (F.col("copy") == F.col("_copy")) & ((fine / 1024).cast("int") == F.col("_step"))
    done = F.col("copy") + (F.col("_before") + F.col("_tokens") * F.pmod(fine, F.lit(1024)) / 1024) / F.col("_total")
    placed = used.join(plan, here).withColumn("place", done / F.col("_repeats")).where("place < 1")
    return placed.select(*docs.columns, "weight", "copy", F.floor(F.col("place") * blocks).cast("int").alias("block"), "place")


def run_source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Every use of every document in a mixture that repeats small sources up to twice."""
    mixed = mix_sources(read_table(spark, base, "documents"))
    return mixed.select("doc_id", "source", "weight", "copy", "block", "place")


def balance_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pipeline stage: documents repeated to their sources' target weights."""
    return mix_sources(docs).select(*docs.columns)
