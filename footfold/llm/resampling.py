"""Importance resampling: drawing the documents of a corpus that look like a target text collection.

Both sides are described by how often their word n-grams fall into hashed
buckets. A bucket's gain is the log ratio of its smoothed shares in the target
and in the corpus. A document's weight is the mean gain of its n-grams. Adding
Gumbel noise to the weights and taking the highest scores draws documents
without replacement in proportion to their importance.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfold.functions.ranking import ranked
from footfold.llm.batches import slices, with_text_columns
from footfold.llm.ngrams import Grams, intern_grams
from footfold.plans.storage import cut_lineage
from footfold.sources.tables import read_table

SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])  # all ASCII but digits and a-z
BUCKETS = 10_000
SCALE = 1000  # gains and noise are whole thousandths of a nat
FIELDS = [T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")]


def _buckets(grams: Grams, buckets: int) -> np.ndarray:
    """Bucket of each slot; free slots get 0."""
    used, values = grams.distinct()
    found = np.zeros(len(grams.count), np.int64)
    found[used] = [zlib.crc32(value) % buckets for value in values]
    return found


def bucket_totals(docs: DataFrame, text: str, size: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, text):
                grams = intern_grams(part.column(0), SEPARATORS, size=size)
                np.add.at(total, _buckets(grams, buckets), grams.count)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "count"])

    counted = docs.select(text).mapInArrow(count, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count"))
    found, total = counted.toPandas(), np.zeros(buckets, np.int64)  # at most ``buckets`` rows
    total[found["bucket"]] = found["count"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of smoothed target and corpus shares of each bucket, in whole thousandths, rounded down."""
    every, wanted, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    ratio = [(t + 1) * (every + buckets) / ((s + 1) * (wanted + buckets)) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(SCALE * math.log(r)) for r in ratio], np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray, text: str = "text", size: int = 1) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and the mean gain of each text's n-grams, rounded down, as ``weight``."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(texts: pa.Array) -> dict[str, np.ndarray]:
        grams, gain = intern_grams(texts, SEPARATORS, size=size), shared.value
        total = np.zeros(len(texts), np.int64)
        np.add.at(total, grams.row, gain[_buckets(grams, len(gain))][grams.slot])
        features = np.bincount(grams.row, minlength=len(texts))
        return {"n_words": grams.words, "n_features": features, "weight": total // np.maximum(features, 1)}

    return with_text_columns(docs, weigh, FIELDS, text)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Gumbel noise in whole thousandths, rounded down; the same for a key on any layout."""
    digest = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digest, 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    percent: int = 10,
    min_words: int = 20,
    size: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
) -> DataFrame:
    """``docs`` without their text, with ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``percent`` of the documents with at least ``min_words`` words are drawn, those
    with the highest scores, ties by smaller key; ``rank`` counts them from 1 and is
    null for all others. n-grams have 1 to ``size`` words. Null and empty texts have
    no n-grams and a weight of 0. Repeated rows are drawn one by one. Input columns
    named like a new one are replaced. An empty target gives gains as for one
    without any n-gram.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_totals(docs, text, size, buckets), bucket_totals(target, text, size, buckets))
    scored = with_weights(docs.drop("score", "rank"), gains, text, size).drop(text)
    scored = cut_lineage(spark, scored.withColumn("score", F.col("weight") + gumbel_noise(F.col(key), seed)))
    long_enough = F.col("n_words") >= min_words
    drawn = scored.where(long_enough).count() * percent // 100
    order = [(~long_enough).alias("_short"), -F.col("score")]
    placed = ranked(scored, [*order, F.col(key)], F.struct(*order))
    rank = F.when(long_enough & (F.col("_rank") < drawn), F.col("_rank") + 1)
    return placed.select(*scored.columns, rank.alias("rank"))


def run_target_sample(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its score, and the rank of the tenth that looks most like the benchmark texts."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return resample(docs, read_table(spark, base, "benchmark")).select("doc_id", "n_features", "weight", "score", "rank")
