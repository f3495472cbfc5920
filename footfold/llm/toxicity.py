"""Toxicity scores from subword embeddings.

A word is the bag of its character n-grams, a text the average of its words'
n-gram vectors, and a linear softmax turns that average into a probability.
Vectors and softmax are trained together. Misspellings that no label has shown
still share most n-grams with words that it has.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfold.llm.batches import slices, with_text_columns
from footfold.llm.hashing import BASES, byte_values, mix, powers, text_bytes, words_of
from footfold.sources.tables import read_table

SLOTS = 1 << 16
GRAMS = (3, 4, 5)
MAX_TRAINING_ROWS = 8_000


def gram_slots(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the n-grams of each word data[start:end], with a mark at both ends: (word, slot)."""
    size = end - start
    marked = np.full(int((size + 2).sum()), 32, np.uint8)
    ends = np.cumsum(size + 2)
    inner = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    marked[np.repeat(ends - size - 1, size) + inner] = data[np.repeat(start, size) + inner]
    upper = (marked >= 65) & (marked <= 90)
    marked[upper] += 32
    word = np.repeat(np.arange(len(size)), size + 2)
    sums = np.zeros(len(marked) + 1, np.uint64)
    power, inverse = powers(BASES[0], len(marked) + 1)
    np.cumsum(byte_values()[marked] * power[: len(marked)], dtype=np.uint64, out=sums[1:])
    words, slots = [], []
    for width in GRAMS:
        count = max(0, len(word) - width + 1)
        at = np.flatnonzero(word[width - 1 :][:count] == word[:count])
        words.append(word[at])
        slots.append((mix((sums[at + width] - sums[at]) * inverse[at] + np.uint64(width)) % np.uint64(SLOTS)).astype(np.int32))
    return np.concatenate(words), np.concatenate(slots)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Average n-gram counts per word of each text, as (text, slot, value) sorted by text."""
    words = words_of(*text_bytes(texts))
    word, slot = gram_slots(words.data, words.start, words.end)
    code, count = np.unique(words.row[word] * SLOTS + slot, return_counts=True)
    row = code // SLOTS
    return row.astype(np.int32), (code % SLOTS).astype(np.int32), (count / np.diff(words.first)[row]).astype(np.float32)


@dataclass
class ToxicityModel:
    """Scale of each n-gram slot (0: not used), its pull towards the toxic class, and the bias."""

    scale: np.ndarray
    pull: np.ndarray
    bias: float

    def weigh(self, row: np.ndarray, slot: np.ndarray, value: np.ndarray, count: int) -> np.ndarray:
        """Scaled values; each text's have length 1."""
        value = value * self.scale[slot]
        return value / np.sqrt(np.bincount(row, value**2, minlength=count) + 1e-9)[row].astype(np.float32)

    def score(self, texts: pa.Array) -> np.ndarray:
        row, slot, value = text_features(texts)
        value = self.weigh(row, slot, value, len(texts))
        return 1 / (1 + np.exp(-np.bincount(row, value * self.pull[slot], minlength=len(texts)) - self.bias))


def train(texts: pa.Array, labels: np.ndarray, size: int = 8, epochs: int = 20, rate: float = 0.1, least: int = 20, seed: int = 7) -> ToxicityModel:
    """Fit n-gram vectors and softmax by adaptive gradient steps; slots in under ``least`` texts are left out."""
    parts, at = [], 0
    for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
        row, slot, value = text_features(part.column(0))
        parts.append((row + np.int32(at), slot, value))
        at += part.num_rows
    row, slot, value = (np.concatenate(x) for x in zip(*parts))
    del parts
    spread = np.sqrt(np.bincount(slot, value**2, minlength=SLOTS) / len(labels)) + 0.03
    used = np.bincount(slot, minlength=SLOTS) >= min(least, len(labels) // 10)
    model = ToxicityModel((used / spread).astype(np.float32), np.zeros(SLOTS, np.float32), 0.0)
    value = model.weigh(row, slot, value, len(labels))
    random = np.random.default_rng(seed)
    vectors = (random.normal(size=(SLOTS, size)) * 0.1).astype(np.float32)
    softmax, bias = (random.normal(size=(2, size)) * 0.5).astype(np.float32), np.zeros(2, np.float32)
    speeds = [np.full(x.shape, 1e-6, np.float32) for x in (vectors, softmax, bias)]
    first = np.searchsorted(row, np.arange(len(labels) + 1))
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 256)):
            taken = np.concatenate([np.arange(first[i], first[i + 1]) for i in batch])
            seen, place = np.unique(slot[taken], return_inverse=True)
            table = np.zeros((len(batch), len(seen)), np.float32)
            table[np.repeat(np.arange(len(batch)), first[batch + 1] - first[batch]), place] = value[taken]
            average = table @ vectors[seen]
            scores = average @ softmax.T + bias
            error = np.exp(scores - scores.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= len(batch)
            slopes = ((vectors, seen, table.T @ (error @ softmax)), (softmax, slice(None), error.T @ average), (bias, slice(None), error.sum(axis=0)))
            for (values, where, slope), speed in zip(slopes, speeds):
                speed[where] += slope**2
                values[where] -= rate * slope / np.sqrt(speed[where])
    model.pull, model.bias = vectors @ (softmax[1] - softmax[0]), float(bias[1] - bias[0])
    return model


def fit_toxicity(examples: DataFrame, label: str, text: str = "text", max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Train on rows whose ``label`` is 0 or 1: all of them, or about ``max_rows`` drawn by a hash of their text.

    One task trains on the drawn rows. Without any labelled row every score is 0.
    """
    examples = examples.where(F.col(label).isin(0, 1)).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    count = examples.count()
    if count == 0:
        return ToxicityModel(np.zeros(SLOTS, np.float32), np.zeros(SLOTS, np.float32), -np.inf)
    share = F.lit(int(max_rows / count * 2**20))
    drawn = examples.where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(2**20)) < share).limit(max_rows) if count > max_rows else examples

    if count > max_rows and drawn.isEmpty():  # so many rows of one text that no share of the texts fits
        drawn = examples.orderBy(F.xxhash64("text", F.monotonically_increasing_id())).limit(max_rows)

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("text", "ascending"), ("label", "ascending")]).combine_chunks()
        model = train(table.column("text").combine_chunks(), table.column("label").to_numpy())
        return pa.table({"scale": [model.scale.tobytes()], "pull": [model.pull.tobytes()], "bias": [model.bias]})

    row = drawn.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(fit, "scale binary, pull binary, bias double").collect()[0]
    return ToxicityModel(np.frombuffer(row["scale"], np.float32), np.frombuffer(row["pull"], np.float32), row["bias"])


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the chance that each whole text is toxic.

    Null and empty texts get the score of a text without any known n-gram. An
    input column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, lambda texts: {"score": shared.value.score(texts)}, [T.StructField("score", T.DoubleType())], text)


def run_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    docs = read_table(spark, base, "documents").select("doc_id", "text", held_out)
    labels = read_table(spark, base, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs.where(~F.col("held_out")).join(labels, "doc_id"), "toxic")
    scored = with_toxicity(docs, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
