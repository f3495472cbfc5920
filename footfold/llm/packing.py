"""Packing tokenised documents into sequences of fixed length.

The plan is made from the number of pieces of each length, not from the pieces:
best fit over at most ``length`` counts. Pieces then take the planned slots by
their rank among pieces of the same length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from footfold.llm.names import keeps_underscored
from footfold.plans.storage import cut_lineage
from footfold.sources.tables import read_table

END_ID = 2
SEQUENCE = 1024
PLAN = "length int, first_rank long, slots long, first_sequence long, offset long"


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> tiktoken.Encoding:
    """Encoder for a byte-level BPE file whose merges are in id order; its added tokens are never split."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printable}))}
    file = json.loads(vocabulary)
    special = {x["content"]: x["id"] for x in file["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in special}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=1)
def slow_encoder(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_str(vocabulary)


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    """Ids of a text. The fast encoder gives up on about a million blanks in a row; the slow one gives the same ids."""
    try:
        return encoder(vocabulary).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(slow_encoder(vocabulary).encode(text, add_special_tokens=False).ids, np.uint32)


def pieces_of(docs: DataFrame, vocabulary: str, text: str, length: int, with_ids: bool) -> DataFrame:
    """Token pieces of each row, numbered among pieces of their length within the task that made them."""
    kept = [f for f in docs.schema.fields if f.name != text]
    last = T.StructField("ids", T.BinaryType()) if with_ids else T.StructField("ids_crc32", T.LongType())
    numbers = [("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()), ("_task", T.IntegerType()), ("_turn", T.LongType())]
    new = [*(T.StructField(name, kind) for name, kind in numbers), last]
    schema = T.StructType([*(f for f in kept if f.name not in {x.name for x in new}), *new])
    kept = [f.name for f in schema.fields[: -len(new)]]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(length + 1, np.int64)
        for batch in batches:
            rows, columns = [], [[] for _ in new]
            for row, value in enumerate(batch.column(text)):
                ids = np.append(token_ids(value.as_py() or "", shared.value), END_ID).astype("<u4")
                cuts = range(len(ids) % length or length, len(ids) + 1, length)
                for piece, end in enumerate(cuts):
                    start = max(0, end - length)
                    data = ids[start:end].tobytes()
                    values = (piece, start, end - start, task, seen[end - start], data if with_ids else zlib.crc32(data))
                    seen[end - start] += 1
                    rows.append(row)
                    for column, x in zip(columns, values):
                        column.append(x)
            taken = batch.select(kept).take(pa.array(rows, pa.int64()))
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary() if with_ids else pa.int64()]
            yield pa.RecordBatch.from_arrays([*taken.columns, *(pa.array(c, k) for c, k in zip(columns, kinds))], names=schema.names)

    return docs.mapInArrow(run, schema)


def plan_slots(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit, longest pieces first, over the number of pieces of each length.

    Sequences with equal free room are kept as ranges of numbers. Each returned
    slot range says which ranks of a length go to which sequences, and where.
    """
    slots, free, sequences = [], defaultdict(list), 0
    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            room = min((r for r in free if r >= size and free[r]), default=None)
            if room is None:
                room, fit = length, length // size
                free[room].append((sequences, -(-left // fit)))
                sequences += -(-left // fit)
            first, many = free[room].pop()
            fit = room // size
            full = min(many, left // fit)
            used, each = (full, fit) if full else (1, left)
            for turn in range(each):
                slots.append((size, rank, used, first, length - room + turn * size))
                rank += used
            left -= used * each
            if many > used:
                free[room].append((first + used, many - used))
            if room > size * each:
                free[room - size * each].append((first, used))
    return slots


@keeps_underscored
def pack(docs: DataFrame, vocabulary_path: str, text: str = "text", length: int = SEQUENCE, with_ids: bool = True) -> DataFrame:
    """One row per token piece of ``docs`` with its ``sequence_id`` and ``offset``.

    A text becomes its token ids and an end id; a null text is empty. Only texts
    over ``length`` tokens are cut: into full pieces, but for the first one.
    Columns: those of ``docs`` without the text, ``piece``, ``start``, ``length``,
    ``ids`` (little-endian unsigned 32-bit) or, without ``with_ids``, only their
    ``ids_crc32``, then the place. Repeated rows are packed one by one. Input
    columns named like a new one are replaced.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    docs = docs.drop("sequence_id", "offset")
    pieces = cut_lineage(spark, pieces_of(docs, vocabulary, text, length, with_ids))
    tasks = pieces.groupBy("length", "_task").agg(F.count("*").alias("_count"))
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = cut_lineage(spark, tasks.withColumn("_before", F.coalesce(F.sum("_count").over(before), F.lit(0))))
    counts = {int(r["length"]): r["count"] for r in tasks.groupBy("length").agg(F.sum("_count").alias("count")).collect()}
    slots = spark.createDataFrame(plan_slots(counts, length), PLAN)
    ranked = pieces.join(tasks.drop("_count"), ["length", "_task"]).withColumn("_rank", F.col("_before") + F.col("_turn"))
    here = (ranked["length"] == slots["length"]) & ranked["_rank"].between(slots["first_rank"], slots["first_rank"] + slots["slots"] - 1)
    # At most ``length`` lengths, each with a few ranges of slots.
    placed = ranked.join(F.broadcast(slots), here)
    sequence = (slots["first_sequence"] + ranked["_rank"] - slots["first_rank"]).alias("sequence_id")
    return placed.select(*(ranked[c] for c in pieces.columns if c not in ("_task", "_turn")), sequence, slots["offset"])


def _vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Place of every token piece of every document in sequences of 1024 tokens."""
    packed = pack(read_table(spark, base, "documents").select("doc_id", "text"), _vocabulary_path(), with_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_corpus(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pipeline stage: every document's pieces in their sequences."""
    packed = pack(docs.select("doc_id", "text"), _vocabulary_path(), with_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
