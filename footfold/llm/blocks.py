"""Blocks of texts, and a way to compare their fingerprints without moving texts twice.

A table is cut into blocks of bounded size by a hash of its key, so that a
large group of copies spreads over all blocks. Each block sends every
fingerprint once, packed by bucket. A bucket answers with one bit per
fingerprint. Blocks are built again from the same shuffled rows when the
answers come back, so answers need no fingerprints of their own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
ANSWERS = "_block int, kind int, _bucket int, bits binary"


def in_blocks(df: DataFrame, text: str, keys: list[str | Column], size: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``df`` with a ``_block`` of about ``size`` bytes of text for each row, and the number of blocks."""
    total = df.agg(F.sum(F.octet_length(text))).collect()[0][0] or 0
    count = max(math.ceil(total / size), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.withColumn("_block", F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")), count


def by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of ``hashes`` by bucket (stable), the buckets that occur, and their bounds in that order."""
    bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    found, start = np.unique(bucket[order], return_index=True)
    return order, found, np.append(start, len(hashes))


def message(number: int, found: np.ndarray, columns: dict[str, list[bytes]]) -> pa.Table:
    """What a block sends: one row per bucket, with packed columns."""
    keys = {"_bucket": pa.array(found, pa.int32()), "_block": pa.array([number] * len(found), pa.int32())}
    return pa.table(keys | {name: pa.array(packed, pa.binary()) for name, packed in columns.items()})


def answer(table: pa.Table, kind: int, flags: np.ndarray, sizes: list[int]) -> pa.Table:
    """What a bucket answers: for each row of ``table``, one bit for each of its ``sizes`` items."""
    ends = np.cumsum(sizes)
    bits = [np.packbits(flags[end - size : end]).tobytes() for end, size in zip(ends, sizes)]
    kinds = pa.array([kind] * len(bits), pa.int32())
    return pa.table({"_block": table.column("_block"), "kind": kinds, "_bucket": table.column("_bucket"), "bits": pa.array(bits, pa.binary())})


def answers(table: pa.Table, kind: int, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The flags of one kind that came back to a block, in the order in which it sent its items."""
    rows = table.filter(pc.equal(table.column("kind"), kind))
    flags = np.zeros(bounds[-1], bool)
    place = {int(b): i for i, b in enumerate(found)}
    for bucket, packed in zip(rows.column("_bucket").to_pylist(), rows.column("bits").to_pylist()):
        low, high = bounds[place[bucket]], bounds[place[bucket] + 1]
        flags[low:high] = np.unpackbits(np.frombuffer(packed, np.uint8), count=high - low)
    return flags
