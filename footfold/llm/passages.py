"""Removing passages that an earlier document already holds.

A passage is a run of ``width`` words. Hashing every run of every text is dear,
so runs are first compared by anchors: shorter runs at the positions of a
difference cover. For any two positions some common shift takes both onto the
cover, so two equal passages always share an anchor at the same place in both.
Only passages around a shared anchor are then compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfold.llm.batches import slices
from footfold.llm.blocks import ANSWERS, answer, answers, by_bucket, in_blocks, message
from footfold.llm.hashing import BASES, byte_values, covered, range_hashes, text_bytes, window_hashes, words_of
from footfold.llm.names import keeps_underscored
from footfold.sources.tables import read_table

# Period and positions of a difference cover: every shift modulo the period is a difference of two positions.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
NO_ID = np.iinfo(np.int64).max

ANCHORS = "_bucket int, _block int, anchors binary"
PASSAGES = "_bucket int, _block int, low binary, high binary, ids binary, runs binary"


class Block:
    """Words of one block of texts, with their anchors and the passages around shared anchors."""

    def __init__(self, table: pa.Table, key: str, text: str, width: int, buckets: int):
        self.width, self.buckets = width, buckets
        self.parts, hashes, again, rows = [], [], [], [np.zeros(1, np.int64)]
        for batch in table.select([text]).combine_chunks().to_batches():
            for part in slices(batch, text):
                words = words_of(*text_bytes(part.column(0)))
                values = byte_values()[words.data]
                hashes.append(range_hashes(values, words.start, words.end, BASES[0]))
                rows.append(words.first[1:] + rows[-1][-1])
                self.parts.append(words)
        self.hashes = np.concatenate([np.zeros(0, np.uint64), *hashes])
        self.first = np.concatenate(rows)
        self.row = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        ids = table.column(key).combine_chunks().cast(pa.int64()).fill_null(NO_ID)
        self.ids = ids.to_numpy(zero_copy_only=False)
        self._find_anchors()

    def _find_anchors(self) -> None:
        size = self.width - PERIOD + 1
        found = window_hashes(self.hashes, size)
        on_cover = np.isin(np.arange(PERIOD), COVER)
        start = np.flatnonzero(on_cover[(np.arange(len(found)) - self.first[self.row[: len(found)]]) % PERIOD])
        row = self.row[start]
        inside = (start + size <= self.first[row + 1]) & (self.first[row + 1] - self.first[row] >= self.width)
        self.anchor_at, row = start[inside], row[inside]
        values = found[self.anchor_at] & ~np.uint64(1)
        self.anchors, place = np.unique(values, return_inverse=True)
        low, high = np.full(len(self.anchors), NO_ID), np.full(len(self.anchors), np.iinfo(np.int64).min)
        np.minimum.at(low, place, self.ids[row])
        np.maximum.at(high, place, self.ids[row])
        self.anchors |= (low < high).astype(np.uint64)  # the last bit: in several documents here
        self.anchor_place = place
        self.anchor_order = by_bucket(self.anchors, self.buckets)

    def find_passages(self, shared: np.ndarray) -> None:
        """Passages that hold a shared anchor; each distinct one once, with its smallest document here."""
        order = self.anchor_order[0]
        flags = np.empty(len(order), bool)
        flags[order] = shared
        at = self.anchor_at[flags[self.anchor_place]]
        row = self.row[at]
        low = np.maximum(at - PERIOD + 1, self.first[row])
        high = np.minimum(at, self.first[row + 1] - self.width) + 1
        count = len(self.hashes)
        self.start = np.flatnonzero(covered(count, low, np.maximum(high, low)))
        low = window_hashes(self.hashes, self.width, BASES[0])[self.start]
        high = (window_hashes(self.hashes, self.width, BASES[1])[self.start] >> np.uint64(32)).astype(np.uint32)
        ids = self.ids[self.row[self.start]]
        order = np.lexsort((ids, high, low))
        fresh = np.ones(len(order), bool)
        fresh[1:] = (low[order][1:] != low[order][:-1]) | (high[order][1:] != high[order][:-1])
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.cumsum(fresh) - 1
        one = order[fresh]
        by_id = np.lexsort((high[one], low[one], ids[one]))  # equal documents stand together
        turned = np.empty(len(one), np.int64)
        turned[by_id] = np.arange(len(one))
        self.place, one = turned[self.place], one[by_id]
        self.low, self.high, self.smallest = low[one], high[one], ids[one]
        self.order = by_bucket(self.low, self.buckets)

    def repeated(self, earlier_elsewhere: np.ndarray) -> np.ndarray:
        """Words in a passage that starts in a document with a smaller id."""
        flags = np.empty(len(self.low), bool)
        flags[self.order[0]] = earlier_elsewhere
        hit = flags[self.place] | (self.smallest[self.place] < self.ids[self.row[self.start]])
        start = self.start[hit]
        return covered(len(self.hashes), start, start + self.width)


def _send_anchors(block: Block, number: int) -> pa.Table:
    order, found, bounds = block.anchor_order
    values = block.anchors[order]
    packed = [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
    return message(number, found, {"anchors": packed})


def _shared_anchors(table: pa.Table) -> pa.Table:
    """For each block, which of its anchors in this bucket occur in two or more documents."""
    parts = [np.frombuffer(x, np.uint64) for x in table.column("anchors").to_pylist()]
    values = np.concatenate(parts)
    distinct, place, count = np.unique(values >> np.uint64(1), return_inverse=True, return_counts=True)
    several = np.zeros(len(distinct), bool)
    several[place[(values & np.uint64(1)) == 1]] = True
    shared = (several | (count > 1))[place]
    return answer(table, 0, shared, [len(x) for x in parts])


def _send_passages(block: Block, number: int) -> pa.Table:
    order, found, bounds = block.order
    rows: dict[str, list] = {"low": [], "high": [], "ids": [], "runs": []}
    for a, b in zip(bounds[:-1], bounds[1:]):
        chosen = order[a:b]
        ids = block.smallest[chosen]
        new = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        rows["low"].append(block.low[chosen].tobytes())
        rows["high"].append(block.high[chosen].tobytes())
        rows["ids"].append(ids[new].tobytes())
        rows["runs"].append(np.diff(np.append(new, len(ids))).astype(np.int32).tobytes())
    return message(number, found, rows)


def _earlier_passages(table: pa.Table) -> pa.Table:
    """For each block, which of its passages in this bucket another block holds in a smaller document."""
    unpack = lambda name, kind: [np.frombuffer(x, kind) for x in table.column(name).to_pylist()]
    low, high = unpack("low", np.uint64), unpack("high", np.uint32)
    ids = np.concatenate([np.repeat(i, n) for i, n in zip(unpack("ids", np.int64), unpack("runs", np.int32))])
    sizes = [len(x) for x in low]
    low, high = np.concatenate(low), np.concatenate(high)
    order = np.lexsort((ids, high, low))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (low[order][1:] != low[order][:-1]) | (high[order][1:] != high[order][:-1])
    smallest = ids[order][fresh][np.cumsum(fresh) - 1]
    earlier = np.empty(len(order), bool)
    earlier[order] = smallest < ids[order]
    return answer(table, 1, earlier, sizes)


def _kept_texts(block: Block, removed: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Kept words of each text joined by one space; numbers of all and of removed words."""
    texts, at = [], 0
    for words in block.parts:
        keep = ~removed[at : at + len(words.start)]
        at += len(words.start)
        start, end, row = words.start[keep], words.end[keep], words.row[keep]
        data = np.append(words.data, np.uint8(32))
        steps = np.zeros(len(data) + 1, np.int8)
        steps[start] += 1
        between = np.append(row[1:] == row[:-1], False)[: len(row)]
        data[end[between]] = 32
        np.subtract.at(steps, end + between, 1)
        taken = np.cumsum(steps, dtype=np.int8)[:-1] > 0
        length = np.bincount(row, end - start + between, minlength=len(words.first) - 1).astype(np.int64)
        bounds = np.append(0, np.cumsum(length))
        texts.append(pa.LargeStringArray.from_buffers(len(length), pa.py_buffer(bounds), pa.py_buffer(data[taken])))
    gone = np.append(0, np.cumsum(removed, dtype=np.int64))
    texts = pa.concat_arrays(texts) if texts else pa.array([], pa.large_string())
    return texts, np.diff(block.first), gone[block.first[1:]] - gone[block.first[:-1]]


@keeps_underscored
def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and columns ``n_words`` and ``n_removed``.

    A word goes if it lies in a run of ``width`` words that also starts in a row
    with a smaller ``key``. Runs are judged on the input. What stays is joined by
    single spaces. Null and empty texts become empty; a text with no word left
    stays as an empty row. Rows with equal keys do not count as earlier than one
    another, and a null key counts as the largest. ``width`` is 32 or more. Input
    columns named ``n_words`` or ``n_removed`` are replaced.
    """
    if width <= PERIOD:
        raise ValueError(f"width must be over {PERIOD} words")
    docs = docs.drop("n_words", "n_removed")
    names = docs.columns
    placed, buckets = in_blocks(docs, text, [key, F.octet_length(text)])
    groups = placed.groupBy("_block")
    schema = T.StructType(
        [T.StructField(text, T.StringType()) if f.name == text else f for f in docs.schema.fields]
        + [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    )

    def send_anchors(number: tuple, table: pa.Table) -> pa.Table:
        return _send_anchors(Block(table, key, text, width, buckets), number[0].as_py())

    def with_passages(texts: pa.Table, replies: pa.Table) -> Block:
        block = Block(texts, key, text, width, buckets)
        block.find_passages(answers(replies, 0, *block.anchor_order[1:]))
        return block

    def send_passages(number: tuple, texts: pa.Table, replies: pa.Table) -> pa.Table:
        return _send_passages(with_passages(texts, replies), number[0].as_py())

    def cut(number: tuple, texts: pa.Table, replies: pa.Table) -> pa.Table:
        block = with_passages(texts, replies)
        kept, words, removed = _kept_texts(block, block.repeated(answers(replies, 1, *block.order[1:])))
        columns = [kept.cast(pa.string()) if name == text else texts.column(name) for name in names]
        return pa.table([*columns, pa.array(words), pa.array(removed)], names=schema.names)

    anchors = groups.applyInArrow(send_anchors, ANCHORS)
    shared = anchors.groupBy("_bucket").applyInArrow(_shared_anchors, ANSWERS)
    passages = groups.cogroup(shared.groupBy("_block")).applyInArrow(send_passages, PASSAGES)
    earlier = passages.groupBy("_bucket").applyInArrow(_earlier_passages, ANSWERS)
    return groups.cogroup(shared.unionByName(earlier).groupBy("_block")).applyInArrow(cut, schema)


def run_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words kept and removed in each document, with a digest of the kept text."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    cut = drop_repeated_passages(docs)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def cut_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pipeline stage: documents without the passages that earlier ones hold."""
    cut = drop_repeated_passages(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(*docs.columns)
