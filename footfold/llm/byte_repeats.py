"""Removing every byte string of some length that occurs more than once in a corpus.

Suffix arrays find the repeats. Sorting a whole corpus would be dear, so each
text is first cut into stretches: all starts of strings whose smallest inner hash
is the same. Equal strings have the same smallest hash, so they lie in stretches
of the same name, which meet in one bucket. A stretch whose name occurs once holds no
repeat, unless it repeats itself. Of the others each distinct one enters its bucket's text once,
with a mark if it has copies.

A passage with many different surroundings gives many stretches of one name. The
strings in those are compared one by one instead, by their hashes, which spread
over all buckets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfold.llm.batches import slices
from footfold.llm.blocks import ANSWERS, answer, answers, by_bucket, in_blocks, message
from footfold.llm.hashing import BASES, byte_values, covered, range_hashes, text_bytes, window_hashes
from footfold.llm.names import keeps_underscored
from footfold.llm.suffixes import common_prefixes, suffix_array
from footfold.sources.tables import read_table

INNER = 64
# A name is crowded if more distinct stretches have it, in one block or in all.
CROWD_IN_BLOCK = 64
CROWD = 4096
NAMES = "_bucket int, _block int, names binary, stretches binary"
TEXTS = "_bucket int, _block int, stretches binary, counts binary, sent binary, texts binary, strings binary"
NEW = [T.StructField("kept", T.BinaryType()), *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans"))]


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each run of ``width`` values."""
    done = 1
    while done * 2 <= width:
        hashes, done = np.minimum(hashes[:-done], hashes[done:]), done * 2
    return np.minimum(hashes[: len(hashes) - (width - done)], hashes[width - done :])


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def _found_twice(hashes: np.ndarray, names: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which names occur twice or more in hashes[start:end].

    Names are smallest values, so few hashes are low enough to be one. A name
    above that bound is taken to occur twice.
    """
    bound = np.uint64(2**64 // 16)
    at = np.flatnonzero(hashes < bound)
    values, place = np.unique(hashes[at], return_inverse=True)
    keys = np.sort(place * len(hashes) + at)
    name = np.searchsorted(values, names) * len(hashes)
    return (names >= bound) | (np.searchsorted(keys, name + end) - np.searchsorted(keys, name + start) > 1)


class Block:
    """Stretches of one block of texts; equal ones are kept once, in the order of their hashes."""

    def __init__(self, table: pa.Table, text: str, width: int, buckets: int):
        self.width, self.parts, found = width, [], []
        for batch in table.select([text]).combine_chunks().to_batches():
            for part in slices(batch, text):
                data, bounds = text_bytes(part.column(0))
                found.append(self._stretches(data, bounds))
                self.parts.append((data, bounds))
        empty = np.zeros(0, np.int64)
        columns = list(zip(*found)) or [[]] * 5
        self.start, self.count = (np.concatenate([empty, *columns[i]]) for i in (0, 1))
        names, hashes = (np.concatenate([empty.astype(np.uint64), *columns[i]]) for i in (2, 3))
        self.part = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
        values, first, self.place, copies = np.unique(hashes & ~np.uint64(1), return_index=True, return_inverse=True, return_counts=True)
        itself = np.concatenate([empty.astype(bool), *columns[4]])[first]  # may hold a repeat on its own
        self.first, self.names = first, (names[first] & ~np.uint64(1)) | itself.astype(np.uint64)
        self.stretches = values | (copies > 1).astype(np.uint64)  # the last bit: has copies here
        _, name, size = np.unique(self.names >> np.uint64(1), return_inverse=True, return_counts=True)
        by, turn = np.argsort(name, kind="stable"), np.empty(len(name), np.int64)
        turn[by] = _ranges(np.zeros(len(size), np.int64), size)
        self.crowded, self.buckets = size[name] > CROWD_IN_BLOCK, buckets
        # One stretch over the limit tells the bucket that the name is crowded.
        told = np.flatnonzero(turn <= CROWD_IN_BLOCK)
        order, found, ends = by_bucket(self.names[told], buckets)
        self.order = told[order], found, ends

    def _stretches(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        last = np.maximum(bounds[1:] - self.width + 1, bounds[:-1])
        starts = np.flatnonzero(covered(len(data), bounds[:-1], last))
        if len(starts) == 0:
            return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64, bool))
        values = byte_values()[data]
        inner = window_hashes(values, INNER)
        least = _smallest(inner, self.width - INNER + 1)[starts]
        fresh = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (np.diff(starts) > 1)))
        start, count = starts[fresh], np.diff(np.append(fresh, len(starts)))
        # A text that ends where the next one starts is told apart by the gap of starts between them.
        end = start + count + self.width - INNER
        hashes = range_hashes(values, start, start + count + self.width - 1, BASES[1])
        return start, count, least[fresh], hashes, _found_twice(inner, least[fresh], start, end)

    def send_names(self, number: int) -> pa.Table:
        order, found, bounds = self.order
        packed = {"names": self.names[order], "stretches": self.stretches[order]}
        return message(number, found, {name: [x[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])] for name, x in packed.items()})

    def shared(self, replies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Stretches whose name occurs again, whether to send their text, their buckets and bounds."""
        order, found, bounds = self.order
        again, send = (answers(replies, kind, found, bounds) for kind in (0, 1))
        sizes = np.add.reduceat(again, bounds[:-1], dtype=np.int64) if len(found) else np.zeros(0, np.int64)
        return order[again], send[again], found[sizes > 0], np.append(0, np.cumsum(sizes[sizes > 0]))

    def _text(self, i: int) -> np.ndarray:
        return self.parts[self.part[i]][0][self.start[i] : self.start[i] + self.count[i] + self.width - 1]

    def strings(self, replies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretches with a crowded name, the distinct strings in them, and which string each of their starts begins."""
        order, found, bounds = self.order
        crowded = self.crowded.copy()
        crowded[order] |= answers(replies, 1, found, bounds) & ~answers(replies, 0, found, bounds)
        chosen = np.flatnonzero(crowded)
        first = self.first[chosen]
        count = self.count[first]
        texts = np.concatenate([np.zeros(0, np.uint8), *(self._text(i) for i in first)])
        begin = np.cumsum(count + self.width - 1) - (count + self.width - 1)
        hashes = window_hashes(byte_values()[texts], self.width, BASES[1])[_ranges(begin, count)]
        values, place, copies = np.unique(hashes & ~np.uint64(1), return_inverse=True, return_counts=True)
        several = copies > 1
        several[place[np.repeat((self.stretches[chosen] & np.uint64(1)) == 1, count)]] = True
        return chosen, values | several.astype(np.uint64), place

    def send_texts(self, number: int, replies: pa.Table) -> pa.Table:
        chosen, send, found, bounds = self.shared(replies)
        rows: dict[str, list] = {"stretches": [], "counts": [], "sent": [], "texts": []}
        for a, b in zip(bounds[:-1], bounds[1:]):
            own = chosen[a:b]
            first = self.first[own]
            texts = [self._text(i) for i in first[send[a:b]]]
            rows["stretches"].append(self.stretches[own].tobytes())
            rows["counts"].append(self.count[first].astype(np.int32).tobytes())
            rows["sent"].append(send[a:b].tobytes())
            rows["texts"].append(b"".join(x.tobytes() for x in texts))
        _, strings, _ = self.strings(replies)
        order, places, ends = by_bucket(strings, self.buckets)
        packed = [strings[order[a:b]].tobytes() for a, b in zip(ends[:-1], ends[1:])]
        texts = message(number, found, rows | {"strings": [None] * len(found)})
        return pa.concat_tables([texts, message(number, places, {name: [None] * len(places) for name in rows} | {"strings": packed})])

    def removed(self, replies: pa.Table) -> list[np.ndarray]:
        """For each part, which of its bytes lie in a repeated string."""
        chosen, _, found, bounds = self.shared(replies)
        count = self.count[self.first[chosen]]
        starts = np.append(0, np.cumsum(count))
        flags = answers(replies, 2, found, starts[bounds])
        low = np.full(len(self.stretches), -1)
        low[chosen] = starts[:-1]
        crowded, strings, place = self.strings(replies)
        order, found, bounds = by_bucket(strings, self.buckets)
        again = np.zeros(len(strings), bool)
        again[order] = answers(replies, 3, found, bounds)
        count = self.count[self.first[crowded]]
        low[crowded] = len(flags) + np.cumsum(count) - count
        flags = np.append(flags, again[place])
        held = np.flatnonzero(low[self.place] >= 0)
        result = []
        for number, (data, _) in enumerate(self.parts):
            own = held[self.part[held] == number]
            hit = flags[_ranges(low[self.place[own]], self.count[own])]
            at = _ranges(self.start[own], self.count[own])[hit]
            result.append(covered(len(data), at, at + self.width))
        return result


def _shared_names(table: pa.Table) -> pa.Table:
    """For each block, which of its stretches share their name with another, which it should send, and which have a crowded name."""
    table = table.sort_by("_block")
    names, stretches = ([np.frombuffer(x, np.uint64) for x in table.column(c).to_pylist()] for c in ("names", "stretches"))
    sizes = [len(x) for x in names]
    names, stretches = np.concatenate(names), np.concatenate(stretches)
    _, place, count = np.unique(names >> np.uint64(1), return_inverse=True, return_counts=True)
    again = count > 1
    again[place[((stretches | names) & np.uint64(1)) == 1]] = True
    _, first = np.unique(stretches >> np.uint64(1), return_index=True)
    send = np.zeros(len(names), bool)
    send[first] = True
    crowded = np.bincount(place[send], minlength=len(count)) > CROWD
    pairs, here = np.unique(place * len(sizes) + np.repeat(np.arange(len(sizes)), sizes), return_counts=True)
    crowded[pairs[here > CROWD_IN_BLOCK] // len(sizes)] = True
    again, crowded = (again & ~crowded)[place], crowded[place]
    # Only shared stretches are sent, so for the others the second bit says that the name is crowded.
    return pa.concat_tables([answer(table, 0, again, sizes), answer(table, 1, np.where(again, send, crowded), sizes)])


def _shared_strings(table: pa.Table) -> pa.Table:
    """For each block, which of its strings occur again, there or in another block."""
    strings = [np.frombuffer(x, np.uint64) for x in table.column("strings").to_pylist()]
    sizes, strings = [len(x) for x in strings], np.concatenate(strings)
    _, place, count = np.unique(strings >> np.uint64(1), return_inverse=True, return_counts=True)
    again = count > 1
    again[place[(strings & np.uint64(1)) == 1]] = True
    return answer(table, 3, again[place], sizes)


def repeated_starts(texts: np.ndarray, count: np.ndarray, width: int) -> np.ndarray:
    """For texts of ``count + width - 1`` bytes on end: which starts begin a string that starts again."""
    begin = np.cumsum(count + width - 1) - (count + width - 1)
    starts = _ranges(begin, count)
    order = suffix_array(texts)
    alike = common_prefixes(texts, order)[order] >= width
    group = np.empty(len(texts), np.int64)
    group[order] = np.cumsum(~alike) - 1
    found = group[starts]
    return (np.bincount(found, minlength=len(texts)) > 1)[found] if len(found) else np.zeros(0, bool)


def _repeats(width: int) -> callable:
    def find(table: pa.Table) -> pa.Table:
        alone = pc.is_valid(table.column("strings"))
        parts = (table.filter(pc.invert(alone)), in_texts), (table.filter(alone), _shared_strings)
        return pa.concat_tables([judge(part) for part, judge in parts if len(part)])

    def in_texts(table: pa.Table) -> pa.Table:
        table = table.sort_by("_block")
        unpack = lambda name, kind: [np.frombuffer(x, kind) for x in table.column(name).to_pylist()]
        stretches, count = unpack("stretches", np.uint64), np.concatenate(unpack("counts", np.int32)).astype(np.int64)
        sizes, sent = [len(x) for x in stretches], np.concatenate(unpack("sent", bool))
        stretches = np.concatenate(stretches)
        _, place, copies = np.unique(stretches >> np.uint64(1), return_inverse=True, return_counts=True)
        several = copies > 1
        several[place[(stretches & np.uint64(1)) == 1]] = True
        flags = repeated_starts(np.concatenate(unpack("texts", np.uint8)), count[sent], width)
        flags |= np.repeat(several[place[sent]], count[sent])
        low = np.empty(len(copies), np.int64)
        low[place[sent]] = np.cumsum(count[sent]) - count[sent]
        ends = np.append(0, np.cumsum(sizes))
        spread = flags[_ranges(low[place], count)]
        return answer(table, 2, spread, [int(count[a:b].sum()) for a, b in zip(ends[:-1], ends[1:])])

    return find


@keeps_underscored
def drop_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 200) -> DataFrame:
    """``docs`` with ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans`` in place of ``text``.

    A byte goes if it lies in a string of ``width`` bytes that also starts
    anywhere else, in the same text or another. Strings are judged on the input
    and never cross texts. ``kept`` holds the other bytes on end, which need not be
    valid UTF-8. Null and empty texts give empty ones. ``width`` is over 64. Input
    columns named like a new one are replaced.
    """
    if width <= INNER:
        raise ValueError(f"width must be over {INNER} bytes")
    docs = docs.drop(*(f.name for f in NEW))
    placed, buckets = in_blocks(docs, text, [key, F.octet_length(text)])
    groups = placed.groupBy("_block")
    schema = T.StructType([*(f for f in docs.schema.fields if f.name != text), *NEW])
    names = schema.names

    def send_names(number: tuple, table: pa.Table) -> pa.Table:
        return Block(table, text, width, buckets).send_names(number[0].as_py())

    def send_texts(number: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        return Block(table, text, width, buckets).send_texts(number[0].as_py(), replies)

    def cut(number: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        block = Block(table, text, width, buckets)
        kept, sizes, gone, spans = [], [], [], []
        for (data, bounds), removed in zip(block.parts, block.removed(replies)):
            total = np.append(0, np.cumsum(removed, dtype=np.int64))[bounds]
            begins = removed & ~np.append(False, removed[:-1])
            edges = bounds[:-1][bounds[:-1] < len(data)]
            begins[edges] = removed[edges]
            left = pa.py_buffer(bounds - total), pa.py_buffer(data[~removed])
            kept.append(pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, *left]).cast(pa.binary()))
            sizes.append(np.diff(bounds))
            gone.append(np.diff(total))
            spans.append(np.diff(np.append(0, np.cumsum(begins))[bounds]))
        made = [pa.chunked_array(kept, pa.binary()), *(np.concatenate([np.zeros(0, np.int64), *x]) for x in (sizes, gone, spans))]
        return pa.table([*(table.column(c) for c in names[: -len(NEW)]), *made], names=names)

    shared = groups.applyInArrow(send_names, NAMES).groupBy("_bucket").applyInArrow(_shared_names, ANSWERS)
    texts = groups.cogroup(shared.groupBy("_block")).applyInArrow(send_texts, TEXTS)
    repeats = texts.groupBy("_bucket").applyInArrow(_repeats(width), ANSWERS)
    return groups.cogroup(shared.unionByName(repeats).groupBy("_block")).applyInArrow(cut, schema)


def run_repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and runs removed from each document, with a digest of the rest."""
    cut = drop_repeated_strings(read_table(spark, base, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
