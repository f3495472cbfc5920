"""Classes of near copies by consistent weighted sampling.

A text is the weighted set of its five-word shingles: how often each occurs,
times how rare its words are in the corpus. Each sample of a text picks one
shingle and a level of its weight; two texts pick the same one with the
probability of their weighted Jaccard similarity. Texts that agree in a whole
band of samples are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfold.llm.batches import slices, with_text_columns
from footfold.llm.hashing import BASES, Words, mix, range_hashes, text_bytes, window_hashes, word_hashes, words_of
from footfold.plans.storage import cut_lineage, write_partitioned
from footfold.sources.tables import read_table

SHINGLE = 5
BANDS, ROWS = 10, 4
WORD_SLOTS = 1 << 16
TILE_ROWS, TILE_BYTES = 512, 1 << 23


def word_rarity(docs: DataFrame, text: str) -> np.ndarray:
    """Smoothed inverse document frequency for each of ``WORD_SLOTS`` hashed slots of words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(WORD_SLOTS, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for part in slices(batch, text):
                words = words_of(*text_bytes(part.column(0)))
                slot = (word_hashes(words) % np.uint64(WORD_SLOTS)).astype(np.int64)
                seen += np.bincount(np.unique(words.row * WORD_SLOTS + slot) % WORD_SLOTS, minlength=WORD_SLOTS)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(seen[used], rows))], names=["slot", "count"])

    counted = docs.select(text).mapInArrow(count, "slot long, count long").groupBy("slot").agg(F.sum("count").alias("count"))
    found = counted.toPandas()  # at most WORD_SLOTS + 1 rows
    counts = np.zeros(WORD_SLOTS + 1)
    counts[found["slot"]] = found["count"]
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def weighted_shingles(words: Words, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and weight of each distinct shingle, by row; a shorter text is one shingle."""
    hashes = word_hashes(words)
    rare = np.append(0, np.cumsum(rarity[(hashes % np.uint64(WORD_SLOTS)).astype(np.int64)], dtype=np.float64))
    count = np.diff(words.first)
    whole = window_hashes(hashes, SHINGLE)
    start = np.flatnonzero(np.arange(len(whole)) + SHINGLE <= words.first[1:][words.row[: len(whole)]])
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    low, high = words.first[short], words.first[short + 1]
    row = np.concatenate([words.row[start], short])
    value = np.concatenate([whole[start], range_hashes(hashes, low, high, BASES[0])])
    weight = np.concatenate([(rare[start + SHINGLE] - rare[start]) / SHINGLE, (rare[high] - rare[low]) / (high - low)])
    order = np.lexsort((value, row))
    row, value, weight = row[order], value[order], weight[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(fresh)
    return row[first], value[first], weight[first] * np.diff(np.append(first, len(row)))


@lru_cache(maxsize=1)
def _gamma_values() -> tuple[np.ndarray, np.ndarray]:
    """Evenly likely values of a Gamma(2, 1) variable, and their logarithms."""
    x = np.linspace(0, 40, 400_001)
    values = np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + x) * np.exp(-x), x)
    return values.astype(np.float32), np.log(values).astype(np.float32)


def samples(row: np.ndarray, shingle: np.ndarray, weight: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that have shingles, and ``count`` consistent weighted samples of each."""
    first = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else np.zeros(0, np.int64)
    gamma, log_gamma = _gamma_values()
    chosen = np.zeros((len(first), count), np.int64)
    step = 1 << 15  # short runs of whole rows stay in the processor's cache
    edges = np.append(first, len(row))
    groups = np.flatnonzero(np.append(True, np.diff(first // step) > 0)) if len(first) else []
    for low, high in zip(groups, np.append(groups[1:], len(first)) if len(first) else []):
        part = slice(edges[low], edges[high])
        log_weight, base, starts = np.log(weight[part]).astype(np.float32), shingle[part], first[low:high] - edges[low]
        for k in range(count):
            bits = mix(base ^ np.uint64((0x9E3779B97F4A7C15 * (k + 1)) & (2**64 - 1)))
            r = gamma[(bits & np.uint64(0xFFFF)).astype(np.int32)]
            log_c = log_gamma[((bits >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.int32)]
            beta = (bits >> np.uint64(40)).astype(np.float32) * np.float32(2.0**-24)
            level = np.floor(log_weight / r + beta)
            score = (log_c - r * (level - beta + 1)).view(np.int32)
            score ^= (score >> 31) & 0x7FFFFFFF  # orders like the number it stands for
            name = (bits >> np.uint64(32)) + level.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B1)
            key = (score.astype(np.int64) << 32) | (name & np.uint64(0xFFFFFFFF)).view(np.int64)
            chosen[low:high, k] = np.minimum.reduceat(key, starts)
    return row[first], chosen & 0xFFFFFFFF


def _signature(texts: pa.Array, rarity: np.ndarray) -> dict:
    words = words_of(*text_bytes(texts))
    rows, chosen = samples(*weighted_shingles(words, rarity), BANDS * ROWS)
    bands = np.zeros((len(rows), BANDS), np.uint64)
    for k in range(ROWS):
        bands = mix((bands + chosen[:, k::ROWS].view(np.uint64)) * np.uint64(BASES[0]) + np.arange(BANDS, dtype=np.uint64))
    packed = [None] * len(texts)
    for row, values in zip(rows.tolist(), bands.view(np.int64)):
        packed[row] = values
    hashes = word_hashes(words)
    whole = [range_hashes(hashes, words.first[:-1], words.first[1:], base).view(np.int64) for base in BASES]
    return {"_low": whole[0], "_high": whole[1], "_bands": pa.array(packed, pa.list_(pa.int64()))}


def _find_links(rarity: object, threshold: float) -> Callable[[tuple, pa.Table], pa.Table]:
    """Links among the texts of one tile, and the texts that stay apart from the bucket's first one.

    Every text marked ``_asks`` is compared in full with all others of the tile,
    but for those that links already tie to the bucket's first text. Of all links
    found, a spanning forest is returned. ``two`` is null for a text left apart.
    """

    def find(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("_id")
        parts, count = [], 0
        for batch in table.select(["_text"]).to_batches():
            for part in slices(batch, "_text"):
                row, value, weight = weighted_shingles(words_of(*text_bytes(part.column(0))), rarity.value)
                parts.append((row + count, value, weight))
                count += part.num_rows
        row, value, weight = (np.concatenate(x) for x in zip(*parts))
        codes, total = np.unique(value, return_inverse=True)[1], np.bincount(row, weight, minlength=count)
        bounds, own = np.searchsorted(row, np.arange(count + 1)), np.zeros(len(codes))
        ids, tied = table.column("_id").to_numpy(), table.column("_tied").to_numpy()
        group, one, two = np.where(tied, -1, np.arange(count)), [], []
        asking = np.flatnonzero(table.column("_asks").to_numpy())
        for text in asking:
            if group[text] == -1 and not tied[text]:
                continue
            mine = slice(bounds[text], bounds[text + 1])
            own[codes[mine]] = weight[mine]
            shared = np.bincount(row, np.minimum(own[codes], weight), minlength=count)
            own[codes[mine]] = 0
            alike = np.flatnonzero((shared > 0) & (shared >= threshold * (total + total[text] - shared)))
            reached, at = np.unique(group[alike], return_index=True)
            others = alike[at[reached != group[text]]]
            one += [ids[text]] * len(others)
            two += ids[others].tolist()
            if len(others):
                group[np.isin(group, reached)] = reached[0]
        apart = ids[asking[group[asking] != -1]]
        ends = pa.array([*two, *[None] * len(apart)], pa.int64())
        names = ["_bucket", "one", "two"]
        return pa.table([pa.array([key[0].as_py()] * len(ends), pa.int64()), pa.array([*one, *apart], pa.int64()), ends], names=names)

    return find


def bucket_links(members: DataFrame, texts: DataFrame, rarity: object, threshold: float, rows: int = TILE_ROWS) -> DataFrame:
    """Links ``one``, ``two`` that connect all texts of a bucket which a chain of similar texts connects.

    ``members`` has ``_bucket`` and ``_id``. Buckets are cut into tiles of about
    ``rows`` texts and ``TILE_BYTES``. Each tile also holds the bucket's first text,
    which ties most copies together. Only the texts of larger buckets that stay
    apart from it in their own tile then go through the bucket's other tiles.
    """
    spark = members.sparkSession
    sized = members.join(texts.select("_id", F.octet_length("_text").alias("_bytes")), "_id")
    marks = [F.bit_xor(F.xxhash64("_id")).alias("_mark"), F.bit_xor(F.xxhash64("_id", F.lit(1))).alias("_mark2")]
    tiles = F.ceil(F.greatest(F.count("*") / rows, F.sum("_bytes") / TILE_BYTES)).cast("int").alias("_tiles")
    buckets = sized.groupBy("_bucket").agg(F.min("_id").alias("_first"), F.count("*").alias("_size"), tiles, *marks)
    buckets = buckets.groupBy("_first", "_size", "_mark", "_mark2").agg(F.min(F.struct("_bucket", "_tiles")).alias("_one"))
    buckets = buckets.select("_one.*", "_first")  # buckets of the same texts count once
    is_first = F.col("_id") == F.col("_first")
    tile = F.pmod(F.xxhash64("_id"), F.col("_tiles")).cast("int")
    placed = cut_lineage(spark, members.join(buckets, "_bucket").select("_bucket", "_id", "_tiles", is_first.alias("_tied"), tile.alias("_tile")))
    everywhere = F.when(F.col("_tied"), F.sequence(F.lit(0), F.col("_tiles") - 1)).otherwise(F.array("_tile"))
    near = placed.select("_bucket", "_id", "_tied", F.lit(True).alias("_asks"), F.explode(everywhere).alias("_tile"))
    find, schema = _find_links(rarity, threshold), "_bucket long, one long, two long"
    found = cut_lineage(spark, near.join(texts, "_id").groupBy("_bucket", "_tile").applyInArrow(find, schema))
    links = found.where("two is not null").select("one", "two")
    large = placed.where("_tiles > 1")
    apart = found.where("two is null").select("_bucket", F.col("one").alias("_id")).join(large, ["_bucket", "_id"], "left_semi")
    apart = cut_lineage(spark, apart)
    if apart.isEmpty():
        return links
    parts = apart.groupBy("_bucket").agg(F.ceil(F.count("*") / rows).cast("int").alias("_parts"))
    asking = apart.join(parts, "_bucket").join(large.select("_bucket", "_tiles").distinct(), "_bucket")
    part = F.pmod(F.xxhash64("_id", F.lit(2)), F.col("_parts")).cast("int").alias("_part")
    asking = asking.select("_bucket", "_id", F.lit(False).alias("_tied"), F.lit(True).alias("_asks"), part, F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)).alias("_tile"))
    others = large.join(parts, "_bucket").join(apart.withColumn("_apart", F.lit(True)), ["_bucket", "_id"], "left")
    others = others.select("_bucket", "_id", F.col("_apart").isNull().alias("_tied"), F.lit(False).alias("_asks"), F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"), "_tile")
    far = asking.unionByName(others).join(texts, "_id").groupBy("_bucket", "_part", "_tile").applyInArrow(find, schema)
    return links.union(cut_lineage(spark, far.where("two is not null").select("one", "two")))


def smallest_connected(links: DataFrame) -> DataFrame:
    """For each id with a link, the smallest id that a chain of links reaches: ``id`` and ``smallest``.

    Every round links each id to the smallest of its neighbours, and those
    neighbours to it, until all links point at one id.
    """
    spark = links.sparkSession
    edges, before = links.select(F.greatest("one", "two").alias("id"), F.least("one", "two").alias("to")).where("id > to").distinct(), None
    while True:
        both = edges.union(edges.select("to", "id"))
        least = both.groupBy("id").agg(F.least(F.min("to"), F.col("id")).alias("least"))
        far = both.join(least, "id").where("to > id").select(F.col("to").alias("id"), F.col("least").alias("to"))
        far = far.where("id > to").distinct()
        least = far.groupBy("id").agg(F.min("to").alias("least"))
        near = far.join(least, "id").select(F.col("to").alias("id"), F.col("least").alias("to")).union(least).where("id > to").distinct()
        edges = cut_lineage(spark, near)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).collect()[0]
        if state == before:
            return edges.select("id", F.col("to").alias("smallest"))
        before = state


def classes_of_rows(rows: DataFrame, threshold: float) -> DataFrame:
    """For each row of a written table with ``_row``, ``_id`` and ``_text``: ``_row``, ``_id`` and its class's ``_best``.

    ``_row`` differs from row to row. ``_best`` is the ``_id`` and ``_row`` of the
    row with the smallest id in the class; rows without an id come last.
    """
    spark = rows.sparkSession
    rarity = spark.sparkContext.broadcast(word_rarity(rows, "_text"))
    fields = [T.StructField("_low", T.LongType()), T.StructField("_high", T.LongType()), T.StructField("_bands", T.ArrayType(T.LongType()))]
    signed = with_text_columns(rows.select("_row", "_id", "_text"), lambda texts: _signature(texts, rarity.value), fields, "_text")
    signed = cut_lineage(spark, signed.drop("_text"))
    usable = signed.where("_bands is not null")
    rank = F.struct(F.col("_id").isNull().alias("_none"), "_id", "_row")
    same = usable.groupBy("_low", "_high").agg(F.min(F.struct("_row", "_bands")).alias("_one"), F.min(rank).alias("_best"))
    same = cut_lineage(spark, same.select("_low", "_high", "_one.*", "_best"))
    buckets = same.select(F.col("_row").alias("_id"), F.posexplode("_bands").alias("_band", "_value"))
    members = buckets.select("_id", F.xxhash64("_band", "_value").alias("_bucket"))
    shared = members.groupBy("_bucket").agg(F.count("*").alias("_size")).where("_size > 1")
    members = cut_lineage(spark, members.join(shared, "_bucket", "left_semi"))
    texts = rows.select(F.col("_row").alias("_id"), "_text").join(members.select("_id").distinct(), "_id", "left_semi")
    joined = smallest_connected(bucket_links(members, cut_lineage(spark, texts), rarity, threshold))
    grouped = same.join(joined, same["_row"] == joined["id"], "left").select("_low", "_high", "_best", F.coalesce("smallest", "_row").alias("_group"))
    best = grouped.groupBy("_group").agg(F.min("_best").alias("_best"))
    classes = grouped.drop("_best").join(best, "_group").select("_low", "_high", "_best")
    alone = signed.where("_bands is null").select("_row", "_id", rank.alias("_best"))
    return usable.join(classes, ["_low", "_high"]).select("_row", "_id", "_best").union(alone)


def near_copy_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: its ``key`` and ``class_id``, the smallest key among its near copies.

    Two texts are near copies if the weighted Jaccard similarity of their
    five-word shingles is ``threshold`` or more; a class also joins texts linked
    through others. Texts with equal words are always of one class. Null texts
    and texts without words stand alone. Rows of one key with different texts
    are compared each by its own text. The class is null if no row of it has a key.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(key).cast("long").alias("_id"), F.col(text).alias("_text"))
    rows = write_partitioned(docs.sparkSession, rows, "near-copy-texts")
    return classes_of_rows(rows, threshold).select(F.col("_id").alias(key), F.col("_best._id").alias("class_id"))


def run_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Class of near copies of every document."""
    return near_copy_classes(read_table(spark, base, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pipeline stage: of each class of near copies, the row with the smallest id.

    That holds for repeated rows and for rows without an id too; of equal ids any one row stays.
    """
    row = "_row"
    while row in docs.columns:
        row += "_"
    docs = write_partitioned(spark, docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    classes = classes_of_rows(docs.select(F.col(row).alias("_row"), F.col("doc_id").cast("long").alias("_id"), F.col("text").alias("_text")), 0.8)
    copies = classes.where("_row <> _best._row").select(F.col("_row").alias(row))
    return docs.join(copies, row, "left_anti").drop(row)
