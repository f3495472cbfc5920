"""Exact search for the vectors with the highest inner products, by M-trees.

One more component brings all stored vectors to equal length. A query has 0
there, so the highest inner product is the smallest distance, and a metric tree
can find it. Each tree holds a bounded share of the vectors. Its pages keep a
centre, the radius that covers all below, and every entry's distance to the
centre. The triangle inequality then rules out entries and pages unseen.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfold.plans.storage import cut_lineage
from footfold.sources.tables import read_table

TREE_ROWS = 8192
PAGE = 512
SLACK = 1e-6
EXACT = 2.0**52  # below this, sums of products of whole numbers are exact in doubles
LARGEST = 2**62


@dataclass
class Page:
    """A tree node: entries are rows of the tree's vectors (leaf) or further pages; centers are theirs."""

    center: np.ndarray
    radius: float
    entries: np.ndarray | list[Page]
    centers: np.ndarray
    radii: np.ndarray | None
    to_center: np.ndarray


def build(vectors: np.ndarray, rows: np.ndarray) -> Page:
    """Tree over vectors[rows]; rows split by their nearest of up to ``PAGE`` spread centres."""
    center = vectors[rows].mean(axis=0)
    distance = np.linalg.norm(vectors[rows] - center, axis=1)
    if len(rows) <= PAGE:
        return Page(center, distance.max(initial=0), rows, vectors[rows], None, distance)
    many = min(PAGE, -(-2 * len(rows) // PAGE))
    picked = vectors[rows[np.linspace(0, len(rows) - 1, many).astype(int)]]
    near = np.argmin((picked**2).sum(axis=1) - 2 * vectors[rows] @ picked.T, axis=1)
    if np.bincount(near).max() > len(rows) // 2:  # copies or one dense spot: split evenly
        near = np.arange(len(rows)) * many // len(rows)
    pages = [build(vectors, rows[near == k]) for k in np.unique(near)]
    centers, radii = np.stack([p.center for p in pages]), np.array([p.radius for p in pages])
    return Page(center, distance.max(), pages, centers, radii, np.linalg.norm(centers - center, axis=1))


def whole_products(points: np.ndarray, query: np.ndarray, about: np.ndarray) -> np.ndarray:
    """Exact inner products of 64-bit numbers; those that ``about`` (in doubles) puts beyond ``LARGEST`` are set to it."""
    return np.where(np.abs(about) < LARGEST, points @ query, np.clip(about, -LARGEST, LARGEST).astype(np.int64))


def search(
    root: Page, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int, whole: tuple[np.ndarray, np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of the ``k`` best rows but ``own``; ties go to smaller ids.

    For numbers too large for doubles, ``whole`` has the vectors and the query as 64-bit ones.
    """
    best, scores, limit, lowest = np.zeros(0, np.int64), np.zeros(0, np.int64 if whole else float), np.inf, -np.inf
    slack = SLACK * np.sqrt(vectors[0] @ vectors[0]) if whole else SLACK
    base = query @ query + vectors[0] @ vectors[0]
    start = np.linalg.norm(query - root.center)
    queue, turn = [(start - root.radius, 0, start, root)], 1
    while queue:
        least, _, distance, page = heapq.heappop(queue)
        if least > limit + slack:
            break
        reach = np.abs(distance - page.to_center)
        if page.radii is None:
            near = reach <= limit + slack  # the others need no product
            entries, points = (page.entries, page.centers) if near.all() else (page.entries[near], page.centers[near])
            products = np.rint(points[:, :-1] @ query[:-1])
            if whole:
                products = whole_products(whole[0][entries], whole[1], products)
            rows = np.flatnonzero((products >= lowest) & (ids[entries] != own))
            if len(rows) == 0:
                continue
            best, scores = np.append(best, ids[entries[rows]]), np.append(scores, products[rows])
            if len(best) >= k:
                order = np.lexsort((best, -scores))[:k]
                best, scores = best[order], scores[order]
                lowest = scores[-1]
                limit = np.sqrt(max(0.0, base - 2 * lowest))
            continue
        able = np.flatnonzero(reach - page.radii <= limit + slack)
        to_pages = np.sqrt(((page.centers[able] - query) ** 2).sum(axis=1))
        for i, to_page in zip(able, to_pages):
            if to_page - page.radii[i] <= limit + slack:
                heapq.heappush(queue, (to_page - page.radii[i], turn, to_page, page.entries[i]))
                turn += 1
    return best, scores


def _packed(group: str) -> callable:
    """Rows of a group as one row: ids and vectors in binary columns."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("_id").combine_chunks()
        flat = table.column("_vector").combine_chunks().flatten().to_numpy()
        return pa.table({group: table.column(group)[:1], f"{group}_ids": [table.column("_id").to_numpy().tobytes()], f"{group}_values": [flat.astype(np.int64).tobytes()]})

    return pack


def top_products(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "vector", k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query row: ``query_id, rank, <key>, score``.

    ``vector`` is an array of whole numbers, of one length in all rows. Rows with
    a null key, a null vector or a null component take no part. Queries are the
    rows for which ``is_query`` holds; each is compared with all rows of other
    keys. Ties go to smaller keys. Repeated query rows are answered once. Scores
    are exact up to 2**62 either way; larger ones count as that.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull()))
    usable = cut_lineage(spark, usable.select(F.col(key).cast("long").alias("_id"), F.col(vector).cast("array<long>").alias("_vector"), is_query.alias("_query")))
    longest = F.aggregate("_vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    counted = usable.agg(F.count("*").alias("rows"), F.count_if("_query").alias("queries"), F.max(longest).alias("longest")).collect()[0]
    trees, blocks = (max(1, -(-counted[c] // TREE_ROWS)) for c in ("rows", "queries"))
    part = lambda many: F.pmod(F.xxhash64("_id", "_vector"), F.lit(many)).cast("int")
    layout = lambda group: f"{group} int, {group}_ids binary, {group}_values binary"
    stored = usable.withColumn("tree", part(trees)).groupBy("tree").applyInArrow(_packed("tree"), layout("tree"))
    asked = usable.where("_query").select("_id", "_vector").distinct().withColumn("block", part(blocks))
    asked = asked.groupBy("block").applyInArrow(_packed("block"), layout("block"))
    square = float(counted["longest"] or 0)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, queries = (np.frombuffer(row[f"{name}_ids"], np.int64) for name in ("tree", "block"))
                stored, asks = (np.frombuffer(row[f"{name}_values"], np.int64).reshape(count, -1) for name, count in (("tree", len(ids)), ("block", len(queries))))
                points = stored.astype(float)
                points = np.column_stack([points, np.sqrt(np.maximum(square - (points**2).sum(axis=1), 0))])
                root = build(points, np.arange(len(ids)))
                for number, (own, ask) in enumerate(zip(queries, asks)):
                    best, scores = search(root, points, ids, np.append(ask, 0.0), own, k, (stored, ask) if square >= EXACT else None)
                    same = [np.full(len(best), x) for x in (own, row["block"], number)]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, same), pa.array(best), pa.array(scores.astype(np.int64))], names=["query_id", "block", "number", key, "score"])

    # Each block of queries meets each tree once.
    pairs = stored.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(asked, "block")
    found = pairs.repartition(trees * blocks, "tree", "block").mapInArrow(find, f"query_id long, block long, number long, {key} long, score long")
    order = Window.partitionBy("query_id", "block", "number").orderBy(F.desc("score"), key)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", key, "score")


def run_top_products(spark: SparkSession, base: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the highest inner product, in steps of 1/64."""
    embeddings = read_table(spark, base, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    steps = F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)))
    return top_products(embeddings.select("vec_id", steps.alias("vector")), F.col("vec_id") % 20 == 0)
