"""Grouping of spelling variants: words that differ by one letter, led by the commoner one.

A word is a point: how often each letter occurs in it. One edit moves the point
by at most two, so similar words lie close together whatever their order. Words
of one length are kept in a k-d tree. The upper part of the tree deals them to
pages, and every word also visits the pages whose boxes it may reach by one edit.
Within a page the tree goes on down to small leaves, where the order of letters
decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfold.plans.storage import cut_lineage

LETTERS = "[A-Za-zÀ-ÿ]+"
SLOTS = 32
LEAF_POINTS = 32
PAGE_WORDS, PAGE_LETTERS = 20_000, 4_000_000
MAX_PAGES = 4096
SAMPLE_WORDS, SAMPLE_LENGTH = 100_000, 64
PAIRS_AT_ONCE = 1 << 20
PLACED = "page long, word string, n long, home boolean"
NEAR = "word string, n_near long, near_n long, near string"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_totals(docs: DataFrame, text: str = "text", letters: str = LETTERS) -> DataFrame:
    """Each run of ``letters`` with A-Z in lower case: ``word``, and how often it occurs: ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(letters).findall
        for batch in batches:
            seen = Counter()
            for value in batch.column(0):
                seen.update(find(value.as_py() or ""))
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    runs = docs.select(text).mapInArrow(count, "word string, n long")
    return runs.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))


def letter_table(words: pa.Array, length: int) -> np.ndarray:
    """Code points of words that all have ``length`` letters, one row each."""
    joined = "".join(words.to_pylist()).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, "<u4").reshape(-1, length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How many letters of each row fall in each slot; letters of one alphabet rarely share a slot."""
    rows = np.arange(len(letters))[:, None] * SLOTS
    counts = np.bincount((rows + (letters & (SLOTS - 1))).ravel(), minlength=len(letters) * SLOTS)
    return np.minimum(counts, 2**15 - 1).astype(np.int16).reshape(-1, SLOTS)


def best_split(points: np.ndarray) -> tuple[int, int] | None:
    """Slot and count that halve the points best (count or fewer go low), or None if all are equal."""
    best, found = 0, None
    for slot in np.flatnonzero(points.min(0) < points.max(0)):
        at = int(np.median(points[:, slot]))
        for count in (at - 1, at):
            low = int((points[:, slot] <= count).sum())
            if min(low, len(points) - low) > best:
                best, found = min(low, len(points) - low), (int(slot), count)
    return found


def plan_pages(points: np.ndarray, pages: int) -> list:
    """Upper part of a tree with about ``pages`` leaves: [slot, count, low, high], or [] for a leaf."""
    split = best_split(points) if pages > 1 and len(points) > 1 else None
    if split is None:
        return []
    low = points[:, split[0]] <= split[1]
    share = min(max(1, round(pages * float(low.mean()))), pages - 1)
    return [*split, plan_pages(points[low], share), plan_pages(points[~low], pages - share)]


def number_pages(tree: list, first: int) -> tuple[object, int]:
    """The tree with numbers from ``first`` on as its leaves, and the next free number."""
    if not tree:
        return first, first + 1
    low, after = number_pages(tree[2], first)
    high, after = number_pages(tree[3], after)
    return (tree[0], tree[1], low, high), after


def reached(root: object, split: Callable, points: np.ndarray, gain: int, loss: int) -> Iterator[tuple[object, np.ndarray]]:
    """Leaves of a tree, and the ``points`` that get into each box by at most ``gain`` new and ``loss`` lost letters.

    ``split`` gives a node's slot, count and two children, or None for a leaf.
    """
    none = np.zeros(len(points), np.int16)
    stack = [(root, np.arange(len(points)), none, none, {})]
    while stack:
        node, who, gained, lost, box = stack.pop()
        parts = split(node)
        if parts is None:
            yield node, who
            continue
        slot, count, low, high = parts
        value = points[who, slot]
        least, most = box.get(slot, (0, 2**15 - 1))
        to_low = lost + np.maximum(value - count, 0) - np.maximum(value - most, 0)
        to_high = gained + np.maximum(count + 1 - value, 0) - np.maximum(least - value, 0)
        for child, up, down, bounds in ((low, gained, to_low, (least, count)), (high, to_high, lost, (count + 1, most))):
            near = (up <= gain) & (down <= loss)
            if near.any():
                stack.append((child, who[near], up[near], down[near], box | {slot: bounds}))


def _page_split(node: object) -> tuple | None:
    return node if isinstance(node, tuple) else None


def place_words(trees: dict[int, object]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows for each word's own page (``home``) and for every other page that may hold a similar word.

    Words of a length without a tree share the page of that negative number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.utf8_length(batch.column("word")).to_numpy(zero_copy_only=False)
            pages, rows, homes = [], [], []
            for length in np.unique(lengths).tolist():
                mine = np.flatnonzero(lengths == length)
                points = letter_counts(letter_table(batch.column("word").take(pa.array(mine)), length))
                own = np.full(len(mine), -length)
                for page, who in reached(trees.get(length, -length), _page_split, points, 0, 0):
                    own[who] = page
                for other, gain in ((length, 1), (length - 1, 0)):
                    for page, who in reached(trees.get(other, -other), _page_split, points, gain, 1):
                        pages.append(np.full(len(who), page))
                        rows.append(mine[who])
                        homes.append((own[who] == page) & (other == length))
            if rows:
                taken = batch.select(["word", "n"]).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(pages), pa.int64()), *taken.columns, pa.array(np.concatenate(homes))], names=["page", "word", "n", "home"]
                )

    return run


def _half_names(letters: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers for the first half of ``length`` letters and for the last half. One edit leaves one half as it is."""
    factor = np.cumprod(np.full(length, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
    half = length // 2
    name = lambda part: (part * factor[: part.shape[1]]).sum(1, dtype=np.uint64)
    return name(letters[:, :half]), name(letters[:, letters.shape[1] - (length - half) :])


def one_edit(asking: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Which rows differ by exactly one replaced letter or, if ``asking`` is longer by one, by one letter left out."""
    if asking.shape[1] == members.shape[1]:
        return (asking != members).sum(1) == 1
    before, after = asking[:, :-1] != members, asking[:, 1:] != members
    length = members.shape[1]
    first = np.where(before.any(1), before.argmax(1), length)
    last = np.where(after.any(1), length - 1 - after[:, ::-1].argmax(1), -1)
    return last < first


def similar_pairs(asking: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an asking word and a member one edit apart; members have the same length or one letter less."""
    length = members.shape[1]
    points, targets = letter_counts(asking), letter_counts(members)

    def split(inside: np.ndarray) -> tuple | None:
        found = best_split(targets[inside]) if len(inside) > LEAF_POINTS else None
        if found is None:
            return None
        low = targets[inside, found[0]] <= found[1]
        return *found, inside[low], inside[~low]

    heads, tails = _half_names(asking, length)
    member_heads, member_tails = _half_names(members, length)
    one, two = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for inside, who in reached(np.arange(len(members)), split, points, int(asking.shape[1] == length), 1):
        step = max(1, PAIRS_AT_ONCE // len(inside))
        for part in (who[at : at + step] for at in range(0, len(who), step)):
            alike = (heads[part, None] == member_heads[inside]) | (tails[part, None] == member_tails[inside])
            a, b = np.nonzero(alike)
            a, b = part[a], inside[b]
            near = one_edit(asking[a], members[b])
            one.append(a[near])
            two.append(b[near])
    return np.concatenate(one), np.concatenate(two)


def near_words(key: tuple, table: pa.Table) -> pa.Table:
    """For each word of a page with similar ones there: how many, and the commonest (``near``)."""
    words, home = table.column("word").combine_chunks(), table.column("home").to_numpy(zero_copy_only=False)
    n, lengths = table.column("n").to_numpy(), pc.utf8_length(words).to_numpy(zero_copy_only=False)
    one, two = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if home.any():
        length = int(lengths[home][0])
        members = np.flatnonzero(home)
        letters = letter_table(words.take(pa.array(members)), length)
        for size in (length, length + 1):
            asking = np.flatnonzero(lengths == size)
            a, b = similar_pairs(letter_table(words.take(pa.array(asking)), size), letters)
            one += [asking[a], members[b]][: 1 + (size > length)]
            two += [members[b], asking[a]][: 1 + (size > length)]
    one, two = np.concatenate(one), np.concatenate(two)
    place = np.empty(len(words), np.int64)
    place[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort((place[two], -n[two], one))
    one, two = one[order], two[order]
    first = np.flatnonzero(np.append(True, one[1:] != one[:-1])) if len(one) else one
    counts = np.diff(np.append(first, len(one)))
    near = two[first]
    return pa.table({"word": words.take(pa.array(one[first])), "n_near": counts, "near_n": n[near], "near": words.take(pa.array(near))})


def page_trees(words: DataFrame) -> dict[int, object]:
    """Page trees by word length, fitted on one word in every so many; together at most about ``MAX_PAGES`` pages.

    The sample has between one and two times ``SAMPLE_WORDS`` words, or all if there are fewer.
    """
    total = words.count()
    picked = F.pmod(F.xxhash64("word"), F.lit(max(1, total // SAMPLE_WORDS))) == 0
    sample = words.where(picked & (F.length("word") <= SAMPLE_LENGTH)).select("word").toPandas()["word"]
    trees, page = {}, 0
    for length, same in sample.groupby(sample.str.len()):
        pages = round(min(total / PAGE_WORDS, MAX_PAGES) * len(same) / len(sample))
        trees[int(length)], page = number_pages(plan_pages(letter_counts(letter_table(pa.array(same), int(length))), pages), page)
    return trees


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` that its chain of forms ends in; each round doubles the steps taken."""
    spark = forms.sparkSession
    roots = cut_lineage(spark, forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = cut_lineage(spark, roots.join(further, "root", "left"))
        if moved.where("_next is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("_next", "root").alias("root"))


def group_spellings(words: DataFrame, ratio: float = 5.0) -> DataFrame:
    """The commoner spelling of each word, for distinct, non-empty ``word`` with counts ``n``.

    Two words are near if one inserted, deleted or replaced letter (code point)
    makes one of the other. ``n_near`` counts a word's near words. ``form`` is the
    one with the largest ``n`` (``form_n``), ties to the smaller word, if that is at
    least ``ratio`` times the word's own; else null. ``root`` is the last word of the
    chain of forms, or the word itself. An empty table gives an empty one.
    """
    if ratio <= 1:
        raise ValueError("a form must be commoner than its variants: ratio must be over 1")
    spark = words.sparkSession
    words = cut_lineage(spark, words.select("word", F.col("n").cast("long").alias("n")))
    placed = words.mapInArrow(place_words(page_trees(words)), PLACED)
    size = F.ceil(F.greatest(F.count("*") / PAGE_WORDS / 2, F.sum(F.length("word")) / PAGE_LETTERS)).cast("int")
    parts = placed.where("home").groupBy("page").agg(size.alias("_parts"))
    dealt = placed.join(parts, "page").select("*", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("part"))
    here = F.col("home") & (F.pmod(F.xxhash64("word"), F.col("_parts")) == F.col("part"))
    near = dealt.select("page", "part", "word", "n", here.alias("home")).groupBy("page", "part").applyInArrow(near_words, NEAR)
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("_near"))
    near = near.select("word", "n_near", F.col("_near.near").alias("_form"), (-F.col("_near.col1")).alias("_form_n"))
    led = F.col("_form_n") >= F.col("n") * ratio
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(led, F.col("_form")).alias("form"), F.when(led, F.col("_form_n")).alias("form_n")
    )
    found = cut_lineage(spark, found)
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text: str = "text", letters: str = LETTERS, min_length: int = 6, min_n: int = 5, ratio: float = 5.0) -> DataFrame:
    """``group_spellings`` over the words of whole texts with at least ``min_length`` letters and ``min_n`` occurrences.

    Null and empty texts have no words; repeated rows count each time; other columns are not read.
    """
    words = word_totals(docs, text, letters).where((F.length("word") >= min_length) & (F.col("n") >= min_n))
    return group_spellings(words, ratio)
