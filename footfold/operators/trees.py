"""Boosted-tree goal models stored as node tables: scoring and attribution.

A model is a table with one row per node (``tree_id``, ``node_id``, split
``feature`` with a numeric ``threshold`` or a list of ``categories``,
``missing_goes_left``, children, ``leaf_value`` in log-odds and ``cover``).

Scoring compiles every tree into one nested ``CASE WHEN`` column expression,
so the model runs inside whole-stage codegen on the executors and the rows
never leave the JVM. Only the model itself, whose size is checked, is read on
the driver.

Attribution (path-dependent tree SHAP) needs per-row arithmetic over leaf
paths that Spark has no built-in for, so it runs in ``mapInPandas``: Arrow
batches of feature rows, vectorised with NumPy, with the small model shipped
in the closure. For one leaf with value ``v`` and the distinct features ``j``
on its path, let ``z_j`` be the product of cover fractions along the path at
splits on ``j`` and ``o_j`` be 1 when the row meets all of the path's
conditions on ``j``. The leaf's share of the tree's game is
``v * prod_{j in S} o_j * prod_{j not in S} z_j``, whose Shapley value for
feature ``i`` is ``v (o_i - z_i) * integral_0^1 prod_{j != i} (t o_j + (1 - t) z_j) dt``.
The integrand is a polynomial, so Gauss-Legendre quadrature is exact. Pairwise
interaction values follow the same way with ``(o_i - z_i)(o_j - z_j) / 2``.
See Lundberg et al. (2020), "From local explanations to global understanding
with explainable AI for trees".
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfold.operators.features import FEATURES
from footfold.sources.tables import GOAL_MODEL_NODES, read_table

# Largest model read onto the driver for compiling.
MAX_MODEL_NODES = 200_000


@dataclass
class Node:
    feature: str | None
    threshold: float | None
    categories: tuple[str, ...] | None
    missing_left: bool
    left: int | None
    right: int | None
    value: float | None
    cover: float


@dataclass
class Tree:
    tree_id: int
    nodes: dict[int, Node]


@dataclass
class Leaf:
    value: float
    # feature -> (cover fraction product z, list of conditions on the feature)
    conds: dict[str, tuple[float, list[tuple[str, object, bool]]]] = field(default_factory=dict)


@dataclass
class TreeModel:
    trees: list[Tree]

    @property
    def features(self) -> list[str]:
        return sorted({n.feature for t in self.trees for n in t.nodes.values() if n.feature})

    def subset(self, tree_ids: set[int]) -> "TreeModel":
        return TreeModel([t for t in self.trees if t.tree_id in tree_ids])


def model_from_nodes(nodes: DataFrame) -> TreeModel:
    """Read a node table (deduplicated by tree and node) into a model on the driver."""
    nodes = nodes.dropDuplicates(["tree_id", "node_id"])
    n = nodes.count()
    if n > MAX_MODEL_NODES:
        raise ValueError(f"model has {n} nodes, more than {MAX_MODEL_NODES}")
    trees: dict[int, dict[int, Node]] = {}
    for r in nodes.collect():
        cats = tuple(r["categories"]) if r["categories"] is not None else None
        trees.setdefault(int(r["tree_id"]), {})[int(r["node_id"])] = Node(
            feature=r["feature"],
            threshold=r["threshold"],
            categories=cats,
            missing_left=bool(r["missing_goes_left"]) if r["missing_goes_left"] is not None else False,
            left=r["left_child"],
            right=r["right_child"],
            value=r["leaf_value"],
            cover=float(r["cover"]),
        )
    return TreeModel([Tree(t, _repaired(trees[t])) for t in sorted(trees)])


def _repaired(nodes: dict[int, Node]) -> dict[int, Node]:
    """Make every path end in a leaf with a value.

    A leaf without a value adds nothing to the margin, and so does a branch
    whose child is missing from the table: it gets a new zero leaf with no
    cover. A split with neither threshold nor categories sends every
    non-missing value right.
    """
    out = dict(nodes)
    fresh = -1
    for nid, node in nodes.items():
        if node.feature is None:
            if node.value is None:
                out[nid] = replace(node, value=0.0)
            continue
        for side in ("left", "right"):
            child = getattr(node, side)
            if child is None or child not in nodes:
                out[fresh] = Node(None, None, None, False, None, None, 0.0, 0.0)
                node = replace(node, **{side: fresh})
                fresh -= 1
        out[nid] = node
    if 0 not in out:
        out[0] = Node(None, None, None, False, None, None, 0.0, 0.0)
    return out


def load_goal_model(spark: SparkSession, base: str) -> TreeModel:
    return model_from_nodes(read_table(spark, base, GOAL_MODEL_NODES))


# ---------------------------------------------------------------------------
# Scoring as column expressions.


def _sql_str(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _goes_left_sql(node: Node) -> str:
    col = "`" + node.feature.replace("`", "``") + "`"
    if node.categories is not None:
        test = f"coalesce({col} IN ({', '.join(_sql_str(c) for c in node.categories)}), false)" if node.categories else "false"
    elif node.threshold is None:
        test = "false"
    else:
        test = f"coalesce({col} <= CAST({float(node.threshold)!r} AS DOUBLE), false)"
    return f"CASE WHEN {col} IS NULL THEN {'true' if node.missing_left else 'false'} ELSE {test} END"


def _tree_sql(tree: Tree, node_id: int = 0) -> str:
    node = tree.nodes[node_id]
    if node.feature is None:
        return f"CAST({float(node.value)!r} AS DOUBLE)"
    return (
        f"CASE WHEN {_goes_left_sql(node)} THEN {_tree_sql(tree, node.left)} "
        f"ELSE {_tree_sql(tree, node.right)} END"
    )


def margin_sql(model: TreeModel) -> str:
    """Sum of all trees' leaf values (log-odds) as one SQL expression."""
    if not model.trees:
        return "CAST(0.0 AS DOUBLE)"
    return " + ".join(f"({_tree_sql(t)})" for t in model.trees)


def margin_expr(model: TreeModel) -> Column:
    """The model as one native expression: nested CASE WHEN per tree, summed.

    Built as SQL text and parsed once, which keeps plan construction cheap
    for ensembles with many nodes.
    """
    return F.expr(margin_sql(model))


def probability_expr(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def score(features: DataFrame, model: TreeModel, keys: tuple[str, ...] = ("shot_id",)) -> DataFrame:
    m = margin_expr(model)
    return features.select(*keys, m.alias("margin")).withColumn("probability", probability_expr(F.col("margin")))


# ---------------------------------------------------------------------------
# Attribution.


def _leaves(tree: Tree) -> list[Leaf]:
    out: list[Leaf] = []

    def walk(nid: int, conds: dict):
        node = tree.nodes[nid]
        if node.feature is None:
            leaf = Leaf(float(node.value))
            for f, (z, cs) in conds.items():
                leaf.conds[f] = (z, list(cs))
            out.append(leaf)
            return
        lc, rc = tree.nodes[node.left].cover, tree.nodes[node.right].cover
        for child, is_left in ((node.left, True), (node.right, False)):
            frac = tree.nodes[child].cover / (lc + rc) if (lc + rc) else 0.5
            z, cs = conds.get(node.feature, (1.0, []))
            new = dict(conds)
            new[node.feature] = (z * frac, cs + [(node.feature, node, is_left)])
            walk(child, new)

    walk(0, {})
    return out


def base_value(model: TreeModel) -> float:
    """Expected margin over the cover distribution: v(empty set) summed over trees."""
    total = 0.0
    for t in model.trees:
        for leaf in _leaves(t):
            z = 1.0
            for f, (zf, _) in leaf.conds.items():
                z *= zf
            total += leaf.value * z
    return total


def _meets(node: Node, is_left: bool, col: np.ndarray, isnull: np.ndarray) -> np.ndarray:
    if node.categories is not None:
        left = np.isin(col, np.array(node.categories, dtype=object))
    elif node.threshold is None:
        left = np.zeros(len(col), dtype=bool)
    else:
        with np.errstate(invalid="ignore"):
            left = col.astype(float) <= node.threshold
    left = np.where(isnull, node.missing_left, left)
    return left if is_left else ~left


@dataclass
class CompiledLeaf:
    value: float
    feats: list[str]
    z: np.ndarray
    conds: list[list[tuple[Node, bool]]]


def compile_model(model: TreeModel) -> list[CompiledLeaf]:
    out = []
    for t in model.trees:
        for leaf in _leaves(t):
            feats = sorted(leaf.conds)
            out.append(
                CompiledLeaf(
                    leaf.value,
                    feats,
                    np.array([leaf.conds[f][0] for f in feats], dtype=float),
                    [[(n, is_left) for (_, n, is_left) in leaf.conds[f][1]] for f in feats],
                )
            )
    return out


def _gauss(d: int) -> tuple[np.ndarray, np.ndarray]:
    k = max(1, (d + 2) // 2)
    x, w = np.polynomial.legendre.leggauss(k)
    return (x + 1) / 2, w / 2


def _path_indicators(leaf: CompiledLeaf, cols: dict, nulls: dict, n: int) -> np.ndarray:
    o = np.ones((n, len(leaf.feats)), dtype=float)
    for k, f in enumerate(leaf.feats):
        ok = np.ones(n, dtype=bool)
        for node, is_left in leaf.conds[k]:
            ok &= _meets(node, is_left, cols[f], nulls[f])
        o[:, k] = ok
    return o


def shap_matrix(pdf: pd.DataFrame, leaves: list[CompiledLeaf], features: list[str]) -> np.ndarray:
    """SHAP values (rows x features) of the leaves' game for the rows of ``pdf``."""
    n = len(pdf)
    pos = {f: i for i, f in enumerate(features)}
    cols = {f: pdf[f].to_numpy() for f in features}
    nulls = {f: pd.isna(pdf[f]).to_numpy() for f in features}
    out = np.zeros((n, len(features)), dtype=float)
    for leaf in leaves:
        d = len(leaf.feats)
        if d == 0:
            continue
        o = _path_indicators(leaf, cols, nulls, n)
        z = leaf.z[None, :]
        t, w = _gauss(d)
        # terms[q, r, j] = t_q o_rj + (1 - t_q) z_j
        terms = t[:, None, None] * o[None, :, :] + (1 - t[:, None, None]) * z[None, :, :]
        for k, f in enumerate(leaf.feats):
            others = np.delete(terms, k, axis=2).prod(axis=2) if d > 1 else np.ones((len(t), n))
            integral = (w[:, None] * others).sum(axis=0)
            out[:, pos[f]] += leaf.value * (o[:, k] - leaf.z[k]) * integral
    return out


def interaction_tensor(pdf: pd.DataFrame, leaves: list[CompiledLeaf], features: list[str]) -> np.ndarray:
    """Off-diagonal SHAP interaction values (rows x features x features); diagonal left 0."""
    n = len(pdf)
    pos = {f: i for i, f in enumerate(features)}
    cols = {f: pdf[f].to_numpy() for f in features}
    nulls = {f: pd.isna(pdf[f]).to_numpy() for f in features}
    out = np.zeros((n, len(features), len(features)), dtype=float)
    for leaf in leaves:
        d = len(leaf.feats)
        if d < 2:
            continue
        o = _path_indicators(leaf, cols, nulls, n)
        t, w = _gauss(d)
        terms = t[:, None, None] * o[None, :, :] + (1 - t[:, None, None]) * leaf.z[None, None, :]
        for a in range(d):
            for b in range(a + 1, d):
                rest = np.delete(terms, [a, b], axis=2)
                others = rest.prod(axis=2) if d > 2 else np.ones((len(t), n))
                integral = (w[:, None] * others).sum(axis=0)
                val = 0.5 * leaf.value * (o[:, a] - leaf.z[a]) * (o[:, b] - leaf.z[b]) * integral
                i, j = pos[leaf.feats[a]], pos[leaf.feats[b]]
                out[:, i, j] += val
                out[:, j, i] += val
    return out


def feature_shap_arrays(
    features: DataFrame, model: TreeModel, feature_names: list[str] = FEATURES, key: str = "shot_id"
) -> DataFrame:
    """Per row: ``key``, ``shap`` (array in ``feature_names`` order), ``margin`` and ``base``.

    Only the key and the features the model splits on cross into Python.
    """
    leaves = compile_model(model)
    used = [f for f in feature_names if f in set(model.features)]
    base = base_value(model)
    m = margin_expr(model)
    sel = features.select(key, m.alias("margin"), *used)
    used_pos = [feature_names.index(f) for f in used]
    n_feat = len(feature_names)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            phi = shap_matrix(pdf, leaves, used) if used else np.zeros((len(pdf), 0))
            full = np.zeros((len(pdf), n_feat))
            if used:
                full[:, used_pos] = phi
            yield pd.DataFrame(
                {key: pdf[key], "shap": list(full), "margin": pdf["margin"], "base": np.full(len(pdf), base)}
            )

    return sel.mapInPandas(run, f"{key} string, shap array<double>, margin double, base double")


def shap_interactions(
    features: DataFrame, model: TreeModel, feature_names: list[str] = FEATURES, key: str = "shot_id"
) -> DataFrame:
    """Non-zero pairwise interaction values (both orders, diagonal included) per row."""
    leaves = compile_model(model)
    used = [f for f in feature_names if f in set(model.features)]
    sel = features.select(key, *used)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            n = len(pdf)
            if n == 0 or not used:
                continue
            phi = shap_matrix(pdf, leaves, used)
            inter = interaction_tensor(pdf, leaves, used)
            diag = phi - inter.sum(axis=2)
            idx = np.arange(len(used))
            inter[:, idx, idx] = diag
            r, a, b = np.nonzero(inter)
            names = np.array(used, dtype=object)
            yield pd.DataFrame(
                {
                    key: pdf[key].to_numpy()[r],
                    "feature_a": names[a],
                    "feature_b": names[b],
                    "value": inter[r, a, b],
                }
            )

    return sel.mapInPandas(run, f"{key} string, feature_a string, feature_b string, value double")


def brute_force_shap(model: TreeModel, row: dict, feature_names: list[str]) -> tuple[np.ndarray, float]:
    """Exact Shapley values of the cover-weighted game by enumerating subsets (small models only)."""
    used = [f for f in feature_names if f in set(model.features)]

    def v(sset: frozenset) -> float:
        total = 0.0
        for t in model.trees:
            total += _expect(t, 0, row, sset)
        return total

    m = len(used)
    phi = np.zeros(len(feature_names))
    from itertools import combinations

    for i, f in enumerate(used):
        others = [g for g in used if g != f]
        acc = 0.0
        for k in range(len(others) + 1):
            wgt = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
            for s in combinations(others, k):
                s = frozenset(s)
                acc += wgt * (v(s | {f}) - v(s))
        phi[feature_names.index(f)] = acc
    return phi, v(frozenset())


def _expect(tree: Tree, nid: int, row: dict, sset: frozenset) -> float:
    node = tree.nodes[nid]
    if node.feature is None:
        return float(node.value)
    if node.feature in sset:
        val = row.get(node.feature)
        isnull = val is None or (isinstance(val, float) and math.isnan(val))
        if isnull:
            left = node.missing_left
        elif node.categories is not None:
            left = val in node.categories
        elif node.threshold is None:
            left = False
        else:
            left = float(val) <= node.threshold
        return _expect(tree, node.left if left else node.right, row, sset)
    lc, rc = tree.nodes[node.left].cover, tree.nodes[node.right].cover
    tot = lc + rc
    return (lc * _expect(tree, node.left, row, sset) + rc * _expect(tree, node.right, row, sset)) / tot
