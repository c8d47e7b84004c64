"""Isolation forests per category (Liu, Ting and Zhou, 2008) as Spark jobs.

Every tree draws its ψ = min(256, n) rows from all rows of its category. One hash of a row decides which
trees it is offered to, before any copy of it is made, and ``groupBy(category, tree).applyInPandas`` grows each
tree from its rows. Tasks then pack each category's trees into flat arrays, which are small (at most
``trees × 511`` nodes) and are broadcast once for each model; rows are scored where they lie. The 5th
percentile of the scores is exact: a fine sketch brackets it, and only the distinct scores inside the
bracket are gathered, with their counts, to interpolate.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.money import cents, money_from_cents
from vitrine.functions.ranking import top_k
from vitrine.session import bounded_broadcast, ship_package, work_partitions
from vitrine.sources.versions import publish_version

FEATURE_COLUMNS = ["z_price", "z_discount", "z_spread", "z_coverage"]
N_TREES = 100
MAX_SAMPLES = 256
SEED = 42
CONTAMINATION = 0.05
EULER_GAMMA = 0.5772156649

FOREST_SCHEMA = (
    "category STRING, tree INT, psi INT, feature ARRAY<INT>, threshold ARRAY<DOUBLE>, "
    "left_child ARRAY<INT>, right_child ARRAY<INT>, size ARRAY<INT>"
)
#: Bytes of packed forests broadcast at once (about 700 forests of 100 full trees); more categories are
#: scored in several passes.
MAX_BROADCAST_BYTES = 1 << 30


def average_path_length(n: np.ndarray | float) -> np.ndarray:
    """Expected path length of an unsuccessful search in a binary search tree of ``n`` points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    m = n[big]
    out[big] = 2.0 * (np.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m
    return out


def _tree_seed(seed: int, category: str, tree: int) -> list[int]:
    digest = hashlib.sha256(category.encode("utf-8")).digest()
    return [seed, tree, int.from_bytes(digest, "little")]


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> tuple[list, list, list, list, list]:
    """One isolation tree on the rows of ``x``: random feature, uniform split, stop at ``max_depth``."""
    feature, threshold, left, right, size = [], [], [], [], []
    stack = [(np.arange(len(x)), 0, -1, False)]
    while stack:
        rows, depth, parent, is_right = stack.pop()
        node = len(feature)
        if parent >= 0:
            (right if is_right else left)[parent] = node
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(len(rows))
        if depth >= max_depth or len(rows) <= 1:
            continue
        sub = x[rows]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        varying = np.flatnonzero(hi > lo)
        if len(varying) == 0:
            continue
        f = int(rng.choice(varying))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] <= t
        feature[node], threshold[node] = f, t
        stack.append((rows[~go_left], depth + 1, node, True))
        stack.append((rows[go_left], depth + 1, node, False))
    return feature, threshold, left, right, size


def _fit_tree(key: tuple, pdf: pd.DataFrame, seed: int) -> pd.DataFrame:
    category, tree = key[0], int(key[1])
    x = pdf.sort_values("id", kind="mergesort")[FEATURE_COLUMNS].to_numpy(dtype=float)
    max_depth = int(math.ceil(math.log2(max(len(x), 2))))
    grown = grow_tree(x, np.random.default_rng(_tree_seed(seed, category, tree)), max_depth)
    return pd.DataFrame([(category, tree, len(x), *grown)],
                        columns=["category", "tree", "psi", "feature", "threshold", "left_child", "right_child", "size"])


def offered_rows(scaled: DataFrame, n_trees: int = N_TREES, max_samples: int = MAX_SAMPLES, seed: int = SEED) -> DataFrame:
    """``scaled`` rows with each ``tree`` that they are offered to.

    A row is offered to as many trees as gives each tree, on average, a few more rows than twice what it keeps;
    for most rows of a large category that is none, and they are dropped at once. The trees are as many
    steps around the ring of all trees, from a random one, so they differ. A category of any size thus makes about
    ``n_trees × (2 × max_samples + 64)`` copies of rows.
    """
    counts = scaled.groupBy("category").agg(F.count(F.lit(1)).alias("_rows"))
    random = F.xxhash64("id", F.lit(seed), F.lit("trees")).bitwiseAND(F.lit((1 << 52) - 1))
    share = F.lit(float(n_trees * (2 * max_samples + 64))) / F.col("_rows")
    offers = F.least(F.lit(n_trees), F.floor(share + random / float(1 << 52))).cast("int")
    offered = scaled.join(bounded_broadcast(counts), "category").withColumn("_offers", offers).filter(F.col("_offers") > 0)
    step = next(s for s in range(max(1, round(n_trees * 0.382)), 2 * n_trees + 1) if math.gcd(s, n_trees) == 1)
    first = F.xxhash64("id", F.lit(seed), F.lit("first"))
    ring = F.transform(F.sequence(F.lit(0), F.col("_offers") - 1), lambda i: F.pmod(first.bitwiseAND(F.lit((1 << 40) - 1)) + i * step, F.lit(n_trees)).cast("int"))
    return offered.withColumn("tree", F.explode(ring)).drop("_offers", "_rows")


def forest_sample(scaled: DataFrame, n_trees: int = N_TREES, max_samples: int = MAX_SAMPLES, seed: int = SEED) -> DataFrame:
    """For every tree ``max_samples`` random rows of its category, or all rows of a smaller one: those with the
    lowest hashes of row and tree among the rows offered to it."""
    offered = offered_rows(scaled, n_trees, max_samples, seed)
    order = F.xxhash64("id", "tree", F.lit(seed), F.lit("category"))
    return top_k(offered.withColumn("_u", order), ["category", "tree"], [F.col("_u").asc(), F.col("id").asc()], max_samples).drop("_u")


def fit_isolation_forests(scaled: DataFrame, n_trees: int = N_TREES, max_samples: int = MAX_SAMPLES, seed: int = SEED) -> DataFrame:
    """One isolation forest per category on the z-scored features: a table of tree nodes."""
    spark = scaled.sparkSession
    ship_package(spark)
    sample = forest_sample(scaled.select("category", "id", *FEATURE_COLUMNS), n_trees, max_samples, seed)

    def fit(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return _fit_tree(key, pdf, seed)

    return sample.repartition(work_partitions(spark), "category", "tree").groupBy("category", "tree").applyInPandas(fit, FOREST_SCHEMA)


def pack_forests(forests: DataFrame) -> DataFrame:
    """``category, forest``: each category's trees as one block of bytes that ``PackedForest`` reads.

    A tree's nodes are padded to the widest tree's. ``path`` is what a row that ends in a node has come: its
    depth, and the expected rest for the rows left there.
    """
    ship_package(forests.sparkSession)

    def pack(key: tuple, trees: pd.DataFrame) -> pd.DataFrame:
        trees = trees.sort_values("tree")
        shape = (len(trees), trees["feature"].map(len).max())
        columns = {name: np.zeros(shape, kind) for name, kind in _NODE.items()}
        for i, tree in enumerate(trees.itertuples()):
            n, depth = len(tree.feature), np.zeros(len(tree.feature))
            for node in range(n):  # a child always comes after its parent
                if tree.feature[node] >= 0:
                    depth[[tree.left_child[node], tree.right_child[node]]] = depth[node] + 1
            here = np.arange(n)
            leaf = np.asarray(tree.feature) < 0
            columns["feature"][i, :n] = np.where(leaf, 0, tree.feature)
            columns["threshold"][i, :n] = np.where(leaf, np.inf, tree.threshold)
            columns["left"][i, :n] = np.where(leaf, here, tree.left_child)
            columns["right"][i, :n] = np.where(leaf, here, tree.right_child)
            columns["path"][i, :n] = depth + average_path_length(np.asarray(tree.size, float))
        head = np.array([*shape, trees["psi"].iloc[0], max(1, math.ceil(math.log2(max(trees["psi"].iloc[0], 2))))], np.int64)
        return pd.DataFrame({"category": [key[0]], "forest": [head.tobytes() + b"".join(c.tobytes() for c in columns.values())]})

    return forests.groupBy("category").applyInPandas(pack, "category string, forest binary")


#: Arrays of a packed forest. A leaf leads to itself, so every row takes the same number of steps.
_NODE = {"threshold": np.float64, "path": np.float64, "feature": np.int32, "left": np.int32, "right": np.int32}


#: Rows scored at once in a task: every array operation has fixed costs, and a batch holds few rows of each category.
SCORED_AT_ONCE = 1 << 16
#: The lowest ``k`` of 64 bits, for every ``k``.
_LOWEST = np.array([(1 << k) - 1 for k in range(65)], np.uint64)


class PackedForest:
    """One category's trees, made ready for scoring from their block of bytes.

    A tree's leaves are numbered from left to right, one bit each. A row that goes right at a node can't end in the
    leaves to the node's left. So the row ends in the leftmost leaf that none of its four features rules out, and what a
    feature rules out depends only on how many of the tree's thresholds for it are below the row's value.
    """

    def __init__(self, packed: bytes) -> None:
        trees, width, self.psi, _steps = (int(n) for n in np.frombuffer(packed, np.int64, 4))
        at, nodes = 32, {}
        for name, kind in _NODE.items():
            nodes[name] = np.frombuffer(packed, kind, trees * width, at).reshape(trees, width)
            at += trees * width * np.dtype(kind).itemsize
        inner = nodes["left"] != nodes["right"]
        #: All thresholds of each feature, sorted: a value's place among them is looked up once for all trees.
        self.thresholds = [np.sort(nodes["threshold"][inner & (nodes["feature"] == f)]) for f in range(len(FEATURE_COLUMNS))]
        self.trees = [self._tree(*(nodes[name][i] for name in ("feature", "threshold", "left", "right", "path"))) for i in range(trees)]

    def _tree(self, feature: np.ndarray, threshold: np.ndarray, left: np.ndarray, right: np.ndarray, path: np.ndarray) -> tuple[list, list, np.ndarray]:
        """For each feature the place among the tree's own thresholds for every place among all, and the leaves
        left at each of those, in words of 64 bits; then the leaves' paths."""
        leaf = left == np.arange(len(left))
        before = np.concatenate([[0], np.cumsum(leaf)])  # nodes are stored with a left branch before the right one
        inner = np.flatnonzero(left != right)
        inner = inner[np.argsort(threshold[inner])]
        starts = np.arange(0, leaf.sum(), 64)[:, None]
        places, remaining = [], []
        for f, every in enumerate(self.thresholds):
            own = inner[feature[inner] == f]
            ruled_out = _LOWEST[np.clip(before[right[own]] - starts, 0, 64)] ^ _LOWEST[np.clip(before[left[own]] - starts, 0, 64)]
            remaining.append(np.bitwise_and.accumulate(np.hstack([np.full_like(starts, _LOWEST[64], np.uint64), ~ruled_out]), axis=1))
            places.append(np.searchsorted(threshold[own], np.append(every, np.inf)).astype(np.min_scalar_type(len(own))))
        return places, remaining, path[leaf]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Raw isolation scores ``−2^(−mean path / c(ψ))`` of the rows of ``x``."""
        among_all = [every.searchsorted(values) for every, values in zip(self.thresholds, np.ascontiguousarray(x.T))]
        paths = np.empty((len(self.trees), len(x)))
        for tree, (places, remaining, path) in enumerate(self.trees):
            own = [place.take(at) for place, at in zip(places, among_all)]
            end = np.zeros(len(x), np.int64)
            for word in reversed(range(len(remaining[0]))):
                leaves = remaining[0][word].take(own[0])
                for masks, at in zip(remaining[1:], own[1:]):
                    leaves &= masks[word].take(at)
                _, lowest = np.frexp((leaves & (~leaves + np.uint64(1))).astype(float))
                end = np.where(leaves != 0, lowest + (64 * word - 1), end)
            paths[tree] = path.take(end)
        return -np.power(2.0, -np.ascontiguousarray(paths.T).mean(axis=1) / average_path_length(np.array([float(self.psi)]))[0])


def gathered(batches: Iterator[pd.DataFrame], rows: int = SCORED_AT_ONCE) -> Iterator[list[pd.DataFrame]]:
    """The batches in lists of at least ``rows`` rows together, except for the last one."""
    some, n = [], 0
    for pdf in batches:
        some.append(pdf)
        n += len(pdf)
        if n >= rows:
            yield some
            some, n = [], 0
    if some:
        yield some


class Forests:
    """Forests ready for scoring: packed by tasks and broadcast in parts of bounded size, once for all the
    tables that are scored with them."""

    def __init__(self, forests: DataFrame) -> None:
        spark = forests.sparkSession
        packed = publish_version(spark, pack_forests(forests), "packed-forests")
        self.parts = (packed.agg(F.sum(F.length("forest"))).first()[0] or 0) // MAX_BROADCAST_BYTES + 1
        self.broadcasts = [spark.sparkContext.broadcast({r["category"]: bytes(r["forest"]) for r in packed.filter(self.part() == i).collect()})
                           for i in range(self.parts)]

    def part(self) -> Column:
        """The broadcast that holds a row's category."""
        return F.pmod(F.xxhash64("category"), F.lit(self.parts))


def raw_scores(scaled: DataFrame, forests: DataFrame | Forests, keep: list[str] | None = None) -> DataFrame:
    """Raw isolation score of every row of ``scaled`` under its category's forest (NULL if none).

    ``keep`` names columns carried through unchanged (default: id and category), so callers need no
    join back to the scored rows.
    """
    ship_package(scaled.sparkSession)
    keep = keep or ["id", "category"]
    forests = forests if isinstance(forests, Forests) else Forests(forests)
    source = scaled.select(*dict.fromkeys([*keep, "category", *FEATURE_COLUMNS]))
    parts = [_score_part(source if forests.parts == 1 else source.filter(forests.part() == i), shared, keep) for i, shared in enumerate(forests.broadcasts)]
    return reduce(DataFrame.union, parts)


def _score_part(scaled: DataFrame, shared: Broadcast, keep: list[str]) -> DataFrame:
    # Money columns cross to Python as whole cents: Arrow moves longs far cheaper than decimals.
    money = [f.name for f in scaled.select(*keep).schema.fields if isinstance(f.dataType, T.DecimalType)]
    source = scaled.select(*[cents(F.col(c)).alias(c) if c in money else F.col(c) for c in scaled.columns])
    out_schema = T.StructType([*source.select(*keep).schema.fields, T.StructField("raw", T.DoubleType())])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table: dict[str, PackedForest] = {}
        for some in gathered(batches):
            cats = np.concatenate([pdf["category"].to_numpy() for pdf in some])
            x = np.concatenate([pdf[FEATURE_COLUMNS].to_numpy(dtype=float) for pdf in some])
            out = np.full(len(x), np.nan)
            for cat in pd.unique(cats):
                if cat in shared.value:
                    if cat not in table:
                        table[cat] = PackedForest(shared.value[cat])
                    rows = np.flatnonzero(cats == cat)
                    for part in np.array_split(rows, len(rows) // 4096 + 1):
                        out[part] = table[cat].score(x[part])
            for pdf, raw in zip(some, np.split(out, np.cumsum([len(pdf) for pdf in some])[:-1])):
                yield pdf[keep].assign(raw=raw)

    scored = source.mapInPandas(score, out_schema)
    return scored.select(*[money_from_cents(F.col(c)).alias(c) if c in money else F.col(c) for c in keep], "raw")


def exact_percentile(df: DataFrame, group: str, value: str, p: float, accuracy: int = 1_000_000) -> DataFrame:
    """Exact ``p``-th percentile (linear interpolation) of ``value`` per ``group``, in bounded memory.

    A ``percentile_approx`` sketch brackets ranks ``k`` and ``k + 1`` (k = floor(p·(n−1))) within
    its guaranteed rank error; only the distinct values inside the bracket are gathered, each with its
    count, so neither a large group nor many equal values make a large list.
    """
    eps = 2.0 / accuracy
    stats = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [max(0.0, p - eps), min(1.0, p + eps)], accuracy).alias("_b"),
        F.min(value).alias("_min"), F.max(value).alias("_max"),
    ).select(group, "n", F.coalesce(F.col("_b")[0], F.col("_min")).alias("lo"),
             F.coalesce(F.col("_b")[1], F.col("_max")).alias("hi"))
    pos = (F.col("n") - 1) * F.lit(p)
    stats = stats.withColumn("k", F.floor(pos).cast("long")).withColumn("frac", pos - F.floor(pos))
    joined = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("c")).join(bounded_broadcast(stats), group)
    inside = (F.col(value) >= F.col("lo")) & (F.col(value) <= F.col("hi"))
    part = joined.groupBy(group, "n", "k", "frac", "lo", "hi").agg(
        F.coalesce(F.sum(F.when(F.col(value) < F.col("lo"), F.col("c"))), F.lit(0)).alias("below"),
        F.max(F.when(F.col(value) < F.col("lo"), F.col(value))).alias("prev"),
        F.min(F.when(F.col(value) > F.col("hi"), F.col(value))).alias("next"),
        F.sort_array(F.collect_list(F.when(inside, F.struct(F.col(value).alias("v"), "c")))).alias("vals"),
    )

    def at(rank: Column) -> Column:
        """The value of 0-based ``rank`` in the whole group."""
        start = F.struct(F.col("below").alias("seen"), F.lit(None).cast("double").alias("v"))
        found = F.aggregate("vals", start, lambda done, x: F.struct(
            (done.seen + x.c).alias("seen"), F.when(done.v.isNull() & (rank < done.seen + x.c), x.v).otherwise(done.v).alias("v")))
        return F.when(rank < F.col("below"), F.col("prev")).otherwise(F.coalesce(found["v"], F.col("next")))

    v0 = at(F.col("k"))
    v1 = F.when(F.col("k") + 1 < F.col("n"), at(F.col("k") + 1)).otherwise(v0)
    return part.select(group, (v0 + (v1 - v0) * F.col("frac")).alias("percentile"))


def category_thresholds(raw: DataFrame, contamination: float = CONTAMINATION) -> DataFrame:
    """Per category the ``contamination`` quantile of the raw scores (the outlier threshold)."""
    return exact_percentile(raw.filter(F.col("raw").isNotNull()), "category", "raw", contamination)


def scoring_gates(scaled: DataFrame, min_table_rows: int = 10, min_category_rows: int = 5) -> DataFrame:
    """Per category whether it is scored: the table has 10 rows or more and the category 5 or more."""
    sizes = scaled.groupBy("category").agg(F.count(F.lit(1)).alias("cat_rows"))
    total = scaled.agg(F.count(F.lit(1)).alias("total"))
    return sizes.crossJoin(F.broadcast(total)).select(
        "category", ((F.col("total") >= min_table_rows) & (F.col("cat_rows") >= min_category_rows)).alias("scorable")
    )


def label_scores(raw: DataFrame, model: DataFrame, keep: list[str]) -> DataFrame:
    """Labels from raw scores with a per-category ``model`` table (``percentile``, ``scorable``):
    −1 below the category threshold, 1 otherwise, 0 where the category is not scored."""
    out = raw.join(bounded_broadcast(model.select("category", "percentile", "scorable")), "category", "left")
    scorable = F.coalesce(F.col("scorable"), F.lit(False)) & F.col("raw").isNotNull() & F.col("percentile").isNotNull()
    score = F.when(scorable, F.col("raw") - F.col("percentile")).otherwise(F.lit(0.0))
    label = F.when(~scorable, 0).when(score < 0, -1).otherwise(1).cast("int")
    return out.select(*keep, label.alias("anomaly"), score.alias("anomaly_score"))


def score_anomalies(scaled: DataFrame, forests: DataFrame, contamination: float = CONTAMINATION,
                    min_table_rows: int = 10, min_category_rows: int = 5, keep: list[str] | None = None) -> DataFrame:
    """Label every row: −1 when its score is below its category's ``contamination`` quantile, else 1.

    ``anomaly_score`` is the raw score minus that quantile. Rows of a table under 10 rows or of a
    category under 5 get label 0 and score 0.0.
    """
    keep = list(dict.fromkeys(["id", "category"] + (keep or [])))
    raw = publish_version(scaled.sparkSession, raw_scores(scaled, forests, keep), "scores")
    model = category_thresholds(raw, contamination).join(
        scoring_gates(scaled, min_table_rows, min_category_rows), "category", "right"
    )
    return label_scores(raw, model, keep)
