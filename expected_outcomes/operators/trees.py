"""Growing a random forest on a 0/1 label from counts, one level of all trees a pass.

Feature values are replaced by the number of their bin. Each pass then counts rows and
hits per tree, node, drawn feature and bin: every task counts its own rows, the counts
are added up per tree, and the best split of each node follows from them. No row is
copied per tree and none moves after the start. Rows are stored as blocks, a few thousand
in one value, so that Spark hands them to each pass at little cost.

How often a row is in a tree's bootstrap sample follows from a hash of the row, the seed
and the tree's number, and counts are whole numbers. So a forest does not depend on how
its rows are stored, its first trees are those of a smaller forest, and its first levels
those of a flatter one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from expected_outcomes.sources.storage import run_folder

#: Rows whose feature values are looked at to place the bins' bounds. All rows are counted.
BOUND_ROWS = 20_000
#: At most as many rows, about, are in a partition.
PARTITION_ROWS = 400_000
#: Rows of a block and trees that are counted at once, which keeps them in a processor's cache.
STEP_ROWS = 10_000
STEP_TREES = 8
#: 16-bit numbers from which on a row is in a sample (at least) once, twice, ...: Poisson's distribution with mean 1.
_TIMES = np.round(65536 * np.cumsum(np.exp(-1) / np.cumprod([1, 1, 2, 3, 4, 5, 6, 7]))).astype(np.uint16)


@dataclass
class Grown:
    """Trees as arrays (tree, node). The children of node i are 2i + 1 and 2i + 2; a row
    goes to the first if its bin of `feature` is at most `cut`. Rows of a leaf above the
    last level (`gain` 0) all go to the first child."""
    bounds: list[np.ndarray]        # per feature, the upper bounds of all bins but the last
    depth: int
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    rows: np.ndarray
    hits: np.ndarray

    def values(self) -> np.ndarray:
        """The share of hits in every node."""
        return self.hits / np.maximum(self.rows, 1)


def _bounds(values: np.ndarray, bins: int) -> np.ndarray:
    """Midpoints between neighbouring values that part them into bins of about equal size."""
    found, counts = np.unique(values, return_counts=True)
    ends = np.arange(len(found) - 1)
    if len(found) > bins:
        wanted = np.arange(1, bins) * len(values) / bins
        ends = np.unique(np.minimum(np.searchsorted(np.cumsum(counts), wanted), len(found) - 2))
    return (found[ends] + found[ends + 1]) / 2


def binned(rows: DataFrame, features: list[str], bounds: list[np.ndarray], kept: list[str]) -> DataFrame:
    """Blocks of rows: the numbers of the bins of all feature values, feature by feature,
    and the values of the columns `kept`, as the bytes of arrays. See `_arrays`."""
    kind = _bin_type(bounds)

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, len(whole), STEP_ROWS):
                batch = whole.slice(begin, STEP_ROWS)
                found = [batch[f].to_numpy(zero_copy_only=False) for f in features]
                if any(np.isnan(x).any() for x in found):
                    raise ValueError("a feature is null or not a number")
                codes = np.stack([np.searchsorted(b, x).astype(kind) for b, x in zip(bounds, found)])
                values = [codes, *(batch[c].to_numpy() for c in kept)]
                yield pa.RecordBatch.from_pydict({n: pa.array([v.tobytes()], pa.binary()) for n, v in zip(["bins", *kept], values)})

    return rows.select(*(F.col(f).cast("double") for f in features), *kept).mapInArrow(
        of_task, ", ".join(f"{n} binary" for n in ["bins", *kept]))


def _bin_type(bounds: list[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, bounds)))


def _arrays(batches: Iterator[pa.RecordBatch], bounds: list[np.ndarray], **kept: type) -> Iterator[list[np.ndarray]]:
    """The arrays of each block: bins (feature, row), then the columns `kept`, by their types."""
    for batch in batches:
        for i in range(len(batch)):
            bins = np.frombuffer(batch["bins"][i].as_buffer(), _bin_type(bounds)).reshape(len(bounds), -1)
            yield [bins, *(np.frombuffer(batch[c][i].as_buffer(), kind) for c, kind in kept.items())]


def _times(row: np.ndarray, trees: int) -> np.ndarray:
    """(tree, row): how often each row is in each tree's bootstrap sample."""
    times = np.zeros((-(-trees // 4), 4, len(row)), np.uint8)
    for four, own in enumerate(times, 1):
        x = row + np.uint64(four * 0x9E3779B97F4A7C15 % 2 ** 64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x ^= x >> np.uint64(shift)
            x *= np.uint64(factor)
        x ^= x >> np.uint64(31)
        drawn, found = x.astype("<u8", copy=False).view("<u2"), np.zeros(4 * len(row), np.uint8)
        for least in _TIMES:
            found += (drawn >= least).view(np.uint8)
        own[:] = found.reshape(-1, 4).T
    return times.reshape(-1, len(row))[:trees]


def _level_nodes(x: np.ndarray, feature: np.ndarray, cut: np.ndarray, level: int) -> np.ndarray:
    """(tree, row): which node of the level each row gets to, from 0. `x` holds the bins
    feature by feature."""
    node = np.zeros((len(feature), x.shape[1]), np.min_scalar_type(2 ** level))
    for above in range(level):
        right = np.zeros(node.shape, bool)
        for i, at in enumerate(range(2 ** above - 1, 2 ** (above + 1) - 1)):
            right |= (x[feature[:, at]] > cut[:, at, None].astype(x.dtype)) & (node == i)
        node += node
        node += right.view(np.uint8)
    return node


def _level_counts(rows: DataFrame, grown: Grown, level: int, drawn: np.ndarray, bins: int) -> DataFrame:
    """(tree, counts): rows and hits per node of the level, drawn feature and bin, by task.

    Bins are small numbers, so a processor compares many of them at once: asking all rows
    about every node is faster than looking up each row's own node.
    """
    trees, nodes, tried = drawn.shape
    bounds, feature, cut = grown.bounds, grown.feature, grown.cut

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((trees, tried, nodes * bins * 2))
        for x, label, row in _arrays(batches, bounds, label=np.int8, row=np.uint64):
            x = x.astype(np.min_scalar_type(2 * bins))
            keys, times = x + x + label.astype(x.dtype), _times(row, trees)
            for first in range(0, trees, STEP_TREES):
                own = slice(first, first + STEP_TREES)
                node = _level_nodes(x, feature[own], cut[own], level)
                found = np.zeros((len(node), tried, len(row)), x.dtype)
                for i in range(nodes):
                    here = keys[drawn[own, i]]
                    here &= -(node == i).astype(x.dtype)[:, None]
                    found |= here
                for tree, (at, key) in enumerate(zip(node, found), first):
                    places, weight = at.astype(np.int64) * (bins * 2) + key, times[tree].astype(float)
                    for k in range(tried):
                        total[tree, k] += np.bincount(places[k], weight, total.shape[2])
        counts = total.reshape(trees, tried, nodes, -1).transpose(0, 2, 1, 3).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"tree": pa.array(range(trees), pa.int32()),
                                          "counts": pa.array([c.tobytes() for c in counts], pa.binary())})

    return rows.mapInArrow(of_task, "tree int, counts binary")


def _splits(counts: np.ndarray, drawn: np.ndarray, split: np.ndarray) -> dict[str, np.ndarray]:
    """The best split of each node, from (node, drawn feature, bin, label) counts. Nodes
    below a leaf, where `split` is false, and those without a useful split send all rows on."""
    n, s = counts.sum(-1).cumsum(-1), counts[..., 1].cumsum(-1)
    rows, hits = n[:, :1, -1:], s[:, :1, -1:]
    # Variance that a split takes away, times the rows.
    gain = s ** 2 / np.maximum(n, 1) + (hits - s) ** 2 / np.maximum(rows - n, 1) - hits ** 2 / np.maximum(rows, 1)
    gain = np.where((n > 0) & (n < rows), gain, 0.0).reshape(len(counts), -1)
    best, own = gain.argmax(1), np.arange(len(counts))
    useful = split & (gain[own, best] > 1e-12 * rows[:, 0, 0])
    k, cut = np.divmod(best, counts.shape[2])
    rows, hits = rows[:, 0, 0], hits[:, 0, 0]
    left, left_hits = np.where(useful, n[own, k, cut], rows), np.where(useful, s[own, k, cut], hits)
    return {"feature": np.where(useful, drawn[own, k], 0), "cut": np.where(useful, cut, counts.shape[2]),
            "gain": np.where(useful, gain[own, best] / np.maximum(rows, 1), 0.0), "rows": rows, "hits": hits,
            "child_rows": np.column_stack([left, rows - left]).ravel(), "child_hits": np.column_stack([left_hits, hits - left_hits]).ravel()}


def grow(train: DataFrame, features: list[str], trees: int, depth: int, seed: int, tried: int, bins: int = 32,
         partitions: int | None = None) -> Grown:
    """Grow `trees` trees of at most `depth` levels of splits on all rows of `train`,
    each on its own bootstrap sample, with `tried` features drawn anew for every node.

    `train` holds the features and a 0/1 `label`. It is read three times, so it should
    be a stored table.
    """
    values, label = [F.col(f).cast("double").alias(f) for f in features], F.col("label").cast("tinyint").alias("label")
    key = F.xxhash64(F.lit(seed), *values, label, *(["id"] if "id" in train.columns else []))
    rows = train.select(*values, label, key.alias("row"))
    total = rows.count()
    if not total:
        raise ValueError("no training rows")
    share = min(1.0, BOUND_ROWS / total)
    looked_at = rows.where(F.pmod(F.xxhash64("row"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))).select(*features).toPandas()
    bounds = [_bounds(looked_at.iloc[:, i].to_numpy(), bins) for i in range(len(features))]
    # As many partitions for each core, so that none waits for the last ones.
    cores = train.sparkSession.sparkContext.defaultParallelism
    codes = binned(rows, features, bounds, ["label", "row"]).repartition(partitions or cores * -(-total // (cores * PARTITION_ROWS))).persist()
    inner, draw = 2 ** depth - 1, np.random.default_rng
    grown = Grown(bounds, depth, *(np.zeros((trees, inner), t) for t in (np.int64, np.int64, float)),
                  *(np.zeros((trees, 2 * inner + 1), np.int64) for _ in range(2)))
    split = np.ones((trees, 1), bool)
    try:
        for level in range(depth):
            nodes, first = 2 ** level, 2 ** level - 1
            drawn = np.stack([draw([seed, tree, level]).random((nodes, len(features))).argsort(1)[:, :tried] for tree in range(trees)])

            def of_tree(parts: pa.Table) -> pa.Table:
                tree = parts["tree"][0].as_py()
                counts = sum(np.frombuffer(c.as_py(), np.int64) for c in parts["counts"])
                found = _splits(counts.reshape(nodes, tried, bins, 2), drawn[tree], split[tree])
                return pa.table({"tree": pa.array([tree], pa.int32())} | {k: pa.array([v.tolist()]) for k, v in found.items()})

            found = _level_counts(codes, grown, level, drawn, bins).groupBy("tree").applyInArrow(
                of_tree, "tree int, feature array<long>, cut array<long>, gain array<double>, rows array<long>, hits array<long>, "
                         "child_rows array<long>, child_hits array<long>").toPandas().sort_values("tree")
            here, below = slice(first, first + nodes), slice(first + nodes, first + 3 * nodes)
            for name, where in (("feature", here), ("cut", here), ("gain", here), ("rows", here), ("hits", here)):
                getattr(grown, name)[:, where] = np.stack(found[name])
            grown.rows[:, below], grown.hits[:, below] = np.stack(found["child_rows"]), np.stack(found["child_hits"])
            split = np.repeat(grown.gain[:, here] > 0, 2, axis=1)
    finally:
        codes.unpersist()
    return grown


def grid_accuracy(held: DataFrame, features: list[str], grown: Grown, trees_grid: list[int],
                  depth_grid: list[int]) -> dict[tuple[int, int], float]:
    """Share of the held rows whose 0/1 label is that of `pred > 0.5`, for the forest of
    the first trees, cut off at each depth."""
    values = grown.values()
    trees_grid, depth_grid = sorted(set(trees_grid)), sorted(set(depth_grid))

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right, total = dict.fromkeys(((t, d) for t in trees_grid for d in depth_grid), 0), 0
        for x, label in _arrays(batches, grown.bounds, label=float):
            x = x.astype(np.min_scalar_type(max(map(len, grown.bounds)) + 1))
            hit, sums = label == 1, {d: np.zeros(len(label)) for d in depth_grid}
            total += len(label)
            for tree in range(trees_grid[-1]):
                if tree % STEP_TREES == 0:
                    own = slice(tree, tree + STEP_TREES)
                    nodes = {d: _level_nodes(x, grown.feature[own], grown.cut[own], d) for d in depth_grid}
                for d in depth_grid:
                    sums[d] += values[tree, 2 ** d - 1:][nodes[d][tree % STEP_TREES]]
                if tree + 1 in trees_grid:
                    for d in depth_grid:
                        right[tree + 1, d] += int(((sums[d] / (tree + 1) > 0.5) == hit).sum())
        yield pa.RecordBatch.from_pylist([{"trees": t, "depth": d, "n": total, "right": n} for (t, d), n in right.items()])

    rows = held.withColumn("label", F.col("label").cast("double"))
    found = binned(rows, features, grown.bounds, ["label"]).mapInArrow(of_task, "trees long, depth long, n long, right long")
    return {(r["trees"], r["depth"]): r["right"] / r["n"] for r in found.groupBy("trees", "depth").agg(
        F.sum("n").alias("n"), F.sum("right").alias("right")).collect()}


def probability(grown: Grown, features: list[str]) -> Column:
    """The mean over all trees of the share of hits in the leaf that a row gets to."""
    first, values = 2 ** grown.depth - 1, grown.values()

    def of_batch(*columns: pa.Array) -> pa.Array:
        found = [c.to_numpy(zero_copy_only=False) for c in columns]
        if any(np.isnan(x).any() for x in found):
            raise ValueError("a feature is null or not a number")
        x = np.stack([np.searchsorted(b, x) for b, x in zip(grown.bounds, found)])
        x, total = x.astype(np.min_scalar_type(max(map(len, grown.bounds)) + 1)), np.zeros(len(found[0]))
        for tree in range(0, len(values), STEP_TREES):
            own = slice(tree, tree + STEP_TREES)
            for node, value in zip(_level_nodes(x, grown.feature[own], grown.cut[own], grown.depth), values[own, first:]):
                total += value[node]
        return pa.array(total / len(values))

    # Spark repeats a deterministic function wherever its result is used.
    return F.arrow_udf(of_batch, "double").asNondeterministic()(*(F.col(f).cast("double") for f in features))


def _nodes(grown: Grown, tree: int) -> list[tuple]:
    """A tree's nodes in the order and form of a stored MLlib tree."""
    out = []

    def add(i: int) -> int:
        place, n, s = len(out), int(grown.rows[tree, i]), float(grown.hits[tree, i])
        value = s / max(n, 1)
        common = (place, value, value - value * value, [float(n), s, s], n)
        out.append(())
        if i < grown.feature.shape[1] and grown.gain[tree, i] > 0:
            f = int(grown.feature[tree, i])
            split = (f, [float(grown.bounds[f][grown.cut[tree, i]])], -1)
            out[place] = (*common, float(grown.gain[tree, i]), add(2 * i + 1), add(2 * i + 2), split)
        else:
            out[place] = (*common, -1.0, -1, -1, (-1, [], -1))
        return place

    add(0)
    return out


def to_model(spark: SparkSession, grown: Grown, settings: RandomForestRegressor) -> RandomForestRegressionModel:
    """The forest as an MLlib model with these settings, by way of the files that MLlib stores models in."""
    folder, trees = run_folder(spark, "forest"), len(grown.feature)
    params = {p.name: settings.getOrDefault(p) for p in settings.params if settings.isSet(p)}

    def about(kind: str, uid: str, params: dict, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.regression.{kind}", "timestamp": 0, "sparkVersion": spark.version,
                           "uid": uid, "paramMap": params, "defaultParamMap": {}} | more)

    whole = about("RandomForestRegressionModel", settings.uid, params, numFeatures=len(grown.bounds), numTrees=trees)
    of_tree = {k: v for k, v in params.items() if k in ("featuresCol", "labelCol", "predictionCol", "impurity", "maxBins", "maxDepth", "seed")}
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{folder}/metadata")
    spark.createDataFrame([(t, about("DecisionTreeRegressionModel", f"{settings.uid}_{t}", of_tree), 1.0) for t in range(trees)],
                          "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{folder}/treesMetadata")
    spark.createDataFrame(
        [(t, node) for t in range(trees) for node in _nodes(grown, t)],
        "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, "
        "gain: double, leftChild: int, rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
        "numCategories: int>>").coalesce(1).write.parquet(f"{folder}/data")
    return RandomForestRegressionModel.load(folder)
