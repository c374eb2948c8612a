"""A random forest for regression whose cost does not grow with the number of categories.

A feature vector holds some numbers followed by a one-hot encoding, of which
at most one feature is set.  Its rows therefore cost the same however many
categories there are: the encoding is read as the one feature that is set.

All trees grow together, one level per job.  Each task follows its rows down
the trees and sums up, for every condition that a node may split on, the rows
that meet it; Spark adds the sums of all tasks and picks the best condition of
each node.  Only the chosen conditions reach the driver.

Every row counts in each tree as often as a Poisson draw from its key says, so
the forest depends on the rows and the seed, never on partitioning.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMS = "node int, split int, n double, total double"


class Forest(NamedTuple):
    """Trees as arrays of (tree, node); rows that meet node i's condition go to node 2i + 1, others to 2i + 2.

    The condition is that a number is at most the threshold, or that a one-hot
    feature (position ``numbers`` or later) is set.  Leaves have feature -1.
    """

    numbers: int
    feature: np.ndarray
    threshold: np.ndarray
    prediction: np.ndarray

    @property
    def depth(self) -> int:
        return int(math.log2(self.prediction.shape[1] + 1)) - 1


def read_vectors(vectors: pa.Array, numbers: int) -> np.ndarray:
    """One line per number and a last one with the position of the one-hot feature that is set (-1: none)."""
    _, _, indices, values = vectors.flatten()
    lengths = values.value_lengths().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(vectors)), lengths)
    feature = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    sparse = indices.is_valid().to_numpy(zero_copy_only=False)
    feature[sparse[row]] = indices.flatten().to_numpy()
    value = values.flatten().to_numpy()
    out = np.zeros((numbers + 1, len(vectors)))
    out[numbers] = -1
    number = feature < numbers
    out[feature[number], row[number]] = value[number]
    hot = ~number & (value != 0)
    out[numbers, row[hot]] = feature[hot]
    return out


def _nodes_at(data: np.ndarray, forest: Forest, tree: int, depth: int) -> np.ndarray:
    """The node that each row reaches after ``depth`` steps down a tree."""
    feature = forest.feature[tree]
    hot = feature >= forest.numbers
    start = np.minimum(feature, forest.numbers) * data.shape[1]
    start[feature < 0] = 0
    low = np.where(hot, feature, -np.inf)
    high = np.where(hot, feature, np.where(feature < 0, -np.inf, forest.threshold[tree]))
    flat, rows = data.ravel(), np.arange(data.shape[1])
    node = np.zeros(data.shape[1], np.int64)
    for _ in range(depth):
        at = start.take(node)
        at += rows
        x = flat.take(at)
        met = x <= high.take(node)
        met &= x >= low.take(node)
        node *= 2
        node += 2
        node -= met
    return node


def draws(keys: np.ndarray, trees: int) -> np.ndarray:
    """How often each row counts in each tree: Poisson draws with mean 1, one line per tree."""
    up_to = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(8)])
    counts = np.searchsorted(up_to, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)
    out = np.empty((trees, len(keys)), np.uint8)
    for first in range(0, trees, 4):
        x = keys.view(np.uint64) + np.uint64((first + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
        out[first : first + 4] = counts[x.view(np.uint16).reshape(-1, 4)[:, : trees - first].T]
    return out


def _offered(seed: int, trees: int, level: int, features: int) -> np.ndarray:
    """Which features each node of a level may split on: a third of them, drawn per node."""
    offered = np.zeros((trees, 1 << level, features), bool)
    for tree in range(trees):
        for node in range(1 << level):
            drawn = np.random.default_rng([seed, tree, level, node])
            offered[tree, node, drawn.choice(features, -(-features // 3), replace=False, shuffle=False)] = True
    return offered


def _sums(node, split, n, total) -> pa.RecordBatch:
    columns = [np.asarray(node, np.int32), np.asarray(split, np.int32), n, total]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "split", "n", "total"])


def _tree_sums(trees: int):
    """Per tree, the draws of a partition's rows and the sum of their labels."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = draws(batch.column("key").to_numpy(), trees)
            yield _sums(np.arange(trees), np.zeros(trees), drawn.sum(1, dtype=np.float64), drawn @ batch.column("label").to_numpy())

    return run


def _split_sums(forest: Forest, level: int, is_open: np.ndarray, cuts: list[np.ndarray], features: int, seed: int):
    """Per open node of a level and condition it may split on, the draws and labels of the rows that meet it.

    Conditions are numbered: every cut of the first number, of the second and
    so on (``bins`` numbers each), then every one-hot feature.
    """
    numbers, trees, nodes = forest.numbers, len(forest.feature), 1 << level
    bins = max(len(c) for c in cuts) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offered = _offered(seed, trees, level, features) & is_open[:, :, None]
        asked = offered[:, :, :numbers].any(1)
        sums = np.zeros((2, trees, numbers, nodes, bins))
        for batch in batches:
            data = read_vectors(batch.column("features"), numbers)
            label = batch.column("label").to_numpy()
            drawn = draws(batch.column("key").to_numpy(), trees)
            binned = [np.searchsorted(cut, x) for cut, x in zip(cuts, data)]
            hot, at = np.unique(data[numbers].astype(np.int64), return_inverse=True)
            found = []
            for tree in np.flatnonzero(is_open.any(1)):
                node = _nodes_at(data, forest, tree, level) - (nodes - 1)
                drawn_now = drawn[tree].astype(np.float64)
                weights = drawn_now, drawn_now * label
                first_cell = node * bins
                for f in np.flatnonzero(asked[tree]):
                    cell = first_cell + binned[f]
                    for side, weight in enumerate(weights):
                        sums[side, tree, f] += np.bincount(cell, weight, nodes * bins).reshape(nodes, bins)
                cell = node * len(hot) + at
                n, total = (np.bincount(cell, weight, nodes * len(hot)) for weight in weights)
                used = np.flatnonzero(n)
                place, feature = used // len(hot), hot[used % len(hot)]
                kept = (feature >= numbers) & offered[tree, place, feature]
                used, place, feature = used[kept], place[kept], feature[kept]
                found.append((tree * nodes + place, numbers * (bins - 1) + feature, n[used], total[used]))
            if found:
                yield _sums(*(np.concatenate(column) for column in zip(*found)))
        n, total = np.cumsum(sums, axis=-1)
        tree, f, node, cut = np.nonzero((n > 0) & offered[:, :, :numbers].transpose(0, 2, 1)[..., None])
        yield _sums(tree * nodes + node, f * bins + cut, n[tree, f, node, cut], total[tree, f, node, cut])

    return run


def _best_splits(sums: DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
    """Per node, the condition that lowers the squared error most, with the sums of the rows that meet it."""
    n, total = F.col("n"), F.col("total")
    rest_n, rest = F.col("all_n") - n, F.col("all_total") - total
    gain = F.try_divide(total * total, n) + F.try_divide(rest * rest, rest_n) - F.try_divide(F.col("all_total") * F.col("all_total"), F.col("all_n"))
    return (
        sums.groupBy("node", "split").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .join(F.broadcast(sums.sparkSession.createDataFrame(nodes)), "node")
        .where((n > 0) & (rest_n > 0))
        .withColumn("gain", gain)
        .where(F.col("gain") > 0)
        .groupBy("node")
        .agg(F.max_by(F.struct("split", "n", "total"), F.struct("gain", -F.col("split"))).alias("best"))
        .select("node", "best.*")
        .toPandas()
    )


def grow_forest(rows: DataFrame, cuts: list[np.ndarray], features: int, trees: int, depth: int, seed: int) -> Forest:
    """Fit a forest to rows of ``key`` (long), ``label`` (double) and ``features`` (a vector of that many features).

    ``cuts`` holds the ascending thresholds to try for each of the vector's
    leading numbers.  The rows are read once per level, so persist them;
    rows of one category should lie together.
    """
    numbers, bins = len(cuts), max(len(c) for c in cuts) + 1
    inner, every = (1 << depth) - 1, (2 << depth) - 1
    forest = Forest(numbers, np.full((trees, inner), -1), np.full((trees, inner), np.nan), np.zeros((trees, every)))
    roots = rows.mapInArrow(_tree_sums(trees), _SUMS).groupBy("node").agg(F.sum("n"), F.sum("total")).toPandas()
    n, total = np.zeros((trees, every)), np.zeros((trees, every))
    n[roots["node"], 0], total[roots["node"], 0] = roots["sum(n)"], roots["sum(total)"]
    # A tree that drew no row at all predicts the mean of the others.
    forest.prediction[:, 0] = np.where(n[:, 0] > 0, total[:, 0] / np.maximum(n[:, 0], 1), total[:, 0].sum() / max(n[:, 0].sum(), 1))
    for level in range(depth):
        first, nodes = (1 << level) - 1, 1 << level
        here = slice(first, first + nodes)
        is_open = n[:, here] > 1
        if is_open.any():
            at = np.flatnonzero(is_open)
            table = pd.DataFrame({"node": at.astype(np.int32), "all_n": n[:, here].ravel()[at], "all_total": total[:, here].ravel()[at]})
            sums = rows.mapInArrow(_split_sums(forest, level, is_open, cuts, features, seed), _SUMS)
            best = _best_splits(sums, table)
            tree, node, split = best["node"].to_numpy() // nodes, best["node"].to_numpy() % nodes + first, best["split"].to_numpy()
            number = split < numbers * bins
            forest.feature[tree, node] = np.where(number, split // bins, split - numbers * (bins - 1))
            forest.threshold[tree[number], node[number]] = [cuts[s // bins][s % bins] for s in split[number]]
            n[tree, 2 * node + 1], total[tree, 2 * node + 1] = best["n"], best["total"]
            n[tree, 2 * node + 2], total[tree, 2 * node + 2] = n[tree, node] - best["n"], total[tree, node] - best["total"]
        below = slice(2 * first + 1, 2 * first + 1 + 2 * nodes)
        inherited = np.repeat(forest.prediction[:, here], 2, axis=1)
        forest.prediction[:, below] = np.where(n[:, below] > 0, total[:, below] / np.maximum(n[:, below], 1), inherited)
    return forest


def forest_prediction(features: Column, forest: Forest) -> Column:
    """The mean prediction of all trees for each feature vector."""

    @F.arrow_udf("double")
    def run(vectors: pa.Array) -> pa.Array:
        data = read_vectors(vectors, forest.numbers)
        trees = len(forest.feature)
        return pa.array(sum(forest.prediction[t][_nodes_at(data, forest, t, forest.depth)] for t in range(trees)) / trees)

    return run(features)


def save_forest(spark: SparkSession, forest: Forest, path: str) -> None:
    """Write a forest as a table of its nodes."""
    trees, every = forest.prediction.shape
    inner = forest.feature.shape[1]
    nodes = pd.DataFrame({
        "tree": np.repeat(np.arange(trees), every),
        "node": np.tile(np.arange(every), trees),
        "feature": np.pad(forest.feature, ((0, 0), (0, every - inner)), constant_values=-1).ravel(),
        "threshold": np.pad(forest.threshold, ((0, 0), (0, every - inner)), constant_values=np.nan).ravel(),
        "prediction": forest.prediction.ravel(),
    })
    spark.createDataFrame(nodes).coalesce(1).write.mode("overwrite").parquet(path)


def load_forest(spark: SparkSession, path: str, numbers: int) -> Forest:
    """Read a forest whose vectors begin with that many numbers."""
    nodes = spark.read.parquet(path).toPandas().sort_values(["tree", "node"])
    feature, threshold, prediction = (
        nodes[c].to_numpy().reshape(nodes["tree"].nunique(), -1) for c in ("feature", "threshold", "prediction")
    )
    inner = feature.shape[1] // 2
    return Forest(numbers, feature[:, :inner].astype(np.int64), threshold[:, :inner].astype(np.float64), prediction)
