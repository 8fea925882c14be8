"""Why a forest gives an attempt its probability: one additive part per feature.

On its way from the root of a tree to a leaf, an attempt passes nodes whose make
shares differ; each change is credited to the feature that the node before it was
split on. The way to a leaf is always the same, so the credits of every leaf are
added up once, and explaining an attempt means finding its leaf in every tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from expected_outcomes.schema import FEATURES

#: Attempts that are led through a tree at once, which keeps their columns in a processor's cache.
STEP_ROWS = 4096


class Forest:
    """A forest as arrays over all nodes, with the credits of every leaf by feature.

    `nodes` has the columns of `sources.models.tree_nodes`. Their number follows from
    the size of the forest, not of the data.
    """

    def __init__(self, nodes: pd.DataFrame, features: int):
        nodes = nodes.sort_values(["tree", "node"]).reset_index(drop=True)
        first = nodes.groupby("tree")["node"].transform("size").index.to_series().groupby(nodes["tree"]).transform("min").to_numpy()
        own = np.arange(len(nodes))
        leaf = nodes["left"].to_numpy() < 0
        self.roots = np.unique(first)
        # A leaf leads to itself.
        self.left = np.where(leaf, own, first + nodes["left"].to_numpy())
        self.right = np.where(leaf, own, first + nodes["right"].to_numpy())
        self.feature = np.where(leaf, 0, nodes["feature"].to_numpy())
        self.threshold = np.where(leaf, np.inf, nodes["threshold"].to_numpy(dtype=float))
        value = nodes["value"].to_numpy(dtype=float)
        self.base = float(value[self.roots].mean()) if len(self.roots) else 0.0
        self.credits = np.zeros((len(nodes), features))
        self.depth, level = 0, self.roots
        while len(level := level[~leaf[level]]):
            for children in (self.left[level], self.right[level]):
                self.credits[children] = self.credits[level]
                self.credits[children, self.feature[level]] += value[children] - value[level]
            level = np.concatenate([self.left[level], self.right[level]])
            self.depth += 1

    def parts(self, x: np.ndarray) -> np.ndarray:
        """Per row of feature values, the part of every feature, averaged over the trees."""
        out = np.zeros((len(x), self.credits.shape[1]))
        for begin in range(0, len(x), STEP_ROWS):
            rows = np.ascontiguousarray(x[begin:begin + STEP_ROWS])
            at, flat, width = np.arange(len(rows)) * x.shape[1], rows.ravel(), out[begin:begin + STEP_ROWS]
            for root in self.roots:
                node = np.full(len(rows), root)
                for _ in range(self.depth):
                    node = np.where(flat[at + self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
                width += self.credits[node]
        return out / max(1, len(self.roots))


def feature_parts(nodes: DataFrame, features: list[str] = FEATURES) -> tuple[float, Column]:
    """The mean value of the trees' roots, and an array column of one part per feature.

    Both add up to the forest's prediction. `nodes` are those of a stored forest.
    """
    forest = Forest(nodes.toPandas(), len(features))

    @F.arrow_udf("array<double>")
    def parts(*columns: pa.Array) -> pa.Array:
        x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in columns])
        return pa.FixedSizeListArray.from_arrays(pa.array(forest.parts(x).ravel()), len(features)).cast(pa.list_(pa.float64()))

    return forest.base, parts(*[F.col(f).cast("double") for f in features])
