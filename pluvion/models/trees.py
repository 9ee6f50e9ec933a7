"""Decision trees, forests and boosted trees, represented as additive ensembles in a single node table."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, lit
from pyspark.sql.types import ArrayType, DoubleType

from pluvion.functions.arrays import (
    matrix_to_list_array,
    columns_to_matrix,
    logistic,
    take_unchecked,
)
from pluvion.functions.sql import array_of
from pluvion.models.base import LOGISTIC, SHARE, FeaturePath
from pluvion.session import configure_worker_environment

LEAF = "leaf"

# Models are shipped to every executor, so their size is capped at both load and training time.
MAX_NODES = 20_000_000

# Nodes are serialised into the task that writes them, and Spark rejects tasks larger than 128 MiB.
NODES_PER_TASK = 250_000

# Up to this size, evaluating every split is faster than traversing the tree for each row.
_SMALL_TREE_NODES = 127

# Curve points scored per batch. Traversing a large tree materialises every feature for each point. Evaluating
# all splits of a small tree materialises only the varying features, but has a fixed cost per split and batch.
_TRAVERSAL_BATCH_CELLS = 1 << 16
_COMPARISON_BATCH_CELLS = 1 << 18


class TreeEnsemble:
    """A tree ensemble where node n routes a row to 2n if its feature is below the threshold, else to 2n + 1.

    Arrow batches are scored against flat node arrays. Nested ``CASE`` expressions would exceed JVM compilation
    limits at a few dozen trees, and a forest has a million nodes.
    """

    def __init__(self, nodes: pa.Table, link: str):
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        feature_names = nodes["feature"].cast(pa.string())
        self.link = link
        self.features = tuple(sorted(set(feature_names.unique().to_pylist()) - {LEAF}))
        self.node_no = nodes["node_no"].to_numpy()
        self.value = nodes["leaf_value"].to_numpy()
        self.cover = nodes["cover"].to_numpy()
        self.is_leaf = pc.equal(feature_names, LEAF).to_numpy()
        self.feature = (
            pc.index_in(feature_names, pa.array(self.features, pa.string()))
            .fill_null(0)
            .to_numpy()
        )
        # Leaves point to themselves, so every row can traverse a tree in the same number of steps.
        self.threshold = np.where(self.is_leaf, np.nan, nodes["threshold"].to_numpy())
        self.roots = np.flatnonzero(self.node_no == 1)
        self.depths = np.log2(np.maximum.reduceat(self.node_no, self.roots)).astype(int)
        node_keys = (np.cumsum(self.node_no == 1) << 32) + self.node_no
        self.left = np.searchsorted(
            node_keys, np.where(self.is_leaf, node_keys, node_keys + self.node_no)
        )

    def __eq__(self, other: object) -> bool:
        if not isinstance(other, TreeEnsemble) or (self.link, self.features) != (
            other.link,
            other.features,
        ):
            return False
        attrs = ("node_no", "feature", "threshold", "value")
        return all(
            np.array_equal(getattr(self, name), getattr(other, name), equal_nan=True)
            for name in attrs
        )

    def prediction(self) -> Column:
        def predict(*columns: pa.Array) -> pa.Array:
            values = columns_to_matrix(columns)
            return pa.array(
                self.predict_arrays(values), mask=np.isnan(values).any(axis=0)
            )

        configure_worker_environment()
        return arrow_udf(predict, DoubleType())(*(self.features or [lit(0.0)]))

    def curve(self, grids: Mapping[str, FeaturePath]) -> Column:
        (n_points,) = set(map(len, grids.values()))
        per_row = {
            name: array_of(grid)
            for name, grid in grids.items()
            if isinstance(grid[0], str)
        }
        # Constant grids are not sent with every row, and each split evaluates them once per batch.
        shared = {
            name: np.array(grid, np.float64)[:, None]
            for name, grid in grids.items()
            if name not in per_row
        }
        fixed = [name for name in self.features if name not in grids]
        batch_size = max(
            1,
            (
                _COMPARISON_BATCH_CELLS
                if self._is_small().all()
                else _TRAVERSAL_BATCH_CELLS
            )
            // n_points,
        )

        def predict_curve(*columns: pa.Array) -> pa.Array:
            n_rows = len(columns[0])
            points = columns_to_matrix(
                grid.flatten() for grid in columns[: len(per_row)]
            ).reshape(len(per_row), n_rows, n_points)
            values = dict(zip(per_row, points.swapaxes(1, 2), strict=True))
            values |= zip(
                fixed,
                columns_to_matrix(columns[len(per_row) : len(per_row) + len(fixed)]),
                strict=True,
            )
            predictions = np.empty((n_rows, n_points))
            for batch in (
                slice(start, start + batch_size)
                for start in range(0, n_rows, batch_size)
            ):
                predictions.T[:, batch] = self.predict_arrays(
                    [
                        (
                            shared[name]
                            if name in shared
                            else values[name][..., batch].copy()
                        )
                        for name in self.features
                    ]
                )
            return matrix_to_list_array(predictions)

        configure_worker_environment()
        return arrow_udf(predict_curve, ArrayType(DoubleType()))(
            *map(expr, per_row.values()), *(fixed or [lit(0.0)])
        )

    def predict_arrays(self, values: Sequence[np.ndarray]) -> np.ndarray:
        shape = np.broadcast_shapes(*(column.shape for column in values))
        is_small = self._is_small()
        # Accumulate by output shape so trees that do not use a varying feature avoid the full broadcast.
        totals_by_shape = defaultdict(float)
        for root in self.roots[is_small].tolist():
            leaf_offsets = self._tested(root, root, values)
            totals_by_shape[leaf_offsets.shape] += take_unchecked(
                self.value[root:], leaf_offsets
            )
        if not is_small.all():
            matrix = np.array(
                [np.broadcast_to(column, shape).ravel() for column in values]
            )
            totals_by_shape[shape] += self._walked(
                matrix, np.flatnonzero(~is_small)
            ).reshape(shape)
        return self._linked(sum(totals_by_shape.values(), np.zeros(shape)))

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        nodes = {
            "tree_no": np.cumsum(self.node_no == 1) - 1,
            "node_no": self.node_no,
            "feature": pa.array([*self.features, LEAF]).take(
                np.where(self.is_leaf, len(self.features), self.feature)
            ),
            "threshold": np.where(self.is_leaf, 0.0, self.threshold),
            "leaf_value": self.value,
            "cover": self.cover,
        }
        nodes_df = spark.createDataFrame(pa.table(nodes)).coalesce(
            math.ceil(len(self.node_no) / NODES_PER_TASK)
        )
        return nodes_df.select(lit(name).alias("model_name"), "*")

    def _is_small(self) -> np.ndarray:
        return np.diff(self.roots, append=len(self.left)) <= _SMALL_TREE_NODES

    def _tested(self, root: int, node: int, values: Sequence[np.ndarray]) -> np.ndarray:
        """Evaluate every split from ``node`` down and return each row's leaf as a uint8 offset from ``root``."""
        if self.is_leaf[node]:
            return np.array([node - root], np.uint8)
        left, right = (
            self._tested(root, child, values)
            for child in (self.left[node], self.left[node] + 1)
        )
        return left + (values[self.feature[node]] >= self.threshold[node]).view(
            np.uint8
        ) * (right - left)

    def _walked(self, values: np.ndarray, trees: np.ndarray) -> np.ndarray:
        """Traverse ``trees`` and sum the leaf values for each sample (one per column of ``values``)."""
        n_rows = values.shape[1]
        flat_values = values.ravel()
        row_idx = np.arange(n_rows)
        feature_offsets = self.feature.astype(np.intp) * n_rows
        total = np.zeros(n_rows)
        for tree in trees:
            node = self.roots[tree]
            for _ in range(self.depths[tree]):
                node = self.left[node] + (
                    flat_values[feature_offsets[node] + row_idx] >= self.threshold[node]
                )
            total += self.value[node]
        return total

    def _linked(self, scores: np.ndarray) -> np.ndarray:
        if self.link == LOGISTIC:
            return logistic(scores)
        # Floating-point error can push summed probabilities slightly above 1.
        return np.clip(scores, 0, 1) if self.link == SHARE else scores
