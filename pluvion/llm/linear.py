"""Sparse feature matrices, and linear models trained on a bounded sample of their rows."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from pluvion.functions.arrays import logistic
from pluvion.llm.corpus import Columns
from pluvion.llm.ragged import (
    to_list_array,
    sizes_to_offsets,
    from_list_array,
    parent_indices,
    concat_ranges,
    find_runs,
    totals,
)

SPARSE_ROW_SCHEMA = "features array<int>, values array<float>"


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format: row ``i`` holds the features and values in ``bounds[i]:bounds[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def counted(
        cls,
        occurrences: Iterable[tuple[np.ndarray, np.ndarray]],
        n_rows: int,
        bits: int,
    ) -> SparseRows:
        """Build a count matrix from paired arrays of row indices and feature indices below ``2 ** bits``."""
        dtype = np.uint32 if n_rows << bits < 1 << 32 else np.uint64
        keys = np.concatenate(
            [
                rows.astype(dtype) << bits | features.astype(dtype)
                for rows, features in occurrences
            ]
        )
        keys.sort()
        starts, counts = find_runs(keys)
        keys = keys[starts]
        offsets = np.searchsorted(keys, np.arange(n_rows + 1, dtype=dtype) << bits)
        return cls(
            (keys & (1 << bits) - 1).astype(np.int32),
            counts.astype(np.float32),
            offsets,
        )

    @classmethod
    def from_columns(cls, table: pa.Table) -> SparseRows:
        """Build rows from the ``SPARSE_ROW_SCHEMA`` columns. Values default to 1 if the ``values`` column is missing."""
        features, sizes = from_list_array(table["features"])
        if "values" in table.column_names:
            return cls(
                features, from_list_array(table["values"])[0], sizes_to_offsets(sizes)
            )
        return cls(
            features, np.ones(len(features), np.float32), sizes_to_offsets(sizes)
        )

    def columns(self) -> Columns:
        """Return the rows as columns matching ``SPARSE_ROW_SCHEMA``."""
        return {
            "features": to_list_array(self.features, self.bounds),
            "values": to_list_array(self.values, self.bounds),
        }

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, rows: np.ndarray) -> SparseRows:
        """Select rows by index or boolean mask."""
        sizes = np.diff(self.bounds)[rows]
        indices = concat_ranges(self.bounds[:-1][rows], sizes)
        return SparseRows(
            self.features[indices], self.values[indices], sizes_to_offsets(sizes)
        )

    def normalized(self, values: np.ndarray) -> SparseRows:
        """Return the same features with the given ``values``, scaling each nonzero row to unit L2 norm."""
        norms = np.sqrt(totals(values * values, self.bounds, np.float32))
        return replace(
            self,
            values=values
            / np.repeat(np.where(norms > 0, norms, 1), np.diff(self.bounds)),
        )


@dataclass(frozen=True)
class Hyperplane:
    """A linear model with one weight per feature and a bias."""

    weights: np.ndarray
    bias: float

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the linear score of each row."""
        return (
            totals(
                rows.values * self.weights.take(rows.features), rows.bounds, np.float64
            )
            + self.bias
        )


def fit_linear_svm(
    rows: SparseRows,
    labels: np.ndarray,
    n_features: int,
    cost: float,
    max_epochs: int = 50,
    tolerance: float = 0.1,
) -> Hyperplane:
    """Fit a linear support vector machine to labels of +1 and -1. Rows labeled 0 are ignored.

    Minimizes half the squared norm of the weights and bias plus ``cost`` times the total hinge loss, using the dual
    coordinate descent method of Hsieh, Chang, Lin, Keerthi and Sundararajan (2008).
    """
    weights = np.zeros(n_features, np.float32)
    bias = 0.0
    duals = [0.0] * len(rows)
    hessian_diag = (
        totals(rows.values * rows.values, rows.bounds, np.float32) + 1
    ).tolist()
    offsets = rows.bounds.tolist()
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_violation = 0.0
        for row in rng.permutation(np.flatnonzero(labels)).tolist():
            row_slice = slice(offsets[row], offsets[row + 1])
            label = float(labels[row])
            features = rows.features[row_slice]
            values = rows.values[row_slice]
            gradient = label * (float(weights.take(features) @ values) + bias) - 1
            step = (
                min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
                - duals[row]
            )
            if abs(step) > 1e-12:
                max_violation = max(max_violation, abs(gradient))
                duals[row] += step
                weights[features] += step * label * values
                bias += step * label
        if max_violation < tolerance:
            break
    return Hyperplane(weights, bias)


def fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds, using Platt scaling with smoothed labels."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    parameters = np.zeros(2)
    for _ in range(30):
        probabilities = logistic(inputs @ parameters)
        hessian = (
            inputs.T * (probabilities * (1 - probabilities))
        ) @ inputs + 1e-3 * np.eye(2)
        parameters -= np.linalg.solve(
            hessian, inputs.T @ (probabilities - targets) + 1e-3 * parameters
        )
    return float(parameters[0]), float(parameters[1])


def fit_sparse_logistic(
    rows: SparseRows,
    targets: np.ndarray,
    n_features: int,
    l1_penalty: float = 0.5,
    epochs: int = 30,
) -> Hyperplane:
    """Fit a logistic regression of soft labels on binary feature presence, using coordinate descent.

    Weights are non-negative and regularized by ``l1_penalty``. Uninformative or redundant features keep a weight
    of 0, so features that occur by chance in a long text neither raise nor dilute its score.
    """
    sorted_row_indices = parent_indices(np.diff(rows.bounds))[
        np.argsort(rows.features, kind="stable")
    ]
    rows_by_feature = np.split(
        sorted_row_indices, np.cumsum(np.bincount(rows.features, minlength=n_features))
    )[:-1]
    weights = np.zeros(n_features)
    bias = float(np.log((targets.sum() + 0.5) / (len(rows) - targets.sum() + 1)))
    margins = np.full(len(rows), bias)

    def compute_newton_step(indices: np.ndarray | slice, penalty: float) -> float:
        probabilities = logistic(margins[indices])
        step = ((targets[indices] - probabilities).sum() - penalty) / (
            (probabilities * (1 - probabilities)).sum() + 0.1
        )
        return min(max(step, -2.0), 2.0)

    for epoch in range(epochs):
        for feature in np.flatnonzero(weights) if epoch % 10 else range(n_features):
            step = max(
                compute_newton_step(rows_by_feature[feature], l1_penalty),
                -weights[feature],
            )
            weights[feature] += step
            margins[rows_by_feature[feature]] += step
        step = compute_newton_step(slice(None), 0.0)
        bias, margins = bias + step, margins + step
    return Hyperplane(weights, bias)
