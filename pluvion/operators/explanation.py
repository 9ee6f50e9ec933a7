"""Feature attribution (SHAP values) for tree and linear models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.types import ArrayType, DoubleType

from pluvion.functions.arrays import matrix_to_list_array, columns_to_matrix
from pluvion.functions.sql import aggregate, with_columns, double, stack_expr
from pluvion.models.base import require_features
from pluvion.models.linear import LinearModel
from pluvion.models.trees import TreeEnsemble
from pluvion.operators.ordering import rank_top_n
from pluvion.session import configure_worker_environment

# Caps the combined size of the precomputed tables, since a leaf's table doubles with each feature on its path.
MAX_TABLE_CELLS = 8_000_000


class _PathCondition(NamedTuple):
    """Bounds on one feature along a root-to-leaf path, and the fraction of training rows that satisfied them."""

    low: float = -np.inf
    high: float = np.inf
    share: float = 1.0


def contribution_column(feature: str) -> str:
    """Return the name of the column holding a feature's contribution to the raw score."""
    return f"{feature}_contribution"


def with_tree_contributions(
    df: DataFrame, model: TreeEnsemble, features: Sequence[str]
) -> DataFrame:
    """Add ``base_value`` and each feature's exact Shapley value; together they sum to the row's raw score.

    Features outside a coalition are marginalized using each branch's training cover. A leaf's contribution
    depends only on which path conditions a row satisfies, so it is precomputed once and looked up per row.
    For paths too long to precompute, each batch evaluates only the combinations it contains.
    """
    leaves = [
        leaf for root in model.roots for leaf in _iter_leaf_paths(model, root, {})
    ]
    base_value = sum(
        leaf_value * np.prod([condition.share for condition in path.values()])
        for leaf_value, path in leaves
    )
    leaves = sorted((leaf for leaf in leaves if leaf[1]), key=lambda leaf: len(leaf[1]))
    n_precomputed = np.searchsorted(
        np.cumsum([len(path) << len(path) for _, path in leaves]), MAX_TABLE_CELLS
    )
    tables = [
        leaf_value * _build_shapley_table(path, np.arange(1 << len(path)))
        for leaf_value, path in leaves[:n_precomputed]
    ]

    def compute_shapley_values(*columns: pa.Array) -> pa.Array:
        values = columns_to_matrix(columns)
        contributions = np.zeros_like(values)
        for (leaf_value, path), table in zip_longest(leaves, tables):
            row_masks = np.zeros(values.shape[1], np.uint32)
            for bit, (feature, condition) in enumerate(path.items()):
                row_masks += (
                    (values[feature] >= condition.low)
                    & (values[feature] < condition.high)
                ) * np.uint32(1 << bit)
            row_masks = row_masks.astype(np.intp)
            if table is None:
                unique_masks, row_masks = np.unique(row_masks, return_inverse=True)
                table = leaf_value * _build_shapley_table(path, unique_masks)
            for feature, contribution_by_mask in zip(path, table, strict=True):
                contributions[feature] += contribution_by_mask.take(row_masks)
        return matrix_to_list_array(contributions.T)

    configure_worker_environment()
    shapley_col = arrow_udf(compute_shapley_values, ArrayType(DoubleType()))(
        *(model.features or [lit(0.0)])
    )
    contribution_exprs = {
        contribution_column(name): (
            f"_shapley[{model.features.index(name)}]"
            if name in model.features
            else "0D"
        )
        for name in features
    }
    shapley_df = require_features(df, model).withColumn("_shapley", shapley_col)
    return with_columns(
        shapley_df, base_value=double(base_value), **contribution_exprs
    ).drop("_shapley")


def with_linear_contributions(
    df: DataFrame, model: LinearModel, features: Sequence[str]
) -> DataFrame:
    """Add ``base_value`` (the mean raw score) and each feature's contribution relative to it."""
    means = aggregate(
        require_features(df, model), **{name: f"avg({name})" for name in features}
    ).first()
    mean_literals = {name: double(means[name] or 0) for name in features}
    slopes = {term.feature: term.weight / term.spread for term in model.terms}
    contribution_exprs = {
        contribution_column(
            name
        ): f"{double(slopes.get(name, 0))} * ({name} - {mean_literals[name]})"
        for name in features
    }
    return with_columns(
        df, base_value=model.raw_score(mean_literals), **contribution_exprs
    )


def rank_contributions(
    contributions_df: DataFrame, features: Sequence[str], top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` features ranked by mean absolute contribution."""
    unpivot_expr = stack_expr(
        {name: [contribution_column(name)] for name in features}, ("feature", "value")
    )
    summary_df = aggregate(
        contributions_df.selectExpr("base_value", unpivot_expr),
        ["feature"],
        mean_abs_value="avg(abs(value))",
        mean_value="avg(value)",
        min_value="min(value)",
        max_value="max(value)",
        base_value="min(base_value)",
        n_rows="count(*)",
    )
    return rank_top_n(summary_df, "mean_abs_value", "feature", top_n)


def _iter_leaf_paths(
    model: TreeEnsemble, node: int, path: dict[int, _PathCondition]
) -> Iterator[tuple[float, dict[int, _PathCondition]]]:
    if model.is_leaf[node]:
        yield model.value[node], path
        return
    feature = int(model.feature[node])
    threshold = float(model.threshold[node])
    left = model.left[node]
    low, high, cover_fraction = path.get(feature, _PathCondition())
    for child, bounds in (
        (left, (low, min(high, threshold))),
        (left + 1, (max(low, threshold), high)),
    ):
        condition = _PathCondition(
            *bounds, float(cover_fraction * model.cover[child] / model.cover[node])
        )
        yield from _iter_leaf_paths(model, child, {**path, feature: condition})


def _build_shapley_table(
    path: dict[int, _PathCondition], masks: np.ndarray
) -> np.ndarray:
    """Build the Shapley values for a leaf of value 1, with a row per path feature and a column per bitmask of met conditions.

    The Shapley value is the expected marginal contribution when each other feature is present with probability t,
    integrated over t from 0 to 1. The integrand is a polynomial in t, so Gauss-Legendre quadrature is exact.
    """
    n_conditions = len(path)
    cover_fractions = np.array([[condition.share] for condition in path.values()])
    is_satisfied = (masks >> np.arange(n_conditions)[:, None]) & 1
    points, weights = _quadrature(n_conditions // 2 + 1)
    factors = points * is_satisfied + (1 - points) * cover_fractions
    return (is_satisfied - cover_fractions) * (
        weights * factors.prod(axis=1, keepdims=True) / factors
    ).sum(axis=0)


@cache
def _quadrature(n_points: int) -> tuple[np.ndarray, np.ndarray]:
    points, weights = np.polynomial.legendre.leggauss(n_points)
    return (points[:, None, None] + 1) / 2, weights[:, None, None] / 2
