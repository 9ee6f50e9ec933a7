"""Pearson correlations for all column pairs, using pairwise-complete observations.

Spark ML's correlation matrix does not support pairwise deletion of nulls, and a thousand separate ``corr``
aggregates are slow to compile and run. Instead, each partition is reduced to a few matrix products, and
Spark merges the partial moments by pair.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pluvion.functions.arrays import columns_to_matrix
from pluvion.functions.sql import (
    aggregate,
    with_columns,
    window_clause,
    select_exprs,
    schema_ddl,
)
from pluvion.operators.bounded import create_small_df
from pluvion.session import configure_worker_environment

_PAIR_TYPES = {"feature_a": "string", "feature_b": "string"}
_COLUMN_STATS = ("known", "mean", "squares", "low", "high")
_PAIR_STATS = (
    "n",
    "products",
    *(f"{stat}_{side}" for stat in _COLUMN_STATS for side in "ab"),
)


def pairwise_correlations(
    df: DataFrame, features: Sequence[str], skip_empty: bool = False
) -> DataFrame:
    """Return one correlation row per feature pair, with the two features in name order.

    The correlation is null if either column is constant or there are too few complete rows.
    With ``skip_empty``, all-null columns are excluded.
    """
    names = sorted(features)
    pair_cols = list(_PAIR_TYPES)
    configure_worker_environment()
    moments_df = df.select(*names).mapInArrow(
        partial(_compute_partition_moments, names),
        schema_ddl(_PAIR_TYPES | dict.fromkeys(_PAIR_STATS, "double")),
    )
    window = window_clause(pair_cols)
    mean_offsets = {
        f"off_{s}": f"mean_{s} - try_divide(sum(n * mean_{s}) {window}, sum(n) {window})"
        for s in "ab"
    }
    merged_df = aggregate(
        with_columns(moments_df, **mean_offsets),
        pair_cols,
        n="sum(n)",
        products="sum(products + n * off_a * off_b)",
        squares="sum(squares_a + n * off_a * off_a) * sum(squares_b + n * off_b * off_b)",
        both_vary="min(low_a) < max(high_a) AND min(low_b) < max(high_b)",
        both_known="sum(known_a) > 0 AND sum(known_b) > 0",
    )
    pairs_df = create_small_df(
        df.sparkSession, itertools.combinations(names, 2), schema_ddl(_PAIR_TYPES)
    )
    return select_exprs(
        (
            merged_df.filter("both_known")
            if skip_empty
            else pairs_df.join(merged_df, pair_cols, "left")
        ),
        *pair_cols,
        n_pairs="CAST(coalesce(n, 0) AS BIGINT)",
        correlation="IF(both_vary AND squares > 0, try_divide(products, sqrt(squares)), NULL)",
    )


def _compute_partition_moments(
    names: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's moments, one row per pair. Matrix entry [a, b] describes column a where b is non-null."""
    shape = (len(names), len(names))
    counts, sums, sum_squares, sum_products = np.zeros((4, *shape))
    mins = np.full(shape, np.inf)
    maxs = np.full(shape, -np.inf)
    shift = np.full((len(names), 1), np.nan)
    for batch in batches:
        values = columns_to_matrix(batch.columns)
        not_null = ~np.isnan(values)
        # Shift each column by its first non-null value to limit catastrophic cancellation in the sums of squares.
        shift = np.where(
            np.isnan(shift),
            np.take_along_axis(values, not_null.argmax(1, keepdims=True), 1),
            shift,
        )
        weights = not_null.astype(np.float64)
        shifted = np.where(not_null, values - shift, 0.0)
        counts += weights @ weights.T
        sums += shifted @ weights.T
        sum_squares += (shifted * shifted) @ weights.T
        sum_products += shifted @ shifted.T
        _update_min_max(mins, maxs, values, not_null)
    means = sums / np.maximum(counts, 1)
    non_null_counts = np.broadcast_to(counts.diagonal()[:, None], shape)
    a, b = np.triu_indices(len(names), 1)
    stats = [counts[a, b], (sum_products - sums * means.T)[a, b]]
    for matrix in (
        non_null_counts,
        means + np.nan_to_num(shift),
        sum_squares - sums * means,
        mins,
        maxs,
    ):
        stats += [matrix[a, b], matrix[b, a]]
    yield pa.record_batch(
        [pa.array(names).take(a), pa.array(names).take(b), *stats],
        [*_PAIR_TYPES, *_PAIR_STATS],
    )


def _update_min_max(
    mins: np.ndarray, maxs: np.ndarray, values: np.ndarray, not_null: np.ndarray
) -> None:
    """Update the pairwise minima and maxima in place. They detect exactly when a column is constant within a pair."""
    is_complete = not_null.all(axis=1)
    masked_subsets = (
        ([col_idx], values.compress(not_null[col_idx], axis=1))
        for col_idx in np.flatnonzero(~is_complete)
    )
    for cols, subset in itertools.chain([(is_complete, values)], masked_subsets):
        mins[:, cols] = np.fmin(
            mins[:, cols], np.fmin.reduce(subset, 1, keepdims=True, initial=np.inf)
        )
        maxs[:, cols] = np.fmax(
            maxs[:, cols], np.fmax.reduce(subset, 1, keepdims=True, initial=-np.inf)
        )
