"""Probability calibration: map predicted rain probabilities to observed frequencies.

Both methods are fitted per ``model_name`` on outcome counts and can be applied to outcome counts or any other
DataFrame with a ``prob_rain`` column.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pluvion.functions.sql import (
    aggregate,
    with_columns,
    window_clause,
    select_exprs,
    sigmoid,
    stack_expr,
)
from pluvion.learning.newton import ObjectiveEvaluation, minimize
from pluvion.operators.bounded import collect_at_most, create_small_df
from pluvion.operators.metrics import merge_outcome_counts
from pluvion.operators.ordering import SLICE_COLUMN, RangeSlices, get_slice_count
from pluvion.session import materialize_with_metrics, configure_worker_environment

VARIANT_COLUMNS = {"raw": "prob_rain", "calibrated": "calibrated_prob"}
MAX_MODELS = 100_000

_ISOTONIC_SCHEMA = "model_name string, low double, high double, n_wet bigint, n bigint"
_PLATT_SCHEMA = "model_name string, intercept double, slope double"


def fit_isotonic(counts: DataFrame) -> DataFrame:
    """Fit isotonic regression, returning steps that map the range ``low`` to ``high`` to ``n_wet / n``.

    Pooling adjacent violators gives the same result in any order, so it runs within equal-sized range slices
    first. Only the few remaining steps are then merged in a single task per model.
    """
    points_df = select_exprs(
        counts,
        "model_name",
        low="prob_rain",
        high="prob_rain",
        n_wet="n_wet",
        n="n_wet + n_dry",
    )
    points_df, n_points = materialize_with_metrics(points_df)
    sliced_df = RangeSlices.plan(
        points_df, ["model_name"], ["low"], n_rows=n_points
    ).assign(points_df)
    configure_worker_environment()
    steps = sliced_df.groupBy("model_name", SLICE_COLUMN).applyInArrow(
        _pool_adjacent_violators, _ISOTONIC_SCHEMA
    )
    return steps.groupBy("model_name").applyInArrow(
        _pool_adjacent_violators, _ISOTONIC_SCHEMA
    )


def apply_isotonic(rows: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``calibrated_prob``, interpolating linearly between steps and clipping outside the fitted range.

    Rows for models with no fitted steps are dropped.
    """
    window = window_clause(["model_name"], ["low"])
    intervals_df = select_exprs(
        steps,
        "model_name",
        _start=f"IF(row_number() {window} = 1, 0D, low)",
        _flat_to="high",
        _end=f"lead(low) {window}",
        _level="n_wet / n",
        _next_level=f"lead(n_wet / n) {window}",
    )
    # Explode each interval into the buckets it overlaps to turn the range join into an equi-join.
    bucketed_df = with_columns(
        intervals_df,
        _band=f"explode(sequence({_band(rows, '_start')}, {_band(rows, 'nvl(_end, 1D)')}))",
    )
    candidates_df = with_columns(rows, _band=_band(rows, "prob_rain")).join(
        bucketed_df, ["model_name", "_band"]
    )
    increment = "(_next_level - _level) * (prob_rain - _flat_to) / (_end - _flat_to)"
    return select_exprs(
        candidates_df.filter(
            "prob_rain >= _start AND (_end IS NULL OR prob_rain < _end)"
        ),
        *rows.columns,
        calibrated_prob=f"IF(prob_rain <= _flat_to OR _end IS NULL, _level, _level + {increment})",
    )


def fit_sigmoid(counts: DataFrame) -> DataFrame:
    """Fit Platt scaling (``intercept`` and ``slope``) for each model with at least two distinct probabilities.

    Targets are smoothed with one pseudo-count to keep the coefficients finite when the classes are separable.
    ``counts`` is scanned once per Newton step, so it should be materialized.
    """
    spark = counts.sparkSession
    totals_df = aggregate(
        counts,
        ["model_name"],
        n_wet="sum(n_wet)",
        n_dry="sum(n_dry)",
        n_values="count(*)",
    )
    totals = {
        row.model_name: row
        for row in collect_at_most(
            totals_df.filter("n_values > 1"), MAX_MODELS, "models"
        )
    }
    targets = {
        name: ((row.n_wet + 1) / (row.n_wet + 2), 1 / (row.n_dry + 2))
        for name, row in totals.items()
    }

    def evaluate_objectives(
        weights_by_model: dict[str, np.ndarray],
    ) -> dict[str, ObjectiveEvaluation]:
        records = [
            (name, *weights, *targets[name])
            for name, weights in weights_by_model.items()
        ]
        params_df = create_small_df(
            spark, records, f"{_PLATT_SCHEMA}, wet_target double, dry_target double"
        )
        terms_df = with_columns(
            counts.join(broadcast(params_df), "model_name"),
            score="intercept + slope * prob_rain",
            fitted=sigmoid("intercept + slope * prob_rain"),
            n="n_wet + n_dry",
            wanted="n_wet * wet_target + n_dry * dry_target",
        )
        sums_df = aggregate(
            terms_df,
            ["model_name"],
            loss="sum(n * (greatest(score, 0D) + log1p(exp(-abs(score)))) - wanted * score)",
            **{
                f"g{power}": f"sum((n * fitted - wanted) * pow(prob_rain, {power}))"
                for power in range(2)
            },
            **{
                f"h{power}": f"sum(n * fitted * (1 - fitted) * pow(prob_rain, {power}))"
                for power in range(3)
            },
        )
        return {
            name: ObjectiveEvaluation(
                loss, np.array([g0, g1]), np.array([[h0, h1], [h1, h2]])
            )
            for name, loss, g0, g1, h0, h1, h2 in sums_df.collect()
        }

    init_weights = {
        name: np.array([np.log((row.n_wet + 1) / (row.n_dry + 1)), 0.0])
        for name, row in totals.items()
    }
    solutions = minimize(evaluate_objectives, init_weights, tolerance=1e-11)
    return create_small_df(
        spark,
        [(name, *solution.weights) for name, solution in solutions.items()],
        _PLATT_SCHEMA,
    )


def apply_sigmoid(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``calibrated_prob`` using the Platt coefficients in ``lines``. Rows for unfitted models are dropped."""
    joined_df = rows.join(lines, "model_name")
    return select_exprs(
        joined_df,
        *rows.columns,
        calibrated_prob=sigmoid("intercept + slope * prob_rain"),
    )


class CalibrationMethod(NamedTuple):
    """The fit and apply functions of a calibration method."""

    fit: Callable[[DataFrame], DataFrame]
    apply: Callable[[DataFrame, DataFrame], DataFrame]


def method(name: str) -> CalibrationMethod:
    """Look up a calibration method by name."""
    methods = {
        "isotonic": CalibrationMethod(fit_isotonic, apply_isotonic),
        "sigmoid": CalibrationMethod(fit_sigmoid, apply_sigmoid),
    }
    if name not in methods:
        raise ValueError(
            f"Unknown calibration {name!r}; choose from {', '.join(methods)}"
        )
    return methods[name]


def count_outcomes_by_variant(calibrated_counts: DataFrame) -> DataFrame:
    """Aggregate outcome counts by ``model_name`` and ``variant_name`` ('raw' or 'calibrated')."""
    variants = stack_expr(
        {name: [column] for name, column in VARIANT_COLUMNS.items()},
        ("variant_name", "prob_rain"),
    )
    stacked_df = calibrated_counts.selectExpr("model_name", "n_wet", "n_dry", variants)
    return merge_outcome_counts(stacked_df, ["model_name", "variant_name"])


def _band(rows: DataFrame, probability: str) -> str:
    return f"floor({probability} * {get_slice_count(rows.sparkSession)})"


def _pool_adjacent_violators(steps: pa.Table) -> pa.Table:
    """Merge adjacent steps until their positive rates are strictly increasing."""
    steps = steps.sort_by("low")
    low, high, n_wet, n = (
        steps[name].to_numpy() for name in ("low", "high", "n_wet", "n")
    )
    while not (is_increasing := np.diff(n_wet / n) > 0).all():
        starts = np.flatnonzero(np.append(True, is_increasing))
        low = low[starts]
        high = np.maximum.reduceat(high, starts)
        n_wet = np.add.reduceat(n_wet, starts)
        n = np.add.reduceat(n, starts)
    return pa.table(
        {
            "model_name": steps["model_name"][: len(n)],
            "low": low,
            "high": high,
            "n_wet": n_wet,
            "n": n,
        }
    )
