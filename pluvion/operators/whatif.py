"""Sensitivity analysis of a model's predicted rain probability to changes in input measures.

Features derived from a changed measure are recomputed. Each curve is computed as a single array within its
input row, so a sweep increases the computation but not the number of shuffled rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame

from pluvion.columns import CORE_MEASURES, MODEL_FEATURES
from pluvion.functions.sql import (
    aggregate,
    array_of,
    with_columns,
    double,
    window_clause,
    select_exprs,
    quoted,
    stack_expr,
    substitute_column,
)
from pluvion.functions.weather import get_feature_exprs, inputs_of
from pluvion.models.base import FeaturePath, Model, require_features
from pluvion.operators.scenarios import RAIN_THRESHOLD
from pluvion.operators.splits import SEED, sample_reports
from pluvion.sources.tables import Catalog

SWEEP_MEASURES = (
    "max_temp",
    "humidity_3pm",
    "min_temp",
    "humidity_9am",
    "pressure_3pm",
)

# A catalog range is assumed to span six standard deviations.
STDDEVS_PER_RANGE = 6


def sweep_measures(
    df: DataFrame,
    key_col: str,
    model: Model,
    catalog: Catalog,
    measures: Sequence[str] = SWEEP_MEASURES,
    n_points: int = 80,
) -> DataFrame:
    """Predict each row's rain probability across each measure's range, with the trend from first to last point."""
    grids = {measure: _build_grid(catalog, measure, n_points) for measure in measures}
    # Each measure runs in separate tasks, so a worker holds one curve per batch row regardless of the measure count.
    curves_df = reduce(
        DataFrame.union,
        (
            _predict_curves(df, [key_col], model, {name: grid})
            for name, grid in grids.items()
        ),
    )
    trend_expr = f"IF(probs[{n_points - 1}] > probs[0], 'up', 'down')"
    points_df = _explode_curves(with_columns(curves_df, trend=trend_expr))
    return points_df.select(
        key_col, "feature", "point_no", "feature_value", "prob_rain", "trend"
    )


def score_two_measure_grid(
    df: DataFrame,
    key_col: str,
    model: Model,
    catalog: Catalog,
    along: str = "max_temp",
    across: str = "humidity_3pm",
    n_steps: int = 40,
) -> DataFrame:
    """For each row and ``step_no`` of ``across``, predict probabilities over ``along`` and find decision boundaries."""
    steps_expr = array_of(_build_grid(catalog, across, n_steps))
    exploded_df = df.drop(across).selectExpr(
        "*", f"posexplode({steps_expr}) AS (step_no, {across})"
    )
    features_df = with_columns(
        require_features(exploded_df, model), **_get_dependent_features(across)
    )
    crosses_threshold = (
        f"(probs[step] >= {RAIN_THRESHOLD}) != (probs[step - 1] >= {RAIN_THRESHOLD})"
    )
    return select_exprs(
        features_df.withColumn(
            "probs", _predict_curve(model, along, _build_grid(catalog, along, n_steps))
        ),
        key_col,
        "step_no",
        across,
        "probs",
        n_wet=f"size(filter(probs, prob -> prob >= {RAIN_THRESHOLD}))",
        boundary_steps=f"filter(sequence(1, {n_steps - 1}), step -> {crosses_threshold})",
    )


def compute_tornado_sensitivity(
    df: DataFrame,
    key_col: str,
    model: Model,
    catalog: Catalog,
    n_stddevs: float = 1.0,
    top_n: int = 10,
) -> DataFrame:
    """Rank each row's top measures by the probability swing when perturbed down and up, clamped to their range."""
    bound_exprs = {}
    for measure in CORE_MEASURES:
        lo, hi, _ = catalog[measure]
        delta = double(n_stddevs * (hi - lo) / STDDEVS_PER_RANGE)
        bound_exprs[measure] = [
            f"greatest({double(lo)}, {measure} - {delta})",
            f"least({double(hi)}, {measure} + {delta})",
        ]
    baseline_df = require_features(df, model).withColumn(
        "prob_rain", model.prediction()
    )
    swing_expr = "abs(probs[1] - probs[0])"
    ranked_df = select_exprs(
        _predict_curves(baseline_df, [key_col, "prob_rain"], model, bound_exprs),
        key_col,
        "feature",
        rank_no=f"row_number() {window_clause([key_col], [f'{swing_expr} DESC', 'feature'])}",
        low_value="grid[0]",
        high_value="grid[1]",
        prob_low="probs[0]",
        prob_high="probs[1]",
        swing=swing_expr,
        trend="IF(probs[1] >= probs[0], 'up', 'down')",
        prob_rain="prob_rain",
    )
    return ranked_df.filter(f"rank_no <= {top_n}")


def compute_ice_curves(
    df: DataFrame,
    model: Model,
    catalog: Catalog,
    measure: str = "max_temp",
    n_samples: int = 50,
    n_points: int = 60,
    seed: int = SEED,
) -> DataFrame:
    """Compute a measure's individual conditional expectation (ICE) curves for a random sample of reports."""
    sample_df = with_columns(
        sample_reports(df, n_samples, seed),
        sample_no=f"row_number() {window_clause([], ['obs_id'])}",
    )
    points_df = _explode_curves(
        _predict_curves(
            sample_df,
            ["sample_no", "obs_id"],
            model,
            {measure: _build_grid(catalog, measure, n_points)},
        )
    )
    return points_df.selectExpr(
        "sample_no", "point_no", "obs_id", f"feature_value AS {measure}", "prob_rain"
    )


def compute_partial_dependence(
    df: DataFrame,
    model: Model,
    catalog: Catalog,
    measures: Sequence[str],
    n_points: int = 60,
) -> DataFrame:
    """Compute each measure's partial dependence by averaging the ICE curves of all rows."""
    grids = {measure: _build_grid(catalog, measure, n_points) for measure in measures}
    # Sum the arrays element-wise to avoid exploding each input row into one row per grid point.
    sums_expr = (
        f"array({', '.join(f'sum(probs[{point}])' for point in range(n_points))})"
    )
    sums_df = aggregate(
        _predict_curves(df, [], model, grids),
        ["feature"],
        probs=sums_expr,
        n_rows="count(*)",
    )
    when_clauses = " ".join(
        f"WHEN {quoted(measure)} THEN {array_of(grid)}"
        for measure, grid in grids.items()
    )
    points_df = _explode_curves(
        with_columns(sums_df, grid=f"CASE feature {when_clauses} END")
    )
    return points_df.selectExpr(
        "feature",
        "point_no",
        "feature_value",
        "prob_rain / n_rows AS mean_prob",
        "n_rows",
    )


def _build_grid(catalog: Catalog, measure: str, n_points: int) -> FeaturePath:
    return catalog[measure].grid(n_points)


def _get_dependent_features(measure: str) -> dict[str, str]:
    return {
        name: expr
        for name, expr in get_feature_exprs(*MODEL_FEATURES).items()
        if measure in inputs_of(name)
    }


def _predict_curve(model: Model, measure: str, grid: FeaturePath) -> Column:
    # Unroll the expressions per grid point so they use codegen; inside ``transform`` Spark would interpret them.
    dependent_exprs = _get_dependent_features(measure).items()
    derived_grids = {
        name: [substitute_column(expr, measure, value) for value in grid]
        for name, expr in dependent_exprs
    }
    return model.curve({measure: grid, **derived_grids})


def _predict_curves(
    df: DataFrame, keep: Sequence[str], model: Model, grids: Mapping[str, FeaturePath]
) -> DataFrame:
    """Return one row per input row and measure, with ``feature``, input values ``grid`` and predictions ``probs``."""
    scored_df = require_features(df, model).withColumns(
        {
            f"{measure}_probs": _predict_curve(model, measure, grid)
            for measure, grid in grids.items()
        }
    )
    curve_exprs = {
        measure: (array_of(grid), f"{measure}_probs") for measure, grid in grids.items()
    }
    return scored_df.selectExpr(
        *keep, stack_expr(curve_exprs, ("feature", "grid", "probs"))
    )


def _explode_curves(curves_df: DataFrame) -> DataFrame:
    points_df = curves_df.selectExpr("*", "posexplode(probs) AS (point_no, prob_rain)")
    return with_columns(points_df, feature_value="grid[point_no]").drop("grid", "probs")
