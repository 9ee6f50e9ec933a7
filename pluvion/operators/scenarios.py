"""What-if scenarios: apply overrides to baseline measures and build feature rows that any model can score."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from pluvion.columns import CORE_MEASURES
from pluvion.functions.sql import (
    aggregate,
    with_columns,
    double,
    format_percent,
    select_exprs,
    quoted,
    quoted_list,
    stack_expr,
)
from pluvion.models.base import Model, require_features
from pluvion.operators.bounded import array_literal
from pluvion.operators.features import add_model_features
from pluvion.operators.ordering import add_row_numbers
from pluvion.operators.prediction import with_each_model
from pluvion.sources.tables import Catalog

# Unlike published forecasts, scenarios classify a probability of exactly 0.5 as rain.
RAIN_THRESHOLD = 0.5
VERDICT_EXPR = f"CASE WHEN prob_rain >= {RAIN_THRESHOLD} THEN 'rain' WHEN prob_rain < {RAIN_THRESHOLD} THEN 'dry' END"

MAX_PRESETS = 1000

_COUNTS = f"(item.feature IN ({quoted_list(CORE_MEASURES)}) AND item.amount IS NOT NULL) IS TRUE"


def add_scenario_features(
    scenarios: DataFrame, catalog: Catalog, apply_overrides: bool = True
) -> DataFrame:
    """Add the core measures and their derived model features, excluding the station rate.

    Each measure uses its last non-null override, falling back to its catalog baseline.
    """
    measure_exprs = {
        measure: double(catalog[measure].baseline) for measure in CORE_MEASURES
    }
    if apply_overrides:
        for measure, baseline in measure_exprs.items():
            matching_overrides = f"filter(overrides, item -> item.feature = '{measure}' AND item.amount IS NOT NULL)"
            measure_exprs[measure] = (
                f"coalesce(try_element_at({matching_overrides}, -1).amount, {baseline})"
            )
    # The shared feature expressions only read the month from the date, so the year and day are placeholders.
    return add_model_features(
        with_columns(
            scenarios, **measure_exprs, obs_date="make_date(2000, month_no, 1)"
        )
    ).drop("obs_date")


def skipped_overrides(scenarios: DataFrame, key_col: str) -> DataFrame:
    """Return one row per invalid override, with the reason it was skipped."""
    skipped_df = scenarios.selectExpr(
        key_col, "posexplode(overrides) AS (override_no, item)"
    ).filter(f"NOT ({_COUNTS})")
    reason_expr = "CASE WHEN item IS NULL THEN 'empty' WHEN item.amount IS NULL THEN 'no_amount' ELSE 'unknown_measure' END"
    return select_exprs(
        skipped_df,
        key_col,
        "override_no",
        "item.feature",
        "item.amount",
        reason=reason_expr,
    )


def compare_with_baseline(
    scenarios: DataFrame, key_col: str, catalog: Catalog, models: Mapping[str, Model]
) -> DataFrame:
    """Compute the rain probability with and without overrides for each scenario and model."""
    df = scenarios
    for prefix, apply_overrides in (("base", False), ("chance", True)):
        df = require_features(
            add_scenario_features(df, catalog, apply_overrides), *models.values()
        )
        df = df.withColumns(
            {
                f"{prefix}{i}": model.prediction()
                for i, model in enumerate(models.values())
            }
        )
    cols_by_model = {name: (f"chance{i}", f"base{i}") for i, name in enumerate(models)}
    return select_exprs(
        df.selectExpr(
            key_col,
            "overrides",
            stack_expr(cols_by_model, ("model_name", "prob_rain", "base_prob")),
        ),
        key_col,
        "model_name",
        "prob_rain",
        "base_prob",
        prob_change="prob_rain - base_prob",
        verdict=VERDICT_EXPR,
        n_skipped=f"coalesce(array_size(filter(overrides, item -> NOT ({_COUNTS}))), 0)",
    )


def get_model_inputs(
    df: DataFrame, key_col: str, models: Mapping[str, Model]
) -> DataFrame:
    """Return the input feature names and values for each row and model."""
    input_exprs = {
        name: (
            f"CAST(array({quoted_list(model.features)}) AS array<string>)",
            f"CAST(array({', '.join(model.features)}) AS array<double>)",
        )
        for name, model in models.items()
    }
    unpivot_expr = stack_expr(
        input_exprs, ("model_name", "feature_names", "feature_values")
    )
    return require_features(df, *models.values()).selectExpr(key_col, unpivot_expr)


def score_station_presets(
    stations: DataFrame,
    presets: DataFrame,
    catalog: Catalog,
    models: Mapping[str, Model],
) -> DataFrame:
    """Score every preset at every station. ``prob_rain`` is rounded; ``verdict`` is based on ``exact_prob``."""
    features_df = add_scenario_features(presets, catalog).drop("overrides")
    presets_array, _ = array_literal(features_df, MAX_PRESETS, "presets")
    scored_df = with_each_model(
        stations.select("*", inline(presets_array)),
        models,
        ["preset", "station", "lat", "lon"],
    )
    output_exprs = {
        "prob_rain": "bround(prob_rain, 3)",
        "verdict": VERDICT_EXPR,
        "exact_prob": "prob_rain",
    }
    return select_exprs(
        scored_df, "preset", "model_name", "station", "lat", "lon", **output_exprs
    )


def summarize_network(station_results: DataFrame) -> DataFrame:
    """Compute dashboard summary metrics per preset and model, breaking ties by ascending station name."""
    return aggregate(
        station_results,
        ["preset", "model_name"],
        n_stations="count(*)",
        n_wet=f"count_if(prob_rain >= {RAIN_THRESHOLD})",
        mean_prob="avg(prob_rain)",
        wettest_station="min_by(station, struct(-prob_rain, station))",
        wettest_prob="max(prob_rain)",
        driest_station="min_by(station, struct(prob_rain, station))",
        driest_prob="min(prob_rain)",
        headline_prob="min_by(exact_prob, station)",
    )


def filter_stations_by_name(stations: DataFrame, pattern: str) -> DataFrame:
    """Return stations whose name contains a match for the regex ``pattern``, ignoring ASCII case."""
    return stations.filter(f"station RLIKE {quoted(f'(?i){pattern}')}")


def build_result_views(
    station_results: DataFrame, group_cols: Sequence[str] = ("preset",)
) -> DataFrame:
    """List each station in the 'all' view and in either 'wet' or 'dry', ranked by descending rain probability."""
    views_df = with_columns(
        station_results,
        view_name=f"explode(array('all', IF(prob_rain >= {RAIN_THRESHOLD}, 'wet', 'dry')))",
        falling="-prob_rain",
    )
    return select_exprs(
        add_row_numbers(views_df, [*group_cols, "view_name"], ["falling", "station"]),
        *group_cols,
        "view_name",
        "station",
        position_no="place",
        prob_rain="prob_rain",
        prob_text=format_percent("prob_rain"),
        verdict="verdict",
    )
