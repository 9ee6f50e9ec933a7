"""What-if analysis with the saved rain models: user requests, named presets and dashboard tables.

A model is identified by a supplied model's name or by the directory where a training job saved it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pluvion.functions.sql import with_columns, format_percent
from pluvion.models.base import Model
from pluvion.models.store import (
    RAIN_BOOST,
    RAIN_MODELS,
    TEMP_BOOST,
    TrainedModel,
    load_models,
)
from pluvion.operators import scenarios, whatif
from pluvion.operators.encoding import StationRates
from pluvion.operators.features import scorable
from pluvion.operators.prediction import score_with_model_rates
from pluvion.plans.features import station_rates
from pluvion.session import run_in_parallel, materialize, resolve_output_dir, spread
from pluvion.sources.files import write_table
from pluvion.sources.tables import Catalog, read_catalog, read_reports, read_table

__all__ = [
    "dashboard_kpis",
    "feature_sweeps",
    "scenario_model_inputs",
    "score_scenario_requests",
    "station_rain_map",
    "station_result_table",
    "tornado_sensitivity",
    "two_feature_grid",
    "whatif_report",
]

GRID_MEASURES = ("max_temp", "humidity_3pm")


def scenario_model_inputs(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Sequence[str] = (*RAIN_MODELS, TEMP_BOOST),
) -> DataFrame:
    """Build each request's features and align them to the feature names that each saved model expects."""
    catalog, rates, models_by_name = _load_scoring_context(spark, data_dir, models)
    requests = rates.attach_or_overall(read_table(spark, data_dir, "scenario_requests"))
    features_df = scenarios.add_scenario_features(requests, catalog)
    return score_with_model_rates(
        features_df,
        models_by_name,
        lambda encoded_df, model_group: scenarios.get_model_inputs(
            encoded_df, "request_id", model_group
        ),
    )


def score_scenario_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Sequence[str] = RAIN_MODELS,
    out_dir: str | None = None,
) -> DataFrame:
    """Batch-score the requests with each rain model and write ignored overrides to ``skipped_overrides``."""
    requests = read_table(spark, data_dir, "scenario_requests")
    path = f"{resolve_output_dir(spark, out_dir)}/skipped_overrides"
    write_skipped = partial(
        write_table, scenarios.skipped_overrides(requests, "request_id"), path
    )
    (catalog, rates, models_by_name), _ = run_in_parallel(
        spark, [partial(_load_scoring_context, spark, data_dir, models), write_skipped]
    )
    return score_with_model_rates(
        rates.attach_or_overall(requests),
        models_by_name,
        lambda encoded_df, model_group: scenarios.compare_with_baseline(
            encoded_df, "request_id", catalog, model_group
        ),
    )


def feature_sweeps(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] = whatif.SWEEP_MEASURES,
    model: str = RAIN_BOOST,
) -> DataFrame:
    """Compute each request's rain probability while sweeping one measure at a time over its full range."""
    requests, loaded_model, catalog = _load_request_features(spark, data_dir, model)
    return whatif.sweep_measures(
        requests, "request_id", loaded_model, catalog, measures
    )


def two_feature_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] = GRID_MEASURES,
    model: str = RAIN_BOOST,
) -> DataFrame:
    """Compute each request's rain probability and the dry/rain decision boundary over a grid of two measures.

    Each row holds the probabilities along the first measure at one step of the second.
    """
    requests, loaded_model, catalog = _load_request_features(spark, data_dir, model)
    return _score_grid(requests, "request_id", loaded_model, catalog, *measures)


def tornado_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    deviations: float = 1.0,
    model: str = RAIN_BOOST,
) -> DataFrame:
    """Rank the ten measures with the largest effect on each request's rain probability."""
    requests, loaded_model, catalog = _load_request_features(spark, data_dir, model)
    return whatif.compute_tornado_sensitivity(
        requests, "request_id", loaded_model, catalog, deviations
    )


def whatif_report(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = RAIN_BOOST,
    out_dir: str | None = None,
) -> DataFrame:
    """Write all what-if tables for the named presets to ``whatif`` and return their baseline comparison."""
    report_dir = f"{resolve_output_dir(spark, out_dir)}/whatif"
    catalog, rates, models_by_name = _load_scoring_context(spark, data_dir, [model])
    loaded_model = models_by_name[model].model
    encode = models_by_name[model].encode
    presets = read_table(spark, data_dir, "scenario_presets")
    encoded_presets = encode(
        rates.attach_or_overall(with_columns(presets, station="CAST(NULL AS STRING)"))
    )
    reports = encode(scorable(read_reports(spark, data_dir), rates))
    features_df = materialize(scenarios.add_scenario_features(encoded_presets, catalog))
    table_builders = {
        "comparison": lambda: scenarios.compare_with_baseline(
            encoded_presets, "preset", catalog, {model: loaded_model}
        ),
        "skipped_overrides": lambda: scenarios.skipped_overrides(presets, "preset"),
        "feature_sweeps": lambda: whatif.sweep_measures(
            features_df, "preset", loaded_model, catalog
        ),
        "two_feature_grid": lambda: _score_grid(
            features_df, "preset", loaded_model, catalog, *GRID_MEASURES
        ),
        "tornado_sensitivity": lambda: whatif.compute_tornado_sensitivity(
            features_df, "preset", loaded_model, catalog
        ),
        "ice_curves": lambda: whatif.compute_ice_curves(reports, loaded_model, catalog),
    }
    written_tables = run_in_parallel(
        spark,
        [
            lambda name=name: write_table(
                table_builders[name](), f"{report_dir}/{name}"
            )
            for name in table_builders
        ],
    )
    comparison = with_columns(written_tables[0], prob_text=format_percent("prob_rain"))
    return comparison.select(
        "preset",
        "prob_rain",
        "base_prob",
        "prob_change",
        "verdict",
        "prob_text",
        "n_skipped",
    )


def station_rain_map(
    spark: SparkSession, data_dir: str, *, models: Sequence[str] = RAIN_MODELS
) -> DataFrame:
    """Score each preset at every station on the map with each rain model."""
    return _score_stations(spark, data_dir, models).drop("exact_prob")


def dashboard_kpis(
    spark: SparkSession, data_dir: str, *, models: Sequence[str] = RAIN_MODELS
) -> DataFrame:
    """Summarise each preset across all stations: wet station count, mean probability, wettest and driest station."""
    return scenarios.summarize_network(_score_stations(spark, data_dir, models))


def station_result_table(
    spark: SparkSession,
    data_dir: str,
    *,
    search: str = "port|^mount",
    model: str = RAIN_BOOST,
) -> DataFrame:
    """Return a model's results for stations matching a regular expression, in the 'all', 'wet' and 'dry' views."""
    return scenarios.build_result_views(
        _score_stations(spark, data_dir, [model], search)
    )


def _load_scoring_context(
    spark: SparkSession, data_dir: str, models: Sequence[str]
) -> tuple[Catalog, StationRates, dict[str, TrainedModel]]:
    loaders = [
        partial(read_catalog, spark, data_dir),
        partial(station_rates, spark, data_dir),
        partial(load_models, spark, data_dir, *models),
    ]
    return tuple(run_in_parallel(spark, loaders))


def _load_request_features(
    spark: SparkSession, data_dir: str, model: str
) -> tuple[DataFrame, Model, Catalog]:
    catalog, rates, models_by_name = _load_scoring_context(spark, data_dir, [model])
    requests = rates.attach_or_overall(
        spread(read_table(spark, data_dir, "scenario_requests"))
    )
    return (
        scenarios.add_scenario_features(
            models_by_name[model].encode(requests), catalog
        ),
        models_by_name[model].model,
        catalog,
    )


def _score_grid(
    df: DataFrame,
    key: str,
    model: Model,
    catalog: Catalog,
    x_measure: str,
    y_measure: str,
) -> DataFrame:
    grid = whatif.score_two_measure_grid(
        df, key, model, catalog, along=x_measure, across=y_measure
    )
    return grid.withColumnRenamed(
        "step_no",
        "humidity_step" if y_measure == "humidity_3pm" else f"{y_measure}_step",
    )


def _score_stations(
    spark: SparkSession, data_dir: str, models: Sequence[str], name_pattern: str = ""
) -> DataFrame:
    catalog, rates, models_by_name = _load_scoring_context(spark, data_dir, models)
    stations = rates.attach_or_overall(
        scenarios.filter_stations_by_name(
            read_table(spark, data_dir, "stations"), name_pattern
        )
    )
    presets = read_table(spark, data_dir, "scenario_presets")
    return score_with_model_rates(
        stations,
        models_by_name,
        lambda encoded_df, model_group: scenarios.score_station_presets(
            encoded_df, presets, catalog, model_group
        ),
    )
