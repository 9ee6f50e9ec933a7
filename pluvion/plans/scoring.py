"""Batch scoring jobs that generate, publish and evaluate forecasts using saved models.

Specify a model by the name of a supplied model or by the directory a training job saved it to. ``calibrated`` applies
the calibration that a tuning run saved with the rain model.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pluvion.columns import MODEL_FEATURES, PREDICTION_TYPES
from pluvion.functions.sql import (
    aggregate,
    date_literal,
    with_columns,
    window_clause,
    quoted,
    schema_ddl,
)
from pluvion.functions.weather import IS_LABELLED
from pluvion.models import store
from pluvion.operators import changes, metrics, prediction
from pluvion.operators.bounded import reindex_by_names
from pluvion.operators.features import scorable
from pluvion.operators.lookup import Lookup
from pluvion.plans.defaults import TARGET_DATE
from pluvion.plans.features import (
    load_features_for_date,
    load_scorable_reports,
    station_rates,
)
from pluvion.session import run_in_parallel, materialize, resolve_output_dir
from pluvion.sources.metric_log import MetricLog, classifier_entry
from pluvion.sources.predictions import publish_day
from pluvion.sources.stored import StoredTable, append_new_rows, date_partition_expr
from pluvion.sources.tables import (
    TABLE_TYPES,
    read_reports,
    read_table,
    get_table_size_bytes,
)

__all__ = [
    "approx_roc_auc",
    "backtest_by_station",
    "evaluate_day",
    "evaluate_day_from_history",
    "evaluate_saved_models",
    "predict_day",
    "predict_day_from_history",
    "publish_forecasts",
    "score_station_days",
]


def predict_day(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = TARGET_DATE,
    station: str | None = None,
    rain_model: str = store.RAIN_BOOST,
    temp_model: str = store.TEMP_BOOST,
    calibrated: bool = False,
    features_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict and publish each station's maximum temperature and next-day rain probability for a date.

    If ``station`` is given, only that station's row in the published file is replaced.
    """
    models = _load_forecast_models(spark, data_dir, rain_model, temp_model, calibrated)
    features_df = _filter_by_station(
        load_features_for_date(spark, data_dir, features_dir, date), station
    )
    complete_df = prediction.deduplicate_station_days(features_df).dropna(
        subset=MODEL_FEATURES
    )
    if station is not None and complete_df.isEmpty():
        raise ValueError(f"Station {station!r} has no usable report on {date}")
    predictions_df = prediction.format_predictions(
        prediction.add_predictions(complete_df, *models)
    )
    return publish_day(
        predictions_df, resolve_output_dir(spark, out_dir), date, station
    )


def evaluate_day(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = TARGET_DATE,
    station: str | None = None,
    rain_model: str = store.RAIN_BOOST,
    temp_model: str = store.TEMP_BOOST,
    calibrated: bool = False,
    features_dir: str | None = None,
) -> DataFrame:
    """Evaluate the saved models' predictions for a date against the observed values."""
    models = _load_forecast_models(spark, data_dir, rain_model, temp_model, calibrated)
    features_df = _filter_by_station(
        load_features_for_date(spark, data_dir, features_dir, date), station
    )
    scored_df = prediction.add_predictions(
        features_df.dropna(subset=MODEL_FEATURES), *models
    )
    return aggregate(
        scored_df,
        forecast_date=date_literal(date),
        n_rows="count(*)",
        **prediction.ERROR_METRICS,
    )


def predict_day_from_history(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = TARGET_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Generate and publish each station's forecast for a date using only its previous seven reports."""
    predictions_df = prediction.format_predictions(
        _score_from_history(spark, data_dir, date)
    )
    return publish_day(predictions_df, resolve_output_dir(spark, out_dir), date)


def evaluate_day_from_history(
    spark: SparkSession, data_dir: str, *, date: str = TARGET_DATE
) -> DataFrame:
    """Evaluate the history models for a date against same-day rain, next-day rain and maximum temperature."""
    return aggregate(
        _score_from_history(spark, data_dir, date),
        forecast_date=date_literal(date),
        n_stations="count(*)",
        temp_mae=prediction.ERROR_METRICS["temp_mae"],
        today_accuracy=f"avg(CAST({prediction.RAIN_FLAG} = rain_today_bin AS INT))",
        tomorrow_accuracy=prediction.ERROR_METRICS["rain_accuracy"],
    )


def score_station_days(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: str = "0001-01-01",
    last_date: str = "9999-12-31",
    replace: bool = False,
    rain_model: str = store.RAIN_BOOST,
    temp_model: str = store.TEMP_BOOST,
    calibrated: bool = False,
    reports_per_step: int = 5_000_000_000,
    out_dir: str | None = None,
) -> DataFrame:
    """Score every station-day with complete data and write the results to ``station_predictions``.

    Dates are committed in batches of about ``reports_per_step`` reports, and a restart skips dates
    already in the table. With ``replace``, the given date range is rescored and overwritten instead.
    """
    models = _load_forecast_models(spark, data_dir, rain_model, temp_model, calibrated)
    path = f"{resolve_output_dir(spark, out_dir)}/station_predictions"
    partition_expr = date_partition_expr(
        "forecast_date", get_table_size_bytes(spark, data_dir, "weather_obs")
    )
    table = StoredTable(spark, path, schema_ddl(PREDICTION_TYPES), partition_expr)
    reports_df = read_reports(spark, data_dir).filter(
        _date_between_expr("obs_date", first_date, last_date)
    )
    rain_rates = station_rates(spark, data_dir)

    def score_reports(df: DataFrame) -> DataFrame:
        features_df = scorable(prediction.deduplicate_station_days(df), rain_rates)
        return prediction.format_predictions(
            prediction.add_predictions(features_df, *models)
        )

    if replace:
        table.replace_where(
            _date_between_expr("forecast_date", first_date, last_date),
            score_reports(reports_df),
        )
        return table.read()
    if table.is_created:
        scored_dates = Lookup(
            table.read()
            .selectExpr("forecast_date AS obs_date", "true AS done")
            .distinct(),
            ["obs_date"],
        )
        reports_df = scored_dates.attach(reports_df).filter("done IS NULL")
    for batch_start, batch_end in _split_date_ranges(reports_df, reports_per_step):
        table.merge(
            score_reports(
                reports_df.filter(
                    _date_between_expr("obs_date", batch_start, batch_end)
                )
            ),
            DataFrame.unionByName,
        )
    return table.read()


def backtest_by_station(
    spark: SparkSession,
    data_dir: str,
    *,
    rain_model: str = store.RAIN_BOOST,
    temp_model: str = store.TEMP_BOOST,
    calibrated: bool = False,
) -> DataFrame:
    """Backtest the saved models on each station's full history to show where they perform poorly."""
    labelled_df = load_scorable_reports(spark, data_dir).filter(IS_LABELLED)
    return aggregate(
        prediction.add_predictions(
            labelled_df,
            *_load_forecast_models(spark, data_dir, rain_model, temp_model, calibrated),
        ),
        ["station"],
        n_rows="count(*)",
        n_wet="sum(label)",
        n_called=f"count_if({metrics.PREDICTS_RAIN})",
        **prediction.ERROR_METRICS,
    )


def evaluate_saved_models(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Sequence[str] = store.RAIN_MODELS,
    out_dir: str | None = None,
) -> DataFrame:
    """Evaluate the saved rain models on the full history, rank them by ROC-AUC and log their metrics."""
    labelled_df = load_scorable_reports(spark, data_dir).filter(IS_LABELLED)
    scored_df = prediction.score_with_model_rates(
        labelled_df,
        store.load_models(spark, data_dir, *models),
        partial(prediction.with_each_model, keep=["label"]),
    )
    metrics_df = metrics.compute_classification_metrics(
        metrics.count_outcomes(scored_df, ["model_name"]), ["model_name"]
    )
    metric_cols = ["n_rows", *metrics.CONFUSION_COLUMNS, *metrics.THRESHOLD_METRICS]
    all_models_df = reindex_by_names(metrics_df, "model_name", list(models)).fillna(
        0, metric_cols
    )
    rank_expr = (
        f"row_number() {window_clause([], ['roc_auc DESC', 'model_name'])} AS rank_no"
    )
    results_df = materialize(
        all_models_df.selectExpr("model_name", rank_expr, *metric_cols, "roc_auc")
    )
    entries = [
        classifier_entry(row.model_name, row.asDict()) for row in results_df.collect()
    ]
    MetricLog(spark, resolve_output_dir(spark, out_dir)).record("saved_models", entries)
    return results_df


def approx_roc_auc(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.002
) -> DataFrame:
    """Approximate each saved rain model's yearly ROC-AUC to within ``tolerance``, without ranking every score."""
    labelled_df = with_columns(
        load_scorable_reports(spark, data_dir).filter(IS_LABELLED),
        year_no="year(obs_date)",
    )
    models = {
        name: trained.model
        for name, trained in store.load_models(
            spark, data_dir, *store.RAIN_MODELS
        ).items()
    }
    scored_df = prediction.with_each_model(labelled_df, models, ["year_no", "label"])
    return metrics.compute_binned_roc_auc(
        scored_df, ["model_name", "year_no"], tolerance
    )


def publish_forecasts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge forecasts into ``published_forecasts``; a newer file fully replaces the earlier one for its model and date."""
    output_dir = resolve_output_dir(spark, out_dir)
    forecasts_df = read_table(spark, data_dir, "forecasts")
    partition_expr = date_partition_expr(
        "forecast_date", get_table_size_bytes(spark, data_dir, "forecasts")
    )
    table = StoredTable(
        spark,
        f"{output_dir}/published_forecasts",
        schema_ddl(TABLE_TYPES["forecasts"]),
        partition_expr,
    )
    file_key = [*changes.FORECAST_DAY_KEY, "issued_at"]
    files_df = append_new_rows(
        forecasts_df.select(*file_key).distinct(),
        f"{output_dir}/forecast_files",
        file_key,
    )
    issue_stats_df = aggregate(
        files_df,
        changes.FORECAST_DAY_KEY,
        first_issue="min(issued_at)",
        n_issues="count(*)",
    )
    issue_lookup = Lookup(issue_stats_df, changes.FORECAST_DAY_KEY)
    for batch_filter in ("issued_at = first_issue", "issued_at > first_issue"):
        table.merge(
            issue_lookup.attach(forecasts_df)
            .filter(batch_filter)
            .select(*forecasts_df.columns),
            changes.latest_files,
        )
    return issue_lookup.attach(table.read()).select(
        *changes.FORECAST_DAY_KEY,
        "station",
        "issued_at",
        "temp_pred",
        "prob_rain",
        "rain_flag",
        "n_issues",
    )


def _load_forecast_models(
    spark: SparkSession,
    data_dir: str,
    rain_model: str,
    temp_model: str,
    calibrated: bool,
) -> list[store.TrainedModel]:
    load_model = partial(store.load_model, spark, data_dir)
    return run_in_parallel(
        spark,
        [partial(load_model, rain_model, calibrated), partial(load_model, temp_model)],
    )


def _filter_by_station(df: DataFrame, station: str | None) -> DataFrame:
    return df if station is None else df.filter(f"station = {quoted(station)}")


def _score_from_history(spark: SparkSession, data_dir: str, date: str) -> DataFrame:
    rain_model, temp_model, reports_df = run_in_parallel(
        spark,
        [
            lambda: store.load_model(spark, data_dir, store.RAIN_HISTORY),
            lambda: store.load_model(spark, data_dir, store.TEMP_HISTORY),
            lambda: load_scorable_reports(spark, data_dir),
        ],
    )
    history_df = prediction.get_day_with_history(
        reports_df,
        date,
        sorted({*rain_model.model.features, *temp_model.model.features}),
    )
    return prediction.add_predictions(history_df, rain_model, temp_model)


def _date_between_expr(
    column: str, start: datetime.date | str, end: datetime.date | str
) -> str:
    return f"{column} BETWEEN {date_literal(start)} AND {date_literal(end)}"


def _split_date_ranges(
    reports_df: DataFrame, reports_per_step: int
) -> list[tuple[datetime.date, datetime.date]]:
    """Return consecutive date ranges with roughly equal report counts; collects at most one row per date."""
    daily_counts_df = aggregate(reports_df, ["obs_date"], n="count(*)")
    batched_df = with_columns(
        daily_counts_df,
        step_no=f"(sum(n) {window_clause([], ['obs_date'])} - n) DIV {reports_per_step}",
    )
    ranges_df = aggregate(
        batched_df, ["step_no"], first="min(obs_date)", last="max(obs_date)"
    )
    return sorted((row.first, row.last) for row in ranges_df.collect())
