"""Streaming jobs that replay the input tables until all available data is processed.

Rerunning a job with the same output directory resumes from its checkpoint and ingests only new files. A table is read
in about ``n_batches`` micro-batches, or more if they would exceed ``pluvion.streaming.deliveries.MAX_BATCH_BYTES``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pluvion.models.store import RAIN_BOOST, TEMP_BOOST, load_models
from pluvion.plans.features import station_rates
from pluvion.session import run_in_parallel, resolve_output_dir
from pluvion.sources.tables import get_table_size_bytes
from pluvion.streaming import views
from pluvion.streaming.deliveries import run_available_now, replay

__all__ = [
    "stream_corrections",
    "stream_file_ingest",
    "stream_forecast_verification",
    "stream_monthly_rain_rates",
    "stream_rain_scoring",
    "stream_recent_history",
]

N_BATCHES = 3


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    n_batches: int = N_BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest report lines incrementally and maintain data quality counts per file."""
    size_bytes = get_table_size_bytes(spark, data_dir, "weather_lines")
    view = views.LoadedFiles(
        spark, f"{resolve_output_dir(spark, out_dir)}/file_ingest", size_bytes
    )
    run_available_now(
        view.writer(replay(spark, data_dir, "weather_lines", view.folder, n_batches))
    )
    return view.read()


def stream_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    n_batches: int = N_BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the latest state of each corrected day, handling out-of-order corrections."""
    size_bytes = get_table_size_bytes(spark, data_dir, "obs_corrections")
    view = views.CorrectedDays(
        spark, f"{resolve_output_dir(spark, out_dir)}/corrections", size_bytes
    )
    run_available_now(
        view.writer(replay(spark, data_dir, "obs_corrections", view.folder, n_batches))
    )
    return view.read()


def stream_monthly_rain_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    n_batches: int = N_BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each station's monthly rain rate, including late-arriving reports."""
    size_bytes = get_table_size_bytes(spark, data_dir, "weather_obs")
    view = views.MonthlyRainRates(
        spark, f"{resolve_output_dir(spark, out_dir)}/monthly_rain_rates", size_bytes
    )
    run_available_now(
        view.writer(replay(spark, data_dir, "weather_obs", view.folder, n_batches))
    )
    return view.read()


def stream_recent_history(
    spark: SparkSession,
    data_dir: str,
    *,
    n_batches: int = N_BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain each station's latest seven reports and the lag features for its next report."""
    size_bytes = get_table_size_bytes(spark, data_dir, "weather_obs")
    view = views.RecentHistory(
        spark, f"{resolve_output_dir(spark, out_dir)}/recent_history", size_bytes
    )
    run_available_now(
        view.writer(replay(spark, data_dir, "weather_obs", view.folder, n_batches))
    )
    return view.read()


def stream_rain_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    n_batches: int = N_BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Score incoming reports with the saved models, using static station rates computed from the full history."""
    view = views.ReportScoresView(
        spark, f"{resolve_output_dir(spark, out_dir)}/rain_scoring"
    )
    reports, rates, models = run_in_parallel(
        spark,
        [
            lambda: replay(spark, data_dir, "weather_obs", view.folder, n_batches),
            lambda: station_rates(spark, data_dir),
            lambda: load_models(spark, data_dir, RAIN_BOOST, TEMP_BOOST).values(),
        ],
    )
    run_available_now(view.writer(reports, rates, *models))
    return view.read()


def stream_forecast_verification(
    spark: SparkSession,
    data_dir: str,
    *,
    n_batches: int = N_BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Update each model's daily temperature error and rain accuracy as forecasts and reports arrive."""
    size_bytes = get_table_size_bytes(spark, data_dir, "forecasts")
    view = views.DailyVerification(
        spark, f"{resolve_output_dir(spark, out_dir)}/forecast_verification", size_bytes
    )
    sources = ("forecasts", "weather_obs")
    streams = run_in_parallel(
        spark,
        [
            partial(replay, spark, data_dir, name, view.folder, n_batches)
            for name in sources
        ],
    )
    run_available_now(view.writer(*streams))
    return view.read()
