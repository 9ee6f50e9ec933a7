"""Test that streaming forecast verification avoids unnecessary shuffles and handles edge cases."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from pluvion.operators import verification
from pluvion.operators.bounded import create_small_df
from pluvion.sources.stored import MONTHLY_PARTITION_THRESHOLD_BYTES
from pluvion.streaming.views import DailyVerification
from tests.support import get_physical_plan

_EVENT_SCHEMA = """model_name string, station string, forecast_date date, temp_pred double, prob_rain double,
              obs_id bigint, max_temp double, label int"""
_FIRST = date(2016, 12, 31)
_SECOND = date(2017, 1, 1)


@pytest.mark.parametrize(("n_years", "n_shuffles"), [(10, 1), (40, 2)])
def test_observations_are_reshuffled_only_when_spanning_many_partitions(
    spark, tmp_path, monkeypatch, n_years, n_shuffles
):
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans[path] = get_physical_plan(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    observations = [
        _make_observation_row("A", date(2017 - year_offset, 1, 1), year_offset, 20.0, 1)
        for year_offset in range(n_years)
    ]
    _apply_batches(DailyVerification(spark, str(tmp_path)), observations)
    assert plans[f"{tmp_path}/actuals/rows"].count("Exchange") == n_shuffles
    assert spark.read.parquet(f"{tmp_path}/actuals/rows").count() == n_years


def test_observations_are_joined_only_for_dates_with_forecasts(
    spark, tmp_path, monkeypatch
):
    joined_ids = []
    original_daily_errors = verification.daily_errors

    def daily_errors_spy(forecasts_df, observations_df):
        joined_ids.append(sorted(row.obs_id for row in observations_df.collect()))
        return original_daily_errors(forecasts_df, observations_df)

    monkeypatch.setattr(verification, "daily_errors", daily_errors_spy)
    rows = _apply_batches(
        DailyVerification(spark, str(tmp_path)),
        [
            _make_forecast_row("A", _FIRST, 21.0, 0.9),
            _make_observation_row("A", _FIRST, 5, 20.0, 1),
            _make_observation_row("A", _SECOND, 6, 10.0, 0),
        ],
        [_make_forecast_row("A", _SECOND, 13.0, 0.9)],
        [
            _make_observation_row("A", _FIRST, 4, 19.0, 1),
            _make_observation_row("A", date(2016, 6, 1), 7, 15.0, 0),
        ],
    )
    assert rows == [
        ("model", _FIRST, 1, 1, 2.0, 1.0),
        ("model", _SECOND, 1, 1, 3.0, 0.0),
    ]
    assert joined_ids == [[5], [6], [4, 5]]


def test_handles_null_keys_duplicate_ids_and_empty_batch(spark, tmp_path):
    # Synthetic data: null stations and dates, duplicate rows, and one ID with conflicting readings.
    forecasts = [
        _make_forecast_row(station, _FIRST, 21.0, 0.9)
        for station in ("A", "A", "B", "", None)
    ]
    forecasts += [
        _make_forecast_row("A", None, 21.0, 0.9),
        _make_forecast_row("A", _SECOND, 12.0, math.nan),
    ]
    observations = [_make_observation_row("A", _FIRST, 2, 20.0, 1)] * 2 + [
        _make_observation_row(None, _FIRST, 3, 0.0, 0),
        _make_observation_row("A", None, 4, 0.0, 0),
    ]
    observations += [
        _make_observation_row("B", _FIRST, 6, 0.0, 0),
        _make_observation_row("B", _FIRST, 5, None, None),
        _make_observation_row("", _FIRST, 7, 17.0, 0),
    ]
    observations += [
        _make_observation_row("A", _SECOND, 8, 0.0, 1),
        _make_observation_row("A", _SECOND, 8, 11.0, 1),
    ]
    rows = _apply_batches(
        DailyVerification(spark, str(tmp_path)), forecasts, [], observations
    )
    assert rows == [
        ("model", _FIRST, 5, 4, 2.0, 2 / 3),
        ("model", _SECOND, 1, 1, 1.0, None),
    ]


def test_late_observation_is_included_when_errors_have_finer_partitions_than_logs(
    spark, tmp_path
):
    DailyVerification(spark, str(tmp_path))
    monthly_view = DailyVerification(
        spark, str(tmp_path), MONTHLY_PARTITION_THRESHOLD_BYTES
    )
    rows = _apply_batches(
        monthly_view,
        [_make_forecast_row("A", _FIRST, 21.0, 0.9)],
        [_make_observation_row("A", _FIRST, 1, 20.0, 1)],
    )
    assert rows == [("model", _FIRST, 1, 1, 1.0, 1.0)]


def _make_forecast_row(station, forecast_date, temp_pred, prob_rain) -> tuple:
    return "model", station, forecast_date, temp_pred, prob_rain, None, None, None


def _make_observation_row(station, obs_date, obs_id, max_temp, label) -> tuple:
    return None, station, obs_date, None, None, obs_id, max_temp, label


def _apply_batches(view, *batches) -> list:
    for batch_id, records in enumerate(batches):
        path = f"{view.folder}/arrivals/{batch_id}"
        create_small_df(view.spark, records, _EVENT_SCHEMA).coalesce(1).write.parquet(
            path
        )
        view.apply(view.spark.read.parquet(path), batch_id)
    return sorted(view.read().collect())
