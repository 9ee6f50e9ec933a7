"""Business rules that downstream consumers rely on, tested against hand-computed cases."""

from __future__ import annotations

import json
import math
from datetime import date, datetime

import pytest

from pluvion.columns import MEASURES
from pluvion.plans import cleaning, features, runs, whatif
from tests.support import read_records, write_tables

_LOGIT_MODEL_NAMES = ["rain_logit"]


def _make_scenario(*overrides: tuple) -> dict:
    return {
        "month_no": 1,
        "overrides": [
            dict(zip(("feature", "amount"), pair, strict=True)) for pair in overrides
        ],
    }


def _make_evaluation_entry(
    entry_id: int, model_name: str, hour: int, roc_auc: str
) -> dict:
    metadata = {
        "entry_id": entry_id,
        "experiment": "e",
        "logged_at": datetime(2017, 1, 1, hour),
    }
    return {
        **metadata,
        "phase": "evaluation",
        "model_name": model_name,
        "cells": ["0", roc_auc, "0", "0", "0", "[]"],
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, small_dir) -> str:
    """Write input tables with ten reports and a rain model whose log-odds are ``humidity_3pm - 50``."""
    base_term = {"model_name": "rain_logit", "steps_back": 0, "spread": 1.0}
    strings = {
        "station": "a",
        "wind_gust_dir": "N",
        "wind_dir_9am": "N",
        "wind_dir_3pm": "N",
        "rain_today": "No",
    }
    reports = [
        {
            **dict.fromkeys(MEASURES, 5.0),
            **strings,
            "obs_id": day,
            "obs_date": date(2017, 1, day),
            "rain_tomorrow": "No",
        }
        | {
            "sunshine": 5.0 if day > 4 else None,
            "evaporation": 5.0 if day > 5 else None,
        }
        | {"wind_speed_9am": 5.0 if day > 2 else -1.0}
        for day in range(1, 11)
    ]
    humidity_col = "humidity_3pm"
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        small_dir,
        model_terms=[
            {**base_term, "feature": "intercept", "center": 0.0, "weight": 0.0},
            {**base_term, "feature": humidity_col, "center": 50.0, "weight": 1.0},
        ],
        scenario_requests=[
            {
                "request_id": 1,
                **_make_scenario(
                    (humidity_col, 10),
                    (humidity_col, 51),
                    (humidity_col, None),
                    ("fog", 1),
                ),
            },
        ],
        scenario_presets=[{"preset": "even", **_make_scenario((humidity_col, 49.999))}],
        stations=[{"station": name} for name in ("b", "a", "C")],
        run_log=[
            _make_evaluation_entry(1, "tree", 9, "0.9"),
            _make_evaluation_entry(2, "tree", 9, "0.7"),
            _make_evaluation_entry(3, "tree", 8, "0.95"),
            _make_evaluation_entry(4, "forest", 1, "0.70"),
            _make_evaluation_entry(4, "forest", 1, "0.70"),
            _make_evaluation_entry(5, "boosted", 2, "nan"),
        ],
        weather_obs=reports,
    )


def test_last_non_null_override_takes_precedence(spark, data_dir):
    (row,) = whatif.score_scenario_requests(
        spark, data_dir, models=_LOGIT_MODEL_NAMES
    ).collect()
    assert (row.prob_rain, row.verdict, row.n_skipped) == (
        pytest.approx(1 / (1 + math.exp(-1))),
        "rain",
        2,
    )


def test_verdict_uses_unrounded_probability(spark, data_dir):
    predictions_df = whatif.station_rain_map(
        spark, data_dir, models=_LOGIT_MODEL_NAMES
    ).select("prob_rain", "verdict")
    assert predictions_df.collect() == [(0.5, "dry")] * 3


def test_kpis_use_rounded_probabilities_and_break_ties_by_station_name(spark, data_dir):
    (row,) = whatif.dashboard_kpis(spark, data_dir, models=_LOGIT_MODEL_NAMES).collect()
    assert (row.n_stations, row.n_wet, row.wettest_station, row.driest_station) == (
        3,
        3,
        "C",
        "C",
    )


def test_feature_grid_supports_any_two_measures(spark, data_dir):
    grid = whatif.two_feature_grid(
        spark, data_dir, measures=["humidity_3pm", "rainfall"], model="rain_logit"
    ).collect()
    (bounds,) = (
        row
        for row in read_records(data_dir, "feature_catalog")
        if row["feature"] == "humidity_3pm"
    )
    first_wet_step = math.ceil(39 * (50 - bounds["lo"]) / (bounds["hi"] - bounds["lo"]))
    actual = sorted((row.rainfall_step, row.boundary_steps, row.n_wet) for row in grid)
    assert actual == [
        (step, [first_wet_step], 40 - first_wet_step) for step in range(40)
    ]


def test_leaderboard_uses_latest_entry_and_breaks_ties_by_name(spark, data_dir):
    leaderboard_df = (
        runs.model_leaderboard(spark, data_dir)
        .orderBy("rank_no")
        .select("model_name", "n_runs", "roc_auc")
    )
    assert leaderboard_df.collect() == [
        ("forest", 1, 0.7),
        ("tree", 3, 0.7),
        ("boosted", 1, None),
    ]


def test_column_is_dropped_only_above_forty_percent_missing(spark, data_dir):
    audit = {
        row.field_name: row
        for row in cleaning.cleaning_audit(spark, data_dir).collect()
    }
    outcomes = [
        (audit[name].is_dropped, audit[name].filled_by_station)
        for name in ("sunshine", "evaporation")
    ]
    assert outcomes == [(False, 4), (True, 0)]


def test_feature_table_reports_null_counts_and_rejects_null_model_features(
    spark, data_dir, tmp_path
):
    reports = [
        {**report, "rainfall": None} for report in read_records(data_dir, "weather_obs")
    ]
    null_rainfall_dir = write_tables(tmp_path / "data", data_dir, weather_obs=reports)
    with pytest.raises(ValueError, match="model features rainfall$"):
        features.build_feature_table(spark, null_rainfall_dir, out_dir=str(tmp_path))
    null_counts = json.loads((tmp_path / "feature_nulls.json").read_text())
    assert [
        null_counts.get(name)
        for name in ("rainfall", "evaporation", "wind_chill_9am", "sunshine")
    ] == [9, 9, 2, None]
