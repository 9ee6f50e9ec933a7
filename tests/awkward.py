"""Synthetic data for a small station network, covering edge cases that are rare in real data."""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

from pluvion.columns import WIND_DIRECTION_FIELDS, MEASURES
from tests.support import write_tables

BUSY = "Busy ${env:HOME} Port"
TARGET = date(2017, 3, 18)

# Typical values, keyed by measure name prefix.
_BASELINE_VALUES = {
    "min": 12,
    "max": 23,
    "temp": 18,
    "humidity": 60,
    "pressure": 1015,
    "wind_gust": 45,
    "wind": 15,
}


def write_edge_case_tables(output_dir: Path, fallback_dir: str) -> str:
    """Write reports, forecasts and corrections to ``output_dir``, taking the other tables from ``fallback_dir``."""
    rng = random.Random(7)
    reports = _generate_reports(rng)
    tables = {
        "forecasts": _forecasts(rng, reports),
        "obs_corrections": _generate_corrections(rng, reports),
    }
    return write_tables(output_dir, fallback_dir, weather_obs=reports, **tables)


def _generate_weather_fields(rng: random.Random) -> dict:
    fields = {}
    for measure in MEASURES:
        baseline = next(
            (
                value
                for prefix, value in _BASELINE_VALUES.items()
                if measure.startswith(prefix)
            ),
            5,
        )
        is_missing = rng.random() < (0.6 if measure == "sunshine" else 0.02)
        fields[measure] = (
            None if is_missing else round(rng.gauss(baseline, 8), rng.choice([0, 1, 6]))
        )
    fields |= {
        name: rng.choice(["N", "SSW", "E", "nw", " N", "", "it's \\", None])
        for name in WIND_DIRECTION_FIELDS
    }
    rain_values = ["Yes", "Yes", "No", "No", "No", "No", "yes", "Yes ", None]
    return {
        **fields,
        "rain_today": rng.choice(rain_values),
        "rain_tomorrow": rng.choice(rain_values),
    }


def _generate_reports(rng: random.Random) -> list[dict]:
    def make_dates(count: int, step: int = 1) -> list[date]:
        return [TARGET + timedelta(step * (2 - offset)) for offset in range(count)]

    dates_by_station = {
        # Skewed key: a third of all rows have the same station and date.
        BUSY: [TARGET] * 170 + make_dates(60, 3),
        "Mount 観測所": make_dates(90, 9),
        'Quote "Q", Upper': make_dates(70),
        "no barometer": make_dates(40),
        "no vane": make_dates(40),
        "never labelled": make_dates(12),
        " five": make_dates(5),
        "one": make_dates(1),
        "\U0001f327 leap": [
            date(2016, 2, 29),
            date(2016, 12, 31),
            date(2016, 1, 1),
            date(1969, 12, 30),
        ],
        "Ａ wide": make_dates(8),
        "": make_dates(9),
    }
    overrides_by_station = {
        "no barometer": {"pressure_9am": None, "pressure_3pm": None, "rainfall": None},
        "no vane": {
            "wind_dir_3pm": None,
            "wind_speed_9am": -1.0,
            "wind_speed_3pm": 0.0,
            "rainfall": -0.0,
        },
        "never labelled": {"rain_tomorrow": None, "temp_9am": -237.7},
    }
    rows = [
        {
            "station": station,
            "obs_date": obs_date,
            **_generate_weather_fields(rng),
            **overrides_by_station.get(station, {}),
        }
        for station, station_dates in dates_by_station.items()
        for obs_date in station_dates
    ]
    rng.shuffle(rows)
    for index, row in enumerate(rows):
        delay = timedelta(rng.choice([-1, 1, 1, 1, 1, 1, 40, 400]))
        row |= {
            "obs_id": 3 * index - 100,
            "received_at": datetime.combine(row["obs_date"], time(9)) + delay,
        }
    return rows


def _forecasts(rng: random.Random, reports: list[dict]) -> list[dict]:
    rows = []
    for forecast_id, report in enumerate(reports):
        model_name = rng.choice(["smooth", "smooth", "steps", "constant"])
        probs_by_model = {
            "smooth": [rng.random()],
            "steps": [0.0, 0.1, 0.3, 0.5, 1.0, 55.0, None],
            "constant": [0.5],
        }
        rows.append(
            {
                "forecast_id": forecast_id,
                "model_name": model_name,
                "issued_at": datetime.combine(
                    report["obs_date"], time(rng.choice([6, 6, 6, 18]))
                ),
                "station": rng.choice([report["station"]] * 9 + ["nowhere"]),
                "forecast_date": report["obs_date"],
                "temp_pred": rng.choice(
                    [rng.gauss(22, 5)] * 6 + [5.0, 50.0, -35.0, None]
                ),
                "prob_rain": rng.choice(probs_by_model[model_name]),
                "rain_flag": rng.choice([0, 0, 1, 2, None]),
            }
        )
    return rows


def _generate_corrections(rng: random.Random, reports: list[dict]) -> list[dict]:
    rows = [
        {
            "correction_id": correction_id,
            "issued_at": datetime(2017, 5, rng.randint(1, 3)),
            "change_kind": rng.choice(["upsert", "upsert", "delete", "Delete", None]),
            "obs_date": report["obs_date"] + timedelta(rng.choice([0, 0, 0, 900])),
            "station": report["station"],
            **_generate_weather_fields(rng),
        }
        for correction_id, report in enumerate(rng.choices(reports, k=150))
    ]
    # Delete the only report of its year, which leaves just a tombstone in that partition.
    tombstone_fields = {
        "station": "\U0001f327 leap",
        "obs_date": date(1969, 12, 30),
        "issued_at": datetime(2017, 6, 1),
    }
    return [
        *rows,
        *rows[:20],
        {"correction_id": 999, "change_kind": "delete", **tombstone_fields},
    ]
