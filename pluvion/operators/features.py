"""Model inputs: the full feature table, the 21 model features and seven-step sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pluvion.columns import (
    CORE_MEASURES,
    FIELD_TYPES,
    MEASURES,
    MODEL_FEATURES,
    REPORT_KEYS,
    STATION_RATE,
    WEATHER_FIELDS,
)
from pluvion.functions.sql import with_columns, select_exprs
from pluvion.functions.weather import (
    FEATURE_EXPRS,
    IS_LABELLED,
    LABEL,
    get_feature_exprs,
    inputs_of,
)
from pluvion.operators import history
from pluvion.operators.encoding import StationRates, labelled, with_station_codes
from pluvion.operators.imputation import IMPUTED_FIELDS, clean_reports
from pluvion.operators.lookup import Lookup
from pluvion.session import run_in_parallel

FEATURE_COLUMNS = (
    *MEASURES,
    *FEATURE_EXPRS,
    *history.LAG_COLUMNS,
    STATION_RATE,
    "next_day_max_temp",
)

# Sequence model inputs, in vector order, for each of a station's seven preceding reports.
SEQUENCE_FEATURES = (
    "station_code",
    "month_sin",
    "month_cos",
    "day_sin",
    "day_cos",
    "min_temp",
    "max_temp",
    "temp_range",
    "rainfall",
    "rain_today_bin",
    "humidity_3pm",
    "humidity_change",
    "pressure_3pm",
    "pressure_change",
    "wind_gust_speed",
    "wind_speed_mean",
    "rainfall_roll7",
    "max_temp_roll7",
    "humidity_3pm_roll7",
    "storm_flag",
)
SEQUENCE_INPUTS = tuple(name for name in SEQUENCE_FEATURES if name in FEATURE_COLUMNS)


def add_model_features(reports: DataFrame) -> DataFrame:
    """Add the model features that can be derived from a single report."""
    return with_columns(reports, **get_feature_exprs(*MODEL_FEATURES))


def get_complete_reports(reports: DataFrame) -> DataFrame:
    """Filter to reports with all core measures, adding ``label`` and every model feature except the station rate."""
    complete_df = reports.filter(
        " AND ".join(f"{measure} IS NOT NULL" for measure in CORE_MEASURES)
    )
    return with_columns(add_model_features(complete_df), label=LABEL)


def scorable(reports: DataFrame, rates: StationRates) -> DataFrame:
    """Return the reports that have all 21 model features without imputation."""
    return rates.attach(get_complete_reports(reports)).filter(
        f"{STATION_RATE} IS NOT NULL"
    )


def add_missing_fields(cleaned_df: DataFrame) -> DataFrame:
    """Restore dropped weather fields as null columns so that the schema does not depend on the data."""
    null_exprs = {
        field: f"CAST(NULL AS {FIELD_TYPES[field]})"
        for field in WEATHER_FIELDS
        if field not in cleaned_df.columns
    }
    return with_columns(cleaned_df, **null_exprs).select(*REPORT_KEYS, *WEATHER_FIELDS)


def feature_table(
    reports: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, backfill: bool = True
) -> DataFrame:
    """Clean the reports and return their keys, the requested features and the label.

    Features that depend on a dropped sparse field are entirely null. Each station's last report is excluded
    because it has no ``next_day_max_temp``. Without ``backfill``, a station's initial lags stay null and no lag
    leaks future values.
    """
    lag_exprs = {
        name: expr
        for name, expr in history.build_lag_exprs().items()
        if name in columns
    }
    needs_window = bool(lag_exprs) or "next_day_max_temp" in columns
    (cleaned_df, fill_values), rates, slices = run_in_parallel(
        reports.sparkSession,
        [
            lambda: clean_reports(reports, _get_required_fields(columns)),
            lambda: StationRates.fit(labelled(reports)),
            lambda: (
                history.build_station_slices(reports.filter(IS_LABELLED))
                if needs_window
                else None
            ),
        ],
    )
    dropped_fields = set(fill_values.sparse_fields)
    available_lags = history.build_lag_exprs(
        [
            measure
            for measure in history.LAGGED_MEASURES
            if measure not in dropped_fields
        ]
    )
    if needs_window:
        # Apply window functions first so that only the raw fields are shuffled.
        base_df = history.add_history_columns(
            add_missing_fields(cleaned_df),
            {**lag_exprs, "next_day_max_temp": history.lead_expr("max_temp")},
            backfill=(
                [name for name in lag_exprs if name in available_lags]
                if backfill
                else ()
            ),
            slices=slices,
        ).filter("next_day_max_temp IS NOT NULL")
    else:
        # After cleaning, max_temp is either fully populated or entirely null.
        base_df = history.drop_last_report_per_station(
            add_missing_fields(cleaned_df)
        ).filter("max_temp IS NOT NULL")
    features_df = with_columns(
        rates.attach(base_df), **get_feature_exprs(*columns), label=LABEL
    )
    dtypes = dict(features_df.dtypes)
    null_exprs = {
        name: f"CAST(NULL AS {dtypes[name]})"
        for name in get_feature_exprs(*columns)
        if inputs_of(name) & dropped_fields
    }
    return with_columns(features_df, **null_exprs).selectExpr(
        *REPORT_KEYS, *columns, "label"
    )


def build_sequence_samples(features_df: DataFrame) -> DataFrame:
    """Build a sample for each row with seven preceding reports, pairing their features (``history``) with its targets."""
    station_codes = Lookup(
        with_station_codes(features_df.select("station").distinct()), ["station"]
    )
    step_expr = (
        f"array({', '.join(f'CAST({name} AS DOUBLE)' for name in SEQUENCE_FEATURES)})"
    )
    steps_df = select_exprs(
        station_codes.attach(features_df),
        *REPORT_KEYS,
        "label",
        target_max_temp="max_temp",
        step=step_expr,
    )
    # Filter on a lagged id rather than the history so that key-only queries can prune the array columns.
    window_exprs = {
        "history": history.lag_array_expr("step"),
        "oldest": history.lag_expr("obs_id", history.HISTORY_LENGTH),
    }
    sequences_df = history.add_history_columns(
        steps_df, window_exprs, slices=history.build_station_slices(features_df)
    )
    return sequences_df.filter("oldest IS NOT NULL").select(
        *REPORT_KEYS, "history", "target_max_temp", "label"
    )


def _get_required_fields(columns: Sequence[str]) -> list[str]:
    """Return the source fields for the given features, plus ``max_temp``, which is needed to filter reports."""
    required = {"max_temp", *columns}.union(
        *map(inputs_of, get_feature_exprs(*columns))
    )
    return [
        field
        for field in IMPUTED_FIELDS
        if field in required or required & history.build_lag_exprs([field]).keys()
    ]
