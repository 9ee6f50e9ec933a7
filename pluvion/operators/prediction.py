"""Score feature rows with trained models and validate the resulting predictions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from pluvion.columns import PREDICTION_TYPES
from pluvion.functions.sql import aggregate, date_literal, select_exprs, stack_expr
from pluvion.models.base import Model, require_features
from pluvion.models.store import TrainedModel
from pluvion.operators.history import HISTORY_LENGTH, get_latest_reports
from pluvion.operators.metrics import PREDICTS_RAIN
from pluvion.operators.ordering import limit_per_group
from pluvion.sources.tables import require_columns

RAIN_FLAG = f"CAST({PREDICTS_RAIN} AS INT)"
ERROR_METRICS = {
    "temp_mae": "avg(abs(temp_pred - max_temp))",
    "rain_accuracy": f"avg(CAST({RAIN_FLAG} = label AS INT))",
}

# A predicted maximum temperature outside this range, in degrees Celsius, indicates a faulty model or bad inputs.
PLAUSIBLE_MAX_TEMP_RANGE = (5, 50)


def add_predictions(
    rows: DataFrame, rain_model: TrainedModel, temp_model: TrainedModel
) -> DataFrame:
    """Add the unrounded ``temp_pred`` and ``prob_rain``, using each model's own station rates."""
    return rain_model.predict(temp_model.predict(rows, "temp_pred"), "prob_rain")


def score_with_model_rates(
    rows: DataFrame,
    models: Mapping[str, TrainedModel],
    score_fn: Callable[[DataFrame, dict[str, Model]], DataFrame],
) -> DataFrame:
    """Score rows encoded with each model's station rates and union the results; models without rates share one call."""
    models_without_rates = {
        name: trained.model for name, trained in models.items() if not trained.rates
    }
    scored_dfs = [
        score_fn(trained.encode(rows), {name: trained.model})
        for name, trained in models.items()
        if trained.rates
    ]
    return reduce(
        DataFrame.unionByName,
        (
            [score_fn(rows, models_without_rates), *scored_dfs]
            if models_without_rates
            else scored_dfs
        ),
    )


def with_each_model(
    rows: DataFrame, models: Mapping[str, Model], keep: Sequence[str]
) -> DataFrame:
    """Return one row per input row and rain model, with ``model_name`` and the unrounded ``prob_rain``."""
    prob_cols = {
        f"_chance{i}": model.prediction() for i, model in enumerate(models.values())
    }
    scored_df = require_features(rows, *models.values()).withColumns(prob_cols)
    cols_by_model = {
        name: [column] for name, column in zip(models, prob_cols, strict=True)
    }
    return scored_df.selectExpr(
        *keep, stack_expr(cols_by_model, ("model_name", "prob_rain"))
    )


def format_predictions(
    scored_df: DataFrame, keys: Sequence[str] = ("station", "obs_date AS forecast_date")
) -> DataFrame:
    """Round predictions for publication; ``rain_flag`` is computed before rounding."""
    rounded_exprs = {
        "temp_pred": "bround(temp_pred, 2)",
        "prob_rain": "bround(prob_rain, 4)",
    }
    return select_exprs(scored_df, *keys, **rounded_exprs, rain_flag=RAIN_FLAG)


def deduplicate_station_days(reports: DataFrame) -> DataFrame:
    """Keep the report with the lowest ``obs_id`` for each station and date."""
    return limit_per_group(reports, ["station", "obs_date"], ["obs_id"])


def get_day_with_history(
    rows: DataFrame, date: str, features: Sequence[str]
) -> DataFrame:
    """Return each station's first row on ``date`` with seven prior rows as ``history``; drop stations with fewer."""
    history_df = get_latest_reports(
        rows.filter(f"obs_date < {date_literal(date)}"), features
    )
    day_df = deduplicate_station_days(rows.filter(f"obs_date = {date_literal(date)}"))
    return day_df.join(
        history_df.filter(f"size(history) = {HISTORY_LENGTH}"), "station"
    )


def run_sanity_checks(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count rows per group with an out-of-range temperature, probability or flag. Nulls count as failures."""
    failure_counts = {
        "bad_temp": "count_if((temp_pred BETWEEN {} AND {}) IS NOT TRUE)".format(
            *PLAUSIBLE_MAX_TEMP_RANGE
        ),
        "bad_prob": "count_if((prob_rain BETWEEN 0 AND 1) IS NOT TRUE)",
        "bad_flag": "count_if((rain_flag IN (0, 1)) IS NOT TRUE)",
    }
    return aggregate(
        require_columns(predictions, PREDICTION_TYPES, "the predictions"),
        group_cols,
        n_rows="count(*)",
        n_stations="count(DISTINCT station)",
        **failure_counts,
        passed=f"{' + '.join(failure_counts.values())} = 0",
    )
