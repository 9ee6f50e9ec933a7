"""Join archived forecasts to observed actuals for forecast verification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pluvion.functions.sql import aggregate, with_columns, select_exprs
from pluvion.functions.weather import LABEL
from pluvion.operators.lookup import salted_join
from pluvion.operators.prediction import ERROR_METRICS

DAY_KEY = ("station", "forecast_date")
IS_VALID_PROBABILITY = "prob_rain BETWEEN 0 AND 1"


def get_actuals(reports: DataFrame) -> DataFrame:
    """Select each report's observed ``max_temp`` and rain label, keyed by station and forecast date."""
    return select_exprs(
        reports,
        "station",
        "obs_date AS forecast_date",
        "obs_id",
        "max_temp",
        label=LABEL,
    )


def actuals(observed: DataFrame, sorted_by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate ``get_actuals`` output by station and date, keeping the lowest-id row even if its values are null.

    ``sorted_by`` columns must be determined by station and date. They are retained, and each partition is sorted by them.
    """
    if sorted_by:
        # Spark uses sort-based aggregation for structs, so a task needs no hash table in addition to its sort.
        group_cols = [*sorted_by, *DAY_KEY]
        first_row_expr = "min_by(struct(obs_id, max_temp, label), obs_id)"
        return aggregate(observed, group_cols, lowest=first_row_expr).select(
            *group_cols, "lowest.*"
        )
    return aggregate(
        observed,
        DAY_KEY,
        obs_id="min(obs_id)",
        max_temp="min_by(max_temp, obs_id)",
        label="min_by(label, obs_id)",
    )


def join_actuals(forecasts: DataFrame, reports: DataFrame) -> DataFrame:
    """Join forecasts to the actual ``max_temp`` and ``label``, dropping forecasts with no matching report."""
    return salted_join(forecasts, actuals(get_actuals(reports)), DAY_KEY)


def get_labelled_rain_forecasts(forecasts: DataFrame, reports: DataFrame) -> DataFrame:
    """Return forecasts with a valid probability and a non-null next-day rain label."""
    return join_actuals(forecasts.filter(IS_VALID_PROBABILITY), reports).filter(
        "label IS NOT NULL"
    )


def daily_errors(forecasts: DataFrame, observed: DataFrame) -> DataFrame:
    """Compute the forecast count, the count matched to actuals so far, and error metrics per model and date."""
    cleaned_df = with_columns(
        forecasts, prob_rain=f"IF({IS_VALID_PROBABILITY}, prob_rain, NULL)"
    )
    return aggregate(
        salted_join(cleaned_df, actuals(observed), DAY_KEY, "left"),
        ["model_name", "forecast_date"],
        n_forecasts="count(*)",
        n_matched="count(obs_id)",
        **ERROR_METRICS,
    )
