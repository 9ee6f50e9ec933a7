"""Per-station window features: lags, rolling means, leads and short sequences.

Offsets count reports, not days. The data can be heavily skewed by station, so every window runs over range
partitions (slices) ordered by station and time, each padded with copies of the rows just past its boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pluvion.columns import STATION_SORT_KEYS, TIME_SORT_KEYS
from pluvion.functions.sql import aggregate, with_columns, window_clause, select_exprs
from pluvion.operators.lookup import Lookup
from pluvion.operators.ordering import (
    IS_COPY_COLUMN,
    SLICE_COLUMN,
    RangeSlices,
    limit_per_group,
)
from pluvion.session import materialize, materialize_with_metrics

LAGGED_MEASURES = ("rainfall", "humidity_3pm", "max_temp", "min_temp")
LAGS = (1, 2, 7)
ROLLING_WINDOW_SIZES = (3, 7)
HISTORY_LENGTH = 7

LAG_SUFFIXES = (
    *(f"lag{offset}" for offset in LAGS),
    *(f"roll{window_size}" for window_size in ROLLING_WINDOW_SIZES),
)
LAG_COLUMNS = tuple(
    f"{measure}_{suffix}" for measure in LAGGED_MEASURES for suffix in LAG_SUFFIXES
)
TIME_ORDER_DESC = tuple(f"{column} DESC" for column in TIME_SORT_KEYS)


def lag_expr(expr: str, offset: int) -> str:
    """Return SQL for the value of ``expr`` at the same station, ``offset`` reports earlier."""
    return f"lag({expr}, {offset}) {window_clause([SLICE_COLUMN, 'station'], TIME_SORT_KEYS)}"


def lead_expr(expr: str) -> str:
    """Return SQL for the value of ``expr`` in the station's next report."""
    return f"lead({expr}) {window_clause([SLICE_COLUMN, 'station'], TIME_SORT_KEYS)}"


def rolling_agg_expr(agg_expr: str, window_size: int) -> str:
    """Return SQL for an aggregate over the previous ``window_size`` reports, excluding the current one."""
    return f"{agg_expr} {window_clause([SLICE_COLUMN, 'station'], TIME_SORT_KEYS, f'ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING')}"


def lag_array_expr(expr: str) -> str:
    """Return SQL for an array of the previous seven values of ``expr``, oldest first and padded with nulls."""
    return f"array({', '.join(lag_expr(expr, offset) for offset in range(HISTORY_LENGTH, 0, -1))})"


def build_lag_exprs(measures: Sequence[str] = LAGGED_MEASURES) -> dict[str, str]:
    """Build lag and rolling mean expressions for the measures, using only preceding reports."""
    exprs = {}
    for measure in measures:
        exprs |= {
            f"{measure}_lag{offset}": lag_expr(measure, offset) for offset in LAGS
        }
        exprs |= {
            f"{measure}_roll{window_size}": rolling_agg_expr(
                f"avg({measure})", window_size
            )
            for window_size in ROLLING_WINDOW_SIZES
        }
    return exprs


def build_station_slices(reports: DataFrame, n_rows: int | None = None) -> RangeSlices:
    """Plan range slices with an overlap of seven preceding rows and one following row."""
    return RangeSlices.plan(
        reports, (), STATION_SORT_KEYS, before=HISTORY_LENGTH, after=1, n_rows=n_rows
    )


def add_history_columns(
    reports: DataFrame,
    window_exprs: dict[str, str],
    backfill: Sequence[str] = (),
    slices: RangeSlices | None = None,
) -> DataFrame:
    """Add columns built with ``lag_expr``, ``lead_expr``, ``rolling_agg_expr`` or ``lag_array_expr``.

    Nulls in the ``backfill`` columns take the next non-null value in station and time order, even from a
    later station, or 0 if there is none. This removes all nulls but leaks future values.
    """
    slices = slices or build_station_slices(reports)
    # Partition by slice only so that the per-station windows and the backfill share one shuffle.
    sliced_df = slices.dealt(slices.assign_with_edges(reports))
    windowed_df = (
        with_columns(sliced_df, **window_exprs)
        .filter(f"NOT {IS_COPY_COLUMN}")
        .drop(IS_COPY_COLUMN)
    )
    return (_backfill_nulls(windowed_df, backfill) if backfill else windowed_df).drop(
        SLICE_COLUMN
    )


def drop_last_report_per_station(reports: DataFrame) -> DataFrame:
    """Drop each station's last report. Only reports from the station's latest date need to be sorted."""
    last_dates = Lookup(
        aggregate(reports, ["station"], _last_day="max(obs_date)"), ["station"]
    )
    joined_df = last_dates.attach(reports)
    is_before_last_day = "((obs_date < _last_day) <=> true)"
    last_day_df, n_last_day = materialize_with_metrics(
        joined_df.filter(f"NOT {is_before_last_day}")
    )
    flagged_df = add_history_columns(
        last_day_df,
        {"_is_followed": lead_expr("true")},
        slices=build_station_slices(last_day_df, n_last_day),
    )
    result_df = joined_df.filter(is_before_last_day).unionByName(
        flagged_df.filter("_is_followed").drop("_is_followed")
    )
    return result_df.select(*reports.columns)


def get_latest_reports(reports: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Return each station's latest seven reports as a ``history`` array, newest first."""
    latest_df = limit_per_group(
        reports.select(*STATION_SORT_KEYS, *value_columns),
        ["station"],
        TIME_ORDER_DESC,
        HISTORY_LENGTH,
    )
    report_struct = f"struct({', '.join([*TIME_SORT_KEYS, *value_columns])})"
    return aggregate(
        latest_df,
        ["station"],
        history=f"sort_array(collect_list({report_struct}), false)",
    )


def build_next_lag_exprs() -> dict[str, str]:
    """Build lag and rolling mean expressions for a station's next report from its ``history`` array."""
    exprs = {}
    for measure in LAGGED_MEASURES:
        exprs |= {
            f"{measure}_lag{offset}": f"get(history, {offset - 1}).{measure}"
            for offset in LAGS
        }
        for window_size in ROLLING_WINDOW_SIZES:
            non_null_values = (
                f"array_compact(slice(history.{measure}, 1, {window_size}))"
            )
            exprs[f"{measure}_roll{window_size}"] = (
                f"try_divide(aggregate({non_null_values}, 0D, (a, b) -> a + b), size({non_null_values}))"
            )
    return exprs


def _backfill_nulls(sliced_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Backfill within each slice, then fill trailing nulls with the first non-null value from later slices, or 0."""
    backfill_window = window_clause(
        [SLICE_COLUMN],
        [f"{key} DESC" for key in STATION_SORT_KEYS],
        "ROWS UNBOUNDED PRECEDING",
    )
    filled_df = materialize(
        with_columns(
            sliced_df,
            **{column: f"last({column}, true) {backfill_window}" for column in columns},
            _from_end=f"count(*) {backfill_window}",
        )
    )
    # Safe to broadcast: there is one row per slice, and the number of slices is capped.
    first_values_df = aggregate(
        filled_df,
        [SLICE_COLUMN],
        **{column: f"max_by({column}, _from_end)" for column in columns},
    )
    later_slices_window = window_clause(
        [], [f"{SLICE_COLUMN} DESC"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    next_value_exprs = {
        f"_next_{column}": f"last({column}, true) {later_slices_window}"
        for column in columns
    }
    joined_df = filled_df.join(
        broadcast(select_exprs(first_values_df, SLICE_COLUMN, **next_value_exprs)),
        SLICE_COLUMN,
    )
    result_df = with_columns(
        joined_df,
        **{column: f"coalesce({column}, _next_{column}, 0D)" for column in columns},
    )
    return result_df.drop("_from_end", *next_value_exprs)
