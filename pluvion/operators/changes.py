"""Merge late-arriving data into stored tables.

Every merge is idempotent and independent of the order in which changes arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pluvion.columns import FIELD_TYPES, REPORT_KEYS, WEATHER_FIELDS
from pluvion.functions.sql import (
    aggregate,
    with_columns,
    window_clause,
    select_exprs,
    schema_ddl,
)
from pluvion.operators import history
from pluvion.operators.lookup import Lookup
from pluvion.operators.ordering import limit_per_group
from pluvion.operators.prediction import deduplicate_station_days
from pluvion.session import materialize, materialize_with_metrics

STATION_DAY_KEY = ("station", "obs_date")
IS_VALID_CHANGE_KIND = "(change_kind IN ('upsert', 'delete')) IS TRUE"
STATION_DAY_SCHEMA = f"""station string, obs_date date, correction_id bigint, issued_at timestamp_ntz,
                         is_deleted boolean, was_reported boolean, {schema_ddl(FIELD_TYPES)}"""

FORECAST_DAY_KEY = ("model_name", "forecast_date")

LAG_TABLE_SCHEMA = (
    "obs_id bigint, station string, obs_date date, origin string, "
    + schema_ddl(
        dict.fromkeys((*history.LAGGED_MEASURES, *history.LAG_COLUMNS), "double")
    )
)

_LATEST_CORRECTION_ORDER = ("issued_at DESC NULLS LAST", "correction_id DESC")


def build_station_day_snapshot(reports: DataFrame) -> DataFrame:
    """Build the initial station-day snapshot, before any corrections."""
    return select_exprs(
        deduplicate_station_days(reports),
        *STATION_DAY_KEY,
        *WEATHER_FIELDS,
        correction_id="CAST(NULL AS BIGINT)",
        issued_at="CAST(NULL AS TIMESTAMP_NTZ)",
        is_deleted="false",
        was_reported="true",
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction per station day, in the snapshot schema."""
    return select_exprs(
        limit_per_group(
            corrections.filter(IS_VALID_CHANGE_KIND),
            STATION_DAY_KEY,
            _LATEST_CORRECTION_ORDER,
        ),
        *STATION_DAY_KEY,
        "correction_id",
        "issued_at",
        is_deleted="change_kind = 'delete'",
        was_reported="false",
        **{
            field: f"IF(change_kind = 'delete', NULL, {field})"
            for field in WEATHER_FIELDS
        },
    )


def latest_days(stored: DataFrame, corrected: DataFrame) -> DataFrame:
    """Merge corrections into the snapshot, keeping the latest version of each station day.

    Deletes are retained as tombstones so that an older upsert cannot restore the row.
    """
    changed_keys = corrected.select(*STATION_DAY_KEY)
    # Each input has at most one row per key, so a two-row frame covers both.
    merge_window = window_clause(
        STATION_DAY_KEY,
        _LATEST_CORRECTION_ORDER,
        "ROWS BETWEEN CURRENT ROW AND 1 FOLLOWING",
    )
    ranked_df = with_columns(
        stored.join(changed_keys, list(STATION_DAY_KEY), "left_semi").unionByName(
            corrected
        ),
        was_reported=f"max(was_reported) {merge_window}",
        _place=f"row_number() {window_clause(STATION_DAY_KEY, _LATEST_CORRECTION_ORDER)}",
    )
    return stored.join(changed_keys, list(STATION_DAY_KEY), "left_anti").unionByName(
        ranked_df.filter("_place = 1").drop("_place")
    )


def latest_files(published: DataFrame, issued: DataFrame) -> DataFrame:
    """Return the rows of the latest forecast file per model and date, deduplicated by station."""
    forecasts_df = published.unionByName(issued)
    latest_issues = Lookup(
        aggregate(forecasts_df, FORECAST_DAY_KEY, latest_issue="max(issued_at)"),
        FORECAST_DAY_KEY,
    )
    latest_df = (
        latest_issues.attach(forecasts_df)
        .filter("issued_at = latest_issue")
        .drop("latest_issue")
    )
    return limit_per_group(latest_df, [*FORECAST_DAY_KEY, "station"], ["forecast_id"])


def build_initial_lags(reports: DataFrame) -> DataFrame:
    """Build the initial lag table, retaining the source measures for incremental refreshes."""
    measures_df = reports.select(*REPORT_KEYS, *history.LAGGED_MEASURES)
    return with_columns(
        history.add_history_columns(measures_df, history.build_lag_exprs()),
        origin="'kept'",
    )


def compute_lag_updates(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the lag-table rows to upsert for incoming reports.

    Only stations with incoming reports are processed, from their earliest incoming date onward plus a
    seven-row lookback. Reports that are already stored are not treated as new.
    """
    columns = (*REPORT_KEYS, *history.LAGGED_MEASURES)
    incoming = materialize(incoming.select(*columns))
    start_dates = Lookup(
        aggregate(incoming, ["station"], first_new="min(obs_date)"), ["station"]
    )
    measures_df = select_exprs(stored, *columns, is_inserted="origin = 'inserted'")
    old_df, n_old = materialize_with_metrics(
        _select_overlap_and_lookback(measures_df, start_dates)
    )
    new_df, n_new = materialize_with_metrics(
        incoming.join(old_df.filter("overlaps"), "obs_id", "left_anti")
    )
    combined_df = with_columns(new_df, is_inserted="true", is_new="true").unionByName(
        with_columns(old_df.drop("overlaps"), is_new="false")
    )
    follows_new = history.rolling_agg_expr("max(is_new)", history.HISTORY_LENGTH)
    exprs = {**history.build_lag_exprs(), "follows_new": follows_new}
    lags_df = history.add_history_columns(
        combined_df,
        exprs,
        slices=history.build_station_slices(combined_df, n_old + n_new),
    )
    updates_df = with_columns(
        lags_df.filter("is_new OR follows_new"),
        origin="IF(is_inserted, 'inserted', 'refreshed')",
    )
    return updates_df.drop("is_inserted", "is_new", "follows_new")


def _select_overlap_and_lookback(stored: DataFrame, start_dates: Lookup) -> DataFrame:
    """Select each station's rows from ``first_new`` on (flagged ``overlaps``) and a seven-row lookback in one pass."""
    indexed_df = start_dates.attach(
        with_columns(stored, row_no="monotonically_increasing_id()")
    )
    candidates_df = indexed_df.filter("obs_date IS NOT NULL AND first_new IS NOT NULL")
    # A unique group key per overlapping row exempts it from the limit and spreads skewed stations across tasks.
    keyed_df = select_exprs(
        candidates_df,
        *stored.columns,
        overlap_no="IF(obs_date >= first_new, row_no, NULL)",
    )
    selected_df = limit_per_group(
        keyed_df,
        ["station", "overlap_no"],
        history.TIME_ORDER_DESC,
        history.HISTORY_LENGTH,
    )
    return select_exprs(selected_df, *stored.columns, overlaps="overlap_no IS NOT NULL")
