"""Test that refreshing the lag table minimizes input scans and handles edge cases."""

from __future__ import annotations

from datetime import date

import pytest

from pluvion.columns import REPORT_KEYS
from pluvion.operators import changes, history
from pluvion.operators.bounded import create_small_df
from pluvion.operators.lookup import BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES
from pluvion.operators.ordering import SLICE_COLUMN, RangeSlices
from pluvion.session import DEFAULT_MIN_TASK_ROWS
from tests.support import assert_tables_equal


def test_lag_update_scans_stored_and_incoming_rows_once(spark):
    observations_df = _make_observations(
        spark, [(day, "A", day) for day in range(1, 31)]
    )
    stored_df, stored_rows_read = _with_row_counter(
        changes.build_initial_lags(observations_df.filter("obs_id != 15"))
    )
    incoming_df, incoming_rows_read = _with_row_counter(observations_df)
    updates_df = changes.compute_lag_updates(
        stored_df, incoming_df.filter("obs_id = 15")
    )
    assert sorted(row.obs_id for row in updates_df.collect()) == list(range(15, 23))
    assert (stored_rows_read.value, incoming_rows_read.value) == (29, 30)


def test_initial_lags_scan_input_twice_and_split_skewed_station(spark, monkeypatch):
    n_rows = 6 * DEFAULT_MIN_TASK_ROWS
    original_dealt = RangeSlices.dealt
    slice_plans = []
    keys_df = spark.range(n_rows).selectExpr(
        "id AS obs_id", "'A' AS station", "DATE '2017-01-01' AS obs_date"
    )
    observations_df, rows_read = _with_row_counter(_with_measures(keys_df))
    monkeypatch.setattr(
        RangeSlices,
        "dealt",
        lambda slices, df: slice_plans.append(slices) or original_dealt(slices, df),
    )
    lags_df = changes.build_initial_lags(observations_df).select(
        "obs_id", "max_temp_lag7"
    )
    assert_tables_equal(
        lags_df,
        keys_df.selectExpr(
            "obs_id", "IF(obs_id >= 7, obs_id - 7D, NULL) AS max_temp_lag7"
        ),
    )
    assert rows_read.value == 2 * n_rows
    assert (
        max(
            size
            for _, size in slice_plans[0]
            .assign(keys_df)
            .groupBy(SLICE_COLUMN)
            .count()
            .collect()
        )
        < 2 * DEFAULT_MIN_TASK_ROWS
    )


@pytest.mark.parametrize("broadcast_bytes", [DEFAULT_BROADCAST_BYTES, 0])
def test_lag_update_handles_null_keys_and_duplicate_ids(spark, broadcast_bytes):
    spark = spark.newSession()
    spark.conf.set(BROADCAST_BYTES_SETTING, str(broadcast_bytes))
    # Synthetic data: nine copies of one observation, null stations and dates, and a station with no new rows.
    stored_records = [
        (1, "A", 1),
        *[(5, "A", 5)] * 9,
        (6, "A", None),
        (7, None, 1),
        (8, "quiet", 9),
    ]
    incoming_records = [
        (2, "A", 2),
        (5, "A", 6),
        (9, "A", 9),
        (20, None, 2),
        (30, "B", None),
        (40, "C", 1),
        (40, "C", 1),
    ]
    updates_df = changes.compute_lag_updates(
        changes.build_initial_lags(_make_observations(spark, stored_records)),
        _make_observations(spark, incoming_records),
    )
    expected = [
        (2, "inserted", 1.0, None),
        (5, "refreshed", 2.0, None),
        *[(5, "refreshed", 5.0, None)] * 4,
        (5, "refreshed", 5.0, 1.0),
        (5, "refreshed", 5.0, 2.0),
        (9, "inserted", 5.0, 5.0),
        (20, "inserted", None, None),
        (30, "inserted", None, None),
        (40, "inserted", None, None),
        (40, "inserted", 40.0, None),
    ]
    expected_df = create_small_df(
        spark,
        expected,
        "obs_id bigint, origin string, max_temp_lag1 double, max_temp_lag7 double",
    )
    assert_tables_equal(updates_df.select(*expected_df.columns), expected_df)


def test_previously_inserted_row_keeps_its_origin(spark):
    first_updates_df = changes.compute_lag_updates(
        changes.build_initial_lags(_make_observations(spark, [])),
        _make_observations(spark, [(2, "A", 2)]),
    )
    second_updates_df = changes.compute_lag_updates(
        first_updates_df, _make_observations(spark, [(1, "A", 1), (2, "A", 2)])
    )
    rows = second_updates_df.select("obs_id", "origin", "max_temp_lag1").collect()
    assert sorted(rows) == [(1, "inserted", None), (2, "inserted", 1.0)]


def test_empty_batch_produces_no_updates(spark):
    stored_df = changes.build_initial_lags(_make_observations(spark, [(1, "A", 1)]))
    assert (
        changes.compute_lag_updates(stored_df, _make_observations(spark, [])).collect()
        == []
    )


def _make_observations(spark, records):
    """Build a DataFrame of January 2017 observations from ``(obs_id, station, day)`` tuples."""
    rows = [
        (obs_id, station, day and date(2017, 1, day))
        for obs_id, station, day in records
    ]
    return _with_measures(
        create_small_df(spark, rows, "obs_id bigint, station string, obs_date date")
    )


def _with_measures(keys_df):
    return keys_df.selectExpr(
        *REPORT_KEYS,
        *(f"CAST(obs_id AS DOUBLE) AS {name}" for name in history.LAGGED_MEASURES),
    )


def _with_row_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
