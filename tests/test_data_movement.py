"""Test that jobs avoid unnecessary shuffling, sorting and buffering of wide rows."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from pluvion.columns import REPORT_KEYS
from pluvion.models.base import LOGISTIC
from pluvion.models.trees import LEAF, TreeEnsemble
from pluvion.operators import history
from pluvion.operators.features import feature_table
from pluvion.operators.imputation import FillValues
from pluvion.operators.ordering import RangeSlices
from pluvion.operators.splits import (
    SEED,
    build_time_holdout_expr,
    add_ordered_split,
    random_key_expr,
    shuffle_within_strata,
)
from pluvion.operators.whatif import sweep_measures
from pluvion.plans import features, splits
from pluvion.sources.tables import MeasureRange, read_reports
from tests.support import assert_tables_equal, get_physical_plan, write_tables


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each DataFrame written to Parquet during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def test_features_are_written_to_year_partitions_without_shuffle(
    spark, tmp_path, written_plans
):
    df = spark.range(800).selectExpr(
        "id AS obs_id", "date_add(DATE '2015-06-01', CAST(id AS INT)) AS obs_date"
    )
    assert_tables_equal(features._write_by_year(df, str(tmp_path)).drop("year_no"), df)
    assert len(list(tmp_path.glob("year_no=*"))) == 3
    assert "Exchange" not in written_plans[0]


@pytest.fixture
def yearly_dir(tmp_path, small_dir):
    """Write one synthetic observation per year for a single station, with the 2012 record arriving late."""
    observations = [
        {
            "obs_id": year,
            "station": "A",
            "obs_date": date(year, 1, 1),
            "max_temp": year - 2000.0,
            "rain_tomorrow": "No",
        }
        | {"received_at": datetime(2018 if year == 2012 else year, 1, 2)}
        for year in range(2008, 2018)
    ]
    return write_tables(tmp_path / "data", small_dir, weather_obs=observations)


def test_yearly_lag_refresh_does_not_rebalance(spark, yearly_dir, written_plans):
    refreshed_df = features.refresh_lag_features(spark, yearly_dir)
    assert_tables_equal(
        refreshed_df.drop("origin"), features.lag_rolling_features(spark, yearly_dir)
    )
    assert len(written_plans) == 3 and not any(
        "REBALANCE" in plan for plan in written_plans
    )


def test_date_split_writes_each_split_without_partition_by(
    spark, yearly_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        DataFrameWriter,
        "partitionBy",
        lambda *_: pytest.fail("A partitioned write sorts its rows"),
    )
    for _ in range(2):
        summary_df = splits.date_split(spark, yearly_dir, out_dir=str(tmp_path))
    assert dict(summary_df.select("split_name", "n_rows").collect()) == {
        "train": 8,
        "test": 2,
    }
    holdout_df = spark.read.parquet(f"{tmp_path}/date_split/split_name=test")
    assert sorted(row.obs_id for row in holdout_df.collect()) == [2016, 2017]


def test_sweep_evaluates_one_measure_per_udf_node(spark):
    nodes = {
        "tree_no": [0] * 3,
        "node_no": [1, 2, 3],
        "feature": ["a", LEAF, LEAF],
        "leaf_value": [0.0, -1.0, 1.0],
    }
    model = TreeEnsemble(
        pa.table(nodes | dict.fromkeys(("threshold", "cover"), [0.5] * 3)), LOGISTIC
    )
    catalog = dict.fromkeys("ab", MeasureRange(0.0, 1.0, 0.0))
    sweep_df = sweep_measures(
        spark.range(1).selectExpr("id", "0D AS a", "0D AS b"),
        "id",
        model,
        catalog,
        ["a", "b"],
    )
    assert [
        line.count("trace(")
        for line in get_physical_plan(sweep_df).splitlines()
        if "ArrowEvalPython" in line
    ] == [1, 1]
    assert sorted(sweep_df.groupBy("feature", "trend").count().collect()) == [
        ("a", "up", 80),
        ("b", "down", 80),
    ]


@pytest.mark.parametrize("n_rows", [0, 700])
def test_stratified_shuffle_assigns_row_numbers_without_window(strained, n_rows):
    df = strained.range(n_rows).selectExpr(
        "id % 650 AS obs_id", "nullif(least(id % 5, 2), 0) AS label"
    )
    row_number_expr = f"CAST(row_number() OVER (PARTITION BY label ORDER BY {random_key_expr(SEED)}) AS BIGINT) AS place"
    ranked_df = shuffle_within_strata(df, ["label"])
    assert_tables_equal(
        ranked_df,
        df.selectExpr(
            "*", row_number_expr, "count(*) OVER (PARTITION BY label) AS place_total"
        ),
    )
    assert "Window" not in get_physical_plan(ranked_df)


@pytest.fixture
def sorted_sizes(monkeypatch):
    """Capture the row count of each observation DataFrame that is range-sliced for sorting during a test."""
    row_counts, original_plan = [], RangeSlices.plan

    def plan_spy(df, *args, **kwargs):
        if "obs_id" in df.columns:
            row_counts.append(df.count())
        return original_plan(df, *args, **kwargs)

    monkeypatch.setattr(RangeSlices, "plan", plan_spy)
    return row_counts


@pytest.mark.parametrize("max_temp", [20.0, None])
def test_same_day_features_impute_only_required_columns_and_sort_only_latest_dates(
    spark, tmp_path, small_dir, sorted_sizes, monkeypatch, max_temp
):
    # Synthetic data: three stations with two gauges each.
    records = [
        {
            "obs_id": n,
            "station": "ABC"[n % 3],
            "obs_date": date(2016, 1, 1 + n // 6),
            "rain_tomorrow": "No",
        }
        | (
            {
                "max_temp": max_temp,
                "min_temp": n / 4,
                "rain_today": "Yes",
                "rainfall": 2.0,
            }
            if n % 7
            else {}
        )
        for n in range(60)
    ]
    observations_df = read_reports(
        spark, write_tables(tmp_path / "data", small_dir, weather_obs=records)
    )
    columns = ["temp_range", "rain_today_bin"]
    imputers = []
    original_fit = FillValues.fit
    monkeypatch.setattr(
        FillValues,
        "fit",
        lambda *args: imputers.append(original_fit(*args)) or imputers[-1],
    )
    same_day_df = feature_table(observations_df, columns)
    assert sorted_sizes == [6] and set(imputers[0].fields) == {
        "min_temp",
        "max_temp",
        "rain_today",
    }
    assert same_day_df.count() == (57 if max_temp else 0)
    assert_tables_equal(
        same_day_df,
        feature_table(observations_df).select(*REPORT_KEYS, *columns, "label"),
    )


def test_drop_last_report_per_station_handles_duplicate_and_null_keys(strained):
    date_expr = (
        "date_add(DATE '2016-01-01', nullif(CAST(id % 5 AS INT), 0)) AS obs_date"
    )
    df = strained.range(400).selectExpr(
        "id % 200 AS obs_id", "CAST(nullif(id % 4, 0) AS STRING) AS station", date_expr
    )
    lead_df = df.selectExpr(
        "*",
        "lead(true) OVER (PARTITION BY station ORDER BY obs_date, obs_id) AS is_followed",
    )
    assert_tables_equal(
        history.drop_last_report_per_station(df),
        lead_df.filter("is_followed").drop("is_followed"),
    )


@pytest.mark.parametrize(
    ("n_rows", "test_percent"),
    [(0, 20), (1, 20), (300, 20), (317, 20), (317, 0), (317, 100)],
)
def test_time_holdout_sorts_only_cutoff_date(
    strained, sorted_sizes, n_rows, test_percent
):
    date_expr = "date_add(DATE '2016-01-01', CAST(id % 10 AS INT)) AS obs_date"
    df = strained.range(n_rows).selectExpr("id * 7 % 317 AS obs_id", date_expr)
    holdout_df = df.filter(build_time_holdout_expr(df, test_percent))
    assert sum(sorted_sizes) <= 32
    split_df = add_ordered_split(df, ["obs_date", "obs_id"], test_percent, n_rows)
    assert_tables_equal(
        holdout_df, split_df.filter("split_name = 'test'").select(*df.columns)
    )
