"""Test that approximate jobs stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from pluvion.columns import MEASURES, REPORT_TYPES
from pluvion.operators.bounded import create_small_df
from pluvion.operators.metrics import compute_binned_roc_auc
from pluvion.operators.profiling import estimate_kernel_density
from pluvion.plans import cleaning, exploration, scoring, scoring_sql
from tests.support import assert_tables_equal, to_pandas, pairwise_auc, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_column_profile_is_within_tolerance(spark, data_dir):
    observations = run_sql(data_dir, "FROM weather_obs").to_pandas()
    profile = exploration.approx_column_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == list(REPORT_TYPES)
    for row in profile:
        values = observations[row.column_name].dropna()
        assert (row.n_filled, row.n_missing) == (
            len(values),
            len(observations) - len(values),
        )
        assert abs(row.approx_distinct - values.nunique()) <= max(
            2, 0.05 * values.nunique()
        )
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            if row.column_name in MEASURES:
                assert (values == estimate).any()
                assert (
                    (values < estimate).mean() - 0.005
                    <= quantile
                    <= (values <= estimate).mean() + 0.005
                )
            else:
                assert estimate is None


def test_approx_station_medians_are_within_tolerance(spark, data_dir):
    stations = (
        run_sql(data_dir, "FROM weather_obs WHERE rain_tomorrow NOT NULL")
        .to_pandas()
        .groupby("station")
    )
    medians = cleaning.approx_station_medians(spark, data_dir).collect()
    assert len(medians) == len(stations) * len(MEASURES)
    for row in medians:
        column = stations.get_group(row.station)[row.feature]
        values = column.dropna()
        assert (row.n_values, row.n_missing) == (len(values), len(column) - len(values))
        if values.empty:
            assert row.approx_median is None
        else:
            assert (
                max(
                    (values < row.approx_median).mean(),
                    (values > row.approx_median).mean(),
                )
                <= 0.51
            )


def test_max_temp_kde_is_within_tolerance(spark, data_dir):
    values = run_sql(
        data_dir, "SELECT max_temp FROM weather_obs WHERE max_temp NOT NULL"
    )[0].to_numpy()
    _assert_close_to_true_density(
        to_pandas(exploration.max_temp_density(spark, data_dir)), values
    )


def test_kde_handles_extreme_outliers(spark):
    values = np.append(np.random.default_rng(0).normal(20, 5, 20_000), [9999.0, -500.0])
    df = create_small_df(spark, [(value,) for value in values], "max_temp double")
    _assert_close_to_true_density(
        to_pandas(estimate_kernel_density(df, "max_temp")), values
    )


def test_kde_is_empty_for_constant_column(spark):
    assert estimate_kernel_density(
        create_small_df(spark, [(3.0,), (3.0,), (None,)], "x double"), "x"
    ).isEmpty()


def test_approx_yearly_roc_auc_is_within_tolerance(spark, data_dir):
    assert_tables_equal(
        scoring.approx_roc_auc(spark, data_dir),
        run_sql(data_dir, scoring_sql.EXACT_YEARLY_ROC_AUC),
        0.001,
    )


def test_binned_roc_auc_is_exact_when_scores_fall_in_one_bin(spark):
    labels = [0, 0, 1, 0, 1, 1, 0, 1]
    steps = {"crowded": 1e-9, "spread": 0.1}
    records = [
        (name, 0.1 + rank * step, label)
        for name, step in steps.items()
        for rank, label in enumerate(labels)
    ]
    auc_df = compute_binned_roc_auc(
        create_small_df(spark, records, "name string, prob_rain double, label int"),
        ["name"],
    )
    assert dict(auc_df.select("name", "approx_auc").collect()) == dict.fromkeys(
        steps, pairwise_auc(range(8), labels)
    )


def _assert_close_to_true_density(result, values):
    result = result.sort_values("point_no")
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    points = np.linspace(values.min(), values.max(), 200)
    expected = np.exp(-(((points[:, None] - values) / bandwidth) ** 2) / 2).mean(
        axis=1
    ) / (bandwidth * np.sqrt(2 * np.pi))
    np.testing.assert_allclose(result["max_temp"], points, atol=1e-9)
    np.testing.assert_allclose(result["bandwidth"], bandwidth)
    np.testing.assert_allclose(result["density"], expected, atol=0.002 * expected.max())
