"""Test isotonic and sigmoid calibration against their textbook definitions."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from pluvion.plans import verification, verification_sql
from tests.support import to_pandas, run_sql


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def pairs(data_dir):
    return dict(
        list(
            run_sql(data_dir, verification_sql.RAIN_PAIRS)
            .to_pandas()
            .groupby("model_name")
        )
    )


def test_isotonic_calibration_matches_brute_force(spark, data_dir, pairs):
    result = (
        to_pandas(verification.isotonic_calibration(spark, data_dir))
        .sort_values("prob_rain")
        .groupby("model_name")
    )
    assert set(result.groups) == set(pairs)
    for name, fitted in result:
        probs, expected = _brute_force_isotonic(pairs[name])
        assert (fitted["n_pairs"].sum(), fitted["n_wet"].sum()) == (
            len(pairs[name]),
            pairs[name]["label"].sum(),
        )
        np.testing.assert_array_equal(fitted["prob_rain"], probs)
        np.testing.assert_array_equal(fitted["calibrated_prob"], expected)


def test_sigmoid_calibration_converges_to_zero_gradient(spark, data_dir, pairs):
    rows = verification.sigmoid_calibration(spark, data_dir).collect()
    assert {row.model_name for row in rows} == set(pairs)
    for row in rows:
        probs = pairs[row.model_name]["prob"]
        labels = pairs[row.model_name]["label"]
        assert (row.n_wet, row.n_dry) == (labels.sum(), (1 - labels).sum())
        assert row.raw_brier == pytest.approx(((probs - labels) ** 2).mean())
        if probs.nunique() < 2:
            assert (row.slope, row.intercept, row.calibrated_brier) == (
                None,
                None,
                None,
            )
            continue
        fitted = 1 / (1 + np.exp(-(row.intercept + row.slope * probs)))
        residuals = fitted - np.where(
            labels, (row.n_wet + 1) / (row.n_wet + 2), 1 / (row.n_dry + 2)
        )
        np.testing.assert_allclose(
            [residuals.mean(), (residuals * probs).mean()], 0, atol=1e-9
        )
        assert row.calibrated_brier == pytest.approx(((fitted - labels) ** 2).mean())


def _brute_force_isotonic(pairs):
    """Fit isotonic regression by the max-min formula over the label means of all intervals containing each point."""
    counts = pairs.groupby("prob")["label"].agg(["sum", "size"])
    cum_wet, cum_n = (np.append(0, counts[name].cumsum()) for name in ("sum", "size"))
    fitted = [
        (
            (cum_wet[None, k + 1 :] - cum_wet[: k + 1, None])
            / (cum_n[None, k + 1 :] - cum_n[: k + 1, None])
        )
        .min(axis=1)
        .max()
        for k in range(len(counts))
    ]
    return counts.index.to_numpy(), np.array(fitted)
