"""Test Shapley values and what-if curves against brute-force model evaluation."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from pluvion.models import store
from pluvion.models.base import LOGISTIC, MissingModelError
from pluvion.models.trees import TreeEnsemble
from pluvion.operators import scenarios, whatif
from pluvion.operators.bounded import create_small_df
from pluvion.operators.explanation import contribution_column, with_tree_contributions
from pluvion.plans import scoring
from pluvion.plans.features import load_scorable_reports
from pluvion.plans.shared_sql import SCORABLE, linear_scores
from pluvion.plans.whatif import whatif_report
from pluvion.plans.whatif_sql import override_feature_sql
from pluvion.sources.tables import read_catalog
from tests.support import assert_tables_equal, run_sql, write_tables

_FEATURES = ("a", "b", "c", "unused")

# A single-leaf tree, and an unbalanced tree that splits twice on the same feature.
_NODES = [
    (0, 1, "leaf", 0.0, 0.25, 100.0),
    (7, 1, "a", 0.0, 0.0, 100.0),
    (7, 2, "leaf", 0.0, -1.0, 30.0),
    (7, 3, "b", 0.5, 0.0, 70.0),
    (7, 6, "a", 1.0, 0.0, 50.0),
    (7, 7, "leaf", 0.0, 2.0, 20.0),
    (7, 12, "c", 0.0, 0.0, 35.0),
    (7, 13, "leaf", 0.0, 1.5, 15.0),
    (7, 24, "leaf", 0.0, -0.5, 5.0),
    (7, 25, "leaf", 0.0, 0.75, 30.0),
]
_NODE_COLUMNS = ("tree_no", "node_no", "feature", "threshold", "leaf_value", "cover")
_MODEL = TreeEnsemble(
    pa.table(list(map(list, zip(*_NODES[::-1], strict=True))), names=_NODE_COLUMNS),
    LOGISTIC,
)


@pytest.mark.parametrize("table_cells", [1_000, 12, 0])
def test_shapley_values_equal_mean_marginal_contribution_over_permutations(
    spark, monkeypatch, table_cells
):
    monkeypatch.setattr("pluvion.operators.explanation.MAX_TABLE_CELLS", table_cells)
    records = list(itertools.product([-1.0, 0.0, 1.0], [0.0, 0.5], [-1.0, 1.0], [3.0]))
    df = create_small_df(
        spark, records, ", ".join(f"{name} double" for name in _FEATURES)
    )
    for row in with_tree_contributions(df, _MODEL, _FEATURES).collect():
        assert row.base_value == pytest.approx(_compute_coalition_value(row, ()))
        for name in _FEATURES:
            coalitions = (
                permutation[: permutation.index(name)]
                for permutation in itertools.permutations(_FEATURES)
            )
            contributions = [
                _compute_coalition_value(row, (*coalition, name))
                - _compute_coalition_value(row, coalition)
                for coalition in coalitions
            ]
            assert row[contribution_column(name)] == pytest.approx(
                np.mean(contributions), abs=1e-12
            )


def test_null_feature_value_yields_null_prediction(spark):
    df = create_small_df(
        spark, [(1.0, 0.0, 0.0), (1.0, None, 0.0)], "a double, b double, c double"
    )
    assert [row[0] for row in df.select(_MODEL.prediction()).collect()] == [
        1 / (1 + math.exp(-1.75)),
        None,
    ]


def test_linear_model_ice_curves_match_reference_sql(spark, small_dir):
    model = store.load_model(spark, small_dir, store.RAIN_LOGIT).model
    df = load_scorable_reports(spark, small_dir).repartition(3)
    curves = whatif.compute_ice_curves(
        df, model, read_catalog(spark, small_dir), n_samples=4
    ).toArrow()
    assert_tables_equal(
        curves,
        _compute_expected_curves(small_dir, curves, linear_scores, store.RAIN_LOGIT),
    )


def test_missing_model_error_includes_model_name(spark, small_dir, tmp_path):
    with pytest.raises(MissingModelError, match="rain_boost"):
        scoring.predict_day(spark, write_tables(tmp_path, small_dir, model_nodes=[]))


def test_missing_feature_error_includes_column_names(spark):
    with pytest.raises(ValueError, match="lack: b, c"):
        scenarios.get_model_inputs(
            spark.range(1).selectExpr("id", "1D AS a"), "id", {"model": _MODEL}
        )


def _compute_coalition_value(row, coalition) -> float:
    nodes = {(tree_no, node_no): rest for tree_no, node_no, *rest in _NODES}

    def compute_expectation(tree_no, node_no):
        feature, threshold, value, cover = nodes[tree_no, node_no]
        if feature == "leaf":
            return value
        if feature in coalition:
            return compute_expectation(
                tree_no, 2 * node_no + (row[feature] >= threshold)
            )
        children = (2 * node_no, 2 * node_no + 1)
        return (
            sum(
                nodes[tree_no, child][3] * compute_expectation(tree_no, child)
                for child in children
            )
            / cover
        )

    return compute_expectation(0, 1) + compute_expectation(7, 1)


def _compute_expected_curves(data_dir, curves, build_scores_sql, model_name):
    sampled_ids = tuple(set(curves["obs_id"].to_pylist()))
    query = f"""
        WITH {SCORABLE},
        points AS (
            SELECT s.*, feature, k::INT AS point_no, lo + k * (hi - lo) / 59 AS feature_value
            FROM scorable s, feature_catalog, range(60) p(k) WHERE feature = 'max_temp' AND obs_id IN {sampled_ids})
        SELECT dense_rank() OVER (ORDER BY obs_id)::INT AS sample_no, point_no, obs_id, max_temp, prob AS prob_rain
        FROM {build_scores_sql(override_feature_sql("points"), "obs_id, point_no, max_temp", model_name)}"""
    return run_sql(data_dir, query)
