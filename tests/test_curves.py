"""Test that partial dependence passes only per-row data to its UDF and is exact for edge cases and any tree size."""

from __future__ import annotations

import itertools
import math

import pyarrow as pa
import pytest

from pluvion.models.base import IDENTITY
from pluvion.models.trees import LEAF, TreeEnsemble
from pluvion.operators.bounded import create_small_df
from pluvion.operators.whatif import compute_partial_dependence
from pluvion.sources.tables import MeasureRange
from tests.support import get_physical_plan

_FEATURES = ("max_temp", "temp_range", "min_temp", "rainfall")
_CATALOG = {
    "max_temp": MeasureRange(-2.5, 12.25, 5.0),
    "rainfall": MeasureRange(0.0, 59.0, 0.0),
}


def test_plan_avoids_per_row_grid_and_interpreted_lambdas(spark):
    df = spark.range(3).selectExpr(
        *(f"CAST(id AS DOUBLE) AS {name}" for name in _FEATURES)
    )
    plan = get_physical_plan(
        compute_partial_dependence(
            df, _make_model(_make_tree_nodes(3, _FEATURES)), _CATALOG, ["max_temp"]
        )
    )
    (udf_call,) = (line for line in plan.splitlines() if "ArrowEvalPython" in line)
    assert "[-2.5,-2.25," not in udf_call
    assert "lambdafunction" not in plan


@pytest.mark.parametrize(
    ("depth", "features"), [(0, ()), (2, ("rainfall",)), (4, _FEATURES), (8, _FEATURES)]
)
def test_partial_dependence_includes_null_non_finite_and_duplicate_rows(
    spark, depth, features
):
    nodes = _make_tree_nodes(depth, features)
    values = [None, math.nan, math.inf, -0.0, 3.0, 3.0, 7.5]
    df = _rows(spark, itertools.product([None, 4.0], values, values))
    points = compute_partial_dependence(
        df, _make_model(nodes), _CATALOG, list(_CATALOG)
    ).collect()
    records = df.collect()
    assert len(points) == 120
    for point in points:
        leaves = [
            _find_leaf(nodes, record.asDict(), point.feature, point.feature_value)
            for record in records
        ]
        assert point.feature_value == _CATALOG[point.feature].grid(60)[point.point_no]
        assert (point.n_rows, point.mean_prob) == (
            len(leaves),
            sum(leaves) / len(leaves),
        )


def test_partial_dependence_is_empty_for_empty_input(spark):
    assert (
        compute_partial_dependence(
            _rows(spark, []),
            _make_model(_make_tree_nodes(3, _FEATURES)),
            _CATALOG,
            ["max_temp"],
        ).collect()
        == []
    )


def _rows(spark, records):
    df = create_small_df(
        spark, records, "max_temp double, min_temp double, rainfall double"
    )
    return df.selectExpr("*", "max_temp - min_temp AS temp_range")


def _make_tree_nodes(depth, features) -> dict[int, tuple[str, float]]:
    """Map each node ID of a perfect binary tree to its feature and threshold; leaf IDs double as leaf values."""
    splits = {
        node: (features[node % len(features)], float(node * 5 % 11))
        for node in range(1, 2**depth)
    }
    return splits | dict.fromkeys(range(2**depth, 2 ** (depth + 1)), (LEAF, 0.0))


def _make_model(nodes) -> TreeEnsemble:
    records = [
        {
            "tree_no": 0,
            "node_no": node,
            "feature": name,
            "threshold": threshold,
            "leaf_value": float(node),
            "cover": 1.0,
        }
        for node, (name, threshold) in nodes.items()
    ]
    return TreeEnsemble(pa.Table.from_pylist(records), IDENTITY)


def _find_leaf(nodes, record, measure, grid_value) -> int:
    values = {
        name: math.nan if value is None else value for name, value in record.items()
    } | {measure: grid_value}
    if measure == "max_temp":
        values["temp_range"] = grid_value - values["min_temp"]
    node = 1
    while nodes[node][0] != LEAF:
        feature, threshold = nodes[node]
        node = 2 * node + (values[feature] >= threshold)
    return node
