"""Test that models of any supported size can be saved and loaded."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from pluvion.models import trees
from pluvion.models.base import SHARE
from pluvion.models.store import TrainedModel


def test_large_forest_is_saved_by_multiple_tasks(spark, tmp_path, monkeypatch):
    value_columns = dict.fromkeys(
        ("threshold", "leaf_value", "cover"), np.arange(2400.0)
    )
    key_columns = {"tree_no": np.arange(2400) // 3, "node_no": [1, 2, 3] * 800}
    nodes = pa.table(
        {
            **key_columns,
            "feature": ["rainfall", trees.LEAF, trees.LEAF] * 800,
            **value_columns,
        }
    )
    model = trees.TreeEnsemble(nodes, SHARE)
    monkeypatch.setattr(trees, "NODES_PER_TASK", 600)
    TrainedModel(model, None, {}).save(spark, str(tmp_path), "forest")
    assert [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("forest/*/part-*.parquet")
    ] == [600] * 4
    assert TrainedModel.load(spark, str(tmp_path), "forest").model == model
