"""Test that shards are balanced, contiguous ranges of a valid Hilbert curve and enable data skipping."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from pluvion.llm.sharding import (
    with_hilbert_index,
    hilbert_shards,
    compute_shard_stats,
    write_shards,
)
from pluvion.operators.bounded import create_small_df
from tests.llm.corpora import count_by_columns

SCHEMA = "doc_id long, source string, size long"


def make_skewed_rows() -> list[tuple]:
    """Build skewed data with a third of the rows on one (source, size) key, 100 duplicate rows, and nulls."""
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice([*"abcdef", None]), rng.randint(1, 500))
        for doc_id in range(600)
    ]
    return [
        *rows,
        *((600 + i, "c", 250) for i in range(350)),
        *[(7, "a", 9)] * 100,
        (None, None, None),
    ]


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 3), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_all_cells_in_unit_steps_with_contiguous_subcubes(
    spark, n_axes, bits
):
    axes = [f"x{i}" for i in range(n_axes)]
    cells = create_small_df(
        spark,
        itertools.product(range(1 << bits), repeat=n_axes),
        ", ".join(f"{x} int" for x in axes),
    )
    rows = (
        with_hilbert_index(cells.selectExpr("*", "array(*) AS cell"), axes, bits)
        .orderBy("curve_index")
        .collect()
    )
    path = np.array([row.cell for row in rows])
    assert [row.curve_index for row in rows] == list(range(len(path)))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    for level in range(1, bits):
        assert (
            np.ptp((path >> level).reshape(-1, 1 << level * n_axes, n_axes), axis=1)
            == 0
        ).all()


def test_shards_are_balanced_by_row_count_and_independent_of_input_layout(
    spark, strained
):
    rows = make_skewed_rows()
    sharded_df = hilbert_shards(
        create_small_df(strained, rows, SCHEMA), ["source", "size"], 24, "doc_id"
    )
    sorted_rows = sharded_df.orderBy("shard", "slot").collect()
    row_counts = Counter(row.shard for row in sorted_rows)
    assert Counter(row[:3] for row in sorted_rows) == Counter(rows)
    assert max(row_counts.values()) - min(row_counts.values()) == 1
    assert [(row.shard, row.slot) for row in sorted_rows] == [
        (shard, slot) for shard in range(24) for slot in range(row_counts[shard])
    ]
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in sorted_rows
    )
    resharded_df = hilbert_shards(
        create_small_df(spark, rows[::-1], SCHEMA), ["source", "size"], 24, "doc_id"
    )
    assert count_by_columns(resharded_df, "*") == count_by_columns(sharded_df, "*")


def test_weighted_shards_are_balanced_within_max_row_weight(spark):
    sharded_df = hilbert_shards(
        create_small_df(spark, make_skewed_rows(), SCHEMA),
        ["source", "size"],
        6,
        "doc_id",
        weight="size",
    )
    weights = np.array(
        [row[1] for row in sharded_df.groupBy("shard").sum("size").collect()]
    )
    assert len(weights) == 6 and np.abs(weights - weights.mean()).max() <= 500


def test_filter_on_either_dimension_skips_most_shards(spark, tmp_path):
    rows = [(64 * x + y, x, y**3) for x in range(64) for y in range(64)]
    sharded_df = hilbert_shards(
        create_small_df(spark, rows, "doc_id long, x int, y int"),
        ["x", "y"],
        64,
        "doc_id",
    )
    stats_df = compute_shard_stats(sharded_df, ["x", "y"])
    assert (
        stats_df.filter("20 BETWEEN min_x AND max_x").count()
        == stats_df.filter("27 BETWEEN min_y AND max_y").count()
        == 8
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=40)
    slots_per_file = [
        pq.read_table(path)["slot"].to_numpy()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == len(rows)
    assert all(
        len(slots) <= 40 and (np.diff(slots) == 1).all() for slots in slots_per_file
    )
