"""Hilbert curve sharding over multiple metadata columns, using only DataFrame operations.

Rows that are close on the curve are close in every dimension. Each shard, and each file within it, therefore
covers a narrow range of every dimension, so a reader that filters on any of them can skip most files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from pluvion.functions.sql import aggregate, with_columns, select_exprs
from pluvion.llm.corpus import checkpoint_for_join, unwrap_rows
from pluvion.operators.bounded import array_literal
from pluvion.operators.ordering import SLICE_COLUMN, RangeSlices, add_running_totals
from pluvion.session import run_in_parallel, materialize, materialize_with_metrics


def hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    tie_break: str,
    weight: str = "1",
    bits: int = 8,
) -> DataFrame:
    """Sort the rows by Hilbert index and split them into ``n_shards`` contiguous shards of equal weight.

    ``dimensions``, ``tie_break`` and ``weight`` are column names or SQL expressions. Each dimension is bucketed into
    ``2 ** bits`` equal-frequency cells, in ascending order with nulls first. Rows within a cell are ordered by
    ``tie_break`` and can be split across shards, so shards stay balanced even on heavily skewed data. With the default
    weight their row counts differ by at most one; otherwise each is within one row's weight of its target.

    Every row, including duplicates, is returned with its ``curve_index``, ``shard`` and ``slot`` (zero-based row number
    in the shard), overwriting columns with those names. A weight that is null or below 1 is treated as 1. Shards may
    be empty if there are few rows, and an empty input gives an empty result.
    """
    if n_shards < 1 or not 1 <= bits <= 16 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError(
            "Expected at least one shard and one dimension, with 1 to 16 bits each and 63 in all"
        )
    axes = [f"axis{i}" for i in range(len(dimensions))]
    points, n_rows = materialize_with_metrics(
        select_exprs(
            df,
            row="struct(*)",
            **dict(zip(axes, dimensions)),
            tie_break=tie_break,
            weight=f"greatest(CAST({weight} AS BIGINT), 1L)",
            row_no="monotonically_increasing_id()",
        )
    )
    if not n_rows:
        return unwrap_rows(points, curve_index="0L", shard="0", slot="0L")
    grids = run_in_parallel(
        df.sparkSession,
        [partial(_equal_frequency_cells, points, axis, bits) for axis in axes],
    )
    for axis, grid in zip(axes, grids):
        bucketed = grid.assign(points).withColumn("cells", grid.cuts)
        points = with_columns(
            bucketed, **{axis: f"get(cells, {SLICE_COLUMN} - 1).cell"}
        ).drop("cells", SLICE_COLUMN)
    indexed = materialize(with_hilbert_index(points, axes, bits))
    sort_keys = ["curve_index", "tie_break", "row_no"]
    with_totals = add_running_totals(
        indexed, [], sort_keys, n_rows, place="1L", mass="weight"
    )
    shard_expr = (
        f"CAST(CAST(mass - weight AS DECIMAL(28)) * {n_shards} DIV mass_total AS INT)"
    )
    sharded = materialize(
        select_exprs(with_totals, "row", "curve_index", "place", shard=shard_expr)
    )
    with_offsets = sharded.join(
        checkpoint_for_join(aggregate(sharded, ["shard"], first_place="min(place)")),
        "shard",
    )
    return unwrap_rows(
        with_offsets,
        curve_index="curve_index",
        shard="shard",
        slot="place - first_place",
    )


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace integer coordinates below ``2 ** bits`` with their Hilbert index, ``curve_index``.

    Uses the transform from Skilling, "Programming the Hilbert curve" (2004): starting at the highest bit, the lower
    bits are inverted or swapped to match the orientation of their sub-cube. The interleaved bits then form a Gray code.
    """
    first_axis = axes[0]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = f"bit_get({axis}, {level}) = 1"
            diff_bits = f"({first_axis} ^ {axis}) & {low_mask}"
            axis_update = {axis: f"{axis} ^ IF({is_set}, 0, {diff_bits})"}
            df = with_columns(
                df,
                **axis_update
                | {first_axis: f"{first_axis} ^ IF({is_set}, {low_mask}, {diff_bits})"},
            )
    bit_exprs = [
        f"CAST(bit_get({axis}, {level}) AS BIGINT)"
        for level in range(bits)
        for axis in reversed(axes)
    ]
    interleaved = " | ".join(
        f"shiftleft({bit_expr}, {shift})" for shift, bit_expr in enumerate(bit_exprs)
    )
    df = with_columns(df, curve_index=interleaved).drop(*axes)
    for power in range((len(bit_exprs) - 1).bit_length()):
        df = with_columns(
            df, curve_index=f"curve_index ^ shiftright(curve_index, {1 << power})"
        )
    return df


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a new Parquet table partitioned by shard, with each file covering a contiguous range of the curve."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def compute_shard_stats(sharded: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each shard's ``n_rows`` and per-column ``min_`` and ``max_`` statistics for shard pruning."""
    min_max_exprs = {
        f"{agg}_{column}": f"{agg}({column})"
        for column in columns
        for agg in ("min", "max")
    }
    return aggregate(sharded, ["shard"], n_rows="count(*)", **min_max_exprs)


def _equal_frequency_cells(points: DataFrame, axis: str, bits: int) -> RangeSlices:
    """Return the lower bound of each non-empty cell. Each value is assigned to a cell by the mid-rank of its rows."""
    ranks = add_running_totals(
        aggregate(points, [axis], n="count(*)"), [], [axis], up_to="n"
    )
    cells = with_columns(
        ranks, cell=f"CAST((2 * up_to - n) * {1 << bits} DIV (2 * up_to_total) AS INT)"
    )
    lower_bounds = aggregate(cells, ["cell"], start=f"min(struct({axis}))").select(
        "start", "cell"
    )
    return RangeSlices((axis,), *array_literal(lower_bounds, 1 << bits, "cells"))
