"""Ranks, running totals and lag/lead lookups for groups of any size.

A plain window sends a whole group to one task. Here a large group is first range-partitioned into *slices*:
contiguous ranges of the sort order of about equal size. Windows run per slice, and cross-slice state
comes either from one row of totals per slice or from a few rows replicated across slice boundaries.
Boundaries are chosen by sampling, which affects load balancing but never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, col, desc

from pluvion.functions.sql import (
    aggregate,
    with_columns,
    alias_exprs,
    window_clause,
    select_exprs,
)
from pluvion.operators.bounded import array_literal
from pluvion.session import (
    materialize,
    materialize_with_metrics,
    get_min_task_rows,
    get_task_count,
)

SLICE_COLUMN = "_slice"
IS_COPY_COLUMN = "_is_copy"

MAX_SLICES = 32_768
MAX_SLICE_ROWS = 4_000_000
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 128

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def get_slice_count(spark: SparkSession, n_rows: int = 0) -> int:
    """Return a slice count that balances load across tasks and keeps slices small even at low parallelism."""
    return min(
        max(SLICES_PER_TASK * get_task_count(spark), n_rows // MAX_SLICE_ROWS),
        MAX_SLICES,
    )


@dataclass(frozen=True)
class RangeSlices:
    """Range boundaries for a sort order. Each entry in ``cuts`` holds a slice's start key and its overlap bounds."""

    keys: tuple[str, ...]
    cuts: Column | None = None
    n_cuts: int = 0

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        before: int = 0,
        after: int = 0,
        n_rows: int | None = None,
    ) -> RangeSlices:
        """Compute slice boundaries for groups too large for one task, with overlap for lag and lead lookups.

        Sampled keys come from real rows, so at least ``before`` rows lie between a boundary and the sampled key
        ``before`` positions earlier. This gives the overlap bounds without another pass over the data.
        """
        spark = df.sparkSession
        keys = (*group_cols, *order_cols)
        presampled_df = None
        if n_rows is None:
            # Sample in the same pass as the row count, at a rate high enough for the smallest slice size.
            max_fraction = max(SAMPLES_PER_SLICE, before, after) / max(
                get_min_task_rows(spark), 1
            )
            presampled_df, n_rows = _sample_and_count(df.select(*keys), max_fraction)
        rows_per_slice = max(
            get_min_task_rows(spark), n_rows // get_slice_count(spark, n_rows)
        )
        if n_rows <= rows_per_slice:
            return cls(keys)
        stride = max(min(SAMPLES_PER_SLICE, rows_per_slice), before, after)
        window = window_clause(group_cols, order_cols)
        fraction = min(1.0, stride / rows_per_slice)
        sample_df = select_exprs(
            (
                df.select(*keys).sample(fraction=fraction, seed=0)
                if presampled_df is None
                else presampled_df.filter(col("_draw") < fraction)
            ),
            start=_struct_expr(keys),
            early=f"lag({_struct_expr(keys)}, {before}) {window}",
            late=f"lead({_struct_expr(keys)}, {after}) {window}",
            place=f"row_number() {window}",
        )
        boundaries_df = sample_df.filter(
            f"place % {stride} = 0 AND late IS NOT NULL AND early IS NOT NULL"
        ).drop("place")
        return cls(keys, *array_literal(boundaries_df, 4 * MAX_SLICES, "cuts"))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice number using a binary search unrolled into generated code."""
        sliced_df = with_columns(df, **{SLICE_COLUMN: "0"})
        if not self.n_cuts:
            return sliced_df
        sliced_df = sliced_df.withColumn("_cuts", self.cuts)
        for power in reversed(range(self.n_cuts.bit_length())):
            reaches_boundary = f"{_struct_expr(self.keys)} >= get(_cuts, {SLICE_COLUMN} + {2**power - 1}).start"
            sliced_df = with_columns(
                sliced_df,
                **{
                    SLICE_COLUMN: f"{SLICE_COLUMN} + IF({reaches_boundary}, {2**power}, 0)"
                },
            )
        return sliced_df.drop("_cuts")

    def assign_with_edges(self, df: DataFrame) -> DataFrame:
        """Assign slices and replicate rows near a boundary into the adjacent slice, flagged as copies."""
        sliced_df = self.assign(df)
        if not self.n_cuts:
            return with_columns(sliced_df, **{IS_COPY_COLUMN: "false"})
        key = _struct_expr(self.keys)
        min_shift = f"IF({key} < get(_cuts, {SLICE_COLUMN} - 1).late, -1, 0)"
        max_shift = f"IF({key} >= get(_cuts, {SLICE_COLUMN}).early, 1, 0)"
        exploded_df = with_columns(
            sliced_df.withColumn("_cuts", self.cuts),
            _shift=f"explode(sequence({min_shift}, {max_shift}))",
        )
        return with_columns(
            exploded_df,
            **{SLICE_COLUMN: f"{SLICE_COLUMN} + _shift", IS_COPY_COLUMN: "_shift != 0"},
        ).drop("_cuts", "_shift")

    def dealt(self, sliced_df: DataFrame) -> DataFrame:
        """Assign equal-sized slices to partitions round-robin; hash partitioning would cause skew."""
        n_tasks = max(
            get_task_count(sliced_df.sparkSession), self.n_cuts // SLICES_PER_TASK
        )
        return sliced_df.repartitionById(min(self.n_cuts + 1, n_tasks), SLICE_COLUMN)


def add_sliced_running_totals(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    partitioned_df: DataFrame | None = None,
    **value_exprs: str,
) -> DataFrame:
    """For each named expression, add its running sum as ``name`` and its group total as ``name_total``.

    ``partitioned_df`` optionally provides the same rows already partitioned by slice.
    """
    slice_keys = [*group_cols, SLICE_COLUMN]
    slice_totals_df = aggregate(
        sliced_df,
        slice_keys,
        **{name: f"sum({expr})" for name, expr in value_exprs.items()},
    )
    offset_exprs = {"_n_slices": f"count(*) {window_clause(group_cols)}"}
    for name in value_exprs:
        offset_exprs[f"_{name}"] = (
            f"sum({name}) {window_clause(group_cols, [SLICE_COLUMN], _CUMULATIVE_FRAME)} - {name}"
        )
        offset_exprs[f"_{name}_total"] = (
            f"sum({name}) {window_clause(group_cols)} - {name}"
        )
    # Keep only groups that span multiple slices, which limits the broadcast to two rows per boundary.
    offsets_df = select_exprs(slice_totals_df, *slice_keys, **offset_exprs).filter(
        "_n_slices > 1"
    )
    local_totals_df = _add_window_totals(
        sliced_df if partitioned_df is None else partitioned_df,
        slice_keys,
        order_cols,
        value_exprs,
    )
    joined_df = local_totals_df.join(broadcast(offsets_df), slice_keys, "left")
    output_cols = [column for name in value_exprs for column in (name, f"{name}_total")]
    return with_columns(
        joined_df, **{name: f"{name} + coalesce(_{name}, 0)" for name in output_cols}
    ).drop(SLICE_COLUMN, *offset_exprs)


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    n_rows: int | None = None,
    **value_exprs: str,
) -> DataFrame:
    """Add running sums and group totals in ascending ``order_cols`` order, as in ``add_sliced_running_totals``.

    The input is read more than once, so it is materialized first. If it is cheap to recompute, pass
    ``n_rows`` (the row count or an upper bound) to skip materialization.
    """
    if n_rows is None:
        df, n_rows = materialize_with_metrics(df)
    slices = RangeSlices.plan(df, group_cols, order_cols, n_rows=n_rows)
    if not slices.n_cuts:
        return _add_window_totals(df, group_cols, order_cols, value_exprs)
    sliced_df = slices.assign(df)
    return add_sliced_running_totals(
        sliced_df,
        group_cols,
        order_cols,
        sliced_df if group_cols else slices.dealt(sliced_df),
        **value_exprs,
    )


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    n_rows: int | None = None,
) -> DataFrame:
    """Add the 1-based row number within each group as ``place`` and the group size as ``place_total``."""
    return add_running_totals(df, group_cols, order_cols, n_rows, place="1L")


def limit_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows per group. Spark also applies the limit before the shuffle, reducing skew."""
    return (
        with_columns(df, _place=f"row_number() {window_clause(group_cols, order_cols)}")
        .filter(f"_place <= {limit}")
        .drop("_place")
    )


def rank_top_n(df: DataFrame, score_col: str, tiebreak_col: str, n: int) -> DataFrame:
    """Return the ``n`` highest-scoring rows with a 1-based ``rank_no``."""
    top_df = df.orderBy(desc(score_col), tiebreak_col).limit(n)
    return with_columns(
        top_df,
        rank_no=f"row_number() {window_clause([], [f'{score_col} DESC', tiebreak_col])}",
    )


def _sample_and_count(df: DataFrame, fraction: float) -> tuple[DataFrame, int]:
    """Return a materialized sample (rows with a random ``_draw`` below ``fraction``) and the input row count."""
    observation = Observation()
    observed_df = df.observe(observation, *alias_exprs(n_rows="count(*)"))
    sample_df = materialize(
        with_columns(observed_df, _draw="rand(0)").filter(col("_draw") < fraction)
    )
    return sample_df, observation.get["n_rows"]


def _add_window_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_exprs: dict[str, str],
) -> DataFrame:
    running_sums = {
        name: f"sum({expr}) {window_clause(group_cols, order_cols, _CUMULATIVE_FRAME)}"
        for name, expr in value_exprs.items()
    }
    full_window = window_clause(
        group_cols,
        order_cols,
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
    )
    return with_columns(
        df,
        **running_sums,
        **{
            f"{name}_total": f"sum({expr}) {full_window}"
            for name, expr in value_exprs.items()
        },
    )


def _struct_expr(columns: Sequence[str]) -> str:
    return f"struct({', '.join(columns)})"
