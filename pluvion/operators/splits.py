"""Train/test splits and cross-validation folds with exact sizes.

Random splits order rows by a seeded hash of their id, so they are deterministic regardless of storage
layout or task retries.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from pluvion.columns import TIME_SORT_KEYS
from pluvion.functions.sql import (
    aggregate,
    date_literal,
    with_columns,
    window_clause,
    select_exprs,
)
from pluvion.operators.ordering import (
    MAX_SLICE_ROWS,
    SLICE_COLUMN,
    add_row_numbers,
    get_slice_count,
)
from pluvion.session import get_min_task_rows, get_task_count

SEED = 42
TEST_PERCENT = 20
N_FOLDS = 5
N_TIME_FOLDS = 3

# The bits of ``monotonically_increasing_id`` that hold the row index within a partition.
_PARTITION_ROW_MASK = 2**33 - 1


def random_key_expr(seed: int) -> str:
    """Build an expression that gives each report a deterministic pseudo-random long."""
    return f"xxhash64({seed}L, obs_id)"


def shuffle_within_strata(
    df: DataFrame, strata_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add a randomly ordered row number within each stratum as ``place`` and the stratum size as ``place_total``.

    Strata must be low-cardinality, like labels. Hashes are uniform, so their leading bits serve as slice ids. Each
    task sorts and numbers a contiguous range of one stratum's slices, which is much cheaper than a window.
    """
    spark = df.sparkSession
    slice_keys = [*strata_cols, SLICE_COLUMN]
    leading_bits = (4 * get_slice_count(spark)).bit_length()
    sliced_df = with_columns(
        df,
        **{SLICE_COLUMN: f"shiftright({random_key_expr(seed)}, {64 - leading_bits})"},
    )
    rows_per_task = f"sum(n) {window_clause([])} DIV {get_task_count(spark)} + 1"
    slice_counts_df = with_columns(
        aggregate(sliced_df, slice_keys, n="count(*)"),
        before=f"sum(n) {window_clause(strata_cols, [SLICE_COLUMN])} - n",
        place_total=f"sum(n) {window_clause(strata_cols)}",
        share=f"least(greatest({rows_per_task}, {get_min_task_rows(spark)}), {MAX_SLICE_ROWS})",
    )
    offsets_df = with_columns(
        slice_counts_df,
        _before=f"min(before) {window_clause([*strata_cols, 'before DIV share'])}",
    )
    task_id_expr = f"dense_rank() {window_clause([], [*strata_cols, '_before'])} - 1"
    # Safe to collect: one row per stratum and slice, regardless of input size.
    task_lookup = select_exprs(
        offsets_df, *slice_keys, "_before", "place_total", _task=task_id_expr
    ).toArrow()
    n_tasks = max(task_lookup["_task"].to_pylist(), default=0) + 1
    task_lookup_df = spark.createDataFrame(task_lookup).withColumnsRenamed(
        {name: f"_own_{name}" for name in slice_keys}
    )
    join_condition = expr(
        " AND ".join(f"{name} <=> _own_{name}" for name in slice_keys)
    )
    partitioned_df = sliced_df.join(
        broadcast(task_lookup_df), join_condition
    ).repartitionById(n_tasks, "_task")
    sorted_df = with_columns(
        partitioned_df, _draw=random_key_expr(seed)
    ).sortWithinPartitions("_draw")
    row_number_expr = (
        f"_before + (monotonically_increasing_id() & {_PARTITION_ROW_MASK}) + 1"
    )
    return select_exprs(
        sorted_df, *df.columns, place=row_number_expr, place_total="place_total"
    )


def holdout_count_expr(test_percent: int = TEST_PERCENT) -> str:
    """Build an expression for a shuffled stratum's holdout size, rounded to the nearest row."""
    return f"((place_total * {test_percent} + 50) DIV 100)"


def stratified_split(
    df: DataFrame, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add ``split_name``, holding out the same percentage of each label, and the counts ``n_class`` and ``n_test``."""
    n_test = holdout_count_expr(test_percent)
    return with_columns(
        shuffle_within_strata(df, ["label"], seed),
        split_name=f"IF(place <= {n_test}, 'test', 'train')",
        n_class="place_total",
        n_test=n_test,
    ).drop("place", "place_total")


def stratified_folds(
    df: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``n_class`` and a ``fold_no`` that distributes each label's rows evenly across folds."""
    folds_df = with_columns(
        shuffle_within_strata(df, ["label"], seed),
        n_class="place_total",
        fold_no=f"CAST(place % {n_folds} AS INT)",
    )
    return folds_df.drop("place", "place_total")


def add_ordered_split(
    df: DataFrame,
    order_cols: Sequence[str],
    test_percent: int = TEST_PERCENT,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``position_no`` in the given order and a ``split_name`` that holds out the last rows."""
    return with_columns(
        add_row_numbers(df, [], order_cols, n_rows),
        position_no="place - 1",
        split_name=f"IF(place <= place_total * {100 - test_percent} DIV 100, 'train', 'test')",
    ).drop("place", "place_total")


def build_time_holdout_expr(df: DataFrame, test_percent: int = TEST_PERCENT) -> str:
    """Build the test-set predicate for a chronological ``add_ordered_split``, sorting only the cutoff date's ids."""
    daily_counts_df = with_columns(
        _compute_cumulative_daily_counts(df),
        n_train=f"total * {100 - test_percent} DIV 100 - (seen - n)",
    )
    cutoff_row = daily_counts_df.filter("n_train < n").orderBy("obs_date").first()
    if cutoff_row is None:
        return "false"
    cutoff_date = date_literal(cutoff_row.obs_date)
    ranked_ids_df = add_row_numbers(
        df.filter(f"obs_date = {cutoff_date}").select("obs_id"),
        [],
        ["obs_id"],
        cutoff_row.n,
    )
    first_test_row = ranked_ids_df.filter(f"place = {cutoff_row.n_train + 1}").first()
    return f"(obs_date, obs_id) >= ({cutoff_date}, {first_test_row.obs_id}L)"


def cut_date(df: DataFrame, test_percent: int = TEST_PERCENT) -> datetime.date | None:
    """Return the earliest date on which the cumulative row count reaches the training percentage."""
    daily_counts_df = _compute_cumulative_daily_counts(df)
    return (
        daily_counts_df.filter(f"100 * seen >= {100 - test_percent} * total")
        .selectExpr("min(obs_date)")
        .first()[0]
    )


def assign_time_blocks(
    df: DataFrame, n_folds: int = N_TIME_FOLDS, n_rows: int | None = None
) -> DataFrame:
    """Add a chronological ``position_no`` and ``block_no``; fold k validates on block k and trains on earlier blocks.

    Blocks 1 to ``n_folds`` are equal in size; block 0 takes the rest. The result is empty if there are too few rows.
    """
    block_size = f"(place_total DIV {n_folds + 1})"
    return with_columns(
        add_row_numbers(df, [], TIME_SORT_KEYS, n_rows).filter(f"{block_size} > 0"),
        position_no="place - 1",
        block_no=f"CAST(greatest({n_folds} - (place_total - place) DIV greatest({block_size}, 1), 0) AS INT)",
    ).drop("place", "place_total")


def build_time_block_expr(df: DataFrame, n_folds: int = N_TIME_FOLDS) -> str:
    """Build a ``block_no`` expression matching ``assign_time_blocks``, using only keys to avoid shuffling wide rows."""
    blocks_df = assign_time_blocks(df.select(*TIME_SORT_KEYS), n_folds).filter(
        "block_no > 0"
    )
    start_keys = [
        row.start
        for row in aggregate(
            blocks_df, ["block_no"], start="min(struct(obs_date, obs_id))"
        ).collect()
    ]
    if not start_keys:
        raise ValueError(f"There are too few rows for {n_folds} time folds")
    boundary_predicates = (
        f"(obs_date, obs_id) >= ({date_literal(obs_date)}, {obs_id}L)"
        for obs_date, obs_id in start_keys
    )
    return " + ".join(f"CAST({predicate} AS INT)" for predicate in boundary_predicates)


def build_expanding_folds(
    df: DataFrame, n_folds: int = N_TIME_FOLDS, n_rows: int | None = None
) -> DataFrame:
    """Replicate each row into its expanding-window folds, adding ``fold_no``, ``position_no`` and ``role_name``."""
    exploded_df = with_columns(
        assign_time_blocks(df, n_folds, n_rows),
        fold_no=f"explode(sequence(greatest(block_no, 1), {n_folds}))",
    )
    return with_columns(
        exploded_df, role_name="IF(fold_no = block_no, 'validate', 'train')"
    ).drop("block_no")


def sample_reports(df: DataFrame, sample_size: int, seed: int = SEED) -> DataFrame:
    """Sample ``sample_size`` reports without replacement, or return all of them if there are fewer."""
    return (
        with_columns(df, _draw=random_key_expr(seed))
        .orderBy("_draw", "obs_id")
        .limit(sample_size)
        .drop("_draw")
    )


def _compute_cumulative_daily_counts(df: DataFrame) -> DataFrame:
    """Return the row count ``n``, inclusive cumulative count ``seen`` and overall ``total`` for each ``obs_date``."""
    # There is only one row per date, so an unpartitioned window is safe.
    return with_columns(
        aggregate(df, ["obs_date"], n="count(*)"),
        seen=f"sum(n) {window_clause([], ['obs_date'])}",
        total="sum(n) OVER ()",
    )
