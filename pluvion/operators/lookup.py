"""Skew-aware joins against lookup tables with one row per join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, StringType

from pluvion.functions.sql import aggregate, with_columns, select_exprs
from pluvion.session import materialize_with_metrics, get_min_task_rows, get_task_count

BROADCAST_BYTES_SETTING = "spark.pluvion.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

_SAMPLES_PER_TASK = 256


class Lookup:
    """A materialized lookup table with one row per join key.

    Lookup tables grow with the station network, so they are broadcast only if their measured size is within
    the threshold. Larger tables use a shuffle join with skewed keys salted.
    """

    def __init__(
        self, lookup_df: DataFrame, join_keys: Sequence[str], summed: Sequence[str] = ()
    ):
        """Materialize the table, computing ``totals`` for the ``summed`` columns in the same pass."""
        self.keys = list(join_keys)
        sum_exprs = [
            f"coalesce(sum({expr}), 0)" for expr in (_row_size_expr(lookup_df), *summed)
        ]
        self.table, size_bytes, *totals = materialize_with_metrics(
            lookup_df, *sum_exprs
        )
        self.totals = dict(zip(summed, totals, strict=True))
        broadcast_threshold = lookup_df.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        self.fits_broadcast = size_bytes <= int(broadcast_threshold)

    @property
    def side(self) -> DataFrame:
        """The table for use in any join, with a broadcast hint if it is within the threshold."""
        return broadcast(self.table) if self.fits_broadcast else self.table

    def attach(self, df: DataFrame, expected_rows: str | None = None) -> DataFrame:
        """Left join the lookup columns onto ``df``; unmatched keys get nulls.

        Streams cannot be sampled for skew, so ``expected_rows`` names a summed column that estimates rows per key.
        """
        if self.fits_broadcast:
            return df.join(self.side, self.keys, "left")
        if not df.isStreaming:
            return salted_join(df, self.table, self.keys, "left")
        key_counts_df = select_exprs(self.table, *self.keys, n=expected_rows)
        return _salted_join_by_counts(
            df, self.table, self.keys, "left", key_counts_df, self.totals[expected_rows]
        )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join, salting keys that have more rows than the per-task average.

    Skewed keys are detected by sampling. Falls back to a regular join if there are none.
    """
    n_rows = df.count()
    n_samples = _SAMPLES_PER_TASK * get_task_count(df.sparkSession)
    if n_rows <= get_min_task_rows(df.sparkSession):
        return df.join(lookup_df, list(join_keys), how)
    key_counts_df = aggregate(
        df.select(*join_keys).sample(fraction=min(1.0, n_samples / n_rows), seed=0),
        join_keys,
        n="count(*)",
    )
    return _salted_join_by_counts(
        df, lookup_df, list(join_keys), how, key_counts_df, min(n_rows, n_samples)
    )


def _salted_join_by_counts(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str,
    key_counts_df: DataFrame,
    total_count: int,
) -> DataFrame:
    # The number of keys above this threshold is less than the task count, which bounds the broadcast size.
    rows_per_task = total_count // get_task_count(df.sparkSession) + 1
    skewed_keys_df, n_skewed = materialize_with_metrics(
        select_exprs(
            key_counts_df.filter(f"n > {rows_per_task}"),
            *join_keys,
            _salts=f"ceil(4 * n / {rows_per_task})",
        )
    )
    if not n_skewed:
        return df.join(lookup_df, join_keys, how)
    # Derive the salt from row values so that partitioning is deterministic across task retries.
    hash_columns = [
        column for column in df.columns if column.endswith("_id")
    ] or df.columns
    salted_df = with_columns(
        df.join(broadcast(skewed_keys_df), join_keys, "left"),
        _salt=f"pmod(xxhash64({', '.join(hash_columns)}), nvl(_salts, 1))",
    )
    replicated_df = with_columns(
        lookup_df.join(broadcast(skewed_keys_df), join_keys, "left"),
        _salt="explode(sequence(0L, nvl(_salts, 1) - 1))",
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def _row_size_expr(df: DataFrame) -> str:
    """Return SQL estimating the in-memory size in bytes of a row of numeric, string and numeric array columns."""
    size_exprs = [str(8 * (len(df.columns) + 1))]
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"coalesce(8 * array_size({field.name}), 0)")
    return " + ".join(size_exprs)
