"""Parquet tables with append, merge and overwrite operations that are safe to rerun after a failure.

Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from pluvion.functions.sql import with_columns, alias_exprs
from pluvion.operators.bounded import collect_at_most, create_small_df
from pluvion.session import materialize_with_metrics
from pluvion.sources import files

PARTITION_COLUMN = "part"
MAX_PARTITIONS = 200_000

# Date-partitioned tables smaller than this are partitioned by year.
MONTHLY_PARTITION_THRESHOLD_BYTES = 120 << 30


def date_partition_expr(date_col: str, expected_bytes: int) -> str:
    """Return the finest partition expression (day, month or year) that gives about 1 GiB per partition over ten years."""
    if expected_bytes >= 3650 << 30:
        return f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    return (
        f"year({date_col}) * 100 + month({date_col})"
        if expected_bytes >= MONTHLY_PARTITION_THRESHOLD_BYTES
        else f"year({date_col})"
    )


def hash_partition_expr(key_col: str, expected_bytes: int) -> str:
    """Return a hash partition expression for a table without dates: one partition per 4 GiB of input, at least eight."""
    return f"CAST(pmod(xxhash64({key_col}), {min(max(expected_bytes >> 32, 8), MAX_PARTITIONS)}) AS INT)"


def read_partitions(
    spark: SparkSession, path: str, schema: str, partition_ids: Sequence[int]
) -> DataFrame:
    """Read the given partitions of a table without listing the other partition directories."""
    partition_dirs = [
        partition_dir
        for partition_id in partition_ids
        if files.exists(
            spark, partition_dir := f"{path}/{PARTITION_COLUMN}={partition_id}"
        )
    ]
    if not partition_dirs:
        return create_small_df(spark, [], schema).drop(PARTITION_COLUMN)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*partition_dirs)
        .drop(PARTITION_COLUMN)
    )


def append_new_rows(df: DataFrame, path: str, key_cols: Sequence[str]) -> DataFrame:
    """Append the rows whose key is not already in the table, and return the full table."""
    spark = df.sparkSession
    if files.exists(spark, path):
        existing_keys_df = spark.read.schema(df.schema).parquet(path).select(*key_cols)
        df = df.join(existing_keys_df, list(key_cols), "left_anti").select(*df.columns)
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class StoredTable:
    """A partitioned table that is updated by overwriting only the affected partitions.

    A partition overwrite is not atomic, and the new data is derived from the old. The new data is therefore
    fully staged and marked as pending first. If the overwrite is interrupted, it is completed from the
    staged copy the next time the table is opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: str,
        rebalance: bool = True,
    ):
        """``partition`` is the SQL expression for a row's integer partition ID; it is ignored if the table exists.

        With ``rebalance=False``, each task writes its own rows. This saves a shuffle on every write but produces
        one file per task and partition, so it suits wide rows in few partitions.
        """
        self.spark = spark
        self._rebalance = rebalance
        self._schema = f"{schema}, {PARTITION_COLUMN} int"
        self._layout = f"{path}/layout.json"
        layout = files.read_json(spark, self._layout)
        self.is_created = layout is not None
        self._partition = layout["partition"] if layout else partition
        self._rows = f"{path}/rows"
        self._staged = f"{path}/staged"
        self._state = f"{path}/state.json"
        state = files.read_json(spark, self._state)
        if state and state["pending"]:
            self._apply_staged(state["emptied"])

    @property
    def partition(self) -> str:
        """The SQL expression for a row's partition ID."""
        return self._partition

    def create(self, df: DataFrame) -> None:
        """Write the table's initial data. The layout file is written last and marks the table as created."""
        self._write(with_columns(df, **{PARTITION_COLUMN: self._partition}), "static")
        files.write_json(self.spark, self._layout, {"partition": self._partition})
        self.is_created = True

    def read(self, partition_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the full table, or only the given partitions."""
        if not self.is_created:
            return create_small_df(self.spark, [], self._schema).drop(PARTITION_COLUMN)
        if partition_ids is not None:
            return read_partitions(self.spark, self._rows, self._schema, partition_ids)
        return (
            self.spark.read.schema(self._schema)
            .parquet(self._rows)
            .drop(PARTITION_COLUMN)
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``."""
        if not self.is_created:
            self.create(merge_fn(self.read(), updates_df))
            return
        updates_df, affected_partitions = materialize_with_metrics(
            updates_df, self._partition_list(self._partition)
        )
        affected_partitions = _parse_partition_ids(affected_partitions)
        self._replace_partitions(
            affected_partitions, merge_fn(self.read(affected_partitions), updates_df)
        )

    def upsert(self, updates_df: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert rows or replace those with the same key; a key must always map to the same partition."""
        self.merge(
            updates_df,
            lambda existing_df, new_df: existing_df.join(
                new_df.select(*key_cols), list(key_cols), "left_anti"
            ).unionByName(new_df),
        )

    def replace_where(self, condition: str, df: DataFrame) -> None:
        """Replace all existing rows that match ``condition`` with the rows of ``df``."""
        if not self.is_created:
            self.create(df)
            return
        df, insert_partitions = materialize_with_metrics(
            df, self._partition_list(self._partition)
        )
        delete_partitions_df = (
            self.read().filter(condition).selectExpr(self._partition).distinct()
        )
        affected_partitions = sorted(
            {
                *_parse_partition_ids(insert_partitions),
                *(
                    row[0]
                    for row in collect_at_most(
                        delete_partitions_df, MAX_PARTITIONS, "parts"
                    )
                ),
            }
        )
        self._replace_partitions(
            affected_partitions,
            self.read(affected_partitions).filter(f"NOT ({condition})").unionByName(df),
        )

    def _replace_partitions(self, partition_ids: Sequence[int], df: DataFrame) -> None:
        if not partition_ids:
            return
        observation = Observation()
        staged_df = with_columns(df, **{PARTITION_COLUMN: self._partition}).observe(
            observation, *alias_exprs(parts=self._partition_list(PARTITION_COLUMN))
        )
        staged_df.write.mode("overwrite").parquet(self._staged)
        emptied_partitions = sorted(
            set(partition_ids) - set(_parse_partition_ids(observation.get["parts"]))
        )
        files.write_json(
            self.spark, self._state, {"pending": True, "emptied": emptied_partitions}
        )
        self._apply_staged(emptied_partitions)

    def _apply_staged(self, emptied_partitions: Sequence[int]) -> None:
        staged_df = self.spark.read.schema(self._schema).parquet(self._staged)
        self._write(staged_df, "dynamic")
        # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
        for partition_id in emptied_partitions:
            staged_df.limit(0).drop(PARTITION_COLUMN).write.mode("overwrite").parquet(
                f"{self._rows}/{PARTITION_COLUMN}={partition_id}"
            )
        files.write_json(self.spark, self._state, {"pending": False})

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        output_df = df.hint("rebalance", PARTITION_COLUMN) if self._rebalance else df
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(PARTITION_COLUMN).parquet(self._rows)

    @staticmethod
    def _partition_list(partition: str) -> str:
        return f"array_join(collect_set(CAST({partition} AS STRING)), ' ')"


def _parse_partition_ids(joined_ids: str) -> list[int]:
    return sorted(map(int, joined_ids.split()))
