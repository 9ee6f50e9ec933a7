"""Parquet file stream sources and idempotent micro-batch sinks."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pluvion.functions.sql import with_columns, schema_ddl
from pluvion.operators.bounded import collect_at_most, create_small_df
from pluvion.sources import files
from pluvion.sources.stored import MAX_PARTITIONS, PARTITION_COLUMN, read_partitions
from pluvion.sources.tables import TABLE_TYPES, read_table, get_table_path

BATCH_COLUMN = "batch_no"

# Maximum input size per micro-batch, unless a single file is larger.
MAX_BATCH_BYTES = 32 << 30

# A task writing to more partitions than this would produce too many small files.
MAX_FILES_PER_TASK = 32


def read_file_stream(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the files that arrive in ``folder``, using the declared schema of the input table ``name``."""
    reader = spark.readStream.schema(schema_ddl(TABLE_TYPES[name]))
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(folder)


def replay(
    spark: SparkSession,
    data_dir: str,
    name: str,
    folder: str,
    n_batches: int,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream an input table in about ``n_batches`` or more micro-batches; later runs pick up newly added files.

    A file cannot be split across batches. A table that starts with enough files is streamed in place; otherwise each
    file is copied once into smaller files under ``folder``. A checkpoint is tied to one source, so this choice is
    persisted in ``folder`` and reused on every later run.
    """
    table_df = read_table(spark, data_dir, name)
    state_path = f"{folder}/{name}_source.json"
    input_files = sorted(table_df.inputFiles())
    state = files.read_json(spark, state_path) or {
        "in_place": len(input_files) >= max(n_batches, 2),
        "copies": [],
    }
    if not state["in_place"]:
        copied_files = {path for paths in state["copies"] for path in paths}
        if (
            new_files := [path for path in input_files if path not in copied_files]
        ) or not state["copies"]:
            state["copies"].append(new_files)
    files.write_json(spark, state_path, state)
    for copy_index, paths in enumerate(state["copies"]):
        if not files.is_write_complete(
            spark, copy_path := f"{folder}/deliveries/{name}/{copy_index}"
        ):
            df = spark.read.schema(table_df.schema).parquet(*paths)
            df.write.mode("overwrite").option(
                "maxRecordsPerFile", df.count() // (2 * n_batches) + 1
            ).parquet(copy_path)

    root_path = (
        get_table_path(data_dir, name)
        if state["in_place"]
        else f"{folder}/deliveries/{name}"
    )
    source_path = root_path if state["in_place"] else f"{root_path}/*"
    n_files = max(
        len(spark.read.schema(table_df.schema).parquet(source_path).inputFiles()), 1
    )
    # Allow half a file of headroom so that small differences in file size do not create an extra batch.
    target_batch_bytes = (
        files.get_size_bytes(spark, root_path)
        * (math.ceil(n_files / n_batches) + 0.5)
        / n_files
    )
    return read_file_stream(
        spark, source_path, name, min(batch_bytes, math.floor(target_batch_bytes) + 1)
    )


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer. ``process_batch`` must be idempotent because a batch may be retried."""
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. Use another trigger to keep the same writer running."""
    writer.trigger(availableNow=True).start().awaitTermination()


class BatchTable:
    """An append-only table partitioned by batch, so that a retried batch overwrites only its own rows."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self._schema = f"{schema}, {BATCH_COLUMN} bigint"

    def write(self, df: DataFrame, batch_no: int) -> None:
        """Write a batch's rows to its partition."""
        df.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_no}")

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch_no`` column."""
        if not files.exists(self.spark, self.path):
            return create_small_df(self.spark, [], self._schema)
        return self.spark.read.schema(self._schema).parquet(self.path)


class PartitionedLog:
    """An append-only table used for lookups by later batches.

    Batch directories are nested inside partitions, so a batch reads only the partitions its own rows map to.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition: str):
        """``partition`` is the SQL expression for a row's integer partition ID; it is ignored if the table exists."""
        if not files.exists(spark, layout_path := f"{path}/layout.json"):
            files.write_json(spark, layout_path, {"partition": partition})
        self.partition = files.read_json(spark, layout_path)["partition"]
        self.spark = spark
        self._rows = f"{path}/rows"
        self._schema = f"{schema}, {PARTITION_COLUMN} int, {BATCH_COLUMN} bigint"

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct non-null partition IDs of the rows in ``df``."""
        partition_rows = collect_at_most(
            df.selectExpr(self.partition).dropna().distinct(),
            MAX_PARTITIONS,
            "partitions",
        )
        return [row[0] for row in partition_rows]

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add the partition column if it is missing. The result can be passed to ``write``."""
        return (
            df
            if PARTITION_COLUMN in df.columns
            else with_columns(df, **{PARTITION_COLUMN: self.partition})
        )

    def write(self, df: DataFrame, batch_no: int, rebalance: bool = True) -> None:
        """Write a batch's rows, overwriting any earlier attempt at the same batch.

        With ``rebalance=False``, each task writes its own rows, producing one file per task and partition.
        """
        batch_df = with_columns(
            self.with_partition(df), **{BATCH_COLUMN: f"{batch_no}L"}
        )
        output_df = (
            batch_df.hint("rebalance", PARTITION_COLUMN) if rebalance else batch_df
        )
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(PARTITION_COLUMN, BATCH_COLUMN).parquet(self._rows)

    def read(self, partition_ids: Sequence[int]) -> DataFrame:
        """Read the given partitions, including the ``batch_no`` column."""
        return read_partitions(self.spark, self._rows, self._schema, partition_ids)
