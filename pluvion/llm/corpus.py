"""Shared utilities for corpus operators: document keys, size-bounded batches and intermediate tables.

Every operator reads ``doc_id`` and ``text`` and follows these conventions unless documented otherwise:

- Null text is treated as empty, and texts are processed in full regardless of length.
- A *document* is an (id, text) pair. Rows with the same id and text are one document: they do not count as
  duplicates, and each row gets the document's result. Different texts with the same id are different documents.
- Documents are ordered by id, nulls last, and then by a hash of the text.
- Other columns are never read, regardless of their names. When an operator returns its input columns, its
  output columns replace any with the same name.
- Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

import ctypes
import sys
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pluvion.functions.sql import alias_exprs, select_exprs
from pluvion.llm.ragged import iter_batch_slices, find_runs
from pluvion.operators.lookup import Lookup
from pluvion.session import resolve_output_dir, configure_worker_environment
from pluvion.sources.files import resolve_hadoop_path

DOC_KEY = ["doc_no", "variant"]
DOC_KEY_SCHEMA = "doc_no long, variant long"
MAX_ID_LITERAL = f"{2**63 - 1}L"

BATCH_BYTES = 4 << 20
ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BYTES = 8 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray | list]

_CLEANUP_LOCK = threading.Lock()
_cleaning_sessions: Counter[SparkSession] = Counter()


def with_doc_key(docs: DataFrame, **exprs: str) -> DataFrame:
    """Select each row's id, text and document key, followed by the given SQL expressions over the input columns."""
    doc_id = "CAST(doc_id AS BIGINT)"
    text = "CAST(text AS STRING)"
    # The variant hashes the id and text. Its sign bit distinguishes a null id from the maximum id.
    variant = f"xxhash64({doc_id}, {text}) & {MAX_ID_LITERAL} | nvl2({doc_id}, ~{MAX_ID_LITERAL}, 0L)"
    return select_exprs(
        docs,
        doc_id=doc_id,
        text=text,
        doc_no=f"nvl({doc_id}, {MAX_ID_LITERAL})",
        variant=variant,
        **exprs,
    )


def doc_id_expr(key_col: str) -> str:
    """Return a SQL expression that recovers ``doc_id`` from a document key struct."""
    return f"IF({key_col}.variant < 0, {key_col}.doc_no, NULL)"


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Apply ``with_doc_key`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return with_doc_key(docs, row="struct(*)")


def unwrap_rows(rows: DataFrame, **exprs: str) -> DataFrame:
    """Expand the ``row`` struct and add the given SQL expressions, replacing columns with the same name."""
    temp_col = f"results_{uuid.uuid4().hex}"
    expanded = rows.select("row.*", struct(*alias_exprs(**exprs)).alias(temp_col))
    return expanded.withColumns({name: col(temp_col)[name] for name in exprs}).drop(
        temp_col
    )


def checkpoint_for_join(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and mark it for broadcast if its measured size is small enough.

    Larger DataFrames are shuffled. Materializing them lets adaptive query execution split the other side's skewed keys.
    """
    with freeing_shuffles(df.sparkSession):
        return Lookup(df, []).side


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on the document key, returning the remaining rows unchanged."""
    return (
        wrap_rows(docs)
        .join(checkpoint_for_join(excluded.select(*DOC_KEY)), DOC_KEY, "left_anti")
        .select("row.*")
    )


def get_passthrough_columns(batch: pa.RecordBatch | pa.Table) -> Columns:
    """Return all columns of the batch except ``text``."""
    return {name: batch[name] for name in batch.schema.names if name != "text"}


def prepare_session(spark: SparkSession) -> None:
    """Make the library importable on workers and limit the Arrow batch size unless it is already configured."""
    configure_worker_environment()
    if spark.conf.get(ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(ARROW_BYTES_SETTING, str(ARROW_BYTES))


def iter_text_slices(texts: pa.Array, budget: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of similar size with a soft limit of ``budget`` bytes. A single oversized text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    total_bytes = int(sizes.sum())
    return iter_batch_slices(
        sizes,
        total_bytes // max(1, round(total_bytes / budget))
        + min(int(sizes.max(initial=0)), budget),
    )


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    budget: int = BATCH_BYTES,
) -> DataFrame:
    """Apply a function to Arrow batches with about ``budget`` bytes of text each, without splitting any text."""
    prepare_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], budget):
                yield from _to_record_batches(function(batch[row_slice]), arrow_schema)
        _release_memory()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
    budget: int = BATCH_BYTES,
) -> DataFrame:
    """Apply a generator function to Arrow tables of complete groups, batched to about ``budget`` bytes.

    Grouping keys must be numeric, and the caller must ensure that each group fits in memory.
    """
    prepare_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, keys, budget):
            for columns in function(table.combine_chunks()):
                yield from _to_record_batches(columns, arrow_schema)
        _release_memory()

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


class ScratchDir:
    """Temporary directory on shared storage for an operator's large intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = resolve_output_dir(spark, None)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self.spark, self.folder)
        file_system.delete(hadoop_path, True)

    def new_path(self) -> str:
        """Return a unique path for a new intermediate table."""
        return f"{self.folder}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the rows to Parquet and read them back, so the result survives executor loss."""
        return materialize_parquet(rows, self.new_path())


def materialize_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    with freeing_shuffles(rows.sparkSession):
        rows.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd"
        )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files on completion, which is safe when its result is materialized.

    This limits an operator's peak disk usage to that of its largest step instead of the sum of all steps.
    An explicitly configured session value is never overridden.
    """
    with _CLEANUP_LOCK:
        is_managed = (
            spark in _cleaning_sessions
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if is_managed:
            _cleaning_sessions[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _CLEANUP_LOCK:
            if is_managed:
                _cleaning_sessions[spark] -= 1
                if not _cleaning_sessions[spark]:
                    del _cleaning_sessions[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def _release_memory() -> None:
    """Return freed memory to the OS at the end of a task, so idle workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _to_record_batches(
    columns: Columns, arrow_schema: pa.Schema
) -> list[pa.RecordBatch]:
    return pa.table(
        {name: columns[name] for name in arrow_schema.names}, arrow_schema
    ).to_batches(65_536)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], budget: int
) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffered, batch])
        group_starts, group_sizes = find_runs(*(table[key].to_numpy() for key in keys))
        *complete_slices, last_slice = iter_batch_slices(
            group_sizes, budget * len(table) // table.nbytes
        )
        for group_slice in complete_slices:
            yield table[
                group_starts[group_slice.start] : group_starts[group_slice.stop]
            ]
        buffered = table[group_starts[last_slice.start] :].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)
