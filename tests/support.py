"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import shutil
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from pluvion.sources.tables import TABLE_TYPES, get_table_path


def read_records(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()


def write_tables(folder: Path, base_dir: str, **tables: Iterable[Mapping]) -> str:
    """Write the given tables to ``folder``, with missing fields as null, and copy the rest from ``base_dir``."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_TYPES:
        source = get_table_path(base_dir, name)
        target = get_table_path(str(folder), name)
        if name in tables:
            pq.write_table(
                pa.Table.from_pylist(list(tables[name]), pq.read_schema(source)), target
            )
        else:
            shutil.copyfile(source, target)
    return str(folder)


@contextmanager
def side_by_side(run: Callable, cases: Iterable[Hashable]) -> Iterator[Callable]:
    """Submit ``run`` for each case to a thread pool and yield a function that blocks on a given case's result.

    Query planning dominates the runtime on small inputs, so running jobs concurrently is several times faster.
    """
    with ThreadPoolExecutor(4) as pool:
        futures = {case: pool.submit(run, case) for case in cases}
        yield lambda case: futures[case].result()
        pool.shutdown(cancel_futures=True)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect a small Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def pairwise_auc(scores, labels) -> float:
    """Compute ROC-AUC by comparing the scores of every positive-negative pair."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positive_scores = scores[labels == 1][:, None]
    negative_scores = scores[labels == 0]
    return float(
        np.mean(positive_scores > negative_scores)
        + np.mean(positive_scores == negative_scores) / 2
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return Spark's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_TYPES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
            )
        return connection.sql(query).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_column_values_equal(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
        )


def _get_column_types(table: pa.Table) -> dict[str, str]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {format_type(data_type.value_type)}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return {field.name: format_type(field.type) for field in table.schema}


def _assert_column_values_equal(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name}: lengths differ"
        _assert_column_values_equal(
            name, actual.flatten(), expected.flatten(), tolerance
        )
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(), expected.drop_null(), tolerance, tolerance, False, name
        )
    else:
        assert actual.to_pylist() == expected.to_pylist(), f"{name}: values differ"
