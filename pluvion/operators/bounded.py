"""Bounded data transfers between Spark and the driver process."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import from_json, lit, sort_array
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising instead of truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def array_literal(df: DataFrame, limit: int, description: str) -> tuple[Column, int]:
    """Return a small DataFrame as a sorted array-of-structs literal, along with its length."""
    json_rows = [
        row[0]
        for row in collect_at_most(
            df.selectExpr("to_json(struct(*))"), limit, description
        )
    ]
    return sort_array(
        from_json(lit(f"[{','.join(json_rows)}]"), ArrayType(df.schema))
    ), len(json_rows)


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or summary statistics, via Arrow to avoid launching a task."""
    struct_type = StructType.fromDDL(schema)
    rows = [dict(zip(struct_type.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def reindex_by_names(df: DataFrame, key_col: str, names: Sequence[str]) -> DataFrame:
    """Reindex a summary by ``names``, filling unmatched rows with nulls."""
    keys_df = create_small_df(
        df.sparkSession, [(name,) for name in names], f"{key_col} string"
    )
    return keys_df.join(df, key_col, "left")
