"""Schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pluvion.columns import MEASURES, PREDICTION_TYPES, REPORT_TYPES
from pluvion.functions.sql import quoted_list, schema_ddl
from pluvion.operators.bounded import collect_at_most
from pluvion.sources.files import get_size_bytes

_SCENARIO_TYPES = {
    "month_no": "int",
    "wind_dir_3pm": "string",
    "rain_today": "string",
    "overrides": "array<struct<feature:string,amount:double>>",
}

TABLE_TYPES = {
    "weather_obs": {"obs_id": "bigint", **REPORT_TYPES, "received_at": "timestamp_ntz"},
    "weather_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "obs_corrections": {
        "correction_id": "bigint",
        "issued_at": "timestamp_ntz",
        "change_kind": "string",
        **REPORT_TYPES,
    },
    "stations": {"station": "string", "lat": "double", "lon": "double"},
    "forecasts": {
        "forecast_id": "bigint",
        "model_name": "string",
        "issued_at": "timestamp_ntz",
        **PREDICTION_TYPES,
    },
    "run_log": {
        "entry_id": "bigint",
        "experiment": "string",
        "logged_at": "timestamp_ntz",
        "phase": "string",
        "model_name": "string",
        "cells": "array<string>",
    },
    "feature_catalog": {
        "feature": "string",
        "lo": "double",
        "hi": "double",
        "baseline": "double",
        "unit": "string",
        "caption": "string",
    },
    "scenario_requests": {
        "request_id": "bigint",
        "station": "string",
        **_SCENARIO_TYPES,
    },
    "scenario_presets": {"preset": "string", **_SCENARIO_TYPES},
    "model_terms": {
        "model_name": "string",
        "feature": "string",
        "steps_back": "bigint",
        "center": "double",
        "spread": "double",
        "weight": "double",
    },
    "model_nodes": {
        "model_name": "string",
        "tree_no": "bigint",
        "node_no": "bigint",
        "feature": "string",
        "threshold": "double",
        "leaf_value": "double",
        "cover": "double",
    },
}


class MeasureRange(NamedTuple):
    """The plausible range of a measure and its baseline value on a typical day."""

    lo: float
    hi: float
    baseline: float

    def grid(self, n_points: int) -> list[float]:
        """Return evenly spaced values across the range, including both endpoints."""
        return [
            self.lo + i * (self.hi - self.lo) / (n_points - 1) for i in range(n_points)
        ]


Catalog = Mapping[str, MeasureRange]


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def get_table_size_bytes(spark: SparkSession, data_dir: str, table_name: str) -> int:
    """Return the on-disk size of an input table in bytes."""
    return get_size_bytes(spark, get_table_path(data_dir, table_name))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schema_ddl(TABLE_TYPES[table_name])).parquet(
        get_table_path(data_dir, table_name)
    )


def read_validated_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read an input table and validate its Parquet schema against the declared schema."""
    return require_columns(
        spark.read.parquet(get_table_path(data_dir, table_name)),
        TABLE_TYPES[table_name],
        table_name,
    )


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw daily station reports."""
    return read_table(spark, data_dir, "weather_obs")


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the range and baseline of each of the 16 measures."""
    catalog_df = read_table(spark, data_dir, "feature_catalog").filter(
        f"feature IN ({quoted_list(MEASURES)})"
    )
    entries = collect_at_most(catalog_df, len(MEASURES), "catalogue entries")
    return {row.feature: MeasureRange(row.lo, row.hi, row.baseline) for row in entries}


def require_columns(
    df: DataFrame, expected_types: Mapping[str, str | None], source_name: str
) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` if a column is missing or has the wrong type (``None`` allows any)."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{name} is missing"
            if name not in actual_types
            else f"{name} is {actual_types[name]}, not {expected_type}"
        )
        for name, expected_type in expected_types.items()
        if name not in actual_types or expected_type not in (None, actual_types[name])
    ]
    if errors:
        raise ValueError(f"Unexpected columns in {source_name}: {'; '.join(errors)}")
    return df
