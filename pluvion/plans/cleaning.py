"""Data cleaning jobs that drop unusable rows and columns and impute missing values."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from pluvion.columns import MEASURES, REPORT_KEYS, WEATHER_FIELDS
from pluvion.functions.sql import date_literal, select_exprs
from pluvion.functions.weather import IS_LABELLED
from pluvion.operators import imputation
from pluvion.operators.features import add_missing_fields
from pluvion.operators.imputation import (
    IMPUTED_FIELDS,
    FillValues,
    build_null_count_exprs,
)
from pluvion.operators.profiling import compute_approx_medians
from pluvion.plans.defaults import TRAINING_END
from pluvion.session import resolve_output_dir
from pluvion.sources.files import write_table
from pluvion.sources.tables import read_reports

__all__ = [
    "approx_station_medians",
    "clean_observations",
    "cleaning_audit",
    "impute_from_training_period",
]

logger = logging.getLogger(__name__)


def clean_observations(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Drop unlabelled reports and sparse columns, then impute nulls with station medians and modes.

    Writes ``clean_reports`` (without the dropped columns) and ``cleaning_audit``. The returned DataFrame
    includes the dropped columns as nulls.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    reports_df = read_reports(spark, data_dir)
    fill_values = FillValues.fit(reports_df.filter(IS_LABELLED))
    nulls_before = Observation()
    nulls_after = Observation()
    cleaned_df = imputation.apply_fill_values(
        reports_df.observe(nulls_before, *build_null_count_exprs(WEATHER_FIELDS)),
        fill_values,
    )
    stored_df = write_table(
        cleaned_df.observe(nulls_after, *build_null_count_exprs(cleaned_df.columns)),
        f"{output_dir}/clean_reports",
    )
    imputation.require_no_nulls(nulls_after.get)
    write_table(
        imputation.audit_missing_values(nulls_before.get, fill_values).coalesce(1),
        f"{output_dir}/cleaning_audit",
    )
    logger.info(
        "Dropped fields: %s. Missing cells: %d before, 0 after",
        fill_values.sparse_fields,
        sum(nulls_before.get.values()),
    )
    return add_missing_fields(stored_df)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values by outcome: dropped with their row or column, or imputed per station or globally."""
    reports_df = read_reports(spark, data_dir)
    null_counts = (
        reports_df.agg(*build_null_count_exprs(WEATHER_FIELDS)).first().asDict()
    )
    return imputation.audit_missing_values(
        null_counts, FillValues.fit(reports_df.filter(IS_LABELLED))
    )


def impute_from_training_period(
    spark: SparkSession,
    data_dir: str,
    *,
    before: str = TRAINING_END,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit fill values on reports before a cutoff date to prevent data leakage, save them and impute all reports."""
    fill_values_dir = f"{resolve_output_dir(spark, out_dir)}/fill_values"
    reports_df = read_reports(spark, data_dir)
    FillValues.fit(reports_df.filter(f"obs_date < {date_literal(before)}")).save(
        fill_values_dir
    )
    null_count_expr = imputation.missing_cells(IMPUTED_FIELDS)
    imputed_df = FillValues.load(spark, fill_values_dir).fill(
        select_exprs(reports_df, *REPORT_KEYS, *IMPUTED_FIELDS, n_gaps=null_count_expr)
    )
    return select_exprs(
        imputed_df,
        *REPORT_KEYS,
        *IMPUTED_FIELDS,
        n_imputed=f"n_gaps - ({null_count_expr})",
    )


def approx_station_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the station medians from fixed-size sketches, in a single aggregation."""
    return compute_approx_medians(
        read_reports(spark, data_dir).filter(IS_LABELLED), "station", MEASURES
    )
