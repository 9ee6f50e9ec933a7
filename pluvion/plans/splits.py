"""Jobs that split the reports into train/test sets and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvion.columns import REPORT_KEYS, STATION_SORT_KEYS, TIME_SORT_KEYS
from pluvion.functions.sql import aggregate, date_literal, with_columns
from pluvion.operators import splits
from pluvion.operators.encoding import labelled
from pluvion.session import resolve_output_dir
from pluvion.sources.tables import read_reports

__all__ = [
    "date_split",
    "expanding_time_folds",
    "positional_split",
    "stratified_folds",
    "stratified_split",
]


def stratified_split(
    spark: SparkSession, data_dir: str, *, seed: int = splits.SEED
) -> DataFrame:
    """Randomly split the labelled reports into 80% training and 20% test rows, preserving class proportions."""
    split_df = splits.stratified_split(
        labelled(read_reports(spark, data_dir)), seed=seed
    )
    return split_df.select("obs_id", "label", "split_name", "n_class", "n_test")


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    n_folds: int = splits.N_FOLDS,
    seed: int = splits.SEED,
) -> DataFrame:
    """Randomly assign the labelled reports to cross-validation folds, preserving class proportions."""
    folds_df = splits.stratified_folds(
        labelled(read_reports(spark, data_dir)), n_folds, seed
    )
    return folds_df.select("obs_id", "label", "n_class", "fold_no")


def positional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the reports 80/20 in station and date order, which holds out the alphabetically last stations."""
    reports_df = read_reports(spark, data_dir).filter("max_temp IS NOT NULL")
    split_df = splits.add_ordered_split(
        reports_df, STATION_SORT_KEYS, n_rows=reports_df.count()
    )
    return split_df.select(*REPORT_KEYS, "position_no", "split_name")


def date_split(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Split the labelled reports at the 80th-percentile date, write both sets and return their summary statistics."""
    path = f"{resolve_output_dir(spark, out_dir)}/date_split"
    labelled_df = labelled(read_reports(spark, data_dir))
    cutoff_date = splits.cut_date(labelled_df)
    cutoff_expr = date_literal(cutoff_date) if cutoff_date else "CAST(NULL AS DATE)"
    split_df = with_columns(
        labelled_df, split_name=f"IF(obs_date <= {cutoff_expr}, 'train', 'test')"
    )
    # A partitioned write would first sort all of a task's rows in memory; two filtered writes only stream them.
    for name in ("train", "test"):
        subset_df = split_df.filter(f"split_name = '{name}'").drop("split_name")
        subset_df.write.mode("overwrite").parquet(f"{path}/split_name={name}")
    return aggregate(
        spark.read.schema(split_df.schema).parquet(path),
        ["split_name"],
        cut_date=cutoff_expr,
        n_rows="count(*)",
        n_stations="count(DISTINCT station)",
        first_date="min(obs_date)",
        last_date="max(obs_date)",
        wet_share="avg(label)",
        lowest_max_temp="min(max_temp)",
        highest_max_temp="max(max_temp)",
    )


def expanding_time_folds(
    spark: SparkSession, data_dir: str, *, n_folds: int = splits.N_TIME_FOLDS
) -> DataFrame:
    """Build expanding-window folds, each of which trains on all rows before its validation period."""
    labelled_df = labelled(read_reports(spark, data_dir)).select(*TIME_SORT_KEYS)
    folds_df = splits.build_expanding_folds(labelled_df, n_folds, labelled_df.count())
    return folds_df.select("fold_no", "obs_id", "obs_date", "position_no", "role_name")
