"""Exploratory analysis of the raw reports: missing values, distributions and rain rates by station and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvion.columns import CATEGORICAL_FIELDS, MEASURES, REPORT_TYPES
from pluvion.functions.sql import aggregate, with_columns, select_exprs, stack_expr
from pluvion.functions.weather import IS_LABELLED, RAIN_LABEL_VALUES, get_feature_exprs
from pluvion.operators import profiling
from pluvion.operators.correlation import pairwise_correlations
from pluvion.operators.distribution import quantiles, value_counts
from pluvion.operators.encoding import labelled
from pluvion.operators.imputation import missing_cells
from pluvion.operators.ordering import add_row_numbers, rank_top_n
from pluvion.session import run_in_parallel, materialize, resolve_output_dir
from pluvion.sources.files import write_table
from pluvion.sources.tables import read_validated_table, read_reports

__all__ = [
    "approx_column_profile",
    "class_balance",
    "column_profile",
    "describe_measures",
    "exploration_report",
    "histograms_by_class",
    "max_temp_density",
    "measure_correlations",
    "rain_rate_by_category",
    "rain_rate_by_period",
    "wettest_stations",
]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column, ranked and bucketed by its percentage of missing values."""
    return profiling.column_profile(read_reports(spark, data_dir).select(*REPORT_TYPES))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a very large table in one pass, with approximate distinct counts and quartiles."""
    return profiling.compute_approx_profile(
        read_reports(spark, data_dir).select(*REPORT_TYPES)
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per next-day rain label and compute the class weights used in training."""
    return profiling.compute_class_weights(labelled(read_reports(spark, data_dir)))


def rain_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of each categorical column (wind directions, rain today) by next-day rain rate."""
    categories_df = read_reports(spark, data_dir).unpivot(
        "rain_tomorrow", list(CATEGORICAL_FIELDS), "column_name", "category"
    )
    rates_df = profiling.compute_rain_rates(
        categories_df.filter("category IS NOT NULL"), ["column_name", "category"]
    )
    ranked_df = add_row_numbers(
        with_columns(rates_df, falling="coalesce(-rate_pct, 1D)"),
        ["column_name"],
        ["falling", "category"],
    )
    return select_exprs(ranked_df, *rates_df.columns, rank_no="CAST(place AS INT)")


def rain_rate_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-day rain rate by calendar month and by year."""
    periods_expr = stack_expr(
        {"month": ["month(obs_date)"], "year": ["year(obs_date)"]},
        ("grain", "period_no"),
    )
    periods_df = read_reports(spark, data_dir).selectExpr("rain_tomorrow", periods_expr)
    return profiling.compute_rain_rates(periods_df, ["grain", "period_no"])


def wettest_stations(spark: SparkSession, data_dir: str, *, top: int = 15) -> DataFrame:
    """Return the top stations by next-day rain rate, along with the mean rate across all stations."""
    rates_df = materialize(
        profiling.compute_rain_rates(
            read_reports(spark, data_dir).filter(IS_LABELLED), ["station"]
        )
    )
    band_expr = profiling.bucket_label_expr(
        "rate_pct", {"high": 35, "medium": 25}, "low"
    )
    top_stations_df = rank_top_n(rates_df, "rate_pct", "station", top)
    return select_exprs(
        top_stations_df,
        "station",
        "rank_no",
        "n_labelled",
        "n_wet",
        "rate_pct",
        band=band_expr,
    ).withColumn("mean_station_pct", rates_df.selectExpr("avg(rate_pct)").scalar())


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for the measures and derived temperatures."""
    derived_exprs = get_feature_exprs("temp_range", "temp_mean", "temp_diff")
    return profiling.describe(
        with_columns(read_reports(spark, data_dir), **derived_exprs),
        [*MEASURES, *derived_exprs],
    )


def histograms_by_class(
    spark: SparkSession, data_dir: str, *, n_bins: int = 40
) -> DataFrame:
    """Compute a histogram of every measure for each next-day rain label."""
    labelled_df = read_reports(spark, data_dir).filter(
        f"rain_tomorrow IN {RAIN_LABEL_VALUES}"
    )
    return profiling.compute_histograms(
        labelled_df.withColumnRenamed("rain_tomorrow", "outcome"),
        MEASURES,
        "outcome",
        n_bins,
    )


def max_temp_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the daily maximum temperature."""
    return profiling.estimate_kernel_density(read_reports(spark, data_dir), "max_temp")


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measures, using the reports where both are non-null."""
    return pairwise_correlations(read_reports(spark, data_dir), MEASURES)


REPORT_TABLES = (
    column_profile,
    measure_correlations,
    histograms_by_class,
    max_temp_density,
    rain_rate_by_category,
    rain_rate_by_period,
    wettest_stations,
    class_balance,
)


def exploration_report(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate the report schema, overwrite all exploration tables and return the summary statistics."""
    reports_df = read_validated_table(spark, data_dir, "weather_obs")
    output_dir = f"{resolve_output_dir(spark, out_dir)}/exploration"
    write_tasks = [
        lambda job=job: write_table(
            job(spark, data_dir), f"{output_dir}/{job.__name__}"
        )
        for job in REPORT_TABLES
    ]
    return run_in_parallel(
        spark,
        [
            lambda: write_table(
                _compute_summary_stats(reports_df), f"{output_dir}/headline"
            ),
            *write_tasks,
        ],
    )[0]


def _compute_summary_stats(reports_df: DataFrame) -> DataFrame:
    station_stats_df = aggregate(
        reports_df,
        ["station"],
        **profiling.RAIN_COUNTS,
        first_date="min(obs_date)",
        last_date="max(obs_date)",
        n_missing=f"sum({missing_cells(REPORT_TYPES)})",
        n_maxima="count(max_temp)",
        sum_maxima="sum(max_temp)",
    )
    summary_df = aggregate(
        station_stats_df,
        n_rows="coalesce(sum(n_rows), 0)",
        n_stations="count(*)",
        first_date="min(first_date)",
        last_date="max(last_date)",
        missing_cells="coalesce(sum(n_missing), 0)",
        missing_pct=f"100 * sum(n_missing) / ({len(REPORT_TYPES)} * sum(n_rows))",
        n_labelled="coalesce(sum(n_labelled), 0)",
        wet_pct="try_divide(100 * sum(n_wet), sum(n_labelled))",
        mean_station_pct=f"avg({profiling.RAIN_RATE})",
        max_temp_mean="try_divide(sum(sum_maxima), sum(n_maxima))",
    )
    median_df = quantiles(value_counts(reports_df, ["max_temp"]), [], median=0.5)
    return summary_df.withColumn("max_temp_median", median_df.scalar())
