"""Feature engineering jobs that build individual feature families or the full training feature table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from pluvion.columns import MODEL_FEATURES, REPORT_KEYS, SCALED_FEATURES, STATION_RATE
from pluvion.functions import weather
from pluvion.functions.sql import date_literal, with_columns, select_exprs, quoted
from pluvion.operators import changes, history, profiling
from pluvion.operators.correlation import pairwise_correlations
from pluvion.operators.encoding import (
    FeatureScaler,
    StationRates,
    labelled,
    with_out_of_fold_rates,
)
from pluvion.operators.features import (
    FEATURE_COLUMNS,
    SEQUENCE_INPUTS,
    feature_table,
    scorable,
    build_sequence_samples,
)
from pluvion.operators.imputation import build_null_count_exprs
from pluvion.operators.splits import N_FOLDS
from pluvion.plans.defaults import TARGET_DATE, TRAINING_END
from pluvion.session import resolve_output_dir, spread
from pluvion.sources.files import write_json, write_table
from pluvion.sources.stored import (
    MONTHLY_PARTITION_THRESHOLD_BYTES,
    StoredTable,
    date_partition_expr,
)
from pluvion.sources.tables import read_reports, require_columns, get_table_size_bytes

__all__ = [
    "backfilled_lag_features",
    "build_feature_table",
    "calendar_features",
    "encode_categories",
    "feature_correlations",
    "feature_inventory",
    "humidity_pressure_features",
    "interaction_features",
    "lag_rolling_features",
    "next_day_max_temp",
    "out_of_fold_target_encoding",
    "refresh_lag_features",
    "sequence_windows",
    "standardize_features",
    "temperature_features",
    "wind_features",
]

logger = logging.getLogger(__name__)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar fields, Southern Hemisphere seasons and cyclical encodings from each report's date."""
    return select_exprs(
        read_reports(spark, data_dir),
        "obs_id",
        "obs_date",
        **weather.PERIOD_EXPRS,
        **weather.CALENDAR_EXPRS,
    )


def temperature_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the daily temperature range, mean, daytime rise and wind chill."""
    return select_exprs(
        read_reports(spark, data_dir), "obs_id", **weather.TEMPERATURE_EXPRS
    )


def humidity_pressure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive humidity and pressure changes and means, dew points and heat indexes."""
    return select_exprs(
        read_reports(spark, data_dir), "obs_id", **weather.HUMIDITY_PRESSURE_EXPRS
    )


def wind_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive cyclical wind direction encodings, the wind change and mean, and a storm flag."""
    return select_exprs(read_reports(spark, data_dir), "obs_id", **weather.WIND_EXPRS)


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the rain risk score, the cloud and humidity interactions and the low-sunshine flag."""
    return select_exprs(
        read_reports(spark, data_dir), "obs_id", **weather.INTERACTION_EXPRS
    )


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-station lags and rolling means for every report, without lookahead."""
    return _compute_lag_features(read_reports(spark, data_dir), backfill=())


def backfilled_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling means, backfilling their nulls from subsequent rows."""
    return _compute_lag_features(
        read_reports(spark, data_dir), backfill=history.LAG_COLUMNS
    )


def refresh_lag_features(
    spark: SparkSession,
    data_dir: str,
    *,
    received_from: str = TARGET_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the lag table with reports received at or after ``received_from``, including late data.

    The first run initializes ``lag_features`` from the reports received earlier. ``origin`` indicates whether
    a row was 'inserted', 'refreshed' or 'kept'.
    """
    reports_df = read_reports(spark, data_dir)
    is_new = f"received_at >= TIMESTAMP_NTZ {quoted(received_from)}"
    path = f"{resolve_output_dir(spark, out_dir)}/lag_features"
    size_bytes = get_table_size_bytes(spark, data_dir, "weather_obs")
    partition_expr = date_partition_expr("obs_date", size_bytes)
    table = StoredTable(
        spark,
        path,
        changes.LAG_TABLE_SCHEMA,
        partition_expr,
        rebalance=size_bytes >= MONTHLY_PARTITION_THRESHOLD_BYTES,
    )
    if not table.is_created:
        table.create(changes.build_initial_lags(reports_df.filter(f"NOT {is_new}")))
    table.upsert(
        changes.compute_lag_updates(table.read(), reports_df.filter(is_new)), ["obs_id"]
    )
    return table.read().drop(*history.LAGGED_MEASURES)


def next_day_max_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the maximum temperature of the station's next report as a regression target."""
    lead_exprs = {
        "next_day_max_temp": history.lead_expr("max_temp"),
        "days_ahead": f"datediff({history.lead_expr('obs_date')}, obs_date)",
    }
    max_temp_df = read_reports(spark, data_dir).select(*REPORT_KEYS, "max_temp")
    return history.add_history_columns(max_temp_df, lead_exprs).filter(
        "next_day_max_temp IS NOT NULL"
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the label, one-hot encode the season and today's rain, and target-encode the station by rain rate."""
    labelled_df = labelled(read_reports(spark, data_dir))
    encoded_df = with_columns(
        StationRates.fit(labelled_df).attach(labelled_df), **weather.INDICATOR_EXPRS
    )
    return encoded_df.select(
        "obs_id", "station", *weather.INDICATOR_EXPRS, STATION_RATE, "label"
    )


def out_of_fold_target_encoding(
    spark: SparkSession, data_dir: str, *, n_folds: int = N_FOLDS
) -> DataFrame:
    """Target-encode each station by its out-of-fold rain rate; reports with the same date share a fold."""
    labelled_df = labelled(read_reports(spark, data_dir))
    folds_df = select_exprs(
        labelled_df,
        "obs_id",
        "station",
        "label",
        fold_no=f"pmod(unix_date(obs_date), {n_folds})",
    )
    return with_out_of_fold_rates(folds_df).select(
        *folds_df.columns, "n_other", STATION_RATE
    )


def standardize_features(
    spark: SparkSession,
    data_dir: str,
    *,
    before: str = TRAINING_END,
    out_dir: str | None = None,
) -> DataFrame:
    """Standardize the feature matrix with statistics fitted before a cutoff date, and save those to ``scaling``."""
    labelled_df = load_scorable_reports(spark, data_dir).filter(weather.IS_LABELLED)
    in_training = f"obs_date < {date_literal(before)}"
    scaler = FeatureScaler.fit(labelled_df.filter(in_training), SCALED_FEATURES)
    write_table(
        scaler.table(spark).coalesce(1), f"{resolve_output_dir(spark, out_dir)}/scaling"
    )
    feature_exprs = {name: f"CAST({name} AS DOUBLE)" for name in MODEL_FEATURES}
    split_expr = f"IF({in_training}, 'train', 'test')"
    return select_exprs(
        scaler.apply(labelled_df),
        "obs_id",
        split_name=split_expr,
        **feature_exprs,
        label="label",
    )


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    backfill: bool = True,
    strict: bool = True,
    out_dir: str | None = None,
) -> DataFrame:
    """Clean the reports, derive all features and both targets, and write them to ``features``, partitioned by year.

    Pass that directory to other jobs as ``features_dir`` to avoid recomputation. Nonzero null counts per column
    are written to ``feature_nulls.json``; if ``strict``, nulls in a model feature raise ``ValueError``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    observation = Observation()
    features_df = feature_table(read_reports(spark, data_dir), backfill=backfill)
    stored_df = _write_by_year(
        features_df.observe(observation, *build_null_count_exprs(features_df.columns)),
        f"{output_dir}/features",
    )
    null_counts = {name: count for name, count in observation.get.items() if count}
    write_json(spark, f"{output_dir}/feature_nulls.json", null_counts)
    if null_counts:
        logger.warning("Nulls in the feature table: %s", null_counts)
    if strict and (
        features_with_nulls := [name for name in MODEL_FEATURES if name in null_counts]
    ):
        raise ValueError(
            f"Nulls remain in the model features {', '.join(features_with_nulls)}"
        )
    return stored_df.drop("year_no")


def feature_correlations(
    spark: SparkSession, data_dir: str, *, features_dir: str | None = None
) -> DataFrame:
    """Compute pairwise correlations of the same-day features and targets to detect redundancy and leakage."""
    same_day_features = [
        name for name in FEATURE_COLUMNS if "lag" not in name and "roll" not in name
    ]
    columns = [
        name for name in same_day_features if name not in weather.INDICATOR_EXPRS
    ]
    features_df = (
        spark.read.parquet(features_dir)
        if features_dir
        else feature_table(read_reports(spark, data_dir), columns)
    )
    return pairwise_correlations(features_df, [*columns, "label"], skip_empty=True)


def feature_inventory(
    spark: SparkSession, data_dir: str, *, features_dir: str | None = None
) -> DataFrame:
    """List each feature with its data type, standard deviation and family."""
    features_df = (
        spark.read.parquet(features_dir)
        if features_dir
        else feature_table(read_reports(spark, data_dir))
    )
    return profiling.feature_inventory(features_df, FEATURE_COLUMNS)


def sequence_windows(
    spark: SparkSession, data_dir: str, *, features_dir: str | None = None
) -> DataFrame:
    """Build seven-step sliding windows of each station's features, paired with the next row's targets."""
    return build_sequence_samples(
        load_or_build_features(spark, data_dir, features_dir, SEQUENCE_INPUTS)
    )


def load_or_build_features(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None,
    columns: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Load the keys, label and ``columns`` from ``features_dir``, or build and write only those if it is None."""
    if features_dir is None:
        features_df = feature_table(read_reports(spark, data_dir), columns)
        return write_table(features_df, f"{resolve_output_dir(spark, None)}/features")
    required_columns = [*REPORT_KEYS, *columns, "label"]
    return require_columns(
        spark.read.parquet(features_dir),
        dict.fromkeys(required_columns),
        "the feature table",
    ).select(*required_columns)


def load_features_for_date(
    spark: SparkSession, data_dir: str, features_dir: str | None, date: str
) -> DataFrame:
    """Return the ``load_or_build_features`` rows for one date, reading only that year's partition."""
    if features_dir is None:
        features_df = feature_table(read_reports(spark, data_dir), MODEL_FEATURES)
        stored_df = _write_by_year(
            features_df, f"{resolve_output_dir(spark, None)}/features"
        )
    else:
        stored_df = spark.read.parquet(features_dir)
    required_columns = [*REPORT_KEYS, *MODEL_FEATURES, "label"]
    date_expr = date_literal(date)
    require_columns(
        stored_df, dict.fromkeys([*required_columns, "year_no"]), "the feature table"
    )
    return stored_df.filter(
        f"year_no = year({date_expr}) AND obs_date = {date_expr}"
    ).select(*required_columns)


def station_rates(spark: SparkSession, data_dir: str) -> StationRates:
    """Fit per-station rain rates on all labelled reports."""
    return StationRates.fit(labelled(read_reports(spark, data_dir)))


def load_scorable_reports(
    spark: SparkSession, data_dir: str, *, costly: bool = False
) -> DataFrame:
    """Load the reports with all 21 model features; if ``costly``, first repartition a scan that has few splits."""
    reports_df = read_reports(spark, data_dir)
    return scorable(
        spread(reports_df) if costly else reports_df, station_rates(spark, data_dir)
    )


def _write_by_year(df: DataFrame, path: str) -> DataFrame:
    # Sorting by date lets single-day queries skip most row groups.
    # Avoid another shuffle: partitions are already balanced and rows are now several times wider than a raw report.
    with_year_df = with_columns(df, year_no="year(obs_date)")
    writer = with_year_df.sortWithinPartitions("year_no", "obs_date").write.partitionBy(
        "year_no"
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(with_year_df.schema).parquet(path)


def _compute_lag_features(reports_df: DataFrame, backfill: Sequence[str]) -> DataFrame:
    measures_df = reports_df.select(*REPORT_KEYS, *history.LAGGED_MEASURES)
    return history.add_history_columns(
        measures_df, history.build_lag_exprs(), backfill
    ).drop(*history.LAGGED_MEASURES)
