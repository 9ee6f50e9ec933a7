"""Jobs that ingest weather reports, merge corrections and validate the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvion.columns import WEATHER_FIELDS
from pluvion.functions.sql import aggregate, with_columns
from pluvion.operators import changes
from pluvion.operators.encoding import with_station_codes
from pluvion.operators.ordering import limit_per_group
from pluvion.operators.profiling import find_violations
from pluvion.session import run_in_parallel, resolve_output_dir
from pluvion.sources.report_files import load_lines
from pluvion.sources.stored import StoredTable, append_new_rows, date_partition_expr
from pluvion.sources.tables import (
    read_catalog,
    read_reports,
    read_table,
    get_table_size_bytes,
)

__all__ = [
    "ingest_weather_files",
    "merge_corrections",
    "station_directory",
    "validate_observations",
]


def ingest_weather_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load raw CSV lines into a typed table and quarantine those that fail to parse.

    Returns every loaded line with its status. Reruns against the same output directory are idempotent.
    """
    return load_lines(
        read_table(spark, data_dir, "weather_lines"), resolve_output_dir(spark, out_dir)
    )


def merge_corrections(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving inserts, updates and deletes into a table with one report per station and day.

    The first run initializes ``station_days`` from the reports. Corrections with an unknown change type are
    quarantined in ``rejected_corrections``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    corrections_df = read_table(spark, data_dir, "obs_corrections")
    partition_expr = date_partition_expr(
        "obs_date", get_table_size_bytes(spark, data_dir, "weather_obs")
    )
    table = StoredTable(
        spark, f"{output_dir}/station_days", changes.STATION_DAY_SCHEMA, partition_expr
    )

    def apply_corrections() -> None:
        if not table.is_created:
            table.create(
                changes.build_station_day_snapshot(read_reports(spark, data_dir))
            )
        table.merge(changes.get_latest_corrections(corrections_df), changes.latest_days)

    rejected_df = limit_per_group(
        corrections_df.filter(f"NOT ({changes.IS_VALID_CHANGE_KIND})"),
        ["correction_id"],
        ["issued_at"],
    )
    run_in_parallel(
        spark,
        [
            apply_corrections,
            lambda: append_new_rows(
                rejected_df, f"{output_dir}/rejected_corrections", ["correction_id"]
            ),
        ],
    )
    origin_expr = "CASE WHEN correction_id IS NULL THEN 'kept' WHEN was_reported THEN 'updated' ELSE 'inserted' END"
    active_df = table.read().filter("NOT is_deleted")
    return active_df.selectExpr(
        *changes.STATION_DAY_KEY,
        f"{origin_expr} AS origin",
        "correction_id",
        *WEATHER_FIELDS,
    )


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every station in the reports or ``stations`` table, with activity statistics and an alphabetical code."""
    activity_df = aggregate(
        read_reports(spark, data_dir),
        ["station"],
        n_reports="count(*)",
        n_days="count(DISTINCT obs_date)",
        first_date="min(obs_date)",
        last_date="max(obs_date)",
    )
    stations_df = with_columns(
        read_table(spark, data_dir, "stations"), is_listed="true"
    )
    return (
        with_station_codes(activity_df)
        .join(stations_df, "station", "full")
        .fillna({"is_listed": False, "n_reports": 0, "n_days": 0})
        .select(
            "station",
            "station_code",
            "is_listed",
            "lat",
            "lon",
            "n_reports",
            "n_days",
            "first_date",
            "last_date",
        )
    )


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported values that fall outside the catalog ranges or the allowed categories."""
    return find_violations(read_reports(spark, data_dir), read_catalog(spark, data_dir))
