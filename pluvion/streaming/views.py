"""Materialized views maintained by streaming queries.

Each class manages one view in a directory: ``writer`` connects a stream to it and ``read`` returns its current
contents. Reports can arrive months late and must still be counted, so no query uses a watermark. Long-lived
state is therefore kept in the tables, and Spark's state store is used only where the state is small.
``expected_bytes``, the estimated size of the whole stream, sets the partition granularity of a new table.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pluvion.columns import REPORT_KEYS, REPORT_TYPES
from pluvion.functions.sql import (
    aggregate,
    date_literal,
    with_columns,
    select_exprs,
    schema_ddl,
)
from pluvion.models.store import TrainedModel
from pluvion.operators import changes, history, prediction, verification
from pluvion.operators.encoding import StationRates
from pluvion.operators.features import scorable
from pluvion.operators.ordering import limit_per_group
from pluvion.operators.profiling import RAIN_COUNTS, RAIN_RATE
from pluvion.session import run_in_parallel, materialize
from pluvion.sources import report_files
from pluvion.sources.report_files import LINE_KEY
from pluvion.sources.stored import (
    PARTITION_COLUMN,
    StoredTable,
    date_partition_expr,
    hash_partition_expr,
)
from pluvion.streaming.deliveries import (
    BATCH_COLUMN,
    MAX_FILES_PER_TASK,
    BatchTable,
    PartitionedLog,
    for_each_batch,
)


class LoadedFiles:
    """Raw lines ingested into ``reports`` and ``rejected_lines``, with running data quality counts per file."""

    _COUNTS = {
        "n_lines": "count(*)",
        **{
            f"n_{status}": f"count_if(status = '{status}')"
            for status in ("skipped", "ok", *report_files.REJECTION_STATUSES)
        },
    }

    def __init__(self, spark: SparkSession, folder: str, expected_bytes: int = 0):
        line_key_schema = "file_name string, line_no bigint"
        counts_schema = schema_ddl(
            {
                **dict.fromkeys(self._COUNTS, "bigint"),
                "first_date": "date",
                "last_date": "date",
            }
        )
        self.spark, self.folder = spark, folder
        self.reports = BatchTable(
            spark, f"{folder}/reports", f"{line_key_schema}, {schema_ddl(REPORT_TYPES)}"
        )
        self.rejected = BatchTable(
            spark,
            f"{folder}/rejected_lines",
            f"{line_key_schema}, status string, line_text string",
        )
        self._seen = PartitionedLog(
            spark,
            f"{folder}/seen_lines",
            line_key_schema,
            hash_partition_expr("file_name", expected_bytes),
        )
        self._counts = BatchTable(
            spark, f"{folder}/counts", f"file_name string, {counts_schema}"
        )

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(lines_df, f"{self.folder}/checkpoint", self.apply)

    def apply(self, lines_df: DataFrame, batch_no: int) -> None:
        """Deduplicate a batch's lines and ingest those not seen in an earlier batch."""
        seen_df = self._seen.read(self._seen.partitions_of(lines_df)).filter(
            f"{BATCH_COLUMN} < {batch_no}"
        )
        new_lines_df = limit_per_group(lines_df, LINE_KEY, ["line_no"]).join(
            seen_df, list(LINE_KEY), "left_anti"
        )
        parsed_df = materialize(report_files.parse_lines(new_lines_df))
        counts_df = aggregate(
            parsed_df,
            ["file_name"],
            **self._COUNTS,
            first_date="min(obs_date)",
            last_date="max(obs_date)",
        )
        run_in_parallel(
            self.spark,
            [
                lambda: self.reports.write(
                    report_files.get_valid_reports(parsed_df), batch_no
                ),
                lambda: self.rejected.write(
                    report_files.rejected_lines(parsed_df), batch_no
                ),
                lambda: self._seen.write(parsed_df.select(*LINE_KEY), batch_no),
                lambda: self._counts.write(counts_df, batch_no),
            ],
        )

    def read(self) -> DataFrame:
        sum_exprs = {name: f"sum({name})" for name in self._COUNTS}
        date_exprs = {"first_date": "min(first_date)", "last_date": "max(last_date)"}
        return aggregate(self._counts.read(), ["file_name"], **sum_exprs, **date_exprs)


class CorrectedDays:
    """The current state of every station day that has been corrected."""

    def __init__(self, spark: SparkSession, folder: str, expected_bytes: int = 0):
        self.folder = folder
        partition_expr = date_partition_expr("obs_date", expected_bytes)
        self._table = StoredTable(
            spark, f"{folder}/station_days", changes.STATION_DAY_SCHEMA, partition_expr
        )

    def writer(self, corrections_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(corrections_df, f"{self.folder}/checkpoint", self.apply)

    def apply(self, corrections_df: DataFrame, _batch_no: int) -> None:
        """Merge a batch, keeping the latest correction for each station day regardless of arrival order."""
        self._table.merge(
            changes.get_latest_corrections(corrections_df), changes.latest_days
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("was_reported")


class MonthlyRainRates:
    """Monthly rain rate per station. The state store holds four values per station and month."""

    _KEY = ("station", "month_start")
    _SCHEMA = """station string, month_start date, n_rows bigint, n_labelled bigint, n_wet bigint, rate_pct double,
                 last_received timestamp_ntz"""

    def __init__(self, spark: SparkSession, folder: str, expected_bytes: int = 0):
        self.folder = folder
        self._table = StoredTable(
            spark,
            f"{folder}/rates",
            self._SCHEMA,
            date_partition_expr("month_start", expected_bytes),
        )

    def writer(self, reports_df: DataFrame) -> DataStreamWriter:
        with_month_df = with_columns(reports_df, month_start="trunc(obs_date, 'month')")
        counts_df = aggregate(
            with_month_df, self._KEY, **RAIN_COUNTS, last_received="max(received_at)"
        )
        rates_df = with_columns(counts_df, rate_pct=RAIN_RATE)
        return for_each_batch(
            rates_df, f"{self.folder}/checkpoint", self.apply
        ).outputMode("update")

    def apply(self, updated_rates_df: DataFrame, _batch_no: int) -> None:
        """Upsert the monthly rates that changed in a batch."""
        self._table.upsert(updated_rates_df, self._KEY)

    def read(self) -> DataFrame:
        return self._table.read()


class RecentHistory:
    """Each station's latest seven reports and the resulting lag features for its next report."""

    _REPORT = ", ".join(
        [
            "obs_date: date",
            "obs_id: bigint",
            *(f"{name}: double" for name in history.LAGGED_MEASURES),
        ]
    )
    _SCHEMA = f"station string, n_rows bigint, history array<struct<{_REPORT}>>, {BATCH_COLUMN} bigint"

    def __init__(self, spark: SparkSession, folder: str, expected_bytes: int = 0):
        self.folder = folder
        self._table = StoredTable(
            spark,
            f"{folder}/recent_history",
            self._SCHEMA,
            hash_partition_expr("station", expected_bytes),
        )

    def writer(self, reports_df: DataFrame) -> DataStreamWriter:
        projected_df = reports_df.select(*REPORT_KEYS, *history.LAGGED_MEASURES)
        return for_each_batch(projected_df, f"{self.folder}/checkpoint", self.apply)

    def apply(self, reports_df: DataFrame, batch_no: int) -> None:
        """Merge a batch's latest seven reports per station into the stored history."""
        counts_df = aggregate(
            reports_df, ["station"], n_rows="count(*)", **{BATCH_COLUMN: f"{batch_no}L"}
        )
        self._table.merge(
            counts_df.join(
                history.get_latest_reports(reports_df, history.LAGGED_MEASURES),
                "station",
            ),
            self._folded,
        )

    def read(self) -> DataFrame:
        return select_exprs(
            self._table.read(),
            "station",
            "n_rows",
            last_date="history[0].obs_date",
            recent_ids="reverse(history.obs_id)",
            **history.build_next_lag_exprs(),
        )

    @staticmethod
    def _folded(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        # Skip stations already stored with this batch number so that a retry does not double-count their reports.
        unapplied_df = updates_df.join(
            existing_df, ["station", BATCH_COLUMN], "left_anti"
        )
        return aggregate(
            existing_df.unionByName(unapplied_df),
            ["station"],
            n_rows="sum(n_rows)",
            history=f"slice(sort_array(flatten(collect_list(history)), false), 1, {history.HISTORY_LENGTH})",
            **{BATCH_COLUMN: f"max({BATCH_COLUMN})"},
        )


class ReportScoresView:
    """Model predictions for every complete report, written exactly once by Spark's file sink."""

    _SCHEMA = """obs_id bigint, station string, obs_date date, received_at timestamp_ntz, temp_pred double,
                 prob_rain double, rain_flag int"""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def writer(
        self,
        reports_df: DataFrame,
        station_rates: StationRates,
        rain_model: TrainedModel,
        temp_model: TrainedModel,
    ) -> DataStreamWriter:
        scored_df = prediction.add_predictions(
            scorable(reports_df, station_rates), rain_model, temp_model
        )
        sink = prediction.format_predictions(
            scored_df, [*REPORT_KEYS, "received_at"]
        ).writeStream.format("parquet")
        return sink.options(
            path=f"{self.folder}/scores", checkpointLocation=f"{self.folder}/checkpoint"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(f"{self.folder}/scores")


class DailyVerification:
    """Error metrics per model and forecast date. Forecasts and reports may arrive in any order.

    A stream-stream join cannot retract a match when a report with a lower ID arrives later. Both sides are
    therefore persisted, and the metrics are recomputed for the dates that each batch affects.
    """

    _FORECAST = {"model_name": "string", "station": "string", "forecast_date": "date"}
    _FORECAST |= {"temp_pred": "double", "prob_rain": "double"}
    _ACTUAL = (
        "station string, forecast_date date, obs_id bigint, max_temp double, label int"
    )
    _SCHEMA = """model_name string, forecast_date date, n_forecasts bigint, n_matched bigint, temp_mae double,
                 rain_accuracy double"""

    def __init__(self, spark: SparkSession, folder: str, expected_bytes: int = 0):
        self.spark, self.folder = spark, folder
        partition_expr = date_partition_expr("forecast_date", expected_bytes)
        self._forecasts = PartitionedLog(
            spark, f"{folder}/forecasts", schema_ddl(self._FORECAST), partition_expr
        )
        self._actuals = PartitionedLog(
            spark, f"{folder}/actuals", self._ACTUAL, self._forecasts.partition
        )
        self._table = StoredTable(
            spark, f"{folder}/errors", self._SCHEMA, partition_expr
        )

    def writer(
        self, forecasts_df: DataFrame, reports_df: DataFrame
    ) -> DataStreamWriter:
        combined_df = forecasts_df.select(*self._FORECAST).unionByName(
            verification.get_actuals(reports_df), allowMissingColumns=True
        )
        return for_each_batch(combined_df, f"{self.folder}/checkpoint", self.apply)

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write a batch's forecasts and actuals, then recompute the metrics for its dates that have a forecast."""
        forecasts_df = batch_df.filter("obs_id IS NULL").select(*self._FORECAST)
        raw_actuals_df = self._actuals.with_partition(
            batch_df.filter("obs_id IS NOT NULL")
        )
        actuals_df = verification.actuals(raw_actuals_df, sorted_by=[PARTITION_COLUMN])
        batch_days = self._days_of(batch_df)
        # The actuals' shuffle already balances them and sorts them by partition; rebalance only to avoid small files.
        needs_rebalance = len({day.log_part for day in batch_days}) > MAX_FILES_PER_TASK
        verified_dates, _, _ = run_in_parallel(
            self.spark,
            [
                lambda: self._verified_dates(
                    sorted({day.table_part for day in batch_days})
                ),
                lambda: self._forecasts.write(forecasts_df, batch_no),
                lambda: self._actuals.write(
                    actuals_df, batch_no, rebalance=needs_rebalance
                ),
            ],
        )
        if days_to_verify := [
            day
            for day in batch_days
            if day.has_forecast or day.forecast_date in verified_dates
        ]:
            date_filter = f"forecast_date IN ({', '.join(date_literal(day.forecast_date) for day in days_to_verify)})"
            partition_ids = sorted({day.log_part for day in days_to_verify})
            join_inputs = (
                log.read(partition_ids).filter(date_filter)
                for log in (self._forecasts, self._actuals)
            )
            self._table.upsert(
                verification.daily_errors(*join_inputs), changes.FORECAST_DAY_KEY
            )

    def read(self) -> DataFrame:
        return self._table.read()

    def _days_of(self, batch_df: DataFrame) -> list[Row]:
        """Collect a batch's distinct dates with their partition IDs and a ``has_forecast`` flag.

        There is at most one row per calendar date, so the result is small enough for the driver.
        """
        days_df = aggregate(
            batch_df, ["forecast_date"], has_forecast="bool_or(obs_id IS NULL)"
        ).dropna()
        return with_columns(
            days_df,
            log_part=self._forecasts.partition,
            table_part=self._table.partition,
        ).collect()

    def _verified_dates(self, partition_ids: Sequence[int]) -> set[datetime.date]:
        """Return the dates in the given partitions that have forecasts from earlier batches."""
        return set(
            self._table.read(partition_ids)
            .selectExpr("collect_set(forecast_date)")
            .first()[0]
        )
