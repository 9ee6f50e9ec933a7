"""Missing value imputation using per-station medians and modes, with separate fit and apply steps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession

from pluvion.columns import CATEGORICAL_FIELDS, MEASURES, REPORT_KEYS, WEATHER_FIELDS
from pluvion.functions.sql import (
    aggregate,
    with_columns,
    double,
    alias_exprs,
    select_exprs,
    quoted,
    stack_expr,
)
from pluvion.functions.weather import IS_LABELLED
from pluvion.operators.bounded import collect_at_most, create_small_df
from pluvion.operators.distribution import (
    HAS_VALUE,
    compute_medians_and_modes,
    value_counts,
)
from pluvion.operators.lookup import Lookup
from pluvion.session import (
    run_in_parallel,
    materialize,
    materialize_with_metrics,
    get_min_task_rows,
    get_task_count,
)
from pluvion.sources import files

IMPUTED_FIELDS = tuple(field for field in WEATHER_FIELDS if field != "rain_tomorrow")
MAX_MISSING_PERCENT = 40

# A station with more rows than this, or than the per-task average, is too large to aggregate in one task.
MAX_COLLECTED_ROWS = 250_000

_FIELD_STATS_SCHEMA = "field string, number double, text string, n_rows bigint, n_missing bigint, n_unfilled bigint"


@dataclass(frozen=True)
class FillValues:
    """Per-station medians and modes, with a global fallback for stations that have none.

    ``fields`` holds one row per field: the fallback (``number`` or ``text``), the fitted row count (``n_rows``),
    and the null counts before (``n_missing``) and after (``n_unfilled``) station-level imputation.
    """

    by_station: Lookup
    fields: dict[str, Row]

    @classmethod
    def fit(
        cls, reports: DataFrame, fields: Sequence[str] = IMPUTED_FIELDS
    ) -> FillValues:
        """Compute exact fill values for the given fields."""
        spark = reports.sparkSession
        station_counts_df, n_rows, max_station_rows = materialize_with_metrics(
            aggregate(reports, ["station"], n="count(*)"),
            "coalesce(sum(n), 0)",
            "coalesce(max(n), 0)",
        )
        skew_threshold = max(
            get_min_task_rows(spark),
            min(MAX_COLLECTED_ROWS, n_rows // get_task_count(spark)),
        )
        skewed_stations = (
            Lookup(station_counts_df.filter(f"n > {skew_threshold}"), ["station"])
            if max_station_rows > skew_threshold
            else None
        )
        by_station, observed_counts_df = run_in_parallel(
            spark,
            [
                lambda: Lookup(
                    _compute_station_fill_values(reports, fields, skewed_stations),
                    ["station"],
                ),
                lambda: materialize(
                    _count_field_values(reports, fields).filter(HAS_VALUE)
                ),
            ],
        )
        return cls(
            by_station,
            _compute_global_fallbacks(observed_counts_df, by_station.table, fields),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FillValues:
        """Load fill values written by ``save``."""
        stats_df = spark.read.schema(_FIELD_STATS_SCHEMA).parquet(f"{path}/fallbacks")
        return cls(
            Lookup(spark.read.parquet(f"{path}/stations"), ["station"]),
            _collect_field_stats(stats_df),
        )

    def save(self, path: str) -> None:
        """Write the station fill values and the global fallbacks as two Parquet tables."""
        self.by_station.table.write.mode("overwrite").parquet(f"{path}/stations")
        self.summary().coalesce(1).write.mode("overwrite").parquet(f"{path}/fallbacks")

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether ``save`` completed at this path."""
        return files.is_write_complete(spark, f"{path}/fallbacks")

    def summary(self) -> DataFrame:
        """Return the per-field statistics as a DataFrame."""
        return create_small_df(
            self.by_station.table.sparkSession,
            self.fields.values(),
            _FIELD_STATS_SCHEMA,
        )

    @property
    def sparse_fields(self) -> list[str]:
        """Fields whose null rate is too high for reliable imputation."""
        field_stats = [
            self.fields[field] for field in IMPUTED_FIELDS if field in self.fields
        ]
        return [
            row.field
            for row in field_stats
            if 100 * row.n_missing > MAX_MISSING_PERCENT * row.n_rows
        ]

    def fill(
        self, reports: DataFrame, fields: Sequence[str] = IMPUTED_FIELDS
    ) -> DataFrame:
        """Impute nulls in the given fields, leaving non-null values unchanged."""
        fill_exprs = {
            field: f"coalesce({field}, {field}_fill, {self._fallback(field)})"
            for field in fields
        }
        return with_columns(self.by_station.attach(reports), **fill_exprs).select(
            *reports.columns
        )

    def _fallback(self, field: str) -> str:
        row = self.fields.get(field)
        if row is None or (row.number is None and row.text is None):
            return "NULL"
        return quoted(row.text) if row.number is None else double(row.number)


def clean_reports(
    reports: DataFrame, fields: Sequence[str] = IMPUTED_FIELDS
) -> tuple[DataFrame, FillValues]:
    """Return labelled reports with the given fields imputed and sparse ones dropped, plus the fitted fill values."""
    fill_values = FillValues.fit(reports.filter(IS_LABELLED), fields)
    return apply_fill_values(reports, fill_values, fields), fill_values


def apply_fill_values(
    reports: DataFrame, fill_values: FillValues, fields: Sequence[str] = IMPUTED_FIELDS
) -> DataFrame:
    """Clean the reports as in ``clean_reports``, using previously fitted fill values."""
    labelled_df = reports.filter(IS_LABELLED).select(*REPORT_KEYS, *WEATHER_FIELDS)
    retained_fields = [
        field for field in fields if field not in fill_values.sparse_fields
    ]
    return fill_values.fill(labelled_df, retained_fields).drop(
        *(field for field in IMPUTED_FIELDS if field not in retained_fields)
    )


def build_null_count_exprs(fields: Sequence[str]) -> list[Column]:
    """Build per-field null count aggregates, which can also be used as observed metrics to avoid an extra pass."""
    return alias_exprs(**{field: f"count(*) - count({field})" for field in fields})


def audit_missing_values(
    null_counts: Mapping[str, int], fill_values: FillValues
) -> DataFrame:
    """Summarize how cleaning handles each field's nulls, given raw counts from ``build_null_count_exprs``."""
    raw_counts_df = create_small_df(
        fill_values.by_station.table.sparkSession,
        null_counts.items(),
        "field string, missing_raw bigint",
    )
    joined_df = raw_counts_df.join(fill_values.summary(), "field", "left").fillna(
        0, ["n_rows", "n_missing", "n_unfilled"]
    )
    is_dropped = f"100 * n_missing > {MAX_MISSING_PERCENT} * n_rows"
    return select_exprs(
        joined_df,
        field_name="field",
        missing_raw="missing_raw",
        missing_labelled="n_missing",
        is_dropped=is_dropped,
        filled_by_station=f"IF({is_dropped}, 0, n_missing - n_unfilled)",
        filled_globally=f"IF({is_dropped}, 0, n_unfilled)",
        fallback_number=f"IF({is_dropped}, NULL, number)",
        fallback_text=f"IF({is_dropped}, NULL, text)",
    )


def missing_cells(fields: Sequence[str]) -> str:
    """Return SQL that counts a row's nulls across the given fields."""
    return " + ".join(f"CAST({field} IS NULL AS INT)" for field in fields)


def require_no_nulls(null_counts: Mapping[str, int]) -> None:
    """Raise ``ValueError`` if any count from ``build_null_count_exprs`` is nonzero."""
    if any(null_counts.values()):
        raise ValueError(
            f"Nulls remain in {', '.join(field for field, count in null_counts.items() if count)}"
        )


def _count_field_values(
    reports: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    numeric_fields, categorical_fields = (
        [field for field in field_group if field in fields]
        for field_group in (MEASURES, CATEGORICAL_FIELDS)
    )
    return value_counts(reports, numeric_fields, categorical_fields, by)


def _compute_station_fill_values(
    reports: DataFrame, fields: Sequence[str], skewed_stations: Lookup | None
) -> DataFrame:
    """Compute each field's median or mode (``<field>_fill``) and null count (``<field>_gaps``) per station.

    Each unskewed station is aggregated in one task. ``skewed_stations`` are aggregated from value counts instead.
    """
    if skewed_stations is None:
        return _compute_fills_by_collecting(reports, fields)
    joined_df = skewed_stations.attach(reports)
    unskewed_fills_df = _compute_fills_by_collecting(
        joined_df.filter("n IS NULL"), fields
    )
    return unskewed_fills_df.unionByName(
        _compute_fills_from_counts(joined_df.filter("n IS NOT NULL"), fields)
    )


def _compute_fills_by_collecting(
    reports: DataFrame, fields: Sequence[str]
) -> DataFrame:
    agg_exprs = {}
    for field in fields:
        agg_exprs[f"{field}_fill"] = (
            f"median({field})" if field in MEASURES else f"mode({field}, true)"
        )
        agg_exprs[f"{field}_gaps"] = f"count(*) - count({field})"
    # Shuffling the rows is cheaper than shuffling twenty partial medians per station per input partition.
    return aggregate(reports.repartition("station"), ["station"], **agg_exprs)


def _compute_fills_from_counts(reports: DataFrame, fields: Sequence[str]) -> DataFrame:
    group_keys = ["station", "field"]
    counts_df, n_counts = materialize_with_metrics(
        _count_field_values(reports, fields, by=["station"])
    )
    null_counts_df = counts_df.filter(f"NOT {HAS_VALUE}").select(*group_keys, "n")
    stats_df = compute_medians_and_modes(counts_df, group_keys, n_counts).join(
        null_counts_df, group_keys, "full"
    )
    # Each station has one row per field here, so the collected map is small.
    entries_expr = "collect_list(struct(field, struct(number, text, n)))"
    pivot_exprs = {}
    for field in fields:
        pivot_exprs[f"{field}_fill"] = (
            f"fields['{field}'].{'number' if field in MEASURES else 'text'}"
        )
        pivot_exprs[f"{field}_gaps"] = f"coalesce(fields['{field}'].n, 0)"
    return select_exprs(
        aggregate(stats_df, ["station"], fields=f"map_from_entries({entries_expr})"),
        "station",
        **pivot_exprs,
    )


def _compute_global_fallbacks(
    observed_counts_df: DataFrame, station_fills_df: DataFrame, fields: Sequence[str]
) -> dict[str, Row]:
    """Compute each field's global median or mode after station-level imputation, using only value counts."""
    fill_exprs = {
        field: (f"{field}_fill", "NULL", f"{field}_gaps")
        for field in fields
        if field in MEASURES
    }
    fill_exprs |= {
        field: ("NULL", f"{field}_fill", f"{field}_gaps")
        for field in fields
        if field in CATEGORICAL_FIELDS
    }
    fill_counts_df = station_fills_df.selectExpr(
        stack_expr(fill_exprs, ("field", "number", "text", "n"))
    ).filter("n > 0")
    all_counts_df = with_columns(observed_counts_df, n_missing="0L").unionByName(
        with_columns(fill_counts_df, n_missing="n")
    )
    merged_df, n_merged = materialize_with_metrics(
        aggregate(
            all_counts_df,
            ["field", "number", "text"],
            n="sum(n)",
            n_missing="sum(n_missing)",
        )
    )
    totals_df = aggregate(
        merged_df,
        ["field"],
        n_rows="sum(n)",
        n_missing="sum(n_missing)",
        n_unfilled=f"sum(IF({HAS_VALUE}, 0, n))",
    )
    return _collect_field_stats(
        compute_medians_and_modes(merged_df, ["field"], n_merged).join(
            totals_df, "field", "right"
        )
    )


def _collect_field_stats(stats_df: DataFrame) -> dict[str, Row]:
    return {
        row.field: row
        for row in collect_at_most(stats_df, len(IMPUTED_FIELDS), "fields")
    }
