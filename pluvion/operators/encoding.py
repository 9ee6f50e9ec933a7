"""Station encoding and feature standardization."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pluvion.columns import STATION_RATE
from pluvion.functions.sql import (
    aggregate,
    with_columns,
    double,
    window_clause,
    select_exprs,
)
from pluvion.functions.weather import IS_LABELLED, LABEL
from pluvion.operators.bounded import create_small_df
from pluvion.operators.distribution import aggregate_by_field
from pluvion.operators.lookup import Lookup
from pluvion.operators.ordering import add_row_numbers
from pluvion.session import materialize


def labelled(reports: DataFrame) -> DataFrame:
    """Filter to reports with a known next-day outcome and add ``label`` (1 for rain, otherwise 0)."""
    return with_columns(reports.filter(IS_LABELLED), label=LABEL)


class StationRates:
    """Target encoder that represents each station by its next-day rain rate."""

    def __init__(self, counts_df: DataFrame):
        """``counts_df`` must contain ``station``, ``n_labelled`` (positive) and ``n_wet``."""
        self._lookup = Lookup(counts_df, ["station"], summed=["n_labelled", "n_wet"])
        self.counts = self._lookup.table

    @classmethod
    def fit(cls, df: DataFrame) -> StationRates:
        """Fit the rates on a DataFrame with ``station`` and ``label`` columns."""
        return cls(
            aggregate(df, ["station"], n_labelled="count(*)", n_wet="sum(label)")
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the station rate column, which is null for unseen stations."""
        joined_df = self._lookup.attach(df, expected_rows="n_labelled")
        return with_columns(joined_df, **{STATION_RATE: "n_wet / n_labelled"}).drop(
            "n_wet", "n_labelled"
        )

    def attach_or_overall(self, df: DataFrame) -> DataFrame:
        """Add the station rate column, falling back to the global rate for unseen stations."""
        global_rate_expr = "try_divide({n_wet}L, {n_labelled}L)".format(
            **self._lookup.totals
        )
        return with_columns(
            self.attach(df),
            **{STATION_RATE: f"coalesce({STATION_RATE}, {global_rate_expr})"},
        )


def with_out_of_fold_rates(df: DataFrame) -> DataFrame:
    """Add the station's out-of-fold rain rate and row count, excluding each row's own ``fold_no``.

    A station that appears in only one fold falls back to the global out-of-fold rate.
    """
    station_folds_df = materialize(
        aggregate(df, ["station", "fold_no"], n="count(*)", wet="sum(label)")
    )
    fold_totals_df = aggregate(
        station_folds_df, ["fold_no"], n="sum(n)", wet="sum(wet)"
    )
    global_rates_df = select_exprs(
        fold_totals_df,
        "fold_no",
        overall="try_divide(sum(wet) OVER () - wet, sum(n) OVER () - n)",
    )
    station_window = window_clause(["station"])
    out_of_fold_df = with_columns(
        station_folds_df,
        n_other=f"sum(n) {station_window} - n",
        wet_other=f"sum(wet) {station_window} - wet",
    )
    rate_exprs = {STATION_RATE: "coalesce(try_divide(wet_other, n_other), overall)"}
    rates_df = select_exprs(
        out_of_fold_df.join(global_rates_df, "fold_no"),
        "station",
        "fold_no",
        "n_other",
        **rate_exprs,
    )
    return Lookup(rates_df, ["station", "fold_no"]).attach(df)


def with_station_codes(stations_df: DataFrame) -> DataFrame:
    """Add a zero-based ``station_code``, ordered by station name. Expects one row per station."""
    return with_columns(
        add_row_numbers(stations_df, [], ["station"]), station_code="place - 1"
    ).drop("place", "place_total")


@dataclass(frozen=True)
class FeatureScaler:
    """Standardizes features by mean and population standard deviation; constant features use a scale of 1."""

    moments: Mapping[str, tuple[float, float] | tuple[None, None]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> FeatureScaler:
        """Compute each feature's mean and standard deviation in a single pass."""
        scale_expr = "IF(min(number) = max(number), 1D, stddev_pop(number))"
        stats = aggregate_by_field(
            df, features, center="avg(number)", spread=scale_expr
        ).collect()
        moments = {row.field: (row.center, row.spread) for row in stats}
        return cls({name: moments.get(name, (None, None)) for name in features})

    def apply(self, df: DataFrame) -> DataFrame:
        """Standardize the features. Features that had no values during fitting become null."""
        exprs = {
            name: (
                "CAST(NULL AS DOUBLE)"
                if mean is None
                else f"({name} - {double(mean)}) / {double(scale)}"
            )
            for name, (mean, scale) in self.moments.items()
        }
        return with_columns(df, **exprs)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics as a DataFrame with one row per feature."""
        records = [(name, *moments) for name, moments in self.moments.items()]
        return create_small_df(
            spark, records, "feature string, center double, spread double"
        )
