"""Data profiling for report tables: missing values, distributions, rain rates and rule violations."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pluvion.columns import WIND_DIRECTION_FIELDS, MEASURES, REPORT_KEYS, TEXT_FIELDS
from pluvion.functions.sql import (
    aggregate,
    with_columns,
    double,
    window_clause,
    select_exprs,
    quoted,
    quoted_list,
    stack_expr,
)
from pluvion.functions.weather import COMPASS_POINTS, INDICATOR_EXPRS, RAIN_LABEL_VALUES
from pluvion.operators.bounded import reindex_by_names, create_small_df
from pluvion.operators.distribution import (
    HAS_VALUE,
    aggregate_by_field,
    quantiles,
    value_counts,
)
from pluvion.session import materialize, materialize_with_metrics
from pluvion.sources.tables import Catalog

RAIN_COUNTS = {
    "n_rows": "count(*)",
    "n_labelled": "count(rain_tomorrow)",
    "n_wet": "count_if(rain_tomorrow = 'Yes')",
}
RAIN_RATE = "try_divide(100 * n_wet, n_labelled)"

# Sequence models weight wet days by this factor times the dry-to-wet ratio.
SEQUENCE_WEIGHT_FACTOR = 0.75

# A feature belongs to the first family whose regex matches its name.
FEATURE_FAMILIES = {
    "history": "lag|roll",
    "calendar": "sin|cos|month|(^|_)day|week|quarter|season",
    "temperature": "temp|wind_chill|heat_index|dew_point",
    "moisture": "humid|^rain",
    "pressure": "pressure",
    "wind": "wind|storm",
    "sky": "cloud|sun",
    "interaction": "interact|product|score|station",
}

_QUANTILE_SKETCH_SIZE = 2048
_SPLITS_PER_MERGE = 512
_SKETCH_LOG_BUCKETS = 14
_DENSITY_BINS_PER_BANDWIDTH = 64
_DENSITY_KERNEL_RADIUS = 10


def column_profile(df: DataFrame) -> DataFrame:
    """Compute exact non-null, null and distinct counts for every date, string and numeric column."""
    dtypes = dict(df.dtypes)
    string_cols = [name for name, type_name in dtypes.items() if type_name == "string"]
    encoded_df = with_columns(
        df,
        **{
            name: f"unix_date({name})"
            for name, type_name in dtypes.items()
            if type_name == "date"
        },
    )
    counts_df = aggregate(
        value_counts(
            encoded_df,
            [name for name in dtypes if name not in string_cols],
            string_cols,
        ),
        ["field"],
        n_filled=f"sum(IF({HAS_VALUE}, n, 0))",
        n_missing=f"sum(IF({HAS_VALUE}, 0, n))",
        n_distinct=f"count_if({HAS_VALUE})",
    )
    dtypes_df = create_small_df(
        df.sparkSession, dtypes.items(), "field string, type_name string"
    )
    missing_pct = "try_divide(100 * n_missing, n_filled + n_missing)"
    return select_exprs(
        dtypes_df.join(counts_df, "field", "left").fillna(0),
        column_name="field",
        type_name="type_name",
        n_filled="n_filled",
        n_missing="n_missing",
        missing_pct=missing_pct,
        n_distinct="n_distinct",
        band=bucket_label_expr(
            missing_pct, {"high": 30, "medium": 10, "low": 0}, "none"
        ),
        rank_no=f"row_number() {window_clause([], ['n_missing DESC', 'field'])}",
    )


def compute_approx_profile(df: DataFrame) -> DataFrame:
    """Profile columns with fixed-size sketches. Error is about 1% for distinct counts and 0.15% for quartile ranks."""
    numeric_cols = [name for name, type_name in df.dtypes if type_name == "double"]
    sketch_exprs, stat_exprs = {}, {}
    for name in df.columns:
        # Hashing lets the sketch accept any type, including empty strings; adding 0 normalizes -0.0 to 0.0.
        hash_expr = f"IF({name} IS NULL, NULL, xxhash64({name}{' + 0D' if name in numeric_cols else ''}))"
        sketch_exprs[f"{name}_values"] = (
            f"hll_sketch_agg({hash_expr}, {_SKETCH_LOG_BUCKETS})"
        )
        quartiles = (
            _sketch_quantile_expr(name, "array(0.25D, 0.5D, 0.75D)")
            if name in numeric_cols
            else "NULL"
        )
        stat_exprs[
            name
        ] = f"""struct(nvl(sum({name}_n), 0) AS n_filled, nvl(sum(n_rows - {name}_n), 0) AS n_missing,
                                   hll_sketch_estimate(hll_union_agg({name}_values)) AS approx_distinct,
                                   CAST({quartiles} AS array<double>) AS q)"""
    sketches_df = _build_partial_sketches(
        df, [], df.columns, numeric_cols, **sketch_exprs
    )
    unpivoted_df = aggregate(sketches_df, **stat_exprs).unpivot(
        [], df.columns, "column_name", "figures"
    )
    return select_exprs(
        unpivoted_df.select("column_name", "figures.*"),
        "column_name",
        "n_filled",
        "n_missing",
        "approx_distinct",
        q25="q[0]",
        q50="q[1]",
        q75="q[2]",
    )


def compute_approx_medians(
    df: DataFrame, by: str, features: Sequence[str]
) -> DataFrame:
    """Compute exact counts and an approximate median (rank error about 0.15%) per group and feature."""
    stat_exprs = {
        name: f"""struct(sum({name}_n) AS n_values, sum(n_rows - {name}_n) AS n_missing,
                         {_sketch_quantile_expr(name, "0.5D")} AS approx_median)"""
        for name in features
    }
    sketches_df = _build_partial_sketches(df, [by], features, features)
    unpivoted_df = aggregate(sketches_df, [by], **stat_exprs).unpivot(
        [by], list(features), "feature", "figures"
    )
    return unpivoted_df.select(by, "feature", "figures.*")


def describe(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each feature."""
    counts_df, n_counts = materialize_with_metrics(
        value_counts(df, features).filter("number IS NOT NULL")
    )
    means_df = aggregate(counts_df, ["field"], mean_value="sum(n * number) / sum(n)")
    moments_df = aggregate(
        counts_df.join(broadcast(means_df), "field"),
        ["field", "mean_value"],
        n_values="sum(n)",
        std_value="sqrt(try_divide(sum(n * pow(number - mean_value, 2)), sum(n) - 1))",
        min_value="min(number)",
        max_value="max(number)",
    )
    stats_df = moments_df.join(
        quantiles(counts_df, ["field"], n_counts, q25=0.25, q50=0.5, q75=0.75), "field"
    )
    reindexed_df = reindex_by_names(
        stats_df.withColumnRenamed("field", "feature"), "feature", features
    )
    return reindexed_df.fillna(0, ["n_values"]).select(
        "feature",
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        "q25",
        "q50",
        "q75",
        "max_value",
    )


def compute_histograms(
    df: DataFrame, features: Sequence[str], by: str, n_bins: int = 40
) -> DataFrame:
    """Compute an equal-width density histogram per feature and ``by`` group, each over its own value range."""
    group_cols = ["field", by]
    counts_df = materialize(
        value_counts(df, features, by=[by]).filter(
            f"number IS NOT NULL AND {by} IS NOT NULL"
        )
    )
    padding = "IF(min(number) = max(number), 0.5D, 0D)"
    ranges_df = aggregate(
        counts_df,
        group_cols,
        lo=f"min(number) - {padding}",
        hi=f"max(number) + {padding}",
        n_group="sum(n)",
    )
    bin_expr = (
        f"CAST(least({n_bins - 1}, floor((number - lo) * {n_bins} / (hi - lo))) AS INT)"
    )
    bin_counts_df = aggregate(
        with_columns(counts_df.join(ranges_df, group_cols), bin_no=bin_expr),
        [*group_cols, "bin_no"],
        n_values="sum(n)",
    )
    bins_df = with_columns(
        ranges_df,
        bin_no=f"explode(sequence(0, {n_bins - 1}))",
        width=f"(hi - lo) / {n_bins}",
    )
    return select_exprs(
        bins_df.join(bin_counts_df, [*group_cols, "bin_no"], "left").fillna(
            0, ["n_values"]
        ),
        "field AS feature",
        by,
        "bin_no",
        bin_lo="lo + bin_no * width",
        bin_hi="lo + bin_no * width + width",
        n_values="n_values",
        density="n_values / (n_group * width)",
    )


def estimate_kernel_density(
    df: DataFrame, feature: str, n_points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate over a feature's range, using Scott's rule for the bandwidth.

    Values are pre-aggregated into bins much narrower than the bandwidth, and the kernel is truncated
    at ten bandwidths. The combined approximation error stays well below 1% of the peak density.
    """
    values_df = df.filter(f"{feature} IS NOT NULL").selectExpr(f"{feature} AS value")
    n, lo, hi, stddev = values_df.selectExpr(
        "count(*)", "min(value)", "max(value)", "stddev(value)"
    ).first()
    if lo == hi:
        schema = f"point_no int, {feature} double, bandwidth double, n_values bigint, density double"
        return create_small_df(df.sparkSession, [], schema)
    bandwidth = stddev * n**-0.2
    spacing = (hi - lo) / (n_points - 1)
    point_expr = f"({double(lo)} + point_no * {double(hi - lo)} / {n_points - 1})"
    binned_df = with_columns(
        values_df,
        bin_no=f"floor((value - {double(lo)}) / {double(bandwidth / _DENSITY_BINS_PER_BANDWIDTH)})",
    )
    bins_df = aggregate(binned_df, ["bin_no"], n="count(*)", center="avg(value)")
    grid_index = f"CAST((center - {double(lo)}) / {double(spacing)} AS INT)"
    radius = math.ceil(_DENSITY_KERNEL_RADIUS * bandwidth / spacing) + 1
    points_in_radius = f"sequence(greatest({grid_index} - {radius}, 0), least({grid_index} + {radius}, {n_points - 1}))"
    kernel_sums_df = aggregate(
        with_columns(bins_df, point_no=f"explode({points_in_radius})"),
        ["point_no"],
        mass=f"sum(n * exp(-pow(({point_expr} - center) / {double(bandwidth)}, 2) / 2))",
    )
    grid_df = create_small_df(
        df.sparkSession, [(i,) for i in range(n_points)], "point_no int"
    )
    return select_exprs(
        grid_df.join(kernel_sums_df, "point_no", "left"),
        "point_no",
        f"{point_expr} AS {feature}",
        bandwidth=double(bandwidth),
        n_values=f"{n}L",
        density=f"coalesce(mass, 0D) / {double(n * bandwidth * math.sqrt(2 * math.pi))}",
    )


def compute_rain_rates(reports: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute row counts and the percentage of labelled reports followed by rain, per group."""
    return with_columns(aggregate(reports, by, **RAIN_COUNTS), rate_pct=RAIN_RATE)


def compute_class_weights(df: DataFrame) -> DataFrame:
    """Compute each label's row count and percentage, and the weights that correct for class imbalance."""
    total = "sum(n_rows) OVER ()"
    return with_columns(
        aggregate(df, ["label"], n_rows="count(*)"),
        share_pct=f"100 * n_rows / {total}",
        balanced_weight=f"{total} / (2 * n_rows)",
        sequence_weight=f"IF(label = 1, {double(SEQUENCE_WEIGHT_FACTOR)} * ({total} - n_rows) / n_rows, 1D)",
    )


def find_violations(reports: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per value that is outside its catalog range or not among the allowed strings."""
    checks = {}
    for measure in MEASURES:
        lo = double(catalog[measure].lo)
        hi = double(catalog[measure].hi)
        violation_expr = f"CASE WHEN {measure} < {lo} THEN 'below_range' WHEN {measure} > {hi} THEN 'above_range' END"
        checks[measure] = (violation_expr, measure, "CAST(NULL AS STRING)")
    for field in TEXT_FIELDS:
        allowed_values = quoted_list(
            COMPASS_POINTS if field in WIND_DIRECTION_FIELDS else RAIN_LABEL_VALUES
        )
        checks[field] = (
            f"IF({field} NOT IN ({allowed_values}), 'unknown_text', NULL)",
            "CAST(NULL AS DOUBLE)",
            field,
        )
    # Most reports are valid, so filter them out before unpivoting.
    invalid_df = reports.filter(
        f"coalesce({', '.join(check[0] for check in checks.values())}) IS NOT NULL"
    )
    unpivoted_df = invalid_df.selectExpr(
        *REPORT_KEYS,
        stack_expr(checks, ("field_name", "problem", "number_value", "text_value")),
    )
    return unpivoted_df.filter("problem IS NOT NULL")


def feature_inventory(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """List each non-empty feature's type, family and sample standard deviation (fixed at 0.5 for one-hot columns)."""
    dtypes = dict(df.dtypes)
    stddev_df = aggregate_by_field(
        df, features, std_value="stddev(number)", n_values="count(number)"
    ).filter("n_values > 0")
    dtypes_df = create_small_df(
        df.sparkSession,
        [(name, dtypes[name]) for name in features],
        "field string, kind string",
    )
    family_cases = " ".join(
        f"WHEN field RLIKE {quoted(pattern)} THEN '{family}'"
        for family, pattern in FEATURE_FAMILIES.items()
    )
    inventory_df = select_exprs(
        stddev_df.join(dtypes_df, "field"),
        feature="field",
        type_name="kind",
        std_value=f"IF(field IN ({quoted_list(INDICATOR_EXPRS)}), 0.5D, std_value)",
        family=f"CASE {family_cases} ELSE 'other' END",
    )
    return with_columns(
        inventory_df, family_size=f"CAST(count(*) {window_clause(['family'])} AS INT)"
    )


def bucket_label_expr(
    value_expr: str, thresholds: Mapping[str, float], default_label: str
) -> str:
    """Build a CASE expression that returns the label of the first threshold the value exceeds."""
    cases = " ".join(
        f"WHEN {value_expr} > {threshold} THEN '{label}'"
        for label, threshold in thresholds.items()
    )
    return f"CASE {cases} ELSE '{default_label}' END"


def _build_partial_sketches(
    df: DataFrame,
    by: Sequence[str],
    count_cols: Sequence[str],
    quantile_cols: Sequence[str],
    **extra_aggs: str,
) -> DataFrame:
    """Pre-aggregate counts and quantile sketches per batch of input partitions, so no single task merges them all."""
    return aggregate(
        with_columns(df, run_no=f"spark_partition_id() DIV {_SPLITS_PER_MERGE}"),
        [*by, "run_no"],
        n_rows="count(*)",
        **{f"{name}_n": f"count({name})" for name in count_cols},
        **{
            f"{name}_ranks": f"kll_sketch_agg_double({name}, {_QUANTILE_SKETCH_SIZE})"
            for name in quantile_cols
        },
        **extra_aggs,
    )


def _sketch_quantile_expr(column: str, probabilities: str) -> str:
    sketch = f"kll_merge_agg_double({column}_ranks, {_QUANTILE_SKETCH_SIZE})"
    return f"IF(sum({column}_n) > 0, kll_sketch_get_quantile_double({sketch}, {probabilities}), NULL)"
