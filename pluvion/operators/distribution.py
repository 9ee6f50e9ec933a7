"""Exact quantiles and modes computed from value counts.

Counts are keyed by value and partially aggregated before the shuffle, so high-volume stations and frequent
values do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from pluvion.functions.sql import (
    aggregate,
    with_columns,
    double,
    select_exprs,
    quoted_list,
)
from pluvion.operators.ordering import add_running_totals

HAS_VALUE = "(number IS NOT NULL OR text IS NOT NULL)"

_VALUE_TYPES = {"number": "double", "text": "string"}


def aggregate_by_field(
    df: DataFrame,
    fields: Sequence[str],
    by: Sequence[str] = (),
    value_col: str = "number",
    /,
    **agg_exprs: str,
) -> DataFrame:
    """Unpivot ``fields`` and aggregate by ``field`` and the ``by`` columns in a single pass.

    The expressions reference each value through ``value_col``, either ``number`` or ``text``. Grouping by
    column index and mapping it to a name afterwards keeps the grouping keys small.
    """
    array_expr = f"CAST(array({', '.join(fields)}) AS array<{_VALUE_TYPES[value_col]}>)"
    long_df = df.selectExpr(
        *(key for key in by if key != value_col),
        f"posexplode({array_expr}) AS (field, {value_col})",
    )
    return with_columns(
        aggregate(long_df, ["field", *by], **agg_exprs),
        field=f"array({quoted_list(fields)})[field]",
    )


def value_counts(
    df: DataFrame,
    numeric_cols: Sequence[str],
    string_cols: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Count occurrences of each ``number`` or ``text`` value per ``field`` as ``n``, including nulls."""
    count_dfs = []
    for fields, value_col, null_col in (
        (numeric_cols, "number", "text"),
        (string_cols, "text", "number"),
    ):
        if fields:
            counts_df = aggregate_by_field(
                df, fields, [*by, value_col], value_col, n="count(*)"
            )
            count_dfs.append(
                with_columns(
                    counts_df, **{null_col: f"CAST(NULL AS {_VALUE_TYPES[null_col]})"}
                )
            )
    return reduce(DataFrame.unionByName, count_dfs)


def quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    n_rows: int | None = None,
    **probabilities: float,
) -> DataFrame:
    """Compute linearly interpolated quantiles of ``number`` per group, one column per named probability."""
    cumulative_df = add_running_totals(
        counts.filter("number IS NOT NULL"), keys, ["number"], n_rows, seen="n"
    )
    agg_exprs, quantile_exprs, predicates = {}, {}, []
    for name, probability in probabilities.items():
        position = f"({double(probability)} * (seen_total - 1))"
        predicates.append(
            f"(seen > floor({position}) AND seen - n <= ceil({position}))"
        )
        agg_exprs[f"{name}_low"] = f"min(IF({predicates[-1]}, number, NULL))"
        agg_exprs[f"{name}_high"] = f"max(IF({predicates[-1]}, number, NULL))"
        agg_exprs[f"{name}_way"] = f"max({position} - floor({position}))"
        interpolated = f"{name}_low * (1 - {name}_way) + {name}_high * {name}_way"
        quantile_exprs[name] = (
            f"IF({name}_low = {name}_high, {name}_low, {interpolated})"
        )
    return select_exprs(
        aggregate(cumulative_df.filter(" OR ".join(predicates)), keys, **agg_exprs),
        *keys,
        **quantile_exprs,
    )


def modes(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent ``text`` per group, breaking ties by the smallest value."""
    return aggregate(
        counts.filter("text IS NOT NULL"), keys, text="min_by(text, struct(-n, text))"
    )


def compute_medians_and_modes(
    counts: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Compute the median of each numeric group and the mode of each string group."""
    return quantiles(counts, keys, n_rows, number=0.5).unionByName(
        modes(counts, keys), allowMissingColumns=True
    )


def equal_frequency_bin_edges(
    df: DataFrame, features: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Compute equal-frequency bin edges for each feature. See ``bin_edges_from_counts``."""
    return bin_edges_from_counts(
        value_counts(df, features).filter("number IS NOT NULL"), features, n_bins
    )


def bin_edges_from_counts(
    counts: DataFrame, fields: Sequence[str | int], n_bins: int
) -> dict[str | int, list[float]]:
    """Return the inclusive upper edge of every bin but the last per ``field``, from ``number`` and its count ``n``.

    Bins have roughly equal row counts. A frequent value may span several bins.
    """
    cumulative_df = add_running_totals(counts, ["field"], ["number"], seen="n")
    is_edge = f"seen < seen_total AND seen * {n_bins} DIV seen_total > (seen - n) * {n_bins} DIV seen_total"
    # Safe to collect: each feature has at most n_bins - 1 edges.
    edges = dict(
        aggregate(
            cumulative_df.filter(is_edge),
            ["field"],
            limits="sort_array(collect_list(number))",
        ).collect()
    )
    return {field: edges.get(field, []) for field in fields}
