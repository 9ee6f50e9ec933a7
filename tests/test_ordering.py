"""Test that range-sliced windows and salted joins return exact results while mitigating key skew."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from pluvion.operators import history
from pluvion.operators.bounded import collect_at_most, create_small_df
from pluvion.operators.correlation import pairwise_correlations
from pluvion.operators.distribution import (
    equal_frequency_bin_edges,
    modes,
    quantiles,
    value_counts,
)
from pluvion.operators.lookup import Lookup, salted_join
from pluvion.operators.metrics import compute_classification_metrics, count_outcomes
from pluvion.operators.ordering import (
    IS_COPY_COLUMN,
    SLICE_COLUMN,
    RangeSlices,
    limit_per_group,
    add_running_totals,
    get_slice_count,
)
from tests.support import to_pandas, pairwise_auc, get_physical_plan

_SCHEMA = "obs_id bigint, station string, value double, amount bigint"


@pytest.fixture(scope="module")
def records():
    rng = random.Random(1)
    stations = ["hot"] * 6 + ["", "é", "a'b", "\U0001f327"]
    return [
        (obs_id, rng.choice(stations), rng.gauss(0, 1), rng.randint(0, 3))
        for obs_id in range(3000)
    ]


@pytest.mark.parametrize("group", [["station"], []])
def test_running_totals_match_pandas_cumsum(strained, records, group):
    result = to_pandas(
        add_running_totals(
            create_small_df(strained, records, _SCHEMA), group, ["value"], seen="amount"
        )
    )
    sorted_result = result.assign(everything=0).sort_values("value")
    amounts = sorted_result.groupby(group or "everything")["amount"]
    assert len(result) == len(records)
    assert sorted_result["seen"].equals(amounts.cumsum())
    assert sorted_result["seen_total"].equals(amounts.transform("sum"))


def test_clustered_probabilities_are_ranked_in_balanced_slices(strained, monkeypatch):
    sliced_dfs = []
    original_assign = RangeSlices.assign
    monkeypatch.setattr(
        RangeSlices,
        "assign",
        lambda slices, df: sliced_dfs.append(original_assign(slices, df))
        or sliced_dfs[-1],
    )
    columns = (
        "0.5 + id % 5000 * 1e-12 AS prob_rain",
        "int(id * id % 7 < id / 900) AS label",
    )
    df = strained.range(6_000).selectExpr(*columns)
    metrics = compute_classification_metrics(count_outcomes(df, []), []).first()
    predictions = to_pandas(df)
    assert metrics.roc_auc == pytest.approx(
        pairwise_auc(predictions["prob_rain"], predictions["label"])
    )
    assert (
        to_pandas(sliced_dfs[0])[SLICE_COLUMN].value_counts(normalize=True).max() < 0.05
    )


def test_slice_count_scales_with_row_count(spark):
    assert (
        get_slice_count(spark, 1_000)
        < get_slice_count(spark, 10**10)
        < get_slice_count(spark, 10**11)
    )


def test_skewed_station_date_is_distributed_across_slices(strained):
    observations_df = strained.range(200_000).selectExpr(
        "id AS obs_id",
        "IF(id % 3 = 0, string(id % 50), 'hot') AS station",
        "DATE '2017-01-01' AS obs_date",
    )
    sizes = to_pandas(
        history.build_station_slices(observations_df)
        .assign_with_edges(observations_df)
        .groupBy(SLICE_COLUMN, IS_COPY_COLUMN)
        .count()
    )
    assert sizes[~sizes[IS_COPY_COLUMN]]["count"].sum() == 200_000
    assert sizes.groupby(SLICE_COLUMN)["count"].sum().max() < 200_000 / 20
    assert sizes[sizes[IS_COPY_COLUMN]]["count"].sum() < 200_000 / 10


def test_quantiles_are_exact_when_every_value_is_distinct(strained, records):
    counts_df = value_counts(
        create_small_df(strained, records, _SCHEMA), ["value"], by=["station"]
    )
    result = to_pandas(
        quantiles(counts_df, ["station"], low=0.1, middle=0.5, top=1.0)
    ).set_index("station")
    for station, row in result.iterrows():
        values = [value for _, name, value, _ in records if name == station]
        np.testing.assert_allclose(
            row, np.quantile(values, [0.1, 0.5, 1.0]), rtol=1e-12
        )


def test_mode_breaks_ties_lexicographically(spark):
    df = create_small_df(
        spark,
        [(text,) for text in ("b", "b", "B", "B", "", None, None, None)],
        "wind string",
    )
    assert modes(value_counts(df, [], ["wind"]), ["field"]).first().text == "B"


def test_equal_frequency_bins_handle_repeated_values(spark):
    df = spark.range(1000).selectExpr(
        "id AS even", "greatest(id, 699) AS mostly_one", "7 AS constant"
    )
    bin_edges = equal_frequency_bin_edges(df, df.columns, 4)
    assert bin_edges == {
        "even": [249, 499, 749],
        "mostly_one": [699, 749],
        "constant": [],
    }


def test_correlations_merge_across_partitions_and_are_undefined_for_zero_variance(
    spark,
):
    df = spark.range(0, 400, 1, 7).selectExpr(
        "1e6 + id + id % 7 AS far",
        "IF(id % 2 = 0, sin(id) + id / 90, NULL) AS gappy",
        "IF(id % 2 = 0, 0.1D, id) AS still_beside_gappy",
        "CAST(NULL AS DOUBLE) AS unknown",
    )
    expected = to_pandas(df).corr()
    result = to_pandas(pairwise_correlations(df, df.columns))
    assert len(result) == 6 and result["correlation"].count() == 2
    pairs = zip(result["feature_a"], result["feature_b"], strict=True)
    np.testing.assert_allclose(
        result["correlation"], [expected[a][b] for a, b in pairs], rtol=1e-10
    )


def test_limit_per_group_applies_partial_limit_before_shuffle(spark, records):
    plan = get_physical_plan(
        limit_per_group(
            create_small_df(spark, records, _SCHEMA), ["station"], ["obs_id"], 7
        )
    )
    assert plan.index("Exchange") < plan.index("7, Partial")


def test_lookup_is_broadcast_only_within_size_threshold(spark, strained):
    assert Lookup(spark.range(10), ["id"]).fits_broadcast
    assert not Lookup(strained.range(10), ["id"]).fits_broadcast


def test_salted_join_preserves_rows_and_salts_join_key(strained, records):
    df = create_small_df(strained, [*records, (-1, None, 0.0, 0)], _SCHEMA)
    lookup_df = create_small_df(
        strained, [("hot", 1), ("é", 2), ("unused", 3)], "station string, code int"
    )
    joined_df = salted_join(df, lookup_df, ["station"], "left")
    assert "hashpartitioning(station" in get_physical_plan(
        joined_df
    ) and "_salt" in get_physical_plan(joined_df)
    result = to_pandas(joined_df)
    assert sorted(result["obs_id"]) == list(range(-1, len(records)))
    pd.testing.assert_series_equal(
        result["code"], result["station"].map({"hot": 1, "é": 2}), check_names=False
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(5), 5, "things")) == 5
    with pytest.raises(ValueError, match="at most 4 things"):
        collect_at_most(spark.range(5), 4, "things")
