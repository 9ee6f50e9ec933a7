"""Random splits have exact sizes and are independent of partitioning and row order."""

from __future__ import annotations

import numpy as np
from pluvion.operators import splits as operators
from pluvion.plans import splits
from tests.support import assert_tables_equal, to_pandas, run_sql

_YEAR_GROUPS_SQL = "SELECT obs_id, year(obs_date) AS year_no FROM weather_obs WHERE rain_tomorrow NOT NULL"


def test_stratified_split_holds_out_twenty_percent_of_each_class(spark, medium_dir):
    reports_pdf = run_sql(medium_dir, _YEAR_GROUPS_SQL).to_pandas()
    split_pdf = to_pandas(splits.stratified_split(spark, medium_dir)).merge(
        reports_pdf, validate="1:1"
    )
    assert len(split_pdf) == len(reports_pdf)
    for _, group in split_pdf.groupby("label"):
        assert set(group["n_class"]) == {len(group)}
        assert (
            set(group["n_test"])
            == {(group["split_name"] == "test").sum()}
            == {round(0.2 * len(group))}
        )
    assert (
        0.17
        < (split_pdf[split_pdf["year_no"] == 2016]["split_name"] == "test").mean()
        < 0.23
    )


def test_stratified_folds_are_balanced_and_shuffled(spark, medium_dir):
    folds_pdf = to_pandas(splits.stratified_folds(spark, medium_dir)).sort_values(
        "obs_id"
    )
    fold_sizes = folds_pdf.groupby(["label", "fold_no"]).size().unstack()
    assert list(fold_sizes.columns) == [0, 1, 2, 3, 4]
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
    assert 0.17 < (folds_pdf["fold_no"].diff() == 0).mean() < 0.23


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(-3, 500).selectExpr("id AS obs_id", "CAST(id < 0 AS INT) AS label")
    split_df = operators.stratified_split(df)
    assert_tables_equal(split_df, operators.stratified_split(df.repartition(5)))
    assert not split_df.exceptAll(operators.stratified_split(df, seed=1)).isEmpty()
    assert split_df.where("label = 1 AND split_name = 'test'").count() == 1


def test_expanding_folds_are_empty_with_too_few_rows(spark):
    df = spark.range(3).selectExpr("id AS obs_id", "DATE '2017-01-01' AS obs_date")
    assert operators.build_expanding_folds(df).isEmpty()
