"""Test that the distributed learners match their single-machine definitions."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from pluvion.functions.arrays import logistic
from pluvion.learning.examples import (
    N_BINS,
    TEMPERATURE,
    Examples,
    Subset,
    read_batches,
)
from pluvion.models.store import TrainedModel
from pluvion.operators.bounded import create_small_df
from tests.support import to_pandas

_FEATURES = ("smooth", "coarse", "flag", "constant", "station_rainrate")
_SUBSET = Subset(train=(0, 1), validate=(2,))


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(5)
    continuous = rng.normal(1000, 5, 900)
    discrete = rng.integers(0, 6, 900)
    flag = rng.integers(0, 2, 900)
    label = rng.logistic(size=900) < (continuous - 1003) / 4 + np.where(
        flag, discrete - 2, 0
    )
    max_temp = 20 + discrete * flag + (continuous - 1000) / 2 + rng.normal(size=900)
    fold = rng.integers(0, 3, 900)
    station = np.where(
        (fold == 2) & (discrete == 0),
        "unseen",
        rng.choice(["hot", "hot", "other", ""], 900),
    )
    columns = (
        np.arange(900),
        station,
        fold,
        label.astype(int),
        max_temp,
        continuous,
        discrete,
        flag,
        np.full(900, 0.1),
    )
    schema = """obs_id bigint, station string, part int, label int, max_temp double,
                smooth double, coarse int, flag int, constant double"""
    df = create_small_df(
        spark, zip(*(column.tolist() for column in columns), strict=True), schema
    )
    with Examples(df, [Subset(train=(2,)), _SUBSET], _FEATURES) as dataset:
        yield dataset


def test_bin_edges_separate_distinct_station_rain_rates(examples):
    rates = np.unique(_get_training_rows(examples)["station_rainrate"])
    edges = _get_bin_edges(examples)[-1]
    assert len(edges) == N_BINS - 1
    assert len(set(np.searchsorted(edges, rates, "right"))) == len(rates) == 3


def test_overlapping_history_vectors_are_compressed_losslessly(spark):
    vector_expr = "transform(sequence(20 * obs_id, 20 * obs_id + 139), k -> CAST(sin(k) AS FLOAT))"
    df = spark.range(2000).selectExpr(
        "id AS obs_id", "'' AS station", "0 AS part", "0 AS label", "1D * id max_temp"
    )
    with Examples(
        df, [Subset(train=(0,))], [f"x{i}" for i in range(140)], vector=vector_expr
    ) as dataset:
        stored_batches = dataset.batches.toArrow()
    assert stored_batches.nbytes < 2000 * 140 * 4 / 4
    batches = list(read_batches(stored_batches.to_batches()))
    ids = np.concatenate([batch.max_temp for batch in batches])
    x = np.hstack([batch.x for batch in batches])
    assert sorted(ids) == list(range(2000))
    np.testing.assert_allclose(x, np.sin(20 * ids + np.arange(140)[:, None]), atol=1e-7)


def _get_bin_edges(examples):
    return examples.edges[examples.layout.columns(_SUBSET)]


def _get_training_rows(examples):
    rows = to_pandas(examples.rows.where("part < 2")).sort_values("obs_id")
    return rows.assign(
        station_rainrate=rows.groupby("station")["label"].transform("mean")
    )


def _collect_predictions(model, examples, condition):
    return (
        to_pandas(model.predict(examples.rows.where(condition), "value"))
        .sort_values("obs_id")["value"]
        .to_numpy()
    )
