"""Training and tuning jobs produce predictive models, record run metadata and save the expected artifacts.

Single-model jobs use their default settings. Training sessions and hyperparameter searches use fewer trees
to keep the tests fast.
"""

from __future__ import annotations

import inspect
import re
from datetime import date

import numpy as np
import pytest
from pluvion.models.store import TrainedModel
from pluvion.plans import features, scoring
from pluvion.plans.shared_sql import SCORABLE
from tests.support import (
    pairwise_auc,
    get_physical_plan,
    run_sql,
)

_STATION_DAY_KEYS = ["station", "forecast_date"]
_SMALL_PARAM_GRIDS = {
    "random_forest": {"n_trees": (4, 8), "max_depth": (4, 30), "min_leaf": (50,)},
    "boosted_trees": {
        "n_trees": (5, 10),
        "max_depth": (2, 4),
        "learning_rate": (0.05,),
        "row_share": (0.7,),
    },
}


@pytest.fixture(scope="module")
def usable(medium_dir):
    return (
        run_sql(medium_dir, f"WITH {SCORABLE} FROM usable")
        .to_pandas()
        .set_index("obs_id")
    )


@pytest.fixture(scope="module")
def humidity_auc(usable):
    return pairwise_auc(usable["humidity_3pm"], usable["label"])


@pytest.fixture(scope="module")
def features_dir(spark, medium_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("feature_table")
    features.build_feature_table(spark, medium_dir, out_dir=str(out_dir))
    return f"{out_dir}/features"


def test_single_day_read_prunes_year_partitions(
    spark, small_dir, medium_dir, features_dir
):
    evaluation_df = scoring.evaluate_day(spark, medium_dir, features_dir=features_dir)
    for df in (
        evaluation_df,
        features.load_features_for_date(spark, small_dir, None, "2017-03-18"),
    ):
        assert re.search(
            r"PartitionFilters: \[[^]]*year_no#\d+ = 2017", get_physical_plan(df)
        )


def test_unknown_station_raises_and_missing_date_yields_no_predictions(
    spark, medium_dir, features_dir
):
    with pytest.raises(ValueError, match="Atlantis"):
        scoring.predict_day(
            spark, medium_dir, station="Atlantis", features_dir=features_dir
        )
    assert scoring.predict_day(
        spark, medium_dir, date="2030-01-01", features_dir=features_dir
    ).isEmpty()
    metrics = scoring.evaluate_day(
        spark, medium_dir, date="2030-01-01", features_dir=features_dir
    ).collect()
    assert metrics == [(date(2030, 1, 1), 0, None, None)]


def _assert_best_candidates(candidates_pdf, min_auc):
    np.testing.assert_allclose(
        candidates_pdf["mean_auc"], np.stack(candidates_pdf["fold_aucs"]).mean(axis=1)
    )
    for _, group in candidates_pdf.groupby("model_name"):
        assert list(group.index[group["is_best"]]) == [group["mean_auc"].idxmax()]
        assert group["mean_auc"].max() > min_auc
