"""Common model interface for scoring, what-if analysis and explanations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

# Link functions for raw scores that are log-odds, probabilities and temperatures, respectively.
LOGISTIC = "logistic"
SHARE = "share"
IDENTITY = "identity"

# A feature's grid values along a curve: constants shared by all rows, or SQL expressions evaluated per row.
FeaturePath = Sequence[float] | Sequence[str]


class MissingModelError(LookupError):
    """No saved model has the requested name."""


class Model(Protocol):
    """A fitted model that predicts rain probability or temperature."""

    link: str

    @property
    def features(self) -> tuple[str, ...]:
        """The model's input columns, sorted by name."""

    def prediction(self) -> Column:
        """Return the prediction column, which is null if any input feature is null."""

    def curve(self, grids: Mapping[str, FeaturePath]) -> Column:
        """Return an array of predictions per row, varying features together over equal-length ``grids``."""

    def predict_arrays(self, values: Sequence[np.ndarray]) -> np.ndarray:
        """Predict within a task from broadcast-compatible NumPy arrays, one per entry in ``features``."""

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """Serialise the model to a DataFrame with one partition per output file."""


def require_features(df: DataFrame, *models: Model) -> DataFrame:
    """Validate that ``df`` has all required features and return it. Missing features never default to 0."""
    missing = sorted(
        {feature for model in models for feature in model.features} - set(df.columns)
    )
    if missing:
        raise ValueError(
            f"The model reads features that the rows lack: {', '.join(missing)}"
        )
    return df
