"""Linear and logistic models, scored with native Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from pluvion.functions.arrays import logistic
from pluvion.functions.sql import array_of, double, schema_ddl, sigmoid
from pluvion.models.base import LOGISTIC, FeaturePath
from pluvion.operators.bounded import create_small_df
from pluvion.sources.tables import TABLE_TYPES

INTERCEPT = "intercept"


class Term(NamedTuple):
    """The term ``weight * (value - center) / spread``, with the feature lagged by ``steps_back`` reports."""

    feature: str
    steps_back: int
    center: float
    spread: float
    weight: float


@dataclass(frozen=True)
class LinearModel:
    """A sum of terms, rescaled to the target's units by the intercept's center and spread.

    Lagged terms read the ``history`` column, an array of earlier reports ordered newest first.
    """

    intercept: Term
    terms: tuple[Term, ...]
    link: str

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(sorted({term.feature for term in self.terms}))

    def raw_score(self, overrides: Mapping[str, str] | None = None) -> str:
        """Build the SQL expression for the log-odds or temperature, substituting any feature ``overrides``."""
        summands = [double(self.intercept.weight)]
        for term in self.terms:
            default_expr = (
                f"get(history, {term.steps_back - 1}).{term.feature}"
                if term.steps_back
                else term.feature
            )
            value_expr = (overrides or {}).get(term.feature, default_expr)
            summands.append(
                f"{double(term.weight / term.spread)} * ({value_expr} - {double(term.center)})"
            )
        return f"{double(self.intercept.center)} + {double(self.intercept.spread)} * {_balanced_sum_expr(summands)}"

    def prediction(self) -> Column:
        return expr(self._linked(self.raw_score()))

    def prediction_of(self, vector: str, features: Sequence[str]) -> Column:
        """Predict from an array column ordered by ``features``, treating null elements as 0.

        With over a hundred terms, this is much faster to plan and compile than an expanded sum.
        """
        slopes = {
            term.feature: self.intercept.spread * term.weight / term.spread
            for term in self.terms
        }
        bias = self.intercept.center + self.intercept.spread * self.intercept.weight
        bias -= sum(slopes[term.feature] * term.center for term in self.terms)
        slopes_sql = ", ".join(double(slopes.get(name, 0)) for name in features)
        products = f"zip_with({vector}, array({slopes_sql}), (x, slope) -> x * slope)"
        return expr(
            self._linked(
                f"aggregate({products}, {double(bias)}, (sum, part) -> sum + coalesce(part, 0D))"
            )
        )

    def curve(self, grids: Mapping[str, FeaturePath]) -> Column:
        points = f"arrays_zip({', '.join(map(array_of, grids.values()))})"
        point_type = (
            f"array<struct<{', '.join(f'{feature}: double' for feature in grids)}>>"
        )
        score = self.raw_score({feature: f"point.{feature}" for feature in grids})
        return expr(
            f"transform(CAST({points} AS {point_type}), point -> {self._linked(score)})"
        )

    def predict_arrays(self, values: Sequence[np.ndarray]) -> np.ndarray:
        by_name = dict(zip(self.features, values, strict=True))
        total = sum(
            term.weight * (by_name[term.feature] - term.center) / term.spread
            for term in self.terms
        )
        score = self.intercept.center + self.intercept.spread * (
            self.intercept.weight + total
        )
        return logistic(score) if self.link == LOGISTIC else score

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        records = [(name, *term) for term in (self.intercept, *self.terms)]
        return create_small_df(
            spark, records, schema_ddl(TABLE_TYPES["model_terms"])
        ).coalesce(1)

    def _linked(self, score: str) -> str:
        return sigmoid(score) if self.link == LOGISTIC else score


def _balanced_sum_expr(summands: list[str]) -> str:
    """Build a SQL sum as a balanced tree to keep the expression depth logarithmic."""
    if len(summands) == 1:
        return summands[0]
    middle = len(summands) // 2
    return f"({_balanced_sum_expr(summands[:middle])} + {_balanced_sum_expr(summands[middle:])})"
