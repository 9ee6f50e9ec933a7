"""Save and load models by name.

A model directory contains the tables ``model_terms`` (linear models) and ``model_nodes`` (trees). The input
directory uses this layout, and training writes one such directory per model, so newly trained and
pretrained models are interchangeable.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pluvion.columns import STATION_RATE
from pluvion.functions.sql import with_columns, quoted
from pluvion.learning.calibration import method
from pluvion.models.base import (
    IDENTITY,
    LOGISTIC,
    MissingModelError,
    Model,
    require_features,
)
from pluvion.models.linear import INTERCEPT, LinearModel, Term
from pluvion.models.trees import MAX_NODES, TreeEnsemble
from pluvion.operators.encoding import StationRates
from pluvion.session import run_in_parallel
from pluvion.sources import files
from pluvion.sources.tables import read_table, get_table_path

NODES, TERMS = "model_nodes", "model_terms"

RAIN_BOOST = "rain_boost"
TEMP_BOOST = "temp_boost"
RAIN_LOGIT = "rain_logit"
RAIN_HISTORY = "rain_history"
TEMP_HISTORY = "temp_history"
RAIN_MODELS = (RAIN_BOOST, RAIN_LOGIT)

# Models shipped with the input tables: name -> (source table, link function).
PRETRAINED_MODELS = {
    RAIN_BOOST: (NODES, LOGISTIC),
    TEMP_BOOST: (NODES, IDENTITY),
    RAIN_LOGIT: (TERMS, LOGISTIC),
    RAIN_HISTORY: (TERMS, LOGISTIC),
    TEMP_HISTORY: (TERMS, IDENTITY),
}


def load_model(
    spark: SparkSession, data_dir: str, model: str, calibrated: bool = False
) -> TrainedModel:
    """Load a pretrained model by name, or a trained model and its station rates by directory."""
    if model in PRETRAINED_MODELS and not calibrated:
        return TrainedModel(
            _load_model(spark, data_dir, model, *PRETRAINED_MODELS[model]), None, {}
        )
    if model in PRETRAINED_MODELS:
        raise MissingModelError(f"The supplied model {model!r} has no calibration")
    models_dir, _, name = model.rstrip("/").rpartition("/")
    return TrainedModel.load(spark, models_dir or data_dir, name, calibrated)


def load_models(
    spark: SparkSession, data_dir: str, *models: str
) -> dict[str, TrainedModel]:
    """Load multiple models in parallel."""
    loaded = run_in_parallel(
        spark, [partial(load_model, spark, data_dir, model) for model in models]
    )
    return dict(zip(models, loaded, strict=True))


class Calibration(NamedTuple):
    """A calibration method and its fitted table for a single model."""

    kind: str
    table: DataFrame

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace ``prob_rain`` with its calibrated value."""
        calibrated_df = method(self.kind).apply(
            with_columns(df, model_name="''"), with_columns(self.table, model_name="''")
        )
        return with_columns(calibrated_df, prob_rain="calibrated_prob").select(
            *df.columns
        )


@dataclass(frozen=True)
class TrainedModel:
    """A model bundled with its settings, training-set station rates and optional calibration.

    Models without stored rates, such as pretrained ones, use the station rate column of the input.
    """

    model: Model
    rates: StationRates | None
    details: Mapping[str, Any]
    calibration: Calibration | None = None

    def encode(self, df: DataFrame) -> DataFrame:
        """Join the model's station rates, falling back to the overall training rate for unseen stations."""
        return self.rates.attach_or_overall(df.drop(STATION_RATE)) if self.rates else df

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction column, calibrated if it is ``prob_rain``. Any input station rate is preserved."""
        encoded_df = self.encode(
            with_columns(df, _brought=STATION_RATE)
            if STATION_RATE in df.columns
            else df
        )
        scored_df = require_features(encoded_df, self.model).withColumn(
            output_col, self.model.prediction()
        )
        scored_df = scored_df.drop(STATION_RATE).withColumnRenamed(
            "_brought", STATION_RATE
        )
        return (
            self.calibration.apply(scored_df)
            if self.calibration and output_col == "prob_rain"
            else scored_df
        )

    def save(self, spark: SparkSession, models_dir: str, name: str) -> str:
        """Save the model and return its directory. The metadata is written last as a commit marker."""
        path = f"{models_dir}/{name}"
        model_table = NODES if isinstance(self.model, TreeEnsemble) else TERMS
        tables = {model_table: self.model.table(spark, name)}
        if self.rates:
            tables["station_counts"] = self.rates.counts
        if self.calibration:
            tables["calibration"] = self.calibration.table
        files.write_json(spark, f"{path}/model.json", None)
        run_in_parallel(
            spark,
            [
                partial(files.write_table, df, get_table_path(path, table))
                for table, df in tables.items()
            ],
        )
        metadata = {
            "tables": list(tables),
            "link": self.model.link,
            "details": dict(self.details),
        }
        metadata["calibration"] = self.calibration and self.calibration.kind
        files.write_json(spark, f"{path}/model.json", metadata)
        return path

    @classmethod
    def load(
        cls, spark: SparkSession, models_dir: str, name: str, calibrated: bool = False
    ) -> TrainedModel:
        """Load a model written by ``save``, optionally with its calibration."""
        path = f"{models_dir}/{name}"
        metadata = files.read_json(spark, f"{path}/model.json")
        if metadata is None:
            raise _missing_model_error(name, models_dir)
        has_rates = "station_counts" in metadata["tables"]
        rates = (
            StationRates(spark.read.parquet(get_table_path(path, "station_counts")))
            if has_rates
            else None
        )
        model = _load_model(spark, path, name, metadata["tables"][0], metadata["link"])
        if not calibrated:
            return cls(model, rates, metadata["details"])
        if not metadata.get("calibration"):
            raise MissingModelError(f"The model in {path} has no calibration")
        calibration = Calibration(
            metadata["calibration"],
            spark.read.parquet(get_table_path(path, "calibration")),
        )
        return cls(model, rates, metadata["details"], calibration)

    @staticmethod
    def saved_details(
        spark: SparkSession, models_dir: str, name: str
    ) -> Mapping[str, Any]:
        """Return a saved model's details, or an empty dict if the model is missing or incomplete."""
        return (files.read_json(spark, f"{models_dir}/{name}/model.json") or {}).get(
            "details", {}
        )


def _load_model(
    spark: SparkSession, path: str, name: str, table: str, link: str
) -> Model:
    if not files.exists(spark, get_table_path(path, table)):
        raise _missing_model_error(name, path)
    model_df = (
        read_table(spark, path, table)
        .filter(f"model_name = {quoted(name)}")
        .drop("model_name")
    )
    n_rows = model_df.count()
    if n_rows > MAX_NODES:
        raise ValueError(f"Model {name} has more than {MAX_NODES} rows")
    if not n_rows:
        raise _missing_model_error(name, path)
    arrow_table = model_df.toArrow()
    if table == NODES:
        return TreeEnsemble(arrow_table, link)
    terms = sorted(Term(**row) for row in arrow_table.to_pylist())
    (intercept,) = (term for term in terms if term.feature == INTERCEPT)
    return LinearModel(
        intercept, tuple(term for term in terms if term is not intercept), link
    )


def _missing_model_error(name: str, path: str) -> MissingModelError:
    return MissingModelError(f"No saved model named {name!r} in {path}")
