"""Train rain and temperature models using only a station's previous seven reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, when

from pluvion.columns import REPORT_KEYS
from pluvion.functions.sql import aggregate, with_columns
from pluvion.learning.examples import TEMPERATURE, Examples, Fit, Settings, Subset
from pluvion.learning.regression import train_regressions
from pluvion.learning.validation import mean_and_deviation, train_and_measure
from pluvion.models.store import TrainedModel
from pluvion.operators import metrics
from pluvion.operators.bounded import create_small_df
from pluvion.operators.features import SEQUENCE_FEATURES
from pluvion.operators.history import HISTORY_LENGTH
from pluvion.operators.profiling import SEQUENCE_WEIGHT_FACTOR
from pluvion.operators.splits import N_TIME_FOLDS, build_time_block_expr
from pluvion.plans.features import sequence_windows
from pluvion.plans.training import models_folder
from pluvion.session import run_in_parallel, materialize, resolve_output_dir
from pluvion.sources.files import write_table

__all__ = ["train_sequence_model"]

# The history flattened into one feature vector (oldest report first), and the matching feature names.
FLAT_HISTORY = "CAST(flatten(history) AS array<float>)"
STEP_FEATURES = [
    f"{name}_back{lag}"
    for lag in range(HISTORY_LENGTH, 0, -1)
    for name in SEQUENCE_FEATURES
]

_FOLDS_SCHEMA = "fold_aucs array<double>, auc_mean double, auc_std double"


def train_sequence_model(
    spark: SparkSession,
    data_dir: str,
    *,
    n_folds: int = N_TIME_FOLDS,
    features_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit logistic rain and linear temperature models on report sequences with expanding-window cross-validation.

    Returns each fold's predictions for the samples after its training period. Saves every fold's models,
    writes ``sequence_folds``, and writes ``sequence_metrics`` for the last fold's reloaded rain model.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    samples_df, folds = _build_samples_and_folds(spark, data_dir, features_dir, n_folds)
    with Examples(samples_df, folds, STEP_FEATURES, vector=FLAT_HISTORY) as examples:
        rain_specs = [
            Fit(
                fold,
                Settings(wet_weight=_compute_positive_class_weight(examples, fold)),
            )
            for fold in folds
        ]
        temp_specs = [Fit(fold, Settings(target=TEMPERATURE)) for fold in folds]
        results = train_and_measure(
            examples, train_regressions, rain_specs, kept=rain_specs + temp_specs
        )
    aucs = results.values(rain_specs, "roc_auc")

    models, save_tasks = {}, []
    for target, specs in {"rain": rain_specs, "temp": temp_specs}.items():
        models[target] = [results.models[spec] for spec in specs]
        for fold_no, (trained, auc) in enumerate(
            zip(models[target], aucs, strict=True), 1
        ):
            model_with_auc = replace(
                trained, details={**trained.details, "validation_roc_auc": auc}
            )
            save_tasks.append(
                partial(
                    model_with_auc.save,
                    spark,
                    models_folder(output_dir),
                    f"sequence_{target}_fold{fold_no}",
                )
            )
    summary_df = create_small_df(
        spark, [(aucs, *mean_and_deviation(aucs))], _FOLDS_SCHEMA
    )
    run_in_parallel(
        spark,
        [*save_tasks, partial(write_table, summary_df, f"{output_dir}/sequence_folds")],
    )

    models["rain"][-1] = TrainedModel.load(
        spark, models_folder(output_dir), f"sequence_rain_fold{n_folds}"
    )
    prediction_cols = {
        "prob_rain": _predict_out_of_fold(models["rain"]),
        "temp_pred": _predict_out_of_fold(models["temp"]),
    }
    scored_df = samples_df.filter("part > 0").withColumns(prediction_cols)
    predictions_df = materialize(
        scored_df.selectExpr(
            *REPORT_KEYS,
            "part AS fold_no",
            "label",
            "target_max_temp",
            *prediction_cols,
        )
    )
    write_table(
        _compute_final_metrics(predictions_df.filter(f"fold_no = {n_folds}")),
        f"{output_dir}/sequence_metrics",
    )
    return predictions_df


def _build_samples_and_folds(
    spark: SparkSession, data_dir: str, features_dir: str | None, n_folds: int
) -> tuple[DataFrame, list[Subset]]:
    """Return the samples, with their time block in ``part``, and each fold's train/validation split.

    Samples are seven times the size of the stored features, so they are recomputed on demand rather than persisted.
    """
    windows_df = sequence_windows(spark, data_dir, features_dir=features_dir)
    samples_df = with_columns(
        windows_df,
        max_temp="target_max_temp",
        part=build_time_block_expr(windows_df, n_folds),
    )
    return samples_df, [
        Subset(tuple(range(fold_no)), (fold_no,)) for fold_no in range(1, n_folds + 1)
    ]


def _compute_positive_class_weight(examples: Examples, fold: Subset) -> float:
    n_rows, n_positive = examples.size(fold.train)
    return SEQUENCE_WEIGHT_FACTOR * (n_rows - n_positive) / max(n_positive, 1)


def _predict_out_of_fold(models: Sequence[TrainedModel]) -> Column:
    """Return a column that scores each sample with the model from the fold that held it out for validation."""
    predictions = (
        trained.model.prediction_of(FLAT_HISTORY, STEP_FEATURES) for trained in models
    )
    return coalesce(
        *(
            when(expr(f"part = {fold_no}"), prediction)
            for fold_no, prediction in enumerate(predictions, 1)
        )
    )


def _compute_final_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute a sequence model's final metrics, classifying probabilities of 0.5 or higher as rain."""
    counts_df = materialize(metrics.count_outcomes(scored_df, []))
    avg_precision_df = aggregate(
        metrics.compute_threshold_curve(counts_df, []),
        value=metrics.PROBABILITY_METRICS["average_precision"],
    )
    metrics_df = metrics.compute_classification_metrics(
        counts_df, [], "prob_rain >= 0.5"
    )
    return metrics_df.withColumn("average_precision", avg_precision_df.scalar())
