"""Jobs that verify and calibrate archived forecasts against observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvion.functions.sql import (
    aggregate,
    date_literal,
    with_columns,
    select_exprs,
    sigmoid,
)
from pluvion.learning import calibration
from pluvion.operators import metrics
from pluvion.operators.bounded import collect_at_most
from pluvion.operators.changes import FORECAST_DAY_KEY
from pluvion.operators.prediction import run_sanity_checks
from pluvion.operators.verification import join_actuals, get_labelled_rain_forecasts
from pluvion.plans.defaults import TRAINING_END
from pluvion.session import materialize, resolve_output_dir
from pluvion.sources.metric_log import CALIBRATION, MetricLog
from pluvion.sources.tables import read_validated_table, read_reports, read_table

__all__ = [
    "calibration_curve",
    "classification_report",
    "forecast_sanity",
    "isotonic_calibration",
    "probability_scores",
    "raw_vs_calibrated",
    "roc_curve",
    "sigmoid_calibration",
    "temperature_errors",
]

_MODEL_KEY = ["model_name"]


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall, F1 and exact ROC-AUC.

    Rule 'above' predicts rain when p > 0.5 and rule 'at_least' when p >= 0.5; tree models often output exactly 0.5.
    """
    counts = with_columns(
        _load_outcome_counts(spark, data_dir),
        rule_name="explode(array('above', 'at_least'))",
    )
    prediction_expr = "IF(rule_name = 'above', prob_rain > 0.5, prob_rain >= 0.5)"
    return metrics.compute_classification_metrics(
        counts, [*_MODEL_KEY, "rule_name"], prediction_expr
    ).selectExpr(
        *_MODEL_KEY,
        "rule_name",
        "n_rows AS n_pairs",
        *metrics.CONFUSION_COLUMNS,
        *metrics.THRESHOLD_METRICS,
        "roc_auc",
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves."""
    return metrics.compute_roc_points(_load_outcome_counts(spark, data_dir), _MODEL_KEY)


def probability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision, Brier score and log loss for each model's predicted probabilities."""
    curve = metrics.compute_threshold_curve(
        _load_outcome_counts(spark, data_dir), _MODEL_KEY
    )
    return aggregate(
        curve,
        _MODEL_KEY,
        n_pairs="sum(n_wet + n_dry)",
        n_wet="sum(n_wet)",
        **metrics.PROBABILITY_METRICS,
    )


def calibration_curve(
    spark: SparkSession, data_dir: str, *, n_bins: int = 10
) -> DataFrame:
    """Compare each model's predicted probabilities with the observed rain frequency per probability bin."""
    return metrics.compute_calibration_bins(
        _load_outcome_counts(spark, data_dir), _MODEL_KEY, n_bins
    )


def temperature_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error and R-squared of each model's temperature forecasts."""
    joined_df = join_actuals(
        read_table(spark, data_dir, "forecasts"), read_reports(spark, data_dir)
    )
    return metrics.compute_regression_metrics(joined_df, _MODEL_KEY)


def forecast_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each archived forecast file for plausible temperatures, valid probabilities and valid flags."""
    return run_sanity_checks(
        read_validated_table(spark, data_dir, "forecasts"),
        [*FORECAST_DAY_KEY, "issued_at"],
    )


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression per model that maps forecast probability to observed rain frequency."""
    counts = materialize(_load_outcome_counts(spark, data_dir))
    calibrated_df = calibration.apply_isotonic(counts, calibration.fit_isotonic(counts))
    return calibrated_df.selectExpr(
        *_MODEL_KEY, "prob_rain", "n_wet + n_dry AS n_pairs", "n_wet", "calibrated_prob"
    )


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid calibrator (Platt scaling) per model and report the raw and calibrated Brier scores."""
    counts = materialize(_load_outcome_counts(spark, data_dir))
    calibrated_error_expr = metrics.squared_error_expr(
        sigmoid("intercept + slope * prob_rain")
    )
    return aggregate(
        counts.join(calibration.fit_sigmoid(counts), _MODEL_KEY, "left"),
        _MODEL_KEY,
        n_wet="sum(n_wet)",
        n_dry="sum(n_dry)",
        slope="max(slope)",
        intercept="max(intercept)",
        raw_brier=metrics.PROBABILITY_METRICS["brier_score"],
        calibrated_brier=f"sum({calibrated_error_expr}) / sum(n_wet + n_dry)",
    )


def raw_vs_calibrated(
    spark: SparkSession,
    data_dir: str,
    *,
    before: str = TRAINING_END,
    kind: str = "isotonic",
    out_dir: str | None = None,
) -> DataFrame:
    """Calibrate each model on forecasts before a cutoff date; compare raw and calibrated probabilities on the rest."""
    fit, apply = calibration.method(kind)
    labelled_df = with_columns(
        _load_labelled_rain_forecasts(spark, data_dir),
        is_early=f"forecast_date < {date_literal(before)}",
    )
    counts = materialize(metrics.count_outcomes(labelled_df, [*_MODEL_KEY, "is_early"]))
    train_counts = counts.filter("is_early")
    test_counts = counts.filter("NOT is_early")
    metrics_df = metrics.compute_classification_metrics(
        calibration.count_outcomes_by_variant(apply(test_counts, fit(train_counts))),
        [*_MODEL_KEY, "variant_name"],
    )
    joined_df = metrics_df.join(
        aggregate(train_counts, _MODEL_KEY, n_fit="sum(n_wet + n_dry)"), _MODEL_KEY
    )
    metric_columns = ("roc_auc", "brier_score", "log_loss", "f1_score")
    results = materialize(
        select_exprs(
            joined_df,
            *_MODEL_KEY,
            "variant_name",
            "n_fit",
            "n_rows AS n_scored",
            *metric_columns,
        )
    )
    entries = [
        CALIBRATION.entry(row.model_name, {"variant": row.variant_name, **row.asDict()})
        for row in collect_at_most(
            results, 2 * calibration.MAX_MODELS, "calibration results"
        )
    ]
    MetricLog(spark, resolve_output_dir(spark, out_dir)).record(
        "archived_forecasts", entries
    )
    return results


def _load_labelled_rain_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_rain_forecasts(
        read_table(spark, data_dir, "forecasts"), read_reports(spark, data_dir)
    )


def _load_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.count_outcomes(
        _load_labelled_rain_forecasts(spark, data_dir), _MODEL_KEY
    )
