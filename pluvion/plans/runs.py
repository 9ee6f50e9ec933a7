"""Jobs that load and summarize the logs of training and tuning runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvion.functions.sql import aggregate, decimal_or_null, with_columns, select_exprs
from pluvion.operators.ordering import limit_per_group, add_row_numbers
from pluvion.session import resolve_output_dir
from pluvion.sources.metric_log import (
    CLASSIFIER_EVALUATION,
    CROSS_VALIDATION,
    SEARCH_METHODS,
    TUNING,
    MetricLog,
)
from pluvion.sources.tables import read_table

__all__ = ["best_tuning_method", "model_leaderboard", "record_run_metrics"]

_MODEL_KEY = ("experiment", "model_name")


def record_run_metrics(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Append variable-length run log entries to the long-format ``metrics`` table, one row per named value."""
    return MetricLog(spark, resolve_output_dir(spark, out_dir)).load(
        read_table(spark, data_dir, "run_log")
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's classifiers by the ROC-AUC of their latest evaluation."""
    is_evaluation = CLASSIFIER_EVALUATION.condition
    is_validation = CROSS_VALIDATION.condition
    latest_df = aggregate(
        read_table(spark, data_dir, "run_log")
        .filter(f"{is_evaluation} OR {is_validation}")
        .distinct(),
        _MODEL_KEY,
        n_runs=f"count_if({is_evaluation})",
        evaluation=f"max(IF({is_evaluation}, struct(logged_at, entry_id, cells), NULL))",
        validation=f"max(IF({is_validation}, struct(logged_at, entry_id, cells), NULL))",
    )
    metric_names = {
        "evaluation": (
            "accuracy",
            "roc_auc",
            "f1_score",
            "precision_score",
            "recall_score",
        ),
        "validation": ("cv_auc_mean", "cv_auc_std"),
    }
    metric_exprs = {
        name: decimal_or_null(f"{phase}.cells[{index}]")
        for phase in metric_names
        for index, name in enumerate(metric_names[phase])
    }
    results_df = select_exprs(
        latest_df.filter("n_runs > 0"),
        *_MODEL_KEY,
        "n_runs",
        "evaluation.logged_at",
        **metric_exprs,
    )
    sortable_df = with_columns(
        results_df, is_unscored="roc_auc IS NULL", falling="coalesce(-roc_auc, 0D)"
    )
    ranked_df = add_row_numbers(
        sortable_df, ["experiment"], ["is_unscored", "falling", "model_name"]
    )
    return ranked_df.selectExpr(
        *_MODEL_KEY,
        "CAST(place AS INT) AS rank_no",
        "n_runs",
        "logged_at",
        *metric_exprs,
    )


def best_tuning_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest result of each search method, and pick the best for each experiment and model."""
    tuning_df = with_columns(
        read_table(spark, data_dir, "run_log").filter(TUNING.condition),
        method="get(cells, 0)",
        score=decimal_or_null("get(cells, 1)"),
    ).filter(f"method IN {SEARCH_METHODS} AND score IS NOT NULL")
    latest_df = limit_per_group(
        tuning_df, [*_MODEL_KEY, "method"], ["logged_at DESC", "entry_id DESC"]
    )
    ranking_key = f"struct(score, -array_position(array{SEARCH_METHODS}, method))"
    score_exprs = {
        name.replace("search", "score"): f"max(IF(method = '{name}', score, NULL))"
        for name in SEARCH_METHODS
    }
    return aggregate(
        latest_df,
        _MODEL_KEY,
        **score_exprs,
        best_method=f"max_by(method, {ranking_key})",
        best_score="max(score)",
        best_params=f"max_by(get(cells, 2), {ranking_key})",
    )
