"""Exact forecast evaluation metrics, computed for any number of groups at once.

Classification metrics are based on *outcome counts*: the number of positive (``n_wet``) and negative
(``n_dry``) rows for each group and distinct ``prob_rain``. Ties are aggregated before any shuffle, and no
group is ever sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pluvion.functions.sql import (
    aggregate,
    with_columns,
    double,
    window_clause,
    select_exprs,
    ratio_or_zero,
)
from pluvion.operators.ordering import add_running_totals
from pluvion.session import materialize_with_metrics

PREDICTS_RAIN = "prob_rain > 0.5"
CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
THRESHOLD_METRICS = ("accuracy", "precision_score", "recall_score", "f1_score")

# Clip the true-class probability to this minimum so that log loss stays finite when it is 0.
_EPSILON = double(2.0**-52)
_LOG_LOSS_EXPR = f"-n_wet * ln(greatest(prob_rain, {_EPSILON})) - n_dry * ln(greatest(1 - prob_rain, {_EPSILON}))"


def squared_error_expr(prob_expr: str) -> str:
    """Return SQL for the total squared error of a predicted probability over one row of outcome counts."""
    return f"n_wet * (1 - {prob_expr}) * (1 - {prob_expr}) + n_dry * {prob_expr} * {prob_expr}"


# Per-group aggregates over the output of ``compute_threshold_curve``. Average precision is not interpolated.
PROBABILITY_METRICS = {
    "average_precision": "try_divide(sum(n_wet * precision_score), sum(n_wet))",
    "brier_score": f"sum({squared_error_expr('prob_rain')}) / sum(n_wet + n_dry)",
    "log_loss": f"sum({_LOG_LOSS_EXPR}) / sum(n_wet + n_dry)",
}


def count_outcomes(predictions_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Count positive and negative ``label`` values per group and distinct ``prob_rain``."""
    return aggregate(
        predictions_df,
        [*group_keys, "prob_rain"],
        n_wet="count_if(label = 1)",
        n_dry="count_if(label = 0)",
    )


def merge_outcome_counts(counts_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Sum outcome counts that have the same group and probability."""
    return aggregate(
        counts_df, [*group_keys, "prob_rain"], n_wet="sum(n_wet)", n_dry="sum(n_dry)"
    )


def compute_classification_metrics(
    counts_df: DataFrame, group_keys: Sequence[str], predicts_rain: str = PREDICTS_RAIN
) -> DataFrame:
    """Compute the confusion matrix, its derived metrics, ROC-AUC, Brier score and log loss per group.

    ROC-AUC is the fraction of concordant (wet, dry) pairs, with ties counting half. Its running count of dry
    rows is computed over range slices split at sampled quantiles, which handles skewed probabilities.
    """
    exprs_to_sum = {
        "n_wet": "n_wet",
        "n_dry": "n_dry",
        "tp": f"IF({predicts_rain}, n_wet, 0)",
        "fp": f"IF({predicts_rain}, n_dry, 0)",
        "squares": squared_error_expr("prob_rain"),
        "losses": _LOG_LOSS_EXPR,
    }
    totals_df = aggregate(
        add_running_totals(counts_df, group_keys, ["prob_rain"], dry_up_to="n_dry"),
        group_keys,
        **{name: f"sum({expr})" for name, expr in exprs_to_sum.items()},
        ordered="sum(n_wet * (dry_up_to - n_dry / 2))",
    )
    loss_exprs = {
        "brier_score": "try_divide(squares, n_wet + n_dry)",
        "log_loss": "try_divide(losses, n_wet + n_dry)",
    }
    return compute_metrics_from_totals(totals_df, group_keys, **loss_exprs)


def compute_metrics_from_totals(
    totals_df: DataFrame, group_keys: Sequence[str], **extra_exprs: str
) -> DataFrame:
    """Compute the confusion matrix, its derived metrics, ROC-AUC and any ``extra_exprs``.

    ``totals_df`` holds each group's ``n_wet``, ``n_dry``, ``tp``, ``fp`` and concordant pair count (``ordered``).
    """
    return select_exprs(
        totals_df,
        *group_keys,
        n_rows="n_wet + n_dry",
        n_wet="n_wet",
        n_dry="n_dry",
        tn="n_dry - fp",
        fp="fp",
        fn="n_wet - tp",
        tp="tp",
        accuracy=ratio_or_zero("tp + n_dry - fp", "n_wet + n_dry"),
        precision_score=ratio_or_zero("tp", "tp + fp"),
        recall_score=ratio_or_zero("tp", "n_wet"),
        f1_score=ratio_or_zero("2 * tp", "tp + fp + n_wet"),
        roc_auc="try_divide(ordered, 1D * n_wet * n_dry)",
        **extra_exprs,
    )


def compute_threshold_curve(
    counts_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Add ROC and precision-recall points to the outcome counts, using each distinct probability as a threshold."""
    cumulative_df = add_running_totals(
        with_columns(counts_df, falling="-prob_rain"),
        group_keys,
        ["falling"],
        tp="n_wet",
        fp="n_dry",
    )
    return with_columns(
        cumulative_df.drop("falling"),
        threshold="prob_rain",
        tpr="try_divide(tp, tp_total)",
        fpr="try_divide(fp, fp_total)",
        precision_score="tp / (tp + fp)",
    )


def compute_roc_points(counts_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the output of ``compute_threshold_curve`` without its intermediate columns."""
    return compute_threshold_curve(counts_df, group_keys).select(
        *group_keys, "threshold", "tp", "fp", "tpr", "fpr", "precision_score"
    )


def compute_calibration_bins(
    counts_df: DataFrame, group_keys: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute mean predicted probability and observed frequency in equal-width, right-inclusive bins."""
    # Compare against the bin edges to avoid floating-point rounding in prob_rain * n_bins.
    bin_index_expr = " + ".join(
        f"CAST(prob_rain > {double(edge / n_bins)} AS INT)" for edge in range(1, n_bins)
    )
    return aggregate(
        with_columns(counts_df, bin_no=f"1 + {bin_index_expr}", n="n_wet + n_dry"),
        [*group_keys, "bin_no"],
        n_pairs="sum(n)",
        mean_prob="sum(n * prob_rain) / sum(n)",
        wet_share="sum(n_wet) / sum(n)",
    )


def compute_binned_roc_auc(
    predictions_df: DataFrame,
    group_keys: Sequence[str],
    tolerance: float = 0.002,
    n_bins: int = 8192,
) -> DataFrame:
    """Approximate ROC-AUC (``approx_auc``) with a fixed number of bins so that shuffle size does not grow with row count.

    Only pairs in the same bin can be misranked, which bounds the error. Groups whose error bound exceeds
    ``tolerance`` fall back to the exact computation.
    """
    bins_df = aggregate(
        with_columns(predictions_df, bin_no=f"floor(prob_rain * {n_bins})"),
        [*group_keys, "bin_no"],
        n_wet="count_if(label = 1)",
        n_dry="count_if(label = 0)",
        is_mixed="min(prob_rain) < max(prob_rain)",
    )
    n_pairs_expr = "1D * sum(n_wet) * sum(n_dry)"
    estimates_df, n_fallback_groups = materialize_with_metrics(
        aggregate(
            with_columns(
                bins_df,
                dry_below=f"sum(n_dry) {window_clause(group_keys, ['bin_no'])} - n_dry / 2",
            ),
            group_keys,
            n_wet="sum(n_wet)",
            n_dry="sum(n_dry)",
            approx_auc=f"try_divide(sum(n_wet * dry_below), {n_pairs_expr})",
            is_doubtful=f"sum(IF(is_mixed, n_wet / 2 * n_dry, 0D)) > {double(tolerance)} * {n_pairs_expr}",
        ),
        "count_if(is_doubtful)",
    )
    within_tolerance_df = estimates_df.filter("NOT is_doubtful").drop("is_doubtful")
    if not n_fallback_groups:
        return within_tolerance_df
    fallback_df = predictions_df.join(
        estimates_df.filter("is_doubtful"), list(group_keys), "left_semi"
    )
    exact_df = compute_classification_metrics(
        count_outcomes(fallback_df, group_keys), group_keys
    )
    return within_tolerance_df.unionByName(
        select_exprs(exact_df, *group_keys, "n_wet", "n_dry", approx_auc="roc_auc")
    )


def compute_regression_metrics(
    predictions_df: DataFrame,
    group_keys: Sequence[str],
    target_column: str = "max_temp",
) -> DataFrame:
    """Compute the mean absolute error and R-squared of ``temp_pred``; R-squared is null if the target is constant."""
    return aggregate(
        predictions_df.filter(f"temp_pred IS NOT NULL AND {target_column} IS NOT NULL"),
        group_keys,
        n_pairs="count(*)",
        mae=f"avg(abs(temp_pred - {target_column}))",
        r2=f"""IF(min({target_column}) < max({target_column}),
                  1 - try_divide(avg(pow(temp_pred - {target_column}, 2)), var_pop({target_column})), NULL)""",
    )
