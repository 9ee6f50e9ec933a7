"""DuckDB reference queries for the run log jobs."""

from pluvion.plans.shared_sql import PARSE_NUMBER_TEMPLATE

METRIC_ROWS = f"""
    WITH layouts(phase, names) AS (VALUES
        ('evaluation', ['accuracy', 'roc_auc', 'f1_score', 'precision', 'recall', 'confusion_matrix']),
        ('evaluation', ['mae', 'r2']),
        ('model_save', ['path']),
        ('cross_validation', ['roc_auc_mean', 'roc_auc_std', 'f1_mean', 'f1_std', 'accuracy_mean', 'accuracy_std',
                              'precision_mean', 'precision_std', 'recall_mean', 'recall_std']),
        ('tuning', ['method', 'best_score', 'best_params']),
        ('calibration', ['variant', 'roc_auc', 'brier_score', 'log_loss', 'f1_score']))
    SELECT *, {PARSE_NUMBER_TEMPLATE.format("text_value")} AS number_value FROM (
        SELECT entry_id, unnest(names) AS field_name, experiment, logged_at, phase, model_name,
               if(phase IN ('tuning', 'calibration'), cells[1], NULL) AS variant_name, unnest(cells) AS text_value
        FROM (SELECT DISTINCT * FROM run_log) JOIN layouts USING (phase) WHERE len(cells) = len(names))"""


def _latest_run_sql(phase: str, n_cells: int, *metric_names: str) -> str:
    metric_exprs = ", ".join(
        f"{PARSE_NUMBER_TEMPLATE.format(f'cells[{index}]')} AS {name}"
        for index, name in enumerate(metric_names, 1)
    )
    return f"""(SELECT experiment, model_name, logged_at, count(DISTINCT entry_id) OVER model AS n_runs, {metric_exprs}
        FROM run_log WHERE phase = '{phase}' AND len(cells) = {n_cells}
        WINDOW model AS (PARTITION BY experiment, model_name)
        QUALIFY row_number() OVER (model ORDER BY logged_at DESC, entry_id DESC) = 1)"""


LEADERBOARD = f"""
    SELECT e.*, cv_auc_mean, cv_auc_std,
           row_number() OVER (PARTITION BY experiment ORDER BY roc_auc DESC NULLS LAST, model_name)::INT AS rank_no
    FROM {_latest_run_sql("evaluation", 6, "accuracy", "roc_auc", "f1_score", "precision_score", "recall_score")} e
    LEFT JOIN {_latest_run_sql("cross_validation", 10, "cv_auc_mean", "cv_auc_std")} USING (experiment, model_name)"""

BEST_TUNING_METHOD = f"""
    WITH entries AS (
        SELECT *, list_position(['grid_search', 'random_search', 'adaptive_search'], cells[1]) AS method_no,
               {PARSE_NUMBER_TEMPLATE.format("cells[2]")} AS score
        FROM run_log WHERE phase = 'tuning' AND len(cells) = 3),
    kept AS (
        FROM entries WHERE method_no > 0 AND score NOT NULL QUALIFY row_number() OVER (
            PARTITION BY experiment, model_name, method_no ORDER BY logged_at DESC, entry_id DESC) = 1)
    SELECT experiment, model_name, max(score) FILTER (method_no = 1) AS grid_score,
           max(score) FILTER (method_no = 2) AS random_score, max(score) FILTER (method_no = 3) AS adaptive_score,
           first(cells[1] ORDER BY score DESC, method_no) AS best_method, max(score) AS best_score,
           first(cells[3] ORDER BY score DESC, method_no) AS best_params
    FROM kept GROUP BY 1, 2"""
