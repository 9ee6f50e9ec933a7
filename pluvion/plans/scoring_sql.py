"""DuckDB reference queries for the scoring jobs."""

from pluvion.plans.shared_sql import (
    FEATURES,
    SCORABLE,
    STATION_WINDOW,
    classification_metrics_sql,
    linear_scores,
    rain_scores_sql,
    tree_scores_sql,
)

ROUNDED_PREDICTIONS = "round_even(temp, 2) AS temp_pred, round_even(prob, 4) AS prob_rain, (prob > 0.5)::INT AS rain_flag"
_PUBLISHED_COLUMNS = f"station, obs_date AS forecast_date, {ROUNDED_PREDICTIONS}"
_ERROR_METRICS = "avg(abs(temp - max_temp)) AS temp_mae, avg(((prob > 0.5)::INT = label)::INT) AS rain_accuracy"


def scored(source: str) -> str:
    """Build the ``scored`` CTE, which adds the boosted models' ``temp`` and ``prob`` predictions to ``source``."""
    return f"""scored AS (
        SELECT r.*, t.raw AS temp, p.prob FROM {source} r
        JOIN {tree_scores_sql(source, "obs_id", "temp_boost")} t USING (obs_id)
        JOIN {tree_scores_sql(source, "obs_id", "rain_boost")} p USING (obs_id))"""


_SCORED_DAY = f"{FEATURES}, target AS (FROM features WHERE obs_date = '2017-03-18'), {scored('target')}"

DAY_PREDICTIONS = f"""
    WITH {_SCORED_DAY} SELECT {_PUBLISHED_COLUMNS} FROM scored QUALIFY obs_id = min(obs_id) OVER (PARTITION BY station)"""
DAY_ERRORS = f"WITH {_SCORED_DAY} SELECT DATE '2017-03-18' AS forecast_date, count(*) AS n_rows, {_ERROR_METRICS} FROM scored"

_SCORED_FROM_HISTORY = f"""{SCORABLE},
    placed AS (SELECT *, row_number() OVER ({STATION_WINDOW}) AS place FROM scorable),
    target AS (
        FROM placed WHERE obs_date = '2017-03-18' QUALIFY place = min(place) OVER (PARTITION BY station) AND place > 7),
    past AS (SELECT p.*, t.place - p.place AS back FROM placed p JOIN target t USING (station)),
    scored AS (
        SELECT r.*, t.raw AS temp, p.prob FROM target r
        JOIN {linear_scores("past", "station", "temp_history", "r.back")} t USING (station)
        JOIN {linear_scores("past", "station", "rain_history", "r.back")} p USING (station))"""

HISTORY_PREDICTIONS = (
    f"WITH {_SCORED_FROM_HISTORY} SELECT {_PUBLISHED_COLUMNS} FROM scored"
)
HISTORY_ERRORS = f"""
    WITH {_SCORED_FROM_HISTORY}
    SELECT DATE '2017-03-18' AS forecast_date, count(*) AS n_stations, avg(abs(temp - max_temp)) AS temp_mae,
           avg(((prob > 0.5)::INT = rain_today_bin)::INT) AS today_accuracy,
           avg(((prob > 0.5)::INT = label)::INT) AS tomorrow_accuracy
    FROM scored"""

STATION_DAY_PREDICTIONS = f"""
    WITH {SCORABLE}, {scored("scorable")}
    SELECT {_PUBLISHED_COLUMNS} FROM scored WHERE obs_id IN (SELECT min(obs_id) FROM weather_obs GROUP BY station, obs_date)"""

STATION_BACKTEST = f"""
    WITH {SCORABLE}, {scored("usable")}
    SELECT station, count(*) AS n_rows, sum(label)::BIGINT AS n_wet, count(*) FILTER (prob > 0.5) AS n_called, {_ERROR_METRICS}
    FROM scored GROUP BY station"""

_USABLE_SCORES = rain_scores_sql(
    "(SELECT *, year(obs_date)::INT AS year_no FROM usable)", "obs_id, label, year_no"
)

SAVED_MODEL_RANKING = f"""
    WITH {SCORABLE}
    SELECT * EXCLUDE (brier_score, log_loss), row_number() OVER (ORDER BY roc_auc DESC, model_name)::INT AS rank_no
    FROM {classification_metrics_sql(_USABLE_SCORES, "model_name")}"""

EXACT_YEARLY_ROC_AUC = f"""
    WITH {SCORABLE}
    SELECT model_name, year_no, tp + fn AS n_wet, tn + fp AS n_dry, roc_auc AS approx_auc
    FROM {classification_metrics_sql(_USABLE_SCORES, "model_name, year_no")}"""

PUBLISHED_FORECASTS = """
    SELECT * EXCLUDE (forecast_id), count(DISTINCT issued_at) OVER day AS n_issues FROM forecasts
    WINDOW day AS (PARTITION BY model_name, forecast_date)
    QUALIFY issued_at = max(issued_at) OVER day
        AND forecast_id = min(forecast_id) OVER (PARTITION BY model_name, forecast_date, issued_at, station)"""
