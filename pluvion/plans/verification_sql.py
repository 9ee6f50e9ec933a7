"""DuckDB reference queries for the verification jobs."""

from pluvion.plans.shared_sql import classification_metrics_sql

MATCHED_FORECASTS = """
    actuals AS (FROM weather_obs QUALIFY obs_id = min(obs_id) OVER (PARTITION BY station, obs_date)),
    matched AS (
        SELECT f.*, a.obs_id, a.max_temp, (a.rain_tomorrow = 'Yes')::INT AS label
        FROM forecasts f LEFT JOIN actuals a ON a.station = f.station AND a.obs_date = f.forecast_date),
    pairs AS (
        SELECT model_name, forecast_date, prob_rain AS prob, label FROM matched
        WHERE prob_rain BETWEEN 0 AND 1 AND label NOT NULL)"""

RAIN_PAIRS = f"WITH {MATCHED_FORECASTS} FROM pairs"

CLASSIFICATION_REPORT = f"""
    WITH {MATCHED_FORECASTS}, ruled AS (SELECT *, unnest(['above', 'at_least']) AS rule_name FROM pairs)
    SELECT * EXCLUDE (n_rows, brier_score, log_loss), n_rows AS n_pairs
    FROM {classification_metrics_sql("ruled", "model_name, rule_name", "prob > 0.5 OR prob = 0.5 AND rule_name = 'at_least'")}"""

_THRESHOLD_CURVE = """
    SELECT DISTINCT model_name, prob AS threshold, (sum(label) OVER down)::BIGINT AS tp,
           (sum(1 - label) OVER down)::BIGINT AS fp, tp / nullif(sum(label) OVER model, 0) AS tpr,
           fp / nullif(sum(1 - label) OVER model, 0) AS fpr, tp / (tp + fp) AS precision_score
    FROM pairs WINDOW model AS (PARTITION BY model_name), down AS (PARTITION BY model_name ORDER BY prob DESC)"""

ROC_CURVE = f"WITH {MATCHED_FORECASTS} {_THRESHOLD_CURVE}"

PROBABILITY_SCORES = f"""
    WITH {MATCHED_FORECASTS},
    precisions AS (
        SELECT p.model_name, avg(precision_score) FILTER (label = 1) AS average_precision
        FROM pairs p JOIN ({_THRESHOLD_CURVE}) c ON c.model_name = p.model_name AND c.threshold = p.prob GROUP BY 1)
    SELECT model_name, n_rows AS n_pairs, tp + fn AS n_wet, average_precision, brier_score, log_loss
    FROM {classification_metrics_sql("pairs", "model_name")} JOIN precisions USING (model_name)"""

CALIBRATION_CURVE = f"""
    WITH {MATCHED_FORECASTS}
    SELECT model_name, list_filter(range(1, 11), lambda k: prob <= k / 10)[1]::INT AS bin_no, count(*) AS n_pairs,
           avg(prob) AS mean_prob, avg(label) AS wet_share
    FROM pairs GROUP BY 1, 2"""

TEMPERATURE_ERRORS = f"""
    WITH {MATCHED_FORECASTS}
    SELECT model_name, count(*) AS n_pairs, avg(abs(temp_pred - max_temp)) AS mae,
           1 - sum((temp_pred - max_temp) ** 2) / nullif(count(*) * var_pop(max_temp), 0) AS r2
    FROM matched WHERE temp_pred NOT NULL AND max_temp NOT NULL GROUP BY model_name"""

FILE_SANITY = """
    SELECT model_name, forecast_date, issued_at, count(*) AS n_rows, count(DISTINCT station) AS n_stations,
           n_rows - count(*) FILTER (temp_pred BETWEEN 5 AND 50) AS bad_temp,
           n_rows - count(*) FILTER (prob_rain BETWEEN 0 AND 1) AS bad_prob,
           n_rows - count(*) FILTER (rain_flag IN (0, 1)) AS bad_flag, bad_temp + bad_prob + bad_flag = 0 AS passed
    FROM forecasts GROUP BY 1, 2, 3"""
