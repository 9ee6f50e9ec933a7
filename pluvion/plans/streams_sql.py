"""DuckDB reference queries for the streaming jobs' output tables after all input is processed."""

from pluvion.columns import WEATHER_FIELDS
from pluvion.plans.loading_sql import VALIDATED_LINES, LATEST_CORRECTIONS
from pluvion.plans.scoring_sql import ROUNDED_PREDICTIONS, scored
from pluvion.plans.shared_sql import LAGGED_MEASURES, SCORABLE, format_each
from pluvion.plans.verification_sql import MATCHED_FORECASTS

FILE_QUALITY = f"""
    WITH {VALIDATED_LINES}
    SELECT file_name, count(*) AS n_lines, min(obs_date) AS first_date, max(obs_date) AS last_date,
           {format_each("count(*) FILTER (status = '{0}') AS n_{0}", ("skipped", "ok", "bad_shape", "bad_key", "bad_number"))}
    FROM parsed GROUP BY file_name"""

CORRECTED_DAYS = f"""
    WITH {LATEST_CORRECTIONS}
    SELECT station, obs_date, correction_id, issued_at, change_kind = 'delete' AS is_deleted,
           {format_each("if(change_kind = 'upsert', {0}, NULL) AS {0}", WEATHER_FIELDS)}
    FROM winners"""

MONTHLY_RAIN_RATES = """
    SELECT station, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS n_rows,
           count(rain_tomorrow) AS n_labelled, count(*) FILTER (rain_tomorrow = 'Yes') AS n_wet,
           100 * n_wet / nullif(n_labelled, 0) AS rate_pct, max(received_at) AS last_received
    FROM weather_obs GROUP BY 1, 2"""

_UPCOMING_LAGS = """max({0}) FILTER (back = 1) AS {0}_lag1, max({0}) FILTER (back = 2) AS {0}_lag2,
    max({0}) FILTER (back = 7) AS {0}_lag7, avg({0}) FILTER (back <= 3) AS {0}_roll3,
    avg({0}) FILTER (back <= 7) AS {0}_roll7"""

RECENT_HISTORY = f"""
    SELECT station, count(*) AS n_rows, max(obs_date) AS last_date,
           list(obs_id ORDER BY back DESC) FILTER (back <= 7) AS recent_ids, {format_each(_UPCOMING_LAGS, LAGGED_MEASURES)}
    FROM (SELECT *, row_number() OVER (PARTITION BY station ORDER BY obs_date DESC, obs_id DESC) AS back
          FROM weather_obs)
    GROUP BY station"""

REPORT_SCORES = f"""
    WITH {SCORABLE}, {scored("scorable")} SELECT obs_id, station, obs_date, received_at, {ROUNDED_PREDICTIONS} FROM scored"""

DAILY_VERIFICATION = f"""
    WITH {MATCHED_FORECASTS}
    SELECT model_name, forecast_date, count(*) AS n_forecasts, count(obs_id) AS n_matched,
           avg(abs(temp_pred - max_temp)) AS temp_mae,
           avg(((prob_rain > 0.5)::INT = label)::INT) FILTER (prob_rain BETWEEN 0 AND 1) AS rain_accuracy
    FROM matched GROUP BY 1, 2"""
