"""DuckDB reference queries for the ordered splits."""

from pluvion.plans.shared_sql import LABELLED

POSITIONAL_SPLIT = """
    SELECT obs_id, station, obs_date, row_number() OVER (ORDER BY station, obs_date, obs_id) - 1 AS position_no,
           if(position_no < floor(0.8 * count(*) OVER ()), 'train', 'test') AS split_name
    FROM weather_obs WHERE max_temp NOT NULL"""

DATE_SPLIT_SUMMARY = f"""
    WITH {LABELLED}, cut AS (SELECT quantile_disc(obs_date, 0.8) AS cut_date FROM labelled)
    SELECT if(obs_date <= cut_date, 'train', 'test') AS split_name, cut_date, count(*) AS n_rows,
           count(DISTINCT station) AS n_stations, min(obs_date) AS first_date, max(obs_date) AS last_date,
           avg(label) AS wet_share, min(max_temp) AS lowest_max_temp, max(max_temp) AS highest_max_temp
    FROM labelled, cut GROUP BY ALL"""

EXPANDING_TIME_FOLDS = f"""
    WITH {LABELLED},
    placed AS (
        SELECT obs_id, obs_date, row_number() OVER (ORDER BY obs_date, obs_id) - 1 AS position_no,
               count(*) OVER () AS n
        FROM labelled)
    SELECT fold_no, obs_id, obs_date, position_no,
           if(position_no < n - (4 - fold_no) * (n // 4), 'train', 'validate') AS role_name
    FROM placed, (VALUES (1), (2), (3)) folds(fold_no) WHERE n >= 4 AND position_no < n - (3 - fold_no) * (n // 4)"""
