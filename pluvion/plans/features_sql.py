"""DuckDB reference queries for the feature engineering jobs."""

from pluvion.columns import ENCODED_FEATURES, SCALED_FEATURES
from pluvion.plans import shared_sql as shared
from pluvion.plans.exploration_sql import PAIR_CORRELATIONS
from pluvion.plans.shared_sql import FEATURES, LABELLED, STATION_WINDOW, format_each

_ONE_HOT = "('season_spring', 'season_summer', 'season_winter', 'rain_today_yes')"

CALENDAR_FEATURES = f"""
    SELECT obs_id, obs_date, year(obs_date)::INT AS year_no,
           ['Summer', 'Autumn', 'Winter', 'Spring'][month(obs_date) % 12 // 3 + 1] AS season, {shared.CALENDAR}
    FROM weather_obs"""
TEMPERATURE_FEATURES = f"SELECT obs_id, {shared.TEMPERATURE} FROM weather_obs"
HUMIDITY_PRESSURE_FEATURES = (
    f"SELECT obs_id, {shared.HUMIDITY_PRESSURE} FROM weather_obs"
)
WIND_FEATURES = f"SELECT obs_id, {shared.WIND} FROM weather_obs"
INTERACTION_FEATURES = f"SELECT obs_id, {shared.INTERACTIONS} FROM weather_obs"

LAG_FEATURES = f"SELECT obs_id, station, obs_date, {shared.LAGS} FROM weather_obs"
BACKFILLED_LAG_FEATURES = (
    f"SELECT obs_id, station, obs_date, {shared.BACKFILL} FROM ({LAG_FEATURES})"
)
REFRESHED_LAG_FEATURES = f"""
    SELECT obs_id, station, obs_date, {shared.LAGS},
           CASE WHEN received_at >= '2017-03-18' THEN 'inserted'
                WHEN max(received_at) OVER ({STATION_WINDOW} ROWS 7 PRECEDING) >= '2017-03-18' THEN 'refreshed'
                ELSE 'kept' END AS origin
    FROM weather_obs"""

NEXT_MAXIMA = f"""
    SELECT obs_id, station, obs_date, max_temp, lead(max_temp) OVER ({STATION_WINDOW}) AS next_day_max_temp,
           (lead(obs_date) OVER ({STATION_WINDOW}) - obs_date)::INT AS days_ahead
    FROM weather_obs QUALIFY next_day_max_temp NOT NULL"""

ENCODED_CATEGORIES = f"""
    WITH {LABELLED}
    SELECT obs_id, station, {shared.INDICATORS}, avg(label) OVER (PARTITION BY station) AS station_rainrate, label
    FROM labelled"""

OUT_OF_FOLD_RATES = f"""
    WITH {LABELLED},
    folded AS (SELECT *, (((obs_date - DATE '1970-01-01') % 5 + 5) % 5)::INT AS fold_no FROM labelled)
    SELECT obs_id, station, label, fold_no,
           (SELECT count(*) FROM folded o WHERE o.station = r.station AND o.fold_no <> r.fold_no) AS n_other,
           coalesce((SELECT avg(label) FROM folded o WHERE o.station = r.station AND o.fold_no <> r.fold_no),
                    (SELECT avg(label) FROM folded o WHERE o.fold_no <> r.fold_no)) AS station_rainrate
    FROM folded r"""

_STANDARDIZED = """({0} - (SELECT avg({0}) FROM train))
    / (SELECT ifnull(nullif(stddev_pop({0}), 0), 1) FROM train) AS {0}"""
STANDARDIZED_FEATURES = f"""
    WITH {shared.SCORABLE}, train AS (FROM usable WHERE obs_date < '2017-01-01')
    SELECT obs_id, if(obs_date < '2017-01-01', 'train', 'test') AS split_name, {format_each(_STANDARDIZED, SCALED_FEATURES)},
           {format_each("{0}", ENCODED_FEATURES)}, station_rainrate, label
    FROM usable"""

FEATURE_TABLE = f"WITH {FEATURES} FROM features"

_FEATURE_CELLS = "(UNPIVOT features ON COLUMNS(* EXCLUDE (obs_id, station, obs_date)) INTO NAME feature VALUE x)"

FEATURE_CORRELATIONS = f"""
    WITH {FEATURES},
    cells AS (FROM {_FEATURE_CELLS} WHERE NOT regexp_matches(feature, 'lag|roll') AND feature NOT IN {_ONE_HOT})
    {PAIR_CORRELATIONS}"""

FEATURE_INVENTORY = f"""
    WITH {FEATURES},
    types AS (UNPIVOT (SELECT DISTINCT typeof(COLUMNS(*)) AS "\\0" FROM features)
              ON COLUMNS(*) INTO NAME feature VALUE kind),
    listed AS (
        SELECT feature, if(kind = 'INTEGER', 'int', 'double') AS type_name,
               if(feature IN {_ONE_HOT}, 0.5, stddev_samp(x)) AS std_value,
               CASE WHEN regexp_matches(feature, 'lag|roll') THEN 'history'
                    WHEN regexp_matches(feature, 'sin|cos|month|(^|_)day|week|quarter|season') THEN 'calendar'
                    WHEN regexp_matches(feature, 'temp|wind_chill|heat_index|dew_point') THEN 'temperature'
                    WHEN regexp_matches(feature, 'humid|^rain') THEN 'moisture'
                    WHEN regexp_matches(feature, 'pressure') THEN 'pressure'
                    WHEN regexp_matches(feature, 'wind|storm') THEN 'wind'
                    WHEN regexp_matches(feature, 'cloud|sun') THEN 'sky'
                    WHEN regexp_matches(feature, 'interact|product|score|station') THEN 'interaction'
                    ELSE 'other' END AS family
        FROM {_FEATURE_CELLS} JOIN types USING (feature) WHERE feature <> 'label' GROUP BY feature, kind)
    SELECT *, count(*) OVER (PARTITION BY family)::INT AS family_size FROM listed"""

SEQUENCE_WINDOWS = f"""
    WITH {FEATURES}
    SELECT obs_id, station, obs_date, max_temp AS target_max_temp, label,
           list([code, month_sin, month_cos, day_sin, day_cos, min_temp, max_temp, temp_range, rainfall,
                 rain_today_bin, humidity_3pm, humidity_change, pressure_3pm, pressure_change, wind_gust_speed,
                 wind_speed_mean, rainfall_roll7, max_temp_roll7, humidity_3pm_roll7, storm_flag])
               OVER ({STATION_WINDOW} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS history
    FROM (SELECT *, dense_rank() OVER (ORDER BY station) - 1 AS code FROM features) QUALIFY len(history) = 7"""
