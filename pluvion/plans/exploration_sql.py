"""DuckDB reference queries for the exploration jobs."""

from pluvion.columns import CATEGORICAL_FIELDS, MEASURES, REPORT_TYPES
from pluvion.plans.shared_sql import LABELLED, format_each

_COUNTS = """count(*) AS n_rows, count(rain_tomorrow) AS n_labelled, count(*) FILTER (rain_tomorrow = 'Yes') AS n_wet,
    100 * n_wet / nullif(n_labelled, 0) AS rate_pct"""
_MEASURE_VALUES = (
    f"(UNPIVOT weather_obs ON {format_each('{0}', MEASURES)} INTO NAME feature VALUE x)"
)
_COLUMN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{data_type}' AS type_name, count({name}) AS n_filled,
               count(*) - count({name}) AS n_missing, count(DISTINCT {name}) AS n_distinct FROM weather_obs"""
    for name, data_type in REPORT_TYPES.items()
)

COLUMN_PROFILE = f"""
    SELECT *, 100 * n_missing / (n_filled + n_missing) AS missing_pct,
           CASE WHEN missing_pct > 30 THEN 'high' WHEN missing_pct > 10 THEN 'medium'
                WHEN missing_pct > 0 THEN 'low' ELSE 'none' END AS band,
           row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS rank_no
    FROM ({_COLUMN_COUNTS})"""

CLASS_BALANCE = f"""
    WITH {LABELLED}, totals AS (SELECT count(*) AS n, sum(label) AS wet FROM labelled)
    SELECT label, count(*) AS n_rows, 100 * n_rows / n AS share_pct, n / (2 * n_rows) AS balanced_weight,
           if(label = 1, 0.75::DOUBLE * (n - wet) / wet, 1) AS sequence_weight
    FROM labelled, totals GROUP BY label, n, wet"""

RAIN_RATE_BY_CATEGORY = f"""
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY rate_pct DESC NULLS LAST, category)::INT AS rank_no
    FROM (SELECT column_name, category, {_COUNTS}
          FROM (UNPIVOT weather_obs ON {format_each("{0}", CATEGORICAL_FIELDS)} INTO NAME column_name VALUE category)
          GROUP BY column_name, category)"""

RAIN_RATE_BY_PERIOD = format_each(
    f"SELECT '{{0}}' AS grain, {{0}}(obs_date)::INT AS period_no, {_COUNTS} FROM weather_obs GROUP BY period_no",
    ("month", "year"),
    " UNION ALL ",
)

WETTEST_STATIONS = f"""
    SELECT station, row_number() OVER (ORDER BY rate_pct DESC, station)::INT AS rank_no, n_labelled, n_wet, rate_pct,
           CASE WHEN rate_pct > 35 THEN 'high' WHEN rate_pct > 25 THEN 'medium' ELSE 'low' END AS band,
           avg(rate_pct) OVER () AS mean_station_pct
    FROM (SELECT station, {_COUNTS} FROM weather_obs GROUP BY station) WHERE n_labelled > 0 QUALIFY rank_no <= 15"""

MEASURE_SUMMARY = f"""
    SELECT feature, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
           max(x) AS max_value
    FROM (SELECT {format_each("{0}", MEASURES)}, max_temp - min_temp AS temp_range, (max_temp + min_temp) / 2 AS temp_mean,
                 temp_3pm - temp_9am AS temp_diff FROM weather_obs)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(*))) GROUP BY feature"""

HISTOGRAMS_BY_CLASS = f"""
    WITH cells AS (SELECT feature, rain_tomorrow AS outcome, x FROM {_MEASURE_VALUES} WHERE outcome IN ('Yes', 'No')),
    ranges AS (
        SELECT feature, outcome, count(*) AS n, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
               max(x) + if(min(x) = max(x), 0.5, 0) AS hi, (hi - lo) / 40 AS width
        FROM cells GROUP BY feature, outcome),
    binned AS (
        SELECT feature, outcome, least(39, floor((x - lo) * 40 / (hi - lo)))::INT AS bin_no, count(*) AS n_bin
        FROM cells JOIN ranges USING (feature, outcome) GROUP BY ALL)
    SELECT feature, outcome, bin_no, lo + bin_no * width AS bin_lo, bin_lo + width AS bin_hi,
           coalesce(n_bin, 0) AS n_values, n_values / (n * width) AS density
    FROM (SELECT *, unnest(range(40))::INT AS bin_no FROM ranges) LEFT JOIN binned USING (feature, outcome, bin_no)"""

PAIR_CORRELATIONS = """
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS n_pairs,
           if(isfinite(corr(a.x, b.x)), corr(a.x, b.x), NULL) AS correlation
    FROM cells a JOIN cells b ON a.obs_id = b.obs_id AND a.feature < b.feature GROUP BY 1, 2"""

MEASURE_CORRELATIONS = f"""
    WITH cells AS (SELECT obs_id, feature, x FROM weather_obs
                   UNPIVOT INCLUDE NULLS (x FOR feature IN ({format_each("{0}", MEASURES)})))
    {PAIR_CORRELATIONS}"""

HEADLINE_FIGURES = f"""
    SELECT count(*) AS n_rows, count(DISTINCT station) AS n_stations, min(obs_date) AS first_date,
           max(obs_date) AS last_date, 23 * count(*) - {format_each("count({0})", REPORT_TYPES, " - ")} AS missing_cells,
           100 * missing_cells / (23 * n_rows) AS missing_pct, count(rain_tomorrow) AS n_labelled,
           100 * avg((rain_tomorrow = 'Yes')::INT) AS wet_pct,
           (SELECT avg(rate_pct) FROM (SELECT {_COUNTS} FROM weather_obs GROUP BY station)) AS mean_station_pct,
           avg(max_temp) AS max_temp_mean, median(max_temp) AS max_temp_median
    FROM weather_obs"""
