"""DuckDB reference queries for the cleaning jobs."""

from pluvion.columns import CATEGORICAL_FIELDS, MEASURES, WEATHER_FIELDS
from pluvion.plans.shared_sql import CLEANED, IMPUTED_FIELDS, format_each, fill_values

CLEAN_REPORTS = f"WITH {CLEANED} FROM cleaned"

_FIELD_GAPS = " UNION ALL ".join(
    f"""SELECT '{field}' AS field_name, (SELECT count(*) - count({field}) FROM weather_obs) AS missing_raw,
               sum(n - known)::BIGINT AS missing_labelled, missing_labelled > 0.4 * sum(n) AS is_dropped,
               sum(if(known = 0, n, 0))::BIGINT AS unfilled,
               (SELECT {field if field in MEASURES else "NULL"}::DOUBLE FROM fallback) AS number,
               (SELECT {field if field in CATEGORICAL_FIELDS else "NULL"}::VARCHAR FROM fallback) AS word
        FROM (SELECT count(*) AS n, count({field}) AS known FROM labelled GROUP BY station)"""
    for field in WEATHER_FIELDS
)

MISSING_CELL_AUDIT = f"""
    WITH {CLEANED}
    SELECT field_name, missing_raw, missing_labelled, is_dropped,
           if(is_dropped, 0, missing_labelled - unfilled) AS filled_by_station,
           if(is_dropped, 0, unfilled) AS filled_globally, if(is_dropped, NULL, number) AS fallback_number,
           if(is_dropped, NULL, word) AS fallback_text
    FROM ({_FIELD_GAPS})"""

REPORTS_FILLED_FROM_EARLIER_PERIOD = f"""
    WITH early AS (FROM weather_obs WHERE obs_date < '2017-01-01'), {fill_values("early")}
    SELECT obs_id, station, obs_date, {format_each("coalesce(r.{0}, s.{0}, f.{0}) AS {0}", IMPUTED_FIELDS)},
           {format_each("(r.{0} IS NULL AND f.{0} NOT NULL)::INT", IMPUTED_FIELDS, " + ")} AS n_imputed
    FROM weather_obs r LEFT JOIN station_fill s USING (station), fallback f"""
