"""DuckDB reference queries for the ingestion jobs."""

from pluvion.columns import (
    WIND_DIRECTION_FIELDS,
    MEASURES,
    REPORT_TYPES,
    TEXT_FIELDS,
    WEATHER_FIELDS,
)
from pluvion.plans.shared_sql import COMPASS_POINTS, format_each

_FIELD = """("([^"]|"")*"|[^",]*)"""
_SLOTS = {name: f"cells[{index}]" for index, name in enumerate(REPORT_TYPES, 1)}
_TYPED = ", ".join(
    f"if(status = 'ok', try_cast({_SLOTS[name]} AS {dtype}), NULL) AS {name}"
    for name, dtype in REPORT_TYPES.items()
)

VALIDATED_LINES = rf"""
    lines AS (SELECT DISTINCT file_name, line_no, regexp_replace(line_text, '\r\z', '') AS line FROM weather_lines),
    split AS (
        SELECT *, list_transform(regexp_extract_all(line || ',', '{_FIELD},', 1),
                  lambda f: nullif(nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), ''), 'NA')) AS cells
        FROM lines),
    judged AS (
        SELECT *, CASE
            WHEN line_no = 1 OR line IS NULL OR line = '' THEN 'skipped'
            WHEN NOT regexp_full_match(line || ',', '({_FIELD},){{23}}') THEN 'bad_shape'
            WHEN cells[2] IS NULL OR cells[1] IS NULL OR length(cells[1]) <> 10
                 OR try_cast(cells[1] AS DATE)::VARCHAR IS DISTINCT FROM cells[1] THEN 'bad_key'
            WHEN list_bool_or(list_transform([{", ".join(_SLOTS[name] for name in MEASURES)}],
                 lambda c: NOT regexp_full_match(c, '-?[0-9]+(\.[0-9]+)?'))) THEN 'bad_number'
            ELSE 'ok' END AS status
        FROM split),
    parsed AS (SELECT file_name, line_no, status, {_TYPED} FROM judged)"""

PARSED_LINES = f"WITH {VALIDATED_LINES} FROM parsed WHERE status <> 'skipped'"

LATEST_CORRECTIONS = """winners AS (
    FROM obs_corrections WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY station, obs_date ORDER BY issued_at DESC, correction_id DESC) = 1)"""

CORRECTED_STATION_DAYS = f"""
    WITH {LATEST_CORRECTIONS},
    days AS (FROM weather_obs QUALIFY obs_id = min(obs_id) OVER (PARTITION BY station, obs_date))
    SELECT station, obs_date, correction_id,
           CASE WHEN correction_id IS NULL THEN 'kept' WHEN obs_id IS NULL THEN 'inserted' ELSE 'updated' END AS origin,
           {format_each("if(correction_id IS NULL, d.{0}, w.{0}) AS {0}", WEATHER_FIELDS)}
    FROM days d FULL JOIN winners w USING (station, obs_date) WHERE change_kind IS DISTINCT FROM 'delete'"""

STATION_DIRECTORY = """
    SELECT coalesce(a.station, s.station) AS station, station_code, s.station NOT NULL AS is_listed, lat, lon,
           coalesce(n_reports, 0) AS n_reports, coalesce(n_days, 0) AS n_days, first_date, last_date
    FROM (SELECT station, row_number() OVER (ORDER BY station) - 1 AS station_code, count(*) AS n_reports,
                 count(DISTINCT obs_date) AS n_days, min(obs_date) AS first_date, max(obs_date) AS last_date
          FROM weather_obs GROUP BY station) a
    FULL JOIN stations s ON a.station = s.station"""

VIOLATIONS = f"""
    SELECT obs_id, station, obs_date, field_name, if(number_value < lo, 'below_range', 'above_range') AS problem,
           number_value, NULL::VARCHAR AS text_value
    FROM (UNPIVOT weather_obs ON {format_each("{0}", MEASURES)} INTO NAME field_name VALUE number_value)
    JOIN feature_catalog ON feature = field_name WHERE number_value NOT BETWEEN lo AND hi
    UNION ALL
    SELECT obs_id, station, obs_date, field_name, 'unknown_text', NULL, text_value
    FROM (UNPIVOT weather_obs ON {format_each("{0}", TEXT_FIELDS)} INTO NAME field_name VALUE text_value)
    WHERE NOT list_contains(if(field_name IN {WIND_DIRECTION_FIELDS}, {COMPASS_POINTS}, ['Yes', 'No']), text_value)"""
