"""DuckDB reference queries for the what-if jobs."""

from pluvion.columns import CORE_MEASURES
from pluvion.plans.shared_sql import (
    DERIVED_MEASURES,
    format_each,
    feature_value,
    rain_scores_sql,
    scenarios,
    tree_scores_sql,
)

_VERDICT_EXPR = "if(prob >= 0.5, 'rain', 'dry') AS verdict"
_REQUESTS = scenarios("scenario_requests")


def override_feature_sql(source: str) -> str:
    """Build a subquery that sets the measure named by ``feature`` to ``feature_value`` and recomputes derived measures."""
    override_exprs = format_each(
        "if(feature = '{0}', feature_value, {0}) AS {0}", CORE_MEASURES
    )
    return f"(SELECT * REPLACE ({DERIVED_MEASURES}) FROM (SELECT * REPLACE ({override_exprs}) FROM {source}))"


def _baseline_comparison_sql(source: str, key: str) -> str:
    variants_sql = f"""(SELECT * REPLACE (if(plain, [], overrides) AS overrides)
                FROM {source}, (VALUES (true), (false)) v(plain))"""
    return f"""
        WITH {scenarios(variants_sql)}, chances AS {rain_scores_sql("scenarios", f"{key}, plain, n_skipped")}
        SELECT {key}, model_name, prob AS prob_rain, base_prob, prob - base_prob AS prob_change, {_VERDICT_EXPR}, n_skipped
        FROM chances JOIN (SELECT {key}, model_name, prob AS base_prob FROM chances WHERE plain)
        USING ({key}, model_name) WHERE NOT plain"""


REQUEST_SCORES = _baseline_comparison_sql("scenario_requests", "request_id")

PRESET_COMPARISON = f"""
    SELECT * EXCLUDE (model_name), printf('%.1f%%', 100 * prob_rain) AS prob_text
    FROM ({_baseline_comparison_sql("(SELECT *, NULL::VARCHAR AS station FROM scenario_presets)", "preset")})
    WHERE model_name = 'rain_boost'"""

MODEL_INPUTS = f"""
    WITH {_REQUESTS},
    expected AS (SELECT model_name, feature FROM model_terms UNION SELECT model_name, feature FROM model_nodes)
    SELECT request_id, model_name, list(feature ORDER BY feature) AS feature_names,
           list({feature_value("feature")} ORDER BY feature) AS feature_values
    FROM scenarios r, expected
    WHERE model_name IN ('rain_logit', 'rain_boost', 'temp_boost') AND feature NOT IN ('intercept', 'leaf')
    GROUP BY 1, 2"""

FEATURE_SWEEPS = f"""
    WITH {_REQUESTS},
    points AS (
        SELECT s.*, feature, k::INT AS point_no, lo + k * (hi - lo) / 79 AS feature_value
        FROM scenarios s, feature_catalog, range(80) p(k)
        WHERE feature IN ('max_temp', 'humidity_3pm', 'min_temp', 'humidity_9am', 'pressure_3pm'))
    SELECT request_id, feature, point_no, feature_value, prob AS prob_rain,
           if(max_by(prob, point_no) OVER curve > min_by(prob, point_no) OVER curve, 'up', 'down') AS trend
    FROM {tree_scores_sql(override_feature_sql("points"), "request_id, feature, point_no, feature_value", "rain_boost")}
    WINDOW curve AS (PARTITION BY request_id, feature)"""

TEMPERATURE_HUMIDITY_GRID = f"""
    WITH {_REQUESTS},
    steps AS (SELECT feature, k::INT AS k, lo + k * (hi - lo) / 39 AS x FROM feature_catalog, range(40) p(k)),
    points AS (
        SELECT s.* REPLACE (h.x AS humidity_3pm), t.feature, t.x AS feature_value, h.k AS humidity_step, t.k
        FROM scenarios s, steps h, steps t WHERE h.feature = 'humidity_3pm' AND t.feature = 'max_temp')
    SELECT request_id, humidity_step, humidity_3pm, probs, n_wet,
           list_filter(range(1, 40), lambda k: (probs[k] >= 0.5) <> (probs[k + 1] >= 0.5))::INT[] AS boundary_steps
    FROM (SELECT request_id, humidity_step, humidity_3pm, list(prob ORDER BY k) AS probs,
                 (count(*) FILTER (prob >= 0.5))::INT AS n_wet
          FROM {tree_scores_sql(override_feature_sql("points"), "request_id, humidity_step, humidity_3pm, k", "rain_boost")}
          GROUP BY 1, 2, 3)"""

TORNADO = f"""
    WITH {_REQUESTS},
    points AS (
        SELECT r.*, feature, side, {feature_value("feature")} + side * ((hi - lo) / 6) AS moved,
               CASE side WHEN -1 THEN greatest(lo, moved) WHEN 1 THEN least(hi, moved) ELSE moved END AS feature_value
        FROM scenarios r, feature_catalog, range(-1, 2) s(side) WHERE feature IN {CORE_MEASURES}),
    bars AS (
        SELECT request_id, feature, min_by(feature_value, side) AS low_value, max_by(feature_value, side) AS high_value,
               min_by(prob, side) AS prob_low, max_by(prob, side) AS prob_high, abs(prob_high - prob_low) AS swing,
               if(prob_high >= prob_low, 'up', 'down') AS trend, min_by(prob, abs(side)) AS prob_rain
        FROM {tree_scores_sql(override_feature_sql("points"), "request_id, feature, side, feature_value", "rain_boost")} GROUP BY 1, 2)
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY swing DESC, feature)::INT AS rank_no
    FROM bars QUALIFY rank_no <= 10"""

_STATION_PROBABILITIES = f"""{scenarios("(FROM scenario_presets, stations)")},
    chances AS (SELECT *, round_even(prob, 3) AS prob_rain
                FROM {rain_scores_sql("scenarios", "preset, station, lat, lon")})"""

STATION_MAP = f"""
    WITH {_STATION_PROBABILITIES} SELECT preset, model_name, station, lat, lon, prob_rain, {_VERDICT_EXPR} FROM chances"""

NETWORK_SUMMARY = f"""
    WITH {_STATION_PROBABILITIES}
    SELECT preset, model_name, count(*) AS n_stations, count(*) FILTER (prob_rain >= 0.5) AS n_wet,
           avg(prob_rain) AS mean_prob, first(station ORDER BY prob_rain DESC, station) AS wettest_station,
           max(prob_rain) AS wettest_prob, first(station ORDER BY prob_rain, station) AS driest_station,
           min(prob_rain) AS driest_prob, first(prob ORDER BY station) AS headline_prob
    FROM chances GROUP BY 1, 2"""

STATION_RESULT_VIEWS = f"""
    WITH {_STATION_PROBABILITIES}
    SELECT preset, view_name, station, prob_rain, printf('%.1f%%', 100 * prob_rain) AS prob_text, {_VERDICT_EXPR},
           row_number() OVER (PARTITION BY preset, view_name ORDER BY prob_rain DESC, station) AS position_no
    FROM (SELECT *, unnest(['all', if(prob_rain >= 0.5, 'wet', 'dry')]) AS view_name FROM chances)
    WHERE model_name = 'rain_boost' AND regexp_matches(station, '(?i)port|^mount')"""
