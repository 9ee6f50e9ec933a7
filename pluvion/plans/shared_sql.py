"""Common table expressions for the ``*_sql`` modules.

Those modules state in plain DuckDB SQL what the jobs beside them return, with no regard for scale. They
share only column names with the jobs, so the tests can use them as an independent check.
"""

from pluvion.columns import (
    CATEGORICAL_FIELDS,
    CORE_MEASURES,
    WIND_DIRECTION_FIELDS,
    MEASURES,
    MODEL_FEATURES,
)


def format_each(template: str, names, separator: str = ", ") -> str:
    """The template once for every name, which stands for ``{0}``."""
    return separator.join(template.format(name) for name in names)


COMPASS_POINTS = "['N','NNE','NE','ENE','E','ESE','SE','SSE','S','SSW','SW','WSW','W','WNW','NW','NNW']"
ANGLE_TEMPLATE = (
    "radians(22.5 * coalesce(list_position(" + COMPASS_POINTS + ", {0}) - 1, 0))"
)
PARSE_NUMBER_TEMPLATE = (
    r"CASE WHEN regexp_full_match({0}, '-?[0-9]+(\.[0-9]+)?') THEN {0}::DOUBLE END"
)
STATION_WINDOW = "PARTITION BY station ORDER BY obs_date, obs_id"
LAGGED_MEASURES = ("rainfall", "humidity_3pm", "max_temp", "min_temp")
LAG_COLUMNS = [
    f"{name}_{kind}"
    for name in LAGGED_MEASURES
    for kind in ("lag1", "lag2", "lag7", "roll3", "roll7")
]
IMPUTED_FIELDS = (*MEASURES, *CATEGORICAL_FIELDS)

LABELLED = "labelled AS (SELECT *, (rain_tomorrow = 'Yes')::INT AS label FROM weather_obs WHERE rain_tomorrow NOT NULL)"
RATES = f"{LABELLED}, rates AS (SELECT station, avg(label) AS station_rainrate FROM labelled GROUP BY station)"

CALENDAR = """month(obs_date)::INT AS month_no, dayofyear(obs_date)::INT AS day_of_year,
    weekofyear(obs_date)::INT AS week_of_year, quarter(obs_date)::INT AS quarter_no,
    sin(2 * pi() * month_no / 12) AS month_sin, cos(2 * pi() * month_no / 12) AS month_cos,
    sin(2 * pi() * day_of_year / 365) AS day_sin, cos(2 * pi() * day_of_year / 365) AS day_cos"""
TEMPERATURE = (
    "max_temp - min_temp AS temp_range, (max_temp + min_temp) / 2 AS temp_mean, "
    + format_each(
        """CASE WHEN wind_speed_{0} >= 0 THEN 13.12 + 0.6215 * temp_{0} + (0.3965 * temp_{0} - 11.37)
       * pow(wind_speed_{0}, 0.16) END AS wind_chill_{0}""",
        ("9am", "3pm"),
    )
)
TEMPERATURE += ", temp_3pm - temp_9am AS temp_diff"
HUMIDITY_PRESSURE = format_each(
    "{0}_3pm - {0}_9am AS {0}_change, ({0}_9am + {0}_3pm) / 2 AS {0}_mean",
    ("humidity", "pressure"),
)
HUMIDITY_PRESSURE += ", " + format_each(
    """temp_{0} - (100 - humidity_{0}) / 5 AS dew_point_{0},
       CASE WHEN temp_{0} > -237.7 THEN temp_{0} - 4
            + 0.33 * humidity_{0} / 100 * 6.105 * exp(17.27 * temp_{0} / (237.7 + temp_{0})) END AS heat_index_{0}""",
    ("9am", "3pm"),
)
WIND = f"""{format_each(f"sin({ANGLE_TEMPLATE}) AS {{0}}_sin, cos({ANGLE_TEMPLATE}) AS {{0}}_cos", WIND_DIRECTION_FIELDS)},
    wind_speed_3pm - wind_speed_9am AS wind_speed_change, (wind_speed_9am + wind_speed_3pm) / 2 AS wind_speed_mean,
    coalesce(wind_gust_speed > 60, false)::INT AS storm_flag"""
INTERACTIONS = """coalesce(rain_today = 'Yes', false)::INT AS rain_today_bin,
    0.002 * (humidity_9am + humidity_3pm) + 0.25 * rain_today_bin + 0.35 * CASE
        WHEN pressure_9am + pressure_3pm < 1980 THEN 1 WHEN pressure_9am + pressure_3pm > 2080 THEN 0
        ELSE (2080 - pressure_9am - pressure_3pm) / 100 END AS rain_risk_score,
    (cloud_9am + cloud_3pm) / 2 AS cloud_mean, (humidity_9am + humidity_3pm) / 2 * cloud_mean AS humidity_cloud_product,
    (humidity_9am + humidity_3pm) * (max_temp + min_temp) / 4 AS temp_humidity_interact,
    coalesce(sunshine < 4, false)::INT AS low_sunshine"""
INDICATORS = """(month(obs_date) BETWEEN 9 AND 11)::INT AS season_spring,
    (month(obs_date) NOT BETWEEN 3 AND 11)::INT AS season_summer,
    (month(obs_date) BETWEEN 6 AND 8)::INT AS season_winter,
    coalesce(rain_today = 'Yes', false)::INT AS rain_today_yes"""
LAGS = format_each(
    f"""lag({{0}}, 1) OVER ({STATION_WINDOW}) AS {{0}}_lag1, lag({{0}}, 2) OVER ({STATION_WINDOW}) AS {{0}}_lag2,
        lag({{0}}, 7) OVER ({STATION_WINDOW}) AS {{0}}_lag7,
        avg({{0}}) OVER ({STATION_WINDOW} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS {{0}}_roll3,
        avg({{0}}) OVER ({STATION_WINDOW} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS {{0}}_roll7""",
    LAGGED_MEASURES,
)
BACKFILL = format_each(
    """coalesce(first_value({0} IGNORE NULLS) OVER (
           ORDER BY station, obs_date, obs_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0) AS {0}""",
    LAG_COLUMNS,
)
DERIVED_MEASURES = """max_temp - min_temp AS temp_range, (humidity_9am + humidity_3pm) / 2 AS humidity_mean,
    pressure_3pm - pressure_9am AS pressure_change"""
_ENCODED = f"""sin(2 * pi() * month_no / 12) AS month_sin, cos(2 * pi() * month_no / 12) AS month_cos,
    sin({ANGLE_TEMPLATE.format("wind_dir_3pm")}) AS wind_dir_3pm_sin, cos({ANGLE_TEMPLATE.format("wind_dir_3pm")}) AS wind_dir_3pm_cos,
    coalesce(rain_today = 'Yes', false)::DOUBLE AS rain_today_bin"""

SCORABLE = f"""{RATES},
    scorable AS (
        SELECT *, (rain_tomorrow = 'Yes')::INT AS label, month(obs_date) AS month_no, {DERIVED_MEASURES}, {_ENCODED}
        FROM weather_obs JOIN rates USING (station) WHERE {format_each("{0} NOT NULL", CORE_MEASURES, " AND ")}),
    usable AS (FROM scorable WHERE label NOT NULL)"""


def fill_values(fitted: str) -> str:
    """``station_fill`` and ``fallback``: the medians and modes of a table of reports."""
    mode = "list_sort(list_transform(map_entries(histogram({0})), lambda e: (-e.value::BIGINT, e.key)))[1][2] AS {0}"
    typical = f"{format_each('median({0}) AS {0}', MEASURES)}, {format_each(mode, CATEGORICAL_FIELDS)}"
    return f"""station_fill AS (SELECT station, {typical} FROM {fitted} GROUP BY station),
        fallback AS (SELECT {typical} FROM (
            SELECT {format_each("coalesce(r.{0}, s.{0}) AS {0}", IMPUTED_FIELDS)}
            FROM {fitted} r JOIN station_fill s USING (station)))"""


CLEANED = f"""{RATES}, {fill_values("labelled")},
    kept AS (SELECT {format_each("5 * count({0}) >= 3 * count(*) AS {0}", IMPUTED_FIELDS)} FROM labelled),
    cleaned AS (
        SELECT obs_id, station, obs_date, rain_tomorrow,
               {format_each("CASE WHEN k.{0} THEN coalesce(r.{0}, s.{0}, f.{0}) END AS {0}", IMPUTED_FIELDS)}
        FROM labelled r JOIN station_fill s USING (station), fallback f, kept k)"""

FEATURES = f"""{CLEANED},
    derived AS (
        SELECT *, {CALENDAR}, {TEMPERATURE}, {HUMIDITY_PRESSURE}, {WIND}, {INTERACTIONS}, {INDICATORS}, {LAGS},
               lead(max_temp) OVER ({STATION_WINDOW}) AS next_day_max_temp, (rain_tomorrow = 'Yes')::INT AS label
        FROM cleaned JOIN rates USING (station)),
    features AS (
        SELECT * EXCLUDE (rain_tomorrow, {format_each("{0}", CATEGORICAL_FIELDS)}) REPLACE (
            {BACKFILL}, if(sunshine NOT NULL, low_sunshine, NULL) AS low_sunshine,
            if(wind_gust_speed NOT NULL, storm_flag, NULL) AS storm_flag)
        FROM derived QUALIFY next_day_max_temp NOT NULL)"""


def scenarios(source: str) -> str:
    """``scenarios``: the model features of a table with ``station``, month, direction, rain and overrides."""
    measure = """coalesce(list_filter(overrides, lambda o: o.feature = '{0}' AND o.amount NOT NULL)[-1].amount,
                          (SELECT baseline FROM feature_catalog WHERE feature = '{0}')) AS {0}"""
    counted = f"o.feature IN {CORE_MEASURES} AND o.amount NOT NULL"
    return f"""{RATES}, scenarios AS (SELECT *, {DERIVED_MEASURES}, {_ENCODED} FROM (
        SELECT s.* EXCLUDE (overrides), {format_each(measure, CORE_MEASURES)},
               coalesce(len(overrides) - len(list_filter(overrides, lambda o: {counted})), 0)::INT AS n_skipped,
               coalesce(r.station_rainrate, (SELECT avg(label) FROM labelled)) AS station_rainrate
        FROM {source} s LEFT JOIN rates r USING (station)))"""


def feature_value(name: str, row: str = "r") -> str:
    """The row's value of the model feature that a column names."""
    return (
        f"CASE {name} "
        + " ".join(
            f"WHEN '{feature}' THEN {row}.{feature}" for feature in MODEL_FEATURES
        )
        + " END"
    )


def tree_scores_sql(rows: str, keys: str, model: str, depth: int = 4) -> str:
    """A subquery with the keys, the ``raw`` score and the ``prob`` of a tree model up to the given depth."""
    steps = " ".join(
        f"""LEFT JOIN nodes n{level + 1} ON n{level + 1}.tree_no = n{level}.tree_no AND n{level + 1}.node_no
            = 2 * n{level}.node_no + (r.x[n{level}.slot] >= n{level}.threshold)::INT"""
        for level in range(depth)
    )
    leaf = format_each("coalesce(n{0}.leaf_value, 0)", range(depth + 1), " + ")
    return f"""(WITH nodes AS (
            SELECT tree_no, node_no, list_position({list(MODEL_FEATURES)}, feature) AS slot, threshold, leaf_value
            FROM model_nodes WHERE model_name = '{model}')
        SELECT {keys}, sum({leaf}) AS raw, 1 / (1 + exp(-raw)) AS prob
        FROM (SELECT {keys}, [{format_each("{0}", MODEL_FEATURES)}] AS x FROM {rows}) r
        JOIN nodes n0 ON n0.node_no = 1 {steps} GROUP BY {keys})"""


def linear_scores(rows: str, keys: str, model: str, steps_back: str = "0") -> str:
    """A subquery with the keys, the ``raw`` score and the ``prob`` of a linear model."""
    return f"""(SELECT {keys}, any_value(i.center) + any_value(i.spread) * (any_value(i.weight)
               + sum(t.weight * ({feature_value("t.feature")} - t.center) / t.spread ORDER BY t.feature)) AS raw,
               1 / (1 + exp(-raw)) AS prob
        FROM {rows} r
        JOIN model_terms t ON t.model_name = '{model}' AND t.feature <> 'intercept' AND t.steps_back = {steps_back}
        JOIN model_terms i ON i.model_name = '{model}' AND i.feature = 'intercept' GROUP BY {keys})"""


def rain_scores_sql(rows: str, keys: str) -> str:
    """A subquery with the keys, ``model_name`` and ``prob`` for both saved rain models."""
    return f"""(SELECT 'rain_boost' AS model_name, * FROM {tree_scores_sql(rows, keys, "rain_boost")}
        UNION ALL SELECT 'rain_logit', * FROM {linear_scores(rows, keys, "rain_logit")})"""


def classification_metrics_sql(rows: str, group: str, call: str = "prob > 0.5") -> str:
    """A subquery with all classification measures of ``prob`` against ``label``; ROC-AUC comes from mid-ranks."""
    return f"""(SELECT {group}, count(*) AS n_rows,
            count(*) FILTER (NOT called AND label = 0) AS tn, count(*) FILTER (called AND label = 0) AS fp,
            count(*) FILTER (NOT called AND label = 1) AS fn, count(*) FILTER (called AND label = 1) AS tp,
            (tp + tn) / n_rows AS accuracy, if(tp = 0, 0, tp / (tp + fp)) AS precision_score,
            if(tp = 0, 0, tp / (tp + fn)) AS recall_score, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_score,
            (sum(label * mid_rank) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS roc_auc,
            avg((prob - label) ** 2) AS brier_score,
            -avg(ln(greatest(if(label = 1, prob, 1 - prob), 2 ** -52))) AS log_loss
        FROM (SELECT *, {call} AS called, rank() OVER (PARTITION BY {group} ORDER BY prob)
                     + (count(*) OVER (PARTITION BY {group}, prob) - 1) / 2 AS mid_rank FROM {rows})
        GROUP BY {group})"""
