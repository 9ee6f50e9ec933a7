"""SQL expressions for all features derived from a single report.

Training, scoring and what-if analysis share these definitions, so features are always computed the
same way and there is no training-serving skew.
"""

from __future__ import annotations

import re

from pluvion.columns import WIND_DIRECTION_FIELDS, WEATHER_FIELDS
from pluvion.functions.sql import quoted_list

# The 16 points of the compass, clockwise from north and 22.5 degrees apart.
COMPASS_POINTS = (
    "N",
    "NNE",
    "NE",
    "ENE",
    "E",
    "ESE",
    "SE",
    "SSE",
    "S",
    "SSW",
    "SW",
    "WSW",
    "W",
    "WNW",
    "NW",
    "NNW",
)
RAIN_LABEL_VALUES = ("Yes", "No")

# The months of each season in the southern hemisphere.
SEASON_MONTHS = {
    "Summer": (12, 1, 2),
    "Autumn": (3, 4, 5),
    "Winter": (6, 7, 8),
    "Spring": (9, 10, 11),
}

STORM_GUST_KMH = 60
LOW_SUNSHINE_HOURS = 4

IS_LABELLED = "rain_tomorrow IS NOT NULL"
LABEL = "CAST(rain_tomorrow = 'Yes' AS INT)"


def flag(condition: str) -> str:
    """Build an indicator expression: 1 if the condition is true, 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def daytime_mean(measure: str) -> str:
    """Build an expression for the mean of the 9am and 3pm readings."""
    return f"(({measure}_9am + {measure}_3pm) / 2)"


def daytime_change(measure: str) -> str:
    """Build an expression for the 3pm reading minus the 9am reading."""
    return f"({measure}_3pm - {measure}_9am)"


def cyclical_encoding(name: str, angle: str) -> dict[str, str]:
    """Encode an angle as sine and cosine, so that December is adjacent to January and NNW to N."""
    return {f"{name}_sin": f"sin({angle})", f"{name}_cos": f"cos({angle})"}


def compass_angle(direction: str) -> str:
    """Build an expression that converts a compass point to radians. Unrecognized values default to north."""
    return f"radians(22.5D * greatest(array_position(array({quoted_list(COMPASS_POINTS)}), {direction}) - 1, 0))"


def wind_chill(temp: str, speed: str) -> str:
    """Build the wind chill expression. Negative speeds yield null because their fractional power is not real."""
    power = f"pow({speed}, 0.16D)"
    return f"IF({speed} >= 0, 13.12D + 0.6215D * {temp} - 11.37D * {power} + 0.3965D * {temp} * {power}, NULL)"


def dew_point(temp: str, humidity: str) -> str:
    """Build an approximate dew point expression, using one degree per five percentage points of humidity."""
    return f"({temp} - (100 - {humidity}) / 5)"


def heat_index(temp: str, humidity: str) -> str:
    """Build the heat index expression, which is null at or below the singularity of the vapour pressure formula."""
    vapour_pressure = (
        f"{humidity} / 100 * 6.105D * exp(try_divide(17.27D * {temp}, 237.7D + {temp}))"
    )
    return f"IF({temp} > -237.7D, {temp} + 0.33D * ({vapour_pressure}) - 4, NULL)"


def _rain_risk_expr() -> str:
    """Build a heuristic rain risk score from humidity, low pressure and whether it rained today."""
    pressure = daytime_mean("pressure")
    # least and greatest skip nulls, so a missing pressure would otherwise be clamped to a bound.
    low_pressure = f"IF({pressure} IS NULL, NULL, least(greatest(1 - ({pressure} - 990) / 50, 0D), 1D))"
    return f"0.4D * {daytime_mean('humidity')} / 100 + 0.35D * {low_pressure} + 0.25D * {_RAINED_TODAY}"


_RAINED_TODAY = flag("rain_today = 'Yes'")
_TEMP_MEAN = "((max_temp + min_temp) / 2)"
_IN_SEASON = {
    season: f"month(obs_date) IN {months}" for season, months in SEASON_MONTHS.items()
}

PERIOD_EXPRS = {
    "year_no": "year(obs_date)",
    "season": "CASE "
    + " ".join(f"WHEN {cond} THEN '{season}'" for season, cond in _IN_SEASON.items())
    + " END",
}
CALENDAR_EXPRS = {
    "month_no": "month(obs_date)",
    "day_of_year": "dayofyear(obs_date)",
    "week_of_year": "weekofyear(obs_date)",
    "quarter_no": "quarter(obs_date)",
    **cyclical_encoding("month", "2 * pi() * month(obs_date) / 12"),
    **cyclical_encoding("day", "2 * pi() * dayofyear(obs_date) / 365"),
}
TEMPERATURE_EXPRS = {
    "temp_range": "(max_temp - min_temp)",
    "temp_mean": _TEMP_MEAN,
    "temp_diff": daytime_change("temp"),
    "wind_chill_9am": wind_chill("temp_9am", "wind_speed_9am"),
    "wind_chill_3pm": wind_chill("temp_3pm", "wind_speed_3pm"),
}
HUMIDITY_PRESSURE_EXPRS = {
    "humidity_change": daytime_change("humidity"),
    "humidity_mean": daytime_mean("humidity"),
    "pressure_change": daytime_change("pressure"),
    "pressure_mean": daytime_mean("pressure"),
    "dew_point_9am": dew_point("temp_9am", "humidity_9am"),
    "dew_point_3pm": dew_point("temp_3pm", "humidity_3pm"),
    "heat_index_9am": heat_index("temp_9am", "humidity_9am"),
    "heat_index_3pm": heat_index("temp_3pm", "humidity_3pm"),
}
WIND_EXPRS = {
    **{
        name: sql
        for column in WIND_DIRECTION_FIELDS
        for name, sql in cyclical_encoding(column, compass_angle(column)).items()
    },
    "wind_speed_change": daytime_change("wind_speed"),
    "wind_speed_mean": daytime_mean("wind_speed"),
    "storm_flag": flag(f"wind_gust_speed > {STORM_GUST_KMH}"),
}
INTERACTION_EXPRS = {
    "rain_today_bin": _RAINED_TODAY,
    "rain_risk_score": _rain_risk_expr(),
    "cloud_mean": daytime_mean("cloud"),
    "humidity_cloud_product": f"{daytime_mean('humidity')} * {daytime_mean('cloud')}",
    "temp_humidity_interact": f"{daytime_mean('humidity')} * {_TEMP_MEAN}",
    "low_sunshine": flag(f"sunshine < {LOW_SUNSHINE_HOURS}"),
}
# One-hot columns; autumn and no rain today are the dropped reference levels.
INDICATOR_EXPRS = {
    "season_spring": flag(_IN_SEASON["Spring"]),
    "season_summer": flag(_IN_SEASON["Summer"]),
    "season_winter": flag(_IN_SEASON["Winter"]),
    "rain_today_yes": _RAINED_TODAY,
}
FEATURE_EXPRS = {
    **CALENDAR_EXPRS,
    **TEMPERATURE_EXPRS,
    **HUMIDITY_PRESSURE_EXPRS,
    **WIND_EXPRS,
    **INTERACTION_EXPRS,
    **INDICATOR_EXPRS,
}


def get_feature_exprs(*names: str) -> dict[str, str]:
    """Return the SQL expressions for the given names, skipping any that are not derived features."""
    return {name: FEATURE_EXPRS[name] for name in names if name in FEATURE_EXPRS}


def inputs_of(feature: str) -> set[str]:
    """Return the weather fields that a derived feature depends on."""
    return set(re.findall(r"\w+", FEATURE_EXPRS[feature])) & set(WEATHER_FIELDS)
