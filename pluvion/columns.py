"""Shared column names and types for daily station reports."""

# The 21 weather fields of a report, in source file order.
WEATHER_FIELDS = (
    "min_temp",
    "max_temp",
    "rainfall",
    "evaporation",
    "sunshine",
    "wind_gust_dir",
    "wind_gust_speed",
    "wind_dir_9am",
    "wind_dir_3pm",
    "wind_speed_9am",
    "wind_speed_3pm",
    "humidity_9am",
    "humidity_3pm",
    "pressure_9am",
    "pressure_3pm",
    "cloud_9am",
    "cloud_3pm",
    "temp_9am",
    "temp_3pm",
    "rain_today",
    "rain_tomorrow",
)
WIND_DIRECTION_FIELDS = ("wind_gust_dir", "wind_dir_9am", "wind_dir_3pm")
CATEGORICAL_FIELDS = (*WIND_DIRECTION_FIELDS, "rain_today")
TEXT_FIELDS = (*CATEGORICAL_FIELDS, "rain_tomorrow")
MEASURES = tuple(field for field in WEATHER_FIELDS if field not in TEXT_FIELDS)

# Excluded from the models because many stations lack the instruments to measure them.
OPTIONAL_MEASURES = ("evaporation", "sunshine", "cloud_9am", "cloud_3pm")
CORE_MEASURES = tuple(
    measure for measure in MEASURES if measure not in OPTIONAL_MEASURES
)

FIELD_TYPES = {
    field: "string" if field in TEXT_FIELDS else "double" for field in WEATHER_FIELDS
}
REPORT_TYPES = {"obs_date": "date", "station": "string", **FIELD_TYPES}
REPORT_KEYS = ("obs_id", "station", "obs_date")

# Reports are sorted by date within each station; the id breaks ties between gauges at the same station.
TIME_SORT_KEYS = ("obs_date", "obs_id")
STATION_SORT_KEYS = ("station", *TIME_SORT_KEYS)

STATION_RATE = "station_rainrate"
SCALED_FEATURES = (*CORE_MEASURES, "temp_range", "humidity_mean", "pressure_change")
ENCODED_FEATURES = (
    "month_sin",
    "month_cos",
    "wind_dir_3pm_sin",
    "wind_dir_3pm_cos",
    "rain_today_bin",
)
MODEL_FEATURES = (*SCALED_FEATURES, *ENCODED_FEATURES, STATION_RATE)

# Also exclude temp_range to avoid target leakage: min_temp + temp_range equals max_temp.
TEMPERATURE_FEATURES = tuple(
    name for name in MODEL_FEATURES if name not in ("max_temp", "temp_range")
)

PREDICTION_TYPES = {
    "station": "string",
    "forecast_date": "date",
    "temp_pred": "double",
    "prob_rain": "double",
    "rain_flag": "int",
}
