"""Column names shared by all operators."""

from __future__ import annotations

KEY = "station_id"

WEATHER_MEASURES = ["temp", "humidity", "wind_speed"]
POLLUTION_MEASURES = ["aqi", "co", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]
# The 11 daily measures, in feature-table order.
MEASURES = WEATHER_MEASURES + POLLUTION_MEASURES
DAILY_COLUMNS = MEASURES + ["us_aqi"]

# Lagged columns: (name prefix, source column), in feature-table order.
LAG_SOURCES = [
    ("aqi", "us_aqi"),
    ("temp", "temp"),
    ("wind", "wind_speed"),
    ("humidity", "humidity"),
    ("so2", "so2"),
    ("nh3", "nh3"),
    ("no2", "no2"),
    ("co", "co"),
    ("pm10", "pm10"),
    ("pm2_5", "pm2_5"),
]
LAG_STEPS = [1, 3, 7]


def lag_name(prefix: str, k: int) -> str:
    return f"{prefix}_lag_{k}_day"


LAG_COLUMNS = [lag_name(p, k) for p, _ in LAG_SOURCES for k in LAG_STEPS]

# Stored feature row: key, date, 11 means, label, 30 lags, month.
FEATURE_ROW_COLUMNS = [KEY, "date"] + DAILY_COLUMNS + LAG_COLUMNS + ["month"]
# Model inputs: every feature-row column but the key, the date and the label.
MODEL_FEATURES = MEASURES + LAG_COLUMNS + ["month"]
LABEL = "us_aqi"
