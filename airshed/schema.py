"""Column families, defaults and bounds shared by the jobs."""

from __future__ import annotations

SERIES_KEY = "station_id"
TIME_COL = "datetime"

# The six pollutants, in the order reports list them.
POLLUTANTS = ["pm25", "pm10", "o3", "no2", "so2", "co"]
# Gases whose gaps cleaning fills with the station median.
GASES = ["co", "no2", "o3", "so2"]
# The five weather measures.
WEATHER = ["temperature", "humidity", "pressure", "wind_speed", "dew_point"]
# Values a feed reading takes when a weather code is absent.
WEATHER_DEFAULTS = {
    "temperature": 25.0,
    "humidity": 60.0,
    "pressure": 1013.25,
    "wind_speed": 2.0,
    "dew_point": 15.0,
}
IMPUTED_FLAGS = [f"{c}_imputed" for c in POLLUTANTS + WEATHER]

# Feed payload codes for each measure (pollutants use their own names).
FEED_CODES = {
    "pm25": "pm25", "pm10": "pm10", "o3": "o3", "no2": "no2", "so2": "so2", "co": "co",
    "temperature": "t", "pressure": "p", "humidity": "h", "wind_speed": "w", "dew_point": "dew",
}

# Plausible physical ranges, inclusive, used by the domain-range cleaning step.
DOMAIN_BOUNDS = {
    "pm25": (0.0, 500.0),
    "pm10": (0.0, 600.0),
    "co": (0.0, 50000.0),
    "no2": (0.0, 400.0),
    "o3": (0.0, 400.0),
    "so2": (0.0, 300.0),
    "temperature": (-50.0, 60.0),
    "humidity": (0.0, 100.0),
    "pressure": (800.0, 1200.0),
    "wind_speed": (0.0, 150.0),
}

# Measures profiled together (correlations use this order).
CORRELATION_MEASURES = ["aqi", "pm25", "pm10", "o3", "no2", "so2", "co",
                        "temperature", "humidity", "pressure", "wind_speed"]
SUMMARY_MEASURES = ["aqi", "pm25", "pm10", "o3", "temperature", "humidity", "wind_speed", "pressure"]
OUTLIER_MEASURES = ["aqi", "pm25", "pm10", "temperature", "humidity"]

# Lag and rolling-window offsets, counted in readings.
AQI_LAGS = [1, 2, 3, 6, 12, 24]
POLLUTANT_LAGS = [1, 3, 6, 12]
AQI_WINDOWS = [3, 6, 12, 24]
POLLUTANT_WINDOWS = [3, 12, 24]

# Columns of the stored feature table, in stored order.
READING_COLUMNS = [
    "station_id", "timestamp", "timestamp_unix", "datetime", "station_name", "station_url",
    "latitude", "longitude", "aqi", *POLLUTANTS, *WEATHER, *IMPUTED_FLAGS,
    "data_quality", "source", "ingest_seq", "ingested_at",
]

DEFAULT_AS_OF = "2025-01-01 00:00:00"
