"""Weather-specific names, thresholds and model settings in one place."""

from __future__ import annotations

# Series key and time column of the daily table.
KEY = "station_id"
TIME = "obs_date"

# The eight measures, in the column order of the observations table.
MEASURES = (
    "temp_mean",
    "temp_max",
    "temp_min",
    "precip_mm",
    "humidity_pct",
    "wind_kmh",
    "pressure_hpa",
    "cloud_oktas",
)

# Columns of the deduplicated daily table, in order.
DAILY_COLUMNS = (KEY, TIME) + MEASURES + ("day_type", "provider", "ingested_at")

TEMPERATURE = "temp_mean"
RAIN = "precip_mm"

# Feature recipe of the supervised tables: target lags, trailing windows over
# the previous rows, and lagged covariates.
TARGET_LAGS = (1, 2, 3, 7, 14)
TARGET_MEANS = (7, 14)
TARGET_STD = 7
TARGET_EXTREMES = 7
COVARIATE_LAGS = ("pressure_hpa", "humidity_pct", "precip_mm")
COVARIATE_MEAN = ("precip_mm", 7)
# Rows of history the forecast keeps per station: the longest lag plus one.
HISTORY_ROWS = 15

# Rain classes of a day (lower bounds inclusive): exactly 0 is clear, below 5
# drizzle, below 20 moderate rain, otherwise heavy rain.
RAIN_CUTS = (5.0, 20.0)
RAIN_CLASS_LABELS = ("Despejado", "Llovizna", "Lluvia_moderada", "Lluvia_intensa")

# Rain alert levels of a forecast (strictly above each cut): low, medium, high.
ALERT_CUTS = (5.0, 20.0)
ALERT_LABELS = ("🟢 Baja", "🟡 Media", "🔴 Alta")

# Spanish month abbreviations, January to December.
MONTH_ABBR = ("Ene", "Feb", "Mar", "Abr", "May", "Jun", "Jul", "Ago", "Sep", "Oct", "Nov", "Dic")

# Seasons by calendar month.
SEASONS = {
    "wet": (6, 7, 8, 9, 10),
    "cool_dry": (11, 12, 1, 2),
    "transition": (3, 4, 5),
}
WET_MONTHS = SEASONS["wet"]

# Physical bounds and decimals used when clamping and rounding measures.
CLAMPS = {
    "precip_mm": (0.0, 120.0, 1),
    "humidity_pct": (20.0, 98.0, 1),
    "wind_kmh": (0.5, 80.0, 1),
    "cloud_oktas": (0.0, 8.0, 0),
}

# Fill-ins that turn a forecast value into a full observation row: the
# temperature spread around the prediction and constants for the measures the
# models do not predict.
FORECAST_TEMP_MAX_OFFSET = 5.0
FORECAST_TEMP_MIN_OFFSET = -6.0
FORECAST_FILLS = {
    "humidity_pct": 65.0,
    "wind_kmh": 8.0,
    "pressure_hpa": 877.0,
    "cloud_oktas": 3.0,
}
FORECAST_DAY_TYPE = "Predicho"
HORIZON = 30

# Validation ranges (inclusive) for raw observations.
VALID_RANGES = {
    "temp_mean": (-90.0, 60.0),
    "temp_max": (-90.0, 60.0),
    "temp_min": (-90.0, 60.0),
    "precip_mm": (0.0, 500.0),
    "humidity_pct": (0.0, 100.0),
    "wind_kmh": (0.0, 400.0),
    "pressure_hpa": (300.0, 1100.0),
    "cloud_oktas": (0.0, 8.0),
}

# Column names of the landed station CSV files, in file order, and the
# schema names they map to.
SOURCE_HEADER = (
    "fecha", "año", "mes", "dia", "dia_semana", "dia_del_año",
    "temp_media", "temp_maxima", "temp_minima", "precipitacion_mm",
    "humedad_relativa", "velocidad_viento", "presion_hpa", "nubosidad_oktas",
    "tipo_dia",
)
SOURCE_RENAME = dict(zip(SOURCE_HEADER, (
    "obs_date", "year", "month", "day", "weekday", "day_of_year",
    "temp_mean", "temp_max", "temp_min", "precip_mm",
    "humidity_pct", "wind_kmh", "pressure_hpa", "cloud_oktas",
    "day_type",
)))

# Header of a written forecast file.
FORECAST_CSV_HEADER = ("fecha", "temp_predicha", "precip_predicha", "alerta")

TRAIN_FRACTION = 0.8

# Model candidates per target, in position order.
TEMPERATURE_CANDIDATES = (
    ("random_forest", {"num_trees": 200, "max_depth": 12, "min_split": 5, "min_leaf": 2, "seed": 42}),
    ("gradient_boosting", {"rounds": 150, "learning_rate": 0.08, "max_depth": 5, "subsample": 0.8, "seed": 42}),
    ("ridge", {"alpha": 1.0}),
)
RAIN_CANDIDATES = (
    ("random_forest", {"num_trees": 300, "max_depth": 10, "min_split": 2, "min_leaf": 3, "seed": 42}),
    ("gradient_boosting", {"rounds": 200, "learning_rate": 0.05, "max_depth": 4, "subsample": 0.75, "seed": 42}),
)

# The span the observations are meant to cover.
SPAN_START = "2018-01-01"
SPAN_END = "2024-12-31"
