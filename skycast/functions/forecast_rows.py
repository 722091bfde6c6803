"""Turning forecast values into full observation rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycast import presets as P
from skycast.functions.calendar import calendar_parts
from skycast.functions.numeric import clamp_round, round_half_even


def forecast_row_columns(temp: Column, rain: Column, fills: dict = P.FORECAST_FILLS) -> dict[str, Column]:
    """Measures of a predicted day: rounded temperature with its spread, rain floored at 0
    and rounded, and the fixed fill-ins for the measures that are not predicted."""
    cols = {
        "temp_mean": round_half_even(temp, 1),
        "temp_max": round_half_even(temp + F.lit(P.FORECAST_TEMP_MAX_OFFSET), 1),
        "temp_min": round_half_even(temp + F.lit(P.FORECAST_TEMP_MIN_OFFSET), 1),
        "precip_mm": clamp_round(rain, 0.0, None, 1),
    }
    for name in ("humidity_pct", "wind_kmh", "pressure_hpa", "cloud_oktas"):
        cols[name] = F.lit(float(fills[name]))
    cols["day_type"] = F.lit(P.FORECAST_DAY_TYPE)
    return cols


def complete_forecast_row(
    forecasts: DataFrame,
    date_col: str = "target_date",
    temp_col: str = "temp_pred",
    rain_col: str = "precip_pred",
    fills: dict = P.FORECAST_FILLS,
) -> DataFrame:
    """Each forecast row as a full observation row dated ``date_col``, with calendar parts."""
    cols = forecast_row_columns(F.col(temp_col), F.col(rain_col), fills)
    out = forecasts.withColumn(P.TIME, F.col(date_col)).withColumns(cols)
    return calendar_parts(out, P.TIME)
