"""Column-level helpers: calendar parts, labels, rounding and forecast fill-ins."""

from skycast.functions.calendar import calendar_parts, cyclic_encoding, date_labels, weekday_monday0
from skycast.functions.forecast_rows import complete_forecast_row

__all__ = [
    "calendar_parts",
    "cyclic_encoding",
    "date_labels",
    "weekday_monday0",
    "complete_forecast_row",
]
