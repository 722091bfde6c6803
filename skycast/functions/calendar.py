"""Calendar columns derived from a date."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycast import presets as P

TWO_PI = 2.0 * math.pi


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_monday0(d: str | Column) -> Column:
    """Weekday with Monday = 0 .. Sunday = 6 (``dayofweek`` counts Sunday = 1)."""
    return F.weekday(_col(d))


def calendar_parts(df: DataFrame, date_col: str = P.TIME) -> DataFrame:
    """Add year, month, day, weekday (Monday = 0) and day_of_year, taken from the date."""
    d = F.col(date_col)
    return df.withColumns({
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "weekday": weekday_monday0(d),
        "day_of_year": F.dayofyear(d),
    })


def cyclic_columns(date_col: str | Column = P.TIME) -> dict[str, Column]:
    """Sine and cosine of month (period 12) and day of year (period 365).

    The period stays 365 in leap years, so day 366 encodes like day 1.
    """
    d = _col(date_col)
    m = F.month(d).cast("double")
    doy = F.dayofyear(d).cast("double")
    return {
        "month_sin": F.sin(F.lit(TWO_PI) * m / F.lit(12.0)),
        "month_cos": F.cos(F.lit(TWO_PI) * m / F.lit(12.0)),
        "doy_sin": F.sin(F.lit(TWO_PI) * doy / F.lit(365.0)),
        "doy_cos": F.cos(F.lit(TWO_PI) * doy / F.lit(365.0)),
    }


def cyclic_encoding(df: DataFrame, date_col: str = P.TIME) -> DataFrame:
    """Add month_sin, month_cos, doy_sin and doy_cos from the date."""
    return df.withColumns(cyclic_columns(date_col))


def date_labels(df: DataFrame, offset_days: int = 1, date_col: str = P.TIME, month_names=P.MONTH_ABBR) -> DataFrame:
    """Shift a date and render it: ISO text, month abbreviation and 'Mon yyyy' label."""
    nxt = F.date_add(F.col(date_col), offset_days)
    abbr = F.element_at(F.array(*[F.lit(m) for m in month_names]), F.month(nxt))
    return (
        df.withColumn("next_date", nxt)
        .withColumn("iso", F.date_format("next_date", "yyyy-MM-dd"))
        .withColumn("month_abbr", abbr)
        .withColumn("month_year", F.concat_ws(" ", F.col("month_abbr"), F.date_format("next_date", "yyyy")))
    )
