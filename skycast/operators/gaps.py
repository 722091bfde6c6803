"""Complete daily series: every calendar day of a station, with missing measures filled in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skycast import presets as P

#: Measures that change slowly from day to day, and the one that doesn't.
SMOOTH = ("temp_mean", "humidity_pct", "pressure_hpa")
FILLED = (*SMOOTH, P.RAIN)


def every_day(daily: DataFrame) -> DataFrame:
    """The rows of ``daily`` (one per station and day) and, under ``observed`` false, one for every
    calendar day between them. Each row makes the days up to the next one, so nothing is joined."""
    following = F.lead(P.TIME).over(Window.partitionBy(P.KEY).orderBy(P.TIME))
    days = F.sequence(P.TIME, F.coalesce(F.date_sub(following, 1), P.TIME))
    measures = [c for c in daily.columns if c not in (P.KEY, P.TIME)]
    spread = daily.withColumn("_days", days).select(P.KEY, F.posexplode("_days").alias("_nth", P.TIME), *measures)
    observed = F.col("_nth") == 0
    return spread.select(P.KEY, P.TIME, *[F.when(observed, F.col(c)).alias(c) for c in measures], observed.alias("observed"))


def _with_neighbours(days: DataFrame) -> DataFrame:
    """Add, for every smooth measure, its nearest present values of the station on or before and on or
    after each day, as ``_before_<c>`` and ``_after_<c>``.

    The later one is the latest one met on the way back from the newest day. A frame up to the end
    of the station would be gone through again for every row.
    """
    w = Window.partitionBy(P.KEY)
    ways = {"_after": w.orderBy(F.col(P.TIME).desc()), "_before": w.orderBy(P.TIME)}  # leaves days in order
    for name, way in ways.items():
        frame = way.rowsBetween(Window.unboundedPreceding, 0)
        present = {c: F.when(F.col(c).isNotNull(), F.struct(F.unix_date(P.TIME).alias("day"), F.col(c).alias("value"))) for c in SMOOTH}
        days = days.withColumns({f"{name}_{c}": F.last(v, ignorenulls=True).over(frame) for c, v in present.items()})
    return days


def _between_neighbours(c: str) -> Column:
    """The value on a straight line by date between the nearest present values of the station; at
    the ends the nearest one."""
    before, after = F.col(f"_before_{c}"), F.col(f"_after_{c}")
    share = (F.unix_date(P.TIME) - before["day"]) / (after["day"] - before["day"])
    line = before["value"] + (after["value"] - before["value"]) * share
    return F.coalesce(F.col(c), line, before["value"], after["value"])


def gap_filled(daily: DataFrame) -> DataFrame:
    """Every calendar day of each station with the measures the models read, none missing unless
    the station never has it. Values outside their valid range count as missing. Missing rain
    is the station's mean of that calendar month or, without any, of all its days."""
    valid = [F.when(F.col(c).between(*P.VALID_RANGES[c]), F.col(c)).alias(c) for c in FILLED]
    days = _with_neighbours(every_day(daily.select(P.KEY, P.TIME, *valid)))
    of_month = F.avg(P.RAIN).over(Window.partitionBy(P.KEY, F.month(P.TIME)))
    of_station = F.avg(P.RAIN).over(Window.partitionBy(P.KEY))
    values = {c: _between_neighbours(c) for c in SMOOTH} | {P.RAIN: F.coalesce(F.col(P.RAIN), of_month, of_station)}
    days = days.withColumns({f"_{c}": v for c, v in values.items()})
    n_filled = sum((F.col(c).isNull() & F.col(f"_{c}").isNotNull()).cast("int") for c in FILLED)
    return days.select(P.KEY, P.TIME, *[F.col(f"_{c}").alias(c) for c in FILLED], "observed", n_filled.alias("n_filled"))
