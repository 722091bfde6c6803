"""Data-quality checks on raw deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skycast import presets as P
from skycast.functions.calendar import weekday_monday0
from skycast.functions.labels import rain_class
from skycast.tables import nan_to_null, utc_date, utc_midnight_micros

DELIVERY_KEY = [P.KEY, P.TIME, "ingested_at"]


def distinct_deliveries(observations: DataFrame) -> DataFrame:
    """One row per (station_id, obs_date, ingested_at).

    A delivery's key determines the whole row (a repeated delivery is an exact
    copy), so whole-row ``distinct`` gives one row per key; unlike keeping the
    first row per key it runs as a hash aggregate, with no sort on either side
    of the shuffle.
    """
    return observations.distinct()


CALENDAR_CHECKS = (
    ("year", F.year),
    ("month", F.month),
    ("day", F.dayofmonth),
    ("weekday", weekday_monday0),
    ("day_of_year", F.dayofyear),
)


def calendar_consistency_check(observations: DataFrame) -> DataFrame:
    """Deliveries whose calendar columns are missing or disagree with the date,
    listing the offending columns in order."""
    d = distinct_deliveries(observations.where(F.col(P.TIME).isNotNull()))
    flags = []
    for name, fn in CALENDAR_CHECKS:
        bad = F.col(name).isNull() | (F.col(name) != fn(F.col(P.TIME)))
        flags.append(F.when(bad, F.lit(name)))
    bad_cols = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return d.select(*DELIVERY_KEY, bad_cols.alias("bad_columns")).where(F.size("bad_columns") > 0)


def strip_spaces(c: str | Column) -> Column:
    """Text without surrounding white space (any Unicode space, tab or line break)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def day_type_consistency_check(daily: DataFrame) -> DataFrame:
    """Days whose delivered day type differs from the rain class of their measured rain,
    ignoring case and surrounding spaces; a missing day type differs too."""
    expected = rain_class(P.RAIN)
    d = daily.select(P.KEY, P.TIME, P.RAIN, F.col("day_type").alias("delivered"), expected.alias("expected"))
    differs = F.col("delivered").isNull() | (F.lower(strip_spaces("delivered")) != F.lower(F.col("expected")))
    return d.where(F.col("expected").isNotNull() & differs)


def validation_reason(cols=P.MEASURES, ranges=P.VALID_RANGES) -> Column:
    """The first failed rule of a delivery joined to its station, NULL if none."""
    rules: list[tuple[Column, str]] = [
        (F.col(P.TIME).isNull(), "missing_date"),
        (F.col("_known").isNull(), "unknown_station"),
        ((F.col(P.TIME) < F.col("opened_on"))
         | (F.col("closed_on").isNotNull() & (F.col(P.TIME) > F.col("closed_on")))
         | (F.col(P.TIME) > utc_date("ingested_at")), "out_of_service"),
    ]
    for c in cols:
        lo, hi = ranges[c]
        v = nan_to_null(c)
        bad = (v < lo) | (v > hi)
        if c == "cloud_oktas":
            bad = bad | (v != F.floor(v))
        rules.append((v.isNotNull() & bad, f"range_{c}"))
    t, tx, tn = nan_to_null("temp_mean"), nan_to_null("temp_max"), nan_to_null("temp_min")
    order_ok = (tn <= t) & (t <= tx)
    rules.append((t.isNotNull() & tx.isNotNull() & tn.isNotNull() & ~order_ok, "temp_order"))
    out = None
    for cond, name in rules:
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(None).cast("string"))


def observation_validation(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Every distinct delivery with ``valid`` and the first failed rule as ``reason``."""
    st = stations.select(P.KEY, "opened_on", "closed_on", F.lit(True).alias("_known"))
    d = distinct_deliveries(observations).join(st, P.KEY, "left")
    return d.withColumn("reason", validation_reason()).withColumn("valid", F.col("reason").isNull())


def provider_delivery_stats(observations: DataFrame) -> DataFrame:
    """Per provider: rows, stations, exact repeats, late arrivals and superseded rows.

    One shuffle on (station_id, obs_date) finds the newest delivery of each day;
    grouping on the delivery key, which determines the row, reuses that partitioning to
    count exact repeats; the last aggregate per provider runs on partially aggregated rows.
    """
    cols = [*DELIVERY_KEY, "provider"]
    observations = observations.select(*cols)
    w = Window.partitionBy(P.KEY, P.TIME)
    newest = F.max("ingested_at").over(w)
    late = F.col(P.TIME).isNotNull() & (F.unix_micros("ingested_at") >= utc_midnight_micros(P.TIME, 2))
    flagged = observations.withColumn("_super", F.col(P.TIME).isNotNull() & (F.col("ingested_at") < newest))
    flagged = flagged.withColumn("_late", late)
    rows = flagged.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"), F.max("_super").alias("_super"), F.max("_late").alias("_late"))
    return rows.groupBy("provider").agg(
        F.sum("_c").alias("n_rows"),
        F.countDistinct(P.KEY).alias("n_stations"),
        (F.sum("_c") - F.count(F.lit(1))).alias("duplicate_rows"),
        F.sum(F.when(F.col("_late"), F.col("_c")).otherwise(0)).alias("late_rows"),
        F.sum(F.when(F.col("_super"), F.col("_c")).otherwise(0)).alias("superseded_rows"),
    )
