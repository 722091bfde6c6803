"""Lookups and pairings that join the daily table to dimensions and forecasts.

Fixed-size dimensions (climate zones, zone months) are broadcast. The station
table grows with the data, so its joins are left to the planner, which
broadcasts it only when its measured size is under the broadcast threshold
and otherwise shuffles it onto the daily table's station partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skycast import presets as P
from skycast.functions.forecast_rows import complete_forecast_row
from skycast.operators.ranking import last_rows
from skycast.tables import in_span


def station_zones(stations: DataFrame) -> DataFrame:
    return stations.select(P.KEY, "zone_id")


def station_wet_months(stations: DataFrame, climate_zones: DataFrame) -> DataFrame:
    """station_id to its zone's wet months (NULL when the zone is missing or unknown)."""
    # One row per climate zone, a fixed and small set: safe to broadcast.
    zones = climate_zones.select("zone_id", "wet_months").dropDuplicates(["zone_id"])
    return station_zones(stations).join(F.broadcast(zones), "zone_id", "left").select(P.KEY, "wet_months")


def seasonal_baseline(daily: DataFrame, stations: DataFrame, climate_zones: DataFrame, zone_months: DataFrame) -> DataFrame:
    """Each day's zone-month parameters and expected temperature: the month's level plus
    the zone's yearly trend times the years since its base year. Every row stays."""
    months = zone_months.select("zone_id", "month", "temp_level_c", "rain_probability").dropDuplicates(["zone_id", "month"])
    zones = climate_zones.select("zone_id", "base_year", "temp_trend_c_per_year").dropDuplicates(["zone_id"])
    d = daily.join(station_zones(stations), P.KEY, "left").withColumn("month", F.month(P.TIME))
    # Zone and zone-month parameters are bounded by the fixed set of climate zones
    # (twelve rows per zone at most), so both are broadcast rather than shuffled.
    d = d.join(F.broadcast(months), ["zone_id", "month"], "left").join(F.broadcast(zones), "zone_id", "left")
    expected = F.col("temp_level_c") + F.col("temp_trend_c_per_year") * (F.year(P.TIME) - F.col("base_year"))
    return d.withColumn("expected_temp", expected)


def actual_vs_predicted(daily: DataFrame, forecasts: DataFrame, last_n: int = 90, step: int = 1) -> DataFrame:
    """The latest ``last_n`` one-day-ahead predictions per station paired with the observed value."""
    pred = forecasts.where((F.col("step") == step) & F.col("temp_pred").isNotNull()).select(
        P.KEY, F.col("target_date").alias(P.TIME), F.col("temp_pred").alias("predicted"))
    obs = daily.where(F.col(P.TEMPERATURE).isNotNull()).select(P.KEY, P.TIME, F.col(P.TEMPERATURE).alias("actual"))
    pairs = obs.join(pred, [P.KEY, P.TIME])
    pairs = last_rows(pairs, last_n).drop("rn")
    return pairs.select(P.KEY, P.TIME, "actual", "predicted", (F.col("predicted") - F.col("actual")).alias("error"))


def forecast_verification(daily: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Scores of issued forecasts against the later observations, by temperature model and lead day."""
    obs = daily.select(P.KEY, F.col(P.TIME).alias("target_date"), P.TEMPERATURE, P.RAIN)
    pairs = forecasts.select(P.KEY, "target_date", "step", "model_temp", "temp_pred", "precip_pred").join(obs, [P.KEY, "target_date"])
    t_ok = F.col("temp_pred").isNotNull() & F.col(P.TEMPERATURE).isNotNull()
    r_ok = F.col("precip_pred").isNotNull() & F.col(P.RAIN).isNotNull()
    et = F.when(t_ok, F.col("temp_pred") - F.col(P.TEMPERATURE))
    er = F.when(r_ok, F.col("precip_pred") - F.col(P.RAIN))
    from skycast.operators.aggregates import r2_column

    out = pairs.groupBy("model_temp", "step").agg(
        F.count(F.when(t_ok, F.lit(1))).alias("n_temp"),
        F.avg(F.abs(et)).alias("temp_mae"),
        F.sqrt(F.avg(et * et)).alias("temp_rmse"),
        F.sum(et * et).alias("_sse"),
        F.regr_syy(F.when(t_ok, F.col(P.TEMPERATURE)), F.when(t_ok, F.col("temp_pred"))).alias("_sst"),
        F.count(F.when(r_ok, F.lit(1))).alias("n_rain"),
        F.avg(F.abs(er)).alias("rain_mae"),
    )
    return out.select("model_temp", "step", "n_temp", "temp_mae", "temp_rmse",
                      r2_column(F.col("_sse"), F.col("_sst")).alias("temp_r2"), "n_rain", "rain_mae")


def forecast_skill(daily: DataFrame, forecasts: DataFrame, station_zones: DataFrame,
                   ranges=P.VALID_RANGES) -> DataFrame:
    """Temperature forecasts against persistence, per climate zone and lead day.

    Persistence predicts every target day of an issue with the temperature
    observed on the issue day. A pair counts when the forecast, the target day's
    observation and the issue day's observation are all present, the
    observations inside the valid range. ``skill`` is ``1 - SSE_forecast /
    SSE_persistence`` (NULL when persistence is exact): above 0 the forecast
    beats yesterday's value, and the lead day where it falls to 0 is the useful
    horizon. Both joins are on station and date, so no key gathers more than
    one day's rows.
    """
    lo, hi = ranges[P.TEMPERATURE]
    obs = daily.where(F.col(P.TEMPERATURE).between(lo, hi)).select(P.KEY, P.TIME, P.TEMPERATURE)
    actual = obs.select(P.KEY, F.col(P.TIME).alias("target_date"), F.col(P.TEMPERATURE).alias("actual"))
    base = obs.select(P.KEY, F.col(P.TIME).alias("issued_on"), F.col(P.TEMPERATURE).alias("persisted"))
    pairs = (forecasts.where(F.col("temp_pred").isNotNull())
             .select(P.KEY, "issued_on", "target_date", "step", "temp_pred")
             .join(actual, [P.KEY, "target_date"]).join(base, [P.KEY, "issued_on"])
             .join(station_zones, P.KEY, "left"))
    ef = F.col("temp_pred") - F.col("actual")
    ep = F.col("persisted") - F.col("actual")
    out = pairs.groupBy("zone_id", "step").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs(ef)).alias("forecast_mae"),
        F.sqrt(F.avg(ef * ef)).alias("forecast_rmse"),
        F.avg(F.abs(ep)).alias("persistence_mae"),
        F.sqrt(F.avg(ep * ep)).alias("persistence_rmse"),
        F.sum(ef * ef).alias("_sse_f"),
        F.sum(ep * ep).alias("_sse_p"),
    )
    skill = F.when(F.col("_sse_p") > 0, F.lit(1.0) - F.col("_sse_f") / F.col("_sse_p"))
    return out.withColumn("skill", skill).drop("_sse_f", "_sse_p")


def append_rows(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """History followed by new rows, matched by column name; nothing is deduplicated."""
    return history.unionByName(new_rows)


def forecast_as_rows(latest_forecast: DataFrame) -> DataFrame:
    """A station's issued forecast as filled-in observation rows."""
    return complete_forecast_row(latest_forecast)


def history_with_forecast(daily: DataFrame, latest_forecast: DataFrame, last_n: int = 60) -> DataFrame:
    """Each station's last ``last_n`` observed days followed by its forecast, tagged by
    origin, with the cut-over date (the last observed day) on every row."""
    cut = daily.groupBy(P.KEY).agg(F.max(P.TIME).alias("cutover_date"))
    obs = last_rows(daily, last_n).select(P.KEY, P.TIME, F.lit("observed").alias("origin"), P.TEMPERATURE, P.RAIN)
    fc = latest_forecast.select(P.KEY, F.col("target_date").alias(P.TIME), F.lit("forecast").alias("origin"),
                                F.col("temp_pred").alias(P.TEMPERATURE), F.col("precip_pred").alias(P.RAIN))
    fc = fc.join(cut.select(P.KEY), P.KEY, "left_semi")
    return obs.unionByName(fc).join(cut, P.KEY)


def calendar_spine(daily: DataFrame, future_days: int = P.HORIZON) -> DataFrame:
    """One row per calendar day per station from its first to its last observed day plus
    ``future_days``, flagging the days with a row and the days after the last one."""
    d = daily.where(in_span()).select(P.KEY, P.TIME)
    bounds = d.groupBy(P.KEY).agg(F.min(P.TIME).alias("_first"), F.max(P.TIME).alias("_last"))
    spine = bounds.select(P.KEY, "_last", F.explode(F.sequence("_first", F.date_add("_last", future_days))).alias(P.TIME))
    seen = d.withColumn("observed", F.lit(True))
    out = spine.join(seen, [P.KEY, P.TIME], "left")
    return out.select(P.KEY, P.TIME, F.coalesce("observed", F.lit(False)).alias("observed"),
                      (F.col(P.TIME) > F.col("_last")).alias("future"))


def missing_day_report(daily: DataFrame) -> DataFrame:
    """Runs of missing calendar days strictly between each station's first and last day."""
    d = daily.where(in_span()).select(P.KEY, P.TIME)
    w = Window.partitionBy(P.KEY).orderBy(P.TIME)
    prev = F.lag(P.TIME).over(w)
    gaps = d.withColumn("_prev", prev).where(F.datediff(P.TIME, "_prev") > 1)
    return gaps.select(P.KEY, F.date_add("_prev", 1).alias("gap_start"), F.date_sub(P.TIME, 1).alias("gap_end"),
                       (F.datediff(P.TIME, "_prev") - 1).cast("int").alias("gap_days"))
