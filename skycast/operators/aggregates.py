"""Grouped aggregates over the daily table: profiles, climatology, scores.

Each is one grouped aggregate (partial aggregation before the shuffle) or a
window over the station partitioning the daily table already has, so on top of
building the daily table they add at most one small shuffle.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skycast import presets as P
from skycast.functions.labels import rain_class
from skycast.tables import in_span


def r2_column(sse: Column, sst: Column) -> Column:
    """1 - SSE/SST; when SST is 0 it is 1 for a perfect fit and 0 otherwise."""
    return (
        F.when(sst.isNull(), F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction", by=(P.KEY,)) -> DataFrame:
    """n, MAE, RMSE and R^2 (SST about the group's mean label) per group.

    Rows where the label or the prediction is missing are left out. An empty
    ``by`` gives one row over all rows.
    """
    e = F.col(prediction) - F.col(label)
    pairs = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    g = pairs.groupBy(*by) if by else pairs.groupBy()
    out = g.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("_sse"),
        F.regr_syy(F.col(label), F.col(prediction)).alias("_sst"),
    )
    return out.withColumn("r2", r2_column(F.col("_sse"), F.col("_sst"))).drop("_sse", "_sst")


def series_extent(daily: DataFrame, by=(P.KEY,)) -> DataFrame:
    """Row count and first and last date per group."""
    return daily.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(P.TIME).alias("first_date"),
        F.max(P.TIME).alias("last_date"),
    )


def describe_columns(daily: DataFrame, cols=P.MEASURES, key=P.KEY) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles (linear interpolation) and max
    of each measure per station, in long form (one row per station and measure).

    A station's values of one measure are at most one per day, so the sorted array
    the quartiles are read from stays bounded by the calendar."""
    long = daily.unpivot([key], list(cols), "column", "value")
    out = long.groupBy(key, "column").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.sort_array(F.collect_list("value")).alias("_s"),
        F.max("value").alias("max"),
    )
    q25, q50, q75 = (linear_quantile(F.col("_s"), p) for p in (0.25, 0.5, 0.75))
    return out.select(key, "column", "n", "mean", "std", "min", q25.alias("q25"), q50.alias("q50"), q75.alias("q75"), "max")


def monthly_climatology(daily: DataFrame, col: str = P.RAIN, years: int | None = None, key=P.KEY) -> DataFrame:
    """Total per calendar month over all years and its average per year.

    The divisor is the number of distinct years in which the station has any
    row, unless ``years`` is given.
    """
    d = daily.groupBy(key, F.year(P.TIME).alias("year"), F.month(P.TIME).alias("month")).agg(F.sum(col).alias("_sum"))
    # A station has at most twelve rows a year by now, so these windows stay small.
    n_years = F.lit(int(years)) if years is not None else F.size(F.collect_set("year").over(Window.partitionBy(key)))
    out = d.withColumn("n_years", n_years).groupBy(key, "month").agg(
        F.coalesce(F.sum("_sum"), F.lit(0.0)).alias(col_total(col)), F.max("n_years").alias("n_years"))
    return out.withColumn(col_avg(col), F.col(col_total(col)) / F.col("n_years"))


def col_total(col: str) -> str:
    return "precip_total" if col == P.RAIN else f"{col}_total"


def col_avg(col: str) -> str:
    return "precip_month_avg" if col == P.RAIN else f"{col}_month_avg"


def linear_quantile(sorted_values: Column, p: float) -> Column:
    """Quantile p of a sorted array, interpolating linearly between the order statistics
    around position p * (n - 1) as ``a + (b - a) * fraction``; NULL for an empty array."""
    n = F.size(sorted_values)
    pos = (n - F.lit(1)).cast("double") * F.lit(float(p))
    lower = F.floor(pos).cast("int")
    frac = pos - lower
    a = F.element_at(sorted_values, lower + 1)
    b = F.element_at(sorted_values, F.least(lower + 2, n))
    return F.when(n > 0, a + (b - a) * frac)


def box_fences(daily: DataFrame, col: str = P.TEMPERATURE, key=P.KEY) -> DataFrame:
    """Per station and calendar month: n, quartiles and whiskers of a measure, plus the
    number of values beyond the whiskers.

    A station-month holds at most one value per day, so its sorted values form a
    bounded array; quartiles, whiskers and the outlier count are all read from it
    in the same aggregate.
    """
    d = daily.select(key, F.month(P.TIME).alias("month"), F.col(col).alias("_v")).where(F.col("_v").isNotNull())
    g = d.groupBy(key, "month").agg(F.sort_array(F.collect_list("_v")).alias("_s"))
    q1, med, q3 = (linear_quantile(F.col("_s"), p) for p in (0.25, 0.5, 0.75))
    g = g.select(key, "month", F.size("_s").cast("long").alias("n"), q1.alias("q1"), med.alias("median"), q3.alias("q3"), "_s")
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - F.lit(1.5) * iqr, F.col("q3") + F.lit(1.5) * iqr
    g = g.withColumn("whisker_low", F.element_at(F.filter("_s", lambda x: x >= lo), 1))
    g = g.withColumn("whisker_high", F.array_max(F.filter("_s", lambda x: x <= hi)))
    wl, wh = F.col("whisker_low"), F.col("whisker_high")
    return g.withColumn("n_outliers", F.size(F.filter("_s", lambda x: (x < wl) | (x > wh))).cast("long")).drop("_s")


def monthly_box_stats(daily: DataFrame, col: str = P.TEMPERATURE, key=P.KEY) -> DataFrame:
    """Per station and calendar month: quartiles, whiskers (the most extreme values within
    1.5 IQR of the quartiles) and the number of values beyond them."""
    return box_fences(daily, col, key)


def monthly_outliers(daily: DataFrame, col: str = P.TEMPERATURE, key=P.KEY) -> DataFrame:
    """The daily values outside their station-month whiskers, with the side."""
    fences = box_fences(daily, col, key).select(key, "month", "whisker_low", "whisker_high")
    d = daily.select(key, P.TIME, col, F.month(P.TIME).alias("month")).where(F.col(col).isNotNull())
    v = F.col(col)
    side = F.when(v < F.col("whisker_low"), F.lit("low")).when(v > F.col("whisker_high"), F.lit("high"))
    return d.join(fences, [key, "month"]).select(key, P.TIME, col, side.alias("side")).where(F.col("side").isNotNull())


CORRELATION_COLUMNS = ("temp_mean", "temp_max", "temp_min", "precip_mm", "humidity_pct", "wind_kmh", "pressure_hpa", "month")


def correlation_matrix(daily: DataFrame, cols=CORRELATION_COLUMNS, key=P.KEY) -> DataFrame:
    """Pearson correlation of every ordered pair of columns per station, over the rows
    where both are present; NULL for fewer than two such rows or a constant column.

    Each row gives one row per unordered pair, whose co-moments are summed before the
    shuffle, so the matrix is symmetric by construction; ``month`` is the month of the date.
    """
    d = daily.select(key, *[(F.month(P.TIME).cast("double") if c == "month" else F.col(c).cast("double")).alias(c) for c in cols])
    pairs = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).alias("x"), F.col(b).alias("y")) for a, b in combinations_with_replacement(cols, 2)]
    moments = d.select(key, F.inline(F.array(*pairs))).groupBy(key, "col_a", "col_b").agg(
        F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))
    r = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.try_divide("sxy", F.sqrt(F.col("sxx") * F.col("syy"))))
    entry = F.struct("col_a", "col_b", r.alias("corr"))
    mirrored = F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), r.alias("corr"))
    return moments.select(key, F.inline(F.when(F.col("col_a") == F.col("col_b"), F.array(entry)).otherwise(F.array(entry, mirrored))))


def prediction_range(df: DataFrame, label: str = "label", prediction: str = "prediction", pad: float = 1.0, by=(P.KEY,)) -> DataFrame:
    """Joint lowest and highest of truth and prediction, padded by ``pad``."""
    return df.groupBy(*by).agg(
        (F.min(F.least(F.col(label), F.col(prediction))) - F.lit(pad)).alias("lo"),
        (F.max(F.greatest(F.col(label), F.col(prediction))) + F.lit(pad)).alias("hi"),
    )


def split_sizes(split_rows: DataFrame, key=P.KEY) -> DataFrame:
    """Rows and date range of each station's train and test parts."""
    return series_extent(split_rows, by=(key, "split"))


def rain_class_counts(daily: DataFrame, key=P.KEY) -> DataFrame:
    """Days per rain class, station and year (days without a rain value are skipped)."""
    d = daily.where(F.col(P.RAIN).isNotNull())
    return d.groupBy(key, F.year(P.TIME).alias("year"), rain_class(P.RAIN).alias("rain_class")).agg(
        F.count(F.lit(1)).alias("n_days"))


def wet_season_totals(daily: DataFrame, station_wet_months: DataFrame, default_months=P.WET_MONTHS, key=P.KEY) -> DataFrame:
    """Rain total and rainy days of each station's wet season per year, beside the year total.

    ``station_wet_months`` maps station_id to an array of wet months; stations
    without one use ``default_months``.
    """
    d = daily.select(key, P.TIME, P.RAIN).join(station_wet_months, key, "left")
    months = F.coalesce(F.col("wet_months"), F.array(*[F.lit(m) for m in default_months]))
    wet = F.array_contains(months, F.month(P.TIME))
    rain = F.col(P.RAIN)
    out = d.groupBy(key, F.year(P.TIME).alias("year")).agg(
        F.coalesce(F.sum(F.when(wet, rain)), F.lit(0.0)).alias("wet_total"),
        F.count(F.when(wet & (rain > 0), F.lit(1))).alias("wet_days"),
        F.coalesce(F.sum(rain), F.lit(0.0)).alias("year_total"),
    )
    share = F.when(F.col("year_total") != 0, F.col("wet_total") / F.col("year_total"))
    return out.withColumn("wet_share", share)


def zone_climatology(daily_with_zone: DataFrame, zone_months: DataFrame) -> DataFrame:
    """Monthly temperature and rain averages per climate zone across its stations,
    beside the zone's expected level for that month."""
    d = daily_with_zone.withColumn("month", F.month(P.TIME))
    agg = d.groupBy("zone_id", "month").agg(
        F.countDistinct(P.KEY).alias("n_stations"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(P.TEMPERATURE).alias("temp_mean_avg"),
        F.avg(P.RAIN).alias("precip_mm_avg"),
    )
    # One row per zone and month: the zone table has a fixed, small size, so this
    # side is bounded by twelve rows per zone whatever the observations hold.
    levels = zone_months.select("zone_id", "month", "temp_level_c").dropDuplicates(["zone_id", "month"])
    return agg.join(F.broadcast(levels), ["zone_id", "month"], "left")


def seasonal_anomaly(baseline: DataFrame, key=P.KEY) -> DataFrame:
    """Monthly mean departure of temperature from its expected seasonal value."""
    d = baseline.where(F.col(P.TEMPERATURE).isNotNull() & F.col("expected_temp").isNotNull())
    return d.groupBy(key, F.year(P.TIME).alias("year"), F.month(P.TIME).alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg(F.col(P.TEMPERATURE) - F.col("expected_temp")).alias("anomaly"),
    )


def warming_trend(baseline: DataFrame, key=P.KEY, ranges=P.VALID_RANGES) -> DataFrame:
    """Per station: the least-squares trend (degrees per year) of the daily departure
    of temperature from its zone's level for the month, against the date in years,
    beside the trend the zone's parameters state.

    Only temperatures inside the valid range and days inside the observation
    span count, so sentinel values and misdated rows far from the rest do not
    bend the line. One partially aggregated pass per station; a station with a
    single usable day has no trend (NULL).
    """
    lo, hi = ranges[P.TEMPERATURE]
    t = F.col(P.TEMPERATURE)
    d = baseline.where(t.between(lo, hi) & F.col("temp_level_c").isNotNull() & in_span())
    years = F.unix_date(P.TIME) / F.lit(365.25)
    departure = t - F.col("temp_level_c")
    out = d.groupBy(key, "zone_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min(P.TIME).alias("first_date"),
        F.max(P.TIME).alias("last_date"),
        F.regr_slope(departure, years).alias("trend_c_per_year"),
        F.regr_r2(departure, years).alias("r2"),
        F.max("temp_trend_c_per_year").alias("zone_trend_c_per_year"),
    )
    return out.withColumn("trend_gap", F.col("trend_c_per_year") - F.col("zone_trend_c_per_year"))


def feature_drift(split_rows: DataFrame, features: list[str], key=P.KEY) -> DataFrame:
    """Per station and feature: mean and sample deviation of the training rows and of
    the held-out rows, the held-out mean's shift in training deviations, and the
    ratio of the deviations (NULL where the training values are constant).

    A large shift flags a station whose recent inputs moved away from what the
    models were fitted on. One partially aggregated pass over the long form.
    """
    long = split_rows.unpivot([key, "split"], list(features), "feature", "value")
    train = F.col("split") == "train"
    test = F.col("split") == "test"
    out = long.groupBy(key, "feature").agg(
        F.count(F.when(train, F.col("value"))).alias("n_train"),
        F.avg(F.when(train, F.col("value"))).alias("train_mean"),
        F.stddev_samp(F.when(train, F.col("value"))).alias("train_std"),
        F.count(F.when(test, F.col("value"))).alias("n_test"),
        F.avg(F.when(test, F.col("value"))).alias("test_mean"),
        F.stddev_samp(F.when(test, F.col("value"))).alias("test_std"),
    )
    varies = F.col("train_std") > 0
    return out.select(
        key, "feature", "n_train", "train_mean", "train_std", "n_test", "test_mean", "test_std",
        F.when(varies, (F.col("test_mean") - F.col("train_mean")) / F.col("train_std")).alias("mean_shift"),
        F.when(varies, F.col("test_std") / F.col("train_std")).alias("std_ratio"),
    )


def approx_monthly_quantiles(daily: DataFrame, col: str = P.TEMPERATURE, accuracy: int = 10_000, key=P.KEY) -> DataFrame:
    """Approximate quartiles per station and calendar month (rank error at most n / accuracy)."""
    d = daily.where(F.col(col).isNotNull())
    q = F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy)
    return d.groupBy(key, F.month(P.TIME).alias("month")).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        key, "month", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def approx_active_stations(observations: DataFrame) -> DataFrame:
    """Distinct stations reporting per day.

    Repeated (day, station) pairs go before the days are counted, so the count is exact
    for every day, from one scan and without gathering a day's stations.
    """
    pairs = observations.where(in_span()).select(P.TIME, P.KEY).distinct()
    return pairs.groupBy(P.TIME).agg(F.count(P.KEY).alias("n_stations"))


def approx_lateness_quantiles(observations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile arrival delay in hours per provider."""
    obs = observations.where(in_span())
    delay = (F.unix_micros("ingested_at") - F.unix_date(P.TIME).cast("long") * F.lit(86_400_000_000)) / F.lit(3_600_000_000.0)
    d = obs.select("provider", delay.alias("delay_h"))
    q = F.percentile_approx("delay_h", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("provider").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "provider", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
