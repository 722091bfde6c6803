"""Jobs over the daily table: profiles, calendar columns, labels and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycast import presets as P
from skycast import tables as T
from skycast import workspace
from skycast.functions import calendar as C
from skycast.functions import labels as L
from skycast.functions.numeric import clamp_round as clamp_round_col
from skycast.operators import aggregates as A
from skycast.operators import gaps
from skycast.operators import joins as J
from skycast.operators import neighbours as N
from skycast.operators import quality as Q
from skycast.operators import ranking as R
from skycast.operators import selection as S
from skycast.operators import windows as W

DAILY_OUT = (P.KEY, P.TIME) + P.MEASURES + ("day_type",)


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return T.load_daily(spark, root)


def observation_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per station and day, the latest delivery winning, values unchanged."""
    return _daily(spark, root).select(*P.DAILY_COLUMNS)


def series_extent(spark: SparkSession, root: str) -> DataFrame:
    """Rows and first and last date per station."""
    return A.series_extent(_daily(spark, root))


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of each measure per station."""
    return A.describe_columns(_daily(spark, root))


def monthly_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Average yearly rain total per calendar month and station."""
    return A.monthly_climatology(_daily(spark, root)).select(
        P.KEY, "month", "precip_total", "n_years", "precip_month_avg")


def monthly_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of daily temperature per station and calendar month."""
    return A.monthly_box_stats(_daily(spark, root))


def monthly_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Daily temperatures beyond their station-month whiskers."""
    return A.monthly_outliers(_daily(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of eight weather columns per station, long form."""
    return A.correlation_matrix(_daily(spark, root))


def moving_average(spark: SparkSession, root: str) -> DataFrame:
    """30-row moving averages of temperature and rain, including the current day."""
    d = W.moving_average(_daily(spark, root))
    return d.select(P.KEY, P.TIME, "temp_mean_ma30", "precip_mm_ma30")


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows with every measure and the day type present."""
    return S.drop_incomplete(_daily(spark, root).select(*DAILY_OUT))


def filter_months(spark: SparkSession, root: str, months=P.WET_MONTHS) -> DataFrame:
    """Daily rows of the given calendar months (the wet season by default)."""
    return S.filter_months(_daily(spark, root).select(*DAILY_OUT), months)


def first_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first n daily rows of each station."""
    return R.first_rows(_daily(spark, root).select(*DAILY_OUT), n)


def last_rows(spark: SparkSession, root: str, n: int = 60) -> DataFrame:
    """The last n daily rows of each station, newest first."""
    return R.last_rows(_daily(spark, root).select(*DAILY_OUT), n)


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Year, month, day, weekday (Monday = 0) and day of year of each daily row's date."""
    d = _daily(spark, root).select(P.KEY, P.TIME)
    return C.calendar_parts(d)


def date_labels(spark: SparkSession, root: str, offset_days: int = 1) -> DataFrame:
    """Shifted dates as ISO text, Spanish month abbreviation and month-year label."""
    return C.date_labels(_daily(spark, root).select(P.KEY, P.TIME), offset_days)


def cyclic_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Sine and cosine encodings of month and day of year."""
    return C.cyclic_encoding(_daily(spark, root).select(P.KEY, P.TIME))


def rain_class(spark: SparkSession, root: str) -> DataFrame:
    """Rain class of each day's measured rain."""
    d = _daily(spark, root).select(P.KEY, P.TIME, P.RAIN)
    return d.withColumn("rain_class", L.rain_class(P.RAIN))


def season_label(spark: SparkSession, root: str) -> DataFrame:
    """Season of each day's month."""
    d = _daily(spark, root).select(P.KEY, P.TIME)
    return d.withColumn("season", L.season_label(F.month(P.TIME)))


def clamp_round(spark: SparkSession, root: str) -> DataFrame:
    """Measures bounded to their physical ranges and rounded half to even."""
    d = _daily(spark, root)
    return d.select(P.KEY, P.TIME, *[clamp_round_col(c, lo, hi, dg).alias(c) for c, (lo, hi, dg) in P.CLAMPS.items()])


def calendar_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day per station from its first day to 30 days after its last."""
    return J.calendar_spine(_daily(spark, root))


def missing_day_report(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing days inside each station's observed range."""
    return J.missing_day_report(_daily(spark, root))


def day_type_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Days whose delivered day type disagrees with their measured rain."""
    return Q.day_type_consistency_check(_daily(spark, root))


def rain_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Days per rain class, station and year."""
    return A.rain_class_counts(_daily(spark, root))


def wet_season_totals(spark: SparkSession, root: str) -> DataFrame:
    """Wet-season rain total and rainy days per station and year, with the wet share."""
    wet = J.station_wet_months(T.read_table(spark, root, "stations"), T.read_table(spark, root, "climate_zones"))
    return A.wet_season_totals(_daily(spark, root), wet)


def zone_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Monthly temperature and rain averages per climate zone, beside the expected level."""
    d = _daily(spark, root).join(J.station_zones(T.read_table(spark, root, "stations")), P.KEY, "left")
    return A.zone_climatology(d, T.read_table(spark, root, "zone_months"))


def seasonal_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Each day's zone-month parameters and expected temperature."""
    b = J.seasonal_baseline(_daily(spark, root), T.read_table(spark, root, "stations"),
                            T.read_table(spark, root, "climate_zones"), T.read_table(spark, root, "zone_months"))
    return b.select(P.KEY, P.TIME, "zone_id", "temp_level_c", "rain_probability", "expected_temp")


def gap_filled_history(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day of each station within the usual span, with missing temperature,
    humidity, pressure and rain filled in, so that no training row is lost to a gap."""
    return gaps.gap_filled(_daily(spark, root).where(T.in_span()))


def seasonal_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean departure of temperature from the zone's expected value, per station."""
    b = J.seasonal_baseline(_daily(spark, root), T.read_table(spark, root, "stations"),
                            T.read_table(spark, root, "climate_zones"), T.read_table(spark, root, "zone_months"))
    return A.seasonal_anomaly(b)


def station_warming_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per station, the observed warming trend of temperature departures from the zone's
    monthly level, beside the zone's stated trend and their gap."""
    b = J.seasonal_baseline(_daily(spark, root), T.read_table(spark, root, "stations"),
                            T.read_table(spark, root, "climate_zones"), T.read_table(spark, root, "zone_months"))
    return A.warming_trend(b)


def approx_monthly_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate temperature quartiles per station and calendar month."""
    return A.approx_monthly_quantiles(_daily(spark, root))


def approx_active_stations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stations reporting per day."""
    return A.approx_active_stations(T.read_table(spark, root, "observations"))


def approx_lateness_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate arrival-delay percentiles per provider."""
    return A.approx_lateness_quantiles(T.read_table(spark, root, "observations"))


def calendar_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries whose calendar columns are missing or disagree with their date."""
    return Q.calendar_consistency_check(T.read_table(spark, root, "observations"))


def provider_delivery_stats(spark: SparkSession, root: str) -> DataFrame:
    """Delivery health per provider."""
    return Q.provider_delivery_stats(T.read_table(spark, root, "observations"))


def neighbour_check(spark: SparkSession, root: str) -> DataFrame:
    """Every day's temperature beside what the ten nearest stations suggest, to find faulty
    sensors whose readings pass every range check."""
    counted = N.counted_temperatures(_daily(spark, root))
    stations = T.read_table(spark, root, "stations").select(P.KEY, "latitude", "longitude").join(counted, P.KEY, "left_semi")
    return N.neighbour_check(counted, N.nearest_stations(stations, workspace.run_folder(spark, "nearest_stations")))


# Reference SQL (DuckDB dialect, tables as views under their names) of the jobs above.

_D = f"WITH {T.DAILY_CTE}"
_MEAS = ", ".join(P.MEASURES)
_MONTH = "CAST(month(obs_date) AS INTEGER)"

OBSERVATION_DEDUP_SQL = f"{_D} SELECT station_id, obs_date, {_MEAS}, day_type, provider, ingested_at FROM daily"

SERIES_EXTENT_SQL = f"""{_D}
SELECT station_id, count(*) AS n_rows, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM daily GROUP BY station_id"""

DESCRIBE_COLUMNS_SQL = f"""{_D},
long AS (SELECT * FROM (SELECT station_id, {_MEAS} FROM daily)
         UNPIVOT INCLUDE NULLS (value FOR "column" IN ({_MEAS})))
SELECT station_id, "column", count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM long GROUP BY station_id, "column\""""

MONTHLY_CLIMATOLOGY_SQL = f"""{_D},
m AS (SELECT station_id, {_MONTH} AS month, coalesce(sum(precip_mm), 0.0) AS precip_total FROM daily GROUP BY 1, 2),
y AS (SELECT station_id, CAST(count(DISTINCT year(obs_date)) AS INTEGER) AS n_years FROM daily GROUP BY 1)
SELECT station_id, month, precip_total, n_years, precip_total / n_years AS precip_month_avg
FROM m JOIN y USING (station_id)"""

_BOX = f"""{_D},
v AS (SELECT station_id, {_MONTH} AS month, obs_date, temp_mean FROM daily WHERE temp_mean IS NOT NULL),
q AS (SELECT station_id, month, count(*) AS n, quantile_cont(temp_mean, 0.25) AS q1,
             quantile_cont(temp_mean, 0.5) AS median, quantile_cont(temp_mean, 0.75) AS q3
      FROM v GROUP BY 1, 2),
w AS (SELECT v.station_id, v.month,
             min(CASE WHEN temp_mean >= q1 - 1.5 * (q3 - q1) THEN temp_mean END) AS whisker_low,
             max(CASE WHEN temp_mean <= q3 + 1.5 * (q3 - q1) THEN temp_mean END) AS whisker_high
      FROM v JOIN q USING (station_id, month) GROUP BY 1, 2)"""

MONTHLY_BOX_STATS_SQL = f"""{_BOX}
SELECT q.station_id, q.month, q.n, q.q1, q.median, q.q3, w.whisker_low, w.whisker_high,
       count(CASE WHEN v.temp_mean < w.whisker_low OR v.temp_mean > w.whisker_high THEN 1 END) AS n_outliers
FROM q JOIN w USING (station_id, month) JOIN v USING (station_id, month)
GROUP BY ALL"""

MONTHLY_OUTLIERS_SQL = f"""{_BOX}
SELECT v.station_id, v.obs_date, v.temp_mean,
       CASE WHEN v.temp_mean < w.whisker_low THEN 'low' ELSE 'high' END AS side
FROM v JOIN w USING (station_id, month)
WHERE v.temp_mean < w.whisker_low OR v.temp_mean > w.whisker_high"""

_CORR_COLS = ("temp_mean", "temp_max", "temp_min", "precip_mm", "humidity_pct", "wind_kmh", "pressure_hpa", "month")

CORRELATION_MATRIX_SQL = f"""{_D},
wide AS (SELECT station_id, obs_date, {', '.join(c for c in _CORR_COLS if c != 'month')},
                CAST(month(obs_date) AS DOUBLE) AS month FROM daily),
long AS (UNPIVOT wide ON {', '.join(_CORR_COLS)} INTO NAME name VALUE value),
names AS (SELECT unnest([{', '.join(repr(c) for c in _CORR_COLS)}]) AS name),
grid AS (SELECT s.station_id, a.name AS col_a, b.name AS col_b
         FROM (SELECT DISTINCT station_id FROM daily) s, names a, names b),
pairs AS (SELECT x.station_id, x.name AS col_a, y.name AS col_b,
                 regr_sxy(y.value, x.value) AS sxy, regr_sxx(y.value, x.value) AS sxx, regr_syy(y.value, x.value) AS syy
          FROM long x JOIN long y USING (station_id, obs_date) GROUP BY 1, 2, 3)
SELECT g.station_id, g.col_a, g.col_b,
       CASE WHEN p.sxx > 0 AND p.syy > 0 THEN p.sxy / sqrt(p.sxx * p.syy) END AS corr
FROM grid g LEFT JOIN pairs p USING (station_id, col_a, col_b)"""

MOVING_AVERAGE_SQL = f"""{_D},
w AS (SELECT station_id, obs_date,
        count(temp_mean) OVER r AS n_t, avg(temp_mean) OVER r AS avg_t,
        count(precip_mm) OVER r AS n_p, avg(precip_mm) OVER r AS avg_p
      FROM daily WINDOW r AS (PARTITION BY station_id ORDER BY obs_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT station_id, obs_date, CASE WHEN n_t = 30 THEN avg_t END AS temp_mean_ma30,
       CASE WHEN n_p = 30 THEN avg_p END AS precip_mm_ma30 FROM w"""

_DAILY_OUT = f"station_id, obs_date, {_MEAS}, day_type"

DROP_INCOMPLETE_SQL = f"""{_D}
SELECT {_DAILY_OUT} FROM daily
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in P.MEASURES)} AND day_type IS NOT NULL"""

FILTER_MONTHS_SQL = f"{_D} SELECT {_DAILY_OUT} FROM daily WHERE month(obs_date) IN (6, 7, 8, 9, 10)"

FIRST_ROWS_SQL = f"""{_D}
SELECT * FROM (SELECT {_DAILY_OUT},
  CAST(row_number() OVER (PARTITION BY station_id ORDER BY obs_date) AS INTEGER) AS rn FROM daily) WHERE rn <= 10"""

LAST_ROWS_SQL = f"""{_D}
SELECT * FROM (SELECT {_DAILY_OUT},
  CAST(row_number() OVER (PARTITION BY station_id ORDER BY obs_date DESC) AS INTEGER) AS rn FROM daily) WHERE rn <= 60"""

CALENDAR_PARTS_SQL = f"""{_D}
SELECT station_id, obs_date, CAST(year(obs_date) AS INTEGER) AS year, {_MONTH} AS month,
       CAST(day(obs_date) AS INTEGER) AS day, CAST(isodow(obs_date) - 1 AS INTEGER) AS weekday,
       CAST(dayofyear(obs_date) AS INTEGER) AS day_of_year
FROM daily"""

DATE_LABELS_SQL = f"""{_D},
n AS (SELECT station_id, obs_date, obs_date + 1 AS next_date FROM daily)
SELECT station_id, obs_date, next_date, strftime(next_date, '%Y-%m-%d') AS iso,
       list_extract({list(P.MONTH_ABBR)}, month(next_date)) AS month_abbr,
       list_extract({list(P.MONTH_ABBR)}, month(next_date)) || ' ' || strftime(next_date, '%Y') AS month_year
FROM n"""

CYCLIC_ENCODING_SQL = f"""{_D}
SELECT station_id, obs_date,
       sin(2 * pi() * month(obs_date) / 12) AS month_sin, cos(2 * pi() * month(obs_date) / 12) AS month_cos,
       sin(2 * pi() * dayofyear(obs_date) / 365) AS doy_sin, cos(2 * pi() * dayofyear(obs_date) / 365) AS doy_cos
FROM daily"""

RAIN_CLASS_CASE = """CASE WHEN precip_mm IS NULL THEN NULL WHEN precip_mm = 0 THEN 'Despejado'
       WHEN precip_mm < 5 THEN 'Llovizna' WHEN precip_mm < 20 THEN 'Lluvia_moderada' ELSE 'Lluvia_intensa' END"""

RAIN_CLASS_SQL = f"{_D} SELECT station_id, obs_date, precip_mm, {RAIN_CLASS_CASE} AS rain_class FROM daily"

SEASON_LABEL_SQL = f"""{_D}
SELECT station_id, obs_date, CASE WHEN month(obs_date) IN (6, 7, 8, 9, 10) THEN 'wet'
  WHEN month(obs_date) IN (11, 12, 1, 2) THEN 'cool_dry' WHEN month(obs_date) IN (3, 4, 5) THEN 'transition' END AS season
FROM daily"""


def _clamp_sql(c: str, lo: float, hi: float, digits: int) -> str:
    return f"CASE WHEN {c} IS NULL THEN NULL ELSE round_even(least(greatest({c}, {lo}), {hi}), {digits}) END AS {c}"


CLAMP_ROUND_SQL = f"""{_D}
SELECT station_id, obs_date, {', '.join(_clamp_sql(c, lo, hi, d) for c, (lo, hi, d) in P.CLAMPS.items())} FROM daily"""

_SPAN = f"obs_date BETWEEN DATE '{P.SPAN_START}' AND DATE '{P.SPAN_END}'"

CALENDAR_SPINE_SQL = f"""{_D},
d AS (SELECT station_id, obs_date FROM daily WHERE {_SPAN}),
b AS (SELECT station_id, min(obs_date) AS f, max(obs_date) AS l FROM d GROUP BY 1),
s AS (SELECT station_id, l, CAST(unnest(generate_series(f, l + 30, INTERVAL 1 DAY)) AS DATE) AS obs_date FROM b)
SELECT s.station_id, s.obs_date, d.obs_date IS NOT NULL AS observed, s.obs_date > s.l AS future
FROM s LEFT JOIN d USING (station_id, obs_date)"""

MISSING_DAY_REPORT_SQL = f"""{_D},
d AS (SELECT station_id, obs_date, lag(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) AS prev
      FROM daily WHERE {_SPAN})
SELECT station_id, prev + 1 AS gap_start, obs_date - 1 AS gap_end, CAST(obs_date - prev - 1 AS INTEGER) AS gap_days
FROM d WHERE obs_date - prev > 1"""

DAY_TYPE_CONSISTENCY_CHECK_SQL = f"""{_D},
e AS (SELECT station_id, obs_date, precip_mm, day_type AS delivered, {RAIN_CLASS_CASE} AS expected FROM daily)
SELECT * FROM e WHERE expected IS NOT NULL AND (delivered IS NULL OR lower(trim(delivered)) <> lower(expected))"""

RAIN_CLASS_COUNTS_SQL = f"""{_D}
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, {RAIN_CLASS_CASE} AS rain_class, count(*) AS n_days
FROM daily WHERE precip_mm IS NOT NULL GROUP BY ALL"""

WET_SEASON_TOTALS_SQL = f"""{_D},
z AS (SELECT s.station_id, c.wet_months FROM stations s LEFT JOIN climate_zones c USING (zone_id)),
d AS (SELECT daily.station_id, obs_date, precip_mm,
             list_contains(coalesce(z.wet_months, [6, 7, 8, 9, 10]), CAST(month(obs_date) AS INTEGER)) AS wet
      FROM daily LEFT JOIN z USING (station_id)),
t AS (SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year,
             coalesce(sum(CASE WHEN wet THEN precip_mm END), 0.0) AS wet_total,
             count(CASE WHEN wet AND precip_mm > 0 THEN 1 END) AS wet_days,
             coalesce(sum(precip_mm), 0.0) AS year_total
      FROM d GROUP BY 1, 2)
SELECT *, CASE WHEN year_total <> 0 THEN wet_total / year_total END AS wet_share FROM t"""

ZONE_CLIMATOLOGY_SQL = f"""{_D},
d AS (SELECT daily.*, s.zone_id, {_MONTH} AS month FROM daily LEFT JOIN stations s USING (station_id)),
a AS (SELECT zone_id, month, count(DISTINCT station_id) AS n_stations, count(*) AS n_rows,
             avg(temp_mean) AS temp_mean_avg, avg(precip_mm) AS precip_mm_avg FROM d GROUP BY 1, 2),
zm AS (SELECT DISTINCT zone_id, month, temp_level_c FROM zone_months)
SELECT a.*, zm.temp_level_c FROM a LEFT JOIN zm USING (zone_id, month)"""

_BASELINE = f"""{_D},
b AS (SELECT daily.station_id, daily.obs_date, daily.temp_mean, s.zone_id, zm.temp_level_c, zm.rain_probability,
             zm.temp_level_c + cz.temp_trend_c_per_year * (year(daily.obs_date) - cz.base_year) AS expected_temp
      FROM daily LEFT JOIN stations s USING (station_id)
      LEFT JOIN (SELECT DISTINCT zone_id, month, temp_level_c, rain_probability FROM zone_months) zm
        ON zm.zone_id = s.zone_id AND zm.month = month(daily.obs_date)
      LEFT JOIN climate_zones cz ON cz.zone_id = s.zone_id)"""

SEASONAL_BASELINE_SQL = f"""{_BASELINE}
SELECT station_id, obs_date, zone_id, temp_level_c, rain_probability, expected_temp FROM b"""

SEASONAL_ANOMALY_SQL = f"""{_BASELINE}
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, {_MONTH} AS month, count(*) AS n_days,
       avg(temp_mean - expected_temp) AS anomaly
FROM b WHERE temp_mean IS NOT NULL AND expected_temp IS NOT NULL GROUP BY 1, 2, 3"""

STATION_WARMING_TREND_SQL = f"""{_BASELINE},
t AS (SELECT b.*, cz.temp_trend_c_per_year AS zone_trend FROM b LEFT JOIN climate_zones cz USING (zone_id))
SELECT station_id, zone_id, count(*) AS n_days, min(obs_date) AS first_date, max(obs_date) AS last_date,
       regr_slope(temp_mean - temp_level_c, (obs_date - DATE '1970-01-01') / 365.25) AS trend_c_per_year,
       regr_r2(temp_mean - temp_level_c, (obs_date - DATE '1970-01-01') / 365.25) AS r2,
       max(zone_trend) AS zone_trend_c_per_year,
       regr_slope(temp_mean - temp_level_c, (obs_date - DATE '1970-01-01') / 365.25) - max(zone_trend) AS trend_gap
FROM t WHERE temp_mean BETWEEN {P.VALID_RANGES[P.TEMPERATURE][0]} AND {P.VALID_RANGES[P.TEMPERATURE][1]}
  AND temp_level_c IS NOT NULL AND obs_date BETWEEN DATE '{P.SPAN_START}' AND DATE '{P.SPAN_END}'
GROUP BY 1, 2"""

_CAL_CHECK = [
    ("year", "year(obs_date)"), ("month", "month(obs_date)"), ("day", "day(obs_date)"),
    ("weekday", "isodow(obs_date) - 1"), ("day_of_year", "dayofyear(obs_date)"),
]

CALENDAR_CONSISTENCY_CHECK_SQL = f"""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, obs_date, ingested_at) AS _rn
                          FROM observations WHERE obs_date IS NOT NULL) WHERE _rn = 1),
b AS (SELECT station_id, obs_date, ingested_at, list_filter([{', '.join(
    f"CASE WHEN {c} IS NULL OR {c} <> {e} THEN '{c}' END" for c, e in _CAL_CHECK)}], lambda x: x IS NOT NULL) AS bad_columns
      FROM d)
SELECT * FROM b WHERE len(bad_columns) > 0"""

_LATE = "(obs_date IS NOT NULL AND epoch_us(ingested_at) >= (CAST(obs_date - DATE '1970-01-01' AS BIGINT) + 2) * 86400000000)"

PROVIDER_DELIVERY_STATS_SQL = f"""
WITH o AS (SELECT *, max(ingested_at) OVER (PARTITION BY station_id, obs_date) AS _newest FROM observations),
a AS (SELECT provider, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations,
             count(CASE WHEN {_LATE} THEN 1 END) AS late_rows,
             count(CASE WHEN obs_date IS NOT NULL AND ingested_at < _newest THEN 1 END) AS superseded_rows
      FROM o GROUP BY provider),
u AS (SELECT provider, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM observations) GROUP BY provider)
SELECT a.provider, n_rows, n_stations, n_rows - n_distinct AS duplicate_rows, late_rows, superseded_rows
FROM a JOIN u USING (provider)"""


def _line_sql(c: str) -> str:
    return f"""CASE WHEN {c} IS NOT NULL THEN {c}
      WHEN b_{c} IS NULL THEN a_{c}.v WHEN a_{c} IS NULL THEN b_{c}.v
      ELSE b_{c}.v + (a_{c}.v - b_{c}.v) * date_diff('day', b_{c}.d, obs_date) / date_diff('day', b_{c}.d, a_{c}.d) END"""


_SMOOTH_SQL = {c: _line_sql(c) for c in gaps.SMOOTH}
_VALID_SQL = ", ".join(f"CASE WHEN {c} BETWEEN {P.VALID_RANGES[c][0]} AND {P.VALID_RANGES[c][1]} THEN {c} END AS {c}" for c in gaps.FILLED)
_NEAREST_SQL = ", ".join(
    f"""last_value(CASE WHEN {c} IS NOT NULL THEN {{'d': obs_date, 'v': {c}}} END IGNORE NULLS) OVER (
          PARTITION BY station_id ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b_{c},
        first_value(CASE WHEN {c} IS NOT NULL THEN {{'d': obs_date, 'v': {c}}} END IGNORE NULLS) OVER (
          PARTITION BY station_id ORDER BY obs_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS a_{c}"""
    for c in gaps.SMOOTH)

GAP_FILLED_HISTORY_SQL = f"""
WITH {T.DAILY_CTE},
v AS (SELECT station_id, obs_date, {_VALID_SQL} FROM daily WHERE obs_date BETWEEN DATE '{P.SPAN_START}' AND DATE '{P.SPAN_END}'),
s AS (SELECT station_id, CAST(unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY)) AS DATE) AS obs_date FROM v GROUP BY station_id),
j AS (SELECT s.station_id, s.obs_date, {', '.join(f'v.{c}' for c in gaps.FILLED)}, v.obs_date IS NOT NULL AS observed
      FROM s LEFT JOIN v ON v.station_id = s.station_id AND v.obs_date = s.obs_date),
n AS (SELECT *, {_NEAREST_SQL},
        avg(precip_mm) OVER (PARTITION BY station_id, month(obs_date)) AS of_month, avg(precip_mm) OVER (PARTITION BY station_id) AS of_station FROM j),
f AS (SELECT station_id, obs_date, observed, {', '.join(f'{c} AS raw_{c}, {e} AS {c}' for c, e in _SMOOTH_SQL.items())},
        precip_mm AS raw_precip_mm, coalesce(precip_mm, of_month, of_station) AS precip_mm FROM n)
SELECT station_id, obs_date, {', '.join(gaps.FILLED)}, observed,
  CAST({' + '.join(f'CAST(raw_{c} IS NULL AND {c} IS NOT NULL AS INTEGER)' for c in gaps.FILLED)} AS INTEGER) AS n_filled FROM f"""

NEIGHBOUR_CHECK_SQL = f"""WITH {T.DAILY_CTE},
c AS (SELECT station_id, obs_date, temp_mean, avg(temp_mean) OVER (PARTITION BY station_id, month(obs_date)) AS usual
      FROM daily WHERE temp_mean BETWEEN -90 AND 60),
s AS (SELECT station_id, radians(latitude) AS lat, radians(longitude) AS lon FROM stations
      WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND station_id IN (SELECT station_id FROM c)),
n AS (SELECT a.station_id, b.station_id AS neighbour FROM s a JOIN s b ON a.station_id <> b.station_id
      QUALIFY row_number() OVER (PARTITION BY a.station_id ORDER BY
        pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2), b.station_id) <= 10)
SELECT c.station_id, c.obs_date, c.temp_mean, CAST(count(o.temp_mean) AS INTEGER) AS n_neighbours,
       c.usual + median(o.temp_mean - o.usual) AS expected_temp
FROM c LEFT JOIN n ON n.station_id = c.station_id LEFT JOIN c o ON o.station_id = n.neighbour AND o.obs_date = c.obs_date
GROUP BY c.station_id, c.obs_date, c.temp_mean, c.usual"""
