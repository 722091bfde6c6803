"""Jobs over issued forecasts and past model comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycast import presets as P
from skycast import tables as T
from skycast import workspace
from skycast.functions.forecast_rows import complete_forecast_row as complete_rows
from skycast.functions.labels import rain_alert as alert_level
from skycast.operators import joins as J
from skycast.operators import ranking as R
from skycast.operators import verification as V
from skycast.sources import csv_sinks

ISSUE_COLUMNS = (P.KEY, "issued_on", "step", "target_date", "temp_pred", "precip_pred", "alert")


def _archive(spark: SparkSession, root: str) -> DataFrame:
    return T.read_table(spark, root, "forecast_archive")


def latest_issued_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each station's most recent issue, latest rerun, one row per step as stored."""
    return T.latest_issue(_archive(spark, root)).select(*ISSUE_COLUMNS)


def alert_summary(spark: SparkSession, root: str) -> DataFrame:
    """Forecast days and stations per stored alert level and issue date (latest runs)."""
    runs = T.latest_forecast_runs(_archive(spark, root))
    return runs.groupBy("issued_on", "alert").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct(P.KEY).alias("n_stations"))


def rain_alert(spark: SparkSession, root: str) -> DataFrame:
    """Alert level of every archived forecast row from its predicted rain."""
    a = _archive(spark, root)
    return a.select(P.KEY, "issued_on", "created_at", "step", "precip_pred", alert_level("precip_pred").alias("alert_level"))


def complete_forecast_row(spark: SparkSession, root: str) -> DataFrame:
    """Every archived forecast row as a full observation row with the fixed fill-ins."""
    rows = complete_rows(_archive(spark, root))
    return rows.select(P.KEY, "issued_on", "created_at", "step", P.TIME, *P.MEASURES, "day_type",
                       "year", "month", "day", "weekday", "day_of_year")


def forecast_verification(spark: SparkSession, root: str) -> DataFrame:
    """Issued forecasts scored against later observations by temperature model and lead day."""
    runs = T.latest_forecast_runs(_archive(spark, root))
    return J.forecast_verification(T.load_daily(spark, root), runs)


def forecast_skill_by_lead(spark: SparkSession, root: str) -> DataFrame:
    """Issued temperature forecasts against persistence per climate zone and lead day:
    errors of both and the forecast's skill (above 0 = better than the issue day's value)."""
    runs = T.latest_forecast_runs(_archive(spark, root))
    zones = J.station_zones(T.read_table(spark, root, "stations"))
    return J.forecast_skill(T.load_daily(spark, root), runs, zones)


def forecast_intervals(spark: SparkSession, root: str) -> DataFrame:
    """80% intervals around each station's current forecast, from the errors of earlier ones."""
    return V.forecast_intervals(T.latest_forecast_runs(_archive(spark, root)), T.load_daily(spark, root))


def rain_alert_verification(spark: SparkSession, root: str) -> DataFrame:
    """Issued rain alerts against the rain that fell, per lead day and alert level."""
    return V.rain_alert_verification(T.latest_forecast_runs(_archive(spark, root)), T.load_daily(spark, root))


def rain_alert_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """The predicted rain above which each alert level would have worked best, per rain model."""
    return V.rain_alert_thresholds(T.latest_forecast_runs(_archive(spark, root)), T.load_daily(spark, root))


def forecast_input_audit(spark: SparkSession, root: str) -> DataFrame:
    """Which recent observations each forecast run could know, and which came only later."""
    return V.forecast_input_audit(_archive(spark, root), T.read_table(spark, root, "observations"))


def actual_vs_predicted(spark: SparkSession, root: str) -> DataFrame:
    """Each station's last 90 one-day-ahead predictions beside the observed temperature."""
    runs = T.latest_forecast_runs(_archive(spark, root))
    return J.actual_vs_predicted(T.load_daily(spark, root), runs)


def append_rows(spark: SparkSession, root: str) -> DataFrame:
    """The daily history followed by each station's latest forecast as filled-in rows."""
    cols = [P.KEY, P.TIME, P.TEMPERATURE, P.RAIN, "day_type"]
    hist = T.load_daily(spark, root).select(*cols)
    fc = J.forecast_as_rows(T.latest_issue(_archive(spark, root))).select(*cols)
    return J.append_rows(hist, fc)


def history_with_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Last 60 observed days and the latest forecast per station, tagged by origin."""
    latest = T.latest_issue(_archive(spark, root))
    return J.history_with_forecast(T.load_daily(spark, root), latest).select(
        P.KEY, P.TIME, "origin", P.TEMPERATURE, P.RAIN, "cutover_date")


def write_forecast_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write each station's latest forecast as headed CSV and return the files read back. The
    new export takes the place of the last one (``csv_sinks.current_export``)."""
    out_root = f"{workspace.base_folder(spark)}/write_forecast_csv"
    path = csv_sinks.write_forecast_csv(T.latest_issue(_archive(spark, root)), out_root)
    return csv_sinks.read_forecast_csv(spark, path)


def best_model(spark: SparkSession, root: str) -> DataFrame:
    """The winning candidate of every past comparison run and scope."""
    return R.best_model(T.read_table(spark, root, "model_runs"))


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Wins and mean scores per target and model over pooled past runs."""
    return R.model_leaderboard(T.read_table(spark, root, "model_runs"))


def top_features(spark: SparkSession, root: str) -> DataFrame:
    """The 15 most important features of each run's tree model."""
    return R.top_features(T.read_table(spark, root, "feature_scores"))


# Reference SQL (DuckDB dialect, tables as views under their names) of the jobs above.

_ALERT_CASE = """CASE WHEN {x} IS NULL THEN NULL WHEN {x} > 20 THEN '🔴 Alta' WHEN {x} > 5 THEN '🟡 Media' ELSE '🟢 Baja' END"""

LATEST_ISSUED_FORECAST_SQL = f"""WITH {T.LATEST_ISSUE_CTE}
SELECT station_id, issued_on, step, target_date, temp_pred, precip_pred, alert FROM latest"""

ALERT_SUMMARY_SQL = f"""WITH {T.LATEST_RUNS_CTE}
SELECT issued_on, alert, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations FROM runs GROUP BY 1, 2"""

RAIN_ALERT_SQL = f"""SELECT station_id, issued_on, created_at, step, precip_pred,
       {_ALERT_CASE.format(x='precip_pred')} AS alert_level FROM forecast_archive"""

_COMPLETE_ROW = """station_id, issued_on, created_at, step, target_date AS obs_date,
       round_even(temp_pred, 1) AS temp_mean, round_even(temp_pred + 5, 1) AS temp_max,
       round_even(temp_pred - 6, 1) AS temp_min,
       CASE WHEN precip_pred IS NULL THEN NULL ELSE round_even(greatest(precip_pred, 0), 1) END AS precip_mm,
       65.0 AS humidity_pct, 8.0 AS wind_kmh, 877.0 AS pressure_hpa, 3.0 AS cloud_oktas, 'Predicho' AS day_type,
       CAST(year(target_date) AS INTEGER) AS year, CAST(month(target_date) AS INTEGER) AS month,
       CAST(day(target_date) AS INTEGER) AS day, CAST(isodow(target_date) - 1 AS INTEGER) AS weekday,
       CAST(dayofyear(target_date) AS INTEGER) AS day_of_year"""

COMPLETE_FORECAST_ROW_SQL = f"SELECT {_COMPLETE_ROW} FROM forecast_archive"

FORECAST_VERIFICATION_SQL = f"""WITH {T.DAILY_CTE}, {T.LATEST_RUNS_CTE},
p AS (SELECT r.model_temp, r.step, r.temp_pred, r.precip_pred, d.temp_mean, d.precip_mm,
             r.temp_pred IS NOT NULL AND d.temp_mean IS NOT NULL AS t_ok,
             r.precip_pred IS NOT NULL AND d.precip_mm IS NOT NULL AS r_ok
      FROM runs r JOIN daily d ON d.station_id = r.station_id AND d.obs_date = r.target_date),
a AS (SELECT model_temp, step, count(CASE WHEN t_ok THEN 1 END) AS n_temp,
             avg(CASE WHEN t_ok THEN abs(temp_pred - temp_mean) END) AS temp_mae,
             sqrt(avg(CASE WHEN t_ok THEN (temp_pred - temp_mean) * (temp_pred - temp_mean) END)) AS temp_rmse,
             sum(CASE WHEN t_ok THEN (temp_pred - temp_mean) * (temp_pred - temp_mean) END) AS sse,
             regr_syy(CASE WHEN t_ok THEN temp_mean END, CASE WHEN t_ok THEN temp_pred END) AS sst,
             count(CASE WHEN r_ok THEN 1 END) AS n_rain,
             avg(CASE WHEN r_ok THEN abs(precip_pred - precip_mm) END) AS rain_mae
      FROM p GROUP BY 1, 2)
SELECT model_temp, step, n_temp, temp_mae, temp_rmse,
       CASE WHEN sst IS NULL THEN NULL WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / sst END AS temp_r2,
       n_rain, rain_mae FROM a"""

FORECAST_SKILL_BY_LEAD_SQL = f"""WITH {T.DAILY_CTE}, {T.LATEST_RUNS_CTE},
o AS (SELECT station_id, obs_date, temp_mean FROM daily
      WHERE temp_mean BETWEEN {P.VALID_RANGES[P.TEMPERATURE][0]} AND {P.VALID_RANGES[P.TEMPERATURE][1]}),
p AS (SELECT s.zone_id, r.step, r.temp_pred - a.temp_mean AS ef, b.temp_mean - a.temp_mean AS ep
      FROM runs r JOIN o a ON a.station_id = r.station_id AND a.obs_date = r.target_date
      JOIN o b ON b.station_id = r.station_id AND b.obs_date = r.issued_on
      LEFT JOIN stations s ON s.station_id = r.station_id
      WHERE r.temp_pred IS NOT NULL)
SELECT zone_id, step, count(*) AS n_pairs, avg(abs(ef)) AS forecast_mae, sqrt(avg(ef * ef)) AS forecast_rmse,
       avg(abs(ep)) AS persistence_mae, sqrt(avg(ep * ep)) AS persistence_rmse,
       CASE WHEN sum(ep * ep) > 0 THEN 1 - sum(ef * ef) / sum(ep * ep) END AS skill
FROM p GROUP BY 1, 2"""

ACTUAL_VS_PREDICTED_SQL = f"""WITH {T.DAILY_CTE}, {T.LATEST_RUNS_CTE},
p AS (SELECT d.station_id, d.obs_date, d.temp_mean AS actual, r.temp_pred AS predicted,
             row_number() OVER (PARTITION BY d.station_id ORDER BY d.obs_date DESC) AS rn
      FROM runs r JOIN daily d ON d.station_id = r.station_id AND d.obs_date = r.target_date
      WHERE r.step = 1 AND r.temp_pred IS NOT NULL AND d.temp_mean IS NOT NULL)
SELECT station_id, obs_date, actual, predicted, predicted - actual AS error FROM p WHERE rn <= 90"""

APPEND_ROWS_SQL = f"""WITH {T.DAILY_CTE}, {T.LATEST_ISSUE_CTE},
c AS (SELECT {_COMPLETE_ROW} FROM latest)
SELECT station_id, obs_date, temp_mean, precip_mm, day_type FROM daily
UNION ALL SELECT station_id, obs_date, temp_mean, precip_mm, day_type FROM c"""

HISTORY_WITH_FORECAST_SQL = f"""WITH {T.DAILY_CTE}, {T.LATEST_ISSUE_CTE},
cut AS (SELECT station_id, max(obs_date) AS cutover_date FROM daily GROUP BY 1),
o AS (SELECT station_id, obs_date, 'observed' AS origin, temp_mean, precip_mm FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY obs_date DESC) AS rn FROM daily) WHERE rn <= 60),
f AS (SELECT station_id, target_date AS obs_date, 'forecast' AS origin, temp_pred AS temp_mean, precip_pred AS precip_mm
      FROM latest)
SELECT u.*, cut.cutover_date FROM (SELECT * FROM o UNION ALL SELECT * FROM f) u JOIN cut USING (station_id)"""

WRITE_FORECAST_CSV_SQL = f"""WITH {T.LATEST_ISSUE_CTE}
SELECT station_id, target_date AS fecha, temp_pred AS temp_predicha, precip_pred AS precip_predicha, alert AS alerta
FROM latest"""

_RUNS = """r AS (SELECT run_id, target, model, position, station_id, mae, rmse,
                  CASE WHEN isnan(r2) THEN NULL ELSE r2 END AS r2
           FROM (SELECT DISTINCT ON (run_id, model, station_id) * FROM model_runs))"""

BEST_MODEL_SQL = f"""WITH {_RUNS},
b AS (SELECT *, row_number() OVER (PARTITION BY run_id, target, station_id ORDER BY r2 DESC, position) AS rn
      FROM r WHERE r2 IS NOT NULL)
SELECT run_id, target, station_id, model, position, mae, rmse, r2 FROM b WHERE rn = 1"""

MODEL_LEADERBOARD_SQL = f"""WITH {_RUNS},
p AS (SELECT run_id, target, model, position, CASE WHEN isnan(mae) THEN NULL ELSE mae END AS mae,
             CASE WHEN isnan(rmse) THEN NULL ELSE rmse END AS rmse, r2 FROM r WHERE station_id IS NULL),
w AS (SELECT target, model, count(*) AS n_wins FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, target ORDER BY r2 DESC, position) AS rn
        FROM p WHERE r2 IS NOT NULL) WHERE rn = 1 GROUP BY 1, 2),
s AS (SELECT target, model, count(DISTINCT run_id) AS n_runs, avg(mae) AS mae_avg, avg(rmse) AS rmse_avg,
             avg(r2) AS r2_avg FROM p GROUP BY 1, 2)
SELECT s.target, s.model, s.n_runs, coalesce(w.n_wins, 0) AS n_wins, s.mae_avg, s.rmse_avg, s.r2_avg
FROM s LEFT JOIN w USING (target, model)"""

TOP_FEATURES_SQL = """WITH r AS (SELECT *, CAST(row_number() OVER (PARTITION BY run_id, model ORDER BY importance DESC, position)
                                AS INTEGER) AS rank
                FROM (SELECT DISTINCT ON (run_id, model, feature) * FROM feature_scores))
SELECT run_id, model, rank, feature, position, importance, rank <= 3 AS highlight FROM r WHERE rank <= 15"""

FORECAST_INTERVALS_SQL = f"""
WITH {T.DAILY_CTE}, {T.LATEST_RUNS_CTE},
r AS (SELECT *, issued_on = max(issued_on) OVER (PARTITION BY station_id) AS is_current FROM runs),
e AS (SELECT r.*, d.temp_mean - r.temp_pred AS te, d.precip_mm - r.precip_pred AS pe
      FROM r JOIN daily d ON d.station_id = r.station_id AND d.obs_date = r.target_date WHERE NOT r.is_current),
t AS (SELECT model_temp, step, quantile_cont(te, 0.1) AS lo, quantile_cont(te, 0.9) AS hi, count(te) AS n FROM e WHERE te IS NOT NULL GROUP BY ALL),
p AS (SELECT model_precip, step, quantile_cont(pe, 0.1) AS lo, quantile_cont(pe, 0.9) AS hi, count(pe) AS n FROM e WHERE pe IS NOT NULL GROUP BY ALL)
SELECT station_id, r.step, target_date, temp_pred, temp_pred + t.lo AS temp_low, temp_pred + t.hi AS temp_high, coalesce(t.n, 0) AS n_temp,
       precip_pred, CASE WHEN p.lo IS NOT NULL THEN greatest(precip_pred + p.lo, 0) END AS precip_low,
       CASE WHEN p.hi IS NOT NULL THEN greatest(precip_pred + p.hi, 0) END AS precip_high, coalesce(p.n, 0) AS n_precip
FROM r LEFT JOIN t ON t.model_temp = r.model_temp AND t.step = r.step LEFT JOIN p ON p.model_precip = r.model_precip AND p.step = r.step
WHERE is_current"""

RAIN_ALERT_VERIFICATION_SQL = f"""
WITH {T.DAILY_CTE}, {T.LATEST_RUNS_CTE},
p AS (SELECT r.step, r.alert, d.precip_mm FROM runs r JOIN daily d ON d.station_id = r.station_id AND d.obs_date = r.target_date
      WHERE d.precip_mm IS NOT NULL),
l AS (SELECT step, '{P.ALERT_LABELS[1]}' AS level, alert IN ('{P.ALERT_LABELS[1]}', '{P.ALERT_LABELS[2]}') AS w, precip_mm > 5 AS h FROM p
      UNION ALL SELECT step, '{P.ALERT_LABELS[2]}', alert = '{P.ALERT_LABELS[2]}', precip_mm > 20 FROM p),
c AS (SELECT step, level, count(*) FILTER (w AND h) AS hits, count(*) FILTER (w AND NOT h) AS false_alarms,
             count(*) FILTER (NOT w AND h) AS misses, count(*) FILTER (NOT w AND NOT h) AS correct_negatives FROM l GROUP BY ALL)
SELECT *, hits / nullif(hits + misses, 0) AS hit_rate, false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio FROM c"""

FORECAST_INPUT_AUDIT_SQL = """
WITH runs AS (SELECT DISTINCT station_id, issued_on, created_at FROM forecast_archive),
d AS (SELECT station_id, obs_date, min(ingested_at) AS first_at, max(ingested_at) AS last_at FROM observations WHERE obs_date IS NOT NULL GROUP BY ALL),
j AS (SELECT r.*, d.obs_date, d.first_at <= r.created_at AS known, d.last_at > r.created_at AS later, d.obs_date >= r.issued_on - 14 AS recent
      FROM runs r LEFT JOIN d ON d.station_id = r.station_id AND d.obs_date < r.issued_on)
SELECT station_id, issued_on, created_at, max(obs_date) FILTER (known) AS latest_known_date,
       CAST(count(*) FILTER (recent AND known) AS INTEGER) AS known_days, CAST(count(*) FILTER (recent AND NOT known) AS INTEGER) AS late_days,
       CAST(count(*) FILTER (recent AND known AND later) AS INTEGER) AS revised_days
FROM j GROUP BY station_id, issued_on, created_at"""

RAIN_ALERT_THRESHOLDS_SQL = f"""
WITH {T.DAILY_CTE}, {T.LATEST_RUNS_CTE},
l(level, current_cut) AS (VALUES ('{P.ALERT_LABELS[1]}', 5.0::DOUBLE), ('{P.ALERT_LABELS[2]}', 20.0::DOUBLE)),
p AS (SELECT r.model_precip, l.level, l.current_cut, r.precip_pred AS pred, d.precip_mm > l.current_cut AS event
      FROM runs r JOIN daily d ON d.station_id = r.station_id AND d.obs_date = r.target_date CROSS JOIN l
      WHERE d.precip_mm IS NOT NULL AND r.precip_pred IS NOT NULL AND NOT isnan(r.precip_pred)),
c AS (SELECT DISTINCT model_precip, level, pred AS cut, false AS is_current FROM p
      UNION ALL SELECT DISTINCT model_precip, level, current_cut, true FROM p),
s AS (SELECT c.model_precip, c.level, c.cut, c.is_current,
             count(*) FILTER (p.pred > c.cut AND p.event) / nullif(count(*) FILTER (p.pred > c.cut OR p.event), 0) AS score,
             count(*) AS n_pairs, count(*) FILTER (p.event) AS n_events
      FROM c JOIN p ON p.model_precip IS NOT DISTINCT FROM c.model_precip AND p.level = c.level GROUP BY ALL)
SELECT model_precip, level, any_value(n_pairs) AS n_pairs, any_value(n_events) AS n_events,
       CASE WHEN any_value(n_events) > 0 THEN arg_max(cut, (score, cut)) FILTER (NOT is_current) END AS best_cutoff,
       CASE WHEN any_value(n_events) > 0 THEN max(score) FILTER (NOT is_current) END AS best_score,
       CASE WHEN any_value(n_events) > 0 THEN max(score) FILTER (is_current) END AS current_score
FROM s GROUP BY model_precip, level"""
