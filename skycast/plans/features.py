"""Jobs building features, splits and simple baselines from the daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycast import presets as P
from skycast import tables as T
from skycast import workspace
from skycast.operators import aggregates as A
from skycast.operators import known_history as K
from skycast.operators import models as M
from skycast.operators import ranking as R
from skycast.operators import selection as S
from skycast.operators import windows as W

TEMP_SPEC = W.FeatureSpec(P.TEMPERATURE)
RAIN_SPEC = W.FeatureSpec(P.RAIN)


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return T.load_daily(spark, root)


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Temperature 1, 2, 3, 7 and 14 rows earlier."""
    d = W.lag_features(_daily(spark, root).select(P.KEY, P.TIME, P.TEMPERATURE))
    return d.select(P.KEY, P.TIME, P.TEMPERATURE, *[f"temp_mean_lag{k}" for k in P.TARGET_LAGS])


def trailing_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature of the previous 7 and 14 rows."""
    d = W.trailing_mean(_daily(spark, root).select(P.KEY, P.TIME, P.TEMPERATURE))
    return d.select(P.KEY, P.TIME, "temp_mean_mean7", "temp_mean_mean14")


def trailing_std(spark: SparkSession, root: str) -> DataFrame:
    """Sample deviation of temperature over the previous 7 rows."""
    d = W.trailing_std(_daily(spark, root).select(P.KEY, P.TIME, P.TEMPERATURE))
    return d.select(P.KEY, P.TIME, "temp_mean_std7")


def trailing_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Highest and lowest temperature over the previous 7 rows."""
    d = W.trailing_extremes(_daily(spark, root).select(P.KEY, P.TIME, P.TEMPERATURE))
    return d.select(P.KEY, P.TIME, "temp_mean_max7", "temp_mean_min7")


def covariate_lags(spark: SparkSession, root: str) -> DataFrame:
    """Previous row's pressure, humidity and rain."""
    d = W.covariate_lags(_daily(spark, root).select(P.KEY, P.TIME, *P.COVARIATE_LAGS))
    return d.select(P.KEY, P.TIME, *[f"cov_{c}_lag1" for c in P.COVARIATE_LAGS])


def covariate_trailing_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean rain over the previous 7 rows."""
    d = W.covariate_trailing_mean(_daily(spark, root).select(P.KEY, P.TIME, P.RAIN))
    return d.select(P.KEY, P.TIME, "cov_precip_mm_mean7")


def calendar_lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Temperature 1, 2, 3, 7 and 14 calendar days earlier (NULL for a missing day)."""
    d = W.calendar_lag_features(_daily(spark, root).select(P.KEY, P.TIME, P.TEMPERATURE))
    return d.select(P.KEY, P.TIME, P.TEMPERATURE, *[f"temp_mean_day{k}" for k in P.TARGET_LAGS])


def build_features(spark: SparkSession, root: str) -> DataFrame:
    """The supervised temperature table: label and 18 leakage-free features."""
    return W.build_features(_daily(spark, root), TEMP_SPEC)


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """The supervised rain table projected to keys, label and the 18 features in order."""
    return S.select_features(W.build_features(_daily(spark, root), RAIN_SPEC), RAIN_SPEC)


def feature_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Both targets' supervised tables with short feature names, each saved once
    per input under the shared folder and read back from there. Both are built from one
    saved daily table, so deliveries are shuffled once."""
    folder = workspace.job_folder(spark, "feature_tables", f"{root}/observations.parquet")
    history = workspace.job_folder(spark, "feature_history", f"{root}/observations.parquet")
    daily = workspace.save_or_load(spark, history, lambda: _daily(spark, root).select(P.KEY, P.TIME, *P.MEASURES, "day_type"))
    out = {}
    for target in (P.TEMPERATURE, P.RAIN):
        spec = W.FeatureSpec(target, prefix="")

        def build(spec=spec, target=target):
            return W.build_features(daily, spec).withColumn("target", F.lit(target))

        out[target] = workspace.save_or_load(spark, f"{folder}/target={target}", build)
    return out


def build_feature_tables(spark: SparkSession, root: str) -> DataFrame:
    """Both targets' supervised tables, saved one table per target, returned together."""
    tables = feature_tables(spark, root)
    names = W.FeatureSpec(prefix="").feature_names()
    cols = ["target", P.KEY, P.TIME, "label", *names]
    return tables[P.TEMPERATURE].select(*cols).unionByName(tables[P.RAIN].select(*cols))


def point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    """Both targets' supervised tables with features from what was known when each day began,
    saved once per input, a folder for each target."""
    folder = workspace.job_folder(spark, "point_in_time_features", f"{root}/observations.parquet")
    observations = T.read_table(spark, root, "observations")
    saved = workspace.save_or_load(spark, folder, lambda: K.point_in_time_features(observations), partition_by=["target"])
    return saved.select("target", P.KEY, P.TIME, "label", *W.FeatureSpec(prefix="").feature_names(), "lag1_date")


def split_rows(spark: SparkSession, root: str, spec: W.FeatureSpec = TEMP_SPEC) -> DataFrame:
    return S.chronological_split(W.build_features(_daily(spark, root), spec))


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """Temperature feature rows labelled train (first 80% per station) or test."""
    return split_rows(spark, root).select(P.KEY, P.TIME, "label", "split")


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and date range of each station's train and test parts."""
    return A.split_sizes(split_rows(spark, root))


def latest_row(spark: SparkSession, root: str) -> DataFrame:
    """Newest day per station and the newest day with a complete feature row."""
    d = _daily(spark, root)
    return R.latest_row(d, W.build_features(d, TEMP_SPEC))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Yesterday's temperature as a forecast of today's, scored per station."""
    f = W.build_features(_daily(spark, root), TEMP_SPEC)
    return A.regression_metrics(f, "label", "temp_mean_lag1").select(P.KEY, "n", "mae", "rmse", "r2")


def _with_pooled(per_station: DataFrame, pooled: DataFrame) -> DataFrame:
    return per_station.unionByName(pooled.withColumn(P.KEY, F.lit(None).cast("long")))


def persistence_baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The previous week's mean as a forecast of the held-out rows, per station and pooled."""
    test = split_rows(spark, root).where(F.col("split") == "test")
    per = A.regression_metrics(test, "label", "temp_mean_mean7")
    pooled = A.regression_metrics(test, "label", "temp_mean_mean7", by=[])
    out = _with_pooled(per, pooled)
    return out.select(P.KEY, F.col("n").alias("n_test"), "mae", "rmse", "r2")


def prediction_range(spark: SparkSession, root: str) -> DataFrame:
    """Padded joint range of truth and yesterday's-value prediction on the test rows."""
    test = split_rows(spark, root).where(F.col("split") == "test")
    return A.prediction_range(test, "label", "temp_mean_lag1")


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Every feature z-scored with the pooled training mean and population deviation, long form."""
    rows = split_rows(spark, root)
    names = TEMP_SPEC.feature_names()
    z = M.standardize(rows, rows.where(F.col("split") == "train"), names)
    long = z.select(P.KEY, P.TIME, "split", *[F.col(f"z_{c}").alias(c) for c in names])
    return long.unpivot([P.KEY, P.TIME, "split"], names, "feature", "z").select(P.KEY, P.TIME, "feature", "split", "z")


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per station and temperature feature: training versus held-out mean and deviation,
    with the held-out mean's shift in training deviations."""
    return A.feature_drift(split_rows(spark, root), TEMP_SPEC.feature_names())


# Reference SQL (DuckDB dialect, tables as views under their names) of the jobs above.

_D = f"WITH {T.DAILY_CTE}"
_W = "PARTITION BY station_id ORDER BY obs_date"


def _full_sql(fn: str, col: str, n: int) -> str:
    frame = f"({_W} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count({col}) OVER {frame} = {n} THEN {fn}({col}) OVER {frame} END"


def _features_sql(spec: W.FeatureSpec) -> list[tuple[str, str]]:
    """(name, expression) of the spec's 18 features in SQL."""
    t, names = spec.target, iter(spec.feature_names())
    out = [(next(names), f"lag({t}, {k}) OVER ({_W})") for k in spec.lags]
    out += [(next(names), _full_sql("avg", t, n)) for n in spec.means]
    out.append((next(names), _full_sql("stddev_samp", t, spec.std)))
    out.append((next(names), _full_sql("max", t, spec.extremes)))
    out.append((next(names), _full_sql("min", t, spec.extremes)))
    out += [
        (next(names), "sin(2 * pi() * month(obs_date) / 12)"),
        (next(names), "cos(2 * pi() * month(obs_date) / 12)"),
        (next(names), "sin(2 * pi() * dayofyear(obs_date) / 365)"),
        (next(names), "cos(2 * pi() * dayofyear(obs_date) / 365)"),
    ]
    out += [(next(names), f"lag({c}, 1) OVER ({_W})") for c in spec.covariates]
    c, n = spec.covariate_mean
    out.append((next(names), _full_sql("avg", c, n)))
    return out


def _build_features_cte(spec: W.FeatureSpec, name: str = "f") -> str:
    feats = _features_sql(spec)
    required = list(P.MEASURES) + ["day_type"]
    wide = ", ".join(f"{e} AS {n}" for n, e in feats)
    cond = " AND ".join([f"{c} IS NOT NULL" for c in ["label"] + [n for n, _ in feats] + required])
    return f"""{name}_wide AS (SELECT station_id, obs_date, {spec.target} AS label, {', '.join(required)}, {wide} FROM daily),
{name} AS (SELECT station_id, obs_date, label, {', '.join(n for n, _ in feats)} FROM {name}_wide WHERE {cond})"""


_SPLIT = f"""{_D},
{_build_features_cte(TEMP_SPEC)},
s AS (SELECT *, CASE WHEN row_number() OVER ({_W}) <= floor(count(*) OVER (PARTITION BY station_id) * 0.8)
                THEN 'train' ELSE 'test' END AS split FROM f)"""

LAG_FEATURES_SQL = f"""{_D}
SELECT station_id, obs_date, temp_mean, {', '.join(f'lag(temp_mean, {k}) OVER ({_W}) AS temp_mean_lag{k}' for k in P.TARGET_LAGS)}
FROM daily"""

TRAILING_MEAN_SQL = f"""{_D}
SELECT station_id, obs_date, {_full_sql('avg', 'temp_mean', 7)} AS temp_mean_mean7,
       {_full_sql('avg', 'temp_mean', 14)} AS temp_mean_mean14 FROM daily"""

TRAILING_STD_SQL = f"""{_D}
SELECT station_id, obs_date, {_full_sql('stddev_samp', 'temp_mean', 7)} AS temp_mean_std7 FROM daily"""

TRAILING_EXTREMES_SQL = f"""{_D}
SELECT station_id, obs_date, {_full_sql('max', 'temp_mean', 7)} AS temp_mean_max7,
       {_full_sql('min', 'temp_mean', 7)} AS temp_mean_min7 FROM daily"""

COVARIATE_LAGS_SQL = f"""{_D}
SELECT station_id, obs_date, {', '.join(f'lag({c}, 1) OVER ({_W}) AS cov_{c}_lag1' for c in P.COVARIATE_LAGS)}
FROM daily"""

COVARIATE_TRAILING_MEAN_SQL = f"""{_D}
SELECT station_id, obs_date, {_full_sql('avg', 'precip_mm', 7)} AS cov_precip_mm_mean7 FROM daily"""

CALENDAR_LAG_FEATURES_SQL = f"""{_D}
SELECT d.station_id, d.obs_date, d.temp_mean, {', '.join(f'l{k}.temp_mean AS temp_mean_day{k}' for k in P.TARGET_LAGS)}
FROM daily d {' '.join(f'LEFT JOIN daily l{k} ON l{k}.station_id = d.station_id AND l{k}.obs_date = d.obs_date - {k}' for k in P.TARGET_LAGS)}"""

BUILD_FEATURES_SQL = f"""{_D},
{_build_features_cte(TEMP_SPEC)}
SELECT * FROM f"""

SELECT_FEATURES_SQL = f"""{_D},
{_build_features_cte(RAIN_SPEC)}
SELECT * FROM f"""

_SHORT = W.FeatureSpec(prefix="").feature_names()

BUILD_FEATURE_TABLES_SQL = f"""{_D},
{_build_features_cte(W.FeatureSpec(P.TEMPERATURE, prefix=""), "ft")},
{_build_features_cte(W.FeatureSpec(P.RAIN, prefix=""), "fr")}
SELECT 'temp_mean' AS target, * FROM ft UNION ALL SELECT 'precip_mm' AS target, * FROM fr"""

CHRONOLOGICAL_SPLIT_SQL = f"""{_SPLIT}
SELECT station_id, obs_date, label, split FROM s"""

SPLIT_SIZES_SQL = f"""{_SPLIT}
SELECT station_id, split, count(*) AS n_rows, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM s GROUP BY 1, 2"""

LATEST_ROW_SQL = f"""{_D},
{_build_features_cte(TEMP_SPEC)},
l AS (SELECT station_id, max(obs_date) AS last_date, arg_max_null(temp_mean, obs_date) AS temp_mean,
             arg_max_null(precip_mm, obs_date) AS precip_mm FROM daily GROUP BY 1),
lf AS (SELECT station_id, max(obs_date) AS last_feature_date FROM f GROUP BY 1)
SELECT l.*, lf.last_feature_date FROM l LEFT JOIN lf USING (station_id)"""


def _metrics_sql(pred: str, label: str = "label") -> str:
    e = f"({pred} - {label})"
    return f"""count(*) AS n, avg(abs{e}) AS mae, sqrt(avg({e} * {e})) AS rmse,
       CASE WHEN regr_syy({label}, {pred}) = 0 THEN (CASE WHEN sum({e} * {e}) = 0 THEN 1.0 ELSE 0.0 END)
            ELSE 1 - sum({e} * {e}) / regr_syy({label}, {pred}) END AS r2"""


REGRESSION_METRICS_SQL = f"""{_D},
{_build_features_cte(TEMP_SPEC)}
SELECT station_id, {_metrics_sql('temp_mean_lag1')} FROM f GROUP BY station_id"""

PERSISTENCE_BASELINE_METRICS_SQL = f"""{_SPLIT},
t AS (SELECT * FROM s WHERE split = 'test')
SELECT station_id, {_metrics_sql('temp_mean_mean7').replace('count(*) AS n', 'count(*) AS n_test')} FROM t GROUP BY station_id
UNION ALL
SELECT NULL AS station_id, {_metrics_sql('temp_mean_mean7').replace('count(*) AS n', 'count(*) AS n_test')} FROM t"""

PREDICTION_RANGE_SQL = f"""{_SPLIT}
SELECT station_id, min(least(label, temp_mean_lag1)) - 1 AS lo, max(greatest(label, temp_mean_lag1)) + 1 AS hi
FROM s WHERE split = 'test' GROUP BY station_id"""

_TEMP_NAMES = TEMP_SPEC.feature_names()

STANDARDIZE_SQL = f"""{_SPLIT},
long AS (SELECT * FROM (SELECT station_id, obs_date, split, {', '.join(_TEMP_NAMES)} FROM s)
         UNPIVOT (value FOR feature IN ({', '.join(_TEMP_NAMES)}))),
st AS (SELECT feature, avg(value) AS m, stddev_pop(value) AS sd FROM long WHERE split = 'train' GROUP BY feature)
SELECT station_id, obs_date, feature, split, CASE WHEN sd = 0 THEN 0.0 ELSE (value - m) / sd END AS z
FROM long JOIN st USING (feature)"""

_DRIFT_STATS = ", ".join(
    f"{fn}(CASE WHEN split = '{part}' THEN value END) AS {name}"
    for part in ("train", "test")
    for fn, name in (("count", f"n_{part}"), ("avg", f"{part}_mean"), ("stddev_samp", f"{part}_std")))

FEATURE_DRIFT_SQL = f"""{_SPLIT},
long AS (SELECT * FROM (SELECT station_id, split, {', '.join(_TEMP_NAMES)} FROM s)
         UNPIVOT (value FOR feature IN ({', '.join(_TEMP_NAMES)}))),
a AS (SELECT station_id, feature, {_DRIFT_STATS} FROM long GROUP BY 1, 2)
SELECT *, CASE WHEN train_std > 0 THEN (test_mean - train_mean) / train_std END AS mean_shift,
       CASE WHEN train_std > 0 THEN test_std / train_std END AS std_ratio FROM a"""


def _known_features_sql(target: str) -> str:
    def full(agg: str, column: str, n: int) -> str:
        return f"CASE WHEN count({column}) FILTER (nth <= {n}) = {n} THEN {agg}({column}) FILTER (nth <= {n}) END"

    columns = [f"max({target}) FILTER (nth = {k}) AS lag{k}" for k in P.TARGET_LAGS]
    columns += [f"{full('avg', target, n)} AS mean{n}" for n in P.TARGET_MEANS]
    columns += [f"{full(agg, target, 7)} AS {name}7" for agg, name in (("stddev_samp", "std"), ("max", "max"), ("min", "min"))]
    columns += [f"{f}(2 * pi() * {part}(day) / {period}) AS {name}_{f}" for part, period, name in (("month", 12, "month"), ("dayofyear", 365, "doy")) for f in ("sin", "cos")]
    columns += [f"max({c}) FILTER (nth = 1) AS cov_{c}_lag1" for c in P.COVARIATE_LAGS]
    columns += [f"{full('avg', P.RAIN, 7)} AS cov_precip_mm_mean7", "max(obs_date) AS lag1_date"]
    return f"""SELECT * FROM (SELECT '{target}' AS target, station_id, day AS obs_date, any_value(label_{target}) AS label, {', '.join(columns)}
    FROM h GROUP BY station_id, day) WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _SHORT)}"""


POINT_IN_TIME_FEATURES_SQL = f"""{_D},
v AS (SELECT DISTINCT station_id, obs_date, ingested_at, {', '.join(f'CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}' for c in K.HISTORY)}
      FROM observations WHERE obs_date IS NOT NULL),
t AS (SELECT * FROM daily WHERE {' AND '.join(f'{c} IS NOT NULL' for c in (*P.MEASURES, 'day_type'))}),
k AS (SELECT t.obs_date AS day, t.temp_mean AS label_temp_mean, t.precip_mm AS label_precip_mm, v.*
      FROM t JOIN v ON v.station_id = t.station_id AND v.obs_date < t.obs_date
        AND epoch_us(v.ingested_at) < CAST(t.obs_date - DATE '1970-01-01' AS BIGINT) * 86400000000
      QUALIFY row_number() OVER (PARTITION BY t.station_id, t.obs_date, v.obs_date ORDER BY v.ingested_at DESC) = 1),
h AS (SELECT *, row_number() OVER (PARTITION BY station_id, day ORDER BY obs_date DESC) AS nth FROM k QUALIFY nth <= 14)
{_known_features_sql(P.TEMPERATURE)} UNION ALL {_known_features_sql(P.RAIN)}"""
