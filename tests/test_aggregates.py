import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from skycast.operators import aggregates as A
from tests.conftest import DAILY_SCHEMA, daily_rows


def test_regression_metrics_worked_example(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0), (1, 2.0, 2.0), (1, 3.0, 3.0), (1, 4.0, 6.0)], "station_id long, label double, prediction double")
    r = A.regression_metrics(df).first()
    assert (r.n, r.mae, r.rmse) == (4, 0.5, 1.0)
    assert r.r2 == pytest.approx(0.2)


def test_r2_of_constant_labels(spark):
    df = spark.createDataFrame([(1, 2.0, 2.0), (1, 2.0, 2.0), (2, 2.0, 2.0), (2, 2.0, 3.0)], "station_id long, label double, prediction double")
    got = {r.station_id: r.r2 for r in A.regression_metrics(df).collect()}
    assert got == {1: 1.0, 2: 0.0}


def test_box_stats_worked_example(spark):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 40.0]
    df = spark.createDataFrame(daily_rows(1, "2024-03-01", values), DAILY_SCHEMA)
    r = A.monthly_box_stats(df).first()
    assert (r.n, r.q1, r.median, r.q3) == (8, 2.75, 4.5, 6.25)
    assert (r.whisker_low, r.whisker_high, r.n_outliers) == (1.0, 7.0, 1)
    out = A.monthly_outliers(df).collect()
    assert [(o.temp_mean, o.side) for o in out] == [(40.0, "high")]


def test_correlation_of_constant_column_is_null(spark):
    rows = daily_rows(1, "2024-03-01", [1.0, 2.0, 4.0, 3.0], rain=[0.5, 0.1, 0.9, 0.2])
    df = spark.createDataFrame(rows, DAILY_SCHEMA)
    got = {(r.col_a, r.col_b): r.corr for r in A.correlation_matrix(df).collect()}
    assert len(got) == 64
    assert got[("humidity_pct", "temp_mean")] is None
    assert got[("temp_mean", "temp_mean")] == 1.0
    assert got[("temp_mean", "precip_mm")] == got[("precip_mm", "temp_mean")]
    expected = pd.Series([1.0, 2.0, 4.0, 3.0]).corr(pd.Series([0.5, 0.1, 0.9, 0.2]))
    assert got[("temp_mean", "precip_mm")] == pytest.approx(expected)


def test_describe_matches_pandas(spark):
    temps = [3.0, 1.5, None, 8.25, 4.0, 4.0, 11.0]
    df = spark.createDataFrame(daily_rows(1, "2024-03-01", temps), DAILY_SCHEMA)
    r = A.describe_columns(df).where(F.col("column") == "temp_mean").first()
    s = pd.Series([t for t in temps if t is not None])
    d = s.describe()
    assert r.n == 6
    for got, want in [(r.mean, d["mean"]), (r.std, d["std"]), (r.min, d["min"]), (r.q25, d["25%"]),
                      (r.q50, d["50%"]), (r.q75, d["75%"]), (r.max, d["max"])]:
        assert got == pytest.approx(want)


def test_monthly_climatology_divides_by_years_seen(spark):
    rows = daily_rows(1, "2022-01-30", [1.0, 1.0], rain=[2.0, 4.0]) + daily_rows(1, "2023-06-01", [1.0], rain=[1.0])
    got = {r.month: (r.precip_total, r.n_years, r.precip_month_avg) for r in A.monthly_climatology(spark.createDataFrame(rows, DAILY_SCHEMA)).collect()}
    assert got == {1: (6.0, 2, 3.0), 6: (1.0, 2, 0.5)}


def test_active_stations_exact_when_small(spark):
    day = dt.date(2020, 5, 5)
    obs = spark.createDataFrame([(s, day) for s in range(1, 98)] + [(1, day)], "station_id long, obs_date date")
    assert A.approx_active_stations(obs).first().n_stations == 97


def test_warming_trend_recovers_a_planted_slope(spark):
    import datetime as dt

    import numpy as np

    from skycast.operators.aggregates import warming_trend

    schema = ("station_id long, obs_date date, temp_mean double, zone_id long, temp_level_c double, "
              "temp_trend_c_per_year double")
    rows, xs, ys = [], [], []
    d0 = dt.date(2019, 1, 1)
    for i in range(0, 900, 7):
        d = d0 + dt.timedelta(days=i)
        level = 10.0 + d.month
        temp = level + 0.25 * ((d - dt.date(1970, 1, 1)).days / 365.25 - 49) + (0.3 if i % 2 else -0.3)
        rows.append((1, d, temp, 5, level, 0.2))
        xs.append((d - dt.date(1970, 1, 1)).days / 365.25)
        ys.append(temp - level)
    rows.append((1, dt.date(2020, 6, 1), -9999.0, 5, 16.0, 0.2))   # sentinel, out of range
    rows.append((1, dt.date(1970, 1, 1), 40.0, 5, 11.0, 0.2))      # misdated, outside the span
    rows.append((2, dt.date(2020, 1, 1), 12.0, 5, 11.0, 0.2))      # a single usable day
    rows.append((2, dt.date(2020, 1, 2), None, 5, 11.0, 0.2))
    got = {r.station_id: r for r in warming_trend(spark.createDataFrame(rows, schema)).collect()}
    slope, _ = np.polyfit(xs, ys, 1)
    assert got[1].n_days == len(xs)
    assert abs(got[1].trend_c_per_year - slope) < 1e-9
    assert abs(got[1].trend_gap - (slope - 0.2)) < 1e-9
    assert got[2].n_days == 1 and got[2].trend_c_per_year is None


def test_feature_drift_matches_numpy(spark):
    import numpy as np

    from skycast.operators.aggregates import feature_drift

    rng = np.random.default_rng(7)
    rows = []
    for station in (1, 2):
        for i in range(40):
            split = "train" if i < 30 else "test"
            a = float(rng.normal(10 + (3 if split == "test" and station == 2 else 0), 2))
            rows.append((station, split, a, 5.0))             # b is constant
    df = spark.createDataFrame(rows, "station_id long, split string, a double, b double")
    got = {(r.station_id, r.feature): r for r in feature_drift(df, ["a", "b"]).collect()}
    assert len(got) == 4
    for station in (1, 2):
        tr = np.array([r[2] for r in rows if r[0] == station and r[1] == "train"])
        te = np.array([r[2] for r in rows if r[0] == station and r[1] == "test"])
        g = got[(station, "a")]
        assert (g.n_train, g.n_test) == (30, 10)
        assert abs(g.mean_shift - (te.mean() - tr.mean()) / tr.std(ddof=1)) < 1e-9
        assert abs(g.std_ratio - te.std(ddof=1) / tr.std(ddof=1)) < 1e-9
        assert got[(station, "b")].mean_shift is None and got[(station, "b")].train_std == 0.0
    assert got[(2, "a")].mean_shift > got[(1, "a")].mean_shift
