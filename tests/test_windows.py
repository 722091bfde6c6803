import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skycast.operators import gaps
from skycast.operators import windows as W
from skycast.operators.selection import chronological_split
from tests.conftest import DAILY_SCHEMA, daily_rows


def test_ramp_warm_up_and_features(spark, ramp):
    rows = W.build_features(ramp).orderBy("obs_date").collect()
    assert [r.label for r in rows] == [15.0, 16.0, 17.0, 18.0, 19.0, 20.0]
    r = rows[0]
    assert [r.temp_mean_lag1, r.temp_mean_lag2, r.temp_mean_lag3, r.temp_mean_lag7, r.temp_mean_lag14] == [14, 13, 12, 8, 1]
    assert r.temp_mean_mean7 == pytest.approx(11.0)
    assert r.temp_mean_mean14 == pytest.approx(7.5)
    assert r.temp_mean_std7 == pytest.approx(2.160247, abs=1e-6)
    assert (r.temp_mean_max7, r.temp_mean_min7) == (14.0, 8.0)


def test_feature_order_is_fixed(spark, ramp):
    cols = W.build_features(ramp).columns
    assert cols[:3] == ["station_id", "obs_date", "label"]
    assert cols[3:] == W.FeatureSpec().feature_names()
    assert len(cols[3:]) == 18


def test_split_of_ramp(spark, ramp):
    rows = chronological_split(W.build_features(ramp)).orderBy("obs_date").collect()
    assert [r.split for r in rows] == ["train"] * 4 + ["test"] * 2


def test_short_series_has_no_feature_rows(spark):
    df = spark.createDataFrame(daily_rows(1, "2024-01-01", [float(i) for i in range(1, 15)]), DAILY_SCHEMA)
    assert W.build_features(df).count() == 0


def test_lags_count_rows_not_days_and_stations_are_independent(spark):
    rows = daily_rows(1, "2024-01-01", [1.0, 2.0, 3.0]) + daily_rows(2, "2024-01-01", [100.0, 200.0])
    rows = [r for r in rows if r[1] != dt.date(2024, 1, 2) or r[0] == 2]
    df = W.lag_features(spark.createDataFrame(rows, DAILY_SCHEMA))
    got = {(r.station_id, r.obs_date.day): r.temp_mean_lag1 for r in df.collect()}
    assert got[(1, 3)] == 1.0
    assert got[(2, 1)] is None and got[(2, 2)] == 100.0


def test_calendar_lags_are_null_after_a_missing_day(spark):
    rows = [r for r in daily_rows(1, "2024-01-01", [1.0, 2.0, 3.0, 4.0]) if r[1].day != 2]
    got = {r.obs_date.day: r.temp_mean_day1 for r in W.calendar_lag_features(spark.createDataFrame(rows, DAILY_SCHEMA)).collect()}
    assert got == {1: None, 3: None, 4: 3.0}


def test_window_with_a_null_is_null(spark):
    temps = [float(i) for i in range(1, 21)]
    temps[9] = None
    df = W.trailing_mean(spark.createDataFrame(daily_rows(1, "2024-01-01", temps), DAILY_SCHEMA))
    got = {r.obs_date.day: r.temp_mean_mean7 for r in df.collect()}
    assert all(got[d] is None for d in range(11, 18))
    assert got[18] == pytest.approx(14.0)


def test_features_match_pandas_shift_and_rolling(spark):
    rng = random.Random(7)
    temps = [round(rng.gauss(20, 3), 1) for _ in range(80)]
    rain = [max(0.0, round(rng.gauss(2, 4), 1)) for _ in range(80)]
    for i in (5, 33):
        temps[i] = None
    df = spark.createDataFrame(daily_rows(3, "2023-03-01", temps, rain), DAILY_SCHEMA)
    got = W.build_features(df).toPandas().set_index("obs_date")
    s = pd.Series([np.nan if t is None else t for t in temps], dtype=float)
    r = pd.Series(rain, dtype=float)
    exp = pd.DataFrame({
        "temp_mean_lag1": s.shift(1), "temp_mean_lag14": s.shift(14),
        "temp_mean_mean7": s.shift(1).rolling(7).mean(), "temp_mean_mean14": s.shift(1).rolling(14).mean(),
        "temp_mean_std7": s.shift(1).rolling(7).std(), "temp_mean_max7": s.shift(1).rolling(7).max(),
        "cov_precip_mm_mean7": r.shift(1).rolling(7).mean(), "label": s,
    })
    exp.index = [dt.date(2023, 3, 1) + dt.timedelta(days=i) for i in range(80)]
    exp = exp.dropna()
    assert list(got.index) == list(exp.index)
    for c in exp.columns:
        np.testing.assert_allclose(got[c].to_numpy(), exp[c].to_numpy(), rtol=1e-9, atol=1e-9)


def test_changing_a_day_leaves_earlier_features_unchanged(spark):
    temps = [float(i % 9) for i in range(40)]
    changed = list(temps)
    changed[25] = 50.0
    a = W.build_features(spark.createDataFrame(daily_rows(1, "2024-01-01", temps), DAILY_SCHEMA))
    b = W.build_features(spark.createDataFrame(daily_rows(1, "2024-01-01", changed), DAILY_SCHEMA))
    cut = dt.date(2024, 1, 1) + dt.timedelta(days=25)
    fa = a.where(F.col("obs_date") <= cut).drop("label").orderBy("obs_date").collect()
    fb = b.where(F.col("obs_date") <= cut).drop("label").orderBy("obs_date").collect()
    assert fa == fb


def test_moving_average_includes_current_row(spark):
    temps = [float(i) for i in range(1, 41)]
    df = W.moving_average(spark.createDataFrame(daily_rows(1, "2024-01-01", temps), DAILY_SCHEMA))
    got = {r.obs_date.day if r.obs_date.month == 1 else 31 + r.obs_date.day: r.temp_mean_ma30 for r in df.collect()}
    assert got[29] is None
    assert got[30] == pytest.approx(15.5)


def test_gaps_are_filled_without_going_through_the_station_for_every_day(spark):
    days = [(1, 10.0), (2, None), (5, 16.0), (7, None)]
    rows = [(1, dt.date(2024, 1, d), t, 50.0, 900.0, 1.0) for d, t in days]
    filled = gaps.gap_filled(spark.createDataFrame(rows, "station_id long, obs_date date, temp_mean double, humidity_pct double, pressure_hpa double, precip_mm double"))
    assert [r["temp_mean"] for r in filled.orderBy("obs_date").collect()] == [10.0, 11.5, 13.0, 14.5, 16.0, 16.0, 16.0]
    plan = filled._jdf.queryExecution().optimizedPlan().toString()
    assert "currentrow$(), unboundedfollowing$()" not in plan


def test_feature_windows_shuffle_only_what_features_read(spark, ramp, capsys):
    W.build_features(ramp).explain("formatted")
    exchange = capsys.readouterr().out.split(") Exchange\n")[1].split("\n")[0]
    assert "temp_mean" in exchange and "wind_kmh" not in exchange and "day_type" not in exchange
