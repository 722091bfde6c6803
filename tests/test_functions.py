import datetime as dt

import pytest
from pyspark.sql import functions as F

from skycast.functions import (calendar_parts, complete_forecast_row, cyclic_encoding, date_labels,
                               )


def _values(spark, values, fn, dtype="double"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).orderBy(F.monotonically_increasing_id()).collect()]


def test_calendar_parts_and_cyclic_encoding(spark):
    df = spark.createDataFrame([(dt.date(2018, 1, 1),), (dt.date(2024, 12, 31),), (dt.date(2023, 1, 1),)], "obs_date date")
    rows = cyclic_encoding(calendar_parts(df)).orderBy("obs_date").collect()
    first, leap_day_366 = rows[0], rows[2]
    assert (first.year, first.month, first.day, first.weekday, first.day_of_year) == (2018, 1, 1, 0, 1)
    assert leap_day_366.day_of_year == 366
    assert leap_day_366.doy_sin == pytest.approx(first.doy_sin, abs=1e-12)
    assert leap_day_366.doy_cos == pytest.approx(first.doy_cos, abs=1e-12)


def test_date_labels_round_trip(spark):
    df = spark.createDataFrame([(dt.date(2023, 12, 31),)], "obs_date date")
    row = date_labels(df, 1).withColumn("back", F.to_date("iso")).first()
    assert row.next_date == dt.date(2024, 1, 1)
    assert (row.iso, row.month_abbr, row.month_year) == ("2024-01-01", "Ene", "Ene 2024")
    assert row.back == row.next_date


def test_complete_forecast_row_fill_ins(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 6), 19.96, -0.4), (dt.date(2025, 1, 7), None, 3.25)],
                               "target_date date, temp_pred double, precip_pred double")
    rows = complete_forecast_row(df).orderBy("obs_date").collect()
    a, b = rows
    assert (a.temp_mean, a.temp_max, a.temp_min, a.precip_mm) == (20.0, 25.0, 14.0, 0.0)
    assert (a.humidity_pct, a.wind_kmh, a.pressure_hpa, a.cloud_oktas, a.day_type) == (65.0, 8.0, 877.0, 3.0, "Predicho")
    assert a.weekday == 0
    assert b.temp_mean is None and b.temp_max is None and b.precip_mm == 3.2
