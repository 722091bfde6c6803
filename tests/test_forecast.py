import datetime as dt
import random
import uuid

import pytest
from pyspark.ml import Transformer
from pyspark.sql import functions as F


class ShiftModel(Transformer):
    """A stand-in model: prediction = column + constant."""

    def __init__(self, column=None, add=0.0):
        super().__init__()
        self.column, self.add = column, add

    def _transform(self, df):
        base = F.col(self.column) if self.column else F.lit(0.0)
        return df.withColumn("prediction", base + F.lit(self.add))


def test_forecast_skill_against_persistence(spark):
    import datetime as dt

    from skycast.operators.joins import forecast_skill

    d = dt.date
    daily = spark.createDataFrame([
        (1, d(2024, 1, 1), 10.0), (1, d(2024, 1, 2), 12.0), (1, d(2024, 1, 3), 13.0),
        (1, d(2024, 1, 8), -9999.0),                       # sentinel: no usable issue-day value
        (1, d(2024, 1, 9), 9.0),
        (2, d(2024, 1, 2), 5.0),                            # issue day missing for station 2
    ], "station_id long, obs_date date, temp_mean double")
    forecasts = spark.createDataFrame([
        (1, d(2024, 1, 1), 1, d(2024, 1, 2), 11.0),
        (1, d(2024, 1, 1), 2, d(2024, 1, 3), 14.0),
        (1, d(2024, 1, 8), 1, d(2024, 1, 9), 8.0),
        (2, d(2024, 1, 1), 1, d(2024, 1, 2), 4.0),
        (1, d(2024, 1, 1), 3, d(2024, 1, 4), 9.0),          # no observation yet
    ], "station_id long, issued_on date, step int, target_date date, temp_pred double")
    zones = spark.createDataFrame([(1, 7), (2, 7)], "station_id long, zone_id long")
    got = {r.step: r for r in forecast_skill(daily, forecasts, zones).collect()}
    assert sorted(got) == [1, 2]
    # step 1: forecast error 11 - 12 = -1, persistence 10 - 12 = -2
    assert got[1].n_pairs == 1 and got[1].zone_id == 7
    assert got[1].forecast_mae == 1.0 and got[1].persistence_mae == 2.0
    assert abs(got[1].skill - (1 - 1 / 4)) < 1e-12
    # step 2: forecast error 14 - 13 = 1, persistence 10 - 13 = -3
    assert abs(got[2].skill - (1 - 1 / 9)) < 1e-12
