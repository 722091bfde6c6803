import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import types as T


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("skycast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="skycast-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


DAILY_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("temp_mean", T.DoubleType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("temp_min", T.DoubleType()),
    T.StructField("precip_mm", T.DoubleType()),
    T.StructField("humidity_pct", T.DoubleType()),
    T.StructField("wind_kmh", T.DoubleType()),
    T.StructField("pressure_hpa", T.DoubleType()),
    T.StructField("cloud_oktas", T.DoubleType()),
    T.StructField("day_type", T.StringType()),
])


def daily_rows(station, start, temps, rain=None, pressure=860.0, humidity=60.0):
    """Daily rows of one station with the given temperatures and constant other measures."""
    rain = rain if rain is not None else [0.0] * len(temps)
    d0 = dt.date.fromisoformat(start)
    out = []
    for i, (t, r) in enumerate(zip(temps, rain)):
        out.append((station, d0 + dt.timedelta(days=i), t, None if t is None else t + 5, None if t is None else t - 5,
                    r, humidity, 10.0, pressure, 3.0, "Despejado"))
    return out


@pytest.fixture
def ramp(spark):
    """One station, 20 consecutive days, temperature 1..20, every other measure constant."""
    return spark.createDataFrame(daily_rows(1, "2024-01-01", [float(i) for i in range(1, 21)]), DAILY_SCHEMA)
