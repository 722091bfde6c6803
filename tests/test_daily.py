import datetime as dt

from pyspark.sql import types as T

from skycast import presets as P
from skycast.tables import daily

RAW_SCHEMA = T.StructType(
    [T.StructField("station_id", T.LongType()), T.StructField("obs_date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in P.MEASURES]
    + [T.StructField("day_type", T.StringType()), T.StructField("provider", T.StringType()),
       T.StructField("ingested_at", T.TimestampType())]
)


def _row(station, day, temp, ingested, rain=1.0, provider="RED-A"):
    measures = [temp, temp + 4 if temp == temp else None, 0.0, rain, 50.0, 5.0, 900.0, 2.0]
    return (station, day, *measures, " Llovizna", provider, ingested)


def test_latest_delivery_wins_whole_row(spark):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    t = dt.datetime(2024, 3, 2, 6, tzinfo=dt.timezone.utc)
    later = dt.datetime(2024, 5, 1, 6, tzinfo=dt.timezone.utc)
    # Made up for the test: a repeat, a later correction with a missing value, a
    # row without a date, a NaN measure and a date far outside the usual span.
    rows = [
        _row(1, d1, 10.0, t), _row(1, d1, 10.0, t),
        _row(1, d2, 11.0, t), _row(1, d2, 12.5, later, rain=None),
        _row(1, None, 99.0, t),
        _row(2, d1, float("nan"), t),
        _row(2, dt.date(1970, 1, 1), 3.0, t),
    ]
    out = {(r.station_id, r.obs_date): r for r in daily(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert len(out) == 4
    assert out[(1, d1)].temp_mean == 10.0
    assert out[(1, d2)].temp_mean == 12.5 and out[(1, d2)].precip_mm is None
    assert out[(2, d1)].temp_mean is None
    assert out[(1, d1)].day_type == " Llovizna"
    assert (2, dt.date(1970, 1, 1)) in out


def test_daily_dedup_spreads_a_hot_station_over_its_days(spark):
    import datetime as dt

    from skycast import tables as T

    # Made up for the test: station 1 delivers every day five times (four exact
    # repeats and one later correction); station 2 delivers once a day.
    rows = []
    for i in range(60):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        first = dt.datetime(2024, 1, 2) + dt.timedelta(days=i)
        for _ in range(4):
            rows.append((1, day, 10.0, first))
        rows.append((1, day, 11.0, first + dt.timedelta(hours=5)))
        rows.append((2, day, float("nan"), first))
    obs = spark.createDataFrame(rows, "station_id long, obs_date date, temp_mean double, ingested_at timestamp")
    daily = T.latest_per_key(obs, ["station_id", "obs_date"], [obs.ingested_at.desc()])
    got = daily.groupBy("station_id").agg({"*": "count", "temp_mean": "max"}).orderBy("station_id").collect()
    assert [(r[0], r[1]) for r in got] == [(1, 60), (2, 60)]
    assert got[0]["max(temp_mean)"] == 11.0
    plan = daily._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(station_id" in plan and "obs_date" in plan.split("hashpartitioning(")[1].split(")")[0]
