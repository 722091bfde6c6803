"""The network's history, repaired file lines, and models and forecasts that read them, on
small tables that the tests build. All readings are made up."""

import csv
import datetime as dt
import io
import math
import uuid

import numpy as np
import pytest

from skycast import presets as P
from skycast import workspace
from skycast.operators import local_models as LM
from skycast.operators import models as M
from skycast.operators.verification import exact_percentiles
from skycast.plans import  modeling

OBSERVATIONS = "station_id long, obs_date date, " + ", ".join(f"{c} double" for c in P.MEASURES) + ", day_type string, provider string, ingested_at timestamp"


def _reading(i, level):
    return [round(level + 5 * math.sin(i / 9) + (i * 7919 % 13) / 10, 1), level + 6.0, level - 6.0, float(i * 31 % 7), 60.0 + i % 9, 5.0, 880.0 + i % 5, 3.0]


@pytest.fixture(scope="module")
def tables(spark):
    """Stations 1 and 2 deliver by feed; 3 by file, as does 1 for some days."""
    root = f"{workspace.shared_root(spark)}/tests-network/{uuid.uuid4().hex[:8]}"
    days = [dt.date(2022, 1, 1) + dt.timedelta(days=i) for i in range(120)]
    feed = [(s, d, *_reading(i, 10.0 * s), "Llovizna", "x", dt.datetime(2022, 6, 1)) for s in (1, 2) for i, d in enumerate(days) if (s, i) != (1, 50)]
    spark.createDataFrame(feed, OBSERVATIONS).write.parquet(f"{root}/observations.parquet")
    lines = []
    for code, own in (("S3", range(120)), ("S1", (49, 50))):
        for k, i in enumerate(own, start=1):
            d = days[i]
            values = [d.isoformat(), d.year, d.month, d.day, d.weekday(), d.timetuple().tm_yday, *_reading(i, 30.0), "Despejado"]
            lines.append((f"landing/{code}/2022.csv", k, ",".join(map(str, values))))
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{root}/observation_lines.parquet")
    spark.createDataFrame([(i, f"S{i}") for i in (1, 2, 3)], "station_id long, station_code string").write.parquet(f"{root}/stations.parquet")
    return root


def test_local_models_are_their_stations_own(spark, tables):
    scores = {r.station_id: r for r in modeling.local_vs_pooled_models(spark, tables).collect()}
    assert sorted(scores) == [1, 2]
    store = modeling.CandidateStore(spark, tables)
    train, test = (d.where("station_id = 1") for d in (store.train(), store.test()))
    pooled = M.fit_ridge(train, store.features).transform(test).select("obs_date", "prediction")
    alone = LM.predict_local(test, LM.fit_local_ridge(train, store.features), store.features)
    for r in alone.join(pooled, "obs_date").collect():
        assert r.local == pytest.approx(r.prediction, rel=1e-6)
    errors = [r.local - r.label for r in alone.collect()]
    assert scores[1].local_mae == pytest.approx(np.abs(errors).mean())
    assert (scores[1].n_train, scores[1].n_test) == (train.count(), test.count())


def test_one_training_row_makes_a_model():
    intercept, slopes = LM.ridge(np.array([[3.0, 4.0]]), np.array([7.0]), 1.0)
    assert intercept == 7.0 and not slopes.any()


def test_percentiles_are_exact(spark):
    rng = np.random.default_rng(2)
    groups = {"many": rng.integers(0, 9, 900) / 4, "two": [1.0, 2.0], "one": [5.0]}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("one", None), ("none", None)]
    got = exact_percentiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", {"low": 0.1, "high": 0.9}).collect()
    assert {r.g: (r.low, r.high, r.n) for r in got} == {g: (pytest.approx(np.quantile(v, 0.1)), pytest.approx(np.quantile(v, 0.9)), len(v)) for g, v in groups.items()}
