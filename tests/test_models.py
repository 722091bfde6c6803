import math
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from skycast.operators import models as M
from skycast.operators import windows as W
from skycast.operators.aggregates import regression_metrics
from skycast.operators.selection import chronological_split
from skycast.plans import modeling
from tests.conftest import DAILY_SCHEMA, daily_rows


@pytest.fixture(scope="module")
def seasonal(spark):
    """A few stations over three years: a yearly temperature wave plus small
    deterministic noise, and rain mostly in months 6-10."""
    rows = []
    for station, level in ((1, 18.0), (2, 22.0), (3, 12.0)):
        temps, rain = [], []
        for i in range(3 * 365):
            noise = ((i * 7919 + station * 104729) % 1000) / 1000.0 - 0.5
            temps.append(round(level + 6 * math.sin(2 * math.pi * i / 365) + noise, 1))
            month = ((i % 365) // 31) + 1
            rain.append(round(abs(noise) * 20, 1) if 6 <= month <= 10 else 0.0)
        rows += daily_rows(station, "2019-01-01", temps, rain)
    return spark.createDataFrame(rows, DAILY_SCHEMA)


@pytest.fixture(scope="module")
def split_rows(seasonal):
    return chronological_split(W.build_features(seasonal)).cache()


def _r2_of_training_mean(train, test):
    mean = train.agg(F.avg("label")).first()[0]
    return regression_metrics(test.withColumn("prediction", F.lit(mean)), by=[]).first().r2


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 3)) * [1.0, 5.0, 0.1] + [0.0, 2.0, -1.0]
    y = x @ [1.5, -0.3, 4.0] + 2.0 + rng.normal(scale=0.5, size=60)
    rows = [(i, float(y[i]), *map(float, x[i]), 7.0) for i in range(60)]
    df = spark.createDataFrame(rows, "id int, label double, a double, b double, c double, k double")
    feats = ["a", "b", "c", "k"]
    model = M.fit_ridge(df, feats, alpha=1.0)
    got = np.array([r.prediction for r in model.transform(df).orderBy("id").collect()])
    X = np.column_stack([x, np.full(60, 7.0)])
    mean, sd = X.mean(axis=0), X.std(axis=0)
    Z = np.where(sd > 0, (X - mean) / np.where(sd > 0, sd, 1.0), 0.0)
    yc = y - y.mean()
    b = np.linalg.solve(Z.T @ Z + np.eye(4), Z.T @ yc)
    want = y.mean() + Z @ b
    np.testing.assert_allclose(got, want, rtol=1e-6, atol=1e-6)


def test_standardize_uses_training_statistics(spark, split_rows):
    names = W.FeatureSpec().feature_names()
    train = split_rows.where("split = 'train'")
    z = M.standardize(split_rows, train, names).where("split = 'train'")
    stats = z.agg(F.avg("z_temp_mean_lag1").alias("m"), F.stddev_pop("z_temp_mean_lag1").alias("s")).first()
    assert stats.m == pytest.approx(0.0, abs=1e-9)
    assert stats.s == pytest.approx(1.0, abs=1e-9)


def test_forest_beats_training_mean_and_stays_in_label_range(spark, split_rows):
    train, test = split_rows.where("split = 'train'"), split_rows.where("split = 'test'")
    names = W.FeatureSpec().feature_names()
    ev = M.evaluate_model("random_forest", M.fit_random_forest, train, test, names, num_trees=20, max_depth=5, min_leaf=2, seed=42)
    r2 = ev.metrics.first().r2
    assert r2 > _r2_of_training_mean(train, test)
    lo, hi = train.agg(F.min("label"), F.max("label")).first()
    p = ev.predictions.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= p[0] and p[1] <= hi
    imp = M.feature_importance(spark, ev.model, names).collect()
    assert len(imp) == 18 and [r.position for r in imp] == list(range(1, 19))
    assert sum(r.importance for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert all(r.importance >= 0 for r in imp)


def test_boosting_beats_training_mean(spark, split_rows):
    train, test = split_rows.where("split = 'train'"), split_rows.where("split = 'test'")
    names = W.FeatureSpec().feature_names()
    ev = M.evaluate_model("gradient_boosting", M.fit_gradient_boosting, train, test, names,
                          rounds=10, learning_rate=0.1, max_depth=3, subsample=0.8, seed=42)
    assert ev.metrics.first().r2 > _r2_of_training_mean(train, test)


def test_linear_model_has_no_importances(spark, split_rows):
    names = W.FeatureSpec().feature_names()
    model = M.fit_ridge(split_rows.where("split = 'train'"), names)
    assert M.feature_importance(spark, model, names).count() == 0


def test_best_is_highest_r2_with_ties_to_lower_position(spark):
    df = spark.createDataFrame([("a", 0, 0.5), ("b", 1, 0.7), ("c", 2, 0.7)], "model string, position int, r2 double")
    best = [r.model for r in M.mark_best(df).where("best").collect()]
    assert best == ["b"]


def test_scores_per_station_fit_all_candidates_at_once(spark, seasonal, tmp_path, monkeypatch):
    delivered = seasonal.withColumns({"provider": F.lit("A"), "ingested_at": F.col("obs_date").cast("timestamp")})
    delivered.write.parquet(str(tmp_path / "observations.parquet"))
    together = threading.Barrier(3, timeout=60)

    def fit(train, features, label, **settings):
        together.wait()
        return M.fit_ridge(train, features, label)

    monkeypatch.setattr(M, "FITTERS", dict.fromkeys(M.FITTERS, fit))
    rows = modeling.metrics_by_station(spark, str(tmp_path)).collect()
    assert len(rows) == 3 * (3 + 1)
