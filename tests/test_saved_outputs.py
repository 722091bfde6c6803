"""Saved models follow the settings they were fitted with, and sentinels don't spoil trees."""

from skycast import presets as P
from skycast.plans.modeling import CandidateStore
from tests.conftest import DAILY_SCHEMA, daily_rows


def test_changed_settings_give_a_new_model(spark, tmp_path):
    temps = [20 + i % 7 + (i % 30) / 10 for i in range(300)]
    temps[60] = temps[61] = -9999.0
    daily = spark.createDataFrame(daily_rows(1, "2023-01-01", temps), DAILY_SCHEMA)
    fits = {}
    for depth in (1, 3):
        store = CandidateStore(spark, "", P.TEMPERATURE, [("gradient_boosting", {"rounds": 3, "max_depth": depth})], daily, str(tmp_path / "store"))
        fits[depth] = store.fitted("gradient_boosting")
        assert store.fitted_folder("gradient_boosting") == store.fitted_folder("gradient_boosting")
    assert fits[1][0].stages[-1].trees[0].depth < fits[3][0].stages[-1].trees[0].depth
    low = fits[3][1].agg({"prediction": "min"}).first()[0]
    assert low > 0


def test_a_ridge_fit_reads_saved_rows_without_caching_them(spark, tmp_path, monkeypatch):
    """A cached block holds all rows of a file split uncompressed, and each pass reads it whole."""
    cached, persist = [], type(spark.range(1)).persist
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: cached.append(df) or persist(df, *level))
    daily = spark.createDataFrame(daily_rows(1, "2023-01-01", [20.0 + i % 7 for i in range(100)]), DAILY_SCHEMA)
    store = CandidateStore(spark, "", P.TEMPERATURE, [("ridge", {"alpha": 1.0})], daily, str(tmp_path / "store"))
    assert store.fitted("ridge")[1].count() == store.test().count() > 0
    assert not cached
