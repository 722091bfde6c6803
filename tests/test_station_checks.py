"""Neighbour search, history as known at a time, and model ageing against plain versions."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from skycast import presets as P
from skycast.operators import ageing, known_history, neighbours, verification
from skycast.operators import models as M
from skycast.operators.aggregates import regression_metrics

DAY = dt.date(2022, 1, 1)


@pytest.mark.parametrize("full_cell", [1000, 6])
def test_nearest_stations_match_a_search_through_all(spark, tmp_path, monkeypatch, full_cell):
    monkeypatch.setattr(neighbours, "FULL_CELL", full_cell)
    chance = random.Random(3)
    # A dense city, scattered stations on both sides of the date line, poles, one crowded place.
    places = [(chance.gauss(4.6, 0.02), chance.gauss(-74.1, 0.02)) for _ in range(60)]
    places += [(chance.uniform(-90, 90), chance.choice([-179.9, 179.9]) + chance.uniform(-0.1, 0.1)) for _ in range(30)]
    places += [(90.0, 0.0), (-90.0, 12.0), (None, 3.0), (float("nan"), 3.0), (95.0, 3.0)] + [(10.0, 10.0)] * 9
    rows = [(i, *p) for i, p in enumerate(places)]
    got = neighbours.nearest_stations(spark.createDataFrame(rows, "station_id long, latitude double, longitude double"), str(tmp_path / "n"), k=4)
    valid = [(i, math.radians(a), math.radians(b)) for i, a, b in rows if a is not None and -90 <= a <= 90 and -180 <= b <= 180]

    def apart(p, q):
        return math.sin((p[1] - q[1]) / 2) ** 2 + math.cos(p[1]) * math.cos(q[1]) * math.sin((p[2] - q[2]) / 2) ** 2

    want = {(p[0], q[0]) for p in valid for q in sorted((q for q in valid if q[0] != p[0]), key=lambda q: (apart(p, q), q[0]))[:4]}
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(want) and set(found) == want


def test_stations_at_one_place_share_a_search(spark, tmp_path):
    rows = spark.range(600).selectExpr("id AS station_id", "double(id % 3) AS latitude", "0D AS longitude")
    got = neighbours.nearest_stations(rows, str(tmp_path / "n"), k=4)
    assert got.count() == 600 * 4
    assert {r["neighbour"] for r in got.where("station_id = 3").collect()} == {0, 6, 9, 12}
    assert {r["neighbour"] for r in got.where("station_id = 301").collect()} == {1, 4, 7, 10}
    for search in (tmp_path / "n").glob("level-*"):
        assert spark.read.parquet(str(search)).count() <= 3 * 5


def test_a_neighbours_constant_offset_does_not_matter(spark):
    chance = random.Random(4)
    rows = [(s, DAY + dt.timedelta(d), chance.uniform(10, 20)) for s in range(4) for d in range(20) if (s + d) % 5]
    near = spark.createDataFrame([(0, 1), (0, 2), (0, 3)], "station_id long, neighbour long")

    def expected(offset):
        days = spark.createDataFrame([(s, d, t + offset * (s == 2)) for s, d, t in rows], "station_id long, obs_date date, temp_mean double")
        return {r["obs_date"]: (r["n_neighbours"], r["expected_temp"]) for r in neighbours.neighbour_check(days, near).where("station_id = 0").collect()}

    plain, moved = expected(0), expected(30)
    assert plain.keys() == moved.keys() == {d for s, d, _ in rows if s == 0}
    for day, (n, value) in plain.items():
        assert moved[day][0] == n and moved[day][1] == pytest.approx(value)


def test_known_history_reaches_past_long_delays(spark):
    # Days 20 to 59 arrive together on day 70, day 5 is corrected on day 30.
    def row(day, arrives, value):
        moment = dt.datetime(2022, 1, 1, 6, tzinfo=dt.timezone.utc) + dt.timedelta(arrives)
        return (1, DAY + dt.timedelta(day), *[float(value)] * 8, "Despejado", moment)

    rows = [row(d, 70 if 20 <= d < 60 else d + 1, d) for d in range(80)] + [row(5, 30, 500)]
    schema = f"station_id long, obs_date date, {', '.join(f'{m} double' for m in P.MEASURES)}, day_type string, ingested_at timestamp"
    known = known_history.with_known_history(known_history.deliveries(spark.createDataFrame(rows, schema)), 14)
    got = {(r["obs_date"] - DAY).days: [d["temp_mean"] for d in r["known"]] for r in known.collect()}
    assert len(got) == 80
    for today, values in got.items():
        latest = {}
        for _, date, value, *_, arrives in sorted(rows, key=lambda r: r[-1]):
            if (date - DAY).days < today and arrives.date() < DAY + dt.timedelta(today):
                latest[date] = value
        want = [latest[d] for d in sorted(latest)][-14:]
        assert values == (want if len(want) == 14 else []), today


def test_each_years_model_is_the_ridge_model_of_its_rows(spark):
    chance = random.Random(5)
    rows = []
    for year in (2018, 2019, 2021):
        for i in range(60):
            a, b = chance.gauss(870, 3), chance.gauss(0, 1)
            rows.append((dt.date(year, 1, 1) + dt.timedelta(i), a, b, 7.0, 0.3 * a - b + chance.gauss(0, 0.2) + (year - 2018)))
    table = spark.createDataFrame(rows, "obs_date date, a double, b double, c double, label double")
    got = {(r["trained_until"], r["test_year"]): r for r in ageing.model_ageing(table, ["a", "b", "c"]).collect()}
    assert set(got) == {(2018, 2019), (2018, 2021), (2019, 2021)}
    for (until, year), r in got.items():
        train, test = table.where(F.year("obs_date") <= until), table.where(F.year("obs_date") == year)
        want = regression_metrics(M.fit_ridge(train, ["a", "b", "c"]).transform(test), by=[]).first()
        assert (r["n_train"], r["n_test"]) == (train.count(), want["n"])
        assert [r[c] for c in ("mae", "rmse", "r2")] == pytest.approx([want[c] for c in ("mae", "rmse", "r2")], rel=1e-6)
    assert ageing.model_ageing(table.limit(0), ["a", "b", "c"]).count() == 0


def test_alert_thresholds_prefer_the_higher_of_equal_cutoffs(spark):
    pairs = [(1.0, 0.0), (2.0, 9.0), (3.0, 8.0), (4.0, 0.0), (4.5, 6.0), (None, 9.0), (float("nan"), 9.0)]
    runs = spark.createDataFrame([(i, DAY, "forest", p) for i, (p, _) in enumerate(pairs)], "station_id long, target_date date, model_precip string, precip_pred double")
    daily = spark.createDataFrame([(i, DAY, r) for i, (_, r) in enumerate(pairs)], "station_id long, obs_date date, precip_mm double")
    medium, high = sorted(verification.rain_alert_thresholds(runs, daily).collect(), key=lambda r: r["n_events"], reverse=True)
    assert (medium["n_pairs"], medium["n_events"], medium["best_cutoff"], medium["best_score"], medium["current_score"]) == (5, 3, 1.0, 0.75, 0.0)
    assert (high["n_events"], high["best_cutoff"], high["best_score"], high["current_score"]) == (0, None, None, None)
