"""How a model's accuracy changes in the years after its last training day."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycast import presets as P
from skycast.operators.aggregates import regression_metrics


def yearly_products(rows: DataFrame, columns: list[str], centre: list[float]) -> dict[int, np.ndarray]:
    """Per ``year`` the sums of products of 1 and all columns less ``centre``: a small matrix each,
    however many rows there are."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            x = np.column_stack([np.ones(len(batch)), batch[columns].to_numpy(float) - centre])
            years = batch["year"].to_numpy()
            for year in np.unique(years):
                own = x[years == year]
                total[int(year)] = total.get(int(year), 0) + own.T @ own
        yield pd.DataFrame({"year": [*total], "sums": [m.ravel() for m in total.values()]})

    n = len(columns) + 1
    sums = rows.select("year", *columns).mapInPandas(products, "year int, sums array<double>").select("year", F.posexplode("sums").alias("at", "value"))
    out: dict[int, np.ndarray] = {}
    for r in sums.groupBy("year", "at").agg(F.sum("value").alias("value")).collect():
        out.setdefault(r["year"], np.zeros((n, n))).flat[r["at"]] = r["value"]
    return dict(sorted(out.items()))


def ridge_from_products(products: np.ndarray, alpha: float) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, means of all columns and coefficients of the ridge model that predicts the
    last column, on features standardised by these rows. A constant feature counts for nothing."""
    n, sums = products[0, 0], products[0, 1:]
    spread = products[1:, 1:] - np.outer(sums, sums) / n
    squares = np.diag(spread)[:-1]
    live = squares > 1e-12 * np.maximum(np.diag(products)[1:-1], 1e-300)
    scale = np.where(live, np.sqrt(np.where(live, squares, 1) / n), 1.0)
    inner = np.where(np.outer(live, live), spread[:-1, :-1] / np.outer(scale, scale), 0.0)
    slopes = np.linalg.solve(inner + alpha * np.eye(len(scale)), np.where(live, spread[:-1, -1] / scale, 0.0))
    return int(n), sums / n, slopes / scale


def model_ageing(rows: DataFrame, features: list[str], alpha: float = 1.0, label: str = "label") -> DataFrame:
    """Scores in every later year of the ridge models trained up to the end of each year.

    The sums of a year serve all models that include it, so the rows are read once for all
    fits and once for all scores. Values are centred by the first year's means: no model
    depends on anything after its last training day.
    """
    rows = rows.withColumn("year", F.year(P.TIME))
    columns = [*features, label]
    first = rows.groupBy("year").agg(*[F.avg(c).alias(c) for c in columns]).orderBy("year").first()
    centre = [first[c] for c in columns] if first else [0.0] * len(columns)
    total, models = 0, []
    for year, products in yearly_products(rows, columns, centre).items():
        total = total + products
        n, means, slopes = ridge_from_products(total, alpha)
        predicted = F.lit(float(means[-1] + centre[-1]))
        for name, slope, mean in zip(features, slopes, means + centre):
            predicted = predicted + F.lit(float(slope)) * (F.col(name) - F.lit(float(mean)))
        models.append(F.struct(F.lit(year).alias("trained_until"), F.lit(n).cast("long").alias("n_train"), predicted.alias("prediction")))
    models = models or [F.struct(F.lit(0).alias("trained_until"), F.lit(0).cast("long").alias("n_train"), F.lit(0.0).alias("prediction"))]
    scored = rows.select(F.col("year").alias("test_year"), label, F.inline(F.array(*models))).where("trained_until < test_year")
    scores = regression_metrics(scored, label, by=["trained_until", "test_year", "n_train"])
    return scores.select("trained_until", "test_year", "n_train", F.col("n").alias("n_test"), "mae", "rmse", "r2")
