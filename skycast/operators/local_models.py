"""One ridge model per series, all fitted at once.

A model needs only the sums of products of its features and label. A station has at most one
row per calendar day, so its rows fit one small solve; stations are spread over all tasks,
and the number of fits doesn't add jobs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycast import presets as P


def ridge(x: np.ndarray, y: np.ndarray, alpha: float) -> tuple[float, np.ndarray]:
    """Intercept and coefficients, for features as they are, of the ridge model on features
    standardised with their mean and population deviation. A constant feature counts for nothing."""
    mean, deviation = x.mean(0), x.std(0)
    # A deviation that is only rounding is none.
    live = deviation > 1e-12 * np.maximum(np.abs(mean), 1e-300)
    scale = np.where(live, deviation, 1.0)
    z = np.where(live, (x - mean) / scale, 0.0)
    slopes = np.linalg.solve(z.T @ z + alpha * np.eye(x.shape[1]), z.T @ (y - y.mean())) / scale
    return float(y.mean() - mean @ slopes), slopes


def fit_local_ridge(train: DataFrame, features: list[str], label: str = "label", key: str = P.KEY, alpha: float = 1.0) -> DataFrame:
    """One row per series with its ``n_train``, ``intercept`` and ``coefficients``."""

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        intercept, slopes = ridge(part[features].to_numpy(float), part[label].to_numpy(float), alpha)
        return pd.DataFrame({key: part[key].iloc[:1], "n_train": len(part), "intercept": intercept, "coefficients": [slopes]})

    rows = train.select(key, label, *features)
    return rows.groupBy(key).applyInPandas(fit, f"{key} long, n_train long, intercept double, coefficients array<double>")


def predict_local(rows: DataFrame, models: DataFrame, features: list[str], key: str = P.KEY, output: str = "local") -> DataFrame:
    """Adds each row's prediction by the model of its own series, NULL where there is none."""
    prediction: Column = F.col("intercept")
    for i, name in enumerate(features):
        prediction = prediction + F.col("coefficients")[i] * F.col(name)
    return rows.join(models, key, "left").withColumn(output, prediction).drop("intercept", "coefficients")


def compare_local(rows: DataFrame, key: str = P.KEY, label: str = "label", pooled: str = "prediction", local: str = "local") -> DataFrame:
    """Errors of the pooled and the local prediction per series, and whether the local one is closer."""
    scores = []
    for name, prediction in (("pooled", pooled), ("local", local)):
        error = F.col(prediction) - F.col(label)
        scores += [F.avg(F.abs(error)).alias(f"{name}_mae"), F.sqrt(F.avg(error * error)).alias(f"{name}_rmse")]
    out = rows.groupBy(key).agg(F.coalesce(F.first("n_train"), F.lit(0)).alias("n_train"), F.count(F.lit(1)).alias("n_test"), *scores)
    return out.withColumn("local_better", F.col("local_rmse") < F.col("pooled_rmse"))
