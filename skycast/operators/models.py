"""Model fitting, scoring and comparison on the pooled rows of all stations.

One model is fitted per target over every station's training rows.
Each fitted model is a ``PipelineModel`` that reads the named feature columns
itself, so scoring a table, or a forecast state, only needs the feature columns, and the ridge model carries its own standardisation.

Translation of the usual scikit-learn style settings:

* Forest: not MLlib's, which takes many times as long for hundreds of deep trees, but
  ``skycast.operators.forest`` with the same settings. Features are binned.
* Boosting: ``skycast.operators.boosting``, for the same reason. It starts from the mean label, and every
  tree counts by the learning rate.
* Ridge: features are standardised with the training mean and population
  deviation (a constant feature becomes 0); MLlib's normal-equation solver with
  ``regParam = alpha * std_pop(label) / n`` then minimises
  ``sum (y - b0 - z.b)^2 + alpha |b|^2`` exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skycast import presets as P
from skycast.operators.aggregates import regression_metrics
from skycast.operators.boosting import fit_boosting
from skycast.operators.forest import fit_forest


def _assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def fit_random_forest(train: DataFrame, features: list[str], label: str = "label", num_trees: int = 200,
                      max_depth: int = 12, min_split: int = 2, min_leaf: int = 1, seed: int = 42,
                      max_bins: int = 32) -> PipelineModel:
    """Bagged regression trees over all features (bootstrap rows, every feature per split)."""
    return PipelineModel([fit_forest(train, features, label, num_trees, max_depth, min_split, min_leaf, seed, max_bins)])


def fit_gradient_boosting(train: DataFrame, features: list[str], label: str = "label", rounds: int = 150,
                          learning_rate: float = 0.08, max_depth: int = 5, subsample: float = 0.8,
                          seed: int = 42, max_bins: int = 32) -> PipelineModel:
    """Boosted regression trees with squared loss and row subsampling per round."""
    return PipelineModel([fit_boosting(train, features, label, rounds, learning_rate, max_depth, subsample, seed, max_bins)])


def standardization_stats(train: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """Training mean and population deviation of each feature (one aggregate pass)."""
    return _column_stats(train, features)[0]


def _column_stats(train: DataFrame, cols: list[str], count_of: str | None = None):
    """({column: (mean, population deviation)}, non-null count of ``count_of``) in one pass."""
    aggs = [F.count(count_of if count_of else F.lit(1)).alias("_n")]
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    return {c: (float(row[f"m_{c}"] or 0.0), float(row[f"s_{c}"] or 0.0)) for c in cols}, int(row["_n"])


def standardizer(stats: dict[str, tuple[float, float]], prefix: str = "z_") -> SQLTransformer:
    """A pipeline stage adding ``z_<f> = (f - mean) / deviation``, or 0 for a constant feature."""
    exprs = []
    for c, (m, s) in stats.items():
        if s > 0.0:
            exprs.append(f"(`{c}` - {m!r}) / {s!r} AS `{prefix}{c}`")
        else:
            exprs.append(f"CAST(0.0 AS DOUBLE) AS `{prefix}{c}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def standardize(df: DataFrame, train: DataFrame, features: list[str]) -> DataFrame:
    """Add ``z_<f>`` to every row of ``df`` using the statistics of ``train``."""
    return standardizer(standardization_stats(train, features)).transform(df)


def fit_ridge(train: DataFrame, features: list[str], label: str = "label", alpha: float = 1.0) -> PipelineModel:
    """L2-penalised linear model on features standardised with the training statistics."""
    # Feature and label statistics come from one pass over the training rows.
    stats, n = _column_stats(train, list(features) + [label], count_of=label)
    sy = stats.pop(label)[1]
    reg = alpha * sy / n if n and sy > 0 else 0.0
    scaler = standardizer(stats)
    z = [f"z_{c}" for c in features]
    lr = LinearRegression(
        featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=0.0,
        standardization=False, fitIntercept=True, solver="normal",
    )
    return Pipeline(stages=[scaler, _assembler(z), lr]).fit(train)


FITTERS = {
    "random_forest": fit_random_forest,
    "gradient_boosting": fit_gradient_boosting,
    "ridge": fit_ridge,
}


def predict(model: PipelineModel, df: DataFrame, keep: list[str], output: str = "prediction") -> DataFrame:
    """Score ``df`` with a fitted model, keeping the given columns and the prediction."""
    return model.transform(df).select(*keep, F.col("prediction").alias(output))


@dataclass
class Evaluation:
    name: str
    model: PipelineModel
    predictions: DataFrame
    metrics: DataFrame


def evaluate_model(name: str, fit, train: DataFrame, test: DataFrame, features: list[str],
                   keys=(P.KEY, P.TIME), label: str = "label", **params) -> Evaluation:
    """Fit one candidate on the training rows and score the test rows one step ahead.

    ``fit`` is any function ``(train, features, label=..., **params) -> model``
    whose model has ``transform``; MLlib estimators can be wrapped in a Pipeline.
    """
    model = fit(train, features, label=label, **params)
    preds = predict(model, test, list(keys) + [label])
    metrics = regression_metrics(preds, label, "prediction", by=[])
    n_train = train.count()
    metrics = metrics.select(F.lit(name).alias("model"), F.lit(n_train).cast("long").alias("n_train"),
                             F.col("n").alias("n_test"), "mae", "rmse", "r2")
    return Evaluation(name, model, preds, metrics)


def mark_best(metrics: DataFrame) -> DataFrame:
    """Flag the candidate with the highest R^2; the lower position wins a tie."""
    from pyspark.sql import Window

    w = Window.orderBy(F.col("r2").desc_nulls_last(), F.col("position").asc())
    ranked = metrics.withColumn("_rank", F.row_number().over(w))
    return ranked.withColumn("best", (F.col("_rank") == 1) & F.col("r2").isNotNull()).drop("_rank")


def feature_importance(spark: SparkSession, model: PipelineModel, features: list[str]) -> DataFrame:
    """Impurity importance per named feature of a tree model; no rows for a linear model."""
    schema = T.StructType([
        T.StructField("feature", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("importance", T.DoubleType()),
    ])
    last = model.stages[-1]
    if not hasattr(last, "featureImportances"):
        return spark.createDataFrame([], schema)
    imp = last.featureImportances.toArray()
    rows = [(f, i + 1, float(imp[i])) for i, f in enumerate(features)]
    return spark.createDataFrame(rows, schema)
