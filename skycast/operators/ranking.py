"""Top-k and latest-row selections per group.

All are ``row_number`` filters over a partitioned window, which Spark turns
into a group limit applied before and after the shuffle, or plain grouped
aggregates; none collects a group into one task or the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skycast import presets as P
from skycast.tables import nan_to_null


def first_rows(df: DataFrame, n: int = 10, key=P.KEY, time=P.TIME) -> DataFrame:
    """The n earliest rows of each station, with ``rn`` = 1..n by ascending date."""
    w = Window.partitionBy(key).orderBy(F.col(time).asc())
    return df.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)


def last_rows(df: DataFrame, n: int = 60, key=P.KEY, time=P.TIME) -> DataFrame:
    """The n latest rows of each station, with ``rn`` = 1 for the newest."""
    w = Window.partitionBy(key).orderBy(F.col(time).desc())
    return df.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)


def latest_row(daily: DataFrame, features: DataFrame, key=P.KEY) -> DataFrame:
    """Per station: the newest day with its temperature and rain, and the newest date
    that has a complete feature row (NULL if none)."""
    last = daily.groupBy(key).agg(
        F.max_by(F.struct(P.TIME, P.TEMPERATURE, P.RAIN), F.col(P.TIME)).alias("_last"))
    last = last.select(key, F.col(f"_last.{P.TIME}").alias("last_date"),
                       F.col(f"_last.{P.TEMPERATURE}").alias(P.TEMPERATURE), F.col(f"_last.{P.RAIN}").alias(P.RAIN))
    feat = features.groupBy(key).agg(F.max(P.TIME).alias("last_feature_date"))
    return last.join(feat, key, "left")


def top_features(scores: DataFrame, k: int = 15, highlight: int = 3) -> DataFrame:
    """The k most important features per run and model (ties to the lower position),
    with the top ``highlight`` flagged."""
    scores = scores.dropDuplicates(["run_id", "model", "feature"])
    w = Window.partitionBy("run_id", "model").orderBy(F.col("importance").desc(), F.col("position").asc())
    ranked = scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("run_id", "model", "rank", "feature", "position", "importance",
                         (F.col("rank") <= highlight).alias("highlight"))


def best_model(runs: DataFrame) -> DataFrame:
    """Per run, target and scope (NULL station = pooled), the candidate with the highest R^2;
    the earliest position wins ties and a missing (or NaN) R^2 never wins."""
    r = runs.dropDuplicates(["run_id", "model", "station_id"]).withColumn("r2", nan_to_null("r2"))
    r = r.where(F.col("r2").isNotNull())
    w = Window.partitionBy("run_id", "target", "station_id").orderBy(F.col("r2").desc(), F.col("position").asc())
    return r.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(
        "run_id", "target", "station_id", "model", "position", "mae", "rmse", "r2")


def model_leaderboard(runs: DataFrame) -> DataFrame:
    """Over pooled comparison runs: runs, wins and mean scores per target and model."""
    pooled = runs.where(F.col("station_id").isNull()).dropDuplicates(["run_id", "model", "station_id"])
    pooled = pooled.select("run_id", "target", "model", "position",
                           *[nan_to_null(c).alias(c) for c in ("mae", "rmse", "r2")], "station_id")
    wins = best_model(pooled).groupBy("target", "model").agg(F.count(F.lit(1)).alias("n_wins"))
    stats = pooled.groupBy("target", "model").agg(
        F.countDistinct("run_id").alias("n_runs"),
        F.avg("mae").alias("mae_avg"),
        F.avg("rmse").alias("rmse_avg"),
        F.avg("r2").alias("r2_avg"),
    )
    return stats.join(wins, ["target", "model"], "left").select(
        "target", "model", "n_runs", F.coalesce("n_wins", F.lit(0)).cast("long").alias("n_wins"),
        "mae_avg", "rmse_avg", "r2_avg")
