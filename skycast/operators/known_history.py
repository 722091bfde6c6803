"""Features from what was known when a day began: late deliveries are missing and later
corrections not yet made, as in a live forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skycast import presets as P
from skycast.functions.calendar import cyclic_columns
from skycast.operators.windows import FeatureSpec
from skycast.tables import clean_measures, latest_per_key, utc_date

#: Values that features take from earlier days.
HISTORY = (P.TEMPERATURE, P.RAIN, "pressure_hpa", "humidity_pct")


def deliveries(observations: DataFrame) -> DataFrame:
    """Each station-day as it was known over time: one row per UTC day on which it ``arrived`` or
    changed, valid for days after that one and up to ``until``, NULL for the latest row."""
    rows = clean_measures(observations.where(F.col(P.TIME).isNotNull()).select(P.KEY, P.TIME, *P.MEASURES, "day_type", "ingested_at"))
    rows = rows.withColumn("arrived", utc_date("ingested_at"))
    rows = latest_per_key(rows, [P.KEY, P.TIME, "arrived"], [F.col("ingested_at").desc()], partition_by=[P.KEY, P.TIME])
    return rows.withColumn("until", F.lead("arrived").over(Window.partitionBy(P.KEY, P.TIME).orderBy("arrived")))


def with_known_history(rows: DataFrame, n: int, reach: int = 30) -> DataFrame:
    """The latest row of every station-day, with ``known``: the ``n`` newest earlier days that were
    known when it began, oldest first; fewer than ``n`` give an empty list.

    Nearly always they are among the ``reach`` rows before. Only where they aren't, the row
    looks through all days of its station.
    """
    entry = F.struct(P.TIME, "arrived", "until", *HISTORY)
    before = Window.partitionBy(P.KEY).orderBy(P.TIME, "arrived")

    def known(days: Column) -> Column:
        today = F.col(P.TIME)
        seen = F.filter(days, lambda d: (d[P.TIME] < today) & (d["arrived"] < today) & (d["until"].isNull() | (d["until"] >= today)))
        return F.slice(seen, -n, n)

    near = rows.withColumns({"nth": F.row_number().over(before), "days": F.collect_list(entry).over(before.rowsBetween(-reach, -1))})
    near = near.where("until IS NULL").withColumn("known", known(F.col("days"))).drop("days")
    near = near.withColumn("short", (F.size("known") < n) & (F.col("nth") > reach))
    whole = rows.groupBy(F.col(P.KEY).alias("_key")).agg(F.sort_array(F.collect_list(entry)).alias("days"))  # an entry per calendar day and change
    out = near.join(whole, (F.col(P.KEY) == F.col("_key")) & F.col("short"), "left")
    return out.withColumn("known", F.when(F.col("short"), known(F.col("days"))).otherwise(F.col("known"))).drop("_key", "days", "nth", "short")


def _past_features(target: str, spec: FeatureSpec) -> dict[str, Column]:
    def past(column: str, n: int) -> Column:
        return F.slice(F.col("known"), -n, n)[column]

    def lag(column: str, k: int) -> Column:
        return F.element_at("known", -k)[column]

    def mean(column: str, n: int) -> Column:  # NULL if a value is
        return F.aggregate(past(column, n), F.lit(0.0), lambda total, x: total + x) / n

    average = mean(target, spec.std)
    squares = F.aggregate(F.transform(past(target, spec.std), lambda x: (x - average) * (x - average)), F.lit(0.0), lambda total, x: total + x)
    found = {f"lag{k}": lag(target, k) for k in spec.lags} | {f"mean{n}": mean(target, n) for n in spec.means}
    found |= {f"std{spec.std}": F.sqrt(squares / (spec.std - 1)), f"max{spec.extremes}": F.array_max(past(target, spec.extremes)), f"min{spec.extremes}": F.array_min(past(target, spec.extremes))}
    found |= cyclic_columns(P.TIME) | {f"cov_{c}_lag1": lag(c, 1) for c in spec.covariates}
    column, n = spec.covariate_mean
    return found | {f"cov_{column}_mean{n}": mean(column, n)}


def point_in_time_features(observations: DataFrame, targets=(P.TEMPERATURE, P.RAIN)) -> DataFrame:
    """The supervised rows of all targets, with features from the known history only, and the
    newest day known (``lag1_date``)."""
    spec = FeatureSpec(prefix="")
    names = spec.feature_names()
    rows = with_known_history(deliveries(observations), max(*spec.lags, *spec.means, spec.std, spec.extremes, spec.covariate_mean[1]))
    rows = rows.dropna(subset=[*P.MEASURES, "day_type"]).where(F.size("known") > 0)
    tables = []
    for target in targets:
        features = _past_features(target, spec)
        tables.append(F.struct(F.lit(target).alias("target"), F.col(target).alias("label"), *[features[n].alias(n) for n in names]))
    rows = rows.select(P.KEY, P.TIME, F.element_at("known", -1)[P.TIME].alias("lag1_date"), F.inline(F.array(*tables)))
    return rows.dropna(subset=names).select("target", P.KEY, P.TIME, "label", *names, "lag1_date")
