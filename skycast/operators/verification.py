"""How far issued forecasts and alerts were from what happened, and what they could know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skycast import presets as P
from skycast.tables import nan_to_null


def exact_percentiles(values: DataFrame, by: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """Exact percentiles of ``value`` per group, linear between neighbouring ranks, and the number
    ``n`` of values. Equal values are counted before anything moves, and ranks are running sums
    over the counts, so a group with a large part of all rows arrives as its distinct values."""
    counted = values.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_k"))
    group = Window.partitionBy(*by)
    upto = F.sum("_k").over(group.orderBy(value))
    counted = counted.withColumn("_upto", upto).withColumn("_n", F.sum("_k").over(group))

    def percentile(share: float) -> Column:
        place = (F.col("_n") - 1) * F.lit(share)
        low = F.min(F.when(F.col("_upto") > F.floor(place), F.col(value)))
        high = F.min(F.when(F.col("_upto") > F.ceil(place), F.col(value)))
        return low + (high - low) * F.max(place - F.floor(place))

    return counted.groupBy(*by).agg(*[percentile(s).alias(name) for name, s in shares.items()], F.max("_n").alias("n"))


def forecast_intervals(runs: DataFrame, daily: DataFrame, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Each station's current forecast with bounds for both targets, from the errors that earlier
    forecasts of the same model made at the same step, over all stations."""
    latest = F.max("issued_on").over(Window.partitionBy(P.KEY))
    runs = runs.withColumn("_current", F.col("issued_on") == latest)
    seen = daily.select(P.KEY, F.col(P.TIME).alias("target_date"), P.TEMPERATURE, P.RAIN)
    past = runs.where("NOT _current").join(seen, [P.KEY, "target_date"])
    out = runs.where("_current")
    for target, model, predicted, name in ((P.TEMPERATURE, "model_temp", "temp_pred", "temp"), (P.RAIN, "model_precip", "precip_pred", "precip")):
        errors = past.select(model, "step", (F.col(target) - F.col(predicted)).alias("_error"))
        bounds = exact_percentiles(errors, [model, "step"], "_error", {"_low": low, "_high": high})
        # A row per model and step.
        out = out.join(F.broadcast(bounds.withColumnRenamed("n", f"n_{name}")), [model, "step"], "left")
        ends = {f"{name}_low": F.col(predicted) + F.col("_low"), f"{name}_high": F.col(predicted) + F.col("_high")}
        if target == P.RAIN:
            ends = {k: F.when(v.isNotNull(), F.greatest(v, F.lit(0.0))) for k, v in ends.items()}
        out = out.withColumns(ends | {f"n_{name}": F.coalesce(f"n_{name}", F.lit(0))}).drop("_low", "_high")
    return out.select(P.KEY, "step", "target_date", "temp_pred", "temp_low", "temp_high", "n_temp", "precip_pred", "precip_low", "precip_high", "n_precip")


def rain_alert_verification(runs: DataFrame, daily: DataFrame) -> DataFrame:
    """Hits, misses and false alarms of rain alerts per step and alert level. An alert of a higher
    level also warns of the lower one."""
    seen = daily.where(F.col(P.RAIN).isNotNull()).select(P.KEY, F.col(P.TIME).alias("target_date"), P.RAIN)
    pairs = runs.select(P.KEY, "target_date", "step", "alert").join(seen, [P.KEY, "target_date"])
    levels = [
        F.struct(F.lit(label).alias("level"), F.col("alert").isin(*P.ALERT_LABELS[i:]).alias("warned"), (F.col(P.RAIN) > cut).alias("happened"))
        for i, (label, cut) in enumerate(zip(P.ALERT_LABELS[1:], P.ALERT_CUTS), start=1)
    ]
    counts = pairs.select("step", F.inline(F.array(*levels))).groupBy("step", "level").agg(
        F.count_if(F.expr("warned AND happened")).alias("hits"), F.count_if(F.expr("warned AND NOT happened")).alias("false_alarms"),
        F.count_if(F.expr("NOT warned AND happened")).alias("misses"), F.count_if(F.expr("NOT warned AND NOT happened")).alias("correct_negatives"))
    return counts.withColumns({
        "hit_rate": F.try_divide("hits", F.col("hits") + F.col("misses")),
        "false_alarm_ratio": F.try_divide("false_alarms", F.col("hits") + F.col("false_alarms")),
    })


def forecast_input_audit(archive: DataFrame, observations: DataFrame, reach: int = 14) -> DataFrame:
    """For every forecast run, what it could know of the ``reach`` days before it: days it knew, days
    that arrived only later, days it knew but that were sent again, and the newest day it knew.

    Runs meet deliveries on station and day. Only a run that knew none of those days looks
    further back, through its station's days, each with its first arrival.
    """
    run = [P.KEY, "issued_on", "created_at"]
    runs = archive.select(*run).distinct()
    days = observations.where(F.col(P.TIME).isNotNull()).groupBy(P.KEY, P.TIME).agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"))
    asked = runs.select(*run, F.explode(F.sequence(F.date_sub("issued_on", reach), F.date_sub("issued_on", 1))).alias(P.TIME))
    known, later = F.col("first") <= F.col("created_at"), F.col("last") > F.col("created_at")
    found = asked.join(days, [P.KEY, P.TIME], "left").groupBy(*run).agg(
        F.max(F.when(known, F.col(P.TIME))).alias("_recent"), F.count_if(known).cast("int").alias("known_days"),
        F.count_if(~known).cast("int").alias("late_days"), F.count_if(known & later).cast("int").alias("revised_days"))
    history = days.groupBy(P.KEY).agg(F.collect_list(F.struct(P.TIME, "first")).alias("_days"))  # one entry per calendar day
    earlier = found.where("_recent IS NULL").select(*run).join(history, P.KEY).select(*run, F.array_max(F.transform(
        F.filter("_days", lambda d: (d[P.TIME] < F.col("issued_on")) & (d["first"] <= F.col("created_at"))), lambda d: d[P.TIME])).alias("_earlier"))
    return found.join(earlier, run, "left").select(*run, F.coalesce("_recent", "_earlier").alias("latest_known_date"), "known_days", "late_days", "revised_days")


def rain_alert_thresholds(runs: DataFrame, daily: DataFrame) -> DataFrame:
    """Per rain model and alert level, the predicted amount above which alerts would have had the
    highest share of hits among hits, misses and false alarms, beside the share at today's cut-off.

    Pairs are counted per predicted amount before anything is ranked, and what lies above an
    amount is a running sum over those counts.
    """
    seen = daily.where(F.col(P.RAIN).isNotNull()).select(P.KEY, F.col(P.TIME).alias("target_date"), P.RAIN)
    runs = runs.select(P.KEY, "target_date", "model_precip", nan_to_null("precip_pred").alias("cutoff")).where("cutoff IS NOT NULL")
    happened = [F.count_if(F.col(P.RAIN) > cut).alias(f"events_{i}") for i, cut in enumerate(P.ALERT_CUTS)]
    counts = runs.join(seen, [P.KEY, "target_date"]).groupBy("model_precip", "cutoff").agg(F.count(F.lit(1)).alias("n"), *happened)
    levels = [F.struct(F.lit(label).alias("level"), F.lit(cut).alias("current"), F.col(f"events_{i}").alias("events"))
              for i, (label, cut) in enumerate(zip(P.ALERT_LABELS[1:], P.ALERT_CUTS))]
    counts = counts.select("model_precip", "cutoff", "n", F.inline(F.array(*levels)))

    group = Window.partitionBy("model_precip", "level")
    above = group.orderBy(F.col("cutoff").desc()).rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("events").over(group)
    hits, warned = (F.coalesce(F.sum(c).over(above), F.lit(0)) for c in ("events", "n"))
    scored = counts.withColumn("score", F.when(total > 0, hits / (warned + total - hits)))
    best = F.max(F.when(F.col("score").isNotNull(), F.struct("score", "cutoff")))
    over = F.col("cutoff") > F.col("current")
    hits, warned = (F.coalesce(F.sum(F.when(over, F.col(c))), F.lit(0)) for c in ("events", "n"))
    events = F.sum("events")
    return scored.groupBy("model_precip", "level").agg(
        F.sum("n").alias("n_pairs"), events.alias("n_events"), best["cutoff"].alias("best_cutoff"), best["score"].alias("best_score"),
        F.when(events > 0, hits / (warned + events - hits)).alias("current_score"))
