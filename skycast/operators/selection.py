"""Row selection: complete rows, months, feature projection and the chronological split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skycast import presets as P
from skycast.operators.windows import FeatureSpec


def drop_incomplete(df: DataFrame, cols=None) -> DataFrame:
    """Drop rows with a missing value in any of ``cols`` (all measures and the day type by default).

    NaN counts as missing: it is turned into NULL when the daily table is built.
    """
    cols = list(cols) if cols is not None else list(P.MEASURES) + ["day_type"]
    return df.dropna(how="any", subset=cols)


def filter_months(df: DataFrame, months=P.WET_MONTHS, date_col: str = P.TIME) -> DataFrame:
    """Keep rows whose date falls in one of the given calendar months."""
    return df.where(F.month(date_col).isin(*[int(m) for m in months]))


def select_features(features: DataFrame, spec: FeatureSpec, keys=(P.KEY, P.TIME)) -> DataFrame:
    """Exactly the keys, ``label`` and the spec's features in their fixed order."""
    return features.select(*keys, "label", *spec.feature_names())


def chronological_split(df: DataFrame, train_fraction: float = P.TRAIN_FRACTION, key=P.KEY, time=P.TIME) -> DataFrame:
    """Add ``split``: the first floor(f * n) rows of each station by date are 'train',
    the rest 'test'. Nothing is shuffled across time, so every training date precedes
    every test date of the same station."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(time)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    cut = F.floor(n * F.lit(float(train_fraction)))
    return df.withColumn("split", F.when(F.row_number().over(w) <= cut, F.lit("train")).otherwise(F.lit("test")))
