"""Per-station window features.

Every frame counts rows, not days: after a missing day, "lag 1" is the previous
present row. Trailing windows exclude the current row, which keeps the label
out of its own features. A window is NULL until it holds ``n`` non-NULL values
(Spark would otherwise aggregate a partial frame), so the first rows of a
station and any window touching a NULL give NULL.

All features of one table share one window specification, so Spark plans them
as one exchange on the station key, one sort and one Window operator.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skycast import presets as P
from skycast.functions.calendar import cyclic_columns


def station_window(key=P.KEY, time=P.TIME):
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(time)


def _full(agg, c: str, frame, n: int) -> Column:
    """``agg(c)`` over ``frame`` only when the frame holds ``n`` non-NULL values."""
    return F.when(F.count(c).over(frame) == n, agg(c).over(frame))


def past(w, n: int):
    """The ``n`` rows before the current one."""
    return w.rowsBetween(-n, -1)


def _name(prefix: str | None, col: str, stem: str) -> str:
    """``<col>_<stem>`` by default, ``<prefix>_<stem>`` for a given prefix, bare stem for ''."""
    head = col if prefix is None else prefix
    return f"{head}_{stem}" if head else stem


def lag_columns(col: str, lags=P.TARGET_LAGS, w=None, prefix: str | None = None) -> dict[str, Column]:
    w = w or station_window()
    return {_name(prefix, col, f"lag{k}"): F.lag(col, k).over(w) for k in lags}


def trailing_mean_columns(col: str, sizes=P.TARGET_MEANS, w=None, prefix: str | None = None) -> dict[str, Column]:
    w = w or station_window()
    return {_name(prefix, col, f"mean{n}"): _full(F.avg, col, past(w, n), n) for n in sizes}


def trailing_std_columns(col: str, size=P.TARGET_STD, w=None, prefix: str | None = None) -> dict[str, Column]:
    w = w or station_window()
    return {_name(prefix, col, f"std{size}"): _full(F.stddev_samp, col, past(w, size), size)}


def trailing_extreme_columns(col: str, size=P.TARGET_EXTREMES, w=None, prefix: str | None = None) -> dict[str, Column]:
    w = w or station_window()
    frame = past(w, size)
    return {
        _name(prefix, col, f"max{size}"): _full(F.max, col, frame, size),
        _name(prefix, col, f"min{size}"): _full(F.min, col, frame, size),
    }


def covariate_lag_columns(cols=P.COVARIATE_LAGS, lag: int = 1, w=None) -> dict[str, Column]:
    w = w or station_window()
    return {f"cov_{c}_lag{lag}": F.lag(c, lag).over(w) for c in cols}


def covariate_mean_columns(col: str = P.COVARIATE_MEAN[0], size: int = P.COVARIATE_MEAN[1], w=None) -> dict[str, Column]:
    w = w or station_window()
    return {f"cov_{col}_mean{size}": _full(F.avg, col, past(w, size), size)}


def lag_features(df: DataFrame, col: str = P.TEMPERATURE, lags=P.TARGET_LAGS) -> DataFrame:
    """Add ``<col>_lagK``: the value K rows earlier in the same station."""
    return df.withColumns(lag_columns(col, lags))


def trailing_mean(df: DataFrame, col: str = P.TEMPERATURE, sizes=P.TARGET_MEANS) -> DataFrame:
    """Add ``<col>_meanN``: the mean of the N rows before the current one."""
    return df.withColumns(trailing_mean_columns(col, sizes))


def trailing_std(df: DataFrame, col: str = P.TEMPERATURE, size: int = P.TARGET_STD) -> DataFrame:
    """Add ``<col>_stdN``: the sample deviation (divisor N - 1) of the N rows before."""
    return df.withColumns(trailing_std_columns(col, size))


def trailing_extremes(df: DataFrame, col: str = P.TEMPERATURE, size: int = P.TARGET_EXTREMES) -> DataFrame:
    """Add ``<col>_maxN`` and ``<col>_minN`` over the N rows before the current one."""
    return df.withColumns(trailing_extreme_columns(col, size))


def covariate_lags(df: DataFrame, cols=P.COVARIATE_LAGS, lag: int = 1) -> DataFrame:
    """Add ``cov_<c>_lag1``: the previous row's value of each covariate."""
    return df.withColumns(covariate_lag_columns(cols, lag))


def covariate_trailing_mean(df: DataFrame, col: str = P.COVARIATE_MEAN[0], size: int = P.COVARIATE_MEAN[1]) -> DataFrame:
    """Add ``cov_<col>_meanN``: the mean of the covariate over the N rows before."""
    return df.withColumns(covariate_mean_columns(col, size))


def moving_average(df: DataFrame, cols=(P.TEMPERATURE, P.RAIN), size: int = 30) -> DataFrame:
    """Add ``<c>_ma<size>``: the mean of the current row and the ``size - 1`` before it."""
    w = station_window()
    frame = w.rowsBetween(-(size - 1), 0)
    return df.withColumns({f"{c}_ma{size}": _full(F.avg, c, frame, size) for c in cols})


def calendar_lag_features(df: DataFrame, col: str = P.TEMPERATURE, lags=P.TARGET_LAGS) -> DataFrame:
    """Add ``<col>_dayK``: the value of the same station exactly K calendar days earlier.

    A range frame over the day number picks the one row dated ``obs_date - K``
    (keys are unique), so a missing day gives NULL and no self-join is needed.
    """
    day = F.unix_date(F.col(P.TIME))
    w = Window.partitionBy(P.KEY).orderBy(day)
    return df.withColumns({f"{col}_day{k}": F.max(col).over(w.rangeBetween(-k, -k)) for k in lags})


@dataclass(frozen=True)
class FeatureSpec:
    """The recipe of a supervised table for one target.

    ``prefix`` names the target's own features (``<prefix>_lag1`` ...); an
    empty prefix gives the short names ``lag1``, ``mean7`` and so on.
    """

    target: str = P.TEMPERATURE
    lags: tuple = P.TARGET_LAGS
    means: tuple = P.TARGET_MEANS
    std: int = P.TARGET_STD
    extremes: int = P.TARGET_EXTREMES
    covariates: tuple = P.COVARIATE_LAGS
    covariate_mean: tuple = P.COVARIATE_MEAN
    prefix: str | None = None
    required: tuple = field(default=P.MEASURES + ("day_type",))

    @property
    def name_prefix(self) -> str:
        return self.target if self.prefix is None else self.prefix

    def _n(self, stem: str) -> str:
        return f"{self.name_prefix}_{stem}" if self.name_prefix else stem

    def feature_names(self) -> list[str]:
        names = [self._n(f"lag{k}") for k in self.lags]
        names += [self._n(f"mean{n}") for n in self.means]
        names += [self._n(f"std{self.std}"), self._n(f"max{self.extremes}"), self._n(f"min{self.extremes}")]
        names += ["month_sin", "month_cos", "doy_sin", "doy_cos"]
        names += [f"cov_{c}_lag1" for c in self.covariates]
        names += [f"cov_{self.covariate_mean[0]}_mean{self.covariate_mean[1]}"]
        return names

    def history_columns(self) -> list[str]:
        """Measures whose recent values the features read."""
        cols = [self.target] + [c for c in self.covariates if c != self.target]
        if self.covariate_mean[0] not in cols:
            cols.append(self.covariate_mean[0])
        return cols

    def history_rows(self) -> int:
        return max(max(self.lags), max(self.means), self.std, self.extremes, self.covariate_mean[1])


def feature_columns(spec: FeatureSpec, key=P.KEY, time=P.TIME) -> dict[str, Column]:
    """The 18 feature expressions of ``spec`` in their fixed order."""
    w = station_window(key, time)
    t, p = spec.target, spec.name_prefix
    cols: dict[str, Column] = {}
    cols.update(lag_columns(t, spec.lags, w, p))
    cols.update(trailing_mean_columns(t, spec.means, w, p))
    cols.update(trailing_std_columns(t, spec.std, w, p))
    cols.update(trailing_extreme_columns(t, spec.extremes, w, p))
    cols.update(cyclic_columns(time))
    cols.update(covariate_lag_columns(spec.covariates, 1, w))
    cols.update(covariate_mean_columns(spec.covariate_mean[0], spec.covariate_mean[1], w))
    return {name: cols[name] for name in spec.feature_names()}


def build_features(daily: DataFrame, spec: FeatureSpec = FeatureSpec(), key=P.KEY, time=P.TIME) -> DataFrame:
    """The supervised table: keys, ``label`` (the same row's target) and the 18 features.

    Only rows where the label, every feature and every required column (all
    measures and the day type by default) are present are kept, so a station's
    first rows never qualify. The filter runs after the windows, so a gap still
    shifts lags as rows, not days.
    """
    keys = [key] if isinstance(key, str) else list(key)
    feats = feature_columns(spec, key, time)
    # Of columns that must only be present, the windows' shuffle carries one flag.
    complete = F.col(spec.target).isNotNull()
    for c in spec.required:
        complete = complete & F.col(c).isNotNull()
    rows = daily.select(*keys, time, *spec.history_columns(), complete.alias("_complete"))
    wide = rows.select(*keys, time, F.col(spec.target).alias("label"), "_complete", *[v.alias(k) for k, v in feats.items()])
    cond = F.col("_complete")
    for c in feats:
        cond = cond & F.col(c).isNotNull()
    return wide.where(cond).select(*keys, time, "label", *feats.keys())
