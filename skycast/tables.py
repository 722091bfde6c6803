"""Loading the raw tables and building the daily table.

The daily table holds one row per station and day: rows without a date are
dropped, NaN measures become NULL (Spark treats NaN as larger than any number,
so leaving it in would corrupt comparisons and windows), and of several
deliveries of the same day the one with the latest ``ingested_at`` wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skycast import presets as P


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables (``<root>/<name>.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def nan_to_null(c: str | Column) -> Column:
    """The column with NaN replaced by NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def clean_measures(df: DataFrame, measures=P.MEASURES) -> DataFrame:
    """Replace NaN by NULL in the given measure columns, keeping column order."""
    return df.select(*[nan_to_null(c).alias(c) if c in measures else F.col(c) for c in df.columns])


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column], partition_by: list[str] | None = None) -> DataFrame:
    """Keep, per key, the first row under ``order`` (newest first, for example).

    By default the rows are shuffled on the whole key, so no single value of
    one key column (a station that delivers a third of all rows) lands in one
    task, and Spark keeps only each key's first row per input partition before
    the shuffle. ``partition_by`` may name a prefix of the keys instead, so a
    later window on that prefix reuses the partitioning and sort; use it only
    where the rows per prefix value are bounded.
    Nothing is collected per group.
    """
    part = partition_by or list(keys)
    rest = [k for k in keys if k not in part]
    w = Window.partitionBy(*part).orderBy(*[F.col(k) for k in rest], *order)
    if rest:
        prev = [F.lag(k).over(w) for k in rest]
        # The first row of a partition has every lag NULL.
        is_first = F.lit(False)
        for k, p in zip(rest, prev):
            is_first = is_first | p.isNull() | (p != F.col(k))
    else:
        is_first = F.row_number().over(w) == 1
    return df.withColumn("_first", is_first).where("_first").drop("_first")


def daily(observations: DataFrame, columns=P.DAILY_COLUMNS) -> DataFrame:
    """The daily table: one row per (station_id, obs_date), the latest delivery winning.

    Rows with a NULL date are dropped; dates outside the usual span are kept.
    A correction (later ``ingested_at``) replaces the earlier row whole, NULLs
    included. Exact repeats collapse into one row.
    """
    obs = observations.where(F.col(P.TIME).isNotNull())
    obs = obs.select(*[nan_to_null(c).alias(c) if c in P.MEASURES else F.col(c) for c in columns])
    return latest_per_key(obs, [P.KEY, P.TIME], [F.col("ingested_at").desc()])


def load_daily(spark: SparkSession, root: str, columns=P.DAILY_COLUMNS) -> DataFrame:
    """The daily table built from ``<root>/observations.parquet``."""
    return daily(read_table(spark, root, "observations"), columns)


def latest_forecast_runs(archive: DataFrame) -> DataFrame:
    """Forecast rows of the latest run (``created_at``) of each station and issue date."""
    w = Window.partitionBy("station_id", "issued_on")
    return (
        archive.withColumn("_last", F.max("created_at").over(w))
        .where(F.col("created_at") == F.col("_last"))
        .drop("_last")
    )


def latest_issue(archive: DataFrame) -> DataFrame:
    """Rows of each station's most recent issue date, latest run of it."""
    w = Window.partitionBy("station_id")
    runs = latest_forecast_runs(archive)
    return (
        runs.withColumn("_last", F.max("issued_on").over(w))
        .where(F.col("issued_on") == F.col("_last"))
        .drop("_last")
    )


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight_micros(d: str | Column, plus_days: int = 0) -> Column:
    """Microseconds since the epoch of UTC midnight starting date ``d`` plus some days."""
    col = F.col(d) if isinstance(d, str) else d
    return (F.unix_date(col).cast("long") + F.lit(plus_days)) * F.lit(86_400_000_000)


def in_span(d: str = P.TIME) -> Column:
    return F.col(d).between(F.lit(P.SPAN_START).cast("date"), F.lit(P.SPAN_END).cast("date"))


def _nan_sql(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


# Reference SQL (DuckDB dialect) of the daily table, as a common table expression
# named ``daily`` over the raw ``observations`` table.
DAILY_CTE = f"""daily AS (
  SELECT {P.KEY}, {P.TIME}, {', '.join(_nan_sql(c) for c in P.MEASURES)}, day_type, provider, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY {P.KEY}, {P.TIME} ORDER BY ingested_at DESC) AS _rn
        FROM observations WHERE {P.TIME} IS NOT NULL)
  WHERE _rn = 1)"""

# Reference SQL of the latest run of every station and issue date, named ``runs``.
LATEST_RUNS_CTE = """runs AS (
  SELECT * EXCLUDE (_last) FROM (
    SELECT *, max(created_at) OVER (PARTITION BY station_id, issued_on) AS _last FROM forecast_archive)
  WHERE created_at = _last)"""

# Reference SQL of each station's latest issue (latest run of it), named ``latest``.
LATEST_ISSUE_CTE = LATEST_RUNS_CTE + """,
latest AS (
  SELECT * EXCLUDE (_li) FROM (
    SELECT *, max(issued_on) OVER (PARTITION BY station_id) AS _li FROM runs)
  WHERE issued_on = _li)"""
