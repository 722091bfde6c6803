"""The forecast archive as a versioned table: merge newly issued runs, latest run winning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skycast import presets as P
from skycast.sources.versioned import VersionedTable

ARCHIVE_SCHEMA = T.StructType([
    T.StructField(P.KEY, T.LongType()),
    T.StructField("issued_on", T.DateType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("target_date", T.DateType()),
    T.StructField("temp_pred", T.DoubleType()),
    T.StructField("precip_pred", T.DoubleType()),
    T.StructField("alert", T.StringType()),
    T.StructField("model_temp", T.StringType()),
    T.StructField("model_precip", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("issue_month", T.StringType()),
])
ARCHIVE_KEY = [P.KEY, "issued_on", "step"]


def archive_store(spark: SparkSession, location: str) -> VersionedTable:
    """The archive kept as versions partitioned by month of issue."""
    return VersionedTable(spark, location, ARCHIVE_SCHEMA, partition="issue_month")


def _rows(runs: DataFrame) -> DataFrame:
    return runs.withColumn("issue_month", F.date_format("issued_on", "yyyy-MM"))


def seed_archive(store: VersionedTable, runs: DataFrame) -> int:
    from skycast.sources.versioned import latest_rows

    return store.write(latest_rows(_rows(runs), ARCHIVE_KEY, [F.col("created_at").desc()]))


def merge_forecast_runs(store: VersionedTable, batch: DataFrame) -> int:
    """Per station, issue date and step keep the row of the latest run, stored or new;
    steps only an older run had stay. Rerunning the same batch changes nothing."""
    return store.merge_latest(_rows(batch), ARCHIVE_KEY, [F.col("created_at").desc()])


def read_archive(store: VersionedTable) -> DataFrame:
    return store.read().drop("issue_month")
