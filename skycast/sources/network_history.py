"""One daily history of all stations, whether they deliver by feed or by file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycast import presets as P
from skycast import tables as T

COLUMNS = (P.KEY, P.TIME, *P.MEASURES, "day_type", "source")


def combine(observations: DataFrame, file_rows: DataFrame) -> DataFrame:
    """One row per station and day, whole from one delivery: the latest one of the feed, else
    the last line of the last file that has the day. ``source`` tells which.

    Deliveries of both kinds are ranked together, so each moves once, and only the best of
    each input partition does.
    """
    feed = T.clean_measures(observations.where(F.col(P.TIME).isNotNull())).select(
        P.KEY, P.TIME, *P.MEASURES, "day_type", F.lit("feed").alias("source"),
        "ingested_at", F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_no"))
    files = file_rows.select(
        P.KEY, P.TIME, *P.MEASURES, "day_type", F.lit("file").alias("source"),
        F.lit(None).cast("timestamp").alias("ingested_at"), "file_name", "line_no")
    best = [F.col("source"), F.desc("ingested_at"), F.desc("file_name"), F.desc("line_no")]
    return T.latest_per_key(feed.unionByName(files), [P.KEY, P.TIME], best).select(*COLUMNS)
