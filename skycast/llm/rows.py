"""Reading input tables and carrying rows through an operator unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A run of characters other than ASCII white space is a word.
SPACES = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def packed(df: DataFrame) -> DataFrame:
    """The rows as one struct column ``row``, so that columns added beside it can't
    clash with the table's own. ``unpacked`` is the way back."""
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"))


def unpacked(df: DataFrame) -> DataFrame:
    return df.select("row.*")


def whole_text(text: Column) -> Column:
    """The text; empty where it is NULL."""
    return F.coalesce(text, F.lit(""))


def bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once per row however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.filter(F.split(whole_text(text), SPACES), lambda w: w != "")
