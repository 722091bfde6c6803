"""Stations near each other, and what a station's neighbours say about its readings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skycast import presets as P

#: Cells of level n are 2 / 2^n wide, on a sphere with radius 1. The finest are under a kilometre.
LEVELS = 14
#: The search starts at the coarsest level without a fuller cell.
FULL_CELL = 200


def _cell(level, shift=(0, 0, 0)):
    return F.struct(*[(F.floor((F.col(c) + 1) * F.pow(F.lit(2.0), level) / 2) + s).alias(c) for c, s in zip("xyz", shift)])


def nearest_stations(stations: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """(station_id, neighbour): the ``k`` nearest other stations of each by great-circle distance,
    ties to the lower id. Stations without valid coordinates take no part.

    Places meet in cells of a grid around the globe, never all with all. One with enough stations
    within a cell's width is done; the rest look again in cells twice as wide. Stations at one
    place share its search, and each leaves itself out. Each search is a table in ``folder``.
    """
    spark = stations.sparkSession
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = stations.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180").dropDuplicates([P.KEY])
    here = Window.partitionBy("latitude", "longitude").orderBy(P.KEY)
    points = points.select(P.KEY, (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"),
                           F.first(P.KEY).over(here).alias("place"), F.row_number().over(here).alias("nth"))
    points.write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")
    waiting = points.where("nth = 1").select("place", "x", "y", "z")

    # Of stations at one place, only those with the lowest ids can be neighbours.
    others = points.where(F.col("nth") <= k + 1).select(F.col(P.KEY).alias("neighbour"), *[F.col(c).alias(f"{c}_") for c in "xyz"], "x", "y", "z")
    levels = others.select(F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level"), "x", "y", "z")
    fullest = levels.groupBy("level", _cell(F.col("level")).alias("cell")).count().groupBy("level").agg(F.max("count").alias("most")).collect()
    start = min((r["level"] for r in fullest if r["most"] <= FULL_CELL), default=LEVELS)

    shifts = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]
    found = []
    for level in range(start, -1, -1):
        at = F.lit(level)
        asked = waiting.select("place", "x", "y", "z", F.explode(F.array(*[_cell(at, s) for s in shifts])).alias("cell"))
        pairs = asked.join(others.withColumn("cell", _cell(at)).drop("x", "y", "z"), "cell")
        pairs = pairs.withColumn("square", sum((F.col(c) - F.col(f"{c}_")) ** 2 for c in "xyz"))
        if level:  # beyond a cell's width there may be others that this search doesn't see
            pairs = pairs.where(F.col("square") < (2 / 2**level) ** 2 * (1 - 1e-9))
        rank = F.row_number().over(Window.partitionBy("place").orderBy("square", "neighbour"))
        pairs.select("place", "neighbour", rank.alias("rank")).where(F.col("rank") <= k + 1).write.parquet(f"{folder}/level-{level}")
        ranked = spark.read.parquet(f"{folder}/level-{level}")
        if level:
            done = ranked.where(F.col("rank") == k + 1).select("place")
            ranked, waiting = ranked.join(done, "place", "left_semi"), waiting.join(done, "place", "left_anti")
        found.append(ranked)
        if level and waiting.isEmpty():
            break
    nearest = reduce(DataFrame.unionByName, found).groupBy("place").agg(F.sort_array(F.collect_list(F.struct("rank", "neighbour")))["neighbour"].alias("nearest"))
    others_only = F.slice(F.array_remove("nearest", F.col(P.KEY)), 1, k)
    return points.join(nearest, "place").select(P.KEY, F.explode(others_only).alias("neighbour"))


def counted_temperatures(daily: DataFrame) -> DataFrame:
    """Days with a possible mean temperature."""
    return daily.where(F.col(P.TEMPERATURE).between(*P.VALID_RANGES[P.TEMPERATURE])).select(P.KEY, P.TIME, P.TEMPERATURE)


def neighbour_check(counted: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Each day's temperature beside the one that its neighbours suggest: the station's mean of that
    calendar month plus the median departure of the neighbours from theirs.

    A station sends its departures by the month to those it is a neighbour of, so one grouping on station
    and month brings together a month's readings and at most as many months as it has neighbours.
    """
    month = [P.KEY, "month", "year"]
    days = [F.max(F.when(F.dayofmonth(P.TIME) == d, F.col(P.TEMPERATURE))) for d in range(1, 32)]
    months = counted.groupBy(P.KEY, F.month(P.TIME).alias("month"), F.year(P.TIME).alias("year")).agg(
        F.array(*days).alias("days"), F.sum(P.TEMPERATURE).alias("total"), F.count(P.TEMPERATURE).alias("n"))
    same_month = Window.partitionBy(P.KEY, "month")
    months = months.withColumn("usual", F.sum("total").over(same_month) / F.sum("n").over(same_month))

    own = months.select(*month, F.struct("days", "usual").alias("own"), F.lit(None).cast("array<double>").alias("departures"))
    departures = F.transform("days", lambda t: t - F.col("usual"))
    told = months.select(P.KEY, "month", "year", departures.alias("departures")).join(
        neighbours.select(F.col(P.KEY).alias("asks"), F.col("neighbour").alias(P.KEY)), P.KEY)
    told = told.select(F.col("asks").alias(P.KEY), "month", "year", F.lit(None).cast(own.schema["own"].dataType).alias("own"), "departures")
    # Dealt out before they are grouped, else each task would first sort all that it sends.
    both = own.unionByName(told).repartition(*month).groupBy(*month).agg(
        F.first("own", ignorenulls=True).alias("own"), F.collect_list("departures").alias("departures"))

    def day(t, i):
        return F.struct((i + 1).alias("day"), t.alias(P.TEMPERATURE), F.array_sort(F.array_compact(F.transform("departures", lambda d: F.get(d, i)))).alias("told"))

    rows = both.where(F.col("own").isNotNull()).select(*month, F.col("own.usual").alias("usual"), F.inline(F.transform("own.days", day)))
    n = F.size("told")
    median = (F.get("told", F.floor((n - 1) / 2).cast("int")) + F.get("told", F.floor(n / 2).cast("int"))) / 2
    return rows.where(F.col(P.TEMPERATURE).isNotNull()).select(
        P.KEY, F.make_date("year", "month", "day").alias(P.TIME), P.TEMPERATURE, n.alias("n_neighbours"), (F.col("usual") + median).alias("expected_temp"))
