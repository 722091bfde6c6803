"""Connected components of links that Spark holds as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every node of the links (a, b); nodes of a component share a root.

    In each round every node moves to the first of its neighbours and itself, and links between
    nodes that moved to the same place go. A new order is drawn every third round: a new one
    shortens chains by a constant share, and one that stays gathers the many neighbours of a node.
    Every round is a table in ``folder``, so a lost executor costs no earlier round; no node's
    links are gathered in one place.
    """
    spark, roots, k = links.sparkSession, None, 0
    while True:
        links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().write.parquet(f"{folder}/links-{k}")
        links = spark.read.parquet(f"{folder}/links-{k}")
        if links.isEmpty():
            return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        both = links.union(links.select("b", "a"))
        own, first = (F.struct(F.xxhash64(F.lit(k // 3), c).alias("order"), F.col(c).alias("to")) for c in ("node", "b"))
        both.withColumnRenamed("a", "node").groupBy("node").agg(F.least(own, F.min(first))["to"].alias("to")).write.parquet(f"{folder}/moves-{k}")
        moves = spark.read.parquet(f"{folder}/moves-{k}")
        if roots is None:
            roots = moves.withColumnRenamed("to", "root")
        else:
            roots = roots.join(moves, roots["root"] == moves["node"], "left").select(roots["node"], F.coalesce("to", "root").alias("root"))
        left, right = moves.toDF("a", "to_a"), moves.toDF("b", "to_b")
        links = links.join(left, "a").join(right, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        k += 1
