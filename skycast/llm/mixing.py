"""Interleaving sources so that every stretch of the result follows target weights.

A source's documents, in random order, are cut into blocks of equal volume. Blocks are
scheduled like tasks that share one processor fairly (Pfair): the exact weight of a source
gives each of its blocks a release time and a deadline, and the released block with the
earliest deadline goes next. However long the mix, a source is less than one block away
from its share.

One pass over the places, about a microsecond for each block, notes how many blocks of
each source are placed every ``STRETCH`` places. From such a note any task can work out
the places that follow, so no list of all blocks is ever held.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skycast.llm.rows import packed, read, whole_text

STRETCH = 4096
#: Least number of documents of a source that are put in order together, and most groups of them.
GROUP, GROUPS = 4096, 1 << 17


def whole_weights(weights: list[float]) -> list[int]:
    """The same weights as whole numbers, so that times are exact. A source without weight
    gets next to nothing until the others run dry."""
    least = (sum(weights) or 1.0) / (1 << 60)
    ratios = [max(w, least).as_integer_ratio() for w in map(float, weights)]
    scale = max(d for _, d in ratios)  # all are powers of two
    return [n * (scale // d) for n, d in ratios]


def schedule(weights: list[int], placed: list[int], at: int = 0) -> Iterator[int]:
    """Whose block has each place from ``at`` on, without end, when ``placed`` blocks of each
    source lie before. Block j of a source with share w is released at floor(j / w) and due
    at ceil((j + 1) / w)."""
    total, placed, ready, later = sum(weights), [*placed], [], {}
    for i, w in enumerate(weights):
        later.setdefault(max(at, placed[i] * total // w), []).append(i)
    while True:
        for i in later.pop(at, ()):
            heapq.heappush(ready, (-(-(placed[i] + 1) * total // weights[i]), i))
        due, i = heapq.heappop(ready)
        if at >= due:
            raise ValueError("a block missed its deadline")
        yield i
        placed[i] += 1
        at += 1
        later.setdefault(max(at, placed[i] * total // weights[i]), []).append(i)


class Mix:
    """The places of all blocks of some sources. When a source runs dry, the others share
    its places by their weights from there on."""

    def __init__(self, blocks: list[int], weights: list[float]):
        self.phases, self.starts, notes = [], [], []
        at, placed = 0, [0] * len(blocks)
        while live := [i for i, n in enumerate(blocks) if placed[i] < n]:
            own = whole_weights([weights[i] for i in live])
            self.phases.append((at, live, own, [placed[i] for i in live]))
            for i in schedule(own, [0] * len(live)):
                if not self.starts or at - self.starts[-1][0] == STRETCH or at == self.phases[-1][0]:
                    self.starts.append((at, len(self.phases) - 1))
                    notes.append([*placed])
                placed[live[i]] += 1
                at += 1
                if placed[live[i]] == blocks[live[i]]:
                    break
        self.n = at
        self.notes = np.array(notes, np.int64).reshape(len(notes), len(blocks)).T.copy()
        self.known: OrderedDict[int, dict[int, list[int]]] = OrderedDict()

    def stretch(self, k: int) -> dict[int, list[int]]:
        """The places of each source's blocks in one stretch."""
        if k not in self.known:
            (at, phase), end = self.starts[k], self.starts[k + 1][0] if k + 1 < len(self.starts) else self.n
            first, live, own, before = self.phases[phase]
            found = {i: [] for i in live}
            placed = [int(self.notes[i][k]) - b for i, b in zip(live, before)]
            for place, i in zip(range(at, end), schedule(own, placed, at - first)):
                found[live[i]].append(place)
            self.known[k] = found
            if len(self.known) > 64:
                self.known.popitem(last=False)
        return self.known[k]

    def place(self, source: int, block: int) -> int:
        k = bisect_right(self.notes[source], block) - 1
        return self.stretch(k)[source][block - int(self.notes[source][k])]


def _random(doc_id: Column, text: Column) -> Column:
    return F.xxhash64(doc_id, text)


def _volume(text: Column) -> Column:
    """Characters of a text; an empty one counts as one."""
    return F.greatest(F.char_length(whole_text(text)), F.lit(1)).cast("long")


def _slots(rows: DataFrame, weights: dict[str | None, float] | None, block_chars: int) -> DataFrame:
    """Adds ``block`` and ``slot`` to rows (row, source, chars, random), which move once."""
    volumes = rows.groupBy("source").agg(F.sum("chars").alias("chars"), F.count("*").alias("n")).collect()  # a row per source
    mix = Mix([-(-r["chars"] // block_chars) for r in volumes], [(weights or {}).get(r["source"], r["chars"] ** 0.5) for r in volumes])

    # Running volume of a source: within a group of neighbours in the random order, after
    # the sums of the groups before it. No source is in one task, however large, and there are
    # at most GROUPS groups besides one per source, so that what is broadcast stays small.
    group = max(GROUP, sum(r["n"] for r in volumes) // GROUPS)
    spark = rows.sparkSession
    sizes = spark.createDataFrame([(r["source"], i, max(1, r["n"] // group)) for i, r in enumerate(volumes)], "named string, nth int, n_groups long")
    rows = rows.join(F.broadcast(sizes), F.col("source").eqNullSafe(F.col("named")))
    rows = rows.withColumn("group", F.floor((F.shiftrightunsigned("random", 11) / float(1 << 53)) * F.col("n_groups"))).drop("source", "named", "n_groups")
    sums = rows.groupBy("nth", "group").agg(F.sum("chars").alias("chars"))
    before = F.sum("chars").over(Window.partitionBy("nth").orderBy("group")) - F.col("chars")
    sums = sums.select("nth", "group", before.alias("before"))
    within = F.sum("chars").over(Window.partitionBy("nth", "group").orderBy("random").rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.join(F.broadcast(sums), ["nth", "group"]).withColumn("within", F.coalesce(within, F.lit(0)))
    rows = rows.withColumn("block", F.floor((F.col("before") + F.col("within")) / block_chars))

    @F.pandas_udf("long")
    def slot(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for source, block in batches:
            yield pd.Series([mix.place(s, b) for s, b in zip(source.tolist(), block.tolist())], dtype="int64")

    return rows.select("row", "block", slot("nth", "block").alias("slot"), "random")


def mixed(docs: DataFrame, weights: dict[str | None, float] | None = None, block_chars: int = 1 << 16) -> DataFrame:
    """``row`` with all columns of a document, its ``block`` within its source and the
    ``slot`` of that block in the mix. Every document has exactly one place.

    ``weights`` are relative; a source that isn't named, and any source by default, weighs
    as the square root of its volume, so that small sources aren't drowned. A NULL source
    is a source of its own; empty texts count as one character.
    """
    text = F.col("row.text")
    rows = packed(docs).select("row", F.col("row.source").cast("string").alias("source"), _volume(text).alias("chars"), _random(F.col("row.doc_id"), text).alias("random"))
    return _slots(rows, weights, block_chars)


def in_mixed_order(docs: DataFrame, weights: dict[str | None, float] | None = None, place: str | None = None) -> DataFrame:
    """The documents themselves in the order of the mix, also when they are written. Stored
    files may be read in any order, so a column named ``place`` can keep it: it grows along the
    mix, and takes the place of a column that has this name already."""
    if place:
        docs = docs.drop(place)
    rows = mixed(docs, weights).repartitionByRange("slot", "random").sortWithinPartitions("slot", "random")
    return rows.select("row.*", *([F.monotonically_increasing_id().alias(place)] if place else []))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes when all sources are mixed. Only lengths and hashes of texts move."""
    docs = read(spark, folder, "documents")
    rows = docs.select(F.struct("doc_id", "source").alias("row"), F.col("source").cast("string").alias("source"), _volume(F.col("text")).alias("chars"), _random(F.col("doc_id"), F.col("text")).alias("random"))
    return _slots(rows, None, 1 << 16).select("row.doc_id", "row.source", "block", "slot")
