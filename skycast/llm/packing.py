"""Packing token sequences of documents into training sequences of fixed length.

All decisions are made for lengths, not for documents. How many pieces have each length
is a table with at most as many rows as a sequence has tokens; from it the plan says
where the first, second, ... piece of each length goes. Large lengths follow a linear
grouping scheme: they are dealt into groups of equal size and rounded up to the largest
of their group, the few sizes left are arranged by linear programming, and the actual
lengths take the places. Best fit then fills what is left with the other pieces.

Where documents have an order, sequences follow it: pieces of one length go to all their
places in step, so that those of a sequence come from about the same stretch, and sequences
are numbered by their first and largest piece.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skycast.llm.rows import read
from skycast.workspace import run_folder

#: Lengths over this share of a sequence are large; one less of them fit in it.
LARGE = 3

PIECES = "doc_id long, no_id boolean, piece int, start long, length int, ids_crc32 long, at long, task int, rank long"


class Plan:
    """Sequences as runs of equal ones, and for every length the places of its pieces.

    A place is (first, count, sequence, each, offset): the pieces from ``first`` on, of
    that length, go into sequences from ``sequence`` on, ``each`` into one, one after the
    other from ``offset``.
    """

    def __init__(self, size: int):
        self.size, self.n = size, 0
        self.places: dict[int, list[tuple[int, int, int, int, int]]] = defaultdict(list)
        self.used: dict[int, int] = defaultdict(int)
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: runs (sequence, how many)
        self.free: list[int] = []

    def open(self, many: int) -> int:
        self.n += many
        return self.n - many

    def put(self, length: int, sequence: int, many: int, each: int, offset: int, count: int | None = None) -> None:
        count = many * each if count is None else count
        self.places[length].append((self.used[length], count, sequence, each, offset))
        self.used[length] += count

    def leave(self, free: int, sequence: int, many: int) -> None:
        if free and many:
            if not self.room[free]:
                heapq.heappush(self.free, free)
            self.room[free].append((sequence, many))

    def best_fit(self, length: int, count: int) -> None:
        """Pieces of one length, each into the fullest sequence that can take it."""
        skipped = []
        while count:
            free = heapq.heappop(self.free) if self.free else self.size
            if free < length:
                skipped.append(free)
                continue
            each = free // length
            sequence, many = self.room[free].pop() if self.room[free] else (self.open(-(-count // each)), -(-count // each))
            if self.room[free]:
                heapq.heappush(self.free, free)
            full = min(many, count // each)
            if full:
                self.put(length, sequence, full, each, self.size - free)
                self.leave(free - each * length, sequence, full)
                count -= full * each
            if full < many and count and count < each:
                self.put(length, sequence + full, 1, each, self.size - free, count)
                self.leave(free - count * length, sequence + full, 1)
                count, full = 0, full + 1
            self.leave(free, sequence + full, many - full)
        for free in skipped:
            heapq.heappush(self.free, free)


def arrangements(sizes: list[int], demand: list[int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """How often to use each combination of a few sizes so that few sequences hold the
    whole demand: the linear programme by the simplex method, rounded down."""
    ways = [c for k in range(1, size // min(sizes) + 1) for c in combinations_with_replacement(range(len(sizes)), k) if sum(sizes[i] for i in c) <= size]
    table = np.array([np.bincount(c, minlength=len(sizes)) for c in ways], float).T
    basis = [ways.index((i,)) for i in range(len(sizes))]
    for _ in range(50 * len(sizes)):
        inverse = np.linalg.inv(table[:, basis])
        amounts = inverse @ np.array(demand, float)
        gain = inverse.sum(0) @ table - 1
        best = int(np.argmax(gain))
        if gain[best] < 1e-9:
            break
        step = inverse @ table[:, best]
        ratios = np.where(step > 1e-9, amounts / np.where(step > 1e-9, step, 1), np.inf)
        basis[int(np.argmin(ratios))] = best
    return [(ways[w], int(a + 1e-6)) for w, a in zip(basis, amounts) if a >= 1]


def pack_lengths(counts: dict[int, int], size: int, groups: int = 200) -> Plan:
    """A plan for ``counts`` pieces by length, with the large ones in ``groups`` groups."""
    plan, left = Plan(size), {n: c for n, c in counts.items() if c}
    plan_full = left.pop(size, 0)
    if plan_full:
        plan.put(size, plan.open(plan_full), plan_full, 1, 0)
    large = [n for n in sorted(left, reverse=True) if LARGE * n > size]
    if large:
        # Groups of equal numbers of pieces; a length with many pieces may fill several.
        total, seen, members = sum(left[n] for n in large), 0, defaultdict(list)
        for n in large:
            members[seen * groups // total].append(n)
            seen += left[n]
        queues = list(members.values())
        for way, many in arrangements([q[0] for q in queues], [sum(left[n] for n in q) for q in queues], size):
            many = min([many, *(sum(left[n] for n in queues[g]) // way.count(g) for g in set(way))])
            while many:
                # The largest lengths left of each group take the places, as long as each lasts.
                actual, need = [], defaultdict(int)
                for g in way:
                    n = next(n for n in queues[g] if left[n] > need.get(n, 0))
                    need[n] += 1
                    actual.append(n)
                run = min([many, *(left[n] // k for n, k in need.items())])
                first, offset = plan.open(run), 0
                for n in actual:
                    plan.put(n, first, run, 1, offset)
                    left[n], offset = left[n] - run, offset + n
                plan.leave(size - offset, first, run)
                many -= run
    for n in sorted(left, reverse=True):
        plan.best_fit(n, left[n])
    return plan


def even_places(plan: Plan) -> dict[int, np.ndarray]:
    """The places of a plan, cut so that any two cover the same sequences or none in common."""
    ends = lambda p: (p[2], p[2] - -p[1] // p[3])
    edges = np.unique([x for own in plan.places.values() for p in own for x in ends(p)])
    even = {}
    for n, own in plan.places.items():
        found, used = [], 0
        for place in own:
            _, count, _, each, offset = place
            first, last = np.searchsorted(edges, ends(place))
            for a, b in zip(edges[first:last].tolist(), edges[first + 1 : last + 1].tolist()):
                many = min(count, (b - a) * each)
                found.append((used, many, a, each, offset))
                used, count = used + many, count - many
        even[n] = np.array(found, np.int64)
    return even


def in_step(counts: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place that each numbered piece goes to, and its number there, when places with
    room for ``counts`` pieces each get their share of every stretch of numbers."""
    total = int(counts.sum())
    parts = max(1, total // (4 * len(counts)))

    def before(part: np.ndarray) -> np.ndarray:
        return (2 * part[:, None] * counts + parts) // (2 * parts)

    part = number * parts // total
    part = part - (before(part).sum(1) > number)
    part = part + (before(part + 1).sum(1) <= number)
    low = before(part)
    own = before(part + 1) - low
    rest, until, rows = number - low.sum(1), own.cumsum(1), np.arange(len(number))
    place = (until <= rest[:, None]).sum(1)
    return place, low[rows, place] + rest - until[rows, place] + own[rows, place]


def ranked(pieces: DataFrame, size: int) -> DataFrame:
    """Pieces in order, with new numbers among those of their length in each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = seen[length] + pd.Series(length).groupby(length).cumcount().to_numpy()
            seen += np.bincount(length, minlength=size + 1)
            own = {c: batch.column(c) for c in batch.schema.names}
            yield pa.RecordBatch.from_pydict(own | {"task": pa.array(np.full(len(length), task, np.int32)), "rank": pa.array(rank.astype(np.int64))})

    return pieces.repartitionByRange("at", "piece").sortWithinPartitions("at", "piece").mapInArrow(count, PIECES)


def renumbered(placed: DataFrame, folder: str) -> DataFrame:
    """Sequences numbered in the order of their first pieces."""
    spark = placed.sparkSession
    firsts = placed.where("offset = 0").repartitionByRange("at", "piece").sortWithinPartitions("at", "piece")
    firsts.select(F.col("sequence_id").alias("old"), F.monotonically_increasing_id().alias("id")).write.parquet(folder)
    firsts = spark.read.parquet(folder).withColumn("task", F.shiftright("id", 33))
    before, shifts = 0, []
    for r in sorted(firsts.groupBy("task").count().collect()):  # a row per task
        shifts.append((r["task"], before - (r["task"] << 33)))
        before += r["count"]
    new = firsts.join(F.broadcast(spark.createDataFrame(shifts, "task long, shift long")), "task").select("old", (F.col("id") + F.col("shift")).alias("new"))
    return placed.join(new, F.col("sequence_id") == F.col("old")).withColumn("sequence_id", F.col("new")).drop("old", "new")


def pack(docs: DataFrame, folder: str, tokenizer: str, end_id: int, size: int = 2048, order: str | None = None) -> DataFrame:
    """A row for every piece of a document with its sequence and its place there.

    A document is the ids of its text and ``end_id``; a NULL or empty text is the latter
    alone. Only documents longer than ``size`` are cut. Each task numbers its pieces of
    each length as it writes them; sums over tasks make these numbers run through, so no
    length gathers its pieces, however many have it. Repeated rows are packed each. With
    ``order``, a column of whole numbers, sequences follow it as closely as lengths allow.
    """
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        from skycast.llm.token_ids import text_ids

        encode, task, seen = text_ids(tokenizer), TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            found = []
            for doc_id, text, place in zip(zip(batch["doc_id"], batch["no_id"]), batch["text"], batch["at"]):
                ids = encode.ids(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    own = ids[at : at + 4 * size]
                    n = len(own) // 4
                    found.append((*doc_id, piece, at // 4, n, zlib.crc32(own), place, task, seen[n]))
                    seen[n] += 1
            yield pd.DataFrame(found, columns=["doc_id", "no_id", "piece", "start", "length", "ids_crc32", "at", "task", "rank"])

    spark = docs.sparkSession
    at = F.col(order).cast("long") if order else F.lit(0).cast("long")
    # pandas would turn ids beside a NULL into floats, so it gets a number and a flag.
    own_id = F.col("doc_id").cast("long")
    docs.select(F.coalesce(own_id, F.lit(0)).alias("doc_id"), own_id.isNull().alias("no_id"), "text", at.alias("at")).mapInPandas(cut, PIECES).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    if order:
        ranked(pieces, size).write.parquet(f"{folder}/ranked")
        pieces = spark.read.parquet(f"{folder}/ranked")
    by_task = pieces.groupBy("length", "task").count()
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = pack_lengths(counts, size)
    places = even_places(plan) if order else {n: np.array(p, np.int64) for n, p in plan.places.items()}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for n, all_rows in batch.groupby("length").indices.items():
                own = places[n]
                for rows in np.array_split(all_rows, 1 + len(all_rows) * len(own) // 1_000_000):
                    rank = batch["number"].to_numpy()[rows]
                    if order:
                        which, nth = in_step(own[:, 1], rank)
                        found = own[which]
                    else:
                        found = own[np.searchsorted(own[:, 0], rank, "right") - 1]
                        nth = rank - found[:, 0]
                    sequence[rows] = found[:, 2] + nth // found[:, 3]
                    offset[rows] = found[:, 4] + nth % found[:, 3] * n
            yield batch.drop(columns="number").assign(sequence_id=sequence, offset=offset)

    before = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")
    numbered = pieces.join(by_task.select("length", "task", before.alias("before")), ["length", "task"])
    numbered = numbered.select("doc_id", "no_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "at", (F.col("before") + F.col("rank")).alias("number"))
    placed = numbered.mapInPandas(place, "doc_id long, no_id boolean, piece int, start long, length long, ids_crc32 long, at long, sequence_id long, offset long")
    if order:
        placed.write.parquet(f"{folder}/placed")
        placed = renumbered(spark.read.parquet(f"{folder}/placed"), f"{folder}/firsts")
    return placed.withColumn("doc_id", F.when(~F.col("no_id"), F.col("doc_id"))).drop("at", "no_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read(spark, folder, "documents"), run_folder(spark, "packing"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=0)
