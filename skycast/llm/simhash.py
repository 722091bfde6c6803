"""Groups of near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found by a generalised pigeonhole principle:
the 64 bits are dealt into four partitions, each with a threshold of its own; if the
thresholds add up to the distance less three, any two fingerprints within the distance
are within the threshold of at least one partition. A partition with the threshold -1
is never searched. Thresholds that give the fewest candidates are chosen by dynamic
programming over counts that cover all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycast.llm.links import components
from skycast.llm.rows import packed, read
from skycast.workspace import run_folder

PARTS, WIDTH = 4, 16


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text, as a signed 64-bit integer: bit i is set if more than half of
    the hashes of its shingles have it set. A-Z count as a-z; a text with fewer words is
    one shingle, one without words has no bit set."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    line, n = b" ".join(words), max(1, len(words) - shingle + 1)
    starts, stops = [0, *ends[: n - 1].tolist()], (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in zip(starts, stops)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The rows as a struct ``row`` beside the ``fingerprint`` of their text."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    rows = packed(docs)
    return rows.withColumn("fingerprint", fingerprint(rows["row.text"]))


def bit_groups(agree: np.ndarray) -> np.ndarray:
    """Deal 64 bits into partitions: each starts with the lowest free bit and takes the
    free bits most correlated with those it has."""
    free, groups = list(range(64)), []
    for _ in range(PARTS):
        group = [free.pop(0)]
        while len(group) < WIDTH:
            best = max(free, key=lambda b: (sum(agree[b, g] for g in group), -b))
            free.remove(best)
            group.append(best)
        groups.append(group)
    return np.array(groups)


def part_keys(prints: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For each fingerprint, the value of its bits in every partition."""
    bits = np.unpackbits(prints.astype(np.int64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits[:, groups] @ (1 << np.arange(WIDTH))


def masks(threshold: int) -> list[int]:
    return [sum(1 << b for b in c) for d in range(threshold + 1) for c in combinations(range(WIDTH), d)]


def thresholds(counts: np.ndarray, distance: int) -> list[int]:
    """Per partition the threshold, from -1, that with the others makes the fewest
    candidates. ``counts``: how many fingerprints have each value of each partition."""
    total, each = distance - PARTS + 1, np.arange(1 << WIDTH)
    best = {0: (0.0, [])}
    for own in counts.astype(float):
        cost = {-1: 0.0}
        for t in range(total + PARTS):
            pairs = sum(own @ own[each ^ m] for m in masks(t))
            cost[t] = pairs + own.sum() * len(masks(t))  # what is compared, and what is sent
        step = {}
        for used, (so_far, chosen) in best.items():
            for t, c in cost.items():
                if used + t not in step or so_far + c < step[used + t][0]:
                    step[used + t] = (so_far + c, [*chosen, t])
        best = step
    return best[total][1]


def plan(prints: DataFrame, distance: int) -> tuple[np.ndarray, list[int]]:
    """Partitions and thresholds for a table of distinct fingerprints, from two passes
    over all of them; only sums of a fixed size reach the driver."""

    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((64, 64))
        for batch in batches:
            bits = np.unpackbits(batch["fingerprint"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") * 2.0 - 1
            total += bits.T @ bits
        yield pd.DataFrame({"bit": range(64), "sums": list(total)})

    sums = prints.select("fingerprint").mapInPandas(together, "bit int, sums array<double>").select("bit", F.posexplode("sums").alias("other", "value")).groupBy("bit", "other").agg(F.sum("value").alias("value")).collect()
    agree = np.zeros((64, 64))
    for r in sums:
        agree[r["bit"], r["other"]] = abs(r["value"])
    groups = bit_groups(agree)

    def values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = part_keys(batch["fingerprint"].to_numpy(), groups)
            yield pd.DataFrame({"part": np.tile(np.arange(PARTS), len(keys)), "key": keys.ravel()})

    counts = np.zeros((PARTS, 1 << WIDTH))
    found = prints.select("fingerprint").mapInPandas(values, "part int, key int").groupBy("part", "key").count().toPandas()
    counts[found["part"], found["key"]] = found["count"]
    return groups, thresholds(counts, distance)


def dense_links(prints: np.ndarray, own: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints of a bucket that are connected in it: each one
    reached is compared only with those not reached yet, so that a dense group costs
    little more than a pass. ``own``: it has the bucket's own key; two that are only
    visiting are left to other buckets."""
    left = np.arange(len(prints))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= distance
            if not own[at]:
                near &= own[left]
            for x in left[near]:
                yield int(prints[at]), int(prints[x])
                queue.append(x)
            left = left[~near]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect all that a chain of
    differences of up to ``distance`` bits connects.

    A bucket is a value of one partition. The other 48 bits are dealt once more by the
    plain pigeonhole principle, so that two near fingerprints meet where at least a
    partition and a share of the rest agree; buckets grow far more slowly than the input.
    """
    groups, limits = plan(prints, distance)
    shares = distance + 1

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(np.int64)
            keys = part_keys(own, groups).astype(np.int64)
            bits = np.unpackbits(own.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int64)
            for part, limit in enumerate(limits):
                rest = np.array_split(np.delete(groups, part, axis=0).ravel(), shares)
                values = [bits[:, share] @ (1 << np.arange(len(share))) for share in rest]
                for mask in masks(limit):
                    first = (keys[:, part] ^ mask) * PARTS + part
                    for share, value in enumerate(values):
                        yield pd.DataFrame({"part": first, "share": value * shares + share, "fingerprint": own, "own": mask == 0})

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            part, share = batch["part"].to_numpy(), batch["share"].to_numpy()
            last = int(np.argmax((part == part[-1]) & (share == share[-1]))) if len(part) else 0
            rest = batch.iloc[last:]  # its bucket may go on in the next batch
            yield linked(batch.iloc[:last])
        if rest is not None:
            yield linked(rest)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        part, share, prints, own = (rows[c].to_numpy() for c in ("part", "share", "fingerprint", "own"))
        starts = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (share[1:] != share[:-1])]) if len(rows) else np.array([], int)
        sizes = np.diff(np.r_[starts, len(rows)])
        two = starts[sizes == 2]
        two = two[(np.bitwise_count(prints[two] ^ prints[two + 1]) <= distance) & (own[two] | own[two + 1])]
        found = [np.column_stack([prints[two], prints[two + 1]])]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            found.append(np.array([*dense_links(prints[start : start + size], own[start : start + size], distance)], np.int64).reshape(-1, 2))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"]).drop_duplicates()

    probes = prints.select("fingerprint").mapInPandas(probe, "part long, share long, fingerprint long, own boolean")
    return probes.repartition("part", "share").sortWithinPartitions("part", "share").mapInPandas(verify, "a long, b long")


def near_groups(signed: DataFrame, folder: str, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints a chain of differences of up to ``distance``
    bits connects.

    ``signed`` has a struct ``row`` with ``doc_id`` and its ``fingerprint``. Adds
    ``component_id``, the smallest ``doc_id`` of the group (NULL if it has none), and
    ``kept``: true for one row of each group, one with that id. Copies count once in the
    search; texts without words have the fingerprint zero and are grouped like others.
    """
    spark = signed.sparkSession
    signed.withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    # The smallest id comes first, a row without one last; the place tells repeated rows apart.
    place = F.struct(F.col("row.doc_id").isNull().alias("none"), F.col("row.doc_id").alias("doc_id"), "at")
    signed.groupBy("fingerprint").agg(F.min(place).alias("first")).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    roots = components(near_links(prints, distance), folder)
    linked = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select("fingerprint", "first", "root")
    firsts = linked.where("root IS NOT NULL").groupBy("root").agg(F.min("first").alias("best"))
    chosen = linked.join(firsts, "root", "left").select("fingerprint", F.coalesce("best", "first").alias("best"))
    return signed.join(chosen, "fingerprint").select("row", "fingerprint", F.col("best.doc_id").alias("component_id"), (F.col("at") == F.col("best.at")).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    signed = with_fingerprints(read(spark, folder, "documents").select("doc_id", "text"))
    signed = signed.select(F.struct("row.doc_id").alias("row"), "fingerprint")
    groups = near_groups(signed, run_folder(spark, "simhash"))
    return groups.select("row.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
