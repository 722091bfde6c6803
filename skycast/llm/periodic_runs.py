"""Stretches of a text that repeat a few words over and over.

Read word by word, a text lies on diagonals: a word that also stood ``lag`` words earlier
lengthens the match on the diagonal of that lag, any other word ends it, and a match that
was long enough when it ends gives a run. Only few diagonals can matter. Inside a run the
latest earlier place of the last ``k`` words is exactly one period back, if ``k`` is at
least the period and at most twice as long. So for k = 1, 2, 4, ... every word lengthens
one diagonal at most, and only words whose last k words occurred before do.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycast.llm.rows import packed

#: A run is at least so many words and so many periods long.
LEAST_WORDS, LEAST_PERIODS = 6, 4
RUNS = "array<struct<start: long, length: long, period: long>>"


def runs_of(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """(start, length, period) of all runs of some texts, whose word codes lie one after the
    other and end at ``ends``; by start, then period. Starts count from the first text."""
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    longest = int(np.diff(ends, prepend=0).max(initial=0))
    places = np.arange(len(codes))
    context = pd.factorize(text * (int(codes.max(initial=0)) + 1) + codes)[0]
    found, k = [], 1
    while len(places) and LEAST_PERIODS * (k // 2 + 1) <= longest:
        again = np.bincount(context)[context] > 1
        places, context = places[again], context[again]
        lag = pd.Series(places).groupby(context, sort=False).diff().fillna(0).to_numpy(np.int64)
        on = (lag > k // 2) & (lag <= k)
        at, period = places[on], lag[on]
        # A match begins where the word before isn't on the same diagonal, and ends before the next begins.
        first = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0))
        last = np.append(first[1:], len(at)) - 1 if len(first) else first
        period, start = period[first], at[first] - (k - 1) - period[first]
        length = at[last] + 1 - start
        enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([start, length, period], 1)[enough])
        # The last 2k words are the last k and the k before them.
        before = np.searchsorted(places, places - k)
        both = places[np.minimum(before, len(places) - 1)] == places - k if len(places) else np.zeros(0, bool)
        both &= text[places] == text[places - k]
        pair = context[before[both]] * (int(context.max(initial=0)) + 1) + context[both]
        places, context, k = places[both], pd.factorize(pair)[0], 2 * k
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(texts: list[str | None]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """The runs of each text, and its words joined by blanks without those that a run repeats."""
    split = [(t or "").encode().split() for t in texts]  # at ASCII white space
    known: dict[bytes, int] = {}
    codes = np.array([known.setdefault(w, len(known)) for words in split for w in words], np.int64)
    ends = np.cumsum([*map(len, split)], dtype=np.int64)
    runs = runs_of(codes, ends)
    repeats = np.zeros(len(codes) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    new = (np.cumsum(repeats) == 0).tolist()
    bounds = np.searchsorted(runs[:, 0], np.append(0, ends)).tolist()
    for words, end, a, b in zip(split, ends.tolist(), bounds, bounds[1:]):
        own = (runs[a:b] - [end - len(words), 0, 0]).tolist()
        kept = compress(words, new[end - len(words) : end]) if own else words
        yield [*map(tuple, own)], b" ".join(kept).decode()


def periodic_runs(text: Column, together: int = 1 << 22) -> Column:
    """A struct of the ``runs`` of a text, by start, then period, and the ``collapsed`` text, which
    keeps the first period of every run. A run is a stretch of words with a smallest period that no
    neighbouring word extends. NULL and empty texts have no runs and an empty collapsed text.
    Texts of about ``together`` characters are searched at a time."""

    @F.pandas_udf(f"struct<runs: {RUNS}, collapsed: string>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, group, size = [], [], 0
            for text in batch:
                group.append(text)
                size += len(text or "")
                if size > together:
                    out += collapse(group)
                    group, size = [], 0
            out += collapse(group)
            yield pd.DataFrame({"runs": [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs, _ in out], "collapsed": [c for _, c in out]})

    return found(text)


def with_runs(docs: DataFrame) -> DataFrame:
    """``row`` with all columns of a document, the ``runs`` of its text and the ``collapsed`` text."""
    rows = packed(docs)
    return rows.withColumn("found", periodic_runs(F.col("row.text"))).select("row", "found.runs", "found.collapsed")


def run_digest(docs: DataFrame) -> DataFrame:
    """For every document the number of its runs, the longest one (of equal ones the first, then
    the one with the smallest period), and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return with_runs(docs).withColumn("longest", longest).select(
        "row.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        "longest.length",
        (-F.col("longest.shorter")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.shorter")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
