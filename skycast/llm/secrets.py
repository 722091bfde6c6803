"""Credentials in texts: by known patterns, and by tests of randomness.

Strings that follow a known pattern always count. Any other long string of letters,
digits and the signs of base64 is a candidate. Its encoding is inferred, and three tests
ask how far it is from random characters of that alphabet: chi-squared for uniformity,
the number of runs, and serial correlation. How random ordinary language looks by the
same tests is measured on all words of the same texts, run together to strings of about the
same length. For each class of lengths the cut is chosen so that the expected share of
ordinary strings among those reported stays under a limit.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skycast.llm.rows import packed, read
from skycast.workspace import run_folder

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]{16,}"), re.compile(r"[0-9a-f]{24,}")
LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Alphabets from small to large; a string's encoding is the first that has all its characters.
ALPHABETS = [DIGITS, DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER + "234567", LOWER, DIGITS + UPPER, DIGITS + LOWER, UPPER + LOWER, DIGITS + UPPER + LOWER, DIGITS + UPPER + LOWER + "+/_-"]
PLACES = [{c: i for i, c in enumerate(a)} for a in ALPHABETS]
#: Shortest strings of each class of lengths.
LENGTHS = (20, 28, 40, 64)
STEPS_A_UNIT = 4
NO_LETTERS = bytes(c for c in range(256) if not chr(c).isascii() or not chr(c).isalpha())


def length_class(n: int) -> int:
    return sum(n >= x for x in LENGTHS) - 1


def departure(text: str) -> int:
    """How far a string is from random characters: the three tests' p-values combined by
    Fisher's method, in quarters, at most 400."""
    text = text.rstrip("=") or text
    own = set(text)
    places = next((p for p in PLACES if own <= p.keys()), PLACES[-1])
    n, k, at = len(text), len(places), [places.get(c, 0) for c in text]
    chi = sum(c * c for c in Counter(at).values()) * k / n - n
    # Wilson and Hilferty: the cube root of chi-squared by its degrees of freedom is nearly normal.
    df = k - 1
    tests = [((max(chi, 0) / df) ** (1 / 3) - 1 + 2 / (9 * df)) / math.sqrt(2 / (9 * df))]
    high = [2 * a >= k for a in at]
    ups = sum(high)
    runs, expected = 1 + sum(a != b for a, b in zip(high, high[1:])), 1 + 2 * ups * (n - ups) / n
    spread = math.sqrt(max((expected - 1) * (expected - 2) / max(n - 1, 1), 0))
    tests.append(abs(runs - expected) / spread if spread else 6.0)
    mean = sum(at) / n
    squares = sum((a - mean) ** 2 for a in at)
    tests.append(abs(sum((a - mean) * (b - mean) for a, b in zip(at, at[1:])) / squares) * math.sqrt(n) if squares else 6.0)
    tails = [0.5 * math.erfc(tests[0] / math.sqrt(2)), *(math.erfc(t / math.sqrt(2)) for t in tests[1:])]
    return min(400, int(-2 * STEPS_A_UNIT * sum(math.log(max(p, 1e-20)) for p in tails)))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what known patterns find."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if "=" in text or ":" in text else []
    for run in LONG.finditer(text):
        for kind, pattern in ((1, ACCESS), (2, HEX)):
            found += [(run.start() + m.start(), kind, run.start() + m.end()) for m in pattern.finditer(run[0])]
    return sorted(found)


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(start, end, departure) of long strings that no known pattern touches."""
    return [(m.start(), m.end(), departure(m[0])) for m in LONG.finditer(text) if not any(a < m.end() and m.start() < b for a, _, b in known)]


def letters(text: str, known: list[tuple[int, int, int]]) -> bytes:
    """The letters of a text's words, without known secrets and candidates."""
    parts, at = [], 0
    for start, _, end in known:
        parts.append(text[at:start])
        at = max(at, end)
    return LONG.sub(" ", " ".join([*parts, text[at:]])).encode("ascii", "ignore").translate(None, NO_LETTERS)


def normal_tails(x: np.ndarray) -> np.ndarray:
    """The upper tail of the normal distribution, from a table in steps of a thousandth."""
    return np.interp(x, TAIL_AT, TAILS)


TAIL_AT = np.arange(-12, 12, 0.001)
TAILS = np.array([0.5 * math.erfc(x / math.sqrt(2)) for x in TAIL_AT])


def departures(strings: np.ndarray) -> np.ndarray:
    """``departure`` of many strings of ASCII letters at once, a row of codes for each."""
    m, n = strings.shape
    lower = strings >= 97
    kinds = lower.sum(1)
    mixed = (kinds > 0) & (kinds < n)
    k = np.where(mixed, 52, np.where(kinds == n, 26, 32))
    at = (strings & 31).astype(np.int64) - 1 + 26 * (lower & mixed[:, None])
    many = np.bincount((np.arange(m)[:, None] * 52 + at).ravel(), minlength=52 * m).reshape(m, 52)
    chi, df = (many * many).sum(1) * k / n - n, k - 1
    spread = 2 / (9 * df)
    first = (np.cbrt(np.maximum(chi, 0) / df) - 1 + spread) / np.sqrt(spread)
    high = 2 * at >= k[:, None]
    ups = high.sum(1)
    runs, expected = 1 + (high[:, 1:] != high[:, :-1]).sum(1), 1 + 2 * ups * (n - ups) / n
    spread = np.sqrt(np.maximum((expected - 1) * (expected - 2) / (n - 1), 0))
    second = np.where(spread > 0, np.abs(runs - expected) / np.where(spread > 0, spread, 1), 6.0)
    off = at - at.mean(1, keepdims=True)
    squares = (off * off).sum(1)
    third = np.where(squares > 0, np.abs((off[:, 1:] * off[:, :-1]).sum(1)) / np.where(squares > 0, squares, 1) * math.sqrt(n), 6.0)
    logs = sum(np.log(np.maximum(p, 1e-20)) for p in (normal_tails(first), 2 * normal_tails(second), 2 * normal_tails(third)))
    return np.minimum(400, (-2 * STEPS_A_UNIT * logs).astype(np.int64))


def ordinary(texts: list[bytes]) -> list[tuple[int, int, int]]:
    """(class, departure, how many) of ordinary strings: for each class of lengths the
    letters of every text are cut, from first to last, into strings of its least length."""
    found = []
    for k, n in enumerate(LENGTHS):
        strings = np.frombuffer(b"".join(t[: len(t) // n * n] for t in texts), np.uint8).reshape(-1, n)
        sums = np.zeros(401, np.int64)
        for i in range(0, len(strings), 8192):
            sums += np.bincount(departures(strings[i : i + 8192]), minlength=401)
        found += [(k, int(d), int(sums[d])) for d in np.flatnonzero(sums)]
    return found


def cuts(counts: list[tuple[int, int, int, int]], share: float = 0.01) -> list[int]:
    """For each class the largest departure at which at most ``share`` of the reported
    strings are expected to be ordinary; -1 if there is none. ``counts``: class, departure,
    candidates and ordinary strings that have it."""
    found = []
    for k in range(len(LENGTHS)):
        own = sorted((d, c, o) for cls, d, c, o in counts if cls == k)
        all_c, all_o, seen_c, seen_o, cut = sum(c for _, c, _ in own), sum(o for *_, o in own), 0, 0, -1
        for d, c, o in own:
            seen_c, seen_o = seen_c + c, seen_o + o
            if seen_c and (seen_o + 1) / (all_o + 1) * all_c <= share * seen_c:
                cut = d
        found.append(cut)
    return found


SCANNED = "known:array<struct<start:int,kind:int,end:int>>, others:array<struct<start:int,end:int,departure:int>>, ordinary:array<struct<class:int,departure:int,n:long>>"


def scan(docs: DataFrame) -> DataFrame:
    """``row`` with all columns of a document, and under ``found`` what its text has; nothing for
    a NULL text. Ordinary strings are counted for many texts together, beside the first of them."""

    @F.pandas_udf(f"struct<{SCANNED}>")
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found, words = [], []
            for text in batch:
                known = known_spans(text or "")
                found.append((known, candidates(text or "", known), []))
                words.append(letters(text or "", known))
            if found:
                found[0] = (*found[0][:2], ordinary(words))
            yield pd.DataFrame(found, columns=["known", "others", "ordinary"])

    rows = packed(docs)
    return rows.withColumn("found", search(rows["row.text"]))


def corpus_cuts(scanned: DataFrame) -> list[int]:
    """Cuts for all texts together, from sums of a fixed size."""
    n = F.col("s.end") - F.col("s.start")
    of_length = sum(((n >= x).cast("int") for x in LENGTHS), F.lit(-1))
    others = scanned.select(F.explode("found.others").alias("s")).select(of_length.alias("class"), "s.departure", F.lit(1).alias("c"), F.lit(0).cast("long").alias("o"))
    words = scanned.select(F.explode("found.ordinary").alias("s")).select("s.class", "s.departure", F.lit(0).alias("c"), F.col("s.n").alias("o"))
    return cuts([(r["class"], r["departure"], r["c"], r["o"]) for r in others.union(words).groupBy("class", "departure").agg(F.sum("c").alias("c"), F.sum("o").alias("o")).collect()])


def secret_spans(cut: list[int]) -> Column:
    """All spans of a scanned text, in order, as structs of ``start``, ``kind`` and ``end``."""
    n = lambda s: sum(((s["end"] - s["start"] >= x).cast("int") for x in LENGTHS), F.lit(-1))
    random = F.filter("found.others", lambda s: s["departure"] <= F.get(F.array(*map(F.lit, cut)), n(s)))
    return F.array_sort(F.concat("found.known", F.transform(random, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), s["end"].alias("end")))))


def redact(docs: DataFrame, folder: str) -> DataFrame:
    """The documents with every secret replaced by its kind in brackets; ``n_chars`` follows
    the text. Other columns, and texts without secrets, stay as they are."""
    scan(docs).write.parquet(f"{folder}/scanned")
    scanned = docs.sparkSession.read.parquet(f"{folder}/scanned")
    spans, text = secret_spans(corpus_cuts(scanned)), F.col("row.text")
    clean = F.aggregate(
        "spans",
        F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, s: F.when(s["end"] <= done["at"], done).otherwise(
            F.struct(
                F.concat(done["text"], F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0))), F.concat(F.lit("["), F.get(F.array(*map(F.lit, KINDS)), s["kind"]), F.lit("]"))).alias("text"),
                s["end"].alias("at"),
            )
        ),
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.char_length(text))),
    )
    out = scanned.withColumn("spans", spans).withColumn("clean", F.when(F.size("spans") > 0, clean).otherwise(text))
    out = out.withColumn("row", F.col("row").withField("text", F.col("clean")))
    if "n_chars" in docs.columns:
        out = out.withColumn("row", F.when(F.size("spans") > 0, F.col("row").withField("n_chars", F.char_length("clean").cast(docs.schema["n_chars"].dataType))).otherwise(F.col("row")))
    return out.select("row.*")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and checksum of those that follow known patterns,
    and all spans in code points."""
    kept = run_folder(spark, "secrets")
    scan(read(spark, folder, "documents").select("doc_id", "text")).select("row.doc_id", "found").write.parquet(f"{kept}/scanned")
    scanned = spark.read.parquet(f"{kept}/scanned")

    def listed(spans: Column) -> Column:
        kind = lambda s: F.get(F.array(*map(F.lit, KINDS)), s["kind"])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")

    known = [F.size(F.filter("found.known", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    return scanned.select("doc_id", *known, F.sha2(listed(F.col("found.known")), 256).alias("base_sha256"), listed(secret_spans(corpus_cuts(scanned))).alias("spans"))
