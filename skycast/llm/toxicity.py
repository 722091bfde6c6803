"""Toxic documents by a support vector machine over a subsequence string kernel.

Two words are alike if they share characters in the same order; gaps weigh less the longer
they are. An insult with inserted characters, or written with blanks between its letters,
therefore stays close to the insult. The kernel is never worked out between all words: a
few landmarks, pieces of words that labelled toxic documents have and clean ones lack,
stand for it (Nyström approximation). A document is as close to a landmark as its closest
words together: one word of a clean text may begin like an insult, several seldom do. A
linear machine on these values decides.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skycast.llm.rows import packed, read, words

ORDER, DECAY, LONGEST = 3, 0.6, 16
#: Likeness under which a word says nothing about a landmark.
LEAST = 0.7
#: The same for a word that has all characters of the landmark in order, and what it counts as.
SCATTERED, WHOLE = 0.3, 0.85
#: Power of the likeness (a kernel too), so that several half-alike words don't add up to a match.
POWER = 2
#: Words of a document that count for one landmark.
CLOSEST = 3
SPACED = re.compile(r" (\S(?: \S){3,}) ")
EDGES = ".,;:!?|\"'()*&%$#-_"
SIGNS = re.compile(r"[\W_]+")


def marked(word: str) -> str:
    """Lower case, without signs at its ends, with marks for where it begins and ends."""
    return f"^{word.lower().strip(EDGES)}$"


def units(words_: list[str]) -> list[str]:
    """Marked words; longer ones as overlapping pieces."""
    return [w[i : i + LONGEST] for w in words_ for i in range(0, max(1, len(w) - LONGEST // 2), LONGEST // 2)]


def codes(texts: list[str], width: int, fill: int) -> np.ndarray:
    out = np.full((len(texts), width), fill, np.int32)
    for i, t in enumerate(texts):
        out[i, : len(t)] = [ord(c) for c in t]
    return out


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Gap-weighted subsequence kernel of order three between equal rows of two tables of
    character codes, padded with different negative numbers."""
    steps = np.arange(b.shape[1])
    reach = np.where(steps[None, :] >= steps[:, None], DECAY ** (2.0 + steps[None, :] - steps[:, None]), 0).astype(np.float32)
    prefix = [np.ones((len(b), len(steps) + 1), np.float32), *(np.zeros((len(b), len(steps) + 1), np.float32) for _ in range(ORDER - 1))]
    total = np.zeros(len(b), np.float32)
    for i in range(a.shape[1]):
        same = (a[:, i, None] == b).astype(np.float32)
        total += DECAY**2 * (same * prefix[-1][:, :-1]).sum(1)
        for k in range(ORDER - 1, 0, -1):
            prefix[k] *= DECAY
            prefix[k][:, 1:] += (same * prefix[k - 1][:, :-1]) @ reach
    return total


def letters(table: np.ndarray) -> np.ndarray:
    """The set of characters of each row, as bits; a few rare characters share a bit."""
    return np.bitwise_or.reduce(np.where(table < 0, 0, np.uint64(1) << (table % 64).astype(np.uint64)), axis=1)


def kernel_table(table: np.ndarray) -> np.ndarray:
    """The kernel between all landmarks."""
    n = len(table)
    left, right = np.repeat(np.arange(n), n), np.tile(np.arange(n), n)
    return kernel(np.where(table < 0, -1, table)[left], table[right]).reshape(n, n)


@dataclass
class Machine:
    """What scoring needs; small enough to go with every task."""

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def __post_init__(self):
        self.table = codes(self.landmarks, max(map(len, self.landmarks), default=1), -2)
        self.own = kernel_table(self.table)
        self.size, self.letters = np.diag(self.own), letters(self.table)
        self.known: dict[str, np.ndarray] = {}
        self.seen: set[str] = set()

    def likeness(self, words_: list[str]) -> np.ndarray:
        """From 0 to 1: how much of each landmark each marked word has. A word that lacks more
        than one of its characters has nothing of it."""
        out = np.zeros((len(words_), len(self.landmarks)), np.float32)
        pieces, owner = [], []
        for i, w in enumerate(words_):
            own = units([w])
            pieces += own
            owner += [i] * len(own)
        for i in range(0, len(pieces), 4096):
            table = codes(pieces[i : i + 4096], LONGEST, -1)
            word, mark = np.nonzero(np.bitwise_count(self.letters[None] & ~letters(table)[:, None]) <= 1)
            near = kernel(table[word], self.table[mark]) / self.size[mark]
            np.maximum.at(out, (np.array(owner[i : i + 4096])[word], mark), np.minimum(near, 1))
        for i, k in zip(*np.nonzero((out >= SCATTERED) & (out < WHOLE))):
            rest = iter(words_[i])
            if all(c in rest for c in self.landmarks[k]):
                out[i, k] = WHOLE
        return np.where(out < LEAST, 0, out**POWER)

    def features(self, text: str) -> np.ndarray:
        """For each landmark the likeness of the closest words of a text, added up."""
        own = set(text.lower().split())
        own.update(m[1].replace(" ", "") for m in SPACED.finditer(f" {text.lower()} ".replace("\n", " ")))
        if len(self.seen) > 500_000:
            self.seen.clear()
            self.known.clear()
        if new := own.difference(self.seen):
            self.seen |= new
            stems = {}
            for w in new:
                for stem in {marked(w), marked(SIGNS.sub("", w))}:  # with and without signs between its letters
                    stems.setdefault(stem, []).append(w)
            for raw, near in zip(stems.values(), self.likeness([*stems])):
                if near.any():
                    self.known.update((w, np.maximum(near, self.known[w]) if w in self.known else near) for w in raw)
        found = [self.known[w] for w in own & self.known.keys()]
        if len(found) > CLOSEST:
            found = np.partition(found, -CLOSEST, axis=0)[-CLOSEST:]
        return np.sum(found, axis=0) if len(found) else np.zeros(len(self.landmarks), np.float32)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability from 0 to 1 that each text is toxic; a NULL text counts as empty."""
        if not self.landmarks:
            return np.full(len(texts), 1 / (1 + np.exp(-self.offset)))
        margins = np.stack([self.features(t or "") for t in texts]) @ self.weights + self.bias if texts else np.zeros(0)
        return 1 / (1 + np.exp(-(self.slope * margins + self.offset)))


def choose_landmarks(toxic: list[list[str]], clean: list[list[str]], most: int = 40, cover: int = CLOSEST) -> list[str]:
    """Pieces of four to eight characters that together lie in as many words of toxic
    documents as they can, in up to ``cover`` of each document, and in few of clean ones."""
    clean_words = Counter(w for d in clean for w in {marked(x) for x in d})
    common = {w for w, n in clean_words.items() if n > 0.01 * len(clean)}

    def pieces(word: str, lengths: range = range(4, 9)) -> set[str]:
        return {word[i : i + n] for n in lengths for i in range(len(word) - n + 1)} if len(word) <= 40 else set()

    own_words = [{marked(x) for x in d} - common for d in toxic]
    holders: dict[str, Counter] = defaultdict(Counter)  # how many words of which documents
    for n in range(4, 9):  # one length at a time, as most pieces are in one document only
        lengths, counts = range(n, n + 1), Counter()
        for d in own_words:
            counts.update({p for w in d for p in pieces(w, lengths)})
        often = {p for p, many in counts.items() if many >= max(3, 0.01 * len(toxic))}
        del counts
        for i, d in enumerate(own_words):
            for w in d:
                for p in pieces(w, lengths) & often:
                    holders[p][i] += 1
    elsewhere: Counter = Counter()
    for w, n in clean_words.items():
        for p in pieces(w) & holders.keys():
            elsewhere[p] += n
    rate = len(toxic) / max(1, len(clean))
    holders = {p: own for p, own in holders.items() if elsewhere[p] * rate < 0.2 * sum(min(n, cover) for n in own.values())}
    need, chosen = [cover] * len(toxic), []
    while holders and len(chosen) < most:
        # The longer of two pieces that find the same documents is the more telling one.
        gain = {p: sum(min(n, need[i]) for i, n in own.items()) - elsewhere[p] * rate for p, own in holders.items()}
        best = max(gain, key=lambda p: (gain[p], len(p), p))
        if gain[best] < max(2, 0.003 * len(toxic)):
            break
        for i, n in holders[best].items():
            need[i] -= min(n, need[i])
        chosen.append(best)
        holders = {p: own for p, own in holders.items() if p not in best and best not in p}
    return chosen


def fit_linear(x: np.ndarray, y: np.ndarray, rounds: int = 50, cost: float = 1e-3) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by Newton's method; both
    classes weigh the same."""
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    wide, w = np.c_[x, np.ones(len(x))], np.zeros(x.shape[1] + 1)
    ridge = np.diag([*np.full(x.shape[1], cost), 1e-8])
    for _ in range(rounds):
        inside = y * (wide @ w) < 1
        pull = wide[inside].T * weight[inside]
        last, w = w, np.linalg.solve(ridge + pull @ wide[inside], pull @ y[inside])
        if np.allclose(w, last, atol=1e-8):
            break
    return w[:-1], float(w[-1])


def fit(labelled: DataFrame, max_toxic: int = 800, max_clean: int = 1600) -> Machine:
    """Learn from rows with a ``text`` and a ``toxic`` of 0 or 1, at most as many of each as
    stated; the rest of a larger table isn't looked at. Without toxic or clean rows every
    text gets the same score."""
    tokens = labelled.select("toxic", F.array_distinct(words(F.lower("text"))).alias("words")).collect()
    toxic, clean = ([r["words"] for r in tokens if r["toxic"] == k] for k in (1, 0))
    toxic, clean = toxic[:max_toxic], clean[:max_clean]
    prior = float(np.log((len(toxic) + 0.5) / (len(clean) + 10)))
    landmarks = choose_landmarks(toxic, clean) if toxic and clean else []
    if not landmarks:
        return Machine([], np.zeros(0), 0.0, 0.0, prior)
    machine = Machine(landmarks, np.zeros(len(landmarks)), 0.0, 1.0, 0.0)
    x = np.stack([machine.features(" ".join(d)) for d in toxic + clean])
    y = np.r_[np.ones(len(toxic)), -np.ones(len(clean))]
    # Nyström: the landmarks' own kernel makes of likenesses coordinates with the kernel's geometry.
    own = machine.own / np.sqrt(np.outer(machine.size, machine.size))
    values, vectors = np.linalg.eigh(own.astype(float))
    root = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 0.05))) @ vectors.T
    w, bias = fit_linear(x @ root, y)
    margins, slope, offset = x @ root @ w + bias, 1.0, 0.0
    for _ in range(50):  # a logistic curve through the margins, by Newton's method
        p = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        target, v = np.where(y > 0, 1 - 1 / (len(toxic) + 2), 1 / (len(clean) + 2)), p * (1 - p) + 1e-6
        hessian = np.array([[v @ margins**2 + 1e-3, v @ margins], [v @ margins, v.sum() + 1e-3]])
        step = np.linalg.solve(hessian, [(target - p) @ margins, (target - p).sum()])
        slope, offset = slope + step[0], offset + step[1]
    return Machine(landmarks, root @ w, bias, float(slope), float(offset))


def with_scores(docs: DataFrame, machine: Machine) -> DataFrame:
    """``row`` with all columns of a document, and the ``score`` of its text."""
    parts = (machine.landmarks, machine.weights, machine.bias, machine.slope, machine.offset)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = Machine(*parts)
        for batch in batches:
            yield pd.Series(own.score([*batch]), dtype="float64")

    rows = packed(docs)
    return rows.withColumn("score", score(rows["row.text"]))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels aren't learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def machine_for(spark: SparkSession, folder: str, max_toxic: int = 800, max_clean: int = 1600) -> Machine:
    """The machine that the labels of a folder of tables teach. The labelled documents are
    chosen by a hash of their id, so only few texts are gathered."""
    labels = read(spark, folder, "labels").where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    ordered = labels.select("doc_id", "toxic").distinct().orderBy(F.xxhash64("doc_id"), "toxic")
    chosen = ordered.where("toxic = 1").limit(max_toxic).union(ordered.where("toxic = 0").limit(max_clean))
    # At most max_toxic + max_clean rows, so every task can have them all.
    labelled = read(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return fit(labelled, max_toxic, max_clean)


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, and whether its label was kept out of the training."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = with_scores(docs, machine_for(spark, folder))
    return scored.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
