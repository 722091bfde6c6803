"""Runs of repeated words against a search by their definition."""

import random

from skycast.llm import periodic_runs


def by_definition(words):
    """All runs, and the words left when only the first period of each stays."""
    n, runs, dropped = len(words), [], set()
    for period in range(1, n // 4 + 1):
        i = period
        while i < n:
            end = i
            while end < n and words[end] == words[end - period]:
                end += 1
            start = i - period
            whole = words[start:end]
            if len(whole) >= max(6, 4 * period) and not any(whole[p:] == whole[:-p] for p in range(1, period)):
                runs.append((start, end - start, period))
                dropped |= set(range(start + period, end))
            i = max(end, i + 1)
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for i, w in enumerate(words) if i not in dropped)


def texts():
    rng = random.Random(4)
    for t in range(3000):
        letters, words = "abcde"[: rng.choice([1, 2, 3, 5])], []
        while len(words) < rng.randint(0, 70):
            block = rng.choices(letters, k=rng.randint(1, 12))
            words += (block * 7)[: rng.randint(1, 6 * len(block))]
        yield words


def test_runs_match_their_definition():
    some = list(texts())
    for words, got in zip(some, periodic_runs.collapse([" ".join(w) for w in some])):
        assert got == by_definition(words), words


def test_one_long_text_of_one_word():
    (runs, collapsed), = periodic_runs.collapse(["same " * 200_000])
    assert runs == [(0, 200_000, 1)] and collapsed == "same"


def test_digest_of_a_table(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "a b " * 4, 1), (3, "a b " * 4, 1), (None, "x y\n" * 6 + "end", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted((r.doc_id or 0, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in periodic_runs.run_digest(docs).collect())
    assert got == [(0, 1, 0, 6, 1, 6000), (1, 0, None, None, None, None), (2, 0, None, None, None, None), (3, 1, 0, 8, 2, 4000), (3, 1, 0, 8, 2, 4000)]
    assert periodic_runs.run_digest(docs.limit(0)).isEmpty()
