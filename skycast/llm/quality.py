"""Document quality from rules that vote or abstain.

No rule decides alone. Expectation-maximisation estimates, without labels, how often each
rule votes for good and for bad documents; a document's votes then give the probability
that it is good. What the estimate needs of the corpus is how many documents have each
combination of votes, a table whose size depends on the number of rules only.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skycast.llm.rows import bound, read, whole_text, words
from skycast.workspace import run_folder

SYMBOLS = "#*$%&|<>"
#: Frequent words that hold sentences together in English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to in is was that it for with as on be at by this are or an have from not but "
    "der die das und ist ein eine zu den von mit nicht im auf für sich des dem es auch "
    "le la les et un une est que qui dans pour sur pas au ce il elle du en avec "
    "el los las y o un una es por con para su al lo se no del como de"
).split()
#: For each rule, which values speak for a bad and which for a good document. Else it
#: abstains; most rules look for one fault and know nothing about documents without it.
RULES = {
    "word length": ("word_chars < 2.5 * n_words OR word_chars > 12 * n_words", "false"),
    "symbols": ("n_symbols > 0.1 * n_words", "false"),
    "plain words": ("n_plain < 0.7 * n_words", "n_plain > 0.9 * n_words"),
    "function words": ("n_function < 0.03 * n_words", "n_function > 0.08 * n_words"),
    "lines": ("n_dup_lines > 0.3 * n_lines", "false"),
    "runs of words": ("n_repeat_words > 0.4 * n_words", "false"),
    "capitals": ("n_capitals > 0.3 * word_chars", "false"),
}


def repeated_words(w: Column) -> Column:
    """Words that lie in a run of three words found twice or more in the text.

    A run is a number that holds its hash and, in the remainder of a division, its place.
    Sorted, equal runs are neighbours. Of the hash as many bits are given up as the place
    takes, so that even in a million words a false match is unlikely.
    """

    def covered(h: Column) -> Column:
        n = F.size(h).cast("long")

        def head(x: Column) -> Column:
            return x - F.pmod(x, n)

        runs = F.transform(h, lambda x, i: head(F.shiftright(F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)), 1)) + i)
        runs = F.sort_array(F.slice(runs, F.lit(1), F.greatest(F.size(h) - 2, F.lit(0))))

        def places(s: Column) -> Column:
            def same(x: Column, y: Column) -> Column:
                return F.coalesce(head(x) == head(y), F.lit(False))

            return F.sort_array(F.transform(F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1))), lambda x: F.pmod(x, n)))

        def length(p: Column) -> Column:
            steps = F.transform(p, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(p, i + 1) - x, F.lit(3).cast("long"))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

        return bound(bound(runs, places), length)

    return bound(F.transform(w, lambda x: F.xxhash64(x)), covered)


def measures(text: Column) -> Column:
    """What the rules look at, as one struct; a NULL text counts as empty."""
    text, zero = whole_text(text), F.lit(0).cast("long")
    bare = text
    for symbol in SYMBOLS:
        bare = F.replace(bare, F.lit(symbol), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(w: Column) -> Column:
        joined = F.array_join(w, "")
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(joined).cast("long").alias("word_chars"),
            (F.char_length(text) - F.char_length(bare)).cast("long").alias("n_symbols"),
            bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.when(F.size(w) < 4, zero).otherwise(repeated_words(w)).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: x.rlike(r"^\p{L}+[.,;:!?]*$"))).cast("long").alias("n_plain"),
            F.size(F.filter(w, lambda x: x.isin(*FUNCTION_WORDS))).cast("long").alias("n_function"),
            F.size(lines).cast("long").alias("n_lines"),
            F.regexp_count(joined, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        )

    return bound(words(text), of_words)


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """What each vote adds to the log-odds of a good document: a row per rule for bad,
    abstain and good, and one more with the log-odds before any vote in its middle.

    ``votes``: combinations of -1, 0 and 1; ``counts``: documents that have each. Two kinds of
    documents could be told apart in many ways; the one wanted has rules that are better
    than chance, so a vote never counts against what it says.
    """
    good = np.where((votes < 0).any(1), 0.1, 0.9)
    is_vote = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(rounds):
        shares = [np.einsum("n,nrv->rv", counts * p, is_vote) + 1 for p in (good, 1 - good)]
        odds = np.log(shares[0] / shares[0].sum(1, keepdims=True)) - np.log(shares[1] / shares[1].sum(1, keepdims=True))
        odds[:, 0], odds[:, 2] = np.minimum(odds[:, 0], -1), np.maximum(odds[:, 2], 0)
        prior = np.log((counts @ good + 1) / (counts @ (1 - good) + 1))
        good = 1 / (1 + np.exp(-np.clip(prior + np.einsum("nrv,rv->n", is_vote, odds), -50, 50)))
    return np.vstack([odds, [0, prior, 0]])


def judge(measured: DataFrame, rules: dict[str, tuple[str, str]] = RULES) -> DataFrame:
    """Adds ``quality``, the probability that a document is good given all rules' votes.

    ``measured`` has the columns that the rules name; it is read twice. An empty table stays
    empty; a rule on missing values abstains.
    """
    names = [f"vote_{k}" for k in range(len(rules))]
    votes = [F.expr(f"CASE WHEN {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END").alias(n) for n, (bad, good) in zip(names, rules.values())]
    found = measured.select(*votes).groupBy(*names).count().collect()
    if not found:
        return measured.withColumn("quality", F.lit(None).cast("double"))
    table = np.array([[*r] for r in found], float)
    *odds, (_, prior, _) = estimate(table[:, :-1], table[:, -1])
    total = F.lit(float(prior))
    for vote, own in zip(votes, odds):
        total = total + F.get(F.array(*[F.lit(float(x)) for x in own]), vote + 1)
    return measured.withColumn("quality", 1 / (1 + F.exp(-total)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document. Texts under 50 words, or with more than half
    of their words in repeated runs, are never kept."""
    kept = run_folder(spark, "quality")
    docs = read(spark, folder, "documents")
    docs.select("doc_id", measures(F.col("text")).alias("m")).select("doc_id", "m.*").write.parquet(f"{kept}/measures")
    judged = judge(spark.read.parquet(f"{kept}/measures"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")
