"""Allow or block page addresses: by rules where one fits, else by a model of how the
addresses look that the rules allow and block.

The model is gradient-boosted trees on lexical features of the address: lengths, depth,
share of digits, entropy, parameters and how common its suffix is.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skycast.llm.rows import bound, read

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: (verdict, host, start of the path): it also holds for all subdomains.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
FEATURES = ["url_chars", "host_chars", "path_chars", "depth", "host_parts", "hyphens", "digits", "entropy", "parameters", "suffix_share", "suffix_hosts"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``, or NULL. Rules are
    part of the query plan, so there should be no more than some hundred."""
    found = F.lit(None)
    for verdict, rule_host, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + start).alias("rule"))).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Bits per character; 0 for an empty text."""

    def of(chars: Column) -> Column:
        shares = F.transform(F.array_distinct(chars), lambda c: F.size(F.filter(chars, lambda x: x == c)) / F.size(chars))
        return F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p))

    return bound(F.split(text, ""), of)


def lexical_features(pages: DataFrame) -> DataFrame:
    """``pages`` with ``url``, ``host`` and ``path``, and the columns in ``FEATURES``. Suffix
    statistics cover all pages."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    suffix = F.substring_index(host, ".", -1)
    suffixes = pages.groupBy(suffix.alias("suffix")).agg(F.count("*").alias("n"), F.approx_count_distinct("host").alias("hosts"))
    total = pages.agg(F.count("*").alias("total"))  # one row
    suffixes = suffixes.join(total, F.lit(True)).select("suffix", (F.col("n") / F.col("total")).alias("suffix_share"), F.log2(F.col("hosts") + 1.0).alias("suffix_hosts"))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    own = {
        "url_chars": F.char_length(url),
        "host_chars": F.char_length(host),
        "path_chars": F.char_length(path),
        "depth": F.size(F.filter(F.split(path, "/"), lambda x: x != "")),
        "host_parts": F.size(F.split(host, r"\.")),
        "hyphens": F.regexp_count(host, F.lit("-")),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.char_length(url), F.lit(1)),
        "entropy": entropy(url),
        "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "[&;]"))),
    }
    wide = pages.withColumns({**{k: v.cast("double") for k, v in own.items()}, "suffix": suffix})
    return wide.join(suffixes, "suffix").drop("suffix")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], max_labelled: int = 100_000, trees: int = 10) -> DataFrame:
    """A verdict for every row of ``page_id`` and ``url``.

    Addresses that a rule fits are the labelled ones. The trees are fitted on at most some
    ``max_labelled`` of them, chosen by a hash of the address. If the rules fit nothing, or
    give one verdict only, that verdict (else allow) holds for all. ``block_score`` is NULL
    then. A NULL address is judged like an empty one.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    described = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(lexical_features(pages))
    counts = {r["verdict"]: r["count"] for r in pages.where("found IS NOT NULL").groupBy("found.verdict").count().collect()}
    if len(counts) < 2:
        judged = described.withColumn("block_score", F.lit(None).cast("double"))
        guess = F.lit(next(iter(counts), "allow"))
    else:
        share = min(1.0, max_labelled / sum(counts.values()))
        chosen = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(1_000_000 * share)
        labelled = described.where(F.col("found").isNotNull() & chosen).select("features", (F.col("found.verdict") == "block").cast("double").alias("label"))
        model = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.3, seed=7).fit(labelled)
        judged = model.transform(described).withColumn("block_score", vector_to_array("probability")[1])
        guess = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", guess).alias("verdict"), "block_score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block each of ``pages``."""
    return judge_urls(read(spark, folder, "pages").select("page_id", "url"), RULES)
