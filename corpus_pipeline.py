"""From raw documents to packed training sequences.

Each stage works on all documents that the one before kept, and is stored before the next
one reads it, so a stop or a lost executor costs one stage at most:

1. toxic documents go;
2. of every group of near-duplicates one document stays;
3. secrets in texts are replaced by their kind;
4. sources are interleaved by their weights, which sets the order of the documents;
5. documents are packed into sequences of 2048 tokens, which follow that order.

``python corpus_pipeline.py FOLDER`` runs it on the ``documents`` and ``labels`` of a folder of
Parquet tables.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycast.llm import mixing, packing, secrets, simhash, toxicity
from skycast.llm.rows import read, unpacked
from skycast.workspace import run_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the labels in ``sf_dir`` don't teach to be toxic."""
    return unpacked(toxicity.with_scores(docs, toxicity.machine_for(spark, sf_dir)).where("score < 0.5"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    groups = simhash.near_groups(simhash.with_fingerprints(docs), run_folder(spark, "near-copies"))
    return unpacked(groups.where("kept"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    return secrets.redact(docs, run_folder(spark, "redacted"))


def in_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in the order in which their sources are mixed, kept as ``place_in_mix``."""
    return mixing.in_mixed_order(docs, place="place_in_mix")


def in_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, run_folder(spark, "sequences"), tokenizer, end_id=0, order="place_in_mix")


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_copies),
    ("secrets", without_secrets),
    ("mixing", in_mix),
    ("packing", in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, kept = read(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{kept}/{name}")
        docs = spark.read.parquet(f"{kept}/{name}")
    return docs


if __name__ == "__main__":
    out = run(SparkSession.builder.getOrCreate(), sys.argv[1])
    out.agg(F.count("*").alias("pieces"), F.countDistinct("sequence_id").alias("sequences")).show()
