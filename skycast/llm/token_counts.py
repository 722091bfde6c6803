"""Exact token counts of whole texts, huge ones in overlapping chunks.

An encoding of a huge text at once needs a multiple of its memory. It is cut into chunks
that overlap instead. Where two neighbours overlap, both are cut at a place where each
begins a new pre-token: from there on a left-to-right splitter goes on the same way
whatever came before, so the tokens are those of the whole text. If the overlap has no
such place, it is widened until there is one or the text ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycast.llm.rows import read, whole_text


#: Characters at the end of a chunk that aren't trusted: a pre-token or a special string
#: there may go on beyond it. No special string is longer.
EDGE = 64


def pieces_of(text: str, encode) -> tuple[list[int], list[int], int]:
    """Where pre-tokens begin, the number of tokens before each of these places, and of
    all tokens."""
    encoding = encode(text)
    places, counts, before = [], [], None
    for k, (word, (start, _)) in enumerate(zip(encoding.word_ids, encoding.offsets)):
        if word != before or word is None:
            places.append(start)
            counts.append(k)
        before = word
    return places, counts, len(encoding.ids)


def count_in_chunks(text: str, encode, chunk: int = 1 << 16, overlap: int = 1 << 10) -> int:
    """Tokens of a text from encodings of about ``chunk`` characters."""
    start, total = 0, 0
    while True:
        width = overlap
        while True:
            end = start + chunk + width
            places, counts, n = pieces_of(text[start:end], encode)
            if end >= len(text):
                return total + n
            following, _, _ = pieces_of(text[start + chunk : end], encode)
            own = {p: c for p, c in zip(places, counts)}
            # A place where both begin a pre-token, apart from the following chunk's own start.
            common = [p + chunk for p in following if 0 < p <= width - EDGE and p + chunk in own]
            if common:
                break
            width *= 2
        total += own[common[0]]
        start += common[0]


@lru_cache(maxsize=2)
def tokenizer_of(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def with_token_counts(texts: DataFrame, tokenizer: str, chunk: int = 1 << 16, batch_chars: int = 1 << 20) -> DataFrame:
    """Adds ``n_tokens`` to rows with a ``text``, as a ``tokenizers`` file gives it without
    added special tokens; a NULL text has none. Texts of up to ``chunk`` characters are
    encoded whole, some ``batch_chars`` characters at a time.
    """

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = tokenizer_of(tokenizer)

        def encode(text: str):
            return own.encode(text, add_special_tokens=False)

        def short(group: list[str]) -> list[int]:
            return [len(e.ids) for e in own.encode_batch_fast(group, add_special_tokens=False)]

        for batch in batches:
            counts, group, size = [], [], 0
            for text in batch:
                text = text or ""
                if len(text) > chunk or size + len(text) > batch_chars:
                    counts += short(group)
                    group, size = [], 0
                if len(text) > chunk:
                    counts.append(count_in_chunks(text, encode, chunk))
                else:
                    group.append(text)
                    size += len(text)
            yield pd.Series(counts + short(group), dtype="int64")

    return texts.withColumn("n_tokens", n_tokens("text"))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Size and token count of every document, and whether it is over a model's limit."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    counted = with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select("doc_id", F.octet_length(whole_text(F.col("text"))).cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
