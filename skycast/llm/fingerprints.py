"""MinHash fingerprints from one permutation, and the likeness they show.

Every shingle of five words is hashed once. The top bits of a hash choose its bin, and
the smallest hash of a bin stands for it. An empty bin takes over a bin that has hashes,
chosen by an order that depends on the empty bin alone (optimal densification), so two
texts still agree in it as often as they are alike. Only the low-order byte of each bin
is stored; chance agreements of bytes are taken out of the likeness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycast.llm.rows import bound, words

SHINGLE, BIN_BITS, VALUE_BITS = 5, 7, 8
BINS = 1 << BIN_BITS


def _bin(hashed: Column) -> Column:
    """Its bin, from -64 to 63, in the order of the hashes."""
    return F.shiftright(hashed, 64 - BIN_BITS)


def shingle_hashes(text: Column) -> Column:
    """A hash for every run of five words; fewer words, or none, are one shingle."""

    def joined(w: Column) -> Column:
        last = F.size(w) - (SHINGLE - 1)
        return F.when(last < 2, F.array(F.xxhash64(w))).otherwise(
            F.transform(F.sequence(F.lit(0), last - 1), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)]))
        )

    return bound(F.transform(words(text), lambda w: F.xxhash64(w)), joined)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of 128 bytes; a NULL text counts as empty.
    Equal texts have equal fingerprints."""

    def smallest(h: Column) -> Column:
        return F.filter(h, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(h, F.greatest(i - 1, F.lit(0))))))

    def filled(taken: Column) -> Column:
        empty = F.array_except(F.sequence(F.lit(-BINS // 2).cast("long"), F.lit(BINS // 2 - 1).cast("long")), F.transform(taken, lambda x: _bin(x)))
        low = F.lit((1 << VALUE_BITS) - 1).cast("long")

        def borrow(b: Column) -> Column:
            order = F.transform(taken, lambda x: F.xxhash64(b, _bin(x)).bitwiseAND(F.lit(~((1 << VALUE_BITS) - 1)).cast("long")).bitwiseOR(x.bitwiseAND(low)))
            return F.shiftleft(b, 64 - BIN_BITS).bitwiseOR(F.array_min(order).bitwiseAND(low))

        every = F.when(F.size(taken) == BINS, taken).otherwise(F.sort_array(F.concat(taken, F.transform(empty, borrow))))
        return F.transform(every, lambda x: (x.bitwiseAND(low) - 128).cast("tinyint"))

    return bound(bound(F.sort_array(shingle_hashes(text)), smallest), filled)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles, from 0 to 1, of two fingerprints."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda equal: equal)) / BINS
    chance = 1 / (1 << VALUE_BITS)
    return F.greatest(F.lit(0.0), (same - chance) / (1 - chance))


def as_hex(print_: Column) -> Column:
    return F.lower(F.array_join(F.transform(print_, lambda b: F.lpad(F.hex(b.cast("long") + 128), 2, "0")), ""))


def edit_likeness(docs: DataFrame, folder: str) -> DataFrame:
    """Fingerprints of the texts of ``docs`` (doc_id, next_id, text, edited) and of their edits,
    how alike each is to its edit and to the text of the document ``next_id``. Ids are unique.

    Fingerprints are stored in ``folder`` first, so each is worked out once and no text moves.
    """
    spark = docs.sparkSession
    docs = docs.select(
        "doc_id", "next_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("own"), fingerprint(F.col("edited")).alias("changed"),
    )
    docs.write.parquet(f"{folder}/fingerprints")
    docs = spark.read.parquet(f"{folder}/fingerprints")
    docs = docs.join(docs.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next_own")), "next_id", "left")
    return docs.select("doc_id", "n_chars", "edited_sha256", as_hex(F.col("own")).alias("fingerprint"), as_hex(F.col("changed")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next_own")).alias("near_next"))
