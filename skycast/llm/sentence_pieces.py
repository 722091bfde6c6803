"""Encoding texts with a SentencePiece BPE model, and decoding them again.

Merges never cross from other characters to a word mark, so a text falls into words that
can be encoded apart, each distinct one once per worker. All new words of a batch are merged
together: their symbols lie in one flat array, every round finds the best pair of each word
and merges all its occurrences from the left, and merged symbols are closed up, until no word
has a pair left.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skycast.llm.rows import packed, read, whole_text

MARK = "▁"
#: A word: its marks, which stand for blanks, and what follows them.
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
NONE = np.iinfo(np.int64).max


class Pieces:
    """The merges of a model file. Up to ``keep`` words are remembered; a word longer than
    ``long`` characters is merged by itself and not remembered."""

    def __init__(self, path: str, keep: int = 300_000, long: int = 256):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.keep, self.long, self.known = keep, long, {}
        self.size = self.model.vocab_size()
        ids = range(self.size)
        own = [i for i in ids if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        pieces = {self.model.id_to_piece(i): i for i in own}
        self.lengths = [len(self.model.id_to_piece(i)) for i in ids]
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(self.model.is_byte, self.bytes)) or any(map(self.model.is_unused, ids)) or any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces):
            raise ValueError(f"{path} isn't a model with a piece for every byte and marks before words")
        # Characters that only occur within pieces are symbols too, numbered after the pieces.
        inner = sorted({c for p in pieces for c in p} - pieces.keys())
        self.symbols = pieces | {c: len(ids) + k for k, c in enumerate(inner)}
        self.width = len(ids) + len(inner) + 1
        self.other = self.width - 1  # any character that no piece holds
        self.of_character = np.full(0x110000, self.other, np.int32)
        for c in (s for s in self.symbols if len(s) == 1):
            self.of_character[ord(c)] = self.symbols[c]
        # Symbols of different pieces never meet between characters that no piece holds side by side.
        self.side_by_side = np.unique([self.symbols[a] * self.width + self.symbols[b] for p in pieces for a, b in zip(p, p[1:])] or [-1])
        rank = {s: r for r, s in enumerate(sorted({self.model.get_score(i) for i in own}, reverse=True))}
        found = [
            (self.symbols[p[:k]] * self.width + self.symbols[p[k:]], rank[self.model.get_score(i)], i)
            for p, i in pieces.items() for k in range(1, len(p)) if p[:k] in self.symbols and p[k:] in self.symbols
        ]
        found.sort()
        self.pairs, self.ranks, self.merged = (np.array(column, np.int64) for column in zip(*found, (NONE, NONE, -1)))

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of pairs of symbols; the lowest rank is merged first."""
        pair = left * self.width + right
        at = np.searchsorted(self.pairs, pair)
        there = self.pairs[at] == pair
        return np.where(there, self.ranks[at], NONE), self.merged[at]

    def word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word: the symbols left when no pair remains."""
        text = "".join(words)
        symbols = self.of_character[np.frombuffer(text.encode("utf-32-le"), np.uint32)].astype(np.int64)
        ends = np.cumsum([*map(len, words)])
        cut = np.ones(len(symbols), bool)
        pair = symbols[:-1] * self.width + symbols[1:]
        cut[1:] = self.side_by_side[np.minimum(np.searchsorted(self.side_by_side, pair), len(self.side_by_side) - 1)] != pair
        cut[ends[:-1]] = True
        of, starts_at = np.cumsum(cut) - 1, np.append(np.flatnonzero(cut), len(text))
        alone: dict[int, np.ndarray] = {}
        ranks, merged = self._pairs(symbols, of)
        while len(symbols):
            starts = np.flatnonzero(np.diff(of, prepend=-1))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(of)))
            hit = (ranks == best) & (best < NONE)
            if not hit.any():
                break
            # Of pairs that overlap, every second one goes, from the left.
            places = np.arange(len(of))
            run = np.maximum.accumulate(np.where(hit & ~np.concatenate([[False], hit[:-1]]), places, 0))
            at = np.flatnonzero(hit & ((places - run) % 2 == 0))
            taken = np.zeros(len(of), bool)
            taken[at + 1] = True
            right = np.minimum(at + 2, len(of) - 1)
            to_right = np.where((at + 2 < len(of)) & (of[right] == of[at]), self.look_up(merged[at], symbols[right])[0], NONE)
            old_best = best[at]
            symbols[at] = merged[at]
            stay = ~taken
            new_at = at - np.searchsorted(at, at)
            symbols, of, ranks, merged = symbols[stay], of[stay], ranks[stay], merged[stay]
            for side in (new_at, new_at[new_at > 0] - 1):
                last = np.minimum(side + 1, len(of) - 1)
                ranks[side], merged[side] = self.look_up(symbols[side], symbols[last])
                ranks[side[(side + 1 > last) | (of[side] != of[last])]] = NONE
            to_left = np.where(new_at > 0, ranks[new_at - 1], NONE)
            # A merge may make a pair that goes before the word's other merges of this round.
            early = np.unique(of[new_at[np.minimum(to_left, to_right) <= old_best]])
            if len(early):
                alone |= {k: self.merge_singly(text[starts_at[k] : starts_at[k + 1]]) for k in early.tolist()}
                stay = ~np.isin(of, early)
                symbols, of, ranks, merged = symbols[stay], of[stay], ranks[stay], merged[stay]
                ranks[np.flatnonzero(np.diff(of, append=-1))] = NONE
        if alone:
            of = np.concatenate([of, np.repeat([*alone], [*map(len, alone.values())])])
            order = np.argsort(of, kind="stable")
            of, symbols = of[order], np.concatenate([symbols, *alone.values()])[order]
        bounds = np.searchsorted(of, np.searchsorted(starts_at, np.append(0, ends)))
        flat, places = symbols.astype("<u4").tobytes(), (4 * bounds).tolist()
        ids = [flat[a:b] for a, b in zip(places, places[1:])]
        for w in np.unique(np.searchsorted(bounds, np.flatnonzero(symbols >= self.size), "right") - 1).tolist():
            ids[w] = self._spelled(words[w], symbols[bounds[w] : bounds[w + 1]])
        return ids

    def _pairs(self, symbols: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ranks, merged = self.look_up(symbols, np.append(symbols[1:], self.other))
        ranks[np.flatnonzero(np.diff(of, append=-1))] = NONE
        return ranks, merged

    def merge_singly(self, word: str) -> np.ndarray:
        """The same for a word whose merges have to go one by one, such as a run of blanks,
        where all pieces rank alike."""
        symbols = self.of_character[[*map(ord, word)]].tolist()
        before, after = list(range(-1, len(word) - 1)), [*range(1, len(word)), -1]
        ranks, merged = (x.tolist() for x in self._pairs(np.array(symbols), np.zeros(len(word), np.int64)))
        heap = [(r, i, symbols[i], symbols[i + 1], m) for i, (r, m) in enumerate(zip(ranks, merged)) if r < NONE]
        heapq.heapify(heap)
        while heap:
            _, i, a, b, whole = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j < 0 or symbols[j] != b:
                continue
            symbols[i], symbols[j], after[i] = whole, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0:
                    pair = symbols[left] * self.width + symbols[right]
                    at = np.searchsorted(self.pairs, pair)
                    if self.pairs[at] == pair:
                        heapq.heappush(heap, (int(self.ranks[at]), left, symbols[left], symbols[right], int(self.merged[at])))
        return np.array([s for s in symbols if s >= 0], np.int64)

    def _spelled(self, word: str, symbols: np.ndarray) -> bytes:
        """Ids of a merged word in which a character without a piece gives one id per byte."""
        ids, at = [], 0
        for s in symbols.tolist():
            piece = s < self.size
            n = self.lengths[s] if piece else 1
            ids += [s] if piece else [self.bytes[b] for b in word[at : at + n].encode()]
            at += n
        return np.array(ids, "<u4").tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, as the model's own library gives them."""
        split = [WORD.findall(self.model.normalize(t)) if t else [] for t in texts]
        if len(self.known) > self.keep:
            self.known.clear()
        known, new = self.known, {w for words in split for w in words}
        new = [w for w in new if w not in known]
        # Words of like length are merged together, as they take about as many rounds.
        short, once = sorted((w for w in new if len(w) <= self.long), key=len), {}
        for k in range(0, len(short), 1 << 13):
            part = short[k : k + (1 << 13)]
            known.update(zip(part, self.word_ids(part)))
        for w in new:
            if len(w) > self.long:
                once[w] = self.word_ids([w])[0]
        find = (known | once).__getitem__ if once else known.__getitem__
        for words in split:
            yield np.frombuffer(b"".join(map(find, words)), "<u4").astype(np.int32)

    def decode(self, ids: np.ndarray, part: int = 1 << 16) -> str:
        """The text of some ids. Long lists are decoded in parts that begin with a whole piece."""
        texts, start = [], 0
        while start < len(ids):
            end = min(start + part, len(ids))
            while end < len(ids) and self.model.is_byte(int(ids[end])):
                end += 1
            # The first blank of a text is dropped, so a later part follows a piece that is cut off again.
            lead = [self.symbols[MARK], self.symbols["a"]] if start else []
            texts.append(self.model.decode(lead + ids[start:end].tolist())[len(lead) // 2 :])
            start = end
        return "".join(texts)


@lru_cache(maxsize=2)
def pieces_of(path: str) -> Pieces:
    """The merges of a model file, kept by the worker process."""
    return Pieces(path)


def with_pieces(docs: DataFrame, model: str, together: int = 1 << 20) -> DataFrame:
    """``row`` with all columns of a document, the ``ids`` of its text and the text they ``decode``
    to; none and empty for a NULL or empty text. Texts of about ``together`` bytes are worked on, and
    sent on, at a time."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pieces_of(model)
        for batch in batches:
            rows = batch.column(0)
            texts = pc.struct_field(rows, "text")
            sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            cuts = [0, *(np.flatnonzero(np.diff(sizes // together)) + 1).tolist(), len(rows)]
            for start, end in zip(cuts, cuts[1:]):
                ids = [*own.encode(texts[start:end].to_pylist())]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.concatenate([*ids, np.zeros(0, np.int32)])
                yield pa.RecordBatch.from_arrays(
                    [rows[start:end], pa.ListArray.from_arrays(ends, flat), pa.array(map(own.decode, ids), pa.string())], ["row", "ids", "decoded"])

    rows = packed(docs)
    return rows.mapInArrow(found, T.StructType([*rows.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of the ids of every document, and digest of the text they decode to."""
    docs = read(spark, folder, "documents").select("doc_id", whole_text(F.col("text")).alias("text"))
    rows = with_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return rows.select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
