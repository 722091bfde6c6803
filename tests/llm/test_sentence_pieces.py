"""Ids and texts against the model's own library."""

import os
import random

import pytest
import sentencepiece

from skycast.llm import sentence_pieces

RNG = random.Random(7)
#: Blanks in runs, characters without a piece, marks and special strings in texts.
ODD = ["", " ", "   ", " " * 40 + "end  ", "▁▁x ▁", "a\n\n\tb", "\x00a", "日本語 テスト", "😀😀 x", "é" * 20, "a" * 500, "<s> </s> <0x41>", "ab" * 3000]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_file=model)


def test_ids_are_those_of_the_library(model, library):
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.vocab_size())]
    texts = ODD + ["".join(RNG.choices(" etaoin  shrdlu=-/\n.,012é日", k=RNG.randint(1, 60))) for _ in range(1500)]
    texts += ["".join(RNG.choices(pieces, k=RNG.randint(1, 30))) for _ in range(1500)]
    own = sentence_pieces.Pieces(model, long=64)
    for text, ids in zip(texts, own.encode(texts)):
        assert ids.tolist() == library.encode(text), text
        assert own.decode(ids) == own.decode(ids, part=3) == library.decode(ids.tolist()), text


def test_every_row_of_a_table_keeps_its_columns(spark, model, library):
    rows = [(None, None, 1), (1, "two words", 2), (1, "two words", 2), *[(i, t, 3) for i, t in enumerate(ODD, start=2) if "\x00" not in t]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = sentence_pieces.with_pieces(docs, model).collect()
    want = [(tuple(r), library.encode(r[1] or ""), library.decode(library.encode(r[1] or ""))) for r in rows]
    assert sorted(((tuple(r.row), r.ids, r.decoded) for r in got), key=repr) == sorted(want, key=repr)
    assert sentence_pieces.with_pieces(docs.limit(0), model).isEmpty()
