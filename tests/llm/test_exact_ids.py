"""Large document ids beside a NULL one come back unchanged."""

import os

from skycast.llm import packing, token_files

ROWS = [(2**60 + 1, "some words"), (None, "no id"), (2**60 + 3, None)]


def test_token_files_keep_ids(spark, tmp_path):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").coalesce(1)
    files = token_files.write_token_files(docs, str(tmp_path / "f"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    assert {r.doc_id for r in token_files.read_token_files(files).collect()} == {r[0] for r in ROWS}


def test_packing_keeps_ids(spark, tmp_path):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").coalesce(1)
    packed = packing.pack(docs, str(tmp_path / "p"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=0)
    assert {r.doc_id for r in packed.collect()} == {r[0] for r in ROWS}
