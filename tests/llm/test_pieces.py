"""Encoding to pieces against the sentencepiece library on whole texts."""

import os
import random

import pytest
import sentencepiece

from sentiflow.llm.piece_encoding import encode_texts

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=FILE)


def assert_same(docs, library):
    found = {(r.doc_id, r.text): (r.ids, r.decoded) for r in encode_texts(docs, FILE).join(docs, "doc_id").select("doc_id", "text", "ids", "decoded").collect()}
    for (_, text), (ids, decoded) in found.items():
        assert ids == library.encode(text or "") and decoded == library.decode(ids)
    return found


def test_made_up_texts_equal_the_library(spark, library):
    rng = random.Random(2)
    parts = [" ", "  ", "▁", "\n", "\t", "\0", "the", "tion", "é", "門", "😀", "</s>", "<0x0A>", "1", "23", ".", "a", "b", "ing", "\xa0"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(40)))) for i in range(3000)]
    assert len(assert_same(spark.createDataFrame(rows, "doc_id long, text string"), library)) == 3000


def test_long_words_spaces_and_documents(spark, library, tables_small):
    rows = [(1, "ab" * 40_000), (2, " " * 5000 + "x" + " " * 100), (3, "word " * 300_000), (4, None), (5, ""), (6, " ")]
    found = assert_same(spark.createDataFrame(rows, "doc_id long, text string"), library)
    assert found[(4, None)] == found[(5, "")] == ([], "")
    assert_same(spark.read.parquet(f"{tables_small}/documents.parquet"), library)


def test_odd_rows(spark, odd_docs, no_docs):
    found = encode_texts(odd_docs, FILE)
    assert found.count() == odd_docs.count() and encode_texts(no_docs, FILE).count() == 0
