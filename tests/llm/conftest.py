"""Small document tables made up for the tests."""

import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, keys string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and blank texts, repeated rows, a very long text, and extra columns with clashing names."""
    prose = " ".join(f"word{i % 97}x{i}" for i in range(400))
    rows = [(1, prose), (2, prose), (3, prose.replace("word5x5", "other")), (4, None), (5, ""), (6, " \n\t "), (7, "one two"),
            (8, "one two"), (8, "one two"), (None, "one two"), (9, "long " * 200_000), (10, "été À 𝔘 <|endoftext|> it's  MIT License!")]
    return spark.createDataFrame([(i, t, "en" if i != 3 else None, None, 1, 0.5, "x") for i, t in rows], DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
