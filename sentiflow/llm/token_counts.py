"""Token counts of documents without making their tokens.

A byte-level BPE encodes each pre-token on its own, so a text's token count is
the sum over its pre-tokens.  Each task cuts its documents into pre-tokens,
counts the pieces of each distinct pre-token once, and joins those counts to
the documents' pre-token frequencies.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import tokenizer as tk
from sentiflow.llm import words as wd
from sentiflow.llm.storage import read

#: Pre-tokens whose piece counts a task remembers from one group of documents to the next.
REMEMBERED = 300_000


def _count(shared: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tk.load(shared.value)
        pieces: dict[str, int] = {}
        for batch in wd.slices(batches, "text"):
            texts = batch["text"].to_pylist()
            found = [tokenizer.pre_tokens(t) if t else [] for t in texts]
            coded = pa.array([p for f in found for p in f], pa.string()).dictionary_encode()
            vocabulary = coded.dictionary.to_pylist()
            if len(pieces) > REMEMBERED:
                pieces.clear()
            for token in vocabulary:
                if token not in pieces:
                    pieces[token] = len(tokenizer.encode(token))
            each = np.fromiter((pieces[t] for t in vocabulary), np.int64, len(vocabulary))
            bounds = np.cumsum([0, *map(len, found)])
            tokens = wd.sums_between(each[coded.indices.to_numpy()] if len(each) else each, bounds)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(tokens)],
                                             ["doc_id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).  A null text counts as empty.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(_count(tk.share(docs.sparkSession, tokenizer_file)),
                              "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document with the 50k byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
