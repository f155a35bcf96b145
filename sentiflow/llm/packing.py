"""Packing tokenised examples into training sequences under several limits at once.

Each example is a vector: its tokens, its segments (one) and its tokens that
bear loss.  A sequence has a capacity in each dimension.  While a sequence is
open, the example whose share of the capacities has the largest dot product
with the capacity that is left goes in, until nothing fits.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import tokenizer as tk
from sentiflow.llm import words as wd
from sentiflow.llm.memory import lean
from sentiflow.llm.storage import read

#: Examples packed together; all but the last sequence of such a pool are nearly full.
POOL = 8192


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


def pack(tokens: np.ndarray, loss: np.ndarray, limits: Limits) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each example, none larger than the limits.

    Examples with equal demands are interchangeable, so the heuristic chooses
    among distinct demands; ties go to the larger demand, then to the earlier
    example.
    """
    demand, kind = np.unique(np.stack([tokens, loss], 1), axis=0, return_inverse=True)
    waiting = np.split(np.argsort(kind, kind="stable"), np.cumsum(np.bincount(kind, minlength=len(demand)))[:-1])
    left = np.array([len(w) for w in waiting])
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    need = np.column_stack([demand[:, 0], np.ones(len(demand), int), demand[:, 1]])
    share = need / capacity
    sequence, offset = np.zeros(len(tokens), np.int64), np.zeros(len(tokens), np.int64)
    full = np.flatnonzero(tokens == limits.tokens)  # each fills a sequence, whatever the order
    sequence[full], left[demand[:, 0] == limits.tokens] = np.arange(len(full)), 0
    current, room = len(full), capacity.copy()
    for _ in range(len(tokens) - len(full)):
        fits = (need <= room).all(1) & (left > 0)
        if not fits.any():
            current, room = current + 1, capacity.copy()
            fits = left > 0
        score = np.where(fits, share @ (room / capacity), -1)
        best = len(score) - 1 - int(np.argmax(score[::-1]))
        left[best] -= 1
        item = waiting[best][len(waiting[best]) - left[best] - 1]
        sequence[item], offset[item] = current, limits.tokens - room[0]
        room = room - need[best]
    return sequence, offset


_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
           "loss_tokens long, ids binary")


def _pack(shared: Broadcast, end: int, limits: Limits):
    size = min(limits.tokens, limits.loss_tokens)

    def pieces(batches):
        """Cut each document into pieces of at most ``size`` ids: the full ones first, then the rest."""
        tokenizer = tk.load(shared.value)
        for batch in wd.slices(batches, "text"):
            for doc_id, text, masked in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "no_loss")), strict=True):
                ids = np.append(tokenizer.encode(text or ""), end).astype("<u4")
                for start in range(0, len(ids), size):
                    part = ids[start:start + size]
                    yield doc_id, start, len(part), len(ids), 0 if masked else len(part), part.tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following = TaskContext.get().partitionId() << 40
        pool: list[tuple] = []

        def packed():
            nonlocal following
            doc_id, start, length, total, loss, ids = zip(*pool, strict=True)
            sequence, offset = pack(np.array(length), np.array(loss), limits)
            sequence += following
            following = int(sequence.max()) + 1
            crc = [zlib.crc32(x) for x in ids]
            columns = [doc_id, start, length, crc, total, sequence, offset, loss]
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns), pa.array(ids, pa.binary())],
                [c.split()[0] for c in _PIECES.split(", ")])

        for piece in pieces(batches):
            pool.append(piece)
            if len(pool) == POOL:
                yield packed()
                pool.clear()
        if pool:
            yield packed()
    return lean(run)


def pack_documents(docs: DataFrame, tokenizer_file: str, limits: Limits | None = None, end_id: int = 0,
                   no_loss: str = "false") -> DataFrame:
    """Tokenise every text of ``docs``, end it with ``end_id``, and pack it into sequences.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty and gives a piece with the end id alone.  Documents
    longer than a sequence are cut; each id lies in exactly one piece.
    ``no_loss`` is an SQL condition on the rows that bear no loss, such as
    prompts.  Returns one row per piece:

    - ``doc_id``, ``start`` (ids of the document before the piece), ``length``, ``doc_tokens`` (with the end id);
    - ``ids_crc32``: CRC-32 of its ids as little-endian unsigned 32-bit numbers, which ``ids`` holds;
    - ``sequence_id`` and ``offset``: where it lies; offsets in a sequence start at 0 and leave no gap;
    - ``loss_tokens``: how many of its tokens bear loss.

    Each task packs its own rows, so nothing is shuffled and only the last
    sequence of a pool has room left.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.expr(no_loss), F.lit(False)).alias("no_loss"))
    return rows.mapInArrow(_pack(tk.share(docs.sparkSession, tokenizer_file), end_id, limits or Limits()), _PIECES)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, without the ids themselves."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json")).drop("ids")
