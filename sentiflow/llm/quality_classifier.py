"""A text quality classifier on hashed word and character n-gram embeddings.

Every word and every run of three to five bytes in it, with its boundaries, has
a learned vector, found by hash.  A word's vector is the mean over these, a
document's the mean over its words, where a word that repeats the one before it
adds one more vector, the same for all words.  Softmax over two classes
follows.  Training is stochastic gradient descent in numpy on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import words as wd
from sentiflow.llm.memory import lean
from sentiflow.llm.storage import read

_U = np.uint64


@dataclass(frozen=True)
class Settings:
    """How the classifier is trained."""

    #: Labelled documents it learns from at most; more are not needed for two classes.
    sample: int = 2000
    #: Vectors of the embedding table; n-grams with equal hashes share one.
    buckets: int = 1 << 15
    width: int = 8
    #: Steps of gradient descent, however few the labels are.
    steps: int = 1000
    batch: int = 32
    rate: float = 0.5
    seed: int = 7


def features(vocabulary: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """For every word and n-gram of the vocabulary, the number of its word and its bucket."""
    edge = lambda c: pa.scalar(c, vocabulary.type)
    data, starts = wd.text_buffers(pc.binary_join_element_wise(edge("<"), vocabulary, edge(">"), edge("")))
    word = np.repeat(np.arange(len(vocabulary)), np.diff(starts))
    until = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(data))
    owners, hashes = [np.arange(len(vocabulary))], [wd.hash_words(vocabulary)]
    run = np.zeros(len(data), _U)
    for k in range(min(5, len(data))):
        run[:len(data) - k] += (data[k:].astype(_U) + _U(1)) * wd.mix(np.array([k + 1], _U))
        if k >= 2:
            inside = until > k
            owners.append(word[inside])
            hashes.append(wd.mix(run[inside] + _U(k)))
    return np.concatenate(owners), (np.concatenate(hashes) % _U(buckets - 1)).astype(np.int64) + 1


def _repeats(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many words of each text equal the word before them; bucket 0 holds their vector."""
    same = np.append(False, codes[1:] == codes[:-1])[:len(codes)]
    same[starts[:-1][starts[:-1] < len(codes)]] = False
    return wd.sums_between(same.astype(np.int64), starts)


def _document_weights(texts: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text its buckets, and the weight of each bucket's vector in the document's vector."""
    flat, starts = wd.split_words(texts, wd.AS_WRITTEN)
    codes, vocabulary = wd.distinct(flat)
    owner, bucket = features(vocabulary, buckets)
    order = np.argsort(owner, kind="stable")
    bucket, size = bucket[order], np.bincount(owner, minlength=len(vocabulary))
    first = np.concatenate([[0], np.cumsum(size)])
    for start, stop, repeats in zip(starts[:-1], starts[1:], _repeats(codes, starts), strict=True):
        words, times = np.unique(codes[start:stop], return_counts=True)
        places = np.concatenate([np.zeros(0, np.int64), *(np.arange(first[w], first[w + 1]) for w in words)])
        weight = np.append(np.repeat(times / size[words], size[words]), repeats) / max(1, stop - start)
        used, place = np.unique(np.append(bucket[places], 0), return_inverse=True)
        yield used, np.bincount(place, weight, minlength=len(used)).astype(np.float32)


def fit(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, settings: Settings) -> np.ndarray:
    """Learn from weighted buckets; returns each bucket's share in the log odds of label 1, then the intercept.

    With labels of only one kind, or none, the odds depend on no text.
    """
    good = (labels.sum() + 1) / (len(labels) + 2)
    if len(set(labels.tolist())) < 2:
        return np.append(np.zeros(settings.buckets), np.log(good / (1 - good)) if len(labels) else 0.0)
    rng = np.random.default_rng(settings.seed)
    table = rng.normal(0, 0.1, (settings.buckets, settings.width)).astype(np.float32)
    output = rng.normal(0, 0.1, (settings.width, 2)).astype(np.float32)
    bias = np.log(np.array([1 - good, good], np.float32))
    table_rate = settings.rate / max(1e-9, float(np.mean([(w ** 2).sum() for _, w in documents])))
    rounds = -(-len(labels) // settings.batch)
    epochs = -(-settings.steps // rounds)
    done = 0
    for _ in range(epochs):
        for chosen in np.array_split(rng.permutation(len(labels)), rounds):
            used = np.unique(np.concatenate([documents[i][0] for i in chosen]))
            held = np.zeros((len(chosen), len(used)), np.float32)
            for row, i in enumerate(chosen):
                held[row, np.searchsorted(used, documents[i][0])] = documents[i][1]
            hidden = held @ table[used]
            odds = hidden @ output + bias
            chance = np.exp(odds - odds.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            chance[np.arange(len(chosen)), labels[chosen]] -= 1
            slope = chance / len(chosen) * (1 - done / (epochs * rounds))
            back = held.T @ (slope @ output.T)
            output -= settings.rate * hidden.T @ slope
            bias -= settings.rate * slope.sum(0)
            table[used] -= table_rate * back
            done += 1
    return np.append(table @ (output[:, 1] - output[:, 0]), bias[1] - bias[0]).astype(np.float64)


def _train(settings: Settings):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        documents = [d for batch in wd.slices(table.to_batches(), "text") for d in _document_weights(batch["text"], settings.buckets)]
        odds = fit(documents, table["quality"].to_numpy(), settings)
        return pa.table({"odds": [odds.tobytes()]})
    return lean(run)


def train_classifier(docs: DataFrame, labels: DataFrame, settings: Settings | None = None, usable: str = "true") -> np.ndarray:
    """Train on labelled rows of ``docs`` whose ``doc_id`` meets the SQL condition ``usable``.

    Where there are more than ``settings.sample``, those with the lowest hash
    of ``doc_id`` are taken.  Labels other than 0 and 1 are left out.
    """
    settings = settings or Settings()
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").where(usable)
              .groupBy("doc_id").agg(F.min("quality").cast("long").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.sample))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most settings.sample rows
    learned = sample.withColumn("all", F.lit(True)).groupBy("all").applyInArrow(_train(settings), "odds binary").collect()
    return np.frombuffer(learned[0].odds) if learned else fit([], np.zeros(0, np.int64), settings)


def text_scores(texts: pa.Array, odds: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text; a text without words has that of the intercept."""
    flat, starts = wd.split_words(texts, wd.AS_WRITTEN)
    codes, vocabulary = wd.distinct(flat)
    owner, bucket = features(vocabulary, len(odds) - 1)
    word = np.bincount(owner, odds[bucket], minlength=len(vocabulary)) / np.bincount(owner, minlength=len(vocabulary))
    total = wd.sums_between(word[codes] if len(codes) else np.zeros(0), starts) + odds[0] * _repeats(codes, starts)
    return 1 / (1 + np.exp(-np.clip(total / np.maximum(1, np.diff(starts)) + odds[-1], -500, 500)))


def _score(shared: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wd.slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(text_scores(batch["text"], shared.value))], ["doc_id", "score"])
    return lean(run)


def score_quality(docs: DataFrame, odds: np.ndarray) -> DataFrame:
    """``doc_id``, ``score`` (probability of good quality) and ``predicted`` (1 from 0.5) for every row of ``docs``.

    The score reads the whole ``text`` and no other column; null counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(odds)
    scored = docs.select("doc_id", "text").mapInArrow(_score(shared), "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _good(shared: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wd.slices(batches, "text"):
            yield batch.filter(pa.array(text_scores(batch["text"], shared.value) >= 0.5))
    return lean(run)


def keep_good(docs: DataFrame, odds: np.ndarray) -> DataFrame:
    """The rows of ``docs``, with all columns, that are predicted to be good."""
    return docs.mapInArrow(_good(docs.sparkSession.sparkContext.broadcast(odds)), docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents; a third of the ids is held out from training."""
    docs, labels = (read(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = "pmod(crc32(cast(cast(doc_id as string) as binary)), 3) = 1"
    scored = score_quality(docs, train_classifier(docs, labels, usable=f"not {held_out}"))
    return scored.select("doc_id", F.expr(held_out).alias("held_out"), "score", "predicted")
