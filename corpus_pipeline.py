"""Prepare the documents for training: filter, deduplicate, decontaminate and pack them.

Each stage takes the rows that its predecessor kept and returns the rows it
keeps, with the columns of ``documents``; the last returns packed sequences.
Every result is written to the shared work folder and read again from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sentiflow.llm import decontamination, ngram_join, packing, quality_classifier, quality_rules
from sentiflow.llm.storage import Workspace, read


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from labelled rows of ``docs``."""
    odds = quality_classifier.train_classifier(docs, read(spark, tables_dir, "labels"))
    return quality_classifier.keep_good(docs, odds)


def keep_rule_abiding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_passing(docs, read(spark, tables_dir, "labels"), Workspace(spark, "quality-rules"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.keep_one_per_group(docs, Workspace(spark, "ngram-join"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.remove_contaminated(docs, read(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences, ids included."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_rule_abiding),
    ("n-gram join", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
