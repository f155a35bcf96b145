"""Readers for the Parquet tables of the workload, each with a declared schema.

A tables folder holds one ``<name>.parquet`` per table (a file or a folder of
part files).  Column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_train_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "train_corpus")


def read_stream_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stream_lines")


def read_prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prediction_log")


def read_gold_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gold_labels")


def read_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words")


def read_model_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_meta")


def as_corpus(train_corpus: DataFrame) -> DataFrame:
    """The corpus in the engine's names: ``id, label, text``."""
    return train_corpus.select(
        F.col("item_id").alias("id"),
        F.col("sentiment").alias("label"),
        F.col("sentiment_text").alias("text"),
    )


def as_logged_predictions(prediction_log: DataFrame) -> DataFrame:
    """The prediction log in the engine's names: ``model, time_text, text, prediction``."""
    return prediction_log.select(
        "model", "time_text", F.col("original_text").alias("text"), "prediction")
