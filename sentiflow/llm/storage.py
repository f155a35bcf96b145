"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.session import new_run_dir
from sentiflow.sources.tables import table_path


class Workspace:
    """A fresh folder in the shared work folder for the tables of one run.

    A stored table cuts the lineage: if an executor is lost, later steps read
    the table again instead of repeating what made it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)
        self._tables = 0

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return it as read back."""
        self._tables += 1
        path = f"{self.root}/{self._tables:03d}-{name}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


#: Row keys up to which a list of them is sent to every executor.
BROADCAST_KEYS = 2_000_000


def row_key(text_key: Column) -> Column:
    """One number for a row's ``doc_id``, which may be null, and the hash of its text."""
    return F.xxhash64("doc_id", text_key)


def without(docs: DataFrame, text_key: Column, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key isn't in the column ``row_key`` of the stored table ``keys``."""
    few = keys.count() <= BROADCAST_KEYS
    return docs.join(F.broadcast(keys) if few else keys, row_key(text_key) == keys["row_key"], "left_anti")
