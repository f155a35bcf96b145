"""Taking the messages that mention certain accounts out of stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.text import mentioned_accounts
from sentiflow.operators.words import word_counts

# The stores that hold messages, and the column with the message.
MESSAGE_STORES = {"train_corpus": "sentiment_text", "stream_lines": "line", "prediction_log": "original_text", "gold_labels": "text"}
WORD_STORE = "word_counts"


def without_mentions(rows: DataFrame, text_col: str, accounts: DataFrame) -> DataFrame:
    """The rows whose text mentions none of ``accounts`` (lower-cased names, column ``account``).

    Copies of a text share its fate, and rows without a text stay.  Each
    distinct text is searched once, and only rows with an ``@`` are joined.
    """
    has_at = F.coalesce(F.contains(F.col(text_col), F.lit("@")), F.lit(False))
    named = rows.where(has_at)
    mentions = (named.select(text_col).distinct().select(text_col, F.explode_outer(mentioned_accounts(text_col)).alias("_account"))
                     .where("_account is not null"))
    wanted = accounts.select(F.col("account").alias("_account")).distinct()
    erased = mentions.join(wanted, "_account", "left_semi").select(text_col).distinct()
    return named.join(erased, text_col, "left_anti").unionByName(rows.where(~has_at)).select(*rows.columns)


def erase_accounts(spark: SparkSession, stores_dir: str, accounts: DataFrame, out_dir: str) -> DataFrame:
    """Write successors of the stores under ``stores_dir`` without the messages that mention ``accounts``.

    They go to ``out_dir``, which must be new, and no file there holds an
    erased message.  Words are counted anew from the lines left.  The old
    stores are only read: the messages are gone for good once their owner has
    switched to the new stores and deleted the old ones.

    Returns ``store, rows_before, rows_erased, rows_left``.
    """
    read = lambda folder, name: spark.read.parquet(f"{folder}/{name}")
    for name, text_col in MESSAGE_STORES.items():
        without_mentions(read(stores_dir, name), text_col, accounts).write.parquet(f"{out_dir}/{name}")
    word_counts(read(out_dir, "stream_lines")).write.parquet(f"{out_dir}/{WORD_STORE}")
    report = []
    for name in [*MESSAGE_STORES, WORD_STORE]:
        before, left = read(stores_dir, name).count(), read(out_dir, name).count()
        report.append((name, before, before - left, left))
    return spark.createDataFrame(report, "store string, rows_before long, rows_erased long, rows_left long")
