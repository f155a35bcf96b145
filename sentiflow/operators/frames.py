"""The frames the models train on and score, and input validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.functions import text as tx


def add_cleaned_columns(df: DataFrame, text_col: str = "text",
                        stop_words: Sequence[str] = ()) -> DataFrame:
    """Add ``cleaned_text`` and its ``words`` beside every row (no join needed)."""
    cleaned = tx.clean_text(F.col(text_col), stop_words)
    return df.withColumn("cleaned_text", cleaned).withColumn("words", tx.split_words("cleaned_text"))


def valid_label_rows(label: Column, text: Column) -> Column:
    """Rows fit to train on or evaluate with: a 0/1 label and a non-null text."""
    return F.coalesce(label.isin(0, 1) & text.isNotNull(), F.lit(False))


def rejection_reason(label: Column, text: Column) -> Column:
    """Why a row is quarantined, or NULL for a valid row."""
    return (F.when(text.isNull(), F.lit("null text"))
             .when(label.isNull(), F.lit("null label"))
             .when(~label.isin(0, 1), F.lit("label outside 0/1")))


def split_valid(df: DataFrame, label_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason`` column)."""
    label, text = F.col(label_col), F.col(text_col)
    valid = df.where(valid_label_rows(label, text))
    rejected = df.where(~valid_label_rows(label, text)).withColumn("reason", rejection_reason(label, text))
    return valid, rejected


def prepare_training_frame(corpus: DataFrame, stop_words: Sequence[str] = ()) -> DataFrame:
    """Corpus ``id, label, text`` plus ``cleaned_text`` and ``words``.

    Rows are expected to be valid already (see :func:`split_valid`);
    repeated rows and repeated ids are kept.
    """
    return add_cleaned_columns(corpus.select("id", "label", "text"), "text", stop_words)


def prepare_serving_frame(lines: DataFrame, line_col: str = "line",
                          scored_at: Column | None = None,
                          keep: Sequence[str] = ("line_id",),
                          stop_words: Sequence[str] = ()) -> DataFrame:
    """Turn each line into ``scored_at, text, cleaned_text, words``.

    ``scored_at`` defaults to ``current_timestamp()``, which Spark evaluates
    once per query, and once per micro-batch on a stream, so every row of a
    batch shares one time.  Columns named in ``keep`` pass through.
    """
    stamp = F.current_timestamp() if scored_at is None else scored_at
    keep = [c for c in keep if c in lines.columns]
    frame = lines.select(*keep, stamp.alias("scored_at"), F.col(line_col).alias("text"))
    return add_cleaned_columns(frame, "text", stop_words)
