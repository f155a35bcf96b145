"""Queries over the landed line stream read as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions import text as tx
from sentiflow.operators import frames as fr
from sentiflow.operators import words as wd
from sentiflow.plans import corpus
from sentiflow.plans import sql_text as sq
from sentiflow.sources import tables as tb


def split_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw line cut at single spaces, trailing empty pieces dropped."""
    lines = tb.read_stream_lines(spark, tables_dir)
    return lines.select("line_id", tx.split_words("line").alias("words"))


SPLIT_WORDS_SQL = f"SELECT line_id, {sq.sql_split_words('line')} AS words FROM stream_lines"


def explode_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of each raw line with its position."""
    return wd.explode_words(tb.read_stream_lines(spark, tables_dir)).select("line_id", "pos", "word")


EXPLODE_WORDS_SQL = f"""
WITH s AS (SELECT line_id, {sq.sql_split_words('line')} AS words FROM stream_lines)
SELECT line_id, CAST(generate_subscripts(words, 1) AS INTEGER) AS pos, unnest(words) AS word FROM s
"""


def batch_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every raw token over all lines."""
    return wd.word_counts(tb.read_stream_lines(spark, tables_dir))


BATCH_WORD_COUNT_SQL = f"""
WITH s AS (SELECT unnest({sq.sql_split_words('line')}) AS word FROM stream_lines)
SELECT word, count(*) AS count FROM s GROUP BY word
"""


def stream_batch_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, tokens and blank lines per 10-second arrival batch."""
    return wd.batch_activity(tb.read_stream_lines(spark, tables_dir), 10)


STREAM_BATCH_ACTIVITY_SQL = f"""
SELECT make_timestamptz(CAST(floor(epoch_us(received_at) / 10000000) * 10000000 AS BIGINT)) AS batch_start,
       count(*) AS lines,
       CAST(sum(len({sq.sql_split_words('line')})) AS BIGINT) AS tokens,
       count(*) FILTER (WHERE rtrim(line, ' ') = '') AS empty_lines
FROM stream_lines GROUP BY 1
"""


def preview_batch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten lines of every 10-second arrival batch."""
    return wd.preview_batch_lines(tb.read_stream_lines(spark, tables_dir), 10, 10)


PREVIEW_BATCH_LINES_SQL = """
WITH b AS (
  SELECT make_timestamptz(CAST(floor(epoch_us(received_at) / 10000000) * 10000000 AS BIGINT)) AS batch_start,
         received_at, line_id, line FROM stream_lines),
r AS (SELECT batch_start, CAST(row_number() OVER (PARTITION BY batch_start ORDER BY received_at, line_id) AS INTEGER)
             AS pos, line_id, line FROM b)
SELECT * FROM r WHERE pos <= 10
"""


def prepare_serving_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line as the models score it: text, cleaned text, words and scoring time."""
    lines = tb.read_stream_lines(spark, tables_dir)
    frame = fr.prepare_serving_frame(lines, keep=("line_id",))
    return frame.select("line_id", "scored_at", "text", "cleaned_text", "words")


def stream_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.read_stream_lines(spark, tables_dir).select("line_id", "received_at", "line")


STREAM_LINES_SQL = "SELECT line_id, received_at, line FROM stream_lines"

WORD_COUNT_SNAPSHOT_SQL = f"""
WITH s AS (SELECT unnest({sq.sql_split_words('line')}) AS word FROM stream_lines),
c AS (SELECT word, count(*) AS count FROM s GROUP BY word)
SELECT word, count, row_number() OVER (ORDER BY count, word) AS rank,
       '(' || word || ',' || CAST(count AS VARCHAR) || ')' AS entry
FROM c
"""


def unseen_word_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 10-second arrival batch, the share of cleaned stream words absent from the training vocabulary.

    The word-vector model embeds an unseen word as zero while still dividing
    by it, so a rising share means the stream has drifted from the corpus the
    models learned, before any hand label says so.
    """
    lines = tb.read_stream_lines(spark, tables_dir)
    frame = fr.prepare_serving_frame(lines, keep=("received_at",))
    training = fr.prepare_training_frame(corpus.training_rows(spark, tables_dir))
    vocabulary = training.select(F.explode_outer("words").alias("word")).where("word is not null")
    return wd.unseen_words_by_batch(frame, vocabulary, 10)


UNSEEN_WORD_RATE_SQL = f"""
WITH vocab AS (
  SELECT DISTINCT unnest({sq.sql_split_words(sq.sql_clean('sentiment_text'))}) AS word
  FROM train_corpus WHERE {corpus.SQL_VALID_CORPUS}),
pieces AS (
  SELECT make_timestamptz(CAST(floor(epoch_us(received_at) / 10000000) * 10000000 AS BIGINT)) AS batch_start,
         unnest({sq.sql_split_words(sq.sql_clean('line'))}) AS word
  FROM stream_lines),
per_word AS (SELECT batch_start, word, count(*) AS n FROM pieces GROUP BY ALL)
SELECT batch_start, CAST(sum(n) AS BIGINT) AS words,
       CAST(coalesce(sum(n) FILTER (WHERE v.word IS NULL), 0) AS BIGINT) AS unseen_words,
       count(*) FILTER (WHERE v.word IS NULL) AS distinct_unseen,
       coalesce(sum(n) FILTER (WHERE v.word IS NULL), 0) / sum(n) AS unseen_share
FROM per_word p LEFT JOIN vocab v ON p.word = v.word
GROUP BY batch_start
"""
