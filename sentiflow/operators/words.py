"""Word counting, ranking and arrival-batch views over raw lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.functions import text as tx
from sentiflow.operators.frames import add_cleaned_columns


def explode_words(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per space-separated token of each line, with its 1-based ``pos``."""
    keep = tuple(c for c in keep if c in lines.columns)
    return lines.select(*keep, F.posexplode(tx.split_words(line_col)).alias("pos", "word")) \
                .withColumn("pos", (F.col("pos") + 1).cast("int"))


def word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of each raw token; ``word string, count bigint``.

    The aggregate is partial per task before the shuffle, so a hot token (a
    re-posted message, the empty token) costs one row per task, not one per
    occurrence.
    """
    words = lines.select(F.explode(tx.split_words(line_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def with_global_rank(df: DataFrame, order_cols: list[str | Column], staging_dir: str,
                     rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in a total order without moving them into one task.

    Rows are range-partitioned, sorted, tagged with their partition and
    position, and written to ``staging_dir``, which is replaced.  Both uses
    below read that one layout, also if an executor is lost.  The row counts
    per partition (one row each) give each partition's offset.
    ``order_cols`` must be a total order for the numbering to be repeatable.
    """
    ranged = (df.repartitionByRange(num_partitions, *order_cols) if num_partitions
              else df.repartitionByRange(*order_cols))
    (ranged.sortWithinPartitions(*order_cols)
           .withColumn("_part", F.spark_partition_id())
           .withColumn("_row", F.monotonically_increasing_id())
           .write.mode("overwrite").parquet(staging_dir))
    schema = T.StructType([*df.schema.fields, T.StructField("_part", T.IntegerType()), T.StructField("_row", T.LongType())])
    tagged = df.sparkSession.read.schema(schema).parquet(staging_dir)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    offsets = sizes.select(
        "_part", "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    ranked = tagged.join(F.broadcast(offsets), "_part")
    rank = F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_row") - F.col("_first")) + 1
    return ranked.withColumn(rank_col, rank.cast("long")).drop("_part", "_row", "_first", "_before")


def word_count_snapshot(counts: DataFrame, staging_dir: str) -> DataFrame:
    """``word, count, rank, entry`` in ascending count, then word by code point.

    ``entry`` is the snapshot line ``(word,count)``.  Strings compare by
    their UTF-8 bytes, which orders them by code point.
    """
    ranked = with_global_rank(counts.select("word", "count"), ["count", "word"], staging_dir)
    entry = F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("count").cast("string"), F.lit(")"))
    return ranked.select("word", "count", "rank", entry.alias("entry"))


def arrival_batch(ts_col: str = "received_at", seconds: int = 10):
    """Start of the ``seconds``-wide arrival batch, aligned to the epoch in UTC."""
    return F.window(F.col(ts_col), f"{seconds} seconds").start


def batch_activity(lines: DataFrame, seconds: int = 10) -> DataFrame:
    """Per non-empty arrival batch: lines, tokens and blank lines that arrived.

    On a stream, put a watermark on ``received_at`` at least as long as the
    latest arrival lag first; rows come out once their batch is closed.
    """
    return (lines.groupBy(arrival_batch("received_at", seconds).alias("batch_start"))
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.sum(F.size(tx.split_words("line"))).cast("long").alias("tokens"),
                      F.count(F.when(tx.is_blank_line("line"), 1)).alias("empty_lines")))


def preview_batch_lines(lines: DataFrame, n: int = 10, seconds: int = 10) -> DataFrame:
    """The first ``n`` lines of every arrival batch, by arrival time then line id.

    The ``row_number() <= n`` filter lets Spark keep only ``n`` rows per
    batch in each task before the shuffle, so a crowded batch stays cheap.
    """
    batched = lines.withColumn("batch_start", arrival_batch("received_at", seconds))
    order = Window.partitionBy("batch_start").orderBy("received_at", "line_id")
    return (batched.withColumn("pos", F.row_number().over(order))
                   .where(F.col("pos") <= n)
                   .select("batch_start", F.col("pos").cast("int").alias("pos"), "line_id", "line"))


def unseen_words_by_batch(words: DataFrame, vocabulary: DataFrame, seconds: int = 10) -> DataFrame:
    """Per arrival batch, how many cleaned words the models never saw in training.

    ``words`` holds ``received_at`` and a ``words`` array per line;
    ``vocabulary`` holds one ``word`` column.  Occurrences are first counted
    per (batch, word), partial per task, so a word that is a third of the
    stream reaches the join as one row per batch.  The vocabulary is joined
    as a distinct set and Spark chooses the strategy from its measured size.
    Batches whose lines hold no cleaned word give no row.  The outer explode
    keeps Spark from testing the array's size in the scan, which would clean
    every line several times.
    """
    per_word = (words.select(arrival_batch("received_at", seconds).alias("batch_start"),
                             F.explode_outer("words").alias("word")).where("word is not null")
                     .groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n")))
    known = vocabulary.select("word").distinct().withColumn("known", F.lit(True))
    unseen = F.col("known").isNull()
    return (per_word.join(known, "word", "left")
                    .groupBy("batch_start")
                    .agg(F.sum("n").alias("words"),
                         F.coalesce(F.sum(F.when(unseen, F.col("n"))), F.lit(0)).cast("long").alias("unseen_words"),
                         F.count(F.when(unseen, 1)).alias("distinct_unseen"))
                    .withColumn("unseen_share", F.try_divide(F.col("unseen_words").cast("double"), F.col("words"))))


def daily_word_lines(lines: DataFrame) -> DataFrame:
    """``day, word, lines``: the lines of each UTC day that hold a cleaned word at least once.

    Days are cut from ``received_at``.  Lines without a word count under NULL,
    so every day with lines has a row.
    """
    day = F.expr("date_from_unix_date(cast(floor(unix_seconds(received_at) / 86400) as int))")
    words = F.filter(F.array_distinct("words"), lambda w: w != "")
    cleaned = add_cleaned_columns(lines.select("received_at", "line"), "line")
    return (cleaned.select(day.alias("day"), F.explode_outer(words).alias("word"))
                   .groupBy("day", "word").agg(F.count(F.lit(1)).alias("lines")))


def trending_words(daily: DataFrame, top: int = 20) -> DataFrame:
    """Each day's ``top`` words by lines gained since the day before, from :func:`daily_word_lines`.

    ``day, rank, word, lines, lines_before, gain``; ties go by word.  Only
    words that gained are listed, and the first day has nothing to compare with.
    """
    history = Window.partitionBy("word").orderBy("day")
    follows = F.lag("day").over(history) == F.date_sub("day", 1)
    before = F.when(follows, F.lag("lines").over(history)).otherwise(F.lit(0))
    gained = (daily.where("word is not null").withColumn("lines_before", before)
                   .withColumn("gain", F.col("lines") - F.col("lines_before")).where("gain > 0"))
    first = daily.agg(F.min("day").alias("first_day"))
    later = gained.join(F.broadcast(first), F.col("day") > F.col("first_day"))  # one row
    order = Window.partitionBy("day").orderBy(F.desc("gain"), "word")
    return (later.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                 .select("day", "rank", "word", "lines", "lines_before", "gain"))
