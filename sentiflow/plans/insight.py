"""Queries that explain what people write and what the models make of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.text import mentioned_accounts
from sentiflow.operators import frames as fr
from sentiflow.operators import words as wd
from sentiflow.plans import corpus
from sentiflow.plans import sql_text as sq
from sentiflow.session import new_run_dir
from sentiflow.sources import tables as tb


def word_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each word of the training texts goes with positive or negative ones.

    ``log_odds`` compares the share of positive and of negative rows that hold
    the word, with half a row added to each count; it is above 0 for positive
    words.  ``z`` divides it by its standard error, so rare words weigh less.
    """
    frame = fr.prepare_training_frame(corpus.training_rows(spark, tables_dir))
    totals = frame.agg(F.count(F.when(F.col("label") == 1, 1)).alias("p"), F.count(F.when(F.col("label") == 0, 1)).alias("n"))
    counted = (frame.select("label", F.explode_outer(F.array_distinct("words")).alias("word")).where("word != ''")
               .groupBy("word").agg(F.count(F.when(F.col("label") == 1, 1)).alias("a"), F.count(F.when(F.col("label") == 0, 1)).alias("b")))
    odds = "ln((a + 0.5D) * (n - b + 0.5D) / ((b + 0.5D) * (p - a + 0.5D)))"
    error = "sqrt(1 / (a + 0.5D) + 1 / (b + 0.5D) + 1 / (p - a + 0.5D) + 1 / (n - b + 0.5D))"
    return counted.join(F.broadcast(totals)).selectExpr(  # one row
        "word", "a as positive_docs", "b as negative_docs", f"round({odds}, 9) as log_odds", f"round({odds} / {error}, 9) as z")


WORD_POLARITY_SQL = f"""
WITH kept AS (SELECT sentiment AS label, list_distinct({sq.sql_split_words(sq.sql_clean('sentiment_text'))}) AS words
              FROM train_corpus WHERE {corpus.SQL_VALID_CORPUS}),
t AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM kept),
w AS (SELECT word, count(*) FILTER (WHERE label = 1) AS a, count(*) FILTER (WHERE label = 0) AS b
      FROM (SELECT label, unnest(words) AS word FROM kept) WHERE word <> '' GROUP BY word),
o AS (SELECT *, ln((a + 0.5::DOUBLE) * (n - b + 0.5::DOUBLE) / ((b + 0.5::DOUBLE) * (p - a + 0.5::DOUBLE))) AS odds FROM w, t)
SELECT word, a AS positive_docs, b AS negative_docs, round(odds, 9) AS log_odds,
       round(odds / sqrt(1 / (a + 0.5::DOUBLE) + 1 / (b + 0.5::DOUBLE) + 1 / (p - a + 0.5::DOUBLE) + 1 / (n - b + 0.5::DOUBLE)), 9) AS z
FROM o
"""


def mention_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and mentioned account, how many logged messages there are and how many were predicted positive.

    An ``@`` inside a word, as in a mail address, mentions nobody.  Case does
    not matter, and a message that names an account twice counts once.
    """
    logs = tb.as_logged_predictions(tb.read_prediction_log(spark, tables_dir))
    named = (logs.where(F.contains("text", F.lit("@"))).groupBy("model", "text", "prediction").agg(F.count("*").alias("n"))
             .select("model", "text", "prediction", "n", F.explode_outer(mentioned_accounts("text")).alias("account"))
             .where("account is not null"))
    copies = lambda value: F.coalesce(F.sum(F.when(F.col("prediction") == value, F.col("n"))), F.lit(0)).alias(f"p{value}")
    per_text = named.groupBy("model", "account", "text").agg(F.sum("n").alias("n"), copies(1), copies(0))
    return (per_text.groupBy("model", "account").agg(
        F.sum("n").alias("messages"), F.count("*").alias("texts"), F.sum("p1").alias("positive"), F.sum("p0").alias("negative"))
        .withColumn("positive_share", F.try_divide(F.col("positive").cast("double"), F.col("positive") + F.col("negative"))))


def labelling_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logged texts without a usable hand label, those that would tell most first.

    ``dispute`` is the smaller number of models on either side: a model counts
    on each side it ever predicted for the text.  After it, frequent texts
    come first, then code point order.
    """
    logs = tb.as_logged_predictions(tb.read_prediction_log(spark, tables_dir)).where("text is not null")
    said = lambda value: F.coalesce(F.max((F.col("prediction") == value).cast("long")), F.lit(0))
    per_model = logs.groupBy("text", "model").agg(said(1).alias("p"), said(0).alias("q"), F.count(F.lit(1)).alias("n"))
    texts = per_model.groupBy("text").agg(
        F.sum(F.when(F.col("model").isNotNull(), F.col("p")).otherwise(0)).alias("models_positive"),
        F.sum(F.when(F.col("model").isNotNull(), F.col("q")).otherwise(0)).alias("models_negative"),
        F.sum("n").alias("log_rows"))
    labelled = tb.read_gold_labels(spark, tables_dir).where("label in (0, 1)").select("text")
    queue = (texts.join(labelled, "text", "left_anti")
                  .withColumn("dispute", F.least("models_positive", "models_negative")))
    ranked = wd.with_global_rank(queue, [F.desc("dispute"), F.desc("log_rows"), F.col("text")],
                                 f"{new_run_dir(spark, 'labelling_queue')}/ranking", rank_col="position")
    return ranked.select("position", "text", "dispute", "models_positive", "models_negative", "log_rows")


LABELLING_QUEUE_SQL = """
WITH t AS (SELECT original_text AS text, count(DISTINCT model) FILTER (WHERE prediction = 1) AS models_positive,
                  count(DISTINCT model) FILTER (WHERE prediction = 0) AS models_negative, count(*) AS log_rows
           FROM prediction_log WHERE original_text IS NOT NULL
             AND original_text NOT IN (SELECT text FROM gold_labels WHERE label IN (0, 1) AND text IS NOT NULL)
           GROUP BY original_text),
d AS (SELECT *, least(models_positive, models_negative) AS dispute FROM t)
SELECT row_number() OVER (ORDER BY dispute DESC, log_rows DESC, text) AS position,
       text, dispute, models_positive, models_negative, log_rows
FROM d
"""
