"""Input-quality and drift views over the corpus, the hand labels and the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators import frames as fr
from sentiflow.plans.evaluation import parse_scoring_time
from sentiflow.sources import tables as tb


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that validation rejects, per input and reason: ``source, reason, rows``."""
    _, corpus = fr.split_valid(tb.read_train_corpus(spark, tables_dir), "sentiment", "sentiment_text")
    _, gold = fr.split_valid(tb.read_gold_labels(spark, tables_dir), "label", "text")
    rejected = (corpus.select(F.lit("train_corpus").alias("source"), "reason")
                .unionByName(gold.select(F.lit("gold_labels").alias("source"), "reason")))
    return rejected.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows"))


def _reason_sql(label: str, text: str) -> str:
    return (f"CASE WHEN {text} IS NULL THEN 'null text' WHEN {label} IS NULL THEN 'null label' "
            f"ELSE 'label outside 0/1' END")


QUARANTINE_REPORT_SQL = f"""
SELECT 'train_corpus' AS source, {_reason_sql('sentiment', 'sentiment_text')} AS reason, count(*) AS rows
FROM train_corpus WHERE NOT coalesce(sentiment IN (0, 1) AND sentiment_text IS NOT NULL, false) GROUP BY 2
UNION ALL
SELECT 'gold_labels', {_reason_sql('label', 'text')}, count(*)
FROM gold_labels WHERE NOT coalesce(label IN (0, 1) AND text IS NOT NULL, false) GROUP BY 2
"""


def gold_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-labelled texts present more than once, with the copies per label.

    A repeated text weighs several times in every evaluation (the join is
    many to many), and one with both labels can never be fully right.
    """
    gold = tb.read_gold_labels(spark, tables_dir).where(F.col("text").isNotNull())
    per_text = gold.groupBy("text").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count(F.when(F.col("label") == 1, 1)).alias("positives"),
        F.count(F.when(F.col("label") == 0, 1)).alias("negatives"))
    return (per_text.where(F.col("copies") > 1)
                    .withColumn("conflicting", (F.col("positives") > 0) & (F.col("negatives") > 0)))


GOLD_LABEL_CONFLICTS_SQL = """
SELECT text, count(*) AS copies, count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 0) AS negatives,
       count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 AS conflicting
FROM gold_labels WHERE text IS NOT NULL GROUP BY text HAVING count(*) > 1
"""


def positive_rate_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of positive predictions per model and serving run, needing no hand labels."""
    log = tb.read_prediction_log(spark, tables_dir)
    grouped = log.groupBy("model", "time_text").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("prediction").alias("predicted"),
        F.count(F.when(F.col("prediction") == 1, 1)).alias("positives"))
    return (grouped.withColumn("scored_at", parse_scoring_time(F.col("time_text")))
                   .withColumn("positive_rate", F.try_divide(F.col("positives").cast("double"), F.col("predicted")))
                   .select("model", "time_text", "scored_at", "rows", "predicted", "positives", "positive_rate"))


POSITIVE_RATE_BY_RUN_SQL = """
SELECT model, time_text,
       coalesce(try_strptime(time_text, '%Y-%m-%dT%H:%M:%S.%g'), try_strptime(time_text, '%Y-%m-%dT%H:%M:%S'),
                try_strptime(time_text, '%Y-%m-%dT%H:%M')) AS scored_at,
       count(*) AS rows, count(prediction) AS predicted, count(*) FILTER (WHERE prediction = 1) AS positives,
       (count(*) FILTER (WHERE prediction = 1)) / nullif(count(prediction), 0)::DOUBLE AS positive_rate
FROM prediction_log GROUP BY model, time_text
"""
