"""The Serve program, its parts, and checks of the saved models.

Models are loaded from the corpus's saved copies, each with the reader its
class in the model metadata calls for; a tuned model serves its best model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators import frames as fr
from sentiflow.operators import models as md
from sentiflow.operators import words as wd
from sentiflow.operators.logs import append_predictions, read_predictions
from sentiflow.plans import evaluation as ev
from sentiflow.plans import sql_text as sq
from sentiflow.plans.training import training_run
from sentiflow.session import new_run_dir
from sentiflow.sources import tables as tb
from sentiflow.streaming import preview as pv
from sentiflow.streaming import scoring as sc
from sentiflow.streaming import source as src
from sentiflow.streaming import wordcount as wc


def served_models(spark: SparkSession, tables_dir: str) -> dict:
    """The saved models, loaded by the class the model metadata records for each name."""
    return training_run(spark, tables_dir).models


def score_with_all_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stream line scored by every saved model in one batch: ``model, line_id, prediction``."""
    models = served_models(spark, tables_dir)
    frame = fr.prepare_serving_frame(tb.read_stream_lines(spark, tables_dir), keep=("line_id",))
    return md.score_with_all_models(frame, models, keep=["line_id"])


def model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stream lines each number of saved models predicted positive.

    ``positive_models, lines, share``: one row for every count from 0 to the
    number of models.  The lines a count of 0 or of all models holds are
    where the models agree; the counts in between show how often they
    disagree, which the hand labels alone can't, since they cover few lines.
    Every model scores the same rows in one projection, so the lines are
    read and cleaned once.
    """
    models = served_models(spark, tables_dir)
    frame = fr.prepare_serving_frame(tb.read_stream_lines(spark, tables_dir), keep=())
    scored = md.add_predictions(frame, models)
    return md.agreement_histogram(scored, [f"prediction__{name}" for name in models])


def model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save every model again (overwriting), reload it by class and compare predictions.

    One row per model: rows scored, rows whose prediction differs between the
    fitted and the reloaded copy, and the class read back from the saved
    metadata.  Both copies score the same rows in one plan.
    """
    run = training_run(spark, tables_dir)
    md.save_models(run.models, run.models_root)
    saved = md.catalog_classes(md.saved_model_metadata(spark, run.models_root))
    expected = md.catalog_classes(tb.read_model_meta(spark, tables_dir))
    reloaded = {name: md.load_model(f"{run.models_root}/{name}", expected.get(name, saved[name]))
                for name in run.models}
    frame = fr.prepare_serving_frame(tb.read_stream_lines(spark, tables_dir), keep=())
    both = md.add_predictions(frame, {f"{n}__fitted": m for n, m in run.models.items()})
    both = md.add_predictions(both, {f"{n}__reloaded": m for n, m in reloaded.items()})
    pairs = F.explode(F.array(*[
        F.struct(F.lit(n).alias("model"), F.col(f"prediction__{n}__fitted").alias("fitted"),
                 F.col(f"prediction__{n}__reloaded").alias("reloaded"), F.lit(saved[n]).alias("loaded_class"))
        for n in run.models]))
    compared = both.select(pairs.alias("p")).select("p.*")
    return (compared.groupBy("model", "loaded_class")
                    .agg(F.count(F.lit(1)).alias("rows"),
                         F.count(F.when(~F.col("fitted").eqNullSafe(F.col("reloaded")), 1)).alias("mismatches"))
                    .select("model", "rows", "mismatches", "loaded_class"))


MODEL_ROUND_TRIP_SQL = """
SELECT model, (SELECT count(*) FROM stream_lines) AS rows, CAST(0 AS BIGINT) AS mismatches, class AS loaded_class
FROM model_meta
"""


def offline_gold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the usable hand-labelled texts with every model and measure each against the labels."""
    models = served_models(spark, tables_dir)
    gold, _ = fr.split_valid(tb.read_gold_labels(spark, tables_dir), "label", "text")
    frame = fr.add_cleaned_columns(gold.select("label", "text"), "text")
    return md.report_by_model(frame, models, "label")


def _line_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_line_stream(spark, tb.table_path(tables_dir, "stream_lines"))


def stream_read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line stream landed through an exactly-once file sink and read back."""
    run = new_run_dir(spark, "stream_read_lines")
    query = (_line_source(spark, tables_dir).writeStream.format("parquet").outputMode("append")
             .option("path", f"{run}/lines").option("checkpointLocation", f"{run}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{run}/lines").select("line_id", "received_at", "line")


def _run_word_count(spark: SparkSession, tables_dir: str) -> str:
    run = new_run_dir(spark, "stream_word_count")
    query = wc.start_word_count_snapshot(_line_source(spark, tables_dir), f"{run}/snapshot",
                                         f"{run}/checkpoint", text_dir=f"{run}/word_counts")
    query.awaitTermination()
    return f"{run}/snapshot"


def stream_running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The all-time count of every raw token after the whole stream."""
    return spark.read.parquet(_run_word_count(spark, tables_dir)).select("word", "count")


def stream_word_count_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last sorted word-count snapshot written by the running count."""
    return spark.read.parquet(_run_word_count(spark, tables_dir)).select("word", "count", "rank", "entry")


def word_count_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changed counts of every micro-batch of the line stream: ``batch_id, word, count``.

    The incremental form of the snapshot: each batch appends only the words
    whose all-time count changed, with their new totals, so a vocabulary too
    large to rewrite every batch costs only its changes.  The latest row per
    word is its current total.
    """
    run = new_run_dir(spark, "word_count_updates")
    query = wc.start_word_count_updates(_line_source(spark, tables_dir), f"{run}/updates", f"{run}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{run}/updates").select("batch_id", "word", "count")


def read_scored_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The prediction log written by the scoring stream; ``model`` comes from its partitions."""
    return read_predictions(spark, log_dir).select("model", "scored_at", "text", "prediction")


def stream_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the line stream with every model into the per-model log and read the log back."""
    models = served_models(spark, tables_dir)
    run = new_run_dir(spark, "stream_score")
    query = sc.start_scoring(_line_source(spark, tables_dir), models, f"{run}/log", f"{run}/checkpoint")
    query.awaitTermination()
    return read_scored_log(spark, f"{run}/log")


def serve(spark: SparkSession, lines: DataFrame, models: dict, run_dir: str,
          trigger: dict | None = None, preview: bool = False) -> list:
    """Start the Serve program's queries on one replayable line source.

    One keeps the running word count and its snapshot, the other appends
    every model's predictions to the log; each has its own checkpoint, so
    either resumes after a stop without loss or double counting.  With
    ``preview`` a third query prints the first ten lines of every batch.
    """
    counts = wc.start_word_count_snapshot(lines, f"{run_dir}/snapshot", f"{run_dir}/checkpoints/word_count",
                                          trigger, text_dir=f"{run_dir}/word_counts")
    scoring = sc.start_scoring(lines, models, f"{run_dir}/log", f"{run_dir}/checkpoints/scoring", trigger)
    started = [counts, scoring]
    if preview:
        started.append(pv.start_line_preview(lines, 10, trigger))
    return started


def serve_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve program over the whole line stream; returns the prediction log."""
    models = served_models(spark, tables_dir)
    run = new_run_dir(spark, "serve_stream")
    for query in serve(spark, _line_source(spark, tables_dir), models, run):
        query.awaitTermination()
    return read_scored_log(spark, f"{run}/log")


def backfill_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the lines that a model's log lacks, such as those served before the model was added.

    The log is landed first, partitioned by model, and completed there.
    """
    run = new_run_dir(spark, "backfill")
    append_predictions(ev.typed_prediction_log(tb.read_prediction_log(spark, tables_dir)), f"{run}/log")
    return complete_log(spark, tb.read_stream_lines(spark, tables_dir), served_models(spark, tables_dir), f"{run}/log", f"{run}/added")


def complete_log(spark: SparkSession, lines: DataFrame, models: dict, log_dir: str, added_dir: str) -> DataFrame:
    """Append predictions for the lines that each model's log under ``log_dir`` lacks, and return them.

    They carry their scoring time and go into files of their own; earlier files
    are only read.  The new rows are kept in ``added_dir`` first, so what is
    returned is what was appended.  A second run finds nothing to add.
    """
    found = md.missing_predictions(lines, read_predictions(spark, log_dir), models)
    found.withColumn("scored_at", F.current_timestamp()).write.mode("overwrite").parquet(added_dir)
    added = spark.read.parquet(added_dir)
    append_predictions(added, log_dir)
    return added.select("model", "text", "prediction")


def stream_trending_words(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """Per day of the line stream, the words that gained most lines since the day before."""
    run = new_run_dir(spark, "trending_words")
    wc.start_daily_word_lines(_line_source(spark, tables_dir), f"{run}/counts", f"{run}/checkpoint").awaitTermination()
    return wd.trending_words(wc.latest_daily_word_lines(spark, f"{run}/counts"), top)


_SQL_WORDS = sq.sql_split_words(sq.sql_clean("line"))
STREAM_TRENDING_WORDS_SQL = f"""
WITH l AS (SELECT DISTINCT line_id, line, DATE '1970-01-01' + CAST(floor(epoch(received_at) / 86400) AS INTEGER) AS day
           FROM stream_lines),
w AS (SELECT day, unnest(list_distinct({_SQL_WORDS})) AS word FROM l),
c AS (SELECT day, word, count(*) AS lines FROM w WHERE word <> '' GROUP BY day, word),
g AS (SELECT c.day, c.word, c.lines, coalesce(b.lines, 0) AS lines_before, c.lines - coalesce(b.lines, 0) AS gain
      FROM c LEFT JOIN c b ON b.word = c.word AND b.day = c.day - 1
      WHERE c.day > (SELECT min(day) FROM l)),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY gain DESC, word) AS rank FROM g WHERE gain > 0)
SELECT CAST(day AS DATE) AS day, CAST(rank AS INTEGER) AS rank, word, lines, lines_before, gain FROM r WHERE rank <= 20
"""
