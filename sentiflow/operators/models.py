"""Saving, finding, loading and applying the saved models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.sql import types as T

from sentiflow.functions.metrics import CELLS, metrics_report
from sentiflow.operators.frames import add_cleaned_columns
from sentiflow.operators.training import servable

CV_CLASS_SUFFIX = "CrossValidatorModel"

# Equal rows that one task makes at a time when missing predictions are filled in.
COPIES_PER_BLOCK = 10_000

# The fields of a saved model's metadata line that the catalog reads.
SAVED_METADATA = T.StructType([
    T.StructField("class", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("sparkVersion", T.StringType()),
    T.StructField("uid", T.StringType()),
    T.StructField("avgMetrics", T.ArrayType(T.DoubleType())),
])


def save_models(models: Mapping[str, object], root: str) -> None:
    """Save each model under ``root/<name>``, replacing an earlier copy."""
    for name, model in models.items():
        model.write().overwrite().save(f"{root}/{name}")


def saved_model_metadata(spark: SparkSession, root: str) -> DataFrame:
    """One row per model folder under ``root``: ``model, class, timestamp_ms, engine_version, uid, avg_metrics``.

    The model name is the folder name, taken from the path of each
    metadata file.
    """
    meta = spark.read.schema(SAVED_METADATA).json(f"{root}/*/metadata")
    name = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/metadata/[^/]*$", 1)
    return meta.select(name.alias("model"), "class", F.col("timestamp").alias("timestamp_ms"),
                       F.col("sparkVersion").alias("engine_version"), "uid",
                       F.col("avgMetrics").alias("avg_metrics"))


def load_model(path: str, model_class: str):
    """Load a saved model with the reader its class needs."""
    if model_class.endswith(CV_CLASS_SUFFIX):
        return CrossValidatorModel.load(path)
    return PipelineModel.load(path)


def load_models(root: str, classes: Mapping[str, str]) -> dict:
    """Load ``root/<name>`` for every (name, class) of a catalog.

    A model is many small files, each read by a job of its own, so the models
    are loaded side by side.
    """
    if not classes:
        return {}
    with ThreadPoolExecutor(max_workers=len(classes), thread_name_prefix="load") as pool:
        futures = {name: pool.submit(load_model, f"{root}/{name}", cls) for name, cls in sorted(classes.items())}
        return {name: future.result() for name, future in futures.items()}


def catalog_classes(catalog: DataFrame) -> dict[str, str]:
    """``{model: class}`` of a catalog frame, one entry per saved model."""
    return {r["model"]: r["class"] for r in catalog.select("model", "class").distinct().collect()}


def add_predictions(frame: DataFrame, models: Mapping[str, object],
                    column_for: Mapping[str, str] | None = None) -> DataFrame:
    """Apply every model to the same rows in one plan, one prediction column each.

    The models run one after the other on the same projection, and each
    model's intermediate columns are dropped before the next one, so the
    input is read and cleaned once however many models there are.  A tuned
    model scores through its best model.  Predictions are cast to int.
    """
    out = frame
    for name, model in models.items():
        target = (column_for or {}).get(name, f"prediction__{name}")
        scored = servable(model).transform(out)
        out = scored.select(*out.columns, F.col("prediction").cast("int").alias(target))
    return out


def score_with_all_models(frame: DataFrame, models: Mapping[str, object],
                          keep: Sequence[str]) -> DataFrame:
    """One row per model per input row: the ``keep`` columns, ``model`` and ``prediction``."""
    scored = add_predictions(frame, models)
    tagged = F.explode(F.array(*[
        F.struct(F.lit(name).alias("model"), F.col(f"prediction__{name}").alias("prediction"))
        for name in models]))
    return scored.select(*keep, tagged.alias("_scored")).select("_scored.model", *keep, "_scored.prediction")


def agreement_histogram(scored: DataFrame, prediction_cols: Sequence[str]) -> DataFrame:
    """How many rows each number of models predicted positive: ``positive_models, lines, share``.

    The count per row is a projection over the prediction columns of one
    wide row, so no shuffle by row is needed; the histogram has at most one
    key per possible count, and every count from 0 to the number of models
    gets a row, zero included.
    """
    positives = sum((F.coalesce((F.col(c) == 1).cast("int"), F.lit(0)) for c in prediction_cols), F.lit(0))
    counted = scored.select(positives.alias("positive_models")).groupBy("positive_models").agg(
        F.count(F.lit(1)).alias("lines"))
    every_count = scored.sparkSession.range(len(prediction_cols) + 1).select(
        F.col("id").cast("int").alias("positive_models"))
    histogram = F.broadcast(every_count).join(counted, "positive_models", "left").fillna(0, ["lines"])
    total = F.sum("lines").over(Window.partitionBy())
    return histogram.select("positive_models", "lines",
                            F.try_divide(F.col("lines").cast("double"), total).alias("share"))


def report_by_model(frame: DataFrame, models: Mapping[str, object], label_col: str = "label") -> DataFrame:
    """Confusion counts and metrics of every model's predictions against ``label_col``.

    All models score the same rows in one plan and one grouped aggregate
    reports them.  Without any rows, each model has zero counts.
    """
    scored = score_with_all_models(frame, models, keep=[label_col])
    report = metrics_report(scored, ["model"], label=label_col, prediction="prediction")
    names = frame.sparkSession.createDataFrame([(name,) for name in models], "model string")
    return names.join(report, "model", "left").fillna(0, list(CELLS))


def missing_predictions(lines: DataFrame, log: DataFrame, models: Mapping[str, object]) -> DataFrame:
    """One row ``model, text, prediction`` for each line that a model's log lacks.

    Logged texts lose their surrounding spaces, and empty ones may be NULL, so
    both sides are compared without them.  ``lines`` holds ``line_id, line``,
    where rows of one id are one line, and ``log`` holds ``model, text,
    prediction``, where only predictions of 0 or 1 count.  Each text is
    scored once, however many of its lines are missing.  The rows of a text
    are made in blocks that are dealt out, as one text may be a large part of
    all lines.
    """
    text = lambda c: F.trim(F.coalesce(F.col(c), F.lit(""))).alias("text")
    seen = (lines.select(text("line"), "line_id").distinct().groupBy("text").agg(F.count("line_id").alias("lines")))
    logged = (log.where(F.col("prediction").isin(0, 1)).select(text("text"), "model").groupBy("text")
                 .agg(*(F.count(F.when(F.col("model") == name, 1)).alias(f"logged__{name}") for name in models)))
    lacking = seen.join(logged, "text", "left").select("text", *(
        F.greatest(F.col("lines") - F.coalesce(F.col(f"logged__{name}"), F.lit(0)), F.lit(0)).alias(f"missing__{name}")
        for name in models)).where(" + ".join(f"missing__{name}" for name in models) + " > 0")
    scored = add_predictions(add_cleaned_columns(lacking, "text"), models)
    per_model = F.explode(F.array(*(
        F.struct(F.lit(name).alias("model"), F.col(f"prediction__{name}").alias("prediction"),
                 F.col(f"missing__{name}").alias("missing")) for name in models)))
    blocks = (scored.select("text", per_model.alias("m")).select("m.*", "text").where("missing > 0")
                    .select("model", "text", "prediction", "missing", F.explode(F.expr(
                        f"sequence(0L, missing - 1, {COPIES_PER_BLOCK}L)")).alias("first")))
    return (blocks.repartition("model", "text", "first")
                  .select("model", "text", "prediction",
                          F.explode(F.expr(f"sequence(first, least(first + {COPIES_PER_BLOCK}L, missing) - 1)")))
                  .select("model", "text", "prediction"))
