"""What the Serve program and the reports promise, whatever the models predict."""

from pyspark.sql import functions as F

from sentiflow.operators import frames as fr
from sentiflow.plans import serving, training
from sentiflow.sources import tables as tb


def counted(df, *cols):
    return {tuple(r)[:-1]: r.n for r in df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).collect()}


def test_every_model_logs_every_line(spark, tables_small):
    log = serving.serve_stream(spark, tables_small)
    lines = counted(tb.read_stream_lines(spark, tables_small), "line")
    logged = counted(log, "model", "text")
    assert logged == {(m, *text): n for m in ("svm_tf", "svm_w2v", "lr_cv", "rf_cv") for text, n in lines.items()}
    assert log.where("prediction not in (0, 1) or prediction is null").count() == 0
    assert log.groupBy("model", "text").agg(F.countDistinct("prediction").alias("n")).where("n > 1").count() == 0


def test_gold_report_uses_every_valid_label(spark, tables_small):
    valid, _ = fr.split_valid(tb.read_gold_labels(spark, tables_small), "label", "text")
    rows = serving.offline_gold_report(spark, tables_small).collect()
    assert len(rows) == 4 and {r.tp + r.tn + r.fp + r.fn for r in rows} == {valid.count()}


def test_grid_search_chooses_the_best_point(spark, tables_small):
    rows = training.cross_validate_grid(spark, tables_small).collect()
    chosen = [r for r in rows if r.chosen]
    assert len(rows) == 4 and len(chosen) == 1
    assert chosen[0].avg_metric == max(r.avg_metric for r in rows)
