"""Confusion counts, metrics, AUC and the evaluation join on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from sentiflow.functions import metrics as mx
from sentiflow.operators import auc


def counts_frame(spark, tp, tn, fp, fn):
    rows = [(1, 1)] * tp + [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn + [(None, 1), (1, None), (4, 1)]
    return spark.createDataFrame(rows, "label int, prediction int").withColumn("g", F.lit("m"))


@pytest.mark.parametrize("tp,tn,fp,fn,precision,recall,f1,accuracy", [
    (3, 2, 1, 2, 0.75, 0.6, 0.666667, 0.625),
    (0, 2, 0, 2, None, 0.0, None, 0.5),
    (0, 0, 1, 1, 0.0, 0.0, None, 0.0),
    (0, 0, 0, 0, None, None, None, None),
])
def test_metrics_table(spark, tp, tn, fp, fn, precision, recall, f1, accuracy):
    row = mx.metrics_report(counts_frame(spark, tp, tn, fp, fn), ["g"]).first()
    assert (row.tp, row.tn, row.fp, row.fn) == (tp, tn, fp, fn)
    for got, want in [(row.precision, precision), (row.recall, recall), (row.f1, f1), (row.accuracy, accuracy)]:
        assert (got is None and want is None) or abs(got - want) < 1e-6


def test_auc_with_ties(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)], "label int, score double")
    for bins in (0, 1000):
        row = auc.roc_auc(df, "score", "label", bins).first()
        assert (row.positives, row.negatives) == (2, 2)
        assert abs(row.auc - 0.875) < 1e-9


def test_auc_negated_score_and_empty_class(spark):
    df = spark.createDataFrame([(1, 3.0), (0, 1.0), (1, 1.0), (0, 2.0), (1, 2.0)], "label int, score double")
    a = auc.roc_auc(df, "score", "label").first().auc
    b = auc.roc_auc(df.withColumn("score", -F.col("score")), "score", "label").first().auc
    assert abs(a + b - 1.0) < 1e-9
    only_pos = df.where("label = 1")
    assert auc.roc_auc(only_pos, "score", "label").first().auc is None


def gold_and_predictions(spark):
    gold = spark.createDataFrame([(1, "same")] * 3 + [(0, "Case"), (0, "only gold"), (1, None)],
                                 "label int, text string")
    preds = spark.createDataFrame([("m", "same", 1), ("m", "same", 0), ("m", "case", 0),
                                   ("m", "only predicted", 1), ("m", None, 1), ("idle", "nothing", 1)],
                                  "model string, text string, prediction int")
    return gold, preds


def test_auc_leaves_other_labels_out(spark):
    df = spark.createDataFrame([(3.0, 1), (1.0, 0), (0.5, 4)], "score double, label int")
    assert tuple(auc.roc_auc(df, "score", "label").first()) == (1, 1, 1.0)
