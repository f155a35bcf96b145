"""Area under the ROC curve of a score against 0/1 labels."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUC_SCHEMA = T.StructType([
    T.StructField("positives", T.LongType()),
    T.StructField("negatives", T.LongType()),
    T.StructField("auc", T.DoubleType()),
])


def roc_auc(df: DataFrame, score_col: str = "score", label_col: str = "label",
            num_bins: int = 0) -> DataFrame:
    """One row ``positives, negatives, auc``; rows with other labels than 0 and 1 are left out.

    ``num_bins=0`` gives the exact area, with tied scores counted half (the
    trapezoid rule over every distinct score).  A positive ``num_bins``
    builds the curve from at most that many groups of consecutive distinct
    scores, as the model-selection evaluator does by default with 1000; with
    fewer than ``2 * num_bins`` distinct scores it is exact too.  The area is
    NULL when either class is empty.  Both the class counts and the curve are
    computed by distributed jobs; only the three numbers reach the driver.
    """
    rows = df.select(F.col(score_col).cast("double").alias("score"),
                     F.col(label_col).cast("double").alias("label")).where("label in (0, 1)")
    counts = rows.agg(F.count(F.when(F.col("label") == 1, 1)).alias("positives"),
                      F.count(F.when(F.col("label") == 0, 1)).alias("negatives")).first()
    auc = None
    if counts["positives"] and counts["negatives"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                                  metricName="areaUnderROC", numBins=num_bins)
        auc = float(evaluator.evaluate(rows))
    return df.sparkSession.createDataFrame(
        [(int(counts["positives"]), int(counts["negatives"]), auc)], AUC_SCHEMA)
