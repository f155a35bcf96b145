"""Declared schemas of every input and output frame (no schema inference)."""

from pyspark.sql import types as T

# Labelled corpus as exported: message id, 0/1 sentiment, raw text.
TRAIN_CORPUS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("sentiment", T.IntegerType()),
    T.StructField("sentiment_text", T.StringType()),
])

# Lines of the message stream as landed: sequence number, arrival time, raw line.
STREAM_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# Prediction log rows as written by the scoring job and read back from CSV.
PREDICTION_LOG = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("time_text", T.StringType()),
    T.StructField("original_text", T.StringType()),
    T.StructField("prediction", T.IntegerType()),
])

# Columns of one model's headerless prediction-log CSV (the model is the folder).
PREDICTION_LOG_CSV = T.StructType([
    T.StructField("time_text", T.StringType()),
    T.StructField("original_text", T.StringType()),
    T.StructField("prediction", T.IntegerType()),
])

# Hand labels: label, then the labelled text (the only join key).
GOLD_LABELS = T.StructType([
    T.StructField("label", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

# Stop-word lists, one file line per row.
STOP_WORDS = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("word", T.StringType()),
])

GRID_POINT = T.StructType([
    T.StructField("num_features", T.IntegerType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("impurity", T.StringType()),
    T.StructField("max_depth", T.IntegerType()),
])

# Metadata of saved models, one row per model folder.
MODEL_META = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("class", T.StringType()),
    T.StructField("timestamp_ms", T.LongType()),
    T.StructField("engine_version", T.StringType()),
    T.StructField("uid", T.StringType()),
    T.StructField("num_folds", T.IntegerType()),
    T.StructField("fold_key", T.LongType()),
    T.StructField("avg_metrics", T.ArrayType(T.DoubleType())),
    T.StructField("grid", T.ArrayType(GRID_POINT)),
])

# The typed prediction log the scoring job appends to, partitioned by model.
SCORED_LOG = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("prediction", T.IntegerType()),
])

TABLE_SCHEMAS = {
    "train_corpus": TRAIN_CORPUS,
    "stream_lines": STREAM_LINES,
    "prediction_log": PREDICTION_LOG,
    "gold_labels": GOLD_LABELS,
    "stop_words": STOP_WORDS,
    "model_meta": MODEL_META,
}
