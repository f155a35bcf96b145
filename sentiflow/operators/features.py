"""Feature stages shared by training, serving and inspection queries."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, StringIndexerModel, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tokenizer(input_col: str = "text", output_col: str = "tokens") -> Tokenizer:
    """Lower-case and split at each whitespace character; inner empty tokens stay.

    This is the stage the hashed-feature models start with.  It does not
    accept NULL text, so drop such rows first.
    """
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def hashing_tf(num_features: int = 100, input_col: str = "tokens",
               output_col: str = "features") -> HashingTF:
    """Raw term counts in ``num_features`` buckets (MurmurHash3, seed 42); no IDF."""
    return HashingTF(numFeatures=num_features, inputCol=input_col, outputCol=output_col)


def tokenize(df: DataFrame, text_col: str = "text", output_col: str = "tokens") -> DataFrame:
    return tokenizer(text_col, output_col).transform(df.where(F.col(text_col).isNotNull()))


def hashed_term_frequency(df: DataFrame, text_col: str = "text", num_features: int = 100) -> DataFrame:
    """Tokenise, hash and return the sparse counts as ``indices`` and ``values`` arrays."""
    hashed = hashing_tf(num_features, "tokens", "features").transform(tokenize(df, text_col))
    numbered = F.transform(vector_to_array("features"), lambda v, i: F.struct(i.alias("index"), v.alias("value")))
    return (hashed.withColumn("nonzero", F.filter(numbered, lambda x: x["value"] != 0))
                  .withColumn("indices", F.col("nonzero.index"))
                  .withColumn("values", F.col("nonzero.value"))
                  .drop("features", "tokens", "nonzero"))


def fit_label_indexer(df: DataFrame, label_col: str = "label",
                      output_col: str = "label_index") -> StringIndexerModel:
    """Index labels by descending frequency, ties by the label's text ascending."""
    return StringIndexer(inputCol=label_col, outputCol=output_col,
                         stringOrderType="frequencyDesc").fit(df.where(F.col(label_col).isNotNull()))


def label_index_table(df: DataFrame, indexer: StringIndexerModel, label_col: str = "label") -> DataFrame:
    """``label, count, label_index`` for every distinct label.

    The mapping has one row per class, taken from the fitted indexer.
    """
    spark = df.sparkSession
    mapping = spark.createDataFrame([(text, float(i)) for i, text in enumerate(indexer.labels)],
                                    "label_text string, label_index double")
    counts = (df.where(F.col(label_col).isNotNull())
                .groupBy(label_col).agg(F.count(F.lit(1)).alias("count"))
                .withColumn("label_text", F.col(label_col).cast("string")))
    return (counts.join(mapping, "label_text")
                  .select(F.col(label_col).alias("label"), "count", "label_index"))


def label_decoder(indexer: StringIndexerModel, input_col: str = "label_index",
                  output_col: str = "decoded") -> IndexToString:
    """Turn label indices back into the labels' text."""
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=indexer.labels)


def word_vectors(model) -> DataFrame:
    """``word, vector`` (array of doubles) of a fitted Word2Vec model."""
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def mean_word_vectors(rows: DataFrame, vectors: DataFrame, size: int) -> DataFrame:
    """Add ``features``, the mean vector of the row's ``words``, looked up in the table ``vectors`` (``word, vector``).

    Words without a vector add nothing but count, and a row without words has
    zeros.  The lookup is a join, so the vocabulary may outgrow any executor.
    Equal rows are looked up once and come back as often as they were.  Words
    are counted per row first, and the sums are taken per component.
    """
    columns = rows.columns
    texts = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).withColumn("row_key", F.sha2(F.to_json(F.struct(*columns)), 256))
    words = (texts.select("row_key", F.explode("words").alias("word")).groupBy("row_key", "word").agg(F.count(F.lit(1)).alias("times")))
    sums = (words.join(vectors, "word").groupBy("row_key")
            .agg(*(F.sum(F.col("times") * F.col("vector")[k]).alias(f"sum_{k}") for k in range(size))))
    mean = F.array(*(F.coalesce(F.col(f"sum_{k}") / F.greatest(F.size("words"), F.lit(1)), F.lit(0.0)) for k in range(size)))
    return (texts.join(sums, "row_key", "left").withColumn("features", mean)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*columns, "features"))
