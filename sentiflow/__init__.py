"""Short-text sentiment analytics on Spark.

The package cleans and tokenises text with native Column expressions, builds
hashed term-frequency and Word2Vec features, trains and tunes binary
classifiers with ``pyspark.ml``, scores a live line stream with every saved
model while keeping a running word count, and measures logged predictions
against hand labels.  Every transformation is a plain function from Column to
Column or from DataFrame to DataFrame, so the same code runs on tables and on
Structured Streaming DataFrames.
"""

__version__ = "0.1.0"
