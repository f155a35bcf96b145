"""Queries over the labelled corpus: cleaning steps, tokens, features, labels, ingest.

Each query takes a session and a tables folder and returns a DataFrame.  The
``*_SQL`` constants state the same results in DuckDB SQL over the tables
registered as views; tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions import text as tx
from sentiflow.operators import features as fx
from sentiflow.operators import frames as fr
from sentiflow.plans import sql_text as sq
from sentiflow.session import new_run_dir
from sentiflow.sources import tables as tb


def _text_query(spark: SparkSession, tables_dir: str, expression) -> DataFrame:
    corpus = tb.read_train_corpus(spark, tables_dir)
    return corpus.select("item_id", expression(F.col("sentiment_text")).alias("result"))


def clean_corpus_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus text through the full cleaning chain, default empty stop list."""
    corpus = tb.read_train_corpus(spark, tables_dir)
    return corpus.select("item_id", tx.clean_text("sentiment_text").alias("cleaned_text"))


CLEAN_CORPUS_TEXT_SQL = f"SELECT item_id, {sq.sql_clean('sentiment_text')} AS cleaned_text FROM train_corpus"


def lowercase_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_query(spark, tables_dir, tx.lowercase_text)


LOWERCASE_TEXT_SQL = "SELECT item_id, lower(sentiment_text) AS result FROM train_corpus"


def strip_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_query(spark, tables_dir, tx.strip_mentions)


STRIP_MENTIONS_SQL = f"SELECT item_id, {sq.sql_mentions('sentiment_text')} AS result FROM train_corpus"


def strip_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links removed from the lower-cased text."""
    return _text_query(spark, tables_dir, lambda c: tx.strip_urls(tx.lowercase_text(c)))


STRIP_URLS_SQL = f"SELECT item_id, {sq.sql_urls('lower(sentiment_text)')} AS result FROM train_corpus"


def strip_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_query(spark, tables_dir, tx.strip_punctuation)


STRIP_PUNCTUATION_SQL = f"SELECT item_id, {sq.sql_punctuation('sentiment_text')} AS result FROM train_corpus"


def _up_to_punctuation(c):
    return tx.strip_punctuation(tx.strip_urls(tx.strip_mentions(tx.lowercase_text(c))))


def strip_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number removal as the cleaning chain applies it, after punctuation."""
    return _text_query(spark, tables_dir, lambda c: tx.strip_numbers(_up_to_punctuation(c)))


_SQL_UP_TO_PUNCTUATION = sq.sql_punctuation(sq.sql_urls(sq.sql_mentions("lower(sentiment_text)")))
STRIP_NUMBERS_SQL = f"SELECT item_id, {sq.sql_digits(_SQL_UP_TO_PUNCTUATION)} AS result FROM train_corpus"


def strip_short_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short-word removal as the cleaning chain applies it, after numbers."""
    return _text_query(spark, tables_dir,
                       lambda c: tx.strip_short_words(tx.strip_numbers(_up_to_punctuation(c))))


STRIP_SHORT_WORDS_SQL = (f"SELECT item_id, {sq.sql_small_words(sq.sql_digits(_SQL_UP_TO_PUNCTUATION))} "
                         "AS result FROM train_corpus")


def collapse_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_query(spark, tables_dir, tx.collapse_whitespace)


COLLAPSE_WHITESPACE_SQL = f"SELECT item_id, {sq.sql_white_space('sentiment_text')} AS result FROM train_corpus"

DEFAULT_RULES = ("urls", "mentions", "no_such_rule", "white_space")


def apply_cleaning_rules(spark: SparkSession, tables_dir: str,
                         rules: Sequence[str] = DEFAULT_RULES) -> DataFrame:
    """The named rules in the given order; an unknown name removes nothing."""
    return _text_query(spark, tables_dir, lambda c: tx.apply_cleaning_rules(c, rules))


APPLY_CLEANING_RULES_SQL = (f"SELECT item_id, {sq.sql_white_space(sq.sql_mentions(sq.sql_urls('sentiment_text')))} "
                            "AS result FROM train_corpus")


def load_stop_words(spark: SparkSession, tables_dir: str, lang: str = "english") -> DataFrame:
    """One language's stop entries exactly as written, one per distinct line."""
    stops = tb.read_stop_words(spark, tables_dir)
    return stops.where(F.col("lang") == lang).select("lang", "word").distinct()


LOAD_STOP_WORDS_SQL = "SELECT DISTINCT lang, word FROM stop_words WHERE lang = 'english'"


def collect_stop_list(stop_words: DataFrame) -> list[str]:
    """The entries as a list to inline into the plan.

    A stop list is written by hand and does not grow with the data, so it is
    safe to collect.
    """
    return sorted(r["word"] for r in stop_words.select("word").distinct().collect())


def remove_stopwords(spark: SparkSession, tables_dir: str, lang: str = "english") -> DataFrame:
    """Cleaned text minus a language's stop entries, order and repeats kept."""
    corpus = tb.read_train_corpus(spark, tables_dir)
    stop_words = load_stop_words(spark, tables_dir, lang)
    cleaned = corpus.select("item_id", tx.clean_text("sentiment_text").alias("cleaned"))
    return cleaned.select("item_id", tx.remove_stopwords("cleaned", collect_stop_list(stop_words)).alias("result"))


REMOVE_STOPWORDS_SQL = f"""
WITH stops AS (SELECT list(DISTINCT word) AS words FROM stop_words WHERE lang = 'english'),
cleaned AS (SELECT item_id, {sq.sql_clean('sentiment_text')} AS c FROM train_corpus)
SELECT item_id,
       CASE WHEN c IS NULL THEN NULL
            ELSE array_to_string(list_filter({sq.sql_split_words('c')}, lambda w: NOT list_contains(stops.words, w)), ' ')
       END AS result
FROM cleaned, stops
"""


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens as the hashed-feature models read raw text; NULL texts left out."""
    corpus = tb.read_train_corpus(spark, tables_dir)
    return fx.tokenize(corpus, "sentiment_text", "tokens").select("item_id", "tokens")


TOKENIZE_SQL = (f"SELECT item_id, {sq.sql_tokens('sentiment_text')} AS tokens FROM train_corpus "
                "WHERE sentiment_text IS NOT NULL")


def hashed_term_frequency(spark: SparkSession, tables_dir: str, num_features: int = 100) -> DataFrame:
    """Raw term counts of each text's tokens in ``num_features`` hashed buckets."""
    corpus = tb.read_train_corpus(spark, tables_dir)
    hashed = fx.hashed_term_frequency(corpus.select("item_id", "sentiment_text"), "sentiment_text", num_features)
    return hashed.select("item_id", "indices", "values")


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid corpus rows (0/1 label, non-null text) in the engine's names."""
    corpus = tb.as_corpus(tb.read_train_corpus(spark, tables_dir))
    valid, _ = fr.split_valid(corpus, "label", "text")
    return valid


def cleaned_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary of the cleaned training words: occurrences and rows holding each word.

    Each row contributes one entry per occurrence and one per distinct word,
    tagged apart, in a single explode; one aggregate sums both, so the text
    is cleaned once and no row identity is needed.
    """
    frame = fr.prepare_training_frame(training_rows(spark, tables_dir))
    occurrences = F.transform("words", lambda w: F.struct(w.alias("word"), F.lit(1).alias("occ"),
                                                          F.lit(0).alias("doc")))
    holders = F.transform(F.array_distinct("words"), lambda w: F.struct(w.alias("word"), F.lit(0).alias("occ"),
                                                                        F.lit(1).alias("doc")))
    pieces = frame.select(F.explode(F.concat(occurrences, holders)).alias("p")).select("p.*")
    return pieces.groupBy("word").agg(F.sum("occ").cast("long").alias("count"),
                                      F.sum("doc").cast("long").alias("docs"))


SQL_VALID_CORPUS = "sentiment IN (0, 1) AND sentiment_text IS NOT NULL"
CLEANED_WORD_COUNT_SQL = f"""
WITH rows AS (SELECT row_number() OVER () AS rid, {sq.sql_split_words(sq.sql_clean('sentiment_text'))} AS words
              FROM train_corpus WHERE {SQL_VALID_CORPUS}),
pieces AS (SELECT rid, unnest(words) AS word FROM rows)
SELECT word, count(*) AS count, count(DISTINCT rid) AS docs FROM pieces GROUP BY word
"""


def index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct label with its count and index, most frequent first."""
    corpus = tb.read_train_corpus(spark, tables_dir).select(F.col("sentiment").alias("label"))
    corpus = corpus.where(F.col("label").isNotNull())
    indexer = fx.fit_label_indexer(corpus, "label", "label_index")
    return fx.label_index_table(corpus, indexer, "label")


INDEX_LABELS_SQL = """
SELECT sentiment AS label, count(*) AS count,
       (row_number() OVER (ORDER BY count(*) DESC, CAST(sentiment AS VARCHAR)) - 1)::DOUBLE AS label_index
FROM train_corpus WHERE sentiment IS NOT NULL GROUP BY sentiment
"""


def decode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index every labelled row, then decode the index back to the label's text."""
    corpus = (tb.read_train_corpus(spark, tables_dir)
                .where(F.col("sentiment").isNotNull())
                .select("item_id", F.col("sentiment").alias("label")))
    indexer = fx.fit_label_indexer(corpus, "label", "label_index")
    indexed = indexer.transform(corpus)
    decoded = fx.label_decoder(indexer, "label_index", "decoded").transform(indexed)
    return decoded.select("item_id", "label_index", "decoded")


DECODE_LABELS_SQL = f"""
WITH idx AS ({INDEX_LABELS_SQL})
SELECT t.item_id, idx.label_index, CAST(t.sentiment AS VARCHAR) AS decoded
FROM train_corpus t JOIN idx ON t.sentiment = idx.label
"""


def ingest_training_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the corpus, quarantine bad rows with a reason, write the training frame.

    Returns the written training table ``id, label, text, cleaned_text, words``.
    """
    out_dir = out_dir or new_run_dir(spark, "ingest_training_corpus")
    corpus = tb.as_corpus(tb.read_train_corpus(spark, tables_dir))
    valid, rejected = fr.split_valid(corpus, "label", "text")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    fr.prepare_training_frame(valid).write.mode("overwrite").parquet(f"{out_dir}/training")
    return spark.read.parquet(f"{out_dir}/training")


INGEST_TRAINING_CORPUS_SQL = f"""
SELECT item_id AS id, sentiment AS label, sentiment_text AS text,
       {sq.sql_clean('sentiment_text')} AS cleaned_text,
       {sq.sql_split_words(sq.sql_clean('sentiment_text'))} AS words
FROM train_corpus WHERE {SQL_VALID_CORPUS}
"""
