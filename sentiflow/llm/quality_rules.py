"""Quality rules whose cutoffs are certified on labelled documents.

A rule rejects a document if one of its measures lies above a cutoff.  Cutoffs
are chosen separately for each stratum, a language by default, from a fixed
grid.  A cutoff is certified if the labelled good documents show, by an exact
binomial test, that it rejects at most a given share of good documents.  The
grid is tested from loose to strict up to the first failure, so the test level
is divided only by the number of such series: one per rule and stratum, and one
per rule for all strata together.

A stratum with too few labels to certify a cutoff takes the one certified on
all strata together.  That one bounds the share of all good documents, not of
the stratum's own; it is raised as far as the stratum's own labels ask for.
Everything here is made of built-in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.llm.storage import Workspace, read, row_key, without

_SPACE = " \t\n\x0b\f\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Measures that the rules bound, each a share between 0 and 1.
MEASURES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Risk:
    """What the choice of cutoffs guarantees."""

    #: Share of good documents that one rule may reject at most: of a stratum's if it has a cutoff of its own, else of all.
    false_rejections: float = 0.01
    #: Chance that any cutoff breaks this, over all rules and strata together.
    error: float = 0.05
    #: Cutoffs tried per rule: 1/grid, 2/grid, ...
    grid: int = 50


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _covered_words(windows: Column) -> Column:
    """How many words lie in three-word windows that occur more than once."""
    numbered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = _let(numbered, lambda s: F.filter(s, lambda x, i: (
        (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]))))
    return F.aggregate(
        F.array_sort(F.transform(repeated, lambda x: x["i"])),
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda seen, i: F.struct(i.alias("last"), (seen["n"] + F.least(F.lit(3), i - seen["last"])).alias("n")),
    )["n"]


def _repeat_words(words: Column) -> Column:
    """Counts repeats with a plain sort first, as most texts have none."""
    def count(w):
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2]))
        return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_covered_words(h)))
    return _let(words, lambda w: F.when(F.size(w) < 3, 0).otherwise(count(w)))


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add counts over the whole ``text`` of each row to ``docs``' ``doc_id`` and ``stratum``.

    Words are runs without ASCII white space.  ``word_chars`` counts their
    characters, ``n_symbols`` the characters of ``SYMBOLS``, ``n_dup_lines``
    the lines with a word that equal an earlier line, and ``n_repeat_words``
    the words in three-word windows found more than once.  A null text counts
    as empty.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != "")
    found = _let(words, lambda w: F.struct(F.size(w).alias("n_words"), _repeat_words(w).alias("n_repeat_words")))
    line_counts = _let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), F.size(F.array_distinct(x)).alias("kinds")))
    counted = docs.select(
        "doc_id", "stratum", *(c for c in docs.columns if c == "row_key"), found.alias("words"), line_counts.alias("lines"),
        _without(text, _SPACE).alias("word_chars"),
        (F.length(text) - _without(text, SYMBOLS)).alias("n_symbols"),
        (F.length(text) - _without(text, _CAPITALS)).alias("n_capitals"))
    return counted.select("doc_id", "stratum", *(c for c in docs.columns if c == "row_key"), *(F.expr(e).cast("long").alias(n) for n, e in {
        "n_words": "words.n_words", "word_chars": "word_chars", "n_symbols": "n_symbols", "n_capitals": "n_capitals",
        "n_lines": "lines.n_lines", "n_dup_lines": "lines.n_lines - lines.kinds",
        "n_repeat_words": "words.n_repeat_words"}.items()))


def _stratum(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _text_key(stratum: str) -> Column:
    """Hash of all that a row's verdict depends on."""
    return F.xxhash64("text", _stratum(stratum))


def _log_binomial_tail(k: Column, n: Column, share: float) -> Column:
    """Logarithm of the chance of at most ``k`` rejections among ``n`` if each has probability ``share``."""
    odds, first = F.lit(share / (1 - share)), n * F.log(F.lit(1 - share))
    start = F.struct(first.alias("term"), first.alias("total"))

    def add(seen, i):
        term = seen["term"] + F.log((n - i + 1) / i * odds)
        high, low = F.greatest(term, seen["total"]), F.least(term, seen["total"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    return F.when(k == 0, first).otherwise(F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1))), start, add)["total"])


def certified_cutoffs(measured: DataFrame, good: DataFrame, risk: Risk) -> DataFrame:
    """The cutoff per ``stratum`` and ``rule``; none where the labels can't certify any.

    ``good`` holds the ``doc_id`` of labelled good documents.  Rows with a null
    ``stratum`` are certified on all strata together and hold for strata
    without labels.  A stratum that can't certify a cutoff has the same one, or
    the lowest above it that rejects no more than the permitted share of the
    stratum's own labelled good documents.
    """
    values = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.expr(e).alias("value")) for rule, e in MEASURES.items())))
    held = (measured.join(good.select("doc_id").distinct(), "doc_id", "left_semi").select("stratum", values.alias("v"))
            .withColumn("stratum", F.explode(F.array("stratum", F.lit(None))))
            .groupBy("stratum", F.col("v.rule").alias("rule"), F.ceil(F.col("v.value") * risk.grid).cast("int").alias("step"))
            .agg(F.count("*").alias("n")))
    counts = held.groupBy("stratum", "rule").agg(
        F.sum("n").alias("n"), F.collect_list(F.struct("step", "n")).alias("steps"))  # at most grid + 1 entries
    tried = counts.select("stratum", "rule", "n", "steps", F.explode(F.sequence(F.lit(1), F.lit(risk.grid - 1))).alias("step"))
    tried = tried.withColumn("rejected", F.aggregate(
        "steps", F.lit(0).cast("long"), lambda a, s: a + F.when(s["step"] > F.col("step"), s["n"]).otherwise(0)))
    series = counts.agg(F.count("*").alias("series"))
    # A looser cutoff rejects no more documents, so it passes whenever a stricter one does.
    passed = (_log_binomial_tail(F.col("rejected"), F.col("n"), risk.false_rejections)
              <= F.log(F.lit(risk.error) / F.col("series")))
    found = (tried.where(F.col("rejected") <= F.col("n") * risk.false_rejections).join(F.broadcast(series))  # one row
             .groupBy("stratum", "rule").agg(F.min("step").alias("harmless"), F.min(F.when(passed, F.col("step"))).alias("own")))
    common = F.max(F.when(F.col("stratum").isNull(), F.col("own"))).over(Window.partitionBy("rule"))  # a row per stratum
    return (found.withColumn("common", common)
            .withColumn("step", F.expr("coalesce(own, if(common is null, null, greatest(common, harmless)))"))
            .where("step is not null").select("stratum", "rule", (F.col("step") / risk.grid).alias("cutoff")))


def judge_documents(docs: DataFrame, labels: DataFrame, work: Workspace, stratum: str = "lang",
                    risk: Risk | None = None) -> DataFrame:
    """Decide for each row of ``docs`` whether it passes the quality rules.

    ``docs`` needs ``doc_id``, ``text`` and the column named ``stratum`` (null
    is a stratum of its own); ``labels`` needs ``doc_id`` and ``quality``, 1 for
    good.  Other columns are ignored.  Returns ``doc_id``, the counts of
    ``measure_texts``, ``base_failed`` (fewer than 50 words, or more than half
    of them in repeated windows) and ``kept``.  Without labels only the base
    rules reject.
    """
    return _judge(docs, labels, work, stratum, risk).drop("row_key")


def _judge(docs: DataFrame, labels: DataFrame, work: Workspace, stratum: str, risk: Risk | None) -> DataFrame:
    """The result of ``judge_documents`` with the key of each row."""
    risk = risk or Risk()
    measured = work.store(measure_texts(docs.select(
        "doc_id", "text", _stratum(stratum).alias("stratum"), row_key(_text_key(stratum)).alias("row_key"))), "measured")
    good = labels.where("quality = 1")
    cutoffs = work.store(certified_cutoffs(measured, good, risk), "cutoffs")
    limits = [F.min(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(rule) for rule in MEASURES]
    labelled = measured.join(good.select("doc_id").distinct(), "doc_id", "left_semi").select("stratum").distinct()
    own = labelled.join(cutoffs, "stratum", "left").groupBy("stratum").agg(F.struct(*limits).alias("own"))
    common = cutoffs.where("stratum is null").agg(F.struct(*limits).alias("common"))  # one row
    above = [F.coalesce(F.expr(e) > F.coalesce("own", "common")[rule], F.lit(False)) for rule, e in MEASURES.items()]
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return (measured.join(own, "stratum", "left").join(F.broadcast(common))
            .select("row_key", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & ~F.greatest(*above)).alias("kept")))


def keep_passing(docs: DataFrame, labels: DataFrame, work: Workspace, stratum: str = "lang", risk: Risk | None = None) -> DataFrame:
    """The rows of ``docs``, with all columns, that pass the quality rules, each judged by its own text."""
    rejected = _judge(docs, labels, work, stratum, risk).where("not kept")
    return without(docs, _text_key(stratum), work.store(rejected.select("row_key").distinct(), "rejected"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the quality rules on every document, with one set of cutoffs per language."""
    docs, labels = (read(spark, tables_dir, t) for t in ("documents", "labels"))
    return judge_documents(docs, labels, Workspace(spark, "quality-rules"))
