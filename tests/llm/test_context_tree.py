"""Byte scores against a plain recursive version of the method."""

import functools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from sentiflow.llm import context_tree
from sentiflow.llm.storage import Workspace

SHORT, LONG = 2, 6


def plain_scorer(training):
    """Log10 probability of a lower-cased text, from one dictionary of counts for every context, choice and bit."""
    seen = Counter()
    longer = {}

    def steps(text):
        data = bytes(LONG) + (text or "").encode().lower() + b"\0"
        for i in range(LONG, len(data)):
            yield data[i - LONG:i], f"{data[i]:08b}"

    for text in training:
        for before, bits in steps(text):
            for depth in range(LONG + 1):
                context = before[LONG - depth:]
                for k in range(8):
                    seen[context, bits[:k], bits[k]] += 1
                    if depth:
                        longer.setdefault((context[1:], bits[:k]), set()).add(context)

    counts = lambda context, choice: (seen[context, choice, "0"], seen[context, choice, "1"])
    one = lambda zeros, ones: (ones + 0.5) / (zeros + ones + 1)

    def estimate(zeros, ones):
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    def half(a, b):
        top = max(a, b)
        return top + math.log((math.exp(a - top) + math.exp(b - top)) / 2)

    @functools.cache
    def weighted(context, choice, deepest):
        own = estimate(*counts(context, choice))
        if len(context) == deepest:
            return own
        return half(own, sum(weighted(c, choice, deepest) for c in longer.get((context, choice), ())))

    def mixed(before, choice, depth, deepest):
        context = before[LONG - depth:]
        own = one(*counts(context, choice))
        if depth == deepest or not sum(counts(before[LONG - depth - 1:], choice)):
            return own
        stop = math.exp(estimate(*counts(context, choice)) - math.log(2) - weighted(context, choice, deepest))
        return stop * own + (1 - stop) * mixed(before, choice, depth + 1, deepest)

    def chance(before, choice):
        short = mixed(before, choice, 0, SHORT)
        context = before[LONG - SHORT - 1:]
        zeros, ones = counts(context, choice)
        if not zeros + ones:
            return short
        by_short = zeros * math.log1p(-short) + ones * math.log(short)
        stop = math.exp(by_short - math.log(2) - half(by_short, weighted(context, choice, LONG)))
        return stop * short + (1 - stop) * mixed(before, choice, SHORT + 1, LONG)

    def score(text):
        total = 0
        for before, bits in steps(text):
            for k, bit in enumerate(bits):
                p = chance(before, bits[:k])
                total += math.log10(p if bit == "1" else 1 - p)
        return total
    return score


def test_scores_equal_the_recursive_version(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "KEYS_PER_BUCKET", 50)
    rng = random.Random(8)
    syllables = ["ba", "na", "no", "é", " ", "tion ", "A"]
    rows = [(i, "".join(rng.choices(syllables, k=rng.randrange(1, 25)))) for i in range(40)] + [(40, None), (41, ""), (42, "zq zq")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = context_tree.score_texts(docs, Workspace(spark, "test"), "doc_id % 4 = 2").collect()
    score = plain_scorer([t for i, t in rows if i % 4 != 2])
    assert len(found) == len(rows)
    for row in found:
        assert abs(row.score - score(dict(rows)[row.doc_id])) < 1e-3


def test_windows_do_not_change_counts_or_scores(monkeypatch):
    rng = np.random.default_rng(9)
    texts = pa.array(["".join(rng.choice(list("abcd é"), rng.integers(900))) for _ in range(30)] + [None, ""])
    held = np.arange(32) % 3 == 0
    whole = context_tree._count_codes(texts, held)
    each = rng.random(len(whole[0]))
    scores = context_tree.text_scores(texts, whole[0], each)
    monkeypatch.setattr(context_tree, "WINDOW", 37)
    assert all(np.array_equal(a, b) for a, b in zip(whole, context_tree._count_codes(texts, held), strict=True))
    assert np.allclose(scores, context_tree.text_scores(texts, whole[0], each))


def test_scores_stay_finite_where_a_choice_was_made_many_million_times():
    letters = lambda text: np.frombuffer(text.encode(), np.uint8)
    seen = np.sort(context_tree._codes(np.concatenate([np.zeros(5, np.uint8), letters("the"), np.zeros(5, np.uint8), letters("th!")])))
    usual = context_tree._codes(np.concatenate([np.zeros(4, np.uint8), letters("the")]))[0]
    counts = np.where(seen == usual, 40_000_000, 0)
    short = context_tree._short_codes(seen)
    order = np.argsort(short)
    scores = context_tree.code_scores(seen, counts, *context_tree.short_contexts(short[order][counts[order] > 0], counts[order][counts[order] > 0]))
    assert np.isfinite(scores).all()
    assert -1e-5 < scores[seen == usual][0] <= 0


def test_upper_case_scores_like_lower_case(spark):
    rows = [(i, "the cat and the hat") for i in range(9)] + [(9, "THE CAT AND THE HAT"), (10, "the cat and the hat")]
    found = context_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), Workspace(spark, "test"), "doc_id > 8").collect()
    scores = {row.doc_id: row.score for row in found}
    assert scores[9] == scores[10]
