"""Per-document operators against plain Python versions and the tokenizer library."""

import collections
import math
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sentiflow.llm import context_tree, license_scan, packing, quality_classifier, quality_rules, token_counts
from sentiflow.llm.storage import Workspace


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_token_counts_equal_the_library(odd_docs, no_docs, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    expected = collections.Counter((r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids))
                                   for r in odd_docs.collect())
    found = token_counts.count_tokens(odd_docs, tokenizer_file).collect()
    assert collections.Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == expected
    assert all(r.over_limit == (r.n_tokens > 512) for r in found)
    assert token_counts.count_tokens(no_docs, tokenizer_file).count() == 0


def test_packing_is_a_round_trip_within_all_limits(odd_docs, no_docs, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    limits = packing.Limits(tokens=64, segments=3, loss_tokens=50)
    pieces = packing.pack_documents(odd_docs.where("doc_id != 8"), tokenizer_file, limits, no_loss="doc_id = 7").collect()
    sequences, documents = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
        documents[p.doc_id].append(p)
        assert p.ids_crc32 == zlib.crc32(p.ids)
    for held in sequences.values():
        held.sort(key=lambda p: p.offset)
        assert [p.offset for p in held] == np.cumsum([0, *(p.length for p in held)])[:-1].tolist()
        assert len(held) <= 3 and sum(p.length for p in held) <= 64 and sum(p.loss_tokens for p in held) <= 50
    for row in odd_docs.where("doc_id != 8").collect():
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in sorted(documents[row.doc_id], key=lambda p: p.start)])
        assert ids.tolist() == [*library.encode(row.text or "", add_special_tokens=False).ids, 0]
    assert packing.pack_documents(no_docs, tokenizer_file).count() == 0


def test_packing_leaves_little_room():
    sizes = np.random.default_rng(2).integers(1, 1025, 3000)
    sequence, _ = packing.pack(sizes, sizes, packing.Limits())
    assert sizes.sum() / 1024 / (sequence.max() + 1) > 0.98


def test_quality_counts_equal_plain_python(spark, odd_docs, no_docs):
    extra = spark.createDataFrame([(20, "a b c d a b c a b c\nx\n \nx\ny #\nx"), (21, "a a a a"), (22, "b b")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(extra).selectExpr("*", "'' as stratum")
    texts = collections.defaultdict(str, {r.doc_id: r.text or "" for r in docs.collect()})
    for r in quality_rules.measure_texts(docs).collect():
        text, words = texts[r.doc_id], words_of(texts[r.doc_id])
        windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words_of(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
    labels = spark.createDataFrame([(1, 1, None)], "doc_id long, quality int, toxic int")
    assert quality_rules.judge_documents(odd_docs, labels, Workspace(spark, "test")).count() == odd_docs.count()
    assert quality_rules.judge_documents(no_docs, labels, Workspace(spark, "test")).count() == 0
    assert quality_rules.keep_passing(odd_docs, labels, Workspace(spark, "test")).where("doc_id = 1").count() == 1


def test_cutoffs_pass_the_exact_binomial_test(spark):
    rows = [(i, "de", 100, 1000, i % 1000 // 995 * 300, 0, 10, 0, 0) for i in range(4000)]
    measured = spark.createDataFrame(rows, "doc_id long, stratum string, n_words long, word_chars long, n_symbols long, "
                                           "n_capitals long, n_lines long, n_dup_lines long, n_repeat_words long")
    risk = quality_rules.Risk(grid=10)
    found = {r.rule: r.cutoff for r in quality_rules.certified_cutoffs(measured, measured, risk).collect()}
    chance = sum(math.comb(4000, k) * 0.01 ** k * 0.99 ** (4000 - k) for k in range(21))  # 20 documents lie above 0.1
    assert found["symbols"] == (0.1 if chance <= 0.05 / (4 * 2) else 0.3)
    few = quality_rules.certified_cutoffs(measured.limit(50), measured, risk)
    assert few.count() == 0


def test_strata_with_few_labels_take_the_common_cutoffs(spark):
    """Made-up measures: 300 good documents in each of five languages, one of which writes many capitals."""
    columns = ("doc_id long, stratum string, n_words long, word_chars long, n_symbols long, n_capitals long, n_lines long, "
               "n_dup_lines long, n_repeat_words long")
    rows = [(i, f"l{i % 5}", 100, 1000, 10, 50, 10, 0, 0) for i in range(1500)]
    rows += [(i, "capitals", 100, 1000, 10, 900, 10, 0, 0) for i in range(1500, 1503)]
    measured = spark.createDataFrame(rows, columns)
    found = {(r.stratum, r.rule): r.cutoff for r in quality_rules.certified_cutoffs(measured, measured, quality_rules.Risk()).collect()}
    assert {found[s, "symbols"] for s in (None, "l0", "l4", "capitals")} == {0.02}
    assert found[None, "capitals"] == found["l0", "capitals"] == 0.06 and found["capitals", "capitals"] == 0.9


def test_junk_is_rejected_in_languages_with_few_or_no_labels(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    junk = " ".join(f"word{i} &&&" for i in range(60))  # made up for the test
    docs = spark.createDataFrame([(i, prose, f"l{i % 5}") for i in range(1500)] + [(2000, junk, "l0"), (2001, junk, "new"), (2002, prose, "new")],
                                 "doc_id long, text string, lang string")
    labels = docs.where("doc_id < 1500").selectExpr("doc_id", "1 as quality")
    verdicts = quality_rules.judge_documents(docs, labels, Workspace(spark, "test")).where("not kept").collect()
    assert {r.doc_id for r in verdicts} == {2000, 2001}


def test_verdicts_equal_plain_python(spark):
    """Made-up texts around every limit, in a language with its own cutoffs, one with few labels and none."""
    rng = random.Random(9)

    def text():
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(rng.choice([49, 50, 51, 80]))]
        words += words[:3] * rng.choice([0, 0, 0, 5, 20, 40])
        marked = rng.choice([0, 0, 0.05, 0.3])
        return "".join(w + rng.choice([" ", "\n"]) + ("&&& " if rng.random() < marked else "") for w in words)

    rows = [(i, text(), rng.choice(["en"] * 20 + ["de", None])) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    measured = {r.doc_id: r for r in quality_rules.measure_texts(docs.selectExpr("doc_id", "text", "lang as stratum")).collect()}
    clean = [i for i, t, _ in rows if "&" not in t]
    labels = spark.createDataFrame([(i, 1) for i in clean], "doc_id long, quality int")
    good = quality_rules.measure_texts(docs.selectExpr("doc_id", "text", "coalesce(lang, '') as stratum"))
    cutoffs = {(r.stratum, r.rule): r.cutoff for r in quality_rules.certified_cutoffs(good, labels, quality_rules.Risk()).collect()}
    assert (None, "symbols") in cutoffs
    verdicts = quality_rules.judge_documents(docs, labels, Workspace(spark, "test")).collect()
    assert len(verdicts) == len(rows)
    for row in verdicts:
        m, lang = measured[row.doc_id], rows[row.doc_id][2] or ""
        shares = {"symbols": m.n_symbols / m.word_chars, "capitals": m.n_capitals / m.word_chars,
                  "repeated_lines": m.n_dup_lines / max(1, m.n_lines), "repeated_words": m.n_repeat_words / m.n_words}
        failed = m.n_words < 50 or 100 * m.n_repeat_words > 50 * m.n_words
        above = any(share > cutoffs.get((lang, rule), 1) for rule, share in shares.items())
        assert (row.base_failed, row.kept) == (failed, not failed and not above), row.doc_id
    assert {(r.base_failed, r.kept) for r in verdicts} == {(True, False), (False, True), (False, False)}


def test_classifier_separates_held_out_texts(spark, odd_docs, no_docs):
    rng = np.random.default_rng(0)
    word = lambda: "".join(rng.choice(list("aeioustrn"), 5))
    good = [" ".join(word() for _ in range(40)) for _ in range(150)]
    junk = [" ".join([word()] * 40) if i % 2 else " ".join(word().upper() + "!!" for _ in range(40)) for i in range(150)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(good + junk)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id < 150 as int) as quality")
    odds = quality_classifier.train_classifier(docs, labels, quality_classifier.Settings(steps=300), usable="doc_id % 3 != 1")
    held = quality_classifier.score_quality(docs, odds).where("doc_id % 3 = 1").collect()
    assert np.mean([r.predicted == (r.doc_id < 150) for r in held]) >= 0.95
    assert quality_classifier.score_quality(odd_docs, odds).where("score between 0 and 1").count() == odd_docs.count()
    assert quality_classifier.keep_good(no_docs, odds).count() == 0
    unlabelled = quality_classifier.train_classifier(docs, labels.limit(0))
    assert {r.score for r in quality_classifier.score_quality(docs, unlabelled).collect()} == {0.5}


def test_quality_scores_equal_plain_averages(spark):
    rng, buckets = random.Random(4), 512
    odds = np.random.default_rng(4).normal(size=buckets + 1)
    words = ["a", "ab", "über", "word", "word", "longer-word", "x" * 300, "日本語"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(200)] + ["", None, " \n", "a", "a a a"]

    def word_odds(word):
        _, found = quality_classifier.features(pa.array([word]), buckets)
        length = len(word.encode()) + 2
        assert len(found) == 1 + sum(max(0, length - k + 1) for k in (3, 4, 5)) and found.min() > 0
        return np.mean(odds[found])

    value = {w: word_odds(w) for w in set(words)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality_classifier.score_quality(docs, odds).collect():
        own = words_of(texts[row.doc_id])
        total = sum(value[w] for w in own) + odds[0] * sum(a == b for a, b in zip(own, own[1:], strict=False))
        assert row.score == pytest.approx(1 / (1 + math.exp(-total / max(1, len(own)) - odds[buckets])))
        assert row.predicted == (row.score >= 0.5)


def test_word_scores_equal_plain_python(spark, odd_docs, no_docs):
    found = context_tree.score_texts(odd_docs, Workspace(spark, "test"), "doc_id in (2, 10)").collect()
    lower = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in words_of(t)] + [None]
    rows = [(r.doc_id, lower(r.text)) for r in odd_docs.collect()]
    counts = collections.Counter(w for i, ws in rows if i not in (2, 10) for w in ws)
    total = sum(counts.values())
    expected = sorted((i or 0, len(ws), sum(w in counts for w in ws), round(sum(
        math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws), 3)) for i, ws in rows)
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in found) == expected
    assert {r.train_tokens for r in found} == {total}
    assert context_tree.score_texts(no_docs, Workspace(spark, "test"), "false").count() == 0


def test_byte_probabilities_sum_to_one_and_follow_the_training_texts():
    texts = pa.array(["abcabd" * 50, "xyzxyw" * 20, "abcabdabc", "cbacbacba", None])
    held = np.array([False, False, True, True, True])
    codes, counts = context_tree._count_codes(texts, held)
    trained = counts > 0
    short, place = np.unique(context_tree._short_codes(codes[trained]), return_inverse=True)
    model = context_tree.short_contexts(short, np.bincount(place, counts[trained]))
    every = np.unique((codes & np.uint64(0xFFFFFFFFFFFFFF00))[:, None] | np.arange(256, dtype=np.uint64))
    seen = np.zeros(len(every))
    seen[np.searchsorted(every, codes)] = counts
    scores = context_tree.code_scores(every, seen, *model)
    assert np.allclose((10.0 ** scores).reshape(-1, 256).sum(1), 1, atol=1e-4)
    alike, other, empty = context_tree.text_scores(texts[2:], every, scores)
    assert alike > other + 3 and empty < 0


def test_bytes_are_predicted_from_six_bytes_of_context(spark):
    """Made-up texts in which only the sixth last byte tells the next one."""
    rng = np.random.default_rng(3)
    text = lambda: "".join(f"{c}-----{c}" for c in rng.choice(list("abcdefgh"), 400))
    docs = spark.createDataFrame([(i, text()) for i in range(20)], "doc_id long, text string")
    scores = context_tree.score_texts(docs, Workspace(spark, "test"), "doc_id >= 15").where("held_out").collect()
    assert len(scores) == 5 and all(r.bits_per_byte < 3.3 / 7 for r in scores)  # three bits for each first letter


@pytest.mark.parametrize(("text", "labels"), [
    ("Licensed under the Apache License, Version 2.0", ["apache-2.0"]),
    ("SPDX-License-Identifier: MIT", ["mit"]),
    ("GNU Lesser General Public License v2.1 and the MIT License", ["lgpl-2.1", "mit"]),
    ("a licence to kill, permission denied", []),
    ("Licensed under CC BY-NC 4.0.", ["cc-by-nc-4.0"]),
    ("Licensed under CC BY-SA.", ["cc-by-sa"]),
    ("This tool is licensed under MIT.", ["mit"]),
    ("Licensed under Apache-2.0", ["apache-2.0"]),
    ("It comes with a GPL license.", ["gpl"]),
    ("The library has an LGPL license.", ["lgpl"]),
    ("It comes with a BSD license.", ["bsd"]),
    ("See the Apache License for details.", ["apache"]),
    ("Licensed under the GPLv3", ["gpl-3.0"]),
    ("It is released under the GNU GPL v3.", ["gpl-3.0"]),
    ("It is distributed under the LGPL 2.1.", ["lgpl-2.1"]),
    ("It is available under the AGPL.", ["agpl"]),
    ("The photos are published under Creative Commons Zero.", ["cc0"]),
    ("It is released under MIT.", ["mit"]),
    ("Licensed under CC BY 3.0", ["cc-by-3.0"]),
    ("EUPL 1.1 licensed", ["eupl-1.1"]),
    ("Licensed under GFDL-1.1 or CDDL-1.1 licensed", ["gfdl-1.1", "cddl-1.1"]),
    ("the Mozilla Public License", ["mpl"]),
    ("the Mozilla Public License, v. 2.0", ["mpl-2.0"]),
    ("GNU General Public License version 2 or later", ["gpl-2.0"]),
    ("Creative Commons Attribution-ShareAlike 4.0 International License", ["cc-by-sa-4.0"]),
    ("MIT licensed, BSD-licensed and Apache 2.0 licensed", ["mit", "bsd", "apache-2.0"]),
    ("Apache License 2024", ["apache"]),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee", ["isc"]),
])
def test_license_rules(text, labels):
    padded = f" {license_scan.plain(pa.array([text]))[0]} "
    assert [f.label for f in license_scan.detect(padded)] == labels


def wordings(pattern):
    """Texts that match a rule's pattern: every alternative once, with and without the optional parts."""
    for choice in range(12):
        text = pattern.removeprefix("(?<= )").removesuffix("(?= )").replace("licen[sc]e", "license")
        text = text.replace(".{0,60}", "").replace(r"(?:\w+ ){1,12}", "its owner ").replace("(?= )", "")
        text = re.sub(r"\((?!\?)", "(?:", text)
        text = re.sub(r"\[(\w+)\]", lambda m: m[1][choice % len(m[1])], text)
        while (inner := re.search(r"\(\?:([^()]*)\)(\??)", text)):
            options = inner[1].split("|") + [""] * bool(inner[2])
            text = text[:inner.start()] + options[choice % len(options)] + text[inner.end():]
        yield re.sub(r"(.)\?", r"\1", text)


def test_every_license_rule_is_reached():
    for rule in license_scan.rules():
        for text in wordings(rule.pattern.pattern):
            assert rule.pattern.search(f" {text} "), (rule, text)
            assert license_scan.detect(f" {text} {rule.keyword.strip()} "), (rule, text)


def test_contained_detections_equal_comparing_all_pairs():
    rng, order = random.Random(7), {p: license_scan.Rule("x", p, 0.5, "", re.compile("")) for p in (1, 2, 3)}
    for _ in range(300):
        found = [license_scan.Detection(start, start + rng.randrange(1, 9), rng.choice("ab"), order[rng.choice([1, 2, 3])])
                 for start in rng.choices(range(15), k=rng.randrange(12))]
        taken = []
        for f in sorted(set(found), key=lambda f: (-f.rule.priority, f.start - f.end, f.start, f.label)):
            if not any(t.start <= f.start and f.end <= t.end for t in taken):
                taken.append(f)
        assert sorted(taken, key=lambda f: f[:3]) == sorted(license_scan.outermost(list(set(found))), key=lambda f: f[:3])


def test_many_mentions_take_little_time():
    text = " " + "under the mit license or the apache license " * 8000
    began = time.process_time()
    assert len(license_scan.detect(text)) == 16_000 and time.process_time() - began < 2


def test_base_phrases_of_random_texts_equal_plain_python(spark):
    rng = random.Random(5)
    words = ["MIT", "license", "apache", "general", "public", "the", "License", "é1"]
    rows = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randrange(40)))) for i in range(500)]
    for row in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", dict(rows)[row.doc_id].lower())
        places = [(i, label) for i in range(len(own)) for phrase, label in license_scan.PHRASES.items() if own[i:i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in places]
        assert row[1:6] == (len(own), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))


def test_license_phrases_equal_plain_python(spark, odd_docs, no_docs):
    text = "MIT license mit-license; x General Public License. Apache\nLicense"
    rows = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert rows[0][:6] == (1, 10, 4, 0, 8, "apache,gpl,mit")
    assert license_scan.scan_licenses(odd_docs).count() == odd_docs.count()
    assert license_scan.scan_licenses(no_docs).count() == 0
