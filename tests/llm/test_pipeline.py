"""The corpus pipeline on small tables made up for the tests."""

import collections
import random

import pytest

import corpus_pipeline
from sentiflow.llm import ngram_join, quality_rules
from sentiflow.llm.storage import Workspace

ITEM = "Which of the seven rivers that cross the old province reaches the northern sea before the first snow falls?"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, keys string"


def prose(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioustrn", k=rng.randrange(3, 9))) for _ in range(120)) + "."


@pytest.fixture()
def tables(spark, scratch):
    """120 clean texts and 60 of junk with labels, then copies, a leak, nulls, a long text, and columns with clashing names."""
    texts = [prose(i) for i in range(120)] + [" ".join([f"BUY{i}!!"] * 80) for i in range(60)]
    rows = [*enumerate(texts), (200, texts[3]), (201, texts[4].replace(texts[4].split()[60], "changed", 1)),
            (202, f"{prose(202)} {ITEM} {prose(203)}"), (203, None), (204, ""), (205, " ".join(prose(i) for i in range(1000, 1300))),
            (None, prose(206)), (207, prose(207)), (207, prose(207))]
    frames = {
        "documents": spark.createDataFrame([(i, t, None if i == 5 else "en", None, 1, 0.5, "x") for i, t in rows], COLUMNS),
        "labels": spark.createDataFrame([(i, int(i < 120), None) for i in range(180)] + [(None, 1, 0), (7, None, 0)],
                                        "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, ITEM), (2, None), (None, "")], "item_id long, text string"),
    }
    return frames, scratch


def write(frames, folder):
    for name, frame in frames.items():
        frame.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_every_stage_drops_what_it_should_and_nothing_else(spark, tables):
    frames, folder = tables
    write(frames, folder)
    docs, dropped = frames["documents"], []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        before, after = (collections.Counter(r.doc_id for r in d.select("doc_id").collect()) for d in (docs, kept))
        assert not after - before
        dropped.append(set(before - after))
        docs = spark.createDataFrame(kept.collect(), COLUMNS)
    quality, rules, copies, leaks = dropped
    assert set(range(120, 180)) <= quality and not quality & {*range(120), 200, 201, 202, 205, 207, None}
    assert (quality | rules) - set(range(120, 180)) == {203, 204}
    assert copies == {200, 201, 207} and leaks == {202}

    packed = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert ids == {*range(120), 205, 207, None}


def test_rows_are_dropped_by_their_own_text(spark):
    """Rows without an id, and good and bad rows under one id."""
    a, b, short = prose(1), prose(2), "too short"
    docs = spark.createDataFrame([(1, a), (1, short), (None, a), (None, short), (None, b), (2, b), (2, b), (2, a), (None, prose(3))],
                                 "doc_id long, text string").selectExpr("*", "'en' as lang")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = lambda d: collections.Counter((r.doc_id, r.text) for r in d.collect())
    passing = quality_rules.keep_passing(docs, labels, Workspace(spark, "test"))
    assert rows(passing) == rows(docs.where(f"text != '{short}'"))
    assert rows(ngram_join.keep_one_per_group(passing, Workspace(spark, "test"))) == {(1, a): 1, (2, b): 1, (None, prose(3)): 1}


def test_empty_tables_give_no_sequences(spark, tables):
    frames, folder = tables
    assert corpus_pipeline.run(spark, write({n: f.limit(0) for n, f in frames.items()}, folder)).count() == 0
