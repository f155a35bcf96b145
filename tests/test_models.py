"""Classifiers on a separable made-up corpus where label 1 is the majority.

With 70% of rows labelled 1, the forest's label index is the reverse of the
label, so these tests catch an inverted forest or an undecoded prediction.
"""

import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from sentiflow.operators import features as fx
from sentiflow.operators import frames as fr
from sentiflow.operators import models as md
from sentiflow.operators import training as tr

GOOD = ["sunny", "happy", "great", "lovely", "awesome", "win", "bright", "smile"]
BAD = ["rainy", "sad", "awful", "broken", "terrible", "lose", "gloomy", "frown"]


def made_up_corpus(spark, n=200):
    rng = random.Random(11)
    rows = []
    for i in range(n):
        label = 1 if i % 10 < 7 else 0
        words = rng.choices(GOOD if label else BAD, k=rng.randint(3, 8))
        rows.append((i, label, " ".join(words) + (" @someone" if i % 3 == 0 else "")))
    return spark.createDataFrame(rows, "id long, label int, text string")


@pytest.fixture(scope="module")
def fitted(spark):
    frame = fr.prepare_training_frame(made_up_corpus(spark)).persist()
    trained = tr.fit_models(frame, tr.TrainingSettings())
    yield frame, trained
    frame.unpersist()


def test_hashed_models_beat_the_majority_rate(fitted):
    frame, trained = fitted
    report = {r.model: r for r in md.report_by_model(frame, trained.models).collect()}
    assert set(report) == set(tr.MODEL_NAMES)
    for name in ("svm_tf", "lr_cv", "rf_cv"):
        assert report[name].accuracy > 0.7, name
    for row in report.values():
        assert row.tp + row.tn + row.fp + row.fn == frame.count()


def test_forest_predicts_labels_not_indices(fitted):
    frame, trained = fitted
    assert trained.indexer.labels == ["1", "0"]
    scored = md.add_predictions(frame, {"rf_cv": trained.models["rf_cv"]})
    agree = scored.where(F.col("prediction__rf_cv") == F.col("label")).count()
    assert agree / frame.count() > 0.9


def test_grids_cover_every_point_and_choose_one(spark, fitted):
    _, trained = fitted
    lr = trained.grids["lr_cv"].collect()
    rf = trained.grids["rf_cv"].collect()
    assert len(lr) == 6 and len(rf) == 12
    assert sum(r.chosen for r in lr) == 1 and sum(r.chosen for r in rf) == 1
    assert all(0.0 <= r.avg_metric <= 1.0 for r in lr + rf)
    assert max(r.avg_metric for r in rf) > 0.5
    best = max(rf, key=lambda r: (r.avg_metric, -r.grid_index))
    assert best.chosen
    assert [r.params["numFeatures"] for r in lr[:3]] == ["10", "100", "1000"]


def test_word_vectors_cover_the_vocabulary(fitted):
    frame, trained = fitted
    w2v = trained.models["svm_w2v"].stages[0]
    vocab = {r.word for r in frame.select(F.explode("words").alias("word")).distinct().collect()}
    vectors = w2v.getVectors().collect()
    assert {r.word for r in vectors} == vocab
    assert all(len(r.vector) == 3 for r in vectors)


def test_agreement_histogram_matches_brute_force(spark):
    rows = [(1, 1, 1), (0, 0, 0), (1, 0, None), (None, None, None), (1, 1, 0), (0, 1, 1), (1, 1, 1)]
    frame = spark.createDataFrame(rows, "a int, b int, c int")
    got = {r.positive_models: (r.lines, r.share)
           for r in md.agreement_histogram(frame, ["a", "b", "c"]).collect()}
    want = {k: 0 for k in range(4)}
    for row in rows:
        want[sum(1 for v in row if v == 1)] += 1
    assert {k: v[0] for k, v in got.items()} == want
    assert all(abs(share - want[k] / len(rows)) < 1e-12 for k, (_, share) in got.items())


def test_agreement_histogram_of_no_rows_has_null_shares(spark):
    frame = spark.createDataFrame([], "a int, b int")
    got = sorted(tuple(r) for r in md.agreement_histogram(frame, ["a", "b"]).collect())
    assert got == [(0, 0, None), (1, 0, None), (2, 0, None)]


def test_document_vector_is_the_mean_of_its_word_vectors(spark, fitted):
    frame, trained = fitted
    w2v = trained.models["svm_w2v"].stages[0]
    vectors = {r.word: r.vector for r in fx.word_vectors(w2v).collect()}
    # Odd rows: a word the model never saw (adds zero but counts), and no words at all.
    odd = spark.createDataFrame([(900, ["sunny", "neverseenword"]), (901, [])], "id long, words array<string>")
    rows = frame.select("id", "words").unionByName(odd)
    embedded = w2v.transform(rows).select("id", "words", vector_to_array("features").alias("v")).collect()
    assert len(embedded) == frame.count() + 2
    for r in embedded:
        expected = [0.0] * 3
        for word in r.words:
            for k, x in enumerate(vectors.get(word, [0.0] * 3)):
                expected[k] += x / len(r.words)
        assert r.v == pytest.approx(expected, abs=1e-6), r.id


def test_vectors_by_join_equal_the_models(spark, fitted):
    frame, trained = fitted
    w2v = trained.models["svm_w2v"].stages[0]
    odd = spark.createDataFrame([(900, ["sunny", "neverseenword", "sunny"]), (900, ["sad"]), (900, ["sad"]), (901, []), (None, ["", "sad"])],
                                "id long, words array<string>")
    rows = frame.select("id", "words").unionByName(odd)
    order = lambda found: sorted((str(r.id), r.words, r.v) for r in found.collect())
    expected = order(w2v.transform(rows).select("id", "words", vector_to_array("features").alias("v")))
    found = order(fx.mean_word_vectors(rows, fx.word_vectors(w2v), 3).withColumnRenamed("features", "v"))
    assert [f[:2] for f in found] == [e[:2] for e in expected]
    assert all(f[2] == pytest.approx(e[2], abs=1e-6) for f, e in zip(found, expected, strict=True))


def test_report_counts_each_models_own_predictions(spark, fitted):
    frame, trained = fitted
    # Odd rows: one text labelled both ways, and an empty text.
    odd = fr.prepare_training_frame(spark.createDataFrame(
        [(950, 1, "happy sunny"), (951, 0, "happy sunny"), (952, 0, "")], "id long, label int, text string"))
    rows = frame.unionByName(odd)
    report = {r.model: r for r in md.report_by_model(rows, trained.models).collect()}
    for name, model in trained.models.items():
        scored = tr.servable(model).transform(rows).select("label", "prediction").collect()
        cells = {"tp": 0, "tn": 0, "fp": 0, "fn": 0}
        for r in scored:
            key = ("t" if r.prediction == r.label else "f") + ("p" if r.prediction == 1 else "n")
            cells[key] += 1
        got = report[name]
        assert (got.tp, got.tn, got.fp, got.fn) == (cells["tp"], cells["tn"], cells["fp"], cells["fn"]), name
        assert got.accuracy == pytest.approx((cells["tp"] + cells["tn"]) / len(scored))
