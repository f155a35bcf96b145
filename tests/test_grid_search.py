"""The grid search: side-by-side fits, and features shared between grid points."""

import threading

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, Evaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from sentiflow.operators import features as fx
from sentiflow.operators import training as tr
from sentiflow.operators.forests import cut_forest


def _texts(spark):
    rows = [(i, i % 2, f"word{i % 7} {'good' if i % 2 and i % 3 else 'bad'} word{i % 5}") for i in range(80)]
    return tr.with_folds(spark.createDataFrame(rows, "id long, label int, text string"), tr.TrainingSettings()).coalesce(1).persist()


def _search():
    hashing, model = fx.hashing_tf(100), LogisticRegression(maxIter=3)
    grid = ParamGridBuilder().addGrid(model.regParam, [0.1, 0.01]).addGrid(hashing.numFeatures, [4, 50]).build()
    return Pipeline(stages=[fx.tokenizer(), hashing, model]), grid


class OwnProperty(Evaluator):
    """1 if a Spark property set by a thread is still its own after another thread has set it too."""

    def __init__(self, context):
        super().__init__()
        self.context, self.meeting = context, threading.Barrier(2, timeout=60)

    def _evaluate(self, dataset):
        name = str(threading.get_ident())
        self.context.setLocalProperty("test.owner", name)
        self.meeting.wait()
        kept = self.context.getLocalProperty("test.owner") == name
        self.meeting.wait()
        return float(kept)


def test_fits_side_by_side_do_not_share_spark_properties(spark):
    estimator, grid = _search()
    search = tr.cross_validator(estimator, grid, OwnProperty(spark.sparkContext), tr.TrainingSettings(parallelism=2))
    assert search.fit(_texts(spark)).avgMetrics == [1.0] * 4


def test_shared_features_give_the_metrics_of_separate_fits(spark):
    estimator, grid = _search()
    frame = _texts(spark)
    found = tr.cross_validator(estimator, grid, BinaryClassificationEvaluator(), tr.TrainingSettings()).fit(frame)
    plain = CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=BinaryClassificationEvaluator(),
                           numFolds=2, foldCol="fold", parallelism=1).fit(frame)
    assert [round(m, 9) for m in found.avgMetrics] == [round(m, 9) for m in plain.avgMetrics]
    assert found.bestModel.stages[1].getNumFeatures() == plain.bestModel.stages[1].getNumFeatures()
    assert found.bestModel.stages[2].coefficients.toArray().round(9).tolist() == plain.bestModel.stages[2].coefficients.toArray().round(9).tolist()


def test_a_search_makes_features_once_per_setting_and_once_for_the_refit(spark):
    estimator, grid = _search()
    frame = _texts(spark)
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        made.add(1)
        return text

    watched = frame.withColumn("text", counted.asNondeterministic()("text"))
    tr.cross_validator(estimator, grid, BinaryClassificationEvaluator(), tr.TrainingSettings()).fit(watched)
    assert made.value == 3 * frame.count()


def _forest_search():
    hashing, forest = fx.hashing_tf(100), RandomForestClassifier(numTrees=6, seed=3)
    grid = (ParamGridBuilder().addGrid(forest.maxDepth, [1, 2, 5]).addGrid(forest.impurity, ["entropy", "gini"])
            .addGrid(hashing.numFeatures, [4, 50]).build())
    return Pipeline(stages=[fx.tokenizer(), hashing, forest]), grid


def _noisy_texts(spark):
    rows = [(i, int(i * 7919 % 13 < 6), " ".join(f"w{i * k * k % 31}" for k in range(1, 3 + i % 6))) for i in range(400)]
    return tr.with_folds(spark.createDataFrame(rows, "id long, label int, text string"), tr.TrainingSettings()).coalesce(1).persist()


def test_a_forest_cut_at_a_depth_is_the_one_grown_to_it(spark):
    rows = fx.hashing_tf(50).transform(fx.tokenizer().transform(_noisy_texts(spark)))
    grow = lambda depth: RandomForestClassifier(numTrees=6, seed=3, maxDepth=depth).fit(rows)
    trees = lambda forest: forest.toDebugString.split("\n", 1)[1]
    scores = lambda forest: [r.rawPrediction for r in forest.transform(rows).orderBy("id").collect()]
    deep = grow(6)
    for depth in (0, 1, 3, 5, 6):
        cut, grown = cut_forest(spark, deep, depth), grow(depth)
        assert trees(cut) == trees(grown)
        assert scores(cut) == scores(grown)
        assert cut.getMaxDepth() == depth


def test_points_that_differ_in_depth_share_a_fit_and_keep_their_metrics(spark, monkeypatch):
    estimator, grid = _forest_search()
    frame = _noisy_texts(spark)
    plain = CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=BinaryClassificationEvaluator(),
                           numFolds=2, foldCol="fold", parallelism=4).fit(frame)
    fits, fit = [], RandomForestClassifier._fit
    monkeypatch.setattr(RandomForestClassifier, "_fit", lambda self, rows: fits.append(self.getMaxDepth()) or fit(self, rows))
    found = tr.cross_validator(estimator, grid, BinaryClassificationEvaluator(), tr.TrainingSettings(parallelism=4)).fit(frame)
    assert [round(m, 9) for m in found.avgMetrics] == [round(m, 9) for m in plain.avgMetrics]
    assert found.bestModel.stages[2].toDebugString.split("\n", 1)[1] == plain.bestModel.stages[2].toDebugString.split("\n", 1)[1]
    # Two folds of two impurities and two widths, and the refit.
    assert len(fits) == 2 * 2 * 2 + 1


def test_fewer_fits_run_at_once_the_more_parts_each_reads(spark):
    cores = spark.sparkContext.defaultParallelism
    at_once = [tr.TrainingSettings().for_session(spark, tasks).parallelism for tasks in (1, 2 * cores, 100 * cores)]
    assert at_once == [max(2, cores), 2, 1]
    assert tr.TrainingSettings(parallelism=3).for_session(spark, 100 * cores).parallelism == 3
