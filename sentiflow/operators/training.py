"""The four classifiers, their grids, cross-validation and the training report.

Every model reads the column it is served with: the hashed-feature models
the raw ``text``, the Word2Vec model the cleaned ``words``.  Every model's
public ``prediction`` is a 0/1 label, also for the random forest, which
learns a label index internally; the decoding is a stage of the saved model,
so it survives a reload.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexerModel, Word2Vec
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.operators import features as fx
from sentiflow.operators.forests import cut_forest

log = logging.getLogger(__name__)

# Grids of the two tuned models.  Points are listed with the feature width
# varying fastest; the grid builder varies the parameter added last slowest,
# so the grids are added in reverse.
LR_NUM_FEATURES = [10, 100, 1000]
LR_REG_PARAMS = [0.1, 0.01]
RF_NUM_FEATURES = [10, 100, 1000]
RF_IMPURITIES = ["entropy", "gini"]
RF_MAX_DEPTHS = [5, 7]

MODEL_NAMES = ("svm_tf", "svm_w2v", "lr_cv", "rf_cv")


@dataclass
class TrainingSettings:
    """The models to fit, their hyper-parameters and sizes.

    The model defaults are those of the original jobs.  Unset sizes
    (``parallelism``, ``w2v_partitions``) follow the session, see
    :meth:`for_session`.
    """

    models: tuple[str, ...] = MODEL_NAMES
    seed: int = 20260302
    num_folds: int = 2
    parallelism: int | None = None
    svm_tf_features: int = 100
    svm_tf_max_iter: int = 10
    svm_tf_reg_param: float = 0.1
    lr_max_iter: int = 10
    rf_num_trees: int = 20
    w2v_vector_size: int = 3
    w2v_min_count: int = 0
    w2v_window: int = 5
    w2v_partitions: int = 8
    lr_grid: dict = field(default_factory=lambda: {"num_features": LR_NUM_FEATURES,
                                                   "reg_param": LR_REG_PARAMS})
    rf_grid: dict = field(default_factory=lambda: {"num_features": RF_NUM_FEATURES,
                                                   "impurity": RF_IMPURITIES,
                                                   "max_depth": RF_MAX_DEPTHS})

    def for_session(self, spark: SparkSession, tasks: int) -> "TrainingSettings":
        """Run up to one grid fit per core at once (at least two), unless set; this changes no result.

        ``tasks`` is the number of parts that each fit reads.  The more there
        are, the fewer fits it takes to keep the cores busy, and each holds
        its own copy of the rows in memory.
        """
        cores = spark.sparkContext.defaultParallelism
        return replace(self, parallelism=self.parallelism or max(1, min(max(2, cores), 4 * cores // tasks)))


def to_label_prediction() -> SQLTransformer:
    """Final stage: expose the decoded label as the double ``prediction``."""
    return SQLTransformer(statement="SELECT *, CAST(predicted_label AS DOUBLE) AS prediction FROM __THIS__")


def svm_tf_estimator(s: TrainingSettings) -> Pipeline:
    """Linear SVM on hashed term counts of the raw text."""
    return Pipeline(stages=[
        fx.tokenizer("text", "tokens"),
        fx.hashing_tf(s.svm_tf_features, "tokens", "features"),
        LinearSVC(maxIter=s.svm_tf_max_iter, regParam=s.svm_tf_reg_param),
    ])


def word2vec(s: TrainingSettings) -> Word2Vec:
    """3-wide word vectors of the cleaned words; every word is kept by default.

    Training is spread over a fixed number of tasks, ``w2v_partitions``, as
    the vectors depend on it, so the corpus never passes through a
    single task.  The vocabulary itself (one entry per distinct word) is
    gathered on the driver by Spark's implementation; raise
    ``w2v_min_count`` to bound it on very large corpora.
    """
    return Word2Vec(vectorSize=s.w2v_vector_size, minCount=s.w2v_min_count, windowSize=s.w2v_window,
                    numPartitions=s.w2v_partitions, seed=s.seed, inputCol="words", outputCol="features")


def svm_w2v_estimator(s: TrainingSettings) -> Pipeline:
    """Mean word vector of the cleaned words, then a default linear SVM."""
    return Pipeline(stages=[word2vec(s), LinearSVC()])


def lr_cv_estimator(s: TrainingSettings) -> CrossValidator:
    """Logistic regression on hashed raw-text counts, tuned by k-fold grid search."""
    hashing = fx.hashing_tf(100, "tokens", "features")
    lr = LogisticRegression(maxIter=s.lr_max_iter)
    pipeline = Pipeline(stages=[fx.tokenizer("text", "tokens"), hashing, lr])
    grid = (ParamGridBuilder()
            .addGrid(lr.regParam, s.lr_grid["reg_param"])
            .addGrid(hashing.numFeatures, s.lr_grid["num_features"])
            .build())
    return cross_validator(pipeline, grid, BinaryClassificationEvaluator(), s)


def rf_cv_estimator(s: TrainingSettings, indexer: StringIndexerModel) -> CrossValidator:
    """Random forest on hashed raw-text counts, tuned by k-fold grid search.

    The forest learns ``label_index`` (most frequent label first) and is
    scored against that same index, whose raw scores it produces, so the
    area under ROC has the true orientation.  The predicted index is decoded
    back to the label.
    """
    hashing = fx.hashing_tf(100, "tokens", "features")
    rf = RandomForestClassifier(labelCol="label_index", predictionCol="index_prediction",
                                numTrees=s.rf_num_trees, seed=s.seed)
    pipeline = Pipeline(stages=[
        indexer,
        fx.tokenizer("text", "tokens"),
        hashing,
        rf,
        IndexToString(inputCol="index_prediction", outputCol="predicted_label", labels=indexer.labels),
        to_label_prediction(),
    ])
    grid = (ParamGridBuilder()
            .addGrid(rf.maxDepth, s.rf_grid["max_depth"])
            .addGrid(rf.impurity, s.rf_grid["impurity"])
            .addGrid(hashing.numFeatures, s.rf_grid["num_features"])
            .build())
    evaluator = BinaryClassificationEvaluator(labelCol="label_index")
    return cross_validator(pipeline, grid, evaluator, s)


class GridSearch(CrossValidator):
    """k-fold grid search that makes each set of features once.

    Grid points that share the settings of a pipeline's first transformers,
    such as hashing, also share their output, which is kept while these points
    are fitted and scored, and again while the best point is refitted.  Points that differ only in the depth of a random forest
    share a fit, the deepest, which is cut for the others.  Folds come from ``foldCol``.  Up to ``parallelism``
    fits run at once, as each is a series of small jobs.
    """

    def _fit(self, dataset: DataFrame) -> CrossValidatorModel:
        estimator, points, evaluator = self.getEstimator(), self.getEstimatorParamMaps(), self.getEvaluator()
        stages = estimator.getStages() if isinstance(estimator, Pipeline) else [estimator]
        first = next((i for i, stage in enumerate(stages) if not isinstance(stage, Transformer)), len(stages))
        makers, learner = stages[:first], Pipeline(stages=stages[first:])
        settings = " ".join(str(value) for part in (*learner.getStages(), evaluator) for value in part.extractParamMap().values())
        settings += " ".join(str(value) for point in points for value in point.values())
        groups = {}
        for i, point in enumerate(points):
            shared = {p: v for p, v in point.items() if any(p.parent == maker.uid for maker in makers)}
            groups.setdefault(repr(sorted((str(p), v) for p, v in shared.items())), (shared, []))[1].append(i)

        def features(shared: dict) -> DataFrame:
            made = PipelineModel(makers).transform(dataset, shared)
            return made.select(*(c for c in made.columns if c in settings or c == self.getFoldCol())).persist()

        forest = next((stage for stage in learner.getStages() if isinstance(stage, RandomForestClassifier)), None)

        def depth(i: int) -> int:
            return points[i].get(forest.maxDepth, forest.getMaxDepth()) if forest else 0

        def alike(members: list[int]) -> list[list[int]]:
            """Points with the same settings but for the depth of the forest, the deepest first."""
            found = {}
            for i in members:
                others = sorted((str(p), v) for p, v in points[i].items() if not forest or p != forest.maxDepth)
                found.setdefault(repr(others), []).append(i)
            return [sorted(same, key=depth, reverse=True) for same in found.values()]

        def cut(model: PipelineModel, max_depth: int) -> PipelineModel:
            return PipelineModel([cut_forest(dataset.sparkSession, stage, max_depth) if isinstance(stage, RandomForestClassificationModel)
                                  else stage for stage in model.stages])

        folds = self.getNumFolds()
        metrics = np.zeros((folds, len(points)))
        for shared, members in groups.values():
            made = features(shared)

            def score(fold: int, same: list[int]) -> None:
                is_held_out = F.col(self.getFoldCol()) == fold
                deepest = learner.fit(made.where(~is_held_out), points[same[0]])
                for i in same:
                    model = deepest if depth(i) == depth(same[0]) else cut(deepest, depth(i))
                    metrics[fold, i] = evaluator.evaluate(model.transform(made.where(is_held_out), points[i]))

            try:
                with ThreadPoolExecutor(max_workers=self.getParallelism(), thread_name_prefix="grid") as pool:
                    # Each fit has its own copy of the thread's Spark properties, which running queries change.
                    fits = [pool.submit(inheritable_thread_target(dataset.sparkSession)(score), fold, same)
                            for fold in range(folds) for same in alike(members)]
                    for fit in fits:
                        fit.result()
            finally:
                made.unpersist()
        means = metrics.mean(axis=0)
        best = int(np.argmax(means) if evaluator.isLargerBetter() else np.argmin(means))
        made = features(next(shared for shared, members in groups.values() if best in members))
        try:
            fitted = learner.fit(made, points[best]).stages
        finally:
            made.unpersist()
        best_model = PipelineModel([maker.copy(points[best]) for maker in makers] + fitted) if isinstance(estimator, Pipeline) else fitted[0]
        return self._copyValues(CrossValidatorModel(best_model, list(means), None, list(metrics.std(axis=0))))


def cross_validator(estimator, grid, evaluator, s: TrainingSettings) -> CrossValidator:
    """k-fold grid search on the ``fold`` column, refitting the best point on all rows.

    The metrics and the chosen point do not depend on how many points are
    fitted at once.
    """
    return GridSearch(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator, numFolds=s.num_folds,
                      parallelism=s.parallelism or 2, seed=s.seed, foldCol="fold")


def with_folds(df: DataFrame, s: TrainingSettings, id_col: str = "id") -> DataFrame:
    """Assign each row a fold from a hash of its id and the seed.

    The split is repeatable however the rows are partitioned, and repeated
    rows land in the same fold.
    """
    fold = F.pmod(F.xxhash64(F.lit(s.seed), F.col(id_col)), F.lit(s.num_folds)).cast("int")
    return df.withColumn("fold", fold)


GRID_SCHEMA = T.StructType([
    T.StructField("grid_index", T.IntegerType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("avg_metric", T.DoubleType()),
    T.StructField("std_metric", T.DoubleType()),
    T.StructField("chosen", T.BooleanType()),
])


def grid_table(spark: SparkSession, cv_model: CrossValidatorModel) -> DataFrame:
    """One row per grid point of a fitted search: its settings and mean metric.

    ``params`` maps each tuned parameter's name to its value as text;
    ``chosen`` marks the first point with the best mean, the one the search
    refits.  The table has one row per grid point, so it is built on the
    driver from the model's own summary.
    """
    metrics = [float(m) for m in cv_model.avgMetrics]
    stds = list(getattr(cv_model, "stdMetrics", None) or [None] * len(metrics))
    sign = 1 if cv_model.getEvaluator().isLargerBetter() else -1
    best = max(range(len(metrics)), key=lambda i: (sign * metrics[i], -i))
    rows = []
    for i, point in enumerate(cv_model.getEstimatorParamMaps()):
        params = {p.name: str(v) for p, v in point.items()}
        rows.append((i, params, metrics[i], None if stds[i] is None else float(stds[i]), i == best))
    return spark.createDataFrame(rows, GRID_SCHEMA)


#: Rows of the training frame that a task reads when a model is fitted; short texts, so about 20 MB.
ROWS_PER_TASK = 100_000


def tasks_to_read(frame: DataFrame) -> int:
    """The number of even parts to deal a training frame out into, whatever its files look like: dozens of fits read it."""
    return 1 + frame.count() // ROWS_PER_TASK


@dataclass
class TrainedModels:
    """Fitted models by name, the forest's label indexer and the grid tables."""

    models: dict
    indexer: StringIndexerModel | None
    grids: dict


def fit_models(training: DataFrame, s: TrainingSettings | None = None) -> TrainedModels:
    """Fit the classifiers that the settings name, by default all four, on a training frame (``id, label, text, words``)."""
    spark, tasks = training.sparkSession, tasks_to_read(training)
    s = (s or TrainingSettings()).for_session(spark, tasks)
    frame = with_folds(training, s).select("id", "label", "text", "words", "fold").repartition(tasks, "id").persist()
    try:
        indexer = fx.fit_label_indexer(frame, "label", "label_index") if "rf_cv" in s.models else None
        makers = {"svm_tf": svm_tf_estimator, "svm_w2v": svm_w2v_estimator,
                  "lr_cv": lr_cv_estimator, "rf_cv": lambda s: rf_cv_estimator(s, indexer)}
        models = fit_side_by_side({name: makers[name](s) for name in s.models}, frame)
    finally:
        frame.unpersist()
    grids = {name: grid_table(spark, model) for name, model in models.items() if isinstance(model, CrossValidatorModel)}
    return TrainedModels(models=models, indexer=indexer, grids=grids)


def fit_side_by_side(estimators: dict, frame: DataFrame) -> dict:
    """Fit independent estimators on the same frame from concurrent driver threads.

    The models do not depend on each other and each fit is a series of small
    jobs, so submitting them together lets the scheduler fill the cores with
    the tasks of all of them.  Every fit is seeded and the frame is cached
    before they start, so running them together changes when their jobs run,
    not what they compute.
    """
    def fit(name):
        log.info("fitting %s", name)
        return estimators[name].fit(frame)

    with ThreadPoolExecutor(max_workers=len(estimators), thread_name_prefix="fit") as pool:
        futures = {name: pool.submit(fit, name) for name in estimators}
        return {name: future.result() for name, future in futures.items()}


def servable(model):
    """The transformer that scores rows: a tuned model serves its best model."""
    return model.bestModel if isinstance(model, CrossValidatorModel) else model


def model_class(model) -> str:
    """The JVM class name a saved copy of ``model`` records."""
    if isinstance(model, CrossValidatorModel):
        return "org.apache.spark.ml.tuning.CrossValidatorModel"
    if isinstance(model, PipelineModel):
        return "org.apache.spark.ml.PipelineModel"
    return model._java_obj.getClass().getName()
