"""The Train program and the queries that inspect what it fitted.

Training is the expensive step, so its models are saved in one lasting folder
per corpus, with a record of the files they were fitted to.  Every query that
needs fitted models loads them from there, also in a later process, and
trains only when the record is missing or a file has changed.  Telling that
takes a listing of the files; none of their rows is read.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators import features as fx
from sentiflow.operators import frames as fr
from sentiflow.operators import models as md
from sentiflow.operators import training as tr
from sentiflow.session import new_run_dir, work_root
from sentiflow.sources import tables as tb

RECORD_SCHEMA = "corpus string, out_dir string"


@dataclass
class TrainingRun:
    """Saved models and what else a run of the Train program wrote."""

    out_dir: str
    models_root: str
    models: dict
    training: DataFrame

    def grid(self, name: str) -> DataFrame:
        """The grid points of a tuned model with their mean metrics."""
        return self.training.sparkSession.read.parquet(f"{self.out_dir}/grids/{name}")

    def word_vectors(self) -> DataFrame:
        """``word, vector`` for every word that the word-vector model learned."""
        return self.training.sparkSession.read.parquet(f"{self.out_dir}/word_vectors")


# Loaded models by (application, models folder, run), so that a process loads each set once.
_LOADED: dict[tuple[str, str, str], dict] = {}


def models_folder(spark: SparkSession, tables_dir: str) -> str:
    """The lasting folder of the models fitted to the corpus of a tables folder."""
    name = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/sentiflow/models/{name}"


def corpus_fingerprint(spark: SparkSession, path: str, settings: tr.TrainingSettings | None = None) -> str:
    """Changes with the paths, sizes and times of the files at ``path`` and with the settings.  Reads no file."""
    facts = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)")
    files, total = spark.read.format("binaryFile").load(path).agg(F.count(F.lit(1)), F.sum(facts)).first()
    return f"{files} files, hash {total}, {settings or tr.TrainingSettings()}"


def _write_record(spark: SparkSession, models_root: str, corpus: str | None, out_dir: str) -> None:
    record = spark.createDataFrame([(corpus, out_dir)], RECORD_SCHEMA)
    record.coalesce(1).write.mode("overwrite").parquet(f"{models_root}-record")


def _read_record(spark: SparkSession, models_root: str):
    try:
        return spark.read.schema(RECORD_SCHEMA).parquet(f"{models_root}-record").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def valid_frame(corpus: DataFrame, out_dir: str) -> DataFrame:
    """Validate ``id, label, text``, quarantine rejected rows with a reason and return the training frame, not yet computed."""
    valid, rejected = fr.split_valid(corpus, "label", "text")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return fr.prepare_training_frame(valid)


def training_frame(corpus: DataFrame, out_dir: str) -> DataFrame:
    """The training frame of :func:`valid_frame`, written and read back."""
    valid_frame(corpus, out_dir).write.mode("overwrite").parquet(f"{out_dir}/training")
    return corpus.sparkSession.read.parquet(f"{out_dir}/training")


def run_training(corpus: DataFrame, path: str, models_root: str, settings: tr.TrainingSettings | None = None) -> TrainingRun:
    """Fit the classifiers to ``id, label, text``, read from ``path``, and save them by name under ``models_root``.

    These are all four unless the settings name fewer.  Earlier models there are overwritten.  The record of the corpus is blanked
    first and written last, so a run that stops midway leaves no models that
    pass for complete.  The training frame, the word vectors and the grid and
    training reports go to a fresh folder.
    """
    spark = corpus.sparkSession
    out_dir = new_run_dir(spark, "train")
    fingerprint = corpus_fingerprint(spark, path, settings)
    training = training_frame(corpus, out_dir)
    trained = tr.fit_models(training, settings)
    _write_record(spark, models_root, None, out_dir)
    md.save_models(trained.models, models_root)
    for name, grid in trained.grids.items():
        grid.withColumn("model", F.lit(name)).write.mode("overwrite").parquet(f"{out_dir}/grids/{name}")
    if "svm_w2v" in trained.models:
        fx.word_vectors(trained.models["svm_w2v"].stages[0]).write.mode("overwrite").parquet(f"{out_dir}/word_vectors")
    md.report_by_model(training, trained.models).write.mode("overwrite").parquet(f"{out_dir}/report")
    _write_record(spark, models_root, fingerprint, out_dir)
    return TrainingRun(out_dir, models_root, trained.models, training)


def load_saved_models(spark: SparkSession, models_root: str, classes: dict[str, str] | None = None) -> dict:
    """The models of the last complete run under ``models_root``; never trains.

    Each is loaded by its class, from ``classes`` or else from its own metadata.
    """
    record = _read_record(spark, models_root)
    if record is None or record.corpus is None:
        raise FileNotFoundError(f"no complete set of models in {models_root}")
    key = (spark.sparkContext.applicationId, models_root, record.out_dir)
    if key not in _LOADED:
        saved = md.catalog_classes(md.saved_model_metadata(spark, models_root))
        missing = set(saved) - set(classes or saved)
        if missing:
            raise ValueError(f"no metadata for models {sorted(missing)}")
        _LOADED[key] = md.load_models(models_root, {name: (classes or saved)[name] for name in saved})
    return _LOADED[key]


def training_run(spark: SparkSession, tables_dir: str, only: str | None = None) -> TrainingRun:
    """The saved models of the corpus in ``tables_dir``, trained first if they are missing or out of date.

    If just one model is needed, name it in ``only``: without a current full
    set, that model is trained and saved in a folder of its own.
    """
    path, root = tb.table_path(tables_dir, "train_corpus"), models_folder(spark, tables_dir)
    places = [(root, tr.TrainingSettings())]
    if only:
        places.append((f"{root}-{only}", tr.TrainingSettings(models=(only,))))
    for root, settings in places:
        record = _read_record(spark, root)
        if record is not None and record.corpus == corpus_fingerprint(spark, path, settings):
            break
    else:
        _train_tables(spark, tables_dir, root, settings)
        record = _read_record(spark, root)
    classes = md.catalog_classes(tb.read_model_meta(spark, tables_dir))
    return TrainingRun(record.out_dir, root, load_saved_models(spark, root, classes),
                       spark.read.parquet(f"{record.out_dir}/training"))


def _train_tables(spark: SparkSession, tables_dir: str, root: str, settings: tr.TrainingSettings | None = None) -> TrainingRun:
    corpus = tb.as_corpus(tb.read_train_corpus(spark, tables_dir))
    return run_training(corpus, tb.table_path(tables_dir, "train_corpus"), root, settings)


def train_and_save_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train program: per-model confusion counts and metrics on the training rows."""
    run = _train_tables(spark, tables_dir, models_folder(spark, tables_dir))
    return spark.read.parquet(f"{run.out_dir}/report")


def _training_predictions(run: TrainingRun, name: str) -> DataFrame:
    scored = md.add_predictions(run.training, {name: run.models[name]}, {name: "prediction"})
    return scored.select(F.col("id").alias("item_id"), "label", "prediction")


def train_svm_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-row predictions of the linear SVM on hashed raw-text counts."""
    return _training_predictions(training_run(spark, tables_dir, only="svm_tf"), "svm_tf")


def train_svm_word2vec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-row predictions of the linear SVM on mean word vectors."""
    return _training_predictions(training_run(spark, tables_dir, only="svm_w2v"), "svm_w2v")


def train_logistic_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grid point of the logistic-regression search with its mean held-out AUC."""
    grid = training_run(spark, tables_dir, only="lr_cv").grid("lr_cv")
    return grid.select(F.col("params")["numFeatures"].cast("int").alias("num_features"),
                       F.col("params")["regParam"].cast("double").alias("reg_param"),
                       F.col("avg_metric").alias("avg_auc"), "chosen")


def train_random_forest_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grid point of the random-forest search with its mean held-out AUC."""
    grid = training_run(spark, tables_dir, only="rf_cv").grid("rf_cv")
    return grid.select(F.col("params")["numFeatures"].cast("int").alias("num_features"),
                       F.col("params")["impurity"].alias("impurity"),
                       F.col("params")["maxDepth"].cast("int").alias("max_depth"),
                       F.col("avg_metric").alias("avg_auc"), "chosen")


def cross_validate_grid(spark: SparkSession, tables_dir: str, estimator=None, grid=None,
                        evaluator=None, settings: tr.TrainingSettings | None = None) -> DataFrame:
    """Generic k-fold grid search over any estimator, grid and metric.

    The best point is refitted on all rows and saved; the result has one row
    per grid point.  By default it tunes a linear SVM on hashed raw-text
    counts over feature width and regularisation.  Texts are cleaned only if
    the estimator reads them cleaned.
    """
    s = settings or tr.TrainingSettings()
    out_dir = new_run_dir(spark, "cross_validate_grid")
    corpus = tb.as_corpus(tb.read_train_corpus(spark, tables_dir))
    training = tr.with_folds(valid_frame(corpus, out_dir), s)
    tasks = tr.tasks_to_read(training)
    s, training = s.for_session(spark, tasks), training.repartition(tasks, "id")
    if estimator is None:
        hashing = fx.hashing_tf(100, "tokens", "features")
        svm = LinearSVC(maxIter=10)
        estimator = Pipeline(stages=[fx.tokenizer("text", "tokens"), hashing, svm])
        grid = (ParamGridBuilder().addGrid(hashing.numFeatures, [100, 1000])
                .addGrid(svm.regParam, [0.1, 0.01]).build())
    evaluator = evaluator or BinaryClassificationEvaluator()
    fitted = tr.cross_validator(estimator, grid, evaluator, s).fit(training)
    fitted.write().overwrite().save(f"{out_dir}/model")
    return tr.grid_table(spark, fitted)


def fit_word2vec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learned 3-wide vector of every distinct cleaned training word."""
    return training_run(spark, tables_dir, only="svm_w2v").word_vectors()


def embed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training text as the mean of its words' learned vectors."""
    run = training_run(spark, tables_dir, only="svm_w2v")
    embedded = fx.mean_word_vectors(run.training.select("id", "words"), run.word_vectors(), tr.TrainingSettings().w2v_vector_size)
    return embedded.select(F.col("id").alias("item_id"), "features")
