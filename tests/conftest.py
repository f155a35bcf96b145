"""Shared fixtures: one local session and the folder of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    from sentiflow.session import build_session
    checkpoints = tempfile.mkdtemp(prefix="sentiflow-test-")
    session = build_session("sentiflow-tests", master="local[*]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.checkpoint.dir": checkpoints,
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def tables_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tables_odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="sentiflow-run-")


@pytest.fixture()
def quick_fit(monkeypatch):
    """Fit only the plain SVM, and note each time that models are trained."""
    from sentiflow.operators import training as tr
    fits = []

    def fit(frame, settings=None):
        fits.append(frame.count())
        model = tr.svm_tf_estimator(tr.TrainingSettings()).fit(frame)
        return tr.TrainedModels(models={"svm_tf": model}, indexer=None, grids={})

    monkeypatch.setattr(tr, "fit_models", fit)
    return fits
