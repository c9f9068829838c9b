"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from riskloom.sources import versions
from tests.awkward_tables import generate_edge_case_tables
from tests.support import large_table_paths, write_tables

FIXED_TABLES = ("feature_catalog", "model_terms", "forest_nodes")
# Tests run many tiny jobs, for which the JVM's optimising JIT compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST, since results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.sql.shuffle.partitions", 8)
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory, at a scale factor large enough to train models."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_rows():
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_rows):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_rows, files=3)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, awkward_rows):
    """Return a data directory where all tables are empty except the feature catalog and stored models."""
    tables = {
        name: rows if name in FIXED_TABLES else []
        for name, rows in awkward_rows.items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def as_if_large(spark):
    with large_table_paths(spark):
        yield


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a context manager that interrupts a job after it writes an output but before it marks it as published."""

    def raise_interrupted(*_):
        raise InterruptedError

    @contextmanager
    def interrupt_publish():
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(versions, "mark_published", raise_interrupted)
            yield

    return interrupt_publish
