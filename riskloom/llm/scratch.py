"""Intermediate tables stored as Parquet in the shared directory, so they survive executor loss.

Spark has size statistics for a stored table, so it only broadcasts small ones. For larger ones it can split skewed
join keys across tasks, which it cannot do when joining directly with an aggregate.
"""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import get_shared_dir

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**20


class ScratchDirectory:
    """A temporary directory of tables, deleted when its ``with`` block exits or else when the application ends."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._system.delete(self._location, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet, clean up its shuffle files, and read it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with _override_conf(self._spark, SHUFFLE_CLEANUP_SETTING, "true"):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` until the application ends, so callers can still read it after an operator returns."""
    return ScratchDirectory(df.sparkSession).store(df)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to about ``BATCH_BYTES`` for actions run in this context. Larger rows are not split.

    By default, text fills batches of 64 MB. Each running task holds several copies of its batch off-heap, where
    Spark can neither track nor spill them.
    """
    return _override_conf(spark, BATCH_BYTES_SETTING, str(BATCH_BYTES))


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
