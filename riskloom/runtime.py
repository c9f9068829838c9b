"""Spark session helpers for shared scratch space, checkpointing, bounded collects and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.errors import SettingsError, SizeLimitError

T = TypeVar("T")

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
CONCURRENT_ACTIONS = 8


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder that goes when Python ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        if not configured_dir and not is_local(spark):
            raise SettingsError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or _get_temp_dir().name)
    return sc.getCheckpointDir()


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="riskloom-", ignore_cleanup_errors=True)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    # Checkpointing loses partitioning metadata. Declaring a single partition with coalesce(1) avoids later shuffles.
    return (
        checkpointed_df.coalesce(1)
        if partition_count(checkpointed_df) == 1
        else checkpointed_df
    )


def release_shuffles(frame: DataFrame) -> None:
    """Remove the shuffle files of a just-computed DataFrame, except those that cached data depends on."""
    frame.rdd.cleanShuffleDependencies(blocking=True)


def partition_count(frame: DataFrame) -> int:
    """Return the number of partitions of a DataFrame whose plan has no shuffle."""
    return frame.rdd.getNumPartitions()


def spread(frame: DataFrame, key: str, max_partitions: int) -> DataFrame:
    """Repartition by ``key`` to use idle cores when ``frame`` has too few partitions.

    Spark sizes tasks by bytes, which gives compute-heavy work too little parallelism.
    """
    num_partitions = min(
        max_partitions, frame.sparkSession.sparkContext.defaultParallelism
    )
    return (
        frame.repartition(num_partitions, key)
        if num_partitions > 1 and num_partitions >= 2 * partition_count(frame)
        else frame
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise ``SizeLimitError`` rather than truncate if the count exceeds ``limit``."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise SizeLimitError(
            f"Expected at most {limit:,} {description}, but there are more."
        )
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame. Using Arrow embeds the rows in the query plan and avoids starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
