"""Helpers for running streaming queries and deduplicating their input."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskloom.runtime import is_local

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Deduplication state never expires, so store it in RocksDB rather than on the heap and upload only the changelog.
# Row count tracking is disabled because it costs an extra lookup per key.
STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``. No watermark is set, so duplicates are dropped however late they arrive.

    Streaming ``dropDuplicates`` has no partial aggregation, so all duplicates of a hot key would go to one task.
    Each Arrow batch is deduplicated first to reduce this skew.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def create_foreach_batch_writer(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Create a ``foreachBatch`` writer. ``write_batch`` must be idempotent, because a batch ID may be replayed."""
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )


def create_parquet_writer(
    stream_df: DataFrame, path: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Create a writer that appends to a Parquet directory using Spark's built-in exactly-once file sink."""
    return stream_df.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint_dir
    )


def run_streams(
    spark: SparkSession, *writers: DataStreamWriter, every: str | None = None
) -> None:
    """Process all available input and stop, or keep running at the trigger interval ``every``, such as ``"1 minute"``.

    If one query fails, the others are stopped and its exception is raised.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    started_queries = []
    try:
        with _apply_state_store_defaults(spark):
            for writer in writers:
                started_queries.append(writer.trigger(**trigger).start())
        active_queries = started_queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in started_queries:
            query.stop()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies the session config when it starts."""
    defaults = dict(STATE_STORE_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 state stores is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
