"""Publish and read tables and documents in Parquet, CSV, JSON and text formats."""

import json
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from riskloom.runtime import create_local_dataframe
from riskloom.sources import files
from riskloom.sources.versions import is_published, publishing, resolve_read_path

# Use RFC 4180 quoting and disable whitespace trimming so that any string round-trips.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Limit the file size, because a multiline CSV file is not splittable and is read by a single task.
_CSV_ROWS_PER_FILE = 2_000_000
_PARTITION_COLUMN = "part"
_BUCKET_COLUMN = "bucket"
_LAYOUT_FILE = "_layout.json"


def publish_parquet(df: DataFrame, path: str) -> DataFrame:
    """Publish a new version of the Parquet table at ``path`` and return a DataFrame that reads it."""
    with publishing(df.sparkSession, path) as version_dir:
        df.write.parquet(version_dir)
    return df.sparkSession.read.schema(df.schema).parquet(version_dir)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a published table, or an unversioned Parquet file or directory."""
    return spark.read.parquet(resolve_read_path(spark, path))


def read_parquet_dirs(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> DataFrame:
    """Read the given Parquet directories, returning an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_dataframe(spark, [], schema)
    )


def _publish_partitioned_table(
    df: DataFrame, path: str, partition_column: str, **layout: Any
) -> DataFrame:
    """Publish ``df`` partitioned by ``partition_column``. Also save the schema, as an empty table has no data files."""
    spark = df.sparkSession
    with publishing(spark, path) as version_dir:
        df.write.partitionBy(partition_column).parquet(version_dir)
        files.write_text(
            spark,
            f"{version_dir}/{_LAYOUT_FILE}",
            json.dumps(layout | {"schema": df.schema.jsonValue()}),
        )
    return spark.read.schema(df.schema).parquet(version_dir).drop(partition_column)


def _read_partitioned_table(spark: SparkSession, path: str) -> tuple[DataFrame, dict]:
    resolved_path = resolve_read_path(spark, path)
    layout = json.loads(files.read_text(spark, f"{resolved_path}/{_LAYOUT_FILE}"))
    return (
        spark.read.schema(StructType.fromJson(layout["schema"])).parquet(resolved_path),
        layout,
    )


def publish_partitions(df: DataFrame, path: str, partition_expr: Column) -> DataFrame:
    """Atomically publish several partitions, such as accepted and quarantined rows, and read all rows back.

    ``partition_expr`` assigns each row to a ``part=<name>`` subdirectory, so ``df`` is computed only once.
    """
    return _publish_partitioned_table(
        df.withColumn(_PARTITION_COLUMN, partition_expr), path, _PARTITION_COLUMN
    )


def read_partition(spark: SparkSession, path: str, partition_name: str) -> DataFrame:
    """Read one partition written by ``publish_partitions``. All other partitions are pruned."""
    df, _ = _read_partitioned_table(spark, path)
    return df.where(col(_PARTITION_COLUMN) == partition_name).drop(_PARTITION_COLUMN)


def publish_bucketed(
    df: DataFrame, path: str, key: str, num_buckets: int = 16
) -> DataFrame:
    """Publish a table bucketed by ``key`` for point lookups with ``read_bucketed_by_key``.

    Partitions are hash buckets, because keys have unbounded cardinality and may not be valid file names. Each file is
    sorted by key, so Parquet page statistics can skip other keys. There is no shuffle, so hot keys cause no skew.
    """
    bucketed_df = df.withColumn(_BUCKET_COLUMN, pmod(xxhash64(key), lit(num_buckets)))
    return _publish_partitioned_table(
        bucketed_df.sortWithinPartitions(_BUCKET_COLUMN, key),
        path,
        _BUCKET_COLUMN,
        key=key,
        buckets=num_buckets,
    )


def read_bucketed_by_key(spark: SparkSession, path: str, key_value: Any) -> DataFrame:
    """Read the rows for ``key_value`` from a table written by ``publish_bucketed``, scanning only its bucket."""
    df, layout = _read_partitioned_table(spark, path)
    key_literal = lit(key_value).cast(df.schema[layout["key"]].dataType)
    bucket_filter = col(_BUCKET_COLUMN) == pmod(
        xxhash64(key_literal), lit(layout["buckets"])
    )
    return df.where(bucket_filter & (col(layout["key"]) == key_literal)).drop(
        _BUCKET_COLUMN
    )


def publish_csv(df: DataFrame, path: str) -> str:
    """Publish ``df`` as CSV and return the new version directory. Nulls are empty fields; empty strings are quoted."""
    with publishing(df.sparkSession, path) as version_dir:
        df.write.options(
            **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_CSV_ROWS_PER_FILE
        ).csv(version_dir)
    return version_dir


def _create_csv_reader(spark: SparkSession, path: str) -> DataFrameReader:
    """Create a CSV reader, in multiline mode only for published data. Other files may be large and must be splittable."""
    multiline_options = (
        {"multiLine": True, "lineSep": "\n"} if is_published(spark, path) else {}
    )
    # Spark parses the nullValue string as null. A random sentinel ensures that only empty fields become null.
    return spark.read.options(
        **_CSV_OPTIONS, **multiline_options, nullValue=uuid.uuid4().hex, mode="FAILFAST"
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or directory. Only the first line is read."""
    resolved_path = resolve_read_path(spark, path)
    return _create_csv_reader(spark, resolved_path).csv(resolved_path).columns


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV with a header using ``schema``. A header or value that does not match the schema fails the job."""
    resolved_path = resolve_read_path(spark, path)
    return (
        _create_csv_reader(spark, resolved_path)
        .option("enforceSchema", False)
        .schema(schema)
        .csv(resolved_path)
    )


def publish_json(df: DataFrame, path: str) -> None:
    """Publish ``df`` as a new version of the JSON Lines export at ``path``."""
    with publishing(df.sparkSession, path) as version_dir:
        df.write.option("ignoreNullFields", False).json(version_dir)


def publish_lines(lines_df: DataFrame, path: str) -> None:
    """Publish a single-column DataFrame as a new version of the text export at ``path``."""
    with publishing(lines_df.sparkSession, path) as version_dir:
        lines_df.write.text(version_dir)


def publish_documents(
    spark: SparkSession, documents: Mapping[str, str], path: str
) -> None:
    """Publish a new version of the reports at ``path``. ``documents`` maps file names to their contents."""
    with publishing(spark, path) as version_dir:
        for file_name, text in documents.items():
            files.write_text(spark, f"{version_dir}/{file_name}", text)


def read_document(
    spark: SparkSession, path: str, file_name: str, description: str = "document"
) -> str:
    """Read the contents of ``file_name`` from the current version published at ``path``."""
    return files.read_text(
        spark,
        resolve_read_path(
            spark,
            f"{resolve_read_path(spark, path, description)}/{file_name}",
            description,
        ),
    )
