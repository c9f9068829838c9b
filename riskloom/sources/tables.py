"""Read input tables using their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from riskloom.operators.readings import coerce_to_numeric, existing_columns
from riskloom.operators.validation import Rule, collect_catalog_rules
from riskloom.schema import FEATURES, FILE_COLUMNS, TABLE_SCHEMAS, TARGET
from riskloom.sources.formats import read_csv_header, publish_csv, read_csv
from riskloom.sources.versions import resolve_read_path

# Key column names that this library's jobs use in processed tables.
RECORD_KEYS = ("record_id", "line_id", "exam_id")
_UNLIMITED_FILE_AGE = "3650000d"


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir`` using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_present_columns(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Like ``read_table``, but drop declared columns that are missing from every file and would be read as nulls."""
    merged_schema_df = spark.read.option("mergeSchema", True).parquet(
        table_path(data_dir, table_name)
    )
    df = read_table(spark, data_dir, table_name)
    return df.select(existing_columns(merged_schema_df, df.columns))


def read_table_at(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file, directory or published output at ``path`` using the schema of ``table_name``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        resolve_read_path(spark, path, f"{table_name} table")
    )


def read_numeric_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw exams with the features and target cast to double. Missing values become null."""
    return coerce_to_numeric(read_table(spark, data_dir, "exams"), FILE_COLUMNS)


def read_rules(spark: SparkSession, data_dir: str) -> list[Rule]:
    """Load the service's input validation rules from the feature catalogue."""
    return collect_catalog_rules(read_table(spark, data_dir, "feature_catalog"))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_bytes_per_trigger: int = 2**38,
) -> DataFrame:
    """Read an input table as a file stream, processing any backlog in bounded micro-batches.

    Files are processed regardless of age. By default, Spark skips files more than a week older than the newest one.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).options(
        maxBytesPerTrigger=max_bytes_per_trigger, maxFileAge=_UNLIMITED_FILE_AGE
    )
    # The file stream source rejects a literal path to a single file, but accepts a glob matching a file or directory.
    return reader.parquet(table_path(data_dir, f"{{{table_name}}}"))


def read_processed(
    spark: SparkSession,
    path: str,
    features: Sequence[str] = FEATURES,
    target: str = TARGET,
) -> DataFrame:
    """Read a processed table from CSV with a header. Columns are typed by name and may appear in any order."""
    column_types = (
        dict.fromkeys(RECORD_KEYS, LongType())
        | dict.fromkeys(features, DoubleType())
        | {target: IntegerType()}
    )
    schema = StructType(
        [
            StructField(name, column_types.get(name, StringType()))
            for name in read_csv_header(spark, path)
        ]
    )
    return read_csv(spark, path, schema)


def snapshot_cohort(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Snapshot the cohort as a processed CSV alongside a job's outputs so they can be traced to their input rows."""
    return publish_csv(read_table(spark, data_dir, "cohort"), f"{output_dir}/processed")
