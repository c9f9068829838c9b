"""Helpers for reading the documents table and joining operator results back to it.

Ids may be null or duplicated, so documents are keyed by id and text hash. Operators work on narrow tables with that
key and join back to the texts only when necessary.
"""

import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    crc32,
    explode,
    least,
    length,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from riskloom.llm.scratch import materialize
from riskloom.runtime import spread
from riskloom.sources.tables import table_path

DOCUMENT_KEY = "document_key"
DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Maximum number of rows that a task generates from a single input row.
FAN_OUT = 2**10


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents`` (doc_id, text, lang, source, n_chars), repartitioning a single small file across all cores."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return spread(documents, "doc_id", spark.sparkContext.defaultParallelism)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table (doc_id, quality, toxic)."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return the full text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def document_key(*extra_cols: Column | str) -> Column:
    """Build the key that identifies and sorts documents: id (nulls first), then a hash of text and ``extra_cols``."""
    # Match the stored key type exactly: a cast in a join would hide its partitioning from downstream steps.
    return struct("doc_id", xxhash64(text_or_empty(), *extra_cols)).cast(
        DOCUMENT_KEY_TYPE
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def uniform(*seeds: Column | str) -> Column:
    """Return a uniform pseudorandom value in the open interval (0, 1), determined only by ``seeds``."""
    return (shiftrightunsigned(xxhash64(*seeds), 12) + 0.5) / 2**52


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often the lambdas in ``func`` reference it."""
    return transform(array(value), lambda x: func(x))[0]


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Expand the fields of ``struct_col`` into top-level columns, replacing any columns with the same names."""
    temp_col = temp_column_name()
    nested = docs.withColumn(temp_col, struct_col)
    return (
        nested.drop(*nested.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def join_annotations(
    docs: DataFrame, annotations: DataFrame, key: Column | None = None
) -> DataFrame:
    """Left join ``annotations`` (at most one row per ``DOCUMENT_KEY``), replacing any columns with the same names."""
    join_key = temp_column_name()
    renamed = annotations.withColumnRenamed(DOCUMENT_KEY, join_key)
    keyed = docs.withColumn(join_key, document_key() if key is None else key).drop(
        *renamed.drop(join_key).columns
    )
    return keyed.join(renamed, join_key, "left").drop(join_key)


def repeated(rows: DataFrame, count_col: str, max_count: int | None) -> DataFrame:
    """Replicate each row by its ``count_col`` value (at most ``max_count``), adding a 1-based ``repeat`` index.

    Counts above ``FAN_OUT`` are exploded and repartitioned in ever smaller blocks, so no task writes all the copies.
    """
    block_size = 1
    while block_size * FAN_OUT < (max_count or 0):
        block_size *= FAN_OUT
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.where(col(count_col) > 0).withColumn("repeat", lit(1).cast("bigint"))
    while True:
        range_end = least(count_col, col("repeat") + (block_size * FAN_OUT - 1))
        rows = rows.withColumn(
            "repeat", explode(sequence("repeat", range_end, lit(block_size)))
        )
        if block_size == 1:
            return rows
        # Set the partition count explicitly: blocks are few and small until exploded, so Spark would coalesce them.
        rows = rows.repartition(num_partitions, DOCUMENT_KEY, "repeat")
        block_size = block_size // FAN_OUT


def replicate_documents(
    docs: DataFrame, copy_counts: DataFrame, key: Column | None = None
) -> DataFrame:
    """Replicate documents according to ``copy_counts`` (``DOCUMENT_KEY``, copies), dropping any that are not listed.

    Rows are first deduplicated by key, keeping the one whose non-text columns sort first when cast to a string.
    """
    row = struct("*")
    keyed = docs.select(
        (document_key() if key is None else key).alias(DOCUMENT_KEY), row.alias("row")
    )
    deduped = keyed.groupBy(DOCUMENT_KEY).agg(
        min_by("row", col("row").dropFields("text").cast("string")).alias("row")
    )
    return repeated(
        deduped.join(copy_counts, DOCUMENT_KEY),
        "copies",
        copy_counts.agg(F.max("copies")).first()[0],
    ).select("row.*")


def total_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus one byte per row so that empty texts count."""
    return docs.agg(F.sum(octet_length(text_or_empty()) + 1)).first()[0] or 0


def assign_random_groups(docs: DataFrame, group_bytes: int, seed: int = 0) -> DataFrame:
    """Hash rows into groups of about ``group_bytes`` of text, returning (group, ``DOCUMENT_KEY``, bytes).

    The assignment depends only on the rows and the seed. Duplicate rows share a group unless they exceed 10% of the
    group size. Such skewed keys are salted with a repeat index so that each copy is assigned independently.
    """
    rows = docs.select(document_key().alias(DOCUMENT_KEY), text_bytes().alias("bytes"))
    key_stats = materialize(
        rows.groupBy(DOCUMENT_KEY).agg(
            count("*").alias("rows"), F.sum(length("bytes") + 1).alias("size")
        )
    )
    is_skewed = (col("rows") > 1) & (col("size") * 10 > group_bytes)
    total_size, has_skew, max_count = key_stats.agg(
        F.sum("size"), bool_or(is_skewed), F.max("rows")
    ).first()
    salted = rows.withColumn("repeat", lit(1).cast("bigint"))
    if has_skew:
        skewed_keys = key_stats.where(is_skewed)
        skewed_rows = repeated(
            rows.join(skewed_keys, DOCUMENT_KEY).distinct(), "rows", max_count
        )
        salted = salted.join(skewed_keys, DOCUMENT_KEY, "left_anti").union(
            skewed_rows.select(*salted.columns)
        )
    group_id = pmod(
        xxhash64(DOCUMENT_KEY, "repeat", lit(seed)),
        lit(math.ceil((total_size or 1) / group_bytes)),
    )
    return salted.select(group_id.alias("group"), DOCUMENT_KEY, "bytes")
