"""Read the headerless text files delivered by clinics into the ``landed_lines`` schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    lit,
    monotonically_increasing_id,
    replace,
    split,
    timestamp_add,
    unix_micros,
    url_decode,
)

from riskloom.operators.joins import LookupTable
from riskloom.operators.ordering import OrderedGroups
from riskloom.runtime import materialize


def read_landed_files(
    spark: SparkSession, path: str, source: str | None = None
) -> DataFrame:
    """Read the files under ``path`` into one row per line.

    ``source`` defaults to the name of each file's parent directory, and ``landed_at`` is the file's modification time.
    Large files are read as parallel blocks, so line numbers are derived from the blocks' cumulative line counts.
    """
    metadata = col("_metadata")
    parent_dir = element_at(split(metadata["file_path"], "/"), -2)
    lines_df = materialize(
        spark.read.option("recursiveFileLookup", True)
        .text(path)
        .select(
            monotonically_increasing_id().alias("line_id"),
            (_decode_uri_path(parent_dir) if source is None else lit(source)).alias(
                "source"
            ),
            _decode_uri_path(metadata["file_name"]).alias("file_name"),
            timestamp_add(
                "microsecond",
                unix_micros(metadata["file_modification_time"]),
                lit("1970-01-01").cast("timestamp_ntz"),
            ).alias("landed_at"),
            col("value").alias("line_text"),
            metadata["file_path"].alias("file_path"),
            metadata["file_block_start"].alias("block_start"),
        )
    )
    block_keys = ["file_path", "block_start"]
    blocks_df = lines_df.groupBy(*block_keys).agg(
        count("*").alias("lines"), F.max("line_id").alias("last_id")
    )
    blocks_df = OrderedGroups.of(blocks_df, ["file_path"], ["block_start"]).scan(
        sums=["lines"]
    )
    line_no = col("lines_running") - (col("last_id") - col("line_id"))
    return (
        LookupTable(
            blocks_df.select(*block_keys, "lines_running", "last_id"), block_keys
        )
        .join(lines_df)
        .select(
            "line_id",
            "source",
            "file_name",
            "landed_at",
            line_no.cast("int").alias("line_no"),
            "line_text",
        )
    )


def _decode_uri_path(path_segment: Column) -> Column:
    return url_decode(replace(path_segment, lit("+"), lit("%2B")))
