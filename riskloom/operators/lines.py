"""Parsing and auditing of the headerless, unquoted CSV files that clinics deliver. All functions support streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    isnull,
    lit,
    octet_length,
    replace,
    split,
    when,
)

from riskloom.functions.numeric import count_missing, sum_if
from riskloom.operators.readings import coerce_to_numeric
from riskloom.schema import FILE_COLUMNS, TARGET

FILE_KEYS = ("source", "file_name")
DELIVERY_KEYS = (*FILE_KEYS, "landed_at")
EXPECTED_FIELD_COUNT = len(FILE_COLUMNS)


def _field_count() -> Column:
    """Return the number of fields in ``line_text``, or 0 for a null or blank line."""
    text = col("line_text")
    comma_count = octet_length(text) - octet_length(replace(text, lit(",")))
    return when(text.rlike(r"[^ \t\r\n]"), comma_count + 1).otherwise(0)


def _parse_fields(lines_df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    split_df = lines_df.select(
        *passthrough_cols,
        split("line_text", ",", EXPECTED_FIELD_COUNT + 1).alias("fields"),
    )
    fields_df = split_df.selectExpr(
        *passthrough_cols,
        *(f"get(fields, {index}) AS {name}" for index, name in enumerate(FILE_COLUMNS)),
    )
    return coerce_to_numeric(fields_df, FILE_COLUMNS)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines into numeric rows for the raw zone, skipping blank lines and lines with too many fields.

    Invalid or missing fields become null.
    """
    return _parse_fields(
        lines_df.where(_field_count().between(1, EXPECTED_FIELD_COUNT)),
        ["line_id", "source"],
    )


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return lines with too many fields, unchanged and with a ``reason``. Their fields cannot be mapped to columns."""
    reason = format_string(
        f"%d fields instead of {EXPECTED_FIELD_COUNT}", _field_count()
    )
    return lines_df.where(_field_count() > EXPECTED_FIELD_COUNT).withColumn(
        "reason", reason
    )


def audit_deliveries(lines_df: DataFrame) -> DataFrame:
    """Count blank, short, full and overlong lines per delivery, plus missing values and labels in accepted lines."""
    field_count = col("width")
    is_accepted = field_count.between(1, EXPECTED_FIELD_COUNT)
    return (
        _parse_fields(
            lines_df.withColumn("width", _field_count()), [*DELIVERY_KEYS, "width"]
        )
        .withColumn("gaps", count_missing(FILE_COLUMNS))
        .groupBy(*DELIVERY_KEYS)
        .agg(
            count("*").alias("lines"),
            count_if(field_count == 0).alias("blank_lines"),
            count_if(is_accepted & (field_count < EXPECTED_FIELD_COUNT)).alias(
                "short_lines"
            ),
            count_if(field_count == EXPECTED_FIELD_COUNT).alias("full_lines"),
            count_if(field_count > EXPECTED_FIELD_COUNT).alias("overlong_lines"),
            sum_if(is_accepted, "gaps").alias("missing_cells"),
            count_if(is_accepted & isnull(TARGET)).alias("unlabelled_lines"),
        )
    )
