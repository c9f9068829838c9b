"""Numeric coercion, value counts and per-column aggregation for wide tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, inline_outer, lit, posexplode_outer
from pyspark.sql.types import NumericType

from riskloom.functions.numeric import PARSE_DECIMAL, FINITE_OR_NULL
from riskloom.functions.templates import (
    Constant,
    array_of,
    apply_template,
    literal,
    render,
)
from riskloom.runtime import create_local_dataframe


def existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the given order."""
    available = set(df.columns)
    return [name for name in columns if name in available]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def coerce_to_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double, replacing unparseable and non-finite values with null. Absent columns are skipped.

    Strings are parsed if they are plain decimals such as ``2.``, ``.5``, ``+1`` or ``2e0``, with or without padding.
    """
    dtypes = {name: data_type for name, data_type in df.dtypes if name in columns}
    string_cols = [name for name in dtypes if dtypes[name] == "string"]
    cast_cols = [name for name in dtypes if dtypes[name] not in ("string", "double")]
    numeric_df = df.withColumns(
        apply_template(PARSE_DECIMAL, string_cols)
        | apply_template("double({x})", cast_cols)
    )
    return numeric_df.withColumns(apply_template(FINITE_OR_NULL, dtypes))


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``records`` per ``feature`` and ``value``, including null, in a single scan.

    The counts are partially aggregated before the shuffle and are sufficient for single-column statistics. Features
    are grouped by position, which hashes much faster than a name.
    """
    if not columns:
        return value_counts(
            df.select(*by, lit(0.0).alias("_none")).limit(0), ["_none"], by
        )
    values = posexplode_outer(array_of(render("{x}", name) for name in columns)).alias(
        "position", "value"
    )
    feature = array_of(map(literal, columns))[col("position")].alias("feature")
    counts_df = (
        df.select(*by, values)
        .groupBy(*by, "position", "value")
        .agg(count("*").alias("records"))
    )
    return counts_df.select(*by, feature, "value", "records")


def complete_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_counts`` plus a zero-count null row per feature, so reports on empty input list every feature."""
    placeholders = [{"feature": name, "value": None, "records": 0} for name in columns]
    schema = "feature string, value double, records bigint"
    return value_counts(df, columns).union(
        create_local_dataframe(df.sparkSession, placeholders, schema).coalesce(1)
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, str],
    *,
    constants: Mapping[str, Mapping[str, Constant]] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``aggregates`` for all columns in one aggregation, returning one row per ``by`` group and ``feature``.

    ``aggregates`` maps output names to SQL templates, and ``constants`` holds each column's template parameters.
    """
    template = (
        "struct({feature} AS feature, "
        + ", ".join(f"{expr} AS `{name}`" for name, expr in aggregates.items())
        + ")"
    )
    structs = array_of(
        render(template, name, **{"feature": name, **(constants or {}).get(name, {})})
        for name in columns
    )
    return (
        df.groupBy(*by)
        .agg(structs.alias("figures"))
        .select(*by, inline_outer("figures"))
    )
