"""Test helpers for writing small tables and comparing results."""

import math
import re
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.operators import joins
from riskloom.plans.plain_sql import load_plain_sql
from riskloom.schema import TABLE_SCHEMAS
from riskloom.sources.versions import resolve_read_path


def _arrow_schema(table_name):
    columns = (
        TABLE_SCHEMAS[table_name]
        .replace("timestamp_ntz", "timestamp")
        .replace("array<struct<", "struct(")
    )
    columns = columns.replace(">>", ")[]").replace("<", "(").replace(">", ")")
    with duckdb.connect() as connection:
        connection.execute(f"CREATE TABLE shape ({columns})")
        return connection.table("shape").to_arrow_table().schema


def write_tables(data_dir, tables, files=1):
    """Append rows to tables in ``data_dir``, round-robin across ``files`` new files each. Missing fields are null."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in range(files):
            table = pa.Table.from_pylist(rows[part::files], _arrow_schema(name))
            # Streaming queries skip hidden files, so writing then renaming prevents partial reads.
            pq.write_table(table, table_dir / ".arriving")
            (table_dir / ".arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


@contextmanager
def large_table_paths(spark):
    """Force large-table code paths on small tables by disabling partition coalescing and lookup broadcasts."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        with patch.object(joins, "BROADCAST_BYTES", 0):
            yield
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def run_plain_sql(query_name, data_dir):
    """Run a query's plain SQL in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for path in (Path(data_dir, f"{table}.parquet") for table in TABLE_SCHEMAS):
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(load_plain_sql(query_name)).to_arrow_table()


def read_published_lines(spark, path):
    """Return the lines of a published text, CSV or JSON output."""
    return [
        row.value for row in spark.read.text(resolve_read_path(spark, path)).collect()
    ]


def is_finite(value):
    return value is not None and math.isfinite(value)


def parse_decimal(text):
    """Parse a decimal string as a float, returning None if it is invalid or not finite."""
    stripped = text.strip(" \t\r\n")
    if re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", stripped
    ) and math.isfinite(float(stripped)):
        return float(stripped)
    return None


def pairwise_auc(actual, scores):
    """Compute ROC-AUC as the fraction of positive-negative pairs where the positive scores higher. Ties count half."""
    is_positive = np.array(actual) == 1
    scores = np.array(scores)
    return (np.sign(scores[is_positive, None] - scores[~is_positive]).mean() + 1) / 2


def collect_rows(df):
    """Collect the rows of a DataFrame as dictionaries."""
    return df.toArrow().to_pylist()


def collect_rows_by_key(df, *key_cols):
    """Collect the rows of a DataFrame into a dictionary indexed by ``key_cols``, which must form a unique key."""
    rows = collect_rows(df)
    by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key_cols} is not unique"
    return by_key


def _sort_key(row):
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [
        round(value, 6) for value in row.values() if isinstance(value, float)
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that two lists of dictionaries contain the same rows in any order, within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row) and all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _column_names_and_types(table):
    types = [
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]
    return list(zip(table.schema.names, types))


def assert_matches_plain_sql(df, query_name, data_dir):
    """Assert that a DataFrame has the same columns, types and rows as the result of the query's plain SQL."""
    actual = df.toArrow()
    expected = run_plain_sql(query_name, data_dir)
    assert _column_names_and_types(actual) == _column_names_and_types(
        expected
    ), f"{_column_names_and_types(actual)} != {_column_names_and_types(expected)}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
