"""Safe numeric expressions: invalid or non-finite values become null. Uppercase constants are SQL templates."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

from riskloom.functions.templates import render, sum_expressions

# Spark orders NaN above infinity, so one comparison rules out both.
FINITE_OR_NULL = "if(abs({x}) < double('inf'), {x}, NULL)"
# The cast alone would also accept "2d", "0x1p3" and "nan", and is slow on unparseable strings.
PARSE_DECIMAL = (
    r"if({x} RLIKE r'\A[-+0-9.eE \t\r\n]++\z', try_cast({x} AS double), NULL)"
)
WITHIN_BIGINT = "if({x} >= -pow(2, 63) AND {x} < pow(2, 63), {x}, NULL)"
TRUNCATE_TO_BIGINT = f"bigint({WITHIN_BIGINT})"

# Merging partial aggregates adds rounding error. These give constant columns an exact mean and a stddev of exactly 0.
MEAN = "if(min({x}) < max({x}), avg({x}), min({x}))"
POPULATION_STDDEV = "stddev_pop({x}) * int(min({x}) < max({x}))"
SAMPLE_STDDEV = "stddev_samp({x}) * int(min({x}) < max({x}))"


def finite_or_null(column: str) -> Column:
    """Return the value of ``column``, or null if it is NaN or infinite."""
    return expr(render(FINITE_OR_NULL, column))


def count_missing(columns: Iterable[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return sum_expressions(render("int({x} IS NULL)", name) for name in columns)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 for a zero denominator or null input, as is conventional for precision and recall."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null for empty input."""
    return coalesce(F.sum(column), lit(0))


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows that satisfy ``condition``."""
    return total(when(condition, col(column)))
