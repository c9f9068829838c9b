"""Exact quantiles for groups of any size, and approximate quantiles where an estimate is enough.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead counts the distinct
values, ranks them across tasks, and uses a regular aggregation to select the two on either side of the target position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from riskloom.functions.templates import literal
from riskloom.operators.ordering import OrderedGroups

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
# A quantile sketch needs one pass and little memory, and its rank error is at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
APPROX_QUARTILES_TEMPLATE = (
    f"percentile_approx({{x}}, array(0.25, 0.5, 0.75), {SKETCH_ACCURACY})"
)


def rank_values(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the cumulative and total counts that ``quantile`` needs.

    ``counts_df`` has one row per ``keys`` and ``value``, with the count in ``records``. Rows with a null value are
    kept, with ``present`` set to 0, so that other statistics can be computed in the same aggregation.
    """
    non_null_count = when(col("value").isNotNull(), col("records")).otherwise(0)
    return OrderedGroups.of(
        counts_df.withColumn("present", non_null_count), keys, ["value"]
    ).scan(sums=["present"])


def quantile(q: float) -> Column:
    """Return an aggregate over ``rank_values`` for the linearly interpolated value at position ``q * (n - 1)``."""
    position = f"({literal(q)} * (present_total - 1))"
    lower = f"min(if(present_running > floor({position}), value, NULL))"
    upper = f"min(if(present_running > ceil({position}), value, NULL))"
    return expr(f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))")


def quartiles() -> list[Column]:
    """Return the ``q1``, ``median`` and ``q3`` aggregates over ``rank_values``."""
    return [quantile(q).alias(name) for name, q in QUARTILES.items()]


def outlier_bound_columns() -> dict[str, Column]:
    """Return the IQR outlier bounds ``lower_bound`` and ``upper_bound``, computed from ``q1`` and ``q3``."""
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    return {"lower_bound": col("q1") - margin, "upper_bound": col("q3") + margin}
