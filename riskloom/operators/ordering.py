"""Running sums and lag/lead values for groups of any size.

A window partitioned by group processes each group in a single task. This module instead range-partitions the data
into slices of roughly equal size and evaluates windows within each slice. A small carry table propagates partial
sums and boundary values between the slices of a group.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from riskloom.operators.joins import join_null_safe
from riskloom.runtime import materialize, partition_count

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame range-partitioned into slices by group keys and sort order. Create instances with ``of``.

    ``rows`` and ``by_slice`` hold the same rows; ``by_slice`` guarantees that each slice is in a single partition.
    """

    rows: DataFrame
    by_slice: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    slices: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        """Group ``df`` by ``keys`` and sort ascending by ``order_by``. The order of ties is nondeterministic.

        The slices are checkpointed so that partition boundaries stay the same across task retries.
        """
        partitioned_df = materialize(
            df.repartitionByRange(*keys, *order_by).withColumn(
                SLICE_COLUMN, spark_partition_id()
            )
        )
        num_slices = partition_count(partitioned_df)
        return cls(
            partitioned_df,
            (
                partitioned_df.repartitionById(num_slices, SLICE_COLUMN)
                if num_slices > 1
                else partitioned_df
            ),
            keys,
            order_by,
            num_slices,
        )

    def with_rows(self, scanned_df: DataFrame) -> Self:
        """Wrap the result of ``scan`` with the same partitioning so that a second scan can build on it."""
        return replace(self, rows=scanned_df, by_slice=scanned_df)

    def scan(
        self,
        sums: Sequence[str] = (),
        previous: Sequence[str] = (),
        following: Sequence[str] = (),
    ) -> DataFrame:
        """Add running sums, totals and lag/lead columns within each ordered group.

        Each non-null column ``c`` in ``sums`` produces ``c_running``, the sum up to and including the current row,
        and ``c_total``, the group total. Columns in ``previous`` and ``following`` produce ``c_previous`` (lag) and
        ``c_following`` (lead), which are null at group boundaries.
        """
        slice_window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_exprs = (
            {f"{name}_running": F.sum(name).over(running_window) for name in sums}
            | {f"{name}_total": F.sum(name).over(full_window) for name in sums}
            | {f"{name}_previous": lag(name).over(slice_window) for name in previous}
            | {f"{name}_following": lead(name).over(slice_window) for name in following}
        )
        if self.slices <= 1:
            return self.by_slice.withColumns(window_exprs)

        carry = col("_carry")
        for name in (
            f"{column}_{suffix}" for column in sums for suffix in ("running", "total")
        ):
            window_exprs[name] += coalesce(carry[name], lit(0))
        for name in (f"{column}_previous" for column in previous):
            window_exprs[name] = when(
                lag(SLICE_COLUMN).over(slice_window).isNull(), carry[name]
            ).otherwise(window_exprs[name])
        for name in (f"{column}_following" for column in following):
            window_exprs[name] = when(
                lead(SLICE_COLUMN).over(slice_window).isNull(), carry[name]
            ).otherwise(window_exprs[name])
        carry_df = broadcast(self._carry(sums, previous, following))
        return (
            join_null_safe(self.by_slice, carry_df, [*self.keys, SLICE_COLUMN], "left")
            .withColumns(window_exprs)
            .drop("_carry")
        )

    def _carry(
        self, sums: Sequence[str], previous: Sequence[str], following: Sequence[str]
    ) -> DataFrame:
        """Compute the sum offsets and boundary values that each slice needs from the other slices of its group.

        Only the first and last group in a slice can span multiple slices, so there are at most two rows per slice.
        """
        sort_key = struct(*self.order)
        slice_stats_df = self.rows.groupBy(*self.keys, SLICE_COLUMN).agg(
            *(F.sum(name).alias(f"{name}_sum") for name in sums),
            *(max_by(name, sort_key).alias(f"{name}_last") for name in previous),
            *(min_by(name, sort_key).alias(f"{name}_first") for name in following),
        )
        group_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        carry = struct(
            *(
                F.sum(f"{name}_sum").over(preceding_window).alias(f"{name}_running")
                for name in sums
            ),
            *(
                (F.sum(f"{name}_sum").over(full_window) - col(f"{name}_sum")).alias(
                    f"{name}_total"
                )
                for name in sums
            ),
            *(
                lag(f"{name}_last").over(group_window).alias(f"{name}_previous")
                for name in previous
            ),
            *(
                lead(f"{name}_first").over(group_window).alias(f"{name}_following")
                for name in following
            ),
        )
        carry_df = slice_stats_df.select(
            *self.keys,
            SLICE_COLUMN,
            carry.alias("_carry"),
            count("*").over(full_window).alias("_pieces"),
        )
        return carry_df.where(col("_pieces") > 1).drop("_pieces")


def with_row_number(small_df: DataFrame, order_by: Sequence) -> DataFrame:
    """Add a 1-based row number, ``place``, sorted ascending by ``order_by``.

    Intended for small reports, such as those with one row per column of another table.
    """
    collected_df = small_df.agg(
        sort_array(collect_list(struct(*order_by, struct("*").alias("row")))).alias(
            "all"
        )
    )
    return collected_df.select(posexplode("all")).select(
        "col.row.*", (col("pos") + 1).alias("place")
    )
