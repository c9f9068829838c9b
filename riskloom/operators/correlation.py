"""Pearson correlations of column pairs over pairwise-complete observations.

Spark's ``corr`` raises on a constant column, Spark ML's does not support pairwise deletion, and evaluating a hundred
aggregates per row is slow. Instead, tasks reduce each Arrow batch to per-pair moments, which Spark then merges.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from riskloom.functions.templates import render
from riskloom.operators.ordering import with_row_number
from riskloom.runtime import create_local_dataframe, materialize

_PAIR = ["column_a", "column_b"]
_PAIR_SCHEMA = "column_a string, column_b string"
# Sums of squares and cross products are centered on the batch means to avoid losing precision at large offsets.
_MOMENTS = (
    "mean_a",
    "mean_b",
    "min_a",
    "min_b",
    "max_a",
    "max_b",
    "squares_a",
    "squares_b",
    "products",
)


def lower_triangle_pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    """Pair each column with every column that precedes it."""
    return [
        (column_a, column_b)
        for index, column_a in enumerate(columns)
        for column_b in columns[:index]
    ]


def _compute_batch_moments(
    df: DataFrame, column_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    columns = sorted({name for pair in column_pairs for name in pair})
    field_names = [*_PAIR, "n", *_MOMENTS]

    def summarize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = {
                name: column.to_numpy(zero_copy_only=False)
                for name, column in zip(columns, batch.columns)
            }
            valid_masks = {name: ~np.isnan(column) for name, column in values.items()}
            rows = []
            for pair in column_pairs:
                valid_indices = np.flatnonzero(
                    valid_masks[pair[0]] & valid_masks[pair[1]]
                )
                if len(valid_indices):
                    pair_values = np.stack(
                        [values[name].take(valid_indices) for name in pair]
                    )
                    means = pair_values.mean(axis=1)
                    a, b = pair_values - means[:, None]
                    rows.append(
                        (
                            *pair,
                            len(valid_indices),
                            *means,
                            *pair_values.min(axis=1),
                            *pair_values.max(axis=1),
                            a @ a,
                            b @ b,
                            a @ b,
                        )
                    )
            if rows:
                yield pa.record_batch(list(zip(*rows)), field_names)

    schema = f"{_PAIR_SCHEMA}, n bigint, " + ", ".join(
        f"{name} double" for name in _MOMENTS
    )
    cast_exprs = (
        render(f"double({{x}}) AS column_{index}", name)
        for index, name in enumerate(columns)
    )
    return df.selectExpr(*cast_exprs).mapInArrow(summarize_batches, schema)


def correlations(df: DataFrame, column_pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the observation count (``pairs``) and Pearson ``r`` for each column pair in one scan.

    ``r`` is null if either column is constant.
    """
    moments_df = materialize(_compute_batch_moments(df, column_pairs))
    global_means_df = moments_df.groupBy(_PAIR).agg(
        expr("sum(n * mean_a) / sum(n) AS center_a"),
        expr("sum(n * mean_b) / sum(n) AS center_b"),
    )
    correlations_df = (
        moments_df.join(broadcast(global_means_df), _PAIR)
        .groupBy(_PAIR)
        .agg(
            expr("sum(n) AS pairs"),
            expr("min(min_a) < max(max_a) AND min(min_b) < max(max_b) AS both_vary"),
            expr("sum(squares_a + n * pow(mean_a - center_a, 2)) AS squares_a"),
            expr("sum(squares_b + n * pow(mean_b - center_b, 2)) AS squares_b"),
            expr(
                "sum(products + n * (mean_a - center_a) * (mean_b - center_b)) AS products"
            ),
        )
        .withColumn(
            "r",
            expr(
                "if(both_vary, try_divide(products, sqrt(squares_a) * sqrt(squares_b)), NULL)"
            ),
        )
    )
    pairs_df = create_local_dataframe(
        df.sparkSession, [dict(zip(_PAIR, pair)) for pair in column_pairs], _PAIR_SCHEMA
    )
    return pairs_df.join(broadcast(correlations_df), _PAIR, "left").selectExpr(
        *_PAIR, "coalesce(pairs, 0) AS pairs", "if(abs(r) > 1, sign(r), r) AS r"
    )


def select_top_correlations(
    correlations_df: DataFrame, target: str, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` features by absolute correlation with ``target``, which must appear as ``column_a``."""
    candidates_df = correlations_df.where(
        (col("column_a") == target) & col("r").isNotNull()
    ).selectExpr("column_b AS feature", "pairs", "r", "abs(r) AS strength")
    # Round so that floating-point error does not break ties between equal correlations.
    ranked_df = with_row_number(candidates_df, [-F.round("strength", 13), "feature"])
    return ranked_df.where(col("place") <= top_n).select(
        "place", *candidates_df.columns
    )
