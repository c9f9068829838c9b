"""Fit one L2-regularized logistic regression per group, for any number of groups of any size.

Each group is split into blocks of bounded size, and its first block is fitted locally on an executor. Most groups
have only one block. Larger groups use that fit as a warm start and iterate together: loss, gradient and Hessian are
computed per block and summed per group, and each group's Newton step is solved in a task. Neither rows nor models
are ever collected to the driver.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    pandas_udf,
    pmod,
    xxhash64,
)

from riskloom.errors import UnusableDataError
from riskloom.functions.templates import array_of, render
from riskloom.models.newton import (
    MAX_STEPS,
    FitState,
    compute_loss_terms,
    sum_loss_terms,
)
from riskloom.models.preprocessing import SCALING_STATS
from riskloom.operators.joins import LookupTable
from riskloom.runtime import materialize

BLOCK_ROWS = 50_000
_FIT_TYPE = "struct<objective double, weights array<double>, trial array<double>>"


def fit_per_group(
    df: DataFrame,
    group: str,
    key: str,
    target: str,
    features: Sequence[str],
    c: float = 1.0,
) -> DataFrame:
    """Fit each group that has both classes and return its size, ``objective``, ``intercept`` and feature ``weights``.

    Features are standardized within the group. The objective is ``c`` times the summed log loss plus half the
    squared weights. ``key`` identifies rows and is only used to assign them to blocks.
    """
    group_stats = LookupTable(
        _compute_group_stats(df, group, target, features), [group]
    )
    scaled_features = [
        render(f"({{x}} - center[{index}]) / spread[{index}]", name)
        for index, name in enumerate(features)
    ]
    blocks_df = (
        group_stats.join(df)
        .select(
            group,
            "blocks",
            pmod(xxhash64(key), col("blocks")).alias("block_no"),
            array_of([render("double({x})", target), "1", *scaled_features]).alias(
                "row"
            ),
        )
        .repartition(group, "block_no")
        .groupBy(group, "blocks", "block_no")
        .agg(flatten(collect_list("row")).alias("block"))
    )
    is_multi_block = col("blocks") > 1
    fits_df = _fit_first_blocks(blocks_df, group, len(features) + 1, c)
    if not group_stats.table.where(is_multi_block).isEmpty():
        fits_df = materialize(fits_df)
        refined_df = _fit_across_blocks(
            materialize(blocks_df.where(is_multi_block)),
            fits_df.where(is_multi_block),
            group,
            c,
        )
        fits_df = fits_df.where(~is_multi_block).unionByName(
            refined_df, allowMissingColumns=True
        )
    return group_stats.table.join(fits_df.select(group, "fit"), group).select(
        group,
        "records",
        "positives",
        "fit.objective",
        col("fit.weights")[0].alias("intercept"),
        F.slice("fit.weights", 2, len(features)).alias("weights"),
    )


def _compute_group_stats(
    df: DataFrame, group: str, target: str, features: Sequence[str]
) -> DataFrame:
    """Compute row counts, feature ``center`` and ``spread``, and block count for each group with both classes."""
    scaling_aggs = [
        array_of(render(template, name) for name in features).alias(stat)
        for stat, template in SCALING_STATS.items()
    ]
    return (
        df.groupBy(group)
        .agg(
            count("*").alias("records"),
            count_if(col(target) == 1).alias("positives"),
            *scaling_aggs,
        )
        .where(col("positives").between(1, col("records") - 1))
        .withColumn("blocks", ceil(col("records") / BLOCK_ROWS))
    )


def _compute_block_loss_terms(block: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Apply ``compute_loss_terms`` to a flattened block, in which each row is a label followed by its inputs."""
    rows = block.reshape(-1, len(weights) + 1)
    return compute_loss_terms(rows[:, 1:], rows[:, 0], weights)


def _fit_first_blocks(
    blocks_df: DataFrame, group: str, n_weights: int, c: float
) -> DataFrame:
    """Return the converged ``fit`` for each single-block group and a warm start for each larger group."""

    def fit_block(block: np.ndarray, blocks_in_group: int) -> FitState:
        fit = FitState.start(np.zeros(n_weights))
        for _ in range(MAX_STEPS):
            fit = fit.advance(_compute_block_loss_terms(block, fit.trial), c, "l2")
            if fit.trial is None:
                return fit if blocks_in_group == 1 else FitState.start(fit.weights)
        raise ArithmeticError(
            f"A logistic regression did not converge in {MAX_STEPS} steps."
        )

    @pandas_udf(_FIT_TYPE)
    def fit_blocks(block: pd.Series, blocks_in_group: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(fit_block, block, blocks_in_group))

    return blocks_df.where(col("block_no") == 0).select(
        group, "blocks", fit_blocks("block", "blocks").alias("fit")
    )


def _fit_across_blocks(
    blocks_df: DataFrame, fits_df: DataFrame, group: str, c: float
) -> DataFrame:
    """Iterate ``fits_df`` to convergence, with one pass over the blocks of the unconverged groups per step."""

    @pandas_udf("array<double>")
    def evaluate_blocks(block: pd.Series, trial: pd.Series) -> pd.Series:
        return pd.Series(map(_compute_block_loss_terms, block, trial))

    @pandas_udf(_FIT_TYPE)
    def take_newton_step(fit: pd.DataFrame, terms: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            FitState(*row).advance(sums, c, "l2")
            for row, sums in zip(fit.itertuples(index=False), terms)
        )

    fits_df = fits_df.select(group, "fit")
    is_active = col("fit.trial").isNotNull()
    for _ in range(MAX_STEPS):
        active_blocks_df = LookupTable(fits_df.where(is_active), [group]).join(
            blocks_df
        )
        loss_terms_df = active_blocks_df.groupBy(group).agg(
            sum_loss_terms(evaluate_blocks("block", "fit.trial")).alias("terms")
        )
        updated_df = fits_df.join(loss_terms_df, group).select(
            group, take_newton_step("fit", "terms").alias("fit")
        )
        fits_df = materialize(
            fits_df.where(~is_active).union(updated_df).repartition(group)
        )
        if fits_df.where(is_active).isEmpty():
            return fits_df
    raise UnusableDataError(
        f"Some logistic regressions did not converge in {MAX_STEPS} steps."
    )
