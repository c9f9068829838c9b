"""The common training data format used by all learners."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    floor,
    isnull,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from riskloom.errors import SettingsError, SizeLimitError, UnusableDataError
from riskloom.functions.templates import array_of
from riskloom.models.preprocessing import Preprocessor, Term
from riskloom.operators.ordering import OrderedGroups
from riskloom.operators.splitting import DataSplit, shuffle_key
from riskloom.runtime import cached, materialize, spread

# Holding out this fold means training on all rows.
NO_FOLD = -1
_MIN_ROWS_PER_TASK = 10_000
# Every task holds all bin edges in memory, at 8 bytes each.
MAX_EDGES = 2**24


@dataclass(frozen=True)
class ForestLimits:
    """Optional approximations for random forest training.

    Splits are exact unless ``max_bins`` is set, which groups each input's values into that many quantile bins. Trees
    use all rows unless ``max_deep_rows`` is set, which fits and compares deep trees on a sample of about that size.
    """

    max_bins: int | None = None
    max_deep_rows: int | None = None

    def __post_init__(self):
        too_few_rows = self.max_deep_rows is not None and self.max_deep_rows < 100
        if too_few_rows or (self.max_bins is not None and self.max_bins < 2):
            raise SettingsError(f"{self} must allow at least 2 bins and 100 rows.")


@dataclass(frozen=True)
class TrainingSet:
    """Preprocessed training data.

    ``rows`` has a seeded ``row_hash``, the 0/1 label ``actual``, the ``fold``, and ``inputs`` with one value per term.
    """

    rows: DataFrame
    terms: Sequence[Term]
    fold_rows: Sequence[int]
    seed: int
    limits: ForestLimits = ForestLimits()

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(self.fold_rows)

    @cached_property
    def bounded(self) -> "TrainingSet":
        """This training set, downsampled by row hash to about ``max_deep_rows`` rows if it exceeds that limit."""
        if self.limits.max_deep_rows is None or self.size <= self.limits.max_deep_rows:
            return self
        is_sampled = (
            pmod(xxhash64("row_hash"), lit(self.size)) < self.limits.max_deep_rows
        )
        sampled_df = materialize(self.rows.where(is_sampled))
        counts_by_fold = dict(sampled_df.groupBy("fold").count().collect())
        fold_rows = [counts_by_fold.get(fold, 0) for fold in range(len(self.fold_rows))]
        limits = replace(
            self.limits, max_deep_rows=max(self.limits.max_deep_rows, sum(fold_rows))
        )
        return replace(self, rows=sampled_df, fold_rows=fold_rows, limits=limits)

    @cached_property
    def bin_edges(self) -> list[np.ndarray]:
        """Each input's inclusive upper bin edges: its distinct values, or exact quantiles if over ``max_bins``."""
        edges_df = (
            self.rows.select(posexplode("inputs").alias("input", "edge"))
            .groupBy("input", "edge")
            .count()
        )
        if max_bins := self.limits.max_bins:
            ranked_df = OrderedGroups.of(
                edges_df.withColumn("one", lit(1)), ["input"], ["edge"]
            ).scan(["count", "one"])
            quantile = floor(
                max_bins
                * (col("count_running") - col("count") / 2)
                / col("count_total")
            )
            bin_idx = when(col("one_total") <= max_bins, col("one_running")).otherwise(
                quantile
            )
            edges_df = ranked_df.groupBy("input", bin_idx).agg(
                F.max("edge").alias("edge")
            )
        edges = edges_df.select("input", "edge").limit(MAX_EDGES + 1).toArrow()
        if len(edges) > MAX_EDGES:
            raise SizeLimitError(
                f"Exact splits allow {MAX_EDGES:,} distinct values in all. Set max_bins."
            )
        input_indices = edges["input"].to_numpy()
        values = edges["edge"].to_numpy()
        return [
            np.sort(values[input_indices == index]) for index in range(len(self.terms))
        ]


def to_input_matrix(inputs: pa.ListArray) -> np.ndarray:
    """Convert an Arrow ``inputs`` column to a matrix with one row per record. Nulls become NaN."""
    return (
        inputs.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(inputs), -1 if len(inputs) else 0)
    )


@contextmanager
def training_set(
    split: DataSplit,
    preprocessor: Preprocessor,
    key: str,
    target: str,
    seed: int,
    limits: ForestLimits,
) -> Iterator[TrainingSet]:
    """Yield the preprocessed training split, cached within the context because learners scan it repeatedly."""
    if not all(map(sum, split.fold_sizes.values())):
        raise UnusableDataError(
            f"Training needs rows of both classes, but {target} does not take both 0 and 1."
        )
    terms = preprocessor.terms
    if not terms:
        raise UnusableDataError(
            "Training needs at least one feature that the table has and that is not constant."
        )
    train_df = preprocessor.prepare(split.train).select(
        shuffle_key(key, seed).alias("row_hash"),
        col(target).cast("int").alias("actual"),
        "fold",
        array_of(term.sql for term in terms).alias("inputs"),
    )
    with cached(
        spread(train_df, "row_hash", split.train_size // _MIN_ROWS_PER_TASK)
    ) as train_df:
        if train_df.where(exists("inputs", isnull)).count():
            raise UnusableDataError(
                "The training rows have missing measures. Clean the table first."
            )
        yield TrainingSet(
            train_df,
            terms,
            [sum(sizes) for sizes in zip(*split.fold_sizes.values())],
            seed,
            limits,
        )
