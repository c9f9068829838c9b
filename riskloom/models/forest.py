"""Random forests: hyperparameters, fitting to a node table, and cross-validation of a whole grid at once."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, astuple, dataclass
from functools import cache, partial
from itertools import groupby, product
from operator import itemgetter
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode_outer

from riskloom.errors import SettingsError
from riskloom.functions.templates import array_of
from riskloom.models.forest_growth import (
    to_bin_matrix,
    grow_and_visit,
    grow_forest,
    is_deep,
)
from riskloom.models.forest_model import MAX_TREES, NODE_SCHEMA, ForestModel
from riskloom.models.training_set import NO_FOLD, TrainingSet
from riskloom.models.tree_steps import VOTE_UNIT, ForestSpec, Trees
from riskloom.runtime import materialize

# A node id packs the tree number in the high bits and the path from the root in the low bits, which limits both.
UNLIMITED_DEPTH = 47
UNLIMITED = "unlimited"


@dataclass(frozen=True, order=True)
class RandomForest:
    """Decision trees fitted on bootstrap samples using Gini impurity, with sqrt(n_features) candidates per split.

    A node needs at least ``min_split`` sampled rows to be split, and each child needs at least ``min_leaf``.
    """

    name: ClassVar[str] = "random_forest"
    model_type: ClassVar[type] = ForestModel

    max_depth: int = UNLIMITED_DEPTH
    trees: int = 100
    min_split: int = 2
    min_leaf: int = 1

    def __post_init__(self):
        if (
            min(astuple(self)) < 1
            or self.max_depth > UNLIMITED_DEPTH
            or self.trees > MAX_TREES
        ):
            raise SettingsError(
                f"{self} needs positive values, at most {MAX_TREES} trees and depth {UNLIMITED_DEPTH}."
            )

    @property
    def params(self) -> dict:
        """The hyperparameters, formatted for reports and run logs."""
        return asdict(self) | (
            {"max_depth": UNLIMITED} if self.max_depth == UNLIMITED_DEPTH else {}
        )

    @staticmethod
    def fitted_rows(
        training: TrainingSet, grid: Sequence["RandomForest"]
    ) -> TrainingSet:
        """Return the rows used to fit and evaluate ``grid``. Any row limit applies only if it has deep trees."""
        return (
            training.bounded
            if any(is_deep(point.max_depth) for point in grid)
            else training
        )

    def fit(self, training: TrainingSet) -> ForestModel:
        """Fit the forest on the rows selected by ``fitted_rows``."""
        training = self.fitted_rows(training, [self])
        input_names = [term.name for term in training.terms]
        spec = _build_forest_spec(training, [self], held_out=[NO_FOLD])
        nodes = grow_forest(
            training, spec, partial(_build_node_table, input_names), NODE_SCHEMA
        )
        return ForestModel(training.terms, materialize(nodes))

    @staticmethod
    def cross_predict(
        training: TrainingSet, grid: Sequence["RandomForest"]
    ) -> DataFrame:
        """Return the out-of-fold ``probability`` for each fitted row and grid ``point``.

        A smaller forest is a prefix of a larger one, and a smaller depth or larger ``min_split`` only prunes the same
        tree. One forest per fold and ``min_leaf`` therefore covers the whole grid, and these forests are never
        stored. Unlike in separate fits, held-out feature values (but not labels) influence where a split threshold
        falls between adjacent training values.
        """
        training = RandomForest.fitted_rows(training, grid)
        spec = _build_forest_spec(
            training, grid, held_out=range(len(training.fold_rows))
        )
        compute_votes = partial(
            _compute_held_out_votes, [astuple(point) for point in grid]
        )
        key_cols = ["row_hash", "fold", "actual"]
        vote_cols = [f"votes_{point}" for point in range(len(grid))]
        schema = "row_hash bigint, fold int, actual int, " + ", ".join(
            f"{name} bigint" for name in vote_cols
        )

        def sum_votes(votes: DataFrame) -> DataFrame:
            return votes.groupBy(key_cols).sum(*vote_cols).toDF(*key_cols, *vote_cols)

        totals = sum_votes(
            grow_and_visit(training, spec, compute_votes, schema, sum_votes)
        )
        probabilities = array_of(
            f"{name} / {point.trees * VOTE_UNIT}"
            for name, point in zip(vote_cols, grid)
        )
        return totals.select(
            *key_cols, posexplode_outer(probabilities).alias("point", "probability")
        )


def _build_forest_spec(
    training: TrainingSet, grid: Sequence[RandomForest], held_out: Sequence[int]
) -> ForestSpec:
    """Specify the fewest trees, with the loosest stopping criteria, that cover ``grid`` for each ``held_out`` fold."""
    max_trees = max(point.trees for point in grid)
    fold, min_leaf, tree_no = np.array(
        list(product(held_out, sorted({p.min_leaf for p in grid}), range(max_trees)))
    ).T
    max_depth = max(point.max_depth for point in grid)
    min_split = min(point.min_split for point in grid)
    return ForestSpec(
        tree_no, fold, min_leaf, max_depth, min_split, training.bin_edges, training.seed
    )


def _build_node_table(
    input_names: Sequence[str], trees: Trees, nodes: np.ndarray | None = None
) -> pa.Table:
    """Convert the given finished ``nodes`` (all nodes by default) to an Arrow table with ``NODE_SCHEMA``."""
    nodes = np.arange(trees.size) if nodes is None else nodes

    def node_id(index: np.ndarray) -> np.ndarray:
        return (
            trees.recipe.number[trees.tree[index]] << (UNLIMITED_DEPTH + 1)
        ) | trees.path[index]

    def impurity(index: np.ndarray) -> np.ndarray:
        return (
            2
            * trees.positive[index]
            * (1 - trees.positive[index] / trees.weight[index])
        )

    left = trees.left[nodes]
    feature_idx = trees.input[nodes]
    edges = trees.recipe.edges
    is_leaf = left == 0
    right = np.where(is_leaf, 0, left + 1)
    edge_offsets = np.cumsum([0, *map(len, edges)])
    return pa.table(
        {
            "node_id": node_id(nodes),
            "tree_no": trees.recipe.number[trees.tree[nodes]].astype(np.int32),
            "is_root": trees.depth[nodes] == 0,
            "feature": pa.array(input_names).take(pa.array(feature_idx, mask=is_leaf)),
            "threshold": pa.array(
                np.concatenate(edges)[edge_offsets[feature_idx] + trees.bin[nodes]],
                mask=is_leaf,
            ),
            "left_id": pa.array(node_id(left), mask=is_leaf),
            "right_id": pa.array(node_id(right), mask=is_leaf),
            "positive_share": trees.positive[nodes] / trees.weight[nodes],
            "gain": pa.array(
                np.maximum(impurity(nodes) - impurity(left) - impurity(right), 0),
                mask=is_leaf,
            ),
        }
    )


def _compute_held_out_votes(
    grid: Sequence[tuple], grown: Iterable[Trees], records: np.ndarray
) -> Iterator[pa.Table]:
    """Yield each record's votes per grid point, summed over consecutive trees that hold out its fold."""

    def iter_trees() -> Iterator[tuple]:
        for trees in grown:
            pruned_votes = cache(trees.votes)
            yield from (
                (fold, trees, tree, pruned_votes)
                for tree, fold in enumerate(trees.recipe.held_out)
            )

    for fold, fold_trees in groupby(iter_trees(), itemgetter(0)):
        fold_records = records[records["fold"] == fold]
        bins, votes = to_bin_matrix(fold_records), np.zeros(
            (len(grid), len(fold_records)), np.int64
        )
        for _, trees, tree, pruned_votes in fold_trees:
            leaves = trees.descend(tree, bins, np.arange(len(fold_records)))
            for point_votes, (max_depth, n_trees, min_split, min_leaf) in zip(
                votes, grid
            ):
                if (
                    trees.recipe.number[tree] < n_trees
                    and trees.recipe.min_leaf[tree] == min_leaf
                ):
                    point_votes += pruned_votes(max_depth, min_split).take(leaves)
        columns = {
            "row_hash": fold_records["row_hash"],
            "fold": fold_records["fold"],
            "actual": fold_records["actual"].astype("i4"),
        }
        yield pa.table(
            columns
            | {f"votes_{point}": point_votes for point, point_votes in enumerate(votes)}
        )
