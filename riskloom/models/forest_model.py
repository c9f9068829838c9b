"""A forest model stored as a table of nodes, whether trained here or fitted externally."""

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    asc_nulls_first,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from riskloom.errors import MissingOutputError, SizeLimitError
from riskloom.functions.templates import array_of, literal
from riskloom.models.preprocessing import Term
from riskloom.models.training_set import to_input_matrix
from riskloom.operators.ordering import with_row_number
from riskloom.operators.readings import aggregate_per_column
from riskloom.runtime import collect_bounded, materialize
from riskloom.schema import TABLE_SCHEMAS

logger = logging.getLogger(__name__)

# ``gain`` is the decrease in Gini impurity at a split, weighted by the sampled rows that reach it.
NODE_SCHEMA = TABLE_SCHEMAS["forest_nodes"] + ", gain double"
# Maximum nodes in the group of trees held by one task, at 45 bytes each. A larger tree gets its own group.
TASK_NODES = 2_000_000
MAX_TREE_NODES = 20_000_000
MAX_TREES = 2**15
_STEPS_BETWEEN_CHECKS = 4
_NO_NODE = -(2**63)
_VOTE_SCHEMA = "shares double, answers bigint"


class _IndexedNodes(NamedTuple):
    """Node arrays indexed by position in ``ids``. Leaves and referenced but missing nodes point to themselves."""

    ids: np.ndarray
    entries: np.ndarray
    is_inner: np.ndarray
    input: np.ndarray
    threshold: np.ndarray
    share: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table) -> Self:
        """Index ``nodes`` for traversal from their roots."""
        root_ids = (
            nodes.filter(nodes["is_root"]).sort_by("tree_no")["node_id"].to_numpy()
        )
        id_columns = [
            nodes[name].fill_null(_NO_NODE).to_numpy()
            for name in ("node_id", "right_id", "left_id")
        ]
        ids, indices = np.unique(
            np.concatenate([root_ids, *id_columns]), return_inverse=True
        )
        root_indices, (node_indices, right, left) = indices[: len(root_ids)], np.split(
            indices[len(root_ids) :], 3
        )
        is_inner = nodes["input"].is_valid().to_numpy()

        def scatter(values: np.ndarray, fill_value: np.ndarray | float) -> np.ndarray:
            result = np.full(len(ids), fill_value, values.dtype)
            result[node_indices] = values
            return result

        children = [
            scatter(np.where(is_inner, side, node_indices), np.arange(len(ids)))
            for side in (right, left)
        ]
        return cls(
            ids,
            root_indices,
            is_inner=scatter(is_inner, False),
            input=scatter(nodes["input"].fill_null(0).to_numpy(), 0),
            threshold=scatter(nodes["threshold"].to_numpy(), np.nan),
            share=scatter(nodes["positive_share"].to_numpy(), np.nan),
            children=np.stack(children, axis=1),
        )

    def walk(self, node_indices: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Return the index of the terminal node each row of ``inputs`` reaches, starting from ``node_indices``."""
        node_indices, active_rows = node_indices.copy(), np.arange(len(node_indices))
        for _ in self.ids:
            node = node_indices[active_rows]
            row_offsets = active_rows * inputs.shape[1]
            for _ in range(_STEPS_BETWEEN_CHECKS):
                goes_left = inputs.take(
                    row_offsets + self.input.take(node)
                ) <= self.threshold.take(node)
                node = self.children.take(2 * node + goes_left)
            node_indices[active_rows] = node
            active_rows = active_rows[self.is_inner.take(node)]
            if not len(active_rows):
                return node_indices
        raise ValueError("A tree of the forest has a cycle.")

    def votes(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        """Return the sum (``shares``) and count (``answers``) of tree predictions for each row of ``inputs``."""
        vote_sums = np.zeros(len(inputs))
        vote_counts = np.zeros(len(inputs), np.int64)
        for root in self.entries:
            prediction = self.share.take(self.walk(np.full(len(inputs), root), inputs))
            has_prediction = ~np.isnan(prediction)
            vote_sums += np.where(has_prediction, prediction, 0)
            vote_counts += has_prediction
        return {"shares": vote_sums, "answers": vote_counts}


def _serialize_table(table: pa.Table | pa.RecordBatch) -> bytes:
    """Serialize a block of rows to one compressed value, which is much cheaper to shuffle than individual rows."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(content: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        content.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _compute_broadcast_votes(forest: Broadcast, inputs: Column) -> Column:
    """Compute the votes for each row using a broadcast forest."""

    @arrow_udf(_VOTE_SCHEMA)
    def compute_votes(rows: pa.Array) -> pa.Array:
        return pa.record_batch(
            _IndexedNodes(*forest.value).votes(to_input_matrix(rows))
        ).to_struct_array()

    return compute_votes(inputs)


def _compute_votes_by_tree_group(
    nodes: DataFrame, group_starts: Sequence[int], rows: DataFrame
) -> DataFrame:
    """Compute the votes for each ``_row`` from its ``inputs``, using the tree groups that begin at ``group_starts``.

    Each task receives the nodes of one group, then scores its shard of the rows block by block.
    """
    n_groups = len(group_starts)
    n_shards = math.ceil(
        2 * rows.sparkSession.sparkContext.defaultParallelism / n_groups
    )

    def serialize_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = (
                np.searchsorted(group_starts, batch["tree_no"].to_numpy(), side="right")
                - 1
            )
            for group in np.unique(group_ids):
                yield pa.record_batch(
                    {
                        "group": [group],
                        "content": [_serialize_table(batch.filter(group_ids == group))],
                    }
                )

    def serialize_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            columns = {
                str(index): values
                for index, values in enumerate(to_input_matrix(batch["inputs"]).T)
            }
            content = _serialize_table(
                pa.record_batch({"_row": batch["_row"]} | columns)
            )
            yield pa.record_batch({"block": batch["_row"][:1], "content": [content]})

    def compute_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(batch["task"], batch["block"], batch["content"])
        )
        for task, task_records in groupby(records, itemgetter(0)):
            records_by_type = groupby(task_records, lambda record: record[1].is_valid)
            forest = _IndexedNodes.of(
                pa.concat_tables(
                    _deserialize_table(content)
                    for *_, content in next(records_by_type)[1]
                )
            )
            for _, block, content in next(records_by_type, (True, []))[1]:
                row_ids, *inputs = _deserialize_table(content).columns
                votes = forest.votes(
                    np.column_stack([values.to_numpy() for values in inputs])
                )
                content = _serialize_table(pa.table({"_row": row_ids} | votes))
                yield pa.record_batch(
                    {"block": [block], "task": [task], "content": [content]}
                )

    def sum_votes(block: pa.Table) -> pa.Table:
        vote_sums = vote_counts = 0
        # Sum the groups in a fixed order so the floating-point results are deterministic.
        for votes in map(_deserialize_table, block.sort_by("task")["content"]):
            vote_sums = vote_sums + votes["shares"].to_numpy()
            vote_counts = vote_counts + votes["answers"].to_numpy()
        return pa.table(
            {"_row": votes["_row"], "shares": vote_sums, "answers": vote_counts}
        )

    group_tasks = explode(
        sequence(col("group") * n_shards, (col("group") + 1) * n_shards - 1)
    )
    block_tasks = explode(
        sequence(
            pmod(xxhash64("block"), n_shards),
            lit(n_groups * n_shards - 1),
            lit(n_shards),
        )
    )
    trees_df = nodes.mapInArrow(
        serialize_nodes, "group bigint, content binary"
    ).withColumn("task", group_tasks)
    blocks_df = rows.mapInArrow(
        serialize_rows, "block bigint, content binary"
    ).withColumn("task", block_tasks)
    return (
        trees_df.unionByName(blocks_df, allowMissingColumns=True)
        .repartitionById(n_groups * n_shards, col("task").cast("int"))
        .sortWithinPartitions("task", asc_nulls_first("block"))
        .mapInArrow(compute_votes, "block bigint, task bigint, content binary")
        .groupBy("block")
        .applyInArrow(sum_votes, f"_row bigint, {_VOTE_SCHEMA}")
    )


@dataclass(frozen=True)
class ForestModel:
    """A forest that averages its leaves' positive shares. Rows go left when the split term is at most the threshold.

    If a row reaches a missing child, that tree is excluded from the row's average. Such nodes are logged.
    """

    terms: Sequence[Term]
    nodes: DataFrame

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column. A single-group forest is broadcast; a larger one stays on the executors."""
        inputs = array_of(term.sql for term in self.terms)
        if len(self._groups) == 1:
            scored_df = df.withColumn(
                "_votes", _compute_broadcast_votes(self._broadcast, inputs)
            )
        else:
            rows = materialize(df.withColumn("_row", monotonically_increasing_id()))
            group_starts = [group[0] for group in self._groups]
            votes_df = _compute_votes_by_tree_group(
                self._numbered_nodes,
                group_starts,
                rows.select("_row", inputs.alias("inputs")),
            )
            votes_df = votes_df.select(
                "_row", struct("shares", "answers").alias("_votes")
            )
            scored_df = rows.join(votes_df.hint("merge"), "_row").drop("_row")
        return scored_df.withColumn(
            "probability", try_divide("_votes.shares", "_votes.answers")
        ).drop("_votes")

    def importances(self) -> DataFrame:
        """Return each term's fraction of the total impurity decrease and its rank (``place``)."""
        importance_sql = (
            "coalesce(try_divide(sum(if(feature = {feature}, gain, 0)), sum(gain)), 0)"
        )
        importances_df = aggregate_per_column(
            self.nodes,
            [term.name for term in self.terms],
            {"importance": importance_sql},
        )
        return with_row_number(importances_df, [-col("importance"), "feature"])

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the nodes into a package folder."""
        self.nodes.write.parquet(f"{folder}/nodes")

    @classmethod
    def load(cls, spark: SparkSession, folder: str, terms: Sequence[Term]) -> Self:
        """Load a model written by ``save``."""
        return cls(terms, spark.read.schema(NODE_SCHEMA).parquet(f"{folder}/nodes"))

    def _tree_sizes(self) -> dict[int, int]:
        """Return the node count of each tree, ordered by tree number, and warn about malformed nodes."""
        is_malformed = "if(feature IS NULL, isnull(positive_share), isnull(threshold) OR isnull(left_id | right_id))"
        # Checksum: the hashes of referenced child IDs should cancel out those of the existing non-root nodes.
        child_hashes = [
            f"if(isnull({child}), 0L, hash({child}))"
            for child in ("left_id", "right_id")
        ]
        tree_stats_df = self.nodes.groupBy("tree_no").agg(
            count("*").alias("nodes"),
            count_if("is_root").alias("roots"),
            expr(f"count_if({is_malformed}) broken"),
            expr(
                f"sum({' + '.join(child_hashes)} - if(is_root, 0L, hash(node_id))) != 0 AS unmatched"
            ),
        )
        trees = sorted(
            collect_bounded(tree_stats_df.where("roots > 0"), MAX_TREES, "trees")
        )
        if not trees:
            raise MissingOutputError("The forest has no trees.")
        if max(tree.nodes for tree in trees) > MAX_TREE_NODES:
            raise SizeLimitError(
                f"A tree of over {MAX_TREE_NODES:,} nodes does not fit a task."
            )
        if n_malformed := sum(tree.broken for tree in trees):
            logger.warning(
                "%d nodes of the forest lack a threshold, a child or a share.",
                n_malformed,
            )
        if any(tree.unmatched for tree in trees) and (
            n_missing := self._absent_children()
        ):
            logger.warning("The forest names %d children that do not exist.", n_missing)
        return {tree.tree_no: tree.nodes for tree in trees}

    def _absent_children(self) -> int:
        child_ids_df = self.nodes.select(
            explode(array("left_id", "right_id")).alias("node_id")
        ).dropna()
        return (
            child_ids_df.join(
                self.nodes.select("node_id").hint("merge"), "node_id", "left_anti"
            )
            .distinct()
            .count()
        )

    @cached_property
    def _numbered_nodes(self) -> DataFrame:
        """The nodes with the index of their split term as ``input``, which is null for leaves."""
        position = array_position(
            array_of(literal(term.name) for term in self.terms), col("feature")
        )
        unknown_feature_error = raise_error(
            concat(lit("The forest tests the unknown feature "), "feature")
        )
        input_index = (
            when(position == 0, unknown_feature_error)
            .otherwise(position - 1)
            .cast("int")
        )
        nodes = self.nodes.where(
            col("tree_no").between(self._groups[0][0], self._groups[-1][-1])
        )
        return nodes.withColumn("input", input_index).drop("feature", "gain")

    @cached_property
    def _groups(self) -> list[list[int]]:
        """The tree numbers, split into groups that each fit in one task."""
        groups, remaining_capacity = [], 0
        for tree_no, n_nodes in self._tree_sizes().items():
            if n_nodes > remaining_capacity:
                groups.append([])
                remaining_capacity = TASK_NODES
            groups[-1].append(tree_no)
            remaining_capacity -= n_nodes
        return groups

    @cached_property
    def _broadcast(self) -> Broadcast:
        return self.nodes.sparkSession.sparkContext.broadcast(
            tuple(_IndexedNodes.of(self._numbered_nodes.toArrow()))
        )
