"""Distributed training of many decision trees at once.

Shallow trees grow level by level on a table of any size, following PLANET (Panda et al., VLDB 2009): each task builds
histograms of its rows by node, feature and bin, and these are merged across the cluster to find the best splits.

A deep tree has about as many nodes as rows, so its histograms would be no smaller than the table. If the binned rows
are small enough to broadcast, deep trees are distributed across tasks that all share those rows. Otherwise only the
top levels grow from histograms, and the rows of each subtree are shuffled to a single task that finishes it. All
strategies produce the same trees.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from numpy.lib.recfunctions import repack_fields
from pyspark.sql import DataFrame

from riskloom.models.training_set import TrainingSet, to_input_matrix
from riskloom.models.tree_steps import (
    HistogramCells,
    ForestSpec,
    Splits,
    Trees,
    bootstrap_weights,
)
from riskloom.runtime import (
    CONCURRENT_ACTIONS,
    run_concurrently,
    materialize,
    partition_count,
    release_shuffles,
)

# Trees up to this depth are considered shallow and are grown entirely from histograms.
MAX_HISTOGRAM_DEPTH = 12
# Approximate number of (row, tree) pairs a task processes at a time.
BLOCK_ROWS = 200_000
# Number of row blocks a task buffers while building histograms for successive trees.
MAX_BUFFERED_BLOCKS = 8
# Approximate limit on the histogram cells sent to a split-selection task. A single node may exceed it.
MAX_PART_CELLS = 2**20
# Large results are returned to Spark in batches of this many rows.
BATCH_ROWS = 20_000
# Limit on the total nodes of shallow trees in training, which are broadcast at 88 bytes per node.
MAX_GROWING_NODES = 2**21
# Histograms guaranteed to fit in this many cells are collected to the driver, which avoids a second stage.
MAX_COLLECTED_CELLS = 2**21
# Binned rows are broadcast up to this size.
MAX_BROADCAST_BYTES = 2**27
# Above the broadcast limit: the maximum sampled rows per subtree task, and the number of trees sharing a shuffle.
BRANCH_ROWS = 500_000
TREES_PER_SHUFFLE = 10
_ROW_FIELDS = ["row_hash", "fold", "actual"]

# Maps batches of fully grown trees and a block of records to output rows.
TreeVisitor = Callable[[Iterable[Trees], np.ndarray], Iterable[pa.Table]]
# Converts trees to one output row per node. An optional second argument selects the nodes; the default is all.
NodeTableBuilder = Callable[..., pa.Table]


def is_deep(max_depth: int) -> bool:
    """Return whether trees of this depth have too many nodes to grow from histograms alone."""
    return max_depth > MAX_HISTOGRAM_DEPTH


def _is_broadcastable(training: TrainingSet, spec: ForestSpec) -> bool:
    return training.size * spec.record_type.itemsize <= MAX_BROADCAST_BYTES


def grow_forest(
    training: TrainingSet,
    spec: ForestSpec,
    build_node_table: NodeTableBuilder,
    schema: str,
) -> DataFrame:
    """Grow the trees in ``spec`` and return the rows that ``build_node_table`` produces for them."""
    spark = training.rows.sparkSession
    deep = is_deep(spec.max_depth)
    if deep and _is_broadcastable(training, spec):
        return _grow_on_broadcast_rows(
            training,
            spec,
            lambda tree_batches, _: map(build_node_table, tree_batches),
            schema,
        )

    def build_subtree_tables(
        tree: Trees, nodes: np.ndarray, _: np.ndarray
    ) -> list[pa.Table]:
        return [build_node_table(tree, nodes)]

    node_dfs = []
    for trees in _grow_from_histograms(training, spec, BRANCH_ROWS if deep else 0):
        finished_nodes = np.setdiff1d(np.arange(trees.size), trees.open_leaves())
        if len(finished_nodes):
            node_dfs.append(
                spark.createDataFrame(build_node_table(trees, finished_nodes), schema)
            )
        if len(finished_nodes) < trees.size:
            node_dfs += map(
                _materialize,
                _grow_subtrees(training, trees, build_subtree_tables, schema),
            )
    return reduce(DataFrame.union, node_dfs)


def grow_and_visit(
    training: TrainingSet,
    spec: ForestSpec,
    visitor: TreeVisitor,
    schema: str,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Grow the trees in ``spec`` and pass each one to ``visitor`` with all of its held-out rows.

    The spec must list the same trees for every ``min_leaf``. ``aggregate`` reduces any visitor output that is
    materialized.
    """
    if is_deep(spec.max_depth) and _is_broadcastable(training, spec):
        return _grow_on_broadcast_rows(training, spec, visitor, schema)
    if is_deep(spec.max_depth):
        result_dfs = (
            _materialize(aggregate(subtree_df))
            for partial_trees in _grow_from_histograms(training, spec, BRANCH_ROWS)
            for subtree_df in _grow_subtrees(
                training,
                partial_trees,
                lambda tree, _, records: visitor([tree], records),
                schema,
            )
        )
        return reduce(DataFrame.union, result_dfs)

    def apply_visitor(trees: Trees) -> DataFrame:
        broadcast_trees = training.rows.sparkSession.sparkContext.broadcast(
            trees.plain()
        )

        def visit_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fitted_trees = Trees.from_plain(broadcast_trees.value)
            for records in _iter_binned_blocks(batches, fitted_trees.recipe):
                for table in visitor([fitted_trees], records):
                    yield from table.to_batches()

        return training.rows.mapInArrow(visit_partition, schema)

    return reduce(
        DataFrame.union, map(apply_visitor, _grow_from_histograms(training, spec))
    )


def to_bin_matrix(records: np.ndarray) -> np.ndarray:
    """Return the records' bins as a contiguous matrix, which is much faster to index than the records themselves."""
    return np.ascontiguousarray(records["bins"])


def _iter_binned_blocks(
    batches: Iterable[pa.RecordBatch], spec: ForestSpec
) -> Iterator[np.ndarray]:
    """Yield a partition's training rows as binned records, in blocks of about ``BLOCK_ROWS``."""
    buffer = []
    for batch in batches:
        records = np.empty(batch.num_rows, spec.record_type)
        for name in _ROW_FIELDS:
            records[name] = batch[name].to_numpy()
        for index, values in enumerate(to_input_matrix(batch["inputs"]).T):
            records["bins"][:, index] = np.searchsorted(spec.edges[index], values)
        buffer.append(records)
        if sum(map(len, buffer)) >= BLOCK_ROWS:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _grow_from_histograms(
    training: TrainingSet, spec: ForestSpec, max_subtree_rows: int = 0
) -> Iterator[Trees]:
    """Grow and yield trees in groups of bounded size, leaving nodes with at most ``max_subtree_rows`` rows unsplit.

    Several groups are grown concurrently when there are too few partitions to use all cores.
    """
    spark = training.rows.sparkSession
    n_trees = len(spec.number)
    n_partitions = partition_count(training.rows)
    n_cores = spark.sparkContext.defaultParallelism
    n_work_blocks = training.size * n_trees // BLOCK_ROWS
    concurrency = max(
        1, min(n_cores // n_partitions, n_work_blocks, CONCURRENT_ACTIONS)
    )
    max_tree_nodes = 2 ** (spec.max_depth + 1)
    if max_subtree_rows:
        max_tree_nodes = 1 + 2 * spec.max_depth * (training.size // max_subtree_rows)
    group_size = math.ceil(
        min(n_trees, max(1, MAX_GROWING_NODES // max_tree_nodes)) / concurrency
    )

    def grow_group(first_tree: int) -> Trees:
        trees = Trees.roots(
            spec.only(slice(first_tree, first_tree + group_size)), training.size
        )
        nodes = np.arange(trees.size)
        while len(nodes):
            nodes = trees.split(
                nodes,
                _find_best_splits(
                    training, n_partitions, trees, nodes, n_cores // concurrency
                ),
            )
            nodes = nodes[trees.rows[nodes] > max_subtree_rows]
        return trees

    jobs = [
        partial(grow_group, first_tree) for first_tree in range(0, n_trees, group_size)
    ]
    for start in range(0, len(jobs), concurrency):
        yield from run_concurrently(spark, jobs[start : start + concurrency])


def _find_best_splits(
    training: TrainingSet,
    n_partitions: int,
    trees: Trees,
    nodes: np.ndarray,
    min_tasks: int,
) -> Splits:
    """Find the best split for each of ``nodes`` (sorted ascending) in one pass over the rows.

    The histograms of a level grow with the row count, so large ones are spread over ``min_tasks`` or more tasks
    and no task holds them all.
    """
    broadcast_trees = training.rows.sparkSession.sparkContext.broadcast(trees.plain())
    cum_max_cells = np.cumsum(
        trees.most_cells(
            nodes, n_partitions + training.size // (MAX_BUFFERED_BLOCKS * BLOCK_ROWS)
        )
    )
    cells_per_partition = min(MAX_PART_CELLS, math.ceil(cum_max_cells[-1] / min_tasks))
    partition_starts = nodes[
        np.unique((cum_max_cells - 1) // cells_per_partition, return_index=True)[1]
    ]

    def build_histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in _build_partition_histograms(
            Trees.from_plain(broadcast_trees.value), nodes, batches
        ):
            first, last = np.searchsorted(
                partition_starts, cells.node[[0, -1]], side="right"
            )
            payloads = [
                chunk.to_bytes()
                for chunk in cells.cut_before(partition_starts[first:last])
            ]
            yield pa.record_batch(
                {"part": np.arange(first - 1, last, dtype=np.int32), "cells": payloads}
            )

    def choose_partition_splits(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _choose_splits(Trees.from_plain(broadcast_trees.value), batches)

    histograms_df = training.rows.mapInArrow(build_histograms, "part int, cells binary")
    if cum_max_cells[-1] <= MAX_COLLECTED_CELLS:
        splits = _choose_splits(trees, histograms_df.toArrow().to_batches())
    else:
        schema = ", ".join(f"`{name}` bigint" for name in Splits._fields)
        splits_df = histograms_df.repartitionById(
            len(partition_starts), "part"
        ).mapInArrow(choose_partition_splits, schema)
        splits = splits_df.toArrow()
        release_shuffles(splits_df)
    broadcast_trees.destroy()
    return Splits._make(column.to_numpy() for column in splits.sort_by("node").columns)


def _build_partition_histograms(
    trees: Trees, nodes: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[HistogramCells]:
    """Yield a partition's histograms for ``nodes`` (sorted ascending) in small chunks. A cell may appear in several."""
    tree_indices = np.unique(trees.tree[nodes], return_inverse=True)[1]
    blocks = (
        (repack_fields(block[_ROW_FIELDS]), to_bin_matrix(block))
        for block in _iter_binned_blocks(batches, trees.recipe)
    )
    while buffer := list(islice(blocks, MAX_BUFFERED_BLOCKS)):
        group_ids = tree_indices // math.ceil(BLOCK_ROWS / len(buffer[0][0]))
        for node_group in np.split(nodes, np.flatnonzero(np.diff(group_ids)) + 1):
            samples = (
                (trees.sample(records, bins, node_group), bins)
                for records, bins in buffer
            )
            histograms = (
                trees.count(node_group, sample, bins)
                for sample, bins in samples
                if len(sample.row)
            )
            yield from _merge_histograms(trees, histograms, BLOCK_ROWS)
        buffer.clear()


def _merge_histograms(
    trees: Trees, histograms: Iterable[HistogramCells], max_cells: float = math.inf
) -> Iterator[HistogramCells]:
    """Merge ``histograms`` incrementally, flushing the result whenever it exceeds ``max_cells``."""
    buffer, buffered_cells, merged_cells = [], 0, 0
    for histogram in histograms:
        buffer.append(histogram)
        buffered_cells += len(histogram.node)
        if buffered_cells > max(2 * merged_cells, BLOCK_ROWS):
            buffer = [trees.add_up(buffer)]
            buffered_cells = merged_cells = len(buffer[0].node)
            if merged_cells > max_cells:
                yield buffer.pop()
                buffered_cells = merged_cells = 0
    if buffered_cells:
        yield trees.add_up(buffer)


def _choose_splits(trees: Trees, counts: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    """Merge the partial histograms from all tasks and choose splits for the nodes they cover."""
    histograms = (
        HistogramCells.from_bytes(payload.as_py())
        for batch in counts
        for payload in batch["cells"]
    )
    cells = next(_merge_histograms(trees, histograms), HistogramCells.empty())
    splits = (
        trees.choose(cells)
        if len(cells.node)
        else np.empty((len(Splits._fields), 0), np.int64)
    )
    return pa.record_batch(list(splits), list(Splits._fields))


def _grow_on_broadcast_rows(
    training: TrainingSet, spec: ForestSpec, visitor: TreeVisitor, schema: str
) -> DataFrame:
    """Broadcast the binned rows and grow trees from them in small batches within each task."""
    spark = training.rows.sparkSession
    trees_per_batch = math.ceil(BLOCK_ROWS / training.size)

    def serialize_records(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in _iter_binned_blocks(batches, spec):
            yield pa.record_batch({"records": [records.tobytes()]})

    serialized = training.rows.mapInArrow(serialize_records, "records binary").toArrow()
    broadcast_records = spark.sparkContext.broadcast(
        b"".join(block.as_buffer() for block in serialized["records"])
    )

    # Only trees with the smallest ``min_leaf`` are grown from scratch. Each larger value starts from a pruned copy.
    smallest_min_leaf, *larger_min_leaves = np.unique(spec.min_leaf)
    base_spec = spec.only(spec.min_leaf == smallest_min_leaf)

    def iter_fitted_trees(
        tree_indices: np.ndarray, records: np.ndarray
    ) -> Iterator[Trees]:
        bins = to_bin_matrix(records)
        for start in range(0, len(tree_indices), trees_per_batch):
            trees = Trees.roots(
                base_spec.only(tree_indices[start : start + trees_per_batch]),
                len(records),
            )
            trees.finish(records, bins)
            yield trees
            for min_leaf in larger_min_leaves:
                trees = trees.cut_back(min_leaf)
                trees.finish(records, bins)
                yield trees

    def grow_partition_trees(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = np.frombuffer(broadcast_records.value, spec.record_type)
        for batch in batches:
            for table in visitor(
                iter_fitted_trees(batch["id"].to_numpy(), records), records
            ):
                yield from table.to_batches(BATCH_ROWS)

    n_tasks = min(len(base_spec.number), spark.sparkContext.defaultParallelism)
    return spark.range(len(base_spec.number), numPartitions=n_tasks).mapInArrow(
        grow_partition_trees, schema
    )


def _grow_subtrees(
    training: TrainingSet,
    partial_trees: Trees,
    visitor: Callable[[Trees, np.ndarray, np.ndarray], Iterable[pa.Table]],
    schema: str,
) -> Iterator[DataFrame]:
    """Grow the remaining subtrees of ``partial_trees``, yielding one DataFrame per batch of trees.

    For each leaf of a partial tree, ``visitor`` receives the tree, the subtree's nodes and the records that reach it.
    """
    sc = training.rows.sparkSession.sparkContext
    n_trees = len(partial_trees.recipe.number)
    broadcast_trees = sc.broadcast(partial_trees.plain())
    n_salts = math.ceil(training.size / BRANCH_ROWS)

    def route_records(
        tree_indices: range, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        trees = Trees.from_plain(broadcast_trees.value)
        spec = trees.recipe
        is_open = np.isin(np.arange(trees.size), trees.open_leaves())
        for records in _iter_binned_blocks(batches, spec):
            bins = to_bin_matrix(records)
            for tree in tree_indices:
                is_held_out = records["fold"] == spec.held_out[tree]
                rows = np.flatnonzero(
                    is_held_out
                    | (bootstrap_weights(records["row_hash"], spec.number[tree]) > 0)
                )
                leaves = trees.descend(tree, bins, rows)
                # A finished leaf can receive any number of held-out rows, so salt its key to avoid skew.
                branch_keys = leaves * n_salts + np.where(
                    is_open[leaves], 0, records["row_hash"][rows] % n_salts
                )
                selected = np.flatnonzero(is_open[leaves] | is_held_out[rows])
                order = selected[np.argsort(branch_keys[selected])]
                branch_keys, starts = np.unique(branch_keys[order], return_index=True)
                if len(branch_keys):
                    payloads = [
                        chunk.tobytes()
                        for chunk in np.split(records.take(rows[order]), starts[1:])
                    ]
                    yield pa.record_batch({"branch": branch_keys, "records": payloads})

    def finish_subtree(branch_table: pa.Table) -> pa.Table:
        trees = Trees.from_plain(broadcast_trees.value)
        leaf = branch_table["branch"][0].as_py() // n_salts
        records = np.frombuffer(
            b"".join(chunk.as_buffer() for chunk in branch_table["records"]),
            trees.recipe.record_type,
        )
        tree = trees.only(trees.tree[leaf])
        subtree_root = np.count_nonzero(trees.tree[:leaf] == trees.tree[leaf])
        first_new_node = tree.size
        tree.finish(records, to_bin_matrix(records))
        return pa.concat_tables(
            visitor(tree, np.r_[subtree_root, first_new_node : tree.size], records)
        )

    for start in range(0, n_trees, TREES_PER_SHUFFLE):
        tree_indices = range(start, min(start + TREES_PER_SHUFFLE, n_trees))
        n_tasks = max(sc.defaultParallelism, len(tree_indices) * n_salts)
        routed_df = training.rows.mapInArrow(
            partial(route_records, tree_indices), "branch bigint, records binary"
        )
        yield routed_df.repartition(n_tasks, "branch").groupBy("branch").applyInArrow(
            finish_subtree, schema
        )


def _materialize(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and release its shuffle data."""
    result = materialize(frame)
    release_shuffles(frame)
    return result
