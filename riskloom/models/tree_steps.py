"""NumPy routines that forest tasks run on one block of rows: bootstrap sampling, histograms and split selection.

Bootstrap weights are derived from a hash of the row and the tree, and a node's candidate features from a hash of its
position in the tree. Training is therefore deterministic: a tree does not depend on partitioning, on task retries, or
on whether a split was found from histograms aggregated across the cluster or within one task.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple, Self

import numpy as np

# Statistics of the sampled rows: distinct row count, total bootstrap weight, and weight of the positive class.
COUNT_FIELDS = ("rows", "weight", "positive")
# Fixed-point scale for probabilities. Summing integers makes a forest's total independent of tree order.
VOTE_UNIT = 2**40
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(15)])
_POISSON_LIMITS = np.floor(_POISSON_CDF * 2**32).astype(np.uint32)
_MARKS = 32
# Sampled rows are counted in slices small enough to fit in CPU cache and to pack all three counts into one integer.
_SLICE_ROWS = 2**17
_COUNT_BITS = 21
# Up to this many possible cells per counted value, a dense histogram is faster than sorting the values.
_DENSE_CELLS = 6
_STEPS_BETWEEN_CHECKS = 5


def _splitmix64(values: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Hash ``values`` and ``salt`` to pseudo-random 64-bit integers with the SplitMix64 finaliser."""
    mixed = (
        values.astype(np.uint64)
        + np.atleast_1d(salt).astype(np.uint64) * 0x9E3779B97F4A7C15
    )
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def bootstrap_weights(row_hashes: np.ndarray, tree_number: int) -> np.ndarray:
    """Return each row's bootstrap weight for a tree: Poisson(1), the limit of sampling with replacement."""
    draws = (_splitmix64(row_hashes, tree_number + 1) >> 32).astype(np.uint32)
    weights = np.zeros(len(row_hashes), np.uint8)
    for threshold in _POISSON_LIMITS[_POISSON_LIMITS < draws.max(initial=0)]:
        weights += draws > threshold
    return weights


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:] - bounds[:-1]


def _count_cells_dense(
    cells: Iterable[np.ndarray], marks: np.ndarray, possible: int
) -> list[np.ndarray]:
    """Return the non-empty histogram cells and their ``COUNT_FIELDS``.

    Each array in ``cells`` holds one cell index per row of ``marks``.
    """
    weight, label = np.divmod(np.arange(_MARKS), 2)
    packed_counts = (
        1 | weight << _COUNT_BITS | weight * label << 2 * _COUNT_BITS
    ).take(marks)
    histogram = np.zeros(possible, np.int64)
    for cell_ids in cells:
        np.add.at(histogram, cell_ids, packed_counts)
    non_empty = np.flatnonzero(histogram != 0)
    sums = histogram.take(non_empty)
    return [
        non_empty,
        *(
            (sums >> i * _COUNT_BITS) & (2**_COUNT_BITS - 1)
            for i in range(len(COUNT_FIELDS))
        ),
    ]


def _count_cells_sparse(
    cells: Iterable[np.ndarray], marks: np.ndarray, possible: int
) -> list[np.ndarray]:
    """Sort-based equivalent of ``_count_cells_dense`` for when most of the ``possible`` cells are empty."""
    dtype = np.int32 if possible * _MARKS < 2**31 else np.int64
    packed = np.concatenate(
        [cell_ids.astype(dtype) * _MARKS + marks for cell_ids in cells]
    )
    packed.sort()
    starts, rows = _find_runs(packed)
    cell_ids = packed.take(starts) // _MARKS
    mark = packed.take(starts) & (_MARKS - 1)
    starts, lengths = _find_runs(cell_ids)
    weight = rows * (mark >> 1)
    ends = starts + lengths - 1
    counts = (
        np.diff(np.cumsum(values).take(ends), prepend=0)
        for values in (rows, weight, weight * (mark & 1))
    )
    return [cell_ids.take(starts), *counts]


@dataclass(frozen=True)
class ForestSpec:
    """The trees to train. Each has a ``number`` within its forest, a ``held_out`` fold and a ``min_leaf``."""

    number: np.ndarray
    held_out: np.ndarray
    min_leaf: np.ndarray
    max_depth: int
    min_split: int
    edges: Sequence[np.ndarray]
    seed: int

    def only(self, trees: slice | np.ndarray) -> Self:
        """Return the spec for a subset of the trees. Training them separately gives identical trees."""
        return replace(
            self,
            number=self.number[trees],
            held_out=self.held_out[trees],
            min_leaf=self.min_leaf[trees],
        )

    @property
    def choices(self) -> int:
        """The number of candidate features per split."""
        return math.isqrt(len(self.edges))

    @property
    def bins(self) -> int:
        """The largest bin count of any feature, rounded up to a power of two."""
        return 1 << (max(map(len, self.edges)) - 1).bit_length()

    @property
    def record_type(self) -> np.dtype:
        """The structured dtype of a training row with each feature replaced by its bin index."""
        bins_field = ("bins", np.min_scalar_type(self.bins - 1), (len(self.edges),))
        return np.dtype(
            [("row_hash", "i8"), ("fold", "i4"), ("actual", "u1"), bins_field]
        )


class BootstrapSample(NamedTuple):
    """Sampled rows: their index in the block, their current node, and a ``mark`` packed as ``2 * weight + label``."""

    row: np.ndarray
    node: np.ndarray
    mark: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        """Return the rows where ``mask`` is true."""
        if mask.all():
            return self
        indices = np.flatnonzero(mask)
        return self._make(field.take(indices) for field in self)


class HistogramCells(NamedTuple):
    """The ``COUNT_FIELDS`` per node, candidate feature position (``choice``) and bin, sorted by those keys."""

    node: np.ndarray
    choice: np.ndarray
    input: np.ndarray
    bin: np.ndarray
    rows: np.ndarray
    weight: np.ndarray
    positive: np.ndarray

    def cut_before(self, nodes: np.ndarray) -> list[Self]:
        """Split the cells into chunks, starting a new one at each of ``nodes``, which must be in ascending order."""
        boundaries = np.searchsorted(self.node, nodes)
        return list(
            map(self._make, zip(*(np.split(field, boundaries) for field in self)))
        )

    def to_bytes(self) -> bytes:
        """Serialise as a header of field widths followed by the fields, each downcast to its smallest dtype."""
        downcast = [
            field.astype(np.min_scalar_type(field.max(initial=0))) for field in self
        ]
        return b"".join(
            [
                bytes(field.itemsize for field in downcast),
                *(field.tobytes() for field in downcast),
            ]
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        """Deserialise the output of ``to_bytes``. Fields stay downcast until histograms are merged."""
        widths = content[: len(cls._fields)]
        num_cells = (len(content) - len(widths)) // sum(widths)
        offsets = len(widths) + num_cells * np.cumsum([0, *widths])
        return cls._make(
            np.frombuffer(content, f"u{width}", num_cells, offset)
            for width, offset in zip(widths, offsets)
        )

    @classmethod
    def empty(cls) -> Self:
        """Return an empty histogram."""
        return cls._make(np.empty((len(cls._fields), 0), np.int64))


class Splits(NamedTuple):
    """The best split for each node.

    Holds the feature index ``input`` (-1 if there is no valid split), the last bin that goes left, and the
    ``COUNT_FIELDS`` of both the node and its left child.
    """

    node: np.ndarray
    input: np.ndarray
    bin: np.ndarray
    rows: np.ndarray
    weight: np.ndarray
    positive: np.ndarray
    left_rows: np.ndarray
    left_weight: np.ndarray
    left_positive: np.ndarray


class Trees:
    """Trees being trained, stored as one integer array with a column per node. Node ``t`` is the root of tree ``t``.

    ``left`` is 0 for a leaf, and the right child is at ``left + 1``. ``path`` is a node's heap index within its tree.
    A node with no valid split among its candidate features makes another ``attempt`` with the next candidates.
    """

    FIELDS = 11

    def __init__(self, spec: ForestSpec, table: np.ndarray):
        self.recipe, self.size = spec, table.shape[1]
        self._adopt(table)

    def _adopt(self, table: np.ndarray) -> None:
        self._table = table
        (
            self.tree,
            self.path,
            self.depth,
            self.attempt,
            self.parent,
            self.left,
            self.input,
            self.bin,
        ) = table[:8]
        self.rows, self.weight, self.positive = self.counts = table[8:]

    @classmethod
    def roots(cls, spec: ForestSpec, rows: int) -> Self:
        """Create unsplit roots. Until first counted, they have the placeholder counts of impure ``rows``-row nodes."""
        trees = cls(spec, np.zeros((cls.FIELDS, len(spec.number)), np.int64))
        trees.tree[:], trees.path[:] = np.arange(trees.size), 1
        trees.rows[:], trees.weight[:], trees.positive[:] = rows, 2, 1
        return trees

    def plain(self) -> tuple[dict, np.ndarray]:
        """Return the trees as a dict and an array, which workers can load from a broadcast without this library."""
        return vars(self.recipe), self._table[:, : self.size]

    @classmethod
    def from_plain(cls, state: tuple[dict, np.ndarray]) -> Self:
        """Restore trees from the output of ``plain``."""
        return cls(ForestSpec(**state[0]), state[1])

    def _part(self, spec: ForestSpec, mask: np.ndarray) -> Self:
        """Copy and reindex the nodes where ``mask`` is true, as the trees of ``spec``."""
        subset = type(self)(spec, self._table.take(np.flatnonzero(mask), axis=1))
        new_indices = np.cumsum(mask) - mask
        for pointers in (subset.tree, subset.parent, subset.left):
            pointers[:] = new_indices.take(pointers)
        return subset

    def only(self, tree: int) -> Self:
        """Return a copy of one tree. Continuing to train it separately gives an identical tree."""
        return self._part(
            self.recipe.only(slice(tree, tree + 1)), self.tree[: self.size] == tree
        )

    def _first_stop(self, skip_mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor, including itself, where ``skip_mask`` is false."""
        ancestor = np.where(skip_mask, self.parent[: self.size], np.arange(self.size))
        for _ in range(self.recipe.max_depth.bit_length()):
            ancestor = ancestor.take(ancestor)
        return ancestor

    def cut_back(self, min_leaf: int) -> Self:
        """Return a copy pruned of splits that violate a larger ``min_leaf``, ready to resume training with it.

        A best split that satisfies the stricter limit is still the best under it, so it can be reused.
        """
        left = self.left[: self.size]
        parent = self.parent[: self.size]
        is_root = self.depth[: self.size] == 0
        is_invalid = (left > 0) & (
            np.minimum(self.rows.take(left), self.rows.take(left + 1, mode="clip"))
            < min_leaf
        )
        keep_mask = is_root.take(self._first_stop(~is_root & ~is_invalid.take(parent)))
        trees = self._part(
            replace(self.recipe, min_leaf=np.full_like(self.recipe.min_leaf, min_leaf)),
            keep_mask,
        )
        trees.left[is_invalid[keep_mask]] = 0
        trees.attempt[is_invalid[keep_mask]] -= 1
        return trees

    def still_open(self, nodes: np.ndarray) -> np.ndarray:
        """Filter ``nodes`` to those that can still be split."""
        spec, positive = self.recipe, self.positive[nodes]
        has_enough_rows = self.rows[nodes] >= np.maximum(
            spec.min_split, 2 * spec.min_leaf[self.tree[nodes]]
        )
        is_new_root = (self.depth[nodes] == 0) & (self.attempt[nodes] == 0)
        is_impure = (positive > 0) & (positive < self.weight[nodes])
        has_candidates = (self.left[nodes] == 0) & (
            self.attempt[nodes] * spec.choices < len(spec.edges)
        )
        return nodes[
            (has_enough_rows | is_new_root)
            & is_impure
            & has_candidates
            & (self.depth[nodes] < spec.max_depth)
        ]

    def open_leaves(self) -> np.ndarray:
        """Return all nodes that can still be split."""
        return self.still_open(np.arange(self.size))

    def descend(self, tree: int, bins: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Traverse ``tree`` and return the leaf that each given row reaches."""
        leaves = np.full(len(row), tree)
        active = np.arange(len(row))
        depth = max(1, self.depth[self.size - 1])
        nodes = leaves
        row_offsets = row * bins.shape[1]
        steps = math.ceil(depth / math.ceil(depth / _STEPS_BETWEEN_CHECKS))
        while len(active):
            for _ in range(steps):
                nodes = self._step(nodes, bins, row_offsets)
            leaves[active] = nodes
            non_leaf = np.flatnonzero(self.left.take(nodes) > 0)
            active = active.take(non_leaf)
            nodes = nodes.take(non_leaf)
            row_offsets = row_offsets.take(non_leaf)
        return leaves

    def _step(
        self, nodes: np.ndarray, bins: np.ndarray, row_offsets: np.ndarray
    ) -> np.ndarray:
        """Move the rows at ``nodes`` down one level. Rows already at a leaf stay there."""
        child = self.left.take(nodes)
        child += (
            bins.take(row_offsets + self.input.take(nodes)) > self.bin.take(nodes)
        ) & (child > 0)
        return np.maximum(child, nodes, out=child)

    def sample(
        self, records: np.ndarray, bins: np.ndarray, leaves: np.ndarray
    ) -> BootstrapSample:
        """Return the rows of each tree's bootstrap sample that fall in ``leaves``."""
        leaf_mask, parts = self._flags(leaves), []
        for tree, start in product(
            np.unique(self.tree[leaves]), range(0, len(records), _SLICE_ROWS)
        ):
            batch = records[start : start + _SLICE_ROWS]
            weight = bootstrap_weights(batch["row_hash"], self.recipe.number[tree])
            in_bag = np.flatnonzero(
                (weight > 0) & (batch["fold"] != int(self.recipe.held_out[tree]))
            )
            row = start + in_bag
            mark = (2 * weight + batch["actual"]).take(in_bag)
            sample = BootstrapSample(row, self.descend(tree, bins, row), mark)
            parts.append(sample.where(leaf_mask.take(sample.node)))
        return BootstrapSample(*map(np.concatenate, zip(*parts)))

    def _flags(self, nodes: np.ndarray) -> np.ndarray:
        mask = np.zeros(self.size, bool)
        mask[nodes] = True
        return mask

    def _candidates(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's candidate features for its current attempt: the next few in its random permutation."""
        spec = self.recipe
        num_features = len(self.recipe.edges)
        node_hashes = _splitmix64(
            _splitmix64(spec.number[self.tree[nodes]], spec.seed), self.path[nodes]
        )
        permutations = np.argsort(
            _splitmix64(node_hashes[:, None], np.arange(num_features)), axis=1
        )
        positions = (
            self.attempt[nodes, None] * spec.choices + np.arange(spec.choices)
        ) % num_features
        return np.take_along_axis(permutations, positions, axis=1)

    def most_cells(self, nodes: np.ndarray, num_blocks: int) -> np.ndarray:
        """Return an upper bound on each node's non-empty cells when its rows are counted in ``num_blocks`` blocks."""
        num_bins = np.take(list(map(len, self.recipe.edges)), self._candidates(nodes))
        return np.minimum(num_blocks * num_bins, self.rows[nodes, None]).sum(axis=1)

    def count(
        self, nodes: np.ndarray, sample: BootstrapSample, bins: np.ndarray
    ) -> HistogramCells:
        """Build the histogram of ``sample``, omitting empty cells.

        ``sample`` must be non-empty and fall within ``nodes``, which must be in ascending order.
        """
        if len(sample.row) > _SLICE_ROWS:
            slices = zip(
                *(
                    np.array_split(field, math.ceil(len(field) / _SLICE_ROWS))
                    for field in sample
                )
            )
            return self.add_up(
                [self.count(nodes, BootstrapSample(*fields), bins) for fields in slices]
            )
        num_candidates = self.recipe.choices
        candidates = self._candidates(nodes)
        position_by_node = np.empty(self.size, np.intp)
        position_by_node[nodes] = np.arange(len(nodes))
        positions, row_offsets = (
            position_by_node.take(sample.node),
            sample.row * bins.shape[1],
        )

        # Give every possible cell a flat index, ordered by node, choice and bin.
        num_bins = np.take(list(map(len, self.recipe.edges)), candidates.ravel())
        offsets = np.cumsum(num_bins) - num_bins
        num_cells = num_bins.sum()
        cells = (
            offsets[choice::num_candidates].take(positions)
            + bins.take(row_offsets + features.take(positions))
            for choice, features in enumerate(candidates.T)
        )
        count_cells = (
            _count_cells_dense
            if num_cells <= _DENSE_CELLS * num_candidates * len(positions)
            else _count_cells_sparse
        )
        cell_ids, *counts = count_cells(cells, sample.mark, num_cells)

        slot = np.arange(len(offsets)).repeat(
            np.diff(np.searchsorted(cell_ids, offsets), append=len(cell_ids))
        )
        positions, bin_idx = slot // num_candidates, cell_ids - offsets.take(slot)
        return HistogramCells(
            nodes.take(positions),
            slot - positions * num_candidates,
            candidates.take(slot),
            bin_idx,
            *counts,
        )

    def add_up(self, histograms: Sequence[HistogramCells]) -> HistogramCells:
        """Merge the histograms of several blocks of rows by summing the counts of matching cells."""
        cells = HistogramCells._make(
            np.concatenate(field, dtype=np.int64) for field in zip(*histograms)
        )
        cell_keys = (
            cells.node * self.recipe.choices + cells.choice
        ) * self.recipe.bins + cells.bin
        order = np.argsort(cell_keys, kind="stable")
        starts, _ = _find_runs(cell_keys.take(order))
        key_fields = (
            field.take(order.take(starts)) for field in cells[: -len(COUNT_FIELDS)]
        )
        return HistogramCells(
            *key_fields,
            *(
                np.add.reduceat(values.take(order), starts)
                for values in cells[-len(COUNT_FIELDS) :]
            ),
        )

    def choose(self, cells: HistogramCells) -> Splits:
        """Find each node's split with the lowest Gini impurity across its candidate features and non-empty bins."""
        starts, lengths = _find_runs(cells.node * self.recipe.choices + cells.choice)

        def sum_left_right(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            cumulative = np.cumsum(values)
            start_sums = cumulative.take(starts) - values.take(starts)
            end_sums = cumulative.take(starts + lengths - 1)
            return (
                cumulative - start_sums.repeat(lengths),
                end_sums.repeat(lengths) - cumulative,
            )

        rows, weight, positive = counts = [
            sum_left_right(values)
            for values in (cells.rows, cells.weight, cells.positive)
        ]
        is_valid = np.minimum(*rows) >= self.recipe.min_leaf.take(
            self.tree.take(cells.node)
        )
        # Maximising this sum is equivalent to minimising the weighted Gini impurity of the two children.
        purity = sum(
            pos_weight * (pos_weight / np.maximum(total, 1))
            for pos_weight, total in zip(positive, weight)
        )
        purity[~is_valid] = -1

        starts, lengths = _find_runs(cells.node)
        best = np.flatnonzero(
            purity == np.maximum.reduceat(purity, starts).repeat(lengths)
        )
        best = best[_find_runs(cells.node[best])[0]]
        # The threshold is the midpoint between the last bin on the left and the first non-empty bin on the right.
        threshold = (cells.bin[best] + cells.bin.take(best + 1, mode="clip") - 1) // 2
        return Splits(
            cells.node[best],
            np.where(is_valid[best], cells.input[best], -1),
            threshold,
            *(left[best] + right[best] for left, right in counts),
            *(left[best] for left, _ in counts),
        )

    def split(self, nodes: np.ndarray, splits: Splits) -> np.ndarray:
        """Apply the ``splits`` chosen for ``nodes`` and return those nodes and new children that can still be split."""
        self.attempt[nodes] += 1
        self.rows[nodes] = 0
        self.counts[:, splits.node] = splits.rows, splits.weight, splits.positive
        is_valid = (splits.input >= 0) & (splits.rows >= self.recipe.min_split)
        parents = splits.node[is_valid]
        first_child = self.size
        self.size += 2 * len(parents)
        if self.size > self._table.shape[1]:
            self._adopt(np.pad(self._table, ((0, 0), (0, self.size))))
        self.input[parents], self.bin[parents] = (
            splits.input[is_valid],
            splits.bin[is_valid],
        )
        self.left[parents] = np.arange(first_child, self.size, 2)

        left_counts = np.stack(
            [splits.left_rows, splits.left_weight, splits.left_positive]
        )[:, is_valid]
        for side, counts in enumerate(
            [left_counts, self.counts[:, parents] - left_counts]
        ):
            children = slice(first_child + side, self.size, 2)
            self.tree[children], self.parent[children], self.counts[:, children] = (
                self.tree[parents],
                parents,
                counts,
            )
            self.path[children], self.depth[children] = (
                2 * self.path[parents] + side,
                self.depth[parents] + 1,
            )
        return self.still_open(np.r_[nodes, first_child : self.size])

    def finish(self, records: np.ndarray, bins: np.ndarray) -> None:
        """Grow all splittable leaves to completion. ``records`` must contain all of their rows."""
        nodes = self.open_leaves()
        stack = [(nodes, self.sample(records, bins, nodes), bins)] if len(nodes) else []
        while stack:
            nodes, sample, bins = stack.pop()
            if len(sample.row) > _SLICE_ROWS and len(nodes) > 1:
                stack += [
                    self._gathered(half, sample, bins)
                    for half in np.array_split(nodes, 2)
                ]
            elif len(sample.row):
                nodes = self.split(nodes, self.choose(self.count(nodes, sample, bins)))
                sample = sample._replace(
                    node=self._step(sample.node, bins, sample.row * bins.shape[1])
                )
                stack.append(
                    (nodes, sample.where(self._flags(nodes).take(sample.node)), bins)
                )

    def _gathered(
        self, nodes: np.ndarray, sample: BootstrapSample, bins: np.ndarray
    ) -> tuple[np.ndarray, BootstrapSample, np.ndarray]:
        """Filter ``sample`` to ``nodes``, copying its bins into a contiguous array once it fits in one slice."""
        sample = sample.where(self._flags(nodes).take(sample.node))
        if len(sample.row) > _SLICE_ROWS:
            return nodes, sample, bins
        return (
            nodes,
            sample._replace(row=np.arange(len(sample.row))),
            bins.take(sample.row, axis=0),
        )

    def votes(self, max_depth: int, min_split: int) -> np.ndarray:
        """Return each node's predicted probability, scaled by ``VOTE_UNIT``, as if pruned to these stricter limits."""
        parent = self.parent[: self.size]
        depth = self.depth[: self.size]
        ancestor = self._first_stop(
            (depth > 0) & ((depth > max_depth) | (self.rows[parent] < min_split))
        )
        return np.rint(
            self.positive[ancestor] / self.weight[ancestor] * VOTE_UNIT
        ).astype(np.int64)
