"""Deep trees on low-dimensional vectors, for models with too many nodes to fit on one machine.

Large nodes near the root are split level by level. A single shuffle then groups the bootstrap rows of each small node,
and one task grows that node's entire subtree. Subtrees stay on the executors that trained them, and rows are shuffled
to them for scoring. The splits match those of ``grow_trees`` for the same seed.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import Self

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.vectors import active_indices, active_values
from featureworks.operators.sparse_trees import (
    MIN_GAIN,
    TreeGrowthSettings,
    BinnedSample,
    Trees,
    get_leaf_values,
    binned,
    flatten,
    grow_levels,
)
from featureworks.operators.tree_routes import Bins, BinnedColumns, Routes
from featureworks.session import checkpoint

# Pickle this module by value so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A node with fewer bootstrap rows than this has its subtree grown in a single task.
_SUBTREE_ROWS = 100_000
_TASK_BYTES = 64 * 2**20
_SCORED_ROWS = 100_000
# Fixed-point scale for votes, so probabilities do not depend on summation order.
_PARTS = 2**31

# (tree index, slot of a leaf in that tree's top levels)
SubtreeKey = tuple[int, int]


@dataclass(frozen=True)
class Subtrees:
    """The ``top`` levels of all trees and an RDD of the subtrees ``below`` their leaves, keyed by ``SubtreeKey``."""

    top: Trees
    below: RDD

    @classmethod
    def grow(cls, entries: DataFrame, n_rows: int, growth: TreeGrowthSettings) -> Self:
        """Train the top levels and their subtrees. See ``grow_trees`` for the input schema."""
        with binned(entries, n_rows, growth) as (bins, samples):
            top = grow_levels(bins, samples, growth, min_rows=_SUBTREE_ROWS)
            routes, slots_by_depth = top.routes()
            depths = np.split(
                get_leaf_values(slots_by_depth, np.arange(len(slots_by_depth))),
                routes.first[1:-1],
            )
            n_cores = samples.context.defaultParallelism
            n_tasks = n_cores * math.ceil(
                n_rows * growth.n_trees * (growth.width + 2) / (n_cores * _TASK_BYTES)
            )
            groups = samples.flatMap(
                partial(_partition_training_rows, routes)
            ).groupByKey(n_tasks)
            subtrees = groups.map(
                partial(_grow_subtree, bins, growth, depths), preservesPartitioning=True
            )
            subtrees.persist(StorageLevel.DISK_ONLY).count()
        return cls(top, subtrees)

    def score(self, rows: DataFrame, vector: Column) -> DataFrame:
        """Add a ``probability`` column with the positive-class probability averaged over the trees."""
        n_blocks = max(1, math.ceil(rows.count() / _SCORED_ROWS))
        rows = checkpoint(
            rows.repartition(n_blocks).withColumn(
                "_row", F.monotonically_increasing_id()
            )
        )
        entries_df = rows.select(
            "_row",
            active_indices(vector).alias("at"),
            active_values(vector).alias("values"),
        )
        keyed_rows = entries_df.rdd.mapPartitions(
            partial(_partition_scoring_rows, self.top.bins, self.top.routes()[0])
        )
        n_tasks = self.below.getNumPartitions()
        total_votes = _PARTS * int(self.top.roots.any(axis=1).sum())
        votes = (
            self.below.join(keyed_rows.partitionBy(n_tasks), n_tasks)
            .values()
            .map(_predict_subtree_votes)
        )
        sums = votes.combineByKey(
            partial(_add_votes, None), _add_votes, np.add, n_blocks
        )
        probabilities = sums.flatMap(
            lambda block: enumerate((block[1] / total_votes).tolist(), start=block[0])
        )
        scores_df = rows.sparkSession.createDataFrame(
            probabilities, "_row bigint, probability double", verifySchema=False
        )
        return rows.join(scores_df, "_row", "left").drop("_row")


@dataclass(frozen=True)
class _Subtree:
    """A subtree stored as per-node arrays of split ``feature``, ``last_left`` bin and left ``child``.

    A leaf is its own child, and ``votes`` holds its fixed-point positive-class probability.
    """

    feature: np.ndarray
    last_left: np.ndarray
    child: np.ndarray
    votes: np.ndarray
    depth: int


def _group_by_slot(
    slot: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    sizes = np.bincount(slot)
    rows = rows.take(slot.astype(np.min_scalar_type(len(sizes))).argsort(kind="stable"))
    return (
        (slot_id, group)
        for slot_id, group in enumerate(np.split(rows, sizes.cumsum()[:-1]))
        if len(group)
    )


def _partition_training_rows(
    routes: Routes, sample: BinnedSample
) -> Iterator[tuple[SubtreeKey, np.ndarray]]:
    """Yield the bins, labels and bootstrap weights of the in-bag rows for each subtree, in columnar layout."""
    table = np.column_stack([sample.columns.matrix(), sample.label, sample.label])
    for tree, slot in routes.follow(sample.columns):
        table[:, -1] = weights = sample.drawn(tree)
        in_bag_rows = np.flatnonzero(weights > 0)
        for slot_id, slot_rows in _group_by_slot(slot.take(in_bag_rows), in_bag_rows):
            yield (tree, slot_id), table.take(slot_rows, axis=0).T.copy()


def _grow_subtree(
    bins: Bins,
    growth: TreeGrowthSettings,
    depths: list[np.ndarray],
    group: tuple[SubtreeKey, Iterable[np.ndarray]],
) -> tuple[SubtreeKey, _Subtree]:
    """Grow the entire subtree for one ``SubtreeKey``.

    Each row's ``cell`` encodes its class and active node. A trailing sentinel node holds rows that have reached a leaf.
    """
    (tree, slot), table = group[0], np.hstack(list(group[1]))
    cell, weights, n_bins = (
        2 * table[-2].astype(np.intp),
        table[-1].astype(float),
        np.diff(bins.first),
    )
    counts, levels, active_nodes, n_nodes = (
        [np.bincount(table[-2], weights, 2)[None]],
        [],
        np.array([0]),
        1,
    )
    for depth in range(depths[tree][slot], growth.max_depth):
        candidates, n_cells = growth.tried(tree, depth), np.intp(
            2 * len(active_nodes) + 2
        )
        histograms = (
            np.bincount(table[f] * n_cells + cell, weights, n_bins[f] * n_cells)
            for f in candidates
        )
        left = np.concatenate(
            [
                _cumulative_sum(hist.reshape(-1, 2, len(active_nodes) + 1))[:, :, :-1]
                for hist in histograms
            ]
        )
        gain = growth.gain(left[:, 0], left[:, 1], *left[-1])
        best = gain.argmax(axis=0)
        node = np.flatnonzero(gain[best, np.arange(len(best))] >= MIN_GAIN)
        best = best[node]
        feature = np.repeat(candidates, n_bins[candidates])[best]
        last_left = np.hstack([np.arange(n_bins[f]) for f in candidates])[best]
        counts.append(
            np.hstack(
                [left[best, :, node], left[-1, :, node] - left[best, :, node]]
            ).reshape(-1, 2)
        )
        levels.append(
            (active_nodes[node], feature, last_left, n_nodes + 2 * np.arange(len(node)))
        )

        splittable = np.flatnonzero(growth.can_split(counts[-1]))
        if len(splittable) == 0:
            break
        goes_right = np.zeros(len(cell), bool)
        for split_feature in set(feature.tolist()):
            thresholds = np.full(
                (2, len(active_nodes) + 1), n_bins[split_feature], table.dtype
            )
            thresholds[:, node[feature == split_feature]] = last_left[
                feature == split_feature
            ]
            goes_right |= table[split_feature] > thresholds.take(cell)
        next_node = np.full((len(active_nodes) + 1, 2), len(splittable))
        next_node[node[splittable // 2], splittable % 2] = np.arange(len(splittable))
        cell = np.array([next_node, next_node + len(splittable) + 1]).take(
            2 * cell + goes_right
        )
        active_nodes, n_nodes = n_nodes + splittable, n_nodes + 2 * len(node)
        if counts[-1][splittable].sum() < len(cell):
            active_rows = np.flatnonzero(
                (cell != len(splittable)) & (cell != 2 * len(splittable) + 1)
            )
            table, cell, weights = (
                table.take(active_rows, axis=1),
                cell.take(active_rows),
                weights.take(active_rows),
            )
    return (tree, slot), _build_pruned_subtree(
        levels, np.vstack(counts) * growth.class_weights, table.dtype
    )


def _cumulative_sum(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum along axis 0. Wide rows are added in place, which is faster than ``np.cumsum``."""
    if counts[0].size < 256:
        return counts.cumsum(axis=0)
    for previous_row, row in zip(counts, counts[1:]):
        row += previous_row
    return counts


def _build_pruned_subtree(
    levels: list[tuple[np.ndarray, ...]], weights: np.ndarray, bin_dtype: np.dtype
) -> _Subtree:
    """Build a subtree from per-level splits, pruning those whose leaves all predict the same class."""
    child = np.arange(len(weights), dtype=np.int32)
    feature = np.zeros(len(weights), np.int16)
    last_left = np.full(len(weights), np.iinfo(bin_dtype).max, bin_dtype)
    class_bits = 1 + (weights[:, 1] > weights[:, 0])
    for level in reversed(levels):
        node, *_, left = level
        class_bits[node] = class_bits[left] | class_bits[left + 1]
        keep_mask = class_bits[node] == 3
        for column, values in zip((feature, last_left, child), level[1:]):
            column[node[keep_mask]] = values[keep_mask]
    votes = np.rint(_PARTS * weights[:, 1] / (weights[:, 0] + weights[:, 1])).astype(
        np.uint32
    )
    return _Subtree(feature, last_left, child, votes, len(levels))


def _partition_scoring_rows(
    bins: Bins, routes: Routes, rows: Iterable[tuple]
) -> Iterator[tuple[SubtreeKey, tuple]]:
    """Group each block of rows with consecutive IDs by subtree.

    Each value holds the block's first ID and size, then the delta-encoded positions and bins of the subtree's rows.
    """
    rows = iter(rows)
    while block := list(islice(rows, _SCORED_ROWS)):
        ids, indices, values = zip(*block)
        columns = BinnedColumns.of(bins, len(ids), *flatten(indices, values))
        matrix = columns.matrix()
        positions = np.arange(len(ids), dtype=np.int32)
        for tree, slot in routes.follow(columns):
            for slot_id, slot_rows in _group_by_slot(slot, positions):
                # Delta-encode the positions to reduce shuffle size.
                deltas = np.diff(slot_rows, prepend=0)
                deltas = deltas.astype(np.min_scalar_type(deltas.max()))
                yield (tree, slot_id), (
                    ids[0],
                    len(ids),
                    deltas,
                    matrix.take(slot_rows, axis=0).T.copy(),
                )


def _predict_subtree_votes(pair: tuple[_Subtree, tuple]) -> tuple[int, tuple]:
    subtree, (first_row_id, block_size, deltas, table) = pair
    node = np.zeros(len(deltas), np.intp)
    row = np.arange(len(deltas))
    feature_offsets = subtree.feature * np.intp(len(deltas))
    child = subtree.child.astype(np.intp)
    for _ in range(subtree.depth):
        node = child.take(node) + (
            table.take(feature_offsets.take(node) + row) > subtree.last_left.take(node)
        )
    return first_row_id, (
        block_size,
        deltas.cumsum(dtype=np.intp),
        subtree.votes.take(node),
    )


def _add_votes(sums: np.ndarray | None, piece: tuple) -> np.ndarray:
    block_size, positions, votes = piece
    sums = np.zeros(block_size, np.int64) if sums is None else sums
    sums[positions] += votes
    return sums
