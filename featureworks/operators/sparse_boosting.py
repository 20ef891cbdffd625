"""Gradient-boosted trees that follow MLlib's algorithm but read only the active entries of each vector.

Each level of each tree runs as one Spark job, which aggregates target statistics by node and bin.
"""

import sys
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from featureworks.operators.sparse_trees import (
    MIN_GAIN,
    TreeGrowthSettings,
    BinnedSample,
    binned,
)
from featureworks.operators.tree_routes import Bins, Routes

# Pickle this module by value so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Fixed-point scale for rounding targets, so the trees do not depend on summation order.
_PARTS = 2**20


@dataclass
class Node:
    """A node's target statistics (count, sum, sum of squares) and split. The right child is at ``child + 1``."""

    sums: np.ndarray
    child: int = -1
    feature: int = -1
    threshold: float = -1.0
    gain: float = -1.0


def boost_trees(
    entries: DataFrame, n_rows: int, growth: TreeGrowthSettings, weights: list[float]
) -> list[list[Node]]:
    """Fit one regression tree per weight, without row or feature subsampling. See ``grow_trees`` for the schema."""
    trees = []
    moves = []
    tree_offsets = []
    n_slots = []
    margins = []
    with binned(entries, n_rows, growth) as (bins, samples):
        for weight in weights:
            nodes, leaves = [root := Node(np.zeros(3))], [root]
            tree_offsets.append(len(moves))
            moves.append((0, 0, 0, 0))
            n_slots.append(np.ones(growth.max_depth + 1, int))
            for depth in range(max(1, growth.max_depth)):
                routes = Routes(
                    np.array([*tree_offsets, len(moves)]),
                    np.array(n_slots),
                    np.array(moves).T,
                )
                histograms = samples.map(
                    partial(_sum_targets, routes, np.array(margins))
                ).treeReduce(np.add)
                root.sums = histograms[:, : bins.first[1]].sum(axis=(0, 1))
                for slot, (node, hist) in enumerate(zip(list(leaves), histograms)):
                    if depth < growth.max_depth and (
                        split := _split_node(bins, node, hist, nodes)
                    ):
                        leaves[slot], nonzero_child, low, high = split
                        leaves.append(nonzero_child)
                        moves.append((slot, node.feature, low, high))
                n_slots[-1][depth + 1 :] = len(leaves)
            margins += [weight * node.sums[1] / node.sums[0] for node in leaves]
            trees.append(nodes)
    return trees


def _sum_targets(
    routes: Routes, margins: np.ndarray, sample: BinnedSample
) -> np.ndarray:
    """Aggregate the target count, sum and sum of squares by slot and bin for the last tree.

    ``margins`` holds the margin contribution of each slot in the earlier trees.
    """
    columns = sample.columns
    bins = sample.columns.bins
    last_tree = len(routes.n_slots) - 1
    sign = 2.0 * sample.label - 1
    margin = np.zeros(columns.n_rows)
    for tree, slot in routes.follow(columns):
        if tree < last_tree:
            margin += margins[routes.first[tree] :].take(slot)
    target = 4 * sign / (1 + np.exp(2 * sign * margin)) if last_tree else sign

    shape, (row, bin_) = (
        routes.n_slots[last_tree, -1],
        len(bins.upper),
    ), columns.entries.T
    slot = slot.astype(np.intp)
    row_cells = [(row, slot[row] * shape[1] + bin_)]
    row_cells += [
        (slice(None), slot * shape[1] + bins.first[f] + column)
        for f, column in columns.dense.items()
    ]
    sums = []
    for power in range(3):
        terms = np.rint(target**power * _PARTS) / _PARTS
        hist = sum(
            (
                np.bincount(cells, terms[rows], np.prod(shape))
                for rows, cells in row_cells
            ),
            0.0,
        ).reshape(shape)
        feature_totals = np.add.reduceat(hist, bins.first[:-1], axis=1)
        hist[:, bins.of_zero] += (
            np.bincount(slot, terms, shape[0])[:, None] - feature_totals
        )
        sums.append(hist)
    return np.stack(sums, axis=-1)


def _split_node(
    bins: Bins, node: Node, hist: np.ndarray, nodes: list[Node]
) -> tuple[Node, Node, int, int] | None:
    """Split ``node`` in place to maximize variance reduction, appending its children to ``nodes``.

    Return the child that receives zero values, the other child, and that child's half-open bin range.
    Return None if the best gain is below ``MIN_GAIN``.
    """
    # Subtract each feature's total from its last bin so the cumulative sum resets to exactly 0 for the next feature.
    increments = hist.copy()
    increments[bins.first[1:] - 1] -= node.sums
    left = increments.cumsum(axis=0)
    right = node.sums - left
    scores = (left[:, 1] * right[:, 0] - right[:, 1] * left[:, 0]) ** 2 / np.maximum(
        left[:, 0] * right[:, 0], 1
    )
    best = int(scores.argmax())
    if (gain := scores[best] / node.sums[0] ** 2) < MIN_GAIN:
        return None
    node.child, node.feature, node.threshold, node.gain = (
        len(nodes),
        int(bins.feature[best]),
        bins.upper[best],
        gain,
    )
    nodes += [Node(left[best].copy()), Node(right[best].copy())]
    if node.threshold < 0:
        return nodes[-1], nodes[-2], bins.first[node.feature], best + 1
    return nodes[-2], nodes[-1], best + 1, bins.first[node.feature + 1]
