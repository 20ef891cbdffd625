"""Vectorized batch scoring for random forests, with probabilities that are bit-identical to MLlib's.

MLlib traverses every tree for every row and searches the sparse vector at every node. Here the rows at a node are a
bitset, so one instruction applies a split to 64 rows, and each active vector entry is read once for all trees.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from featureworks.operators.sparse_trees import Trees, get_leaf_values
from featureworks.operators.tree_routes import BinnedColumns, bitsets_to_indices

# Pickle this module by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Trees are scored in groups of about this many leaves, so their row bitsets fit in the CPU cache.
_GROUP_LEAVES = 2048
_WORD = np.dtype("<u8")
# Level-wise scoring incurs Python overhead per batch, tree and level. A batch is flushed when it reaches either size.
_BATCH_ROWS, _BATCH_BYTES = 60_000, 16 * 2**20


class ForestScorer:
    """A bitset-based scorer for a binary classification forest, built from a node table sorted by ``tree`` and ``id``.

    A split node has a ``feature``, a ``threshold`` and the child IDs ``left`` and ``right``. A leaf has negative child
    IDs and the weighted class counts ``weight_0`` and ``weight_1``.
    """

    def __init__(self, nodes: pa.Table) -> None:
        tree, left, right, feature = (
            np.asarray(nodes[name], np.int64)
            for name in ("tree", "left", "right", "feature")
        )
        threshold, weight_0, weight_1 = (
            np.asarray(nodes[name]) for name in ("threshold", "weight_0", "weight_1")
        )
        root = tree.searchsorted(tree)
        is_split = left >= 0

        # Index the distinct (feature, threshold) conditions. A sentinel per feature covers values above all thresholds.
        self.thresholds = np.unique(threshold[is_split])
        self.tests = np.union1d(
            *(
                self._key(feature[is_split], value)
                for value in (threshold[is_split], np.nan)
            )
        )
        condition_ids = self.tests.searchsorted(self._key(feature, threshold))

        # The default child (taken by the value 0) reuses its parent's bitset. The other gets a new one, indexed by split.
        default_child, other_child = root + np.where(
            threshold < 0, [right, left], [left, right]
        )
        splits_before = is_split.cumsum() - is_split
        new_bitset_ids = 1 + splits_before - splits_before[root]
        bitset_ids = np.zeros(len(tree), np.int64)
        n_trees = int(tree[-1]) + 1
        self.n_sets = 2 ** int(new_bitset_ids[is_split].max(initial=0)).bit_length()
        self.group_size = max(1, _GROUP_LEAVES // self.n_sets)
        self.levels = [[] for _ in range(0, n_trees, self.group_size)]
        level = np.unique(root)
        while len(level := level[is_split[level]]):
            bitset_ids[default_child[level]], bitset_ids[other_child[level]] = (
                bitset_ids[level],
                new_bitset_ids[level],
            )
            group_ids, index_in_group = np.divmod(tree[level], self.group_size)
            offsets = index_in_group * self.n_sets
            split_ops = np.array(
                [
                    offsets + bitset_ids[level],
                    offsets + new_bitset_ids[level],
                    condition_ids[level],
                ]
            )
            unique_group_ids, starts = np.unique(group_ids, return_index=True)
            for group_id, group_ops in zip(
                unique_group_ids, np.split(split_ops, starts[1:], axis=1)
            ):
                self.levels[group_id].append(group_ops)
            level = np.column_stack([default_child[level], other_child[level]]).ravel()

        total_weight = weight_0 + weight_1
        class_probs = (
            np.column_stack([weight_0, weight_1])
            / np.where(total_weight == 0, 1, total_weight)[:, None]
        )
        self.shares = np.zeros((n_trees, self.n_sets, 2))
        self.shares[tree[~is_split], bitset_ids[~is_split]] = class_probs[~is_split]

    def probabilities(self, indices: pa.Array, values: pa.Array) -> pa.Array:
        """Return the positive-class probability of each vector, given as lists of its active indices and values."""
        n_words = len(indices) // 64 + 1
        non_default_rows = self._rows_unlike_zero(indices, values, n_words)
        votes = np.zeros((len(indices), 2))
        for group_id, levels in enumerate(self.levels):
            group_probs = self.shares[group_id * self.group_size :][: self.group_size]
            bitsets = np.zeros((len(group_probs) * self.n_sets, n_words), _WORD)
            bitsets[:: self.n_sets] = np.iinfo(_WORD).max
            for source, target, condition_ids in levels:
                parent_rows = bitsets[source]
                moved_rows = parent_rows & non_default_rows[condition_ids]
                bitsets[source], bitsets[target] = parent_rows ^ moved_rows, moved_rows
            for leaf_probs, leaf_ids in zip(
                group_probs,
                bitsets_to_indices(
                    bitsets.reshape(len(group_probs), -1, n_words), len(indices)
                ),
            ):
                votes += leaf_probs.take(leaf_ids, axis=0)
        return pa.array(votes[:, 1] / (votes[:, 0] + votes[:, 1]))

    def _key(self, feature: np.ndarray, value: np.ndarray | float) -> np.ndarray:
        return feature * (len(self.thresholds) + 1) + self.thresholds.searchsorted(
            value
        )

    def _rows_unlike_zero(
        self, indices: pa.Array, values: pa.Array, n_words: int
    ) -> np.ndarray:
        """Return a bitset per split condition of the rows that take the non-default branch.

        A row does so when the threshold lies between its feature value and 0.
        """
        row_ids = np.arange(len(indices)).repeat(indices.value_lengths().to_numpy())
        feature = indices.flatten().to_numpy().astype(np.int64)
        bounds = [
            self.tests.searchsorted(self._key(feature, value))
            for value in (values.flatten().to_numpy(), 0.0)
        ]
        crosses_threshold = bounds[0] != bounds[1]
        word, bit = np.divmod(row_ids[crosses_threshold], 64)
        bit_flips = np.zeros((len(self.tests), n_words), _WORD)
        for bound in bounds:
            np.add.at(
                bit_flips.reshape(-1),
                bound[crosses_threshold] * n_words + word,
                np.uint64(1) << bit.astype(np.uint64),
            )
        return np.bitwise_xor.accumulate(bit_flips, axis=0, out=bit_flips)


class LevelwiseScorer:
    """A ``ForestScorer`` equivalent for trees with few split features per level. Cost scales with depth, not node count."""

    def __init__(self, trees: Trees, class_weights: tuple[float, float]) -> None:
        self.bins, (self.routes, leaf_positions) = trees.bins, trees.routes()
        weights = (
            get_leaf_values(
                leaf_positions,
                [trees.roots, *(level.children for level in trees.levels)],
            )
            * class_weights
        )
        total_weight = weights[:, 0] + weights[:, 1]
        self.shares = weights / np.where(total_weight == 0, 1, total_weight)[:, None]

    def probabilities(self, indices: pa.Array, values: pa.Array) -> pa.Array:
        """Return the positive-class probability of each vector, given as lists of its active indices and values."""
        row_ids = np.arange(len(indices)).repeat(indices.value_lengths().to_numpy())
        votes = np.zeros((len(indices), 2))
        columns = BinnedColumns.of(
            self.bins,
            len(indices),
            row_ids,
            indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )
        for tree, leaf_ids in self.routes.follow(columns):
            votes += self.shares[self.routes.first[tree] :].take(
                leaf_ids, axis=0, mode="clip"
            )
        return pa.array(votes[:, 1] / (votes[:, 0] + votes[:, 1]))


def coalesce_batches(
    batches: Iterable[tuple[pa.Array, ...]],
) -> Iterator[tuple[pa.Array, ...]]:
    """Merge small batches into larger ones to amortize Python overhead, preserving row order."""
    buffer, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        n_rows = n_rows + len(batch[0])
        n_bytes = n_bytes + sum(column.nbytes for column in batch)
        if n_rows >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
            yield tuple(map(pa.concat_arrays, zip(*buffer)))
            buffer, n_rows, n_bytes = [], 0, 0
    if buffer:
        yield tuple(map(pa.concat_arrays, zip(*buffer)))
