"""Bootstrapped Gini trees whose cost scales with the active entries of the candidate features, not the vector size.

Rows are never shuffled, and all trees grow one level per Spark job. Tasks build class histograms per node and bin,
a shuffle merges them by tree batch, and only the best splits are collected. Implicit zeros are never scanned: their
counts are the node totals minus the counts of the feature's active entries. Counts are integers, so the trees do not
depend on summation order. Row-to-node assignments are not cached; each job recomputes them from the earlier levels.
"""

import math
import sys
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby, islice, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.operators.tree_routes import Bins, BinnedColumns, Routes

# Pickle this module by value so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Gains below this threshold are treated as rounding error.
MIN_GAIN = 1e-15

_BLOCK_ROWS = 32_000
# Minimum and maximum full blocks per task. Tasks concatenate blocks to amortize Python overhead per tree and level.
_MIN_TASK_BLOCKS, _MAX_TASK_BLOCKS = 4, 9
_MIN_BATCHES = 24
_MAX_BATCH_TREES = 32
_MAX_JOINT_CELLS = 2**15
# Points per requested bin in each block's quantile summary of a feature.
_POINTS_PER_BIN = 16

# A block is serialized as four binary arrays: row labels, entry counts per row, feature indices and values.
_FLAT_SCHEMA = "place array<bigint>, arrays array<binary>"
_FLAT_TYPES = (np.uint8, np.int32, np.int32, np.float64)

# Sparse histogram: distinct keys in ascending order and their counts.
Tally = tuple[np.ndarray, np.ndarray]
# Buffers for each row's histogram cell index and weight, reused across all trees in a task.
_Scratch = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TreeGrowthSettings:
    """Tree hyperparameters for vectors of ``width`` features. ``class_weights`` is indexed by label (0 or 1)."""

    width: int
    n_trees: int
    max_depth: int
    features_per_split: int
    min_child_rows: int
    max_bins: int
    class_weights: tuple[float, float]
    seed: int

    @property
    def batch_size(self) -> int:
        """Trees per batch: large enough to amortize Python overhead, and smaller as ``features_per_split`` grows."""
        capacity = 4 * self.width // self.features_per_split
        return min(math.ceil(self.n_trees / _MIN_BATCHES), capacity, _MAX_BATCH_TREES)

    def tried(self, tree: int, depth: int) -> list[int]:
        """Sample the candidate features shared by all nodes at one level of a tree, in ascending order.

        A row visits one node per level, so the feature subsets along its path are uniform and independent. Its
        prediction therefore has exactly the same distribution as with per-node feature sampling.
        """
        rng = np.random.default_rng([self.seed % 2**32, 1, tree, depth])
        return np.sort(
            rng.choice(self.width, self.features_per_split, replace=False)
        ).tolist()

    def can_split(self, totals: np.ndarray) -> np.ndarray:
        """Return a mask of nodes with both classes and enough rows for two children, given bootstrap class counts."""
        return totals.all(axis=1) & (totals.sum(axis=1) >= 2 * self.min_child_rows)

    def gain(
        self,
        left_0: np.ndarray,
        left_1: np.ndarray,
        total_0: np.ndarray,
        total_1: np.ndarray,
    ) -> np.ndarray:
        """Return the impurity decrease from left-child and parent class counts, or 0 if either child is too small."""
        weight_0, weight_1 = self.class_weights
        left_weight = weight_0 * left_0 + weight_1 * left_1
        total_weight = weight_0 * total_0 + weight_1 * total_1
        gain = np.square(left_1 * total_0 - left_0 * total_1)
        n_left = left_0 + left_1
        gain *= (n_left >= self.min_child_rows) & (
            n_left <= total_0 + total_1 - self.min_child_rows
        )
        gain /= np.maximum(
            left_weight * (total_weight - left_weight), sys.float_info.min
        )
        gain *= 2 * np.square(weight_0 * weight_1 / total_weight)
        return gain


@dataclass(frozen=True)
class Splits:
    """The splits at one level across all trees. The children of split i are nodes 2i and 2i + 1 of the next level.

    Values up to ``threshold``, the upper bound of bin ``last_left``, go left. ``children`` holds each child's
    bootstrap class counts.
    """

    node: np.ndarray
    feature: np.ndarray
    last_left: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    children: np.ndarray


@dataclass(frozen=True)
class Trees:
    """A tree ensemble, stored as the bootstrap class counts at the ``roots`` and the splits at each level."""

    bins: Bins
    roots: np.ndarray
    levels: list[Splits]

    def pruned(self, class_weights: tuple[float, float]) -> Self:
        """Return a copy in which subtrees whose leaves all predict the same class become leaves, as in MLlib."""
        keep_masks, node, class_bits = [], [], []
        for level in reversed(self.levels):
            weights = level.children * class_weights
            # Bitmask of the classes predicted by the leaves at or below each node.
            child_bits = 1 + (weights[:, 1] > weights[:, 0])
            child_bits[node] = class_bits
            node = level.node
            class_bits = child_bits[::2] | child_bits[1::2]
            keep_masks.append(class_bits == 3)
        levels, new_ids = [], np.arange(len(self.roots))
        for level, keep_mask in zip(self.levels, reversed(keep_masks)):
            fields = (
                column[keep_mask]
                for column in (
                    level.feature,
                    level.last_left,
                    level.threshold,
                    level.gain,
                )
            )
            levels.append(
                Splits(
                    new_ids[level.node[keep_mask]],
                    *fields,
                    level.children[keep_mask.repeat(2)],
                )
            )
            new_ids = keep_mask.repeat(2).cumsum() - 1
        return replace(self, levels=levels)

    def routes(self) -> tuple[Routes, list[np.ndarray]]:
        """Return the routing table and the global slot indices of the roots and of each level's children."""
        tree, tree_ids_by_level = np.arange(len(self.roots), dtype=np.int32), []
        for level in self.levels:
            tree_ids_by_level.append(tree[level.node])
            tree = tree_ids_by_level[-1].repeat(2)
        split_counts = [
            np.bincount(tree, minlength=len(self.roots)) for tree in tree_ids_by_level
        ]
        n_slots = np.cumsum([np.ones(len(self.roots), int), *split_counts], axis=0)
        tree_offsets = np.append(0, n_slots[-1].cumsum())
        moves = np.zeros((4, tree_offsets[-1]), np.int32)
        slots_by_depth = [tree_offsets[:-1]]
        for level, tree, n_existing, n_added in zip(
            self.levels, tree_ids_by_level, n_slots, split_counts
        ):
            parent_slots = slots_by_depth[-1][level.node]
            new_slots = (tree_offsets[:-1] + n_existing + n_added - n_added.cumsum())[
                tree
            ] + np.arange(len(tree))
            left_moves = level.threshold < 0
            first_right = level.last_left + 1
            low = np.where(left_moves, self.bins.first[level.feature], first_right)
            high = np.where(left_moves, first_right, self.bins.first[level.feature + 1])
            moves[:, new_slots] = (
                parent_slots - tree_offsets[tree],
                level.feature,
                low,
                high,
            )
            slots_by_depth.append(
                np.where(
                    left_moves, [new_slots, parent_slots], [parent_slots, new_slots]
                ).T.ravel()
            )
        return Routes(tree_offsets, n_slots.T, moves), slots_by_depth


@dataclass(frozen=True)
class BinnedSample:
    """Labels and binned features for a group of row blocks.

    ``draws`` holds each block's bootstrap weights, per-tree offsets into those weights, and row count.
    """

    label: np.ndarray
    columns: BinnedColumns
    draws: list[tuple[np.ndarray, np.ndarray, int]]

    def drawn(self, tree: int) -> np.ndarray:
        """Return the number of times each row appears in the tree's bootstrap sample."""
        return np.concatenate(
            [
                weights[offsets[tree] :][:n_rows]
                for weights, offsets, n_rows in self.draws
            ]
        )


@dataclass(frozen=True)
class _SparseBlock:
    """Labels and active entries for a block of rows, with entries sorted by feature.

    ``sizes`` holds the entry count per feature. ``place`` is the (partition, block index) pair that seeds the bootstrap.
    """

    place: tuple[int, int]
    label: np.ndarray
    sizes: np.ndarray
    row: np.ndarray
    value: np.ndarray

    def columns(self) -> Iterator[tuple[int, np.ndarray]]:
        ends = self.sizes.cumsum()
        for feature in self.sizes.nonzero()[0].tolist():
            yield feature, self.value[
                ends[feature] - self.sizes[feature] : ends[feature]
            ]


def grow_trees(entries: DataFrame, n_rows: int, growth: TreeGrowthSettings) -> Trees:
    """Train trees on ``n_rows`` rows with three columns: label (0 or 1), active vector indices and active values.

    Bootstrap sampling is based on row position, so a seed reproduces the same trees given the same partitioning and
    row order.
    """
    with binned(entries, n_rows, growth) as (bins, samples):
        return grow_levels(bins, samples, growth)


@contextmanager
def binned(
    entries: DataFrame, n_rows: int, growth: TreeGrowthSettings
) -> Iterator[tuple[Bins, RDD]]:
    """Yield the feature bins and an RDD of ``BinnedSample`` that stays persisted until the context exits.

    See ``grow_trees`` for the input schema.
    """
    n_cores = entries.sparkSession.sparkContext.defaultParallelism
    n_blocks = n_rows / _BLOCK_ROWS
    n_tasks = min(
        math.ceil(n_blocks / _MIN_TASK_BLOCKS),
        n_cores * math.ceil(n_blocks / (n_cores * _MAX_TASK_BLOCKS)),
    )
    coalesced_df = entries.select(
        F.spark_partition_id().alias("_partition"), "*"
    ).coalesce(n_tasks)
    blocks = coalesced_df.mapInArrow(_flatten_blocks, _FLAT_SCHEMA).rdd.map(
        partial(_build_sparse_block, growth.width)
    )
    persisted_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        bins = _find_bins(blocks, n_rows, growth, min(n_tasks, n_cores))
        samples = blocks.mapPartitions(partial(_bin_and_bootstrap, bins, growth))
        persisted_rdds.append(samples.persist(StorageLevel.MEMORY_AND_DISK))
        samples.count()
        persisted_rdds.pop(0).unpersist()
        yield bins, samples
    finally:
        for rdd in persisted_rdds:
            rdd.unpersist()


def grow_levels(
    bins: Bins, samples: RDD, growth: TreeGrowthSettings, min_rows: int = 0
) -> Trees:
    """Split nodes level by level, skipping those with fewer than ``min_rows`` bootstrap rows."""
    trees = Trees(
        bins, samples.map(partial(_count_root_classes, growth.n_trees)).sum(), []
    )
    totals = trees.roots
    n_reducers = min(math.ceil(samples.getNumPartitions() / 2), _MIN_BATCHES)
    for depth in range(growth.max_depth):
        active_nodes = np.flatnonzero(
            growth.can_split(totals) & (totals.sum(axis=1) >= min_rows)
        ).astype(np.int32)
        if len(active_nodes) == 0:
            break
        routes, slots_by_depth = trees.routes()
        routes_bc = samples.context.broadcast(
            (vars(routes), slots_by_depth[-1][active_nodes])
        )
        try:
            histograms = samples.flatMap(
                partial(_build_histograms, growth, depth, routes_bc)
            ).reduceByKey(_merge_histograms, n_reducers)
            best_splits = histograms.mapValues(
                partial(_find_best_splits, bins, growth, totals[active_nodes])
            ).collect()
        finally:
            routes_bc.destroy()
        node, bin_, gain, totals = map(
            np.concatenate, zip(*(splits for _, splits in sorted(best_splits)))
        )
        trees.levels.append(
            Splits(
                active_nodes[node],
                bins.feature[bin_],
                bin_,
                bins.upper[bin_],
                gain,
                totals,
            )
        )
    return trees


def get_leaf_values(
    slots_by_depth: Sequence[np.ndarray], values: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the value of the deepest node in each slot, given the nodes' slots and values at every depth."""
    result = np.zeros(
        (
            1 + max(slots.max(initial=0) for slots in slots_by_depth),
            *values[0].shape[1:],
        ),
        values[0].dtype,
    )
    for slots, level_values in zip(slots_by_depth, values):
        result[slots] = level_values
    return result


def gini_impurity(weights: np.ndarray) -> np.ndarray:
    """Return the Gini impurity for each row of two weighted class counts, or 0 where the total weight is 0."""
    total = weights[:, 0] + weights[:, 1]
    return 2 * weights[:, 0] * weights[:, 1] / np.where(total > 0, total, 1) ** 2


def flatten(
    indices: Sequence[list], values: Sequence[list]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert per-row active indices and values to COO arrays of (row, feature, value)."""
    row = np.arange(len(indices), dtype=np.int32).repeat(list(map(len, indices)))
    return (
        row,
        np.fromiter(chain.from_iterable(indices), np.int32),
        np.fromiter(chain.from_iterable(values), float),
    )


def _split_batches_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Slice batches at block boundaries, keyed by (partition, block index). Column 0 must hold the partition ID."""
    rows_seen = Counter()
    for batch in batches:
        partitions = batch.column(0).to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(_is_run_start(partitions)).tolist(), len(batch)]
        ):
            partition = int(partitions[start])
            while start < end:
                block_index, block_offset = divmod(rows_seen[partition], _BLOCK_ROWS)
                size = min(end - start, _BLOCK_ROWS - block_offset)
                yield (partition, block_index), batch.slice(start, size)
                rows_seen[partition] += size
                start += size


def _flatten_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each block as one ``_FLAT_SCHEMA`` row to avoid creating a Python object per row or entry."""
    for block_id, slices in groupby(
        _split_batches_by_block(batches), lambda item: item[0]
    ):
        block = pa.Table.from_batches([batch for _, batch in slices])
        label, indices, values = (
            column.combine_chunks() for column in block.columns[1:]
        )
        columns = (label, indices.value_lengths(), indices.flatten(), values.flatten())
        buffers = [
            column.to_numpy().astype(dtype).tobytes()
            for column, dtype in zip(columns, _FLAT_TYPES)
        ]
        yield pa.RecordBatch.from_pydict({"place": [block_id], "arrays": [buffers]})


def _build_sparse_block(
    width: int, flat: tuple[list[int], list[bytes]]
) -> _SparseBlock:
    block_id, buffers = flat
    label, lengths, feature, value = map(np.frombuffer, buffers, _FLAT_TYPES)
    if not np.isfinite(value).all():
        raise ValueError("Vectors must not hold NaN or infinite values.")
    row = np.arange(len(label), dtype=np.int32).repeat(lengths)
    order = feature.astype(np.min_scalar_type(width)).argsort(kind="stable")
    return _SparseBlock(
        tuple(block_id),
        label,
        np.bincount(feature, minlength=width),
        row[order],
        value[order],
    )


def _find_bins(
    blocks: RDD, n_rows: int, growth: TreeGrowthSettings, n_tasks: int
) -> Bins:
    """Compute each feature's bins: one per distinct value, or quantile bins over all rows if there are too many."""

    def summarize_block(block: _SparseBlock) -> Iterator[tuple[int, Tally]]:
        for feature, column in block.columns():
            values, counts = np.unique(column, return_counts=True)
            ends = _find_quantile_boundaries(counts, _POINTS_PER_BIN * growth.max_bins)
            yield feature, (values[ends], np.diff(counts.cumsum()[ends], prepend=0))

    def find_thresholds(summary: Tally) -> np.ndarray:
        n_zeros = n_rows - summary[1].sum()
        values, counts = (
            _merge_histograms(summary, ([0.0], [n_zeros])) if n_zeros else summary
        )
        ends = _find_quantile_boundaries(counts, growth.max_bins)[:-1]
        return (values[ends] + values[ends + 1]) / 2

    thresholds = (
        blocks.flatMap(summarize_block)
        .reduceByKey(_merge_histograms, n_tasks)
        .mapValues(find_thresholds)
        .collectAsMap()
    )
    upper_bounds = [
        np.append(thresholds.get(feature, []), np.inf)
        for feature in range(growth.width)
    ]
    sizes = np.array([len(upper) for upper in upper_bounds])
    offsets = np.append(0, sizes.cumsum())
    zero_bins = offsets[:-1] + [upper.searchsorted(0.0) for upper in upper_bounds]
    return Bins(
        np.arange(growth.width, dtype=np.int32).repeat(sizes),
        np.concatenate(upper_bounds),
        zero_bins,
        offsets,
    )


def _find_quantile_boundaries(counts: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the last index of each of at most ``n_bins`` approximately equal-frequency bins."""
    if len(counts) <= n_bins:
        return np.arange(len(counts))
    # Cap counts so a very frequent value, such as 0 for a rare term, takes one bin and leaves the rest to other values.
    top_counts = np.sort(counts)[: -n_bins - 1 : -1]
    count_cap = (
        (counts.sum() - top_counts.cumsum() + top_counts) // np.arange(n_bins, 0, -1)
    ).min()
    cumulative_counts = np.minimum(counts, count_cap).cumsum()
    return np.unique(
        cumulative_counts.searchsorted(
            cumulative_counts[-1] * np.arange(1, n_bins + 1) // n_bins
        )
    )


def _draw_bootstrap_weights(
    growth: TreeGrowthSettings, partition: int, block_index: int, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shared array of Poisson weights and each tree's offset into it, to avoid storing weights per tree."""
    rng = np.random.default_rng([growth.seed % 2**32, 0, partition, block_index])
    n_offsets = 8 * n_rows + growth.n_trees
    offsets = rng.choice(n_offsets, growth.n_trees, replace=False)
    return rng.poisson(size=n_offsets + n_rows).astype(np.uint8), offsets


def _bin_and_bootstrap(
    bins: Bins, growth: TreeGrowthSettings, blocks: Iterable[_SparseBlock]
) -> Iterator[BinnedSample]:
    blocks = iter(blocks)
    features = np.arange(growth.width, dtype=np.min_scalar_type(growth.width))
    # Take twice as many blocks because they end at partition boundaries and may be only half full.
    while chunk := list(islice(blocks, 2 * _MAX_TASK_BLOCKS)):
        sizes = [len(block.label) for block in chunk]
        row = np.concatenate(
            [block.row + sum(sizes[:index]) for index, block in enumerate(chunk)]
        )
        feature = np.concatenate([features.repeat(block.sizes) for block in chunk])
        columns = BinnedColumns.of(
            bins,
            sum(sizes),
            row,
            feature,
            np.concatenate([block.value for block in chunk]),
        )
        draws = [
            (*_draw_bootstrap_weights(growth, *block.place, size), size)
            for block, size in zip(chunk, sizes)
        ]
        yield BinnedSample(
            np.concatenate([block.label for block in chunk]), columns, draws
        )


def _count_root_classes(n_trees: int, sample: BinnedSample) -> np.ndarray:
    sums = np.array(
        [
            (weights.sum(), (weights * sample.label).sum())
            for weights in map(sample.drawn, range(n_trees))
        ],
        int,
    )
    return np.column_stack([sums[:, 0] - sums[:, 1], sums[:, 1]])


def _build_histograms(
    growth: TreeGrowthSettings, depth: int, sent: Broadcast, sample: BinnedSample
) -> Iterator[tuple[int, Tally]]:
    """Yield each tree batch's bootstrap counts by active node, bin and class, for the nodes' candidate features.

    ``sent`` is a broadcast of the current routing table and the global slot index of each active node.
    """
    routes = Routes(**sent.value[0])
    global_slots = sent.value[1]
    n_cells = 2 * len(sample.columns.bins.upper)
    tree_ids = routes.first.searchsorted(global_slots, "right") - 1
    node_offsets = tree_ids.searchsorted(np.arange(growth.n_trees + 1)).tolist()
    cell_dtype = np.promote_types(
        np.int32, np.min_scalar_type(-n_cells * len(global_slots))
    )
    scratch = np.empty(len(sample.label), np.intp), np.empty(len(sample.label))
    for batch, trees in groupby(
        np.flatnonzero(np.diff(node_offsets)).tolist(),
        lambda tree: tree // growth.batch_size,
    ):
        histograms = []
        for tree, slot in routes.follow(sample.columns, trees):
            active_slots = (
                global_slots[node_offsets[tree] : node_offsets[tree + 1]]
                - routes.first[tree]
            )
            cells, counts = _build_tree_histogram(
                sample,
                sample.drawn(tree),
                growth.tried(tree, depth),
                slot,
                active_slots,
                scratch,
            )
            histograms.append(
                (
                    (cells + n_cells * node_offsets[tree]).astype(cell_dtype),
                    counts.astype(np.int32),
                )
            )
        yield batch, tuple(map(np.concatenate, zip(*histograms)))


def _build_tree_histogram(
    sample: BinnedSample,
    weights: np.ndarray,
    features: list[int],
    slot: np.ndarray,
    active_slots: np.ndarray,
    scratch: _Scratch,
) -> Tally:
    """Build one tree's histogram for the nodes in ``active_slots``, given each row's slot and bootstrap weight."""
    bins, histograms = sample.columns.bins, []
    if dense_features := sorted(sample.columns.dense.keys() & features):
        histograms.append(
            _build_dense_histogram(
                sample, weights, dense_features, slot, active_slots, scratch
            )
        )
    if len(dense_features) < len(features):
        # The last entry is a sentinel for all higher slots, which are leaves.
        slot_to_node = np.full(active_slots.max() + 2, -1)
        slot_to_node[active_slots] = np.arange(len(active_slots))
        row, bin_ = sample.columns.entries_of(features).astype(np.intp, order="C")
        node = slot_to_node.take(slot.take(row), mode="clip")
        cells = 2 * (node * len(bins.upper) + bin_) + sample.label.take(row)
        cells = cells.astype(
            np.promote_types(
                np.int32, np.min_scalar_type(-2 * len(bins.upper) * len(active_slots))
            )
        )
        cells, counts = np.unique(
            cells.repeat(weights.take(row) * (node >= 0)), return_counts=True
        )
        histograms.append((cells.astype(np.int64), counts))
    return _merge_histograms(*histograms) if len(histograms) > 1 else histograms[0]


def _build_dense_histogram(
    sample: BinnedSample,
    weights: np.ndarray,
    features: list[int],
    slot: np.ndarray,
    active_slots: np.ndarray,
    scratch: _Scratch,
) -> Tally:
    """Build the histogram of dense features in a (node, bin, class) table, which gives ordered keys without a sort."""
    bins, (cell_buffer, weight_buffer), marginals = sample.columns.bins, scratch, []
    weight_buffer[:], n_slots = weights, int(max(slot.max(), active_slots.max())) + 1
    n_bins = {
        feature: int(bins.first[feature + 1] - bins.first[feature])
        for feature in features
    }
    for feature_group in _pair_small_features(n_bins, 2 * n_slots):
        shape = (n_slots, *(n_bins[feature] for feature in feature_group), 2)
        cells = slot.astype(np.min_scalar_type(math.prod(shape)))
        for size, column in zip(
            shape[1:], [*map(sample.columns.dense.get, feature_group), sample.label]
        ):
            cells *= size
            cells += column
        cell_buffer[:] = cells
        joint = np.bincount(cell_buffer, weight_buffer, math.prod(shape)).reshape(
            shape
        )[active_slots]
        for axis in range(1, len(shape) - 1):
            marginals.append(
                np.einsum(joint, range(len(shape)), [0, axis, len(shape) - 1]).reshape(
                    len(active_slots), -1
                )
            )
    counts = np.hstack(marginals)
    columns = [2 * bins.first[f] + np.arange(2 * size) for f, size in n_bins.items()]
    keys = np.add.outer(
        2 * len(bins.upper) * np.arange(len(active_slots)), np.concatenate(columns)
    )
    nonzero = np.flatnonzero(counts > 0)
    return keys.take(nonzero), counts.take(nonzero).astype(np.int64)


def _pair_small_features(
    n_bins: dict[int, int], cells_per_bin: int
) -> Iterator[list[int]]:
    """Yield features in order, pairing them to save a pass when their joint histogram is small enough."""
    features = iter(n_bins)
    while pair := list(islice(features, 2)):
        is_small = cells_per_bin * math.prod(map(n_bins.get, pair)) <= _MAX_JOINT_CELLS
        yield from [pair] if is_small else ([feature] for feature in pair)


def _merge_histograms(*tallies: Tally) -> Tally:
    keys, counts = map(np.concatenate, zip(*tallies))
    order = keys.argsort(kind="stable")
    keys = keys.take(order)
    starts = _is_run_start(keys).nonzero()[0]
    sums = (
        counts.take(order, axis=0)
        .cumsum(axis=0)
        .take(np.append(starts, len(keys))[1:] - 1, axis=0)
    )
    sums[1:] -= sums[:-1]
    return keys.take(starts), sums


def _is_run_start(keys: np.ndarray) -> np.ndarray:
    return np.append(True, keys[1:] != keys[:-1])[: len(keys)]


def _find_best_splits(
    bins: Bins, growth: TreeGrowthSettings, totals: np.ndarray, counted: Tally
) -> tuple[np.ndarray, ...]:
    """Return the best split of each splittable active node: node index, last left bin, gain and child class counts."""
    n_bins = len(bins.upper)
    cells = counted[0].astype(np.int64)
    entry_counts = np.zeros((len(cells), 2), np.int64)
    entry_counts[np.arange(len(cells)), cells & 1] = counted[1]

    node, bin_ = np.divmod(cells // 2, n_bins)
    starts = np.flatnonzero(_is_run_start(node * growth.width + bins.feature[bin_]))
    zero_cells = node[starts] * n_bins + bins.of_zero[bins.feature[bin_[starts]]]
    node_totals = totals.take(node[starts], axis=0)
    cells, counts = _merge_histograms(
        (cells // 2, entry_counts),
        (zero_cells, node_totals - np.add.reduceat(entry_counts, starts)),
    )

    node, bin_ = np.divmod(cells, n_bins)
    run_ids = _is_run_start(node * growth.width + bins.feature[bin_]).cumsum() - 1
    right = node_totals.cumsum(axis=0).take(run_ids, axis=0) - counts.cumsum(axis=0)
    left = node_totals.take(run_ids, axis=0) - right
    gain = growth.gain(
        *left.T.astype(float, order="C"), *(left + right).T.astype(float, order="C")
    )
    max_gain = np.full(len(totals), MIN_GAIN)
    np.maximum.at(max_gain, node, gain)
    best = np.flatnonzero(gain == max_gain[node])
    best = best[_is_run_start(node[best])]
    return (
        node[best],
        bin_[best].astype(np.int32),
        gain[best],
        np.hstack([left[best], right[best]]).reshape(-1, 2),
    )
