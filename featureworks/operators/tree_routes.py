"""Route binned rows to the leaves of decision trees that split on few distinct features per level.

Within a tree, every row is assigned to a slot, initially slot 0. At a split, the child that receives the value 0
inherits the parent's slot and the other child gets a new one. The cost of a level therefore depends only on the stored
entries of its split features, not on its node count. When those features are dense, the few slots at the top of a tree
are represented as bitsets, which split 64 rows at a time.
"""

import sys
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
from pyspark import cloudpickle

# Serialize this module with the tasks, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bitset cost scales with node count and lookup table cost with depth. Tables are faster above this many slots.
_MAX_SETS = 128
# Each bin of a dense feature also needs a bitset; this limit caps their memory at 128 bytes per row.
_MAX_SET_BINS = 1024


@dataclass(frozen=True)
class Bins:
    """The bins of all features, flattened into one global index.

    ``feature`` and ``upper`` hold each bin's feature and upper bound, and ``of_zero`` holds each feature's bin for 0.
    ``first`` holds the offset of each feature's first bin, followed by the total bin count.
    """

    feature: np.ndarray
    upper: np.ndarray
    of_zero: np.ndarray
    first: np.ndarray

    def of(self, feature: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the global bin index of each entry. NaN sorts above all other values."""
        thresholds = np.unique(self.upper[self.upper < np.inf])
        stride = np.int64(len(thresholds) + 1)
        upper_keys = self.feature * stride + thresholds.searchsorted(self.upper)
        return upper_keys.searchsorted(
            feature * stride + thresholds.searchsorted(values)
        )


@dataclass(frozen=True)
class BinnedColumns:
    """Column-oriented bin indices for a batch of rows.

    Features stored in many rows are kept in ``dense``, with one bin index per row, relative to the feature's first bin.
    Sparse features are kept in ``entries`` as (row, global bin) pairs, with per-feature offsets in ``starts``.
    """

    bins: Bins
    n_rows: int
    dense: dict[int, np.ndarray]
    entries: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(
        cls,
        bins: Bins,
        n_rows: int,
        row_ids: np.ndarray,
        feature: np.ndarray,
        values: np.ndarray,
    ) -> Self:
        """Bin the stored entries of ``n_rows`` rows."""
        counts = np.bincount(feature, minlength=len(bins.of_zero))
        order = feature.astype(np.min_scalar_type(len(counts))).argsort(kind="stable")
        row_ids = row_ids.take(order)
        bin_ids = bins.of(feature.take(order), values.take(order))
        dense = {}
        is_dense = 3 * counts > n_rows
        ends = counts.cumsum()
        for feature_id in np.flatnonzero(is_dense).tolist():
            span = slice(ends[feature_id] - counts[feature_id], ends[feature_id])
            column = np.full(n_rows, bins.of_zero[feature_id])
            column[row_ids[span]] = bin_ids[span]
            column -= bins.first[feature_id]
            dense[feature_id] = column.astype(np.min_scalar_type(2 * column.max() + 1))
        entries = (
            np.column_stack([row_ids, bin_ids])
            .compress(~is_dense.repeat(counts), axis=0)
            .astype(np.int32)
        )
        return cls(
            bins, n_rows, dense, entries, np.append(0, (counts * ~is_dense).cumsum())
        )

    @cached_property
    def _by_feature(self) -> list[np.ndarray]:
        return [
            self.entries[start:end] for start, end in pairwise(self.starts.tolist())
        ]

    def entries_of(self, features: Iterable[int]) -> np.ndarray:
        """Return the row and bin indices of all entries of ``features``, skipping dense features."""
        by_feature = self._by_feature
        return np.concatenate([by_feature[feature] for feature in features]).T

    @cached_property
    def sets_below(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Per-feature bitset offsets (-1 if none) and the bitsets. A feature's i-th bitset marks rows below bin i."""
        offsets = np.full(len(self.bins.of_zero), -1)
        bitsets = []
        for feature_id, column in self.dense.items():
            n_bitsets = (
                int(self.bins.first[feature_id + 1] - self.bins.first[feature_id]) + 1
            )
            if len(bitsets) + n_bitsets <= _MAX_SET_BINS:
                offsets[feature_id], padded = len(bitsets), np.pad(
                    column, (0, -self.n_rows % 64)
                )
                bitsets += [
                    np.packbits(padded < bin_id, bitorder="little").view(np.uint64)
                    for bin_id in range(n_bitsets)
                ]
        return offsets, bitsets

    def matrix(self) -> np.ndarray:
        """Return a dense (row, feature) matrix of bin indices, relative to each feature's first bin."""
        offsets, (row_ids, bin_ids) = self.bins.first, self.entries.T
        zero_bins = (self.bins.of_zero - offsets[:-1]).astype(
            np.min_scalar_type(np.diff(offsets).max())
        )
        matrix = np.tile(zero_bins, (self.n_rows, 1))
        feature = self.bins.feature[bin_ids]
        matrix[row_ids, feature] = bin_ids - offsets[feature]
        for feature_id, column in self.dense.items():
            matrix[:, feature_id] = column
        return matrix


@dataclass(frozen=True)
class Routes:
    """Routing rules that assign rows to slots in every tree. ``first`` holds each tree's offset into ``moves``.

    For each slot, ``moves`` holds the parent slot, the split feature, and the start and end of the bin range routed to
    it. ``n_slots`` holds each tree's slot count before the first level and after each level.
    """

    first: np.ndarray
    n_slots: np.ndarray
    moves: np.ndarray

    def follow(
        self, columns: BinnedColumns, trees: Iterable[int] | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each tree in ``trees`` (default: all) with the leaf slot of every row.

        The array is reused between iterations and has the smallest dtype that fits the slots.
        """
        slot = np.empty(columns.n_rows, np.min_scalar_type(self.n_slots.max()))
        bitsets = np.empty((_MAX_SETS, -(-columns.n_rows // 64)), np.uint64)
        for tree in range(len(self.n_slots)) if trees is None else trees:
            parents, feature, low, high = moves = self.moves[
                :, self.first[tree] : self.first[tree + 1]
            ]
            # A slot's latest split is never cleared. This is safe because no remaining row matches its condition.
            split_by_slot = np.zeros(len(parents), np.intp)
            slot_ids = np.arange(len(parents))
            n_slots = self.n_slots[tree].tolist()
            n_routed_levels = _route_top_levels(slot, bitsets, columns, moves, n_slots)
            for start, end in pairwise(n_slots[n_routed_levels:]):
                if start == end:
                    break
                split_by_slot.put(parents[start:end], slot_ids[start:end])
                split_features = set(feature[start:end].tolist())
                row_ids, bin_ids = columns.entries_of(split_features)
                if len(row_ids):
                    split = split_by_slot.take(slot.take(row_ids))
                    matches = (
                        (low.take(split) <= bin_ids) & (bin_ids < high.take(split))
                    ).nonzero()[0]
                    slot.put(row_ids[matches], split[matches])
                for feature_id in split_features.intersection(columns.dense):
                    split, (bin_start, bin_end) = (
                        split_by_slot[:end],
                        columns.bins.first[feature_id : feature_id + 2].tolist(),
                    )
                    _move(
                        slot,
                        columns.dense[feature_id],
                        bin_end - bin_start,
                        split,
                        low[split] - bin_start,
                        high[split] - bin_start,
                    )
            yield tree, slot


def _route_top_levels(
    slot: np.ndarray,
    bitsets: np.ndarray,
    columns: BinnedColumns,
    moves: np.ndarray,
    n_slots: list[int],
) -> int:
    """Route rows through the top levels of a tree using bitsets, updating ``slot`` in place.

    Stops before the first level that exceeds the capacity of ``bitsets`` or splits on a feature without bitsets.
    Returns the number of levels routed.
    """
    offsets, rows_below = columns.sets_below
    max_slots = 1 + np.append(offsets[moves[1, 1 : len(bitsets)]] < 0, True).argmax()
    n_levels = bisect_right(n_slots, max_slots) - 1
    if (n_bitsets := n_slots[n_levels]) == 1:
        slot.fill(0)
        return 0
    parents, feature = moves[:2, 1:n_bitsets]
    ranges = moves[2:, 1:n_bitsets] + offsets[feature] - columns.bins.first[feature]
    bitsets = bitsets[: 2 ** (n_bitsets - 1).bit_length()]
    bitsets[0], bitsets[n_bitsets:], rows_by_slot = (
        np.iinfo(bitsets.dtype).max,
        0,
        list(bitsets),
    )
    for child_rows, parent, low, high in zip(
        rows_by_slot[1:], parents.tolist(), *ranges.tolist()
    ):
        np.bitwise_xor(rows_below[low], rows_below[high], child_rows)
        child_rows &= rows_by_slot[parent]
        rows_by_slot[parent] ^= child_rows
    slot[:] = bitsets_to_indices(bitsets[None], len(slot))[0]
    return n_levels


def bitsets_to_indices(bitsets: np.ndarray, n_rows: int) -> np.ndarray:
    """Return, for each tree and row, the index of the bitset containing the row. A tree's bitsets must be disjoint.

    Each iteration halves ``bitsets`` in place and determines one bit of the index.
    """
    indices = np.zeros((len(bitsets), n_rows), np.min_scalar_type(bitsets.shape[1] - 1))
    while half := bitsets.shape[1] // 2:
        bitsets, upper = bitsets[:, :half], bitsets[:, half:]
        in_upper = np.bitwise_or.reduce(upper, axis=1)
        indices += indices
        indices += np.unpackbits(
            in_upper.view(np.uint8), axis=1, count=n_rows, bitorder="little"
        )
        bitsets |= upper
    return indices


def _move(
    slot: np.ndarray,
    column: np.ndarray,
    n_bins: int,
    target: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> None:
    """Move each row to its slot's ``target`` if its bin is in the slot's range.

    Uses a lookup table when there are enough rows to amortize building it.
    """
    if len(target) * n_bins < len(slot):
        bins = np.arange(n_bins)
        in_range = (low[:, None] <= bins) & (bins < high[:, None])
        flat_index = np.multiply(
            slot, n_bins, dtype=np.min_scalar_type(len(target) * n_bins)
        )
        flat_index += column
        lookup = np.where(in_range, target[:, None], np.arange(len(target))[:, None])
        lookup.astype(slot.dtype).take(flat_index, out=slot, mode="clip")
    else:
        old_slot = slot.astype(np.intp)
        in_range = (low.take(old_slot) <= column) & (column < high.take(old_slot))
        np.maximum(slot, target.astype(slot.dtype).take(old_slot) * in_range, out=slot)
