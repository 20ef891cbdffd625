"""Locality-sensitive hashing (LSH) of unit vectors using the E8 lattice (Jegou et al., ICASSP 2008).

E8 is the densest lattice in eight dimensions. Its Voronoi cells are more spherical than cubes of the same volume, so
nearby points collide more often and distant points less often.
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

from featureworks.llm.words import mix64

_ROWS_PER_BATCH = 256


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each 8-dimensional row (Conway and Sloane, 1982).

    E8 consists of the points whose coordinates have an even sum and are either all integers or all half-integers.
    """
    integer = _nearest_with_even_sum(points)
    half_integer = _nearest_with_even_sum(points - 0.5) + 0.5
    integer_is_nearest = ((points - integer) ** 2).sum(axis=-1) <= (
        (points - half_integer) ** 2
    ).sum(axis=-1)
    return np.where(integer_is_nearest[..., None], integer, half_integer)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(8) == np.abs(error).argmax(axis=-1, keepdims=True)
    return rounded + is_max_error * (
        rounded.sum(axis=-1, keepdims=True) % 2
    ) * np.where(error < 0, -1, 1)


def e8_neighbours() -> np.ndarray:
    """Return the 240 offsets from a lattice point to its nearest neighbours (the E8 root vectors)."""
    points = np.array([*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)])
    return points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


_NEIGHBOURS = e8_neighbours()


@dataclass(frozen=True)
class LatticeIndex:
    """Multi-probe LSH index on the E8 lattice.

    In each of ``tables`` hash tables, a vector is randomly projected and quantized to ``lattices`` E8 points, which
    define its cell. The ``probes`` nearest neighbouring cells are also probed. Projections are scaled so that two
    vectors at the cosine threshold have an RMS difference of ``spread`` per coordinate, regardless of threshold and
    dimensionality. The defaults give over 99.9% recall at the threshold, and higher above it. More lattices reduce
    false positives but require more tables for the same recall.
    """

    tables: int = 10
    lattices: int = 3
    probes: int = 3
    spread: float = 0.1
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
        """Return cell ids per vector and table: the vector's own cell first, followed by its probe cells."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.lattices, 8)
        scale = self.spread / math.sqrt(max(2 - 2 * threshold, 1e-12))
        projection = rng.normal(0, scale, (unit_vectors.shape[1], math.prod(shape)))
        shift = rng.uniform(0, 2, shape)
        weights = rng.integers(-(2**63), 2**63, shape)
        chunks = np.array_split(
            unit_vectors, max(1, len(unit_vectors) // _ROWS_PER_BATCH)
        )
        projected = (
            (chunk @ projection).reshape(-1, *shape) + shift for chunk in chunks
        )
        return np.concatenate([self._decode(points, weights) for points in projected])

    def _decode(self, points: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Map points to cell ids using a random linear hash, so each neighbour's hash differs by a known delta."""
        centres = nearest_e8(points)
        base_ids = ((2 * centres).astype(np.int64) * weights).sum(axis=(2, 3))[
            ..., None
        ]
        # All offsets have equal norm, so the nearest neighbours have the largest dot product with the residual.
        dot_products = ((points - centres).reshape(-1, 8) @ _NEIGHBOURS.T).reshape(
            len(points), self.tables, -1
        )
        nearest = np.argpartition(-dot_products, self.probes, axis=2)[
            ..., : self.probes
        ]
        id_deltas = (weights @ (2 * _NEIGHBOURS.T).astype(np.int64)).reshape(
            1, self.tables, -1
        )
        ids = np.concatenate(
            [base_ids, base_ids + np.take_along_axis(id_deltas, nearest, axis=2)],
            axis=2,
        )
        return mix64(ids.view(np.uint64)).view(np.int64)
