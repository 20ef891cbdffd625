import math

import numpy as np
import pytest

from featureworks.llm.embedding_dedup import find_embedding_duplicates
from featureworks.llm.lattice import LatticeIndex, e8_neighbours, nearest_e8
from featureworks.sources.storage import create_small_df
from tests.llm.brute_force import connected_components
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def units(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    decoded = nearest_e8(points)
    offsets = e8_neighbours()
    assert (
        len(offsets) == 240
        and (decoded.sum(axis=1) % 2 == 0).all()
        and (np.ptp(decoded % 1, axis=1) == 0).all()
    )
    assert ((points - decoded) @ offsets.T).max() <= 1 + 1e-9


@pytest.mark.parametrize(("threshold", "dimensions"), [(0.98, 64), (0.9, 300)])
def test_pairs_at_threshold_collide_and_probing_improves_recall(threshold, dimensions):
    vectors, noise = map(
        units, np.random.default_rng(1).normal(size=(2, 1500, dimensions))
    )
    orthogonal = units(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    neighbours = threshold * vectors + math.sqrt(1 - threshold**2) * orthogonal

    def compute_recall(index):
        a = index.cells(vectors, threshold)
        b = index.cells(neighbours, threshold)
        return ((a == b[:, :, :1]) | (b == a[:, :, :1])).any(axis=(1, 2)).mean()

    assert (
        compute_recall(LatticeIndex()) > 0.995
        and compute_recall(LatticeIndex(probes=0)) < 0.95
    )


@pytest.mark.parametrize("tile_rows", [32, 512])
def test_edges_and_components_match_brute_force_for_any_tile_size(spark, tile_rows):
    rng = np.random.default_rng(2)
    centres = np.repeat(
        units(rng.normal(size=(104, 64))), [200, 30, 30, 2] + [3, 1] * 50, axis=0
    )
    matrix = (centres + rng.normal(0, 0.016, centres.shape)) * rng.uniform(
        0.1, 9, (len(centres), 1)
    )
    matrix = rng.permutation(
        np.concatenate([matrix, matrix[::7], matrix[::21]])
    ).astype(np.float32)
    labels = rng.integers(0, 9, len(matrix)) // 8
    similarities = units(matrix.astype(float)) @ units(matrix.astype(float)).T
    adjacency = (
        (similarities >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(matrix), dtype=bool)
    )
    roots = connected_components(range(len(matrix)), np.argwhere(adjacency).tolist())

    vectors = create_small_df(
        spark, zip(range(len(matrix)), matrix.tolist(), labels.tolist()), VECTOR_SCHEMA
    )
    result = find_embedding_duplicates(
        vectors, label_col="label", index=LatticeIndex(tables=16), tile_rows=tile_rows
    )
    assert_same_rows(
        result,
        ((n, int(adjacency[n].sum()), root, n == root) for n, root in roots.items()),
    )


def test_invalid_vectors_have_no_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors, start=10)]
    rows += [
        (1, [3e38, 3e38], 1),
        (1, [3e38, 3e38], 1),
        (2, [1e-40, 1e-40], 1),
        (3, [1.0, 1.0, 0.0], 1),
    ]
    rows += [
        (4, [1.0, 1.0], None),
        (5, [1.0, 1.0], None),
        (6, [1.0, 1.0], 2),
        (None, [1.0, 1.0], 1),
    ]
    vectors = create_small_df(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS kept"
    )
    result = find_embedding_duplicates(vectors, label_col="label")
    singletons = [(n, 0, n, True) for n in (None, 3, 4, 5, 6, *range(10, 22))]
    assert_same_rows(result, [(1, 1, 1, True), (2, 1, 1, False), *singletons])
