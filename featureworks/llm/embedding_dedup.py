"""Near-duplicate detection for embeddings, using E8 lattice hashing for candidates and cosine similarity to verify them.

1. Identical vectors are deduplicated into a single vector, weighted by their count.
2. Every vector has one home cell per hash table and probes a few neighbouring cells. Only ids are shuffled at first, to
   prune the cells that have no candidate pairs.
3. The remaining cells are compared by matrix multiplication in tiles of bounded size, so a skewed cell is spread over
   many tasks. Near duplicates collide in many cells, so tiles with the same minimum id are shuffled as one tile group,
   which holds each vector once.
4. A pair that collides in several cells is counted only in the first. Instead of all pairs, a tile group returns each
   vector's degree and just enough edges to preserve the connected components.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureworks.llm.components import (
    find_local_roots,
    find_connected_components,
    with_roots,
)
from featureworks.llm.frames import (
    add_columns,
    salted_lookup_join,
    column,
    split_batches,
    stored,
)
from featureworks.llm.lattice import LatticeIndex
from featureworks.llm.words import group_starts

# Skewed cell sizes are estimated from a sample with this many rows per full tile. This only affects the tiling.
_SAMPLED_PER_TILE = 16


def find_embedding_duplicates(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    threshold: float = 0.98,
    index: LatticeIndex = LatticeIndex(),
    tile_rows: int = 512,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest connected id) and ``kept`` for each vector.

    Two vectors are linked if they collide in the index, have the same label and dimension, and their double-precision
    cosine similarity is at least ``threshold``. A vector is never linked if its label is null, or if it is null, empty
    or all zeros or has a null or non-finite element. Rows that share an id are deduplicated to the greatest valid one
    by label and value. A row with a null id is never linked and is kept, with a null ``component_id``.
    """
    label = column(label_col) if label_col else F.lit(0)
    df = vectors.select(column(id_col).cast("bigint"), label, column(vector_col)).toDF(
        "id", "label", "vector"
    )
    is_valid = F.expr(
        "label IS NOT NULL AND exists(vector, x -> x != 0) "
        "AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    )
    point = F.when(is_valid, F.struct("label", "vector"))
    points = df.filter("id IS NOT NULL").groupBy("id").agg(F.max(point).alias("point"))
    fingerprint = F.when(
        F.isnotnull("point"),
        F.struct(*(F.xxhash64(F.lit(seed), "point") for seed in range(2))),
    )
    points = stored(points.select("id", "point.*", fingerprint.alias("fingerprint")))

    valid_df = points.filter(F.isnotnull("fingerprint")).select("id", "fingerprint")
    exact_groups = stored(
        valid_df.groupBy("fingerprint").agg(
            F.min("id").alias("first"), F.count("*").alias("weight")
        )
    )
    exact_dups = stored(
        salted_lookup_join(
            valid_df, exact_groups.filter("weight > 1"), "fingerprint"
        ).drop("fingerprint")
    )
    distinct_df = (
        points.filter(F.isnotnull("fingerprint"))
        .join(exact_dups, "id", "left")
        .filter("id = nvl(first, id)")
    )
    distinct_df = distinct_df.selectExpr(
        "id", "label", "vector", "nvl(weight, 1) AS weight"
    )
    hash_cells = partial(_hash_cells, index=index, threshold=threshold)
    inputs = {"vector": F.col("vector"), "space": F.xxhash64("label", F.size("vector"))}
    hashed_df = stored(
        add_columns(
            distinct_df, inputs, hash_cells, "cells array<bigint>", drop=["label"]
        )
    )

    tile_groups = _group_tiles(hashed_df, _assign_tiles(hashed_df, index, tile_rows))
    compare = partial(_compare_tile_groups, index=index, threshold=threshold)
    matches = stored(
        tile_groups.mapInArrow(compare, "first bigint, links bigint, linked bigint")
    )
    degrees = matches.groupBy("first").agg(F.sum("links").alias("links"))
    components = with_roots(
        exact_groups,
        find_connected_components(matches.select("first", "linked")),
        "first",
    )
    group_stats = components.join(degrees, "first", "left")
    group_stats = group_stats.selectExpr(
        "fingerprint", "weight - 1 + nvl(links, 0) AS links", "root"
    )

    valid_results = salted_lookup_join(valid_df, group_stats, "fingerprint").select(
        "id", "links", "root"
    )
    invalid_df = (
        points.filter(F.isnull("fingerprint"))
        .select("id")
        .union(df.filter("id IS NULL").select("id"))
    )
    output_exprs = (
        "id AS vec_id",
        "links AS n_links",
        "root AS component_id",
        "id <=> root AS kept",
    )
    return valid_results.union(invalid_df.selectExpr("id", "0L", "id")).selectExpr(
        *output_exprs
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _hash_cells(batch: pa.RecordBatch, index: LatticeIndex, threshold: float) -> list:
    """Compute each vector's cell hashes, namespaced by label and dimension."""
    dims = batch["vector"].value_lengths().to_numpy()
    cells = np.empty((len(batch), index.tables, 1 + index.probes), np.int64)
    for dim in np.unique(dims):
        matrix = (
            batch["vector"].filter(dims == dim).flatten().to_numpy().reshape(-1, dim)
        )
        cells[dims == dim] = index.cells(_normalize_rows(matrix), threshold)
    cells ^= batch["space"].to_numpy()[:, None, None]
    return [
        pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * cells[0].size, cells.ravel()
        )
    ]


def _assign_tiles(
    hashed_df: DataFrame, index: LatticeIndex, tile_rows: int
) -> DataFrame:
    """Return one row per vector and tile. A tile compares about ``tile_rows`` queries with as many candidates.

    A vector is a candidate in its home cell and a query in every cell it probes, including its home cell.
    """
    probes = hashed_df.select("id", F.posexplode("cells").alias("slot", "cell"))
    probes = probes.select(
        "id", "cell", (F.col("slot") % (1 + index.probes) == 0).alias("resides")
    )
    grid_df = salted_lookup_join(
        probes, _find_skewed_cells(probes, tile_rows), "cell", "left"
    ).fillna(1, ["n_rows", "n_cols"])
    grid_df = grid_df.selectExpr(
        "*", "pmod(hash(id), n_rows) AS row", "pmod(hash(id), n_cols) AS col"
    )
    row_tiles = "sequence(row * n_cols, (row + 1) * n_cols - 1)"
    col_tiles = "sequence(col, n_rows * n_cols - 1, n_cols)"
    tiles = f"if(resides AND n_rows > 1, array_union({row_tiles}, {col_tiles}), {row_tiles})"
    return grid_df.selectExpr("*", f"explode({tiles}) AS tile").selectExpr(
        "id",
        "cell",
        "tile",
        "tile DIV n_cols = row AS visits",
        "resides AND tile % n_cols = col AS hosts",
    )


def _find_skewed_cells(probes: DataFrame, tile_rows: int) -> DataFrame:
    """Return the grid shape of each multi-tile cell. Sides are powers of two so that a cluster's cells tile alike."""
    sample_step = max(1, tile_rows // _SAMPLED_PER_TILE)

    def estimate_side(n_sampled: Column) -> Column:
        return F.pow(
            2, F.ceil(F.log2(F.greatest(n_sampled * sample_step / tile_rows, F.lit(1))))
        ).cast("bigint")

    sampled = probes.filter(F.pmod(F.xxhash64("id"), F.lit(sample_step)) == 0).groupBy(
        "cell"
    )
    grids = sampled.agg(
        estimate_side(F.count("*")).alias("n_rows"),
        estimate_side(F.count_if("resides")).alias("n_cols"),
    )
    return stored(grids.filter("n_rows > 1"))


def _group_tiles(hashed_df: DataFrame, assignments: DataFrame) -> DataFrame:
    """Group the ``members`` of tiles with candidate pairs. A group has at most one tile per cell of its minimum id."""
    window = Window.partitionBy("cell", "tile")
    has_pairs = F.bool_or("hosts").over(window) & (F.count("*").over(window) > 1)
    pruned_df = assignments.withColumns(
        {"meeting": has_pairs, "leader": F.min("id").over(window)}
    ).filter("meeting")
    assignment_list = F.collect_list(F.struct("cell", "visits", "hosts")).alias("seats")
    memberships = stored(pruned_df.groupBy("id", "leader", "tile").agg(assignment_list))
    members = F.collect_list(
        F.struct("id", "weight", "vector", "cells", "seats")
    ).alias("members")
    return (
        memberships.join(hashed_df, "id")
        .groupBy("leader", "tile")
        .agg(members)
        .select("members")
    )


def _compare_tile_groups(
    batches: Iterator[pa.RecordBatch], index: LatticeIndex, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        results = [
            _compare_tile_group(tile_group.values, index, threshold)
            for tile_group in batch["members"]
        ]
        ids, degrees, root_ids = map(np.concatenate, zip(*results))
        yield pa.record_batch(
            {"first": ids, "links": degrees, "linked": root_ids}
        ).filter(degrees > 0)


def _compare_tile_group(
    members: pa.StructArray, index: LatticeIndex, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return each member's id, its weighted degree, and the root id of its component within the tile group."""
    ids, weights = (members.field(name).to_numpy() for name in ("id", "weight"))
    unit_vectors = _normalize_rows(
        members.field("vector").flatten().to_numpy().reshape(len(ids), -1)
    )
    cells = (
        members.field("cells").flatten().to_numpy().reshape(len(ids), index.tables, -1)
    )
    degrees = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for cell, queries, candidates in _iter_tiles(members.field("seats")):
        rows, columns = np.nonzero(
            unit_vectors[queries] @ unit_vectors[candidates].T >= threshold
        )
        left, right = _deduplicate_pairs(
            queries[rows], candidates[columns], ids, cells, cell
        )
        if len(left):
            np.add.at(degrees, np.append(left, right), weights[np.append(right, left)])
            roots = find_local_roots(len(ids), roots[left], roots[right])[roots]
    return ids, degrees, ids[roots]


def _iter_tiles(
    assignments: pa.ListArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each tile's cell and the member indices of its queries and candidates, given a group's tile assignments."""
    member_idx = np.repeat(
        np.arange(len(assignments)), assignments.value_lengths().to_numpy()
    )
    cells, is_query, is_candidate = (
        field.to_numpy(zero_copy_only=False)
        for field in assignments.flatten().flatten()
    )
    order = np.argsort(cells)
    for tile in np.split(order, group_starts(cells[order])[1:]):
        yield cells[tile[0]], member_idx[tile[is_query[tile]]], member_idx[
            tile[is_candidate[tile]]
        ]


def _deduplicate_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    ids: np.ndarray,
    cells: np.ndarray,
    cell: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that collided in an earlier table. For symmetric pairs, keep the one with the smaller query id."""
    for table in cells.swapaxes(0, 1):
        if not len(queries):
            break
        has_reverse = (table[candidates] == table[queries, :1]).any(axis=1)
        if table[candidates[0], 0] == cell:
            is_canonical = ~has_reverse | (ids[queries] < ids[candidates])
            return queries[is_canonical], candidates[is_canonical]
        no_collision = ~has_reverse & (table[queries] != table[candidates, :1]).all(
            axis=1
        )
        queries = queries[no_collision]
        candidates = candidates[no_collision]
    return queries, candidates
