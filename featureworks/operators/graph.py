"""Algorithms on bipartite graphs of items and members, such as titles and their crew.

``edges`` holds non-null (item, member) pairs; duplicate edges count once. Item-to-item pairs are never generated:
values are propagated along the edges and aggregated before each shuffle, so the cost of a high-degree node is linear
in its edge count. Iterations use integer ids, and reused intermediate results are materialized to shared storage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.operators.joins import find_hot_keys, lookup_join
from featureworks.operators.reshape import union_by_name
from featureworks.sources.storage import materialize

_HOPS = 3
_STEPS_PER_PLAN = 5
# Splits a hot key with a third of all edges into buckets about the size of the hot key threshold.
_SALTS_PER_HUB = 64


def connected_items(edges: DataFrame, item_col: str, member_col: str) -> DataFrame:
    """Return each item's connected component: its id (the smallest item), ``n_items`` and ``n_members``."""
    items = _with_ids(edges.select(item_col).distinct(), "node")
    indexed_edges = materialize(
        _salted_lookup_join(edges, items, item_col).select("node", member_col)
    )
    # Linking a member's items to one anchor item gives the same components as linking them pairwise.
    anchors = materialize(
        indexed_edges.groupBy(member_col).agg(
            F.min_by("node", _node_priority("node", 0)).alias("neighbour")
        )
    )
    roots = _component_roots(_salted_lookup_join(indexed_edges, anchors, member_col))

    # Add each member as a null-item row on its anchor node so it is counted in the anchor's component.
    nodes = union_by_name([items, anchors.selectExpr("neighbour AS node")])
    nodes_with_root = _salted_lookup_join(nodes, roots, "node", "left").select(
        item_col, F.coalesce("root", "node").alias("root")
    )
    nodes_with_root = materialize(nodes_with_root)
    components = nodes_with_root.groupBy("root").agg(
        F.min(item_col).alias("component_id"),
        F.count(item_col).alias("n_items"),
        F.count_if(F.isnull(item_col)).alias("n_members"),
    )
    return _salted_lookup_join(
        nodes_with_root.filter(F.isnotnull(item_col)), components, "root"
    ).drop("root")


def propagate_scores(
    edges: DataFrame,
    seeds: DataFrame,
    item_col: str,
    member_col: str,
    n_steps: int,
    initial_score: float,
) -> DataFrame:
    """Propagate the fixed scores in ``seeds`` and return ``n_members`` and ``score`` for each item in the graph.

    Unseeded items start at ``initial_score``. Each step sets every member to the mean score of its items, then every
    unseeded item to the mean of its members. The seeds' contribution to a member is constant, so it is summed once
    and only the edges of unseeded items are iterated over.
    """
    seed_scores = seeds.select(item_col, F.col("score").alias("seed_score"))
    hot_keys = find_hot_keys(edges, [item_col])
    # Deduplication and the join with the seeds share one shuffle.
    distinct_edges = (
        _add_salt(edges.select(item_col, member_col), item_col, hot_keys)
        .repartition(item_col, "_salt")
        .distinct()
    )
    edges_with_seeds = materialize(
        distinct_edges.join(
            _replicate_per_salt(seed_scores, item_col, hot_keys),
            [item_col, "_salt"],
            "left",
        ).drop("_salt")
    )
    items = _with_ids(
        edges_with_seeds.groupBy(item_col, "seed_score").agg(
            F.count("*").alias("n_members")
        ),
        "item_id",
    )
    member_totals = edges_with_seeds.groupBy(member_col).agg(
        F.expr("count(*) AS n_items"),
        F.expr("count(seed_score) AS n_seeds"),
        F.expr("sum(seed_score) AS from_seeds"),
    )
    members = _with_ids(
        member_totals.filter("n_seeds < n_items")
        .drop("n_seeds")
        .fillna(0.0, "from_seeds"),
        "member_id",
    )

    unseeded_items = items.filter(F.isnull("seed_score")).select(item_col, "item_id")
    unseeded_edges = edges_with_seeds.filter(F.isnull("seed_score")).select(
        item_col, member_col
    )
    indexed_edges = unseeded_edges
    for key, ids in ((item_col, unseeded_items), (member_col, members)):
        hot_keys = find_hot_keys(unseeded_edges, [key])
        indexed_edges = (
            _add_salt(indexed_edges, key, hot_keys)
            .join(_replicate_per_salt(ids, key, hot_keys), [key, "_salt"])
            .drop(key, "_salt")
        )
    indexed_edges = materialize(indexed_edges.select("item_id", "member_id"))
    scores = unseeded_items.select("item_id", F.lit(initial_score).alias("score"))
    scores = _run_propagation_steps(
        indexed_edges, members.drop(member_col), scores, n_steps
    )
    unseeded_scores = (
        items.filter(F.isnull("seed_score"))
        .join(scores, "item_id")
        .select(item_col, "n_members", "score")
    )
    return unseeded_scores.union(
        items.filter(F.isnotnull("seed_score")).select(
            item_col, "n_members", "seed_score"
        )
    )


def _run_propagation_steps(
    edges: DataFrame, members: DataFrame, scores: DataFrame, n_steps: int
) -> DataFrame:
    """Iterate the score updates, shuffling only partial sums to the partitions of the edges and member constants."""
    hot_items = find_hot_keys(edges, ["item_id"])
    hot_members = find_hot_keys(edges, ["member_id"])
    item_keys = ["item_id", "_salt"]
    member_keys = ["member_id", "_salt"]
    edges_by_item = _add_salt(edges, "item_id", hot_items)
    edges_by_member = _add_salt(edges, "member_id", hot_members)
    scores = _replicate_per_salt(scores, "item_id", hot_items)
    members = _replicate_per_salt(members, "member_id", hot_members)
    for step in range(1, n_steps + 1):
        messages_to_members = _replicate_per_salt(
            edges_by_item.join(scores, item_keys), "member_id", hot_members
        )
        member_sums = messages_to_members.groupBy(*member_keys).agg(
            F.sum("score").alias("from_others")
        )
        member_scores = member_sums.join(members, member_keys).selectExpr(
            *member_keys, "(from_seeds + from_others) / n_items AS value"
        )
        messages_to_items = _replicate_per_salt(
            edges_by_member.join(member_scores, member_keys), "item_id", hot_items
        )
        scores = messages_to_items.groupBy(*item_keys).agg(
            F.avg("value").alias("score")
        )
        # Steps in one query plan can reuse the edge shuffles; materialize periodically to truncate the lineage.
        if step % _STEPS_PER_PLAN == 0:
            scores = materialize(scores)
    return scores.filter("_salt = 0").drop("_salt")


def _add_salt(edges: DataFrame, key: str, hot_keys: list[int]) -> DataFrame:
    """Add a ``_salt`` that spreads the edges of hot keys and is 0 for other keys. Duplicate edges share a salt."""
    return edges.withColumn(
        "_salt", F.pmod(F.hash(*edges.columns), _n_salts(key, hot_keys))
    )


def _replicate_per_salt(df: DataFrame, key: str, hot_keys: list[int]) -> DataFrame:
    """Replicate each row for every ``_salt`` of its key, so aggregates are co-partitioned with the salted edges."""
    return df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), _n_salts(key, hot_keys) - 1))
    )


def _n_salts(key: str, hot_keys: list[int]) -> Column:
    return F.when(F.xxhash64(key).isin(hot_keys), _SALTS_PER_HUB).otherwise(1)


def _component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` with an edge to a ``neighbour`` to the ``root`` of its connected component.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020): each node gets a random priority and merges
    into a nearby node with a low value, and the edges are relabelled. Each step shrinks the graph by a constant
    factor in expectation, so even a long chain takes a logarithmic number of steps.
    """
    mappings = []
    edges = materialize(_deduplicate_edges(edges))
    while not edges.isEmpty():
        mapping = materialize(_find_local_minima(edges, len(mappings)))
        mappings.append(mapping)
        partly_relabelled = _salted_lookup_join(edges, mapping, "node").selectExpr(
            "neighbour AS node", "root AS neighbour"
        )
        relabelled = lookup_join(
            partly_relabelled,
            mapping,
            ["node"],
            "inner",
            find_hot_keys(edges, ["neighbour"]),
        )
        edges = materialize(
            _deduplicate_edges(relabelled.selectExpr("root AS node", "neighbour"))
        )

    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    # Compose the mappings in reverse order so each join is only as large as that step's graph.
    for step, mapping in enumerate(reversed(mappings), start=1):
        composed = _salted_lookup_join(
            mapping, roots.toDF("root", "later"), "root", "left"
        )
        roots = composed.select("node", F.coalesce("later", "root").alias("root"))
        if step % _STEPS_PER_PLAN == 0:
            roots = materialize(roots)
    return roots


def _find_local_minima(edges: DataFrame, step: int) -> DataFrame:
    """Follow the minimum-priority neighbour for ``_HOPS`` hops per ``node``; the minimum visited is its ``root``."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (here, neighbour)"
    )
    min_neighbours = materialize(
        symmetric_edges.groupBy("here").agg(
            F.min_by("neighbour", _node_priority("neighbour", step)).alias("next")
        )
    )
    walks = min_neighbours.selectExpr("here AS node", "next AS here", "next AS root")
    updated_root = F.when(
        _node_priority("next", step) < _node_priority("root", step), F.col("next")
    ).otherwise(F.col("root"))
    hot_keys = find_hot_keys(min_neighbours, ["next"])
    for _ in range(_HOPS - 1):
        walks = (
            lookup_join(walks, min_neighbours, ["here"], "inner", hot_keys)
            .select("node", "next", updated_root)
            .toDF(*walks.columns)
        )
        # All walks at a hot key move to the same next node, which becomes hot even if its own degree is low.
        next_hot_keys = min_neighbours.filter(F.xxhash64("here").isin(hot_keys)).select(
            F.xxhash64("next")
        )
        hot_keys = sorted({*hot_keys, *(key for (key,) in next_hot_keys.collect())})
    return walks.drop("here")


def _salted_lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a lookup join, detecting and salting the hot keys of ``df``, which must be cheap to scan."""
    return lookup_join(df, lookup, [key], how, find_hot_keys(df, [key]))


def _node_priority(node_col: str, step: int) -> Column:
    return F.xxhash64(F.lit(step), node_col)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered_endpoints = (
        "least(node, neighbour) AS node",
        "greatest(node, neighbour) AS neighbour",
    )
    return edges.filter("node != neighbour").selectExpr(*ordered_endpoints).distinct()


def _with_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique integer id, materializing the result so a recomputed partition cannot change the ids."""
    return materialize(df.withColumn(id_col, F.monotonically_increasing_id()))
