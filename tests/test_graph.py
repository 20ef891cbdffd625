import random

import pytest
from featureworks.operators.graph import connected_items, propagate_scores
from featureworks.sources.storage import create_small_df
from tests import brute_force
from tests.support import assert_same_rows


def test_connected_components_of_chain_star_and_random_graphs(spark, many_partitions):
    rng = random.Random(3)
    chain = [
        (f"chain{n + offset}", f"link{n}") for n in range(3000) for offset in (0, 1)
    ]
    star = [(f"spoke{n}", "hub") for n in range(3000)]
    random_edges = [
        (f"item{rng.randrange(2000)}", f"member{rng.randrange(2000)}")
        for _ in range(2000)
    ]
    edges_df = create_small_df(
        spark, chain + star + random_edges, "item string, member string"
    )
    assert_same_rows(
        connected_items(edges_df, "item", "member"),
        brute_force.connected_components(chain + star + random_edges),
    )


def test_each_propagation_step_adds_only_two_shuffles(spark, many_partitions, set_conf):
    set_conf({"spark.sql.adaptive.enabled": "false"})
    edges_df = create_small_df(
        spark,
        [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y")],
        "item string, member string",
    )
    seeds_df = create_small_df(spark, [("a", 1.0)], "item string, score double")

    def count_shuffles(steps):
        scores_df = propagate_scores(edges_df, seeds_df, "item", "member", steps, 0.5)
        return (
            scores_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("- Exchange ")
        )

    assert count_shuffles(3) - count_shuffles(2) == 2
