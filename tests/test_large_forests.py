"""Tests for forests with more nodes or training rows than MLlib can handle."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors

from featureworks.operators import (
    forest,
    forest_votes,
    search,
    sparse_trees,
    subtrees,
    tree_routes,
)
from featureworks.operators.forest import (
    BoostingSettings,
    ForestSettings,
    FeatureView,
    fit_boosted,
    fit_forest,
    predict,
)
from featureworks.plans import training
from featureworks.plans.feature_trials import compare_word_pairs
from featureworks.plans.training import Split, train_classifier
from featureworks.queries.modelling import STANDARD_FOREST
from tests.test_training import about_a_fox, many_votes, write_synthetic_titles

VIEW = FeatureView("features", 6)
STUMP_SETTINGS = ForestSettings(n_trees=3, max_depth=1, max_features="1.0")


@pytest.fixture(scope="module")
def noisy(spark):
    """Return a four-partition DataFrame with noisy labels and features ranging from dense to very sparse."""
    rng = np.random.default_rng(7)
    x = rng.integers(-9, 10, (2000, 6)) * (
        rng.random((2000, 6)) < [1, 1, 0.8, 0.33, 0.2, 0.05]
    )
    y = x[:, 0] - x[:, 3] + 6 * rng.normal(size=2000) > 2
    rows = zip(
        range(2000),
        y.tolist(),
        (Vectors.sparse(6, row.nonzero()[0], row[row != 0]) for row in x),
    )
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 4), ["id", "label", "features"]
    )


@pytest.fixture
def grown(monkeypatch):
    """Cap MLlib training at 99 rows and record the row count and growth settings of each sparse forest."""
    calls, original_grow_trees = [], forest.grow_trees
    monkeypatch.setattr(training, "MAX_DENSE_ROWS", 99)
    monkeypatch.setattr(
        forest,
        "grow_trees",
        lambda *args: calls.append(args[1:]) or original_grow_trees(*args),
    )
    return calls


def probabilities(model, df):
    return [
        probability
        for _, probability in sorted(
            predict(model, df).select("id", "probability").collect()
        )
    ]


def test_deep_trees_stay_on_executors_and_match_mllib_scores(spark, noisy, monkeypatch):
    monkeypatch.setattr(sparse_trees, "_BLOCK_ROWS", 400)
    monkeypatch.setattr(subtrees, "_SUBTREE_ROWS", 700)
    monkeypatch.setattr(subtrees, "_SCORED_ROWS", 900)
    unseen = [
        (-n, False, Vectors.dense([value] * 6))
        for n, value in enumerate((np.nan, np.inf, -np.inf, -0.5), 1)
    ]
    df = noisy.union(spark.createDataFrame(unseen, noisy.schema).coalesce(1))
    settings = ForestSettings(
        n_trees=5, max_depth=14, min_split=5, class_weight="balanced", sparse=True
    )
    mllib_model = fit_forest(noisy, VIEW, settings)
    expected = [
        row.probability[1] for row in sorted(mllib_model.transform(df).collect())
    ]
    assert (
        probabilities(mllib_model, df) == expected and mllib_model.totalNumNodes > 1000
    )

    monkeypatch.setattr(
        forest, "grow_trees", lambda *_: pytest.fail("All nodes were collected.")
    )
    assert probabilities(
        fit_forest(noisy, VIEW, settings, stock=False), df
    ) == pytest.approx(expected, abs=1e-9)


def test_tuning_builds_mllib_model_only_for_saved_forest(spark, tmp_path, monkeypatch):
    for name, values in {
        "n_trees": (3,),
        "max_depth": (13,),
        "max_features": ("1.0",),
        "min_split": (10,),
    }.items():
        monkeypatch.setitem(search.SEARCH_SPACE, name, values)
    model_widths = []
    build_model = forest.forest_model
    monkeypatch.setattr(
        forest,
        "forest_model",
        lambda *args: model_widths.append(args[2].width) or build_model(*args),
    )
    write_synthetic_titles(spark, tmp_path, many_votes)
    result = train_classifier(spark, str(tmp_path), tune=True, n_trials=1)
    accuracy = {row.feature_view: row.accuracy for row in result.report.collect()}
    assert (
        model_widths == [2006]
        and min(accuracy["numeric"], accuracy["combined"]) > 0.9 > accuracy["title"]
    )


def test_large_training_set_uses_sparse_learner_without_downsampling(spark):
    df = spark.range(2_000_000).selectExpr(
        "id % 2 = 0 AS label", "id DIV 2 AS class_rank", "'fit' AS subset"
    )
    split = Split(df, {False: 1_000_000, True: 1_000_000}, {False: 0, True: 0})
    assert split.learning_rows(STANDARD_FOREST.max_fit_rows).count() == 2_000_000
    assert (
        split.sized(STANDARD_FOREST, None).sparse
        and not split.sized(STANDARD_FOREST, 500_000).sparse
    )


def test_both_title_forests_use_all_training_rows(spark, tmp_path, grown):
    scored = compare_word_pairs(
        write_synthetic_titles(spark, tmp_path, about_a_fox),
        STUMP_SETTINGS,
        str(tmp_path),
    ).collect()
    assert sorted((n_rows, settings.width) for n_rows, settings in grown) == [
        (400, 2000),
        (400, 4000),
    ]
    assert len(scored) == 500 and all(
        row.word_probability == row.ngram_probability == row.label for row in scored
    )


def test_sparse_boosting_matches_mllib_probabilities(noisy):
    configs = (
        BoostingSettings(n_trees=3, max_depth=2, sparse=is_sparse)
        for is_sparse in (False, True)
    )
    dense_model, sparse_model = (
        fit_boosted(noisy.coalesce(1), VIEW, config) for config in configs
    )
    assert probabilities(sparse_model, noisy) == pytest.approx(
        probabilities(dense_model, noisy), abs=1e-5
    )


def test_upper_tree_routing_on_dense_features_avoids_per_level_scans(monkeypatch):
    rng, depth = np.random.default_rng(8), 9
    x = rng.integers(0, 4, (1001, depth))
    offsets = 4 * np.arange(depth + 1)
    bins = tree_routes.Bins(
        np.arange(depth).repeat(4),
        np.tile([0.5, 1.5, 2.5, np.inf], depth),
        offsets[:-1],
        offsets,
    )
    columns = tree_routes.BinnedColumns.of(bins, len(x), *x.nonzero(), x[x != 0])
    moves = [(0, 0, 0, 0)]
    expected = np.zeros(len(x), int)
    for feature in range(depth):
        for source in range(2**feature):
            low, high = rng.choice([(0, 1), (0, 2), (2, 4), (3, 4)])
            expected[
                (expected == source) & (low <= x[:, feature]) & (x[:, feature] < high)
            ] = len(moves)
            moves.append(
                (source, feature, offsets[feature] + low, offsets[feature] + high)
            )
    routes = tree_routes.Routes(
        np.array([0, len(moves)]), 2 ** np.arange(depth + 1)[None], np.array(moves).T
    )
    passes, original_move = [], tree_routes._move
    monkeypatch.setattr(
        tree_routes, "_move", lambda *args: passes.append(original_move(*args))
    )
    ((_, slot),) = routes.follow(columns)
    assert slot.tolist() == expected.tolist() and len(passes) == 2


def test_sparse_forest_scoring_coalesces_small_batches_per_task(
    noisy, set_conf, monkeypatch
):
    def get_batch_size(_, indices, values):
        return pa.array([float(len(indices))] * len(indices))

    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    monkeypatch.setattr(forest_votes.LevelwiseScorer, "probabilities", get_batch_size)
    model = fit_forest(
        noisy, VIEW, ForestSettings(n_trees=1, max_depth=1, sparse=True), stock=False
    )
    assert probabilities(model, noisy) == [500] * 2000


def test_coalesce_batches_preserves_order_and_respects_byte_limit(monkeypatch):
    monkeypatch.setattr(forest_votes, "_BATCH_BYTES", 32)
    coalesced = forest_votes.coalesce_batches(
        (pa.array([n]), pa.array([-n])) for n in range(3)
    )
    assert [[column.to_pylist() for column in batch] for batch in coalesced] == [
        [[0, 1], [0, -1]],
        [[2], [-2]],
    ]


def test_training_blocks_are_independent_of_arrow_batch_size(
    noisy, set_conf, monkeypatch
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "130"})
    monkeypatch.setattr(sparse_trees, "_BLOCK_ROWS", 400)
    converted_dfs, rdd_property = [], type(noisy).rdd
    monkeypatch.setattr(
        type(noisy),
        "rdd",
        property(lambda df: converted_dfs.append(df) or rdd_property.func(df)),
    )
    settings = sparse_trees.TreeGrowthSettings(
        6, 1, 1, 6, min_child_rows=1, max_bins=32, class_weights=(1.0, 1.0), seed=1
    )
    with sparse_trees.binned(
        forest._select_sparse_entries(
            forest.select_training_columns(noisy, VIEW), VIEW
        ),
        2000,
        settings,
    ) as (_, samples):
        actual = samples.flatMap(
            lambda sample: zip(sample.label.tolist(), sample.drawn(0).tolist())
        ).collect()
    blocks = [
        (partition, block_index, size)
        for partition in range(4)
        for block_index, size in enumerate((400, 100))
    ]
    draws = [
        (*sparse_trees._draw_bootstrap_weights(settings, *block), block[2])
        for block in blocks
    ]
    expected_weights = np.concatenate(
        [weights[offsets[0] :][:size] for weights, offsets, size in draws]
    )
    assert actual == list(
        zip((row.label for row in noisy.collect()), expected_weights.tolist())
    )
    assert [df.count() for df in converted_dfs] == [len(blocks)]
