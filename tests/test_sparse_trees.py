"""Tests for random forests trained directly on sparse vectors."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors

from featureworks.errors import DataError
from featureworks.operators import search, sparse_trees
from featureworks.operators.forest import (
    ForestSettings,
    FeatureView,
    fit_forest,
    predict,
)
from featureworks.plans.design_matrix import COMBINED
from featureworks.plans.training import TrainingSet, train_classifier
from tests.test_training import many_votes, write_synthetic_titles


@pytest.fixture
def small_search_without_dense_fits(monkeypatch):
    for name, values in {
        "n_trees": (5,),
        "max_depth": (2,),
        "max_features": ("1.0",),
    }.items():
        monkeypatch.setitem(search.SEARCH_SPACE, name, values)
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *_: pytest.fail("The vectors were made dense."),
    )


def test_split_gains_match_exhaustive_threshold_search(spark, monkeypatch):
    monkeypatch.setattr(sparse_trees, "_BLOCK_ROWS", 75)
    monkeypatch.setattr(sparse_trees, "_MIN_BATCHES", 2)
    rng = np.random.default_rng(5)
    x = (
        rng.integers(-3, 4, (300, 12))
        * (rng.random((300, 12)) < np.linspace(0, 1, 12))
        * 1.0
    )
    y = (x[:, 3] + x[:, 11] + rng.normal(size=300) > 0.5) * 1
    rows = [
        (int(label), row.nonzero()[0].tolist(), row[row != 0].tolist())
        for label, row in zip(y, x)
    ]
    rdd = spark.sparkContext.parallelize([rows[:150], rows[150:]], 2).flatMap(list)
    settings = sparse_trees.TreeGrowthSettings(
        12, 5, 5, 12, min_child_rows=3, max_bins=32, class_weights=(0.7, 1.6), seed=1
    )
    trees = sparse_trees.grow_trees(
        rdd.toDF("label int, at array<int>, values array<double>"), 300, settings
    )

    def class_counts(sample_weights):
        return np.bincount(y, sample_weights, 2).tolist()

    def weighted_gini(sample_weights):
        weighted_counts = np.multiply(
            class_counts(sample_weights), settings.class_weights
        )
        return (
            weighted_counts.sum() - (weighted_counts**2).sum() / weighted_counts.sum()
        )

    def split_gain(sample_weights, left_mask):
        children = (sample_weights * left_mask, sample_weights * ~left_mask)
        return (
            weighted_gini(sample_weights) - sum(map(weighted_gini, children))
            if min(child.sum() for child in children) >= 3
            else 0
        )

    blocks = [
        sparse_trees._draw_bootstrap_weights(settings, partition, block, 75)
        for partition in (0, 1)
        for block in (0, 1)
    ]
    node_weights = [
        np.concatenate([weights[offsets[tree] :][:75] for weights, offsets in blocks])
        for tree in range(5)
    ]
    assert (
        trees.roots.tolist() == list(map(class_counts, node_weights))
        and len(trees.levels) == 5
    )
    for level in trees.levels:
        left_masks = dict(zip(level.node, (x[:, level.feature] <= level.threshold).T))
        for node, sample_weights in enumerate(node_weights):
            best_gain = max(
                split_gain(sample_weights, column <= threshold)
                for column in x.T
                for threshold in range(-3, 3)
            )
            assert (
                split_gain(sample_weights, left_masks[node])
                if node in left_masks
                else 0
            ) == pytest.approx(best_gain, abs=1e-9)
        node_weights = [
            node_weights[node] * mask
            for node, left_mask in left_masks.items()
            for mask in (left_mask, ~left_mask)
        ]
        assert level.children.tolist() == list(map(class_counts, node_weights))


def test_sparse_forest_approximates_dense_forest(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(1500, 30)) * (
        rng.random((1500, 30)) < np.linspace(1, 0.05, 30)
    )
    y = x[:, 0] - x[:, 9] + rng.normal(size=1500) / 2 > 0.7
    vectors = (Vectors.sparse(30, row.nonzero()[0], row[row != 0]) for row in x)
    df = spark.createDataFrame(
        zip(y.tolist(), vectors), ["label", "features"]
    ).coalesce(1)
    view = FeatureView("features", 30)
    settings = ForestSettings(n_trees=300, max_depth=6, class_weight="balanced")
    dense_model, sparse_model = (
        fit_forest(df, view, replace(settings, sparse=is_sparse))
        for is_sparse in (False, True)
    )

    expected, actual = (
        np.ravel(predict(model, df).select("probability").collect())
        for model in (dense_model, sparse_model)
    )
    assert np.abs(actual - expected).mean() < 0.03
    assert sparse_model.totalNumNodes == pytest.approx(
        dense_model.totalNumNodes, rel=0.1
    )
    assert sparse_model.featureImportances.toArray() == pytest.approx(
        dense_model.featureImportances.toArray(), abs=0.05
    )


def test_empty_vectors_yield_single_node_trees_and_empty_input_raises(spark):
    df = spark.createDataFrame(
        [(n > 5, Vectors.sparse(4, {})) for n in range(40)], ["label", "features"]
    )
    view = FeatureView("features", 4)
    settings = ForestSettings(n_trees=3, sparse=True)
    model = fit_forest(df, view, settings)
    assert (
        model.totalNumNodes == 3
        and predict(model, df).filter("NOT prediction").isEmpty()
    )
    with pytest.raises(DataError, match="needs rows"):
        fit_forest(df.limit(0), view, settings)


def test_hyperparameter_search_and_refit_do_not_densify_vectors(
    spark, tmp_path, small_search_without_dense_fits
):
    training_set = TrainingSet.prepare(
        write_synthetic_titles(spark, tmp_path, many_votes)
    )
    (trial,) = training_set.search(COMBINED, ForestSettings(), n_trials=1)
    assert min(trial.fold_accuracies) > 0.9
    assert training_set.fit(COMBINED, trial.settings).stages[-1].getNumTrees == 5


def test_tuned_training_saves_standard_pipeline_model_without_dense_fit(
    spark, tmp_path, small_search_without_dense_fits
):
    base_df = write_synthetic_titles(spark, tmp_path, many_votes)
    result = train_classifier(spark, str(tmp_path), tune=True, n_trials=1)
    accuracy = {row.feature_view: row.accuracy for row in result.report.collect()}
    assert min(accuracy["numeric"], accuracy["combined"]) > 0.9 > accuracy["title"]
    assert (
        PipelineModel.load(result.model_path)
        .transform(base_df)
        .filter("prediction = int(label)")
        .count()
        > 450
    )
