"""Tests that batch scoring matches MLlib's probabilities exactly, without per-row tree traversal."""

from unittest.mock import patch

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.linalg import Vectors

from featureworks.operators.forest import (
    ForestSettings,
    FeatureView,
    fit_forest,
    predict,
)


def sparse(row):
    return Vectors.sparse(len(row), row.nonzero()[0], row[row != 0])


def assert_scores_match_mllib(spark, labels, vectors, settings, unseen_vectors=()):
    def create_df(rows):
        return spark.createDataFrame(
            spark.sparkContext.parallelize(rows, 1), ["label", "features"]
        )

    train_rows = list(zip(labels.tolist(), vectors))
    forest = fit_forest(
        create_df(train_rows), FeatureView("features", len(train_rows[0][1])), settings
    )
    df = create_df(train_rows + [(False, vector) for vector in unseen_vectors])
    expected = [row.probability[1] for row in forest.transform(df).collect()]
    with patch.object(
        RandomForestClassificationModel,
        "transform",
        side_effect=AssertionError("Walked row by row."),
    ):
        assert [row.probability for row in predict(forest, df).collect()] == expected
    assert len(set(expected)) > 10


def test_high_dimensional_sparse_vectors(spark, set_conf):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "128"})
    rng = np.random.default_rng(1)
    x = rng.integers(1, 4, (257, 4000)) * (rng.random((257, 4000)) < 0.0007)
    assert_scores_match_mllib(
        spark,
        rng.random(257) < 0.5,
        map(sparse, x),
        ForestSettings(n_trees=20, max_depth=4),
    )


def test_dense_vectors_with_deep_trees_and_unseen_values(spark):
    rng = np.random.default_rng(2)
    labels = rng.random(4000) < 0.5
    vectors = map(Vectors.dense, rng.integers(-3, 4, (4000, 6)))
    unseen_vectors = [
        Vectors.dense([value] * 6)
        for value in (np.nan, np.inf, -np.inf, -0.0, 0.5, -0.5)
    ]
    assert_scores_match_mllib(
        spark, labels, vectors, ForestSettings(n_trees=7, max_depth=11), unseen_vectors
    )


def test_leaves_with_class_weights(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 20)) * (rng.random((300, 20)) < np.linspace(1, 0, 20))
    settings = ForestSettings(n_trees=9, max_depth=4, class_weight="balanced")
    assert_scores_match_mllib(spark, x[:, 0] + x[:, 9] > 1, map(sparse, x), settings)
