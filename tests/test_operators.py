import math
import random

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Tokenizer
from pyspark.sql import functions as F

from featureworks.errors import DataError
from featureworks.functions.casts import read_label
from featureworks.functions.vectors import vector_entries
from featureworks.operators.joins import align_by_key, key_mismatches
from featureworks.operators.metrics import classification_report, confusion_counts
from featureworks.operators.reshape import strict_cast, union_by_name
from featureworks.operators.scaling import Scaler
from featureworks.operators.screening import best_thresholds, label_correlation
from featureworks.operators.text import TermWeights, tokenize, add_hash_bucket
from featureworks.plans.quality import check_feature_keys
from featureworks.queries.inputs import train_titles
from featureworks.sources.storage import create_small_df, write_table
from tests.support import assert_same_rows


def test_union_aligns_columns_by_name(spark):
    dfs = [
        create_small_df(spark, [(1, 2)], "x int, y int"),
        create_small_df(spark, [(3, 4)], "y int, x int"),
    ]
    assert_same_rows(
        union_by_name([*dfs, dfs[0].drop("y")]), [(1, 2), (4, 3), (1, None)]
    )


def test_strict_cast_error_includes_invalid_value(spark):
    df = create_small_df(spark, [("yes",), (None,), ("maybe",)], "label string")
    assert_same_rows(
        strict_cast(df.limit(2), {"label": read_label}), [(True,), (None,)]
    )
    with pytest.raises(SparkRuntimeException, match="Cannot read label from 'maybe'"):
        strict_cast(df, {"label": read_label}).collect()


def test_keys_are_compared_as_multisets(spark, tmp_path):
    left_df, right_df = (
        create_small_df(spark, zip(keys), "tconst string")
        for keys in (["a", "a", "b", None], "abc")
    )
    assert_same_rows(
        key_mismatches(left_df, right_df, "tconst"),
        [("a", 2, 1, "left"), ("c", 0, 1, "right")],
    )
    assert check_feature_keys(left_df, left_df, str(tmp_path), strict=True).isEmpty()
    with pytest.raises(DataError, match="key_mismatches"):
        check_feature_keys(left_df, right_df, str(tmp_path), strict=True)


@pytest.mark.parametrize("keys", [["a"], ["a", "b", "b"], ["a", "b", None]])
def test_align_by_key_rejects_missing_duplicate_and_null_keys(spark, keys):
    with pytest.raises(DataError, match="one to one"):
        align_by_key(
            create_small_df(spark, zip("ab"), "key string"),
            create_small_df(spark, zip(keys), "key string"),
            "key",
        )


def test_scaler_interpolates_medians_and_round_trips_through_storage(spark, tmp_path):
    features = ["plain", "absent", "constant"]
    values = zip(
        [1.0, 2.0, 3.0, 10.0, None],
        [None, math.nan, math.inf, None, None],
        [0.1, 0.1, 0.1, None, -math.inf],
    )
    df = create_small_df(spark, values, "plain double, absent double, constant double")
    scaler = Scaler.from_table(
        write_table(Scaler.fit(df, features).to_table(spark), str(tmp_path)), features
    )

    scale = math.sqrt(10.36)
    assert_same_rows(
        scaler.statistics,
        [("plain", 0, 1, 2.5, 3.7, scale), ("constant", 2, 2, 0.1, 0.1, 1.0)],
    )
    scaled = [(value - 3.7) / scale for value in (1, 2, 3, 10, 2.5)]
    assert_same_rows(
        scaler.transform(df).select(scaler.output_columns),
        ((z, None, 0.0) for z in scaled),
    )
    assert_same_rows(
        scaler.stage().transform(df).select(scaler.output_columns),
        ((z, 0.0, 0.0) for z in scaled),
    )


@pytest.mark.parametrize("n", [1, 2, 20_000, 20_001])
def test_medians_are_exact_when_values_span_many_ranges(spark, many_partitions, n):
    values = np.random.default_rng(n).lognormal(size=n) + 1e6
    (stats,) = Scaler.fit(
        create_small_df(spark, zip(values.tolist()), "x double"), ["x"]
    ).statistics
    assert stats.median_value == np.median(values)
    assert (stats.mean_value, stats.scale_value) == pytest.approx(
        (values.mean(), values.std() or 1), rel=1e-9
    )


def test_correlation_is_null_for_constant_and_perfect_for_label_copy(spark):
    rows = [(0.1, 0.3, 1.0, None, True)] * 3 + [(0.1, 0.7, None, None, False)] * 7
    df = create_small_df(
        spark,
        rows,
        "constant double, copy double, one_class double, absent double, y boolean",
    )
    assert_same_rows(
        label_correlation(df, df.columns[:-1], "y"),
        [
            ("constant", 10, 0.1, 0.1, None),
            ("copy", 10, 0.3, 0.7, -1.0),
            ("one_class", 3, 1.0, None, None),
            ("absent", 0, None, None, None),
        ],
    )


def test_best_threshold_and_auc_match_brute_force(spark, many_partitions):
    rng = random.Random(1)
    rows = [(float(rng.randrange(60)), rng.random() < 0.4) for _ in range(300)]
    rules = [
        (
            -sum(((x > threshold) == (direction == "above")) == y for x, y in rows),
            threshold,
            direction,
        )
        for threshold, _ in rows
        for direction in ("above", "at_most")
    ]
    pair_scores = [
        (pos > neg) + (pos == neg) / 2
        for pos, a in rows
        for neg, b in rows
        if a and not b
    ]
    minus_correct, threshold, direction = min(rules)
    assert_same_rows(
        best_thresholds(
            create_small_df(spark, rows, "x double, y boolean"), ["x"], "y"
        ),
        [
            (
                "x",
                300,
                threshold,
                direction,
                -minus_correct,
                -minus_correct / 300,
                sum(pair_scores) / len(pair_scores),
            )
        ],
    )


def test_tokenization_and_hash_buckets(spark):
    cases = {
        "Red  Fox": ["red", "", "fox"],
        " a b ": ["", "a", "b"],
        "": [""],
        None: [""],
        "   ": [],
    }
    assert_same_rows(
        tokenize(create_small_df(spark, zip(cases), "text string"), "text"),
        cases.items(),
    )
    buckets = {"the": 17, "red": 52, "fox": 193, "élan": 468, "": 1372, "blue": 1768}
    assert_same_rows(
        add_hash_bucket(create_small_df(spark, zip(buckets), "token string")),
        buckets.items(),
    )


def test_tfidf_weights_match_mllib(spark, tiny):
    df = train_titles(spark, tiny).select("primary_title").dropna()
    mllib_pipeline = Pipeline(
        stages=[
            Tokenizer(inputCol="primary_title", outputCol="tokens"),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=2000),
            IDF(inputCol="tf", outputCol="tfidf"),
        ]
    )
    weights = TermWeights.from_table(
        TermWeights.fit(df, "primary_title").to_table(spark)
    )
    columns = ("primary_title", F.inline(vector_entries(F.col("tfidf"))))
    expected_df = mllib_pipeline.fit(df).transform(df).select(*columns)
    assert_same_rows(
        weights.transform(df, "primary_title").select(*columns), expected_df
    )


def test_classification_report_covers_actual_and_predicted_classes(spark):
    pairs = [("fair", *pair) for pair in zip([0, 0, 1, 1, 1], [0, 1, 1, 1, 1])] + [
        ("wrong", 0, 1)
    ]
    confusion_df = confusion_counts(
        create_small_df(spark, pairs, "name string, label int, prediction int"), "name"
    )
    assert_same_rows(
        classification_report(confusion_df, "name"),
        [
            ("fair", "0", 2, 1.0, 0.5, 2 / 3, 0.8),
            ("fair", "1", 3, 0.75, 1.0, 6 / 7, 0.8),
            ("fair", "macro", 5, 0.875, 0.75, 16 / 21, 0.8),
            ("fair", "weighted", 5, 0.85, 0.8, 82 / 105, 0.8),
            *(
                ("wrong", row, int(row != "1"), 0.0, 0.0, 0.0, 0.0)
                for row in ("0", "1", "macro", "weighted")
            ),
        ],
    )
