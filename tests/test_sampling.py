import math
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from featureworks.errors import DataError
from featureworks.operators import sampling
from featureworks.plans.numeric_features import add_class_weights
from featureworks.plans.titles import filter_labelled
from featureworks.queries import modelling
from featureworks.queries.inputs import TRAIN_TITLES_SQL, train_titles
from featureworks.sources.storage import create_small_df
from tests.support import assert_same_rows, fetch_sql_rows

LABELLED_SQL = f"SELECT tconst, primary_title, label FROM ({TRAIN_TITLES_SQL}) WHERE label IS NOT NULL"


@settings(database=None)
@given(st.integers(2, 10**12), st.integers(2, 10**12))
def test_holdout_sizes_sum_to_20_percent_and_preserve_class_proportions(
    n_false, n_true
):
    quotas = sampling.holdout_sizes({False: n_false, True: n_true})
    total = n_false + n_true
    n_holdout = (total + 4) // 5
    assert sum(quotas.values()) == n_holdout
    assert 2 * abs(quotas[True] * total - n_holdout * n_true) <= total


def test_holdout_sizes_break_ties_toward_negative_class():
    assert sampling.holdout_sizes({False: 2, True: 2}) == {False: 1, True: 0}
    assert sampling.holdout_sizes({False: 30, True: 70}) == {False: 6, True: 14}


def test_stratified_split_preserves_rows_and_matches_holdout_sizes(
    spark, folder, many_partitions
):
    split = modelling.stratified_holdout_split(spark, folder).collect()
    assert_same_rows((row[:3] for row in split), fetch_sql_rows(folder, LABELLED_SQL))
    quotas = sampling.holdout_sizes(Counter(row.label for row in split))
    assert Counter(row.label for row in split if row.subset == "holdout") == quotas


def test_stratified_folds_preserve_rows_and_are_balanced(spark, folder):
    folds = modelling.stratified_folds(spark, folder).collect()
    assert_same_rows((row[:3] for row in folds), fetch_sql_rows(folder, LABELLED_SQL))
    for classes in ([False], [True], [False, True]):
        sizes = [
            sum(row.fold == fold and row.label in classes for row in folds)
            for fold in range(3)
        ]
        assert max(sizes) - min(sizes) <= 1
    assert sum(sizes) == len(folds)


@pytest.mark.parametrize("deal", [sampling.stratified_split, sampling.stratified_folds])
def test_assignment_depends_on_seed_not_row_order_or_partitioning(spark, odd, deal):
    df = filter_labelled(train_titles(spark, odd))
    assignments = deal(df, "label").collect()
    assert_same_rows(deal(df.orderBy(F.rand(1)).repartition(7), "label"), assignments)
    assert Counter(map(repr, deal(df, "label", seed=43).collect())) != Counter(
        map(repr, assignments)
    )


def test_holdout_is_independent_of_key_order(spark):
    split_df = sampling.stratified_split(
        spark.range(20_000).withColumn("label", F.col("id") % 2 == 0), "label"
    )
    decile_counts = (
        split_df.filter("subset = 'holdout'")
        .groupBy(F.floor(F.col("id") / 2000))
        .count()
        .collect()
    )
    assert [row["count"] for row in decile_counts] == pytest.approx([400] * 10, abs=70)


@pytest.mark.parametrize(
    ("labels", "reason"),
    [([True, True, False], "at least two"), ([True, None], "no label")],
)
def test_stratified_split_rejects_singleton_class_and_null_label(spark, labels, reason):
    with pytest.raises(DataError, match=reason):
        sampling.stratified_split(
            create_small_df(spark, zip(labels), "label boolean"), "label"
        )


def test_approx_split_holds_out_about_20_percent_grouped_by_title(spark, folder):
    split = modelling.approx_holdout_split(spark, folder).collect()
    assert_same_rows(
        (row[:2] for row in split),
        fetch_sql_rows(folder, f"SELECT tconst, label FROM ({LABELLED_SQL})"),
    )
    subsets_by_key = defaultdict(set)
    for row in split:
        subsets_by_key[row.tconst].add(row.subset)
    assert all(len(subsets) == 1 for subsets in subsets_by_key.values())
    for label in (False, True):
        keys = {row.tconst for row in split if row.label == label}
        n_holdout = sum(subsets_by_key[key] == {"holdout"} for key in keys)
        assert abs(n_holdout - len(keys) / 5) <= 1 + 2 * math.sqrt(len(keys))


def test_single_class_has_weight_one(spark):
    df = create_small_df(spark, [(True,)] * 3, "label boolean")
    assert_same_rows(sampling.balanced_weights(df, "label"), [(True, 1.0)] * 3)


def test_strict_weighting_fails_on_unlabelled_rows(spark, odd, tmp_path):
    with pytest.raises(DataError, match="unlabelled_rows"):
        add_class_weights(train_titles(spark, odd), str(tmp_path), strict=True)
