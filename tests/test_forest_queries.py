"""Tests that evaluate the full-size forests by holdout accuracy on the supplied tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from featureworks.queries import modelling, streams
from featureworks.queries.features import SLOT_COLLISION_REPORT_SQL
from featureworks.queries.inputs import (
    ALL_BASE_ROWS_SQL,
    ALL_TITLES_SQL,
    TRAIN_TITLES_SQL,
)
from tests import brute_force
from tests.support import assert_same_rows, fetch_sql_rows

SEARCH_QUERIES = (modelling.train_tuned_classifier, modelling.forest_search_trials)
FOREST_QUERIES = (
    modelling.train_classifier,
    modelling.forest_holdout_predictions,
    modelling.forest_out_of_fold_predictions,
    modelling.view_voting_ensemble,
    modelling.forest_feature_importance,
    modelling.balanced_forest_comparison,
    modelling.derived_feature_classifier,
    modelling.score_hidden_titles,
    streams.stream_title_scoring,
    modelling.raw_files_to_predictions,
    modelling.track_record_classifier,
    modelling.title_ngram_classifier,
    modelling.retrain_with_added_features,
    modelling.model_family_search,
    modelling.evaluate_model_on_delivery,
)
MODEL_FAMILIES = ("forest", "boosted", "logistic")
ACCURACY_MARGIN = 0.08
LABELLED_SQL = f"SELECT tconst, label FROM ({TRAIN_TITLES_SQL}) WHERE label IS NOT NULL"


def majority_share(rows):
    positive_rate = sum(row.label for row in rows) / len(rows)
    return max(positive_rate, 1 - positive_rate)


def assert_plausible_accuracy(rows, margin=ACCURACY_MARGIN):
    """Assert accuracy beats the majority-class baseline by `margin` but is not high enough to imply label leakage."""
    assert (
        majority_share(rows) + margin
        <= sum(row.label == row.prediction for row in rows) / len(rows)
        < 0.9
    )


def assert_same_split(*splits):
    assert_same_rows(
        *([(row.tconst, row.label, row.subset) for row in rows] for rows in splits)
    )


def assert_correlates_with_votes(scored_df):
    pdf = scored_df.toPandas()
    assert (
        pdf.probability.between(0, 1).all()
        and (pdf.prediction == (pdf.probability > 0.5)).all()
    )
    assert 0.1 <= pdf.prediction.mean() <= 0.9
    assert pdf[["probability", "num_votes"]].corr("spearman").iloc[0, 1] > 0.3


@pytest.fixture(scope="module")
def result_of(spark, supplied):
    """Run the queries in a thread pool and yield a result lookup function. SEARCH_QUERIES run one trial each."""
    pool = ThreadPoolExecutor(3)
    futures = {
        query: pool.submit(query, spark, supplied, n_trials=1)
        for query in SEARCH_QUERIES
    }
    futures |= {query: pool.submit(query, spark, supplied) for query in FOREST_QUERIES}
    yield lambda query: futures[query].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def split(spark, supplied):
    return modelling.stratified_holdout_split(spark, supplied).collect()


@pytest.fixture(scope="module")
def holdout(split):
    return [row for row in split if row.subset == "holdout"]


def test_each_feature_view_meets_accuracy_baseline(result_of, holdout):
    report = {row[:2]: row for row in result_of(modelling.train_classifier).collect()}
    assert len(report) == 12
    for view, margin in {
        "numeric": ACCURACY_MARGIN,
        "title": 0,
        "combined": ACCURACY_MARGIN,
    }.items():
        weighted = report[view, "weighted"]
        assert weighted.support == len(
            holdout
        ) and weighted.recall_score == pytest.approx(weighted.accuracy)
        assert weighted.accuracy >= majority_share(holdout) + margin


def test_holdout_predictions(result_of, split):
    scored = result_of(modelling.forest_holdout_predictions).collect()
    assert_same_rows((row[:4] for row in scored), split)
    assert_plausible_accuracy([row for row in scored if row.subset == "holdout"])


def test_out_of_fold_predictions(spark, supplied, result_of):
    scored = result_of(modelling.forest_out_of_fold_predictions).collect()
    assert_same_rows(
        (row[:3] for row in scored),
        modelling.stratified_folds(spark, supplied).drop("primary_title"),
    )
    for fold in range(3):
        assert_plausible_accuracy([row for row in scored if row.fold == fold])


def test_view_ensemble_predicts_by_majority_vote(supplied, result_of):
    votes = result_of(modelling.view_voting_ensemble).collect()
    assert_same_rows((row[:2] for row in votes), fetch_sql_rows(supplied, LABELLED_SQL))
    assert all(
        row.prediction == (sum(row[3:6]) >= 2)
        and row.unanimous == (len(set(row[3:6])) == 1)
        for row in votes
    )
    assert_plausible_accuracy([row for row in votes if row.subset == "holdout"])


def test_feature_importances(supplied, result_of):
    features = sorted(result_of(modelling.forest_feature_importance).collect())
    assert [row.feature_index for row in features] == list(range(2006))
    assert sum(row.importance for row in features) == pytest.approx(1)
    top_ten = sorted(features, key=lambda row: -row.importance)[:10]
    assert {"num_votes", "runtime_minutes"} <= {row.feature for row in top_ten}
    top_tokens = dict(
        fetch_sql_rows(
            supplied, f"SELECT slot, top_token FROM ({SLOT_COLLISION_REPORT_SQL})"
        )
    )
    assert [row[1:3] for row in features[6:]] == [
        (f"slot_{slot}", top_tokens.get(slot)) for slot in range(2000)
    ]
    assert all(row.importance == 0 for row in features[6:] if row.top_token is None)


def test_class_weighting_does_not_reduce_minority_recall(result_of, holdout):
    balanced, unweighted = sorted(
        result_of(modelling.balanced_forest_comparison).collect()
    )
    assert (
        balanced.support_true
        == sum(row.label for row in holdout)
        < balanced.support_false
    )
    assert balanced.true_positives >= unweighted.true_positives
    assert (
        min(balanced.accuracy, unweighted.accuracy)
        >= majority_share(holdout) + ACCURACY_MARGIN
    )


def test_derived_feature_sets_beat_majority_baseline(result_of, holdout):
    feature_sets = sorted(result_of(modelling.derived_feature_classifier).collect())
    assert [row[:2] for row in feature_sets] == [
        ("base", 6),
        ("derived", 19),
        ("derived_title", 2019),
    ]
    for row in feature_sets:
        assert (
            row.accuracy
            == row.n_correct / len(holdout)
            >= majority_share(holdout) + ACCURACY_MARGIN
        )
        assert row.accuracy_gain == pytest.approx(
            row.accuracy - feature_sets[0].accuracy
        )


def test_hyperparameter_searches_match_on_first_trial_and_beat_majority_baseline(
    result_of, split, holdout
):
    (trial,) = result_of(modelling.forest_search_trials).collect()
    assert trial.is_best and trial.mean_accuracy == pytest.approx(sum(trial[6:9]) / 3)
    tuned = result_of(modelling.train_tuned_classifier).collect()
    assert_same_rows(
        (row[4:10] for row in tuned), [(*trial[1:6], trial.mean_accuracy)] * 3
    )
    assert majority_share(split) + ACCURACY_MARGIN <= trial.mean_accuracy < 0.9
    assert all(
        majority_share(holdout) + ACCURACY_MARGIN <= row.accuracy < 0.9
        for row in tuned
        if row.feature_view != "title"
    )


def test_scores_hidden_titles(supplied, result_of):
    scored_df = result_of(modelling.score_hidden_titles)
    hidden_sql = f"SELECT dataset, tconst, primary_title, num_votes FROM ({ALL_TITLES_SQL}) WHERE dataset != 'train'"
    assert_same_rows(
        scored_df.drop("probability", "prediction"),
        fetch_sql_rows(supplied, hidden_sql),
    )
    assert_correlates_with_votes(scored_df)


def test_scores_streamed_revisions(supplied, result_of):
    scored_df = result_of(streams.stream_title_scoring)
    revisions = fetch_sql_rows(
        supplied, "SELECT DISTINCT revision_id, tconst FROM title_revisions"
    )
    assert_same_rows(scored_df.select("revision_id", "tconst"), revisions)
    assert_correlates_with_votes(scored_df)


def test_end_to_end_predictions_from_raw_files(supplied, result_of):
    scored = result_of(modelling.raw_files_to_predictions).collect()
    expected = (
        (*row[:2], *row[-3:]) for row in brute_force.delivered_base_rows(supplied)
    )
    assert_same_rows((row[:5] for row in scored), expected)
    assert all((row.subset == "unlabelled") == (row.label is None) for row in scored)
    assert_plausible_accuracy(
        [row for row in scored if row.subset == "holdout"], margin=0.05
    )


@pytest.mark.parametrize(
    "query", [modelling.track_record_classifier, modelling.title_ngram_classifier]
)
def test_additional_features_are_evaluated_on_shared_holdout(
    result_of, split, holdout, query
):
    scored_df = result_of(query)
    assert_same_split(scored_df.collect(), split)
    pdf = scored_df.where("subset = 'holdout'").toPandas()
    baseline, extended = (
        pdf[column] for column in scored_df.columns if column.endswith("_probability")
    )
    accuracies = [
        ((probability > 0.5) == pdf.label).mean()
        for probability in (baseline, extended)
    ]
    assert pdf.accuracy_gain.unique() == pytest.approx([accuracies[1] - accuracies[0]])
    for probability in (baseline, extended):
        assert (
            probability[pdf.label].to_numpy()[:, None]
            > probability[~pdf.label].to_numpy()
        ).mean() > 0.6
    if query is modelling.track_record_classifier:
        assert all(
            majority_share(holdout) + ACCURACY_MARGIN <= accuracy < 0.9
            for accuracy in accuracies
        )


def test_retrain_with_added_features(supplied, result_of, split):
    scored = result_of(modelling.retrain_with_added_features).collect()
    ratio_sql = "if(isfinite(num_votes + runtime_minutes) AND runtime_minutes > 0, num_votes / runtime_minutes, NULL)"
    expected_sql = f"SELECT dataset, tconst, label, num_directors + num_writers, {ratio_sql} FROM ({ALL_BASE_ROWS_SQL})"
    assert_same_rows(
        (row[:5] for row in scored), fetch_sql_rows(supplied, expected_sql)
    )
    assert_same_split([row for row in scored if row.subset != "unlabelled"], split)
    assert_plausible_accuracy([row for row in scored if row.subset == "holdout"])
    assert 0 < scored[0].added_importance < 1


def test_model_family_search_selects_highest_mean_accuracy(result_of, split, holdout):
    families = result_of(modelling.model_family_search).collect()
    assert [row[:3] for row in families] == [
        (name, len(split) - len(holdout), len(holdout)) for name in MODEL_FAMILIES
    ]
    assert all(
        majority_share(split) + ACCURACY_MARGIN <= row.mean_accuracy < 0.9
        for row in families
    )
    (best,) = (
        row for row in families if row.is_best or row.holdout_accuracy is not None
    )
    assert best.mean_accuracy == max(row.mean_accuracy for row in families)
    assert majority_share(holdout) + ACCURACY_MARGIN <= best.holdout_accuracy < 0.9


def test_evaluates_model_on_new_delivery(supplied, result_of):
    report = result_of(modelling.evaluate_model_on_delivery).collect()
    expected_df = (
        result_of(modelling.train_classifier)
        .where("feature_view = 'combined'")
        .drop("feature_view")
    )
    assert_same_rows(
        (row[1:-1] for row in report if row.evaluated_on == "holdout"), expected_df
    )

    train_keys = {
        key for (key,) in fetch_sql_rows(supplied, "SELECT tconst FROM train_titles")
    } - {None}
    labels = [
        row[-1]
        for row in brute_force.title_rows(supplied)
        if row[-1] is not None and row[2] not in train_keys
    ]
    (overall,) = (row for row in report if row[:2] == ("delivery", "weighted"))
    assert (overall.support, overall.majority_share) == (
        len(labels),
        max(map(labels.count, (0, 1))) / len(labels),
    )
    assert overall.majority_share + ACCURACY_MARGIN <= overall.accuracy < 0.9
