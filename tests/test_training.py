"""Tests for model training, using small forests and synthetic data with known labelling rules."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from featureworks.errors import DataError, MissingInputError
from featureworks.operators import sampling, search
from featureworks.operators.forest import ForestSettings, predict
from featureworks.operators.scaling import Scaler
from featureworks.plans.base_features import read_base_table
from featureworks.plans.derived_features import add_derived_features, derived_stage
from featureworks.plans.design_matrix import COMBINED
from featureworks.plans.feature_trials import compare_track_records, compare_word_pairs
from featureworks.plans.scoring import load_model
from featureworks.plans.titles import filter_labelled
from featureworks.plans.training import Split, TrainingSet, save_model, train_classifier
from featureworks.queries import modelling
from featureworks.queries.features import NUMERIC_FIT_STATISTICS_SQL
from featureworks.queries.inputs import (
    TRAIN_BASE_ROWS_SQL,
    train_base_rows,
    train_titles,
)
from featureworks.schema import BASE_SCHEMA, NUMERIC_FEATURES, TITLE_COLUMNS
from featureworks.sources.storage import create_small_df, write_table
from featureworks.sources.tables import read_credits
from tests.support import assert_same_rows, read_input, run_sql, fetch_sql_rows

SMALL_FOREST = ForestSettings(n_trees=9, max_depth=4, max_features="0.5")


def write_synthetic_titles(spark, folder, label_fn):
    """Write a synthetic base table labelled by ``label_fn(title, votes)``; each title ID occurs ten times."""
    rng = random.Random(11)
    rows = []
    for n in range(500):
        title = " ".join(rng.sample(["fox", "owl", "red", "blue", "night", "2"], 3))
        votes = float(rng.randrange(1000))
        runtime = rng.choice([None, float("nan"), 80.0, 120.0])
        rows.append(
            (
                f"tt{n % 50}",
                title,
                None,
                1950.0 + n % 70,
                None,
                runtime,
                votes,
                label_fn(title, votes),
                1,
                n % 3,
            )
        )
    return write_table(
        create_small_df(spark, rows, BASE_SCHEMA), f"{folder}/train_features_base"
    )


def many_votes(title, votes):
    return votes >= 500


def about_a_fox(title, votes):
    return "fox" in title


@pytest.mark.parametrize(
    ("rule", "sees", "blind"),
    [(many_votes, "numeric", "title"), (about_a_fox, "title", "numeric")],
)
def test_only_views_with_predictive_feature_learn_label_rule(
    spark, tmp_path, rule, sees, blind
):
    write_synthetic_titles(spark, tmp_path, rule)
    result = train_classifier(spark, str(tmp_path), SMALL_FOREST)
    accuracy = {row.feature_view: row.accuracy for row in result.report.collect()}
    assert (
        accuracy[sees] > 0.9 and accuracy["combined"] > 0.9 and accuracy[blind] < 0.65
    )
    assert result.model_path == f"{tmp_path}/models/combined_rf_model"


def test_model_with_derived_features_scores_base_rows(spark, tmp_path):
    base_df = write_synthetic_titles(spark, tmp_path, lambda title, votes: "2" in title)
    model_path = f"{tmp_path}/model"
    result = train_classifier(
        spark,
        str(tmp_path),
        SMALL_FOREST,
        numbers=["title_has_number"],
        save_path=model_path,
    )
    assert result.report.where("feature_view = 'numeric'").first().accuracy == 1
    assert (
        predict(load_model(spark, model_path), base_df)
        .where("prediction != label")
        .isEmpty()
    )


def test_derived_stage_matches_add_derived_features(spark, odd):
    titles_df = train_titles(spark, odd)
    assert_same_rows(
        derived_stage().transform(titles_df), add_derived_features(titles_df)
    )


def test_training_accepts_extra_numeric_columns_and_rejects_missing_or_non_numeric(
    spark, tmp_path
):
    base_df = write_synthetic_titles(spark, tmp_path / "plain", many_votes).withColumn(
        "extra", F.expr("int(num_votes / 100)")
    )
    write_table(base_df, f"{tmp_path}/train_features_base")
    numeric_columns = ["extra", "title_length"]
    result = train_classifier(
        spark, str(tmp_path), SMALL_FOREST, numbers=numeric_columns, compare_views=False
    )
    assert (
        PipelineModel.load(result.model_path)
        .transform(base_df)
        .where("prediction != int(label)")
        .isEmpty()
    )
    for column, message in (
        ("absent", "no column absent"),
        ("tconst", "tconst is not numeric"),
    ):
        with pytest.raises(DataError, match=message):
            train_classifier(spark, str(tmp_path), SMALL_FOREST, numbers=[column])


def test_max_fit_rows_sampling_is_stratified_deterministic_and_preserves_holdout(
    spark, tmp_path
):
    base_df = write_synthetic_titles(spark, tmp_path, lambda title, votes: votes >= 750)
    split = Split.of(base_df)
    sampled_rows = split.learning_rows(100).collect()
    assert Counter(row.label for row in sampled_rows) == {
        label: size // 4 for label, size in split.fit_sizes.items()
    }
    assert {row.subset for row in sampled_rows} == {"fit"}
    assert_same_rows(Split.of(base_df.repartition(7)).learning_rows(100), sampled_rows)

    result = train_classifier(
        spark,
        str(tmp_path),
        replace(SMALL_FOREST, max_fit_rows=100),
        compare_views=False,
    )
    weighted_metrics = result.report.where("report_row = 'weighted'").first()
    assert (
        weighted_metrics.support == split.n_holdout == 100
        and weighted_metrics.accuracy > 0.85
    )


def test_holdout_labels_do_not_leak_into_track_record_features(spark, odd, tmp_path):
    credits_df = read_credits(spark, odd)
    scored_rows = compare_track_records(
        train_base_rows(spark, odd), credits_df, SMALL_FOREST, str(tmp_path)
    ).collect()
    writer_credits = {
        credit
        for credit in read_input(odd, "writing")
        if None not in credit and credit[1] != "\\N"
    }
    for row in scored_rows:
        other_titles = [
            tconst
            for tconst, writer in writer_credits
            if (row.tconst, writer) in writer_credits and tconst != row.tconst
        ]
        labels = [
            other.label
            for tconst in other_titles
            for other in scored_rows
            if (other.tconst, other.subset) == (tconst, "fit")
        ]
        expected = (
            len(other_titles),
            len(labels),
            sum(labels) / len(labels) if labels else None,
        )
        assert (
            row.writer_experience,
            row.writer_labelled,
            row.writer_true_share,
        ) == expected
    assert any(row.writer_labelled for row in scored_rows if row.subset == "holdout")


def test_bigram_features_skip_empty_tokens_and_ignore_labels(spark, tmp_path):
    titles = [" Red  fox red FOX", "red fox", "owl", None, "blue owl"]
    rows = [
        ("tt1", title, None, None, None, None, None, n % 2 == 0, 0, 0)
        for n, title in enumerate(titles)
    ]
    base_df = create_small_df(spark, [*rows, (*rows[1][:7], None, 0, 0)], BASE_SCHEMA)
    scored_df = compare_word_pairs(base_df, SMALL_FOREST, str(tmp_path)).select(
        "primary_title", "n_pairs", "pair_weight"
    )
    common_idf = np.log(7 / 4).item()
    rare_idf = np.log(7 / 2).item()
    assert_same_rows(
        scored_df,
        zip(
            titles,
            [3, 1, 0, 0, 1],
            [2 * common_idf + rare_idf, common_idf, 0.0, 0.0, rare_idf],
        ),
    )
    assert spark.read.parquet(f"{tmp_path}/reports/pair_vectors_preview").count() == 5


def test_training_uses_stratified_split_and_fits_scaler_on_fit_rows(spark, odd):
    training_set = TrainingSet.prepare(
        train_base_rows(spark, odd), weights_from_fit_rows=True
    )
    expected_split_df = sampling.stratified_split(
        filter_labelled(train_titles(spark, odd)), "label"
    )
    assert_same_rows(
        training_set.rows.select(*TITLE_COLUMNS, "subset"), expected_split_df
    )
    assert_same_rows(
        training_set.featurizer.scaler.statistics,
        Scaler.fit(training_set.fit_rows, NUMERIC_FEATURES).statistics,
    )
    assert training_set.featurizer.weights.n_documents == training_set.n_fit

    fold_sizes = Counter(row.fold for row in training_set.rows.collect())
    assert fold_sizes.pop(None) == training_set.n_holdout
    assert (
        fold_sizes.keys() == {0, 1, 2}
        and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
    )


def test_model_is_unchanged_by_repartitioning_and_save_load(spark, odd, tmp_path):
    base_df = train_base_rows(spark, odd)
    model = TrainingSet.prepare(base_df).fit(COMBINED, SMALL_FOREST)
    refit_model = TrainingSet.prepare(base_df.orderBy(F.rand(1)).repartition(5)).fit(
        COMBINED, SMALL_FOREST
    )
    loaded_model = load_model(
        spark, save_model(spark, refit_model, str(tmp_path / "model"))
    )

    scored_rows = predict(model, base_df).collect()
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability > 0.5)
        for row in scored_rows
    )
    assert_same_rows(predict(loaded_model, base_df), scored_rows)


def test_search_samples_without_replacement_and_picks_first_trial_on_tie():
    sampled_settings = search.sample_settings(1000, ForestSettings())
    assert len(sampled_settings) == len(set(sampled_settings)) == 384
    assert search.sample_settings(3, ForestSettings()) == sampled_settings[:3]
    tied_trials = [
        search.Trial(number, sampled_settings[number], (0.5, 0.75)) for number in (1, 2)
    ]
    assert search.best_trial(tied_trials).number == 1


def test_features_per_split_are_rounded_down():
    candidates = [
        ForestSettings(max_features=strategy)
        for strategy in search.SEARCH_SPACE["max_features"]
    ]
    assert [settings.features_per_split(2006) for settings in candidates] == [
        44,
        10,
        401,
        1003,
    ]
    assert [settings.features_per_split(6) for settings in candidates] == [2, 2, 1, 3]


def test_training_rejects_missing_unlabelled_or_single_class_input(spark, tmp_path):
    with pytest.raises(MissingInputError):
        train_classifier(spark, str(tmp_path))
    write_synthetic_titles(
        spark, tmp_path, lambda title, votes: many_votes(title, votes) or None
    )
    with pytest.raises(DataError, match="unlabelled_rows"):
        train_classifier(spark, str(tmp_path), strict=True)
    with pytest.raises(DataError, match="at least two"):
        TrainingSet.prepare(read_base_table(spark, str(tmp_path), "train"))


def test_linear_baseline_matches_newton_method_solution(spark, folder):
    coefficient_rows = modelling.linear_baseline(spark, folder).collect()
    train_pdf = run_sql(
        folder, f"FROM ({TRAIN_BASE_ROWS_SQL}) WHERE label IS NOT NULL"
    ).to_pandas()
    if train_pdf.empty:
        assert coefficient_rows == []
        return
    columns = {"intercept": np.ones(len(train_pdf))}
    for feature, _, _, median, mean, scale in fetch_sql_rows(
        folder, NUMERIC_FIT_STATISTICS_SQL
    ):
        columns[feature] = (
            np.where(np.isfinite(train_pdf[feature]), train_pdf[feature], median) - mean
        ) / scale
    x = np.column_stack(list(columns.values()))
    y = train_pdf["label"].to_numpy(float)
    ridge = np.diag([0.0] + [0.01] * (len(columns) - 1))
    weights = np.zeros(len(columns))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x / len(y) + ridge,
            x.T @ (p - y) / len(y) + ridge @ weights,
        )
    objective = (
        np.logaddexp(0, (1 - 2 * y) * (x @ weights)).mean()
        + weights @ ridge @ weights / 2
    )

    assert {row.term: row.coefficient for row in coefficient_rows} == pytest.approx(
        dict(zip(columns, weights)), abs=1e-6
    )
    assert [row.objective for row in coefficient_rows] == pytest.approx(
        [objective] * len(columns), abs=1e-10
    )
