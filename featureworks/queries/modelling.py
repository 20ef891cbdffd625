"""Queries for data splitting, model training, evaluation and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.features import non_finite_to_null
from featureworks.operators import sampling
from featureworks.operators.forest import ForestSettings, predict
from featureworks.operators.search import best_trial, trial_table
from featureworks.plans import (
    baselines,
    experiments,
    feature_trials,
    monitoring,
    scoring,
    training,
)
from featureworks.plans.base_features import (
    add_crew_counts,
    base_table_name,
    build_base_tables,
)
from featureworks.plans.crew_network import TRACK_RECORD_FEATURES
from featureworks.plans.design_matrix import COMBINED
from featureworks.plans.model_families import search_families
from featureworks.plans.numeric_features import add_class_weights
from featureworks.plans.titles import filter_labelled, filter_dataset
from featureworks.plans.training import TrainingSet
from featureworks.queries.inputs import TRAIN_TITLES_SQL, train_base_rows, train_titles
from featureworks.schema import WRITING
from featureworks.session import new_scratch_path
from featureworks.sources.storage import materialize, write_table
from featureworks.sources.tables import read_credits, read_raw_titles

# Random forest settings for the standard reports: 200 trees with a maximum depth of 10.
STANDARD_FOREST = ForestSettings(max_depth=10)

# Searches in this module run only the first three of the default 30 trials; pass ``n_trials`` for more.
SHORT_SEARCH = 3


def stratified_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic stratified split of the labelled titles with an exact 20% holdout."""
    split_df = sampling.stratified_split(
        filter_labelled(train_titles(spark, folder)), "label"
    )
    return split_df.select("tconst", "primary_title", "label", "subset")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the labelled titles to three stratified folds."""
    folds_df = sampling.stratified_folds(
        filter_labelled(train_titles(spark, folder)), "label"
    )
    return folds_df.select("tconst", "primary_title", "label", "fold")


def approx_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out about 20% of the labelled titles by title id, so assignments stay stable as shards are added."""
    subset = sampling.assign_split_by_key(F.col("tconst")).alias("subset")
    return filter_labelled(train_titles(spark, folder)).select(
        "tconst", "label", subset
    )


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labelled titles with a 0/1 encoded label and a balanced class weight."""
    weighted_df = add_class_weights(
        train_titles(spark, folder), new_scratch_path(spark, "class-weights")
    )
    return weighted_df.select("tconst", "label_code", "weight")


BALANCED_CLASS_WEIGHTS_SQL = f"""
SELECT
    tconst, label::INT AS label_code,
    count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
FROM ({TRAIN_TITLES_SQL})
WHERE label IS NOT NULL
"""


def rule_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report accuracy, precision, recall and F1 for the rule-based baselines that any model should outperform."""
    return baselines.evaluate_rule_baselines(
        add_crew_counts(
            train_titles(spark, folder), read_credits(spark, folder, [WRITING])
        )
    )


RULE_CLASSIFICATION_REPORT_SQL = f"""
WITH guesses AS (
    SELECT
        label,
        unnest(['votes', 'writers', 'never']) AS baseline,
        unnest([(isfinite(num_votes) AND num_votes >= 1000) IS TRUE, num_writers > 5, false]) AS guess
    FROM (SELECT *, (SELECT count(*) FROM writing WHERE movie = tconst) AS num_writers FROM ({TRAIN_TITLES_SQL}))
    WHERE label IS NOT NULL
),
classes AS (
    SELECT
        baseline, class::VARCHAR AS report_row,
        count(*) FILTER (label = class) AS support,
        coalesce(avg((label = class)::INT) FILTER (guess = class), 0) AS precision_score,
        coalesce(avg((guess = class)::INT) FILTER (label = class), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
        avg((label = guess)::INT) AS accuracy
    FROM (SELECT *, unnest([false, true]) AS class FROM guesses)
    GROUP BY baseline, class
    HAVING bool_or(class IN (label, guess))
)
FROM classes
UNION ALL
SELECT baseline, 'macro', sum(support)::BIGINT, avg(precision_score), avg(recall_score), avg(f1_score), max(accuracy)
FROM classes GROUP BY baseline
UNION ALL
SELECT
    baseline, 'weighted', sum(support)::BIGINT, weighted_avg(precision_score, support),
    weighted_avg(recall_score, support), weighted_avg(f1_score, support), max(accuracy)
FROM classes GROUP BY baseline
"""


def linear_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a regularised logistic regression on the six scaled features as an interpretable baseline for the forest."""
    return baselines.fit_logistic_baseline(train_base_rows(spark, folder))


def train_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train the numeric, title and combined forests, save the combined model and return the holdout metrics."""
    return training.train_classifier(
        spark, _store_train_base(spark, folder), STANDARD_FOREST
    ).report


def train_tuned_classifier(
    spark: SparkSession, folder: str, n_trials: int = SHORT_SEARCH
) -> DataFrame:
    """Train with tuning and return the best hyperparameters and each view's holdout metrics."""
    result = training.train_classifier(
        spark, _store_train_base(spark, folder), tune=True, n_trials=n_trials
    )
    return experiments.tuning_summary(result)


def forest_search_trials(
    spark: SparkSession, folder: str, n_trials: int = SHORT_SEARCH
) -> DataFrame:
    """Return the cross-validated accuracy of each random search trial. The best model is refitted and saved."""
    data = _training_set(spark, folder)
    trials = data.search(COMBINED, STANDARD_FOREST, n_trials)
    training.save_model(
        spark,
        data.fit(COMBINED, best_trial(trials).settings),
        new_scratch_path(spark, "tuned-model"),
    )
    return trial_table(spark, trials)


def forest_holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Score every labelled title (fit and holdout) with the combined forest, for error analysis."""
    data = _training_set(spark, folder)
    scored_df = predict(data.fit(COMBINED, STANDARD_FOREST), data.rows)
    return scored_df.select(
        "tconst", "primary_title", "label", "subset", "probability", "prediction"
    )


def forest_out_of_fold_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return an out-of-fold random forest prediction for every labelled title."""
    scored_df = experiments.out_of_fold_predictions(
        materialize(train_base_rows(spark, folder)), STANDARD_FOREST
    )
    return scored_df.select("tconst", "label", "fold", "probability", "prediction")


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the combined forest's numeric and title feature importances, with a token for each hash bucket."""
    model = _training_set(spark, folder).fit(COMBINED, STANDARD_FOREST)
    return experiments.feature_importances(model, train_titles(spark, folder))


def balanced_forest_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return the holdout confusion counts of an unweighted and a class-balanced forest."""
    return experiments.compare_class_weights(
        _training_set(spark, folder), STANDARD_FOREST
    )


def derived_feature_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the holdout accuracy gain over the six base features from the 13 engineered features, then the title."""
    return experiments.compare_derived_features(
        materialize(train_base_rows(spark, folder)), STANDARD_FOREST
    )


def view_voting_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numeric, title and combined forests' votes and the majority vote for every labelled title."""
    votes_df = experiments.vote_views(_training_set(spark, folder), STANDARD_FOREST)
    return votes_df.select(
        "tconst",
        "label",
        "subset",
        "numeric_vote",
        "title_vote",
        "combined_vote",
        "prediction",
        "unanimous",
    )


def score_hidden_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload the combined model, then score every validation and test title."""
    output_dir = new_scratch_path(spark, "scored")
    base_df = build_base_tables(
        read_raw_titles(spark, folder), read_credits(spark, folder), output_dir
    )
    model = TrainingSet.prepare(filter_dataset(base_df, "train")).fit(
        COMBINED, STANDARD_FOREST
    )
    scored_df = scoring.score_hidden(
        training.save_model(spark, model, training.default_model_path(output_dir)),
        base_df,
        output_dir,
    )
    return scored_df.select(
        "dataset", "tconst", "primary_title", "num_votes", "probability", "prediction"
    )


def raw_files_to_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline end to end: store features, save a model and score every title in the raw files."""
    scored_df = scoring.run_project(
        spark, folder, new_scratch_path(spark, "project"), STANDARD_FOREST
    )
    return scored_df.select(
        "dataset",
        "tconst",
        "label",
        "num_directors",
        "num_writers",
        "subset",
        "probability",
        "prediction",
    )


def track_record_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score labelled titles with and without crew track record features and report the holdout accuracy gain."""
    train_df = materialize(train_base_rows(spark, folder))
    output_dir = new_scratch_path(spark, "track-record")
    scored_df = feature_trials.compare_track_records(
        train_df, read_credits(spark, folder), STANDARD_FOREST, output_dir
    )
    score_columns = ("base_probability", "track_probability", "accuracy_gain")
    return scored_df.select(
        "tconst", "label", "subset", *TRACK_RECORD_FEATURES, *score_columns
    )


def title_ngram_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score labelled titles with unigrams only and with bigrams added, and report the holdout accuracy gain."""
    output_dir = new_scratch_path(spark, "word-pairs")
    scored_df = feature_trials.compare_word_pairs(
        train_titles(spark, folder), STANDARD_FOREST, output_dir
    )
    score_columns = ("word_probability", "ngram_probability", "accuracy_gain")
    return scored_df.select(
        "tconst", "label", "subset", "n_pairs", "pair_weight", *score_columns
    )


def retrain_with_added_features(spark: SparkSession, folder: str) -> DataFrame:
    """Add two example features to the stored tables, retrain the model and score every title."""
    votes = non_finite_to_null(F.col("num_votes"))
    runtime = non_finite_to_null(F.col("runtime_minutes"))
    extra_features = {
        "crew_size": F.col("num_directors") + F.col("num_writers"),
        "votes_per_minute": F.when(runtime > 0, votes / runtime),
    }
    output_dir = new_scratch_path(spark, "added-features")
    build_base_tables(
        read_raw_titles(spark, folder),
        read_credits(spark, folder),
        output_dir,
        added=extra_features,
    )
    scored_df = feature_trials.retrain_with_columns(
        spark, output_dir, list(extra_features), STANDARD_FOREST
    )
    score_columns = ("probability", "prediction", "added_importance")
    return scored_df.select(
        "dataset", "tconst", "label", *extra_features, "subset", *score_columns
    )


def model_family_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cross-validated accuracy of a forest, boosted trees and logistic regression, and save the best."""
    return search_families(
        _training_set(spark, folder),
        new_scratch_path(spark, "families"),
        STANDARD_FOREST,
    )


def evaluate_model_on_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the saved combined forest on its holdout set and on unseen titles from the raw files."""
    data = _training_set(spark, folder)
    output_dir = new_scratch_path(spark, "evaluation")
    path = training.save_model(
        spark,
        data.fit(COMBINED, STANDARD_FOREST),
        training.default_model_path(output_dir),
    )
    holdout_metrics_df = monitoring.evaluate_model(
        scoring.load_model(spark, path), data.holdout_rows, "holdout"
    )
    return holdout_metrics_df.union(
        monitoring.evaluate_delivery(
            path, folder, train_titles(spark, folder), output_dir
        )
    )


def _training_set(spark: SparkSession, folder: str) -> TrainingSet:
    return TrainingSet.prepare(materialize(train_base_rows(spark, folder)))


def _store_train_base(spark: SparkSession, folder: str) -> str:
    output_dir = new_scratch_path(spark, "training")
    write_table(
        train_base_rows(spark, folder), f"{output_dir}/{base_table_name('train')}"
    )
    return output_dir
