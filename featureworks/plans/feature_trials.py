"""Measure the holdout accuracy gain from additional features: crew track records, bigrams and user-defined columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.errors import DataError
from featureworks.functions.vectors import vector_sum
from featureworks.operators.forest import ForestSettings, predict
from featureworks.operators.reshape import union_by_name
from featureworks.plans.base_features import read_base_tables
from featureworks.plans.crew_network import TRACK_RECORD_FEATURES, track_record_features
from featureworks.plans.derived_features import DERIVED_FEATURES
from featureworks.plans.design_matrix import COMBINED, FeatureSet, Featurizer
from featureworks.plans.reports import report_contents
from featureworks.plans.scoring import load_model
from featureworks.plans.title_text import TITLE
from featureworks.plans.training import (
    Split,
    TrainingSet,
    report_holdout_scores,
    train_classifier,
)
from featureworks.schema import NUMERIC_FEATURES
from featureworks.sources.storage import write_table


def compare_track_records(
    train_df: DataFrame, credits: DataFrame, settings: ForestSettings, output_dir: str
) -> DataFrame:
    """Score the labelled base rows using the combined forest, without (``base``) and with (``track``) track records.

    The data is split first and track records use only labels from the fit subset, which prevents holdout leakage.
    """
    split = Split.of(train_df, settings.seed)
    masked_df = split.rows.withColumns(
        {
            "own_label": F.col("label"),
            "label": F.expr("if(subset = 'fit', label, NULL)"),
        }
    )
    enriched_df = (
        track_record_features(masked_df, credits)
        .withColumn("label", F.col("own_label"))
        .drop("own_label")
    )
    split = split.with_rows(enriched_df)
    if split.rows.count() != split.n_fit + split.n_holdout:
        raise DataError(
            "The track records do not line up one to one with the base rows."
        )

    track_features = FeatureSet(
        "track", NUMERIC_FEATURES + TRACK_RECORD_FEATURES, with_title=True
    )
    training_set = TrainingSet.of_split(
        split, Featurizer.fit(split.fit_rows, train_df, track_features.numbers)
    )
    return _compare_feature_sets(
        training_set, {"base": COMBINED, "track": track_features}, settings, output_dir
    )


def compare_word_pairs(
    train_df: DataFrame, settings: ForestSettings, output_dir: str
) -> DataFrame:
    """Score the labelled typed rows using title unigrams (``word``) and unigrams plus bigrams (``ngram``).

    The unigram and bigram vectors are written to ``output_dir``. Each row also gets its bigram count, ``n_pairs``, and
    the sum of its bigram TF-IDF weights, ``pair_weight``.
    """
    featurizer = Featurizer.fit(train_df, train_df, numbers=(), with_pairs=True)
    for name, weights in (
        ("word_vectors", featurizer.weights),
        ("pair_vectors", featurizer.pair_weights),
    ):
        vectors = weights.transform(train_df, TITLE).select(
            "tconst", weights.output_column
        )
        report_contents(
            {name: write_table(vectors, f"{output_dir}/train_title_{name}")},
            output_dir,
            name,
        )

    feature_sets = {
        "word": FeatureSet("word", (), True),
        "ngram": FeatureSet("ngram", (), True, with_pairs=True),
    }
    scored_df = _compare_feature_sets(
        TrainingSet.of_split(Split.of(train_df, settings.seed), featurizer),
        feature_sets,
        settings,
        output_dir,
    )
    n_bigrams, bigram_weight = (
        vector_sum(F.col(name)) for name in ("pair_tf", "pair_tfidf")
    )
    bigram_df = featurizer.pair_weights.transform(scored_df, TITLE)
    return bigram_df.select(
        *scored_df.columns,
        n_bigrams.cast("int").alias("n_pairs"),
        bigram_weight.alias("pair_weight"),
    )


def retrain_with_columns(
    spark: SparkSession,
    folder: str,
    extra_columns: Sequence[str],
    settings: ForestSettings,
) -> DataFrame:
    """Train the combined forest with the derived features and stored ``extra_columns``, then score every stored row.

    Scoring uses only the saved model. ``added_importance`` is the extra columns' share of total feature importance.
    """
    numeric_features = (*NUMERIC_FEATURES, *DERIVED_FEATURES, *extra_columns)
    result = train_classifier(
        spark, folder, settings, numbers=numeric_features, compare_views=False
    )
    model = load_model(spark, result.model_path)
    importances = model.stages[-1].featureImportances
    added_importance = float(
        sum(importances[numeric_features.index(name)] for name in extra_columns)
    )

    unlabelled_df = (
        read_base_tables(spark, folder)
        .filter(F.isnull("label"))
        .withColumn("subset", F.lit("unlabelled"))
    )
    labelled_df = result.data.rows.withColumn("dataset", F.lit("train"))
    df = union_by_name([unlabelled_df, labelled_df]).select(unlabelled_df.columns)
    return predict(model, df).withColumn("added_importance", F.lit(added_importance))


def _compare_feature_sets(
    training_set: TrainingSet,
    feature_sets: dict[str, FeatureSet],
    settings: ForestSettings,
    output_dir: str,
) -> DataFrame:
    """Evaluate two feature sets and add a ``<name>_probability`` column for each.

    Also adds ``accuracy_gain``, the holdout accuracy of the second feature set minus that of the first.
    """
    models, confusion = training_set.evaluate(
        {name: (feature_set, settings) for name, feature_set in feature_sets.items()},
        "feature_view",
    )
    accuracy = {
        row.feature_view: row.accuracy
        for row in report_holdout_scores(confusion, output_dir).collect()
    }
    df = training_set.rows
    for name, model in models.items():
        df = (
            predict(model, df)
            .drop("prediction")
            .withColumnRenamed("probability", f"{name}_probability")
        )
    baseline, candidate = feature_sets
    return df.withColumn(
        "accuracy_gain", F.lit(accuracy[candidate] - accuracy[baseline])
    )
