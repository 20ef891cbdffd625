"""Data quality reports on title rows and credits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.functions.casts import read_label
from featureworks.functions.features import bucketize, non_finite_to_null
from featureworks.operators.joins import key_mismatches
from featureworks.operators.reshape import stack_tables, union_by_name
from featureworks.plans.derived_features import RUNTIME_EDGES
from featureworks.plans.reports import report_findings
from featureworks.schema import (
    DATASETS,
    NUMBER_COLUMNS,
    NULL_PLACEHOLDER,
    RELATIONS,
    TEXT_COLUMNS,
)
from featureworks.sources.storage import create_small_df


def validate_shard_labels(raw_train: DataFrame) -> DataFrame:
    """Count true, false, null and invalid labels per raw training shard.

    Also flags whether each shard would pass casting and training in strict mode.
    """
    # Pre-aggregate by raw label value so that few rows need parsing, or sorting to find the minimum invalid value.
    label_counts = raw_train.groupBy(
        "source_file", F.col("label").alias("text")
    ).count()
    shard_stats = (
        label_counts.withColumn("label", read_label(F.col("text")))
        .groupBy("source_file")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(label, count, 0)) AS n_true"),
            F.expr("sum(if(NOT label, count, 0)) AS n_false"),
            F.expr("sum(if(text IS NULL, count, 0)) AS n_null"),
            F.expr(
                "sum(if(text IS NOT NULL AND label IS NULL, count, 0)) AS n_invalid"
            ),
            F.expr("min(if(label IS NULL, text, NULL)) AS first_invalid"),
        )
    )
    return shard_stats.selectExpr(
        "*", "n_invalid = 0 AS passes_cast", "n_invalid + n_null = 0 AS passes_training"
    )


def check_feature_keys(
    titles: DataFrame, features: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Report join key mismatches between the titles and a feature table. With ``strict`` they fail the run."""
    return report_findings(
        key_mismatches(titles, features, "tconst"), output, "key_mismatches", strict
    )


def find_duplicate_keys(raw_titles: DataFrame) -> DataFrame:
    """Return each duplicate title id with its row count per dataset, distinct version count and label conflict flag."""
    titles_with_id = raw_titles.filter(F.isnotnull("tconst")).withColumn(
        "label", read_label(F.col("label"))
    )
    versions = titles_with_id.groupBy("tconst", *TEXT_COLUMNS, *NUMBER_COLUMNS).agg(
        *(
            F.count_if(F.col("dataset") == dataset).alias(f"n_{dataset}")
            for dataset in DATASETS
        ),
        F.min("label").alias("lowest_label"),
        F.max("label").alias("highest_label"),
    )
    key_stats = versions.groupBy("tconst").agg(
        *(F.sum(f"n_{dataset}").alias(f"n_{dataset}") for dataset in DATASETS),
        F.expr("count(*) AS n_versions"),
        F.expr(
            "coalesce(min(lowest_label) != max(highest_label), false) AS label_conflict"
        ),
    )
    return key_stats.filter(sum(F.col(f"n_{dataset}") for dataset in DATASETS) > 1)


def profile_credit_quality(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Count nulls, placeholders, duplicates, orphaned credits and uncredited titles per relation.

    Title ids are unioned with the credits rather than joined, so each step is an aggregation that tolerates key skew.
    """
    relation_names = [relation.name for relation in RELATIONS]
    title_keys = titles.select(
        "tconst", F.explode(F.lit(relation_names)).alias("relation")
    )
    title_stats = (
        stack_tables({"credit": credits, "title": title_keys}, "kind")
        .groupBy("relation", "tconst")
        .agg(
            F.expr("count_if(kind = 'credit') AS edges"),
            F.expr("count_if(kind = 'credit' AND person_id IS NULL) AS null_persons"),
            F.count_if(F.col("person_id") == NULL_PLACEHOLDER).alias("placeholders"),
            F.expr("tconst IS NOT NULL AND count_if(kind = 'title') = 0 AS is_orphan"),
        )
    )
    distinct_credits = credits.distinct().selectExpr("relation", "1 AS pairs")
    all_relations = create_small_df(
        titles.sparkSession, zip(relation_names), "relation string"
    )
    return (
        union_by_name([title_stats, distinct_credits, all_relations])
        .groupBy("relation")
        .agg(
            F.expr("sum(edges) AS n_edges"),
            F.expr("sum(if(tconst IS NULL, edges, 0)) AS n_null_movie"),
            F.expr("sum(null_persons) AS n_null_person"),
            F.expr("sum(placeholders) AS n_placeholder"),
            F.expr("sum(edges) - sum(pairs) AS n_repeats"),
            F.expr("sum(if(is_orphan, edges, 0)) AS n_orphan_edges"),
            F.expr("count_if(is_orphan) AS n_orphan_movies"),
            F.expr("count_if(tconst IS NOT NULL AND edges = 0) AS n_uncredited_titles"),
            F.expr("max(if(tconst IS NOT NULL, edges, 0)) AS max_per_movie"),
        )
        .fillna(0)
    )


def label_rates(labelled_titles: DataFrame) -> DataFrame:
    """Return the share of highly rated titles by decade and runtime bucket, with subtotals under ``all``."""
    year = F.col("start_year")
    decade = F.when(year.between(0, 9999), F.floor(year) - F.floor(year) % 10)
    runtime_bucket = bucketize(F.col("runtime_minutes"), RUNTIME_EDGES).cast("int")
    segments = labelled_titles.groupBy(
        F.coalesce(decade.cast("string"), F.lit("unknown")).alias("start_decade"),
        F.coalesce(runtime_bucket.cast("string"), F.lit("unknown")).alias(
            "runtime_band"
        ),
    ).agg(
        F.count("*").alias("n_movies"),
        F.count_if("label").alias("n_true"),
        F.sum(non_finite_to_null(F.col("num_votes"))).alias("votes"),
        F.count(non_finite_to_null(F.col("num_votes"))).alias("n_voted"),
    )
    # The cube expands each input row into four, so run it on the pre-aggregated segments rather than the titles.
    totals = segments.cube("start_decade", "runtime_band").agg(
        F.expr("sum(n_movies) AS n_movies"),
        F.expr("sum(n_true) AS n_true"),
        F.expr("sum(n_true) / sum(n_movies) AS true_share"),
        F.expr("try_divide(sum(votes), sum(n_voted)) AS avg_votes"),
    )
    return totals.fillna("all")
