"""Build TF-IDF vectors for primary titles and report which tokens map to each hash bucket (``slot``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.vectors import active_indices, active_values
from featureworks.operators.reshape import stack_tables
from featureworks.operators.text import TermWeights, explode_tokens, add_hash_bucket
from featureworks.plans.reports import report_contents
from featureworks.plans.titles import filter_dataset
from featureworks.schema import DATASETS
from featureworks.session import map_concurrently
from featureworks.sources.storage import write_table

TITLE = "primary_title"


def store_title_weights(
    spark: SparkSession, weights: TermWeights, output: str
) -> DataFrame:
    """Write the fitted IDF weights. Load them for other datasets with ``TermWeights.from_table``."""
    return write_table(weights.to_table(spark), f"{output}/title_idf_weights")


def build_title_vectors(titles: DataFrame, output: str) -> DataFrame:
    """Fit IDF weights on the training titles, write one table of sparse vectors per dataset, and read them back.

    The term counts ``title_tf`` are stored with ``title_tfidf``, so new weights can be applied without re-tokenizing.
    """
    spark = titles.sparkSession
    weights = TermWeights.fit(filter_dataset(titles, "train"), TITLE)
    store_title_weights(spark, weights, output)
    vectors = weights.transform(titles, TITLE).selectExpr(
        "dataset", "tconst", "tf AS title_tf", "tfidf AS title_tfidf"
    )

    def write_dataset(dataset: str) -> DataFrame:
        return write_table(
            filter_dataset(vectors, dataset), f"{output}/{dataset}_title_features"
        )

    tables = dict(zip(DATASETS, map_concurrently(spark, write_dataset, DATASETS)))
    report_contents(tables, output, "title_features")
    return stack_tables(tables, "dataset")


def explode_title_vectors(vectors: DataFrame) -> DataFrame:
    """Return one row per title and active hash bucket, including entries with a TF-IDF weight of 0."""
    entries = F.arrays_zip(
        active_indices(F.col("title_tf")).alias("slot"),
        active_values(F.col("title_tf")).cast("array<int>").alias("tf"),
        active_values(F.col("title_tfidf")).alias("tfidf"),
    )
    return vectors.select("dataset", "tconst", F.inline(entries))


def build_vocabulary(train: DataFrame) -> DataFrame:
    """Return each token's hash bucket, count, and overall and per-class document frequency in typed training rows."""
    token_counts = (
        explode_tokens(train, TITLE, ["label"])
        .groupBy("token")
        .agg(
            F.expr("count(*) AS n_occurrences"),
            F.expr("count_if(is_first) AS n_rows"),
            F.expr("count_if(is_first AND label) AS n_true"),
            F.expr("count_if(is_first AND NOT label) AS n_false"),
        )
    )
    return add_hash_bucket(token_counts).select(
        "token", "slot", *token_counts.columns[1:]
    )


def find_hash_collisions(titles: DataFrame) -> DataFrame:
    """Count training and out-of-vocabulary tokens per non-empty hash bucket, and find its top training token."""
    tokens = explode_tokens(titles, TITLE, ["dataset"])
    token_counts = tokens.groupBy("token").agg(
        F.expr("count_if(dataset = 'train') AS in_train")
    )
    return (
        add_hash_bucket(token_counts)
        .groupBy("slot")
        .agg(
            F.expr("count_if(in_train > 0) AS n_tokens"),
            F.expr("sum(in_train) AS n_occurrences"),
            F.expr(
                "min(if(in_train > 0, struct(-in_train, token), NULL)).token AS top_token"
            ),
            F.expr("try_divide(max(in_train), sum(in_train)) AS top_share"),
            F.expr("count_if(in_train = 0) AS n_unseen_tokens"),
        )
    )
