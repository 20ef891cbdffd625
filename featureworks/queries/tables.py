"""General-purpose queries on the input tables: shapes, previews, subsets and unions across sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.casts import read_label
from featureworks.operators import profile
from featureworks.operators.joins import align_by_key, find_hot_keys, lookup_join
from featureworks.operators.ordering import preview
from featureworks.operators.reshape import filter_positive, stack_tables, strict_cast
from featureworks.operators.text import tokenize
from featureworks.plans import titles
from featureworks.plans.crew_network import track_record_features
from featureworks.plans.quality import validate_shard_labels
from featureworks.queries.crew_network import CREW_TRACK_RECORD_FEATURES_SQL
from featureworks.queries.features import TOKEN_LIST_SQL
from featureworks.queries.inputs import (
    ALL_BASE_ROWS_SQL,
    ALL_TITLES_SQL,
    TRAIN_BASE_ROWS_SQL,
    TYPED_COLUMNS_SQL,
    all_base_rows,
    all_titles,
    train_base_rows,
)
from featureworks.queries.quality import SHARD_LABEL_GATE_SQL
from featureworks.schema import COUNT_COLUMNS, INPUT_SCHEMAS
from featureworks.session import new_scratch_path
from featureworks.sources.storage import materialize
from featureworks.sources.tables import read_credits, read_raw_titles, read_table


def input_table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and columns of each input table."""
    return profile.table_shapes(
        {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in INPUT_SCHEMAS}
    )


INPUT_TABLE_SHAPES_SQL = " UNION ALL ".join(f"""
    SELECT
        '{name}' AS table_name, (SELECT count(*) FROM {name}) AS n_rows,
        count(*)::INT AS n_columns, string_agg(name, ',' ORDER BY cid) AS column_names
    FROM pragma_table_info('{name}')
    """ for name in INPUT_SCHEMAS)


def train_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic five-row preview of the training base table."""
    return preview(train_base_rows(spark, folder), key="tconst")


TRAIN_PREVIEW_SQL = f"FROM ({TRAIN_BASE_ROWS_SQL}) ORDER BY ALL LIMIT 5"


def fully_credited_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base rows that have both a director and a writer."""
    return filter_positive(all_base_rows(spark, folder), *COUNT_COLUMNS)


FULLY_CREDITED_TITLES_SQL = (
    f"FROM ({ALL_BASE_ROWS_SQL}) WHERE num_directors > 0 AND num_writers > 0"
)


def strictly_labelled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly cast the labels of training shards that pass label validation. A cast failure fails the job."""
    raw_df = read_table(spark, folder, "train_titles").select(
        "source_file", "tconst", "label"
    )
    valid_shards = (
        validate_shard_labels(raw_df).filter("passes_cast").select("source_file")
    )
    valid_df = lookup_join(
        raw_df,
        valid_shards,
        ["source_file"],
        "inner",
        find_hot_keys(raw_df, ["source_file"]),
    )
    return strict_cast(valid_df, {"label": read_label})


STRICTLY_LABELLED_SHARDS_SQL = f"""
SELECT source_file, tconst, label
FROM (SELECT source_file, {TYPED_COLUMNS_SQL} FROM train_titles)
SEMI JOIN (FROM ({SHARD_LABEL_GATE_SQL}) WHERE passes_cast) USING (source_file)
"""


def titles_of_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Union the export, delivered shards and revision feed by column name, and return the typed rows."""
    sources = {
        "export": read_raw_titles(spark, folder),
        "delivery": titles.load_raw_titles(
            titles.read_title_records(spark, folder), new_scratch_path(spark, "titles")
        ),
        "revision": read_table(spark, folder, "title_revisions").withColumn(
            "dataset", F.lit("train")
        ),
    }
    return titles.cast_titles(stack_tables(sources, "source"))


def title_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each title's tokens with their positions, using the same tokenizer as the title features."""
    tokenized_df = tokenize(all_titles(spark, folder), "primary_title")
    tokens = tokenized_df.select(
        "dataset", "tconst", F.posexplode_outer("tokens").alias("token_index", "token")
    )
    return tokens.filter(F.isnotnull("token"))


TITLE_TOKENS_SQL = f"""
SELECT dataset, tconst, unnest(range(len(tokens)))::INT AS token_index, unnest(tokens) AS token
FROM (SELECT *, {TOKEN_LIST_SQL} AS tokens FROM ({ALL_TITLES_SQL}))
"""


def aligned_track_records(spark: SparkSession, folder: str) -> DataFrame:
    """Join crew track record features one-to-one to the base rows that have a unique title id."""
    base_df = materialize(all_base_rows(spark, folder))
    features_df = track_record_features(
        base_df.select("tconst", "label"), read_credits(spark, folder)
    ).drop("label")
    unique_keys = base_df.groupBy("tconst").count().filter("count = 1").select("tconst")
    hot_keys = find_hot_keys(base_df, ["tconst"])
    sides = (
        materialize(lookup_join(df, unique_keys, ["tconst"], "left_semi", hot_keys))
        for df in (base_df, features_df)
    )
    return align_by_key(*sides, "tconst")


ALIGNED_TRACK_RECORDS_SQL = f"""
SELECT tconst, * EXCLUDE (tconst)
FROM (FROM ({ALL_BASE_ROWS_SQL}) QUALIFY count(*) OVER (PARTITION BY tconst) = 1)
JOIN ({CREW_TRACK_RECORD_FEATURES_SQL}) USING (dataset, tconst)
"""
