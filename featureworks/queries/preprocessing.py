"""Queries for ingesting raw files and building the base feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.plans import base_features, crew, titles
from featureworks.plans.preprocess import preprocess, collect_run_history
from featureworks.queries.inputs import (
    ALL_BASE_ROWS_SQL,
    TRAIN_BASE_ROWS_SQL,
    all_base_rows,
    train_base_rows,
)
from featureworks.schema import DIRECTING, NULL_PLACEHOLDER, WRITING
from featureworks.session import new_scratch_path
from featureworks.sources.csv_dialects import describe_dialects
from featureworks.sources.json_pairs import find_unmatched_entries
from featureworks.sources.tables import read_credits, read_raw_titles

# Run options, in order: start without crew tables, stop after normalisation, resume, and rerun in full.
_RESUME_RUNS = (
    {"skip_normalize": True},
    {"skip_build": True},
    {"skip_normalize": True},
    {},
)


def normalize_directing(spark: SparkSession, folder: str) -> DataFrame:
    """Extract (title, director) pairs from credit files in flat or nested JSON layouts."""
    files_df = crew.read_crew_files(spark, folder, DIRECTING)
    return crew.normalize_crew(
        files_df, DIRECTING, new_scratch_path(spark, "directing")
    )


def normalize_writing(spark: SparkSession, folder: str) -> DataFrame:
    """Extract (title, writer) pairs from credit files in flat JSON layouts."""
    files_df = crew.read_crew_files(spark, folder, WRITING)
    return crew.normalize_crew(files_df, WRITING, new_scratch_path(spark, "writing"))


def crew_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each crew file's layout and size, or its rejection reason."""
    return crew.audit_crew_files(
        crew.read_all_crew_files(spark, folder), new_scratch_path(spark, "audit")
    )


def directing_key_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find the unmatched dictionary entries that invalidate nested director files, so the files can be repaired."""
    return find_unmatched_entries(
        crew.read_crew_files(spark, folder, DIRECTING), ("movie", DIRECTING.role)
    )


def load_title_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load typed title rows from CSV shards with inconsistent headers."""
    output_dir = new_scratch_path(spark, "titles")
    records = titles.read_title_records(spark, folder, detect_dialects=False)
    return titles.clean_titles(titles.load_raw_titles(records, output_dir), output_dir)


def title_file_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Report the row count and header drift of each CSV shard before the shards are merged."""
    return titles.profile_shards(
        titles.read_title_records(spark, folder, detect_dialects=False)
    )


def detect_title_file_dialects(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the delimiter, quoting, line endings and column types of each CSV file."""
    files_df = titles.read_title_files(spark, folder, pattern="*.csv")
    return describe_dialects(
        files_df.filter(F.col("file_name").endswith(".csv")), NULL_PLACEHOLDER
    )


def base_feature_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the three title datasets, add crew counts, write the base tables and read them back."""
    raw_titles_df = read_raw_titles(spark, folder)
    credits_df = read_credits(spark, folder)
    return base_features.build_base_tables(
        raw_titles_df, credits_df, new_scratch_path(spark, "base")
    )


BASE_FEATURE_TABLES_SQL = ALL_BASE_ROWS_SQL


def base_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile dataset sizes, crew coverage, missing values, and runtime and vote statistics."""
    return base_features.profile_base(
        all_base_rows(spark, folder), new_scratch_path(spark, "profile")
    )


BASE_FEATURE_PROFILE_SQL = f"""
SELECT
    count(*) AS n_train,
    (SELECT count(*) FROM validation_titles) AS n_validation,
    (SELECT count(*) FROM test_titles) AS n_test,
    count(*) FILTER (num_directors > 0) AS with_director,
    count(*) FILTER (num_writers > 0) AS with_writer,
    sum((start_year IS NULL)::INT)::BIGINT AS missing_start_year,
    sum((end_year IS NULL)::INT)::BIGINT AS missing_end_year,
    sum((runtime_minutes IS NULL)::INT)::BIGINT AS missing_runtime_minutes,
    sum((num_votes IS NULL)::INT)::BIGINT AS missing_num_votes,
    min(runtime_minutes) AS min_runtime, max(runtime_minutes) AS max_runtime, avg(runtime_minutes) AS avg_runtime,
    min(num_votes) AS min_votes, max(num_votes) AS max_votes, avg(num_votes) AS avg_votes
FROM ({TRAIN_BASE_ROWS_SQL})
"""


def crew_count_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Return histograms of director and writer counts per training title, each limited to the 15 smallest counts."""
    return base_features.crew_histograms(train_base_rows(spark, folder))


CREW_COUNT_HISTOGRAMS_SQL = f"""
SELECT relation, crew_count, count(*) AS n_movies
FROM (
    SELECT unnest(['directing', 'writing']) AS relation, unnest([num_directors, num_writers]) AS crew_count
    FROM ({TRAIN_BASE_ROWS_SQL})
)
GROUP BY relation, crew_count
QUALIFY row_number() OVER (PARTITION BY relation ORDER BY crew_count) <= 15
"""


def sorted_train_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the training base table sorted by title id, with a contiguous row index."""
    return base_features.export_sorted(
        train_base_rows(spark, folder), new_scratch_path(spark, "sorted-train")
    )


def preprocess_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the preprocessing job on the raw CSV and JSON files and return the base tables."""
    output_dir = new_scratch_path(spark, "processed")
    preprocess(spark, folder, output_dir)
    return base_features.read_base_tables(spark, output_dir)


def preprocess_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Report the state of the stored tables after each of four runs, showing that reruns are idempotent."""
    return collect_run_history(
        spark, folder, new_scratch_path(spark, "resumed"), _RESUME_RUNS
    )
