"""Streaming queries. Each runs a job until all available input is processed and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from featureworks.operators.joins import left_join_counts
from featureworks.operators.reshape import stack_tables
from featureworks.plans.crew import count_crew_by_title
from featureworks.plans.design_matrix import COMBINED
from featureworks.plans.training import TrainingSet, default_model_path, save_model
from featureworks.queries.inputs import (
    CREDITS_SQL,
    TRAIN_BASE_ROWS_SQL,
    TYPED_COLUMNS_SQL,
    train_titles,
)
from featureworks.queries.modelling import STANDARD_FOREST
from featureworks.queries.updates import NEWEST_REVISIONS_SQL
from featureworks.schema import RELATIONS, Relation
from featureworks.session import map_concurrently, new_scratch_path
from featureworks.sources.storage import materialize, write_table
from featureworks.sources.tables import read_credits, stream_table
from featureworks.streaming.credits import LiveBaseTable, LiveCrewCounts
from featureworks.streaming.files import CrewIngest, TitleIngest
from featureworks.streaming.revisions import (
    DailyRevisionProfile,
    LatestRevisions,
    RevisionScoring,
)


def stream_title_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest CSV shards as they arrive, appending their typed rows."""
    job = TitleIngest(spark, new_scratch_path(spark, "title-ingest"))
    job.start(stream_table(spark, folder, "title_files")).awaitTermination()
    return job.rows.read()


def stream_crew_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest director and writer files as they arrive, appending their title-person pairs."""
    output_path = new_scratch_path(spark, "crew-ingest")

    def ingest(relation: Relation) -> tuple[str, DataFrame]:
        job = CrewIngest(spark, output_path, relation)
        job.start(
            stream_table(spark, folder, f"{relation.name}_files")
        ).awaitTermination()
        return relation.name, job.pairs.read()

    return stack_tables(dict(map_concurrently(spark, ingest, RELATIONS)), "relation")


def stream_crew_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the director and writer counts per title from the credit stream."""
    job = LiveCrewCounts(spark, new_scratch_path(spark, "live-counts"))
    job.start(read_credits(spark, folder, read=stream_table)).awaitTermination()
    return job.counts.read()


STREAM_CREW_COUNTS_SQL = f"""
SELECT
    tconst,
    count(*) FILTER (relation = 'directing') AS num_directors,
    count(*) FILTER (relation = 'writing') AS num_writers
FROM ({CREDITS_SQL})
WHERE tconst IS NOT NULL
GROUP BY tconst
"""


def stream_base_features(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the training base table from the title and credit streams."""
    job = LiveBaseTable(spark, new_scratch_path(spark, "live-base"))
    credits = read_credits(spark, folder, read=stream_table)
    job.start(stream_table(spark, folder, "train_titles"), credits).awaitTermination()
    return job.read()


STREAM_BASE_FEATURES_SQL = TRAIN_BASE_ROWS_SQL


def stream_latest_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Track the latest state of each revised title from a feed with late and duplicate revisions."""
    job = LatestRevisions(spark, new_scratch_path(spark, "latest-revisions"))
    job.start(stream_table(spark, folder, "title_revisions")).awaitTermination()
    return job.titles.read()


STREAM_LATEST_REVISIONS_SQL = NEWEST_REVISIONS_SQL


def stream_daily_revision_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the revision feed by day: volume, late arrivals, missing values, label distribution and runtimes."""
    job = DailyRevisionProfile(spark, new_scratch_path(spark, "daily-revisions"))
    job.start(stream_table(spark, folder, "title_revisions")).awaitTermination()
    return job.days.read()


STREAM_DAILY_REVISION_PROFILE_SQL = f"""
SELECT
    revised_at::DATE AS revised_day,
    count(*) AS n_revisions,
    count(*) FILTER (received_at - revised_at > INTERVAL 24 HOURS) AS n_late,
    count(*) - count(start_year) AS missing_start_year,
    count(*) - count(end_year) AS missing_end_year,
    count(*) - count(runtime_minutes) AS missing_runtime_minutes,
    count(*) - count(num_votes) AS missing_num_votes,
    count(*) FILTER (label) AS n_true,
    count(*) FILTER (NOT label) AS n_false,
    min(runtime_minutes) FILTER (isfinite(runtime_minutes)) AS min_runtime,
    max(runtime_minutes) FILTER (isfinite(runtime_minutes)) AS max_runtime,
    avg(runtime_minutes) FILTER (isfinite(runtime_minutes)) AS avg_runtime
FROM (SELECT DISTINCT revision_id, revised_at, received_at, {TYPED_COLUMNS_SQL} FROM title_revisions)
WHERE revised_at IS NOT NULL
GROUP BY revised_day
"""


def stream_title_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the combined model, then score each revision as it arrives."""
    output_path = new_scratch_path(spark, "revision-scoring")
    crew_counts = write_table(
        count_crew_by_title(read_credits(spark, folder)), f"{output_path}/crew_counts"
    )
    train_df = materialize(
        left_join_counts(train_titles(spark, folder), crew_counts, "tconst")
    )
    model = TrainingSet.prepare(train_df).fit(COMBINED, STANDARD_FOREST)

    job = RevisionScoring(
        spark,
        output_path,
        save_model(spark, model, default_model_path(output_path)),
        crew_counts,
    )
    job.start(stream_table(spark, folder, "title_revisions")).awaitTermination()
    return job.predictions.read()
