"""Incremental updates to stored tables from revisions and newly delivered files."""

from pyspark.sql import DataFrame, SparkSession

from featureworks.plans.base_features import append_delivery, build_base_tables
from featureworks.plans.crew import read_all_crew_files
from featureworks.plans.deliveries import CrewCountStore, TitleWeightStore
from featureworks.plans.revisions import RevisedTitles, batch_by_arrival
from featureworks.plans.titles import read_title_files
from featureworks.queries.inputs import (
    CREW_COUNT_COLUMNS_SQL,
    TRAIN_TITLES_SQL,
    TYPED_COLUMNS_SQL,
    train_titles,
)
from featureworks.session import new_scratch_path
from featureworks.sources.tables import read_credits, read_raw_titles, read_table


def upsert_title_revisions(
    spark: SparkSession, folder: str, n_batches: int = 2
) -> DataFrame:
    """Upsert the revision feed into the stored training base table in batches and return the updated table."""
    table = RevisedTitles(spark, new_scratch_path(spark, "revised-titles"))
    table.create(train_titles(spark, folder), read_credits(spark, folder))
    for batch in batch_by_arrival(
        read_table(spark, folder, "title_revisions"), n_batches
    ):
        table.merge(batch)
    return table.read()


NEWEST_REVISIONS_SQL = f"""
SELECT {TYPED_COLUMNS_SQL}, revision_id, count(DISTINCT revision_id) OVER (PARTITION BY tconst) AS n_revisions
FROM title_revisions
WHERE tconst IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1
"""

UPSERT_TITLE_REVISIONS_SQL = f"""
WITH winners AS (SELECT * EXCLUDE (n_revisions) FROM ({NEWEST_REVISIONS_SQL}))
SELECT * EXCLUDE (revision_id), {CREW_COUNT_COLUMNS_SQL}, revision_id
FROM (FROM ({TRAIN_TITLES_SQL}) ANTI JOIN winners USING (tconst) UNION ALL BY NAME FROM winners)
"""


def merge_crew_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered crew files into the stored counts and return the new counts with per-title deltas."""
    count_store = CrewCountStore(spark, new_scratch_path(spark, "crew-counts"))
    count_store.create(read_credits(spark, folder))
    return count_store.merge(read_all_crew_files(spark, folder))


def refresh_idf_with_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored IDF weights with the delivered training shards and return the old and new weights."""
    weight_store = TitleWeightStore(spark, new_scratch_path(spark, "title-weights"))
    weight_store.create(train_titles(spark, folder))
    return weight_store.refresh(read_title_files(spark, folder))


def append_title_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Append partner shards with unknown CSV dialects to the stored base tables and return the result."""
    output_path = new_scratch_path(spark, "appended")
    credits = read_credits(spark, folder)
    build_base_tables(read_raw_titles(spark, folder), credits, output_path)
    return append_delivery(
        read_title_files(spark, folder, "partner_title_files"), credits, output_path
    )
