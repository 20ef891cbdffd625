"""Persisted statistics that are updated incrementally from new files, without reprocessing historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.errors import MissingInputError
from featureworks.operators.reshape import stack_tables
from featureworks.operators.text import WEIGHTS_SCHEMA, TermWeights
from featureworks.plans.crew import CrewFiles, count_crew_by_title, parse_all_crew_files
from featureworks.plans.reports import report_findings
from featureworks.plans.title_text import TITLE
from featureworks.plans.titles import (
    dataset_of_file,
    load_raw_titles,
    parse_title_records,
)
from featureworks.schema import COUNT_COLUMNS, CREW_COUNT_SCHEMA, RELATIONS
from featureworks.session import cached
from featureworks.sources import json_pairs
from featureworks.sources.commits import (
    CommitTable,
    Merge,
    merge_latest_by,
    merge_sum_by,
)


class _FileTrackedTable:
    """A table with a manifest of its ingested files, keyed by kind and file name.

    The table and manifest share commit numbers. The manifest is written last and determines which commits are visible,
    so updates are atomic: after a failure, a batch's rows and file names are either both present or both absent.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Merge):
        self._table = CommitTable(spark, path, schema, merge)
        self._applied = CommitTable(
            spark, f"{path}_applied_files", "kind string, file_name string"
        )

    def create(self, df: DataFrame) -> None:
        if self._applied.last_commit() >= 0:
            raise FileExistsError(f"There already is a table in {self._table.path}.")
        self._table.commit(df, 0)
        self._applied.commit(self._applied.read(), 0)

    def version(self) -> int:
        last_commit = self._applied.last_commit()
        if last_commit < 0:
            raise MissingInputError(
                f"There is no table in {self._table.path}; create it first."
            )
        return last_commit

    def read(self) -> DataFrame:
        return self._table.read(self.version())

    def unseen(self, files: DataFrame, kind: str) -> DataFrame:
        return files.join(
            self._applied.read().filter(F.col("kind") == kind), "file_name", "left_anti"
        )

    def add(self, df: DataFrame, files: DataFrame) -> DataFrame:
        next_version = self.version() + 1
        committed_df = self._table.commit(df, next_version)
        self._applied.commit(files.select("kind", "file_name").distinct(), next_version)
        return committed_df


class CrewCountStore:
    """Director and writer counts per title id, stored in ``folder``. Each batch writes only its count deltas."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._counts = _FileTrackedTable(
            spark, f"{folder}/crew_counts", CREW_COUNT_SCHEMA, merge_sum_by("tconst")
        )

    def create(self, credits: DataFrame) -> None:
        """Create the table with initial counts from the existing credits."""
        self._counts.create(count_crew_by_title(credits))

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self._counts.read()

    def merge(self, files: CrewFiles) -> DataFrame:
        """Merge the counts from unprocessed files and return a change summary per title id.

        Rejected files are reported but not marked as processed, so they can be resubmitted once fixed.
        """
        existing_counts = self._counts.read()
        new_files = {
            relation: self._counts.unseen(df, relation.name)
            for relation, df in files.items()
        }
        with cached(parse_all_crew_files(new_files)) as parsed:
            report_name = f"rejected_crew_files/commit={self._counts.version() + 1}"
            report_findings(
                json_pairs.rejected_files(parsed), self._folder, report_name
            )
            accepted = parsed.filter(json_pairs.is_accepted()).withColumnRenamed(
                "relation", "kind"
            )
            deltas = self._counts.add(
                count_crew_by_title(
                    json_pairs.explode_pairs(parsed, ("tconst", "person_id"))
                ),
                accepted,
            )
        return _summarize_merge(existing_counts, deltas)


class TitleWeightStore:
    """Title document frequencies per hash bucket, stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._weights = _FileTrackedTable(
            spark, f"{folder}/title_weights", WEIGHTS_SCHEMA, merge_latest_by("slot")
        )

    def create(self, train_titles: DataFrame) -> None:
        """Fit the initial weights on the existing training rows and store them."""
        self._weights.create(TermWeights.fit(train_titles, TITLE).to_table(self._spark))

    def read(self) -> TermWeights:
        """Return the current weights."""
        return TermWeights.from_table(self._weights.read())

    def refresh(self, files: DataFrame, detect_dialects: bool = True) -> DataFrame:
        """Update the weights from unprocessed training shards and return each hash bucket's old and new weight.

        Rejected records are excluded and reported under ``refreshes/<version>``.
        """
        new_shards = self._weights.unseen(
            files.filter(dataset_of_file() == "train"), "train"
        )
        report_dir = f"{self._folder}/refreshes/{self._weights.version() + 1}"
        old_weights = self.read()
        new_weights = old_weights + TermWeights.fit(
            load_raw_titles(
                parse_title_records(new_shards, detect_dialects), report_dir
            ),
            TITLE,
        )
        new_df = self._weights.add(
            new_weights.to_table(self._spark),
            new_shards.withColumn("kind", F.lit("train")),
        )
        old_df = old_weights.to_table(self._spark).selectExpr(
            "slot", "doc_freq AS old_doc_freq", "idf AS old_idf"
        )
        return new_df.join(old_df, "slot").select(
            "slot", "n_documents", "old_doc_freq", "doc_freq", "old_idf", "idf"
        )


def _summarize_merge(existing_counts: DataFrame, deltas: DataFrame) -> DataFrame:
    is_added = F.col("origin") == "added"
    delta_sums = (
        F.sum(F.when(is_added, F.col(relation.count_column)).otherwise(0)).alias(
            f"added_{relation.role}s"
        )
        for relation in RELATIONS
    )
    action = (
        F.when(F.bool_and(is_added), "inserted")
        .when(F.bool_or(is_added), "updated")
        .otherwise("unchanged")
    )
    return (
        stack_tables({"stored": existing_counts, "added": deltas}, "origin")
        .groupBy("tconst")
        .agg(
            *delta_sums,
            *(F.sum(column).alias(column) for column in COUNT_COLUMNS),
            action.alias("merge_action"),
        )
    )
