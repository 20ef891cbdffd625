"""Streaming ingestion of title shards and crew files. Input streams contain either packed or individual files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from featureworks.plans import titles
from featureworks.plans.crew import parse_crew_files
from featureworks.schema import TITLE_SCHEMA, Relation
from featureworks.session import cached
from featureworks.sources import json_pairs
from featureworks.sources.commits import CommitTable
from featureworks.sources.csv_pieces import line_end_of
from featureworks.sources.files import read_batch_files
from featureworks.sources.json_pieces import object_end
from featureworks.streaming import batches


class TitleIngest:
    """Appends typed rows from CSV shards to ``rows``, partitioned by dataset, and quarantines invalid records."""

    def __init__(self, spark: SparkSession, output: str, detect_dialects: bool = True):
        self._detect_dialects = detect_dialects
        self.rows = CommitTable(
            spark,
            f"{output}/ingested_titles",
            f"file_name string, dataset string, {TITLE_SCHEMA}",
            partition_by=("dataset",),
        )
        self.rejected_records = CommitTable(
            spark,
            f"{output}/quarantine/rejected_records",
            "file_name string, n_columns int, n_fields int, rejected_record string",
        )
        self.unmatched_headers = CommitTable(
            spark,
            f"{output}/quarantine/unmatched_headers",
            "file_name string, header array<string>",
        )
        self.invalid_labels = CommitTable(
            spark,
            f"{output}/quarantine/invalid_labels",
            "source_file string, tconst string, label string",
        )

    def start(self, files: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        return batches.start(files, self.rows, every, self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        files = read_batch_files(
            batch_df, batches.get_checkpoint_path(self.rows), batch_id, line_end_of
        )
        with cached(
            titles.parse_shard_rows(
                titles.parse_title_records(files, self._detect_dialects)
            )
        ) as parsed:
            accepted = titles.filter_accepted_rows(parsed)
            batches.quarantine(
                self.rejected_records, titles.rejected_records(parsed), batch_id
            )
            batches.quarantine(
                self.unmatched_headers, titles.unmatched_headers(parsed), batch_id
            )
            batches.quarantine(
                self.invalid_labels, titles.invalid_labels(accepted), batch_id
            )
            self.rows.commit(
                titles.cast_titles(accepted).withColumnRenamed(
                    "source_file", "file_name"
                ),
                batch_id,
            )


class CrewIngest:
    """Appends the pairs in one relation's JSON files to ``pairs``, and quarantines rejected files with a reason."""

    def __init__(self, spark: SparkSession, output: str, relation: Relation):
        self.relation = relation
        self.pairs = CommitTable(
            spark,
            f"{output}/ingested_{relation.name}",
            "file_name string, tconst string, person_id string",
        )
        self.rejected_files = CommitTable(
            spark,
            f"{output}/quarantine/rejected_{relation.name}_files",
            "file_name string, reason string, excerpts array<string>",
        )

    def start(self, files: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        return batches.start(files, self.pairs, every, self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        files = read_batch_files(
            batch_df, batches.get_checkpoint_path(self.pairs), batch_id, object_end
        )
        with cached(parse_crew_files(files, self.relation)) as parsed:
            batches.quarantine(
                self.rejected_files, json_pairs.rejected_files(parsed), batch_id
            )
            self.pairs.commit(
                json_pairs.explode_pairs(parsed, ("tconst", "person_id")), batch_id
            )
