"""Ingest raw crew files into tables of (title, person) pairs and aggregate them into counts per title."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.operators.joins import count_by_key
from featureworks.operators.reshape import stack_tables
from featureworks.plans.reports import report_contents, report_findings
from featureworks.schema import RELATIONS, Relation
from featureworks.session import cached
from featureworks.sources import json_pairs
from featureworks.sources.files import is_packed, read_loose_files, read_packed_files
from featureworks.sources.json_pieces import object_end
from featureworks.sources.storage import read_stored, write_table

CrewFiles = Mapping[Relation, DataFrame]


def read_crew_files(
    spark: SparkSession, folder: str, relation: Relation, pattern: str | None = None
) -> DataFrame:
    """Read a relation's raw files from its packed table, or else from individual files (default ``<name>*.json``)."""
    table_name = f"{relation.name}_files"
    if is_packed(spark, folder, table_name):
        return read_packed_files(spark, folder, table_name)
    return read_loose_files(
        spark, folder, pattern or f"{relation.name}*.json", object_end
    )


def read_all_crew_files(spark: SparkSession, folder: str) -> CrewFiles:
    """Read the raw files of every relation in ``folder``."""
    return {
        relation: read_crew_files(spark, folder, relation) for relation in RELATIONS
    }


def parse_crew_files(files: DataFrame, relation: Relation) -> DataFrame:
    """Parse a relation's files. Each file is accepted or rejected as a whole."""
    return json_pairs.parse_pair_files(
        files, ("movie", relation.role), relation.allows_nested_files
    )


def parse_all_crew_files(files: CrewFiles) -> DataFrame:
    """Parse and union the files of several relations, adding a ``relation`` column."""
    parsed = {
        relation.name: parse_crew_files(df, relation) for relation, df in files.items()
    }
    return stack_tables(parsed, "relation")


def normalize_crew(
    files: DataFrame, relation: Relation, output_dir: str, strict: bool = False
) -> DataFrame:
    """Overwrite the relation's clean table with the pairs from all accepted files.

    Rejected files are reported with their reason. With ``strict`` they fail the run before the table is modified.
    The row count and a preview are also reported.
    """
    with cached(parse_crew_files(files, relation)) as parsed:
        report_findings(
            json_pairs.rejected_files(parsed),
            output_dir,
            f"rejected_{relation.name}_files",
            strict,
        )
        pairs = json_pairs.explode_pairs(
            parsed, ("tconst", relation.person_column)
        ).drop("file_name")
        clean_df = write_table(pairs, f"{output_dir}/{relation.clean_table}")
    report_contents({relation.clean_table: clean_df}, output_dir, relation.clean_table)
    return clean_df


def audit_crew_files(files: CrewFiles, output_dir: str) -> DataFrame:
    """Write an audit table of each file's layout and size or rejection reason, and report undecodable values."""
    audit = write_table(
        json_pairs.audit_files(parse_all_crew_files(files)),
        f"{output_dir}/crew_file_audit",
    )
    excerpts = audit.select(
        "relation", "file_name", "outcome", F.explode("excerpts").alias("excerpt")
    )
    report_findings(excerpts, output_dir, "undecodable_values")
    return audit.drop("excerpts")


def read_stored_credits(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read and union the clean tables as ``relation``, ``tconst`` and ``person_id``. Both tables must be complete."""

    def read_relation(relation: Relation) -> DataFrame:
        schema = f"tconst string, {relation.person_column} string"
        return read_stored(spark, f"{output_dir}/{relation.clean_table}", schema).toDF(
            "tconst", "person_id"
        )

    return stack_tables(
        {relation.name: read_relation(relation) for relation in RELATIONS}, "relation"
    )


def count_crew_by_title(credits: DataFrame) -> DataFrame:
    """Compute ``num_directors`` and ``num_writers`` per title id, including duplicate credits and unknown persons.

    Both relations share one aggregation, whose map-side combine reduces a hot key to one row per task before the
    shuffle.
    """
    conditions = {
        relation.count_column: F.col("relation") == relation.name
        for relation in RELATIONS
    }
    return count_by_key(credits, "tconst", conditions)
