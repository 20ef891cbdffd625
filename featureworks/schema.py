"""Table schemas and column names for the movie catalogue."""

from dataclasses import dataclass

DATASETS = ("train", "validation", "test")
HIDDEN_DATASETS = ("validation", "test")

TEXT_COLUMNS = ("primary_title", "original_title")
NUMBER_COLUMNS = ("start_year", "end_year", "runtime_minutes", "num_votes")
COUNT_COLUMNS = ("num_directors", "num_writers")
TITLE_COLUMNS = ("tconst", *TEXT_COLUMNS, *NUMBER_COLUMNS, "label")
BASE_COLUMNS = (*TITLE_COLUMNS, *COUNT_COLUMNS)
NUMERIC_FEATURES = (*NUMBER_COLUMNS, *COUNT_COLUMNS)

# Sentinel for missing values in the export. It is a literal string, not a SQL null.
NULL_PLACEHOLDER = "\\N"


def columns_ddl(columns: tuple[str, ...], data_type: str) -> str:
    """Build a DDL schema fragment for columns that share a data type."""
    return ", ".join(f"{column} {data_type}" for column in columns)


RAW_TITLE_SCHEMA = columns_ddl(("tconst", *TEXT_COLUMNS, *NUMBER_COLUMNS), "string")
TITLE_SCHEMA = f"tconst string, {columns_ddl(TEXT_COLUMNS, 'string')}, {columns_ddl(NUMBER_COLUMNS, 'double')}, label boolean"
BASE_SCHEMA = f"{TITLE_SCHEMA}, {columns_ddl(COUNT_COLUMNS, 'bigint')}"
CREW_COUNT_SCHEMA = f"tconst string, {columns_ddl(COUNT_COLUMNS, 'bigint')}"
FILE_SCHEMA = "file_name string, body string"

INPUT_SCHEMAS = {
    "train_titles": f"{RAW_TITLE_SCHEMA}, label string, source_file string",
    "validation_titles": RAW_TITLE_SCHEMA,
    "test_titles": RAW_TITLE_SCHEMA,
    "directing": "movie string, director string",
    "writing": "movie string, writer string",
    "title_files": FILE_SCHEMA,
    "partner_title_files": FILE_SCHEMA,
    "directing_files": FILE_SCHEMA,
    "writing_files": FILE_SCHEMA,
    "title_revisions": (
        f"revision_id bigint, revised_at timestamp_ntz, received_at timestamp_ntz, {RAW_TITLE_SCHEMA}, label string"
    ),
}


@dataclass(frozen=True)
class Relation:
    """A credit type that links titles to people."""

    name: str
    role: str
    allows_nested_files: bool

    @property
    def person_column(self) -> str:
        return f"{self.role}_id"

    @property
    def count_column(self) -> str:
        return f"num_{self.role}s"

    @property
    def clean_table(self) -> str:
        return f"{self.name}_clean"


DIRECTING = Relation("directing", "director", allows_nested_files=True)
WRITING = Relation("writing", "writer", allows_nested_files=False)
RELATIONS = (DIRECTING, WRITING)
