"""Parse raw CSV shards and exported string rows into typed title rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.casts import is_invalid_label, read_label, read_number
from featureworks.operators.reshape import lenient_cast
from featureworks.plans.reports import report_findings
from featureworks.schema import NUMBER_COLUMNS, TITLE_COLUMNS
from featureworks.session import run_concurrently
from featureworks.sources import csv_shards
from featureworks.sources.csv_pieces import line_end_of
from featureworks.sources.files import is_packed, read_loose_files, read_packed_files
from featureworks.sources.storage import materialize

# Maps CSV header names to column names. Only training shards have the label.
CSV_COLUMNS = {
    "tconst": "tconst",
    "primaryTitle": "primary_title",
    "originalTitle": "original_title",
    "startYear": "start_year",
    "endYear": "end_year",
    "runtimeMinutes": "runtime_minutes",
    "numVotes": "num_votes",
    "label": "label",
}

# File name prefix of each dataset's shards. All shard names end in ".csv".
SHARD_PREFIXES = {
    "train": "train-",
    "validation": "validation_hidden",
    "test": "test_hidden",
}
SHARD_PATTERN = "{" + ",".join(SHARD_PREFIXES.values()) + "}*.csv"

COLUMN_PARSERS = {**dict.fromkeys(NUMBER_COLUMNS, read_number), "label": read_label}

_MATCHES_HEADER_WIDTH = "n_fields = n_columns"


def cast_titles(raw_df: DataFrame) -> DataFrame:
    """Cast the numeric columns and the label, if present. Unparseable values become null and no rows are dropped."""
    return lenient_cast(
        raw_df,
        {
            column: parse
            for column, parse in COLUMN_PARSERS.items()
            if column in raw_df.columns
        },
    )


def invalid_labels(raw_df: DataFrame) -> DataFrame:
    """Return the raw training rows whose label is present but unparseable, with their source file."""
    return raw_df.filter(is_invalid_label(F.col("label"))).select(
        "source_file", "tconst", "label"
    )


def clean_titles(raw_df: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Return typed rows for all datasets. Invalid labels are reported; with ``strict`` they fail the run."""
    report_findings(invalid_labels(raw_df), output, "invalid_labels", strict)
    return cast_titles(raw_df).select("dataset", *TITLE_COLUMNS)


def filter_dataset(df: DataFrame, dataset: str) -> DataFrame:
    """Filter to one dataset and drop the ``dataset`` column."""
    return df.filter(F.col("dataset") == dataset).drop("dataset")


def filter_labelled(titles: DataFrame) -> DataFrame:
    """Return the typed rows with a non-null label."""
    return titles.filter(F.isnotnull("label"))


def report_unlabelled(titles: DataFrame, output: str, strict: bool = False) -> None:
    """Report the typed training rows with a null label. With ``strict`` they fail the run."""
    unlabelled = titles.filter(F.isnull("label")).select("tconst", "primary_title")
    report_findings(unlabelled, output, "unlabelled_rows", strict)


def dataset_of_file() -> Column:
    """Derive the dataset from ``file_name``, or null if the file is not a title shard."""
    file_name = F.col("file_name")
    by_prefix = (
        F.when(file_name.startswith(prefix), dataset)
        for dataset, prefix in SHARD_PREFIXES.items()
    )
    return F.when(file_name.endswith(".csv"), F.coalesce(*by_prefix))


def read_title_files(
    spark: SparkSession,
    folder: str,
    table: str = "title_files",
    pattern: str = SHARD_PATTERN,
) -> DataFrame:
    """Read a raw folder's CSV files from its packed ``table``, or fall back to the files matching ``pattern``."""
    if is_packed(spark, folder, table):
        return read_packed_files(spark, folder, table)
    return read_loose_files(spark, folder, pattern, line_end_of)


def parse_title_records(files: DataFrame, detect_dialects: bool = True) -> DataFrame:
    """Parse the title shards in ``files`` into CSV records. Other files are ignored."""
    return csv_shards.parse_csv_records(
        files.filter(dataset_of_file().isNotNull()), list(CSV_COLUMNS), detect_dialects
    )


def read_title_records(
    spark: SparkSession, folder: str, detect_dialects: bool = True
) -> DataFrame:
    """Read the CSV records of a raw folder's title shards, from either a packed table or individual files."""
    return parse_title_records(read_title_files(spark, folder), detect_dialects)


def parse_shard_rows(records: DataFrame) -> DataFrame:
    """Return one row of raw string values per record.

    The result is the input to ``filter_accepted_rows``, ``rejected_records`` and ``unmatched_headers``.
    """
    df = csv_shards.pick_columns(records, CSV_COLUMNS).withColumn(
        "dataset", dataset_of_file()
    )
    return df.withColumn("label", F.when(F.col("dataset") == "train", F.col("label")))


def filter_accepted_rows(df: DataFrame) -> DataFrame:
    """Return the records whose field count matches their header, in the schema of the exported title tables."""
    return df.filter(_MATCHES_HEADER_WIDTH).selectExpr(
        "dataset", *TITLE_COLUMNS, "file_name AS source_file"
    )


def rejected_records(df: DataFrame) -> DataFrame:
    """Return the records with too few or too many fields."""
    return df.filter(F.isnotnull("rejected_record")).select(
        "file_name", "n_columns", "n_fields", "rejected_record"
    )


def unmatched_headers(df: DataFrame) -> DataFrame:
    """Return the shards whose header has none of the expected columns. Their records parse as all nulls."""
    expected_names = F.lit([name.lower() for name in CSV_COLUMNS])
    return df.filter(~F.arrays_overlap("header", expected_names)).select(
        "file_name", "header"
    )


def load_raw_titles(records: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Parse the shards once and return their accepted rows without casting.

    Rejected records and unmatched headers are reported with their file name. With ``strict`` they fail the run.
    Rows are materialized partitioned by dataset, with headers and rejected records in the null partition, so each
    step scans only the partitions it needs.
    """
    parsed = parse_shard_rows(records).withColumn(
        "dataset", F.when(F.expr(_MATCHES_HEADER_WIDTH), F.col("dataset"))
    )
    partitioned = materialize(parsed, partition_by=["dataset"])
    headers_and_rejects = partitioned.filter(F.isnull("dataset"))
    run_concurrently(
        records.sparkSession,
        lambda: report_findings(
            rejected_records(headers_and_rejects), output, "rejected_records", strict
        ),
        lambda: report_findings(
            unmatched_headers(headers_and_rejects), output, "unmatched_headers", strict
        ),
    )
    return filter_accepted_rows(partitioned)


def profile_shards(records: DataFrame) -> DataFrame:
    """Return each shard's column and record counts, missing columns and number of unexpected columns."""
    names = F.lit(list(CSV_COLUMNS))
    lowercase_names = F.lit([name.lower() for name in CSV_COLUMNS])
    expected = F.filter(
        F.arrays_zip(names.alias("name"), lowercase_names.alias("folded")),
        lambda column: (F.col("dataset") == "train") | (column["name"] != "label"),
    )
    missing = F.filter(
        "expected", lambda column: ~F.array_contains("header", column["folded"])
    )
    extra = F.filter("header", lambda name: ~F.array_contains("expected.folded", name))
    shards = (
        csv_shards.count_records(records)
        .withColumn("dataset", dataset_of_file())
        .withColumn("expected", expected)
    )
    return shards.select(
        "file_name",
        "dataset",
        F.array_size("header").alias("n_columns"),
        "n_rows",
        "n_rejected",
        F.array_join(missing["name"], ",").alias("missing_columns"),
        F.array_size(extra).alias("n_extra_columns"),
    )
