"""Read the exported input tables. Each is a Parquet file or folder ``<name>.parquet`` with mostly string columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from featureworks.operators.reshape import rename_select, stack_tables
from featureworks.schema import DATASETS, INPUT_SCHEMAS, RELATIONS, Relation

TableReader = Callable[[SparkSession, str, str], DataFrame]

# Maximum input size per micro-batch, so that a backlog is processed in resumable steps.
BYTES_PER_BATCH = 64 * 2**30
# By default Spark skips files that are a week older than the newest one, which would silently drop backfills.
MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference pass."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read an input table as a stream, processing each existing or newly arriving Parquet file once."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=MAX_FILE_AGE
    )
    # The braces make the path a glob, which the file stream source accepts for a single file as well as a folder.
    return reader.schema(INPUT_SCHEMAS[name]).parquet(f"{folder}/{{{name}.parquet}}")


def read_raw_titles(
    spark: SparkSession, folder: str, datasets: Sequence[str] = DATASETS
) -> DataFrame:
    """Union the raw, uncast title rows of the given datasets, adding a ``dataset`` column."""
    return stack_tables(
        {name: read_table(spark, folder, f"{name}_titles") for name in datasets},
        "dataset",
    )


def read_credits(
    spark: SparkSession,
    folder: str,
    relations: Sequence[Relation] = RELATIONS,
    read: TableReader = read_table,
) -> DataFrame:
    """Union the credits of the given relations into one table of ``relation``, ``tconst`` and ``person_id``."""

    def read_relation(relation: Relation) -> DataFrame:
        return rename_select(
            read(spark, folder, relation.name),
            {"movie": "tconst", relation.role: "person_id"},
        )

    return stack_tables(
        {relation.name: read_relation(relation) for relation in relations}, "relation"
    )
