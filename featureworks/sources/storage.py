"""Read and write Parquet tables on any file system that Spark supports."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager, nullcontext

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featureworks.errors import MissingInputError
from featureworks.session import new_scratch_path

# Spark writes this file last, once every task of a write has been committed.
SUCCESS_MARKER = "_SUCCESS"

_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_WRITERS_PER_TASK = 8


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to ``path`` and read it back. Overwrites an existing table, but refuses to overwrite anything else."""
    spark = df.sparkSession
    if not is_complete(spark, path):
        check_safe_to_overwrite(
            spark,
            path,
            ("part-", "_temporary", ".spark-staging", *(f"{c}=" for c in partition_by)),
        )
    writer = df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def check_safe_to_overwrite(
    spark: SparkSession, path: str, allowed_prefixes: tuple[str, ...]
) -> None:
    """Raise if ``path`` contains anything other than previous output, so that a mistyped path is not overwritten."""
    for name in list_child_names(spark, path):
        if not name.startswith(allowed_prefixes):
            raise FileExistsError(
                f"Will not replace {path}: it holds {name}, which no earlier run put there."
            )


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to the shared scratch folder.

    Unlike a checkpoint, the table gives the optimizer accurate size statistics and supports column pruning.
    ``partition_by`` takes low-cardinality columns; downstream filters on them benefit from partition pruning.
    """
    spark = df.sparkSession
    with _unsorted_writes(spark) if partition_by else nullcontext():
        return write_table(df, new_scratch_path(spark, "step"), partition_by)


def read_stored(
    spark: SparkSession, path: str, schema: str, further_columns: bool = False
) -> DataFrame:
    """Read a table written by an upstream step, raising if it is missing or incomplete.

    With ``further_columns``, any other columns found in the table's files are appended after those in ``schema``.
    """
    if not is_complete(spark, path):
        state = "half written" if exists(spark, path) else "absent"
        raise MissingInputError(
            f"The table {path} is {state}; run the step that writes it first."
        )
    declared_schema = StructType.fromDDL(schema)
    merged_schema = (
        spark.read.parquet(path, mergeSchema=True).schema if further_columns else []
    )
    extra_fields = [
        field for field in merged_schema if field.name not in declared_schema.names
    ]
    return spark.read.schema(StructType([*declared_schema, *extra_fields])).parquet(
        path
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side statistics or settings. Using Arrow avoids the need for Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a fully written table exists at ``path``."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_head(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    """Read up to ``n_bytes`` from the start of a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(n_bytes))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return the ``uri`` of every file that Spark listed for a scan. The list never leaves the JVM."""
    spark = scan.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers so tasks need not sort by partition value, unless already set in the session."""
    was_unset = spark.conf.get(_MAX_WRITERS_KEY, None) is None
    if was_unset:
        spark.conf.set(_MAX_WRITERS_KEY, _MAX_WRITERS_PER_TASK)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_MAX_WRITERS_KEY)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
