"""Read input files as rows of ``file_name`` and ``body``.

Input is either a folder of loose files or a packed Parquet table with one file per row. Packing suits
object stores, where millions of small files are slow to list and open.

A large loose file is read by multiple tasks, producing several rows whose bodies concatenate to its full text. The rows
then have an extra ``chunk`` column, which holds the 0-based chunk index and is null for files read whole.
"""

import json
import re
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.errors import MissingInputError
from featureworks.operators.reshape import union_by_name
from featureworks.session import map_concurrently
from featureworks.sources.storage import (
    exists,
    list_input_files,
    materialize,
    read_head,
)
from featureworks.sources.tables import MAX_FILE_AGE, read_table

# Maps a file path to the delimiter after which the file can be split into chunks.
DelimiterResolver = Callable[[SparkSession, str], str]

SPLIT_THRESHOLD_KEY = "spark.featureworks.splitAboveBytes"
SPLIT_ABOVE_BYTES = 64 * 2**20
FILES_PER_BATCH = 10_000

_CHUNK_BYTES = 2 * 2**20
_MAX_OPEN_FILES = 16


def is_packed(spark: SparkSession, folder: str, table: str) -> bool:
    """Return whether the folder contains a packed table with the given name."""
    return exists(spark, f"{folder}/{table}.parquet")


def read_packed_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the files stored in a packed table."""
    return repartition_files(read_table(spark, folder, table))


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition files so that parsing uses every core. Input that already has enough partitions is not shuffled."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.repartition(parallelism, "file_name")
        if files.rdd.getNumPartitions() < parallelism
        else files
    )


def read_loose_files(
    spark: SparkSession, folder: str, pattern: str, resolve_delimiter: DelimiterResolver
) -> DataFrame:
    """Read the files in a folder whose names match a glob pattern.

    Files larger than the session's ``SPLIT_THRESHOLD_KEY`` setting (default ``SPLIT_ABOVE_BYTES``) are read in chunks.
    """
    scan = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    if list_input_files(scan).isEmpty():
        raise MissingInputError(f"No file in {folder} matches {pattern}.")
    return _read_scanned_files(scan, resolve_delimiter)


def separate_whole_and_chunked(files: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return ``(whole_files, chunks)``, where ``chunks`` is None if there is no ``chunk`` column."""
    if "chunk" not in files.columns:
        return files, None
    return files.filter(F.isnull("chunk")).drop("chunk"), files.filter(
        F.isnotnull("chunk")
    )


def concat_in_order(text_column: str, *order: str) -> Column:
    """Build an aggregate that concatenates a group's strings, sorted by the ``order`` columns."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order, text_column)))[text_column], ""
    )


def stream_loose_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the path of each matching file once, regardless of age. Files must be moved into the folder atomically."""
    reader = spark.readStream.format("binaryFile")
    reader = reader.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    options = {
        "pathGlobFilter": pattern,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": MAX_FILE_AGE,
    }
    return reader.load(folder, **options).select("path")


def read_batch_files(
    batch: DataFrame,
    checkpoint_path: str,
    batch_id: int,
    resolve_delimiter: DelimiterResolver,
) -> DataFrame:
    """Read the files of a micro-batch from a stream of packed files or from ``stream_loose_files``.

    A stream emits no row for an empty file, so loose files are looked up in the checkpoint's file source log.
    The batch size bounds the number of paths collected.
    """
    if "body" in batch.columns:
        return repartition_files(batch)
    spark = batch.sparkSession
    offset = json.loads(
        read_head(spark, f"{checkpoint_path}/offsets/{batch_id}", 2**20).splitlines()[
            -1
        ]
    )["logOffset"]
    source_log = spark.read.schema("path string, batchId bigint").json(
        f"{checkpoint_path}/sources/0/{offset}{{,.compact}}"
    )
    paths = [
        _escape_glob(unquote(entry.path))
        for entry in source_log.filter(F.col("batchId") == offset).collect()
    ]
    return _read_scanned_files(
        spark.read.format("binaryFile").load(paths), resolve_delimiter
    )


def _read_scanned_files(
    scan: DataFrame, resolve_delimiter: DelimiterResolver
) -> DataFrame:
    spark = scan.sparkSession
    is_large = F.col("length") > int(
        spark.conf.get(SPLIT_THRESHOLD_KEY, str(SPLIT_ABOVE_BYTES))
    )
    whole_files = scan.filter(~is_large).select(
        _file_name(), F.col("content").cast("string").alias("body")
    )
    # A scan lists empty files but returns no rows for them, and they must be reported like any other file.
    listed_files = list_input_files(scan).select(
        _file_name("uri"), F.lit("").alias("body")
    )
    empty_files = listed_files.join(scan.select(_file_name()), "file_name", "left_anti")

    # The size threshold bounds this collect: at most 16,384 paths per terabyte by default.
    large_paths = [path for (path,) in scan.filter(is_large).select("path").collect()]
    delimiters = map_concurrently(
        spark, lambda path: resolve_delimiter(spark, path), large_paths, _MAX_OPEN_FILES
    )
    paths_by_delimiter = {
        delim: [
            path
            for path, file_delim in zip(large_paths, delimiters)
            if file_delim == delim
        ]
        for delim in set(delimiters)
    }
    return union_by_name(
        [
            whole_files,
            empty_files,
            *(
                _read_chunks(spark, paths, delim)
                for delim, paths in paths_by_delimiter.items()
            ),
        ]
    )


def _read_chunks(
    spark: SparkSession, paths: Sequence[str], delimiter: str
) -> DataFrame:
    """Read byte ranges of the files in parallel and group the segments of each range into chunks."""
    segments = spark.read.text(
        list(map(_escape_glob, paths)), lineSep=delimiter
    ).select(
        _file_name(),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.concat("value", F.lit(delimiter)).alias("segment"),
    )
    block_keys = ["file_name", "file_size", "block"]
    cumulative_bytes = F.sum(F.octet_length("segment")).over(
        Window.partitionBy(*block_keys).orderBy("position")
    )
    grouped_segments = segments.withColumn(
        "part", F.floor(cumulative_bytes / _CHUNK_BYTES)
    ).groupBy(*block_keys, "part")
    chunks = grouped_segments.agg(concat_in_order("segment", "position").alias("body"))
    chunks = materialize(chunks.withColumn("bytes", F.octet_length("body")))

    # The text reader does not report whether the last segment ended with a delimiter, so infer that from the file
    # size. The reader also strips the three-byte byte order mark.
    file_window = Window.partitionBy("file_name")
    extra_bytes = F.sum("bytes").over(file_window) - F.col("file_size")
    row_number = F.row_number().over(file_window.orderBy("block", "part"))
    chunk_metadata = chunks.select(
        *block_keys,
        "part",
        (row_number - 1).alias("chunk"),
        F.when((row_number == 1) & (extra_bytes < 0), "\ufeff")
        .otherwise("")
        .alias("mark"),
        ((row_number == F.count("*").over(file_window)) & extra_bytes.isin(1, -2))
        .cast("int")
        .alias("added"),
    )
    body_expr = "concat(mark, left(body, length(body) - added)) AS body"
    return chunks.join(chunk_metadata, [*block_keys, "part"]).selectExpr(
        "file_name", body_expr, "chunk"
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _file_name(uri_column: str = "_metadata.file_path") -> Column:
    encoded = F.replace(
        F.substring_index(uri_column, "/", -1), F.lit("+"), F.lit("%2B")
    )
    return F.url_decode(encoded).alias("file_name")
