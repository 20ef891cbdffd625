"""Parse CSV shards, resolving columns by name from each file's header.

Spark's CSV reader binds columns by position, so it silently swaps the columns of a reordered shard, and it cannot split
a file with multiline quoted fields. This module first parses shards into *records*: rows of ``file_name``, ``dialect``,
``header`` (the lowercase names), ``positions`` (1-based indexes of the requested columns; 0 if missing) and ``record``
(the text in the standard dialect). Each file also yields exactly one header row, identified by a null ``record``.
"""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.csv_text import (
    swap_dialect,
    parse_field,
    split_fields,
    split_records,
)
from featureworks.functions.features import null_to_empty
from featureworks.sources.csv_pieces import split_csv_files


def parse_csv_records(
    files: DataFrame, column_names: Sequence[str], detect_dialects: bool = False
) -> DataFrame:
    """Parse input files into records. Files read whole are not shuffled."""
    splits = _with_header(split_csv_files(files, detect_dialects), column_names)
    file_columns = ("file_name", "dialect", "header", "positions")
    records = F.posexplode_outer(split_records(F.col("text"))).alias("place", "record")
    exploded = splits.select(*file_columns, "holds_header", records)
    record_expr = "if(holds_header AND place = 0, NULL, record) AS record"
    return exploded.filter("holds_header OR record IS NOT NULL").selectExpr(
        *file_columns, record_expr
    )


def pick_columns(records: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Extract the requested fields of each record into string columns.

    ``column_mapping`` maps the header names the records were parsed with, in the same order, to output columns. A record
    whose ``n_fields`` differs from its header's ``n_columns`` keeps its text in ``rejected_record``, which is otherwise
    null. ``header`` is populated only on each file's header row.
    """
    with_fields = records.select(
        "*",
        F.array_size("header").alias("n_columns"),
        split_fields(F.col("record")).alias("fields"),
    )
    projected = with_fields.selectExpr(
        "file_name",
        "dialect",
        "if(record IS NULL, header, NULL) AS header",
        "n_columns",
        "array_size(fields) AS n_fields",
        "if(array_size(fields) != n_columns, record, NULL) AS rejected_record",
        *(
            f"get(fields, positions[{index}] - 1) AS `{column}`"
            for index, column in enumerate(column_mapping.values())
        ),
    )
    decoded_columns = {
        column: _decode_field(F.col(column)) for column in column_mapping.values()
    }
    rejected_record = swap_dialect(F.col("rejected_record"), F.col("dialect"))
    return projected.withColumns(
        {**decoded_columns, "rejected_record": rejected_record}
    ).drop("dialect")


def count_records(records: DataFrame) -> DataFrame:
    """Count each file's records that match its ``header`` in field count (``n_rows``) or do not (``n_rejected``)."""
    matches_header = F.array_size(split_fields(F.col("record"))) == F.array_size(
        "header"
    )
    return (
        records.select("file_name", "header", matches_header.alias("fits"))
        .groupBy("file_name", "header")
        .agg(
            F.count_if("fits").alias("n_rows"),
            F.count_if(~F.col("fits")).alias("n_rejected"),
        )
    )


def _decode_field(field: Column) -> Column:
    return swap_dialect(parse_field(field), F.col("dialect"))


def _with_header(splits: DataFrame, column_names: Sequence[str]) -> DataFrame:
    lowercased = F.translate(
        "first_record", string.ascii_uppercase, string.ascii_lowercase
    )
    header = F.coalesce(
        F.transform(
            split_fields(lowercased), lambda field: null_to_empty(_decode_field(field))
        ),
        F.array(),
    )
    requested_names = F.lit(
        [
            name.translate(
                str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
            )
            for name in column_names
        ]
    )
    positions = F.transform(
        requested_names, lambda name: F.array_position("header", name).cast("int")
    )
    return splits.withColumn("header", header).withColumn("positions", positions)
