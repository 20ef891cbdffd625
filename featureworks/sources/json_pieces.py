"""Split a large JSON array into smaller arrays that can be parsed in parallel."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.functions.once import projection_barrier
from featureworks.sources.files import concat_in_order
from featureworks.sources.storage import materialize

_WHITESPACE_PATTERN = r"[ \t\n\r]*+"


def object_end(spark: SparkSession, path: str) -> str:
    """Return the delimiter after which a JSON file can be split into chunks."""
    return "}"


def build_json_splits(chunks: DataFrame) -> DataFrame:
    """Merge each file's chunks into ``n_pieces`` splits, each with a ``body`` and a 0-based ``piece`` index.

    A split starts only at a comma between two elements of the top-level array and is wrapped in its own brackets. A
    file is therefore valid JSON if and only if all its splits are, and together they contain the same elements. Any
    other file remains a single split.

    The preceding quotes determine whether a chunk starts inside a string, and the preceding brackets outside strings
    determine its nesting depth. Each chunk's brackets are counted for both possible starting states.
    """
    body = F.col("body")
    without_escapes = F.col("plain")

    def compute_depth_delta(prefix: str) -> Column:
        without_strings = F.regexp_replace(
            F.concat(F.lit(prefix), without_escapes), r'"[^"]*+"?', ""
        )
        return F.length(F.translate(without_strings, "]}", "")) - F.length(
            F.translate(without_strings, "[{", "")
        )

    stripped_chunks = chunks.select(
        "*", projection_barrier(plain=F.regexp_replace(body, r"(?s)\\.", ""))
    )
    chunk_stats = {
        "quotes": F.regexp_count(without_escapes, F.lit('"')),
        "from_outside": compute_depth_delta(""),
        "from_inside": compute_depth_delta('"'),
        "lead": F.regexp_extract(body, f"^{_WHITESPACE_PATTERN}(.)", 1),
    }
    chunks = materialize(stripped_chunks.withColumns(chunk_stats).drop("plain"))

    file_window = Window.partitionBy("file_name")
    chunk_window = file_window.orderBy("chunk")
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    split_assignments = (
        chunks.drop("body")
        .withColumn(
            "in_string", (F.sum("quotes").over(preceding_window) % 2).eqNullSafe(1)
        )
        .withColumn(
            "depth",
            F.sum(F.expr("if(in_string, from_inside, from_outside)")).over(
                preceding_window
            ),
        )
        .withColumn("is_array", F.first("lead").over(chunk_window) == "[")
        .withColumn(
            "starts_a_piece",
            F.expr("is_array AND depth = 1 AND NOT in_string AND lead = ','"),
        )
        .withColumn("piece", F.count_if("starts_a_piece").over(chunk_window))
        .select(
            "file_name",
            "chunk",
            "piece",
            (F.max("piece").over(file_window) + 1).alias("n_pieces"),
        )
    )
    grouped_chunks = chunks.join(split_assignments, ["file_name", "chunk"]).groupBy(
        "file_name", "piece", "n_pieces"
    )
    with_opening_bracket = F.when(
        F.col("piece") > 0,
        F.regexp_replace(
            body, f"^{_WHITESPACE_PATTERN},(?!{_WHITESPACE_PATTERN}])", "["
        ),
    ).otherwise(body)
    closing_bracket = F.expr("if(piece + 1 < n_pieces, ']', '')")
    splits = grouped_chunks.agg(concat_in_order("body", "chunk").alias("body"))
    return materialize(
        splits.withColumn("body", F.concat(with_opening_bracket, closing_bracket))
    )
