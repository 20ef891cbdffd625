"""Convert CSV files of any size and dialect into *splits*: blocks of complete records in the standard dialect.

Swapping a file's separator, quote and line terminator with the standard ones normalizes it to standard CSV, and the
same swap restores each value afterwards. A file read whole is a single split; the chunks of a large file are realigned
to record boundaries. Both then go through the same steps, so file size affects neither the dialect nor the records.

A split has ``file_name``, ``dialect`` (separator, quote and line terminator), ``text``, the file's ``first_record``,
and ``holds_header``, which is true for the one split per file that starts with that record.
"""

import re
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.functions import csv_text
from featureworks.functions.csv_text import (
    STANDARD_DIALECT,
    swap_dialect,
    first_record,
    split_fields,
    split_records,
)
from featureworks.functions.once import bind, projection_barrier
from featureworks.operators.joins import find_hot_keys, lookup_join
from featureworks.sources.files import concat_in_order, separate_whole_and_chunked
from featureworks.sources.storage import materialize, read_head

# Candidates for dialect detection, most common first.
SEPARATORS = (",", ";", "\t", "|")
QUOTES = ('"', "'")

_DIALECT_STATS = ("n_records", "n_fitting", "n_quoted", "n_needing_quotes", "n_broken")
_SPLIT_COLUMNS = ("file_name", "dialect", "text", "first_record", "holds_header")


def line_end_of(spark: SparkSession, path: str) -> str:
    """Detect a file's line terminator: CR if the first line ends in a bare CR, otherwise LF."""
    n_bytes = 2**12
    while (
        not re.search(rb"\n|\r.", head := read_head(spark, path, n_bytes))
        and len(head) == n_bytes
    ):
        n_bytes *= 16
    return "\r" if re.match(rb"[^\r\n]*+\r(?!\n)", head) else "\n"


def split_csv_files(files: DataFrame, detect_dialects: bool) -> DataFrame:
    """Convert input files into splits. Without ``detect_dialects``, assume comma separators and double quotes."""
    whole_files, chunks = separate_whole_and_chunked(files)
    splits = _splits_from_whole_files(whole_files, detect_dialects)
    return (
        splits
        if chunks is None
        else splits.union(_splits_from_chunks(chunks, detect_dialects))
    )


def _splits_from_whole_files(files: DataFrame, detect_dialects: bool) -> DataFrame:
    """Build one split per file without a shuffle. Dialects are scored only if a file has multiple candidates."""
    body = F.col("body")

    def score_candidate(dialect: Column, rank: Column) -> Column:
        stats = bind(
            swap_dialect(body, dialect),
            lambda text: _compute_dialect_stats(text, first_record(text)),
        )
        return bind(
            stats, lambda bound_stats: _score_dialect(bound_stats, rank, dialect)
        )

    def select_dialect(candidates: Column) -> Column:
        top_scoring = F.when(
            F.array_size(candidates) > 1,
            F.array_max(F.transform(candidates, score_candidate))["dialect"],
        )
        return F.coalesce(top_scoring, candidates[0])

    with_hints = files.withColumn(
        "body", csv_text.drop_byte_order_mark(body)
    ).withColumns(_detect_dialect_hints(body))
    with_dialect = with_hints.select(
        "file_name",
        "body",
        projection_barrier(
            dialect=bind(_candidate_dialects(detect_dialects), select_dialect)
        ),
    )
    normalized = with_dialect.select(
        "file_name",
        "dialect",
        projection_barrier(text=swap_dialect(body, F.col("dialect"))),
    )
    return normalized.select("*", first_record(F.col("text")), F.lit(True)).toDF(
        *_SPLIT_COLUMNS
    )


def _splits_from_chunks(chunks: DataFrame, detect_dialects: bool) -> DataFrame:
    """Split each file with every candidate dialect and keep the one that scores best over the entire file."""
    body, text = F.col("body"), F.col("text")
    chunks = chunks.withColumn(
        "body",
        F.when(F.col("chunk") == 0, csv_text.drop_byte_order_mark(body)).otherwise(
            body
        ),
    )
    hot_keys = find_hot_keys(chunks, ["file_name"])
    hints = (
        chunks.withColumns(_detect_dialect_hints(body))
        .groupBy("file_name")
        .agg(
            F.expr(
                "min_by(first_line, if(first_line = '', NULL, chunk)) AS first_line"
            ),
            F.expr("min_by(newline, chunk) AS newline"),
            F.expr("any(quote_in_doubt) AS quote_in_doubt"),
        )
    )
    candidates = hints.select(
        "file_name", _candidate_dialects(detect_dialects).alias("candidates")
    )
    candidate_chunks = lookup_join(chunks, candidates, ["file_name"], hot=hot_keys)
    candidate_chunks = candidate_chunks.select(
        "*", F.posexplode("candidates").alias("rank", "dialect")
    )
    normalized = candidate_chunks.select(
        "file_name",
        "rank",
        "dialect",
        "chunk",
        projection_barrier(text=swap_dialect(body, F.col("dialect"))),
    )

    candidate_keys = ["file_name", "rank", "dialect"]
    splits = materialize(
        _align_to_record_boundaries(normalized, candidate_keys).withColumn(
            "opening", first_record(text)
        )
    )
    header_split = F.min(F.struct(F.isnull("opening"), "piece", "opening")).alias(
        "first"
    )
    with_header = lookup_join(
        splits,
        splits.groupBy(*candidate_keys).agg(header_split),
        candidate_keys,
        hot=find_hot_keys(splits, candidate_keys),
    )
    with_header = with_header.selectExpr(
        "*", "first.opening AS first_record", "piece = first.piece AS holds_header"
    )

    split_stats = with_header.select(
        *candidate_keys,
        F.inline(F.array(_compute_dialect_stats(text, F.col("first_record")))),
    )
    file_stats = F.struct(
        F.max("width").alias("width"),
        *(F.sum(stat).alias(stat) for stat in _DIALECT_STATS),
    )
    scores = split_stats.groupBy(*candidate_keys).agg(
        _score_dialect(file_stats, F.col("rank"), F.col("dialect")).alias("fitness")
    )
    best_dialects = materialize(
        scores.groupBy("file_name").agg(F.max("fitness")["dialect"].alias("chosen"))
    )
    return (
        lookup_join(with_header, best_dialects, ["file_name"], "inner", hot_keys)
        .filter("dialect = chosen")
        .select(*_SPLIT_COLUMNS)
    )


def _align_to_record_boundaries(chunks: DataFrame, file_keys: list[str]) -> DataFrame:
    """Move the remainder of each record that spans chunks to the chunk where the record starts.

    Each chunk either resets the quote state (inside or outside quotes) to a known value, preserves it or toggles it.
    The state after a chunk is therefore determined by the last reset and the number of toggles since.
    """
    text = F.col("text")
    quote_prefixed = F.concat(F.lit('"'), text)
    end_states = {
        "from_outside": csv_text.has_unclosed_quote(text),
        "from_inside": csv_text.has_unclosed_quote(quote_prefixed),
    }
    chunks = materialize(
        chunks.withColumns(
            {**end_states, "closes": quote_prefixed.rlike(f"^{csv_text.QUOTED_FIELD}")}
        )
    )

    chunk_window = Window.partitionBy(*file_keys).orderBy("chunk")
    toggle_count = F.sum(F.expr("int(from_outside AND NOT from_inside)")).over(
        chunk_window
    )
    reset_offset = F.last(
        F.expr("if(from_outside = from_inside, int(from_outside) - flips, NULL)"), True
    ).over(chunk_window)
    quote_states = (
        chunks.drop("text")
        .withColumn("flips", toggle_count)
        .withColumn("fixed", reset_offset)
    )
    starts_in_quotes = F.lag(F.expr("(nvl(fixed, 0) + flips) % 2 = 1"), 1, False).over(
        chunk_window
    )
    # A quote that is never closed in the rest of the file is treated as a literal character.
    is_closed = F.col("chunk") <= F.max(F.expr("if(closes, chunk, -1)")).over(
        Window.partitionBy(*file_keys)
    )
    quote_states = quote_states.select(
        *file_keys, "chunk", (starts_in_quotes & is_closed).alias("continues")
    )

    remainder_length = F.when(
        F.col("continues"), csv_text.first_record_length(quote_prefixed) - 1
    ).otherwise(0)
    lengths = {"overhang": remainder_length, "size": F.length(text)}
    with_lengths = materialize(
        chunks.join(quote_states, [*file_keys, "chunk"]).withColumns(lengths)
    )
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    start_chunk = F.max(F.expr("if(overhang < size, chunk, NULL)")).over(
        preceding_window
    )
    start_chunks = with_lengths.select(*file_keys, "chunk", start_chunk.alias("owner"))
    stack_expr = "stack(2, owner, left(text, overhang), chunk, substr(text, overhang + 1)) AS (piece, half)"
    fragments = (
        with_lengths.join(start_chunks, [*file_keys, "chunk"])
        .selectExpr(*file_keys, "chunk", stack_expr)
        .filter(F.isnotnull("piece"))
    )
    return fragments.groupBy(*file_keys, "piece").agg(
        concat_in_order("half", "chunk").alias("text")
    )


def _detect_dialect_hints(body: Column) -> dict[str, Column]:
    """Return the dialect hints that can be inferred from individual lines.

    The quote character is ambiguous if a field starts with a single quote, or with a double quote that is not closed
    on the same line.
    """
    non_delimiter = "[^" + "".join(SEPARATORS) + r"\r\n]"
    return {
        "first_line": F.regexp_extract(body, r"[^\r\n]++", 0),
        "newline": F.when(body.rlike(r"^[^\r\n]*+\r(?!\n)"), "\r").otherwise("\n"),
        "quote_in_doubt": body.rlike(
            rf"""['"](?<!{non_delimiter}.)(?:(?<=')|(?!(?:[^"\r\n]++|"")*+"(?!{non_delimiter})))"""
        ),
    }


def _candidate_dialects(detect_dialects: bool) -> Column:
    """Return the plausible dialects, most common first. A header with no separator is treated as comma-separated."""
    if not detect_dialects:
        return F.array(F.concat(F.lit(STANDARD_DIALECT[:2]), "newline"))
    in_header = {
        separator: F.col("first_line").contains(separator).eqNullSafe(True)
        for separator in SEPARATORS
    }
    in_header[SEPARATORS[0]] |= ~F.greatest(*in_header.values())

    def build_candidate(separator: str, quote: str) -> Column:
        is_plausible = in_header[separator] & (
            F.col("quote_in_doubt") | (quote == QUOTES[0])
        )
        return F.when(is_plausible, F.concat(F.lit(separator + quote), "newline"))

    return F.array_compact(
        F.array(*(build_candidate(*pair) for pair in product(SEPARATORS, QUOTES)))
    )


def _compute_dialect_stats(text: Column, header: Column) -> Column:
    """Return the header's field count (``width``) and the ``_DIALECT_STATS`` for the records in normalized text."""

    def build_stats(records: Column, width: Column) -> Column:
        predicates = (
            F.isnotnull,
            lambda record: F.array_size(split_fields(record)) == width,
            csv_text.has_quoted_field,
            csv_text.needs_its_quotes,
            csv_text.has_broken_quotes,
        )
        counts = (
            F.array_size(F.filter(records, predicate)).alias(name)
            for name, predicate in zip(_DIALECT_STATS, predicates)
        )
        return F.struct(width.alias("width"), *counts)

    width = F.array_size(split_fields(header))
    records_and_width = F.struct(
        split_records(text).alias("records"), width.alias("width")
    )
    return bind(
        records_and_width,
        lambda parsed: build_stats(parsed["records"], parsed["width"]),
    )


def _score_dialect(stats: Column, rank: Column, dialect: Column) -> Column:
    """Build a sort key for a dialect: its mean record score times the header's separator count, then its rank.

    A record scores a point for matching the header's field count and another for being quoted, and loses one for
    malformed quotes. Unnecessary quotes count only if at least half of the records are quoted, since a few titles may
    contain literal quotes.
    """
    is_mostly_quoted = 2 * stats["n_quoted"] >= stats["n_records"]
    quoted_count = F.when(is_mostly_quoted, stats["n_quoted"]).otherwise(
        stats["n_needing_quotes"]
    )
    mean_score = F.try_divide(
        stats["n_fitting"] + quoted_count - stats["n_broken"], stats["n_records"]
    )
    return F.struct(
        mean_score * F.greatest(stats["width"] - 1, F.lit(1)),
        -rank,
        dialect.alias("dialect"),
    )
