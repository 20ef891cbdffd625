"""Parse JSON files containing ID pairs, such as a title and a person, in one of four layouts.

records        ``[{"a": "x", "b": "y"}, ...]``; a missing field yields null
column_maps    ``{"a": {"0": "x"}, "b": {"0": "y"}}``, paired by key; a missing key yields null
column_arrays  ``{"a": ["x"], "b": ["y"]}``, paired by position
nested         ``[{"a": {"0": "x"}, "b": "{0: 'y'}"}]``: a single record of two dictionaries with the same keys

Extra fields are ignored and a duplicate key keeps its last value. Any other file is rejected entirely. Files read
whole are parsed without a shuffle. A large file in the records layout is split and parsed in parallel; in the
other layouts, a file must fit in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.dictionaries import (
    decode_dictionary,
    subtract_by_key,
    pair_by_key,
)
from featureworks.functions.json_text import (
    STRING_MARKER,
    is_json,
    mark_strings,
    parse_marked,
    unmark,
    all_json_strings_or_null,
)
from featureworks.functions.once import projection_barrier
from featureworks.operators.joins import find_hot_keys, lookup_join
from featureworks.sources.files import separate_whole_and_chunked
from featureworks.sources.json_pieces import build_json_splits
from featureworks.sources.storage import materialize

LAYOUTS = ("records", "column_maps", "column_arrays", "nested")
EXCERPT_LENGTH = 200

_PAIR_FIELDS = ("left", "right")
_PAIR_TYPE = "struct<left:string,right:string>"


def parse_pair_files(
    files: DataFrame, fields: tuple[str, str], allow_nested: bool
) -> DataFrame:
    """Parse into one row per file or accepted split, for ``explode_pairs``, ``audit_files`` and ``rejected_files``.

    ``outcome`` is the layout or, for a rejected file, the first reason that applies: ``bad_json``,
    ``bad_dictionary``, ``key_mismatch``, ``length_mismatch`` or ``unknown_layout``.
    """
    whole_files, splits = _separate_whole_and_split(files)
    parsed = _parse_whole(whole_files, fields, allow_nested)
    return parsed if splits is None else parsed.union(_parse_splits(splits, fields))


def is_accepted() -> Column:
    """Return whether a parsed file has a supported layout."""
    return F.col("outcome").isin(*LAYOUTS)


def explode_pairs(parsed: DataFrame, output_columns: tuple[str, str]) -> DataFrame:
    """Return one row per pair in the accepted files, with both IDs unchanged. Nulls and duplicates are preserved."""
    ids = (
        unmark(F.col(side)).alias(column)
        for side, column in zip(_PAIR_FIELDS, output_columns)
    )
    return parsed.select("*", F.inline("pairs")).select(*_file_columns(parsed), *ids)


def audit_files(parsed: DataFrame) -> DataFrame:
    """Summarize each file: its outcome, pair count, count of pairs missing an ID, and excerpts of undecodable values."""
    incomplete_pairs = F.filter(
        "pairs", lambda pair: pair["left"].isNull() | pair["right"].isNull()
    )
    return parsed.groupBy(*_file_columns(parsed), "outcome", "excerpts").agg(
        F.sum(F.array_size("pairs")).alias("n_edges"),
        F.sum(F.array_size(incomplete_pairs)).alias("n_incomplete"),
    )


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Return one row per rejected file, with the ``reason`` and an excerpt of each value that could not be decoded."""
    return parsed.filter(~is_accepted()).select(
        *_file_columns(parsed), F.col("outcome").alias("reason"), "excerpts"
    )


def find_unmatched_entries(files: DataFrame, fields: tuple[str, str]) -> DataFrame:
    """Return one row for each key that appears in only one of a nested file's two dictionaries."""
    decoded = _decode(_separate_whole_and_split(files)[0], fields, allow_nested=True)
    has_key_mismatch = F.col("nested") & (
        F.map_keys("left_map") != F.map_keys("right_map")
    )
    unmatched_entries = (
        F.struct(
            F.lit(field).alias("found_in"),
            subtract_by_key(F.col(this_map), F.col(other_map)).alias("entries"),
        )
        for field, this_map, other_map in zip(
            fields, ("left_map", "right_map"), ("right_map", "left_map")
        )
    )
    by_side = decoded.select(
        "file_name", F.inline(F.when(has_key_mismatch, F.array(*unmatched_entries)))
    )
    return by_side.select("file_name", "found_in", F.inline("entries")).select(
        "file_name",
        unmark(F.col("key")).alias("entry_key"),
        "found_in",
        unmark(F.col("value")).alias("entry_value"),
    )


def _separate_whole_and_split(files: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    whole_files, chunks = separate_whole_and_chunked(files)
    if chunks is None:
        return whole_files, None
    splits = build_json_splits(chunks)
    return whole_files.union(
        splits.filter("n_pieces = 1").select(*whole_files.columns)
    ), splits.filter("n_pieces > 1")


def _parse_splits(splits: DataFrame, fields: tuple[str, str]) -> DataFrame:
    """Parse and validate each split, then aggregate the checks per file. A multi-element array can only be records."""
    checks = {
        "is_sound": _all_records_are_objects() & _has_plain_ids("records"),
        "is_json": F.isnotnull("records") | is_json(F.col("text")),
        **{
            f"has_{side}": _has_field(side, field)
            for side, field in zip(_PAIR_FIELDS, fields)
        },
    }
    excerpt = F.substring("body", 1, EXCERPT_LENGTH)
    decoded = _decode(splits, fields, allow_nested=False)
    with_checks = materialize(
        decoded.select(
            "file_name",
            "piece",
            projection_barrier(records=F.col("records"), start=excerpt, **checks),
        )
    )
    outcome = (
        F.when(
            F.every("is_sound") & F.some("has_left") & F.some("has_right"), "records"
        )
        .when(F.every("is_json"), "unknown_layout")
        .otherwise("bad_json")
    )
    file_outcomes = with_checks.groupBy("file_name").agg(outcome.alias("outcome"))
    with_outcome = lookup_join(
        with_checks,
        file_outcomes,
        ["file_name"],
        hot=find_hot_keys(with_checks, ["file_name"]),
    )
    return with_outcome.filter(is_accepted() | (F.col("piece") == 0)).select(
        "file_name",
        "outcome",
        F.when(is_accepted(), F.col("records")).alias("pairs"),
        F.expr("if(outcome = 'bad_json', array(start), array()) AS excerpts"),
    )


def _parse_whole(
    files: DataFrame, fields: tuple[str, str], allow_nested: bool
) -> DataFrame:
    is_nested = F.col("nested")
    left_map = F.col("left_map")
    right_map = F.col("right_map")
    has_both_maps = left_map.isNotNull() & right_map.isNotNull()
    layout = (
        F.when(is_nested, "nested")
        .when(has_both_maps, "column_maps")
        .when(
            F.col("left_list").isNotNull() & F.col("right_list").isNotNull(),
            "column_arrays",
        )
        .when(
            _all_records_are_objects()
            & _has_field("left", fields[0])
            & _has_field("right", fields[1]),
            "records",
        )
    )
    zipped_lists = F.arrays_zip(
        F.col("left_list").alias("left"), F.col("right_list").alias("right")
    )
    pairs = F.when(has_both_maps, pair_by_key(left_map, right_map)).otherwise(
        F.coalesce("records", zipped_lists)
    )
    with_pairs = _decode(files, fields, allow_nested).withColumns(
        {"layout": layout, "pairs": pairs}
    )

    outcome = (
        F.when(is_nested & ~has_both_maps, "bad_dictionary")
        .when(
            is_nested
            & (F.array_size("pairs") > F.least(F.size(left_map), F.size(right_map))),
            "key_mismatch",
        )
        .when(
            F.array_size("left_list") != F.array_size("right_list"), "length_mismatch"
        )
        .when(F.col("layout").isNotNull() & _has_plain_ids("pairs"), F.col("layout"))
        .when(is_json(F.col("text")), "unknown_layout")
        .otherwise("bad_json")
    )
    return with_pairs.withColumn("outcome", outcome).select(
        "file_name",
        projection_barrier(
            outcome=F.col("outcome"),
            pairs=F.when(is_accepted(), F.col("pairs")),
            excerpts=_undecodable_excerpts(),
        ),
    )


def _file_columns(parsed: DataFrame) -> list[str]:
    """Return the columns that identify a file: ``file_name`` and any that the caller added."""
    return [
        column
        for column in parsed.columns
        if column not in ("outcome", "pairs", "excerpts")
    ]


def _decode(files: DataFrame, fields: tuple[str, str], allow_nested: bool) -> DataFrame:
    """Decode each file as ``records``, and each of its two fields as a map and a list. Inapplicable columns are null."""
    text = F.col("text")
    first_char = F.col("opening")
    is_nested = F.col("nested")
    record_schema = (
        "struct<"
        + ",".join(f"`{STRING_MARKER}{field}`:string" for field in fields)
        + ">"
    )
    marked = files.withColumns(
        {
            "text": mark_strings(F.col("body")),
            "opening": F.regexp_extract("body", r"\S", 0),
        }
    )
    parsed = marked.withColumns(
        {
            "records": F.when(
                first_char == "[",
                parse_marked(text, f"array<{record_schema}>").cast(
                    f"array<{_PAIR_TYPE}>"
                ),
            ),
            "columns": F.when(
                first_char == "{", parse_marked(text, record_schema).cast(_PAIR_TYPE)
            ),
        }
    )
    single_record = F.when(F.array_size("records") == 1, F.get("records", 0))
    has_dictionary = (
        single_record["left"].rlike(rf"^(?:{STRING_MARKER}\s*+)?\{{").eqNullSafe(True)
    )
    with_sides = parsed.withColumn("nested", has_dictionary & allow_nested).withColumn(
        "sides", F.when(is_nested, single_record).otherwise(F.col("columns"))
    )
    decoded_columns = {}
    for side in _PAIR_FIELDS:
        value = F.col(f"sides.{side}")
        decoded_columns[f"{side}_map"] = F.when(
            is_nested | value.startswith("{"), decode_dictionary(value)
        )
        decoded_columns[f"{side}_list"] = F.when(
            value.startswith("["), F.from_json(value, "array<string>")
        )
    return with_sides.withColumns(decoded_columns)


def _all_records_are_objects() -> Column:
    return F.forall("records", F.isnotnull).eqNullSafe(True)


def _has_field(side: str, field: str) -> Column:
    """Return whether any record contains the field, even with a null value."""
    has_value = F.exists(F.col("records")[side], F.isnotnull)
    objects = parse_marked(F.col("text"), "array<map<string,string>>")
    return has_value | F.exists(
        objects, lambda obj: F.map_contains_key(obj, STRING_MARKER + field)
    )


def _has_plain_ids(pairs_column: str) -> Column:
    return all_json_strings_or_null(
        F.col(f"{pairs_column}.left")
    ) & all_json_strings_or_null(F.col(f"{pairs_column}.right"))


def _undecodable_excerpts() -> Column:
    values = [F.when(F.col("outcome") == "bad_json", F.col("body"))]
    values += [
        F.when(
            F.col("nested") & F.isnull(f"{side}_map"), unmark(F.col(f"sides.{side}"))
        )
        for side in _PAIR_FIELDS
    ]
    return F.array_compact(
        F.array(*(F.substring(value, 1, EXCERPT_LENGTH) for value in values))
    )
