"""Tests for reading title CSV shards. The malformed files used here are synthetic."""

import csv
import io
import random
from collections import Counter
from itertools import product

import pytest

from featureworks.errors import DataError
from featureworks.plans import titles
from featureworks.queries import preprocessing, tables
from featureworks.queries.inputs import ALL_TITLES_SQL, TYPED_COLUMNS_SQL
from featureworks.schema import FILE_SCHEMA, NULL_PLACEHOLDER, TITLE_COLUMNS
from featureworks.sources import csv_dialects, csv_shards
from featureworks.sources.csv_pieces import QUOTES, SEPARATORS, line_end_of
from featureworks.sources.files import SPLIT_THRESHOLD_KEY, read_loose_files
from featureworks.sources.storage import create_small_df
from tests import brute_force
from tests.support import assert_same_rows, read_input, fetch_sql_rows, write_files

COLUMNS = {"a": "a", "b": "b"}


def to_csv(rows, **dialect):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def make_special_char_rows(n_rows):
    """Generate random rows containing CSV special characters, such as delimiters, quotes and line breaks."""
    rng = random.Random(n_rows)
    tokens = [*",;|\t\"'\n\\ xé🌙", "\r\n"]
    return [
        tuple("".join(rng.choices(tokens, k=rng.randrange(5))) or None for _ in COLUMNS)
        for _ in range(n_rows)
    ]


def write_and_read_loose_files(spark, folder, files):
    return read_loose_files(spark, write_files(folder, files), "*.csv", line_end_of)


def parse_data_rows(files, detect_dialects=False):
    records_df = csv_shards.parse_csv_records(files, ["a", "b"], detect_dialects)
    return csv_shards.pick_columns(records_df, COLUMNS).filter("header IS NULL")


def test_loaded_rows_match_brute_force(spark, folder):
    assert_same_rows(
        preprocessing.load_title_files(spark, folder),
        (row[1:] for row in brute_force.title_rows(folder)),
    )


def test_file_shapes_match_brute_force(spark, folder):
    expected = []
    for name, dataset, header, records in brute_force.shards(folder):
        expected_columns = (
            brute_force.HEADER if dataset == "train" else brute_force.HEADER[:-1]
        )
        n_rows = sum(len(record) == len(header) for record in records)
        missing_columns = ",".join(
            column for column in expected_columns if column.lower() not in header
        )
        n_extra = sum(field not in map(str.lower, expected_columns) for field in header)
        expected.append(
            (
                name,
                dataset,
                len(header),
                n_rows,
                len(records) - n_rows,
                missing_columns,
                n_extra,
            )
        )
    assert_same_rows(preprocessing.title_file_shapes(spark, folder), expected)


def test_all_sources_are_unioned_by_name(spark, odd):
    revision_rows = fetch_sql_rows(
        odd,
        f"SELECT 'revision', 'train', {TYPED_COLUMNS_SQL}, revision_id FROM title_revisions",
    )
    export_rows = fetch_sql_rows(
        odd, f"SELECT 'export', *, NULL FROM ({ALL_TITLES_SQL})"
    )
    delivery_rows = [
        ("delivery", *row[1:], None) for row in brute_force.title_rows(odd)
    ]
    union_df = tables.titles_of_all_sources(spark, odd).select(
        "source", "dataset", *TITLE_COLUMNS, "revision_id"
    )
    assert_same_rows(union_df, export_rows + delivery_rows + revision_rows)


@pytest.mark.parametrize("split_above_bytes", [0, 100, 10**9])
def test_shard_rows_are_independent_of_split_threshold(
    spark, odd, tmp_path, set_conf, split_above_bytes
):
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "16",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    set_conf({SPLIT_THRESHOLD_KEY: split_above_bytes})
    records_df = titles.read_title_records(
        spark, write_files(tmp_path / "raw", read_input(odd, "title_files"))
    )
    titles_df = titles.cast_titles(titles.load_raw_titles(records_df, str(tmp_path)))

    assert_same_rows(
        titles_df.select("source_file", "dataset", *TITLE_COLUMNS),
        brute_force.title_rows(odd),
    )
    assert_same_rows(
        titles.profile_shards(records_df).select("file_name"),
        (shard[:1] for shard in brute_force.shards(odd)),
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/reports/rejected_records"),
        [("train-2.csv", 5, 2, "2,no"), ("train-2.csv", 5, 6, ",,,,,")],
    )


@pytest.mark.parametrize("split_above_bytes", [0, 10**9])
def test_special_characters_round_trip(
    spark, tmp_path, set_conf, many_partitions, split_above_bytes
):
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "997",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rows = make_special_char_rows(1500)
    dialects = {
        "lf.csv": {"lineterminator": "\n"},
        "crlf.csv": {},
        "quoted.csv": {"quoting": csv.QUOTE_ALL},
    }
    set_conf({SPLIT_THRESHOLD_KEY: split_above_bytes})
    files = write_and_read_loose_files(
        spark,
        tmp_path,
        (
            (name, to_csv([COLUMNS, *rows], **dialect))
            for name, dialect in dialects.items()
        ),
    )
    assert_same_rows(parse_data_rows(files).select("a", "b"), rows * len(dialects))


def test_quote_inside_unquoted_field_is_literal(spark):
    files = create_small_df(
        spark, [("f.csv", 'a,b\n7" single,1\n12" mix,2\n')], FILE_SCHEMA
    )
    assert_same_rows(
        parse_data_rows(files).select("a", "b"), [('7" single', "1"), ('12" mix', "2")]
    )


def test_unbalanced_quotes_parse_identically_in_whole_and_split_files(
    spark, tmp_path, set_conf
):
    rng, filler = random.Random(3), "x,y\n" * 100
    contents = [
        f'a,b\n7" single,1\n{filler}',
        f'a,b\n7" single,1\n{filler}12" mix,2\n',
        f'a,b\n"open,1\n{filler}',
    ]
    contents += ["\ufeff", "\n" * 90 + "a;b\n1;2\r", 'a,b\n"' + filler + '",1']
    fuzz_tokens = [*',,;""\'\n\n\nxx\r', '""', "\r\n", '","']
    contents += [
        rng.choice(["a,b\n", "a;b\r", ""]) + "".join(rng.choices(fuzz_tokens, k=120))
        for _ in range(40)
    ]
    files = [(f"{n} [*].csv", content) for n, content in enumerate(contents)]
    unsplit_rows = parse_data_rows(
        create_small_df(spark, files, FILE_SCHEMA), detect_dialects=True
    ).collect()

    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "53",
            "spark.sql.files.openCostInBytes": "1",
            SPLIT_THRESHOLD_KEY: 0,
        }
    )
    assert_same_rows(
        parse_data_rows(
            write_and_read_loose_files(spark, tmp_path, files), detect_dialects=True
        ),
        unsplit_rows,
    )
    valid_counts = Counter(
        row.file_name for row in unsplit_rows if row.rejected_record is None
    )
    assert [valid_counts[name] for name, _ in files[:6]] == [101, 102, 101, 0, 1, 1]


def test_header_without_expected_columns_is_reported(spark, tmp_path):
    files = create_small_df(
        spark,
        [("train-1.csv", "Note\nhello\n"), ("train-2.csv", "x|tconst\n1|tt1")],
        FILE_SCHEMA,
    )
    titles_df = titles.load_raw_titles(titles.parse_title_records(files), str(tmp_path))
    assert_same_rows(titles_df.select("tconst"), [(None,), ("tt1",)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/reports/unmatched_headers"),
        [("train-1.csv", ["note"])],
    )


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("a;b\n1;'Fox'\n2;'Owl'\n", ["Fox", "Owl"]),
        ("a;b\n1;'Fox'\n2;Owl\n3;Elk\n", ["'Fox'", "Owl", "Elk"]),
        ("a|b\n1|\"Fox\"\n2|'O|wl'\n3|Elk\n", ['"Fox"', "O|wl", "Elk"]),
        ('a,b\n1,"Fox\n2,Owl\n3,7" Elk\n', ['"Fox', "Owl", '7" Elk']),
        ("a\tb\tc, d\n1\tFox\tx,y\nshort,one\n", ["Fox"]),
    ],
)
def test_quotes_and_separators_outside_detected_dialect_are_literal(
    spark, body, expected
):
    parsed_df = parse_data_rows(
        create_small_df(spark, [("f.csv", body)], FILE_SCHEMA), detect_dialects=True
    )
    assert_same_rows(
        parsed_df.filter("rejected_record IS NULL").select("b"), zip(expected)
    )


def test_long_field_is_not_truncated(spark):
    row = ('"x",\n' * 200_000, "y" * 1_000_000)
    files = create_small_df(spark, [("f.csv", to_csv([COLUMNS, row]))], FILE_SCHEMA)
    assert_same_rows(parse_data_rows(files).select("a", "b"), [row])


@pytest.mark.parametrize(
    ("record", "report"), [("tt1", "rejected_records"), ("tt1,maybe", "invalid_labels")]
)
def test_strict_mode_raises_on_invalid_records(spark, tmp_path, record, report):
    records_df = titles.parse_title_records(
        create_small_df(
            spark, [("train-1.csv", f"tconst,label\n{record}")], FILE_SCHEMA
        )
    )
    with pytest.raises(DataError, match=f"(?s){report}.*train-1.csv"):
        titles.clean_titles(
            titles.load_raw_titles(records_df, str(tmp_path), strict=True),
            str(tmp_path),
            strict=True,
        )


@pytest.mark.parametrize("split_above_bytes", [0, 10**9])
def test_all_dialects_are_auto_detected_and_parsed(
    spark, tmp_path, set_conf, split_above_bytes
):
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "211",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    set_conf({SPLIT_THRESHOLD_KEY: split_above_bytes})
    rows = make_special_char_rows(60)
    line_endings = {"LF": "\n", "CRLF": "\r\n", "CR": "\r"}
    quoting_modes = {"all": csv.QUOTE_ALL, "some": csv.QUOTE_MINIMAL}
    dialects = dict(enumerate(product(SEPARATORS, QUOTES, quoting_modes, line_endings)))

    def render_csv(separator, quote, quoting, line_ending):
        options = {
            "delimiter": separator,
            "quotechar": quote,
            "quoting": quoting_modes[quoting],
        }
        return to_csv(
            [COLUMNS, *rows], lineterminator=line_endings[line_ending], **options
        )

    files = write_and_read_loose_files(
        spark,
        tmp_path,
        ((f"{n}.csv", render_csv(*dialect)) for n, dialect in dialects.items()),
    )
    detected_df = preprocessing.detect_title_file_dialects(spark, str(tmp_path))
    assert_same_rows(
        detected_df.select(
            "file_name", "separator", "quote", "quoting", "line_end"
        ).distinct(),
        ((f"{n}.csv", *dialect) for n, dialect in dialects.items()),
    )
    assert_same_rows(
        parse_data_rows(files, detect_dialects=True).select("a", "b"),
        rows * len(dialects),
    )


def test_column_types_are_inferred_from_entire_file(spark):
    header = "whole;real;flag;day;moment;late;blank\n"
    typical_row = "1;1;yes;2025-01-31;2025-01-31;7;\\N\r\n"
    last_row = "-2;1e3;0;;2025-01-31 08:00:00;n/a;\n"
    files = create_small_df(
        spark,
        [
            ("f.csv", header + typical_row * 30_000 + "short\n" + last_row),
            ("none.csv", ""),
        ],
        FILE_SCHEMA,
    )
    detected_df = csv_dialects.describe_dialects(files, NULL_PLACEHOLDER)
    assert_same_rows(
        detected_df.select(
            "column_name",
            "column_type",
            "n_values",
            "n_missing",
            "n_numbers",
            "line_end",
        ),
        [
            ("whole", "bigint", 30_001, 0, 30_001, "mixed"),
            ("real", "double", 30_001, 0, 30_001, "mixed"),
            ("flag", "boolean", 30_001, 0, 1, "mixed"),
            ("day", "date", 30_000, 1, 0, "mixed"),
            ("moment", "timestamp", 30_001, 0, 0, "mixed"),
            ("late", "string", 30_001, 0, 30_000, "mixed"),
            ("blank", None, 0, 30_001, 0, "mixed"),
            (None, None, 0, 0, 0, "none"),
        ],
    )


def test_supplied_shards_are_detected_as_standard_csv(spark, supplied):
    detected_df = preprocessing.detect_title_file_dialects(spark, supplied)
    expected = [
        (name, ",", '"', index, field or None)
        for name, _, header, _ in brute_force.shards(supplied)
        for index, field in list(enumerate(header)) or [(None, None)]
    ]
    actual_df = detected_df.selectExpr(
        "file_name", "separator", "quote", "column_index", "lower(column_name)"
    )
    assert_same_rows(actual_df, expected)
