"""Tests for parsing crew files. The malformed files used here are synthetic."""

import json
import logging

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from featureworks.errors import DataError, MissingInputError
from featureworks.plans import crew
from featureworks.queries import preprocessing
from featureworks.schema import DIRECTING, FILE_SCHEMA, WRITING
from featureworks.sources import json_pairs
from featureworks.sources.files import SPLIT_THRESHOLD_KEY
from featureworks.sources.storage import create_small_df
from tests import brute_force, odd_tables
from tests.support import assert_same_rows, get_final_plan, read_input, write_files


def parse_crew_bodies(spark, bodies):
    files_df = create_small_df(
        spark, ((str(n), body) for n, body in enumerate(bodies)), FILE_SCHEMA
    )
    return crew.parse_crew_files(files_df, DIRECTING)


def test_edge_case_files_have_expected_parse_outcomes(spark):
    outcomes = dict(
        parse_crew_bodies(spark, odd_tables.CREW_BODIES)
        .select("file_name", "outcome")
        .collect()
    )
    assert {
        body: outcomes[str(n)] for n, body in enumerate(odd_tables.CREW_BODIES)
    } == odd_tables.CREW_BODIES


@pytest.mark.parametrize(
    ("relation", "query"),
    [
        ("directing", preprocessing.normalize_directing),
        ("writing", preprocessing.normalize_writing),
    ],
)
def test_normalized_pairs_match_brute_force(spark, folder, relation, query):
    expected = [
        pair[2:] for pair in brute_force.crew_pairs(folder) if pair[0] == relation
    ]
    assert_same_rows(query(spark, folder), expected)


def test_audit_matches_brute_force(spark, folder):
    expected = []
    for relation, role in brute_force.ROLES.items():
        for name, body in read_input(folder, f"{relation}_files"):
            outcome, pairs = brute_force.parse_crew_file(body, role)
            counts = (
                (None, None)
                if pairs is None
                else (len(pairs), sum(None in pair for pair in pairs))
            )
            expected.append((relation, name, outcome, *counts))
    assert_same_rows(preprocessing.crew_file_audit(spark, folder), expected)


def test_key_mismatches_match_brute_force(spark, folder):
    expected = []
    for name, body in read_input(folder, "directing_files"):
        match brute_force.parse_nested_maps(body):
            case [dict(movies), dict(people)]:
                expected += [
                    (name, key, "movie", movies[key])
                    for key in movies.keys() - people.keys()
                ]
                expected += [
                    (name, key, "director", people[key])
                    for key in people.keys() - movies.keys()
                ]
    assert_same_rows(preprocessing.directing_key_mismatches(spark, folder), expected)


IDS = st.none() | st.lists(
    st.sampled_from([*"\"'\\{}[]:, _x1\né\u00a0🌙", "None", "null"]), max_size=5
).map("".join)


@st.composite
def crew_bodies(draw):
    """Generate a crew file body in any layout, optionally truncated or with one character deleted."""
    pairs = draw(st.lists(st.tuples(IDS, IDS), max_size=4))
    columns = {
        "movie": [movie for movie, _ in pairs],
        "director": [person for _, person in pairs],
    }
    maps = {
        field: dict(draw(st.permutations(list(enumerate(ids)))))
        for field, ids in columns.items()
    }
    layouts = [[dict(zip(columns, pair)) for pair in pairs], columns, maps, [maps]]
    stringified = [
        [{field: serialize(ids) for field, ids in maps.items()}]
        for serialize in (repr, json.dumps)
    ]
    document = draw(st.sampled_from(layouts + stringified))
    body = json.dumps(
        document,
        indent=draw(st.sampled_from([None, 1])),
        ensure_ascii=draw(st.booleans()),
    )
    offset = draw(st.integers(0, len(body)))
    corrupted = (
        [body[:offset]]
        if document in stringified
        else [body[:offset], body[:offset] + body[offset + 1 :]]
    )
    return draw(st.sampled_from([body, body, *corrupted]))


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(crew_bodies(), min_size=50, max_size=50))
def test_generated_files_match_brute_force(spark, bodies):
    parsed_df = parse_crew_bodies(spark, bodies)
    expected = {
        str(n): brute_force.parse_crew_file(body, "director")
        for n, body in enumerate(bodies)
    }
    assert dict(parsed_df.select("file_name", "outcome").collect()) == {
        name: result[0] for name, result in expected.items()
    }
    pairs = [
        (name, *pair) for name, (_, pairs) in expected.items() for pair in pairs or []
    ]
    assert_same_rows(json_pairs.explode_pairs(parsed_df, ("movie", "director")), pairs)


def test_large_files_are_fully_parsed_without_shuffle(spark):
    n = 60_000
    movies = {i: f"tt{i}" for i in range(n)}
    people = {i: f"nm{i}" for i in reversed(range(n))}
    stringified = json.dumps([{"movie": repr(movies), "director": json.dumps(people)}])
    duplicate_key = json.dumps({"movie": movies, "director": people}).replace(
        '{"0"', '{"5": "dropped", "0"'
    )
    pairs_df = json_pairs.explode_pairs(
        parse_crew_bodies(spark, [stringified, duplicate_key, stringified[:-99]]),
        ("movie", "director"),
    )
    assert pairs_df.filter("substr(movie, 3) = substr(director, 3)").count() == 2 * n
    assert "Exchange" not in get_final_plan(pairs_df)


def test_chunked_read_matches_whole_file_read(spark, tmp_path, set_conf):
    records = [
        {
            "movie": f'tt{n}\\"}},{{',
            "note": [{"a": "]"}, {}],
            "director": "nm}, "[: n % 6],
        }
        for n in range(30)
    ]
    large = json.dumps(records, indent=1)
    corrupted = [
        large[:-9],
        large + "]",
        large[:-1] + ",]",
        large.replace('"tt7', '7,"x":"'),
        "\ufeff" + large,
    ]
    files = [
        (f"directing-{n}.json", body)
        for n, body in enumerate([large, *corrupted, *odd_tables.CREW_BODIES])
    ]
    whole_df = crew.parse_crew_files(
        create_small_df(spark, files, FILE_SCHEMA), DIRECTING
    ).checkpoint()

    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "31",
            "spark.sql.files.openCostInBytes": "1",
            SPLIT_THRESHOLD_KEY: 0,
        }
    )
    chunks_df = crew.read_crew_files(spark, write_files(tmp_path, files), DIRECTING)
    split_df = crew.parse_crew_files(chunks_df, DIRECTING).checkpoint()
    assert_same_rows(
        *(json_pairs.audit_files(df).drop("excerpts") for df in (split_df, whole_df))
    )
    assert_same_rows(
        *(
            json_pairs.explode_pairs(df, ("movie", "director"))
            for df in (split_df, whole_df)
        )
    )
    assert (
        split_df.filter(
            "file_name = 'directing-0.json' AND outcome = 'records'"
        ).count()
        > 10
    )


def test_normalize_crew_writes_pairs_and_rejected_files_report(
    spark, odd, tmp_path, caplog
):
    files_df = crew.read_crew_files(
        spark,
        write_files(tmp_path / "raw", read_input(odd, "directing_files")),
        DIRECTING,
    )
    with caplog.at_level(logging.INFO, "featureworks"):
        stored_df = crew.normalize_crew(files_df, DIRECTING, str(tmp_path))

    assert_same_rows(
        stored_df,
        (pair[2:] for pair in brute_force.crew_pairs(odd) if pair[0] == "directing"),
    )
    rejected_df = spark.read.parquet(
        f"{tmp_path}/reports/rejected_directing_files"
    ).select("file_name", "reason")
    outcomes = {
        f"directing-{n}.json": outcome
        for n, outcome in enumerate(odd_tables.CREW_BODIES.values())
    }
    assert_same_rows(
        rejected_df,
        (file for file in outcomes.items() if file[1] not in json_pairs.LAYOUTS),
    )
    assert "Preview of directing_clean" in caplog.text and "n_rows" in caplog.text


def test_strict_mode_raises_and_preserves_existing_table(spark, tmp_path):
    valid_file = ("a.json", '[{"movie":"tt1","writer":"nm1"}]')
    crew.normalize_crew(
        create_small_df(spark, [valid_file], FILE_SCHEMA),
        WRITING,
        str(tmp_path),
        strict=True,
    )
    with pytest.raises(DataError, match="b.json +bad_json"):
        crew.normalize_crew(
            create_small_df(spark, [("b.json", "[")], FILE_SCHEMA),
            WRITING,
            str(tmp_path),
            strict=True,
        )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/writing_clean"), [("tt1", "nm1")])


def test_undecodable_value_excerpts_are_truncated_to_200_characters(spark, tmp_path):
    malformed = "{" + "x" * 300
    files_df = create_small_df(
        spark,
        [("a.json", json.dumps([{"movie": malformed, "director": "nm1"}]))],
        FILE_SCHEMA,
    )
    crew.audit_crew_files({DIRECTING: files_df}, str(tmp_path))
    report_df = spark.read.parquet(f"{tmp_path}/reports/undecodable_values")
    assert_same_rows(report_df.select("excerpt"), [(malformed[:200],), ("nm1",)])


def test_directory_without_crew_files_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match=r"writing\*.json"):
        crew.read_crew_files(spark, str(tmp_path), WRITING)
