"""Pure Python reference implementations of jobs that SQL cannot express, using standard library parsers."""

import ast
import csv
import io
import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from contextlib import suppress
from fnmatch import fnmatchcase
from statistics import fmean

from tests.support import read_input

HEADER = [
    "tconst",
    "primaryTitle",
    "originalTitle",
    "startYear",
    "endYear",
    "runtimeMinutes",
    "numVotes",
    "label",
]
PATTERNS = {
    "train": "train-*.csv",
    "validation": "validation_hidden*.csv",
    "test": "test_hidden*.csv",
}
ROLES = {"directing": "director", "writing": "writer"}
WHITESPACE = " \t\n\v\f\r"


def number(text: str | None) -> float | None:
    text = (text or "").strip(WHITESPACE)
    pattern = r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)"
    return float(text) if re.fullmatch(pattern, text, re.A | re.I) else None


def label(text: str | None) -> bool | None:
    token = (text or "").strip(WHITESPACE).lower()
    return (
        True
        if token in ("true", "t", "yes", "y", "1")
        else False if token in ("false", "f", "no", "n", "0") else None
    )


def parse_csv_any_dialect(body: str) -> list[list[str]]:
    """Parse CSV with the header's most frequent delimiter and the quote character giving the shortest strict parse."""
    delimiter = max(",;\t|", key=re.search(r"[^\r\n]+|$", body)[0].count)
    candidates = []
    for quote in "\"'":
        with suppress(csv.Error):
            reader = csv.reader(
                io.StringIO(body, newline=""),
                delimiter=delimiter,
                quotechar=quote,
                strict=True,
            )
            candidates.append(list(reader))
    return min(
        candidates, key=lambda records: len("\r\n".join(map(delimiter.join, records)))
    )


def shards(
    folder: str, table: str = "title_files"
) -> Iterable[tuple[str, str, list[str], list[list[str]]]]:
    """Yield each title shard's name, dataset, lowercase header and records. Only partner shards vary in dialect."""
    for name, body in read_input(folder, table):
        for dataset, pattern in PATTERNS.items():
            if fnmatchcase(name, pattern):
                default_reader = csv.reader(
                    io.StringIO(body.removeprefix("\ufeff"), newline="")
                )
                records = list(
                    filter(
                        None,
                        (
                            default_reader
                            if table == "title_files"
                            else parse_csv_any_dialect(body)
                        ),
                    )
                )
                yield name, dataset, [
                    field.lower() for field in (records or [[]])[0]
                ], records[1:]


def title_rows(folder: str, table: str = "title_files") -> list[tuple]:
    """Return the file name, dataset and typed columns of each accepted record."""
    rows = []
    for name, dataset, header, records in shards(folder, table):
        for record in records:
            if len(record) == len(header):
                fields = [
                    dict(zip(header, record)).get(column.lower()) or None
                    for column in HEADER
                ]
                parsed_label = label(fields[7]) if dataset == "train" else None
                rows.append(
                    (
                        name,
                        dataset,
                        *fields[:3],
                        *map(number, fields[3:7]),
                        parsed_label,
                    )
                )
    return rows


def as_dictionary(value: object) -> dict | None:
    for parse in (json.loads, ast.literal_eval) if isinstance(value, str) else ():
        try:
            value = parse(value.strip(WHITESPACE))
            break
        except (ValueError, SyntaxError):
            continue
    return (
        {str(key): entry for key, entry in value.items()}
        if isinstance(value, dict)
        else None
    )


def parse_nested_maps(body: str) -> list[dict | None] | None:
    """Return the movie and director dictionaries of a nested directing file, or None if it is not nested."""
    try:
        document = json.loads(body)
    except ValueError:
        return None
    match document:
        case [{"movie": dict() | str() as movie} as record] if (
            str(movie).lstrip(WHITESPACE).startswith("{")
        ):
            return [as_dictionary(movie), as_dictionary(record.get("director"))]
    return None


def parse_crew_file(body: str, role: str) -> tuple[str, list[tuple] | None]:
    """Return a crew file's layout and pairs, or its rejection reason and None."""
    try:
        document = json.loads(body)
    except ValueError:
        return "bad_json", None
    outcome, pairs = _parse_layout(
        document, role, parse_nested_maps(body) if role == "director" else None
    )
    if pairs and not all(
        isinstance(value, str | None) for pair in pairs for value in pair
    ):
        return "unknown_layout", None
    return outcome, pairs


def _parse_layout(
    document: object, role: str, nested_maps: list | None
) -> tuple[str, list[tuple] | None]:
    if nested_maps:
        movies, people = nested_maps
        if movies is None or people is None:
            return "bad_dictionary", None
        if movies.keys() != people.keys():
            return "key_mismatch", None
        return "nested", [(movies[key], people[key]) for key in movies]
    if isinstance(document, dict):
        match document.get("movie"), document.get(role):
            case dict(movies), dict(people):
                return "column_maps", [
                    (movies.get(key), people.get(key)) for key in movies | people
                ]
            case list(movies), list(people) if len(movies) == len(people):
                return "column_arrays", list(zip(movies, people))
            case list(), list():
                return "length_mismatch", None
    if isinstance(document, list) and all(
        isinstance(record, dict) for record in document
    ):
        if {"movie", role} <= {field for record in document for field in record}:
            return "records", [
                (record.get("movie"), record.get(role)) for record in document
            ]
    return "unknown_layout", None


def crew_pairs(folder: str) -> list[tuple]:
    """Return the relation, file name, title id and person id of each pair in the accepted files."""
    return [
        (relation, name, *pair)
        for relation, role in ROLES.items()
        for name, body in read_input(folder, f"{relation}_files")
        for pair in parse_crew_file(body, role)[1] or []
    ]


def delivered_base_rows(folder: str) -> list[tuple]:
    counts = Counter(
        (relation, key) for relation, _, key, _ in crew_pairs(folder) if key is not None
    )
    return [
        (*row[1:], counts["directing", row[2]], counts["writing", row[2]])
        for row in title_rows(folder)
    ]


def read_credit_edges(folder: str) -> set[tuple[str, str]]:
    credits = read_input(folder, "directing") + read_input(folder, "writing")
    return {
        (movie, person)
        for movie, person in credits
        if movie is not None and person not in (None, "\\N")
    }


def _build_adjacency(edges: Iterable[tuple[str, str]]) -> tuple[dict, dict]:
    people_by_title = defaultdict(set)
    titles_by_person = defaultdict(set)
    for title, person in edges:
        people_by_title[title].add(person)
        titles_by_person[person].add(title)
    return people_by_title, titles_by_person


def connected_components(edges: Iterable[tuple[str, str]]) -> list[tuple]:
    people_by_title, titles_by_person = _build_adjacency(edges)
    rows = {}
    for start in people_by_title:
        if start in rows:
            continue
        titles, people, frontier = {start}, set(), [start]
        while frontier:
            for person in people_by_title[frontier.pop()] - people:
                people.add(person)
                frontier += titles_by_person[person] - titles
                titles |= titles_by_person[person]
        component = (min(titles), len(titles), len(people))
        rows.update({title: (title, *component) for title in titles})
    return list(rows.values())


def propagate_labels(folder: str) -> list[tuple]:
    people_by_title, titles_by_person = _build_adjacency(read_credit_edges(folder))
    labels_by_title = defaultdict(list)
    for key, *_, text, _ in read_input(folder, "train_titles"):
        if label(text) is not None:
            labels_by_title[key].append(label(text))
    seeds = {key: fmean(labels) for key, labels in labels_by_title.items()}
    scores = dict.fromkeys(people_by_title, 0.5) | seeds
    for _ in range(10):
        person_scores = {
            person: fmean(scores[title] for title in titles)
            for person, titles in titles_by_person.items()
        }
        scores = {
            title: fmean(person_scores[person] for person in people)
            for title, people in people_by_title.items()
        } | seeds
    holdout_ids = {
        row[0]
        for name in ("validation_titles", "test_titles")
        for row in read_input(folder, name)
    } - {None}
    return [
        (key, key in seeds, len(people_by_title.get(key, ())), scores.get(key, 0.5))
        for key in holdout_ids
    ]
