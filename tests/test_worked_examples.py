"""Test feature queries against hand-computed results for a synthetic catalogue of five titles."""

from datetime import datetime
from math import log, nan, sqrt

import pytest
from pyspark.ml.feature import HashingTF

from featureworks.queries import features
from tests.support import assert_same_rows, write_input

MORNING = datetime(2025, 1, 1, 10)
MIDNIGHT = datetime(2025, 1, 2)
TABLES = {
    "train_titles": [
        ("a", "Fox fox", None, "1987", "\\N", "90", "10", "yes", "s1"),
        ("a", "Fox fox", None, "1987.0", "\\N", "90", "30", "n", "s1"),
        ("b", "Owl", "owl", "1999", "2001", "-nan", "1,000", "t", "s2"),
        (None, None, None, None, None, "30", "20", "maybe", "s2"),
    ],
    "validation_titles": [("b", "Elk", None, "1999", None, "61", "5")],
    "test_titles": [],
    "directing": [("a", "p"), ("a", "p"), ("b", "\\N"), ("z", "p"), (None, "q")],
    "writing": [("a", "w"), ("b", "w"), ("b", None)],
    "title_revisions": [
        (1, MORNING, MORNING, "a", "Old", None, "2000", None, "100", "1", "t"),
        *[
            (
                2,
                MORNING,
                datetime(2025, 1, 2, 11),
                "a",
                "New",
                None,
                None,
                None,
                "NaN",
                None,
                "f",
            )
        ]
        * 2,
        (3, None, MIDNIGHT, "z", "Zed", None, "2001", None, "50", "2", None),
        (
            4,
            MIDNIGHT,
            datetime(2025, 1, 3),
            None,
            None,
            None,
            None,
            None,
            "60",
            None,
            None,
        ),
    ],
}

FOX_ROWS = [
    ("a", "Fox fox", None, 1987.0, None, 90.0, 10.0, True, 2, 1),
    ("a", "Fox fox", None, 1987.0, None, 90.0, 30.0, False, 2, 1),
]
OWL_ROW = ("b", "Owl", "owl", 1999.0, 2001.0, nan, None, True, 1, 2)
NULL_KEY_ROW = (None, None, None, None, None, 30.0, 20.0, None, 0, 0)
NEW = ("a", "New", None, None, None, nan, None, False)
ZED = ("z", "Zed", None, 2001.0, None, 50.0, 2.0, None)


@pytest.fixture(scope="module")
def catalogue(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("catalogue")
    for name, rows in TABLES.items():
        write_input(folder, name, rows)
    return str(folder)


@pytest.fixture(scope="module")
def slot(spark):
    return HashingTF(numFeatures=2000).indexOf


def test_vocabulary_and_hash_collisions(spark, catalogue, slot):
    counts = {"fox": (4, 2, 1, 1), "owl": (1, 1, 1, 0), "": (1, 1, 0, 0)}
    vocabulary = [(term, slot(term), *counts[term]) for term in counts]
    assert_same_rows(features.title_vocabulary(spark, catalogue), vocabulary)
    train_slot_rows = [
        (slot(term), 1, counts[term][0], term, 1.0, 0) for term in counts
    ]
    assert_same_rows(
        features.slot_collision_report(spark, catalogue),
        [*train_slot_rows, (slot("elk"), 0, 0, None, None, 1)],
    )


def test_design_matrix_combines_numeric_and_tfidf_features(spark, catalogue, slot):
    vectors = [
        (
            "a",
            1,
            [-sqrt(1 / 3), 0.0, sqrt(1 / 3), -sqrt(2), 3 / sqrt(11), 0.0],
            "fox",
            2 * log(5 / 3),
        ),
        (
            "a",
            0,
            [-sqrt(1 / 3), 0.0, sqrt(1 / 3), sqrt(2), 3 / sqrt(11), 0.0],
            "fox",
            2 * log(5 / 3),
        ),
        (
            "b",
            1,
            [sqrt(3), 0.0, sqrt(1 / 3), 0.0, -1 / sqrt(11), sqrt(2)],
            "owl",
            log(5 / 2),
        ),
    ]
    expected = [
        (key, label, *entry)
        for key, label, numeric_features, term, tfidf in vectors
        for entry in [*enumerate(numeric_features), (6 + slot(term), tfidf)]
    ]
    assert_same_rows(features.combined_design_matrix(spark, catalogue), expected)
