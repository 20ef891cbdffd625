"""Small test corpora. All texts, pages and benchmark items here are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featureworks.llm.queries import SCHEMAS
from featureworks.sources.storage import create_small_df


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text, seed, n_edits):
    """Return the text with random words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[], [f"x{rng.randrange(4)}"], [words[position]] * 2]
        )
    return " ".join(words)


def create_documents_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, text string")


def as_arrow(table_name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def run_sql(folder, sql):
    """Run a DuckDB query over a folder's corpus tables and return the column names and rows."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    result = connection.sql(sql)
    return result.columns, result.fetchall()


PASSAGE = generate_text("passage", 60)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "two\n\nWORDS ",
    "É é\xa0x 🌙 a\x00b \x1c\x85",
    "é é\xa0x 🌙 a\x00b \x1c\x85",
    "z" * 70_000,
    "la " * 300,
    "ha ho " * 100 + "ha ho hi " * 50,
    PASSAGE,
    PASSAGE,
    PASSAGE.upper().replace(" ", ",\t"),
    apply_random_edits(PASSAGE, 1, 1),
    f"{generate_text(1, 30)} {PASSAGE} {generate_text(2, 30)}\r\n{PASSAGE}",
    " ".join(PASSAGE.split()[:19]),
    " ".join(PASSAGE.split()[:20]),
    generate_text("long", 2_000),
    None,
]
_HTML_PAGE = "<html lang=en><p>" + "é\r\n\r\nWARC/1.1\r\n0\r\n" * 8
EDGE_CASE_TABLES = {
    "documents": [
        (7 * n - 20, text, [None, "en"][n % 2], [None, "a", "b"][n % 3])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ],
    "benchmark": [
        *((10, PASSAGE), (9, PASSAGE[:120]), (9, PASSAGE[:120])),
        *((2, "Two, words!"), (3, "?!"), (4, None), (None, "one")),
    ],
    "pages": [
        *(
            (n, "http://example.com/a b\r\nc", html)
            for n, html in enumerate([None, "", *["x" * 99, _HTML_PAGE] * 2])
        ),
        *(
            (-n, None, html)
            for n, html in enumerate(
                ["é" * 50, "é" * 50, _HTML_PAGE * 2000, _HTML_PAGE * 2000], start=1
            )
        ),
    ],
    "embeddings": [
        (1, [1.0, 0.0], 1),
        (2, [2.0, 0.0], 1),
        (3, None, 1),
        (4, [1.0, 0.0], None),
    ],
}
