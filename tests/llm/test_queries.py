import pytest

from featureworks.llm import queries
from tests.llm.corpus import run_sql
from tests.support import assert_same_rows, read_input

QUERIES_WITH_SQL = [
    name.removesuffix("_SQL").lower() for name in vars(queries) if name.endswith("_SQL")
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, corpus_folder, name):
    expected_columns, expected_rows = run_sql(
        corpus_folder, getattr(queries, f"{name.upper()}_SQL")
    )
    result_df = getattr(queries, name)(spark, corpus_folder)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize(
    ("query", "ids"),
    [
        (queries.corpus_languages, {"documents": "doc_id", "pages": "page_id"}),
        (queries.near_duplicate_embeddings, {"embeddings": "vec_id"}),
        (queries.document_perplexities, {"documents": "doc_id"}),
        (queries.document_licenses, {"documents": "doc_id"}),
    ],
)
def test_query_returns_one_result_per_input_row(spark, request, tables, query, ids):
    folder = request.getfixturevalue(tables)
    result_rows = query(spark, folder).collect()
    for table, id_column in ids.items():
        result_ids = [
            row[id_column] for row in result_rows if row[id_column] is not None
        ]
        assert sorted(result_ids) == sorted(row[0] for row in read_input(folder, table))
