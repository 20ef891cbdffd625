import pyarrow.parquet as pq
import pytest

from featureworks.llm.queries import SCHEMAS
from tests.llm import corpus


def write_tables(folder, tables):
    for name in SCHEMAS:
        pq.write_table(
            corpus.as_arrow(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd-corpus"), corpus.EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(params=["supplied", "odd_corpus", "empty_corpus"])
def corpus_folder(request):
    """Parametrize a test over the supplied, edge-case and empty corpus folders."""
    return request.getfixturevalue(request.param)
