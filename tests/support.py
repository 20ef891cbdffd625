"""Test helpers for building inputs and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featureworks.schema import INPUT_SCHEMAS
from featureworks.sources.commits import CommitTable


def write_input(folder: Path, table_name: str, rows: Iterable[Sequence]) -> Path:
    """Add one Parquet file to an input table, and return its path."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path = table_dir / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return path


def read_input(folder: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    ]


def write_files(folder: Path, files: Iterable[tuple[str, str]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, body in files:
        (folder / name).write_bytes(body.encode())
    return str(folder)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over views of a folder's input tables."""
    connection = duckdb.connect()
    for table_name in INPUT_SCHEMAS:
        path = Path(folder, f"{table_name}.parquet")
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in run_sql(folder, sql).columns)))


def get_final_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final adaptive query execution (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return its scan's output row count. The plan must have one scan and no shuffle."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_at_commit(path_ending: str, finished: bool) -> Iterator[None]:
    """Simulate a job crash on a commit to the table whose path ends with ``path_ending``.

    If ``finished``, the commit completes first. Otherwise, its files are left without a ``_SUCCESS`` marker.
    """
    original_commit = CommitTable.commit

    def commit_and_stop(
        table: CommitTable, df: DataFrame, commit_number: int
    ) -> DataFrame:
        committed_df = original_commit(table, df, commit_number)
        if not table.path.endswith(path_ending):
            return committed_df
        if not finished:
            Path(table.path, f"commit={commit_number}", "_SUCCESS").unlink()
        raise Stopped

    with patch.object(CommitTable, "commit", commit_and_stop):
        yield


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert both inputs have the same rows, including duplicates, in any order. Floats are compared with a tolerance."""
    left, right = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left_row, right_row in zip(left, right):
        assert len(left_row) == len(right_row) and all(
            map(_values_match, left_row, right_row)
        ), f"{left_row} != {right_row}"
    assert len(left) == len(right)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: tuple) -> tuple:
    exact_reprs = [
        None if isinstance(value, float) and math.isfinite(value) else repr(value)
        for value in row
    ]
    return repr(exact_reprs), [
        round(value, 6)
        for value, value_repr in zip(row, exact_reprs)
        if value_repr is None
    ]
