import pytest

from featureworks.sources.commits import CommitTable, merge_latest_by, merge_sum_by
from featureworks.sources.storage import create_small_df
from tests.support import assert_same_rows

SCHEMA = "key string, amount bigint"


@pytest.mark.parametrize(
    ("merge", "combine"), [(merge_sum_by("key"), sum), (merge_latest_by("key"), max)]
)
def test_read_merges_commits_starting_from_latest_snapshot(
    spark, tmp_path, merge, combine
):
    table = CommitTable(spark, str(tmp_path), SCHEMA, merge, snapshot_every=3)
    assert table.last_commit() == -1 and table.read().isEmpty()
    for commit_number in range(5):
        table.commit(
            create_small_df(
                spark, [("every", commit_number), (f"only {commit_number}", 7)], SCHEMA
            ),
            commit_number,
        )

    for as_of in (1, 2, 4):
        expected = [
            ("every", combine(range(as_of + 1))),
            *((f"only {commit_number}", 7) for commit_number in range(as_of + 1)),
        ]
        assert_same_rows(table.read(as_of=as_of), expected)
    assert_same_rows(
        table.read(narrow=lambda df: df.filter("key = 'only 1'")), [("only 1", 7)]
    )
    scanned_dirs = {
        path.removeprefix(f"file://{tmp_path}/").rsplit("/", 1)[0]
        for path in table.read().inputFiles()
    }
    assert scanned_dirs == {"_snapshots/commit=2", "commit=3", "commit=4"}


def test_incomplete_commit_is_ignored_and_can_be_retried(spark, tmp_path):
    table = CommitTable(spark, str(tmp_path), SCHEMA)
    table.commit(create_small_df(spark, [("kept", 1)], SCHEMA), 0)
    table.commit(create_small_df(spark, [("half written", 1)], SCHEMA), 1)
    (tmp_path / "commit=1" / "_SUCCESS").unlink()
    assert table.last_commit() == 0
    assert_same_rows(table.read(), [("kept", 1)])

    table.commit(create_small_df(spark, [("whole", 1)], SCHEMA), 1)
    assert_same_rows(table.read(), [("kept", 1), ("whole", 1)])


def test_large_commit_triggers_snapshot_but_small_commits_do_not(spark, tmp_path):
    table = CommitTable(
        spark, str(tmp_path), SCHEMA, merge_sum_by("key"), snapshot_every=2
    )
    large_df = spark.range(40_000).selectExpr("md5(string(id)) AS key", "id AS amount")
    for commit_number, df in enumerate(
        [large_df, *[create_small_df(spark, [("tiny", 1)], SCHEMA)] * 20]
    ):
        table.commit(df, commit_number)
    assert not (tmp_path / "_snapshots").exists()

    for commit_number in (21, 22):
        table.commit(large_df, commit_number)
    assert (tmp_path / "_snapshots" / "commit=21").exists()
    assert_same_rows(table.read().filter("key = 'tiny'"), [("tiny", 20)])
