import logging

import pyarrow.parquet as pq
import pytest

from featureworks.cli import main
from tests import brute_force
from tests.support import assert_same_rows, read_input, write_files

SMALL_FOREST_ARGS = ["--trees", "3", "--max-depth", "3"]


@pytest.fixture(autouse=True)
def restore_log_level(spark, caplog):
    caplog.set_level(logging.INFO, "featureworks")


@pytest.fixture
def raw(tiny, tmp_path):
    files = (
        file
        for table in ("title_files", "directing_files", "writing_files")
        for file in read_input(tiny, table)
    )
    return write_files(tmp_path / "raw", files)


def test_stepwise_predictions_match_full_run(spark, tiny, raw, tmp_path, caplog):
    stepwise_dir = str(tmp_path / "stepwise")
    full_run_dir = str(tmp_path / "at once")
    assert main(["preprocess", raw, stepwise_dir, "--detect-dialects"]) == 0
    assert main(["vectorize", stepwise_dir]) == 0
    assert main(["train", stepwise_dir, *SMALL_FOREST_ARGS]) == 0
    assert main(["score", stepwise_dir]) == 0
    assert main(["run", raw, full_run_dir, *SMALL_FOREST_ARGS]) == 0

    for dataset in ("validation", "test"):
        n_titles = sum(row[1] == dataset for row in brute_force.title_rows(tiny))
        assert (
            pq.read_table(f"{stepwise_dir}/{dataset}_title_features").num_rows
            == n_titles
        )
        prediction_dfs = [
            spark.read.parquet(f"{folder}/{dataset}_predictions")
            for folder in (stepwise_dir, full_run_dir)
        ]
        assert prediction_dfs[0].count() == n_titles
        assert_same_rows(*prediction_dfs)
    assert all(
        caption in caplog.text
        for caption in ("Base profile", "Crew count histograms", "Holdout scores")
    )

    # The incremental batch is synthetic.
    shard = (
        "train-later.csv",
        "tconst;label;numVotes\rnew1;yes;5\rnew2;no;7\rnew3;;9\r",
    )
    incremental_dir = write_files(
        tmp_path / "later", [shard, ("directing.json", "[]"), ("writing.json", "[]")]
    )
    assert (
        main(["evaluate", stepwise_dir, incremental_dir, str(tmp_path / "scores")]) == 0
    )
    assert (
        max(
            pq.read_table(tmp_path / "scores/reports/delivery_scores")[
                "support"
            ].to_pylist()
        )
        == 2
    )
    n_rows_before = pq.read_table(f"{stepwise_dir}/train_features_base").num_rows
    assert main(["append", stepwise_dir, incremental_dir]) == 0
    assert (
        pq.read_table(f"{stepwise_dir}/train_features_base").num_rows
        == n_rows_before + 3
    )


def test_failure_returns_exit_code_1_and_logs_reason(raw, tmp_path, caplog):
    assert main(["preprocess", raw, str(tmp_path / "output"), "--skip-normalize"]) == 1
    assert "directing_clean is absent" in caplog.text


def test_query_prints_or_writes_results(tiny, tmp_path, capsys):
    assert main(["query", "input_table_shapes", tiny]) == 0
    assert "title_revisions" in capsys.readouterr().out
    assert (
        main(
            ["query", "input_table_shapes", tiny, "--output", str(tmp_path / "shapes")]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "shapes").num_rows == 10
