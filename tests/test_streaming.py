"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import os
import random
import time

import pytest
from pyspark.errors import StreamingQueryException

from featureworks.operators.forest import ForestSettings, predict
from featureworks.operators.joins import left_join_counts
from featureworks.plans.crew import count_crew_by_title
from featureworks.plans.design_matrix import COMBINED
from featureworks.plans.titles import SHARD_PATTERN, cast_titles
from featureworks.plans.training import TrainingSet, save_model
from featureworks.queries import streams
from featureworks.queries.inputs import train_base_rows
from featureworks.schema import DIRECTING
from featureworks.sources.files import SPLIT_THRESHOLD_KEY, stream_loose_files
from featureworks.sources.json_pairs import LAYOUTS
from featureworks.sources.tables import read_credits, read_table, stream_table
from featureworks.streaming.credits import LiveBaseTable, LiveCrewCounts
from featureworks.streaming.files import CrewIngest, TitleIngest
from featureworks.streaming.revisions import (
    DailyRevisionProfile,
    LatestRevisions,
    RevisionScoring,
)
from tests import brute_force, odd_tables
from tests.support import (
    assert_same_rows,
    fetch_sql_rows,
    stop_at_commit,
    write_files,
    write_input,
)


def backdate(path, days):
    os.utime(path, (time.time() - days * 86_400,) * 2)


@pytest.fixture(autouse=True)
def few_state_partitions(set_conf):
    set_conf({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes the edge-case tables in three shuffled batches, restarting the stream for each.

    The second run fails mid-commit. The third fails just after its commit, before Spark records the batch in its
    commit log. Each batch's files are dated a month earlier than the previous batch's to simulate a backfill.
    """
    input_dir = tmp_path / "inbox"

    def run_batches(start_query, table):
        shuffled_tables = {
            name: random.Random(5).sample(rows, len(rows))
            for name, rows in odd_tables.TABLES.items()
        }
        for batch_id in range(3):
            for name, rows in shuffled_tables.items():
                backdate(
                    write_input(input_dir, name, rows[batch_id::3]), days=30 * batch_id
                )
            if batch_id:
                injected_failure = stop_at_commit(table.path, finished=batch_id == 2)
                with injected_failure, pytest.raises(
                    StreamingQueryException, match="Stopped"
                ):
                    start_query(str(input_dir)).awaitTermination()
            start_query(str(input_dir)).awaitTermination()
        assert table.last_commit() == 2

    return run_batches


def test_title_ingest_matches_batch_after_restarts(spark, odd, tmp_path, deliver):
    job = TitleIngest(spark, str(tmp_path))
    deliver(
        lambda input_dir: job.start(stream_table(spark, input_dir, "title_files")),
        job.rows,
    )
    assert_same_rows(job.rows.read(), brute_force.title_rows(odd))
    assert_same_rows(
        job.rejected_records.read().select("rejected_record"), [("2,no",), (",,,,,",)]
    )
    assert_same_rows(job.invalid_labels.read(), [("train-2.csv", "tt2", "maybe")])


def test_running_stream_picks_up_backdated_files(spark, odd, tmp_path):
    input_dir = write_files(tmp_path / "inbox", odd_tables.TITLE_FILES[:3])
    job = TitleIngest(spark, str(tmp_path))
    query = job.start(
        stream_loose_files(spark, input_dir, SHARD_PATTERN), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_files(tmp_path / "staged", odd_tables.TITLE_FILES[3:])
        for path in (tmp_path / "staged").iterdir():
            backdate(path, days=400)
            (tmp_path / "inbox" / path.name).hardlink_to(path)
        # Wait twice: the first call may return after a file listing that started before the last file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.rows.read(), brute_force.title_rows(odd))


def test_crew_ingest_matches_batch_after_restarts(spark, odd, tmp_path, deliver):
    job = CrewIngest(spark, str(tmp_path), DIRECTING)
    deliver(
        lambda input_dir: job.start(stream_table(spark, input_dir, "directing_files")),
        job.pairs,
    )
    assert_same_rows(
        job.pairs.read(),
        (pair[1:] for pair in brute_force.crew_pairs(odd) if pair[0] == "directing"),
    )
    expected_reasons = [
        (outcome,)
        for outcome in odd_tables.CREW_BODIES.values()
        if outcome not in LAYOUTS
    ]
    assert_same_rows(job.rejected_files.read().select("reason"), expected_reasons)


def test_crew_ingest_loads_small_and_large_files_and_quarantines_empty_files(
    spark, tmp_path, set_conf
):
    set_conf({SPLIT_THRESHOLD_KEY: 100})
    pair = '{"movie":"tt1","director":"nm1"}'
    job = CrewIngest(spark, str(tmp_path), DIRECTING)
    for files in (
        [("a [1]+%.json", f"[{pair}]"), ("large.json", f"[{','.join([pair] * 9)}]")],
        [("empty.json", "")],
    ):
        job.start(
            stream_loose_files(spark, write_files(tmp_path / "inbox", files), "*.json")
        ).awaitTermination()
    assert_same_rows(
        job.pairs.read().groupBy("file_name").count(),
        [("a [1]+%.json", 1), ("large.json", 9)],
    )
    assert_same_rows(
        job.rejected_files.read().drop("excerpts"), [("empty.json", "bad_json")]
    )


def test_file_streams_match_brute_force(spark, folder):
    assert_same_rows(
        streams.stream_title_files(spark, folder), brute_force.title_rows(folder)
    )
    assert_same_rows(
        streams.stream_crew_files(spark, folder), brute_force.crew_pairs(folder)
    )


def test_crew_counts_match_batch_after_restarts(spark, odd, tmp_path, deliver):
    job = LiveCrewCounts(spark, str(tmp_path))
    deliver(
        lambda input_dir: job.start(read_credits(spark, input_dir, read=stream_table)),
        job.counts,
    )
    assert_same_rows(
        job.counts.read(), fetch_sql_rows(odd, streams.STREAM_CREW_COUNTS_SQL)
    )


def test_base_table_matches_batch_after_restarts(spark, odd, tmp_path, deliver):
    job = LiveBaseTable(spark, str(tmp_path))

    def start_query(input_dir):
        return job.start(
            stream_table(spark, input_dir, "train_titles"),
            read_credits(spark, input_dir, read=stream_table),
        )

    deliver(start_query, job.rows)
    assert job.rows.read(as_of=0).count() == len(odd_tables.TABLES["train_titles"][::3])
    assert_same_rows(job.read(), fetch_sql_rows(odd, streams.STREAM_BASE_FEATURES_SQL))


def test_base_table_micro_batch_reads_input_once(spark, odd, tmp_path):
    inputs = stream_table(spark, odd, "train_titles"), read_credits(
        spark, odd, read=stream_table
    )
    query = LiveBaseTable(spark, str(tmp_path)).start(*inputs)
    query.awaitTermination()
    n_input_rows = sum(
        len(odd_tables.TABLES[name])
        for name in ("train_titles", "directing", "writing")
    )
    assert (
        sum(progress["numInputRows"] for progress in query.recentProgress)
        == n_input_rows
    )


def test_base_table_first_micro_batch_runs_no_extra_spark_jobs(spark, odd, tmp_path):
    inputs = stream_table(spark, odd, "train_titles"), read_credits(
        spark, odd, read=stream_table
    )
    query = LiveBaseTable(spark, str(tmp_path)).start(*inputs)
    query.awaitTermination()
    # One job caches the batch, two count and write the credits, and two join and write the titles.
    assert (
        0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId)))
        <= 5
    )


def test_latest_revisions_match_batch_after_restarts(spark, odd, tmp_path, deliver):
    job = LatestRevisions(spark, str(tmp_path))
    deliver(
        lambda input_dir: job.start(stream_table(spark, input_dir, "title_revisions")),
        job.titles,
    )
    assert_same_rows(
        job.titles.read(), fetch_sql_rows(odd, streams.STREAM_LATEST_REVISIONS_SQL)
    )


def test_daily_profile_matches_batch_in_non_utc_session(
    spark, odd, tmp_path, deliver, set_conf
):
    set_conf({"spark.sql.session.timeZone": "America/Los_Angeles"})
    job = DailyRevisionProfile(spark, str(tmp_path))
    deliver(
        lambda input_dir: job.start(stream_table(spark, input_dir, "title_revisions")),
        job.days,
    )
    assert_same_rows(
        job.days.read(), fetch_sql_rows(odd, streams.STREAM_DAILY_REVISION_PROFILE_SQL)
    )


def test_revisions_are_scored_exactly_once_and_match_batch(
    spark, odd, tmp_path, deliver
):
    model = TrainingSet.prepare(train_base_rows(spark, odd)).fit(
        COMBINED, ForestSettings(5, 4, max_features="0.5")
    )
    counts_df = count_crew_by_title(read_credits(spark, odd))
    job = RevisionScoring(
        spark, str(tmp_path), save_model(spark, model, f"{tmp_path}/model"), counts_df
    )
    deliver(
        lambda input_dir: job.start(stream_table(spark, input_dir, "title_revisions")),
        job.predictions,
    )

    streamed_df = job.predictions.read()
    revisions_df = left_join_counts(
        cast_titles(read_table(spark, odd, "title_revisions").distinct()),
        counts_df,
        "tconst",
    )
    assert_same_rows(
        streamed_df, predict(model, revisions_df).select(streamed_df.columns)
    )
    assert streamed_df.select("probability").distinct().count() > 1


def test_stream_leaves_session_conf_unchanged(spark, odd):
    original_conf = spark.conf.getAll
    streams.stream_crew_counts(spark, odd)
    assert spark.conf.getAll == original_conf
