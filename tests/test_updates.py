from collections import Counter

import pytest

from featureworks.errors import MissingInputError
from featureworks.operators.text import TermWeights
from featureworks.plans.crew import read_all_crew_files
from featureworks.plans.deliveries import CrewCountStore, TitleWeightStore
from featureworks.plans.revisions import RevisedTitles, batch_by_arrival
from featureworks.queries import updates
from featureworks.queries.inputs import train_titles
from featureworks.schema import FILE_SCHEMA, WRITING
from featureworks.sources.storage import create_small_df
from featureworks.sources.tables import read_credits, read_table
from tests import brute_force
from tests.support import (
    Stopped,
    assert_same_rows,
    read_input,
    fetch_sql_rows,
    stop_at_commit,
)


def test_revision_merge_is_order_independent_and_idempotent(spark, odd, tmp_path):
    table = RevisedTitles(spark, str(tmp_path))
    table.create(train_titles(spark, odd), read_credits(spark, odd))
    first, second, third = batch_by_arrival(
        read_table(spark, odd, "title_revisions"), 3
    )
    for batch in (third, first, second, first):
        table.merge(batch)

    assert_same_rows(
        table.read(), fetch_sql_rows(odd, updates.UPSERT_TITLE_REVISIONS_SQL)
    )
    assert spark.read.parquet(f"{tmp_path}/train_features_revised/commit=4").isEmpty()
    null_key_df = (
        spark.read.parquet(f"{tmp_path}/reports/revisions_without_key")
        .select("revision_id")
        .distinct()
    )
    assert_same_rows(
        null_key_df,
        fetch_sql_rows(
            odd, "SELECT DISTINCT revision_id FROM title_revisions WHERE tconst IS NULL"
        ),
    )


def test_interrupted_merge_leaves_table_unchanged(spark, odd, tmp_path):
    table = RevisedTitles(spark, str(tmp_path))
    revisions = read_table(spark, odd, "title_revisions")
    with pytest.raises(MissingInputError):
        table.merge(revisions)
    table.create(train_titles(spark, odd), read_credits(spark, odd))
    with pytest.raises(FileExistsError):
        table.create(train_titles(spark, odd), read_credits(spark, odd))
    initial_rows = table.read().collect()

    with stop_at_commit("train_features_revised", finished=False), pytest.raises(
        Stopped
    ):
        table.merge(revisions)
    assert_same_rows(table.read(), initial_rows)
    table.merge(revisions)
    assert_same_rows(
        table.read(), fetch_sql_rows(odd, updates.UPSERT_TITLE_REVISIONS_SQL)
    )


def recompute_counts(folder):
    existing_counts = Counter(
        (relation, movie)
        for relation in brute_force.ROLES
        for movie, _ in read_input(folder, relation)
    )
    added_counts = Counter(
        (relation, movie) for relation, _, movie, _ in brute_force.crew_pairs(folder)
    )
    rows = []
    for key in {movie for _, movie in existing_counts + added_counts} - {None}:
        existing, added = (
            [counts[relation, key] for relation in brute_force.ROLES]
            for counts in (existing_counts, added_counts)
        )
        action = (
            "inserted"
            if not any(existing)
            else "updated" if any(added) else "unchanged"
        )
        rows.append((key, *added, *map(sum, zip(existing, added)), action))
    return rows


def test_merged_counts_match_full_recompute(spark, folder):
    assert_same_rows(
        updates.merge_crew_delivery(spark, folder), recompute_counts(folder)
    )


def test_crew_file_is_counted_exactly_once_across_failures_and_retries(
    spark, odd, tmp_path
):
    store = CrewCountStore(spark, str(tmp_path))
    files = read_all_crew_files(spark, odd)
    store.create(read_credits(spark, odd))
    initial_rows = store.read().collect()
    with stop_at_commit("applied_files", finished=False), pytest.raises(Stopped):
        store.merge(files)
    assert_same_rows(store.read(), initial_rows)

    store.merge(files)
    assert_same_rows(
        store.merge(files).select("merge_action").distinct(), [("unchanged",)]
    )
    assert_same_rows(
        store.read(), ((row[0], *row[3:5]) for row in recompute_counts(odd))
    )


def test_rejected_crew_file_is_counted_after_repair(spark, empty, tmp_path):
    store = CrewCountStore(spark, str(tmp_path))
    store.create(read_credits(spark, empty))
    for body in ("[", '[{"movie":"tt1","writer":"nm1"}]'):
        store.merge({WRITING: create_small_df(spark, [("a.json", body)], FILE_SCHEMA)})
    assert_same_rows(store.read(), [("tt1", 0, 1)])


def test_incremental_idf_refresh_matches_full_refit(spark, folder):
    existing_titles = [row[1] for row in read_input(folder, "train_titles")]
    new_titles = [row[3] for row in brute_force.title_rows(folder) if row[1] == "train"]
    corpora = (
        create_small_df(spark, zip(texts), "text string")
        for texts in (existing_titles, existing_titles + new_titles)
    )
    before, after = (TermWeights.fit(corpus, "text") for corpus in corpora)
    columns = (before.doc_freq, after.doc_freq, before.idf, after.idf)
    expected = (
        (
            slot,
            len(existing_titles + new_titles),
            *(column[slot].item() for column in columns),
        )
        for slot in range(2000)
    )
    assert_same_rows(updates.refresh_idf_with_delivery(spark, folder), expected)


def test_reprocessing_shard_adds_no_documents(spark, odd, tmp_path):
    store = TitleWeightStore(spark, str(tmp_path))
    files = read_table(spark, odd, "title_files")
    store.create(train_titles(spark, odd))
    for batch in (files.filter("file_name = 'train-1.csv'"), files, files):
        store.refresh(batch)
    n_delivered = sum(row[1] == "train" for row in brute_force.title_rows(odd))
    assert (
        store.read().n_documents == len(read_input(odd, "train_titles")) + n_delivered
    )
