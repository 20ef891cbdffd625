"""Tests that every ingestion path loads shards in unknown CSV dialects and that each job writes its reports."""

import logging
from collections import Counter

from featureworks.plans import base_features, crew, title_text
from featureworks.plans.deliveries import TitleWeightStore
from featureworks.plans.titles import read_title_files
from featureworks.queries import updates
from featureworks.queries.inputs import (
    ALL_BASE_ROWS_SQL,
    all_base_rows,
    all_titles,
    train_titles,
)
from featureworks.schema import DATASETS, WRITING
from featureworks.sources.tables import (
    read_credits,
    read_raw_titles,
    read_table,
    stream_table,
)
from featureworks.streaming.files import TitleIngest
from tests import brute_force, odd_tables
from tests.support import assert_same_rows, read_input, fetch_sql_rows, write_files

PARTNER_FILES_DIR = "partner_title_files"


def get_appended_rows(folder):
    counts = [
        Counter(key for key, _ in read_input(folder, name) if key is not None)
        for name in brute_force.ROLES
    ]
    delivered = [
        (*row, *(count[row[2]] for count in counts))
        for row in brute_force.title_rows(folder, PARTNER_FILES_DIR)
    ]
    return [
        (None, *row) for row in fetch_sql_rows(folder, ALL_BASE_ROWS_SQL)
    ] + delivered


def test_appended_delivery_matches_brute_force(spark, folder):
    assert_same_rows(
        updates.append_title_delivery(spark, folder), get_appended_rows(folder)
    )


def test_append_is_idempotent_for_redelivered_files(spark, odd, tmp_path):
    output_dir = str(tmp_path / "output")
    credits = read_credits(spark, odd)
    base_features.build_base_tables(read_raw_titles(spark, odd), credits, output_dir)
    for files in (odd_tables.PARTNER_FILES[:1], odd_tables.PARTNER_FILES):
        shards_df = read_title_files(spark, write_files(tmp_path / "inbox", files))
        stored_df = base_features.append_delivery(shards_df, credits, output_dir)
    assert_same_rows(stored_df, get_appended_rows(odd))
    rejected_df = spark.read.parquet(
        f"{output_dir}/latest_delivery/reports/rejected_records"
    )
    assert_same_rows(rejected_df.select("rejected_record"), [("short",)])


def test_title_stream_and_weight_refresh_accept_any_csv_dialect(spark, odd, tmp_path):
    job = TitleIngest(spark, str(tmp_path))
    job.start(stream_table(spark, odd, PARTNER_FILES_DIR)).awaitTermination()
    assert_same_rows(job.rows.read(), brute_force.title_rows(odd, PARTNER_FILES_DIR))
    assert_same_rows(job.unmatched_headers.read(), [("test_hidden-p.csv", ["remark"])])

    weight_store = TitleWeightStore(spark, str(tmp_path))
    weight_store.create(train_titles(spark, odd).limit(0))
    weight_store.refresh(read_table(spark, odd, PARTNER_FILES_DIR))
    assert (weight_store.read().n_documents, weight_store.read().doc_freq.sum()) == (
        2,
        3,
    )


def test_row_counts_and_previews_are_written_with_logging_disabled(
    spark, odd, tmp_path, caplog
):
    caplog.set_level(logging.ERROR, "featureworks")
    pairs_df = crew.normalize_crew(
        crew.read_crew_files(spark, odd, WRITING), WRITING, str(tmp_path)
    )
    base_features.profile_base(all_base_rows(spark, odd), str(tmp_path))
    title_text.build_title_vectors(all_titles(spark, odd), str(tmp_path))

    def read_report(name):
        return spark.read.parquet(f"{tmp_path}/reports/{name}")

    assert_same_rows(
        read_report("writing_clean_row_counts"), [("writing_clean", pairs_df.count())]
    )
    expected_counts = (
        (name, len(odd_tables.TABLES[f"{name}_titles"])) for name in DATASETS
    )
    assert_same_rows(read_report("title_features_row_counts"), expected_counts)
    for name in ("writing_clean", "train_features_base", "title_features"):
        assert read_report(f"{name}_preview").count() == 5
    assert "title_tfidf" in read_report("title_features_preview").columns
