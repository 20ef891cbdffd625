import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureworks.llm.substring_dedup import recompress, remove_repeats
from featureworks.llm.words import span_mask, mix64
from featureworks.sources.storage import create_small_df
from tests.llm import brute_force
from tests.llm.corpus import (
    PASSAGE,
    create_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows, get_final_plan

MOTIF = st.lists(st.integers(1, 4), min_size=1, max_size=3)
TOKENS = st.lists(MOTIF | MOTIF.map(lambda motif: motif * 3))


def get_passage_symbols(prefix, passage, suffix):
    tokens = mix64(np.array([*prefix, *passage, *suffix], np.uint64))
    symbols = (symbol for level in recompress(tokens, 20) for symbol in zip(*level))
    shifted_symbols = {
        (symbol_id, *(int(position) - len(prefix) for position in positions))
        for symbol_id, *positions in symbols
    }
    return {
        symbol
        for symbol in shifted_symbols
        if symbol[3] >= 0 and symbol[4] <= len(passage)
    }


@given(TOKENS, TOKENS, TOKENS)
@settings(deadline=None, max_examples=300)
def test_interior_symbols_are_independent_of_context(prefix, passage, suffix):
    prefix, passage, suffix = (sum(motifs, []) for motifs in (prefix, passage, suffix))
    assert get_passage_symbols(prefix, passage, suffix) == get_passage_symbols(
        [], passage, []
    )


def test_small_symbol_set_covers_most_windows():
    levels = list(recompress(mix64(np.arange(50_000, dtype=np.uint64)), 20))
    low, high = (
        np.concatenate([getattr(level, bound) for level in levels])
        for bound in ("low", "high")
    )
    assert len(low) < 50_000 / 3 and span_mask(50_000, high - 20, low + 1).mean() > 0.95


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(20, 5000), (20, 2), (7, 4), (50, 3), (1, 9000)]
)
def test_span_removal_matches_brute_force(spark, window, vocabulary):
    rng, texts = random.Random(window), []
    for seed in range(150):
        duplicate_span = rng.choice(texts or [PASSAGE]).split()[rng.randrange(40) :][
            : rng.randrange(15, 120)
        ]
        words = [
            generate_text(seed, 60, vocabulary),
            *duplicate_span,
            generate_text(-seed, 30, vocabulary),
        ]
        texts.append(apply_random_edits(" ".join(words), seed, 1))
    docs_df = create_documents_df(spark, rng.sample(list(enumerate(texts)), len(texts)))
    result_rows = remove_repeats(docs_df, window=window, block_bytes=25_000).collect()

    actual = (
        (row.doc_id, brute_force.words_of(row.kept_text), row.n_words - row.n_removed)
        for row in result_rows
    )
    assert_same_rows(
        actual,
        (
            (doc_id, retained_words, len(retained_words))
            for doc_id, retained_words in enumerate(
                brute_force.remove_duplicate_spans(texts, window)
            )
        ),
    )
    assert all(
        sum(span.end - span.start for span in row.removed) == row.n_removed
        for row in result_rows
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (None, f"so\n{PASSAGE} on", 1, "a"),
        (3, PASSAGE, 1, "b"),
        (3, PASSAGE, 1, "b"),
        (4, None, 1, None),
    ]
    result_df = remove_repeats(
        create_small_df(
            spark, rows, "doc_id bigint, text string, n_words int, block string"
        )
    )
    assert result_df.columns == [
        "doc_id",
        "block",
        "kept_text",
        "n_words",
        "n_removed",
        "removed",
    ]
    expected = [
        (None, "a", "so\non", 62, 60),
        (3, "b", PASSAGE, 60, 0),
        (3, "b", "", 60, 60),
        (4, None, None, 0, 0),
    ]
    assert_same_rows(result_df.drop("removed"), expected)


def test_long_text_is_deduplicated_without_truncation(spark):
    long_text = generate_text("long", 300_000)
    result_df = remove_repeats(
        create_documents_df(
            spark, [(1, f"{long_text} {PASSAGE}"), (2, f"{PASSAGE} new {long_text}")]
        )
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_removed"),
        [(1, 300_060, 0), (2, 300_061, 300_060)],
    )


def test_preserves_passthrough_columns_of_any_type(spark, set_conf):
    set_conf({"spark.sql.session.timeZone": "Asia/Tokyo"})
    timestamp_expr = "timestamp '2025-01-02 03:04:05'"
    passthrough_exprs = (
        timestamp_expr,
        f"struct({timestamp_expr}, NULL, array(1))",
        "map('a', array(1.5))",
        "X'00FF'",
        "NULL",
        "INTERVAL 1 DAY",
    )
    docs_df = create_documents_df(spark, [(1, "a")]).selectExpr("*", *passthrough_exprs)
    assert_same_rows(
        (row[:7] for row in remove_repeats(docs_df).collect()), docs_df.drop("text")
    )


def test_all_three_passes_reuse_one_text_shuffle(spark, supplied):
    result_df = remove_repeats(spark.read.parquet(f"{supplied}/documents.parquet"))
    result_df.collect()
    assert get_final_plan(result_df).split("Initial Plan")[0].count("FileScan") == 1
