import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from featureworks.llm.lm_scoring import score_documents
from featureworks.sources.storage import create_small_df
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_same_rows


@pytest.mark.parametrize(("order", "learn_every"), [(3, 1), (1, 1), (5, 2)])
def test_scores_match_brute_force(spark, order, learn_every):
    texts = [
        generate_text(seed, seed, vocabulary=9) for seed in range(60)
    ] + EDGE_CASE_TEXTS[:-2]
    doc_ngram_counts = [
        (
            brute_force.count_ngrams(text, order)
            if doc_id % learn_every == 0
            else Counter()
        )
        for doc_id, text in enumerate(texts)
    ]
    corpus_ngram_counts = sum(doc_ngram_counts, Counter())
    is_training_doc = F.col("doc_id") % learn_every == 0
    scores_df = score_documents(
        create_documents_df(spark, enumerate(texts)),
        order=order,
        learn_from=is_training_doc,
        block_bytes=25_000,
    )
    expected = (
        (
            doc_id,
            brute_force.backoff_score(
                text, corpus_ngram_counts - doc_ngram_counts[doc_id], order
            ),
        )
        for doc_id, text in enumerate(texts)
    )
    assert_same_rows(scores_df.select("doc_id", "log10_score"), expected)


def test_score_matches_manual_calculation(spark):
    rows = [
        (1, "a b c b x", 0),
        (None, "A b c", 0),
        (None, "A b c", 0),
        (4, "c b", 0),
        (5, None, 0),
    ]
    scores_df = score_documents(
        create_small_df(spark, rows, "doc_id bigint, text string, perplexity int")
    )
    scores_by_id = {row.doc_id: row for row in scores_df.collect()}
    expected_score = (2 / 8) * (2 / 2) * (2 / 2) * (0.4 * 1 / 3) * (0.4**3 / 8)
    assert scores_by_id[1].perplexity == pytest.approx(
        expected_score ** (-1 / 5)
    ) and scores_by_id[1].words_by_order == [1, 1, 2, 1]
    assert scores_by_id[5] == (5, 0, 0.0, None, [0, 0, 0, 0])


def test_shuffled_text_has_higher_perplexity(spark):
    rng = random.Random(0)
    phrases = [generate_text(seed, 6, vocabulary=200) for seed in range(40)]
    texts = [" ".join(rng.choices(phrases, k=10)) for _ in range(50)]
    shuffled_text = " ".join(rng.sample(texts[0].split(), 60))
    *original_rows, shuffled_row = (
        score_documents(create_documents_df(spark, enumerate([*texts, shuffled_text])))
        .orderBy("doc_id")
        .collect()
    )
    assert shuffled_row.perplexity > 10 * max(row.perplexity for row in original_rows)
