import random

import numpy as np
import pytest

from featureworks.llm import jaccard_join
from featureworks.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from featureworks.sources.storage import create_small_df
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows


def generate_near_duplicates():
    """Generate clusters of texts by lightly editing earlier ones, so many pairs are near the similarity threshold."""
    rng = random.Random(0)
    texts = [
        generate_text(cluster, 25 + 20 * cluster, vocabulary=12) for cluster in range(8)
    ]
    for seed in range(320):
        texts.append(apply_random_edits(rng.choice(texts), seed, rng.randrange(4)))
    texts += EDGE_CASE_TEXTS[:12]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(("percent", "shingle_words"), [(80, 5), (55, 3)])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(
    spark, percent, shingle_words
):
    texts = generate_near_duplicates()
    shingle_sets = {
        doc_id: brute_force.shingle_set(texts[doc_id], shingle_words)
        for doc_id in sorted(texts, reverse=True)
    }
    canonical_ids = {
        shingles: doc_id for doc_id, shingles in shingle_sets.items() if shingles
    }
    join = JaccardJoin(
        percent / 100, shingle_words, verify_cost=0.3, block_bytes=50_000
    )
    pairs_df, duplicates_df = similar_pairs(
        create_documents_df(spark, texts.items()), join=join
    )

    assert_same_rows(
        pairs_df,
        brute_force.similar_pairs(
            {doc_id: shingles for shingles, doc_id in canonical_ids.items()}, percent
        ),
    )
    assert_same_rows(
        duplicates_df,
        (
            (doc_id, canonical_ids[shingles])
            for doc_id, shingles in shingle_sets.items()
            if shingles and canonical_ids[shingles] != doc_id
        ),
    )


def test_groups_match_brute_force(spark):
    texts = generate_near_duplicates()
    shingle_sets = {
        doc_id: brute_force.shingle_set(text) for doc_id, text in texts.items()
    }
    component_ids = brute_force.connected_components(
        shingle_sets, brute_force.similar_pairs(shingle_sets, 80)
    )
    groups_df = near_duplicate_groups(
        create_documents_df(spark, texts.items()), join=JaccardJoin(block_bytes=50_000)
    )
    assert_same_rows(
        groups_df,
        (
            (doc_id, len(shingles), component_ids[doc_id])
            for doc_id, shingles in shingle_sets.items()
        ),
    )


def test_prefix_is_extended_only_when_cost_is_low():
    join = JaccardJoin()
    assert join.choose_matches(np.full(500, 40), least_overlap=400) == join.max_matches
    assert (
        join.choose_matches(np.repeat([2, 100_000], [103, 397]), least_overlap=400) == 3
    )
    assert join.choose_matches(np.full(1, 40), least_overlap=1) == 1


def test_verified_pair_count_is_linear_in_cluster_size(spark, monkeypatch):
    candidate_dfs = []
    original_verify = jaccard_join._verify
    monkeypatch.setattr(
        jaccard_join,
        "_verify",
        lambda pairs_df, *args: candidate_dfs.append(pairs_df)
        or original_verify(pairs_df, *args),
    )
    texts = [
        f"{apply_random_edits(generate_text(0, 300), seed, 1)} end{seed}"
        for seed in range(1500)
    ]
    groups_df = near_duplicate_groups(create_documents_df(spark, enumerate(texts)))
    assert_same_rows(groups_df.groupBy("component_id").count(), [(0, 1500)])
    assert sum(pairs_df.count() for pairs_df in candidate_dfs) < 3 * len(texts)


def test_deduplicates_identical_rows_and_rows_with_null_ids(spark):
    long_text = generate_text(0, 300_000)
    short_text = generate_text(1, 50)
    prefix_text = generate_text(0, 200_000)
    rows = [
        (5, long_text, "x"),
        (5, long_text, "x"),
        (9, long_text, "y"),
        (None, long_text, "z"),
        (None, short_text, "z"),
        (None, short_text, "z"),
    ]
    rows += [(2, prefix_text, None), (2, None, None), (3, None, None), (4, None, None)]
    deduplicated_df = drop_near_duplicates(
        create_small_df(spark, rows, "doc_id bigint, text string, rank string")
    )
    assert_same_rows(
        deduplicated_df,
        [
            (5, long_text, "x"),
            (None, short_text, "z"),
            (2, prefix_text, None),
            (3, None, None),
            (4, None, None),
        ],
    )
