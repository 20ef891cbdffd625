import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureworks.llm import blocks, frames
from featureworks.llm.components import find_connected_components
from featureworks.llm.words import ALPHANUMERIC, WHITESPACE_DELIMITED, Words
from featureworks.sources.storage import create_small_df
from tests.llm.brute_force import connected_components
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows

TEXTS = st.lists(
    st.none() | st.text("ab AÉé🌙,\t\n\x00\x85", max_size=150), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_hashes_match_regex_tokenization(texts):
    for rule, pattern, normalize in (
        (WHITESPACE_DELIMITED, rb"\S+", bytes),
        (ALPHANUMERIC, rb"[0-9a-z\x80-\xff]+", bytes.lower),
    ):
        expected = [
            re.findall(pattern, normalize((text or "").encode())) for text in texts
        ]
        words = Words.split(pa.array(["sliced off", *texts])[1:], rule)
        flattened = [word for doc_words in expected for word in doc_words]
        assert (
            words.counts().tolist() == list(map(len, expected))
            and words.strings().to_pylist() == flattened
        )
        assert (
            len(set(zip(flattened, words.hashes())))
            == len(set(flattened))
            == len(set(words.hashes()))
        )


def test_long_word_hash_depends_on_every_byte():
    texts = [
        "x" * prefix_len + "y" + "x" * suffix_len
        for prefix_len in range(80)
        for suffix_len in range(0, 80, 7)
    ]
    assert len(set(Words.split(pa.array(texts), WHITESPACE_DELIMITED).hashes())) == len(
        texts
    )


def test_removing_words_preserves_remaining_text():
    words = Words.split(
        pa.array([" a\tb c\n\nd é", None, "x y", "", "z"]), WHITESPACE_DELIMITED
    )
    texts, spans = words.cut(np.array([0, 1, 1, 0, 1, 1, 0, 1], bool))
    assert texts.to_pylist() == [" a\t\n\nd ", None, "y", "", ""]
    bounds = [
        [tuple(span.values()) for span in doc_spans] for doc_spans in spans.to_pylist()
    ]
    assert bounds == [[(1, 3), (4, 5)], [], [(0, 1)], [], [(0, 1)]]


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))))
@settings(deadline=None)
def test_array_compression_round_trips(arrays):
    decompressed = blocks.decompress_arrays(
        blocks.compress_arrays([np.array(values, np.int64) for values in arrays])
    )
    assert [values.tolist() for values in decompressed] == arrays


def test_blocks_stay_balanced_when_a_third_of_texts_are_duplicates(spark):
    df = spark.range(6000).selectExpr(
        "id AS rank", "if(id % 3 = 0, 'copy', string(id)) AS text"
    )
    partitioned = blocks.Blocks(df, block_bytes=50_000)
    sizes = [
        n
        for (n,) in partitioned.map(
            lambda block: pa.record_batch({"n": [len(block)]}), "n bigint"
        ).collect()
    ]
    assert sum(sizes) == 6000 and max(sizes) < 1.2 * 6000 / partitioned.count


@pytest.mark.parametrize("max_fan_out", [100, 4, 3])
def test_corpus_counts_are_independent_of_shuffle_fan_out(
    spark, monkeypatch, max_fan_out
):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", max_fan_out)
    texts = [generate_text(seed, seed % 40, vocabulary=300) for seed in range(100)]
    partitioned = blocks.Blocks(
        create_small_df(spark, enumerate(texts), "rank bigint, text string"),
        block_bytes=1300,
    )

    def count_block_words(block):
        keys, counts = np.unique(
            Words.split(block["text"], WHITESPACE_DELIMITED).hashes(),
            return_counts=True,
        )
        return blocks.Request([keys], counts, [block["rank"].to_numpy()])

    def attach_corpus_counts(block, reply):
        words = Words.split(block["text"], WHITESPACE_DELIMITED)
        totals = reply.values[np.unique(words.hashes(), return_inverse=True)[1]]
        return pa.record_batch({"rank": reply.notes[0][words.owners()], "n": totals})

    totals = Counter(" ".join(texts).split())
    expected = (
        (rank, totals[word]) for rank, text in enumerate(texts) for word in text.split()
    )
    assert 9 < partitioned.count < 16
    assert_same_rows(
        partitioned.map(
            attach_corpus_counts,
            "rank bigint, n bigint",
            partitioned.ask(count_block_words, np.add),
        ),
        expected,
    )


def test_passthrough_columns_allow_arbitrary_names(spark):
    df = spark.sql(
        "SELECT 1 AS `a.b`, 2 AS _0, 3 AS x, 4 AS x, 5 AS N, NULL AS nothing, map(1, 'é') AS `c``d`"
    )
    result = frames.add_columns(
        df, {"x": frames.column("a.b")}, lambda batch: [batch["x"]], "n bigint"
    )
    assert result.columns == ["a.b", "_0", "x", "x", "nothing", "c`d", "n"]
    assert_same_rows(result, [(1, 2, 3, 4, None, {1: "é"}, 1)])


@pytest.mark.parametrize("links_per_task", [100, 10_000])
def test_connected_components_of_chain_star_and_random_edges(spark, links_per_task):
    rng = random.Random(0)
    chain = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 900)),
        (7, 7),
        (2**63 - 1, 1000),
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    roots = find_connected_components(
        create_small_df(spark, edges * 2, "a bigint, b bigint"), links_per_task
    )
    expected = connected_components(
        Counter(node for edge in edges for node in edge), edges
    )
    assert_same_rows(roots, (pair for pair in expected.items() if pair[0] != pair[1]))
