import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureworks.llm.decontamination import LeakThresholds, SuffixAutomaton, find_leaks
from featureworks.llm.words import ALPHANUMERIC, Words
from featureworks.sources.storage import create_small_df
from tests.llm.brute_force import plain_words, ngrams
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_same_rows, get_final_plan

ITEM_SCHEMA = "item_id bigint, text string"


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=40))
@settings(deadline=None, max_examples=300)
def test_suffix_automaton_tracks_longest_match(items, text):
    automaton = SuffixAutomaton(
        items,
        pa.array([" ".join(item) for item in items], pa.string()),
        LeakThresholds(words=1),
    )
    words = Words.split(pa.array([" ".join(text)]), ALPHANUMERIC)
    match_lengths = {end: length for _, end, _, length, _ in automaton.leaks(words)}
    for end in range(1, len(text) + 1):
        lengths = (
            end - start
            for start in range(end)
            if any(text[start:end] in item for item in items)
        )
        assert match_lengths.get(end, 0) == max(lengths, default=0)


@pytest.mark.parametrize(
    ("limits", "automaton_bytes"),
    [(LeakThresholds(7), 10**6), (LeakThresholds(8, 0.75), 400)],
)
def test_leaks_match_brute_force_with_single_or_multiple_automata(
    spark, limits, automaton_bytes
):
    items = [generate_text(f"item{n}", 6 + n, vocabulary=3) for n in range(20)]
    texts = [generate_text(n, n, vocabulary=4) for n in range(200)]
    expected = []
    for doc_id, words in enumerate(map(plain_words, texts)):
        hit_positions, leaked_ids = set(), set()
        for item_id, item in enumerate(map(plain_words, items)):
            window = min(limits.words, math.ceil(limits.coverage * len(item)))
            item_ngrams = set(ngrams(item, window))
            for start in (
                start
                for start, ngram in enumerate(ngrams(words, window))
                if ngram in item_ngrams
            ):
                hit_positions.update(range(start, start + window))
                leaked_ids.add(str(item_id))
        expected.append(
            (
                doc_id,
                len(hit_positions),
                sorted(leaked_ids),
                tuple(word for n, word in enumerate(words) if n not in hit_positions),
            )
        )

    benchmark = create_small_df(spark, enumerate(items), ITEM_SCHEMA)
    result = find_leaks(
        create_documents_df(spark, enumerate(texts)),
        benchmark,
        limits=limits,
        automaton_bytes=automaton_bytes,
    )
    assert_same_rows(
        (
            (r.doc_id, r.n_hit, r.item_ids, plain_words(r.clean_text))
            for r in result.collect()
        ),
        expected,
    )
    assert any(
        n_hit for _, n_hit, _, _ in expected
    ) and "Exchange" not in get_final_plan(result)


def test_removes_only_leaked_text_from_edge_case_rows(spark):
    # The benchmark item is synthetic.
    items = create_small_df(spark, [(1, "How many moons has Zorb?")], ITEM_SCHEMA)
    rows = [(None, "Quiz: HOW many\nmoons, has zorb? Two.", "x")] * 2 + [
        (2, None, "x"),
        (3, "How many moons", "x"),
    ]
    result = find_leaks(
        create_small_df(spark, rows, "doc_id bigint, text string, item_ids string"),
        items,
    )
    contaminated_row = (None, 7, 5, 5, ["1"], [(1, 6)], "Quiz: ? Two.")
    clean_rows = [(2, 0, 0, 0, [], [], None), (3, 3, 0, 0, [], [], "How many moons")]
    assert sorted(result.collect(), key=str) == [
        *clean_rows,
        contaminated_row,
        contaminated_row,
    ]


def test_finds_leak_at_end_of_long_text(spark):
    item = generate_text("item", 40)
    result = find_leaks(
        create_documents_df(spark, [(1, f"{generate_text(0, 300_000)} {item}")]),
        create_small_df(spark, [(1, item)], ITEM_SCHEMA),
    )
    assert result.first().hit_spans == [(300_000, 300_040)]
