"""Corpus pipeline tests. The documents used to exercise each stage are synthetic."""

import pytest

import corpus_pipeline
from featureworks.llm.frames import stored
from featureworks.llm.queries import SCHEMAS
from featureworks.sources.storage import create_small_df
from tests.support import assert_same_rows, read_input


def test_each_stage_removes_only_targeted_content(spark, supplied):
    words = sorted(
        {
            word
            for row in read_input(supplied, "documents")
            if row[2] == "en"
            for word in row[1].split()
        }
    )
    words = [word for word in words if word.startswith("th")]
    text_a, text_b, text_c, text_d = (
        " ".join(words[start : start + 200]) for start in range(0, 800, 200)
    )
    benchmark_text = read_input(supplied, "benchmark")[0][1].rstrip(".")
    duplicate_span = " ".join(words[:60])
    texts = {
        1: text_a,
        2: None,
        3: "1234 ###",
        4: text_a.upper(),
        5: f"{text_a} more",
        6: f"{text_b} {duplicate_span}",
    }
    texts |= {7: f"{text_c}\n{benchmark_text}", 8: text_d}
    rows = [
        (doc_id, text, None if doc_id == 8 else "en", None, len(text or ""), "x", 5)
        for doc_id, text in texts.items()
    ]
    docs_df = create_small_df(
        spark,
        rows + rows[:1],
        f"{SCHEMAS['documents']}, language string, `n.words` int",
    )

    expected_ids_per_stage = [
        [1, 1, 4, 5, 6, 7, 8],
        [1, 6, 7, 8],
        [1, 6, 7, 8],
        [1, 6, 7, 8],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_per_stage):
        input_df, docs_df = docs_df, stored(stage(spark, docs_df, supplied))
        assert (
            docs_df.dtypes == input_df.dtypes
            and sorted(row.doc_id for row in docs_df.collect()) == expected_ids
        )
    expected_texts = {1: text_a, 6: f"{text_b} ", 7: f"{text_c}\n", 8: text_d}
    assert_same_rows(
        docs_df,
        (
            (doc_id, text, "en", None, len(text), "x", 5)
            for doc_id, text in expected_texts.items()
        ),
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs_df, supplied).collect()
    } == set(expected_texts)


@pytest.mark.parametrize(
    ("tables", "has_rows"), [("odd_corpus", True), ("empty_corpus", False)]
)
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, tables, has_rows):
    segments = corpus_pipeline.run(spark, request.getfixturevalue(tables)).collect()
    assert bool(segments) == has_rows and all(
        len(segment.token_ids) == segment.length for segment in segments
    )
