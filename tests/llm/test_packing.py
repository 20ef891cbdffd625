import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from featureworks.llm import queries
from featureworks.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    place,
)
from featureworks.llm.tokenizer import TextEncoder, tokenizer_file
from featureworks.sources.storage import create_small_df
from tests.support import assert_same_rows, read_input

TEXT_FRAGMENTS = [
    *"aJ's7., \t\n\r\x0b\x00\x1c\x85\xa0\u0301\u030cΣİß漢🌙",
    "<|endoftext|>",
    "the",
    "'ll",
    "가",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=5,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    encoder = TextEncoder(tokenizer_file(name), cache_bytes=5000)
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(name))

    @given(TEXTS)
    @settings(deadline=None, max_examples=400)
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_token_ids_match()


@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(1, 40)), min_size=1, max_size=30
    ),
    st.builds(
        SequenceLimits, st.integers(1, 50), st.integers(1, 6), st.integers(1, 50)
    ),
    st.booleans(),
)
@settings(deadline=None)
def test_every_token_is_packed_once_within_sequence_limits(examples, limits, fill_gaps):
    prompt_lengths, answer_lengths = np.array(examples).T
    packed_tokens = []
    loss_masks_by_sequence = defaultdict(list)
    for example_id, start, length, sequence_id, offset in place(
        prompt_lengths + answer_lengths, prompt_lengths, limits, fill_gaps
    ):
        assert length > 0 and offset == sum(
            map(len, loss_masks_by_sequence[sequence_id])
        )
        packed_tokens += [
            (example_id, position) for position in range(start, start + length)
        ]
        loss_masks_by_sequence[sequence_id].append(
            [
                position >= prompt_lengths[example_id]
                for position in range(start, start + length)
            ]
        )
        fits_in_sequence = (
            sum(examples[example_id]) <= limits.tokens
            and answer_lengths[example_id] <= limits.loss_tokens
        )
        assert fill_gaps or not fits_in_sequence or length == sum(examples[example_id])
    assert sorted(packed_tokens) == [
        (example_id, position)
        for example_id, example in enumerate(examples)
        for position in range(sum(example))
    ]
    for masks in loss_masks_by_sequence.values():
        assert sum(map(len, masks)) <= limits.tokens and len(masks) <= limits.segments
        assert sum(map(sum, masks)) <= limits.loss_tokens


def test_long_answers_are_paired_with_long_prompts():
    prompt_lengths = np.array([45] * 10 + [5] * 10)
    segments = list(
        place(
            np.full(20, 50), prompt_lengths, SequenceLimits(100, 4, 50), fill_gaps=False
        )
    )
    assert len({sequence_id for *_, sequence_id, _ in segments}) == 10


def test_packed_documents_contain_every_token_once_with_minimal_padding(
    spark, corpus_folder
):
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER))
    texts = {
        doc_id: text or ""
        for doc_id, text, *_ in read_input(corpus_folder, "documents")
    }
    token_ids_by_doc = {
        doc_id: [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    segments = queries.packed_documents(spark, corpus_folder).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for segment in sorted(segments):
        token_ids = np.array(
            token_ids_by_doc[segment.doc_id][
                segment.start : segment.start + segment.length
            ],
            "<u4",
        )
        assert segment.start == doc_offsets[
            segment.doc_id
        ] and segment.doc_tokens == len(token_ids_by_doc[segment.doc_id])
        assert segment.ids_crc32 == zlib.crc32(token_ids)
        doc_offsets[segment.doc_id] += segment.length
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert (
            segment.offset
            == sequence_lengths[segment.sequence_id]
            <= 4096 - segment.length
        )
        sequence_lengths[segment.sequence_id] += segment.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert sum(length < 4096 for length in sequence_lengths.values()) <= 1


def test_sequences_include_padding_and_loss_mask(spark):
    # The instruction examples are synthetic.
    rows = [(None, "a b", "c", 1), (None, "a b", "c", 1), (1, None, None, 1)]
    examples_df = create_small_df(
        spark, rows, "doc_id bigint, prompt string, text string, offset int"
    )
    tokenizer_path = tokenizer_file(queries.TOKENIZER)
    a, b, c = Tokenizer.from_file(tokenizer_path).encode("a b c").ids
    segments_df = pack_examples(
        examples_df,
        tokenizer_path,
        2,
        SequenceLimits(6, 2, 3),
        prompt_col="prompt",
        fill_gaps=False,
    )
    expected = [
        ([a, b, c, 2, 2, 0], [0, 0, 1, 1, 1, 0], [4, 1]),
        ([a, b, c, 2, 0, 0], [0, 0, 1, 1, 0, 0], [4]),
    ]
    assert_same_rows(
        assemble_sequences(segments_df, 6, pad_id=0).drop("sequence_id"), expected
    )
