"""Encode text to token ids with a ``tokenizers`` file, caching per-word results where the tokenizer allows it."""

import os
import string
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from featureworks.llm.words import WHITESPACE_DELIMITED, Words, lengths_to_offsets

_WORDS_PER_CALL = 256
_TEXTS_PER_CALL = 16
_PROBE_TEXT = " Made-up words,  twice\tspaced\nand it's 12 34 !? end. "
_IS_LETTER, _IS_STOP = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (string.ascii_letters, ".,")
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts without adding special tokens. The tokenizer file is read on the driver.

    If the tokenizer drops whitespace and splits letters from punctuation, a text's token ids are the concatenation of
    its words' ids. The encoder then caches ids per word, up to ``cache_bytes``. When the encoder is broadcast, each
    Python worker shares one cache across its tasks. With other tokenizers, texts are encoded whole.
    """

    def __init__(self, path: str, cache_bytes: int = 48 * 2**20):
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_words = (
            _pretokenize(pa.array([_PROBE_TEXT]))
            .strings()
            .cast(pa.string())
            .to_pylist()
        )
        full_text_ids, *ids_per_word = self._ids_of([_PROBE_TEXT, *probe_words])
        self._by_word = full_text_ids == [
            token_id for ids in ids_per_word for token_id in ids
        ]
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        self._ends_a_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_a_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._cache_bytes = cache_bytes
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the text offsets into them. Null texts produce no tokens."""
        if not self._by_word:
            batches = _batch_texts(texts.fill_null("").to_pylist(), _TEXTS_PER_CALL)
            ids = pa.concat_arrays(
                [
                    pa.array(self._ids_of(batch), pa.list_(pa.int32()))
                    for batch in batches
                ]
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        words = _pretokenize(texts)
        dict_encoded = words.strings().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds].astype(
            np.int64
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Probe with the cached words so the hash table is only as large as the batch's vocabulary.
        match_idx = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[match_idx[match_idx >= 0]] = np.flatnonzero(match_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        texts = np.array(
            [
                word.decode(errors="replace")
                for word in words.take(misses).to_numpy(False)
            ],
            object,
        )
        alpha_first = np.argsort([not text.isalpha() for text in texts])
        new_words, texts = words.take(misses[alpha_first]), texts[alpha_first].tolist()
        cache_idx[misses[alpha_first]] = len(self._known_words) + np.arange(len(misses))
        all_ids = pa.concat_arrays(
            [
                self._known_ids,
                *map(self._encode_words, _batch_texts(texts, _WORDS_PER_CALL)),
            ]
        )
        if (
            self._known_words.nbytes + new_words.nbytes + all_ids.nbytes
            <= self._cache_bytes
        ):
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                all_ids,
            )
        return all_ids.take(cache_idx)

    def _encode_words(self, texts: list[str]) -> pa.ListArray:
        """Encode a batch of words in one tokenizer call, at half the cost of one call per word.

        If every word is alphabetic and has one end-of-word token, those tokens mark the word boundaries. Otherwise,
        fall back to token offsets, which doubles the cost again.
        """
        if self._ends_a_word.any() and all(map(str.isalpha, texts)):
            ids = np.array(self._ids_of([" ".join(texts)])[0], np.int32)
            ends = np.flatnonzero(self._ends_a_word[ids]) + 1
            if len(ends) == len(texts):
                return pa.ListArray.from_arrays(np.append(0, ends), ids)
        encoding = self._tokenizer.encode(" ".join(texts), add_special_tokens=False)
        word_ends = lengths_to_offsets([len(text) + 1 for text in texts]) - 1
        bounds = np.searchsorted(
            [end for _, end in encoding.offsets], word_ends, side="right"
        )
        return pa.ListArray.from_arrays(bounds, pa.array(encoding.ids, pa.int32()))

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _batch_texts(texts: list[str], batch_size: int) -> list[list[str]]:
    return [
        texts[start : start + batch_size] for start in range(0, len(texts), batch_size)
    ]


def _pretokenize(texts: pa.Array) -> Words:
    """Split on whitespace, then split off trailing commas and periods after a letter to reduce word cardinality."""
    words = Words.split(texts, WHITESPACE_DELIMITED)
    has_trailing_punct = (
        _IS_STOP[words.data[words.ends - 1]] & _IS_LETTER[words.data[words.ends - 2]]
    )
    split_idx = np.flatnonzero(has_trailing_punct)
    punct_pos = words.ends[split_idx] - 1
    starts = np.insert(words.starts, split_idx + 1, punct_pos)
    ends = np.insert(words.ends, split_idx, punct_pos)
    return replace(
        words,
        starts=starts,
        ends=ends,
        bounds=words.bounds + np.searchsorted(split_idx, words.bounds),
    )
