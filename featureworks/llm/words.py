"""Vectorized word tokenization and hashing for batches of texts, using flat NumPy arrays."""

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 64

SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def make_translation_table(separators: Iterable[int], fold_case: bool) -> bytes:
    """Build a ``bytes.translate`` table that maps the ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytearray(bytes(range(256)).lower() if fold_case else range(256))
    for separator in separators:
        table[separator] = _SPACE
    return bytes(table)


WHITESPACE_DELIMITED = make_translation_table(
    string.whitespace.encode(), fold_case=False
)
WHITESPACE_DELIMITED_LOWERCASE = make_translation_table(
    string.whitespace.encode(), fold_case=True
)
ALPHANUMERIC = make_translation_table(
    (code for code in range(128) if not chr(code).isalnum()), fold_case=True
)
ALPHABETIC = make_translation_table(
    (code for code in range(128) if not chr(code).isalpha()), fold_case=True
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    return mix64(first * _GOLDEN_RATIO + second)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each position. N-grams are truncated at the end of the array."""
    ngrams = hashes + np.uint64(n)
    for shift in range(1, min(n, len(hashes))):
        ngrams[:-shift] *= _GOLDEN_RATIO
        ngrams[:-shift] += hashes[shift:]
    return mix64(ngrams)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive slices to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the half-open spans."""
    start_counts, end_counts = (
        np.bincount(np.clip(edges, 0, size), minlength=size + 1)
        for edges in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of the texts, with a space after each. Nulls are treated as empty."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    padded = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, space
    )
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    return padded.buffers()[2].to_pybytes()[: offsets[-1]], offsets


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Words are indexed across the batch, and text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    texts: pa.Array
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenize the texts using a table from ``make_translation_table``. Null texts have no words."""
        raw, offsets = concat_utf8(texts)
        # The padding lets ``hashes`` read eight bytes at the start of any word.
        data = np.frombuffer(raw.translate(translation_table) + b" " * 8, np.uint8)
        edges = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return cls(texts, data, starts, ends, np.searchsorted(starts, offsets))

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.texts), dtype=np.int32), self.counts())

    def room(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return _binary_array(
            self.data[self.data != _SPACE], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = pair_hashes(
            lengths.view(np.uint64),
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
        )
        pending_ids = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_ids] - offset
            chunk = (
                chunks[self.starts[pending_ids] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_ids] = pair_hashes(hashes[pending_ids], chunk)
            pending_ids = pending_ids[remaining_bytes > 8]
        for word_id in pending_ids:
            hashes[word_id] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_id] : self.ends[word_id]]
            )
        return hashes

    def cut(self, remove_mask: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Remove the words flagged in ``remove_mask``. Return the texts and the half-open word spans removed from each.

        A span is removed from its first word through its last, plus one trailing space if any. Other bytes are preserved.
        """
        word_ids = np.flatnonzero(remove_mask)
        text_ids = self.owners()[word_ids]
        run_starts = group_starts(word_ids - np.arange(len(word_ids)), text_ids)
        span_starts = word_ids[run_starts]
        text_ids = text_ids[run_starts]
        span_ends = span_starts + np.diff(run_starts, append=len(word_ids))

        raw, offsets = concat_utf8(self.texts)
        data = np.frombuffer(raw, np.uint8)
        byte_starts = self.starts[span_starts]
        byte_ends = self.ends[span_ends - 1]
        byte_ends += (data[byte_ends] == _SPACE) & (
            byte_ends < offsets[text_ids + 1] - 1
        )
        edges = np.concatenate(
            [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        keep_mask[offsets[1:] - 1] = False

        span_offsets = np.searchsorted(text_ids, np.arange(len(offsets)))
        output_offsets = (
            offsets
            - np.arange(len(offsets))
            - lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
        )
        texts = _binary_array(data[keep_mask], output_offsets).view(pa.large_string())
        spans = pa.StructArray.from_arrays(
            [span_starts - self.bounds[text_ids], span_ends - self.bounds[text_ids]],
            ["start", "end"],
        )
        return pc.if_else(self.texts.is_valid(), texts, None), pa.ListArray.from_arrays(
            span_offsets, spans
        )
