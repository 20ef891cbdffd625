"""Exact substring deduplication using recompression (Jez, Journal of the ACM, 2016).

Recompression shortens a text level by level. Each level replaces every run of equal symbols with a new symbol, then
does the same for every pair of a "left" symbol followed by a "right" one. A symbol's name is the hash of what it
replaces, and one bit of that hash determines its side, so all tasks agree on both without a shared dictionary.
Identical passages therefore produce identical symbols, except near their boundaries.

Each symbol also tracks its *context*: the words that determine whether it is formed. The symbol occurs wherever those
words occur, so a window containing the context of a globally unique symbol cannot be a duplicate.

1. Count the high-level symbols of all documents across the corpus.
2. Verify the candidate windows, whose symbols are all non-unique, by using a 128-bit fingerprint of their words to
   find the first document containing them. The few windows with no high-level symbol are also verified, so no
   duplicate is missed.
3. Remove the words of every occurrence after the first.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from featureworks.llm.blocks import BLOCK_BYTES, Blocks, Reply, Request, document_rank
from featureworks.llm.frames import PassthroughColumns, column
from featureworks.llm.words import (
    WHITESPACE_DELIMITED,
    SPANS_TYPE,
    Words,
    span_mask,
    ngram_hashes,
    group_starts,
    mix64,
    pair_hashes,
)

# Each level merges a quarter of all adjacent pairs, so the average symbol length grows by this factor.
_GROWTH_PER_LEVEL = 4 / 3


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every span of ``window`` consecutive words that also occurs at an earlier position in the corpus.

    Words are split on ASCII whitespace and compared exactly. Positions are ordered by document id, then by offset
    within the document. Duplicates are detected on the original input, not on the text left after removal.

    Returns one row per input row, with ``kept_text`` replacing the text column, followed by ``n_words``, ``n_removed``
    and the half-open word spans ``removed``. These overwrite input columns with the same names. Text outside the spans
    is preserved, null text stays null, and text shorter than the window is unchanged. Rows with the same id are
    treated as consecutive documents ordered by text, and rows with a null id sort last.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    inputs = {
        "rank": document_rank(column(id_col), column(text_col)),
        "text": column(text_col).cast("string"),
    }
    output_schema = (
        f"kept_text string, n_words bigint, n_removed bigint, removed {SPANS_TYPE}"
    )
    passthrough = PassthroughColumns(docs, inputs, output_schema, drop=[text_col])
    combine = passthrough.combine

    blocks = Blocks(passthrough.rows, block_bytes)
    symbol_counts = blocks.ask(partial(_count_symbols, window=window), np.add)
    min_ranks = blocks.ask(
        partial(_verify_windows, window=window), np.minimum, symbol_counts
    )
    deduped_df = blocks.map(
        lambda block, reply: combine(
            block, _remove_repeated_spans(block, reply, window)
        ),
        passthrough.schema,
        min_ranks,
    )
    return deduped_df.toDF(*passthrough.names)


class Symbols(NamedTuple):
    """Parallel arrays of symbols, each covering words ``[start, end)`` with context words ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, rows: np.ndarray) -> "Symbols":
        return Symbols(*(values[rows] for values in self))

    def widen(
        self, rows: np.ndarray | slice, below: "Symbols", neighbour_idx: np.ndarray
    ) -> None:
        """Extend the contexts of ``rows`` in place to include their neighbours' contexts from the level ``below``."""
        self.low[rows] = np.minimum(
            self.low[rows], below.low.take(neighbour_idx, mode="clip")
        )
        self.high[rows] = np.maximum(
            self.high[rows], below.high.take(neighbour_idx, mode="clip")
        )


def recompress(tokens: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield each level's new symbols that span at least a fifth of a window and whose context fits in a window."""
    position = np.arange(len(tokens), dtype=np.int32)
    # Run membership depends on both neighbours, so the first and last contexts do not fit inside any window.
    symbols = Symbols(tokens, position, position + 1, position - 1, position + 2)
    for level in range(max(1, math.floor(math.log(window / 2, _GROWTH_PER_LEVEL)))):
        for compress in (
            partial(_compress_runs, tokens=tokens),
            partial(_compress_pairs, level=level),
        ):
            symbols, merged_idx = compress(symbols)
            merged = symbols.take(merged_idx)
            yield merged.take(
                (5 * (merged.end - merged.start) >= window)
                & (merged.high - merged.low <= window)
            )


def _compress_runs(below: Symbols, tokens: np.ndarray) -> tuple[Symbols, np.ndarray]:
    first = group_starts(below.name)
    lengths = np.diff(first, append=len(below.name))
    symbols = below.take(first)
    runs = np.flatnonzero(lengths > 1)
    last = first[runs] + lengths[runs] - 1
    symbols.name[runs] = pair_hashes(
        symbols.name[runs], lengths[runs].astype(np.uint64)
    )
    symbols.end[runs] = below.end[last]
    repeat_idx = np.flatnonzero(below.name[1:] == below.name[:-1]) + 1
    run_idx = np.repeat(runs, lengths[runs] - 1)
    np.minimum.at(symbols.low, run_idx, below.low[repeat_idx])
    np.maximum.at(symbols.high, run_idx, below.high[repeat_idx])
    # One mismatched token proves that a neighbour is a different symbol. Otherwise, its full context is needed.
    ambiguous = np.flatnonzero(
        tokens.take(symbols.start - 1, mode="clip") == tokens[symbols.end - 1]
    )
    symbols.widen(ambiguous, below, first[ambiguous] - 1)
    ambiguous = np.flatnonzero(
        tokens.take(symbols.end, mode="clip") == tokens[symbols.start]
    )
    symbols.widen(ambiguous, below, first[ambiguous] + lengths[ambiguous])
    return symbols, runs


def _compress_pairs(below: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    is_left = (below.name & np.uint64(1 << level)) != 0
    is_pair_end = np.zeros(len(is_left) + 1, bool)
    is_pair_end[1:-1] = is_left[:-1] & ~is_left[1:]
    first = np.flatnonzero(~is_pair_end[:-1])
    symbols = below.take(first)
    pairs = np.flatnonzero(is_pair_end[first + 1])
    symbols.name[pairs] = pair_hashes(symbols.name[pairs], below.name[first[pairs] + 1])
    symbols.end[pairs] = below.end[first[pairs] + 1]
    # Pairing depends on a left symbol's successor or a right symbol's predecessor, so widen unpaired symbols too.
    symbols.widen(slice(None), below, np.where(is_left[first], first + 1, first - 1))
    return symbols, pairs


def _count_symbols(block: pa.RecordBatch, window: int) -> Request:
    """Request each symbol's corpus count. Symbols that cross a document boundary can only add false candidates."""
    levels = recompress(
        Words.split(block["text"], WHITESPACE_DELIMITED).hashes(), window
    )
    symbols = Symbols(*map(np.concatenate, zip(*levels)))
    hashes, first, counts = np.unique(
        symbols.name, return_index=True, return_counts=True
    )
    return Request(
        [hashes], counts, [symbols.high[first], (symbols.high - symbols.low)[first]]
    )


def _verify_windows(
    block: pa.RecordBatch, symbol_counts: Reply, window: int
) -> Request:
    """Request the minimum document rank for each candidate window, and record duplicates within the block.

    A window is a candidate unless it contains the context of a unique symbol.
    """
    words = Words.split(block["text"], WHITESPACE_DELIMITED)
    context_end, context_width = (
        values[symbol_counts.values == 1] for values in symbol_counts.notes
    )
    known_unique = span_mask(
        len(words), context_end - window, context_end - context_width + 1
    )
    starts = np.flatnonzero(~known_unique & (words.room() >= window))

    tokens = words.hashes()
    fingerprints = [
        ngram_hashes(values, window)[starts] for values in (tokens, mix64(tokens))
    ]
    order = np.lexsort(fingerprints[::-1])
    first = order[group_starts(*(half[order] for half in fingerprints))]
    ranks = block["rank"].to_numpy()[words.owners()[starts[first]]]
    local_duplicates = np.delete(starts, first)
    return Request(
        [half[first] for half in fingerprints],
        ranks,
        [starts[first], np.diff(local_duplicates, prepend=0)],
    )


def _remove_repeated_spans(
    block: pa.RecordBatch, min_ranks: Reply, window: int
) -> list:
    words = Words.split(block["text"], WHITESPACE_DELIMITED)
    starts, local_duplicate_deltas = min_ranks.notes
    in_earlier_doc = min_ranks.values < block["rank"].to_numpy()[words.owners()[starts]]
    duplicate_starts = np.concatenate(
        [starts[in_earlier_doc], np.cumsum(local_duplicate_deltas)]
    )
    duplicate_mask = span_mask(len(words), duplicate_starts, duplicate_starts + window)
    texts, spans = words.cut(duplicate_mask)
    return [texts, words.counts(), words.sums(duplicate_mask), spans]
