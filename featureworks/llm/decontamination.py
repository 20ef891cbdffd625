"""Benchmark decontamination of training text, using a generalized suffix automaton built from the test items.

The automaton indexes every word n-gram of every item. Training text is streamed through it, and at each word it reports
the longest n-gram ending there that occurs in any item. A word is a sequence of ASCII letters, digits and non-ASCII
characters, with A-Z lowercased, so that differences in case or punctuation do not hide a leak.

Documents are never shuffled. The benchmark is measured first and split into shards of bounded size, each of which needs
one broadcast automaton and one pass over the documents.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.llm.frames import (
    PassthroughColumns,
    add_columns,
    broadcast_model,
    column,
    stored,
)
from featureworks.llm.words import (
    ALPHANUMERIC,
    SPANS_TYPE,
    Words,
    span_mask,
    group_starts,
)

_LEAK_STATS_SCHEMA = f"n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>, hit_spans {SPANS_TYPE}"
_RESULT_SCHEMA = f"{_LEAK_STATS_SCHEMA}, clean_text string"
_ROOT = 0


@dataclass(frozen=True)
class LeakThresholds:
    """An n-gram shared with an item is a leak if it reaches ``words`` words or a ``coverage`` fraction of the item."""

    words: int = 10
    coverage: float = 1.0

    def __post_init__(self):
        if self.words < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "The length limit must be positive, and the coverage limit must lie in (0, 1]."
            )

    def window_of(self, n_item_words: int) -> int:
        """Return the window size for an item: the minimum number of matching words that counts as a leak."""
        return min(self.words, math.ceil(round(self.coverage * n_item_words, 9)))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    limits: LeakThresholds = LeakThresholds(),
    automaton_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Find and remove all text leaked from the benchmark ``items`` into the documents.

    Returns one row per input row, with the text column replaced by ``n_words``, ``n_hit`` (words inside leaks),
    ``longest_match`` (the most consecutive words that a leak shares with one item), the leaked ``item_ids`` sorted as
    strings, the half-open word spans ``hit_spans``, and ``clean_text``. Input columns with the same names are
    overwritten. Text outside the spans is unchanged, and a null text has zero words and stays null.

    Items are deduplicated, items without words match nothing, and leaks of an item with a null id are removed but not
    listed. Each automaton indexes about ``automaton_bytes`` of item text and uses about 100 times that in memory.
    """
    passthrough = PassthroughColumns(
        docs, {"text": column(text_col).cast("string")}, _RESULT_SCHEMA, drop=[text_col]
    )
    initial_stats = {
        "longest_match": F.lit(0),
        "item_ids": _empty_array("array<string>"),
        "hit_spans": _empty_array(SPANS_TYPE),
    }
    df = passthrough.rows.withColumns(initial_stats)

    items = items.select(
        column(item_id_col).cast("string"), column(item_text_col).cast("string")
    ).toDF("id", "text")
    items = items.filter(F.isnotnull("text")).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "id", "text")))).first()[0] or 1
    )
    n_shards = math.ceil(total_bytes / automaton_bytes)
    for shard in range(n_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64("id", "text"), F.lit(n_shards)) == shard
        ).toArrow()
        automaton = SuffixAutomaton(
            shard_items["id"].to_pylist(), shard_items["text"].combine_chunks(), limits
        )
        df = _scan(
            stored(df.drop("clean_text")) if shard else df,
            automaton,
            is_last=shard == n_shards - 1,
        )
    return df.toDF(*passthrough.names)


def _empty_array(array_type: str) -> Column:
    return F.array().cast(array_type)


def _scan(df: DataFrame, automaton: "SuffixAutomaton", is_last: bool) -> DataFrame:
    broadcast = broadcast_model(df.sparkSession, automaton)
    inputs = {
        name: F.col(name) for name in ("text", "longest_match", "item_ids", "hit_spans")
    }
    return add_columns(
        df,
        inputs,
        lambda batch: _merge_leaks(batch, broadcast.value),
        _RESULT_SCHEMA,
        ["text"] * is_last,
    )


def _merge_leaks(batch: pa.RecordBatch, automaton: "SuffixAutomaton") -> list:
    """Merge the leaks found by this automaton with those from earlier passes."""
    words = Words.split(batch["text"], ALPHANUMERIC)
    longest_matches = batch["longest_match"].to_pylist()
    item_ids = [set(ids) for ids in batch["item_ids"].to_pylist()]
    doc_offsets = words.bounds[batch["hit_spans"].value_parent_indices().to_numpy()]
    starts, ends = (
        (bound.to_numpy() + doc_offsets).tolist()
        for bound in batch["hit_spans"].flatten().flatten()
    )
    for doc_idx, end, window_size, match_len, matched_ids in automaton.leaks(words):
        starts.append(end - window_size)
        ends.append(end)
        longest_matches[doc_idx] = max(longest_matches[doc_idx], match_len)
        item_ids[doc_idx] |= matched_ids
    hit_mask = span_mask(
        len(words), np.array(starts, np.int64), np.array(ends, np.int64)
    )
    clean_texts, spans = words.cut(hit_mask)
    return [
        words.counts(),
        words.sums(hit_mask),
        longest_matches,
        [sorted(ids - {None}) for ids in item_ids],
        spans,
        clean_texts,
    ]


class SuffixAutomaton:
    """The minimal automaton that accepts every word n-gram of a set of items (Blumer et al., 1987).

    A state represents the n-grams that share the same end positions. These are the suffixes of its longest n-gram that
    are longer than the longest n-gram of its suffix link. Each state is annotated with the leak windows among them.
    """

    def __init__(
        self, ids: Sequence[str | None], texts: pa.Array, limits: LeakThresholds
    ):
        words = Words.split(texts, ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        tokens = encoded.indices.to_pylist()
        items = [
            (item_id, tokens[start:end])
            for item_id, (start, end) in zip(ids, pairwise(words.bounds))
            if end > start
        ]
        self._vocabulary = encoded.dictionary
        self._shortest = min(
            (limits.window_of(len(item_tokens)) for _, item_tokens in items), default=1
        )
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for _, item_tokens in items:
            state = _ROOT
            for token in item_tokens:
                state = self._extend(state, token)
        self._windows = self._mark_windows(items, limits)

    def leaks(self, words: Words) -> Iterator[tuple[int, int, int, int, set]]:
        """Yield (document index, end offset, window size, longest match length, item ids) for each matching window.

        An out-of-vocabulary word resets the automaton to the root, so only runs of in-vocabulary words are scanned, and
        only those long enough to contain a window.
        """
        tokens = pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy()
        known_idx = np.flatnonzero(tokens >= 0)
        doc_indices = words.owners()[known_idx]
        starts = group_starts(known_idx - np.arange(len(known_idx)), doc_indices)
        runs = np.column_stack(
            [
                doc_indices[starts],
                known_idx[starts],
                np.diff(starts, append=len(known_idx)),
            ]
        )
        for doc_idx, start, length in runs[runs[:, 2] >= self._shortest].tolist():
            for end, (state, match_len) in enumerate(
                self.walk(tokens[start : start + length].tolist()), start + 1
            ):
                for window_size, item_ids in self._windows[state]:
                    if window_size <= match_len:
                        yield doc_idx, end, window_size, match_len, item_ids

    def walk(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and the length of the longest match ending at each token. Tokens must be in-vocabulary."""
        state, match_len = _ROOT, 0
        for token in tokens:
            while token not in self._moves[state]:
                state = self._link[state]
                match_len = self._longest[state]
            state = self._moves[state][token]
            match_len = match_len + 1
            yield state, match_len

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._tight_target(last, token)
        new_state = self._add_state({}, _ROOT, self._longest[last] + 1)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._tight_target(last, token)
        return new_state

    def _tight_target(self, state: int, token: int) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``token``, cloning a state if necessary."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_len: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_len)
        return len(self._moves) - 1

    def _mark_windows(
        self, items: list[tuple[str | None, list[int]]], limits: LeakThresholds
    ) -> list[tuple]:
        """Return, for each state, the sizes and item ids of the windows that are suffixes of its longest n-gram."""
        direct_windows: dict[int, dict[int, set]] = {}
        for item_id, item_tokens in items:
            window_size = limits.window_of(len(item_tokens))
            state = _ROOT
            for end, token in enumerate(item_tokens, start=1):
                state = self._moves[state][token]
                while self._longest[self._link[state]] >= window_size:
                    state = self._link[state]
                if end >= window_size:
                    direct_windows.setdefault(state, {}).setdefault(
                        window_size, set()
                    ).add(item_id)
        windows = [()] * len(self._moves)
        for state in sorted(range(1, len(windows)), key=self._longest.__getitem__):
            windows[state] = (
                *direct_windows.get(state, {}).items(),
                *windows[self._link[state]],
            )
        return windows
