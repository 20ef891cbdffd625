"""Distributed stupid-backoff language model scoring (Brants et al., EMNLP 2007), with no in-memory model.

Documents are exploded into n-grams of every order. The n-grams are counted over the whole corpus into hash-partitioned
tables, the counts are joined back to the exploded n-grams, and the word log scores are summed per document. No n-gram
is pruned. See ``blocks`` for how the rows of these tables are packed for the shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.llm.blocks import BLOCK_BYTES, Blocks, Reply, Request, document_rank
from featureworks.llm.frames import PassthroughColumns, column
from featureworks.llm.words import (
    WHITESPACE_DELIMITED_LOWERCASE,
    Words,
    ngram_hashes,
    group_starts,
)

# The empty n-gram occurs once per word, so its count is the corpus size. Its key sorts first.
_EMPTY_NGRAM = np.uint64(0)
# N-grams are keyed by 56 bits of their hash. Even with 10^13 n-grams, only one in 7,000 collides with another.
_KEY_MASK = np.uint64(0xFFFFFFFFFFFFFF00)


def score_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 3,
    backoff: float = 0.4,
    learn_from: Column | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document using n-gram counts from all other documents, optionally filtered by ``learn_from``.

    Text is split on ASCII whitespace and A-Z is lowercased. A word's score is count(n-gram) / count(context) for the
    longest observed n-gram of up to ``order`` words ending at that word, multiplied by ``backoff`` for each context
    word dropped. An unseen word backs off once more, to 1 / total word count. Counts exclude the document's own
    n-grams (leave-one-out); otherwise every n-gram would be observed and nothing would back off.

    Returns one row per input row, dropping the text column and adding ``n_words``, the summed ``log10_score``,
    ``perplexity`` and ``words_by_order``, where entry n counts the words scored by an n-gram (0 means unseen). These
    overwrite input columns with the same names. Null or blank text scores 0 with a null perplexity. Each row is
    treated as a separate document, even if it is a duplicate or has a null id.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "The order must be at least 1, and the backoff factor above 0 and at most 1."
        )
    inputs = {
        "rank": document_rank(column(id_col), column(text_col)),
        "text": column(text_col).cast("string"),
        "learnt": (
            F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
        ),
    }
    output_schema = "n_words bigint, log10_score double, perplexity double, words_by_order array<bigint>"
    passthrough = PassthroughColumns(docs, inputs, output_schema, drop=[text_col])
    combine = passthrough.combine

    blocks = Blocks(passthrough.rows, block_bytes)
    ngram_counts = blocks.ask(partial(_count_ngrams, order=order), np.add)
    score = partial(_score, order=order, backoff=backoff)
    scored_df = blocks.map(
        lambda block, reply: combine(block, score(block, reply)),
        passthrough.schema,
        ngram_counts,
    )
    return scored_df.toDF(*passthrough.names)


def _hash_ngrams_by_order(words: Words, order: int) -> list[np.ndarray]:
    """Return n-gram hashes for n from 1 to ``order``, excluding n-grams that cross a document boundary."""
    tokens, words_left = words.hashes(), words.room()
    return [
        ngram_hashes(tokens, n)[words_left >= n] & _KEY_MASK
        for n in range(1, order + 1)
    ]


def _distinct_keys(ngrams: list[np.ndarray]) -> np.ndarray:
    keys = np.concatenate([[_EMPTY_NGRAM], *ngrams])
    keys.sort()
    return keys[group_starts(keys)]


def _count_ngrams(block: pa.RecordBatch, order: int) -> Request:
    words = Words.split(block["text"], WHITESPACE_DELIMITED_LOWERCASE)
    ngrams = _hash_ngrams_by_order(words, order)
    words_left = words.room()
    is_training = block["learnt"].to_numpy(zero_copy_only=False)[words.owners()]
    keys = _distinct_keys(ngrams)
    counts = np.zeros(len(keys), np.int64)
    counts[0] = is_training.sum()
    for n, hashes in enumerate(ngrams, start=1):
        unique_hashes, occurrences = np.unique(
            hashes[is_training[words_left >= n]], return_counts=True
        )
        counts[np.searchsorted(keys, unique_hashes)] += occurrences
    return Request([keys], counts)


def _score(block: pa.RecordBatch, corpus: Reply, order: int, backoff: float) -> list:
    words = Words.split(block["text"], WHITESPACE_DELIMITED_LOWERCASE)
    ngrams = _hash_ngrams_by_order(words, order)
    doc_idx = words.owners()
    n_words = words.counts()
    is_training = block["learnt"].to_numpy(zero_copy_only=False)
    keys = _distinct_keys(ngrams)
    max_order = np.minimum(
        np.arange(len(words)) - words.bounds[doc_idx] + 1, order
    ).astype(np.int16)

    context_count = np.maximum(corpus.values[0] - n_words * is_training, 1)[doc_idx]
    ratio = 1 / context_count
    matched_order = np.zeros(len(words), np.int16)
    for n, hashes in enumerate(ngrams, start=1):
        count = np.zeros(len(words), np.int64)
        count[max_order >= n] = _leave_one_out_counts(
            hashes, doc_idx[max_order >= n], is_training, keys, corpus.values
        )
        seen = (count > 0) & (context_count > 0)
        np.divide(count, context_count, out=ratio, where=seen)
        matched_order[seen] = n
        context_count = np.roll(count, 1)

    word_scores = np.log10(ratio) + (max_order - matched_order) * np.log10(backoff)
    doc_scores = np.bincount(doc_idx, word_scores, len(n_words)).astype(float)
    perplexity = pa.array(
        10 ** (-doc_scores / np.maximum(n_words, 1)), mask=n_words == 0
    )
    words_by_order = np.column_stack(
        [words.sums(matched_order == n) for n in range(order + 1)]
    )
    return [n_words, doc_scores, perplexity, words_by_order.tolist()]


def _leave_one_out_counts(
    hashes: np.ndarray,
    doc_idx: np.ndarray,
    is_training: np.ndarray,
    keys: np.ndarray,
    totals: np.ndarray,
) -> np.ndarray:
    """Return each n-gram's corpus count minus the contribution of its own document."""
    order = np.argsort(hashes, kind="stable")
    hashes, doc_idx = hashes[order], doc_idx[order]
    first = group_starts(hashes, doc_idx)
    sizes = np.diff(first, append=len(order))
    counts = np.empty(len(order), np.int64)
    counts[order] = np.repeat(
        totals[np.searchsorted(keys, hashes[first])]
        - sizes * is_training[doc_idx[first]],
        sizes,
    )
    return counts
