"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from itertools import combinations


def words_of(text, fold=False):
    data = (text or "").encode()
    return tuple((data.lower() if fold else data).split())


def plain_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge[:2]))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def shingle_set(text, n=5):
    words = words_of(text, fold=True)
    return frozenset(ngrams(words, min(n, len(words))) if words else ())


def similar_pairs(sets, threshold_pct):
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in pairs
        if overlap and 100 * overlap >= threshold_pct * union
    ]


def remove_duplicate_spans(texts, window):
    """Yield the words of each text that are not covered by a previously seen n-gram of ``window`` words."""
    seen = set()
    for words in map(words_of, texts):
        removed = set()
        for start, ngram in enumerate(ngrams(words, window)):
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        yield tuple(
            word for position, word in enumerate(words) if position not in removed
        )


def count_ngrams(text, order):
    words = words_of(text, fold=True)
    return Counter(
        [()] * len(words)
        + [ngram for n in range(1, order + 1) for ngram in ngrams(words, n)]
    )


def backoff_score(text, counts, order, backoff=0.4):
    def score(ngram):
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else backoff * score(ngram[1:])
        )

    words = words_of(text, fold=True)
    return math.fsum(
        math.log10(score(words[max(end - order, 0) : end]))
        for end in range(1, len(words) + 1)
    )
