"""Exact Jaccard self-join on word shingles using adaptive prefix filtering (Wang, Li and Feng, SIGMOD 2012).

With shingles ordered by document frequency, two similar sets must share one of their first few shingles, and must
share ``k`` of them if both prefixes are extended by ``k - 1``. A longer prefix produces more postings but fewer
candidate pairs, so each document chooses its own ``k`` from its shingle frequencies. A pair is verified only if its
prefix overlap is at least the smaller ``k`` of the two.

Identical sets are deduplicated before the join. For grouping, each document is first compared only with the leader
(lowest-ranked document) of each of its posting lists, which connects large near-duplicate clusters in linear time.
The full join then runs only across different components.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureworks.llm.blocks import (
    BLOCK_BYTES,
    FIRST_UNNAMED_RANK,
    Blocks,
    Reply,
    Request,
    document_rank,
)
from featureworks.llm.components import find_connected_components, with_roots
from featureworks.llm.frames import salted_lookup_join, column, stored
from featureworks.llm.words import (
    WHITESPACE_DELIMITED_LOWERCASE,
    Words,
    ngram_hashes,
    group_starts,
    lengths_to_offsets,
)
from featureworks.operators.joins import find_hot_keys, lookup_join

_SETS = "rank bigint, named boolean, size bigint, fingerprint binary, shared array<bigint>, matches int, prefix_length int"


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity and prefix filter settings for the Jaccard self-join.

    A document is represented as its set of ``shingle_words``-word shingles, tokenized on ASCII whitespace with A-Z
    lowercased. A shorter text is a single shingle, and a null or blank text is the empty set, which matches nothing.
    Shingles are compared by 64-bit hash. ``verify_cost`` is the cost of comparing one shingle relative to joining one
    posting; like ``max_matches`` and ``block_bytes``, it affects performance but not the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    max_matches: int = 8
    verify_cost: float = 0.02
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.max_matches) < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and shingle_words and max_matches must be positive."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, to avoid floating-point error in comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def choose_matches(self, frequencies: np.ndarray, least_overlap: int) -> int:
        """Return the lowest-cost prefix overlap ``k``, given a set's document frequencies in ascending order.

        Each prefix shingle joins one posting per other document that contains it. At most ``postings / k`` documents
        can match the prefix ``k`` times, and each of them requires a full set comparison.
        """
        matches = np.arange(1, min(self.max_matches, least_overlap) + 1)
        postings = np.cumsum(frequencies - 1)[
            len(frequencies) - least_overlap + matches - 1
        ]
        return int(
            matches[
                np.argmin(
                    postings * (1 + self.verify_cost * len(frequencies) / matches)
                )
            ]
        )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    join: JaccardJoin = JaccardJoin(),
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id in its connected component).

    Rows with the same id are treated as one document, using the text that sorts first. Rows with a null id form one
    document per distinct text; their ``component_id`` is null unless they are connected to a document with an id.
    """
    component_has_no_id = ~F.col("named") & (F.col("root") >= FIRST_UNNAMED_RANK)
    return _assign_duplicate_groups(docs, id_col, text_col, join).select(
        F.when(F.col("named"), F.col("rank")).alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.when(~component_has_no_id, F.col("root")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    join: JaccardJoin = JaccardJoin(),
) -> DataFrame:
    """Keep the row with the smallest id in each of the ``near_duplicate_groups``, preserving all columns."""
    root_ranks = (
        _assign_duplicate_groups(docs, id_col, text_col, join)
        .filter("rank = root")
        .select("rank")
    )
    passthrough_cols = [f"_{position}" for position in range(len(docs.columns))]
    rows = docs.select("*", document_rank(column(id_col), column(text_col))).toDF(
        *passthrough_cols, "rank"
    )
    text_alias = passthrough_cols[docs.columns.index(text_col)]
    row_number = F.row_number().over(
        Window.partitionBy("rank").orderBy(F.asc_nulls_last(text_alias))
    )
    deduplicated = (
        rows.join(root_ranks, "rank", "left_semi")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return deduplicated.select(*passthrough_cols).toDF(*docs.columns)


def similar_pairs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    join: JaccardJoin = JaccardJoin(),
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets (``left_id``, ``right_id``, ``jaccard``) and a duplicate mapping.

    Documents with identical sets are represented by their smallest id. The mapping (``doc_id``, ``stands_in``) gives
    that canonical id for each of the others. Rows with a null id are excluded. The number of pairs is quadratic in
    group size; ``near_duplicate_groups`` avoids enumerating them.
    """
    sets = _build_prefix_sets(
        docs.filter(column(id_col).isNotNull()), id_col, text_col, join
    )
    duplicate_edges, prefixes = _deduplicate_sets(sets)
    postings = _build_first_match_postings(
        prefixes.withColumn("root", F.col("rank")), join
    )
    verified_pairs = _verify(_generate_candidate_pairs(postings, prefixes), sets, join)
    output_exprs = (
        "least(rank, other) AS left_id",
        "greatest(rank, other) AS right_id",
        "jaccard",
    )
    return verified_pairs.selectExpr(*output_exprs), duplicate_edges.toDF(
        "doc_id", "stands_in"
    )


def _assign_duplicate_groups(
    docs: DataFrame, id_col: str, text_col: str, join: JaccardJoin
) -> DataFrame:
    sets = _build_prefix_sets(docs, id_col, text_col, join)
    duplicate_edges, prefixes = _deduplicate_sets(sets)
    hot_keys = find_hot_keys(_build_postings(prefixes), ["shingle"])

    leader_edges = _verify(
        _leader_candidates(_build_postings(prefixes), hot_keys), sets, join
    )
    roots = find_connected_components(
        leader_edges.select("rank", "other").union(duplicate_edges)
    )

    postings = _build_first_match_postings(with_roots(prefixes, roots, "rank"), join)
    shingles = postings.groupBy("shingle").agg(
        F.expr("any(reach >= size) AND min(root) < max(root) AS mixed")
    )
    unresolved = stored(
        lookup_join(
            postings,
            shingles.filter("mixed").drop("mixed"),
            ["shingle"],
            "inner",
            hot_keys,
        )
    )
    cross_edges = stored(
        _verify(_generate_candidate_pairs(unresolved, prefixes), sets, join).select(
            "rank", "other"
        )
    )
    if not cross_edges.isEmpty():
        roots = find_connected_components(cross_edges.union(roots))
    return with_roots(sets.select("rank", "named", "size"), roots, "rank")


def _build_prefix_sets(
    docs: DataFrame, id_col: str, text_col: str, join: JaccardJoin
) -> DataFrame:
    """Return one row per document, with its shared shingles (rarest first) if it could match another document."""
    rows = docs.select(
        document_rank(column(id_col), column(text_col)).alias("rank"),
        column(id_col).isNotNull().alias("named"),
        column(text_col).cast("string").alias("text"),
    )
    blocks = Blocks(rows, join.block_bytes)
    frequencies = blocks.ask(
        lambda block: _count_document_frequencies(block, join), np.add
    )
    return stored(
        blocks.map(
            lambda block, reply: _choose_prefixes(block, reply, join),
            _SETS,
            frequencies,
        )
    )


def _shingle_sets(
    block: pa.RecordBatch, n: int
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return the block's documents and their distinct (shingle, document index) pairs, sorted by shingle."""
    docs = block.take(group_starts(block["rank"].to_numpy()))
    words = Words.split(docs["text"], WHITESPACE_DELIMITED_LOWERCASE)
    tokens, counts = words.hashes(), words.counts()
    shingles = ngram_hashes(tokens, n)
    is_shingle = words.room() >= n
    for length in range(1, n):
        starts = words.bounds[:-1][counts == length]
        shingles[starts] = ngram_hashes(
            tokens[(starts[:, None] + np.arange(length)).ravel()], length
        )[::length]
        is_shingle[starts] = True
    shingles = shingles[is_shingle]
    doc_indices = words.owners()[is_shingle]
    order = np.argsort(shingles, kind="stable")
    distinct = order[group_starts(shingles[order], doc_indices[order])]
    return docs, shingles[distinct], doc_indices[distinct]


def _count_document_frequencies(block: pa.RecordBatch, join: JaccardJoin) -> Request:
    _, shingles, _ = _shingle_sets(block, join.shingle_words)
    starts = group_starts(shingles)
    return Request([shingles[starts]], np.diff(starts, append=len(shingles)))


def _choose_prefixes(
    block: pa.RecordBatch, doc_frequencies: Reply, join: JaccardJoin
) -> pa.RecordBatch:
    """Choose each document's prefix. Shingles unique to it sort first and never match, so they are only counted."""
    docs, shingles, doc_indices = _shingle_sets(block, join.shingle_words)
    frequencies = np.repeat(
        doc_frequencies.values, np.diff(group_starts(shingles), append=len(shingles))
    )
    sizes, n_shared = (
        np.bincount(idx, minlength=len(docs))
        for idx in (doc_indices, doc_indices[frequencies > 1])
    )
    numerator, denominator = join.ratio
    least_overlap = -(-numerator * sizes // denominator)
    can_match = (sizes > 0) & (n_shared >= least_overlap)

    rows = np.flatnonzero(can_match[doc_indices])
    rows = rows[np.lexsort((frequencies[rows], doc_indices[rows]))]
    shingles, frequencies, offsets = (
        shingles[rows],
        frequencies[rows],
        lengths_to_offsets(sizes * can_match),
    )
    fingerprints = [None] * len(docs)
    matches = np.zeros(len(docs), np.int32)
    for doc_idx in np.flatnonzero(can_match):
        doc_slice = slice(offsets[doc_idx], offsets[doc_idx + 1])
        fingerprints[doc_idx] = xxhash.xxh3_128_digest(shingles[doc_slice])
        matches[doc_idx] = join.choose_matches(
            frequencies[doc_slice], least_overlap[doc_idx]
        )
    shared = pa.ListArray.from_arrays(
        lengths_to_offsets(n_shared * can_match),
        shingles[frequencies > 1].view(np.int64),
    )
    return pa.record_batch(
        {
            "rank": docs["rank"],
            "named": docs["named"],
            "size": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "shared": shared,
            "matches": matches,
            "prefix_length": (n_shared - least_overlap + matches).astype(np.int32),
        }
    )


def _deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edges from duplicate sets to their canonical (lowest-ranked) documents, and those documents' prefixes."""
    eligible = sets.filter(F.isnotnull("fingerprint"))
    fingerprints = eligible.select("fingerprint", "rank")
    canonical = fingerprints.groupBy("fingerprint").agg(F.min("rank").alias("other"))
    edges = (
        salted_lookup_join(fingerprints, canonical, "fingerprint")
        .filter("rank != other")
        .select("rank", "other")
    )
    prefixes = eligible.selectExpr(
        "rank",
        "size",
        "matches",
        "size(shared) AS n_shared",
        "slice(shared, 1, prefix_length) AS prefix",
    )
    return edges, stored(
        prefixes.join(canonical.selectExpr("other AS rank"), "rank", "left_semi")
    )


def _build_postings(prefixes: DataFrame) -> DataFrame:
    """Explode prefixes to one row per shingle. ``rest`` counts the set's shingles from that position onward."""
    exploded = prefixes.select("*", F.posexplode("prefix").alias("position", "shingle"))
    return exploded.withColumn("rest", F.expr("bigint(n_shared - position)")).drop(
        "prefix", "position", "n_shared"
    )


def _build_first_match_postings(prefixes: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return the postings that could be the first match of a similar pair (positional filter).

    At the first match, ``rest`` bounds the overlap, which limits the other set's size to at most ``reach``.
    """
    numerator, denominator = join.ratio
    max_size_expr = f"rest * {numerator + denominator} DIV {numerator} - size AS reach"
    postings = _build_postings(prefixes).filter(
        f"rest * {denominator} >= size * {numerator}"
    )
    return postings.selectExpr("shingle", "root", "rank", "size", max_size_expr)


def _leader_candidates(postings: DataFrame, hot: list[int]) -> DataFrame:
    """Pair each document with any other document that ranks first in at least ``matches`` of its posting lists."""
    leaders = postings.groupBy("shingle").agg(
        F.min("rank").alias("other"), F.count("*").alias("holders")
    )
    leaders = leaders.filter("holders > 1").drop("holders")
    joined = lookup_join(
        postings.select("shingle", "rank", "matches"),
        leaders,
        ["shingle"],
        "inner",
        hot,
    )
    pair_counts = (
        joined.filter("rank != other").groupBy("rank", "other", "matches").count()
    )
    return pair_counts.filter("count >= matches").select("rank", "other")


def _generate_candidate_pairs(postings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return cross-component document pairs that share a first-match shingle and have enough prefix overlap.

    The larger set of a pair probes the index for the smaller one. It joins first to the other components containing a
    shingle and only then to their members, so pairs within a component are never generated.
    """
    index = postings.filter("reach >= size").select(
        "shingle",
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("root", "rank", "size", "reach")
        ),
    )
    join_keys = ["shingle", "other_root"]
    size_bounds = (
        F.min("other_size").alias("least_size"),
        F.max("other_reach").alias("most_reach"),
    )
    component_bounds = index.groupBy(*join_keys).agg(*size_bounds)
    probes = salted_lookup_join(postings, component_bounds, "shingle")
    probes = probes.filter(
        "root != other_root AND least_size <= least(size, reach) AND size <= most_reach"
    )
    joined = lookup_join(
        index, probes, join_keys, "inner", find_hot_keys(index, join_keys)
    )
    joined = joined.filter(
        "(other_size, other_rank) < (size, rank) AND other_size <= reach AND size <= other_reach"
    )

    pairs = stored(joined.selectExpr("rank", "other_rank AS other").distinct())
    with_prefixes = _join_pair_attributes(
        pairs, prefixes.select("rank", "matches", "prefix")
    )
    candidates = with_prefixes.filter(
        "size(array_intersect(prefix, other_prefix)) >= least(matches, other_matches)"
    )
    return candidates.select("rank", "other")


def _verify(candidates: DataFrame, sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return the candidate pairs whose full sets meet the threshold, with their ``jaccard`` similarity."""
    numerator, denominator = join.ratio
    with_sets = _join_pair_attributes(
        stored(candidates),
        sets.filter(F.isnotnull("fingerprint")).select("rank", "size", "shared"),
    )
    with_overlap = with_sets.withColumn(
        "overlap", F.expr("bigint(size(array_intersect(shared, other_shared)))")
    )
    verified_pairs = with_overlap.filter(
        f"overlap * {numerator + denominator} >= (size + other_size) * {numerator}"
    )
    return verified_pairs.selectExpr(
        "rank", "other", "overlap / (size + other_size - overlap) AS jaccard"
    )


def _join_pair_attributes(pairs: DataFrame, attrs: DataFrame) -> DataFrame:
    """Join both documents' attributes onto materialized ``pairs``. Skip scanning ``attrs`` if there are no pairs."""
    attrs = attrs.filter(F.lit(not pairs.isEmpty()))
    other_attrs = attrs.toDF("other", *(f"other_{name}" for name in attrs.columns[1:]))
    return lookup_join(
        salted_lookup_join(pairs, attrs, "rank"),
        other_attrs,
        ["other"],
        "inner",
        find_hot_keys(pairs, ["other"]),
    )
