"""Queries that apply each corpus operator to a full table. Each takes a SparkSession and a folder of Parquet tables.

Where present, ``<QUERY>_SQL`` is the equivalent DuckDB query, run against views named after the tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.errors import DataError
from featureworks.llm.decontamination import find_leaks
from featureworks.llm.embedding_dedup import find_embedding_duplicates
from featureworks.llm.frames import stored
from featureworks.llm.jaccard_join import near_duplicate_groups
from featureworks.llm.language_id import (
    fit_text_model,
    identify_languages,
    identify_pages,
)
from featureworks.llm.license_scan import scan_licenses
from featureworks.llm.lm_scoring import score_documents
from featureworks.llm.packing import pack_examples
from featureworks.llm.substring_dedup import remove_repeats
from featureworks.llm.tokenizer import tokenizer_file
from featureworks.llm.warc import read_warc, resolve_revisits, write_warc
from featureworks.operators.reshape import union_by_name
from featureworks.session import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 2

# Placeholder date, because the pages table has no capture timestamp.
_ARCHIVE_DATE = "1970-01-01T00:00:00Z"

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table, which is expected to have at least the columns listed in ``SCHEMAS``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group at a Jaccard threshold of 0.8."""
    return near_duplicate_groups(read_corpus_table(spark, folder, "documents"))


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each page and document using a text model trained on labelled documents.

    Pages use their markup and URL as additional signals; documents use ``lang`` and ``source``. Each output row has
    either a ``doc_id`` or a ``page_id``.
    """
    documents, pages = (
        read_corpus_table(spark, folder, name) for name in ("documents", "pages")
    )
    model = fit_text_model(documents)
    cols = ("language", "confidence", "text_language", "accepted")
    doc_languages_df = identify_languages(
        documents, model, F.col("text"), F.col("lang"), F.col("source")
    )
    prediction_dfs = [
        doc_languages_df.select("doc_id", *cols),
        identify_pages(pages, model).select("page_id", *cols),
    ]
    return union_by_name(prediction_dfs).select("doc_id", "page_id", *cols)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's removed word count and a digest of the remaining text."""
    deduped_df = remove_repeats(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, unnest(list_transform(
        range(1, len(words) - 18), lambda i: array_to_string(words[i:i + 19], ' ')
    )) AS passage FROM split
), judged AS (
    SELECT *, passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM placed
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's same-label matches at a cosine threshold of 0.98, its duplicate group and a keep flag."""
    return find_embedding_duplicates(
        read_corpus_table(spark, folder, "embeddings"), label_col="label"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and a checksum of its token ids."""
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    chunks = pack_examples(
        documents, tokenizer_file(TOKENIZER), END_ID, ids_as_bytes=True
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_perplexities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's stupid-backoff score, using trigram counts from all other documents."""
    return score_documents(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all pages through WARC and return each page's payload size, digest and revisit target."""
    path = new_scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, folder, "pages"), path, _ARCHIVE_DATE)
    summaries = (
        "bigint(page_id) AS page_id",
        "bigint(length(payload)) AS bytes",
        "sha2(payload, 256) AS digest",
    )
    records = stored(
        read_warc(spark, path).selectExpr(
            "record_id", "record_type", "refers_to", "problem", *summaries
        )
    )
    if bad_record := records.filter(F.isnotnull("problem")).first():
        raise DataError(
            f"The archives in {path} do not read back: {bad_record.problem} at {bad_record.record_id}."
        )
    return resolve_revisits(records, ["page_id", "bytes", "digest"]).selectExpr(
        "page_id",
        "coalesce(original_bytes, bytes) AS payload_bytes",
        "coalesce(original_digest, digest) AS payload_digest",
        "record_type",
        "original_page_id AS refers_to",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), referring AS (
    SELECT *,
        if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matching item ids."""
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return find_leaks(
        documents, read_corpus_table(spark, folder, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


BENCHMARK_LEAKS_SQL = r"""
WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 10) AS n, unnest(list_transform(
        range(1, greatest(len(words) - 9, 1) + 1), lambda i: array_to_string(words[i:i + 9], ' ')
    )) AS run FROM split WHERE doc_id IS NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, n, unnest(range(len(words) - n + 1)) AS place,
        unnest(list_transform(range(1, len(words) - n + 2), lambda i: array_to_string(words[i:i + n - 1], ' '))) AS run
    FROM split, (SELECT DISTINCT n FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT doc_id, item, unnest(range(place, place + n)) AS word FROM runs JOIN windows USING (run, n))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the license notices in each document and the most restrictive category among them."""
    return scan_licenses(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )
