"""Queries for engineered, scaled and text features, and the design matrix that combines them."""

from pyspark.sql import DataFrame, SparkSession

from featureworks.operators.scaling import Scaler
from featureworks.operators.text import TermWeights
from featureworks.plans import design_matrix, numeric_features, title_text
from featureworks.plans.derived_features import add_derived_features
from featureworks.plans.titles import filter_dataset
from featureworks.queries.inputs import (
    ALL_BASE_ROWS_SQL,
    ALL_TITLES_SQL,
    TRAIN_BASE_ROWS_SQL,
    TRAIN_TITLES_SQL,
    all_base_rows,
    all_titles,
    unpivot_sql,
    train_base_rows,
    train_titles,
)
from featureworks.schema import NUMBER_COLUMNS, NUMERIC_FEATURES
from featureworks.session import new_scratch_path
from featureworks.sources.storage import materialize


def derived_feature_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base rows of all datasets with the 13 engineered features."""
    return add_derived_features(all_base_rows(spark, folder))


RUNTIME_BUCKET_SQL = """
    CASE WHEN runtime_minutes > 0 AND runtime_minutes <= 300
    THEN len([edge FOR edge IN [60, 90, 120, 150] IF edge < runtime_minutes]) END
"""

DERIVED_COLUMNS_SQL = rf"""
    length(coalesce(primary_title, ''))::INT AS title_length,
    length(coalesce(original_title, ''))::INT AS original_title_length,
    (lower(coalesce(primary_title, '')) = lower(coalesce(original_title, '')))::INT AS same_title,
    (isnan(end_year) IS FALSE)::INT AS has_end_year,
    (isnan(runtime_minutes) IS NOT FALSE)::INT AS runtime_missing,
    (isnan(start_year) IS NOT FALSE)::INT AS start_year_missing,
    (isnan(num_votes) IS NOT FALSE)::INT AS num_votes_missing,
    CASE WHEN num_votes_missing = 1 THEN 0 WHEN num_votes > -1 THEN ln(1 + num_votes) END AS log_num_votes,
    CASE WHEN start_year_missing = 0 THEN 2025 - start_year END AS movie_age,
    ({RUNTIME_BUCKET_SQL})::DOUBLE AS runtime_bucket,
    (runtime_bucket IS NULL)::INT AS runtime_bucket_missing,
    len(regexp_extract_all(coalesce(primary_title, ''), '[^\pZ\x09-\x0d\x1c-\x1f\x85]+'))::INT AS title_word_count,
    regexp_matches(coalesce(primary_title, ''), '\p{{Nd}}')::INT AS title_has_number
"""

DERIVED_FEATURE_TABLES_SQL = (
    f"SELECT *, {DERIVED_COLUMNS_SQL} FROM ({ALL_BASE_ROWS_SQL})"
)


def numeric_fit_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact medians, means and scales of the six numeric features on the training rows."""
    return numeric_features.store_statistics(
        train_base_rows(spark, folder), new_scratch_path(spark, "statistics")
    )


NUMERIC_FIT_STATISTICS_SQL = f"""
WITH cells AS (
    SELECT feature, CASE WHEN isfinite(value) THEN value END AS value
    FROM ({unpivot_sql(TRAIN_BASE_ROWS_SQL, NUMERIC_FEATURES, "tconst")})
),
medians AS (SELECT feature, median(value) AS median_value FROM cells GROUP BY feature HAVING count(value) > 0)
SELECT
    feature,
    (list_position({list(NUMERIC_FEATURES)}, feature) - 1)::INT AS feature_index,
    count(*) - count(value) AS n_missing,
    median_value,
    avg(coalesce(value, median_value)) AS mean_value,
    CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(coalesce(value, median_value)) END AS scale_value
FROM cells JOIN medians USING (feature)
GROUP BY feature, median_value
"""


def scaled_numeric_features(spark: SparkSession, folder: str) -> DataFrame:
    """Impute and standardise the numeric features of all datasets using the training statistics."""
    base_df = materialize(
        all_base_rows(spark, folder).select("dataset", "tconst", *NUMERIC_FEATURES)
    )
    scaler = Scaler.fit(filter_dataset(base_df, "train"), NUMERIC_FEATURES)
    return scaler.transform(base_df).select("dataset", "tconst", *scaler.output_columns)


_SCALED_COLUMNS_SQL = ", ".join(f"""(
        SELECT (CASE WHEN isfinite({feature}) THEN {feature} ELSE median_value END - mean_value) / scale_value
        FROM statistics WHERE feature = '{feature}'
    ) AS z_{feature}""" for feature in NUMERIC_FEATURES)

SCALED_NUMERIC_FEATURES_SQL = f"""
WITH statistics AS MATERIALIZED ({NUMERIC_FIT_STATISTICS_SQL})
SELECT dataset, tconst, {_SCALED_COLUMNS_SQL} FROM ({ALL_BASE_ROWS_SQL})
"""


def approx_median_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing numeric values in all datasets with approximate training medians."""
    numeric_df = all_titles(spark, folder).select("dataset", "tconst", *NUMBER_COLUMNS)
    return numeric_features.impute_approx_medians(
        numeric_df, new_scratch_path(spark, "fill-values")
    )


TOKEN_LIST_SQL = """
    CASE
        WHEN coalesce(primary_title, '') = '' THEN ['']
        WHEN regexp_matches(primary_title, '[^[:space:]]')
        THEN regexp_split_to_array(regexp_replace(lower(primary_title), '[[:space:]]+$', ''), '[[:space:]]')
    END
"""


def _tokens_sql(rows: str) -> str:
    """Build SQL that emits one row per title token, with a ``row_id`` and its 32-bit MurmurHash3 bucket (``slot``)."""

    def mul32(expr: str, factor: int) -> str:
        return f"(({expr}) * {factor} % {2**32})"

    def rotl32(expr: str, bits: int) -> str:
        return f"((({expr}) * {2**32 + 1} >> {32 - bits}) % {2**32})"

    def mix_block(block_index: str) -> str:
        word = " + ".join(
            f"coalesce(bytes[4 * ({block_index}) + {byte + 1}], 0) * {256**byte}"
            for byte in range(4)
        )
        return mul32(rotl32(mul32(word, 0xCC9E2D51), 15), 0x1B873593)

    return f"""
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({rows})),
    tokens AS (SELECT *, unnest({TOKEN_LIST_SQL}) AS token FROM numbered),
    encoded AS MATERIALIZED (
        SELECT token, [('0x' || pair)::INT::HUGEINT FOR pair IN regexp_extract_all(hex(encode(token)), '..')] AS bytes
        FROM (SELECT DISTINCT token FROM tokens)
    ),
    blocks AS MATERIALIZED (
        SELECT token, bytes, list_reduce(
            [{mix_block("block")} FOR block IN range(len(bytes) // 4)],
            lambda state, word: ({rotl32("xor(state, word)", 13)} * 5 + {0xE6546B64}) % {2**32},
            42::HUGEINT
        ) AS state
        FROM encoded
    ),
    hashed AS (
        SELECT
            token,
            xor(xor(state, {mix_block("len(bytes) // 4")}), len(bytes)) AS ended,
            {mul32("xor(ended, ended >> 16)", 0x85EBCA6B)} AS mixed,
            {mul32("xor(mixed, mixed >> 13)", 0xC2B2AE35)} AS remixed,
            xor(remixed, remixed >> 16) AS code
        FROM blocks
    )
    SELECT tokens.*, (((code - (code >> 31) * {2**32}) % 2000 + 2000) % 2000)::INT AS slot
    FROM tokens JOIN hashed USING (token)
    """


def title_idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fit IDF weights for all 2,000 title hash buckets on the training rows and store them."""
    weights = TermWeights.fit(train_titles(spark, folder), title_text.TITLE)
    return title_text.store_title_weights(
        spark, weights, new_scratch_path(spark, "title-weights")
    )


TITLE_IDF_WEIGHTS_SQL = f"""
SELECT
    slot::INT AS slot,
    (SELECT count(*) FROM train_titles) AS n_documents,
    count(DISTINCT row_id) AS doc_freq,
    ln(((SELECT count(*) FROM train_titles) + 1) / (doc_freq + 1)) AS idf
FROM range(2000) AS slots (slot) LEFT JOIN ({_tokens_sql(TRAIN_TITLES_SQL)}) USING (slot)
GROUP BY slots.slot
"""


def title_tfidf_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store and explode the TF-IDF vectors of all titles, with IDF fitted on the training rows only."""
    vectors_df = title_text.build_title_vectors(
        all_titles(spark, folder), new_scratch_path(spark, "title-vectors")
    )
    return title_text.explode_title_vectors(vectors_df)


TITLE_TFIDF_TABLES_SQL = f"""
SELECT dataset, tconst, slot, count(*)::INT AS tf, count(*) * idf AS tfidf
FROM ({_tokens_sql(ALL_TITLES_SQL)}) JOIN ({TITLE_IDF_WEIGHTS_SQL}) USING (slot)
GROUP BY row_id, dataset, tconst, slot, idf
"""


def title_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return every token in the training titles with its hash bucket, frequency and label counts."""
    return title_text.build_vocabulary(train_titles(spark, folder))


TITLE_VOCABULARY_SQL = f"""
SELECT
    token, slot,
    count(*) AS n_occurrences,
    count(DISTINCT row_id) AS n_rows,
    count(DISTINCT row_id) FILTER (label) AS n_true,
    count(DISTINCT row_id) FILTER (NOT label) AS n_false
FROM ({_tokens_sql(TRAIN_TITLES_SQL)})
GROUP BY token, slot
"""


def slot_collision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct title tokens per hash bucket, to assess whether there are enough buckets."""
    return title_text.find_hash_collisions(all_titles(spark, folder))


SLOT_COLLISION_REPORT_SQL = f"""
SELECT
    slot,
    count(*) FILTER (n > 0) AS n_tokens,
    sum(n)::BIGINT AS n_occurrences,
    first(token ORDER BY n DESC, token) FILTER (n > 0) AS top_token,
    max(n) / nullif(sum(n), 0) AS top_share,
    count(*) FILTER (n = 0) AS n_unseen_tokens
FROM (SELECT slot, token, count(*) FILTER (dataset = 'train') AS n FROM ({_tokens_sql(ALL_TITLES_SQL)}) GROUP BY ALL)
GROUP BY slot
"""


def combined_design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labelled training vectors in long format: six scaled features, then 2,000 title hash buckets."""
    train_df = materialize(train_base_rows(spark, folder))
    featurizer = design_matrix.Featurizer.fit(train_df, train_df)
    matrix_df = design_matrix.build_design_matrix(
        train_df, featurizer, new_scratch_path(spark, "design-matrix")
    )
    return design_matrix.explode_design_matrix(matrix_df, featurizer)


COMBINED_DESIGN_MATRIX_SQL = f"""
SELECT
    tconst, label::INT AS label_code, feature_index,
    (CASE WHEN isfinite(value) THEN value ELSE median_value END - mean_value) / scale_value AS feature_value
FROM ({unpivot_sql(TRAIN_BASE_ROWS_SQL, NUMERIC_FEATURES, "tconst, label")})
JOIN ({NUMERIC_FIT_STATISTICS_SQL}) USING (feature)
WHERE label IS NOT NULL
UNION ALL
SELECT tconst, label::INT, 6 + slot, count(*) * idf
FROM ({_tokens_sql(TRAIN_TITLES_SQL)}) JOIN ({TITLE_IDF_WEIGHTS_SQL}) USING (slot)
WHERE label IS NOT NULL
GROUP BY row_id, tconst, label, slot, idf
"""
