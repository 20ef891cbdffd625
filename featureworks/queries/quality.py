"""Data profiling and data quality queries for the title and credit tables."""

from pyspark.sql import DataFrame, SparkSession

from featureworks.operators import profile, screening
from featureworks.operators.sketches import approx_quantiles
from featureworks.plans import quality
from featureworks.plans.crew import count_crew_by_title
from featureworks.plans.derived_features import DERIVED_FEATURES, add_derived_features
from featureworks.plans.titles import COLUMN_PARSERS, filter_labelled
from featureworks.queries.features import (
    DERIVED_COLUMNS_SQL,
    DERIVED_FEATURE_TABLES_SQL,
    RUNTIME_BUCKET_SQL,
)
from featureworks.queries.inputs import (
    ALL_BASE_ROWS_SQL,
    CREDITS_SQL,
    RAW_TITLES_SQL,
    TRAIN_BASE_ROWS_SQL,
    TRAIN_TITLES_SQL,
    all_base_rows,
    unpivot_sql,
    label_sql,
    number_sql,
    train_base_rows,
    train_titles,
)
from featureworks.schema import DIRECTING, HIDDEN_DATASETS, NUMERIC_FEATURES
from featureworks.session import new_scratch_path
from featureworks.sources.tables import read_credits, read_raw_titles, read_table

PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# Low-cardinality features whose histograms can be compared bin by bin.
BINNED_FEATURES = (
    "start_year",
    "runtime_bucket",
    "num_directors",
    "num_writers",
    "title_word_count",
    "same_title",
    "has_end_year",
    "num_votes_missing",
)


def shard_label_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Count the labels in each training shard and flag shards that would fail a strict cast or strict training."""
    return quality.validate_shard_labels(read_table(spark, folder, "train_titles"))


SHARD_LABEL_GATE_SQL = f"""
SELECT
    source_file,
    count(*) AS n_rows,
    count(*) FILTER (value) AS n_true,
    count(*) FILTER (NOT value) AS n_false,
    count(*) - count(label) AS n_null,
    count(label) - count(value) AS n_invalid,
    min(label) FILTER (value IS NULL) AS first_invalid,
    n_invalid = 0 AS passes_cast,
    n_invalid = 0 AND n_null = 0 AS passes_training
FROM (SELECT *, {label_sql("label")} AS value FROM train_titles)
GROUP BY source_file
"""


def cast_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the raw values that fail numeric or label casts, with their frequencies."""
    return profile.cast_failures(
        read_raw_titles(spark, folder), COLUMN_PARSERS, "dataset"
    )


CAST_FAILURE_REPORT_SQL = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY dataset) AS n_all FROM ({RAW_TITLES_SQL}))
SELECT dataset, column_name, raw_text, count(*) AS n_rows, count(*) / n_all AS row_share
FROM (UNPIVOT sized ON start_year, end_year, runtime_minutes, num_votes, label INTO NAME column_name VALUE raw_text)
WHERE if(column_name = 'label', {label_sql("raw_text")} IS NULL, {number_sql("raw_text")} IS NULL)
GROUP BY dataset, column_name, raw_text, n_all
"""


def repeated_title_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate title ids within or across datasets and report whether their rows conflict."""
    return quality.find_duplicate_keys(read_raw_titles(spark, folder))


REPEATED_TITLE_KEYS_SQL = f"""
SELECT
    tconst,
    count(*) FILTER (dataset = 'train') AS n_train,
    count(*) FILTER (dataset = 'validation') AS n_validation,
    count(*) FILTER (dataset = 'test') AS n_test,
    count(DISTINCT [primary_title, original_title, start_year, end_year, runtime_minutes, num_votes]) AS n_versions,
    count(DISTINCT {label_sql("label")}) = 2 AS label_conflict
FROM ({RAW_TITLES_SQL})
WHERE tconst IS NOT NULL
GROUP BY tconst
HAVING count(*) > 1
"""


def feature_key_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find title ids that do not join one-to-one between the titles and the director counts."""
    director_counts = count_crew_by_title(read_credits(spark, folder, [DIRECTING]))
    return quality.check_feature_keys(
        read_raw_titles(spark, folder), director_counts, new_scratch_path(spark, "keys")
    )


FEATURE_KEY_MISMATCHES_SQL = f"""
SELECT
    tconst, coalesce(titles.n, 0) AS n_left, coalesce(counts.n, 0) AS n_right,
    if(n_left > n_right, 'left', 'right') AS surplus_side
FROM (SELECT tconst, count(*) AS n FROM ({RAW_TITLES_SQL}) GROUP BY tconst) AS titles
FULL JOIN (SELECT DISTINCT movie AS tconst, 1::BIGINT AS n FROM directing) AS counts USING (tconst)
WHERE tconst IS NOT NULL AND n_left != n_right
"""


def crew_edge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the nulls, placeholders, duplicate pairs and orphaned credits that distort the crew counts."""
    return quality.profile_credit_quality(
        read_raw_titles(spark, folder), read_credits(spark, folder)
    )


CREW_EDGE_QUALITY_SQL = rf"""
WITH known AS (SELECT DISTINCT tconst FROM ({RAW_TITLES_SQL}) WHERE tconst IS NOT NULL),
edges AS (
    SELECT *,
        tconst IS NOT NULL AND tconst NOT IN (FROM known) AS is_orphan,
        count(tconst) OVER (PARTITION BY relation, tconst) AS per_movie
    FROM ({CREDITS_SQL})
)
SELECT
    relation,
    count(per_movie) AS n_edges,
    n_edges - count(tconst) AS n_null_movie,
    n_edges - count(person_id) AS n_null_person,
    count(*) FILTER (person_id = '\N') AS n_placeholder,
    n_edges - count(DISTINCT [tconst, person_id]) FILTER (per_movie IS NOT NULL) AS n_repeats,
    count(*) FILTER (is_orphan) AS n_orphan_edges,
    count(DISTINCT tconst) FILTER (is_orphan) AS n_orphan_movies,
    (SELECT count(*) FROM known) - count(DISTINCT tconst) FILTER (NOT is_orphan) AS n_uncredited_titles,
    coalesce(max(per_movie), 0) AS max_per_movie
FROM (VALUES ('directing'), ('writing')) AS relations (relation) LEFT JOIN edges USING (relation)
GROUP BY relation
"""


def dataset_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics of the six numeric features for train, validation and test."""
    return profile.column_profile(
        all_base_rows(spark, folder), NUMERIC_FEATURES, "dataset"
    )


DATASET_COLUMN_PROFILE_SQL = f"""
SELECT
    dataset, feature,
    count(*) AS n_rows,
    count(*) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (NOT isfinite(value)) AS n_not_finite,
    count(DISTINCT value) FILTER (isfinite(value)) AS n_distinct,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS mean_value,
    stddev_pop(value) FILTER (isfinite(value)) AS std_value
FROM ({unpivot_sql(ALL_BASE_ROWS_SQL, NUMERIC_FEATURES, "dataset")})
GROUP BY dataset, feature
"""


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of each numeric feature per dataset."""
    return approx_quantiles(
        all_base_rows(spark, folder), NUMERIC_FEATURES, PERCENTS, by=["dataset"]
    )


def dataset_histogram_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure distribution shift from train to validation and test by comparing feature histograms."""
    features_df = add_derived_features(all_base_rows(spark, folder))
    return profile.histogram_shift(
        features_df, BINNED_FEATURES, "dataset", "train", HIDDEN_DATASETS
    )


DATASET_HISTOGRAM_SHIFT_SQL = f"""
WITH shares AS (
    SELECT
        dataset, feature, coalesce(value, 'NaN'::DOUBLE) AS bin, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY dataset, feature) AS share
    FROM ({unpivot_sql(DERIVED_FEATURE_TABLES_SQL, BINNED_FEATURES, "dataset")})
    GROUP BY dataset, feature, bin
),
bins AS (
    SELECT
        other, feature, bin,
        sum(n) FILTER (dataset = 'train') AS n_train,
        sum(n) FILTER (dataset = other) AS n_other,
        sum(if(dataset = 'train', share, -share)) AS gap
    FROM (SELECT *, unnest(if(dataset = 'train', ['validation', 'test'], [dataset])) AS other FROM shares)
    GROUP BY other, feature, bin
)
SELECT
    other AS dataset, feature,
    count(*) AS n_bins,
    coalesce(sum(n_other) FILTER (n_train IS NULL), 0)::BIGINT AS n_unseen_rows,
    sum(abs(gap)) / 2 AS distance
FROM bins
GROUP BY other, feature
HAVING count(n_train) > 0 AND count(n_other) > 0
"""


def label_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of highly rated titles by decade and runtime bucket, with subtotals."""
    return quality.label_rates(filter_labelled(train_titles(spark, folder)))


LABEL_RATE_BY_SEGMENT_SQL = f"""
SELECT
    coalesce(decade, 'all') AS start_decade,
    coalesce(band, 'all') AS runtime_band,
    count(*) AS n_movies,
    count(*) FILTER (label) AS n_true,
    avg(label::INT) AS true_share,
    avg(num_votes) FILTER (isfinite(num_votes)) AS avg_votes
FROM (
    SELECT *,
        if(start_year BETWEEN 0 AND 9999, (floor(start_year / 10) * 10)::INT::VARCHAR, 'unknown') AS decade,
        coalesce(({RUNTIME_BUCKET_SQL})::VARCHAR, 'unknown') AS band
    FROM ({TRAIN_TITLES_SQL})
    WHERE label IS NOT NULL
)
GROUP BY CUBE (decade, band)
HAVING count(*) > 0
"""


def feature_label_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute class means and label correlation for the 19 numeric and engineered features."""
    features_df = add_derived_features(filter_labelled(train_base_rows(spark, folder)))
    return screening.label_correlation(
        features_df, NUMERIC_FEATURES + DERIVED_FEATURES, "label"
    )


_TRAIN_DERIVED_SQL = f"SELECT *, {DERIVED_COLUMNS_SQL} FROM ({TRAIN_BASE_ROWS_SQL})"

FEATURE_LABEL_CORRELATION_SQL = f"""
WITH cells AS (
    FROM ({unpivot_sql(_TRAIN_DERIVED_SQL, NUMERIC_FEATURES + DERIVED_FEATURES, "label")})
    WHERE isfinite(value) AND label IS NOT NULL
)
SELECT
    feature,
    count(value) AS n_rows,
    avg(value) FILTER (label) AS mean_true,
    avg(value) FILTER (NOT label) AS mean_false,
    CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT label) > 1 THEN corr(value, label::INT) END AS correlation
FROM unnest({list(NUMERIC_FEATURES + DERIVED_FEATURES)}) AS features (feature) LEFT JOIN cells USING (feature)
GROUP BY feature
"""


def feature_best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most accurate classification threshold and the ROC AUC for each numeric feature."""
    return screening.best_thresholds(
        filter_labelled(train_base_rows(spark, folder)), NUMERIC_FEATURES, "label"
    )


FEATURE_BEST_THRESHOLD_SQL = f"""
WITH cells AS (
    SELECT *,
        count(*) OVER whole AS n_rows,
        count(*) FILTER (label) OVER whole AS n_true,
        n_true + sum(if(label, -1, 1)) OVER (whole ORDER BY value) AS correct_above,
        (rank() OVER (whole ORDER BY value) + count(*) OVER (whole ORDER BY value)) / 2 AS mid_rank
    FROM ({unpivot_sql(TRAIN_BASE_ROWS_SQL, NUMERIC_FEATURES, "label")})
    WHERE isfinite(value) AND label IS NOT NULL
    WINDOW whole AS (PARTITION BY feature)
),
areas AS (
    SELECT
        feature,
        (sum(mid_rank) FILTER (label) - n_true * (n_true + 1) / 2) / nullif(n_true * (n_rows - n_true), 0) AS auc
    FROM cells
    GROUP BY feature, n_true, n_rows
),
rules AS (
    SELECT
        feature, n_rows, value AS threshold,
        unnest(['above', 'at_most']) AS direction,
        unnest([correct_above, n_rows - correct_above])::BIGINT AS n_correct
    FROM cells
)
SELECT rules.*, n_correct / n_rows AS accuracy, auc
FROM rules JOIN areas USING (feature)
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY n_correct DESC, threshold, direction) = 1
"""
