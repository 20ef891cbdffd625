"""Tests that approximate results stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql import functions as F

from featureworks.operators.sketches import frequent_values
from featureworks.plans.numeric_features import impute_approx_medians
from featureworks.queries import features, quality
from featureworks.queries.inputs import ALL_BASE_ROWS_SQL, ALL_TITLES_SQL, unpivot_sql
from featureworks.schema import NUMBER_COLUMNS, NUMERIC_FEATURES, columns_ddl
from featureworks.sources.storage import create_small_df
from tests.support import assert_same_rows, fetch_sql_rows


def get_finite_values(folder):
    unpivoted_sql = unpivot_sql(ALL_BASE_ROWS_SQL, NUMERIC_FEATURES, "dataset")
    query = f"SELECT dataset, feature, list(value ORDER BY value) FROM ({unpivoted_sql}) WHERE isfinite(value) GROUP BY ALL"
    return {
        (dataset, feature): values
        for dataset, feature, values in fetch_sql_rows(folder, query)
    }


def test_approx_quantiles_are_within_rank_error(spark, folder):
    values_by_group = get_finite_values(folder)
    actual = quality.approx_feature_quantiles(spark, folder).collect()
    assert_same_rows(
        (row[:3] for row in actual),
        ((*group, pct) for group in values_by_group for pct in quality.PERCENTS),
    )
    for dataset, feature, pct, n, quantile in actual:
        values = values_by_group[dataset, feature]
        assert n == len(values) and quantile in values
        assert bisect_left(values, quantile) <= (pct / 100 + 0.001) * n + 1
        assert bisect_right(values, quantile) >= (pct / 100 - 0.001) * n - 1


def test_imputes_missing_values_with_one_training_median_per_column(spark, folder):
    raw_rows = fetch_sql_rows(
        folder,
        f"SELECT dataset, tconst, {', '.join(NUMBER_COLUMNS)} FROM ({ALL_TITLES_SQL})",
    )
    cleaned_rows = [
        [
            value if value is not None and math.isfinite(value) else None
            for value in row[2:]
        ]
        for row in raw_rows
    ]
    imputed_rows = features.approx_median_imputation(spark, folder).collect()
    values_by_group = get_finite_values(folder)
    medians = []
    for index, column in enumerate(NUMBER_COLUMNS if raw_rows else ()):
        (median,) = Counter(row[column] for row in imputed_rows) - Counter(
            numbers[index] for numbers in cleaned_rows
        )
        values = values_by_group["train", column]
        assert (
            max(bisect_left(values, median), len(values) - bisect_right(values, median))
            <= 0.501 * len(values) + 1
        )
        medians.append(median)
    expected = [
        (
            *row[:2],
            *(
                median if value is None else value
                for value, median in zip(numbers, medians)
            ),
            numbers.count(None),
        )
        for row, numbers in zip(raw_rows, cleaned_rows)
    ]
    assert_same_rows(imputed_rows, expected)


def test_column_without_training_values_stays_null(spark, tmp_path):
    rows = [
        ("train", 1.0, None, 1.0, 1.0),
        ("test", None, math.inf, 9.0, 9.0),
        ("test", 9.0, 9.0, 9.0, math.nan),
    ]
    titles_df = create_small_df(
        spark, rows, f"dataset string, {columns_ddl(NUMBER_COLUMNS, 'double')}"
    )
    assert_same_rows(
        impute_approx_medians(titles_df, str(tmp_path)),
        [
            ("train", 1.0, None, 1.0, 1.0, 1),
            ("test", 1.0, None, 9.0, 9.0, 2),
            ("test", 9.0, 9.0, 9.0, 1.0, 1),
        ],
    )


def assert_frequency_estimates(estimates, values):
    """Assert that ``estimates``, a mapping of value to estimated count, meets the error bounds for ``values``."""
    counts, n = Counter(values), len(values)
    assert {
        value for value, count in counts.items() if count >= 0.002 * n
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert counts[value] >= 0.001 * n and abs(estimate - counts[value]) <= 0.001 * n


def test_finds_frequent_values_when_sketch_exceeds_capacity(spark):
    # Of 400,000 rows, 100 values have exactly 0.2% each, 250 have 0.08% each, and the others occur once.
    value_expr = F.expr(
        "CASE WHEN id < 80000 THEN id % 100 WHEN id < 160000 THEN 100 + id % 250 ELSE id END"
    )
    df = (
        spark.range(400_000)
        .repartition(3)
        .select(value_expr.cast("string").alias("value"))
    )
    estimates = {
        row.value: row.approx_rows
        for row in frequent_values(df, "value", [], 0.002).collect()
    }
    assert_frequency_estimates(estimates, df.toArrow()["value"].to_pylist())
