"""Single-pass approximate statistics using mergeable sketches. Only bounded-size sketches are shuffled."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.features import non_finite_to_null
from featureworks.operators.reshape import unpivot_finite_features

# Maximum quantile rank error, as a fraction of the row count.
RANK_ERROR = 0.0002

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_REGISTER_BITS = 14


def approx_quantiles(
    df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the approximate quantile and exact count of finite values per group, feature and ``pct``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketch_df = (
        unpivot_finite_features(df, features, by)
        .groupBy(*by, "feature")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx(
                "value", probabilities, math.ceil(1 / RANK_ERROR)
            ).alias("quantiles"),
        )
    )
    exploded = F.inline(
        F.arrays_zip(
            F.lit(list(percentiles)).alias("pct"),
            F.col("quantiles").alias("quantile_value"),
        )
    )
    return sketch_df.select("*", exploded).select(
        *by, "feature", "pct", "n_values", "quantile_value"
    )


def fill_missing(
    df: DataFrame, features: Sequence[str], fill_values: Mapping[str, float]
) -> DataFrame:
    """Impute null, NaN and infinite values from ``fill_values`` and count them per row in ``n_missing``.

    Missing values are left as null for features without a fill value.
    """
    cleaned_df = df.withColumns(
        {feature: non_finite_to_null(F.col(feature)) for feature in features}
    )
    counted_df = cleaned_df.withColumn(
        "n_missing", sum(F.isnull(feature).cast("int") for feature in features)
    )
    return counted_df.fillna(dict(fill_values))


def approx_distinct(column: str) -> Column:
    """Return an aggregate expression that estimates the number of distinct non-null strings."""
    # Prefix every value because the sketch ignores empty strings.
    return F.hll_sketch_estimate(
        F.hll_sketch_agg(F.concat(F.lit(":"), column), _REGISTER_BITS)
    )


def frequent_values(
    df: DataFrame, column: str, by: Sequence[str], min_support: float
) -> DataFrame:
    """Return values that make up at least ``min_support`` of a group's non-null rows, with counts in ``approx_rows``.

    There are no false negatives, and values with support below ``min_support / 2`` are never returned. The count
    error is at most ``min_support / 2`` of the group's non-null rows.
    """
    eps = min_support / 4
    # A frequent-items sketch tracking m items has a count error below 3 / m of the row count.
    top_k = F.call_function(
        "approx_top_k",
        F.col(column),
        F.lit(math.ceil(2 / min_support)),
        F.lit(math.ceil(3 / eps)),
    )
    sketch_df = (
        df.filter(F.isnotnull(column))
        .groupBy(*by)
        .agg(F.count("*").alias("n_values"), top_k.alias("top"))
    )
    return (
        sketch_df.select(*by, "n_values", F.inline("top"))
        .filter(F.col("count") >= F.col("n_values") * (min_support - eps))
        .select(
            *by,
            F.col("item").alias(column),
            "n_values",
            F.col("count").alias("approx_rows")
        )
    )
