"""Descriptive statistics for data profiling.

The scalar profiles return aggregate expressions, so they can be combined in one ``agg`` and one scan.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.features import non_finite_to_null, nan_to_null
from featureworks.operators.reshape import ColumnParser, unpivot_features, stack_tables
from featureworks.operators.sampling import class_sizes
from featureworks.session import checkpoint


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name, row count, column count and column names of each table."""

    def compute_shape(df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").alias("n_rows")).withColumns(
            {
                "n_columns": F.lit(len(df.columns)),
                "column_names": F.lit(",".join(df.columns)),
            }
        )

    return stack_tables(
        {name: compute_shape(df) for name, df in tables.items()}, "table_name"
    )


def coverage_counts(count_cols: Mapping[str, str]) -> list[Column]:
    """Return a ``with_<name>`` aggregate per column, counting the rows where it is positive."""
    return [
        F.count_if(F.col(column) > 0).alias(f"with_{name}")
        for name, column in count_cols.items()
    ]


def null_profile(columns: Sequence[str]) -> list[Column]:
    """Return a ``missing_<column>`` null count per column. NaN is not counted, and an empty table gives null."""
    return [
        F.sum(F.isnull(column).cast("int")).alias(f"missing_{column}")
        for column in columns
    ]


def numeric_summary(columns: Mapping[str, str]) -> list[Column]:
    """Return ``min_<name>``, ``max_<name>`` and ``avg_<name>`` aggregates per column, ignoring nulls."""
    agg_funcs = {"min": F.min, "max": F.max, "avg": F.avg}
    return [
        agg_func(column).alias(f"{prefix}_{name}")
        for name, column in columns.items()
        for prefix, agg_func in agg_funcs.items()
    ]


def value_histogram(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows per ``feature`` and distinct ``value`` in one scan, with partial aggregation before the shuffle."""
    return (
        unpivot_features(df, features, group_cols)
        .groupBy(*group_cols, "feature", "value")
        .agg(F.count("*").alias("n_rows"))
    )


def column_profile(df: DataFrame, features: Sequence[str], group_col: str) -> DataFrame:
    """Compute null and non-finite counts, and exact statistics of the finite values, per group and feature."""
    unpivoted = unpivot_features(df, features, [group_col]).withColumn(
        "finite", non_finite_to_null(F.col("value"))
    )
    return unpivoted.groupBy(group_col, "feature").agg(
        F.count("*").alias("n_rows"),
        (F.count("*") - F.count("value")).alias("n_null"),
        (F.count("value") - F.count("finite")).alias("n_not_finite"),
        F.count_distinct("finite").alias("n_distinct"),
        F.min("finite").alias("min_value"),
        F.max("finite").alias("max_value"),
        F.avg("finite").alias("mean_value"),
        F.stddev_pop("finite").alias("std_value"),
    )


def histogram_shift(
    df: DataFrame,
    features: Sequence[str],
    group_col: str,
    baseline: str,
    comparison_groups: Sequence[str],
) -> DataFrame:
    """Compute the total variation distance from the baseline histogram for each comparison group and feature.

    Every distinct value is a bin, and null and NaN share one. Empty groups are omitted from the result.
    """
    groups = [baseline, *comparison_groups]
    unpivoted = unpivot_features(df, features, [group_col]).withColumn(
        "value", nan_to_null(F.col("value"))
    )
    counts = F.array(*(F.count_if(F.col(group_col) == group) for group in groups))
    bins = checkpoint(unpivoted.groupBy("feature", "value").agg(counts.alias("counts")))
    first_feature_bins = bins.filter(F.col("feature") == features[0])
    group_sizes = first_feature_bins.agg(
        *(F.sum(F.col("counts")[index]) for index in range(len(groups)))
    ).first()

    def compare_to_baseline(index: int) -> Column:
        group_count = F.col("counts")[index]
        baseline_count = F.col("counts")[0]
        freq_diff = F.try_divide(group_count, F.lit(group_sizes[index])) - F.try_divide(
            baseline_count, F.lit(group_sizes[0])
        )
        return F.struct(
            F.lit(groups[index]).alias(group_col),
            group_count.alias("own"),
            baseline_count.alias("base"),
            freq_diff.alias("gap"),
        )

    return (
        bins.select(
            "feature",
            F.inline(F.array(*map(compare_to_baseline, range(1, len(groups))))),
        )
        .filter("gap IS NOT NULL AND own + base > 0")
        .groupBy(group_col, "feature")
        .agg(
            F.expr("count(*) AS n_bins"),
            F.expr("sum(if(base = 0, own, 0)) AS n_unseen_rows"),
            F.expr("least(sum(abs(gap)) / 2, 1d) AS distance"),
        )
    )


def cast_failures(
    df: DataFrame, parsers: Mapping[str, ColumnParser], group_col: str
) -> DataFrame:
    """Return the count and in-group fraction of rows that fail to parse, per group, column and raw value.

    There are only a few groups, so their sizes are inlined as literals; joining on the group would cause skew.
    """
    failure_exprs = (
        F.when(
            F.isnotnull(column) & parser(F.col(column)).isNull(),
            F.struct(
                F.lit(column).alias("column_name"), F.col(column).alias("raw_text")
            ),
        )
        for column, parser in parsers.items()
    )
    failures = df.select(group_col, F.inline(F.array(*failure_exprs))).filter(
        F.isnotnull("column_name")
    )
    counts = failures.groupBy(group_col, "column_name", "raw_text").agg(
        F.count("*").alias("n_rows")
    )
    group_size = F.coalesce(
        *(
            F.when(F.col(group_col) == group, n)
            for group, n in class_sizes(df, group_col).items()
        ),
        F.lit(1),
    )
    return counts.withColumn("row_share", F.col("n_rows") / group_size)
