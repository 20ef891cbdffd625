"""Helpers to rename, cast, filter, union and unpivot DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.features import non_finite_to_null

ColumnParser = Callable[[Column], Column]


def rename_select(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_mapping``, in order."""
    return df.select(*column_mapping).toDF(*column_mapping.values())


def lenient_cast(df: DataFrame, parsers: Mapping[str, ColumnParser]) -> DataFrame:
    """Replace string columns with their parsed values. Invalid values become null; no rows are dropped."""
    return df.withColumns(
        {column: parser(F.col(column)) for column, parser in parsers.items()}
    )


def strict_cast(df: DataFrame, parsers: Mapping[str, ColumnParser]) -> DataFrame:
    """Replace string columns with their parsed values. Nulls are preserved, and an invalid value fails the job."""

    def parse_or_raise(column: str, parser: ColumnParser) -> Column:
        error = F.raise_error(
            F.format_string("Cannot read %s from '%s'.", F.lit(column), column)
        )
        return F.when(F.isnotnull(column), F.coalesce(parser(F.col(column)), error))

    return df.withColumns(
        {column: parse_or_raise(column, parser) for column, parser in parsers.items()}
    )


def filter_positive(df: DataFrame, *count_cols: str) -> DataFrame:
    """Keep the rows where all ``count_cols`` are positive."""
    return df.filter(reduce(and_, (F.col(column) > 0 for column in count_cols)))


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def stack_tables(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union tables, prepending each table's name as ``source_col``. Filtering on it prunes the other scans."""
    return union_by_name(
        df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into (``feature``, ``value``) rows, keeping ``id_cols``."""
    cast_df = df.selectExpr(
        *id_cols, *(f"double(`{feature}`) AS `{feature}`" for feature in features)
    )
    stack_args = ", ".join(f"'{feature}', `{feature}`" for feature in features)
    return cast_df.selectExpr(
        *id_cols, f"stack({len(features)}, {stack_args}) AS (feature, value)"
    )


def unpivot_finite_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply ``unpivot_features`` and drop null, NaN and infinite values."""
    return unpivot_features(df, features, id_cols).filter(
        non_finite_to_null(F.col("value")).isNotNull()
    )
