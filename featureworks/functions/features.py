"""Scalar text and numeric features. Null strings are treated as empty, and null or NaN numbers as missing."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by Unicode whitespace or any of the four ASCII separator control characters.
_WORD = r"(?U)[^\s\x1c-\x1f]+"


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(number), number)


def non_finite_to_null(number: Column) -> Column:
    """Replace NaN and positive or negative infinity with null. Spark orders NaN above infinity."""
    return F.when(F.abs(number) < math.inf, number)


def null_to_empty(text: Column) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def text_length(text: Column) -> Column:
    """Return the text length in code points."""
    return F.length(null_to_empty(text))


def same_text(first: Column, second: Column) -> Column:
    """Return 1 if the strings are equal after lowercasing, else 0. No trimming or accent folding is applied."""
    return (F.lower(null_to_empty(first)) == F.lower(null_to_empty(second))).cast("int")


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words."""
    return F.regexp_count(null_to_empty(text), F.lit(_WORD))


def has_digit(text: Column) -> Column:
    """Return 1 if the text contains any Unicode decimal digit, else 0."""
    return null_to_empty(text).rlike(r"\p{Nd}").cast("int")


def presence_flag(number: Column) -> Column:
    """Return 1 if the number is neither null nor NaN, else 0."""
    return nan_to_null(number).isNotNull().cast("int")


def missing_flag(number: Column) -> Column:
    """Return 1 if the number is null or NaN, else 0."""
    return nan_to_null(number).isNull().cast("int")


def years_since(start_year: Column, reference_year: int) -> Column:
    """Return the years from ``start_year`` to ``reference_year``: negative for a later start, null for a missing one."""
    return reference_year - nan_to_null(start_year)


def log_count(count: Column) -> Column:
    """Compute ln(1 + count), treating a missing count as 0. Return null where the logarithm is undefined."""
    return F.log1p(F.coalesce(nan_to_null(count), F.lit(0.0)))


def bucketize(number: Column, edges: Sequence[float]) -> Column:
    """Return the index of the right-closed bucket containing the number, or null if there is none."""
    return F.coalesce(
        *(
            F.when((number > low) & (number <= high), float(index))
            for index, (low, high) in enumerate(pairwise(edges))
        )
    )


def bucket_missing_flag(number: Column, edges: Sequence[float]) -> Column:
    """Return 1 if the number is missing or outside all buckets, else 0."""
    return bucketize(number, (edges[0], edges[-1])).isNull().cast("int")
