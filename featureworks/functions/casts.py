"""Parse numbers and labels from raw strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted boolean label values, matched case-insensitively.
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")

_NUMBER_PATTERN = r"(?i)^\s*+[+-]?(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?|nan|inf(?:inity)?)\s*+\z"


def read_number(text: Column) -> Column:
    """Parse a string as a double, returning null if it is invalid.

    Accepts decimal or scientific notation, ``NaN``, ``Inf`` and ``Infinity``, case-insensitive and optionally signed.
    The regex rejects values that a plain cast accepts, such as ``1d`` or hexadecimal floats. It also avoids
    a JVM exception per unparseable value, which matters when a column mostly contains placeholders.
    """
    # A signed NaN is the only value that matches the regex but fails the cast.
    return F.when(
        text.rlike(_NUMBER_PATTERN),
        F.coalesce(text.try_cast("double"), F.lit(math.nan)),
    )


def read_label(text: Column) -> Column:
    """Parse a boolean label, ignoring case and surrounding whitespace. Return null for unrecognized values."""
    return F.when(text.rlike(_build_alternation_pattern(TRUE_VALUES)), True).when(
        text.rlike(_build_alternation_pattern(FALSE_VALUES)), False
    )


def is_invalid_label(text: Column) -> Column:
    """Check whether a label is non-null but cannot be parsed as a boolean."""
    return text.isNotNull() & ~text.rlike(
        _build_alternation_pattern(TRUE_VALUES + FALSE_VALUES)
    )


def encode_label(label: Column) -> Column:
    """Encode a boolean label as 1 or 0. A null label fails the job because it has no valid class."""
    return F.coalesce(
        label.cast("int"), F.raise_error("A row without a label cannot be encoded.")
    )


def _build_alternation_pattern(alternatives: tuple[str, ...]) -> str:
    return rf"(?i)^\s*+(?:{'|'.join(alternatives)})\s*+\z"
