"""Helpers that prevent repeated evaluation of expensive expressions.

Catalyst inlines an expression into every lambda and pushed-down filter that references it. That is harmless for
arithmetic, but very expensive when the expression parses a whole file.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def projection_barrier(**columns: Column) -> Column:
    """Wrap the columns in a one-row generator for ``select`` so downstream filters do not inline their expressions."""
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
