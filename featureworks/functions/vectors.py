"""Access MLlib vector entries without converting to dense vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def active_values(vector: Column) -> Column:
    """Return all values of a dense vector, or the explicitly stored values of a sparse vector."""
    return F.unwrap_udt(vector)["values"]


def active_indices(vector: Column) -> Column:
    """Return the indices of ``active_values`` in ascending order."""
    return F.coalesce(
        F.unwrap_udt(vector)["indices"],
        F.sequence(F.lit(0), F.array_size(active_values(vector)) - 1),
    )


def vector_entries(vector: Column) -> Column:
    """Return the active entries as an array of ``(index, value)`` structs, for use with ``inline``."""
    return F.arrays_zip(
        active_indices(vector).alias("index"), active_values(vector).alias("value")
    )


def vector_sum(vector: Column) -> Column:
    """Sum all entries of the vector."""
    return F.reduce(active_values(vector), F.lit(0.0), lambda acc, x: acc + x)
