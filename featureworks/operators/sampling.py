"""Deterministic splits, cross-validation folds and class weights.

Randomness comes from hashing a row's content with a seed, never from its position. Results are therefore independent
of input order and partitioning, and a task retried after an executor failure produces the same output.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.errors import DataError
from featureworks.operators.ordering import running_totals

SEED = 42
HOLDOUT_SHARE = 0.2
N_FOLDS = 3
MAX_CLASSES = 100

_COPIES_PER_SLICE = 100_000
_BUCKET_BITS = 13

ClassSizes = Mapping[object, int]


def class_sizes(rows: DataFrame, label: str) -> dict:
    """Return the row count of each class, in ascending label order."""
    sizes = dict(rows.groupBy(label).count().orderBy(label).take(MAX_CLASSES + 1))
    if None in sizes:
        raise DataError(f"{sizes[None]} rows have no {label}.")
    if len(sizes) > MAX_CLASSES:
        raise DataError(
            f"The column {label} has more than {MAX_CLASSES} values, too many for a class label."
        )
    return sizes


def holdout_sizes(sizes: ClassSizes, share: float = HOLDOUT_SHARE) -> dict:
    """Return the per-class row counts for a holdout of ``share`` of all rows, rounded up.

    Rows are allocated proportionally by the largest remainder method, with ties going to the smaller class label.
    """
    if not 0 < share < 1:
        raise ValueError(f"The holdout share must lie between 0 and 1, not at {share}.")
    for value, size in sizes.items():
        if size < 2:
            raise DataError(
                f"Class {value} has {size} rows; a stratified split needs at least two."
            )
    total = sum(sizes.values())
    n_holdout = math.ceil(total * Fraction(str(share)))
    quotas = {value: n_holdout * size // total for value, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda value: (-(n_holdout * sizes[value] % total), value)
    )
    for value in by_remainder[: n_holdout - sum(quotas.values())]:
        quotas[value] += 1
    return quotas


def rank_in_class(
    rows: DataFrame, label: str, seed: int = SEED, identity: Sequence[str] | None = None
) -> DataFrame:
    """Add ``class_rank``, each row's zero-based pseudo-random rank within its class.

    The order depends on the seed and the ``identity`` columns (all by default), which must determine the others.
    Duplicate rows are hashed independently, so even a large group of duplicates is spread evenly.
    """
    columns = rows.columns
    # The hash skips nulls, so precede each column with a null flag to distinguish (null, x) from (x, null).
    hash_inputs = chain.from_iterable(
        (F.isnull(column), column) for column in identity or columns
    )
    row_hash = F.xxhash64(F.lit(seed), *hash_inputs, "_copy")
    hashed = _add_duplicate_index(rows).withColumn("_draw", row_hash)
    bucketed = hashed.withColumns(
        {"_bucket": F.shiftright("_draw", 64 - _BUCKET_BITS), "_rows": F.lit(1)}
    )
    ranked = running_totals(
        bucketed, [label], "_bucket", ["_draw", *columns], ["_rows"]
    )
    return ranked.select(*columns, F.col("_rows_before").alias("class_rank"))


def rank_below(label: str, ends: ClassSizes) -> Column:
    """Return whether a row's ``class_rank`` is below its class's cutoff in ``ends``."""
    return F.col("class_rank") < _lookup_by_class(label, ends)


def assign_split_by_rank(label: str, held_out: ClassSizes) -> Column:
    """Assign the first ``held_out`` ranks of each class to ``holdout`` and the rest to ``fit``."""
    return F.when(rank_below(label, held_out), "holdout").otherwise("fit")


def assign_fold_by_rank(
    label: str, sizes: ClassSizes, k: int = N_FOLDS, held_out: ClassSizes | None = None
) -> Column:
    """Assign non-holdout rows to ``k`` folds round-robin by rank, continuing the rotation across classes."""
    holdout_counts = held_out or dict.fromkeys(sizes, 0)
    class_offsets = dict(
        zip(
            sizes,
            accumulate(
                (sizes[value] - holdout_counts[value] for value in sizes), initial=0
            ),
        )
    )
    fit_rank = F.col("class_rank") - _lookup_by_class(label, holdout_counts)
    return F.when(
        fit_rank >= 0, (fit_rank + _lookup_by_class(label, class_offsets)) % k
    ).cast("int")


def stratified_split(
    rows: DataFrame, label: str, share: float = HOLDOUT_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``subset``, holding out exactly ``share`` of the rows (rounded up), stratified by ``label``."""
    held_out = holdout_sizes(class_sizes(rows, label), share)
    return (
        rank_in_class(rows, label, seed)
        .withColumn("subset", assign_split_by_rank(label, held_out))
        .drop("class_rank")
    )


def stratified_folds(
    rows: DataFrame, label: str, k: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``fold``. Fold sizes differ by at most one, within each class and in total."""
    fold = assign_fold_by_rank(label, class_sizes(rows, label), k)
    return rank_in_class(rows, label, seed).withColumn("fold", fold).drop("class_rank")


def assign_split_by_key(
    key: Column, share: float = HOLDOUT_SHARE, seed: int = SEED
) -> Column:
    """Assign about ``share`` of keys to ``holdout`` and the rest to ``fit`` by hash, independently of other rows."""
    n_buckets = 2**32
    is_holdout = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(n_buckets)) < int(
        share * n_buckets
    )
    return F.when(is_holdout, "holdout").otherwise("fit")


def balanced_weights(rows: DataFrame, label: str) -> DataFrame:
    """Add ``weight`` so that every class has the same total weight and all weights sum to the row count."""
    sizes = class_sizes(rows, label)
    weights = {
        value: sum(sizes.values()) / (len(sizes) * size)
        for value, size in sizes.items()
    }
    return rows.withColumn("weight", _lookup_by_class(label, weights).cast("double"))


def _lookup_by_class(label: str, numbers: Mapping) -> Column:
    return F.coalesce(
        *(F.when(F.col(label) == value, number) for value, number in numbers.items()),
        F.lit(0),
    )


def _add_duplicate_index(rows: DataFrame) -> DataFrame:
    """Add ``_copy``, a zero-based index within each group of duplicate rows.

    Duplicates are aggregated to a count before the shuffle and exploded after it. Large groups span multiple tasks.
    """
    columns = rows.columns
    slice_size = _COPIES_PER_SLICE
    counts = rows.groupBy(*columns).agg(F.count("*").alias("_copies"))
    small_groups = counts.filter(f"_copies <= {slice_size}").selectExpr(
        "*", "0L AS _first"
    )
    large_groups = counts.filter(f"_copies > {slice_size}").selectExpr(
        "*", f"explode(sequence(0L, _copies - 1, {slice_size})) AS _first"
    )
    slices = small_groups.union(
        large_groups.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *columns, "_first"
        )
    )
    return slices.select(
        *columns,
        F.expr(
            f"explode(sequence(_first, least(_first + {slice_size}, _copies) - 1)) AS _copy"
        ),
    )
