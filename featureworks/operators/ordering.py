"""Global sorting, row indexing and running totals without moving a whole table or group to one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureworks.session import checkpoint
from featureworks.sources.storage import create_small_df


def preview(df: DataFrame, n: int = 5, key: str | None = None) -> DataFrame:
    """Return any ``n`` rows or, deterministically, the first ``n`` ordered by ``key`` and then the other columns."""
    return df.limit(n) if key is None else lowest_k(df, n, key, *df.drop(key).columns)


def lowest_k(df: DataFrame, k: int, *order: str) -> DataFrame:
    """Return the first ``k`` rows in ascending order, nulls last. Each task keeps at most ``k`` rows."""
    return df.orderBy(*map(F.asc_nulls_last, order)).limit(k)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_col: str,
    order: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<column>_before``, the sum over the group's preceding rows, and ``<column>_total``, the group total.

    Rows are ordered by ``bucket_col`` and then by ``order``. One window runs within each bucket, and a second over
    the bucket sums gives each bucket's offset, so a group is spread over as many tasks as it has buckets.
    Group and bucket columns must not be null.
    """
    bucket_keys = [*group_cols, bucket_col]
    preceding_rows = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_buckets = group_window.orderBy(bucket_col).rowsBetween(
        Window.unboundedPreceding, -1
    )

    bucket_sums = df.groupBy(*bucket_keys).agg(
        *(F.sum(column).alias(column) for column in value_cols)
    )
    offsets = bucket_sums.select(
        *bucket_keys,
        *(
            F.sum(column).over(preceding_buckets).alias(f"{column}_offset")
            for column in value_cols
        ),
        *(
            F.sum(column).over(group_window).alias(f"{column}_total")
            for column in value_cols
        ),
    )
    local_sums = df.withColumns(
        {
            f"{column}_before": F.sum(column).over(preceding_rows)
            for column in value_cols
        }
    )
    prefix_sums = {
        f"{c}_before": F.expr(f"coalesce({c}_offset, 0) + coalesce({c}_before, 0)")
        for c in value_cols
    }
    return (
        local_sums.join(offsets, bucket_keys)
        .withColumns(prefix_sums)
        .drop(*(f"{column}_offset" for column in value_cols))
    )


def cumulative_sums(
    df: DataFrame, group_cols: Sequence[str], order: str, value_cols: Sequence[str]
) -> DataFrame:
    """Compute ``running_totals`` with balanced range partitions as buckets. ``order`` must be unique per group."""
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    return running_totals(partitioned, group_cols, "_range", [order], value_cols).drop(
        "_range"
    )


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort ascending, nulls last. Ties are broken by input partition, so a hot key can span many range partitions."""
    tagged = df.withColumn("_origin", F.spark_partition_id())
    return tagged.orderBy(F.asc_nulls_last(key), "_origin").drop("_origin")


def with_row_index(df: DataFrame, index_col: str = "row_index") -> DataFrame:
    """Prepend a consecutive zero-based index in the current row order, without shuffling the rows."""
    checkpointed = checkpoint(
        df.withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    # One row per partition, which bounds both the collect and the broadcast.
    partition_stats = sorted(
        checkpointed.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )
    start_indices = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets = [
        (partition_id, start - first_id)
        for (partition_id, first_id, _), start in zip(partition_stats, start_indices)
    ]
    joined = checkpointed.join(
        F.broadcast(
            create_small_df(df.sparkSession, offsets, "_part int, _shift bigint")
        ),
        "_part",
    )
    return joined.select((F.col("_id") + F.col("_shift")).alias(index_col), *df.columns)
