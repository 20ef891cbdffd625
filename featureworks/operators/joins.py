"""Skew-aware lookup joins and join key validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.errors import DataError
from featureworks.operators.reshape import stack_tables
from featureworks.operators.sketches import frequent_values
from featureworks.session import can_broadcast

HOT_KEY_FRACTION = 0.005

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_MAX_SALTS = 4096
_MAX_PUSHDOWN_KEYS = 200
_PROBED_ROWS = 10 * _MAX_PUSHDOWN_KEYS


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys found in about ``HOT_KEY_FRACTION`` of the rows or more (a few hundred at most).

    Frequencies are estimated from a sample of the key columns, so ``df`` should be cheap to scan. Estimation errors
    only affect performance. Input small enough to broadcast cannot overload a task and is not scanned.
    """
    if can_broadcast(df):
        return []
    sample = (
        df.select(*keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .select(F.xxhash64(*keys).alias("key_hash"))
    )
    frequent_keys = frequent_values(sample, "key_hash", [], HOT_KEY_FRACTION).filter(
        F.col("approx_rows") >= _MIN_SAMPLED_ROWS
    )
    return [row.key_hash for row in frequent_keys.collect()]


def has_hot_key(keys: Sequence[str], hot: Sequence[int]) -> Column:
    """Return whether a row's key hash is in ``hot``, the result of ``find_hot_keys``."""
    return F.xxhash64(*keys).isin(list(hot))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: Sequence[int] = (),
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with one row per key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle.
    An aggregated lookup side does not, because the join would reuse its partitioning. Prepending a hash of the join
    keys forces a new shuffle on both sides.

    AQE also measures skew in compressed bytes, so it can miss large numbers of similar rows. The ``hot`` keys from
    ``find_hot_keys`` are therefore salted by input partition, and their lookup rows are replicated for each salt.
    If a key's rows may be clustered in the input, pass ``salt_by`` to derive the salt from those columns instead.

    No join hints are used. Spark broadcasts the lookup side only when its size is below the session's threshold.
    """
    input_cols, extra_keys = df.columns, ["_key_hash"]
    lookup = lookup.withColumn(
        "_key_hash", F.xxhash64(*_cast_join_keys(df, lookup, keys))
    )
    df = df.withColumn("_key_hash", F.xxhash64(*keys))
    if hot:
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_salts = F.when(
            F.col("_key_hash").isin(*hot), min(n_partitions, _MAX_SALTS)
        ).otherwise(1)
        salt = (
            F.pmod(F.hash(*salt_by), n_salts)
            if salt_by
            else F.spark_partition_id() % n_salts
        )
        df = df.withColumn("_salt", salt)
        lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        extra_keys.append("_salt")
    joined = df.join(lookup, [*extra_keys, *keys], how).drop(*extra_keys)
    return joined.select(
        *input_cols, *(column for column in joined.columns if column not in input_cols)
    )


def count_by_key(
    edges: DataFrame, key: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the edges matching each condition per non-null key, including duplicate edges."""
    count_exprs = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return edges.filter(F.col(key).isNotNull()).groupBy(key).agg(*count_exprs)


def left_join_counts(
    entities: DataFrame, counts: DataFrame, key: str, hot: Sequence[int] | None = None
) -> DataFrame:
    """Left join ``counts`` onto ``entities``, filling missing counts with 0.

    If ``hot`` is not given, hot keys are detected from ``entities``.
    """
    hot = find_hot_keys(entities, [key]) if hot is None else hot
    return lookup_join(entities, counts, [key], hot=hot).fillna(
        0, counts.drop(key).columns
    )


def filter_by_keys(
    table: DataFrame, batch: DataFrame, key: str, hot: Sequence[int] = ()
) -> DataFrame:
    """Filter a large table to the keys present in a cached or materialized batch.

    A small key set is pushed down to the scan as a predicate, which lets Parquet skip pages. A larger one uses a semi
    join, whose keys Spark can broadcast, unlike the left side of a left join. Either way, a small batch does not
    shuffle the table. Pushdown is skipped for an empty or small table, where collecting the keys is not worth a pass.
    """
    keys = batch.select(key).dropna()
    pushdown_keys = None if can_broadcast(table) else _collect_pushdown_keys(keys)
    if pushdown_keys is not None:
        return table.filter(F.col(key).isin(pushdown_keys))
    return lookup_join(table, keys.distinct(), [key], "left_semi", hot)


def key_mismatches(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys whose row counts differ between the two sides."""
    counts = _count_rows_per_side(left, right, key).filter(
        F.col(key).isNotNull() & (F.col("n_left") != F.col("n_right"))
    )
    return counts.withColumn(
        "surplus_side",
        F.when(F.col("n_left") > F.col("n_right"), "left").otherwise("right"),
    )


def align_by_key(base: DataFrame, features: DataFrame, key: str) -> DataFrame:
    """Join ``features`` to ``base``, raising ``DataError`` unless the keys are non-null and match one to one."""
    one_to_one = (
        F.col(key).isNotNull() & (F.col("n_left") == 1) & (F.col("n_right") == 1)
    )
    mismatch = _count_rows_per_side(base, features, key).filter(~one_to_one).first()
    if mismatch is not None:
        raise DataError(
            f"The tables do not line up one to one, for example at {mismatch.asDict()}."
        )
    return base.join(features, key)


def _collect_pushdown_keys(keys: DataFrame) -> list | None:
    """Collect the distinct values of a single column, or return None if there are over ``_MAX_PUSHDOWN_KEYS``.

    The first rows usually either cover the whole input or already exceed the limit, which avoids a shuffle.
    """
    first_rows = keys.take(_PROBED_ROWS)
    distinct_keys = set(first_rows)
    if len(first_rows) == _PROBED_ROWS and len(distinct_keys) <= _MAX_PUSHDOWN_KEYS:
        distinct_keys = keys.distinct().take(_MAX_PUSHDOWN_KEYS + 1)
    return (
        [value for (value,) in distinct_keys]
        if len(distinct_keys) <= _MAX_PUSHDOWN_KEYS
        else None
    )


def _cast_join_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Cast the lookup's keys to their types in ``df``, since equal numbers of different widths hash differently."""
    key_types = zip(keys, df.select(*keys).dtypes, lookup.select(*keys).dtypes)
    return [
        F.col(key) if source_type == target_type else F.col(key).try_cast(target_type)
        for key, (_, target_type), (_, source_type) in key_types
    ]


def _count_rows_per_side(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    keys = stack_tables({"left": left.select(key), "right": right.select(key)}, "side")
    return keys.groupBy(key).agg(
        *(
            F.count_if(F.col("side") == side).alias(f"n_{side}")
            for side in ("left", "right")
        )
    )
