import pytest
from pyspark.sql import functions as F

from featureworks.operators.joins import lookup_join, filter_by_keys
from featureworks.sources.storage import create_small_df
from tests.support import assert_same_rows, get_final_plan


@pytest.mark.parametrize("salted", [False, True])
@pytest.mark.parametrize("wide_type", ["bigint", "double", "decimal(20,2)"])
def test_lookup_join_widens_numeric_keys_like_standard_join(spark, wide_type, salted):
    narrow_df = create_small_df(
        spark, [(1, "a"), (2, "b"), (None, "c")], "key int, letter string"
    )
    wide_df = create_small_df(
        spark, [(1, 10), (2**32 + 2, 20), (None, 30)], "key bigint, number int"
    )
    wide_df = wide_df.withColumn("key", F.col("key").cast(wide_type))
    for df, lookup_df in ((narrow_df, wide_df), (wide_df, narrow_df)):
        hot_key_hashes = (
            [key_hash for (key_hash,) in df.select(F.xxhash64("key")).collect()]
            if salted
            else []
        )
        assert_same_rows(
            lookup_join(df, lookup_df, ["key"], "inner", hot_key_hashes).select(
                "letter", "number"
            ),
            [("a", 10)],
        )


def make_keys_valid_below(spark, upper_bound):
    key = F.when(F.col("id") < upper_bound, F.col("id").cast("string")).otherwise(
        F.raise_error("Read too far.")
    )
    return spark.range(40_000, numPartitions=4).select(key.alias("key"))


def test_filter_by_keys_skips_batch_scan_for_empty_table(spark):
    assert (
        filter_by_keys(
            create_small_df(spark, [], "key string"),
            make_keys_valid_below(spark, 0),
            "key",
        ).collect()
        == []
    )


def test_filter_by_keys_detects_high_cardinality_without_full_scan(
    spark, many_partitions
):
    filtered_df = filter_by_keys(
        create_small_df(spark, [("1",)], "key string"),
        make_keys_valid_below(spark, 10_000),
        "key",
    )
    assert "LeftSemi" in get_final_plan(filtered_df)


@pytest.mark.parametrize("broadcast_up_to", ["-1", "10m"])
@pytest.mark.parametrize(
    "keys",
    [
        [],
        [None],
        ["1", "1", "", None],
        ["1"] * 3000 + ["2", None],
        ["1"] * 3000 + [str(n) for n in range(300)],
    ],
    ids=["empty", "null", "repeated", "few_after_copies", "many_after_copies"],
)
def test_filter_by_keys_matches_semi_join(spark, set_conf, keys, broadcast_up_to):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to})
    rows = [("1", 1), ("1", 1), ("2", 2), ("299", 3), ("other", 4), ("", 5), (None, 6)]
    batch_df = create_small_df(spark, [(key,) for key in keys], "key string")
    filtered_df = filter_by_keys(
        create_small_df(spark, rows, "key string, number int"), batch_df, "key"
    )
    assert_same_rows(
        filtered_df,
        [(key, number) for key, number in rows if key is not None and key in keys],
    )
