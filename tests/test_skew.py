"""Data skew tests: when one key or duplicated row is a third of the input, no single task may get all those rows."""

import re

import pytest
from pyspark.sql import functions as F

from featureworks.functions.casts import read_number
from featureworks.operators import graph, profile, sampling
from featureworks.operators.joins import (
    find_hot_keys,
    left_join_counts,
    lookup_join,
    filter_by_keys,
)
from featureworks.operators.ordering import sort_by_key
from featureworks.plans.base_features import add_crew_counts
from featureworks.sources.storage import materialize
from tests.support import assert_same_rows, get_final_plan

N_ROWS = 60_000


@pytest.fixture(autouse=True)
def small_skew_thresholds(set_conf, many_partitions):
    set_conf(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


def make_skewed_titles(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(
        F.col("id").cast("string")
    )
    return spark.range(N_ROWS, numPartitions=16).select(
        key.alias("tconst"), F.expr("sha2(string(id), 256) AS text")
    )


def get_partition_sizes(df):
    """Count rows per partition. The checksum forces Spark to compute every column, so no plan step is pruned."""
    tagged_df = df.select(
        F.spark_partition_id().alias("part"), F.hash("*").alias("checksum")
    )
    return tagged_df.groupBy("part").agg(F.count("*").alias("size"), F.max("checksum"))


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_crew_count_join_salts_duplicate_titles(spark, set_conf, hot_key):
    set_conf({"spark.sql.adaptive.enabled": "false"})
    titles_df = make_skewed_titles(spark, hot_key).drop("text")
    sizes = get_partition_sizes(
        add_crew_counts(titles_df, titles_df.withColumn("relation", F.lit("writing")))
    ).collect()
    assert (
        sum(part.size for part in sizes) == N_ROWS
        and max(part.size for part in sizes) < N_ROWS / 10
    )


def test_aqe_skew_join_splits_unsalted_hot_key(spark):
    titles_df = make_skewed_titles(spark, "hot")
    sizes_df = get_partition_sizes(
        lookup_join(titles_df, titles_df.groupBy("tconst").count(), ["tconst"])
    )
    assert max(part.size for part in sizes_df.collect()) < N_ROWS / 10
    assert "skew=true" in get_final_plan(sizes_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    titles_df = make_skewed_titles(spark, "hot").drop("text")
    lookup_df = titles_df.groupBy("tconst").count().filter("length(tconst) < 5")
    hot_keys = find_hot_keys(titles_df, ["tconst"])
    assert len(hot_keys) == 1
    assert_same_rows(
        lookup_join(titles_df, lookup_df, ["tconst"], how, hot_keys),
        titles_df.join(lookup_df, "tconst", how),
    )


def test_salt_by_column_distributes_hot_key_from_few_input_partitions(spark, set_conf):
    set_conf({"spark.sql.adaptive.enabled": "false"})
    titles_df = make_skewed_titles(spark, "hot").coalesce(2)
    hot_keys = find_hot_keys(titles_df, ["tconst"])
    joined_df = lookup_join(
        titles_df,
        titles_df.groupBy("tconst").count(),
        ["tconst"],
        "inner",
        hot_keys,
        salt_by=["text"],
    )
    sizes = get_partition_sizes(joined_df).collect()
    assert (
        sum(part.size for part in sizes) == N_ROWS
        and max(part.size for part in sizes) < N_ROWS / 10
    )


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_sort_distributes_hot_key_across_range_partitions(spark, hot_key):
    sizes_df = get_partition_sizes(
        sort_by_key(make_skewed_titles(spark, hot_key), "tconst").checkpoint()
    )
    assert max(part.size for part in sizes_df.collect()) < N_ROWS / 10


def test_stratified_split_divides_duplicate_rows_proportionally_without_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(sampling, "_COPIES_PER_SLICE", 700)
    df = make_skewed_titles(spark, "hot").select(
        "tconst", (F.hash("tconst") > 0).alias("label")
    )
    split_df = sampling.stratified_split(df, "label").checkpoint()

    assert (
        max(part.size for part in get_partition_sizes(split_df).collect()) < N_ROWS / 10
    )
    assert dict(split_df.groupBy("subset").count().collect()) == {
        "fit": 48_000,
        "holdout": 12_000,
    }
    assert split_df.filter(
        "tconst = 'hot' AND subset = 'holdout'"
    ).count() == pytest.approx(4_000, rel=0.05)


def test_cast_failures_avoid_skew_on_single_dataset(spark, set_conf):
    set_conf({"spark.sql.adaptive.enabled": "false"})
    df = make_skewed_titles(spark, "hot").withColumn("dataset", F.lit("train"))
    sizes = get_partition_sizes(
        profile.cast_failures(df, {"text": read_number}, "dataset")
    ).collect()
    assert (
        sum(part.size for part in sizes) == N_ROWS
        and max(part.size for part in sizes) < N_ROWS / 10
    )


def test_component_roots_avoid_skew_on_high_degree_node(spark, set_conf):
    # Large files are never packed into one input partition, so these small ones must not be either.
    set_conf(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.files.minPartitionNum": "32"}
    )
    edges_df = spark.range(1, N_ROWS, numPartitions=16).selectExpr(
        "id AS node", "if(id < 200, id - 1, 0) AS neighbour"
    )
    sizes = get_partition_sizes(graph._component_roots(edges_df)).collect()
    assert (
        sum(part.size for part in sizes) == N_ROWS
        and max(part.size for part in sizes) < N_ROWS / 3
    )


@pytest.mark.parametrize("n_titles", [10, 1000])
def test_small_batch_join_does_not_shuffle_full_count_table(
    spark, set_conf, capsys, n_titles
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "50k",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )
    counts_df = materialize(
        spark.range(N_ROWS).selectExpr(
            "string(id) AS tconst", "xxhash64(id) AS num_writers"
        )
    )
    batch_df = materialize(spark.range(n_titles).selectExpr("string(7 * id) AS tconst"))
    joined_df = left_join_counts(
        batch_df, filter_by_keys(counts_df, batch_df, "tconst"), "tconst"
    )
    assert_same_rows(joined_df, batch_df.join(counts_df, "tconst"))
    joined_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) <= n_titles
