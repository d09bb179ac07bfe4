"""Test that skew-resistant operators match native Spark results and spread hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    lag,
    lead,
    lit,
    repeat,
    spark_partition_id,
    when,
    zeroifnull,
)

from nextoffer.operators import joins, ordering
from nextoffer.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    lookup_join,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table with key 7 in about half of the rows and a null key in a fifth."""
    rng = random.Random(3)
    keys = [7] * 1000 + [None] * 400 + [rng.randrange(40) for _ in range(600)]
    rng.shuffle(keys)
    rows = [(i, key, rng.choice([None, 1, 2, 5])) for i, key in enumerate(keys)]
    return create_df(spark, rows, "id long, key long, value long")


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("summaries", ["few", "measured", "too_large"])
def test_chunked_windows_match_native_windows(facts, summaries, monkeypatch, request):
    if summaries != "few":
        monkeypatch.setattr(ordering, "_FEW_CHUNKS", 0)
    if summaries == "too_large":
        request.getfixturevalue("nothing_broadcast")
    order_by = [asc_nulls_last("value"), desc("id")]
    value_col = col("value")
    chunked_df = ordering.with_window_measures(
        facts,
        ["key"],
        order_by,
        position=ordering.count_preceding(),
        before=ordering.sum_preceding(value_col),
        after=ordering.sum_following(value_col),
        last=ordering.previous_value(value_col),
        next=ordering.following(value_col),
    )
    window = Window.partitionBy("key").orderBy(*order_by)
    expected_df = facts.select(
        "*",
        F.row_number().over(window) - 1,
        zeroifnull(
            F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
        ),
        zeroifnull(
            F.sum(value_col).over(window.rowsBetween(1, Window.unboundedFollowing))
        ),
        lag(value_col).over(window),
        lead(value_col).over(window),
    )
    assert ("SortMergeJoin" in get_physical_plan(chunked_df)) == (
        summaries == "too_large"
    )
    assert_rows_equal(chunked_df, expected_df.collect())


def test_single_group_is_numbered_across_partitions(facts):
    single_group_df = facts.withColumn("key", lit(1))
    numbered_df = ordering.with_window_measures(
        single_group_df, ["key"], ["id"], place=ordering.count_preceding()
    )
    assert largest_partition_share(numbered_df.filter("place = id")) < 0.5


def test_number_rows_preserves_sort_order(facts):
    numbered_rows = ordering.number_rows(facts, [desc("id")], "row_no").collect()
    assert [(row.id, row.row_no) for row in numbered_rows] == [
        (2000 - i, i) for i in range(1, 2001)
    ]
    assert ordering.number_rows(facts.limit(0), [asc("id")], "row_no").collect() == []


@pytest.mark.parametrize("limit", [3, 100, 1001])
def test_top_n_per_group_matches_row_number_filter(facts, limit):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    expected_df = facts.withColumn("place", row_number).filter(col("place") <= limit)
    assert_rows_equal(
        ordering.top_n_per_group(facts, ["key"], [asc("id")], limit),
        expected_df.collect(),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, facts, nothing_broadcast, how):
    rows = [(7, "a"), (7, "b"), (None, "c"), (3, "d"), (99, "e")]
    lookup_df = create_df(spark, rows, "key long, name string")
    joined_df = lookup_join(facts, lookup_df, ["key"], how)
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, facts.join(lookup_df, "key", how).collect())


def test_salting_spreads_hot_key_across_partitions(spark, facts, nothing_broadcast):
    lookup_df = create_df(spark, [(7, "a")], "key long, name string")
    assert largest_partition_share(lookup_join(facts, lookup_df, ["key"])) < 0.4


def test_hot_key_list_keeps_most_frequent_keys_when_over_size_limit(spark, monkeypatch):
    keys_df = spark.range(2000).select(
        when(col("id") < 1800, 1).otherwise(2).alias("key")
    )
    assert sorted(joins._find_hot_keys(keys_df, 2000).select("_hot.key").collect()) == [
        (1,),
        (2,),
    ]
    monkeypatch.setattr(joins, "_HOT_KEYS_BYTES", 60)
    assert joins._find_hot_keys(keys_df, 2000).select("_hot.key").collect() == [(1,)]


def test_join_preserves_rows_with_unsalted_hot_keys(
    spark, facts, nothing_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "_HOT_KEYS_BYTES", 0)
    lookup_df = create_df(spark, [(7, "a"), (3, "b")], "key long, name string")
    assert_rows_equal(
        lookup_join(facts, lookup_df, ["key"]), facts.join(lookup_df, "key").collect()
    )


def test_small_fact_table_prefilters_large_lookup_before_shuffle(
    spark, facts, configure
):
    configure(BROADCAST_LIMIT_SETTING, "100000")
    lookup_df = spark.range(5, 50_000).select(
        col("id").alias("key"), F.hex("id").alias("name")
    )
    joined_df = lookup_join(facts, lookup_df, ["key"], "left")
    assert "SortMergeJoin" in get_physical_plan(
        joined_df
    ) and "LeftSemi" in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, facts.join(lookup_df, "key", "left").collect())


def test_fits_broadcast_uses_uncompressed_size(spark, configure, tmp_path):
    path = str(tmp_path / "table")
    spark.range(1000, numPartitions=1).select(repeat(lit("x"), 1000)).write.parquet(
        path
    )
    configure(BROADCAST_LIMIT_SETTING, "500000")
    assert not fits_broadcast(spark.read.parquet(path))
    assert fits_broadcast(spark.read.parquet(path).limit(100))


@pytest.mark.parametrize("broadcast", [True, False], ids=["broadcast", "shuffled"])
def test_cross_join_matches_sparse_values_by_key_and_item(
    spark, broadcast, monkeypatch, request
):
    monkeypatch.setattr(joins, "_SHELF_PRODUCTS", 4)
    if not broadcast:
        request.getfixturevalue("nothing_broadcast")
    keys = [0, 0, 1, 2, 3, 9, None]
    items = "abcdefghij"
    rng = random.Random(5)
    values = {
        (key, item): rng.random() for key in range(4) for item in rng.sample(items, 4)
    }
    joined_df = joins.cross_join_products(
        create_df(spark, [(key,) for key in keys], "key long"),
        create_df(spark, [(item,) for item in items], "item string"),
        create_df(
            spark,
            [(*key_item, v) for key_item, v in values.items()],
            "key long, item string, v double",
        ),
        ["key"],
    )
    assert_rows_equal(
        joined_df,
        [(key, item, values.get((key, item))) for key in keys for item in items],
    )
