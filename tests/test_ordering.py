from collections import Counter

import pytest
from pyspark.sql.functions import col, desc

from tabseries.operators import ordering
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows


def test_rows_are_numbered_in_order_without_gaps(spark, at_both_sizes):
    df = spark.range(0, 5000, numPartitions=7).select(
        (col("id") * 7919 % 101).alias("x")
    )
    numbered_df, row_count = ordering.number_rows(df, [desc("x")], "place")
    expected = sorted((x for x, in df.collect()), reverse=True)
    assert row_count == 5000
    assert_rows(numbered_df.select("place", "x"), enumerate(expected, start=1))


def test_duplicate_rows_are_spread_across_partitions(spark, as_if_large):
    df = spark.range(0, 8000, numPartitions=16).select((col("id") * 0).alias("x"))
    partition_sizes = (
        ordering.sorted_slices(df, ["x"]).groupBy(ordering.SLICE).count().collect()
    )
    assert max(n for _, n in partition_sizes) <= 2000


@pytest.mark.parametrize("direct_rows", [0, 1000], ids=["sorted", "direct"])
def test_get_nth_row(spark, as_if_large, monkeypatch, direct_rows):
    monkeypatch.setattr(ordering, "DIRECT_SELECTION_ROWS", direct_rows)
    for n in (1, 123, 500):
        assert tuple(ordering.get_nth_row(spark.range(500), [desc("id")], n, 500)) == (
            500 - n,
        )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    top_df = ordering.top_per_group(df, ["key"], [desc("id")], 2)
    assert "Partial" in get_physical_plan(top_df).split("Exchange")[1]
    assert_rows(top_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])


def test_keep_first_and_keep_last_preserve_nulls(table):
    df = table(
        "key string, at int, x int", [("a", 3, None), ("a", 1, None), ("a", 2, 7)]
    )
    assert_rows(ordering.keep_first(df, ["key"], ["at"]), [("a", 1, None, 2)])
    assert_rows(ordering.keep_last(df, ["key"], ["at"]), [("a", 3, None)])


def test_sample_depends_on_seed_but_not_order_or_duplicates(spark):
    df = spark.range(200)
    sample = collect_sorted_rows(ordering.sample_rows(df, 5, seed=1))
    assert len(set(sample)) == 5
    assert (
        collect_sorted_rows(
            ordering.sample_rows(df.union(df).repartition(3), 5, seed=1)
        )
        == sample
    )
    assert collect_sorted_rows(ordering.sample_rows(df, 5, seed=2)) != sample
    assert ordering.sample_rows(spark.range(3), 5, seed=1).count() == 3


def test_every_distinct_row_can_be_sampled(table):
    df = table("a string, b string", [("x", None)] * 50 + [(None, "x"), (None, None)])
    sample_counts = Counter(
        ordering.sample_rows(df, 1, seed).first() for seed in range(30)
    )
    assert len(sample_counts) == 3
    assert max(sample_counts.values()) < 20
