import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tabseries.operators import joins, partners
from tabseries.operators.upsert import resolve_upserts, upsert
from tests.support import assert_rows, get_physical_plan, count_shuffles


@pytest.fixture
def facts(table):
    other_rows = [("hot", 2), ("a", 3), ("a", None), ("b", None), (None, 0), (None, 0)]
    return table("key string, x int", [("hot", 1)] * 50 + other_rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(at_both_sizes, table, facts, how):
    lookup_df = table(
        "key string, y int", [("hot", 1), ("hot", 2), ("a", 3), ("z", 4), (None, 5)]
    )
    expected = facts.join(lookup_df, "key", how).collect()
    assert_rows(joins.lookup_join(facts, lookup_df, ["key"], how), expected)


def test_small_lookup_is_broadcast_without_shuffle(table, facts):
    joined_df = joins.lookup_join(facts, table("key string", [("a",)]), ["key"])
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert count_shuffles(joined_df) == 0


def test_lookup_join_spreads_skewed_duplicate_rows_across_partitions(
    spark, as_if_large
):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).cast("int").alias("key")
    facts_df = spark.range(0, 60_000, numPartitions=40).select(key)
    joined_df = joins.lookup_join(facts_df, spark.range(60_000).toDF("key"), ["key"])
    assert "Broadcast" not in get_physical_plan(joined_df)
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 15_000


def make_df_with_null_keys(spark, n_rows, value_col):
    """Build a DataFrame where a third of `key` values are null and some are null-like strings."""
    key_expr = "if(id % 3 = 0, NULL, decode(id, 1, 'null', 2, '', string(id))) AS key"
    part_expr = "if(id % 4 = 0, NULL, id % 2) AS part"
    return spark.range(0, n_rows, numPartitions=8).selectExpr(
        key_expr, part_expr, f"id AS {value_col}"
    )


def assert_matches_pandas(actual_df, expected_pdf):
    rows = expected_pdf[actual_df.columns].astype(object)
    rows = rows.where(rows.notna(), None).itertuples(index=False)
    assert_rows(
        actual_df,
        ([int(v) if isinstance(v, float) else v for v in row] for row in rows),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_null_safe_lookup_join_matches_pandas(spark, at_both_sizes, how):
    facts_df = make_df_with_null_keys(spark, 900, "x")
    lookup_df = make_df_with_null_keys(spark, 8, "y")
    joined_df = joins.lookup_join(
        facts_df, lookup_df, ["key", "part"], how, nulls_match=True
    )
    assert_matches_pandas(
        joined_df, facts_df.toPandas().merge(lookup_df.toPandas(), how)
    )


def test_balanced_join_with_null_skew_on_both_sides_matches_pandas(spark, as_if_large):
    left_df, right_df = (
        make_df_with_null_keys(spark, 210, value_col).drop("part") for value_col in "xy"
    )
    joined_df = joins.balanced_join(left_df, right_df, ["key"], nulls_match=True)
    assert_matches_pandas(joined_df, left_df.toPandas().merge(right_df.toPandas()))


def test_null_safe_join_indicator_matches_pandas(spark):
    facts_df = make_df_with_null_keys(spark, 5, "x")
    dim_df = make_df_with_null_keys(spark, 9, "y")
    joined_df = joins.right_join_with_indicator(
        facts_df, dim_df, ["key", "part"], nulls_match=True
    )
    expected_pdf = facts_df.toPandas().merge(
        dim_df.toPandas(), "right", indicator="matched"
    )
    assert_matches_pandas(joined_df, expected_pdf)


def test_lookup_join_spreads_skewed_null_keys_across_partitions(spark, as_if_large):
    key = when(col("id") % 3 > 0, col("id")).cast("int").alias("key")
    facts_df = spark.range(0, 60_000, numPartitions=40).select(key)
    lookup_df = spark.range(60_000).selectExpr("nullif(id, 0) AS key")
    joined_df = joins.lookup_join(facts_df, lookup_df, ["key"], nulls_match=True)
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 15_000


@pytest.mark.parametrize(
    "fact_key, lookup_key",
    [
        ("int(n)", "double(n)"),
        ("n::decimal(9,2)", "n::decimal(20,8)"),
        ("date_from_unix_date(n)", "date_from_unix_date(n)::timestamp_ntz"),
        ("if(n = 0, double('-0.0'), double(n))", "double(n)"),
        ("concat('0', n)", "n"),
        ("concat('K', n) COLLATE UTF8_LCASE", "concat('k', n) COLLATE UTF8_LCASE"),
    ],
)
def test_equal_hot_keys_match_across_representations(
    spark, as_if_large, fact_key, lookup_key
):
    numbers_df = spark.range(300).selectExpr("id", "int(if(id % 3 = 0, 0, id)) AS n")
    facts_df = numbers_df.selectExpr(f"{fact_key} AS key", "id")
    lookup_df = numbers_df.selectExpr(f"{lookup_key} AS key").distinct()
    for join_fn, nulls_match in product(
        [joins.lookup_join, joins.balanced_join], [False, True]
    ):
        joined_df = join_fn(facts_df, lookup_df, ["key"], nulls_match=nulls_match)
        assert joined_df.dtypes == facts_df.dtypes
        assert_rows(joined_df, facts_df.collect())
    assert joins.unmatched(lookup_df, facts_df, ["key"], nulls_match=True).isEmpty()


def test_lookup_join_rejects_full_outer_join(facts):
    with pytest.raises(ValueError, match="full"):
        joins.lookup_join(facts, facts, ["key"], "full")


def test_group_filters_ignore_null_keys_and_keep_ties(at_both_sizes, facts):
    filtered_df = joins.filter_by_group_size(facts, ["key"], 2)
    assert_rows(
        filtered_df.groupBy("key", "group_size").count(), [("hot", 51, 51), ("a", 2, 2)]
    )
    assert_rows(
        joins.filter_to_group_minimum(facts, ["key"], "x"),
        [("hot", 1)] * 50 + [("a", 3)],
    )


def test_right_join_marks_unmatched_dimension_rows(table, facts):
    joined_df = joins.right_join_with_indicator(
        facts, table("key string", [("b",), ("z",)]), ["key"]
    )
    assert_rows(joined_df, [("b", None, "both"), ("z", None, "right_only")])


@pytest.mark.parametrize("crowd_size", [0, 5, 1000], ids=["all", "some", "none"])
def test_top_cooccurrences_matches_brute_force(
    at_both_sizes, table, monkeypatch, crowd_size
):
    monkeypatch.setattr(partners, "CROWDED_LINK_PARTNERS", crowd_size)
    rng = random.Random(1)
    join_keys = [None, *[0] * 12, *[1] * 6, *range(2, 20)]
    files = [
        (rng.choice(join_keys), rng.choice([None, *range(40)])) for _ in range(150)
    ]
    pulls = [
        (rng.choice(join_keys), rng.choice([None, *range(15)])) for _ in range(120)
    ]
    pair_counts = Counter(
        (f, a) for p, f in files for q, a in pulls if p == q and None not in (p, f, a)
    )
    expected = []
    for file in {file for file, _ in pair_counts}:
        ranked = sorted(
            (-n, author) for (f, author), n in pair_counts.items() if f == file
        )
        expected += [
            (file, a, -n, rank) for rank, (n, a) in enumerate(ranked[:3], start=1)
        ]
    input_dfs = table("pid int, file int", files), table("pid int, author int", pulls)
    assert_rows(
        partners.top_cooccurrences(*input_dfs, "pid", "file", "author", 3), expected
    )


@pytest.mark.parametrize("hot_pids", [1, 2, 3])
def test_top_cooccurrences_avoids_join_explosion_on_hot_keys(spark, hot_pids):
    df = spark.range(100_000 * hot_pids).selectExpr(
        f"id % {hot_pids}", f"id div {hot_pids}"
    )
    files_df = df.toDF("pid", "file")
    pulls_df = df.toDF("pid", "author")
    top_authors_df = partners.top_cooccurrences(
        files_df, pulls_df, "pid", "file", "author", 1
    )
    assert_rows(top_authors_df.groupBy("author", "n").count(), [(0, hot_pids, 100_000)])


@pytest.mark.parametrize("on_left, on_right", [(300, 300), (3, 30_000), (30_000, 3)])
def test_balanced_join_mitigates_skew_on_either_side(
    spark, as_if_large, on_left, on_right
):
    def make_skewed_df(n_hot_rows, value_col):
        return spark.range(n_hot_rows + 50).selectExpr(
            "least(id, 50) AS key", f"id AS {value_col}"
        )

    joined_df = joins.balanced_join(
        make_skewed_df(on_left, "a"), make_skewed_df(on_right, "b"), ["key"]
    )
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 90_050
    assert max(partition_sizes) < 36_000


def test_upsert_preserves_selected_columns_and_ignores_stale_versions(table):
    ddl = "key string, x int, born int, version int"
    target_df = table(
        ddl, [("a", 1, None, 5), ("b", 1, 0, 5), ("c", 1, 0, None), ("d", 1, 0, 5)]
    )
    source_df = table(
        ddl, [("a", None, 9, 6), ("b", 2, 9, 5), ("c", 2, 9, 1), ("e", 2, 9, 1)]
    )
    changes_df = resolve_upserts(
        target_df, source_df, ["key"], keep=["born"], version=["version"]
    )
    assert_rows(
        upsert(target_df, changes_df, ["key"]),
        [
            ("a", None, None, 6),
            ("b", 1, 0, 5),
            ("c", 2, 0, 1),
            ("d", 1, 0, 5),
            ("e", 2, 9, 1),
        ],
    )
