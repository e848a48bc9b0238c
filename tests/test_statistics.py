import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tabseries.operators import frequencies, profiling, quantiles
from tabseries.operators.constraints import (
    ConstraintError,
    require_no_violations,
    count_violations,
)
from tabseries.operators.correlation import correlation_matrix
from tabseries.operators.smoothing import lowess
from tests import brute_force
from tests.support import assert_rows, session_settings

NAN, INF = float("nan"), float("inf")


def test_weighted_quantiles_match_numpy(at_both_sizes, table):
    rng = np.random.default_rng(3)
    groups = {
        "wide": rng.lognormal(0, 8, 3000) * rng.choice([-1, 1], 3000),
        "dense": 1e9 + rng.random(500) / 1000,
        "tied": rng.integers(0, 3, 200).astype(float),
        "one": np.array([4.0]),
    }
    weights = {key: rng.integers(1, 9, len(values)) for key, values in groups.items()}
    rows = [(key, *pair) for key in groups for pair in zip(groups[key], weights[key])]
    rows += [("one", NAN, 5), ("one", INF, 5), ("none", None, 1), (None, 1.0, 1)]
    probabilities = {"low": 0.0, "p13": 0.13, "median": 0.5, "high": 1.0}
    actual_df = quantiles.exact_quantiles(
        table("key string, x double, w bigint", rows),
        "x",
        ["key"],
        probabilities,
        weight="w",
    )
    repeated = {key: np.repeat(groups[key], weights[key]) for key in groups}
    levels = list(probabilities.values())
    assert_rows(
        actual_df,
        [(key, len(x), *np.quantile(x, levels)) for key, x in repeated.items()],
    )


def test_value_on_iqr_fence_is_not_an_outlier(at_both_sizes, table):
    df = table("key int, x double", [(1, x) for x in (-1.5, 2, 3, 4, 7)])
    assert_rows(
        quantiles.box_stats(df, "x", ["key"]), [(1, 5, 2.0, 3.0, 4.0, 2.0, 7.0, 1)]
    )


def test_describe_preserves_all_null_groups(at_both_sizes, table):
    df = table("key int, x double", [(1, None), (2, 0.1), *[(3, 0.1)] * 3])
    stats_df = quantiles.describe(df, "x", ["key"]).select("key", "n", "std", "median")
    assert sorted(stats_df.collect()) == [
        (1, 0, None, None),
        (2, 1, None, 0.1),
        (3, 3, 0, 0.1),
    ]


def test_correlations_match_pandas_across_batches_and_partitions(spark, table):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"a": rng.normal(size=300), "constant": 0.1, "empty": NAN})
    pdf["b"] = (1e6 + pdf["a"] + rng.normal(size=300)).mask(pdf.index < 120)
    pdf["a"] = pdf["a"].mask(rng.random(300) < 0.2)
    df = table(", ".join(f"{name} double" for name in pdf), pdf.itertuples(index=False))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = correlation_matrix(df.repartition(3), list(pdf)).collect()
    assert len(actual) == 16
    for a, b, n, correlation in actual:
        assert n == (pdf[a].notna() & pdf[b].notna()).sum()
        is_defined = {a, b} <= {"a", "b"}
        assert correlation == (
            pytest.approx(pdf[a].corr(pdf[b]), 1e-9) if is_defined else None
        )


@given(
    st.lists(
        st.tuples(st.integers(0, 12), st.integers(0, 9999)), min_size=1, max_size=40
    )
)
def test_aggregated_lowess_matches_row_level_reference(table, points):
    df = table("series int, x int, y int", [(1, *point) for point in points])
    smoothed = dict(lowess(df, "x", "y", ["series"]).select("x", "smoothed").collect())
    assert smoothed == pytest.approx(brute_force.lowess(points), abs=1e-6)


def test_lowess_is_robust_to_outlier(table):
    points = [(1, x, 500.0 if x == 10 else 2 * x + x % 2 / 10) for x in range(21)]
    smoothed_df = lowess(
        table("series int, x int, y double", points), "x", "y", ["series"]
    )
    assert smoothed_df.where("x = 10").first()["smoothed"] == pytest.approx(20, abs=0.1)


def test_histogram_edges(table):
    df = table("a double, b int", [(0.0, 7), (1.0, 7), (3.0, None), (INF, None)])
    counts_df = frequencies.histogram(df, ["a", "b"], 3).select(
        "measure", "bin", "bin_to", "n"
    )
    expected = [("a", 0, 1.0, 1), ("a", 1, 2.0, 1), ("a", 2, 3.0, 1)]
    assert_rows(
        counts_df, [*expected, ("b", 0, 7.0, 2), ("b", 1, 7.0, 0), ("b", 2, 7.0, 0)]
    )


def test_counts_shares_and_pivots(at_both_sizes, table):
    records = [("a", "u", 1), ("a", "u", 2), ("a", "v", 6), ("b", None, 1)]
    df = table("g string, c string, x int", records)
    counts_df = frequencies.value_counts(df, ["c"], keep_nulls=True)
    assert_rows(counts_df, [("u", 2), ("v", 1), (None, 1)])
    shares_df = frequencies.with_share(
        frequencies.value_counts(df, ["g", "c"]), by=["g"]
    )
    assert_rows(shares_df, [("a", "u", 2, 2 / 3), ("a", "v", 1, 1 / 3)])
    means_df = frequencies.pivot_table(
        df, ["g"], "c", {"U": "u", "V": "v"}, "x", how="mean"
    )
    assert_rows(means_df, [("a", 1.5, 6.0), ("b", 0.0, 0.0)])


def test_profiles_select_columns_by_type(table):
    df = table(
        "name string, x double, k int", [(None, 1.0, 1), ("a", 1.0, 1), ("a", 9.0, 1)]
    )
    assert_rows(profiling.category_profile(df), [("name", 2, 1, 1, "a", 2)])
    skewness_df = profiling.skewness_report(df, threshold=0.5).drop("abs_skewness")
    assert_rows(skewness_df, [("x", 0.5**0.5, True), ("k", None, False)])
    assert_rows(
        profiling.null_profile(df),
        [("name", "string", 2, 1, 1), ("k", "int", 3, 0, 2), ("x", "double", 3, 0, 3)],
    )


def test_constraints_follow_sql_null_semantics(table):
    df = table("month int", [(1,), (1,), (1,), (13,), (None,), (None,)])
    checks = {"month is valid": col("month").between(1, 12)}
    counts_df = count_violations(
        df, not_null=["month"], unique=[["month"]], checks=checks
    )
    assert_rows(
        counts_df,
        [("month is not null", 2), ("month is unique", 2), ("month is valid", 1)],
    )
    with pytest.raises(ConstraintError, match="2 rows break 'month is unique'"):
        require_no_violations(counts_df)
