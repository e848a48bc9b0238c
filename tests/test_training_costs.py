"""Tests for the shuffle, disk and memory costs of training without dropping rows or trees."""

import time
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from tabseries.frames import aggregate_rows
from tabseries.ml import training
from tabseries.ml.preprocessing import Scaler
from tabseries.ml.training import prepare_training_table, with_feature_vector
from tabseries.plans.coins import serving, validation
from tabseries.workspace import checkpoint

NUM_ROWS = 200_000


def make_noisy_linear_data(spark, num_rows=NUM_ROWS, partitions=4):
    return spark.range(0, num_rows, 1, partitions).selectExpr(
        "id",
        "sin(id) AS a",
        "cos(7 * id) AS b",
        "sin(id) + sin(id * id) / 100 AS y",
        "'train' AS split",
    )


def track_concurrent_calls(monkeypatch, target, method_name):
    """Patch a method and return a list that records the number of active calls as each starts."""
    original = getattr(target, method_name)
    active_calls = []
    concurrency_counts = []

    def spy(*args):
        active_calls.append(None)
        concurrency_counts.append(len(active_calls))
        time.sleep(0.2)
        try:
            return original(*args)
        finally:
            active_calls.pop()

    monkeypatch.setattr(target, method_name, spy)
    return concurrency_counts


def test_backtest_removes_only_its_own_training_checkpoints(spark, small_dir):
    unrelated_df = checkpoint(spark.range(3))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    paths_before = set(checkpoint_dir.iterdir())
    scores_df = validation.coin_walk_forward_backtest(
        spark, small_dir, folds=2, trees=1
    )
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert scores_df.filter("rmse > 0").count() == 4 and unrelated_df.count() == 3


@pytest.mark.parametrize("target", ["y", "if(id % 10 = 0, y, 0.5D)"])
def test_range_partitions_are_balanced_and_independent_of_input_partitioning(
    spark, target
):
    def get_partition_stats(partitions):
        df = make_noisy_linear_data(spark, partitions=partitions).withColumn(
            "y", expr(target)
        )
        train_df = prepare_training_table(
            with_feature_vector(df, ["a", "b"]), ["id"], "y", NUM_ROWS
        )
        hashed_df = train_df.withColumn(
            "place", xxhash64("a", monotonically_increasing_id())
        )
        agg_exprs = count("*"), F.min("y"), F.max("y"), bit_xor("place")
        return sorted(hashed_df.groupBy(spark_partition_id()).agg(*agg_exprs).collect())

    partition_stats = get_partition_stats(3)
    _, sizes, lows, highs, _ = zip(*partition_stats)
    assert len(sizes) > 2 and sum(sizes) == NUM_ROWS and max(sizes) < 1.3 * min(sizes)
    assert all(high <= low for high, low in zip(highs, lows[1:]))
    assert get_partition_stats(7) == partition_stats


def test_best_model_is_saved_and_served_without_training_checkpoint(spark, small_dir):
    checkpoint(spark.range(1))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    paths_before = set(checkpoint_dir.iterdir())
    predictions_df = serving.coin_best_model_serving(spark, small_dir, trees=1)
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert {
        row.role for row in predictions_df.dropna(subset="prediction").collect()
    } == {"test", "next"}


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written so far by tasks in a local session."""
    executor_sources = (
        spark.sparkContext._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    return (
        executor_sources.head()
        .metricRegistry()
        .counter("shuffleBytesWritten")
        .getCount()
    )


def test_scaler_fit_uses_whole_stage_codegen_for_many_features(spark, monkeypatch):
    aggregated_dfs = []

    def spy(*args):
        aggregated_dfs.append(aggregate_rows(*args))
        return aggregated_dfs[-1]

    monkeypatch.setattr("tabseries.ml.preprocessing.aggregate_rows", spy)
    features_df = spark.range(0, 500, 1, 2).selectExpr(
        *(f"{n} + sin(id) AS x{n}" for n in range(19))
    )
    feature_stats = Scaler.fit(features_df, features_df.columns, "standard").spreads
    expected = [
        (x.mean(), x.std(), x.min(), x.max()) for x in np.array(features_df.collect()).T
    ]
    assert list(feature_stats) == features_df.columns
    assert np.array(list(feature_stats.values())) == pytest.approx(
        np.array(expected), abs=1e-9
    )
    plans = [
        df._jdf.queryExecution().executedPlan().toString() for df in aggregated_dfs
    ]
    assert plans and all("*(1) HashAggregate" in plan for plan in plans)
