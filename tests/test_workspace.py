from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tabseries import workspace
from tabseries.concurrency import run_concurrently
from tests.support import assert_rows


def make_fake_cluster_session(conf):
    """Return a stub SparkSession with a YARN master and the given config."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_dir_is_read_from_session_config():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.RunFolder(session, "x").root.startswith(
        "hdfs:///shared/tabseries/x-"
    )


def test_cluster_session_never_falls_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_fake_cluster_session({}))


def test_reuse_materializes_only_large_inputs(spark):
    small_df = spark.range(10)
    assert workspace.reuse(small_df) is small_df
    materialized_df = workspace.reuse(spark.range(5_000_000).filter("id < 2"))
    assert workspace.fits_broadcast_threshold(materialized_df)
    assert all("/tabseries/" in path for path in materialized_df.inputFiles())
    assert_rows(materialized_df, zip(range(2)))


def test_existing_output_is_never_overwritten(spark, tmp_path):
    run = workspace.RunFolder(spark, "job", str(tmp_path))
    run.save(rows=spark.range(1))
    with pytest.raises(AnalysisException, match="already exists"):
        run.save(rows=spark.range(2))
    assert spark.read.parquet(run.path("rows")).count() == 1


def test_concurrent_actions_inherit_local_properties_and_propagate_errors(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "tests")
    assert run_concurrently(
        spark, lambda: context.getLocalProperty("owner"), lambda: 2
    ) == ["tests", 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
