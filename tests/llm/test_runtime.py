from collections import Counter
from contextlib import ExitStack

from tabseries.llm import runtime
from tabseries.llm.jaccard import SimilarityConfig, near_duplicate_groups
from tabseries.llm.runtime import Segments, spread, salt_skewed_keys
from tests.support import assert_rows


def make_df_with_duplicates(spark):
    """Return a DataFrame of 900 rows, the first 300 of which are identical."""
    ids = spark.range(900).selectExpr("if(id < 300, -1, id) AS doc_id")
    return ids.selectExpr("doc_id", "concat('text number ', doc_id) AS text")


def test_spread_repartitions_only_tables_with_few_small_files(
    spark, tmp_path, monkeypatch
):
    def make_parquet_table(n_files):
        make_df_with_duplicates(spark).repartition(n_files).write.parquet(
            str(tmp_path / str(n_files))
        )
        return spark.read.parquet(str(tmp_path / str(n_files)))

    single_file_df = make_parquet_table(1)
    multi_file_df = make_parquet_table(runtime.SMALL_TABLE_PARTITIONS)
    n_partitions = (
        spread(single_file_df).selectExpr("spark_partition_id()").distinct().count()
    )
    assert n_partitions == min(
        spark.sparkContext.defaultParallelism, runtime.SMALL_TABLE_PARTITIONS
    )
    assert_rows(spread(single_file_df), single_file_df.collect())
    assert spread(multi_file_df) is multi_file_df
    monkeypatch.setattr(runtime, "SPREAD_BYTES", 100)
    assert spread(single_file_df) is single_file_df


def test_salting_gives_skewed_duplicate_rows_distinct_keys(spark):
    records = make_df_with_duplicates(spark).selectExpr("doc_id AS lot", "100 AS bytes")
    salted_df, keys_df = salt_skewed_keys(records, max_bytes=1000)
    assert Counter(row.lot for row in salted_df.collect()) == {
        row.lot: 1 for row in keys_df.collect()
    }


def test_skewed_duplicate_rows_are_split_across_segments(spark):
    docs = make_df_with_duplicates(spark)
    segmented_df = Segments.of(docs, segment_bytes=2000).rows
    assert_rows(segmented_df.drop("segment"), docs.collect())
    assert max(Counter(row.segment for row in segmented_df.collect()).values()) < 60


def test_duplicates_in_different_segments_get_identical_results(spark):
    docs = make_df_with_duplicates(spark)
    groups = near_duplicate_groups(docs, SimilarityConfig(segment_bytes=2000))
    assert_rows(groups, [(row.doc_id, 1, row.doc_id) for row in docs.collect()])


def test_coalesced_partition_count_scales_with_input_bytes(spark, monkeypatch):
    def count_output_files():
        return len(
            runtime.materialize_coalesced(
                spark.range(0, 6400, 1, 64), "ids"
            ).inputFiles()
        )

    assert count_output_files() == min(spark.sparkContext.defaultParallelism, 64)
    monkeypatch.setattr(runtime, "NARROW_TASK_BYTES", 8 * 100)
    assert count_output_files() == 64


def test_overlapping_writes_restore_session_config(spark):
    original_value = spark.conf.get(runtime._SHUFFLE_CLEANUP)
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(runtime._eager_shuffle_cleanup(spark))
    first.close()
    assert spark.conf.get(runtime._SHUFFLE_CLEANUP) == "true"
    second.close()
    assert spark.conf.get(runtime._SHUFFLE_CLEANUP) == original_value
