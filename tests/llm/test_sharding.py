import random
from itertools import product
from statistics import correlation

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabseries.llm import sharding
from tests.llm.samples import DOCS_SCHEMA
from tests.support import assert_rows


def reference_shuffle(draws):
    permutation = list(range(len(draws)))
    for i, j in enumerate(draws):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def test_fisher_yates_matches_reference_shuffle(table):
    rng = random.Random(5)
    cases = [
        list(d) for n in range(7) for d in product(*(range(i + 1) for i in range(n)))
    ]
    cases += [[rng.randint(0, i) for i in range(5000)], [0, *range(999)], [0] * 100]
    permutation = sharding.fisher_yates(
        F.size("draws"), lambda step: col("draws")[step]
    )
    for draws, actual in (
        table("draws array<int>", zip(cases)).select("draws", permutation).collect()
    ):
        assert actual == reference_shuffle(draws)


def test_shuffle_order_is_random_and_independent_of_input_partitioning(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "_BUCKETS_PER_BLOCK", 7)

    def write_and_read_ids(name, n_partitions, seed):
        docs = spark.range(0, 2003, 1, n_partitions).selectExpr(
            "id AS doc_id", "'copy' AS text"
        )
        sharding.write_shuffled_shards(
            docs, str(tmp_path / name), 4, seed, bucket_bytes=20_000
        )
        ids = []
        for shard, size in enumerate([501, 501, 501, 500]):
            files = sorted((tmp_path / name / f"shard={shard}").glob("*.parquet"))
            rows = [
                row for file in files for row in pq.ParquetFile(file).read().to_pylist()
            ]
            assert [row["slot"] for row in rows] == list(range(size))
            ids += [row["doc_id"] for row in rows]
        return ids

    baseline_ids = write_and_read_ids("a", 1, seed=1)
    assert sorted(baseline_ids) == list(range(2003))
    assert (
        write_and_read_ids("b", 5, seed=1)
        == baseline_ids
        != write_and_read_ids("c", 1, seed=2)
    )
    assert abs(correlation(baseline_ids, range(2003))) < 0.08
    assert abs(correlation(baseline_ids[1:], baseline_ids[:-1])) < 0.08


def test_edge_case_and_duplicate_rows_get_unique_slots(table, tmp_path):
    rows = [(None, None, "x", 1), (1, "", None, None), (1, "b", "y", 2)] + [
        (2, "a", "z", 3)
    ] * 300
    docs = table("doc_id long, text string, slot string, lot int", rows)
    sharded_df = sharding.write_shuffled_shards(
        docs, str(tmp_path / "out"), 2, bucket_bytes=5000
    )
    assert_rows(
        sharded_df.select("doc_id", "text", "lot"), [(*row[:2], row[3]) for row in rows]
    )
    expected_slots = [*product([0], range(152)), *product([1], range(151))]
    assert_rows(sharded_df.select("shard", "slot"), expected_slots)


def test_extra_columns_affect_shuffle_order_and_bucket_sizing(spark, tmp_path):
    def write_and_read_ids(n_partitions):
        docs = (
            spark.range(60)
            .repartition(n_partitions)
            .selectExpr(
                "1 AS doc_id",
                "'same' AS text",
                "map('n', id) AS extra",
                "repeat('x', 9000) AS wide",
            )
        )
        path = tmp_path / str(n_partitions)
        sharded_df = sharding.write_shuffled_shards(
            docs, str(path), 1, bucket_bytes=100_000
        )
        assert len(list(path.glob("shard=0/*.parquet"))) == 6
        return [row.extra["n"] for row in sharded_df.sort("slot").collect()]

    assert write_and_read_ids(1) == write_and_read_ids(7) != list(range(60))


def test_existing_output_is_not_overwritten(table, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        sharding.write_shuffled_shards(table(DOCS_SCHEMA, [(1, "a")]), str(tmp_path), 2)
