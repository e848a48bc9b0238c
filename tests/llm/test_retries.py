"""Test that operators that write files or number rows stay correct when tasks are retried."""

import pytest
from pyspark import TaskContext

from tabseries.llm import warc
from tabseries.llm.divergence import audit_sources
from tabseries.llm.jaccard import near_duplicate_groups
from tabseries.llm.packing import pack_pieces
from tabseries.llm.search import IndexLayout, MetricIndex
from tabseries.llm.sharding import write_shuffled_shards
from tabseries.llm.spelling import count_words, group_variants
from tests.llm import brute_force
from tests.support import (
    assert_rows,
    assert_survives_executor_loss,
    simulate_executor_loss,
    session_settings,
)

NUM_ROWS = 600


@pytest.fixture
def steady(spark):
    return spark.range(0, NUM_ROWS, numPartitions=3).selectExpr(
        "id AS doc_id", "repeat(concat('word', id % 200, ' '), 20) AS text"
    )


@pytest.fixture
def flaky(spark, steady):
    """Wrap `steady` so that each task fails on its first attempt, after emitting its rows."""
    retries = spark.sparkContext.accumulator(0)

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")
        retries.add(1)

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        yield steady.mapInArrow(fail_first_attempt, steady.schema)
    assert retries.value > 0


def test_archives(spark, flaky, tmp_path):
    pages = flaky.selectExpr("doc_id AS page_id", "'urn:page' AS url", "text AS html")
    warc.write_archives(pages, str(tmp_path))
    records = warc.read_archives(spark, str(tmp_path)).select("page_id", "record_type")
    assert_rows(
        records, [(i, "response" if i < 200 else "revisit") for i in range(NUM_ROWS)]
    )


def test_shards(steady, flaky, tmp_path):
    def write_shards(docs, name):
        return write_shuffled_shards(docs, str(tmp_path / name), 3, bucket_bytes=20_000)

    assert_rows(
        write_shards(flaky, "retried"), write_shards(steady, "undisturbed").collect()
    )


def test_packing(steady, flaky):
    def pack_docs(docs):
        return pack_pieces(
            docs.selectExpr("doc_id", "0 AS piece", "doc_id % 9 + 1 AS length"), 16
        )

    assert_rows(pack_docs(flaky), pack_docs(steady).collect())


def test_duplicate_groups(flaky):
    expected = [(i, 1, i % 200) for i in range(NUM_ROWS)]
    assert_survives_executor_loss(near_duplicate_groups(flaky), expected)


def test_spelling_variants(steady, flaky):
    word_expr = "concat('word', int(sqrt(doc_id))) AS word"
    expected = brute_force.find_spelling_variants(
        row.word for row in steady.selectExpr(word_expr).collect()
    )
    assert_survives_executor_loss(
        group_variants(count_words(flaky.selectExpr(word_expr))), [*expected]
    )


@pytest.mark.parametrize("max_visits", [0, NUM_ROWS], ids=["broadcast", "shuffled"])
def test_search(spark, steady, flaky, max_visits):
    columns = (
        "doc_id AS vec_id",
        "array(doc_id % 7 - 3, doc_id % 11 - 5, doc_id % 4) AS vector",
    )
    rows = steady.selectExpr(*columns).collect()
    vectors = flaky.selectExpr(*columns)
    index = MetricIndex.build(vectors, IndexLayout(8, 50_000, 4, max_visits))
    simulate_executor_loss(spark)
    expected = brute_force.find_top_k_inner_products(rows, rows[::50], 3)
    assert_survives_executor_loss(
        index.search(vectors.filter("vec_id % 50 = 0"), 3), [*expected]
    )


def test_source_divergence(steady, flaky):
    text_expr = "translate(text, '0123456789', 'abcdefghij') AS text"
    columns = "'en' AS lang", "string(doc_id % 4) AS source", text_expr
    expected = brute_force.compute_source_divergence(
        steady.selectExpr(*columns).collect()
    )
    assert_survives_executor_loss(
        audit_sources(flaky.selectExpr(*columns)), [*expected]
    )
