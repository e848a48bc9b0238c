"""Test the corpus pipeline. All documents and the PII in them are synthetic."""

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_valid_packing,
    apply_random_edits,
    prose,
    read_rows,
)
from tests.support import assert_rows

DOCS_SCHEMA = (
    "doc_id long, text string, lang string, n_chars long, kept string, row int"
)
ITEMS_SCHEMA = "item_id long, text string"


def test_each_stage_produces_expected_output(spark, table, tmp_path):
    question = prose(9, 30)
    clean_text = prose(1, 200)
    long_text = prose(5, 9000)
    texts = {
        1: clean_text,
        2: f"Home | About | Contact\n{apply_random_edits(clean_text, 1, 1)}",
        3: f"{prose(3, 100)}\n{question}",
        4: f"{prose(4, 100)}\nWrite to me@example.org.",
        5: long_text,
        6: prose(6, 100).replace(" ", "### "),
        **dict(enumerate(EDGE_CASE_TEXTS, start=10)),
    }
    rows = [(doc_id, text, None, None, "x", 7) for doc_id, text in texts.items()]
    table(ITEMS_SCHEMA, [(1, question)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs_df = input_df = table(DOCS_SCHEMA, [*rows, rows[0]])
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results[name] = sorted(docs_df.collect(), key=lambda row: row.doc_id)

    ids = {
        name: [row.doc_id for row in stage_rows] for name, stage_rows in results.items()
    }
    assert ids["quality_rules"] == [1, 1, 2, 3, 4, 5]
    assert ids["near_duplicates"] == [1, 3, 4, 5]
    assert (
        ids["decontamination"] == ids["pii"] == sorted(set(ids["packing"])) == [1, 4, 5]
    )
    expected_texts = [clean_text, f"{prose(4, 100)}\nWrite to [EMAIL].", long_text]
    assert [row[1:] for row in results["pii"]] == [
        (t, None, len(t), "x", 7) for t in expected_texts
    ]
    assert_valid_packing(results["packing"], 4096)


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_null_empty_long_and_duplicate_texts(
    spark, table, tmp_path, name, stage
):
    texts = enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000)])
    rows = [
        (i, text, None, None if text is None else len(text), "x", 7)
        for i, text in texts
    ]
    table(ITEMS_SCHEMA, [(1, prose(9, 30)), (2, None)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    result_df = stage(spark, table(DOCS_SCHEMA, rows * 2), str(tmp_path))
    if name == "packing":
        assert_valid_packing(result_df.collect(), 4096)
        assert_rows(
            result_df.filter("piece = 0").select("doc_id"),
            [row[:1] for row in rows * 2],
        )
    else:
        expected = {"quality_rules": rows[-1:] * 2, "near_duplicates": rows}
        assert_rows(result_df, expected.get(name, rows * 2))


def test_decontamination_removes_all_benchmark_passages(spark, medium_dir):
    items = read_rows(medium_dir, "benchmark", "item_id", "text")
    input_texts = dict(read_rows(medium_dir, "documents", "doc_id", "text"))
    metrics = dict(
        zip(input_texts, brute_force.contamination(list(input_texts.values()), items))
    )
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    output_rows = corpus_pipeline.decontaminate(spark, docs_df, medium_dir).collect()
    output_texts = {row.doc_id: row.text for row in output_rows}
    assert set(output_texts) == {
        i for i, (n_words, n_hit, _) in metrics.items() if not 0 < n_words <= 20 * n_hit
    }
    assert (
        {i for i in output_texts if output_texts[i] != input_texts[i]}
        == {i for i in output_texts if metrics[i][1]}
        != set()
    )
    assert not any(
        n_hit
        for _, n_hit, _ in brute_force.contamination(list(output_texts.values()), items)
    )
    assert all(row.n_chars == len(row.text) for row in output_rows)


def test_pipeline_runs_on_sample_corpus(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    assert 100 < len({row.doc_id for row in pieces}) < 200
    assert (
        assert_valid_packing(pieces, 4096)
        <= sum(row.length for row in pieces) / 4096 + 2
    )


def test_pipeline_handles_empty_input(spark, table, tmp_path):
    table(DOCS_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    table(ITEMS_SCHEMA, []).write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
