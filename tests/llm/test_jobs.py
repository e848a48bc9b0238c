"""Compare every job with a brute-force reference on sample, edge-case and empty tables."""

import math
import struct
import zlib
from collections import Counter

import duckdb
import pytest
from tokenizers import Tokenizer

from tabseries.frames import literal_frame
from tabseries.llm import jobs, jobs_sql
from tabseries.llm.__main__ import main
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_valid_packing,
    apply_random_edits,
    prose,
    read_rows,
)
from tests.support import assert_rows

JOBS_WITH_REFERENCE_SQL = [
    job.__name__ for job in jobs.JOBS if hasattr(jobs_sql, job.__name__.upper())
]


def make_edge_case_tables():
    long_text = prose(1, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(long_text, 2, 40),
        prose(3, 60).upper(),
    ]
    texts += [
        prose(3, 60),
        "Write to a.b@example.org or call +1 (202) 555-0100.",
        "x" * 20_000,
    ]
    languages = ["en", None, "de"]
    return {
        "documents": (
            "doc_id long, text string, lang string, held_out int, shard string, pii_spans int",
            [
                (i - 3, text, languages[i % 3], 7, "x", 7)
                for i, text in enumerate(texts)
            ],
        ),
        "pages": (
            "page_id long, url string, html string, payload int, digest int",
            [
                (9 - i, EDGE_CASE_TEXTS[i % 7], text, 7, 7)
                for i, text in enumerate([*texts, *texts])
            ],
        ),
        "benchmark": (
            "item_id long, text string, words int",
            [(10, "ONE", 7), (9, "one!", 7), (2, None, 7), (3, long_text[700:900], 7)],
        ),
    }


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, spark, small_dir, tmp_path_factory):
    if request.param == "sample":
        return small_dir
    tables_dir = tmp_path_factory.mktemp(request.param)
    for name, (ddl, rows) in make_edge_case_tables().items():
        df = literal_frame(spark, rows if request.param == "odd" else [], ddl)
        df.coalesce(2).write.parquet(f"{tables_dir}/{name}.parquet")
    return str(tables_dir)


@pytest.fixture
def docs(data_dir):
    return read_rows(data_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, medium_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark", "embeddings", "conversations"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'"
        )
    expected = connection.sql(getattr(jobs_sql, name.upper()))
    result_df = getattr(jobs, name)(spark, medium_dir)
    assert result_df.columns == expected.columns
    assert_rows(result_df, expected.fetchall())


def test_job_runs_from_cli(spark, small_dir, tmp_path):
    main(
        [
            "personal_data_report",
            "--data",
            small_dir,
            "--result",
            f"{tmp_path}/out.parquet",
        ]
    )
    ids = sorted(read_rows(small_dir, "documents", "doc_id"))
    assert sorted(read_rows(tmp_path, "out", "doc_id")) == ids


def test_archive_round_trip(spark, data_dir):
    expected = brute_force.build_archive_records(
        read_rows(data_dir, "pages", "page_id", "html")
    )
    assert_rows(jobs.archive_round_trip(spark, data_dir), expected)


def test_quality_report(spark, data_dir, docs):
    report_df = jobs.quality_report(spark, data_dir)
    expected = [
        (doc_id, *brute_force.compute_text_metrics(text)) for doc_id, text in docs
    ]
    assert_rows(report_df.select(report_df.columns[:7]), expected)
    assert report_df.filter("base_failed and kept").isEmpty()


def test_quality_filter_agrees_with_labels(spark, medium_dir):
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "quality"))
    report_rows = (
        jobs.quality_report(spark, medium_dir).filter("not base_failed").collect()
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept) for row in report_rows if row.doc_id in labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_duplicate_groups(spark, data_dir, docs):
    assert_rows(
        jobs.duplicate_groups(spark, data_dir), brute_force.find_duplicate_groups(docs)
    )


def test_language_predictions(spark, data_dir, docs):
    predictions = {
        row.doc_id: row for row in jobs.language_predictions(spark, data_dir).collect()
    }
    assert len(predictions) == len(docs)
    for doc_id, text in docs:
        row = predictions[doc_id]
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert (row.lang_pred != "und") == any(map(str.isalpha, text or ""))
        assert 0 <= row.score <= 1


def test_language_accuracy_and_calibration_on_held_out_documents(spark, medium_dir):
    labels = dict(read_rows(medium_dir, "documents", "doc_id", "lang"))
    held_out = jobs.language_predictions(spark, medium_dir).filter("held_out").collect()
    accuracy = sum(row.lang_pred == labels[row.doc_id] for row in held_out) / len(
        held_out
    )
    assert accuracy >= 0.97
    assert sum(row.score for row in held_out) / len(held_out) == pytest.approx(
        accuracy, abs=0.03
    )


def test_likelihood_scores(spark, data_dir, docs):
    scores_df = jobs.likelihood_scores(spark, data_dir)
    expected = brute_force.compute_document_log_probs(
        docs, lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    )
    assert_rows(scores_df.drop("score"), expected)
    assert all(-math.inf < row.score < 0 for row in scores_df.collect())


def test_personal_data_report(spark, data_dir, docs):
    def build_expected_row(doc_id, text):
        spans = brute_force.find_core_pii_spans(text)
        counts = Counter(pii_type for pii_type, _, _ in spans)
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        pii_types = ("email", "ip", "card", "phone")
        return (
            doc_id,
            *(counts[pii_type] for pii_type in pii_types),
            brute_force.sha256(serialized_spans),
        )

    report_df = jobs.personal_data_report(spark, data_dir)
    assert_rows(report_df.drop("spans"), [build_expected_row(*doc) for doc in docs])


def test_shard_assignment(spark, data_dir, docs):
    assignments_df = jobs.shard_assignment(spark, data_dir)
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_docs
    ]
    assert_rows(assignments_df.select("doc_id", "size", "text_crc32"), expected)
    shard_sizes = Counter(row_index * 8 // len(docs) for row_index in range(len(docs)))
    slots = [
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    ]
    assert_rows(assignments_df.select("shard", "slot"), slots)


def test_contamination_report(spark, data_dir, docs):
    items = read_rows(data_dir, "benchmark", "item_id", "text")
    metrics = brute_force.contamination([text for _, text in docs], items)
    expected = []
    for (doc_id, _), (n_words, n_hit, ids) in zip(docs, metrics):
        digest = brute_force.sha256(",".join(sorted(map(str, ids))))
        expected.append(
            (doc_id, n_words, n_hit, len(ids), digest, 0 < n_words <= 20 * n_hit)
        )
    assert_rows(jobs.contamination_report(spark, data_dir), expected)


def test_packing_plan(spark, data_dir, docs):
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(jobs.PACKING_TOKENIZER))
    expected = []
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), 4096)):
            piece = token_ids[start : start + 4096]
            checksum = zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            expected.append((doc_id, piece_index, start, len(piece), checksum))
    plan_df = jobs.packing_plan(spark, data_dir)
    assert_rows(plan_df.drop("sequence_id", "offset"), expected)
    n_tokens = sum(piece[3] for piece in expected)
    assert (
        assert_valid_packing(plan_df.collect(), 4096) <= math.ceil(n_tokens / 4096) + 1
    )
