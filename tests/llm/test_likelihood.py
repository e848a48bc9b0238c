import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tabseries.llm import jobs
from tabseries.llm.lattice import Lattice, Vocabulary
from tabseries.llm.likelihood import PRIOR_PIECES, score_documents
from tests.llm import brute_force
from tests.llm.samples import DOCS_SCHEMA, prose, read_rows
from tests.support import assert_rows

PIECE_SCORES = {
    "▁": -2,
    "▁a": -1.5,
    "a": -1,
    "b": -2,
    "ab": -2.5,
    "bab": -3,
    "▁abé": -4,
    "a b": -1,
}
SMALL_VOCABULARY = Vocabulary.from_scores(PIECE_SCORES)


def enumerate_segmentations(text):
    """Yield every segmentation of the text as piece IDs, with byte fallback for unknown characters."""
    if not text:
        yield []
        return
    prefixes = [(len(p), [i]) for i, p in enumerate(PIECE_SCORES) if text.startswith(p)]
    if text[0] not in PIECE_SCORES:
        prefixes.append((1, [Vocabulary.BYTE] * len(text[0].encode())))
    for length, piece_ids in prefixes:
        yield from (
            piece_ids + suffix_ids
            for suffix_ids in enumerate_segmentations(text[length:])
        )


def iter_segmentation_probabilities(word, scores):
    for piece_ids in enumerate_segmentations(f"▁{word}"):
        yield piece_ids, math.exp(scores[piece_ids].sum()) / 256 ** piece_ids.count(
            Vocabulary.BYTE
        )


def compute_marginal_likelihood(word, scores):
    return sum(prob for _, prob in iter_segmentation_probabilities(word, scores))


def compute_expected_counts(word_counts):
    piece_counts = np.zeros(len(SMALL_VOCABULARY.scores))
    for word, count in word_counts:
        for piece_ids, prob in iter_segmentation_probabilities(
            word, SMALL_VOCABULARY.scores
        ):
            np.add.at(
                piece_counts,
                piece_ids,
                count
                * prob
                / compute_marginal_likelihood(word, SMALL_VOCABULARY.scores),
            )
    return piece_counts


@settings(max_examples=100)
@given(
    words=st.lists(st.text("abé😀\x00", min_size=1, max_size=7), min_size=1, max_size=6)
)
def test_lattice_marginalizes_over_all_segmentations(words):
    lattice = Lattice(words, SMALL_VOCABULARY)
    counts = np.arange(1, len(words) + 1)
    expected = [
        math.log(compute_marginal_likelihood(word, SMALL_VOCABULARY.scores))
        for word in words
    ]
    assert lattice.log_likelihoods() == pytest.approx(expected)
    assert lattice.expected_counts(counts) == pytest.approx(
        compute_expected_counts(zip(words, counts))
    )


def test_million_character_word_is_scored_without_truncation():
    (log_likelihood,) = Lattice(["b" * 1_000_000], SMALL_VOCABULARY).log_likelihoods()
    assert log_likelihood == pytest.approx(
        SMALL_VOCABULARY.scores[0] + 1_000_000 * SMALL_VOCABULARY.scores[3]
    )


def test_long_word_fallback_matches_batched_results(monkeypatch):
    words = ["ab", "ababébab😀abab" * 3, "b", "abébabab"]
    counts = np.array([1, 2, 3, 4])
    lattice = Lattice(words, SMALL_VOCABULARY)
    expected = lattice.log_likelihoods(), lattice.expected_counts(counts)
    monkeypatch.setattr("tabseries.llm.lattice._LONG_WORD", 4)
    monkeypatch.setattr("tabseries.llm.lattice._NODES_PER_CHUNK", 5)
    assert lattice.log_likelihoods() == pytest.approx(expected[0])
    assert lattice.expected_counts(counts) == pytest.approx(expected[1])


@pytest.mark.parametrize("rounds", [0, 1])
def test_document_likelihood_is_product_of_word_likelihoods(table, rounds):
    docs = [
        (1, "AB ab\nbab"),
        (2, " abé x "),
        (3, None),
        (4, "ab " * 500),
        (None, "b"),
        (5, "a"),
    ]
    docs += [(1, "AB ab\nbab"), (6, "")]
    training_texts = [text for doc_id, text in docs if doc_id and doc_id != 2]
    scores = SMALL_VOCABULARY.scores
    if rounds:
        word_counts = Counter(
            word
            for text in training_texts
            for word in brute_force.tokenize_lowercase(text)
        )
        piece_counts = compute_expected_counts(word_counts.items())
        piece_counts[Vocabulary.END] = len(training_texts)
        scores = np.log(
            (piece_counts + PRIOR_PIECES * np.exp(scores))
            / (piece_counts.sum() + PRIOR_PIECES)
        )

    def score_text(text):
        words_log_prob = sum(
            math.log10(compute_marginal_likelihood(word, scores))
            for word in brute_force.tokenize_lowercase(text)
        )
        return words_log_prob + float(scores[Vocabulary.END]) / math.log(10)

    baseline_rows = brute_force.compute_document_log_probs(
        docs, lambda doc_id: doc_id in (2, None)
    )
    scores_df = score_documents(
        table(DOCS_SCHEMA, docs), SMALL_VOCABULARY, col("doc_id") != 2, rounds
    )
    assert_rows(
        scores_df,
        [(*row, score_text(text)) for row, (_, text) in zip(baseline_rows, docs)],
    )


def test_training_improves_held_out_scores_and_ranks_prose_above_noise(
    table, small_dir
):
    vocabulary = Vocabulary.load(jobs.get_tokenizer_path(jobs.SUBWORD_VOCABULARY))
    assert np.exp(vocabulary.scores).sum() == pytest.approx(1)
    docs_df = table(
        DOCS_SCHEMA,
        [*read_rows(small_dir, "documents", "doc_id", "text"), (-1, prose(1, 500))],
    )

    def compute_per_token_scores(rounds):
        scores_df = score_documents(
            docs_df, vocabulary, col("doc_id") >= 40, rounds
        ).filter("held_out")
        grouped = scores_df.groupBy(when(col("doc_id") < 0, "noise").otherwise("prose"))
        return dict(grouped.agg(F.sum("score") / F.sum("n_tokens")).collect())

    before = compute_per_token_scores(0)
    after = compute_per_token_scores(1)
    assert after["prose"] > before["prose"] + 1
    assert after["prose"] > after["noise"] + 3
