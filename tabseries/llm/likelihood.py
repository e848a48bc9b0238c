"""Score documents by their marginal probability under a unigram model of subword pieces.

A text's probability is the sum over all its segmentations. Pieces never span whitespace, so the
sum factorizes over words and the forward algorithm runs once per distinct word in the corpus.
Pieces come from an existing vocabulary, whose scores are either used directly or serve as the
initial values and prior for expectation maximisation (EM) on the corpus.

Word counts cover the whole corpus and stay distributed; see `TokenLookup`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tabseries.llm.expressions import or_empty
from tabseries.llm.lattice import Lattice, Vocabulary
from tabseries.llm.lookup import WORDS, TokenLookup, TokenCounts
from tabseries.llm.runtime import (
    CELLS,
    SEGMENT_BYTES,
    Segments,
    byte_strings,
    materialize_and_cleanup,
    distribute_library,
    slices_by_weight,
    sum_cells,
)

SMOOTHING_COUNT = 0.5
PRIOR_PIECES = 1000.0

_LATTICE_BYTES = 1 << 17
# End-of-text token. It is uppercase, so it cannot collide with a lowercased word.
_END = "END"
_WORD_STATS_DTYPE = np.dtype([("count", np.int64), ("score", np.float64)])


class _Totals(NamedTuple):
    tokens: int
    distinct: int


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    learn_from: Column | bool = True,
    adaptation_rounds: int = 1,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Score every row, training on the rows where `learn_from` is true.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended.
    Null or empty text has only that token. Each input row, including duplicates, produces:

    - `doc_id`, and `held_out`: whether the row was excluded from training;
    - `n_tokens`, `n_known`: its token count, and how many of those tokens occur in training;
    - `train_tokens`: the total token count of the training rows;
    - `base_score`: log10 probability under word counts with additive smoothing (`SMOOTHING_COUNT`);
    - `score`: log10 marginal probability under the subword model.

    With `adaptation_rounds=0`, `score` uses only the vocabulary's original scores.
    """
    distribute_library(docs.sparkSession)
    held_out = ~coalesce(lit(learn_from), lit(False))
    texts = docs.select(
        "doc_id", or_empty("text").alias("text"), held_out.alias("held_out")
    )
    lookup = TokenLookup.ask(
        Segments.of(texts, segment_bytes), _count_words, WORDS, keep=True
    )
    word_counts = materialize_and_cleanup(
        lookup.totals(_training_counts, "word binary, count long"), "counts"
    )
    n_tokens, n_distinct = word_counts.agg(F.sum("count"), count("*")).first()
    totals = _Totals(n_tokens or 0, n_distinct)
    for _ in range(adaptation_rounds):
        vocabulary = _adapt_vocabulary(vocabulary, word_counts)

    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return lookup.answer(
        lambda words, counts: _score_words(words, counts, broadcast_vocab.value),
        partial(_aggregate_document_scores, buckets=lookup.buckets, totals=totals),
        f"""doc_id {texts.schema["doc_id"].dataType.simpleString()}, held_out boolean,
        n_tokens long, n_known long, train_tokens long, base_score double, score double""",
    )


class _TokenizedSegment(NamedTuple):
    """A segment's rows, its distinct words in bucket order, and each token's word and row index."""

    rows: pa.Table
    words: np.ndarray
    buckets: np.ndarray
    word_of: np.ndarray
    row_of: np.ndarray


def _tokenize(segment: pa.Table, buckets: int) -> _TokenizedSegment:
    """Tokenize a segment. The resulting word order is independent of the input row order."""
    rows = segment.sort_by("text")
    texts = pc.binary_join_element_wise(
        pc.ascii_lower(rows["text"].combine_chunks()), _END, " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(texts))
    encoded = tokens.flatten().dictionary_encode()
    words = byte_strings(encoded.dictionary)
    bucket_ids = (
        np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        % buckets
    )
    order = np.argsort(bucket_ids, kind="stable")
    ranks = np.empty(len(words), np.int32)
    ranks[order] = np.arange(len(words))
    word_idx = ranks[encoded.indices.to_numpy()]
    row_idx = pc.list_parent_indices(tokens).to_numpy()
    return _TokenizedSegment(rows, words[order], bucket_ids[order], word_idx, row_idx)


def _count_words(segment: pa.Table, buckets: int) -> TokenCounts:
    tokenized = _tokenize(segment, buckets)
    is_training = ~tokenized.rows["held_out"].to_numpy()[tokenized.row_of]
    counts = np.bincount(tokenized.word_of[is_training], minlength=len(tokenized.words))
    return TokenCounts(tokenized.buckets, tokenized.words, counts)


def _training_counts(words: np.ndarray, counts: np.ndarray) -> pa.Table:
    return pa.table({"word": pa.array(words, pa.binary()), "count": counts}).filter(
        counts > 0
    )


def _iter_lattices(
    words: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple[slice, Lattice]]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for chunk in slices_by_weight(lengths, _LATTICE_BYTES):
        yield chunk, Lattice(
            [word.decode(errors="replace") for word in words[chunk]], vocabulary
        )


def _adapt_vocabulary(vocabulary: Vocabulary, word_counts: DataFrame) -> Vocabulary:
    """Run one EM step, adding `PRIOR_PIECES` pseudo-counts split by the current probabilities."""
    broadcast_vocab = word_counts.sparkSession.sparkContext.broadcast(vocabulary)

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(broadcast_vocab.value.scores))
        for batch in batches:
            words = byte_strings(batch["word"])
            counts = batch["count"].to_numpy()
            is_end = words == _END.encode()
            piece_counts[Vocabulary.END] += counts[is_end].sum()
            for chunk, lattice in _iter_lattices(words[~is_end], broadcast_vocab.value):
                piece_counts += lattice.expected_counts(counts[~is_end][chunk])
        used_ids = np.flatnonzero(piece_counts)
        yield pa.record_batch({"cell": used_ids, "value": piece_counts[used_ids]})

    piece_counts = sum_cells(
        word_counts.mapInArrow(compute_expected_counts, CELLS), len(vocabulary.scores)
    )
    broadcast_vocab.destroy()
    weights = piece_counts + PRIOR_PIECES * np.exp(vocabulary.scores)
    return replace(vocabulary, scores=np.log(weights / weights.sum()))


def _score_words(
    words: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    scores = np.empty(len(words))
    for chunk, lattice in _iter_lattices(words, vocabulary):
        scores[chunk] = lattice.log_likelihoods()
    scores[words == _END.encode()] = vocabulary.scores[Vocabulary.END]
    return np.rec.fromarrays([counts, scores / np.log(10)], dtype=_WORD_STATS_DTYPE)


def _aggregate_document_scores(
    segment: pa.Table, answered: bytes, buckets: int, totals: _Totals
) -> pa.Table:
    tokenized = _tokenize(segment, buckets)
    word_stats = np.frombuffer(answered, _WORD_STATS_DTYPE)
    counts = word_stats["count"]
    base_scores = np.log10(
        (counts + SMOOTHING_COUNT)
        / (totals.tokens + SMOOTHING_COUNT * (totals.distinct + 1))
    )

    def sum_per_row(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(tokenized.row_of, word_values[tokenized.word_of])

    return pa.table(
        {
            "doc_id": tokenized.rows["doc_id"],
            "held_out": tokenized.rows["held_out"],
            "n_tokens": np.bincount(tokenized.row_of),
            "n_known": sum_per_row(counts > 0).astype(np.int64),
            "train_tokens": np.full(segment.num_rows, totals.tokens),
            "base_score": sum_per_row(base_scores),
            "score": sum_per_row(word_stats["score"]),
        }
    )
