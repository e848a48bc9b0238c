"""Build each document's word shingle set, pruned to the shingles shared with other documents."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabseries.llm.lookup import SLOTS, TokenLookup, TokenCounts
from tabseries.llm.runtime import (
    Segments,
    byte_strings,
    materialize_and_cleanup,
    distribute_library,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BINS_PER_DOUBLING = 2


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all `width`-word shingles.

    A non-blank text with fewer than `width` words forms a single shingle.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    n_shingles = max(len(words) - width + 1, 1)
    hashes = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(words))):
        hashes = (hashes ^ (hashes >> 29)) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + n_shingles
        ]
    hashes = np.sort(hashes)
    return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))


def build_shingle_sets(
    docs: DataFrame, width: int, min_percent: int, segment_bytes: int
) -> DataFrame:
    """Materialize a table of `doc_id` and its shingle set's `size`, `digest` and shared `tokens`.

    Tokens follow one corpus-wide order, rarest first. A document that shares less than
    `min_percent` of its set with the rest of the corpus cannot be similar to any other, so it gets
    a null `digest` and no tokens. This typically prunes most documents.

    Tokens are counted in hash slots, 2**32 per bucket, costing four shuffle bytes per token. Slot
    collisions only overestimate token frequencies, so no similar pair is missed.
    """
    distribute_library(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), "text").toDF("doc_id", "text")
    segments = Segments.of(texts, segment_bytes)
    lookup = TokenLookup.ask(segments, partial(_count_slots, width=width), SLOTS)
    pruned_sets = lookup.answer(
        _bin_slot_counts,
        partial(
            _reduce_sets, width=width, buckets=lookup.buckets, min_percent=min_percent
        ),
        "doc_id long, size long, digest binary, tokens array<long>",
    )
    return materialize_and_cleanup(pruned_sets, "sets")


def _sets_and_slots(
    segment: pa.Table, width: int, buckets: int
) -> tuple[list[np.ndarray], np.ndarray]:
    sets = [shingle_hashes(text, width) for text in byte_strings(segment["text"])]
    return sets, np.concatenate(sets) % np.uint64(buckets << 32)


def _count_slots(segment: pa.Table, buckets: int, width: int) -> TokenCounts:
    slots, counts = np.unique(
        _sets_and_slots(segment, width, buckets)[1], return_counts=True
    )
    return TokenCounts(slots >> 32, slots.astype(np.uint32), counts)


def _bin_slot_counts(_slots: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Bin each slot's count on a log scale. Only a count of 1 maps to bin 0."""
    return np.ceil(_BINS_PER_DOUBLING * np.log2(totals)).astype(np.uint8)


def _reduce_sets(
    segment: pa.Table, answers: bytes, width: int, buckets: int, min_percent: int
) -> pa.Table:
    sets, slots = _sets_and_slots(segment, width, buckets)
    sizes = np.array([len(tokens) for tokens in sets], np.int64)
    _, slot_indices = np.unique(slots, return_inverse=True)
    frequency_bins = np.frombuffer(answers, np.uint8)[slot_indices]
    digests = [None] * len(sets)
    shared_tokens = [None] * len(sets)
    for index, (tokens, token_bins) in enumerate(
        zip(sets, np.split(frequency_bins, np.cumsum(sizes)[:-1]))
    ):
        n_shared = np.count_nonzero(token_bins)
        if n_shared and 100 * n_shared >= min_percent * len(tokens):
            digests[index] = xxhash.xxh3_128_digest(tokens.tobytes())
            shared_tokens[index] = tokens[
                np.argsort(token_bins, kind="stable")[-n_shared:]
            ].view(np.int64)
    return pa.table(
        {
            "doc_id": segment["doc_id"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "tokens": pa.array(shared_tokens, pa.list_(pa.int64())),
        }
    )
