"""Look up corpus-wide token statistics for each document segment without a broadcast.

Each token is hashed to one bucket, which sums its counts and responds to requests for it. A segment
sends each distinct token once, packed into one row per destination. With as many buckets as
segments, direct routing would make the row count quadratic in the corpus size. Each sender is
therefore limited to `MAX_FAN_OUT` destinations. Beyond that, relay nodes merge incoming requests
and route them by the next digit of the bucket id. Responses follow the reverse path.

Frequent tokens do not cause skew: a node receives at most one entry per token from each sender.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabseries.llm.runtime import (
    Segments,
    byte_strings,
    pack,
    find_runs,
    materialize_and_cleanup,
    unpack,
)

MAX_FAN_OUT = 256

_QUESTIONS = (
    "node int, asker int, size int, tokens binary, counts binary, buckets binary"
)
_ANSWERS = "recipient int, sender int, answers binary"


class TokenCounts(NamedTuple):
    """Distinct tokens and their counts, sorted by ascending bucket id."""

    buckets: np.ndarray
    tokens: np.ndarray
    counts: np.ndarray


class Codec(NamedTuple):
    """Serialization functions for one token type.

    `pack` encodes each slice between consecutive bounds as one binary value. `distinct` decodes
    those values and returns the distinct tokens, plus each packed token's index into them.
    """

    pack: Callable[[np.ndarray, np.ndarray], pa.Array]
    distinct: Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]


def _distinct_slots(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(unpack(packed, np.uint32), return_inverse=True)


def _pack_words(words: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array(
        [b" ".join(chunk) for chunk in np.split(words, bounds[1:-1])], pa.binary()
    )


def _distinct_words(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    encoded = (
        pc.split_pattern(packed.combine_chunks(), " ").flatten().dictionary_encode()
    )
    return byte_strings(encoded.dictionary), encoded.indices.to_numpy()


SLOTS = Codec(pack, _distinct_slots)
WORDS = Codec(_pack_words, _distinct_words)


def compute_fan_outs(n_segments: int) -> list[int]:
    """Return each hop's fan-out. Their product, the bucket count, is at least `n_segments`."""
    n_hops = next(n for n in range(1, 33) if MAX_FAN_OUT**n >= n_segments)
    fan_outs = []
    for remaining in range(n_hops, 0, -1):
        fan_outs.append(
            next(n for n in range(1, MAX_FAN_OUT + 1) if n**remaining >= n_segments)
        )
        n_segments = math.ceil(n_segments / fan_outs[-1])
    return fan_outs


@dataclass(frozen=True)
class TokenLookup:
    """A distributed lookup. `hops` holds the requests for each hop from segments to buckets."""

    segments: Segments
    codec: Codec
    buckets: int
    hops: Sequence[DataFrame]

    @classmethod
    def ask(
        cls,
        segments: Segments,
        count_tokens: Callable[[pa.Table, int], TokenCounts],
        codec: Codec,
        keep: bool = False,
    ) -> TokenLookup:
        """Route the output of `count_tokens(segment, buckets)` to the hash buckets.

        Set `keep` to materialize the final hop if `totals` will also be used.
        """
        first_fan_out, *relay_fan_outs = compute_fan_outs(segments.count)
        span = math.prod(relay_fan_outs)
        buckets = first_fan_out * span

        def build_initial_requests(segment: pa.Table) -> pa.Table:
            tokens = count_tokens(segment, buckets)
            return _build_requests(
                tokens, segment["segment"][0].as_py(), buckets // first_fan_out, codec
            )

        hops = [
            segments.grouped(segments.rows, "segment").applyInArrow(
                build_initial_requests, _QUESTIONS
            )
        ]
        for fan_out in relay_fan_outs:
            hops[-1], span = (
                materialize_and_cleanup(hops[-1], "questions"),
                span // fan_out,
            )
            nodes = segments.grouped(hops[-1], "node")
            hops.append(nodes.applyInArrow(_make_relay(span, codec), _QUESTIONS))
        if keep:
            hops[-1] = materialize_and_cleanup(hops[-1], "questions")
        return cls(segments, codec, buckets, hops)

    def totals(
        self, build_rows: Callable[[np.ndarray, np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `build_rows(tokens, counts)` to each bucket, using corpus-wide counts."""
        codec = self.codec

        def aggregate_bucket(bucket: pa.Table) -> pa.Table:
            tokens, inverse = codec.distinct(bucket["tokens"])
            return build_rows(tokens, _sum_counts(bucket, inverse))

        return self.segments.grouped(self.hops[-1], "node").applyInArrow(
            aggregate_bucket, schema
        )

    def answer(
        self,
        compute_values: Callable[[np.ndarray, np.ndarray], np.ndarray],
        finalize: Callable[[pa.Table, bytes], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Resolve the requests and apply `finalize(segment, values)` to each segment.

        `values` packs one entry of `compute_values(tokens, counts)` per token the segment sent.
        """
        codec = self.codec
        group_by = self.segments.grouped

        def respond(bucket: pa.Table) -> pa.Table:
            tokens, inverse = codec.distinct(bucket["tokens"])
            return _build_responses(
                bucket, compute_values(tokens, _sum_counts(bucket, inverse))[inverse]
            )

        def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            requests = requests.sort_by("asker")
            merged, inverse = _merge_requests(requests, codec)
            payload = _concat_responses(responses)
            values = np.frombuffer(payload, f"V{len(payload) // len(merged.tokens)}")
            return _build_responses(requests, values[inverse])

        hop_responses = group_by(self.hops[-1], "node").applyInArrow(respond, _ANSWERS)
        for hop_requests in reversed(self.hops[:-1]):
            by_recipient = group_by(
                materialize_and_cleanup(hop_responses, "answers"), "recipient"
            )
            hop_responses = (
                group_by(hop_requests, "node")
                .cogroup(by_recipient)
                .applyInArrow(relay_responses, _ANSWERS)
            )
        cogrouped = group_by(self.segments.rows, "segment").cogroup(
            group_by(hop_responses, "recipient")
        )
        return cogrouped.applyInArrow(
            lambda rows, responses: finalize(rows, _concat_responses(responses)), schema
        )


def _build_requests(
    token_counts: TokenCounts, asker: int, span: int, codec: Codec
) -> pa.Table:
    """Build one request per range of `span` buckets, routed to the range's node for `asker`."""
    ranges, bounds = find_runs(token_counts.buckets // span)
    counts = token_counts.counts.astype(
        np.min_scalar_type(token_counts.counts.max(initial=0))
    )
    # The final hop targets the bucket itself, so bucket ids can be omitted.
    null_buckets = pa.nulls(len(ranges), pa.binary())
    return pa.table(
        {
            "node": (ranges * span + asker % span).astype(np.int32),
            "asker": np.full(len(ranges), asker, np.int32),
            "size": np.diff(bounds).astype(np.int32),
            "tokens": codec.pack(token_counts.tokens, bounds),
            "counts": pack(counts, bounds),
            "buckets": (
                pack(token_counts.buckets.astype(np.uint32), bounds)
                if span > 1
                else null_buckets
            ),
        }
    )


def _sum_counts(requests: pa.Table, inverse: np.ndarray) -> np.ndarray:
    """Sum counts per distinct token. The integer width of packed counts varies by sender."""
    rows = zip(byte_strings(requests["counts"]), requests["size"].to_pylist())
    counts = [np.frombuffer(packed, f"u{len(packed) // size}") for packed, size in rows]
    return np.bincount(inverse, np.concatenate(counts, dtype=float)).astype(np.int64)


def _merge_requests(requests: pa.Table, codec: Codec) -> tuple[TokenCounts, np.ndarray]:
    """Return a relay's deduplicated token counts and each requested token's index into them."""
    tokens, codes = codec.distinct(requests["tokens"])
    keys = unpack(requests["buckets"], np.uint32).astype(np.int64) << 32 | codes
    keys, inverse = np.unique(keys, return_inverse=True)
    return (
        TokenCounts(
            keys >> 32, tokens[keys & 0xFFFFFFFF], _sum_counts(requests, inverse)
        ),
        inverse,
    )


def _make_relay(span: int, codec: Codec) -> Callable[[pa.Table], pa.Table]:
    def relay_requests(requests: pa.Table) -> pa.Table:
        merged, _ = _merge_requests(requests.sort_by("asker"), codec)
        return _build_requests(merged, requests["node"][0].as_py(), span, codec)

    return relay_requests


def _build_responses(requests: pa.Table, values: np.ndarray) -> pa.Table:
    bounds = np.concatenate(([0], np.cumsum(requests["size"].to_numpy())))
    columns = [requests["asker"], requests["node"], pack(values, bounds)]
    return pa.table(columns, ["recipient", "sender", "answers"])


def _concat_responses(responses: pa.Table) -> bytes:
    return b"".join(byte_strings(responses.sort_by("sender")["answers"]))
