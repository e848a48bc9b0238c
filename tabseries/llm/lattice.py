"""Vectorized segmentation lattice over all subword tokenizations of a batch of words."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import sentencepiece

WORD_START = "▁"

_CODE_POINT_BITS = 21
_NO_PIECE = -1
# Each position is vectorized across words. The rare words longer than this are handled arc by arc.
_LONG_WORD = 200
_NODES_PER_CHUNK = 1 << 14


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces and their natural log probabilities.

    `scores` has two extra trailing entries: the byte fallback for out-of-vocabulary characters,
    and the end-of-text token. All probabilities sum to 1.
    """

    pieces: tuple[str, ...]
    scores: np.ndarray
    trie: np.ndarray

    BYTE = -2
    END = -1

    @classmethod
    def from_scores(
        cls, scores: dict[str, float], byte_prob: float = 1e-4, end_prob: float = 1e-3
    ) -> Vocabulary:
        """Normalise piece log weights, reserving probability for byte fallback and end of text."""
        weights = np.array(list(scores.values()), float)
        weights += np.log1p(-byte_prob - end_prob) - np.logaddexp.reduce(weights)
        pieces = tuple(scores)
        return cls(
            pieces,
            np.append(weights, np.log([byte_prob, end_prob])),
            _build_trie(pieces),
        )

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a SentencePiece model. Unigram scores are used directly as log weights.

        BPE scores are integers that only rank the pieces, so the ranks are converted to
        probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        return cls.from_scores(dict(zip(model.id_to_piece(ids), scores)))


class Lattice:
    """Segmentation lattice over concatenated words, each preceded by a space as its start node.

    Node i is the position after character i. `weights[i, n - 1]` is the log probability of the
    n-character piece ending at node i, or negative infinity if there is none.
    """

    def __init__(self, words: Sequence[str], vocabulary: Vocabulary):
        text = "".join(f" {WORD_START}{word}" for word in words) + " "
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        self._n_scores = len(vocabulary.scores)
        self._lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self._ends = np.cumsum(self._lengths + 1) - 1
        self._starts = self._ends - self._lengths
        self._arcs = list(_find_piece_matches(code_points, vocabulary))
        self._weights = np.full((len(code_points), len(self._arcs)), -np.inf)
        for n, (ends, piece_ids) in enumerate(self._arcs):
            self._weights[ends, n] = vocabulary.scores[piece_ids]
        self._unknown = np.flatnonzero(
            np.isinf(self._weights[:, 0]) & (code_points != ord(" "))
        )
        self._n_bytes = 1 + np.searchsorted(
            [0x7F, 0x7FF, 0xFFFF], code_points[self._unknown]
        )
        byte_log_prob = vocabulary.scores[Vocabulary.BYTE] - np.log(256)
        self._weights[self._unknown, 0] = self._n_bytes * byte_log_prob

    def log_likelihoods(self) -> np.ndarray:
        """Return each word's marginal log likelihood over all its segmentations."""
        return self._forward()[self._ends]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute each vocabulary entry's expected count with the forward-backward algorithm."""
        forward = self._forward()
        backward = np.full(len(self._weights), -np.inf)
        backward[self._ends] = np.log(word_counts) - forward[self._ends]
        for nodes, sources in self._steps(reverse=True):
            path_scores = (
                backward[nodes, None] + self._weights[nodes, : sources.shape[1]]
            )
            backward[sources] = np.logaddexp(backward[sources], path_scores)
        for sources, nodes, weights in self._arcs_of_long_words(reverse=True):
            _propagate(backward, nodes[::-1], sources[::-1], weights[::-1])

        def expected_arc_counts(ends: np.ndarray, n: int) -> np.ndarray:
            return np.exp(
                forward[ends - n - 1] + self._weights[ends, n] + backward[ends]
            )

        counts = np.zeros(self._n_scores)
        for n, (ends, piece_ids) in enumerate(self._arcs):
            counts += np.bincount(
                piece_ids, expected_arc_counts(ends, n), self._n_scores
            )
        counts[Vocabulary.BYTE] = (
            self._n_bytes * expected_arc_counts(self._unknown, 0)
        ).sum()
        return counts

    def _forward(self) -> np.ndarray:
        forward = np.full(len(self._weights), -np.inf)
        forward[self._starts] = 0
        for nodes, sources in self._steps():
            path_scores = forward[sources] + self._weights[nodes, : sources.shape[1]]
            forward[nodes] = np.logaddexp.reduce(path_scores, axis=1)
        for sources, nodes, weights in self._arcs_of_long_words():
            _propagate(forward, sources, nodes, weights)
        return forward

    def _steps(self, reverse: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the nodes at each word position and the source nodes of their incoming arcs."""
        by_length = np.argsort(self._lengths)[
            : np.count_nonzero(self._lengths <= _LONG_WORD)
        ]
        starts = self._starts[by_length]
        lengths = self._lengths[by_length]
        piece_lengths = np.arange(1, self._weights.shape[1] + 1)
        positions = range(1, lengths.max(initial=0) + 1)
        for position in reversed(positions) if reverse else positions:
            nodes = starts[lengths.searchsorted(position) :] + position
            yield nodes, nodes[:, None] - piece_lengths[:position]

    def _arcs_of_long_words(
        self, reverse: bool = False
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunks of arcs as (sources, targets, weights) for the long words `_steps` skips."""
        is_long = self._lengths > _LONG_WORD
        for start, end in zip(self._starts[is_long], self._ends[is_long]):
            offsets = range(start + 1, end + 1, _NODES_PER_CHUNK)
            for offset in reversed(offsets) if reverse else offsets:
                weights = self._weights[
                    offset : min(offset + _NODES_PER_CHUNK, end + 1)
                ]
                rows, columns = np.nonzero(np.isfinite(weights))
                yield offset + rows - columns - 1, offset + rows, weights[rows, columns]


def _propagate(
    log_sums: np.ndarray, sources: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> None:
    """Accumulate each arc's weighted source into its target, sequentially and in log space."""
    view = memoryview(log_sums)
    for source, target, weight in zip(
        sources.tolist(), targets.tolist(), weights.tolist()
    ):
        high, low = view[source] + weight, view[target]
        if high < low:
            high, low = low, high
        view[target] = high + math.log1p(math.exp(low - high))


def _build_trie(pieces: Sequence[str]) -> np.ndarray:
    """Build a trie as three rows: sorted (node, code point) keys, child nodes and any piece ids."""
    ids = {piece: index for index, piece in enumerate(pieces) if " " not in piece}
    prefixes = {piece[:n] for piece in ids for n in range(len(piece) + 1)}
    nodes = {prefix: node for node, prefix in enumerate(sorted(prefixes))}
    transitions = sorted(
        (
            nodes[text[:-1]] << _CODE_POINT_BITS | ord(text[-1]),
            node,
            ids.get(text, _NO_PIECE),
        )
        for text, node in nodes.items()
        if text
    )
    return np.array(transitions, np.int64).T.copy()


def _find_piece_matches(
    code_points: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk the trie from every position, yielding (ends, piece ids) for lengths 1, 2, and so on."""
    keys, children, piece_ids = vocabulary.trie
    positions = np.arange(len(code_points))
    nodes = np.zeros(len(code_points), np.int64)
    while len(positions):
        lookup_keys = nodes << _CODE_POINT_BITS | code_points[positions]
        transitions = np.minimum(keys.searchsorted(lookup_keys), len(keys) - 1)
        has_transition = keys[transitions] == lookup_keys
        positions = positions[has_transition]
        transitions = transitions[has_transition]
        is_piece = piece_ids[transitions] != _NO_PIECE
        yield positions[is_piece], piece_ids[transitions[is_piece]]
        positions = positions + 1
        nodes = children[transitions]
