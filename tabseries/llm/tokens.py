"""Tokenize documents with a pretrained tokenizer and split long documents into pieces."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tabseries.llm.expressions import or_empty
from tabseries.llm.runtime import (
    byte_strings,
    pack,
    distribute_library,
    slices_by_weight,
)

ID_TYPE = np.dtype("<u4")
WORD_CACHE_BYTES = 80 << 20

_TEXT_BATCH_BYTES = 12 << 20
_PLAIN_WORD = re.compile("([A-Za-z]+)([.,]?)")
_PLAIN_PROBES = ("a", "I,", "The", "camelCase.", "UPPER,", ascii_letters * 9)
_PROBE = (
    " A cat's  café,\tlit 42 (dim)\r\n\nlamps. -- \x0b\x0c 中文 e\u0301 \u0301x it "
)


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Return one row per piece: `doc_id`, zero-based `piece`, `start`, `length` and `token_ids`.

    Each text is encoded without special tokens and `end_id` is appended, so a null or empty text
    yields only `end_id`. Documents longer than `max_tokens` are split into pieces of that length
    plus a remainder. `token_ids` holds little-endian uint32 values. Duplicate rows produce
    duplicate pieces. `tokenizer_path` is a `tokenizers` JSON file, needed only on the driver.
    """
    distribute_library(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for row_slice in slices_by_weight(sizes, _TEXT_BATCH_BYTES):
                ids = _get_encoder(definition.value).encode(batch["text"][row_slice])
                ids_with_eos = pc.binary_join_element_wise(ids, eos_bytes, b"")
                yield _split_into_pieces(
                    batch["doc_id"][row_slice], ids_with_eos, max_tokens
                )

    texts = docs.select("doc_id", or_empty("text")).toDF("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, token_ids binary"
    return texts.mapInArrow(tokenize, schema)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.Array, max_tokens: int
) -> pa.RecordBatch:
    n_tokens = (
        pc.binary_length(token_ids).to_numpy().astype(np.int64) // ID_TYPE.itemsize
    )
    n_pieces = -(-n_tokens // max_tokens)
    row_indices = np.repeat(np.arange(len(n_tokens)), n_pieces)
    piece_indices = (
        np.arange(len(row_indices)) - (np.cumsum(n_pieces) - n_pieces)[row_indices]
    )
    lengths = np.minimum(n_tokens[row_indices] - piece_indices * max_tokens, max_tokens)
    flat_ids = np.frombuffer(b"".join(byte_strings(token_ids)), ID_TYPE)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "token_ids": pack(flat_ids, np.append(0, np.cumsum(lengths))),
        }
    )


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids per word when whitespace is only a delimiter.

    Most words in a corpus are repeats, and a cache lookup is about 100x faster than encoding.
    The first words seen, which include the frequent ones, are cached up to `WORD_CACHE_BYTES`.
    If a probe string shows that the tokenizer encodes whitespace, whole texts are encoded instead.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())
        self._of_word = self._word_encoder()
        per_word_ids = chain.from_iterable(map(self._of_text, _PROBE.split()))
        self._by_word = self._of_text(_PROBE) == list(per_word_ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._by_word:
            return _encode_and_pack(self._of_text, texts)
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Keep the hash table small: build it from the batch's words and probe it with the cache.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        word_ids = pa.concat_arrays(
            [self._word_ids, _encode_and_pack(self._of_word, misses)]
        )
        if self._words.nbytes + self._word_ids.nbytes < WORD_CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, misses]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _of_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_encoder(self) -> Callable[[str], list[int]]:
        """Return a word encoder that skips normalization and pre-tokenization for plain words.

        Those steps dominate the cost of encoding a word. The fast path is used only if it matches
        the full tokenizer on the probe words and no added token can occur inside a plain word.
        """
        tokenize = self._tokenizer.model.tokenize
        punct_ids = {punct: self._of_text(punct) for punct in ("", ".", ",")}

        def encode_word(word: str) -> list[int]:
            if match := _PLAIN_WORD.fullmatch(word):
                return [token.id for token in tokenize(match[1].lower())] + punct_ids[
                    match[2]
                ]
            return self._of_text(word)

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        has_conflict = any(
            _PLAIN_WORD.fullmatch(f"a{token.content}") for token in added_tokens
        )
        probes_match = all(
            encode_word(word) == self._of_text(word) for word in _PLAIN_PROBES
        )
        return encode_word if probes_match and not has_conflict else self._of_text


def _encode_and_pack(encode: Callable[[str], list[int]], texts: pa.Array) -> pa.Array:
    ids, offsets = array("I"), [0]
    for text in byte_strings(texts):
        ids.fromlist(encode(text.decode("utf-8", "replace")))
        offsets.append(len(ids))
    return pack(np.asarray(ids, ID_TYPE), np.array(offsets))


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return this Python worker's encoder, which is reused across tasks."""
    return _CachingEncoder(definition)
