"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled documents. The weights are fitted on a bounded
sample by follow-the-regularised-leader (FTRL) with L1 and L2 penalties (McMahan et al., 2013): in
each epoch, tasks train on their shards from a common state, and each feature's state is averaged
over the shards that contain it. A shard emits only the (feature, language) cells with nonzero
weights, and receives state only for its own features. Only the final weights are collected to the
driver. Probabilities are then calibrated by temperature scaling on a held-out part of the sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from tabseries.frames import literal_frame
from tabseries.llm.expressions import with_struct_fields
from tabseries.llm.runtime import (
    CELLS,
    byte_strings,
    pack,
    find_runs,
    materialize_and_cleanup,
    materialize_coalesced,
    distribute_library,
    sum_cells,
    unpack,
)
from tabseries.operators.joins import lookup_join
from tabseries.operators.ordering import top_per_group

UNDETERMINED = "und"
TEMPERATURES = np.geomspace(0.02, 20, 121)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_STRIPE_DOCUMENTS = 1000
_STATE_SCHEMA = "shard int, block int, features binary, cells binary"
_CELL_DTYPE = np.dtype([("feature", "i4"), ("language", "i2"), ("state", "f4", 2)])


@dataclass(frozen=True)
class NgramConfig:
    """Character n-grams of 1 to `longest` lowercased code points, hashed to 2**`bits` features."""

    longest: int = 3
    bits: int = 18

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature indices of the full text and their counts."""
        padded = f" {text.lower()} ".replace("\n", " ")
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        hashes = code_points * _HASH_MULTIPLIER
        features = []
        for n in range(1, self.longest + 1):
            features.append(hashes >> (32 - self.bits))
            if n < self.longest:
                hashes = (
                    (hashes ^ (hashes >> 15))[:-1] + code_points[n:]
                ) * _HASH_MULTIPLIER
        return np.unique(np.concatenate(features), return_counts=True)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings, model size limits and FTRL hyperparameters.

    `sample_per_language` caps the distinct texts per language used for training and calibration.
    Every `calibration_stride`-th text is held out for calibration. The rest form shards of about
    `shard_documents`, so the model depends on the data and not on the size of the cluster.
    Exceeding `max_languages` languages or `max_weights` nonzero weights raises an error.
    """

    sample_per_language: int = 2000
    max_languages: int = 256
    max_weights: int = 16_000_000
    calibration_stride: int = 5
    shard_documents: int = 500
    epochs: int = 4
    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.005
    l2: float = 0.001


@dataclass(frozen=True)
class SparseWeights:
    """Nonzero weights in CSR format. Feature f spans `starts[f]` to `starts[f + 1]`."""

    starts: np.ndarray
    languages: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, cells: pa.Table, n_features: int) -> SparseWeights:
        """Build the weights from rows of `feature`, `language` and `value`."""
        features, languages, values = (
            column.to_numpy() for column in cells.sort_by("feature")
        )
        return cls(
            np.searchsorted(features, np.arange(n_features + 1)), languages, values
        )

    def times(
        self, features: np.ndarray, values: np.ndarray, n_languages: int
    ) -> np.ndarray:
        """Compute the dot product of each language's weights with a sparse vector."""
        ends = self.starts[features + 1]
        sizes = ends - self.starts[features]
        indices = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        products = self.values[indices] * np.repeat(values, sizes)
        return np.bincount(self.languages[indices], products, n_languages).astype(float)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    ngrams: NgramConfig
    idf: np.ndarray
    weights: SparseWeights | None = None
    temperature: float = 1.0

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return feature indices and L2-normalised TF-IDF values, using sublinear TF scaling."""
        features, counts = self.ngrams.count(text)
        values = (1 + np.log(counts.astype(np.float32))) * self.idf[features]
        return features, values / (np.sqrt(np.square(values).sum()) or 1)

    def logits(self, text: str) -> np.ndarray:
        return self.weights.times(*self.vector(text), len(self.languages))

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0
        probabilities = np.exp(_log_softmax(self.logits(text) / self.temperature))
        return self.languages[probabilities.argmax()], float(probabilities.max())


def train_language_model(
    docs: DataFrame,
    ngrams: NgramConfig = NgramConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a language classifier using only the `text` and `lang` columns.

    Rows with a null language or no letters are ignored. Duplicate texts all count toward document
    frequencies but are deduplicated in the sample. With no usable rows, the model has no languages.
    """
    distribute_library(docs.sparkSession)
    labelled_docs = (
        docs.select("lang", "text").dropna().filter(col("text").rlike(r"\p{L}"))
    )
    sample = _sample_per_language(labelled_docs, training.sample_per_language)
    language_counts = dict(
        sample.groupBy("lang").count().limit(training.max_languages + 1).collect()
    )
    if len(language_counts) > training.max_languages:
        raise ValueError(
            f"lang has more than max_languages={training.max_languages} values"
        )
    idf = _inverse_document_frequencies(labelled_docs, ngrams)
    model = LanguageModel(tuple(sorted(language_counts)), ngrams, idf)
    if not language_counts:
        return model
    is_held_out = col("place") % training.calibration_stride == 0
    n_shards = math.ceil(sum(language_counts.values()) / training.shard_documents)
    model = replace(
        model,
        weights=_fit_weights(sample.filter(~is_held_out), model, n_shards, training),
    )
    return replace(
        model, temperature=_fit_temperature(sample.filter(is_held_out), model)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its calibrated probability `score` to every row, using only `text`.

    A text that is null or has no letters gets `UNDETERMINED` and 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first by code point.
    """
    distribute_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array(
            [broadcast_model.value.predict(text) for text in _decode_texts(texts)],
            result_type,
        )

    predict_udf = arrow_udf(predict, "lang_pred string, score double")
    return with_struct_fields(docs, predict_udf("text"))


def ftrl_weights(
    z: np.ndarray, grad_sq_sum: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Compute the weights minimising the cumulative regularised loss; exactly 0 where |z| <= L1."""
    thresholded_z = np.sign(z) * np.maximum(np.abs(z) - training.l1, 0)
    return -thresholded_z / (
        (training.beta + np.sqrt(grad_sq_sum)) / training.alpha + training.l2
    )


def _decode_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    return (text.decode(errors="replace") for text in byte_strings(texts))


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def _sample_per_language(labelled_docs: DataFrame, max_per_language: int) -> DataFrame:
    """Sample each language's lowest-hash texts. Bucketing lets tasks take a local top-k first."""
    n_buckets = math.ceil(max_per_language / _STRIPE_DOCUMENTS)
    hashed_docs = labelled_docs.withColumn("lot", xxhash64("text"))
    hashes = hashed_docs.select(
        "lang", "lot", pmod("lot", lit(n_buckets)).alias("stripe")
    ).distinct()
    sampled_hashes = top_per_group(
        hashes, ["lang", "stripe"], ["lot"], max_per_language // n_buckets
    ).drop("stripe")
    sample = lookup_join(hashed_docs, sampled_hashes, ["lang", "lot"]).dropDuplicates(
        ["lang", "lot"]
    )
    return materialize_coalesced(sample, "sample")


def _inverse_document_frequencies(
    labelled_docs: DataFrame, ngrams: NgramConfig
) -> np.ndarray:
    """Compute smoothed IDF, with 0 for unseen features. An extra counter totals the documents."""
    n_features = 1 << ngrams.bits

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(n_features + 1, np.int64)
        for batch in batches:
            doc_freqs[n_features] += batch.num_rows
            for text in _decode_texts(batch["text"]):
                doc_freqs[ngrams.count(text)[0]] += 1
        nonzero_indices = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": doc_freqs[nonzero_indices].astype(float)}
        )

    counts = sum_cells(
        labelled_docs.select("text").mapInArrow(count_doc_freqs, CELLS), n_features + 1
    )
    doc_freqs, n_documents = counts[:-1], counts[-1]
    return ((1 + np.log((1 + n_documents) / (1 + doc_freqs))) * (doc_freqs > 0)).astype(
        np.float32
    )


def _fit_weights(
    sample: DataFrame, model: LanguageModel, n_shards: int, training: TrainingConfig
) -> SparseWeights:
    """Fit the weights with distributed FTRL.

    Optimiser state is shuffled as `_STATE_SCHEMA` rows between the document shards and an equal
    number of feature blocks.
    """
    broadcast_model = sample.sparkSession.sparkContext.broadcast(model)

    def partition_and_group(id_col: str, df: DataFrame) -> GroupedData:
        return df.repartitionById(n_shards, id_col).groupBy(id_col)

    def train_epoch(state: DataFrame, epoch: int) -> DataFrame:
        def train_shard(shard: pa.Table, start_state: pa.Table) -> pa.Table:
            return _run_epoch(
                shard, start_state, broadcast_model.value, epoch, n_shards, training
            )

        return materialize_and_cleanup(
            texts_by_shard.cogroup(partition_and_group("shard", state)).applyInArrow(
                train_shard, _STATE_SCHEMA
            ),
            "ftrl-state",
        )

    texts_by_shard = partition_and_group(
        "shard", sample.withColumn("shard", pmod(F.hash("lot"), lit(n_shards)))
    )
    end_state = start_state = literal_frame(sample.sparkSession, [], _STATE_SCHEMA)
    for epoch in range(training.epochs):
        end_state = train_epoch(start_state, epoch)
        start_state = partition_and_group("block", end_state).applyInArrow(
            _average_shard_states, _STATE_SCHEMA
        )
    weights = partition_and_group("block", end_state).applyInArrow(
        lambda block: _nonzero_weights(block, training),
        "feature int, language short, value float",
    )
    weights = materialize_and_cleanup(weights, "weights")
    broadcast_model.destroy()
    if weights.count() > training.max_weights:
        raise ValueError(
            f"more than max_weights={training.max_weights} are not zero; raise l1"
        )
    return SparseWeights.of(weights.toArrow(), len(model.idf))


def _run_epoch(
    shard: pa.Table,
    start_state: pa.Table,
    model: LanguageModel,
    epoch: int,
    n_blocks: int,
    training: TrainingConfig,
) -> pa.Table:
    """Apply one update per document in a deterministic order; return the shard's feature state."""
    sorted_docs = shard.sort_by([("lot", "ascending"), ("lang", "ascending")])
    shuffled_docs = sorted_docs.take(
        np.random.default_rng(epoch).permutation(shard.num_rows)
    )
    vectors = [model.vector(text) for text in _decode_texts(shuffled_docs["text"])]
    shard_features = np.flatnonzero(
        np.bincount(np.concatenate([features for features, _ in vectors]))
    )
    shard_features = shard_features[
        np.argsort(shard_features % n_blocks, kind="stable")
    ].astype(np.uint32)
    feature_to_row = np.empty(len(model.idf), np.int64)
    feature_to_row[shard_features] = np.arange(len(shard_features))
    state = np.zeros((len(shard_features), 2, len(model.languages)), np.float32)
    start_cells = unpack(start_state["cells"], _CELL_DTYPE)
    state[feature_to_row[start_cells["feature"]], :, start_cells["language"]] = (
        start_cells["state"]
    )

    for language, (features, values) in zip(shuffled_docs["lang"].to_pylist(), vectors):
        rows = feature_to_row[features]
        z, grad_sq_sum = state.take(rows, axis=0).swapaxes(0, 1).copy()
        weights = ftrl_weights(z, grad_sq_sum, training)
        errors = np.exp(_log_softmax(np.einsum("f,fl->l", values, weights)))
        errors[model.languages.index(language)] -= 1
        gradient = np.outer(values, errors)
        new_grad_sq_sum = grad_sq_sum + np.square(gradient)
        sigma = (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / training.alpha
        state[rows] = np.stack(
            [z + gradient - sigma * weights, new_grad_sq_sum], axis=1
        )

    block_ids, bounds = find_runs(shard_features % n_blocks)
    rows, languages = np.nonzero(np.abs(state[:, 0]) > training.l1)
    cells = _cells(shard_features[rows], languages, state[rows, :, languages])
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(block_ids)),
            "block": block_ids.astype(np.int32),
            "features": pack(shard_features, bounds),
            "cells": pack(cells, np.searchsorted(rows, bounds)),
        }
    )


def _cells(
    features: np.ndarray, languages: np.ndarray, states: np.ndarray
) -> np.ndarray:
    """Build a record array of cells. Each state holds z and the sum of squared gradients."""
    return np.rec.fromarrays([features, languages, states], dtype=_CELL_DTYPE)


def _mean_cells(block: pa.Table) -> np.ndarray:
    """Average each cell over the shards that contain its feature, treating missing cells as 0."""
    cells = unpack(block["cells"], _CELL_DTYPE)
    shard_counts = np.bincount(unpack(block["features"], np.uint32))
    keys = cells["feature"].astype(np.int64) << 16 | cells["language"]
    keys, key_indices = np.unique(keys, return_inverse=True)
    sums = np.column_stack(
        [np.bincount(key_indices, column) for column in cells["state"].T]
    )
    return _cells(keys >> 16, keys & 0xFFFF, sums / shard_counts[keys >> 16, None])


def _average_shard_states(block: pa.Table) -> pa.Table:
    """Replace each shard's state with the cross-shard mean for its features."""
    means = _mean_cells(block)
    features_by_shard = (
        np.frombuffer(features, np.uint32)
        for features in byte_strings(block["features"])
    )
    cells = [
        means[np.isin(means["feature"], shard_features)].tobytes()
        for shard_features in features_by_shard
    ]
    return block.drop_columns("cells").append_column(
        "cells", pa.array(cells, pa.binary())
    )


def _nonzero_weights(block: pa.Table, training: TrainingConfig) -> pa.Table:
    means = _mean_cells(block)
    weights = ftrl_weights(*means["state"].T, training)
    columns = {
        "feature": means["feature"],
        "language": means["language"],
        "value": weights,
    }
    return pa.table({name: values[weights != 0] for name, values in columns.items()})


def _fit_temperature(sample: DataFrame, model: LanguageModel) -> float:
    """Select the value in `TEMPERATURES` that minimises log loss.

    Labels are smoothed as in Platt scaling; otherwise a perfectly classified sample would drive
    the temperature to 0.
    """
    broadcast_model = sample.sparkSession.sparkContext.broadcast(model)

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, len(TEMPERATURES)))
        for batch in batches:
            for language, text in zip(
                batch["lang"].to_pylist(), _decode_texts(batch["text"])
            ):
                loss = -_log_softmax(
                    broadcast_model.value.logits(text) / TEMPERATURES[:, None]
                )
                label_index = broadcast_model.value.languages.index(language)
                sums += loss[:, label_index], loss.mean(axis=1), np.ones(len(loss))
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = sample.select("lang", "text").mapInArrow(sum_losses, CELLS)
    label_loss, uniform_loss, (n_documents, *_) = sum_cells(
        partial_sums, 3 * len(TEMPERATURES)
    ).reshape(3, -1)
    broadcast_model.destroy()
    if not n_documents:
        return 1.0
    smoothing = 1 / (n_documents + 2)
    return float(
        TEMPERATURES[np.argmin((1 - smoothing) * label_loss + smoothing * uniform_loss)]
    )
