"""Measure vocabulary divergence between the sources of a corpus, within each language.

Each source assigns a smoothed probability to every vocabulary term, but the representation is
sparse: only terms that occur in the source have rows. All absent terms of a source have the same
probability, so their contribution to a sum over the vocabulary is computed from their count. All
calculations use integer arithmetic.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tabseries.llm.expressions import or_empty, total
from tabseries.llm.runtime import (
    byte_strings,
    materialize_and_cleanup,
    distribute_library,
    slices_by_weight,
)
from tabseries.operators.joins import balanced_join, lookup_join
from tabseries.operators.ordering import top_per_group

GROUP = ["lang", "source"]
SHARE_UNITS = 1_000_000_000

# Lowercase ASCII letters and replace other ASCII bytes with spaces. Non-ASCII bytes are unchanged.
_SEPARATORS = bytes(set(range(128)) - set(string.ascii_letters.encode()))
_TERM_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_SEPARATOR = re.compile(b"[" + re.escape(_SEPARATORS) + b"]")
_SLICE_BYTES = 1 << 20
_HELD_ROWS = 600_000


@dataclass(frozen=True)
class AuditConfig:
    """Settings for the vocabulary divergence audit.

    A language's vocabulary contains the terms found in at least `min_documents` of its documents.
    Up to `top_terms` terms are reported per source.

    One task compares at most 2 * `tile_sources` sources on about `tile_terms` terms. These tile
    sizes do not affect the results.
    """

    min_documents: int = 3
    top_terms: int = 200
    tile_sources: int = 64
    tile_terms: int = 16_384


def terms_of(text: bytes) -> Counter[bytes]:
    """Count term frequencies. A term is a run of lowercased ASCII letters and non-ASCII characters.

    Long texts are tokenized in chunks to avoid holding all tokens in memory at once.
    """
    counts: Counter[bytes] = Counter()
    start = 0
    while start < len(text):
        boundary = _SEPARATOR.search(text, start + _SLICE_BYTES)
        end = boundary.end() if boundary else len(text)
        counts.update(text[start:end].translate(_TERM_TABLE).split())
        start = end
    return counts


def count_terms(docs: DataFrame) -> DataFrame:
    """Compute term frequency (`count`) and document frequency (`documents`).

    Returns one row per `lang`, `source` and `term`. Null texts, languages and sources are treated
    as empty, and duplicate rows are all counted. Each task pre-aggregates its own documents, so
    large sources and common terms do not cause skew.
    """
    distribute_library(docs.sparkSession)
    partial_counts = docs.select(*_group_columns(), "text").mapInArrow(
        _count_batches,
        "lang string, source string, term binary, count long, documents long",
    )
    return (
        partial_counts.withColumn("term", col("term").cast("string"))
        .repartition("lang", "term")
        .groupBy(*GROUP, "term")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    )


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Return each source's divergences as (`lang`, `source`, `part`, `item`, `value`, `rank`) rows.

    In a source, or a whole language, with N occurrences of the V vocabulary terms, a term occurring
    `count` times has the scaled probability 1 + floor(`SHARE_UNITS` * (count + 1) / (N + V)). The
    chi-square contribution of the source's probability p against another probability q is
    floor((p - q)^2 / q).

    - Part 'pair': `item` is another source in the language, and `value` is the chi-square
      divergence from it, summed over the vocabulary. Every other source is listed.
    - Part 'term': `item` is a term that occurs in the source with a higher probability than in the
      language, and `value` is its chi-square contribution. The top `config.top_terms` are listed.

    Rows are ranked by descending value, then by the item's UTF-8 bytes. Null texts, languages and
    sources are treated as empty. Sources with no terms are compared like any other. Other columns
    are ignored.
    """
    term_window = Window.partitionBy("lang", "term")
    term_counts = count_terms(docs).withColumns(
        {
            "lang_count": F.sum("count").over(term_window),
            "documents": F.sum("documents").over(term_window),
            "sources": F.count("*").over(term_window),
            "is_first": col("source") == F.min("source").over(term_window),
        }
    )
    term_counts = materialize_and_cleanup(
        term_counts.filter(col("documents") >= config.min_documents).drop("documents"),
        "terms",
    )
    groups = materialize_and_cleanup(
        _compute_group_stats(docs, term_counts, config), "groups"
    )
    probs = lookup_join(term_counts, groups, GROUP).withColumn(
        "p", _smoothed_probability("count", "tokens")
    )
    order = [desc("value"), "item"]
    rank = row_number().over(Window.partitionBy(*GROUP).orderBy(*order))
    pairs = _compute_source_divergences(probs, groups, config).withColumn("rank", rank)
    terms = top_per_group(
        _compute_term_divergences(probs), GROUP, order, config.top_terms, "rank"
    )

    def label_part(df: DataFrame, part: str) -> DataFrame:
        return df.select(*GROUP, lit(part).alias("part"), "item", "value", "rank")

    return label_part(pairs, "pair").union(label_part(terms, "term"))


def _group_columns() -> list[Column]:
    return [or_empty(col(name).cast("string")).alias(name) for name in GROUP]


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's term counts, flushing whenever the buffer reaches its limit."""
    group_ids: dict[tuple[str, str], int] = {}
    buffer: list[pa.Table] = []

    def flush() -> list[pa.RecordBatch]:
        sums = _sum_counts(pa.concat_tables(buffer)).sort_by("group")
        key_cols = [
            pa.array(column, pa.string()).take(sums["group"])
            for column in zip(*group_ids)
        ]
        group_ids.clear()
        buffer.clear()
        columns = [*key_cols, sums["term"], sums["count"], sums["documents"]]
        return pa.table(columns, [*GROUP, "term", "count", "documents"]).to_batches(
            1 << 16
        )

    for batch in batches:
        texts = byte_strings(batch["text"])
        keys = list(zip(*(batch[name].to_pylist() for name in GROUP)))
        for chunk in slices_by_weight(
            np.fromiter(map(len, texts), np.int64), _SLICE_BYTES
        ):
            chunk_group_ids = [
                group_ids.setdefault(key, len(group_ids)) for key in keys[chunk]
            ]
            buffer.append(_count_terms_in_texts(texts[chunk], chunk_group_ids))
            if sum(table.num_rows + 1000 for table in buffer) >= _HELD_ROWS:
                yield from flush()
    if buffer:
        yield from flush()


def _count_terms_in_texts(texts: np.ndarray, group_ids: list[int]) -> pa.Table:
    terms, counts, sizes = [], [], []
    for counter in map(terms_of, texts):
        terms += counter
        counts += counter.values()
        sizes.append(len(counter))
    columns = {
        "group": np.repeat(np.array(group_ids, np.int32), sizes),
        "term": pa.array(terms, pa.binary()),
        "count": pa.array(counts, pa.int64()),
        "documents": np.ones(len(terms), np.int64),
    }
    return _sum_counts(pa.table(columns))


def _sum_counts(counts: pa.Table) -> pa.Table:
    grouped = counts.group_by(["group", "term"], use_threads=False)
    sums = grouped.aggregate([("count", "sum"), ("documents", "sum")])
    return sums.rename_columns({"count_sum": "count", "documents_sum": "documents"})


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _smoothed_probability(count: str | None, tokens: str) -> Column:
    """Return a term's scaled probability with add-one smoothing.

    `count` is None for an absent term. Very large counts use decimals to avoid overflow.
    """
    numerator = (col(count) if count else lit(0)) + 1
    denominator = col(tokens) + col("n_terms")
    long_result = _integer_divide(numerator.cast("long") * SHARE_UNITS, denominator)
    decimal_result = _integer_divide(
        numerator.cast("decimal(19,0)") * SHARE_UNITS, denominator
    )
    return 1 + when(numerator < 2**63 // SHARE_UNITS, long_result).otherwise(
        decimal_result
    )


def _chi_square_term(p: Column, q: Column) -> Column:
    return _integer_divide((p - q) * (p - q), q)


def _compute_group_stats(
    docs: DataFrame, term_counts: DataFrame, config: AuditConfig
) -> DataFrame:
    """Compute source and language totals for each (`lang`, `source`) group.

    `number` is the source's index within its language, and `absent` is its probability for absent
    terms. The audit outputs a row per pair of sources in a language, so the list of sources is
    small by comparison.
    """
    totals = term_counts.groupBy(*GROUP).agg(
        F.sum("count").alias("tokens"), count_if("is_first").alias("firsts")
    )
    groups = (
        docs.select(*_group_columns()).distinct().join(totals, GROUP, "left").fillna(0)
    )
    lang_window = Window.partitionBy("lang")
    stats = groups.select(
        *GROUP,
        "tokens",
        F.sum("tokens").over(lang_window).alias("lang_tokens"),
        F.sum("firsts").over(lang_window).alias("n_terms"),
        ceil(F.count("*").over(lang_window) / config.tile_sources).alias("tiles"),
        (row_number().over(lang_window.orderBy("source")) - 1).alias("number"),
    )
    p_absent = when(
        col("n_terms") > 0, _smoothed_probability(None, "tokens")
    ).otherwise(1)
    return stats.withColumn("absent", p_absent)


def _compute_term_divergences(probs: DataFrame) -> DataFrame:
    p = col("p")
    q = _smoothed_probability("lang_count", "lang_tokens")
    overrepresented = probs.filter(p > q)
    return overrepresented.select(
        *GROUP, col("term").alias("item"), _chi_square_term(p, q).alias("value")
    )


def _compute_source_divergences(
    probs: DataFrame, groups: DataFrame, config: AuditConfig
) -> DataFrame:
    """Compute pairwise divergences assuming no shared terms, then correct for the overlap.

    The first step needs only each source's histogram (`spectrum`): the number of terms at each
    distinct probability. Probabilities sum to about `SHARE_UNITS`, so there are at most about
    45,000 distinct values.
    """
    bins = probs.groupBy(*GROUP, "p").agg(F.count("*").alias("terms"))
    histograms = bins.groupBy(*GROUP).agg(
        collect_list(struct("p", "terms")).alias("spectrum")
    )
    sources = materialize_and_cleanup(groups.join(histograms, GROUP, "left"), "spectra")
    left = sources.select(*GROUP, "number", "absent", "spectrum", "n_terms")
    right = left.drop("n_terms").toDF(
        "lang", "item", "other", "other_absent", "other_spectrum"
    )
    p_absent = col("absent")
    q_absent = col("other_absent")
    baseline = _chi_square_term(p_absent, q_absent)

    def sum_deltas(histogram_col: str, score_fn: Callable[[Column], Column]) -> Column:
        deltas = transform(
            histogram_col, lambda b: b["terms"] * (score_fn(b["p"]) - baseline)
        )
        return coalesce(total(deltas), lit(0))

    divergence = (
        col("n_terms") * baseline
        + sum_deltas("spectrum", lambda p: _chi_square_term(p, q_absent))
        + sum_deltas("other_spectrum", lambda q: _chi_square_term(p_absent, q))
    )
    pairs = balanced_join(left, right, ["lang"]).filter(col("number") != col("other"))
    uncorrected = pairs.select(
        *GROUP, "item", "number", "other", divergence.alias("value")
    )
    joined = uncorrected.join(
        _compute_overlap_corrections(probs, config), ["lang", "number", "other"], "left"
    )
    return joined.withColumn("value", col("value") + coalesce("correction", lit(0)))


def _compute_overlap_corrections(probs: DataFrame, config: AuditConfig) -> DataFrame:
    """Compute the divergence correction for the terms shared by each pair of sources.

    Work is partitioned into cells, one per pair of source tiles and term hash bucket.
    """
    tile = _integer_divide(col("number"), lit(config.tile_sources))
    other_tile = col("met")
    cells = (
        probs.filter(col("sources") > 1)
        .withColumn("met", explode(sequence(lit(0), col("tiles") - 1)))
        .select(
            "lang",
            pmod(xxhash64("term"), ceil(col("n_terms") / config.tile_terms)).alias(
                "terms"
            ),
            least(tile, other_tile).alias("low"),
            greatest(tile, other_tile).alias("high"),
            "term",
            "number",
            "p",
            "absent",
        )
    )
    partial = cells.groupBy("lang", "terms", "low", "high").applyInArrow(
        lambda cell: _compute_cell_corrections(cell, config.tile_sources),
        "lang string, number int, other int, correction long",
    )
    return partial.groupBy("lang", "number", "other").agg(
        F.sum("correction").alias("correction")
    )


def _compute_cell_corrections(cell: pa.Table, tile_sources: int) -> pa.Table:
    def chi2(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    terms = cell["term"].combine_chunks().dictionary_encode()
    sources, first_rows, columns = np.unique(
        cell["number"], return_index=True, return_inverse=True
    )
    absent = cell["absent"].to_numpy()[first_rows]
    tiles = sources // tile_sources
    probs = np.zeros((len(terms.dictionary), len(sources)), np.int64)
    probs[terms.indices.to_numpy(), columns] = cell["p"].to_numpy()
    pair_sides = sources if cell["low"][0] == cell["high"][0] else tiles
    corrections = np.zeros((len(sources), len(sources)), np.int64)
    for i in range(len(sources)):
        present = probs[probs[:, i] > 0]
        rows, j = np.nonzero((present > 0) & (pair_sides != pair_sides[i]))
        p, q, p_absent, q_absent = (
            present[rows, i],
            present[rows, j],
            absent[i],
            absent[j],
        )
        deltas = (
            chi2(p, q)
            - chi2(p, q_absent)
            - chi2(p_absent, q)
            + chi2(p_absent, q_absent)
        )
        np.add.at(corrections[i], j, deltas)
    i, j = np.nonzero(corrections)
    columns = [pa.repeat(cell["lang"][0], len(i)), sources[i], sources[j]]
    return pa.table(
        [*columns, corrections[i, j]], ["lang", "number", "other", "correction"]
    )
