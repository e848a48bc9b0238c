"""Group spelling variants by mapping each word to a much more frequent word one edit away.

Each word's multiset of letters is encoded as a binary vector. An insertion or deletion flips one
bit, and a substitution flips two. PartEnum (Arasu, Ganti and Kaushik, 2006) partitions the
dimensions into cells and enumerates projections onto them, such that vectors within Hamming
distance two match on at least one projection. These signatures serve as equi-join keys, and the
resulting candidate pairs are verified by edit distance.

Anagrams share all signatures, so the join keys can be arbitrarily skewed. Oversized buckets are
split repeatedly on the half of the word that the edit leaves unchanged. This preserves all matches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    explode_outer,
    flatten,
    inline,
    isnotnull,
    left,
    levenshtein,
    lit,
    octet_length,
    pmod,
    replace,
    right,
    sequence,
    shiftright,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tabseries.llm.expressions import ascii_lower, let, find_all_matches, or_empty
from tabseries.llm.runtime import materialize_and_cleanup
from tabseries.operators.joins import lookup_join
from tabseries.workspace import repartition_if_small

LETTER = r"[A-Za-zÀ-ÿ]"
MIN_LETTERS = 5
MIN_COUNT = 3
MAX_DISTANCE = 2

# Spark's levenshtein takes quadratic time, so longer words use a prefix and suffix comparison.
_SHORT_WORD = 64


@dataclass(frozen=True)
class PartEnumConfig:
    """Signature generation settings. They affect performance but not results.

    The dimensions are split into `parts` partitions of `cells` cells each. More cells mean more
    signatures per word and fewer false positives. Buckets larger than `bucket_words` are split.
    """

    parts: int = 1
    cells: int = 4
    bucket_words: int = 48

    def __post_init__(self) -> None:
        if self.parts < 1 or self.cells <= self.slack or self.bucket_words < 1:
            raise ValueError("a part needs more cells than it may hold differences")

    @property
    def slack(self) -> int:
        """The Hamming distance threshold that similar vectors meet in at least one part."""
        return math.ceil((MAX_DISTANCE + 1) / self.parts) - 1

    def projections(self) -> list[tuple[int, ...]]:
        """Return the cells of each signature: per part, every subset that omits `slack` cells."""
        return [
            tuple(part * self.cells + cell for cell in subset)
            for part in range(self.parts)
            for subset in combinations(range(self.cells), self.cells - self.slack)
        ]

    def projections_for_one_bit(self) -> list[tuple[int, ...]]:
        """Greedily select from `projections` until every cell is omitted by at least one."""
        selected, remaining = [], set(range(self.parts * self.cells))
        while remaining:
            selected.append(
                min(self.projections(), key=lambda cells: len(remaining & {*cells}))
            )
            remaining &= {*selected[-1]}
        return selected


def extract_words(docs: DataFrame, min_letters: int = 1) -> DataFrame:
    """Return (`doc_id`, `word`) for each maximal run of at least `min_letters` letters in `text`.

    Letters are defined by `LETTER`, and only A-Z are lowercased. Null and empty texts produce no
    rows. Input rows are not deduplicated.
    """
    runs = find_all_matches(or_empty("text"), f"{LETTER}{{{min_letters},}}")
    # explode_outer stops Spark from evaluating the regex a second time to filter out empty arrays.
    matches = docs.select("doc_id", explode_outer(runs).alias("run")).filter(
        isnotnull("run")
    )
    return matches.select("doc_id", ascii_lower(col("run")).alias("word"))


def count_words(
    occurrences: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each distinct `word` and its count `n`, filtered by `min_letters` and `min_count`."""
    filtered = occurrences.filter(F.length("word") >= min_letters)
    return (
        filtered.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(col("n") >= min_count)
    )


def group_variants(
    vocabulary: DataFrame, min_ratio: int = 2, scheme: PartEnumConfig = PartEnumConfig()
) -> DataFrame:
    """Map each word in a (`word`, `n`) frequency table to its canonical spelling.

    - `n_near`: the number of words that differ by one inserted, deleted or substituted code point.
    - `form`, `form_n`: the most frequent of those words (ties go to the first in code point order)
      and its count. Both are null unless it is at least `min_ratio` times as frequent as the word.
    - `root`: the last word in the chain of `form` links, or the word itself if `form` is null.

    Counts of duplicate words are summed. Null words, empty words and words without a positive
    count are dropped. Other columns are ignored.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must exceed 1, or forms could go round in a circle")
    totals = vocabulary.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    words = materialize_and_cleanup(
        totals.filter((col("word") != "") & (col("n") > 0)), "words"
    )
    symmetric_pairs = array(
        struct("word", "other", "other_n"),
        struct(
            col("other").alias("word"),
            col("word").alias("other"),
            col("n").alias("other_n"),
        ),
    )
    most_frequent = F.min(struct((-col("other_n")).alias("rarity"), "other"))
    neighbours = (
        find_one_edit_pairs(words, scheme)
        .select(inline(symmetric_pairs))
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), most_frequent.alias("best"))
    )
    best_count = -col("best.rarity")
    meets_min_ratio = best_count >= min_ratio * col("n")
    word_forms = words.join(neighbours, "word", "left").select(
        "word",
        when(meets_min_ratio, col("best.other")).alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(meets_min_ratio, best_count).alias("form_n"),
    )
    word_forms = materialize_and_cleanup(word_forms, "forms")
    return word_forms.join(_resolve_canonical_forms(word_forms), "word", "left").select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_one_edit_pairs(
    words: DataFrame, scheme: PartEnumConfig = PartEnumConfig()
) -> DataFrame:
    """Return one (`word`, `n`, `other`, `other_n`) row per pair of words at edit distance 1."""
    candidates = find_candidate_pairs(words, scheme)
    return candidates.filter(_is_one_edit_apart(col("word"), col("other"))).distinct()


def find_candidate_pairs(
    words: DataFrame, scheme: PartEnumConfig = PartEnumConfig()
) -> DataFrame:
    """Return word pairs, once per shared signature. `other` is longer or else sorts later."""
    entries = _split_large_buckets(
        _build_signatures(repartition_if_small(words), scheme), scheme.bucket_words
    )
    others = entries.toDF("signature", "other", "other_n", "other_is_longer")
    # All buckets are small, so use a shuffle hash join to avoid sorting.
    pairs = (
        entries.filter(~col("is_longer")).hint("shuffle_hash").join(others, "signature")
    )
    is_ordered = col("other_is_longer") | (col("word") < col("other"))
    return pairs.filter(is_ordered).select("word", "n", "other", "other_n")


def _cell_digests(word: Column, n_cells: int) -> Column:
    """Hash the word's set bits in each cell. Each occurrence of a letter maps to a separate bit."""

    def hash_occurrences(letter: Column) -> Column:
        count = F.length(word) - F.length(replace(word, letter))
        return transform(sequence(lit(1), count), lambda k: xxhash64(letter, k))

    def hash_cell(bits: Column, cell: int) -> Column:
        cell_bits = F.filter(bits, lambda bit: pmod(bit, lit(n_cells)) == cell)
        return aggregate(
            cell_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseXOR(bit)
        )

    set_bits = flatten(transform(array_distinct(split(word, "")), hash_occurrences))
    return let(
        set_bits,
        lambda bits: array(*(hash_cell(bits, cell) for cell in range(n_cells))),
    )


def _build_signatures(words: DataFrame, scheme: PartEnumConfig) -> DataFrame:
    """Build signatures to match each word against words of equal length or one letter shorter.

    `head` and `tail` are the lengths of the prefix and suffix known to be shared within a bucket.
    """

    def build_entry(cells: tuple[int, ...], is_longer: bool) -> Column:
        length = F.length("word") - int(is_longer)
        projected = (col("digests")[cell] for cell in cells)
        signature = xxhash64(length, lit(scheme.projections().index(cells)), *projected)
        return struct(signature.alias("signature"), lit(is_longer).alias("is_longer"))

    entries = [build_entry(cells, False) for cells in scheme.projections()]
    entries += [build_entry(cells, True) for cells in scheme.projections_for_one_bit()]
    digests = _cell_digests(col("word"), scheme.parts * scheme.cells)
    hashed = materialize_and_cleanup(
        words.select("word", "n", digests.alias("digests")), "digests"
    )
    affix_lengths = lit(0).alias("head"), lit(0).alias("tail")
    return hashed.select("word", "n", *affix_lengths, inline(array(*entries)))


def _split_large_buckets(entries: DataFrame, max_bucket_size: int) -> DataFrame:
    """Split skewed buckets until they fit `max_bucket_size` or their words differ in one position.

    An edit between the shared prefix and suffix leaves either the left or the right half of that
    span unchanged, so each entry is replicated to two sub-buckets. Each iteration halves the span.
    """
    prefix_len = col("head")
    suffix_len = col("tail")
    word = col("word")
    span_len = F.length(word) - col("is_longer").cast("int") - prefix_len - suffix_len
    half_len = shiftright(span_len, 1)

    def build_sub_bucket(
        side: str, affix: Column, new_head: Column, new_tail: Column
    ) -> Column:
        signature = xxhash64("signature", lit(side), affix).alias("signature")
        return struct(signature, new_head.alias("head"), new_tail.alias("tail"))

    new_suffix_len = suffix_len + span_len - half_len
    sub_buckets = array(
        build_sub_bucket(
            "left", left(word, prefix_len + half_len), prefix_len + half_len, suffix_len
        ),
        build_sub_bucket(
            "right", right(word, new_suffix_len), prefix_len, new_suffix_len
        ),
    )
    small_buckets = []
    while True:
        sizes = entries.filter(span_len > 1).groupBy("signature").count()
        skewed_keys = materialize_and_cleanup(
            sizes.filter(col("count") > max_bucket_size).drop("count"), "crowded"
        )
        if skewed_keys.isEmpty():
            all_entries = reduce(DataFrame.unionByName, small_buckets, entries)
            return all_entries.select("signature", "word", "n", "is_longer")
        small_buckets.append(
            lookup_join(entries, skewed_keys, ["signature"], "left_anti")
        )
        skewed_rows = lookup_join(entries, skewed_keys, ["signature"], "left_semi")
        entries = materialize_and_cleanup(
            skewed_rows.select("word", "n", "is_longer", inline(sub_buckets)), "entries"
        )


def _is_one_edit_apart(word: Column, other: Column) -> Column:
    """Check whether the edit distance is exactly 1. `other` must be at least as long as `word`."""

    def suffixes_match(pos: Column) -> Column:
        len_diff = F.length(other) - F.length(word)
        length = F.length(other)
        suffix = word.substr(pos + 1 - len_diff, length)
        other_suffix = other.substr(pos + 1, length)
        return (pos > 0) & (len_diff <= 1) & (suffix == other_suffix)

    mismatches = zip_with(
        split(word, ""), split(other, ""), lambda a, b: ~a.eqNullSafe(b)
    )
    has_matching_suffix = let(
        array_position(mismatches, True).cast("int"), suffixes_match
    )
    is_short = octet_length(other) <= _SHORT_WORD
    return when(is_short, levenshtein(word, other, 1) == 1).otherwise(
        has_matching_suffix
    )


def _resolve_canonical_forms(word_forms: DataFrame) -> DataFrame:
    """Find the root of each word with a `form`. Pointer jumping doubles the hops per iteration."""
    links = word_forms.filter(isnotnull("form")).select(
        "word", col("form").alias("root")
    )
    while True:
        joined = lookup_join(links, links.toDF("root", "onward"), ["root"], "left")
        joined = materialize_and_cleanup(joined, "roots")
        if joined.filter(isnotnull("onward")).isEmpty():
            return links
        links = joined.select("word", coalesce("onward", "root").alias("root"))
