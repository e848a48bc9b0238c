"""Find benchmark passages in training documents, and remove the passages or the documents.

The benchmark's word windows (n-grams) are hashed into a broadcast set. Documents are scanned in
Spark-generated code, without a shuffle or Python UDFs. Only windows with a matching hash become
candidates, which are then verified by comparing their words.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_size,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    length,
    lit,
    pmod,
    posexplode_outer,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tabseries.llm.expressions import (
    ascii_lower,
    indices,
    let,
    find_all_matches,
    or_empty,
    replace_spans,
    prefix_scan,
    total,
    unique_column_name,
)
from tabseries.llm.runtime import materialize_and_cleanup, materialize_coalesced
from tabseries.operators.joins import lookup_join

# ASCII letters and digits, plus all non-ASCII characters.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
BROADCAST_BYTES = 64 << 20
OMISSION = "…"

# Maximum number of broadcast hash buckets. With one array each, large sets cost 8 bytes per window.
_SET_ROWS = 1 << 18
_ROW_BYTES = 128
_SPAN_BYTES = 32


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add columns measuring each document's overlap with `benchmark` (`item_id`, `text`).

    Words are compared after ASCII lowercasing. A window is `window_words` consecutive words of an
    item, or all words of a shorter item. A document word counts as a hit if it falls inside any
    occurrence of a window. The new columns are:

    - `n_words`, `n_hit`: the document's total and hit word counts;
    - `item_ids`: sorted IDs of the items with a matching window;
    - `hit_windows`: sorted (start, end) word offsets of the matches, end exclusive;
    - `contaminated`: whether there are hits and they cover at least `min_hit_percent` of the words.

    Null and empty texts have no words, in both documents and items. Duplicate documents each get a
    result; duplicate items count once. An item with a null ID produces hits but is not listed.
    One scan handles `broadcast_bytes` / 8 windows (eight million by default); larger benchmarks
    require multiple scans.
    """
    key_col, hits_col, set_col = (
        unique_column_name(docs, stem) for stem in ("text_key", "found", "mix")
    )
    windows = _windows(benchmark, window_words)
    occurrences = _find_window_occurrences(docs, windows, broadcast_bytes)
    set_ids, item_sets = _build_matched_item_sets(occurrences, windows)
    hits = _aggregate_hits_by_text(occurrences, min_hit_percent).join(
        set_ids, "text_key"
    )
    # Count words before the join so that `text` is never shuffled if the caller drops it.
    n_words = size(find_all_matches(or_empty("text"), WORD)).cast("long")
    keyed = docs.withColumns({key_col: _text_key(), "n_words": n_words})
    defaults = {"n_hit": 0, "hit_windows": [], "contaminated": False}
    results = hits.select("text_key", struct(*defaults), "mix").toDF(
        key_col, hits_col, set_col
    )
    metrics = {
        name: coalesce(col(hits_col)[name], lit(defaults[name])) for name in defaults
    }
    measured = lookup_join(
        keyed.drop("item_ids"), results, [key_col], "left"
    ).withColumns(metrics)
    joined = lookup_join(
        measured, item_sets.toDF(set_col, "item_ids"), [set_col], "left"
    )
    return joined.withColumn("item_ids", coalesce("item_ids", lit([]))).drop(
        key_col, hits_col, set_col
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    drop: bool = True,
    cut: bool = True,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove contaminated documents, matching passages, or both.

    `drop` filters out rows flagged by `measure_contamination`. `cut` replaces matches in the
    remaining rows with `OMISSION`, repeated until it differs from every benchmark word, so the
    surrounding words cannot form a new match. Other rows and columns are unchanged, including null
    texts.
    """
    key_col = unique_column_name(docs, "text_key")
    action_col = unique_column_name(docs, "found")
    windows = _windows(benchmark, window_words)
    hits = _aggregate_hits_by_text(
        _find_window_occurrences(docs, windows, broadcast_bytes), min_hit_percent
    )
    should_drop = col("contaminated") & lit(drop)
    action = struct(
        should_drop.alias("goes"), when(~should_drop, col("hit_windows")).alias("cuts")
    )
    actions = (
        hits.filter(should_drop | lit(cut))
        .select("text_key", action)
        .toDF(key_col, action_col)
    )
    actions = materialize_and_cleanup(actions, "verdicts")
    keyed = docs.withColumn(key_col, _text_key())
    text = col("text")
    word_spans = col(action_col)["cuts"]
    n_bytes = _ROW_BYTES + _SPAN_BYTES * coalesce(
        array_size(word_spans).cast("long"), lit(0)
    )
    # Avoiding a full corpus shuffle justifies the same broadcast size limit as for the benchmark.
    if (actions.agg(F.sum(n_bytes)).first()[0] or 0) <= broadcast_bytes:
        joined = keyed.join(broadcast(actions), key_col, "left")
    else:
        joined = lookup_join(keyed, actions, [key_col], "left")
    result = joined.filter(~col(action_col)["goes"].eqNullSafe(True))
    if cut:
        marker = lit(_find_unused_omission_marker(benchmark))
        spans = _to_code_point_spans(text, word_spans)
        redacted = let(
            spans, lambda spans: replace_spans(text, spans, lambda _: marker)
        )
        result = result.withColumn(
            "text", when(word_spans.isNotNull(), redacted).otherwise(text)
        )
    return result.drop(key_col, action_col)


def _find_unused_omission_marker(benchmark: DataFrame) -> str:
    words = benchmark.select(explode(_normalized_words()).alias("word"))
    max_length = words.filter(col("word").rlike(f"^{OMISSION}+$")).agg(
        F.max(length("word"))
    )
    return OMISSION * ((max_length.first()[0] or 0) + 1)


def _text_key() -> Column:
    return unhex(sha2(or_empty("text"), 256))


def _normalized_words() -> Column:
    return find_all_matches(ascii_lower(or_empty("text")), WORD)


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Materialize (`item_id`, `window`) rows with `hash`, `width` and `opening`.

    `opening` is the hash bucket of the window's first word.
    """
    items = benchmark.select("item_id", _normalized_words().alias("words")).filter(
        size("words") > 0
    )
    starts = indices(greatest(size("words") - window_words + 1, lit(1)))
    words = F.slice("words", col("start") + 1, window_words)
    windows = items.select("item_id", "words", explode(starts).alias("start")).select(
        "item_id",
        array_join(words, " ").alias("window"),
        xxhash64(words).alias("hash"),
        size(words).alias("width"),
        _set_row_index(xxhash64(words[0])).alias("opening"),
    )
    return materialize_and_cleanup(windows, "windows")


def _set_row_index(hash_value: Column) -> Column:
    return hash_value.bitwiseAND(_SET_ROWS - 1)


def _find_window_occurrences(
    docs: DataFrame, windows: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Find exact matches of each `window` in each text. Duplicate texts produce duplicate rows."""
    n_shards = max(math.ceil(8 * windows.count() / broadcast_bytes), 1)
    shard = pmod(shiftright("hash", 32), lit(n_shards))
    # Scans run sequentially, so executors hold one shard of the hash set at a time.
    scans = [
        materialize_and_cleanup(_scan(docs, windows.filter(shard == i)), "suspects")
        for i in range(n_shards)
    ]
    candidates = reduce(DataFrame.unionByName, scans)
    benchmark_ngrams, doc_ngrams = (
        df.select("window").distinct() for df in (windows, candidates)
    )
    verified = materialize_coalesced(
        benchmark_ngrams.join(doc_ngrams, "window", "left_semi"), "met"
    )
    return lookup_join(candidates, verified, ["window"], "left_semi")


def _scan(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Find candidate matches: look up window widths by first word, then probe by window hash."""
    first_words = windows.groupBy("opening").agg(collect_set("width").alias("widths"))
    hash_set = windows.groupBy(_set_row_index(col("hash")).alias("row")).agg(
        collect_set("hash").alias("hashes")
    )
    start, width = col("start"), col("width")
    words = F.slice("words", start + 1, width)
    return (
        docs.select(_text_key().alias("text_key"), _normalized_words().alias("words"))
        # posexplode_outer stops Spark from tokenizing each text again to check for an empty array.
        .select("text_key", "words", posexplode_outer("words").alias("start", "word"))
        .join(
            broadcast(first_words), _set_row_index(xxhash64("word")) == col("opening")
        )
        .withColumn("width", explode("widths"))
        .withColumn("hash", xxhash64(words))
        .join(broadcast(hash_set), _set_row_index(col("hash")) == col("row"))
        .filter(
            array_contains("hashes", col("hash")) & (start + width <= size("words"))
        )
        .select(
            "text_key",
            size("words").alias("n_words"),
            struct(start, (start + width).alias("end")).alias("place"),
            array_join(words, " ").alias("window"),
        )
    )


def _aggregate_hits_by_text(occurrences: DataFrame, min_hit_percent: int) -> DataFrame:
    """Compute `hit_windows`, `n_hit` and `contaminated` for each distinct text with a hit."""

    def count_hits(max_ends: Column) -> Column:
        def count_new_hits(window: Column, i: Column) -> Column:
            return max_ends[i + 1] - greatest(window["start"], max_ends[i])

        return total(transform("hit_windows", count_new_hits))

    return (
        occurrences.groupBy("text_key", "n_words")
        .agg(sort_array(collect_set("place")).alias("hit_windows"))
        .withColumn(
            "n_hit", let(prefix_scan(col("hit_windows.end"), greatest), count_hits)
        )
        .withColumn(
            "contaminated", 100 * col("n_hit") >= min_hit_percent * col("n_words")
        )
    )


def _build_matched_item_sets(
    occurrences: DataFrame, windows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the item set ID (`mix`) of each matched `text_key`, and each set's sorted `item_ids`.

    Windows that occur in the same items, such as those from a shared template, form one group
    (`family`). Item lists are built once per distinct combination of groups found in a text,
    rather than once per hit or text.
    """
    matched = occurrences.select("window").distinct()
    item_windows = materialize_coalesced(
        lookup_join(windows, matched, ["window"], "left_semi").distinct(), "owners"
    )
    groups = item_windows.groupBy("window").agg(
        bit_xor(xxhash64("item_id")).alias("family")
    )
    groups = materialize_coalesced(groups, "families")
    members = (
        lookup_join(item_windows, groups, ["window"])
        .select("family", "item_id")
        .distinct()
    )
    group_items = members.groupBy("family").agg(
        collect_list("item_id").alias("item_ids")
    )
    set_ids = (
        lookup_join(occurrences, groups, ["window"])
        .groupBy("text_key")
        .agg(sort_array(collect_set("family")).alias("families"))
        .withColumn("mix", xxhash64("families"))
    )
    set_ids = materialize_coalesced(set_ids, "mixes")
    set_groups = set_ids.select("mix", explode("families").alias("family")).distinct()
    item_ids = sort_array(array_distinct(flatten(collect_list("item_ids"))))
    item_sets = (
        lookup_join(set_groups, group_items, ["family"])
        .groupBy("mix")
        .agg(item_ids.alias("item_ids"))
    )
    return set_ids.drop("families"), materialize_coalesced(item_sets, "items")


def _to_code_point_spans(text: Column, windows: Column) -> Column:
    """Convert spans from word offsets to code point offsets in `text`."""

    def convert_spans(words: Column, word_ends: Column) -> Column:
        def convert_span(window: Column) -> Column:
            start = word_ends[window["start"] + 1] - length(words[window["start"]])
            return struct(start.alias("start"), word_ends[window["end"]].alias("end"))

        return transform(windows, convert_span)

    def build_spans(words: Column) -> Column:
        lengths = zip_with(
            split(text, WORD),
            words,
            lambda sep, word: length(concat(sep, or_empty(word))),
        )
        return let(
            prefix_scan(lengths), lambda word_ends: convert_spans(words, word_ends)
        )

    return let(find_all_matches(text, WORD), build_spans)
