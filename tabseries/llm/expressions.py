"""String and array column expressions that run in near-linear time in the document length."""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    explode,
    get,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    when,
)

WORD = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK = 256
_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it for each element when it is used inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any in `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once per row even with downstream filters."""
    temp_col = unique_column_name(df, "fields")
    exploded = df.select("*", explode(array(struct_col)).alias(temp_col))
    names = exploded.schema[temp_col].dataType.names
    return exploded.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    is_ascii = octet_length(text) == F.length(text)
    return when(is_ascii, lower(text)).otherwise(translate(text, upper, upper.lower()))


def find_all_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return all non-overlapping regex matches, scanning from left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def indices(count: Column) -> Column:
    """Return the integers from 0 to `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count.cast("int") - 1)).otherwise(array())


def total(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, value: acc + value)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Return 0 followed by the cumulative results of `combine` (sum by default) over `values`.

    Appending to an array copies it, so results are accumulated in blocks.
    """

    def append(acc: Column, value: Column) -> Column:
        return concat(acc, array(combine(element_at(acc, -1), value)))

    def scan(values: Column) -> Column:
        def append_block(acc: Column, block_index: Column) -> Column:
            block = F.slice(values, block_index * _SCAN_BLOCK + 1, _SCAN_BLOCK)
            block_results = aggregate(block, array(element_at(acc, -1)), append)
            return concat(acc, F.slice(block_results, 2, _SCAN_BLOCK))

        block_indices = indices(ceil(size(values) / _SCAN_BLOCK))
        return aggregate(block_indices, array(lit(0)).cast("array<long>"), append_block)

    return let(values, scan)


def extract_spans(text: Column, spans: Column) -> Column:
    """Return the substring of `text` for each (`start`, `end`) code point span, end exclusive.

    `substring` scans UTF-8 from the start on every call, so a fixed-width UTF-32 copy is sliced by
    byte offset instead.
    """

    def extract(utf32: Column, span: Column) -> Column:
        start = span["start"].cast("int")
        length = (span["end"] - span["start"]).cast("int")
        # The decoder strips one leading byte order mark. Prepend one to preserve any in the text.
        with_bom = concat(lit(_UTF32_BOM), substring(utf32, 4 * start + 1, 4 * length))
        return decode(with_bom, "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda s: extract(utf32, s)),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span with `replacement(span)`.

    Overlapping spans are merged and use the first span's replacement.
    """

    def make_edit(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            (-span["end"]).alias("longest_first"),
            span["end"].alias("end"),
            replacement(span).alias("new"),
        )

    def apply_edits(edits: Column, max_ends: Column) -> Column:
        def get_gap_before(prev_end: Column, i: Column) -> Column:
            next_start = coalesce(get(edits, i)["start"], F.length(text))
            return struct(
                prev_end.alias("start"), greatest(next_start, prev_end).alias("end")
            )

        def append_replacement(gap: Column, i: Column) -> Column:
            starts_new_span = get(edits, i)["start"] >= max_ends[i]
            return when(starts_new_span, concat(gap, get(edits, i)["new"])).otherwise(
                gap
            )

        gaps = extract_spans(text, transform(max_ends, get_gap_before))
        return array_join(transform(gaps, append_replacement), "")

    rewritten = let(
        sort_array(transform(spans, make_edit)),
        lambda edits: let(
            prefix_scan(edits["end"], greatest),
            lambda max_ends: apply_edits(edits, max_ends),
        ),
    )
    return when(size(spans) > 0, rewritten).otherwise(text)
