"""Format rows of chat turns as training texts with a loss mask, and parse them back into turns.

    <s>[SYS]Be brief.[/SYS][INST]Hello[MORE]Anyone there?[/INST][ANSWER]Yes.</s>

Consecutive turns with the same role share a block, separated by `[MORE]`. Custom roles are written
as `[ROLE]name[TEXT]...[/ROLE]`. Texts and role names are escaped by doubling backslashes and
inserting a backslash after the first character of each control string, so control strings in the
output always come from the template. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    create_map,
    element_at,
    expr,
    flatten,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tabseries.llm.expressions import (
    extract_spans,
    indices,
    let,
    find_all_matches,
    or_empty,
    prefix_scan,
    with_struct_fields,
)
from tabseries.llm.runtime import materialize_coalesced
from tabseries.operators.joins import lookup_join, with_group_aggregates
from tabseries.operators.ordering import number_rows

MAX_TURNS = 2048
LOSS_ROLE = "assistant"

# Template control strings. Brackets appear only at their ends, so no two can overlap.
BOS_TOKEN = "<s>"
TURN_SEPARATOR = "[MORE]"
ROLE_START_TAGS = {"system": "[SYS]", "user": "[INST]", "assistant": "[ANSWER]"}
ROLE_END_TAGS = {"system": "[/SYS]", "user": "[/INST]", "assistant": "</s>"}
NAME_OPEN = "[ROLE]"
NAME_CLOSE = "[TEXT]"
NAMED_END = "[/ROLE]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    TURN_SEPARATOR,
    *ROLE_START_TAGS.values(),
    *ROLE_END_TAGS.values(),
    NAME_OPEN,
    NAME_CLOSE,
    NAMED_END,
)

_TURNS_PER_FOLD = 32


def format_conversations(turns: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """Apply the chat template to (`conv_id`, `turn`, `role`, `text`) rows, ignoring other columns.

    Returns `conv_id`, `part`, `n_parts`, `previous_role`, `formatted` and `loss_spans`. The spans
    are the (start, end) code point offsets of each assistant text in `formatted`, end exclusive.
    A conversation produces one row (part 0 of 1) unless it exceeds `max_turns` rows, in which case
    it is split into parts of that size so that no task has to hold all of it. Concatenating the
    parts with `join_parts` gives exactly the unsplit text. `previous_role` is the role of the turn
    preceding a part.

    Null roles and texts are treated as empty. Turns are ordered by `turn`, nulls last, then by role
    and text. Duplicate rows are kept. Rows with a null `conv_id` form one conversation.
    """
    rows = turns.select(
        struct("conv_id").alias("conversation"),
        struct(
            isnull("turn").alias("unnumbered"),
            "turn",
            or_empty("role").alias("role"),
            or_empty("text").alias("text"),
        ).alias("turn"),
    )
    collected = (
        _split_into_parts(rows, max_turns)
        .groupBy("conversation", "part", "n_parts", "previous_role")
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )
    pieces = let(_merge_consecutive_turns(col("turns")), _build_part_pieces)
    return with_struct_fields(collected, let(pieces, _concat_pieces)).select(
        "conversation.conv_id",
        "part",
        "n_parts",
        "previous_role",
        "formatted",
        "loss_spans",
    )


def join_parts(parts: DataFrame) -> DataFrame:
    """Concatenate parts into one (`conv_id`, `formatted`, `loss_spans`) row per conversation.

    Each conversation must fit in a single task's memory.
    """
    sorted_parts = sort_array(collect_list(struct("part", "formatted", "loss_spans")))

    def combine_spans(offsets: Column) -> Column:
        def shift_spans(spans: Column, i: Column) -> Column:
            offset = offsets[i]
            return transform(
                spans, lambda s: _span(s["start"] + offset, s["end"] + offset)
            )

        return flatten(transform("parts.loss_spans", shift_spans))

    lengths = transform("parts.formatted", lambda text: length(text))
    return (
        parts.groupBy("conv_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "conv_id",
            array_join("parts.formatted", "").alias("formatted"),
            let(prefix_scan(lengths), combine_spans).alias("loss_spans"),
        )
    )


def audit_conversations(parts: DataFrame) -> DataFrame:
    """Parse formatted conversations and return one row of counts and SHA-256 digests for each.

    `turns_sha256` hashes every turn's role and text, each followed by a newline. `loss_sha256`
    hashes the unescaped text under the loss mask. A digest cannot be computed per part, so this is
    the only step that has to reassemble oversized conversations.
    """

    def build_audit_fields(turns: Column) -> Column:
        lines = transform(
            turns, lambda t: concat_ws("\n", t["role"], t["text"], lit(""))
        )
        loss_texts = extract_loss_texts(col("formatted"), col("loss_spans"))
        return struct(
            size(turns).cast("long").alias("n_turns"),
            array_join(lines, "").alias("turns"),
            array_join(loss_texts, "").alias("learned"),
            length("formatted").cast("long").alias("formatted_chars"),
        )

    def concat_in_part_order(name: str) -> Column:
        sorted_parts = sort_array(collect_list(struct("part", name)))
        return array_join(sorted_parts[name], "").alias(name)

    parsed = with_struct_fields(parts, let(_parse_part_turns(), build_audit_fields))
    reassembled = (
        parsed.filter("n_parts > 1")
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            concat_in_part_order("turns"),
            concat_in_part_order("learned"),
            F.sum("formatted_chars").alias("formatted_chars"),
        )
    )
    single_part = parsed.filter("n_parts = 1").select(reassembled.columns)
    return single_part.union(reassembled).select(
        "conv_id",
        "n_turns",
        sha2("turns", 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted text into its original (role, text) turns, undoing merging and escaping."""
    custom_start_pattern = f"{re.escape(NAME_OPEN)}.*?{re.escape(NAME_CLOSE)}"
    start_pattern = "|".join(
        [*map(re.escape, ROLE_START_TAGS.values()), custom_start_pattern]
    )
    end_pattern = "|".join(map(re.escape, [*ROLE_END_TAGS.values(), NAMED_END]))
    pattern = f"(?s)({start_pattern})(.*?)(?:{end_pattern})"

    def parse_block(start_tag: Column, body: Column) -> Column:
        name_length = length(start_tag) - len(NAME_OPEN + NAME_CLOSE)
        name = substring(start_tag, len(NAME_OPEN) + 1, name_length)
        builtin_role = _look_up(
            {tag: role for role, tag in ROLE_START_TAGS.items()}, start_tag
        )
        role = coalesce(builtin_role, unescape(name))
        return transform(
            split(body, re.escape(TURN_SEPARATOR)),
            lambda text: struct(role.alias("role"), unescape(text).alias("text")),
        )

    tags = find_all_matches(formatted, pattern, 1)
    bodies = find_all_matches(formatted, pattern, 2)
    return flatten(zip_with(tags, bodies, parse_block))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask."""
    return transform(extract_spans(formatted, loss_spans), lambda text: unescape(text))


def escape(text: Column) -> Column:
    patterns = (
        f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in CONTROL_STRINGS
    )
    return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _parse_part_turns() -> Column:
    """Parse one part's turns. A continued block is reopened with an empty placeholder turn."""
    has_previous = isnotnull("previous_role")
    is_last = col("part") == col("n_parts") - 1
    start_tag = when(has_previous, _start_tag(col("previous_role")))
    turns = parse_turns(
        concat_ws("", start_tag, "formatted", when(~is_last, NAMED_END))
    )
    return F.filter(turns, lambda _, i: ~has_previous | (i > 0))


def _split_into_parts(rows: DataFrame, max_turns: int) -> DataFrame:
    """Add `part`, `n_parts` and `previous_role`. Only oversized conversations are sorted."""
    defaults = {
        "part": lit(0),
        "n_parts": lit(1),
        "previous_role": lit(None).cast("string"),
    }
    sizes = rows.groupBy("conversation").count()
    oversized = materialize_coalesced(
        sizes.filter(col("count") > max_turns).drop("count"), "overlong"
    )
    if oversized.isEmpty():
        return rows.withColumns(defaults)
    key = ["conversation"]
    numbered = number_rows(
        lookup_join(rows, oversized, key, "left_semi"), [*key, "turn"], "number"
    )
    split_df = with_group_aggregates(
        numbered.rows, key, first=F.min("number"), size=count("*")
    ).select(
        *rows.columns,
        expr(f"(number - first) div {max_turns}").cast("int").alias("part"),
        ceil(col("size") / max_turns).cast("int").alias("n_parts"),
        expr(f"(number - first + 1) % {max_turns} = 0").alias("ends_part"),
    )
    previous_roles = split_df.filter("ends_part").select(
        *key, (col("part") + 1).alias("part"), col("turn.role").alias("previous_role")
    )
    split_df = lookup_join(
        split_df.drop("ends_part"), previous_roles, [*key, "part"], "left"
    )
    return (
        lookup_join(rows, oversized, key, "left_anti")
        .withColumns(defaults)
        .unionByName(split_df)
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge sorted turns into (role, texts) blocks of consecutive turns with the same role.

    `aggregate` copies its accumulator at every step, so turns are merged in small chunks. A block
    that is split across chunks is still rendered as a single block.
    """

    def merge_turn(blocks: Column, turn: Column) -> Column:
        def make_block(texts: Column) -> Column:
            return array(struct(turn["role"].alias("role"), texts.alias("texts")))

        last_block = try_element_at(blocks, lit(-1))
        text = array(turn["text"])
        earlier_blocks = F.slice(blocks, 1, size(blocks) - 1)
        extended = concat(earlier_blocks, make_block(concat(last_block["texts"], text)))
        appended = concat(blocks, make_block(text))
        return when(last_block["role"] == turn["role"], extended).otherwise(appended)

    def merge_chunk(chunk_index: Column) -> Column:
        empty_blocks = array().cast("array<struct<role:string,texts:array<string>>>")
        chunk = F.slice(turns, chunk_index * _TURNS_PER_FOLD + 1, _TURNS_PER_FOLD)
        return aggregate(chunk, empty_blocks, merge_turn)

    return flatten(transform(indices(ceil(size(turns) / _TURNS_PER_FOLD)), merge_chunk))


def _build_part_pieces(blocks: Column) -> Column:
    """Build a part's ordered (text, learned) pieces, where `learned` flags text in the loss mask.

    A delimiter precedes each text, and an end tag follows the conversation's last text.
    """

    def make_piece(text: Column, in_loss_mask: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(in_loss_mask).alias("learned"))

    def render_block(block: Column, block_index: Column) -> Column:
        role = block["role"]
        prev_role = coalesce(get(blocks, block_index - 1)["role"], "previous_role")
        prefix = when(prev_role.isNull(), BOS_TOKEN).otherwise(_end_tag(prev_role))

        def render_turn(text: Column, i: Column) -> Column:
            is_new_role = (i == 0) & ~role.eqNullSafe(prev_role)
            tags = when(is_new_role, concat(prefix, _start_tag(role))).otherwise(
                TURN_SEPARATOR
            )
            return array(make_piece(tags), make_piece(escape(text), role == LOSS_ROLE))

        return flatten(transform(block["texts"], render_turn))

    is_last = col("part") == col("n_parts") - 1
    suffix = when(is_last, _end_tag(element_at(blocks, -1)["role"])).otherwise("")
    return concat(flatten(transform(blocks, render_block)), array(make_piece(suffix)))


def _concat_pieces(pieces: Column) -> Column:
    def build_loss_spans(offsets: Column) -> Column:
        loss_indices = F.filter(indices(size(pieces)), lambda i: pieces[i]["learned"])
        return transform(loss_indices, lambda i: _span(offsets[i], offsets[i + 1]))

    offsets = prefix_scan(transform(pieces, lambda piece: length(piece["text"])))
    return struct(
        array_join(pieces["text"], "").alias("formatted"),
        let(offsets, build_loss_spans).alias("loss_spans"),
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _start_tag(role: Column) -> Column:
    custom_tag = concat(lit(NAME_OPEN), escape(role), lit(NAME_CLOSE))
    return coalesce(_look_up(ROLE_START_TAGS, role), custom_tag)


def _end_tag(role: Column) -> Column:
    return coalesce(_look_up(ROLE_END_TAGS, role), lit(NAMED_END))


def _look_up(table: dict[str, str], key: Column) -> Column:
    return try_element_at(
        create_map(*(lit(x) for pair in table.items() for x in pair)), key
    )
