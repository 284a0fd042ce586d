"""Format conversations with a loss mask for fine-tuning, using only Spark expressions.

A message is ``<|im_start|>role\\ntext<|im_end|>\\n``. Consecutive turns with the same role are
merged into one message, separated by ``<|im_sep|>``. Roles and texts are escaped by adding a
backslash wherever ``<`` is followed by zero or more backslashes and then ``|``. This prevents
marker injection, leaves ordinary text unchanged, and lets ``parse_turns`` recover every turn
exactly.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    isnull,
    lit,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from martwork.llm.expressions import let
from martwork.operators.joins import lookup_join
from martwork.operators.ordering import asc
from martwork.operators.windows import SplitWindow
from martwork.sources.files import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
BREAK_IN_ROLE = "<|br|>"

_MESSAGES = "array<struct<role: string, texts: array<string>>>"
_SPANS = "array<struct<start: int, length: int>>"


def format_conversations(
    conversations: DataFrame,
    *,
    loss_roles: Sequence[str] = ("assistant",),
    max_turns: int = 1024
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as ``conv_id, part, is_whole, text, loss_spans``.

    ``loss_spans`` holds the zero-based start and the length, in code points, of every text from
    ``loss_roles``. Each conversation yields one row (part 0) unless it exceeds ``max_turns`` turns.
    Longer ones are split into parts, so no task collects more than ``max_turns`` turns into a row.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored. Empty input yields empty output.
    """
    turns = conversations.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    )
    segments = _build_segments(_merge_consecutive_turns(col("turns")), loss_roles)
    parts = _group_turns_into_parts(turns, max_turns).withColumn("segments", segments)
    return parts.select(
        "conv_id",
        "part",
        "is_whole",
        array_join("segments.text", "").alias("text"),
        _compute_loss_spans(col("segments")).alias("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of unescaped ``(role, text)`` structs, one per turn."""

    def parse_message(message: Column) -> Column:
        header = substring_index(message, "\n", 1)
        role = replace(replace(header, lit(START)), lit(BREAK_IN_ROLE), lit("\n"))
        texts = split(substr(message, F.length(header) + 2), re.escape(SEPARATOR))
        return let(
            unescape_markers(role),
            lambda role_name: transform(
                texts,
                lambda content: struct(
                    role_name.alias("role"), unescape_markers(content).alias("text")
                ),
            ),
        )

    return flatten(
        transform(array_remove(split(text, re.escape(END)), ""), parse_message)
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Extract, unescape and concatenate the text covered by the loss spans."""
    span_texts = transform(
        loss_spans,
        lambda span: unescape_markers(substr(text, span["start"] + 1, span["length"])),
    )
    return array_join(span_texts, "")


def compute_transcript_digests(formatted: DataFrame) -> DataFrame:
    """Parse the formatted text and compute counts and SHA-256 digests per conversation.

    Compare these with the source rows to verify that formatting is lossless. SHA-256 digests cannot
    be merged from partial results, so unlike formatting, this audit holds each conversation in one
    task. Only multi-part conversations need a shuffle for this.
    """
    text, newline = col("text"), lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    decoded_part = struct(
        "part",
        array_join(lines, "").alias("transcript"),
        extract_loss_text(text, col("loss_spans")).alias("trained"),
    )
    parsed = formatted.withColumn("turns", parse_turns(text))
    n_turns, n_chars = size("turns"), F.length(text)
    single_part = parsed.filter("is_whole").select(
        "conv_id", n_turns, array(decoded_part), n_chars
    )
    multi_part = (
        parsed.filter("NOT is_whole")
        .groupBy("conv_id")
        .agg(
            F.sum(n_turns).alias("n_turns"),
            sort_array(collect_list(decoded_part)).alias("parts"),
            F.sum(n_chars).alias("formatted_chars"),
        )
    )
    loss_text = array_join("parts.trained", "")
    return multi_part.union(single_part).select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.transcript", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def escape_markers(text: Column) -> Column:
    """Escape text so that it cannot contain the marker prefix ``<|``."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape_markers(text: Column) -> Column:
    """Reverse the escaping applied by ``escape_markers``."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _group_turns_into_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Collect sorted ``turns`` per ``part``. Only conversations over ``max_turns`` need ranking."""

    def collect_turns(df: DataFrame, part: Column, *, is_whole: bool) -> DataFrame:
        turn = struct(isnull("turn").alias("is_unnumbered"), "turn", "role", "text")
        return df.groupBy("conv_id", part.cast("bigint").alias("part")).agg(
            lit(is_whole).alias("is_whole"),
            sort_array(collect_list(turn)).alias("turns"),
        )

    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = materialize(
        turn_counts.filter(col("count") > max_turns).select("conv_id")
    )
    if long_conv_ids.isEmpty():
        return collect_turns(turns, lit(0), is_whole=True)
    short_convs, long_convs = (
        lookup_join(
            turns, long_conv_ids, ["conv_id"], how, spread_by="turn", null_safe=True
        )
        for how in ("left_anti", "left_semi")
    )
    order = [asc("turn", nulls_first=False), asc("role"), asc("text")]
    ranked = (
        SplitWindow(materialize(long_convs), ["conv_id"], order)
        .row_number("rank")
        .result()
    )
    parts = collect_turns(ranked, floor((col("rank") - 1) / max_turns), is_whole=False)
    return collect_turns(short_convs, lit(0), is_whole=True).union(parts)


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages. ``turns`` must be sorted."""

    def add_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        merged_message = last.withField("texts", array_append(last.texts, turn.text))
        new_message = struct(turn.role.alias("role"), array(turn.text).alias("texts"))
        all_but_last = F.slice(messages, 1, size(messages) - 1)
        return when(
            last.role == turn.role, array_append(all_but_last, merged_message)
        ).otherwise(array_append(messages, new_message))

    return aggregate(turns, array().cast(_MESSAGES), add_turn)


def _build_segments(messages: Column, loss_roles: Sequence[str]) -> Column:
    """Flatten messages into ordered marker and text segments, each with a loss mask flag."""

    def make_segment(text: Column, include_in_loss: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(include_in_loss).alias("trained"))

    def build_message_segments(message: Column) -> Column:
        role = replace(escape_markers(message.role), lit("\n"), lit(BREAK_IN_ROLE))
        header = concat(lit(START), role, lit("\n"))
        marker_text_pairs = transform(
            message.texts,
            lambda text, index: array(
                make_segment(when(index == 0, header).otherwise(SEPARATOR)),
                make_segment(escape_markers(text), message.role.isin(*loss_roles)),
            ),
        )
        return array_append(flatten(marker_text_pairs), make_segment(lit(END)))

    return flatten(transform(messages, build_message_segments))


def _compute_loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        length = F.length(segment.text)
        span = struct(acc.position.alias("start"), length.alias("length"))
        spans = when(segment.trained, array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return struct((acc.position + length).alias("position"), spans.alias("spans"))

    initial_state = struct(
        lit(0).alias("position"), array().cast(_SPANS).alias("spans")
    )
    return aggregate(segments, initial_state, add_segment).spans
