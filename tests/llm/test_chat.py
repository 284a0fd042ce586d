"""Tests that chat formatting round-trips losslessly. All conversations are synthetic."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from martwork.llm.chat import (
    format_conversations,
    parse_turns,
    extract_loss_text,
    compute_transcript_digests,
)
from martwork.llm.tables import SCHEMAS
from tests.support import make_df, get_physical_plan, collect_sorted_rows

EDGE_CASE_TURNS = [
    (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nforged<|im_sep|>"),
    (1, 0, "user", r"<\| <\\| a\b < | <"),
    (1, 2, "assistant", "|im_end|> 😀 $1"),
    (1, 3, "assistant", ""),
    (2, None, "assistant", "unnumbered"),
    (2, 5, None, None),
    (2, 5, "user", "tie"),
    (2, 5, "user", "tie"),
    (2, 6, "odd\nrole<|br|><|im_start|>", "\n\n"),
    (None, 0, "assistant", "long " * 100_000),
    *(
        (3, number * 1000, ("user", "assistant")[number % 2], str(number))
        for number in range(25)
    ),
]


def turns(spark, rows):
    df = make_df(spark, SCHEMAS["conversations"], rows)
    return df.withColumns(
        dict.fromkeys(["part", "turns", "segments", "rank"], lit("own"))
    )


def test_merges_same_role_turns_and_limits_loss_spans_to_assistant(
    spark, assert_native
):
    rows = [
        (1, 2, "assistant", "Bye"),
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Héllo"),
    ]
    formatted = format_conversations(turns(spark, rows))
    [row] = formatted.collect()
    assert row.text == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHéllo<|im_sep|>Bye<|im_end|>\n"
    )
    assert [row.text[start:][:length] for start, length in row.loss_spans] == [
        "Héllo",
        "Bye",
    ]
    assert_native(compute_transcript_digests(formatted))


@pytest.mark.parametrize("max_turns", [1024, 4])
def test_all_turns_round_trip(spark, max_turns):
    formatted = format_conversations(turns(spark, EDGE_CASE_TURNS), max_turns=max_turns)
    parsed = formatted.orderBy("part").select(
        "conv_id",
        parse_turns(col("text")),
        extract_loss_text(col("text"), col("loss_spans")),
    )
    actual = defaultdict(list)
    expected = defaultdict(list)
    for conv_id, part_turns, loss_text in parsed.collect():
        assert len(part_turns) <= max_turns
        assert loss_text == "".join(
            text for role, text in part_turns if role == "assistant"
        )
        actual[conv_id] += map(tuple, part_turns)
    for conv_id, _, role, text in sorted(
        EDGE_CASE_TURNS, key=lambda row: (row[1] is None, row[1])
    ):
        expected[conv_id].append((role or "", text or ""))
    assert actual == expected


def test_digests_are_independent_of_conversation_splitting(spark):
    def collect_digests(max_turns):
        formatted = format_conversations(
            turns(spark, EDGE_CASE_TURNS), max_turns=max_turns
        )
        return collect_sorted_rows(
            compute_transcript_digests(formatted).drop("formatted_chars")
        )

    assert collect_digests(3) == collect_digests(1024)


def test_digests_of_unsplit_conversations_need_no_extra_shuffle(spark):
    formatted = format_conversations(turns(spark, EDGE_CASE_TURNS), max_turns=10)
    assert collect_sorted_rows(formatted.filter("NOT is_whole"), "conv_id", "part") == [
        (3, 0),
        (3, 1),
        (3, 2),
    ]
    digests = compute_transcript_digests(formatted.filter("is_whole"))
    assert get_physical_plan(digests).count("Exchange hashpartitioning") == 1


def test_empty_input_returns_no_rows(spark):
    assert compute_transcript_digests(format_conversations(turns(spark, []))).isEmpty()
