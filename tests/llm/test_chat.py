"""Tests for chat formatting. All conversation turns are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from matchloom.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    parse_turns,
    trained_texts,
)
from tests.llm.corpus import uses_python_workers


def formatted(spark, rows, **options):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    result_df = format_conversations(
        turns_df.selectExpr("*", "0 AS turns", "0 AS formatted", "0 AS part"), **options
    )
    text = F.col("formatted")
    result_df = result_df.withColumns(
        {
            "turns": parse_turns(text),
            "trained": trained_texts(text, F.col("loss_spans")),
        }
    )
    assert not uses_python_workers(result_df)
    return result_df.collect()


def test_turns_are_ordered_merged_and_masked(spark):
    rows = [
        (1, 3, "assistant", "b</s>"),
        (1, 0, "system", "s"),
        (1, 2, "assistant", "😀"),
        (1, 1, "user", "x[0] < 1"),
    ]
    (row,) = formatted(spark, [*rows, (1, 4, "tool", "t")])
    assert row.formatted == (
        r"<s>[SYSTEM]s[/SYSTEM][INST]x[0] < 1[/INST][REPLY]😀[NEXT]b<\/s></s>[ROLE]tool[SAYS]t[/ROLE]"
    )
    assert row.n_messages == 4
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "😀",
        r"b<\/s>",
    ]


def test_round_trip_handles_adversarial_texts_nulls_ties_and_duplicates(spark):
    rng = Random(5)
    fragments = [
        *DEFAULT_TEMPLATE.controls,
        *"<[\\\\\n $é😀\ufeff",
        "/s>",
        "INST]",
        "NEXT]",
        "$1",
    ]

    def sample_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(8)))] * 9]
        )

    def sample_role():
        return rng.choice(["user", "assistant", "assistant", "system", sample_text()])

    conv_ids = [None, *range(150)]
    turn_numbers = [None, *range(8)]
    rows = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), sample_role(), sample_text())
        for _ in range(1_500)
    ]
    rows += rows[:100]
    expected = {}
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        expected.setdefault(conv_id, []).append((role or "", text or ""))
    for row in formatted(spark, rows):
        expected_turns = expected.pop(row.conv_id)
        assert [tuple(turn) for turn in row.turns] == expected_turns
        assert row.trained == [
            text for role, text in expected_turns if role == "assistant"
        ]
    assert not expected


def test_formats_long_conversation_with_and_without_chunking(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"é{turn}") for turn in range(20_000)
    ]
    rows.append((1, 20_000, "assistant", "\\" * 500_000))
    (unchunked,) = formatted(spark, rows)
    assert unchunked.trained == [
        text for _, _, role, text in rows if role == "assistant"
    ]
    chunks = sorted(
        formatted(spark, rows, turns_per_part=1_000), key=lambda row: row.part
    )
    assert len(chunks) == 21
    assert [turn for chunk in chunks for turn in chunk.turns] == unchunked.turns


def test_handles_empty_input(spark):
    assert formatted(spark, []) == []


@pytest.mark.parametrize("separator", ["", "<<x>>", "[INST]", "[INST]x", "[a\\b]"])
def test_rejects_unparseable_template(separator):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(separator=separator)
