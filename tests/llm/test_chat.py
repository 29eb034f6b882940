"""Tests for chat formatting. All conversations, including injection attempts, are synthetic."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quillprint.llm.chat import ChatTemplate, format_conversations, parse_sequences
from quillprint.sources.literal import literal_table
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
CONTROL_TOKENS = TEMPLATE.markers + TEMPLATE.foreign


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*CONTROL_TOKENS, "\\", "<", "s>", "/", "[", "INST]", "\n", "a"]
        )
    )
)
def test_escaping_neutralizes_control_tokens_and_round_trips(fragments):
    [escaped] = TEMPLATE.escape(["".join(fragments)])
    assert not any(token in escaped for token in CONTROL_TOKENS)
    assert TEMPLATE.unescape([escaped]) == ["".join(fragments)]


def test_token_ids_and_loss_mask_for_single_exchange(spark, codec):
    rows = [(1, 1, "assistant", "no</s>"), (1, 0, "user", "[INST] hi")]
    [result] = format_conversations(
        literal_table(spark, rows, TURNS_SCHEMA), codec
    ).collect()
    start_id, separator_id, end_id = range(codec.n_ids, codec.n_ids + 3)
    segments = ["user", "[\\INST] hi", "assistant", "no<\\/s>"]
    user, question, assistant, answer = codec.encode(segments).to_pylist()
    prompt = [
        start_id,
        *user,
        separator_id,
        *question,
        end_id,
        start_id,
        *assistant,
        separator_id,
    ]
    assert result.token_ids == [*prompt, *answer, end_id]
    assert result.loss_mask == [False] * len(prompt) + [True] * (len(answer) + 1)
    assert (
        result.formatted
        == "<s>user<|text|>[\\INST] hi</s><s>assistant<|text|>no<\\/s></s>"
    )
    assert codec.decode(pa.array([answer])).to_pylist() == [b"no<\\/s>"]


def test_edge_case_and_long_conversations_round_trip_in_order(spark, codec):
    rng = random.Random(13)
    texts = [*EDGE_CASE_TEXTS, *CONTROL_TOKENS, "ends in \\", "s> <", "\\\\n"]
    roles = ["user", "assistant", "assistant", "system", None, "</s>assistant"]
    rows = [
        (conv_id, rng.choice([None, *range(n)]), rng.choice(roles), rng.choice(texts))
        for conv_id, n in [(1, 1), (2, 20), (3, 21), (-4, 400), (None, 30), (6, 5)]
        for _ in range(n)
    ]
    rows += [rows[0], (6, 2, "assistant", generate_text(rng, 200_000))]
    rng.shuffle(rows)
    turns = with_conflicting_columns(literal_table(spark, rows, TURNS_SCHEMA), "part")
    results = parse_sequences(
        format_conversations(turns, codec, max_turns=20), codec
    ).collect()

    assert sum(row.n_turns for row in results) == len(rows)
    for row in results:
        conv_turns = [
            (t is None, t, r or "", x or "") for c, t, r, x in rows if c == row.conv_id
        ]
        expected = [turn[2:] for turn in sorted(conv_turns)[20 * row.part :][:20]]
        assert [tuple(turn) for turn in row.turns] == expected
        assert row.loss_text == "".join(
            text for role, text in expected if role == "assistant"
        )
        assert all(
            row.formatted.count(marker) == row.n_turns for marker in TEMPLATE.markers
        )


def test_short_conversations_are_shuffled_once(spark, codec, capsys):
    turns = spark.range(40).selectExpr(
        "id % 9 conv_id", "id turn", "'user' role", "'hi' text"
    )
    format_conversations(turns, codec).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_input_returns_no_rows(spark, codec):
    formatted = format_conversations(literal_table(spark, [], TURNS_SCHEMA), codec)
    assert parse_sequences(formatted, codec).collect() == []
