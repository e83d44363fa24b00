"""Tests for chat formatting. All chat turns are synthetic."""

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeflow.llm import chat, queries
from gaugeflow.llm.tasks import resolve_tokenizer_path
from gaugeflow.operators import ordering
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS

TOKENIZER_PATH = resolve_tokenizer_path(queries.BYTE_BPE_FILE)
TEMPLATE = chat.ChatTemplate()
CODEC = chat.ChatCodec(TEMPLATE, Path(TOKENIZER_PATH).read_bytes())
CONTROL_TOKENS = [*TEMPLATE.markers, *TEMPLATE.other_controls, "<|endoftext|>"]
SCHEMA = "conv_id long, turn long, role string, text string"

adversarial_text = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"\\<[/\n"]) | st.text(max_size=3)
).map("".join)
adversarial_turn = st.fixed_dictionaries(
    {"role": st.just("assistant") | adversarial_text, "text": adversarial_text}
)


def assemble_conversation(turns: list[dict], codec: chat.ChatCodec = CODEC) -> dict:
    columns = codec.assemble([turns], opens=[True])
    return {
        name: column.to_numpy(zero_copy_only=False)[0]
        for name, column in columns.items()
    }


@settings(deadline=None)
@given(
    st.lists(st.lists(adversarial_turn, min_size=1, max_size=4), min_size=1, max_size=3)
)
def test_content_round_trips_without_control_token_injection(conversations):
    assembled = CODEC.assemble(conversations, opens=[True] * len(conversations))
    parsed = pa.table(
        CODEC.parse(assembled["input_ids"], assembled["loss_mask"])
    ).to_pylist()
    for turns, text, actual in zip(
        conversations, assembled["text"].to_pylist(), parsed, strict=True
    ):
        assert actual == {
            "turns": turns,
            "loss_text": "".join(
                turn["text"] for turn in turns if turn["role"] == "assistant"
            ),
            "formatted_chars": len(text),
        }
        assert [text.count(token) for token in CONTROL_TOKENS] == [
            1,
            *[len(turns)] * 3,
            0,
            0,
            0,
        ]


def test_input_ids_and_loss_mask_for_short_conversation():
    turns = [
        {"role": "user", "text": "Hello"},
        {"role": "assistant", "text": "Hello world"},
    ]
    begin_id, role_id, text_id, end_id = range(50257, 50261)
    assembled = assemble_conversation(turns)
    assert assembled["text"] == (
        "<s><|role|>user<|text|>Hello</s><|role|>assistant<|text|>Hello world</s>"
    )
    assert assembled["input_ids"][:7].tolist() == [
        begin_id,
        role_id,
        7220,
        text_id,
        15496,
        end_id,
        role_id,
    ]
    assert assembled["input_ids"][assembled["loss_mask"]].tolist() == [15496, 995]
    turn_end_codec = chat.ChatCodec(
        chat.ChatTemplate(train_turn_end=True), Path(TOKENIZER_PATH).read_bytes()
    )
    assert assembled["input_ids"][
        assemble_conversation(turns, turn_end_codec)["loss_mask"]
    ].tolist() == [15496, 995, end_id]


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(None, 0, "assistant", "x")] * 2
    rows += [(2, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    turns_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "7 AS position", "7 AS part"
    )

    def build_expected_row(conv_id, *turns):
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        digests = [
            sha256(content.encode()).hexdigest() for content in (full_text, loss_text)
        ]
        return conv_id, len(turns), digests[0], len(loss_text), digests[1]

    assert_rows(
        queries.audit_chat_format(turns_df).drop("formatted_chars"),
        [
            build_expected_row(
                1, ("user", "a"), ("user", "b"), ("", ""), ("user", "last")
            ),
            build_expected_row(None, ("assistant", "x"), ("assistant", "x")),
            build_expected_row(
                2, *(("assistant", text or "") for text in EDGE_CASE_TEXTS)
            ),
        ],
    )
    assert queries.audit_chat_format(turns_df.limit(0)).isEmpty()


def test_large_conversation_parts_concatenate_to_unsplit_result(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SMALL_GROUP_ROWS", 10)
    turns = [
        {"role": ("user", "assistant")[n % 2], "text": f"turn {n}"} for n in range(300)
    ]
    turns_df = spark.createDataFrame(
        [(1, n, *turn.values()) for n, turn in enumerate(turns)], SCHEMA
    )
    formatted_df = chat.format_conversations(turns_df, TOKENIZER_PATH, part_turns=32)
    parts = collect_rows(formatted_df.orderBy("part").select("input_ids", "loss_mask"))
    expected = assemble_conversation(turns)
    assert len(parts) == 10
    assert sum((ids for ids, _ in parts), []) == expected["input_ids"].tolist()
    assert sum((mask for _, mask in parts), []) == expected["loss_mask"].tolist()
    digests = chat.conversation_digests(
        chat.decode_conversations(formatted_df, TOKENIZER_PATH)
    )
    assert collect_rows(digests) == collect_rows(queries.audit_chat_format(turns_df))


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        chat.ChatTemplate(turn_end="\n")
