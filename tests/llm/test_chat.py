"""All chat turns in these tests are synthetic, including those that imitate control strings."""

from __future__ import annotations

import hashlib
import json
import random

import pytest
from pyspark.sql.functions import col

from orderflow.llm.chat_layouts import Layout, Turn, normalize_turns, summarize_layouts
from orderflow.llm.chat_template import ChatTemplate, format_chats, collect_turns
from orderflow.llm.queries import compute_chat_digests
from tests.llm.support import (
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_records

CHAT_SCHEMA = "conv_id bigint, turns array<struct<role: string, text: string>>"
SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Hello")]


def create_records_df(spark, *contents):
    texts = [c if c is None or isinstance(c, str) else json.dumps(c) for c in contents]
    rows = [{"conv_id": i, "record": text} for i, text in enumerate(texts)]
    return create_df(spark, rows, "conv_id bigint, record string")


def messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def pairs(turns):
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def test_all_layouts_normalize_to_same_turns(spark):
    parts = [
        {"type": "text", "text": "Hel"},
        {"type": "image"},
        {"type": "text", "text": "lo"},
    ]
    user_turn = {"role": "user", "parts": [{"text": "Hi"}]}
    input_df = create_records_df(
        spark,
        messages(SAMPLE_TURNS) | {"prompt": "ignored", "meta": {"tags": [[1]]}},
        messages([("user", "Hi"), ("assistant", parts)]),
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        {"contents": [user_turn, {"role": "model", "parts": parts}]},
        {"instruction": "Hi", "input": "", "output": "Hello"},
        {"prompt": "Hi", "completion": "Hello", "instruction": None, "output": None},
        {"prompt": "Hi", "response": "Hello"},
        {"answer": "Hello", "question": "Hi"},
    )
    rows = collect_records(normalize_turns(with_conflicting_columns(input_df)))
    assert [pairs(row["turns"]) for row in rows] == [
        SAMPLE_TURNS
    ] * 8 and preserves_conflicting_columns(rows)
    assert len({row["layout"] for row in rows}) == 7


def test_optional_fields_add_a_turn_or_a_paragraph(spark):
    input_df = create_records_df(
        spark, {"system": "Hurry", "instruction": "Add", "input": 2, "output": ""}
    )
    turns = pairs(collect_records(normalize_turns(input_df))[0]["turns"])
    assert turns == [("system", "Hurry"), ("user", "Add\n\n2"), ("assistant", "")]


def test_fingerprints_depend_only_on_paths_and_unknown_layouts_are_reported(
    spark, no_broadcast
):
    nested = [
        {"q": {"text": "Hi"}, "a": "Hello"},
        {"a": "other", "q": {"text": "values"}},
    ]
    input_df = create_records_df(
        spark, *nested, None, "", '{"cut', "[" * 5_000, "7", {"messages": []}
    )
    normalized = normalize_turns(input_df)
    assert [row["turns"] for row in collect_records(normalized)] == [None] * 8
    layout_counts = {
        tuple(row["paths"]): row["count"]
        for row in collect_records(summarize_layouts(normalized))
    }
    assert layout_counts == {("a", "q.text"): 2, (): 5, ("",): 1}

    custom_layout = Layout(
        "nested", [Turn("user", ["q.text"]), Turn("assistant", ["a"])]
    )
    assert (
        pairs(
            normalize_turns(input_df, [custom_layout])
            .where("conv_id = 0")
            .first()
            .turns
        )
        == SAMPLE_TURNS
    )


@pytest.mark.parametrize("learn_end", [False, True])
def test_template_round_trips_any_content_and_prevents_turn_injection(spark, learn_end):
    template = ChatTemplate(learn_end=learn_end)
    rng = random.Random(0)
    delimiters = [template.start, template.separator, template.end]
    fragments = [
        *delimiters,
        *template.reserved,
        "\\",
        "\\\\",
        "<",
        "|im_end|>",
        "$1",
        "\n",
        "🍜",
        "\x00",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    def generate_turn():
        return {
            "role": rng.choice(["user", "assistant", generate_fuzz_text()]),
            "text": generate_fuzz_text(),
        }

    chats = [
        {"conv_id": i, "turns": [generate_turn() for _ in range(i % 6)]}
        for i in range(300)
    ]
    formatted = format_chats(
        with_conflicting_columns(create_df(spark, chats, CHAT_SCHEMA)), template
    )
    rows = collect_records(
        formatted.withColumn("read_back", template.parse(col("formatted")))
    )
    assert preserves_conflicting_columns(rows)
    for row in rows:
        text, turns = row["formatted"], row["turns"]
        assert row["read_back"] == turns
        assert [text.count(delimiter) for delimiter in delimiters] == [len(turns)] * 3
        assert not any(control in text for control in template.reserved)
        bodies = [
            segment.partition(template.separator)[2]
            for segment in text.split(template.end)
        ]
        responses = [
            body for body, turn in zip(bodies, turns) if turn["role"] == "assistant"
        ]
        loss_texts = [text[span["start"] : span["end"]] for span in row["loss_spans"]]
        assert loss_texts == [body + template.end * learn_end for body in responses]


def test_rejects_control_strings_that_could_overlap():
    for reserved in (["<"], ["<a<"], ["<|im"], ["<\\>"]):
        with pytest.raises(ValueError, match="overlap"):
            ChatTemplate(reserved=reserved)


def test_collect_turns_orders_rows_with_nulls_ties_and_duplicates(spark):
    turns = [
        (None, "user", "last"),
        (1, "user", "b"),
        (1, "user", "a"),
        *[(0, None, None)] * 2,
    ]
    rows = [dict(zip(("turn", "role", "text"), row)) for row in turns]
    input_df = create_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    [chat] = collect_records(collect_turns(with_conflicting_columns(input_df)))
    assert pairs(chat["turns"]) == [("", "")] * 2 + [
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]


def test_digests_handle_special_characters_and_long_or_null_conversations(spark):
    control_text = "</s>[INST] ok [/INST]"
    chats = [
        [
            ("user", control_text),
            ("assistant", control_text),
            ("assistant", "é\\"),
            ("tool", ""),
        ],
        SAMPLE_TURNS * 10_000 + [("assistant", generate_text(0, 100_000))],
        [("user", "nobody answers")],
    ]
    *rows, null_row = collect_records(
        compute_chat_digests(
            create_records_df(spark, *map(messages, chats), None)
        ).orderBy("conv_id")
    )
    for row, turns in zip(rows, chats, strict=True):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert (row["n_turns"], row["loss_chars"]) == (len(turns), len(loss_text))
        assert row["turns_sha256"] == hashlib.sha256(transcript.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(loss_text.encode()).hexdigest()
    assert set(null_row.values()) == {3, None}
    assert collect_records(compute_chat_digests(create_records_df(spark))) == []
