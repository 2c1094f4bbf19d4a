"""Tests for chat layout normalization and chat template round trips. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from panelcast.llm.chat_layouts import (
    LAYOUTS,
    FieldTurn,
    Layout,
    MessageList,
    collect_ordered_turns,
    with_turns,
)
from panelcast.llm.chat_template import ChatTemplate, with_formatted_text
from panelcast.llm.tables import CONVERSATIONS_SCHEMA
from tests.llm.support import with_conflicting_columns
from tests.support import make_df

SAMPLE_TURNS = [("user", "Q"), ("assistant", "A")]
MESSAGES = [{"role": role, "content": text} for role, text in SAMPLE_TURNS]
TURNS_SCHEMA = "id int, turns array<struct<role:string,text:string>>"


def collect_converted(spark, records: list, layouts=LAYOUTS) -> list:
    rows = [
        (i, json.dumps(record) if isinstance(record, dict) else record)
        for i, record in enumerate(records)
    ]
    result_df = with_turns(
        with_conflicting_columns(
            make_df(spark, rows, {"id": "int", "record": "string"})
        ),
        layouts,
    )
    return sorted(result_df.collect())


def test_parses_each_layout_into_turns(spark):
    multipart_messages = [
        {"role": "user", "content": [{"text": "Q"}, {"image": 1}, {"text": "!"}]},
        MESSAGES[1],
    ]
    cases = [
        ({"messages": MESSAGES}, "messages", SAMPLE_TURNS),
        (
            {
                "meta": {"prompt": [1]},
                "messages": [{**message, "name": "n"} for message in MESSAGES],
            },
            "messages",
            SAMPLE_TURNS,
        ),
        (
            {"system": "S", "messages": MESSAGES},
            "messages",
            [("system", "S"), *SAMPLE_TURNS],
        ),
        ({"messages": [{"role": None, "content": None}]}, "messages", [("", "")]),
        (
            {"messages": multipart_messages},
            "message_parts",
            [("user", "Q!"), SAMPLE_TURNS[1]],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"value": "A", "from": "gpt"},
                ]
            },
            "speakers",
            SAMPLE_TURNS,
        ),
        (
            {"instruction": "Q", "input": "I", "output": "A"},
            "instruction",
            [("user", "Q\n\nI"), SAMPLE_TURNS[1]],
        ),
        (
            {"instruction": "Q", "input": "", "output": "A", "system": None},
            "instruction",
            SAMPLE_TURNS,
        ),
        (
            {"prompt": "Q", "completion": ""},
            "completion",
            [SAMPLE_TURNS[0], ("assistant", "")],
        ),
        ({"prompt": "Q", "response": "A"}, "response", SAMPLE_TURNS),
        (
            {"question": "Q", "answer": 4},
            "question",
            [SAMPLE_TURNS[0], ("assistant", "4")],
        ),
        *[
            (record, None, None)
            for record in (
                {"prompt": "Q"},
                {"messages": []},
                "{broken",
                "[1]",
                "",
                None,
            )
        ],
    ]
    actual = collect_converted(spark, [case[0] for case in cases])
    assert [
        (row.layout, row.turns and list(map(tuple, row.turns))) for row in actual
    ] == [case[1:] for case in cases]
    assert actual[0].fingerprint == actual[1].fingerprint != actual[2].fingerprint
    assert collect_converted(spark, []) == []


def test_accepts_custom_layouts_and_rejects_ambiguous_ones(spark):
    nested_layout = Layout(
        "log", (MessageList("log.events", "author.kind", "body", {"bot": "assistant"}),)
    )
    record = {"log": {"events": [{"author": {"kind": "bot"}, "body": "A"}]}}
    assert (
        list(
            map(
                tuple,
                collect_converted(spark, [record], [*LAYOUTS, nested_layout])[0].turns,
            )
        )
        == SAMPLE_TURNS[1:]
    )
    with pytest.raises(ValueError, match="both fit"):
        collect_converted(
            spark,
            [],
            [*LAYOUTS, Layout("again", (FieldTurn("user", ("prompt", "response")),))],
        )


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", ("[INST]",)),
    ],
)
def test_template_round_trips_adversarial_text(spark, template):
    rng = random.Random(1)
    fragments = r"<s> </s> <sep> [INST] <|im_end|> <|im_sep|> < [ \ /s> s> INST] $1 😀 é".split() + [
        "\n",
        "\ufeff",
        "\0",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    rows = [
        (
            i,
            [
                (
                    rng.choice(["user", "assistant", make_adversarial_text()]),
                    make_adversarial_text(),
                )
                for _ in range(i % 6)
            ],
        )
        for i in range(300)
    ]
    rows.append((300, [("assistant", "long " * 200_000), *SAMPLE_TURNS * 5000]))
    formatted_df = with_formatted_text(
        with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA)), template
    )
    text_col = col("formatted")
    actual = formatted_df.select(
        "id",
        text_col,
        template.parse(text_col),
        template.loss_texts(text_col, col("loss_spans")),
    ).collect()
    for (_, turns), (_, formatted_text, parsed_turns, loss_texts) in zip(
        rows, sorted(actual), strict=True
    ):
        assert list(map(tuple, parsed_turns)) == turns
        assert loss_texts == [content for role, content in turns if role == "assistant"]
        assert (
            formatted_text.count(template.turn_end)
            == formatted_text.count(template.role_end)
            == len(turns)
        )
        assert "[INST]" not in formatted_text


def test_formatting_handles_null_turns_roles_and_texts(spark):
    df = spark.createDataFrame(
        [(1, None), (2, [(None, "x"), ("assistant", None)])], TURNS_SCHEMA
    )
    actual = sorted(with_formatted_text(df).collect())
    assert (actual[0].formatted, actual[0].loss_spans) == (None, None)
    assert actual[1].formatted == "<s><sep>x</s><s>assistant<sep></s>" and tuple(
        actual[1].loss_spans[0]
    ) == (30, 30)


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        *[(1, 0, None, None)] * 2,
    ]
    rows.append((None, 0, "x", "y"))
    actual = {
        key: list(map(tuple, turns))
        for key, turns in collect_ordered_turns(
            make_df(spark, rows, CONVERSATIONS_SCHEMA)
        ).collect()
    }
    assert actual == {
        1: [("", ""), ("", ""), ("user", "a"), ("user", "b"), ("user", "z")],
        None: [("x", "y")],
    }
