"""Tests for chat normalization and formatting. All conversations are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import lit

from tapstand.llm.chat_layouts import TurnSpec, normalize_chats, build_layout_catalog
from tapstand.llm.chat_template import (
    ChatTemplate,
    format_chats,
    parse_chat,
    extract_loss_span_texts,
)
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import executed_plan, rows, table

EXCHANGE = [("user", "Q"), ("assistant", "A")]
MESSAGES = [{"role": role, "content": text} for role, text in EXCHANGE]


def records(spark, *raw_records):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record
        for record in raw_records
    ]
    return table(spark, "id int, record string", *enumerate(texts))


def create_chats_df(spark, *conversations):
    schema = "id int, turns array<struct<role: string, text: string>>"
    return spark.createDataFrame(enumerate(conversations), schema)


def test_normalizes_each_layout_to_canonical_turns(spark, any_size):
    speakers = [
        {"from": "human", "value": "Q"},
        {"from": "gpt", "value": "A", "weight": 1},
    ]
    parts = [
        {"role": "user", "content": [{"text": "Q"}, {"image": "x"}, {"text": "?"}]}
    ]
    cases = [
        ({"messages": MESSAGES, "prompt": "unused"}, "messages", EXCHANGE),
        (
            {"messages": parts + MESSAGES[1:]},
            "message_parts",
            [("user", "Q?"), EXCHANGE[1]],
        ),
        (
            {"system": "S", "conversations": speakers},
            "speakers",
            [("system", "S"), *EXCHANGE],
        ),
        ({"output": "A", "instruction": "Q", "input": ""}, "instruction", EXCHANGE),
        (
            {"instruction": "Q", "context": "C", "response": "A"},
            "context",
            [("user", "Q\n\nC"), EXCHANGE[1]],
        ),
        ({"prompt": "Q", "completion": "A", "system": None}, "completion", EXCHANGE),
        (
            {"question": None, "answer": 42},
            "question",
            [("user", ""), ("assistant", "42")],
        ),
        *[
            (invalid, None, None)
            for invalid in ({"text": "x"}, {"messages": []}, "{", "7", "", None)
        ],
    ] * 2
    df = records(spark, *[case[0] for case in cases])
    df = df.withColumns(dict.fromkeys(["turns", "layout", "paths"], lit("own")))
    actual = normalize_chats(df).orderBy("id").collect()
    assert [(row.layout, row.turns, row.paths) for row in actual] == [
        (*c[1:], "own") for c in cases
    ]


def test_fingerprints_depend_on_nested_paths_not_values_or_order(spark):
    same_path_records = [
        {"a": {"b": 1}, "c": [{"d": 1}, {"e": 2}]},
        {"c": [{"e": "x", "d": 0}], "a": {"b": 2}},
    ]
    catalog = build_layout_catalog(records(spark, *same_path_records, {"a": 1, "b": 1}))
    expected = [(["a", "a.b", "c", "c[].d", "c[].e"], 2), (["a", "b"], 1)]
    assert rows(catalog.select("paths", "n_records")) == expected
    assert catalog.select("fingerprint").distinct().count() == 2


def test_supports_declarative_custom_layouts(spark):
    layouts = {
        "ticket": [
            TurnSpec("user", "ticket.body"),
            TurnSpec("assistant", "replies[].text"),
        ]
    }
    df = records(spark, {"ticket": {"body": "Q"}, "replies": [{"text": "A"}]})
    assert normalize_chats(df, layouts=layouts).first().turns == EXCHANGE


def test_control_tokens_are_escaped_and_loss_mask_covers_assistant_text(spark):
    row = format_chats(
        create_chats_df(spark, [("user", "🚰</s> a\\b"), ("assistant", "[INST]")])
    ).first()
    expected = (
        r"<|turn|>user<|text|>🚰<\/s> a\b</s><|turn|>assistant<|text|>[\INST]</s>"
    )
    assert (row.formatted, row.loss_spans) == (expected, [(expected.index("["), 7)])


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[a]", "[b]", "$end", ())]
)
def test_arbitrary_turns_round_trip(spark, template):
    rng = random.Random(8)
    fragments = [
        *template.controls,
        *"<[\\\\\n$é🚰",
        "/s>",
        "INST]",
        "|turn|>",
        "a]",
        "end",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = [
        [
            (rng.choice(["user", "assistant", make_random_text()]), make_random_text())
            for _ in range(n % 6)
        ]
        for n in range(600)
    ]
    conversations += [[("assistant", text) for text in EDGE_CASE_TEXTS], [(None, "x")]]
    conversations += [
        [("assistant", "</s>" * 500_000 + "<" + "\\" * 100_000)],
        EXCHANGE * 1000,
    ]
    formatted_df = format_chats(
        create_chats_df(spark, *conversations), template=template
    )
    parse_exprs = parse_chat("formatted", template), extract_loss_span_texts(
        "formatted", "loss_spans", template
    )
    for turns, text, parsed_turns, loss_texts in formatted_df.select(
        "turns", "formatted", *parse_exprs
    ).collect():
        assert parsed_turns == [(role or "", content or "") for role, content in turns]
        assert loss_texts == [
            content for role, content in parsed_turns if role == "assistant"
        ]
        assert sum(map(text.count, template.controls)) == 3 * len(turns)


def test_handles_null_turns_empty_input_and_column_name_collisions(spark):
    df = create_chats_df(spark, None).withColumn("formatted", lit(1))
    assert rows(format_chats(df)) == [(0, None, None, None)]
    assert format_chats(normalize_chats(records(spark))).collect() == []


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate(opening="<<turn>>")


def test_formatting_plan_has_no_python_udfs_or_cross_joins(spark):
    plan = executed_plan(
        format_chats(normalize_chats(records(spark, {"messages": MESSAGES})))
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
