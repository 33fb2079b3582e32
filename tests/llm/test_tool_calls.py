"""Tests for tool call linking, ordering and validation. All chats and tools are synthetic."""

from __future__ import annotations

import json
import random

import pytest

from tablewarden.llm import json_values, queries
from tablewarden.llm.tool_calls import MESSAGE_COLUMNS, format_chats, review_calls
from tests.llm.corpus import (
    collect_sorted_by_id,
    read_rows,
    create_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

MESSAGES_SCHEMA = ", ".join(["conv_id long", *map(" ".join, MESSAGE_COLUMNS.items())])
TOOLS = {
    "find": {
        "type": "object",
        "properties": {"n": {"type": "integer"}},
        "required": ["n"],
    },
    "use": True,
}


def make_tool_call(
    call_id: str | None, name: str = "find", arguments: str | None = '{"n": 1}'
) -> dict:
    return {"id": call_id, "name": name, "arguments": arguments}


def make_dependent_call(call_id: str, *dependencies: str) -> dict:
    return make_tool_call(
        call_id, "use", json.dumps({"of": [{"$ref": dep} for dep in dependencies]})
    )


def make_assistant_message(turn: int, *calls: dict) -> tuple:
    return (turn, "assistant", None, list(calls), None)


def make_tool_message(turn: int, call_id: str, text: str = "ok") -> tuple:
    return (turn, "tool", text, None, call_id)


def test_orders_calls_and_results_and_writes_canonical_json(spark):
    chat = [
        (0, "user", 'Say "é"\n'),
        make_assistant_message(
            1,
            make_dependent_call("b", "a"),
            make_tool_call("a", arguments='{ "z": [1.0, "\\u00e9"], "n": 2e0 }'),
        ),
        make_tool_message(2, "b", "second"),
        (3, "user", "Well?"),
        make_tool_message(4, "a", "first"),
    ]
    rows = [(7, *message) for message in chat]
    messages_df = with_conflicting_columns(
        create_df(spark, MESSAGES_SCHEMA, rows[::-1] + rows), "json", "call_id", "place"
    )
    (actual,) = format_chats(messages_df, TOOLS).collect()
    calls = [
        make_tool_call("a", arguments='{"n":2,"z":[1,"é"]}'),
        make_tool_call("b", "use", '{"of":[{"$ref":"a"}]}'),
    ]
    expected = [
        {"role": "user", "content": 'Say "é"\n'},
        {"role": "assistant", "tool_calls": calls},
        {"role": "tool", "content": "first", "tool_call_id": "a"},
        {"role": "tool", "content": "second", "tool_call_id": "b"},
        {"role": "user", "content": "Well?"},
    ]
    assert actual == (
        7,
        0,
        5,
        2,
        [],
        True,
        json_values.to_canonical_json({"messages": expected}),
    )


def test_reports_each_problem_without_dropping_messages(spark, no_broadcast):
    cases = {
        "unknown_tool": [
            make_assistant_message(0, make_tool_call("a", "other")),
            make_tool_message(1, "a"),
        ],
        "invalid_json": [
            make_assistant_message(0, make_tool_call("a", arguments="{")),
            make_tool_message(1, "a"),
        ],
        "invalid_arguments $.n: required": [
            make_assistant_message(0, make_tool_call("a", arguments=None)),
            make_tool_message(1, "a"),
        ],
        "missing_id": [make_assistant_message(0, make_tool_call(None), None)],
        "duplicate_id": [
            make_assistant_message(0, make_tool_call("a")),
            make_tool_message(1, "a"),
            make_assistant_message(2, make_tool_call("a")),
        ],
        "dependency_cycle": [
            make_assistant_message(0, make_dependent_call("a", "a")),
            make_tool_message(1, "a"),
        ],
        "unmet_dependency": [
            make_assistant_message(0, make_dependent_call("a", "b")),
            make_tool_message(1, "a"),
            make_assistant_message(2, make_tool_call("b")),
            make_tool_message(3, "b"),
        ],
        "missing_result": [make_assistant_message(0, make_tool_call("a"))],
        "orphan_result": [make_tool_message(0, "a")],
        "duplicate_result": [
            make_assistant_message(0, make_tool_call("a")),
            make_tool_message(1, "a"),
            make_tool_message(2, "a"),
        ],
        "result_before_call": [
            make_tool_message(0, "a"),
            make_assistant_message(1, make_tool_call("a")),
        ],
    }
    rows = [
        (conv_id, *message)
        for conv_id, chat in enumerate(cases.values())
        for message in chat
    ]
    results = collect_sorted_by_id(
        format_chats(create_df(spark, MESSAGES_SCHEMA, rows), TOOLS)
    )
    problems = [[entry.problem for entry in row.problems] for row in results]
    assert problems == [[name] for name in cases]
    assert [len(json.loads(row.json)["messages"]) for row in results] == [
        *map(len, cases.values())
    ]
    assert not any(row.valid for row in results)


def test_splitting_long_conversation_keeps_calls_with_their_results(spark):
    rows = [
        (
            1,
            *make_assistant_message(
                2 * n + 1, make_dependent_call(f"c{n}", *[f"c{n - 1}"][:n])
            ),
        )
        for n in range(500)
    ]
    rows += [
        (1, *make_tool_message(2 * n + 2, f"c{n}", "x" * (10**6 if n == 7 else 1)))
        for n in range(500)
    ]
    parts_df = format_chats(
        create_df(spark, MESSAGES_SCHEMA, rows), TOOLS, turns_per_part=100
    )
    summary_df = parts_df.selectExpr(
        "part", "n_messages", "n_calls", "valid", "length(json) > 1e6"
    )
    assert_same_rows(
        summary_df, [(part, 100, 50, True, part == 0) for part in range(10)]
    )


def test_conversation_defaults_to_one_row_and_splits_at_exchange_boundaries(spark):
    rows = [(1, turn, ("assistant", "user")[turn % 2], "x") for turn in range(1, 1201)]
    messages_df = create_df(spark, MESSAGES_SCHEMA, rows)
    assert_same_rows(
        format_chats(messages_df, {}).select("part", "n_messages"), [(0, 1200)]
    )
    parts = format_chats(messages_df, {}, turns_per_part=250).collect()
    roles = [
        [message["role"] for message in json.loads(part.json)["messages"]]
        for part in parts
    ]
    assert sorted(roles) == [
        ["user", "assistant"] * n for n in (100, 125, 125, 125, 125)
    ]


def plainly_linked(chat: list[tuple]) -> tuple[list[dict], set[tuple]]:
    """Link a chat in pure Python and return messages and problems. Assumes one call per message."""
    call_turns = {}
    result_turns = {}
    problems = set()
    keyed_messages = []
    for turn, _, _, calls, tool_call_id in chat:
        first_turns, call_id = (
            (call_turns, calls[0]["id"]) if calls else (result_turns, tool_call_id)
        )
        first_turns.setdefault(call_id, turn)
    for turn, role, text, calls, tool_call_id in chat:
        sort_key = turn, 0
        if calls and call_turns[calls[0]["id"]] != turn:
            problems.add((calls[0]["id"], "duplicate_id"))
        elif calls and calls[0]["id"] not in result_turns:
            problems.add((calls[0]["id"], "missing_result"))
        elif tool_call_id and tool_call_id not in call_turns:
            problems.add((tool_call_id, "orphan_result"))
        elif tool_call_id and result_turns[tool_call_id] != turn:
            problems.add((tool_call_id, "duplicate_result"))
        elif tool_call_id:
            sort_key = call_turns[tool_call_id], 1
            problems |= (
                {(tool_call_id, "result_before_call")} if turn < sort_key[0] else set()
            )
        message = {
            "role": role,
            "content": text,
            "tool_calls": calls,
            "tool_call_id": tool_call_id,
        }
        keyed_messages.append(
            (sort_key, {name: value for name, value in message.items() if value})
        )
    return [message for _, message in sorted(keyed_messages)], problems


def test_random_chats_match_reference_implementation(spark, no_broadcast):
    rng = random.Random(2)

    def make_random_message(turn: int) -> tuple:
        call_id = rng.choice("abcd")
        assistant_message = make_assistant_message(
            turn, make_tool_call(call_id, arguments='{"n":1}')
        )
        user_message = (turn, "user", "?", None, None)
        return rng.choice(
            [
                assistant_message,
                make_tool_message(turn, call_id, str(turn)),
                user_message,
            ]
        )

    chats = [[*map(make_random_message, range(rng.randint(1, 10)))] for _ in range(200)]
    rows = [(conv_id, *row) for conv_id, chat in enumerate(chats) for row in chat]
    results = collect_sorted_by_id(
        format_chats(create_df(spark, MESSAGES_SCHEMA, rows), TOOLS)
    )
    actual = [
        (json.loads(row.json)["messages"], {*map(tuple, row.problems)})
        for row in results
    ]
    assert actual == [*map(plainly_linked, chats)]


def test_sample_conversations_keep_every_turn_in_order(spark, sample_dir):
    expected = {}
    for row in sorted(
        read_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        message = {"content": row["text"], "role": row["role"]}
        expected.setdefault(row["conv_id"], {"messages": []})["messages"].append(
            message
        )
    result_df = queries.conversation_chats(spark, sample_dir).select(
        "conv_id", "valid", "json"
    )
    assert_same_rows(
        result_df,
        [(n, True, json_values.to_canonical_json(expected[n])) for n in expected],
    )


def test_text_only_chats_with_nulls_and_duplicate_turns(spark):
    rows = [
        (1, 0, None, None),
        (1, 1, "user", "a"),
        (1, 1, "user", ""),
        (1, None, "user", "b"),
    ]
    rows.append((None, 0, "user", "c"))
    ddl = "conv_id long, turn int, role string, text string"
    result_df = format_chats(create_df(spark, ddl, rows), {})
    summary_df = result_df.select("conv_id", "part", "n_messages", "valid")
    assert_same_rows(
        summary_df, [(1, 0, 3, True), (1, None, 1, False), (None, None, 1, False)]
    )
    reordered_df = format_chats(create_df(spark, ddl, rows[::-1]), {})
    assert_same_rows(result_df.select("json"), reordered_df.select("json"))
    assert format_chats(create_df(spark, ddl, []), {}).isEmpty()


def test_calls_with_random_dependencies_are_topologically_sorted():
    rng = random.Random(1)
    deps = {str(n): [str(m) for m in range(n) if rng.random() < 0.1] for n in range(60)}
    calls = [
        make_dependent_call(call_id, *deps[call_id])
        for call_id in rng.sample(sorted(deps), 60)
    ]
    order = [call["id"] for call in review_calls(calls, TOOLS)]
    assert sorted(order) == sorted(deps)
    assert all(
        order.index(dep) < order.index(call_id)
        for call_id in deps
        for dep in deps[call_id]
    )


@pytest.mark.parametrize(
    ("schema", "good", "bad"),
    [
        ({"type": "integer"}, "3.0", "true"),
        ({"type": ["string", "null"]}, "null", "1"),
        ({"enum": [1, "a"]}, "1", "true"),
        ({"minimum": 1, "exclusiveMaximum": 2}, '"text"', "2"),
        ({"maxLength": 1, "pattern": "🏠"}, '"🏠"', '"a"'),
        ({"items": {"const": 0}, "minItems": 1}, "[0]", "[0, 1]"),
        (
            {"properties": {"a": {}}, "additionalProperties": False},
            '{"a": 1}',
            '{"b": 1}',
        ),
        ({"anyOf": [{"type": "array"}, {"required": ["a"]}]}, "[]", "{}"),
    ],
)
def test_schema_keywords(schema, good, bad):
    json_values.require_supported_schema(schema)
    assert not any(json_values.violations(json_values.parse(good), schema))
    assert any(json_values.violations(json_values.parse(bad), schema))


@pytest.mark.parametrize(
    "text", ["NaN", "1e999", '{"a": 1, "a": 2}', '"\\ud800"', "", "[" * 10**5], ids=len
)
def test_json_without_a_canonical_form_is_invalid(text):
    with pytest.raises(ValueError):
        json_values.parse(text)


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="multipleOf"):
        json_values.require_supported_schema({"properties": {"a": {"multipleOf": 2}}})
