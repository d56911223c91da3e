"""Tests for linking, ordering and validating tool calls. All chat turns are synthetic."""

import json
import random

import pytest

from tests.llm.support import assert_rows, with_clashing_columns
from tillbook.llm import json_values
from tillbook.llm.tool_calls import TOOL_CALLS_TYPE, link_tool_calls

TOOLS = {
    "any": True,
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer"}},
        "required": ["n"],
    },
}
ONE_OF_NUMERIC_SCHEMA = {"oneOf": [{"type": "integer"}, {"type": "number"}]}
SCHEMA_WITH_DEFS = {
    "$defs": {"count": {"type": "integer"}},
    "additionalProperties": {"anyOf": [{"$ref": "#/$defs/count"}, {"type": "null"}]},
}
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGE_SCHEMA = f"{TURN_SCHEMA}, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"


def make_tool_call(call_id, *dependency_ids):
    return (
        call_id,
        "any",
        json.dumps([{"$result": dep_id} for dep_id in dependency_ids]),
    )


def assistant_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def tool_message(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def link_messages(spark, messages):
    return link_tool_calls(
        with_clashing_columns(spark.createDataFrame(messages, MESSAGE_SCHEMA)), TOOLS
    )


def test_converts_conversation_to_canonical_form(spark):
    messages = [
        tool_message(1, 3, "a", "3"),
        (
            1,
            1,
            "assistant",
            "Wait.",
            [make_tool_call("b", "a"), ("a", "add", '{ "z": "\\u00e9", "n": 3.0 }')],
            None,
        ),
        tool_message(1, 2, "b"),
        (1, 0, "user", 'Say "3"\n', None, None),
    ]
    expected = [
        '{"content":"Say \\"3\\"\\n","role":"user","type":"message"}',
        '{"content":"Wait.","role":"assistant","type":"message"}',
        '{"arguments":{"n":3,"z":"é"},"id":"a","name":"add","role":"assistant","type":"tool_call"}',
        '{"content":"3","id":"a","role":"tool","type":"tool_result"}',
        '{"arguments":[{"$result":"a"}],"id":"b","name":"any","role":"assistant",'
        '"type":"tool_call"}',
        '{"content":"done","id":"b","role":"tool","type":"tool_result"}',
    ]
    tools = [None, None, "add", "add", "any", "any"]
    rows = zip(range(6), ["ok"] * 6, tools, expected)
    assert_rows(
        link_messages(spark, messages), rows, "position", "status", "tool", "json"
    )


def test_reports_each_error_status_and_preserves_edge_case_rows(spark):
    invalid_calls = [
        ("a", "add", '{"n": "x"}'),
        ("b", "add", "{"),
        ("c", None, None),
        make_tool_call("d", "x"),
    ]
    messages = [
        assistant_message(
            1,
            0,
            *invalid_calls,
            make_tool_call("e"),
            make_tool_call("e"),
            None,
            make_tool_call("f", "f"),
            ("g", "any", "[" * 10**5),
        ),
        *[tool_message(1, 1, "a")] * 2,
        tool_message(1, 2, None),
        tool_message(2, 0, "a"),
        *[(None, None, None, None, None, None)] * 2,
        (None, 9, "user", "x" * 5_000_000, [], None),
        assistant_message(None, 1, make_tool_call("a")),
        tool_message(None, 0, "a"),
    ]
    first_conv_events = [
        ("a", "invalid_arguments"),
        ("a", "ok"),
        ("b", "malformed_arguments"),
        ("c", "unknown_tool"),
        ("d", "unknown_reference"),
        ("e", "unanswered"),
        ("e", "repeated_id"),
        (None, "missing_id"),
        ("g", "malformed_arguments"),
        ("a", "repeated_id"),
        (None, "missing_id"),
        ("f", "cyclic"),
    ]
    other_conv_events = {
        2: [("a", "orphaned")],
        None: [("a", "ok")] * 2 + [(None, "ok")] * 3,
    }
    expected = [
        (conv_id, position, *event)
        for conv_id, events in {1: first_conv_events, **other_conv_events}.items()
        for position, event in enumerate(events)
    ]
    assert_rows(
        link_messages(spark, messages),
        expected,
        "conv_id",
        "position",
        "call_id",
        "status",
    )


def test_random_dependencies_are_topologically_sorted_or_marked_cyclic(
    spark, as_if_large
):
    rng, call_ids = random.Random(0), "abcdef"
    graphs = [
        {
            call_id: set(rng.sample(call_ids, rng.choice([0, 0, 1, 2])))
            for call_id in call_ids
        }
        for _ in range(60)
    ]
    messages = [
        message
        for conv_id, graph in enumerate(graphs)
        for turn, call_id in enumerate(call_ids)
        for message in (
            assistant_message(conv_id, turn, make_tool_call(call_id, *graph[call_id])),
            tool_message(conv_id, 9 - turn, call_id),
        )
    ]
    events = {
        (r.conv_id, r.call_id, r.kind): r
        for r in link_messages(spark, messages).collect()
    }
    for conv_id, graph in enumerate(graphs):
        ancestors = graph
        for _ in call_ids:
            ancestors = {
                call_id: deps.union(*map(graph.get, deps))
                for call_id, deps in ancestors.items()
            }
        for call_id in call_ids:
            call = events[conv_id, call_id, "call"]
            is_cyclic = any(
                dep_id in ancestors[dep_id] for dep_id in ancestors[call_id]
            )
            assert call.status == ("cyclic" if is_cyclic else "ok")
            assert events[conv_id, call_id, "result"].position == call.position + 1
            dep_positions = [
                events[conv_id, dep_id, "result"].position for dep_id in graph[call_id]
            ]
            assert is_cyclic or max(dep_positions, default=-1) < call.position


def test_preserves_order_of_long_dependency_chain(spark, as_if_large):
    messages = [
        assistant_message(1, turn, make_tool_call(str(turn), str(turn - 1)))
        for turn in range(3_000)
    ]
    assert_rows(
        link_messages(spark, messages),
        zip(range(3_000), range(3_000)),
        "position",
        "turn",
    )


def test_empty_input_without_tool_columns_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], TURN_SCHEMA)
    assert_rows(link_tool_calls(empty_df, {}), [])


@pytest.mark.parametrize(
    ("value", "schema", "broken"),
    [
        (True, {"type": "integer"}, ["$: type"]),
        (None, {"type": ["string", "null"], "minLength": 1}, []),
        (1, {"enum": [True, "1"]}, ["$: enum"]),
        (
            1,
            {"const": 1.0, "minimum": 1, "exclusiveMaximum": 1},
            ["$: exclusiveMaximum"],
        ),
        ("ab", {"pattern": "^b", "maxLength": 2}, ["$: pattern"]),
        (
            [1, "x"],
            {"items": {"type": "number"}, "maxItems": 1},
            ["$: maxItems", "$[1]: type"],
        ),
        (
            {"b": 1},
            {"required": ["a"], "additionalProperties": False},
            ["$.a: required", "$.b: not allowed"],
        ),
        (5, {"anyOf": [{"type": "string"}, {"maximum": 4}]}, ["$: anyOf"]),
        ({"$result": "a"}, {"type": "integer"}, []),
        ([0.3, 0.35], {"items": {"multipleOf": 0.1}}, ["$[1]: multipleOf"]),
        ([[1, True], [2, 2]], {"items": {"uniqueItems": True}}, ["$[1]: uniqueItems"]),
        (
            [1, 1.5, "x"],
            {"items": ONE_OF_NUMERIC_SCHEMA},
            ["$[0]: oneOf", "$[2]: oneOf"],
        ),
        (
            3,
            {"allOf": [{"minimum": 4}, {"not": {"const": 3}}]},
            ["$: minimum", "$: not"],
        ),
        (
            [{"$result": "a"}],
            {"not": {"items": {"const": 1}}, "oneOf": [True, True]},
            [],
        ),
        ([[[]], [1]], {"type": "array", "items": {"$ref": "#"}}, ["$[1][0]: type"]),
        ({"a": 1, "b": "x"}, SCHEMA_WITH_DEFS, ["$.b: anyOf"]),
    ],
)
def test_schema_keywords(value, schema, broken):
    json_values.check_schema(schema)
    assert list(json_values.iter_violations(value, schema)) == broken


@pytest.mark.parametrize("text", ['{"a": 1, "a": 2}', "NaN", "1e999", "{'a': 1}"])
def test_rejects_ambiguous_json(text):
    with pytest.raises(ValueError):
        json_values.parse(text)


def test_canonical_json_is_idempotent_and_valid_utf8():
    canonical_json = json_values.canonical(
        json_values.parse('{"b": [1e2, -0.0, 0.50], "a": "\\ud800"}')
    )
    assert canonical_json == '{"a":"\\ud800","b":[100,0,0.5]}'
    assert json_values.canonical(json_values.parse(canonical_json)) == canonical_json


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="contains"):
        json_values.check_schema({"properties": {"a": {"oneOf": [{"contains": True}]}}})


def test_rejects_external_schema_ref():
    with pytest.raises(ValueError, match="other.json"):
        json_values.check_schema({"$defs": {"a": {"$ref": "other.json"}}})
