"""Tests for tool call linking, ordering and validation. All conversations are synthetic."""

import json

import pytest

from lotline.llm import chat, json_values
from lotline.session import create_small_df
from tests.llm.corpus import read_sample_rows, with_conflicting_columns

MESSAGES_SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    f"tool_calls {chat.CALLS_TYPE}, tool_call_id string"
)
ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "terms": {
            "type": "array",
            "items": {"type": "integer", "minimum": 0},
            "minItems": 1,
        },
        "unit": {"anyOf": [{"enum": ["m", 1]}, {"type": "null"}]},
    },
    "required": ["terms"],
    "additionalProperties": False,
}
TOOLS = {"add": ADD_TOOL_SCHEMA, "now": {}}


def make_tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_result_message(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def collect_formatted_records(spark, scratch, rows, **options):
    messages_df = with_conflicting_columns(
        create_small_df(spark, rows, MESSAGES_SCHEMA)
    )
    records_df = chat.format_conversations(messages_df, TOOLS, scratch, **options)
    return records_df.orderBy("conv_id", "part", "overflow").collect()


@pytest.mark.parametrize(
    "arguments, faults",
    [
        ('{"unit": 1.0, "terms": [1, 2.0]}', []),
        ("[]", ["$ type"]),
        (
            '{"unit": true, "x": 0}',
            ["$.terms required", "$.unit anyOf", "$.x unexpected"],
        ),
        ('{"terms": []}', ["$.terms minItems"]),
        ('{"terms": [true, -1]}', ["$.terms[0] type", "$.terms[1] minimum"]),
    ],
)
def test_reports_schema_violations(arguments, faults):
    assert (
        list(json_values.violations(json_values.parse(arguments), ADD_TOOL_SCHEMA))
        == faults
    )


@pytest.mark.parametrize(
    "text", ["{", '{"a":1,"a":2}', "NaN", "1e999", r'"\ud800"', "[" * 99_999]
)
def test_rejects_malformed_or_ambiguous_json(text):
    with pytest.raises(ValueError):
        json_values.parse(text)


def test_rejects_schema_with_unsupported_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        json_values.check_schema({"properties": {"a": {"oneOf": []}}})


def test_results_follow_their_calls_in_dependency_order(spark, scratch):
    add_call = ("b", "add", '{ "unit": null, "terms": [2.0] }', ["a"])
    rows = [
        (1, 0, "user", 'é "1"\n', None, None),
        make_tool_call_message(1, 1, add_call, ("a", "now", None, None)),
        make_tool_result_message(1, 2, "b", "2"),
        (1, 3, "user", "well?", None, None),
        make_tool_result_message(1, 4, "a", "noon"),
    ]
    [record] = collect_formatted_records(spark, scratch, rows[::-1] * 2)
    assert record.json == (
        '{"messages":[{"content":"é \\"1\\"\\n","role":"user"},'
        '{"content":"","role":"assistant","tool_calls":[{"arguments":{},"id":"a","name":"now"},'
        '{"arguments":{"terms":[2],"unit":null},"id":"b","name":"add"}]},'
        '{"content":"noon","name":"now","role":"tool","tool_call_id":"a"},'
        '{"content":"2","name":"add","role":"tool","tool_call_id":"b"},'
        '{"content":"well?","role":"user"}]}'
    )
    assert (record.n_messages, record.n_calls, record.n_linked, record.valid) == (
        5,
        2,
        2,
        True,
    )


def test_reports_all_validation_errors_without_dropping_messages(spark, scratch):
    rows = [
        (None, None, None, None, [None], None),
        make_tool_call_message(
            1, 0, ("a", "now", "{", None), (None, "fly", "{}", [None])
        ),
        make_tool_result_message(2, 0, "a", "x" * 1_000_000),
        make_tool_call_message(
            3, 0, ("a", "now", "", ["b"]), ("b", "add", "{}", ["a", "c", "never"])
        ),
        *(
            make_tool_result_message(3, turn, call_id)
            for turn, call_id in [(1, "a"), (2, "b"), (3, "b"), (5, "c")]
        ),
        make_tool_call_message(3, 4, ("c", "now", "", ["a"]), ("a", "now", "", None)),
    ]
    records = collect_formatted_records(spark, scratch, rows)
    assert sum(len(json.loads(record.json)["messages"]) for record in records) == len(
        rows
    )
    assert ["; ".join(record.problems) for record in records] == [
        "unknown_role: null; missing_turn",
        "unreadable_arguments: a; missing_result: a; unknown_tool: ; missing_result: ",
        "unlinked_result: a",
        "unmet_dependency: c; unmet_dependency: never; circular_dependency: a; "
        "circular_dependency: b; invalid_arguments: b $.terms required; unlinked_result: b; "
        "missing_result: a",
    ]


def test_splits_oversized_conversations_and_turns(spark, scratch):
    rows = [(1, turn, "user", str(turn), None, None) for turn in range(25)]
    rows += [(2, 0, "user", str(i), None, None) for i in range(400)]
    records = collect_formatted_records(spark, scratch, rows, turns_per_record=10)
    assert [record.n_messages for record in records[:3]] == [10, 10, 5]
    assert sum(record.n_messages for record in records[3:]) == 400
    assert max(record.n_messages for record in records) < 40


def test_links_results_to_calls_across_parts(spark, scratch):
    rows = [
        make_tool_call_message(1, 9, ("a", "now", "", None)),
        make_tool_result_message(1, 10, "a"),
        make_tool_result_message(1, 12, "b"),
    ]
    rows.append(make_tool_call_message(1, 11, ("b", "now", "", ["a"])))
    records = collect_formatted_records(spark, scratch, rows * 20, turns_per_record=10)
    assert [(r.part, r.n_messages, r.valid) for r in records] == [
        (0, 2, True),
        (1, 2, True),
    ]


def test_empty_input_returns_no_records(spark, scratch):
    assert collect_formatted_records(spark, scratch, []) == []


def test_conversations_without_tool_calls_round_trip(spark, scratch, sample_dir):
    expected = {}
    for row in sorted(
        read_sample_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        message = {"role": row["role"], "content": row["text"]}
        expected.setdefault(row["conv_id"], []).append(message)
    turns_df = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    records = chat.format_conversations(turns_df, {}, scratch).collect()
    assert {
        row.conv_id: json.loads(row.json)["messages"] for row in records
    } == expected
