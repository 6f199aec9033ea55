"""Tests for linking, ordering, validating and serializing tool calls. All conversations are synthetic."""

import json

from pyspark.sql import functions as F

from gistmill.cluster.session import configured
from gistmill.llm.json_schema import find_schema_violations
from gistmill.llm.tool_calls import MESSAGES_SCHEMA, link_tool_calls
from tests.helpers import NO_BROADCAST_CONF, evaluate_column_function
from tests.llm import corpora

STOP_JSON_SCHEMA = {
    "type": "object",
    "properties": {"city": {"type": "string", "minLength": 2}},
    "required": ["city"],
}
TRIP_JSON_SCHEMA = {
    "type": "object",
    "properties": {
        "days": {"type": "integer", "minimum": 1, "maximum": 9},
        "by": {"enum": ["rail", 1, None]},
        "note": {"type": ["string", "null"]},
        "stops": {"type": "array", "items": STOP_JSON_SCHEMA, "maxItems": 2},
    },
    "additionalProperties": False,
}


def make_assistant_message(turn, *calls, conv_id=1):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_call(call_id, *dependencies, name="trip", arguments="{}"):
    return call_id, name, arguments, list(dependencies) or None


def answers(turn, call_id, conv_id=1):
    return conv_id, turn, "tool", f"for {call_id}", None, call_id


def run_link_tool_calls(spark, rows, transform=lambda df: df):
    tools_df = spark.createDataFrame(
        [("trip", json.dumps(TRIP_JSON_SCHEMA)), ("any", None), (None, "{}")],
        ["name", "parameters"],
    )
    messages_df = transform(spark.createDataFrame(rows, MESSAGES_SCHEMA))
    return link_tool_calls(messages_df, tools_df).orderBy(
        "conv_id", "anchor_turn", "step", "turn"
    )


def test_finds_schema_violations(spark):
    cases = {
        '{"days": 2.0, "by": null, "note": null, "stops": [{"city": "Ulm", "more": 1}]}': [],
        '{"days": 2.5, "by": "1", "note": 3}': [
            "$.by: enum",
            "$.days: type",
            "$.note: type",
        ],
        '{"days": 10, "x.y": null}': ["$.days: maximum", "$.x.y: unexpected"],
        '{"days": "0", "stops": null}': ["$.days: type", "$.stops: type"],
        '{"stops": [{}, {"city": "é"}, 4]}': [
            "$.stops: maxItems",
            "$.stops[0].city: required",
            "$.stops[1].city: minLength",
            "$.stops[2]: type",
        ],
        "[]": ["$: type"],
        "null": ["$: type"],
    }
    violations = evaluate_column_function(
        spark,
        lambda text: find_schema_violations(
            F.parse_json(text), F.parse_json(F.lit(json.dumps(TRIP_JSON_SCHEMA)))
        ),
        cases,
    )
    assert dict(zip(cases, violations)) == cases


def test_sorts_calls_and_results_topologically_and_emits_canonical_json(spark):
    non_canonical_json = ' { "stops" : [ {"z":1.50, "city":"K\\u00f6ln"} ], "days":2 } '
    rows = [
        (1, 0, "user", 'Plan "it"', [], None),
        make_assistant_message(
            1,
            make_tool_call("c", "b", "a"),
            make_tool_call("b", "a"),
            make_tool_call("a", arguments=non_canonical_json),
            make_tool_call("d"),
        ),
        *(
            answers(turn, call_id)
            for turn, call_id in ((2, "c"), (3, "d"), (5, "b"), (6, "a"))
        ),
        (1, 4, "assistant", "Done", None, None),
    ]
    actual = run_link_tool_calls(spark, rows).collect()
    assert [row.text for row in actual] == [
        'Plan "it"',
        None,
        "for a",
        "for d",
        "for b",
        "for c",
        "Done",
    ]
    for row in actual:
        assert row.problems == []
        assert row.json == json.dumps(
            json.loads(row.json),
            sort_keys=True,
            separators=(",", ":"),
            ensure_ascii=False,
        )
    calls = json.loads(actual[1].json)["tool_calls"]
    assert [call["id"] for call in calls] == ["a", "d", "b", "c"] and calls[0][
        "arguments"
    ] == json.loads(non_canonical_json)
    assert json.loads(actual[2].json) == {
        "content": "for a",
        "name": "trip",
        "role": "tool",
        "tool_call_id": "a",
    }


def test_reports_all_validation_errors_without_dropping_rows(spark):
    cases = [
        ((None,) * 6, []),
        (make_assistant_message(None, make_tool_call("a"), conv_id=None), []),
        (answers(None, "a", conv_id=None), []),
        (
            make_assistant_message(
                1,
                make_tool_call("a", name="fly"),
                make_tool_call("b", arguments="{} {}"),
            ),
            ["a: unknown_tool", "b: malformed_arguments"],
        ),
        (answers(2, "a"), []),
        (answers(2, "a"), []),
        (answers(3, "a"), ["extra_result"]),
        (answers(4, "b"), []),
        (
            make_assistant_message(5, make_tool_call("a", arguments='{"days": 0}')),
            ["a: $.days: minimum", "a: duplicate_id"],
        ),
        (
            make_assistant_message(
                6, make_tool_call("c", "b", "later", name="any", arguments="1")
            ),
            ["c: missing_dependency", "c: no_result"],
        ),
        (
            make_assistant_message(
                7, make_tool_call("e", "e"), make_tool_call("later")
            ),
            ["later: no_result", "e: cyclic_dependency", "e: no_result"],
        ),
        *[
            (
                make_assistant_message(8, make_tool_call(None), None),
                ["no_id", "unknown_tool", "no_id"],
            )
        ]
        * 2,
        (answers(9, None), ["orphan_result"]),
        (answers(1, "b", conv_id=2), ["orphan_result"]),
    ]
    actual = run_link_tool_calls(spark, [row for row, _ in cases]).collect()
    assert sorted(
        repr((row.conv_id, row.turn, row.problems)) for row in actual
    ) == sorted(repr((*row[:2], problems)) for row, problems in cases)


def test_handles_call_id_reused_throughout_long_conversation(spark):
    rows = [
        row
        for turn in range(0, 2000, 2)
        for row in (
            make_assistant_message(turn, make_tool_call("a")),
            answers(turn + 1, "a"),
        )
    ]
    with configured(spark, NO_BROADCAST_CONF):
        counts = (
            run_link_tool_calls(spark, rows)
            .groupBy(F.array_join("problems", ","))
            .count()
            .collect()
        )
    assert dict(counts) == {"": 2, "a: duplicate_id": 999, "extra_result": 999}


def test_preserves_extra_columns_and_handles_empty_input(spark):
    corpora.assert_extra_columns_preserved(
        run_link_tool_calls(
            spark,
            [answers(0, "a"), make_assistant_message(1, make_tool_call("b"))],
            corpora.with_clashing_columns,
        )
    )
    assert run_link_tool_calls(spark, []).collect() == []
