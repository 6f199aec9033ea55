"""Link tool calls to their results, then order, validate and serialize chat messages as canonical JSON.

Only DataFrame operations are used. Rows are joined on call ID and never grouped by conversation,
so conversations can be arbitrarily long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.cluster.joins import SALT, SkewedKeys, skew_join
from gistmill.cluster.partitioning import repartition_if_small
from gistmill.cluster.workspace import write_temp_table
from gistmill.functions.arrays import bind, or_empty, positions_where, make_struct
from gistmill.llm.columns import fresh_name
from gistmill.llm.json_schema import parse_strict_json, find_schema_violations

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
MESSAGES_SCHEMA = f"conv_id bigint, turn bigint, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Link, order, validate and serialize ``messages``, given ``tools`` (``name``, JSON Schema ``parameters``).

    ``messages`` follows ``MESSAGES_SCHEMA``. A message is a tool result if it makes no calls and has
    a ``tool_call_id`` or the role ``tool``. Every row is returned, including duplicates, with:

    - ``anchor_turn`` and ``step``: the sort key within a conversation. A message's calls are sorted
      topologically, with ties kept in input order, and their results follow it in the same order.
    - ``json``: the message as compact JSON with sorted keys, no null fields and parsed arguments.
    - ``problems``: validation errors, empty for a valid message. Call errors are prefixed with the
      call ID: ``no_id``, ``duplicate_id`` (all but the first call with an ID), ``unknown_tool``,
      ``malformed_arguments``, each schema violation, ``missing_dependency`` (no such call in this or
      an earlier turn), ``cyclic_dependency`` (these calls sort last) and ``no_result``. A result with
      no matching call is an ``orphan_result`` and keeps its own turn. Any result after the first for
      a call is an ``extra_result``.

    Rows with a null ``conv_id`` are treated as one conversation, and a null ``turn`` sorts first.
    """
    calls = write_temp_table(_validate_calls(_explode_ordered_calls(messages), tools))
    results = messages.filter(_is_tool_result() & F.col("tool_call_id").isNotNull())
    links = write_temp_table(_links(calls, results))
    key_col = fresh_name("key")
    lookup_col = fresh_name("found")

    def add_output_columns(
        df: DataFrame, turn: Column, step: Column, problems: Column, **fields: Column
    ) -> DataFrame:
        fields |= {
            "content": F.col("text"),
            "role": F.col("role"),
            "tool_call_id": F.col("tool_call_id"),
        }
        json = F.to_json(
            make_struct(**dict(sorted(fields.items()))), {"ignoreNullFields": "true"}
        )
        columns = {
            "anchor_turn": turn,
            "step": step,
            "json": json,
            "problems": problems,
        }
        return df.withColumns(columns).drop(key_col, lookup_col)

    lookup, turn = F.col(lookup_col), F.col("turn")
    call_messages = messages.filter(_has_tool_calls()).withColumn(
        key_col, _message_key()
    )
    call_messages = call_messages.join(
        _group_calls_by_message(calls, links)
        .toDF(key_col, lookup_col)
        .hint("shuffle_hash"),
        key_col,
        "left",
    )
    result_messages = messages.filter(_is_tool_result()).withColumn(
        key_col, _call_key(F.col("tool_call_id"))
    )
    result_messages = _salted_hash_join(
        result_messages, links.toDF(key_col, lookup_col), key_col
    )
    call = lookup["call"]
    result_error = F.when(call.isNull(), "orphan_result").when(
        lookup["result"] != _message_key(), "extra_result"
    )
    anchor_turn = F.when(call.isNull(), turn).otherwise(call["message"]["turn"])
    step = F.coalesce(call["step"], F.lit(0))
    return (
        add_output_columns(
            messages.filter(~_has_tool_calls() & ~_is_tool_result()),
            turn,
            F.lit(0),
            F.array().cast("array<string>"),
        )
        .union(
            add_output_columns(
                call_messages,
                turn,
                F.lit(0),
                lookup["problems"],
                tool_calls=F.transform(lookup["calls"], _parse_call),
            )
        )
        .union(
            add_output_columns(
                result_messages,
                anchor_turn,
                step,
                F.array_compact(F.array(result_error)),
                name=call["name"],
            )
        )
    )


def _has_tool_calls() -> Column:
    return F.size(or_empty(F.col("tool_calls"))) > 0


def _is_tool_result() -> Column:
    return ~_has_tool_calls() & (
        F.col("tool_call_id").isNotNull() | F.col("role").eqNullSafe("tool")
    )


def _message_key() -> Column:
    return F.struct(
        "conv_id",
        "turn",
        F.xxhash64("role", "text", F.to_json("tool_calls")).alias("content"),
    )


def _call_key(call_id: Column, conv_id_col: str = "conv_id") -> Column:
    return make_struct(conv_id=F.col(conv_id_col), call_id=call_id)


def _salted_hash_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left hash join to a lookup table with one row per key, salting hot keys to avoid skew."""
    skewed_keys = SkewedKeys(df, [key])
    return (
        skewed_keys.scatter(df)
        .join(
            skewed_keys.replicate(lookup_df).hint("shuffle_hash"), [key, SALT], "left"
        )
        .drop(SALT)
    )


def _topological_order(calls: Column) -> Column:
    """Return the indices of a message's calls, sorted by Kahn's algorithm. Calls blocked by a cycle are omitted."""

    def append_ready_calls(state: Column, _: Column) -> Column:
        visited = state["placed"]

        def find_ready_indices(pending_ids: Column) -> Column:
            def is_ready(call: Column, i: Column) -> Column:
                dependencies = F.array_compact(or_empty(call["depends_on"]))
                return ~F.array_contains(visited, i) & ~F.arrays_overlap(
                    dependencies, pending_ids
                )

            return positions_where(calls, is_ready)

        pending_ids = F.array_compact(
            F.filter(calls, lambda _, i: ~F.array_contains(visited, i))["id"]
        )
        next_state = bind(
            bind(pending_ids, find_ready_indices),
            lambda ready: make_struct(
                placed=F.concat(visited, ready), moves=F.size(ready) > 0
            ),
        )
        return F.when(state["moves"], next_state).otherwise(state)

    return F.aggregate(
        calls,
        make_struct(placed=F.array().cast("array<int>"), moves=F.lit(True)),
        append_ready_calls,
    )["placed"]


def _explode_ordered_calls(messages: DataFrame) -> DataFrame:
    """Return one row per call of each distinct message, with its one-based ``step``."""
    call_messages = messages.filter(_has_tool_calls()).select(
        _message_key().alias("message"), "tool_calls"
    )
    calls = F.col("tool_calls")

    def assign_steps(sorted_indices: Column) -> Column:
        all_indices = F.array_union(
            sorted_indices, F.sequence(F.lit(0), F.size(calls) - 1)
        )
        return F.transform(
            all_indices,
            lambda i, rank: make_struct(
                step=rank + 1, is_cyclic=rank >= F.size(sorted_indices), call=calls[i]
            ),
        )

    distinct_messages = repartition_if_small(call_messages.distinct(), "message")
    ordered_calls = distinct_messages.select(
        "message", F.inline(bind(_topological_order(calls), assign_steps))
    )
    key = _call_key(F.col("call.id"), "message.conv_id")
    return ordered_calls.select(
        "message", "step", "is_cyclic", "call.*", key.alias("key")
    )


def _validate_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Add a ``faults`` column of tool name and argument errors. A missing or unparsable schema accepts any JSON."""
    tool_schemas = tools.groupBy("name").agg(
        F.coalesce(F.max("parameters"), F.lit("{}")).alias("parameters")
    )
    arguments = parse_strict_json(F.col("arguments"))
    errors = (
        F.when(F.col("parameters").isNull(), F.lit(["unknown_tool"]))
        .when(arguments.isNull(), F.lit(["malformed_arguments"]))
        .otherwise(find_schema_violations(arguments, F.try_parse_json("parameters")))
    )
    return (
        skew_join(calls, tool_schemas, ["name"])
        .withColumn("faults", errors)
        .drop("parameters")
    )


def _links(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return a ``link`` per call key with its first ``call`` and first ``result``, either of which may be null."""
    first_call = F.min(F.struct("message", "step", "name")).alias("call")
    first_calls = calls.filter(F.col("id").isNotNull()).groupBy("key").agg(first_call)
    first_results = results.groupBy(_call_key(F.col("tool_call_id")).alias("key")).agg(
        F.min(_message_key()).alias("result")
    )
    joined = first_calls.join(first_results.hint("shuffle_hash"), "key", "full")
    return joined.select("key", F.struct("call", "result").alias("link"))


def _group_calls_by_message(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per message with its ordered ``calls`` and all of their ``problems``."""
    dependencies = calls.withColumn("needed", F.explode(F.array_compact("depends_on")))
    dependencies = dependencies.select(
        "message", "step", _call_key(F.col("needed"), "message.conv_id").alias("key")
    )
    linked_message = F.col("link.call.message")
    missing_deps = _salted_hash_join(dependencies, links, "key").filter(
        linked_message.isNull() | (linked_message["turn"] > F.col("message.turn"))
    )
    missing_deps = missing_deps.select(
        "message", "step", F.lit(True).alias("is_unmet")
    ).distinct()

    is_first = (linked_message == F.col("message")) & (
        F.col("link.call.step") == F.col("step")
    )
    link_error = F.when(F.col("id").isNull(), "no_id").when(~is_first, "duplicate_id")
    link_error = link_error.when(F.col("link.result").isNull(), "no_result")
    dependency_errors = F.when(F.col("is_unmet"), "missing_dependency"), F.when(
        F.col("is_cyclic"), "cyclic_dependency"
    )
    errors = F.array_compact(
        F.concat("faults", F.array(*dependency_errors, link_error))
    )
    problems = F.transform(errors, lambda error: F.concat_ws(": ", "id", error))
    entry = make_struct(
        step=F.col("step"),
        call=F.struct("arguments", "depends_on", "id", "name"),
        problems=problems,
    )
    linked_calls = _salted_hash_join(calls, links, "key").join(
        missing_deps, ["message", "step"], "left"
    )
    grouped = linked_calls.groupBy("message").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return grouped.select(
        "message",
        make_struct(
            calls=F.col("entries.call"), problems=F.flatten("entries.problems")
        ),
    )


def _parse_call(call: Column) -> Column:
    """Parse the call's arguments into a variant, which keeps keys sorted. Invalid JSON is kept as a string."""
    arguments = call["arguments"]
    return call.withField(
        "arguments", F.coalesce(parse_strict_json(arguments), arguments.cast("variant"))
    )
