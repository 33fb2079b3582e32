"""Join tool calls to their results, validate them, and serialise chats as canonical JSON.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may contain ``tool_calls`` or be the
result of the call identified by ``tool_call_id``; see ``MESSAGE_COLUMNS`` for the types. A call's
``arguments`` are a JSON string, in which ``{"$ref": "<id>"}`` references another call's result.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tablewarden.llm import json_values
from tablewarden.llm.batches import with_computed_columns
from tablewarden.llm.json_values import Schema
from tablewarden.operators.relational import lookup, union_all
from tablewarden.plans.ordered import RunningAggregate, with_preceding_aggregates
from tablewarden.plans.skew import estimate_input_bytes, get_shuffle_partitions
from tablewarden.plans.staging import stage

MESSAGE_COLUMNS = {
    "turn": "bigint",
    "role": "string",
    "text": "string",
    "tool_calls": "array<struct<id:string,name:string,arguments:string>>",
    "tool_call_id": "string",
}

_REVIEWED_CALLS_TYPE = "array<struct<id:string,name:string,arguments:string,needs:array<string>,faults:array<string>>>"
_CALL_KEY = ["conv_id", "call_id"]
# A shuffled hash join can't spill. Above this input size per task, let Spark pick the strategy.
_HASHED_BYTES_PER_TASK = 256 * 1024**2


def format_chats(
    messages: DataFrame, tools: Mapping[str, Schema], turns_per_part: int | None = None
) -> DataFrame:
    """Return each ``conv_id`` and ``part`` as ``json``, with counts, ``problems`` and ``valid``.

    ``tools`` maps each tool's name to the JSON Schema of its arguments. ``json`` lists the
    messages in compact form with sorted keys, in dependency order: messages by turn, the calls
    within a message after the calls they reference, and each result directly after the message
    that made the call. By default, a conversation is a single row (part 0) regardless of length.

    With ``turns_per_part``, it is split into parts spanning roughly that many turn numbers, but
    only between exchanges: a user message stays with its replies, and a result with its call.

    Invalid messages are kept, and ``problems`` lists each error with its call id: ``unknown_tool``,
    ``invalid_json``, ``invalid_arguments <where>``, ``missing_id``, ``duplicate_id``,
    ``dependency_cycle``, ``unmet_dependency``, ``missing_result``, ``orphan_result``,
    ``duplicate_result`` and ``result_before_call``. If several calls or results share an id, only
    the first is linked.

    Identical rows are deduplicated, and distinct messages in the same turn are ordered by content
    hash. A null role or text is omitted from the JSON, and long texts are not truncated. A message
    with a null conversation id or turn can't be ordered, so it gets its own row, with the problem
    ``unplaced`` and a null part. Missing tool columns default to null, other columns are ignored,
    and empty input returns no rows. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    for schema in tools.values():
        json_values.require_supported_schema(schema)
    rows = _normalise_messages(messages)
    orderable = rows.filter("conv_id IS NOT NULL AND turn IS NOT NULL")
    results = orderable.filter("call_id IS NOT NULL")
    chat_messages = orderable.filter("call_id IS NULL")
    call_messages = stage(
        _with_reviewed_calls(chat_messages.filter("tool_calls IS NOT NULL"), tools)
    )
    calls = call_messages.select("*", F.posexplode("tool_calls").alias("step", "call"))
    calls = calls.selectExpr(
        "conv_id",
        "key",
        "turn",
        "call.id AS call_id",
        "struct(turn, key, step) AS at",
        "call.*",
    )
    links = stage(_join_calls_to_results(calls, results))
    joined_results = lookup(results, links, _CALL_KEY)

    unorderable = rows.filter("conv_id IS NULL OR turn IS NULL")
    entries = union_all(
        [
            _serialise_messages(chat_messages.filter("tool_calls IS NULL")),
            _serialise_messages(call_messages),
            _serialise_results(joined_results),
            _serialise_messages(unorderable, problem=F.lit("unplaced")).withColumn(
                "alone", F.col("place.key")
            ),
            _find_call_problems(calls, links),
        ]
    )
    return _build_parts(entries, turns_per_part)


def review_calls(calls: list[dict | None], tools: Mapping[str, Schema]) -> list[dict]:
    """Validate the calls of one message and sort them topologically; ties keep their input order.

    Each call gets canonical ``arguments``, its validation errors in ``faults``, and the ids of its
    dependencies in ``needs``. Calls that are part of a cycle or depend on one come last.
    """
    validated = [_review_call(call, tools) for call in calls if call is not None]
    first_index = {
        call["id"]: index for index, call in reversed(list(enumerate(validated)))
    }
    sorter = TopologicalSorter()
    for index, call in enumerate(validated):
        sorter.add(
            index, *(first_index[dep] for dep in call["needs"] if dep in first_index)
        )
    with suppress(CycleError):
        sorter.prepare()
    order = []
    while ready := sorted(sorter.get_ready()):
        order += ready
        sorter.done(*ready)
    for index in sorted(set(range(len(validated))) - set(order)):
        validated[index]["faults"].append("dependency_cycle")
        order.append(index)
    return [validated[index] for index in order]


def _review_call(call: dict, tools: Mapping[str, Schema]) -> dict:
    errors = [] if call["name"] in tools else ["unknown_tool"]
    try:
        arguments = json_values.parse(
            "{}" if call["arguments"] is None else call["arguments"]
        )
    except ValueError:
        return {**call, "needs": [], "faults": [*errors, "invalid_json"]}
    violations = json_values.violations(arguments, tools.get(call["name"], True))
    return {
        **call,
        "arguments": json_values.to_canonical_json(arguments),
        "needs": sorted(set(_iter_references(arguments))),
        "faults": [
            *errors,
            *(f"invalid_arguments {violation}" for violation in violations),
        ],
    }


def _iter_references(arguments: Any) -> Iterator[str]:
    stack = [arguments]
    while stack:
        match stack.pop():
            case {"$ref": str(call_id)}:
                yield call_id
            case dict(members):
                stack += members.values()
            case list(items):
                stack += items


def _select_call_fields(calls: Column, *names: str) -> Column:
    def select_fields(call: Column) -> Column:
        return F.struct([F.make_valid_utf8(call[name]).alias(name) for name in names])

    return F.transform(calls, select_fields)


def _normalise_messages(messages: DataFrame) -> DataFrame:
    """Return the message columns, ``call_id`` for results, and a content hash in ``key``."""
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in MESSAGE_COLUMNS.items()
        if name.startswith("tool_") and name not in messages.columns
    }
    calls = _select_call_fields(
        F.array_compact("tool_calls"), "id", "name", "arguments"
    )
    rows = messages.withColumns(missing_columns).select(
        "conv_id",
        F.col("turn").cast("long"),
        "role",
        "text",
        F.when(F.size(calls) > 0, calls).alias("tool_calls"),
        F.make_valid_utf8("tool_call_id").alias("call_id"),
    )
    return rows.withColumn("key", F.xxhash64(F.to_json(F.struct("*"))))


def _with_reviewed_calls(
    call_messages: DataFrame, tools: Mapping[str, Schema]
) -> DataFrame:
    arrow_type = to_arrow_type(DataType.fromDDL(_REVIEWED_CALLS_TYPE))

    def validate_batch(batch: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [review_calls(calls, tools) for calls in batch.to_pylist()], arrow_type
            )
        ]

    return with_computed_columns(
        call_messages,
        "tool_calls",
        f"tool_calls {_REVIEWED_CALLS_TYPE}",
        validate_batch,
    )


def _join_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Join each id's first call to its first result. Both sides are aggregated before the join."""
    first_calls = (
        calls.dropna(subset="call_id")
        .groupBy(_CALL_KEY)
        .agg(F.min("at").alias("asked"))
    )
    first_results = results.groupBy(_CALL_KEY).agg(
        F.min(F.struct("turn", "key")).alias("answered")
    )
    if estimate_input_bytes(results) <= _HASHED_BYTES_PER_TASK * get_shuffle_partitions(
        results
    ):
        first_results = first_results.hint("shuffle_hash")
    return first_calls.join(first_results, _CALL_KEY, "left")


def _problem_struct(kind: Column) -> Column:
    return F.when(kind.isNotNull(), F.struct("call_id", kind.alias("problem"))).alias(
        "problem"
    )


def _serialise_messages(
    rows: DataFrame, sort_key: Column | None = None, problem: Column | None = None
) -> DataFrame:
    """Serialise messages. A null ``sort_key`` falls back to the message's own position."""
    message = F.struct(
        F.col("text").alias("content"),
        "role",
        F.col("call_id").alias("tool_call_id"),
        _select_call_fields(F.col("tool_calls"), "arguments", "id", "name").alias(
            "tool_calls"
        ),
    )
    default_sort_key = F.struct("turn", "key", F.lit(-1).alias("step"))
    return rows.select(
        "conv_id",
        (
            default_sort_key
            if sort_key is None
            else F.coalesce(sort_key, default_sort_key)
        ).alias("place"),
        F.to_json(message, {"ignoreNullFields": "true"}).alias("json"),
        F.coalesce(F.array_size("tool_calls"), F.lit(0)).alias("n_calls"),
        F.expr("role = 'user' AND call_id IS NULL AS asks"),
        *([] if problem is None else [_problem_struct(problem)]),
    )


def _serialise_results(results: DataFrame) -> DataFrame:
    is_first_result = F.expr("turn = answered.turn AND key = answered.key")
    problem = (
        F.when(F.isnull("asked"), "orphan_result")
        .when(~is_first_result, "duplicate_result")
        .when(F.col("turn") < F.col("asked.turn"), "result_before_call")
    )
    return _serialise_messages(
        results, F.when(is_first_result, F.col("asked")), problem
    )


def _find_call_problems(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Return per-call validation errors and errors that are only detectable across messages."""
    link_error = (
        F.when(F.isnull("call_id"), "missing_id")
        .when(F.col("at") != F.col("asked"), "duplicate_id")
        .when(F.isnull("answered"), "missing_result")
    )
    call_errors = lookup(calls, links, _CALL_KEY)
    call_errors = call_errors.withColumn(
        "kind", F.explode(F.concat("faults", F.array(link_error)))
    )

    upstream_calls = links.selectExpr("conv_id", "call_id AS need", "asked", "answered")
    dependencies = lookup(
        calls.withColumn("need", F.explode("needs")),
        upstream_calls,
        ["conv_id", "need"],
    )
    unmet = dependencies.filter("answered IS NULL OR asked > at")
    unmet = unmet.withColumn("kind", F.lit("unmet_dependency"))
    problems = union_all([call_errors, unmet]).dropna(subset="kind")
    return problems.select(
        "conv_id", F.col("at").alias("place"), _problem_struct(F.col("kind"))
    )


def _with_exchanges(entries: DataFrame) -> DataFrame:
    """Add ``exchange``: the turn of the most recent user message, or else the entry's own turn."""
    sort_columns = {
        "turn": F.expr("coalesce(place.turn, 0)"),
        "rest": F.expr("asks IS NOT TRUE"),
    }
    entries = stage(entries.withColumns(sort_columns))
    user_turn = F.when(F.col("asks") & F.isnull("alone"), F.col("turn"))
    annotated = with_preceding_aggregates(
        entries, ["conv_id"], [*sort_columns], asked=RunningAggregate(F.max, user_turn)
    )
    return annotated.withColumn("exchange", F.coalesce(user_turn, "asked", "turn"))


def _build_parts(entries: DataFrame, turns_per_part: int | None) -> DataFrame:
    part = F.lit(0).cast("long")
    if turns_per_part is not None:
        entries = _with_exchanges(entries)
        part = F.floor(F.col("exchange") / turns_per_part)
    part = F.when(F.isnull("alone"), part)
    message = F.when(F.isnotnull("json"), F.struct("place", "json", "n_calls"))
    parts = entries.groupBy("conv_id", part.alias("part"), "alone").agg(
        F.sort_array(F.collect_set(message)).alias("messages"),
        F.sort_array(F.collect_set("problem")).alias("problems"),
    )
    return parts.selectExpr(
        "conv_id",
        "part",
        "bigint(size(messages)) AS n_messages",
        "aggregate(messages, 0L, (total, message) -> total + message.n_calls) AS n_calls",
        "problems",
        "size(problems) = 0 AS valid",
        """concat('{"messages":[', array_join(messages.json, ','), ']}') AS json""",
    )
