"""Format conversations with tool calls as canonical JSON training records.

Logs store calls and their results as separate messages, often out of order. This module joins them
on call id, sorts each message's calls topologically, places the results directly after the calling
message, and validates the arguments against the tool schemas.

The joins carry only ids and hashes. Message text is shuffled once, when grouped into records.
"""

import heapq
from collections import defaultdict
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    flatten,
    floor,
    inline,
    isnull,
    lit,
    pmod,
    size,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from lotline.llm.frames import text_or_empty
from lotline.llm.json_values import Schema, canonical, check_schema, parse, violations
from lotline.llm.workers import prepare_workers
from lotline.operators.joins import lookup_join
from lotline.operators.ranking import first_per_key
from lotline.sources.scratch import ScratchDir

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
ROLES = ("system", "user", "assistant", "tool")

_MESSAGES_PER_TURN = 16
_RECORD_TYPE = pa.struct(
    {
        "json": pa.string(),
        **dict.fromkeys(["n_messages", "n_calls", "n_linked"], pa.int64()),
        "problems": pa.list_(pa.string()),
    }
)


def format_conversations(
    messages: DataFrame,
    tools: Mapping[str, Schema],
    scratch: ScratchDir,
    turns_per_record: int = 1024,
) -> DataFrame:
    """Format each conversation as a ``json`` record with counts and validation ``problems``.

    ``messages`` requires ``conv_id``, ``turn``, ``role`` and ``text``. Optional columns are
    ``tool_calls`` (of ``CALLS_TYPE``) and, for the ``tool`` role, the ``tool_call_id`` being
    answered. Other columns are dropped. ``tools`` maps tool names to their argument JSON Schemas.

    Invalid data is flagged rather than dropped: ``valid`` is false and ``problems`` lists each
    unknown role or tool, missing turn, unparseable or invalid argument, call without a result,
    result without a call, and dependency that is circular or on a call not made by that turn. If
    several calls or results share an id, only the first of each is linked.

    Duplicate rows are removed, messages within a turn are sorted by their JSON, null text is
    treated as empty, and rows with a null ``conv_id`` form one conversation. To bound record size,
    conversations are split into one ``part`` per ``turns_per_record`` turns, and oversized turns
    spill into records with ``overflow`` greater than 0.
    """
    for schema in tools.values():
        check_schema(schema)
    prepare_workers(messages.sparkSession)

    @arrow_udf(from_arrow_type(_RECORD_TYPE))
    def render_records(records: pa.Array) -> pa.Array:
        return pa.array(
            [_build_record(entries.as_py(), tools) for entries in records], _RECORD_TYPE
        )

    messages = _normalise_messages(messages)
    turn_sizes = messages.groupBy("key.turn").agg(
        count_distinct("key.hash").alias("n_messages")
    )
    oversized_turns = scratch.save(
        turn_sizes.where(col("n_messages") > _MESSAGES_PER_TURN)
    )

    def with_record_key(df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add the record key of the message in ``key_col``, before any reply is reassigned."""
        n_buckets = ceil(col("n_messages") / _MESSAGES_PER_TURN)
        record_key = struct(
            "turn.conv_id",
            floor(col("turn.number") / turns_per_record).alias("part"),
            zeroifnull(pmod(f"{key_col}.hash", n_buckets)).alias("overflow"),
        )
        with_counts = df.withColumn("turn", col(key_col)["turn"]).join(
            oversized_turns, "turn", "left"
        )
        return with_counts.withColumn(output_col, record_key).drop("turn", "n_messages")

    links, unmet_deps = _resolve_replies_and_dependencies(messages)
    links = scratch.save(with_record_key(links, "key", "record"))
    cross_record_links = with_record_key(links, "reply", "logged").where(
        col("logged") != col("record")
    )
    reassignments = scratch.save(
        cross_record_links.select("reply", "record").toDF("key", "moved_to")
    )
    assigned_messages = with_record_key(messages, "key", "logged").join(
        reassignments, "key", "left"
    )
    entries = (
        assigned_messages.withColumn("record", coalesce("moved_to", "logged"))
        .unionByName(links, allowMissingColumns=True)
        .unionByName(
            with_record_key(unmet_deps, "key", "record"), allowMissingColumns=True
        )
    )
    entry = struct("key.hash", "message", col("reply.hash").alias("reply"), "unmet")
    return (
        entries.groupBy("record")
        .agg(render_records(collect_set(entry)).alias("rendered"))
        .select(
            "record.*", "rendered.*", (size("rendered.problems") == 0).alias("valid")
        )
    )


def topological_order(calls: Sequence[Mapping]) -> tuple[list[int], list[int]]:
    """Return call indices in topological order, breaking ties by input order.

    Calls in or downstream of a cycle are returned in a second list, in input order. Dependencies on
    calls in other messages are ignored.
    """
    index_by_id = {
        call["id"]: i for i, call in reversed(list(enumerate(calls))) if call["id"]
    }
    in_degrees, dependents = [], defaultdict(list)
    for i, call in enumerate(calls):
        dependencies = {
            index_by_id[dep_id]
            for dep_id in call["depends_on"] or []
            if dep_id in index_by_id
        }
        in_degrees.append(len(dependencies))
        for dependency in dependencies:
            dependents[dependency].append(i)
    ready = [i for i, degree in enumerate(in_degrees) if not degree]
    ordered = []
    while ready:
        ordered.append(heapq.heappop(ready))
        for dependent in dependents[ordered[-1]]:
            in_degrees[dependent] -= 1
            if not in_degrees[dependent]:
                heapq.heappush(ready, dependent)
    return ordered, [i for i, degree in enumerate(in_degrees) if degree]


def _normalise_messages(messages: DataFrame) -> DataFrame:
    """Build a ``message`` struct and a ``key`` that sorts by turn and only duplicates share."""
    missing_cols = {"tool_calls", "tool_call_id"}.difference(messages.columns)
    calls = coalesce(array_compact(col("tool_calls").cast(CALLS_TYPE)), array())
    message = struct(
        "turn",
        "role",
        text_or_empty().alias("text"),
        calls.alias("tool_calls"),
        col("tool_call_id").cast("string").alias("tool_call_id"),
    )
    turn = struct("conv_id", col("turn").alias("number")).alias("turn")
    key = struct(turn, xxhash64(to_json("message")).alias("hash")).alias("key")
    with_defaults = messages.withColumns(dict.fromkeys(missing_cols, lit(None)))
    return with_defaults.withColumn("message", message).select(key, "message")


def _resolve_replies_and_dependencies(
    messages: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return ``reply`` links and ``unmet`` dependencies, each by the calling message's ``key``."""

    def build_call_key(id_col: str) -> Column:
        return struct("key.turn.conv_id", col(id_col).alias("id")).alias("call")

    def deduplicate_by_call(df: DataFrame, id_col: str) -> DataFrame:
        keyed = df.where(col(id_col).isNotNull()).select(build_call_key(id_col), "key")
        return first_per_key(keyed, ["call"], ["key"])

    calls = messages.select("key", inline("message.tool_calls"))
    replies = messages.where("message.role = 'tool' AND size(message.tool_calls) = 0")
    first_calls = deduplicate_by_call(calls, "id")
    first_replies = deduplicate_by_call(replies, "message.tool_call_id").toDF(
        "call", "reply"
    )
    links = first_replies.join(first_calls.hint("shuffle_hash"), "call").select(
        "key", "reply"
    )

    declared_deps = flatten(array_compact("message.tool_calls.depends_on"))
    external_deps = array_except(array_compact(declared_deps), "message.tool_calls.id")
    deps = messages.select("key", explode(external_deps).alias("unmet")).select(
        "*", build_call_key("unmet")
    )
    joined_deps = lookup_join(deps, first_calls.toDF("call", "maker"), ["call"])
    unmet_deps = joined_deps.where(
        isnull("maker") | (col("maker.turn") > col("key.turn"))
    )
    return links, unmet_deps.select("key", "unmet")


def _build_record(entries: Sequence[Mapping], tools: Mapping[str, Schema]) -> tuple:
    """Build one record from its messages, reply links and unmet dependencies."""
    messages = {
        entry["hash"]: entry["message"] for entry in entries if entry["message"]
    }
    counts = len(messages), sum(
        len(message["tool_calls"]) for message in messages.values()
    )
    results = defaultdict(dict)
    unmet_deps = defaultdict(list)
    for entry in entries:
        if entry["reply"] is not None:
            reply = messages.pop(entry["reply"])
            results[entry["hash"]][reply["tool_call_id"]] = reply["text"]
        elif entry["unmet"] is not None:
            unmet_deps[entry["hash"]].append(entry["unmet"])
    rendered = sorted(
        (
            row["turn"] is not None,
            row["turn"],
            *_render_message(row, results[key], unmet_deps[key], tools),
        )
        for key, row in messages.items()
    )
    json = '{"messages":[' + ",".join(text for *_, text, _ in rendered) + "]}"
    problems = [
        problem for *_, message_problems in rendered for problem in message_problems
    ]
    return json, *counts, counts[0] - len(messages), problems


def _render_message(
    row: Mapping,
    results: dict[str, str],
    unmet_deps: Sequence[str],
    tools: Mapping[str, Schema],
) -> tuple[str, list[str]]:
    """Return the JSON for a message and its tool results, along with any validation problems."""
    message = {"role": row["role"], "content": row["text"]}
    problems = [f"unmet_dependency: {call_id}" for call_id in sorted(unmet_deps)]
    if row["role"] not in ROLES:
        problems.append(f"unknown_role: {canonical(row['role'])}")
    if row["turn"] is None:
        problems.append("missing_turn")
    if row["role"] == "tool":
        message["tool_call_id"] = row["tool_call_id"]
        problems.append(f"unlinked_result: {row['tool_call_id'] or ''}")

    replies = []
    ordered, circular = topological_order(row["tool_calls"])
    problems += [
        f"circular_dependency: {row['tool_calls'][i]['id'] or ''}" for i in circular
    ]
    for call in map(row["tool_calls"].__getitem__, ordered + circular):
        arguments, argument_problems = _validate_arguments(call, tools)
        rendered_call = {"id": call["id"], "name": call["name"], "arguments": arguments}
        message.setdefault("tool_calls", []).append(rendered_call)
        problems += argument_problems
        if call["id"] in results:
            reply = {"role": "tool", "tool_call_id": call["id"], "name": call["name"]}
            replies.append(reply | {"content": results.pop(call["id"])})
        else:
            problems.append(f"missing_result: {call['id'] or ''}")
    return ",".join(map(canonical, [message, *replies])), problems


def _validate_arguments(
    call: Mapping, tools: Mapping[str, Schema]
) -> tuple[object, list[str]]:
    """Return parsed arguments (raw text if unparseable) and problems. Null or empty is ``{}``."""
    call_id = call["id"] or ""
    try:
        arguments = parse(call["arguments"] or "{}")
    except ValueError:
        return call["arguments"], [f"unreadable_arguments: {call_id}"]
    if call["name"] not in tools:
        return arguments, [f"unknown_tool: {call_id}"]
    errors = violations(arguments, tools[call["name"]])
    return arguments, [f"invalid_arguments: {call_id} {error}" for error in errors]
