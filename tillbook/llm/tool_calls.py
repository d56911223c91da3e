"""Chat logs with tool use as ordered, validated events in canonical JSON.

A conversation is never gathered in one row or task, so it may be of any length. Linking and
ordering work on an outline of the events; their texts join it only at the end.
"""

from collections.abc import Mapping
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.frames import make_struct
from tillbook.llm import json_values
from tillbook.llm.json_values import Schema, canonical
from tillbook.llm.tasks import Columns, map_texts, store_step, to_utf8_bytes
from tillbook.operators.joins import join_null_safe
from tillbook.operators.ranking import number_rows_within_groups

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string>>"
EVENT_SCHEMA = (
    "conv_id long, digest long, turn long, kind string, call_id string, json string"
)
CALL_SCHEMA = f"{EVENT_SCHEMA}, slot long, tool string, needs array<string>, fault string, violations array<string>"
MAX_LONG = 2**63 - 1


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Turn messages into events, each call followed by its result and after those that it needs.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. It may have ``tool_calls``, a
    list of ``id``, ``name`` and JSON ``arguments``, and ``tool_call_id`` for the role ``tool``.
    An argument ``{"$result": id}`` stands for the result of another call. ``tools`` has the JSON
    schema of each tool's arguments.

    The result has ``conv_id``, ``position`` from 0, the logged ``turn``, the ``kind`` (``message``,
    ``call`` or ``result``), ``call_id``, ``tool``, the schema ``violations``, the event as
    canonical ``json``, and its ``status``, the first that applies of:

    - for a call: ``missing_id``, ``repeated_id``, ``malformed_arguments``, ``unknown_tool``,
      ``invalid_arguments``, ``cyclic``, ``unknown_reference``, ``unanswered``;
    - for a result: ``missing_id``, ``orphaned``, ``repeated_id``;
    - otherwise ``ok``.

    No event is dropped or shortened. The first call and the first result of an id belong together.
    Calls on or behind a cycle come last; other faulty events keep their places. Null turns come
    last, ties are ordered by a hash of their content, and repeated rows are repeated events. Rows
    without ``conv_id`` form one conversation. A null text is empty and a null role stays null.
    Other columns are ignored, and no rows give no rows.
    """
    for schema in tools.values():
        json_values.check_schema(schema)
    messages = _with_tool_columns(messages)
    said = _extract_message_and_result_events(messages)
    asked = store_step(_extract_call_events(messages, dict(tools)), "checked-calls")
    events = store_step(_build_event_metadata(said, asked), "chat-events")
    links = store_step(_join_calls_to_results(events), "call-links")
    needs = store_step(_resolve_dependencies(links), "call-dependencies")
    unresolved = (
        needs.filter(F.isnull("needed"))
        .groupBy("call")
        .agg(F.lit(True).alias("is_loose"))
    )
    calls = links.join(_compute_call_delays(needs), "call", "left").join(
        unresolved, "call", "left"
    )
    calls = store_step(
        calls.drop("needs").withColumnRenamed("tool", "called_tool"), "calls"
    )

    is_answer = F.col("logged").eqNullSafe(F.col("result"))
    is_linked = F.col("logged").eqNullSafe(F.col("call")) | is_answer
    own_place = F.when(is_linked, F.col("call")).otherwise(F.col("logged"))
    undelayed = make_struct(after=own_place, steps=F.lit(0))
    placed = events.join(calls, "link", "left").select(
        "conv_id",
        F.col("logged.digest"),
        F.coalesce(F.when(is_linked, F.col("delay")), undelayed).alias("place"),
        own_place.alias("own_place"),
        is_answer.alias("is_answer"),
        F.when(is_answer, F.col("called_tool")).otherwise(F.col("tool")).alias("tool"),
        _event_status().alias("status"),
    )
    order = ["place", "own_place", "is_answer"]
    numbered = number_rows_within_groups(
        store_step(placed, "placed-events"), ["conv_id"], order, "number"
    )
    contents = _build_event_contents(said, asked, events)
    return join_null_safe(numbered, contents, ["conv_id", "digest"]).select(
        "conv_id",
        (F.col("number") - 1).alias("position"),
        *["turn", "kind", "call_id", "tool", "status", "violations", "json"],
    )


def _with_tool_columns(messages: DataFrame) -> DataFrame:
    optional = {
        "tool_calls": F.lit(None).cast(TOOL_CALLS_TYPE),
        "tool_call_id": F.lit(None),
    }
    given = {name for name, kind in messages.dtypes if kind != "void"}
    optional |= {name: F.col(name) for name in optional if name in given}
    return messages.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.col("role").cast("string"),
        to_utf8_bytes("text").alias("text"),
        optional["tool_calls"].alias("tool_calls"),
        optional["tool_call_id"].cast("string").alias("tool_call_id"),
    )


def _extract_message_and_result_events(messages: DataFrame) -> DataFrame:
    """The events of the kinds ``message`` and ``result``. A turn of nothing but calls has none."""
    is_result = F.col("role").eqNullSafe("tool")
    has_calls = F.coalesce(F.size("tool_calls") > 0, F.lit(False))
    return _select_event_fields(
        messages.filter(is_result | (F.octet_length("text") > 0) | ~has_calls),
        text=F.col("text"),
        slot=F.lit(0).cast("long"),
        kind=F.when(is_result, "result").otherwise("message"),
        call_id=F.when(is_result, F.col("tool_call_id")),
    )


def _extract_call_events(messages: DataFrame, tools: dict[str, Schema]) -> DataFrame:
    """The events of the kind ``call``, with their arguments parsed, validated and written anew."""

    def check(rows: pa.RecordBatch, _: list[bytes]) -> Columns:
        checked = [_validate_call(call, tools) for call in rows.to_pylist()]
        findings = ("needs", "fault", "violations", "json")
        return {name: [call.get(name) for call in checked] for name in findings}

    calls = _select_event_fields(
        messages.select("*", F.posexplode("tool_calls").alias("at", "call")),
        text=to_utf8_bytes("call.arguments"),
        slot=F.col("at").cast("long") + 1,
        kind=F.lit("call"),
        call_id=F.col("call.id").cast("string"),
        tool=F.col("call.name").cast("string"),
    )
    return map_texts(calls, check, CALL_SCHEMA)


def _select_event_fields(
    messages: DataFrame, text: Column, **fields: Column
) -> DataFrame:
    """Select an event's fields, with a ``digest`` of them all that finds its content again."""
    named = [
        "conv_id",
        "turn",
        "role",
        *[value.alias(name) for name, value in fields.items()],
    ]
    # Hashes skip nulls, so the fields that may be null go in with their names.
    digest = F.xxhash64(F.to_json(F.struct(*named)), text)
    return messages.select(*named, digest.alias("digest"), text.alias("text"))


def _build_event_metadata(said: DataFrame, asked: DataFrame) -> DataFrame:
    """All events without texts, each with its place ``logged`` and the key ``link`` of its call."""
    events = said.unionByName(asked, allowMissingColumns=True)
    event = F.col("event")
    logged = _position_struct(
        F.coalesce("turn", F.lit(MAX_LONG)), F.col("slot"), F.col("digest"), event
    )
    # Events without an id get keys that match nothing and do not meet in one task.
    link = F.struct(
        "conv_id", "call_id", F.when(F.isnull("call_id"), event).alias("alone")
    )
    return events.withColumn("event", F.monotonically_increasing_id()).select(
        *["conv_id", "kind", "call_id", "tool", "needs", "fault"],
        logged.alias("logged"),
        link.alias("link"),
    )


def _build_event_contents(
    said: DataFrame, asked: DataFrame, outline: DataFrame
) -> DataFrame:
    """The canonical ``json`` and the logged fields of each distinct event."""

    def write(rows: pa.RecordBatch, _: list[bytes]) -> Columns:
        return {
            "json": [_serialize_message_or_result(event) for event in rows.to_pylist()]
        }

    written = map_texts(said, write, EVENT_SCHEMA)
    calls = asked.select(*written.columns, "violations")
    contents = calls.unionByName(written, allowMissingColumns=True)
    repeats = (
        outline.groupBy("conv_id", "logged.digest").count().filter(F.col("count") > 1)
    )
    return contents if repeats.isEmpty() else contents.distinct()


def _serialize_message_or_result(event: dict) -> str:
    said = {"role": event["role"], "content": event["text"].decode(errors="replace")}
    if event["kind"] == "result":
        return canonical({"type": "tool_result", "id": event["call_id"], **said})
    return canonical({"type": "message", **said})


def _validate_call(call: dict, tools: dict[str, Schema]) -> dict:
    name = call["tool"]
    text = call["text"].decode(errors="replace")
    head = {
        "type": "tool_call",
        "role": call["role"],
        "id": call["call_id"],
        "name": name,
    }
    try:
        arguments = json_values.parse(text or "{}")
        broken = list(
            map(
                _escape_surrogates,
                json_values.iter_violations(arguments, tools.get(name, True)),
            )
        )
        fault = "invalid_arguments" if broken else None
        return {
            "needs": sorted(
                {
                    _escape_surrogates(other)
                    for other in json_values.iter_references(arguments)
                }
            ),
            "fault": fault if name in tools else "unknown_tool",
            "violations": broken,
            "json": canonical({**head, "arguments": arguments}),
        }
    except (ValueError, RecursionError):
        return {
            "fault": "malformed_arguments",
            "json": canonical({**head, "raw": text}),
        }


def _escape_surrogates(text: str) -> str:
    return text.encode(errors="backslashreplace").decode()


def _position_struct(
    turn: Column, slot: Column, digest: Column, event: Column
) -> Column:
    return make_struct(turn=turn, slot=slot, digest=digest, event=event)


def _join_calls_to_results(events: DataFrame) -> DataFrame:
    """For each id, the places of its first ``call`` and first ``result``.

    Both sides have one row per id, so the hash join is even however often an id repeats.
    """
    named = events.filter(F.col("call_id").isNotNull())
    kind = F.col("kind")
    first_call = F.min(F.struct(F.col("logged").alias("call"), "tool", "needs")).alias(
        "first"
    )
    calls = (
        named.filter(kind == "call")
        .groupBy("link")
        .agg(first_call)
        .select("link", "first.*")
    )
    results = (
        named.filter(kind == "result")
        .groupBy("link")
        .agg(F.min("logged").alias("result"))
    )
    return calls.join(results.hint("shuffle_hash"), "link", "left")


def _resolve_dependencies(links: DataFrame) -> DataFrame:
    """Each ``call`` with each call that it has ``needed``; null if there is none of that id."""
    wanted = links.select("call", "link", F.explode("needs").alias("other")).select(
        "call", F.col("link").withField("call_id", F.col("other")).alias("link")
    )
    offered = links.select("link", F.col("call").alias("needed"))
    return wanted.join(offered, "link", "left").drop("link")


def _compute_call_delays(needs: DataFrame) -> DataFrame:
    """The ``delay`` of each ``call`` that cannot stay where it was logged.

    Such a call moves to a number of ``steps`` ``after`` the latest call that it needs, directly or
    through others. Delays spread one step per round, so a log that is in order takes one round.
    To find cycles, a delay carries the call that it passed in the last round numbered by a power of
    two (Brent, 1980). If it comes back there, it becomes the end of the conversation.
    """
    call, delay = F.col("call"), F.col("delay")
    never = _position_struct(*[F.lit(MAX_LONG)] * 4)
    arrivals = needs.select(
        call, F.col("needed").alias("after"), F.col("needed").alias("mark")
    )
    delays = None
    for steps in count(1):
        is_cyclic = (F.col("mark") == call) | (F.col("after") == never)
        mark = call if steps.bit_count() == 1 else F.col("mark")
        # Negative steps let the first notice of a cycle win, so that it is passed on only once.
        offer = F.when(
            is_cyclic, make_struct(after=never, steps=F.lit(-steps), mark=never)
        ).otherwise(make_struct(after=F.col("after"), steps=F.lit(steps), mark=mark))
        offers = arrivals.filter(F.col("after") >= call).select(
            call, offer.alias("delay")
        )
        known = offers if delays is None else offers.unionByName(delays)
        delays = store_step(
            known.groupBy(call).agg(F.max(delay).alias("delay")), "call-delays"
        )
        changed = delays.filter(F.abs(delay["steps"]) == steps)
        if changed.isEmpty():
            settled = make_struct(
                after=delay["after"], steps=F.greatest(delay["steps"], F.lit(0))
            )
            return delays.select(call, settled.alias("delay"))
        arrivals = needs.join(changed.select(call.alias("needed"), "delay.*"), "needed")


def _event_status() -> Column:
    is_call = F.col("kind") == "call"
    logged = F.col("logged")
    return (
        F.when(F.col("kind") == "message", "ok")
        .when(F.isnull("call_id"), "missing_id")
        .when(F.isnull("call"), "orphaned")
        .when(
            logged != F.when(is_call, F.col("call")).otherwise(F.col("result")),
            "repeated_id",
        )
        .when(~is_call, "ok")
        .when(F.col("fault").isNotNull(), F.col("fault"))
        .when(F.col("delay.after.event") == MAX_LONG, "cyclic")
        .when(F.col("is_loose"), "unknown_reference")
        .when(F.isnull("result"), "unanswered")
        .otherwise("ok")
    )
