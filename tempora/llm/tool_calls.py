"""Chat formatting with linked tool calls.

Calls and results are joined by conversation and call id. A call may use the
result of an earlier one; from these links every message gets a place that comes
after all that it depends on and otherwise keeps the turns. Arguments are
checked against the tool's schema, and each message becomes one canonical JSON
text: sorted keys, no spaces, characters unescaped.

Messages stay single rows, so one very long conversation is spread over many
tasks. Ordering by conversation, ``place`` and ``turn`` gives the transcript.

Defined cases: of calls with one id in one conversation the first by turn is
linked, the others are ``repeated``; a result without a call is an ``orphan``; a
call without a result is ``unanswered``; calls that wait for each other are
``circular`` and keep their own turn. Null texts become JSON null; a null turn
sorts first. An empty table gives no rows.
"""

from __future__ import annotations

import json
import math
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.text import saved

TYPES = {
    "string": str,
    "integer": int,
    "number": (int, float),
    "boolean": bool,
    "object": dict,
    "array": list,
    "null": type(None),
}


def canonical(value: Any) -> str:
    """JSON with one form for equal values."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def problem_with(value: Any, schema: dict, at: str = "arguments") -> str | None:
    """The first way in which ``value`` breaks ``schema``, or None.

    Understands type, enum, required, properties, additionalProperties and items.
    """
    kind = schema.get("type")
    if kind and (not isinstance(value, TYPES[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        return f"{at}: not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not an allowed value"
    if isinstance(value, dict):
        fields = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name}: missing"
        for name in sorted(value):
            if name not in fields and schema.get("additionalProperties") is False:
                return f"{at}.{name}: not expected"
            if name in fields and (found := problem_with(value[name], fields[name], f"{at}.{name}")):
                return found
    if isinstance(value, list) and "items" in schema:
        return next((p for i, item in enumerate(value) if (p := problem_with(item, schema["items"], f"{at}[{i}]"))), None)
    return None


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def format_message(role: str, text: str | None, call_id: str | None, tool: str | None, schemas: dict) -> tuple[str, str | None]:
    """The canonical JSON of one message, and what is wrong with a call's arguments."""
    if role == "call":
        problem = None
        try:
            arguments = json.loads(text or "", parse_constant=_refuse)
            problem = problem_with(arguments, schemas[tool]) if tool in schemas else f"{tool}: unknown tool"
        except (ValueError, RecursionError):
            arguments, problem = text, "arguments: not JSON"
        call = {"id": call_id, "type": "function", "function": {"name": tool, "arguments": arguments}}
        return canonical({"role": "assistant", "content": None, "tool_calls": [call]}), problem
    if role == "result":
        return canonical({"role": "tool", "tool_call_id": call_id, "content": text}), None
    return canonical({"role": role, "content": text}), None


def _waits(calls: DataFrame) -> DataFrame:
    """Per call, ``depth`` (calls it waits for, one after the other) and ``since``, the latest turn among them.

    Each round doubles the distance that a call's pointer has covered.
    """
    state = saved(
        calls.select("conv_id", "call_id", F.col("after_id").alias("next"), F.lit(0).alias("depth"), F.col("turn").alias("since"))
    )
    rounds = math.ceil(math.log2(max(state.count(), 1))) + 1
    ahead = state
    for _ in range(rounds):
        if ahead.where(F.col("next").isNotNull()).isEmpty():
            break
        target = ahead.select(
            "conv_id", F.col("call_id").alias("next"), F.col("next").alias("further"), F.col("depth").alias("more"), F.col("since").alias("other")
        )
        ahead = saved(
            ahead.join(target, ["conv_id", "next"], "left").select(
                "conv_id",
                "call_id",
                F.col("further").alias("next"),
                (F.col("depth") + F.when(F.col("more").isNotNull(), F.col("more") + 1).otherwise(0)).alias("depth"),
                F.greatest("since", "other").alias("since"),
            )
        )
    return ahead.select("conv_id", "call_id", "depth", "since", F.col("next").isNotNull().alias("circular"))


def format_chats(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per message: conv_id, turn, role, call_id, ``place``, ``link``, ``problem`` and ``json``.

    ``messages`` has conv_id, turn, role, text, call_id, tool and after_id. Role
    ``call`` has arguments as JSON in text, and in after_id the call whose
    result it uses; role ``result`` answers call_id; other roles are plain.
    """
    rows = messages.select(
        "conv_id",
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("user")).alias("role"),
        *(F.col(c).cast("string").alias(c) for c in ("text", "call_id", "tool", "after_id")),
    )
    is_call = F.col("role") == "call"
    first = (
        rows.where(is_call & F.col("call_id").isNotNull())
        .groupBy("conv_id", "call_id")
        .agg(F.min(F.struct("turn", "text", "tool", "after_id")).alias("first"))
        .select("conv_id", "call_id", "first.*")
    )
    answered = rows.where("role = 'result'").select("conv_id", "call_id").distinct().withColumn("answered", F.lit(True))
    known = (
        _waits(first)
        .join(first.select("conv_id", "call_id", F.struct("turn", "text", "tool", "after_id").alias("first")), ["conv_id", "call_id"])
        .join(answered, ["conv_id", "call_id"], "left")
    )
    # Only calls and results have something to join; the other messages of a long conversation would all meet under one key.
    can_link = F.col("role").isin("call", "result") & F.col("call_id").isNotNull()
    joined = rows.where(can_link).join(known, ["conv_id", "call_id"], "left").unionByName(rows.where(~can_link), allowMissingColumns=True)
    is_first = F.struct("turn", "text", "tool", "after_id").eqNullSafe(F.col("first"))
    link = (
        F.when(is_call & (F.col("first").isNull() | ~is_first), "repeated")
        .when(is_call & F.col("circular"), "circular")
        .when(is_call & F.col("answered").isNull(), "unanswered")
        .when((F.col("role") == "result") & F.col("first").isNull(), "orphan")
        .when(F.col("role").isin("call", "result"), "linked")
    )
    waits = F.col("first").isNotNull() & ~F.col("circular")
    place = F.struct(
        F.when(waits, F.greatest("turn", "since")).otherwise(F.col("turn")).alias("turn"),
        F.when(waits, 2 * F.col("depth") + F.when(F.col("role") == "result", 2).otherwise(1)).otherwise(0).alias("step"),
    )

    @F.pandas_udf("json string, problem string")
    def formatted(role: pd.Series, text: pd.Series, call_id: pd.Series, tool: pd.Series) -> pd.DataFrame:
        made = [format_message(*row, schemas) for row in zip(role, text, call_id, tool)]
        return pd.DataFrame(made, columns=["json", "problem"])

    message = formatted.asNondeterministic()("role", "text", "call_id", "tool")
    return joined.select(
        "conv_id", "turn", "role", "call_id", place.alias("place"), link.alias("link"), message.alias("message")
    ).select("conv_id", "turn", "role", "call_id", "place", "link", "message.problem", "message.json")
