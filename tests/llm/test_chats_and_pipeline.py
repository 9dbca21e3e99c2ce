"""Linked tool calls, and the corpus pipeline from end to end."""

from __future__ import annotations

import json

import corpus_pipeline
from tempora.llm.tool_calls import canonical, format_chats, problem_with

SCHEMA = {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}, "n": {"type": "integer"}}}
COLUMNS = "conv_id bigint, turn int, role string, text string, call_id string, tool string, after_id string"
# These turns are made up for the test.
TURNS = [
    (1, 0, "user", "hi", None, None, None),
    (1, 1, "result", "early", "a", None, None),
    (1, 2, "call", '{"n": 1, "q": "x"}', "a", "find", None),
    (1, 1, "call", '{"q": 5}', "b", "find", "a"),
    (1, 3, "call", "not json", "a", "find", None),
    (1, 4, "result", None, "lost", None, None),
    (2, 0, "call", "{}", "x", "find", "y"),
    (2, 1, "call", '{"q": NaN}', "y", "other", "x"),
    (None, None, None, None, None, None, None),
]


def test_calls_are_linked_ordered_checked_and_canonical(spark):
    rows = format_chats(spark.createDataFrame(TURNS, COLUMNS), {"find": SCHEMA}).collect()
    assert len(rows) == len(TURNS)
    found = {(r["conv_id"], r["role"], r["turn"]): r for r in rows}
    links = {key: r["link"] for key, r in found.items()}
    assert links[1, "result", 1] == "linked" and links[1, "result", 4] == "orphan" and links[1, "call", 3] == "repeated"
    assert links[1, "call", 1] == "unanswered" and links[2, "call", 0] == links[2, "call", 1] == "circular"
    order = [(r["role"], r["turn"]) for r in sorted((r for r in rows if r["conv_id"] == 1), key=lambda r: (r["place"], r["turn"]))]
    assert order.index(("call", 2)) < order.index(("result", 1)) < order.index(("call", 1))
    assert found[1, "call", 1]["problem"] == "arguments.q: not of type string"
    assert found[2, "call", 0]["problem"] == "arguments.q: missing"
    assert found[2, "call", 1]["problem"] == "arguments: not JSON"
    call = found[1, "call", 2]
    assert call["problem"] is None and call["json"] == canonical(json.loads(call["json"]))
    assert format_chats(spark.createDataFrame([], COLUMNS), {}).count() == 0


def test_schema_checks():
    assert problem_with(True, {"type": "integer"}) and not problem_with(1.5, {"type": "number"})
    assert problem_with([1, "a"], {"type": "array", "items": {"type": "integer"}}) == "arguments[1]: not of type integer"
    assert problem_with({"x": 1}, {"additionalProperties": False}) == "arguments.x: not expected"


def test_pipeline_on_odd_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, odd).count() == 0
    assert corpus_pipeline.run(spark, odd).count() > 0
