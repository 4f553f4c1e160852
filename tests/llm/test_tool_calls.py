"""Linking, order, checks and canonical JSON of tool calls made up for the tests."""

from __future__ import annotations

import json

from pagewise.llm.tool_calls import linked_calls

CALLS = "conv_id long, call_id string, turn long, after string, name string, arguments string"
RESULTS = "conv_id long, call_id string, turn long, content string"
SCHEMAS = "name string, parameters array<struct<name: string, type: string, required: boolean>>"


def linked(spark, calls, results, schemas=(("f", [("x", "integer", True), ("y", "string", False)]),)):
    tables = [spark.createDataFrame(list(rows), kind) for rows, kind in ((calls, CALLS), (results, RESULTS), (schemas, SCHEMAS))]
    return linked_calls(*tables).collect()


def test_links_checks_and_serialises(spark):
    calls = [
        (1, "a", 5, "b", "f", '{ "y": "é", "x": 1.0 }'),
        (1, "b", 7, None, "f", '{"x": "1", "z": [1, {"b": 2, "a": null}]}'),
        (1, "b", 9, None, "f", "a repeated id"),
        (1, "c", 1, "missing", "g", "{}"),
        (1, "d", 2, None, "f", "[1]"),
        (1, "e", 3, None, "f", "not json"),
        (1, None, 4, None, "f", '{"y": "q"}'),
    ]
    rows = linked(spark, calls, [(1, "b", 8, "late"), (1, "b", 6, 'first "one"'), (1, "a", 6, None), (2, "a", 1, "lost")])
    repeats = [r for r in rows if {"repeated id", "repeated result"} & set(r.problems)]
    assert [(r.call_id, r.turn) for r in repeats] == [("b", 8), ("b", 9)]
    found = {(r.conv_id, r.call_id): r for r in rows if r not in repeats}
    assert len(rows) - len(repeats) == len(found) == 7
    assert found[1, "a"].problems == [] and found[1, "a"].depth == 1
    assert found[1, "a"].message == '{"arguments":{"x":1,"y":"é"},"id":"a","name":"f"}'
    assert found[1, "b"].problems == ["x is no integer", "unknown z"]
    assert json.loads(found[1, "b"].message)["result"] == 'first "one"'
    assert '"z":[1,{"a":null,"b":2}]' in found[1, "b"].message
    assert found[1, "c"].problems == ["no result", "unknown tool", "unknown dependency"]
    assert "arguments are no JSON object" in found[1, "d"].problems and "arguments are no JSON object" in found[1, "e"].problems
    assert json.loads(found[1, "e"].message)["arguments"] == "not json" and json.loads(found[1, "d"].message)["arguments"] == [1]
    assert found[1, None].problems == ["no result", "missing x"]
    assert found[2, "a"].problems == ["result without a call"]


def test_ids_that_start_anew_in_each_turn(spark):
    calls = [(1, i, turn, "1" if i == "2" else None, "f", f'{{"x":{turn}}}') for turn in (1, 3, 5, 7) for i in ("1", "2")]
    results = [(1, i, turn + 1, f"{i} of {turn}") for turn in (1, 5, 7) for i in ("1", "2")]  # turn 3 has none
    rows = linked(spark, calls, results)
    assert len(rows) == 8
    for r in rows:
        assert json.loads(r.message).get("result") == (None if r.turn == 3 else f"{r.call_id} of {r.turn}")
        assert r.depth == int(r.call_id) - 1 and ("repeated id" in r.problems) == (r.turn > 1) and ("no result" in r.problems) == (r.turn == 3)


def test_order_of_long_chains_and_circles(spark):
    chain = [(1, f"c{i}", 100 - i, f"c{i - 1}" if i else None, "f", '{"x":1}') for i in range(37)]
    circle = [(2, "a", 1, "b", "f", "{}"), (2, "b", 1, "a", "f", "{}")]
    rows = linked(spark, chain + circle, [])
    assert [r.call_id for r in rows if r.conv_id == 1] == [f"c{i}" for i in range(37)]
    assert [r.depth for r in rows if r.conv_id == 1] == list(range(37))
    assert all("circular dependency" in r.problems and r.depth == 0 for r in rows if r.conv_id == 2)


def test_empty_tables(spark):
    assert linked(spark, [], []) == []
