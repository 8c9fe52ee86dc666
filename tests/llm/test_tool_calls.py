"""Tool-call linking on made-up calls, results and schemas."""

import json

from trolley.llm import tool_calls
from trolley.llm.tool_calls import call_layers, link_tool_calls

CALLS = "conv_id long, turn int, call_id string, name string, arguments string, uses array<string>"
RESULTS = "conv_id long, turn int, call_id string, content string"
SCHEMAS = "name string, parameter string, type string, required boolean"
TOOLS = [("find", "q", "string", True), ("find", "n", "integer", False), ("sum", "x", "number", True), ("find", "q", "string", True)]


def test_linking(spark):
    calls = [
        (1, 1, "a", "find", '{"q": "é \\"x\\"",  "n": 3}', None),
        (1, 3, "b", "sum", '{"x": 2}', ["a", "nowhere"]),
        (1, 3, "b", "sum", '{"x": 2}', ["a", "nowhere"]),
        (2, 1, "late", "sum", '{"x": "two", "y": [1, {"b": 1, "a": null}]}', ["early"]),
        (2, 5, "early", "find", "{}", []),
        (3, 1, "p", "find", "[1]", ["q"]),
        (3, 2, "q", "none", '{"x": 1.5}', ["p"]),
        (4, None, None, None, None, None),
        (5, None, "bare", None, None, None),
    ]
    results = [(1, 2, "a", "text"), (1, 9, "a", "again"), (2, 6, "early", None), (7, 1, "lost", "x"), (None, 1, "a", "x")]
    given = spark.createDataFrame(calls, CALLS).selectExpr("*", "1 as given", "2 as position")
    rows = link_tool_calls(given, spark.createDataFrame(results, RESULTS), spark.createDataFrame(TOOLS, SCHEMAS)).collect()
    spare = [r for r in rows if r.outcome in ("repeated_id", "no_id")]
    assert sorted(((r.conv_id, r.call_id, r.position, r.outcome, r.record) for r in spare), key=str) == [
        (1, "a", None, "repeated_id", '{"id":"a","result":"again"}'),
        (1, "b", None, "repeated_id", '{"arguments":{"x":2},"id":"b","name":"sum"}'),
        (4, None, None, "no_id", "{}"),
        (None, "a", None, "no_id", '{"id":"a","result":"x"}'),
    ]
    assert len(rows) == 8 + len(spare)
    found = {(r.conv_id, r.call_id): r for r in rows if r not in spare}
    assert {k: (r.position, r.outcome) for k, r in found.items()} == {
        (1, "a"): (0, "linked"), (1, "b"): (1, "unanswered"), (2, "early"): (0, "linked"), (2, "late"): (1, "unanswered"),
        (3, "p"): (0, "circular"), (3, "q"): (1, "circular"), (5, "bare"): (0, "unanswered"), (7, "lost"): (0, "no_call"),
    }
    assert found[1, "a"].record == '{"arguments":{"n":3,"q":"é \\"x\\""},"id":"a","name":"find","result":"text"}'
    assert found[2, "late"].record == '{"arguments":{"x":"two","y":[1,{"a":null,"b":1}]},"id":"late","name":"sum"}'
    assert all(json.loads(r.record) is not None for r in found.values())
    assert found[1, "a"].problems == found[1, "b"].problems == []
    assert found[2, "late"].problems == ["unknown: y", "wrong type: x"]
    assert found[2, "early"].problems == ["missing: q"]
    assert found[3, "p"].problems == ["arguments are no JSON object"] and found[3, "q"].problems == ["no such tool"]


def test_layers_of_a_long_chain_take_few_rounds(spark, monkeypatch):
    """Each call uses the next one; some use a second, wait in a circle, or wait for one that does."""
    rounds, pass_over = [], tool_calls.pass_over
    monkeypatch.setattr(tool_calls, "pass_over", lambda bounds: rounds.append(1) or pass_over(bounds))
    uses = {f"c{i}": [f"c{i + 1}"] for i in range(300)} | {"c300": [], "c50": ["c51", "c299"], "x": ["y", "c1"], "y": ["z"], "z": ["x"], "self": ["self"], "behind": ["z", "c9"]}
    calls = [(1, i, name, None, None, used) for i, (name, used) in enumerate(uses.items())]
    found = {r.call_id: r.layer for r in call_layers(spark.createDataFrame(calls, CALLS)).collect()}
    assert found == {f"c{i}": 301 - i for i in range(301)}
    assert len(rounds) <= 25


def test_whole_numbers_are_integers(spark):
    numbers = {"3": True, "1.0": True, "1e2": True, "123456789012345678901": True, "1e300": True, "1.5": False, "15e-1": False, "12345678901234567.5": False}
    calls = [(n, 1, "a", "find", f'{{"q": "x", "n": {number}}}', None) for n, number in enumerate(numbers)]
    tables = [spark.createDataFrame(rows, s) for rows, s in ((calls, CALLS), ([], RESULTS), (TOOLS, SCHEMAS))]
    found = {r.conv_id: r.problems for r in link_tool_calls(*tables).collect()}
    assert [found[n] for n in range(len(numbers))] == [[] if whole else ["wrong type: n"] for whole in numbers.values()]


def test_equal_numbers_are_written_alike(spark):
    texts = {
        '{"q":"1.0,1e2 \\\\","n":[1.0,1e2,100,-0.0]}': '{"n":[1,100,100,0],"q":"1.0,1e2 \\\\"}',
        '{"a":"\\"2.0\\"","b":[1e20,100000000000000000000]}': '{"a":"\\"2.0\\"","b":[100000000000000000000,100000000000000000000]}',
        '{"a":[1e-5,0.00001,15e-1,1.50,1.23456785e7,12345678.5]}': '{"a":[0.00001,0.00001,1.5,1.5,12345678.5,12345678.5]}',
        '{"a":[12345678901234567890.5,1e300],"b":true,"c":null,"d":{}}': '{"a":[12345678901234567890.5,1.0E300],"b":true,"c":null,"d":{}}',
    }
    rows = [(n, 1, None, "find", text, None) for n, text in enumerate(texts)]
    tables = [spark.createDataFrame(r, s) for r, s in ((rows, CALLS), ([], RESULTS), (TOOLS, SCHEMAS))]
    found = {r.conv_id: r.record for r in link_tool_calls(*tables).collect()}
    assert [found[n] for n in range(len(texts))] == [f'{{"arguments":{text},"name":"find"}}' for text in texts.values()]


def test_long_text_and_empty_tables(spark):
    tables = [spark.createDataFrame([], s) for s in (CALLS, RESULTS, SCHEMAS)]
    assert link_tool_calls(*tables).count() == 0
    one = spark.createDataFrame([(1, 1, "a", "find", json.dumps({"q": "word " * 200_000}), None)], CALLS)
    assert len(json.loads(link_tool_calls(one, *tables[1:]).first().record)["arguments"]["q"]) == 1_000_000
