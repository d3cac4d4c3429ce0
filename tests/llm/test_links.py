"""Linked records: tool calls, URL rules and trust between hosts, on small made-up rows."""

import json

from tessera.llm import host_trust
from tessera.llm.components import connected_components
from tessera.llm.store import Workspace
from tessera.llm.tool_calls import link_tool_calls

TOOLS = [("add", [("a", "integer", True), ("b", "number", False)])]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    chain = [("c", 100 - i, f"k{i}", "add", '{"a":1}', f"k{i - 1}" if i else None) for i in range(20)]
    calls = spark.createDataFrame([
        ("x", 1, "1", "add", '{"b": 2.50, "a": 1}', None), ("x", 3, "2", "add", '{"b": "2", "z": null}', "1"),
        ("x", 5, "2", "add", '{"a": 1}', None), ("x", 6, None, "add", "[1]", None), ("x", 7, "3", "none", "{", "4"), ("x", 8, "4", "add", None, "3"),
        *chain], "conv_id string, turn int, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([("x", 2, "1", "ok"), ("x", 9, "1", "again"), ("x", 2, "2", "early"), ("y", 1, "1", "other"), ("x", 4, None, "lost")],
                                    "conv_id string, turn int, call_id string, content string")
    tools = spark.createDataFrame(TOOLS, "name string, parameters array<struct<name: string, type: string, required: boolean>>")
    rows = {(r["conv_id"], r["turn"]): r for r in link_tool_calls(calls, results, tools).collect()}
    assert len(rows) == calls.count()
    assert rows["x", 1]["errors"] == [] and rows["x", 1]["message"] == '{"arguments":{"a":1,"b":2.5},"id":"1","name":"add","result":"ok"}'
    assert rows["x", 3]["errors"] == ["result before call", "missing a", "type of b", "unknown z"] and rows["x", 3]["level"] == 1
    assert rows["x", 5]["errors"] == ["repeated id"] and "result" not in json.loads(rows["x", 5]["message"])
    assert rows["x", 6]["errors"] == ["no id", "arguments are not an object"]
    assert rows["x", 7]["errors"] == ["no result", "circular order", "unknown tool", "malformed arguments"]
    assert rows["x", 8]["level"] is None
    assert [rows["c", 100 - i]["level"] for i in range(20)] == list(range(20))


def test_of_calls_with_one_id_in_one_turn_a_single_one_gets_the_result(spark):
    call = ("x", 1, "1", "add", '{"a": 1}', None)
    calls = spark.createDataFrame([call, call, (*call[:4], '{"a": 2}', None)], "conv_id string, turn int, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([("x", 2, "1", "ok")], "conv_id string, turn int, call_id string, content string")
    tools = spark.createDataFrame(TOOLS, "name string, parameters array<struct<name: string, type: string, required: boolean>>")
    rows = link_tool_calls(calls, results, tools).collect()
    assert sorted(r["errors"] for r in rows) == [[], ["repeated id"], ["repeated id"]]
    assert sum("result" in json.loads(r["message"]) for r in rows) == 1


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (201, 200), (200, 201)]
    found = connected_components(Workspace(spark, "graph"), spark.createDataFrame(edges, "u long, v long"))
    expected = {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {200: 200, 201: 200}
    assert dict(map(tuple, found.collect())) == expected


def test_urls_rules_and_trust(spark):
    rules = [("allow", "good.org/"), ("block", "bad.net/x/"), ("allow", "www.bad.net/x/")]
    link = '<a href="http://{}/">'.format
    pages = spark.createDataFrame([
        (1, "http://A.Good.org/p?q#f", link("friend.com")), (2, "https://www.BAD.net/x/1", None), (3, "x://bad.net/x/1?", link("bad.net")),
        (4, "http://bad.net/y", ""), (5, "http://friend.com", None), (6, "http://fan.info/a/", link("bad.net") * 3), (7, None, None),
        (8, "no host", None), (9, "http://notgood.org/", None), (10, "http://q.uk?a://b", None)], "page_id long, url string, html string")
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in host_trust.judge_pages(pages, rules).collect()}
    assert rows == {
        1: ("a.good.org", "/p", "good.org/", "allow"), 2: ("www.bad.net", "/x/1", "www.bad.net/x/", "allow"),
        3: ("bad.net", "/x/1", "bad.net/x/", "block"), 4: ("bad.net", "/y", None, "block"), 5: ("friend.com", "", None, "allow"),
        6: ("fan.info", "/a/", None, "block"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("notgood.org", "/", None, "allow"), 10: ("q.uk", "", None, "allow")}
