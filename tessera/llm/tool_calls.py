"""Tool calls of conversations linked to their results, ordered, checked and written as canonical JSON.

Calls and results are joined on conversation and call id. A call may name an
earlier one whose result it builds on; the length of that chain, found by
doubling the steps each call looks back, orders the calls of a conversation so
that each comes after what it needs. Arguments are checked against the
parameters that the called tool declares.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import Workspace

KEY = ["conv_id", "call_id"]
# Types of JSON values as the engine names them, by the type a parameter declares.
VALUE_TYPES = {
    "string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DOUBLE|FLOAT|DECIMAL.*)", "boolean": "BOOLEAN",
    "array": "ARRAY<.*", "object": "OBJECT<.*",
}


def chain_levels(work: Workspace, calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level`` of calls (unique ids, ``after`` naming a call or null): 0 for a call that needs none.

    Each round doubles the steps looked back, so a chain of n calls takes about
    log n rounds. Calls on or behind a cycle have no row.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"))
    state = work.save(
        calls.join(known.withColumn("found", F.lit(True)), ["conv_id", "after"], "left").select(
            *KEY, F.when(F.col("found"), F.col("after")).alias("to"), F.when(F.col("found"), 1).otherwise(0).cast("long").alias("level")))
    for _ in range(ceil(log2(state.count() + 2)) + 1):
        if state.where("to is not null").isEmpty():
            break
        step = state.select("conv_id", F.col("call_id").alias("to"), F.col("to").alias("next"), F.col("level").alias("more"))
        state = work.save(state.where("to is null").unionByName(state.where("to is not null").join(step, ["conv_id", "to"]).select(
            *KEY, F.col("next").alias("to"), (F.col("level") + F.col("more")).alias("level"))))
    return state.where("to is null").select(*KEY, "level")


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with an argument object (a variant), given ``array<struct<name, type, required>>``."""
    values = F.try_variant_get(arguments, "$", "map<string,variant>")
    declared = F.transform(parameters, lambda p: p["name"])
    expected = F.create_map(*(F.lit(x) for pair in VALUE_TYPES.items() for x in pair))

    def check(p: Column) -> Column:
        value = F.element_at(values, p["name"])
        wrong = ~F.coalesce(F.rlike(F.schema_of_variant(value), F.concat(F.lit("^"), F.element_at(expected, p["type"]), F.lit("$"))), F.lit(True))
        return F.when(value.isNull() & p["required"], F.concat(F.lit("missing "), p["name"])).when(
            value.isNotNull() & wrong, F.concat(F.lit("type of "), p["name"]))

    unknown = F.transform(F.array_sort(F.array_except(F.map_keys(values), declared)), lambda k: F.concat(F.lit("unknown "), k))
    return F.when(values.isNull(), F.array(F.lit("arguments are not an object"))).otherwise(
        F.concat(F.array_compact(F.transform(parameters, check)), unknown))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call: its place, its errors, and the call with its result as canonical JSON.

    ``calls``: ``conv_id, turn, call_id, name, arguments`` (JSON text) and
    ``after`` (a call id or null); ``results``: ``conv_id, turn, call_id,
    content``; ``tools``: ``name`` (unique) and ``parameters``. Returns
    ``conv_id, turn, call_id, level, errors, message``; ordering a conversation
    by ``level, turn`` puts each call after those it builds on.

    JSON is canonical: keys sorted, no white space, so equal arguments are equal
    text. Of repeated results, and of calls that repeat an id, the one of the
    smallest turn counts, of several in that turn one of them; the other calls are
    kept with an error and without a result. Calls on a cycle have a null level. Null ids link with nothing.
    """
    work = Workspace(calls.sparkSession, "tool_calls")
    calls = work.save(calls.select(*KEY, "turn", "name", "after", "arguments").withColumn("row", F.monotonically_increasing_id()))
    first_call = calls.where("call_id is not null").groupBy(*KEY).agg(
        F.min(F.struct("turn", "row", "after")).alias("f")).select(*KEY, F.col("f.row").alias("first_row"), F.col("f.after").alias("after"))
    first_call = work.save(first_call)
    levels = chain_levels(work, first_call.select(*KEY, "after"))
    answers = results.where("call_id is not null").groupBy(*KEY).agg(F.min(F.struct("turn", "content")).alias("r")).select(
        *KEY, F.col("r.turn").alias("result_turn"), F.col("r.content").alias("content"))
    linked = first_call.drop("after").join(levels, KEY, "left").join(answers, KEY, "left")
    rows = calls.join(linked, KEY, "left").join(tools.select("name", "parameters"), "name", "left")

    parsed, first = F.try_parse_json("arguments"), F.coalesce(F.col("row") == F.col("first_row"), F.lit(False))
    problem = lambda condition, text: F.when(condition, F.lit(text))
    errors = F.concat(
        F.array_compact(F.array(
            problem(F.col("call_id").isNull(), "no id"), problem(F.col("call_id").isNotNull() & ~first, "repeated id"),
            problem(first & F.col("result_turn").isNull() & F.col("content").isNull(), "no result"),
            problem(first & (F.col("result_turn") < F.col("turn")), "result before call"),
            problem(first & F.col("level").isNull(), "circular order"),
            problem(F.col("parameters").isNull(), "unknown tool"), problem(parsed.isNull(), "malformed arguments"))),
        F.when(parsed.isNull() | F.col("parameters").isNull(), F.array().cast("array<string>")).otherwise(
            argument_errors(parsed, F.col("parameters"))))
    message = F.to_json(F.struct(parsed.alias("arguments"), F.col("call_id").alias("id"), "name",
                                 F.when(first, F.col("content")).alias("result")))
    return rows.select("conv_id", "turn", "call_id", "level", errors.alias("errors"), message.alias("message"))
