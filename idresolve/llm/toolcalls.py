"""Tool calls of conversations, linked to their results and written as canonical JSON.

Calls and results meet in a join on conversation and call id. A call may use the result of
another by giving ``$`` and its id as the value of an argument, so calls are ordered in levels: those
of level 0 use none, the others come one level after the last they use. Arguments are
checked against the tool's parameters. Only built-in expressions are used, and every call
stays a row of its own, so no conversation is gathered in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idresolve.llm.stored import stored

KEY = ["conv_id", "call_id"]
#: A value that stands for another call's result. It is the whole value, so "costs $20" is none.
REFERENCE = r"\$([A-Za-z0-9_-]+)"
#: Types that a parameter may declare, and how Spark names the types of parsed JSON values.
TYPES = {"integer": "^BIGINT$", "number": "^(BIGINT|DECIMAL.*|DOUBLE|FLOAT)$", "string": "^STRING$", "boolean": "^BOOLEAN$"}


def call_levels(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, level)`` of every call whose references can be followed to an end.

    Calls in a circle, or behind one, get no row, nor do those that use a missing call.
    """
    used = F.regexp_extract_all(F.coalesce("arguments", F.lit("")), F.lit(rf'(?<!\\)"{REFERENCE}"(?!\s*:)'), F.lit(1))
    waiting = stored(calls.select(*KEY, F.explode_outer(F.array_distinct(used)).alias("uses")))
    levels = [stored(waiting.where("uses is null").select(*KEY, F.lit(0).alias("level")).distinct())]
    waiting = waiting.where("uses is not null")
    while not levels[-1].isEmpty():
        done = levels[-1].select("conv_id", F.col("call_id").alias("uses"))
        waiting = stored(waiting.withColumn("open", F.lit(True)).join(done.withColumn("met", F.lit(True)), ["conv_id", "uses"], "left"))
        ready = waiting.groupBy(*KEY).agg(F.bool_and(F.col("met").isNotNull()).alias("ready")).where("ready")
        levels.append(stored(ready.select(*KEY, F.lit(len(levels)).alias("level"))))
        # a call that still waits keeps only what it waits for; one that is ready leaves
        waiting = waiting.where("met is null").drop("open", "met")
    return reduce(DataFrame.unionByName, levels)


def _problems() -> Column:
    """What is wrong with the columns ``given``, ``kinds`` and ``values`` of a call, by its tool's parameters."""
    parameters = F.col("parameters")

    def fault(p: Column) -> Column:
        name, kind = p["parameter"], F.element_at("kinds", p["parameter"])
        # a reference to another result may stand for a value of any type
        typed = reduce(lambda rest, t: F.when(p["type"] == t, kind.rlike(TYPES[t])).otherwise(rest), TYPES, F.lit(True))
        refers = F.coalesce(F.element_at("values", name).rlike(rf"\A{REFERENCE}\z"), F.lit(False))
        absent = kind.isNull() | (kind == "VOID")
        return F.when(absent & p["required"], F.concat(F.lit("missing "), name)).when(
            ~absent & ~typed & ~refers, F.concat(name, F.lit(" is not of type "), p["type"])
        )

    names = F.transform(parameters, lambda p: p["parameter"])
    unknown = F.transform(F.array_except(F.map_keys("kinds"), names), lambda x: F.concat(F.lit("unknown argument "), x))
    faults = F.filter(F.transform(parameters, fault), lambda x: x.isNotNull())
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("kinds").isNull(), F.array(F.lit("arguments are not a JSON object")))
        .otherwise(F.concat(faults, unknown))
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call: ``(conv_id, turn, level, call_id, problems, json)``.

    ``calls`` holds ``conv_id``, ``turn``, ``call_id``, ``name`` and ``arguments`` (JSON text), ``results``
    holds ``conv_id``, ``turn``, ``call_id`` and ``text``, ``tools`` one row per parameter: ``name``,
    ``parameter``, ``type`` and ``required``. Reading a conversation by level, turn and call id gives
    every call after those whose results it uses. ``json`` has its keys in order and no spare
    white space. Of several calls or results with one id the earliest counts; rows without
    an id are left out. Faulty calls stay, with their ``problems`` named.
    """
    first = lambda df, *rest: df.dropna(subset=KEY).groupBy(*KEY).agg(F.min(F.struct("turn", *rest)).alias("first"))
    calls = stored(first(calls, "name", "arguments").select(*KEY, "first.*"))
    answers = first(results, "text").select(*KEY, F.col("first.text").alias("result"), F.lit(True).alias("answered"))
    known = tools.groupBy("name").agg(F.array_sort(F.collect_list(F.struct("parameter", "type", "required"))).alias("parameters"))
    value = F.try_parse_json("arguments")
    object_only = F.when(F.schema_of_variant(value).startswith("OBJECT"), value)
    linked = (
        calls.join(answers, KEY, "left")
        .join(call_levels(calls), KEY, "left")
        .join(known, "name", "left")
        .withColumn("parsed", object_only)
        .withColumn("plain", F.to_json("parsed"))
        .withColumn("values", F.from_json("plain", "map<string,string>"))
        .withColumn("kinds", F.transform_values(F.from_json("plain", "map<string,variant>"), lambda _, v: F.schema_of_variant(v)))
    )
    problems = F.concat(
        _problems(),
        F.when(F.col("answered").isNull(), F.array(F.lit("no result"))).otherwise(F.array()),
        F.when(F.col("level").isNull(), F.array(F.lit("uses a result that never comes"))).otherwise(F.array()),
    )
    entry = F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", "result")
    return linked.select("conv_id", "turn", "level", "call_id", problems.alias("problems"), F.to_json(entry).alias("json"))
