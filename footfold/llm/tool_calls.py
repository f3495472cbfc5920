"""Linking tool calls of conversations to their results.

Calls and results meet by call id. Calls are ordered so that each one follows
those whose results it uses. Arguments are checked against the tool's parameters,
and each linked call is written as canonical JSON: keys in order, no spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfold.plans.storage import cut_lineage

# Kinds of JSON values that a parameter type takes.
TYPES = {
    "string": ["STRING"],
    "integer": ["BIGINT"],
    "number": ["BIGINT", "DECIMAL", "DOUBLE", "FLOAT"],
    "boolean": ["BOOLEAN"],
    "object": ["OBJECT"],
    "array": ["ARRAY"],
}
KEYS = ["conv_id", "call_id"]
LONGEST = 2**31 - 1  # steps around a circle would grow for ever


def call_levels(calls: DataFrame) -> DataFrame:
    """For each call, how many calls must come before it in a chain: ``conv_id, call_id, level``.

    A call waits for the calls in ``uses`` that exist in its conversation. Calls
    that wait for one another in a circle, or for such calls, get no row.

    Each step ``far`` leads from a call to one that it waits for; the step to null
    gives the level known so far. In every round a step over a call that itself
    waits for at most one more is replaced by that call's own steps, so rounds grow
    with the logarithm of a plain chain's length. Steps never become more. A round
    that ends none has only circles left.
    """
    spark = calls.sparkSession
    nodes = calls.select(*KEYS).distinct()
    needs = calls.select(*KEYS, F.explode("uses").alias("needed")).where("needed is not null").distinct()
    needs = needs.join(nodes.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"], "left_semi")
    own = nodes.withColumns({"needed": F.lit(None).cast("string"), "far": F.lit(0).cast("long")})
    steps = cut_lineage(spark, own.unionByName(needs.withColumn("far", F.lit(1).cast("long"))))
    left, before = steps.where("needed is not null").count(), None
    while left and left != before:
        ends = steps.groupBy("conv_id", F.col("call_id").alias("needed")).agg(F.count("needed").alias("_open"), F.collect_list(F.struct("needed", "far")).alias("_next"))
        ends = ends.where("_open < 2")
        ahead = steps.where("needed is not null").join(ends, ["conv_id", "needed"], "left")
        further = F.transform("_next", lambda n: F.struct(n["needed"].alias("needed"), F.least(n["far"] + F.col("far"), F.lit(LONGEST)).alias("far")))
        moved = ahead.select(*KEYS, F.explode(F.coalesce(further, F.array(F.struct("needed", "far")))).alias("_step")).select(*KEYS, "_step.*")
        steps = steps.where("needed is null").unionByName(moved).groupBy(*KEYS, "needed").agg(F.max("far").alias("far"))
        steps = cut_lineage(spark, steps)
        left, before = steps.where("needed is not null").count(), left
    waiting = steps.where("needed is not null").select(*KEYS)
    return steps.where("needed is null").join(waiting, KEYS, "left_anti").select(*KEYS, F.col("far").cast("int").alias("level"))


def _faults(parameters: str, values: str) -> str:
    """SQL for the parameters that are missing, unknown or of a wrong type."""
    kinds = "case p.type " + " ".join(f"when '{t}' then array({', '.join(repr(k) for k in kinds)})" for t, kinds in TYPES.items()) + " else array() end"
    kind = f"regexp_extract(schema_of_variant({values}[p.name]), '^[A-Z]+', 0)"
    missing = f"transform(filter({parameters}, p -> p.required and not map_contains_key({values}, p.name)), p -> concat('missing ', p.name))"
    wrong = f"transform(filter({parameters}, p -> map_contains_key({values}, p.name) and not array_contains({kinds}, {kind})), p -> concat('type of ', p.name))"
    unknown = f"transform(array_except(map_keys({values}), transform({parameters}, p -> p.name)), n -> concat('unknown ', n))"
    return f"array_sort(concat({missing}, {wrong}, {unknown}))"


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per row of ``calls``, and one per call id that only ``results`` has.

    ``calls``: conv_id, turn, call_id, tool, arguments (JSON text), uses (ids of
    the calls whose results it needs). ``results``: conv_id, turn, call_id,
    content. ``parameters``: tool, name, type, required. Other columns are ignored.

    Returned: conv_id, call_id, turn, level, status, faults, message. Sorting by
    conv_id, level, turn and call_id puts every call after those it uses. Status
    is ``linked``, ``invalid`` (arguments), ``no result``, ``repeated`` (an earlier
    call has the id), ``circular``, ``no id`` or ``no call``. Of several results
    the earliest counts. A tool without parameters in the table is ``unknown tool``
    in ``faults``; arguments that are not a JSON object, null included, are
    ``not an object``. ``message`` is the canonical JSON of a linked call, else null.
    """
    calls = calls.select("conv_id", "turn", "call_id", "tool", "arguments", "uses")
    earliest = F.min(F.struct("turn", "tool", "arguments"))
    first = calls.where("call_id is not null").groupBy(*KEYS).agg(earliest.alias("_first"), F.count("*").alias("_calls"))
    found = results.where("call_id is not null").groupBy(*KEYS).agg(F.min(F.struct("turn", "content")).alias("_result"))
    tools = parameters.where("name is not null").groupBy("tool").agg(F.sort_array(F.collect_set(F.struct("name", "type", "required"))).alias("_parameters"))
    one = first.join(found, KEYS, "full").join(call_levels(calls.where("call_id is not null")), KEYS, "left")
    one = one.withColumns({"tool": F.col("_first.tool")}).join(tools, "tool", "left")
    one = one.withColumn("_parsed", F.expr("try_parse_json(_first.arguments)"))
    one = one.withColumn("_values", F.expr("if(schema_of_variant(_parsed) like 'OBJECT%', cast(_parsed as map<string, variant>), null)"))
    faults = F.expr(f"case when _parameters is null then array('unknown tool') when _values is null then array('not an object') else {_faults('_parameters', '_values')} end")
    one = one.withColumn("faults", faults)
    status = F.expr(
        "case when _first is null then 'no call' when level is null then 'circular' when size(faults) > 0 then 'invalid' when _result is null then 'no result' else 'linked' end"
    )
    message = F.to_json(F.struct(F.col("_parsed").alias("arguments"), F.col("call_id").alias("id"), F.col("_result.content").alias("result"), "tool"), {"ignoreNullFields": "false"})
    one = one.withColumn("status", status).withColumn("message", F.when(F.col("status") == "linked", message))
    columns = ["conv_id", "call_id", F.coalesce("_first.turn", "_result.turn").alias("turn"), "level", "status", F.when(F.col("status") != "no call", F.col("faults")).alias("faults"), "message"]
    again = calls.where("call_id is not null").join(first.where("_calls > 1"), KEYS)
    rank = F.struct("turn", "tool", "arguments")
    later = again.where(~rank.eqNullSafe(F.col("_first"))).select(*KEYS, "turn")
    copies = again.where(rank.eqNullSafe(F.col("_first"))).groupBy(*KEYS, "turn").agg((F.count("*") - 1).cast("int").alias("_more"))
    later = later.union(copies.where("_more > 0").withColumn("_", F.explode(F.sequence(F.lit(1), F.col("_more")))).select(*KEYS, "turn"))
    other = later.withColumn("status", F.lit("repeated")).union(calls.where("call_id is null").select(*KEYS, "turn", F.lit("no id")))
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in (("level", "int"), ("faults", "array<string>"), ("message", "string"))]
    return one.select(*columns).union(other.select("conv_id", "call_id", "turn", empty[0], "status", *empty[1:]))
