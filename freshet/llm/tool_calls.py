"""Tool calls of chat transcripts, linked to their results and written as canonical JSON.

An assistant message whose text is ``{"tool_calls": [{"id", "name",
"arguments", "after"}, ...]}`` makes calls; a tool message
``{"tool_call_id", "content"}`` answers one.  ``after`` names the call whose
result a call builds on.  Calls and results may be logged in any order, and
ids may be used again: an id names the nearest earlier call that has it, or the
first one if none is earlier.

Each call becomes one row, so a conversation of any length stays spread over
many tasks.  Sorting by ``step``, ``turn`` and ``position`` puts every call
after the calls it depends on.

Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from freshet.llm.spread import join_one, keep

_CALLS = "tool_calls array<struct<id string, name string, arguments variant, after string>>"

#: JSON types by the name Spark gives a parsed value's type.
_TYPES = {"BIGINT": "integer", "STRING": "string", "BOOLEAN": "boolean", "DOUBLE": "number", "DECIMAL": "number", "ARRAY": "array", "OBJECT": "object", "VOID": "null"}


def _ref(conversation: str, call: str) -> Column:
    return F.concat(F.col(conversation).cast("string"), F.lit("/"), F.col(call))


def _calls(messages: DataFrame) -> DataFrame:
    """One row per call; calls that are equal in every field are one."""
    made = messages.where("role = 'assistant'").select("conv_id", "turn", F.from_json("text", _CALLS).alias("m"))
    each = made.select("conv_id", "turn", F.posexplode("m.tool_calls").alias("position", "c")).where("c.id is not null and conv_id is not null")
    each = each.select("conv_id", F.col("c.id").alias("call_id"), "turn", "position", "c.name", "c.after", F.to_json("c.arguments").alias("arguments")).distinct()
    return each.select(F.sha2(F.to_json(F.struct(*each.columns)), 256).alias("ref"), "*")


def _results(messages: DataFrame) -> DataFrame:
    """Rows (id, turn, result), one per result as JSON; results that are equal in every field are one."""
    given = messages.where("role = 'tool'").select("conv_id", "turn", F.from_json("text", "tool_call_id string, content variant").alias("m"))
    return given.select(_ref("conv_id", "m.tool_call_id").alias("id"), "turn", F.to_json("m.content").alias("result")).where("id is not null").distinct()


def _named(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Rows (call, asker, turn, result): the call that each result answers, and the one that each call (``asker``) builds on."""
    columns = "id string, turn {0}, position int, made string, asker string, result string".format(calls.schema["turn"].dataType.simpleString())
    shaped = lambda df, **given: df.select(*[F.expr(given.get(name, "null")).cast(kind).alias(name) for name, kind in (c.split() for c in columns.split(", "))])
    made = shaped(calls.withColumn("id", _ref("conv_id", "call_id")), id="id", turn="turn", position="position", made="ref")
    asked = shaped(calls.withColumn("id", _ref("conv_id", "after")).where("id is not null"), id="id", turn="turn", position="position", asker="ref")
    answers = shaped(results, id="id", turn="turn", position=str(2**31 - 1), result="result").withColumn("answers", F.lit(True))
    rows = made.unionByName(asked).withColumn("answers", F.lit(False)).unionByName(answers)
    # A call that builds on its own id comes before itself, so an earlier call is found first.
    order = Window.partitionBy("id").orderBy("turn", "position", F.col("made").isNotNull(), "made")
    earlier = F.last("made", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.first("made", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rows.withColumn("call", F.coalesce(earlier, first)).where("made is null").select("call", "asker", "answers", "turn", "result")


def _steps(calls: DataFrame, named: DataFrame) -> DataFrame:
    """Rows (ref, step, lost): how many calls each call waits for; null step in a circle, lost if one doesn't exist.

    Each round doubles the distance that every call looks back.
    """
    builds = named.where("asker is not null").select(F.col("asker").alias("ref"), F.col("call").alias("next"))
    builds_on = F.col("after").isNotNull()
    state = calls.join(builds, "ref", "left").select("ref", "next", builds_on.cast("long").alias("step"), (builds_on & F.col("next").isNull()).alias("lost"))
    state = keep(state, "steps")
    rounds = state.count().bit_length() + 1
    while rounds and not state.where("next is not null").isEmpty():
        rounds -= 1
        ahead = state.select(F.col("ref").alias("next"), F.struct("next", "step", "lost").alias("a"))
        moved = join_one(state.where("next is not null"), ahead, "next", "left").select(
            "ref", F.col("a.next").alias("next"), (F.col("step") + F.coalesce("a.step", F.lit(0))).alias("step"), F.coalesce("a.lost", F.lit(True)).alias("lost")
        )
        state = keep(state.where("next is null").unionByName(moved), "steps")
    return state.select("ref", F.when(F.col("next").isNull(), F.col("step")).alias("step"), "lost")


def _errors(arguments: str, types: str, required: str) -> Column:
    """What is wrong with JSON arguments, given a map from parameter to type and a list of required ones."""
    held = F.from_json(arguments, "map<string,variant>")
    kind = lambda v: F.create_map(*[F.lit(x) for pair in _TYPES.items() for x in pair])[F.regexp_extract(F.schema_of_variant(v), r"^\w+", 0)]
    fits = lambda k, v: (kind(v) == F.col(types)[k]) | ((kind(v) == "integer") & (F.col(types)[k] == "number"))
    wrong = F.filter(F.map_entries(held), lambda e: ~F.coalesce(fits(e["key"], e["value"]), F.lit(False)))
    said = F.transform(wrong, lambda e: F.concat(F.when(F.col(types)[e["key"]].isNull(), "unknown: ").otherwise("wrong type: "), e["key"]))
    missing = F.transform(F.array_except(required, F.map_keys(held)), lambda k: F.concat(F.lit("missing: "), k))
    not_object = F.array(F.lit("arguments are not an object"))
    return F.when(F.col(types).isNull(), F.array(F.lit("unknown tool"))).when(held.isNull() | ~F.startswith(arguments, F.lit("{")), not_object).otherwise(
        F.array_sort(F.concat(said, missing))
    )


def linked_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Rows (conv_id, call_id, step, turn, position, name, answered, errors, record), one per tool call.

    ``messages`` has columns conv_id (integer), turn, role and text; ``tools``
    has one row per tool: name, types (parameter to JSON type) and required.
    Messages that are null or not of the forms above hold no calls; calls
    without an id can't be linked and are left out.  ``errors`` lists what is
    wrong with a call: its arguments against the tool's schema, a call it
    builds on that doesn't exist, or a circle of such calls (``step`` is then
    null).  ``record`` is the call with its result as JSON with sorted keys,
    no blanks and no absent fields; a call with several results has them all,
    by turn, in a list ``results`` instead.
    """
    calls = keep(_calls(messages), "calls")
    named = keep(_named(calls, _results(messages)), "named")
    answers = named.where("answers and call is not null").groupBy(F.col("call").alias("ref")).agg(F.array_sort(F.collect_list(F.struct("turn", "result"))).alias("given"))
    linked = calls.join(_steps(calls, named), "ref").join(answers, "ref", "left")
    schemas = tools.select(F.col("name").alias("tool"), "types", "required")
    checked = join_one(linked.withColumnRenamed("name", "tool"), schemas, "tool", "left")
    absent = F.array().cast("array<string>")
    errors = F.concat(
        _errors("arguments", "types", "required"),
        F.when(F.col("lost"), F.array(F.lit("builds on a missing call"))).otherwise(absent),
        F.when(F.col("step").isNull(), F.array(F.lit("circular"))).otherwise(absent),
    )
    several = F.size("given") > 1
    result = F.when(~several, F.try_parse_json(F.get("given.result", F.lit(0))))
    results = F.when(several, F.transform("given", lambda g: F.try_parse_json(g["result"])))
    record = F.to_json(F.struct("after", F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"), result.alias("result"), results.alias("results")))
    return checked.select("conv_id", "call_id", "step", "turn", "position", F.col("tool").alias("name"), F.col("given").isNotNull().alias("answered"), errors.alias("errors"), record.alias("record"))
