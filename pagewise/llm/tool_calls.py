"""Link tool calls of conversations to their results, check and serialise them.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewise.session import stable

#: JSON types by the start of the type that Spark names for a value.
_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "integer": "BIGINT|DECIMAL\\([0-9]+,0\\)",
    "number": "BIGINT|DECIMAL|DOUBLE|FLOAT",
    "array": "ARRAY",
    "object": "OBJECT",
    "null": "VOID",
}


def linked_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each call, with its result, in an order in which they can run.

    ``calls`` has ``conv_id, call_id, turn, after, name, arguments``: ``after``
    is the call of the same conversation whose result this one uses, and
    ``arguments`` is JSON.  ``results`` has ``conv_id, call_id, turn,
    content``.  ``schemas`` has ``name, parameters``: each parameter's
    ``name``, ``type`` (a JSON type) and ``required``.

    Returns ``conv_id, call_id, turn, depth, problems, message``, sorted so
    that a call follows the one it depends on.  ``message`` is canonical JSON
    without white space: keys in order, numbers in their shortest form.
    Arguments that can't be parsed stand in it as the string that was given.
    ``problems`` names what is wrong: arguments that are no JSON object, an
    unknown tool, missing, unknown or ill-typed parameters, no result, a
    result without a call, an unknown or circular dependency, a repeated id or
    result.

    Calls may repeat an id.  Results answer the calls of their id since the
    results before them, in order; if there are fewer, the latest calls.  A
    result before all calls of its id counts for the first.  ``after`` means
    the last call of that id up to the same turn, or else the first.  Calls
    without an id have no result; their depth is 0, and so is that of circular
    calls.
    """
    key = ["conv_id", "call_id"]
    asked = calls.select(*key, "turn", F.lit(0).alias("_kind"), F.struct("turn", "after", "name", "arguments").alias("call"))
    given_back = results.select(*key, "turn", F.lit(1).alias("_kind"), F.struct("turn", "content").alias("answer"))
    events = asked.unionByName(given_back, allowMissingColumns=True)
    has_id = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    linked = _paired(events.where(has_id))
    deep = _depths(linked.where("call is not null").select(*key, "_n", "call.turn", "call.after"))
    whole = linked.join(deep, [*key, "_n"], "left").unionByName(events.where(~has_id).select(*key, "call", "answer"), allowMissingColumns=True)
    whole = whole.select("*", "call.turn", "call.name", "call.arguments", F.when(F.col("call").isNotNull(), True).alias("_called"))
    whole = whole.join(schemas.groupBy("name").agg(F.first("parameters").alias("_parameters")), "name", "left")

    arguments = F.try_parse_json("arguments")
    given = F.try_variant_get(arguments, "$", "map<string,variant>")
    called, known = F.col("_called").isNotNull(), F.col("_parameters").isNotNull()
    problems = [
        F.when(~called, F.when(F.col("_calls") > 0, F.lit("repeated result")).otherwise(F.lit("result without a call"))),
        F.when(called & (F.col("_n") > 1), F.lit("repeated id")),
        F.when(called & F.col("answer").isNull(), F.lit("no result")),
        F.when(called & given.isNull(), F.lit("arguments are no JSON object")),
        F.when(called & ~known, F.lit("unknown tool")),
        F.col("_order_problem"),
    ]
    listed = F.concat(F.array_compact(F.array(*problems)), F.when(known & given.isNotNull(), _mistakes(given, F.col("_parameters"))).otherwise(F.array().cast("array<string>")))
    kept = F.coalesce(arguments, F.col("arguments").cast("variant"))
    message = F.to_json(
        F.struct(kept.alias("arguments"), F.col("call_id").alias("id"), "name", F.col("answer.content").alias("result"))
    )
    return whole.select(
        *key, F.coalesce("turn", "answer.turn").alias("turn"), F.coalesce("depth", F.lit(0)).alias("depth"), listed.alias("problems"), message.alias("message")
    ).orderBy("conv_id", "depth", "turn", "call_id")


def _paired(events: DataFrame) -> DataFrame:
    """Each call with its result: ``conv_id, call_id, call, answer, _n, _calls``.

    ``_n`` numbers the calls of an id, and ``_calls`` is how many there are.
    """
    key = ["conv_id", "call_id"]
    same = Window.partitionBy(*key)
    order = same.orderBy("turn", "_kind", "call", "answer")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # a call after results opens a new exchange
    opens = F.col("call").isNotNull() & (F.lag("_kind").over(order) == 1) & (F.count("call").over(before) > 0)
    numbered = events.withColumns({"_opens": F.when(opens, 1).otherwise(0), "_n": F.count("call").over(order), "_calls": F.count("call").over(same)})
    numbered = numbered.withColumn("_exchange", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    exchange = Window.partitionBy(*key, "_exchange")
    place = F.row_number().over(Window.partitionBy(*key, "_exchange", "_kind").orderBy("turn", "call", "answer"))
    unanswered = F.greatest(F.lit(0), F.count("call").over(exchange) - F.count("answer").over(exchange))
    placed = numbered.withColumn("_place", place + F.when(F.col("_kind") == 1, unanswered).otherwise(0))
    return placed.groupBy(*key, "_exchange", "_place").agg(
        F.max("call").alias("call"), F.max("answer").alias("answer"), F.max(F.when(F.col("_kind") == 0, F.col("_n"))).alias("_n"), F.max("_calls").alias("_calls")
    ).drop("_exchange", "_place")


def _mistakes(given: Column, parameters: Column) -> Column:
    """What is wrong with arguments, by their schema."""

    def mistake(p: Column) -> Column:
        value = F.try_element_at(given, p["name"])
        kind = F.schema_of_variant(value)
        fits = F.coalesce(*[F.when(p["type"] == name, kind.rlike(f"^({pattern})")) for name, pattern in _TYPES.items()], F.lit(True))
        missing = ~F.array_contains(F.map_keys(given), p["name"])
        return F.when(missing & p["required"], F.concat(F.lit("missing "), p["name"])).when(
            ~missing & ~fits, F.concat(p["name"], F.lit(" is no "), p["type"])
        )

    names = F.transform(parameters, lambda p: p["name"])
    unknown = F.transform(F.array_sort(F.array_except(F.map_keys(given), names)), lambda n: F.concat(F.lit("unknown "), n))
    return F.concat(F.array_compact(F.transform(parameters, mistake)), unknown)


def _depths(calls: DataFrame) -> DataFrame:
    """How many calls come before each, by doubling the distance looked back in every turn.

    Chains of n calls take log2(n) turns, and only unfinished ones go on.
    """
    node = lambda name, n: F.struct(F.col(name).alias("id"), F.col(n).alias("n"))
    own = calls.select("conv_id", F.col("call_id").alias("id"), "turn", F.lit(1).alias("kind"), F.col("_n").alias("there"))
    # a call that names its own id means an earlier one
    sought = calls.where("after is not null").select(
        "conv_id", F.col("after").alias("id"), "turn", F.when(F.col("after") == F.col("call_id"), 0).otherwise(2).alias("kind"), node("call_id", "_n").alias("node")
    )
    same = Window.partitionBy("conv_id", "id")
    there = F.coalesce(F.last("there", ignorenulls=True).over(same.orderBy("turn", "kind", "there").rowsBetween(Window.unboundedPreceding, 0)), F.min("there").over(same))
    found = own.unionByName(sought, allowMissingColumns=True).withColumn("there", there).where("node is not null")
    exists = F.col("there").isNotNull()
    found = found.select(
        "conv_id", "node", F.when(exists, node("id", "there")).alias("back"), F.when(exists, 1).otherwise(0).cast("long").alias("depth"), F.when(~exists, F.lit("unknown dependency")).alias("_order_problem")
    )
    free = calls.where("after is null").select("conv_id", node("call_id", "_n").alias("node"), F.lit(0).cast("long").alias("depth"))
    steps = stable(found.unionByName(free, allowMissingColumns=True))
    longest, reach = steps.count(), 1
    while reach <= longest and steps.where("back is not null").limit(1).count():
        before = steps.select("conv_id", F.col("node").alias("back"), F.col("back").alias("next"), F.col("depth").alias("more"))
        moved = steps.where("back is not null").join(before, ["conv_id", "back"])
        moved = moved.select("conv_id", "node", F.col("next").alias("back"), (F.col("depth") + F.col("more")).alias("depth"), "_order_problem")
        steps, reach = stable(steps.where("back is null").unionByName(moved)), 2 * reach
    circular = F.col("back").isNotNull()
    return steps.select(
        "conv_id", F.col("node.id").alias("call_id"), F.col("node.n").alias("_n"), F.when(circular, 0).otherwise(F.col("depth")).cast("long").alias("depth"),
        F.when(circular, F.lit("circular dependency")).otherwise(F.col("_order_problem")).alias("_order_problem"),
    )
