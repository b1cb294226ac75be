"""Link tool calls in conversations with their results, order, check and serialise them.

Only DataFrame and SQL functions are used.  One conversation may hold any share of the calls:
nothing is gathered per conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickframe.llm.text import stored

CALL = ["conv_id", "call_id"]


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level``: how many calls must be answered before each call can be made.

    ``after`` names the call of the same conversation whose result a call needs; one that doesn't exist
    is no condition.  Calls that wait for themselves, directly or not, get a null level.  Each round
    doubles the distance that every call looks back.
    """
    state = stored(calls.dropna(subset=CALL).groupBy(*CALL).agg(F.min("after").alias("up"))
                   .withColumn("level", F.col("up").isNotNull().cast("bigint")), "call_levels")
    total, distance = state.count(), 1
    while distance <= 2 * total and not state.filter("up IS NOT NULL").isEmpty():
        earlier = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"),
                               F.col("level").alias("more"))
        # A call that doesn't exist was counted as one more step.
        level = F.when(F.col("up").isNull(), F.col("level")).otherwise(F.col("level") + F.coalesce("more", F.lit(-1)))
        state = stored(state.join(earlier, ["conv_id", "up"], "left")
                       .select(*CALL, F.col("next").alias("up"), level.alias("level")), "call_levels")
        distance *= 2
    return state.select(*CALL, F.when(F.col("up").isNull(), F.col("level")).alias("level"))


def _fits(value: Column, wanted: Column) -> Column:
    """Whether a JSON value has the type that a schema names; a null type allows all."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    names = {"BIGINT": "integer", "DECIMAL": "number", "DOUBLE": "number", "FLOAT": "number", "STRING": "string",
             "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    name = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[kind]
    return F.coalesce((name == wanted) | ((name == "integer") & (wanted == "number")), wanted.isNull())


def _problems(arguments: Column) -> Column:
    """What is wrong with a linked call, as sorted texts."""
    is_object = F.schema_of_variant(arguments).startswith("OBJECT")
    values = F.when(is_object, arguments.cast("map<string,variant>"))
    parameters, required = F.col("parameters"), F.col("required")
    missing = F.filter(required, lambda p: ~F.map_contains_key(values, p))
    unknown = F.filter(F.map_keys(values), lambda p: ~F.map_contains_key(parameters, p))
    unfit = F.filter(F.map_keys(values), lambda p: F.map_contains_key(parameters, p) & ~_fits(values[p], parameters[p]))

    def when(condition: Column, text: str) -> Column:
        return F.when(condition, F.array(F.lit(text)))

    def named(text: str, names: Column) -> Column:
        return F.transform(names, lambda p: F.concat(F.lit(text), p))

    found = [when(parameters.isNull(), "unknown tool"), when(~F.coalesce(is_object, F.lit(False)), "arguments are no object"),
             when(F.col("result").isNull(), "no result"), when(F.col("level").isNull(), "no possible order"),
             named("missing ", missing), named("unexpected ", unknown), named("wrong type of ", unfit)]
    empty = F.array().cast("array<string>")
    return F.array_sort(F.concat(*[F.coalesce(f, empty) for f in found]))


def _one_number(number: Column) -> Column:
    """A JSON number as text without exponent, needless zeros or minus; what 38 digits can't hold, as a double."""
    exact, double = number.try_cast("decimal(38,10)"), number.cast("double")
    plain = F.regexp_replace(exact.cast("string"), r"\.?0*$", "")
    return F.when(exact == 0, F.when(double == 0, "0").otherwise(double.cast("string"))).when(
        exact.cast("double") == double, plain).otherwise(double.cast("string"))


def canonical_numbers(json: Column) -> Column:
    """``json`` with equal numbers written alike (``1e2`` and ``100.0`` as ``100``); strings stay as they are."""
    parts = F.regexp_extract_all(json, F.lit(r'''"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++'''), F.lit(0))
    written = F.array_join(F.transform(parts, lambda p: F.when(p.rlike("^-?[0-9]"), _one_number(p)).otherwise(p)), "")
    # Whole numbers, by far the most, have one form already.
    return F.when(json.rlike("[0-9][.eE]|-0"), written).otherwise(json)


def link(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call: its level in the order of calls, its problems and its canonical JSON.

    ``calls`` has ``conv_id, turn, call_id, name, arguments`` (JSON text) ``, after``; ``results`` has
    ``conv_id, turn, call_id, content``; ``schemas`` has one row per tool: ``name, parameters`` (type by name)
    ``, required`` (names).  Further columns are ignored.

    Returns ``conv_id, turn, call_id, level, problems, json``.  Ordering by level, then turn, puts every call
    after those it needs.  A call without conversation or id has no result and level 0.  Of several
    results of one call the earliest counts, ties by text; repeated calls each get a row.  In the JSON, keys are
    sorted, white space is left out, nulls are written and equal numbers look alike; arguments that aren't valid JSON
    stay a string.  Calls and results meet in hash joins by conversation and id, which no busy conversation can fill.
    """
    answers = (results.dropna(subset=[*CALL, "content"]).groupBy(*CALL)
               .agg(F.min(F.struct("turn", "content")).alias("answer"))
               .select(*CALL, F.col("answer.content").alias("result")))
    calls = calls.select(*CALL, "turn", "name", "arguments", "after")
    levels = call_levels(calls).withColumn("ordered", F.lit(True))
    tools = schemas.select("name", "parameters", F.coalesce("required", F.array().cast("array<string>")).alias("required"))
    level = F.when(F.col("ordered"), F.col("level")).otherwise(F.lit(0))
    linked = (calls.join(answers.hint("shuffle_hash"), CALL, "left").join(levels.hint("shuffle_hash"), CALL, "left").join(tools, "name", "left")
              .withColumn("level", level).withColumn("parsed", F.try_parse_json("arguments")))
    shown = F.coalesce("parsed", F.col("arguments").cast("variant")).alias("arguments")
    return linked.select("conv_id", "turn", "call_id", "level", _problems(F.col("parsed")).alias("problems"),
                         canonical_numbers(F.to_json(F.struct(shown, "call_id", "name", "result"), {"ignoreNullFields": "false"})).alias("json"))
