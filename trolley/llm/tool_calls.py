"""Link the tool calls of conversations to their results, for training on chats that use tools.

Calls and results are joined by identifier, put in an order in which every call comes after those whose results it
uses, checked against the schemas of the tools, and written as canonical JSON: no spaces, keys in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trolley.llm.ranks import ranked
from trolley.session import cut_lineage, release

KEY = ["conv_id", "call_id"]

# A string without escapes, a mark between values, or a number or word.
JSON_TOKEN = r'"[^"]*+"|[\[\]{},:]|[^"\[\]{},:]++'


def json_type(value: Column) -> Column:
    """The JSON Schema name of a variant's type; a number without a fraction is an integer, however it is written."""
    kind = F.schema_of_variant(value)
    double = F.try_variant_get(value, "$", "double")
    fraction = F.try_variant_get(value, "$", "string").rlike(r"\.\d*[1-9]")
    whole = (kind == "BIGINT") | (kind.startswith("DECIMAL") & ~fraction) | ((kind == "DOUBLE") & (double == F.rint(double)))
    return (
        F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").when(whole, "integer").otherwise("number")
    )


def one_number_format(json: Column) -> Column:
    """Compact JSON text in which equal numbers are written alike: 100 for 1e2 and 100.0.

    Only numbers from 1e38, and fractions of more than 25 places, keep an exponent.
    """
    # control characters never occur in JSON text; they stand for escapes here, so that a string ends at the next quote
    escapes = {"\\\\": "\x01", '\\"': "\x02"}
    for escape, mark in escapes.items():
        json = F.replace(json, F.lit(escape), F.lit(mark))

    def written(token: Column) -> Column:
        number = F.when(token.rlike(r"^-?\d.*(E|\.0$)"), token.try_cast("double"))
        whole = F.when(number == F.rint(number), number.try_cast("decimal(38,0)").cast("string"))
        fraction = F.when(number != F.rint(number), F.rtrim(F.format_string("%.25f", number), F.lit("0")))
        return F.coalesce(whole, F.when(fraction.try_cast("double") == number, fraction), token)

    json = F.array_join(F.transform(F.regexp_extract_all(json, F.lit(JSON_TOKEN), F.lit(0)), written), "")
    for escape, mark in escapes.items():
        json = F.replace(json, F.lit(mark), F.lit(escape))
    return json


def call_layers(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``layer``, so that each call has a higher layer than those it uses.

    Most conversations list calls after those they use; the order of turns does for them, and they get layer 0.  In the
    others, a call that uses no other has layer 1, and any other call one more than the highest layer it uses.  Calls that
    wait for each other in a circle, and those behind them, get no layer.

    A call that waits for a single other one is passed over: what waits for it waits for that other one instead, some
    layers below.  So each round doubles the steps along a chain of calls, and a long one takes few rounds.
    """
    at = F.struct("turn", "call_id").alias("at")
    uses = calls.select("conv_id", "call_id", at, F.explode(F.array_distinct("uses")).alias("used"))
    known = calls.select("conv_id", F.col("call_id").alias("used"), at.alias("used_at"))
    waits = cut_lineage(uses.join(known, ["conv_id", "used"]))
    astray = cut_lineage(waits.where("used_at >= at").select("conv_id").distinct())
    # a call's layer is at least ``above`` more than that of the call ``used``, or than 0 where that is null
    others = calls.select(*KEY, F.lit(None).cast("string").alias("used"), F.lit(1).cast("long").alias("above"))
    others = others.unionByName(waits.select(*KEY, "used", F.lit(1).cast("long").alias("above")))
    bounds = cut_lineage(others.join(astray, "conv_id", "left_semi"))
    open_waits, before = bounds.where("used is not null").count(), None
    while open_waits and open_waits != before:  # a round that settles a call leaves fewer waits
        further = cut_lineage(pass_over(bounds))
        release(bounds)
        bounds, before = further, open_waits
        open_waits = bounds.where("used is not null").count()
    layers = bounds.groupBy(*KEY).agg(F.max("above").alias("layer"), F.count("used").alias("_waits")).where("_waits = 0").drop("_waits")
    return calls.select(KEY).join(astray, "conv_id", "left_anti").withColumn("layer", F.lit(0).cast("long")).unionByName(layers)


def pass_over(bounds: DataFrame) -> DataFrame:
    """Replace each bound by a call that has at most one wait itself with the bounds of that call."""
    waiting = F.col("used").isNotNull()
    passed = bounds.groupBy("conv_id", F.col("call_id").alias("used")).agg(
        F.max(F.when(~waiting, F.col("above"))).alias("_least"), F.max(F.when(waiting, F.struct("used", "above"))).alias("_next"), F.count("used").alias("_waits")
    ).where("_waits < 2")
    # only calls in a circle ever get this high
    add = lambda more: F.least(F.col("above") + more, F.lit(1 << 40))
    bound = lambda used, above: F.struct(used.cast("string").alias("used"), above.alias("above"))
    kept = F.array(bound(F.col("used"), F.col("above")))
    ended = F.array(bound(F.lit(None), add(F.col("_least"))))
    moved = F.when(F.col("_waits") == 1, F.concat(ended, F.array(bound(F.col("_next.used"), add(F.col("_next.above")))))).otherwise(ended)
    found = bounds.where(waiting).join(passed, ["conv_id", "used"], "left").select(*KEY, F.inline(F.when(F.col("_waits").isNull(), kept).otherwise(moved)))
    return bounds.where(~waiting).unionByName(found).groupBy(*KEY, "used").agg(F.max("above").alias("above"))


def _first_and_others(rows: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """The first row of each id in a conversation, and all other rows with the reason in ``spare``."""
    rows, content = rows.select(*KEY, "turn", *columns), F.struct("turn", *columns)
    identified = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    first = cut_lineage(rows.where(identified).groupBy(*KEY).agg(F.min(content).alias("_first"), F.count("*").alias("_rows")))
    # equal rows are all kept: of those that equal the first, one less is spare
    several = rows.join(first.where("_rows > 1").select(KEY), KEY, "left_semi").groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    several = several.join(first.where("_rows > 1"), KEY)
    copies = F.col("_copies") - content.eqNullSafe(F.col("_first")).cast("long")
    repeated = several.withColumn("_copies", copies).where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    repeated = repeated.select(*rows.columns, F.lit("repeated_id").alias("spare"))
    return first.select(*KEY, "_first.*"), repeated.unionByName(rows.where(~identified).withColumn("spare", F.lit("no_id")))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """Join tool calls with their results and check them.

    ``calls``: ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON text) and ``uses`` (ids of calls whose
    results it uses).  ``results``: ``conv_id``, ``turn``, ``call_id``, ``content``.  ``schemas``: ``name``,
    ``parameter``, ``type`` (as in JSON Schema) and ``required``.

    Returns a row for each call, and for each result without call: ``conv_id``, ``call_id``, ``position`` (in the
    conversation, from 0), ``outcome`` (``linked``, ``unanswered``, ``no_call`` or ``circular``), ``problems`` (what is
    wrong with the arguments) and ``record`` (canonical JSON).  Arguments that are no JSON object are a problem, and the
    record has them as text; so is a tool that has no schema.

    The first of several calls or results with one id is linked.  The others have rows of their own, with the outcome
    ``repeated_id``, and so have calls and results without conversation or id, with ``no_id``.  These rows have no
    position.
    """
    calls, spare_calls = _first_and_others(calls, "name", "arguments", "uses")
    answers, spare_answers = _first_and_others(results, "content")
    answers = answers.withColumn("answered", F.lit(True)).withColumnRenamed("turn", "answer_turn")
    linked = calls.withColumn("called", F.lit(True)).join(call_layers(calls), KEY, "left").join(answers.hint("shuffle_hash"), KEY, "full")
    spare = spare_calls.withColumn("called", F.lit(True)).unionByName(spare_answers, allowMissingColumns=True)
    linked = linked.unionByName(spare, allowMissingColumns=True)

    tools = schemas.where("name is not null and parameter is not null").groupBy("name", "parameter")
    tools = tools.agg(F.min("type").alias("type"), F.max("required").alias("required")).groupBy("name").agg(
        F.map_from_entries(F.collect_list(F.struct("parameter", "type"))).alias("types"),
        F.sort_array(F.collect_list(F.when(F.col("required"), F.col("parameter")))).alias("required"),
    )
    parsed = F.try_parse_json("arguments")
    given = F.try_variant_get(parsed, "$", "map<string,variant>")
    names = F.map_keys("given")
    fits = lambda name: (F.col("types")[name] == json_type(F.col("given")[name])) | ((F.col("types")[name] == "number") & (json_type(F.col("given")[name]) == "integer"))
    say = lambda words, some: F.transform(some, lambda name: F.concat(F.lit(words), name))
    problems = (
        F.when(F.col("called").isNull(), F.array().cast("array<string>"))
        .when(F.col("given").isNull(), F.array(F.lit("arguments are no JSON object")))
        .when(F.col("types").isNull(), F.array(F.lit("no such tool")))
        .otherwise(F.concat(
            say("missing: ", F.array_except("required", names)),
            say("unknown: ", F.sort_array(F.array_except(names, F.map_keys("types")))),
            say("wrong type: ", F.sort_array(F.filter(names, lambda name: ~F.coalesce(fits(name), F.lit(True))))),
        ))
    )
    outcome = (
        F.when(F.col("spare").isNotNull(), F.col("spare")).when(F.col("called").isNull(), "no_call").when(F.col("layer").isNull(), "circular")
        .when(F.col("answered").isNull(), "unanswered").otherwise("linked")
    )
    text = lambda column: F.to_json(F.struct(column.alias("x"))).substr(F.lit(6), F.length(F.to_json(F.struct(column.alias("x")))) - 6)
    field = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f'"{name}":'), value))
    arguments = F.coalesce(F.when(F.col("given").isNotNull(), one_number_format(F.to_json(parsed))), F.when(F.col("arguments").isNotNull(), text(F.col("arguments"))))
    record = F.concat(F.lit("{"), F.concat_ws(",", field("arguments", arguments), *(
        field(name, F.when(F.col(column).isNotNull(), text(F.col(column)))) for name, column in (("id", "call_id"), ("name", "name"), ("result", "content"))
    )), F.lit("}"))
    checked = linked.withColumn("given", given).join(tools, "name", "left")
    checked = checked.select(*KEY, F.coalesce("turn", "answer_turn").alias("turn"), "layer", outcome.alias("outcome"), problems.alias("problems"), record.alias("record"))
    spare = F.col("outcome").isin("repeated_id", "no_id")
    placed = ranked(checked, "conv_id", spare, F.col("layer").asc_nulls_last(), "turn", "call_id", name="_rank")
    starts = placed.groupBy("conv_id").agg(F.min("_rank").alias("_start"))
    position = F.when(~spare, F.col("_rank") - F.col("_start")).alias("position")
    return placed.join(starts, "conv_id", "left").select(*KEY, position, "outcome", "problems", "record")
